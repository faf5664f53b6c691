"""Batch and streaming readers for the input tables, using their declared schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachledger.schemas import TABLES, require_columns
from reachledger.sources.csv_files import read_csv
from reachledger.sources.filesystem import exists, is_directory


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table registered in ``schemas.TABLES``."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from ``data_dir``."""
    return read_table(spark, data_dir, "video_facts")


def read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw YouTube and TikTok extracts from ``data_dir``."""
    return read_table(spark, data_dir, "youtube_raw"), read_table(
        spark, data_dir, "tiktok_raw"
    )


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job input as CSV if the path ends in ``.csv``, otherwise as Parquet.

    Required columns are validated because an explicit schema would silently fill missing ones with nulls.
    """
    if path.endswith(".csv"):
        df = read_csv(spark, path, schema)
        require_columns(df, schema.names, path)
        return df
    require_columns(spark.read.parquet(path), schema.names, path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet landing directory, or a single Parquet file, as a stream."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No landing folder or file at {path}")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    # The file source only accepts directories and globs, so match a single file with a glob.
    parent_dir, file_name = posixpath.split(path)
    return reader.parquet(posixpath.join(parent_dir, f"{{{file_name}}}"))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table registered in ``schemas.TABLES`` as a stream."""
    return read_landing_stream(
        spark, table_path(data_dir, table_name), TABLES[table_name]
    )
