"""Readers for the archive of legacy YouTube extracts, which consists of many small CSV and JSON files.

Spark's CSV source requires a common header, but headers vary between files in the same directory. The archive
is therefore loaded as a table with one row per file (``schemas.ARCHIVE_FILES``), and each task parses its own
files into records without a shuffle. ``read_archive_files`` builds that table from files on disk.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from reachledger.functions.dates import SECONDS_PER_DAY
from reachledger.functions.text import safe_cast_sql, with_parsed_json
from reachledger.schemas import DATE, LEGACY_EXTRACT, NUMBER
from reachledger.sources.filesystem import qualify_path
from reachledger.sources.snapshots import YOUTUBE_PREFIX, latest_snapshot_path

# A CSV field may start with a quoted section, in which commas, line breaks and doubled quotes are literal text.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = chr(0xFEFF)

_JSON_RECORDS = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in LEGACY_EXTRACT.names)}>>"
)


def read_archive_files(
    spark: SparkSession, folder: str, subpath: str = ""
) -> DataFrame:
    """Read one row per CSV or JSON file under ``folder`` or its ``subpath``, with paths relative to ``folder``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{csv,json}"
    )
    return reader.load(posixpath.join(folder, subpath)).select(
        substr("path", lit(len(qualify_path(spark, folder)) + 2)).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("file_text"),
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf'^"({_QUOTED_TEXT})"?+', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse the CSV files into typed rows, resolving columns against each file's own header.

    Empty, missing and unparseable values become null. Unknown columns are dropped and blank lines are skipped.
    """
    text = ltrim("file_text", lit(_BYTE_ORDER_MARK))
    split_df = files_df.filter(col("file_path").endswith(".csv")).select(
        "file_path", regexp_extract_all(text, lit(_RECORD), 0).alias("records")
    )
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in LEGACY_EXTRACT.names
    )
    records_df = (
        split_df.withColumn("header", _fields(get("records", 0)))
        .selectExpr("file_path", "records", f"array({positions_sql}) AS places")
        .selectExpr(
            "file_path", "places", "explode(slice(records, 2, size(records))) AS record"
        )
        .withColumn("fields", _fields(col("record")))
    )
    raw_df = records_df.selectExpr(
        "file_path",
        *(
            f"nullif(get(fields, places[{i}]), '') AS {name}"
            for i, name in enumerate(LEGACY_EXTRACT.names)
        ),
    )
    return _cast_columns(raw_df, date_sql=safe_cast_sql("published_date", DATE))


def _cast_columns(raw_df: DataFrame, date_sql: str) -> DataFrame:
    cast_exprs = {
        field.name: safe_cast_sql(field.name, field.dataType)
        for field in LEGACY_EXTRACT
    }
    cast_exprs["published_date"] = date_sql
    return raw_df.selectExpr(
        "file_path", *(f"{sql} AS {name}" for name, sql in cast_exprs.items())
    )


def _parse_json_files(files_df: DataFrame) -> DataFrame:
    """Parse each JSON file into ``records``, which is null unless the file is one complete array of objects."""
    json_files_df = files_df.filter(col("file_path").endswith(".json"))
    parsed_df = with_parsed_json(
        json_files_df, "file_text", _JSON_RECORDS, allow_nan=True
    )
    is_valid = col("complete") & forall("content", lambda record: record.isNotNull())
    return parsed_df.select(
        "file_path", when(is_valid, col("content")).alias("records")
    )


def parse_json_records(files_df: DataFrame) -> DataFrame:
    """Parse the valid JSON files into one typed row per object. Source dates are UTC epoch milliseconds."""
    raw_df = (
        _parse_json_files(files_df)
        .select("file_path", inline("records"))
        .selectExpr(
            "file_path",
            *(f"nullif({name}, '') AS {name}" for name in LEGACY_EXTRACT.names),
        )
    )
    epoch_days_sql = (
        f"floor({safe_cast_sql('published_date', NUMBER)} / {SECONDS_PER_DAY * 1000})"
    )
    return _cast_columns(
        raw_df, date_sql=f"date_from_unix_date(try_cast({epoch_days_sql} AS INT))"
    )


def find_unreadable_json_files(files_df: DataFrame) -> DataFrame:
    """Return the paths of JSON files that are truncated or are not an array of objects."""
    return (
        _parse_json_files(files_df).filter(col("records").isNull()).select("file_path")
    )


def parse_all_records(files_df: DataFrame) -> DataFrame:
    """Return the union of the parsed CSV and JSON records."""
    return parse_csv_records(files_df).unionByName(parse_json_records(files_df))


def parse_latest_snapshot(
    files_df: DataFrame, prefix: str = YOUTUBE_PREFIX
) -> DataFrame:
    """Parse the CSV snapshot whose name sorts last, adding a ``snapshot_name`` column.

    The snapshot is selected from file paths alone, so only its own files are read.
    """
    path = col("file_path")
    snapshot_name = when(path.contains("/"), substring_index(path, "/", 1)).otherwise(
        left(path, length(path) - len(".csv"))
    )
    latest_name = (
        files_df.filter(path.startswith(prefix) & path.endswith(".csv"))
        .agg(F.max(snapshot_name))
        .first()[0]
    )
    if latest_name is None:
        raise FileNotFoundError(f"The archive holds no CSV snapshot named {prefix}*")
    records_df = parse_csv_records(
        files_df.filter(path.startswith(latest_name) & (snapshot_name == latest_name))
    )
    return records_df.select(lit(latest_name).alias("snapshot_name"), "*")


def read_latest_snapshot(
    spark: SparkSession, folder: str, prefix: str = YOUTUBE_PREFIX
) -> DataFrame:
    """Apply ``parse_latest_snapshot`` to an archive on disk without listing the files of older snapshots."""
    name = posixpath.basename(latest_snapshot_path(spark, folder, prefix)).removesuffix(
        ".csv"
    )
    return parse_latest_snapshot(
        read_archive_files(spark, folder, f"{{{name},{name}.csv}}"), prefix
    )
