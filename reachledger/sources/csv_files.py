"""CSV I/O in the dialect spreadsheets and dashboards expect: header row, doubled quotes, quoted line breaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachledger.functions.text import safe_cast_sql
from reachledger.sources.filesystem import rename_part_files, replacing

_DIALECT = {"header": True, "escape": '"'}

# Multiline CSV files are not splittable across tasks, so cap the number of records per part file.
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}

# With a Unicode noncharacter as the null marker, an unquoted empty field reads as null and a quoted one as
# an empty string, so both round-trip. Each file's header is validated against the schema.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "nullValue": chr(0xFFFF),
    "enforceSchema": False,
}


def write_parts(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new folder as ``part-000000.csv``, ``part-000001.csv`` and so on, at every size.

    Sorted rows stay in order when the parts are read by name.
    """
    rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)
    rename_part_files(rows.sparkSession, path)


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an export using ``write_parts``. The previous one stays readable until the write completes."""
    with replacing(rows.sparkSession, path) as staging_path:
        write_parts(rows, staging_path, partition_by)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of part files sharing a header, with all columns as strings."""
    return spark.read.options(
        **_READ_OPTIONS, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an arbitrary CSV file, or a directory of part files sharing a header, resolving columns by name.

    Only the ``schema`` columns present in the header are returned. Values that fail to cast become null,
    and the record is retained.
    """
    raw_df = read_csv_text(spark, path)
    header = set(raw_df.columns)
    fields = [field for field in schema if field.name in header]
    return raw_df.selectExpr(
        *(
            f"{safe_cast_sql(field.name, field.dataType)} AS {field.name}"
            for field in fields
        )
    )


def read_export(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read an export written by ``write_csv``. Fail fast on malformed records, as they indicate corruption."""
    return spark.read.schema(schema).options(**_READ_OPTIONS, mode="FAILFAST").csv(path)
