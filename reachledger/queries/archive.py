"""Queries over archived extracts in the legacy schema.

These queries read the archive as a table. For files on disk, ``archive.read_archive_files`` returns the same table,
and ``archive.read_latest_snapshot`` selects the latest snapshot from the directory listing.
"""

from pyspark.sql import DataFrame, SparkSession

from reachledger.plans.stores import backfill_archive, report_unreadable_files
from reachledger.sources import archive
from reachledger.sources.tables import read_table
from reachledger.workspace import new_temp_path


def read_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archived CSV files into typed records."""
    return archive.parse_csv_records(read_table(spark, data_dir, "legacy_files"))


def read_legacy_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archived JSON files into typed records and report unreadable files."""
    files_df = read_table(spark, data_dir, "legacy_files")
    report_unreadable_files(files_df, new_temp_path(spark, "unreadable-files"))
    return archive.parse_json_records(files_df)


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the latest archived snapshot, determined by file name order."""
    return archive.parse_latest_snapshot(read_table(spark, data_dir, "legacy_files"))


def backfill_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored fact table from the full archive and return it."""
    return backfill_archive(
        read_table(spark, data_dir, "legacy_files"),
        new_temp_path(spark, "archived-facts"),
    )
