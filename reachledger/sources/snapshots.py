"""Timestamped full snapshots in a raw data directory, where the latest supersedes all others.

Each snapshot stores a fingerprint of its rows, which makes writes idempotent: landing the same rows again is
a no-op, while an extract with late-arriving rows or corrections is rewritten in full and swapped in.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, element_at, split, unix_seconds
from pyspark.sql.types import StructType

from reachledger.functions.fingerprint import fingerprint
from reachledger.sources import filesystem
from reachledger.sources.csv_files import read_csv, read_export, write_parts

log = logging.getLogger(__name__)

# A snapshot name is the platform prefix followed by a UTC timestamp.
YOUTUBE_PREFIX = "youtube_raw_"
TIKTOK_PREFIX = "tiktok_synthetic_"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

_FINGERPRINT = "_FINGERPRINT"


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in UTC for use in path names. Naive datetimes are treated as UTC."""
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).strftime(
        TIMESTAMP_FORMAT
    )


def latest_snapshot_path(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the path of the CSV snapshot (file or directory) whose name sorts last, ignoring modification times."""
    entries = [
        name for name in filesystem.list_names(spark, folder) if name.startswith(prefix)
    ]
    for entry in sorted(
        entries, key=lambda name: name.removesuffix(".csv"), reverse=True
    ):
        if filesystem.contains_file(spark, f"{folder}/{entry}", ".csv"):
            return f"{folder}/{entry}"
    raise FileNotFoundError(f"No CSV snapshot named {prefix}* in {folder}")


def read_latest_snapshot(
    spark: SparkSession, folder: str, prefix: str, schema: StructType
) -> DataFrame:
    """Read a platform's latest snapshot without opening older ones."""
    return read_csv(spark, latest_snapshot_path(spark, folder, prefix), schema)


def _read_published_fingerprint(spark: SparkSession, snapshot_path: str) -> str | None:
    path = f"{snapshot_path}/{_FINGERPRINT}"
    return filesystem.read_text(spark, path) if filesystem.exists(spark, path) else None


def _publish(
    spark: SparkSession, staging_path: str, snapshot_path: str, content_fingerprint: str
) -> None:
    filesystem.write_text(spark, staging_path, _FINGERPRINT, content_fingerprint)
    if filesystem.exists(spark, snapshot_path):
        log.warning("Replacing %s, whose extract has changed", snapshot_path)
    filesystem.replace_directory(spark, staging_path, snapshot_path)


def write_snapshot(
    rows: DataFrame, folder: str, prefix: str, taken_at: datetime
) -> str | None:
    """Publish one extract and return its path, or None if it has no rows.

    An empty snapshot would supersede the last valid one, so it is never published.
    """
    spark = rows.sparkSession
    fingerprint_col = fingerprint(rows.columns).alias("content")
    snapshot_path = f"{folder}/{prefix}{format_timestamp(taken_at)}"
    published_fingerprint = _read_published_fingerprint(spark, snapshot_path)
    if (
        published_fingerprint
        and published_fingerprint == rows.agg(fingerprint_col).first()[0]
    ):
        return snapshot_path
    with filesystem.staged(spark, folder) as staging_path:
        observation = Observation()
        write_parts(
            rows.observe(observation, count("*").alias("rows"), fingerprint_col),
            staging_path,
        )
        if not observation.get.get("rows"):
            return None
        _publish(spark, staging_path, snapshot_path, observation.get["content"])
    return snapshot_path


def write_snapshots(extracts_df: DataFrame, folder: str, prefix: str) -> list[str]:
    """Publish one snapshot per distinct second of ``snapshot_ts`` in a single write and return all their paths."""
    spark = extracts_df.sparkSession
    df = extracts_df.withColumn("second", unix_seconds("snapshot_ts")).drop(
        "snapshot_ts"
    )
    fingerprints = dict(
        sorted(
            df.groupBy("second").agg(fingerprint(df.drop("second").columns)).collect()
        )
    )
    paths = {
        ts: f"{folder}/{prefix}{format_timestamp(datetime.fromtimestamp(ts, UTC))}"
        for ts in fingerprints
    }
    pending = [
        ts
        for ts, path in paths.items()
        if _read_published_fingerprint(spark, path) != fingerprints[ts]
    ]
    if pending:
        with filesystem.staged(spark, folder) as staging_path:
            write_parts(
                df.filter(col("second").isin(pending)),
                staging_path,
                partition_by=["second"],
            )
            for ts in pending:
                _publish(
                    spark, f"{staging_path}/second={ts}", paths[ts], fingerprints[ts]
                )
    return list(paths.values())


def read_snapshots(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read published snapshots into one DataFrame with a ``snapshot_name`` column."""
    snapshot_name = element_at(split("_metadata.file_path", "/"), -2)
    return read_export(spark, paths, schema).withColumn("snapshot_name", snapshot_name)
