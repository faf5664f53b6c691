"""Idempotent jobs that load stored tables. Each can be interrupted at any point and safely rerun."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import ArrayType, StructType

from reachledger.functions.fingerprint import fingerprint
from reachledger.operators import history
from reachledger.operators.extracts import in_snapshots
from reachledger.operators.keyed import attach
from reachledger.operators.measures import summarize
from reachledger.operators.normalize import conform_to_schema, normalize_youtube
from reachledger.plans.output import run_concurrently, write_counted
from reachledger.rules import DEFAULT_RULES, TIKTOK, YOUTUBE, Rules
from reachledger.schemas import COUNT, FACTS, TEXT, TIMESTAMP, layout, prepend_columns
from reachledger.sources import archive, fact_store
from reachledger.sources.stored_table import StoredTable
from reachledger.workspace import new_temp_path

log = logging.getLogger(__name__)

VIDEO_METRICS = layout(
    platform=TEXT,
    video_id=TEXT,
    first_seen_ts=TIMESTAMP,
    last_seen_ts=TIMESTAMP,
    view_count=COUNT,
    like_count=COUNT,
    comment_count=COUNT,
)
TIER_HISTORY = layout(
    platform=TEXT,
    creator_handle=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    tier=TEXT,
    snapshot_count=COUNT,
    snapshots=ArrayType(TIMESTAMP),
)


@dataclass(frozen=True)
class _StoreSpec:
    """Spec for a per-platform table that merges a snapshot's ``inputs`` columns into its stored rows by ``key``."""

    schema: StructType
    key: str
    inputs: tuple[str, ...]
    merge: Callable[[DataFrame, DataFrame], DataFrame]


def _merge_platform(
    platform: str, extracts: DataFrame, store_dir: str, store: _StoreSpec
) -> StoredTable:
    """Merge snapshots one at a time, writing only the keys present in each snapshot.

    Each commit is labelled with the snapshot's timestamp and a fingerprint of its rows, so a rerun skips
    snapshots that are already merged but reprocesses any with late-arriving or corrected rows.
    """
    spark, keys = extracts.sparkSession, (store.key,)
    table = StoredTable(
        spark, f"{store_dir}/{platform.lower()}", store.schema, keys, bucket_by=keys
    )
    merged_digests = dict(label.split("_", 1) for label in table.labels())
    source_df = extracts.select(
        "snapshot_ts",
        unix_micros("snapshot_ts").alias("instant"),
        store.key,
        *store.inputs,
    )
    source_digests = (
        source_df.groupBy("instant")
        .agg(fingerprint([store.key, *store.inputs]))
        .collect()
    )
    pending_digests = {
        ts: digest
        for ts, digest in sorted(source_digests)
        if merged_digests.get(str(ts)) != digest
    }
    if len(pending_digests) > 1:
        # Partition by snapshot in one pass to avoid scanning the full history for each snapshot.
        staging_path = new_temp_path(spark, "pending-snapshots")
        source_df.filter(in_snapshots(*pending_digests)).write.partitionBy(
            "instant"
        ).parquet(staging_path)
        source_df = spark.read.schema(source_df.schema).parquet(staging_path)
    for ts, digest in pending_digests.items():
        snapshot_df = source_df.filter(
            in_snapshots(ts) & (col("instant") == ts)
        ).withColumn("platform", lit(platform))
        table.add(
            store.merge(table.read_matching(snapshot_df), snapshot_df),
            label=f"{ts}_{digest}",
        )
    return table


def _merge_snapshots(
    youtube: DataFrame, tiktok: DataFrame, store_dir: str, store: _StoreSpec
) -> list[StoredTable]:
    extracts = {YOUTUBE: youtube, TIKTOK: tiktok}
    merge_tasks = {
        name: partial(_merge_platform, name, df, store_dir, store)
        for name, df in extracts.items()
    }
    return list(run_concurrently(youtube.sparkSession, merge_tasks).values())


def upsert_video_metrics(
    youtube: DataFrame, tiktok: DataFrame, store_dir: str
) -> DataFrame:
    """Upsert one current row per video and return all rows, including videos no longer in the extracts."""

    def read_with_latest_flag(table: StoredTable) -> DataFrame:
        latest_micros = max(
            (int(label.partition("_")[0]) for label in table.labels()), default=0
        )
        return table.read().withColumn(
            "in_newest_snapshot", unix_micros("last_seen_ts") == latest_micros
        )

    count_columns = ("view_count", "like_count", "comment_count")
    store = _StoreSpec(
        VIDEO_METRICS, "video_id", count_columns, history.merge_video_metrics
    )
    youtube_table, tiktok_table = _merge_snapshots(youtube, tiktok, store_dir, store)
    return read_with_latest_flag(youtube_table).unionByName(
        read_with_latest_flag(tiktok_table)
    )


def update_tier_history(
    youtube: DataFrame, tiktok: DataFrame, store_dir: str
) -> DataFrame:
    """Update each creator's tiers and their validity periods (SCD Type 2), and return the full history."""
    store = _StoreSpec(
        TIER_HISTORY, "creator_handle", ("tier",), history.merge_tier_history
    )
    youtube_table, tiktok_table = _merge_snapshots(youtube, tiktok, store_dir, store)
    return youtube_table.read().unionByName(tiktok_table.read()).drop("snapshots")


def report_unreadable_files(files: DataFrame, report_dir: str) -> int:
    """Write a report of the archive's unreadable JSON files to ``report_dir``, and return their count."""
    path = f"{report_dir}/unreadable_files"
    count = write_counted(archive.find_unreadable_json_files(files), path)
    if count:
        log.warning("%d archived files are unreadable; see %s", count, path)
    return count


def backfill_archive(
    files: DataFrame, store_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Incrementally load new archived files into a fact table, and return the full table.

    Each row records its source file and loads are atomic, so the table itself tracks which files are loaded.
    A file that produced no rows is retried on the next run, in case it has been repaired.
    """
    table = StoredTable(
        files.sparkSession, store_dir, prepend_columns(FACTS, file_path=TEXT)
    )
    new_files = files.join(
        table.read().select("file_path").distinct(), "file_path", "left_anti"
    )
    table.add(
        normalize_youtube(
            archive.parse_all_records(new_files), rules, keep=["file_path"]
        )
    )
    return table.read()


def store_facts_by_month(facts: DataFrame, store_dir: str) -> DataFrame:
    """Drop exact duplicates, overwrite the monthly partitions, and reconcile input and stored row counts."""
    fact_store.overwrite_partitions(conform_to_schema(facts).distinct(), store_dir)
    partition_keys = fact_store.PARTITION_COLUMNS
    input_counts_df = facts.groupBy(*partition_keys).agg(
        F.count("*").alias("input_rows")
    )
    stored_counts_df = summarize(
        fact_store.read_partitions(facts.sparkSession, store_dir),
        partition_keys,
        F.count("*").alias("stored_rows"),
        "total_views",
    )
    return attach(input_counts_df, stored_counts_df, partition_keys, match_nulls=True)
