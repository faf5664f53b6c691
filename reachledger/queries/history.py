"""Queries that track video and creator changes across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators import history
from reachledger.operators.extracts import newest_snapshots, union_platforms
from reachledger.plans import stores
from reachledger.sources.tables import read_extracts
from reachledger.workspace import new_temp_path


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos that were added, removed or changed between each platform's two latest snapshots."""
    latest_snapshot_dfs = (
        newest_snapshots(extracts_df, 2)
        for extracts_df in read_extracts(spark, data_dir)
    )
    return history.snapshot_changes(union_platforms(*latest_snapshot_dfs))


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view growth between snapshots."""
    return history.view_growth(union_platforms(*read_extracts(spark, data_dir)))


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creators whose rule-based recommendation changed between consecutive snapshots."""
    return history.recommendation_changes(
        union_platforms(*read_extracts(spark, data_dir))
    )


def upsert_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into a stored table of current video metrics and return it."""
    return stores.upsert_video_metrics(
        *read_extracts(spark, data_dir), new_temp_path(spark, "video-metrics")
    )


def creator_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all snapshots to the creator tier history table and return it."""
    return stores.update_tier_history(
        *read_extracts(spark, data_dir), new_temp_path(spark, "tier-history")
    )
