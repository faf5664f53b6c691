"""Queries that build, validate and store the fact table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators import normalize, quality
from reachledger.operators.extracts import newest_snapshots
from reachledger.plans import model, quarantine, stores
from reachledger.plans.ingest import land_both_platforms
from reachledger.plans.refresh import refresh
from reachledger.sources.tables import read_extracts, read_facts, read_table
from reachledger.workspace import new_temp_path


def normalize_youtube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize YouTube rows from all snapshots to the fact schema."""
    return normalize.normalize_youtube(
        read_table(spark, data_dir, "youtube_raw"), keep=["snapshot_ts"]
    )


def normalize_tiktok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize TikTok rows from all snapshots to the fact schema."""
    return normalize.normalize_tiktok(
        read_table(spark, data_dir, "tiktok_raw"), keep=["snapshot_ts"]
    )


def analytics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from each platform's latest snapshot."""
    return normalize.build_facts(*map(newest_snapshots, read_extracts(spark, data_dir)))


def campaign_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest extracts as snapshots, run the modelling job on them and return its scorecard."""
    work_dir = new_temp_path(spark, "campaign-model")
    land_both_platforms(*read_extracts(spark, data_dir), f"{work_dir}/raw")
    model.build_model(spark, f"{work_dir}/raw", f"{work_dir}/model")
    return model.read_scorecard(spark, f"{work_dir}/model")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the row count of each output table."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("creator_roster", "api_responses", "tiktok_raw")
    )
    return refresh(*input_dfs, new_temp_path(spark, "refresh"), datetime.now(UTC))


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and count rows by snapshot and validation result."""
    return quarantine.validate_snapshots(
        *read_extracts(spark, data_dir), new_temp_path(spark, "validated")
    )


def tiktok_metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find TikTok source metrics that are missing or differ from their recomputed values."""
    return quality.tiktok_metric_audit(read_table(spark, data_dir, "tiktok_raw"))


def duplicate_video_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate videos in the fact table."""
    return quality.duplicate_videos(read_facts(spark, data_dir))


def store_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by platform and month, and reconcile each partition against its input."""
    return stores.store_facts_by_month(
        read_facts(spark, data_dir), new_temp_path(spark, "monthly-facts")
    )
