"""Ingestion queries over the creator roster, landed API responses and derived extracts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators import extracts, pull
from reachledger.operators import responses as api
from reachledger.plans import ingest
from reachledger.plans.quarantine import quarantine_responses
from reachledger.sources.tables import read_table
from reachledger.workspace import new_temp_path, work_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _load_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return pull.look_up_channels(
        read_table(spark, data_dir, "creator_roster"), _read_responses(spark, data_dir)
    )


def flatten_channel_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first channel result for each search term."""
    return api.channel_search_hits(_read_responses(spark, data_dir))


def flatten_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's name and its subscriber, view and video counts."""
    return api.channel_stats(_read_responses(spark, data_dir))


def flatten_video_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid listing response into one row per listed video."""
    return api.listed_videos(_read_responses(spark, data_dir))


def flatten_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest counts, duration in seconds and tags."""
    return api.video_stats(_read_responses(spark, data_dir))


def recent_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recent videos per channel."""
    return api.recent_videos(_read_responses(spark, data_dir))


def resolve_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster entries that resolve to a channel, with the channel's subscriber count."""
    return pull.resolved_channels(_load_channels(spark, data_dir))


def skipped_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster entries skipped by the pull, with the reason for each."""
    return pull.skipped_creators(
        _load_channels(spark, data_dir), recent_videos(spark, data_dir)
    )


def classify_video_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed video by content format."""
    return pull.classify_listed_videos(_read_responses(spark, data_dir))


def assemble_youtube_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw YouTube extract without writing a snapshot."""
    channels = work_table(_load_channels(spark, data_dir))
    return pull.assemble_extract(
        channels, pull.channel_videos(_read_responses(spark, data_dir))
    )


def youtube_pull_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the YouTube pull and return the written snapshot."""
    roster = read_table(spark, data_dir, "creator_roster")
    responses = _read_responses(spark, data_dir)
    return ingest.pull_youtube(
        roster, responses, new_temp_path(spark, "raw"), datetime.now(UTC)
    ).videos


def tiktok_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every TikTok extract as a snapshot and profile the written files by tier."""
    return ingest.land_tiktok(
        read_table(spark, data_dir, "tiktok_raw"), new_temp_path(spark, "raw")
    )


def quarantine_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed or malformed responses and flag those with a successful retry."""
    return quarantine_responses(
        _read_responses(spark, data_dir), new_temp_path(spark, "responses")
    )


def youtube_creator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average views and engagement rate per creator in each YouTube snapshot."""
    return extracts.creator_profile(
        read_table(spark, data_dir, "youtube_raw"), per=["snapshot_ts"]
    )


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average engagement, reach and cost per tier in each TikTok snapshot."""
    return extracts.tier_profile(
        read_table(spark, data_dir, "tiktok_raw"), per=["snapshot_ts"]
    )
