"""Queries for video, tag and sound performance."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators import content
from reachledger.sources.tables import read_facts, read_table


def top_videos_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by total engagements for each campaign and platform."""
    return content.top_videos(read_facts(spark, data_dir))


def breakout_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos with at least five times their creator's median views."""
    return content.breakout_videos(read_facts(spark, data_dir))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and engagement by YouTube tag and snapshot."""
    return content.tag_performance(read_table(spark, data_dir, "youtube_raw"))


def sound_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TikTok watch time by sound type, duration bucket and snapshot."""
    return content.sound_watch_time(read_table(spark, data_dir, "tiktok_raw"))
