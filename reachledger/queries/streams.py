"""Queries that run a streaming job over all available input and return the contents of its sink."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.sources.tables import stream_table
from reachledger.streaming import alerts, facts, matching, responses
from reachledger.workspace import new_temp_path


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw YouTube and TikTok rows and append each exactly once."""
    job_dir = new_temp_path(spark, "fact-append")
    youtube = stream_table(spark, data_dir, "youtube_raw")
    tiktok = stream_table(spark, data_dir, "tiktok_raw")
    facts.start_fact_append(youtube, tiktok, job_dir).awaitTermination()
    return facts.appended_facts(spark, job_dir)


def stream_platform_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming KPIs per platform and month."""
    job_dir = new_temp_path(spark, "platform-trend")
    facts.start_platform_trend(
        stream_table(spark, data_dir, "video_facts"), job_dir
    ).awaitTermination()
    return facts.platform_trend(spark, job_dir)


def stream_er_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for drops in monthly engagement rate."""
    job_dir = new_temp_path(spark, "er-alerts")
    alerts.start_er_alerts(
        stream_table(spark, data_dir, "video_facts"), job_dir
    ).awaitTermination()
    return alerts.open_alerts(spark, job_dir)


def stream_pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls and failures per endpoint and hour."""
    job_dir = new_temp_path(spark, "pull-health")
    responses.start_pull_health(
        stream_table(spark, data_dir, "api_responses"), job_dir
    ).awaitTermination()
    return responses.pull_health_table(spark, job_dir).read()


def stream_video_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the latest counts for each video."""
    job_dir = new_temp_path(spark, "video-counts")
    responses.start_video_counts(
        stream_table(spark, data_dir, "api_responses"), job_dir
    ).awaitTermination()
    return responses.video_counts_table(spark, job_dir).read()


def stream_listing_stats_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each listed video to statistics fetched within ten minutes after the listing."""
    job_dir = new_temp_path(spark, "listing-match")
    matching.start_listing_match(
        stream_table(spark, data_dir, "api_responses"), job_dir
    ).awaitTermination()
    return matching.match_table(spark, job_dir).read()
