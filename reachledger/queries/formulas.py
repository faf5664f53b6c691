"""Queries that return each per-video formula's inputs and result, for tracing dashboard values to their source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline

from reachledger.functions import dates, labels, metrics
from reachledger.functions.conditions import when_platform
from reachledger.functions.numeric import number
from reachledger.operators.responses import parse_usable_responses
from reachledger.rules import (
    DEFAULT_RULES,
    DOCUMENTED_RULES,
    TIKTOK,
    DEFAULT_STAGES,
    YOUTUBE,
)
from reachledger.schemas import NUMBER
from reachledger.sources.tables import read_facts, read_table


def _apply_formulas(rows: DataFrame, *inputs: str, **formulas: Column) -> DataFrame:
    input_columns = (
        number(name).alias(name) if rows.schema[name].dataType == NUMBER else name
        for name in inputs
    )
    return rows.select("video_id", *input_columns).withColumns(formulas)


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ISO 8601 duration in the usable statistics responses to seconds."""
    stats_df = parse_usable_responses(
        read_table(spark, data_dir, "api_responses"), "video_stats"
    )
    items_df = (
        stats_df.dropDuplicates(["response_id"])
        .select(inline("items"))
        .selectExpr("id AS video_id", "contentDetails.duration")
    )
    return _apply_formulas(
        items_df, "duration", duration_sec=dates.duration_seconds("duration")
    )


def publish_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date and reporting month from each raw YouTube row's publish timestamp."""
    date = dates.published_date()
    youtube_df = read_table(spark, data_dir, "youtube_raw")
    return _apply_formulas(
        youtube_df,
        "published_at",
        published_date=date,
        period_month=dates.period_month(date),
    )


def total_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each video's likes and comments, plus shares for TikTok."""
    engagements = when_platform(
        TIKTOK,
        metrics.total_engagements(with_shares=True),
        metrics.total_engagements(with_shares=False),
    )
    inputs = ("platform", "like_count", "comment_count", "share_count")
    return _apply_formulas(
        read_facts(spark, data_dir), *inputs, total_engagements=engagements
    )


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the sum of each video's likes and comments by its audience size."""
    inputs = ("like_count", "comment_count", "audience_size")
    return _apply_formulas(
        read_facts(spark, data_dir), *inputs, engagement_rate=metrics.engagement_rate()
    )


def reach_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's ratio of views to audience size using both the ingestion and backfill formulas."""
    return _apply_formulas(
        read_facts(spark, data_dir),
        "view_count",
        "audience_size",
        view_reach_ratio=metrics.reach_ratio(),
        fallback_reach_ratio=metrics.fallback_reach_ratio(),
    )


def watch_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's duration-weighted engagement rate."""
    facts_df = read_facts(spark, data_dir)
    return _apply_formulas(
        facts_df,
        "duration_sec",
        "engagement_rate",
        watch_time_index=metrics.watch_time_index(),
    )


def watch_time_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total watch time in seconds for each raw TikTok row."""
    inputs = ("duration_sec", "view_count", "watch_through_rate")
    tiktok_df = read_table(spark, data_dir, "tiktok_raw")
    return _apply_formulas(
        tiktok_df, *inputs, watch_time_total_sec=metrics.watch_time_total()
    )


def spend_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute modeled spend for each raw YouTube row from the rate card."""
    rate = metrics.youtube_rate()
    youtube_df = read_table(spark, data_dir, "youtube_raw")
    return _apply_formulas(
        youtube_df,
        "tier",
        "view_count",
        rate_usd=rate,
        modeled_spend_usd=metrics.spend_from_views(rate),
    )


def cost_per_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's cost per engagement."""
    inputs = ("modeled_spend_usd", "total_engagements")
    return _apply_formulas(
        read_facts(spark, data_dir),
        *inputs,
        cost_per_engagement=metrics.cost_per_engagement()
    )


def cost_per_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's cost per view."""
    facts_df = read_facts(spark, data_dir)
    return _apply_formulas(
        facts_df,
        "modeled_spend_usd",
        "view_count",
        cost_per_view=metrics.cost_per_view(),
    )


def share_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's shares per view for platforms that report shares."""
    facts_df = read_facts(spark, data_dir)
    return _apply_formulas(
        facts_df,
        "platform",
        "share_count",
        "view_count",
        share_rate=metrics.share_rate(),
    )


def assign_funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each video's content format to a funnel stage."""
    default_stage = when_platform(
        TIKTOK, DEFAULT_STAGES[TIKTOK], elsewhere=DEFAULT_STAGES[YOUTUBE]
    )
    facts_df = read_facts(spark, data_dir)
    return _apply_formulas(
        facts_df,
        "platform",
        "content_format",
        funnel_stage=labels.funnel_stage(default_stage),
    )


def benchmark_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each video's engagement and reach against its platform's benchmarks."""
    youtube = labels.benchmark_flags(DEFAULT_RULES.youtube)
    tiktok = labels.benchmark_flags(DEFAULT_RULES.tiktok)
    flags = {
        name: when_platform(TIKTOK, tiktok[name], elsewhere=youtube[name])
        for name in youtube
    }
    return _apply_formulas(
        read_facts(spark, data_dir),
        "platform",
        "engagement_rate",
        "view_reach_ratio",
        **flags
    )


def duration_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video to a duration bucket."""
    return _apply_formulas(
        read_facts(spark, data_dir),
        "duration_sec",
        duration_bucket=labels.duration_bucket(),
    )


def overall_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each video's overall performance under both the default and documented rules."""
    return _apply_formulas(
        read_facts(spark, data_dir),
        "er_flag",
        "reach_flag",
        overall_performance=labels.overall_performance(),
        documented_performance=labels.overall_performance(DOCUMENTED_RULES),
    )


def campaign_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video to a campaign phase based on its publish date."""
    return _apply_formulas(
        read_facts(spark, data_dir),
        "published_date",
        campaign_phase=labels.campaign_phase(),
    )
