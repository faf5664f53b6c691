"""Engagement trends over time.

Window functions run on rows pre-aggregated by day, week or month, so window partition size is bounded by
the date range regardless of how often a creator posts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, try_divide, unix_date

from reachledger.functions.conditions import all_not_null
from reachledger.functions.dates import week_start
from reachledger.functions.labels import DECLINE_SHARE
from reachledger.functions.numeric import falls_below, pooled_mean, partial_mean_aggs
from reachledger.operators.measures import summarize
from reachledger.operators.shared_totals import Facts, summarize_facts
from reachledger.schemas import CREATOR


def creator_months(facts: Facts) -> DataFrame:
    """Aggregate row count and mean engagement rate by creator, platform and month."""
    return summarize_facts(
        facts, [*CREATOR, "period_month"], "row_count", "mean_er"
    ).withColumnRenamed("mean_er", "period_er")


def with_prior_month(monthly_df: DataFrame) -> DataFrame:
    """Add each creator's previous active month and its rate. Gaps are not filled, so it may be years earlier."""
    creator_window = Window.partitionBy(*CREATOR).orderBy("period_month")
    return monthly_df.withColumns(
        {
            "prior_month": lag("period_month").over(creator_window),
            "prior_er": lag("period_er").over(creator_window),
        }
    )


def creator_monthly_trend(facts: Facts) -> DataFrame:
    """Return each creator's monthly engagement rate along with the rate of their previous active month."""
    return with_prior_month(creator_months(facts))


def weekly_platform_trend(facts: DataFrame) -> DataFrame:
    """Aggregate metrics by platform and week, and add the ratio of views to the previous calendar week."""
    weekly_df = summarize(
        facts.filter(all_not_null("published_date")),
        ["platform", week_start().alias("week_start")],
        "active_creators",
        "video_count",
        "total_views",
        "avg_er",
    )
    prior_week_window = (
        Window.partitionBy("platform")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_df.withColumn(
        "views_ratio",
        try_divide("total_views", F.max("total_views").over(prior_week_window)),
    )


def rolling_creator_engagement(facts: DataFrame, days: int = 28) -> DataFrame:
    """Compare engagement over the trailing ``days`` days with the preceding ``days``, per creator and posting day.

    This flags a drop of more than 20% without waiting for the month to end.
    """
    keys = [*CREATOR, "published_date"]
    daily_df = summarize(
        facts.filter(all_not_null("creator_handle", "published_date")),
        keys,
        "row_count",
        *partial_mean_aggs("engagement_rate"),
    )
    window = Window.partitionBy(*CREATOR).orderBy("day_number")
    recent_window = window.rangeBetween(1 - days, 0)
    prior_window = window.rangeBetween(1 - 2 * days, -days)
    rolling_df = daily_df.withColumn("day_number", unix_date("published_date")).select(
        *keys,
        F.sum("row_count").over(recent_window).alias("recent_rows"),
        pooled_mean("engagement_rate", over=recent_window).alias("recent_er"),
        pooled_mean("engagement_rate", over=prior_window).alias("earlier_er"),
    )
    is_declining = falls_below(col("recent_er"), DECLINE_SHARE, col("earlier_er"))
    return rolling_df.withColumn("declining", coalesce(is_declining, lit(False)))
