"""Engagement lift across campaign phases and posting patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    try_divide,
    unix_date,
    when,
)

from reachledger.functions import labels
from reachledger.functions.conditions import first_match, when_platform, all_not_null
from reachledger.functions.numeric import (
    mean,
    number,
    null_to_zero,
    pooled_mean,
    partial_mean_aggs,
)
from reachledger.operators.measures import summarize
from reachledger.rules import DEFAULT_RULES, PLATFORMS, TIKTOK, YOUTUBE, Rules


def creator_phase_lift(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each creator's engagement rate per phase and its ratio to their pre-campaign rate."""
    phases = {
        "pre_er": labels.PRE_CAMPAIGN,
        "mid_er": labels.MID_CAMPAIGN,
        "late_er": labels.LATE_CAMPAIGN,
    }
    phase = labels.campaign_phase(rules)
    return (
        facts.filter(all_not_null("creator_handle", "published_date"))
        .withColumns(
            {
                name: when(phase == label, col("engagement_rate"))
                for name, label in phases.items()
            }
        )
        .groupBy("creator_handle", "platform")
        .agg(*(mean(name).alias(name) for name in phases))
        .withColumn("mid_ratio", try_divide("mid_er", "pre_er"))
        .withColumn("late_ratio", try_divide("late_er", "pre_er"))
    )


def playbook_phases(facts: DataFrame, playbooks: DataFrame) -> DataFrame:
    """Build the phase report for each campaign, using the dates and benchmarks in its playbook.

    Videos are labeled Unplanned if their campaign has no playbook, and Outside if not within its date range.
    """
    has_playbook = all_not_null("start_date")
    within_dates = col("published_date").between(col("start_date"), col("end_date"))
    phase = first_match(
        [
            (within_dates, labels.assign_phase(col("mid_date"), col("late_date"))),
            (has_playbook, "Outside"),
        ],
        "Unplanned",
    )
    er_threshold = when_platform(
        YOUTUBE, col("youtube_good_er"), elsewhere=col("tiktok_good_er")
    )
    strong_flag = first_match(
        [(number("engagement_rate") >= er_threshold, 1), (has_playbook, 0)]
    )
    return summarize(
        facts.join(playbooks.drop("brand"), "campaign", "left"),
        ["campaign", "platform", phase.alias("campaign_phase")],
        "video_count",
        "total_views",
        "avg_er",
        "avg_reach_ratio",
        F.sum(strong_flag).alias("strong_rows"),
    )


def cross_platform_sequencing(facts: DataFrame, within_days: int = 7) -> DataFrame:
    """Compare engagement of posts in a YouTube-then-TikTok sequence with that of solo posts, per campaign.

    A sequence is a creator's YouTube post followed by their TikTok post for the same campaign 1 to
    ``within_days`` days later. Posts are aggregated per day and matched with range windows, which avoids
    a self-join.
    """
    daily = summarize(
        facts.filter(
            all_not_null("campaign", "creator_handle", "published_date")
            & col("platform").isin(*PLATFORMS)
        ),
        [
            "campaign",
            "creator_handle",
            "platform",
            unix_date("published_date").alias("day"),
        ],
        "row_count",
        *partial_mean_aggs("engagement_rate"),
    )
    day_window = Window.partitionBy("campaign", "creator_handle").orderBy("day")
    tiktok_after = bool_or(col("platform") == TIKTOK).over(
        day_window.rangeBetween(1, within_days)
    )
    youtube_before = bool_or(col("platform") == YOUTUBE).over(
        day_window.rangeBetween(-within_days, -1)
    )
    cohorts = {"sequenced": col("in_sequence"), "solo": ~col("in_sequence")}
    return (
        daily.withColumn(
            "in_sequence",
            coalesce(when_platform(YOUTUBE, tiktok_after, youtube_before), lit(False)),
        )
        .groupBy("campaign", "platform")
        .agg(
            *(
                null_to_zero(F.sum(when(cond, col("row_count")))).alias(f"{name}_rows")
                for name, cond in cohorts.items()
            ),
            *(
                pooled_mean("engagement_rate", where=cond).alias(f"{name}_er")
                for name, cond in cohorts.items()
            ),
        )
        .withColumn("er_ratio", try_divide("sequenced_er", "solo_er"))
    )
