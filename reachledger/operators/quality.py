"""Data quality checks for raw snapshots and the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from reachledger.functions import metrics
from reachledger.functions.conditions import first_match, all_not_null
from reachledger.functions.dates import utc_date
from reachledger.functions.numeric import (
    number,
    null_to_zero,
    round_half_up,
    sum_excluding_max,
)
from reachledger.operators.keyed import attach_salted
from reachledger.operators.measures import summarize
from reachledger.rules import TIERS
from reachledger.workspace import work_table

CHECKED_COLUMNS = (
    "snapshot_ts",
    "video_id",
    "creator_handle",
    "published_date",
    "view_count",
    "like_count",
    "comment_count",
    "share_count",
    "tier",
    "engagement_rate",
    "watch_through_rate",
)
ACCEPTED = "ok"

# Ratios are supplied to four decimal places, so allow a rounding difference of one in the last digit.
_RATIO_TOLERANCE = 0.00015


def _fails(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def with_verdicts(extracts: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to one platform's raw rows: the first failed check, or ``ok``."""
    video_keys = ["snapshot_ts", "video_id"]
    key_counts = (
        extracts.filter(all_not_null("video_id"))
        .groupBy(*video_keys)
        .agg(count("*").alias("_copies"))
    )
    # Duplicates are normally rare. Materializing them gives Spark their size, so it can avoid shuffling wide raw rows.
    duplicate_keys = work_table(key_counts.filter(col("_copies") > 1))
    counts_valid = expr("view_count >= 0 AND like_count >= 0 AND comment_count >= 0")
    verdict = first_match(
        [
            (
                _fails((col("video_id") != "") & (col("creator_handle") != "")),
                "missing_id",
            ),
            (_fails(col("published_date") <= utc_date("snapshot_ts")), "bad_date"),
            (_fails(counts_valid) | (col("share_count") < 0), "bad_count"),
            (_fails(col("tier").isin(*TIERS)), "unknown_tier"),
            (
                _fails(number("engagement_rate") >= 0)
                | ~number("watch_through_rate").between(0, 1),
                "bad_rate",
            ),
            (all_not_null("_copies"), "repeated_video"),
        ],
        ACCEPTED,
    )
    return attach_salted(extracts, duplicate_keys, video_keys).select(
        *extracts.columns, verdict.alias("verdict")
    )


def tiktok_metric_audit(tiktok: DataFrame) -> DataFrame:
    """Return supplied TikTok metrics that are missing or differ from the values recomputed from the same row.

    A metric is only checked where all of its inputs are present.
    """

    def build_check(metric: str, recomputed: Column, tolerance: float) -> Column:
        return struct(
            lit(metric).alias("metric"),
            number(metric).alias("supplied"),
            recomputed.cast("double").alias("recomputed"),
            lit(tolerance).alias("slack"),
        )

    has_cost_inputs = number("modeled_spend_usd").isNotNull() & all_not_null(
        "total_engagements"
    )
    checks = array(
        build_check(
            "total_engagements", metrics.total_engagements(with_shares=True), 0.0
        ),
        build_check("watch_time_total_sec", metrics.watch_time_total(), 1.0),
        build_check(
            "view_follower_ratio",
            when(
                all_not_null("view_count", "follower_count"),
                metrics.reach_ratio("follower_count"),
            ),
            _RATIO_TOLERANCE,
        ),
        build_check(
            "cost_per_engagement",
            when(has_cost_inputs, metrics.cost_per_engagement()),
            _RATIO_TOLERANCE,
        ),
    )
    difference = round_half_up(F.abs(col("supplied") - col("recomputed")), 9)
    return (
        tiktok.select("snapshot_ts", "video_id", inline(checks))
        .filter(all_not_null("recomputed") & _fails(difference <= col("slack")))
        .drop("slack")
    )


def duplicate_videos(facts: DataFrame) -> DataFrame:
    """Return videos duplicated in the fact table, with their overcounted views and spend.

    Candidates are found by shuffling only a hash per row; exact aggregates are then computed for those alone.
    """
    videos = facts.filter(all_not_null("video_id")).withColumn(
        "video", xxhash64("platform", "video_id")
    )
    candidate_hashes = work_table(
        videos.groupBy("video").count().filter(col("count") > 1).select("video")
    )
    return summarize(
        attach_salted(videos, candidate_hashes, ["video"], "left_semi"),
        ["platform", "video_id"],
        "row_count",
        count_distinct("campaign").alias("campaign_count"),
        null_to_zero(F.sum("view_count") - F.max("view_count")).alias("excess_views"),
        null_to_zero(sum_excluding_max("modeled_spend_usd", 2)).alias("excess_spend"),
    ).filter(col("row_count") > 1)
