"""Approximate aggregations using fixed-size sketches: one pass, with shuffle size independent of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    grouping,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from reachledger.functions.numeric import number, null_to_zero
from reachledger.functions.text import parse_tags
from reachledger.operators.measures import summarize

BENCHMARK_METRICS = ("engagement_rate", "view_reach_ratio", "cost_per_engagement")
PERCENTILES = (25, 50, 75, 90)

# 2**14 retained hashes give a standard error of 0.8%.
_LOG_SKETCH_SIZE = 14


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """Compute a row count and mergeable creator and video sketches per platform and month.

    Theta sketches depend only on the set of values, so duplicates and partitioning do not affect the estimates.
    """
    return summarize(
        facts,
        ["platform", "period_month"],
        "row_count",
        theta_sketch_agg("creator_handle", _LOG_SKETCH_SIZE).alias("creators"),
        theta_sketch_agg("video_id", _LOG_SKETCH_SIZE).alias("videos"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct creators and videos per month, per platform and in total by merging ``monthly_sketches``."""

    def estimate_distinct(sketch_column: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_column, _LOG_SKETCH_SIZE))

    aggs = [
        null_to_zero(F.sum("row_count")).alias("row_count"),
        estimate_distinct("creators").alias("creator_estimate"),
        estimate_distinct("videos").alias("video_estimate"),
    ]
    month_keys = ["platform", "period_month"]
    grain = when(grouping("period_month") == 1, "platform").otherwise("month")
    return (
        sketches.groupingSets([month_keys, ["platform"]], *month_keys)
        .agg(grain.alias("grain"), *aggs)
        .unionByName(
            sketches.agg(lit("total").alias("grain"), *aggs), allowMissingColumns=True
        )
        .select("grain", *month_keys, "row_count", "creator_estimate", "video_estimate")
    )


def benchmark_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate engagement, reach and cost quantiles per platform and tier as internal benchmarks."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(number(metric)).alias("value_count"),
            percentile_approx(
                number(metric), probabilities, round(1 / rank_error)
            ).alias("quantiles"),
        )
        for metric in BENCHMARK_METRICS
    ]
    return (
        facts.groupBy("platform", "tier")
        .agg(array(*summaries).alias("summaries"))
        .select("platform", "tier", inline("summaries"))
        .filter(col("value_count") > 0)
        .withColumns(
            {
                f"p{percentile}": get("quantiles", i)
                for i, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("quantiles")
    )


def frequent_tags(youtube: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return tags with at least ``min_share`` of all tag occurrences in each snapshot, with approximate counts.

    The count error is below ``min_share / 10`` of all occurrences. The threshold is lowered by that amount,
    so there are no false negatives, and every returned tag has a share of at least ``0.8 * min_share``.
    """
    tolerance = min_share / 10
    top_k = int(1 / (min_share - 2 * tolerance)) + 1
    max_items_tracked = int(4 / tolerance)
    return (
        youtube.select("snapshot_ts", explode(parse_tags()).alias("tag"))
        .groupBy("snapshot_ts")
        .agg(
            expr(f"approx_top_k(tag, {top_k}, {max_items_tracked}) AS top"),
            count("*").alias("total_uses"),
        )
        .select("snapshot_ts", inline("top").alias("tag", "use_estimate"), "total_uses")
        .filter(col("use_estimate") >= col("total_uses") * (min_share - tolerance))
    )
