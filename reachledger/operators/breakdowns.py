"""Additional breakdowns of the fact table for the dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    grouping_id,
    lit,
    sequence,
    when,
)

from reachledger.functions import labels, metrics
from reachledger.functions.conditions import when_platform, all_not_null
from reachledger.functions.numeric import (
    mean,
    number,
    partial_sum_aggs,
    percentage,
    pooled_mean,
    merge_partial_sums,
    partial_mean_aggs,
)
from reachledger.operators.measures import merge_summaries, summarize
from reachledger.rules import DEFAULT_RULES, DOCUMENTED_RULES, TIKTOK, Rules

CUBE_FILTERS = ("campaign", "platform", "tier", "funnel_stage")


def performance_label_mix(
    facts: DataFrame, rules: Rules = DOCUMENTED_RULES
) -> DataFrame:
    """Break down row counts and spend by overall performance label for each campaign and platform."""
    label = labels.overall_performance(rules).alias("overall_performance")
    total_rows = F.sum("row_count").over(Window.partitionBy("campaign", "platform"))
    return summarize(
        facts, ["campaign", "platform", label], "row_count", "total_spend"
    ).select(
        "campaign",
        "platform",
        "overall_performance",
        "row_count",
        percentage(col("row_count"), total_rows).alias("pct_of_rows"),
        "total_spend",
    )


def comparable_engagement(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the supplied engagement rate with one excluding shares (only TikTok reports them), per platform and tier."""
    is_complete = (col("audience_size") > 0) & all_not_null(
        "like_count", "comment_count"
    )
    comparable_facts = facts.filter(
        is_complete & number("engagement_rate").isNotNull()
    ).withColumn("comparable_rate", metrics.engagement_rate())
    strong_threshold = when_platform(
        TIKTOK, rules.tiktok.good_er, elsewhere=rules.youtube.good_er
    )
    return summarize(
        comparable_facts,
        ["platform", "tier"],
        "row_count",
        mean("engagement_rate").alias("supplied_er"),
        mean("comparable_rate").alias("comparable_er"),
        count_if(col("engagement_rate") >= strong_threshold).alias("strong_supplied"),
        count_if(col("comparable_rate") >= strong_threshold).alias("strong_comparable"),
    )


def _aggregate_cube(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.cube(*CUBE_FILTERS).agg(
        grouping_id().cast("int").alias("rollup_level"), *aggregates
    )


def _cube_video_counts(facts: DataFrame) -> DataFrame:
    """Compute exact distinct video counts without expanding every video into all sixteen grouping sets.

    Nearly every video occurs under a single filter combination, so it can be pre-aggregated into an additive
    count. Only videos that span several combinations keep their ID for the distinct count.
    """
    distinct_videos = (
        facts.filter(all_not_null("video_id"))
        .select(*CUBE_FILTERS, "video_id")
        .distinct()
    )
    in_multiple_groups = count("*").over(Window.partitionBy("video_id")) > 1
    partial_counts = (
        distinct_videos.select(
            *CUBE_FILTERS, when(in_multiple_groups, col("video_id")).alias("shared")
        )
        .groupBy(*CUBE_FILTERS, "shared")
        .agg(count_if(col("shared").isNull()).alias("unshared"))
    )
    return _aggregate_cube(
        partial_counts,
        (F.sum("unshared") + count_distinct("shared")).alias("video_count"),
    )


def _cube_creator_counts(facts: DataFrame) -> DataFrame:
    """Compute exact distinct creator counts.

    Rows are reduced to at most one per creator and cube cell, then repartitioned by creator. The rows expanded
    for the sixteen grouping sets are deduplicated and counted within each partition, so they are never shuffled.
    """
    distinct_creators = (
        facts.filter(all_not_null("creator_handle"))
        .select(*CUBE_FILTERS, "creator_handle")
        .distinct()
    )
    grouping_columns = {
        name: when(getbit("rollup_level", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_FILTERS))
    }
    return (
        distinct_creators.repartition("creator_handle")
        .withColumn(
            "rollup_level", explode(sequence(lit(0), lit(2 ** len(CUBE_FILTERS) - 1)))
        )
        .withColumns(grouping_columns)
        .groupBy("rollup_level", *CUBE_FILTERS)
        .agg(count_distinct("creator_handle").alias("creator_count"))
    )


def dashboard_cube(facts: DataFrame) -> DataFrame:
    """Precompute KPIs for every combination of dashboard filters, since distinct counts are not additive.

    ``rollup_level`` has a bit set for each filter that is not applied, which distinguishes subtotals from real nulls.
    """
    partial_aggregates = summarize(
        facts,
        CUBE_FILTERS,
        "total_views",
        "total_engagements",
        *partial_sum_aggs("modeled_spend_usd"),
        *partial_mean_aggs("engagement_rate"),
    )
    kpi_aggs = {
        "total_views": F.sum("total_views"),
        "total_engagements": F.sum("total_engagements"),
        "total_spend": merge_partial_sums("modeled_spend_usd", 2),
        "avg_er": F.round(pooled_mean("engagement_rate"), 5),
    }
    return merge_summaries(
        ["rollup_level", *CUBE_FILTERS],
        _cube_creator_counts(facts),
        _cube_video_counts(facts),
        _aggregate_cube(
            partial_aggregates, *(expr.alias(name) for name, expr in kpi_aggs.items())
        ),
    ).fillna(0, ["creator_count", "video_count"])
