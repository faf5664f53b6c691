"""KPIs and summary tables for the executive readout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from reachledger.functions.numeric import (
    MILLION,
    mean,
    null_to_zero,
    round_half_up,
    total,
)
from reachledger.operators.ordering import Order, with_sort_position_single_partition
from reachledger.operators.scorecard import SCORECARD_KEYS, score_order
from reachledger.operators.shared_totals import Facts, summarize_facts
from reachledger.operators.views import FORMAT_KEYS, format_order
from reachledger.rules import PLATFORMS, TIKTOK, YOUTUBE
from reachledger.schemas import TEXT, layout
from reachledger.workspace import create_small_df

_HEADLINE_MEASURES = ("total_views", "total_engagements", "spend")
_FORMAT_MEASURES = ("avg_er", "avg_cpe", "pct_strong_er")


def _headline_totals() -> list[Column]:
    views = null_to_zero("total_views")
    return [
        views.alias("total_views"),
        F.round(views / MILLION, 1).alias("views_millions"),
        null_to_zero("total_engagements").alias("total_engagements"),
        null_to_zero(F.round("spend")).alias("total_spend"),
    ]


def platform_kpis(facts: Facts) -> DataFrame:
    """Compute headline KPIs for YouTube and TikTok. A platform with no videos still gets a row."""
    count_measures = ["creator_count", "video_count"]
    kpis = summarize_facts(
        facts, ["platform"], *count_measures, *_HEADLINE_MEASURES, "mean_er", "avg_cpe"
    )
    platforms = create_small_df(
        kpis.sparkSession, [(name,) for name in PLATFORMS], layout(platform=TEXT)
    )
    avg_er_pct = round_half_up(col("mean_er") * 100, 2).alias("avg_er_pct")
    return (
        platforms.join(
            kpis.filter(col("platform").isin(*PLATFORMS)), "platform", "left"
        )
        .fillna(0, count_measures)
        .select("platform", *count_measures, *_headline_totals(), avg_er_pct, "avg_cpe")
    )


def program_totals(facts: Facts) -> DataFrame:
    """Aggregate the whole program into a single row of totals.

    ``blended_cpe`` is total spend divided by total engagements, so unlike ``avg_cpe`` it weights large videos more.
    """
    blended_cpe = null_to_zero(
        round_half_up(try_divide("spend", "total_engagements"), 4)
    )
    return summarize_facts(facts, [], *_HEADLINE_MEASURES).select(
        *_headline_totals(), blended_cpe.alias("blended_cpe")
    )


def program_numbers(facts: Facts) -> DataFrame:
    """Union the per-platform KPIs with the combined totals for the first page of the readout."""
    platforms = platform_kpis(facts).withColumnRenamed("platform", "platform_scope")
    combined = program_totals(facts).withColumn("platform_scope", lit("Combined"))
    return platforms.unionByName(combined, allowMissingColumns=True).select(
        "platform_scope",
        "creator_count",
        "video_count",
        "total_views",
        "views_millions",
        "total_engagements",
        "avg_er_pct",
        "total_spend",
        "avg_cpe",
        "blended_cpe",
    )


def _select_top_rows(
    df: DataFrame, order: Order, limit: int, *columns: str
) -> DataFrame:
    return with_sort_position_single_partition(
        df.orderBy(*order).limit(limit), order
    ).select("sort_position", *columns)


def top_performers(scorecard: DataFrame, limit: int = 3) -> DataFrame:
    """Return the highest-scoring scorecard rows with a Scale recommendation."""
    output_columns = (
        *SCORECARD_KEYS,
        "avg_er",
        "avg_reach_ratio",
        "avg_cpe",
        "performance_score",
    )
    return _select_top_rows(
        scorecard.filter(col("recommendation") == "Scale"),
        score_order(),
        limit,
        *output_columns
    )


def format_results(facts: Facts) -> DataFrame:
    """Compute only the format view measures that ``top_formats`` needs, in one pass instead of two."""
    return summarize_facts(facts, FORMAT_KEYS, *_FORMAT_MEASURES)


def top_formats(formats: DataFrame, limit: int = 5) -> DataFrame:
    """Return the format view or ``format_results`` rows with the highest mean engagement rate."""
    return _select_top_rows(
        formats, format_order(), limit, *FORMAT_KEYS, *_FORMAT_MEASURES
    )


def tier_comparison(tiers: DataFrame, platform: str = TIKTOK) -> DataFrame:
    """Filter the tier view to one platform to compare cost efficiency across creator tiers."""
    return tiers.filter(col("platform") == platform).select(
        "tier", "avg_er", "avg_reach_ratio", "avg_cpe", "views_per_dollar"
    )


def funnel_distribution(stages: DataFrame) -> DataFrame:
    """Select video counts, views and engagement rate per stage and platform from the funnel view."""
    return stages.select(
        "funnel_stage", "platform", "video_count", "total_views", "avg_er"
    )


def budget_reallocation(scorecard: DataFrame) -> DataFrame:
    """Count the Scale and Cut scorecard rows and sum the spend that the cuts would free up."""
    recommendation = col("recommendation")
    return scorecard.withColumn(
        "freed", when(recommendation == "Cut", col("total_spend"))
    ).agg(
        count_if(recommendation == "Scale").alias("scale_count"),
        count_if(recommendation == "Cut").alias("cut_count"),
        null_to_zero(total("freed", 2)).alias("cut_spend"),
    )


def cpe_gap(scorecard: DataFrame) -> DataFrame:
    """Compute the ratio of YouTube to TikTok mean cost per engagement, weighting scorecard rows equally."""
    cpe_by_platform = scorecard.select(
        *(
            when(col("platform") == name, col("avg_cpe")).alias(name)
            for name in PLATFORMS
        )
    )
    return cpe_by_platform.agg(
        mean(YOUTUBE, 4).alias("youtube_creator_cpe"),
        mean(TIKTOK, 4).alias("tiktok_creator_cpe"),
        round_half_up(try_divide(mean(YOUTUBE), mean(TIKTOK)), 1).alias("cpe_gap"),
    )
