"""Build the modeled tables: the creator scorecard and the monthly platform summary."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from reachledger.functions.conditions import first_match, when_platform, all_not_null
from reachledger.functions.labels import rule_recommendation
from reachledger.functions.numeric import (
    mean,
    null_to_zero,
    pooled_mean,
    round_sum_half_up,
    partial_mean_aggs,
    total,
)
from reachledger.operators.measures import summarize
from reachledger.rules import DEFAULT_RULES, TIKTOK, Rules

SCORECARD_KEYS = ("creator_handle", "platform", "tier", "campaign")


def _volume_aggregates() -> list[Column]:
    return [
        null_to_zero(F.sum("view_count")).alias("total_views"),
        null_to_zero(F.sum("total_engagements")).alias("total_engagements"),
    ]


def _aggregate_by_creator(
    facts: DataFrame, *extra_aggs: Column, spend_places: int | None = 5
) -> DataFrame:
    return summarize(
        facts,
        SCORECARD_KEYS,
        "audience_size",
        count("video_id").alias("total_videos"),
        *_volume_aggregates(),
        "avg_er",
        mean("view_reach_ratio", 5).alias("avg_reach_ratio"),
        null_to_zero(total("modeled_spend_usd", spend_places)).alias("total_spend"),
        mean("cost_per_engagement", 5).alias("avg_cpe"),
        mean("watch_time_index", 5).alias("avg_wti"),
        "pct_strong_er",
        *extra_aggs,
    )


def creator_rollup(facts: DataFrame, spend_places: int | None = 5) -> DataFrame:
    """Aggregate totals and means by creator, platform, tier and campaign, excluding rows with a null key.

    Pass ``spend_places=None`` to leave spend unrounded for budget calculations that re-aggregate it.
    """
    return _aggregate_by_creator(
        facts.filter(all_not_null(*SCORECARD_KEYS)), spend_places=spend_places
    )


def performance_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Score a rollup row's engagement, reach and watch time against benchmarks, with a bonus for low cost.

    Each of the three components is capped so that one outlier metric cannot dominate. The score is null if
    any of them is null; an unknown cost gets half the bonus.
    """
    scoring = rules.scoring

    def score_metric(metric: str, benchmark: Column | float, weight: float) -> Column:
        benchmark_ratio = col(metric) / benchmark
        return (
            when(benchmark_ratio > scoring.cap, scoring.cap).otherwise(benchmark_ratio)
            * weight
        )

    tiktok_reach_benchmark = (
        rules.tiktok.good_reach if scoring.platform_reach else rules.youtube.good_reach
    )
    er_benchmark = when_platform(
        TIKTOK, rules.tiktok.good_er, elsewhere=rules.youtube.good_er
    )
    reach_benchmark = when_platform(
        TIKTOK, tiktok_reach_benchmark, elsewhere=rules.youtube.good_reach
    )
    avg_cpe = col("avg_cpe")
    score = (
        score_metric("avg_er", er_benchmark, scoring.er_weight)
        + score_metric("avg_reach_ratio", reach_benchmark, scoring.reach_weight)
        + score_metric("avg_wti", scoring.good_watch_time_index, scoring.watch_weight)
        + when(avg_cpe > 0, scoring.cost_weight / (avg_cpe + 1)).otherwise(
            scoring.cost_weight / 2
        )
    )
    return round_sum_half_up(score, 1)


def score_recommendation(
    score_column: str = "performance_score", rules: Rules = DEFAULT_RULES
) -> Column:
    """Map a score column to Scale, Optimize or Cut. A null score maps to Cut."""
    score = col(score_column)
    scoring = rules.scoring
    cases = [
        (score >= scoring.scale_from, "Scale"),
        (score >= scoring.optimize_from, "Optimize"),
    ]
    return first_match(cases, "Cut")


def with_scores(rollup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``performance_score`` and ``recommendation`` to a creator rollup."""
    scored = rollup.withColumn("performance_score", performance_score(rules))
    return scored.withColumn("recommendation", score_recommendation(rules=rules))


def build_scorecard(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the creator scorecard with scores and recommendations. Sort by ``score_order`` to rank it."""
    return with_scores(creator_rollup(facts), rules)


def score_order() -> list[Column | str]:
    """Return the scorecard sort order: score descending, nulls last, ties broken by key."""
    return [desc("performance_score"), *SCORECARD_KEYS]


def reach_benchmark_effect(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each score with the score recomputed using the platform-specific reach benchmark."""
    corrected_rules = replace(
        rules, scoring=replace(rules.scoring, platform_reach=True)
    )
    return (
        build_scorecard(facts, rules)
        .withColumn("corrected_score", performance_score(corrected_rules))
        .select(
            *SCORECARD_KEYS, "performance_score", "recommendation", "corrected_score"
        )
        .withColumn(
            "corrected_recommendation", score_recommendation("corrected_score", rules)
        )
        .withColumn("changed", col("recommendation") != col("corrected_recommendation"))
    )


def recommendation_disagreement(
    facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return scorecard rows whose score-based recommendation differs from the dashboard's benchmark rule.

    The rule evaluates a creator across campaigns, so its means are pooled from the per-campaign rows,
    which avoids a second pass over the facts.
    """
    creator_keys = ("creator_handle", "platform", "tier")
    rollup = _aggregate_by_creator(
        facts.filter(all_not_null(*creator_keys)),
        *partial_mean_aggs("engagement_rate"),
        *partial_mean_aggs("view_reach_ratio"),
    )
    creator_window = Window.partitionBy(*creator_keys)
    pooled = with_scores(rollup, rules).withColumns(
        {
            "overall_er": pooled_mean("engagement_rate", over=creator_window),
            "overall_reach": pooled_mean("view_reach_ratio", over=creator_window),
        }
    )
    return pooled.select(
        *SCORECARD_KEYS,
        "performance_score",
        col("recommendation").alias("score_recommendation"),
        rule_recommendation(col("overall_er"), col("overall_reach"), rules).alias(
            "rule_recommendation"
        ),
    ).filter("campaign IS NOT NULL AND score_recommendation != rule_recommendation")


def platform_summary(facts: DataFrame) -> DataFrame:
    """Aggregate volume, engagement and spend by platform and month. Videos are not deduplicated."""
    keys = ("platform", "period_month")
    return summarize(
        facts.filter(all_not_null(*keys)),
        keys,
        *_volume_aggregates(),
        mean("engagement_rate", 4).alias("avg_er"),
        null_to_zero(total("modeled_spend_usd", 4)).alias("total_spend"),
        count("video_id").alias("video_count"),
        "creator_count",
    )
