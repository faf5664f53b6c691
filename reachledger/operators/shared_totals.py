"""Pre-aggregated subtotals of the fact table from which all summary views roll up.

One pass aggregates the measures at a few grains. Exact distinct video counts also require shuffling a row per
video, which a second pass does once, carrying only the dimensions. It keeps just the duplicated ids; unique ids
are covered by the additive counts from the first pass.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    spark_partition_id,
    when,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.labels import campaign_phase
from reachledger.functions.numeric import (
    partial_sum_aggs,
    percentage,
    pooled_mean,
    merge_partial_sums,
    partial_mean_aggs,
)
from reachledger.operators.keyed import skewed_key_predicate
from reachledger.operators.measures import summarize
from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.workspace import work_table

_DIMENSIONS = (
    "platform",
    "tier",
    "period_month",
    "content_format",
    "funnel_stage",
    "campaign_phase",
)
_GRAINS = {
    "labels": _DIMENSIONS,
    "creators": ("platform", "tier", "creator_handle"),
    "creator_months": ("platform", "period_month", "creator_handle"),
}
_KEYS = (*_DIMENSIONS, "creator_handle")
_RATES = (
    "engagement_rate",
    "view_reach_ratio",
    "cost_per_engagement",
    "watch_time_index",
)

# The creator-month grain has nearly one row per video, so it stores only the measures that the alerts need.
_MONTHLY_MEASURES = {"row_count", "mean_er", "avg_er"}
_NON_MONTHLY_COLUMNS = (
    "video_id",
    "er_flag",
    "audience_size",
    "view_count",
    "total_engagements",
    "modeled_spend_usd",
)

# The ``summarize`` measures, expressed as aggregations over subtotals.
_ROLLUP_MEASURES: dict[str, Callable[[], Column]] = {
    "row_count": lambda: F.sum("row_count"),
    "video_count": lambda: F.sum("counted_videos") + count_distinct("repeated_id"),
    "creator_count": lambda: count_distinct("creator_handle"),
    "active_creators": lambda: count_distinct("creator_handle"),
    "audience_size": lambda: F.max("audience_size"),
    "total_views": lambda: F.sum("total_views"),
    "total_engagements": lambda: F.sum("total_engagements"),
    "total_spend": lambda: merge_partial_sums("modeled_spend_usd", 2),
    "avg_er": lambda: F.round(pooled_mean("engagement_rate"), 5),
    "avg_reach_ratio": lambda: F.round(pooled_mean("view_reach_ratio"), 4),
    "avg_cpe": lambda: F.round(pooled_mean("cost_per_engagement"), 4),
    "avg_wti": lambda: F.round(pooled_mean("watch_time_index"), 3),
    "pct_strong_er": lambda: percentage(F.sum("strong_rows"), F.sum("row_count")),
    "spend": lambda: merge_partial_sums("modeled_spend_usd"),
    "mean_er": lambda: pooled_mean("engagement_rate"),
    "mean_reach_ratio": lambda: pooled_mean("view_reach_ratio"),
    "mean_cpe": lambda: pooled_mean("cost_per_engagement"),
}


@dataclass(frozen=True)
class SharedTotals:
    """Fact rows and their materialized subtotals, each tagged with its ``grain``."""

    rows: DataFrame
    cells: DataFrame
    grains: Sequence[str]

    def coarsest_grain(self, keys: Sequence[str]) -> str | None:
        """Return the first grain that contains all of ``keys``, or None if there is none."""
        return next(
            (grain for grain in self.grains if set(keys) <= set(_GRAINS[grain])), None
        )


Facts = DataFrame | SharedTotals


def _aggregate_by_grain(facts: DataFrame, grains: Sequence[str]) -> DataFrame:
    def keep_for_grains(column: str, target_grains: Iterable[str]) -> Column:
        return when(col("grain").isin(*target_grains), col(column))

    key_exprs = {
        key: keep_for_grains(key, (grain for grain in grains if key in _GRAINS[grain]))
        for key in _KEYS
    }
    value_exprs = {
        name: keep_for_grains(name, ["labels", "creators"])
        for name in (*_NON_MONTHLY_COLUMNS, *_RATES[1:])
    }
    return summarize(
        facts.withColumn("grain", explode(lit(list(grains)))).withColumns(
            key_exprs | value_exprs
        ),
        ["grain", *_KEYS],
        "row_count",
        "audience_size",
        "total_views",
        "total_engagements",
        count("video_id").alias("counted_videos"),
        count_if(col("er_flag") == "Strong").alias("strong_rows"),
        *partial_sum_aggs("modeled_spend_usd"),
        *(agg for name in _RATES for agg in partial_mean_aggs(name)),
    )


def _duplicate_count_corrections(facts: DataFrame) -> DataFrame:
    """Return the dimensions of each duplicated video's rows, with a count of -1 to offset them in the subtotals.

    A skewed id is already known to be duplicated, so it is salted to avoid sending all its rows to one task.
    """
    videos = facts.filter(all_not_null("video_id")).select(
        *_KEYS, col("video_id").alias("repeated_id")
    )
    is_skewed = skewed_key_predicate(videos, ["repeated_id"])
    salt = when(lit(False) if is_skewed is None else is_skewed, spark_partition_id())
    return (
        videos.withColumn("salt", salt)
        .withColumn(
            "occurrences", count("*").over(Window.partitionBy("repeated_id", "salt"))
        )
        .filter("occurrences > 1 OR salt IS NOT NULL")
        .select(
            lit("repeats").alias("grain"),
            *_KEYS,
            "repeated_id",
            lit(-1).alias("counted_videos"),
        )
    )


def build_shared_totals(
    facts: DataFrame, rules: Rules = DEFAULT_RULES, *, creator_months: bool = True
) -> SharedTotals:
    """Compute and materialize the subtotals. Only the alerts and the monthly trend need ``creator_months``."""
    with_phase = facts.withColumn("campaign_phase", campaign_phase(rules))
    grains = [grain for grain in _GRAINS if creator_months or grain != "creator_months"]
    subtotals = _aggregate_by_grain(with_phase, grains).unionByName(
        _duplicate_count_corrections(with_phase), allowMissingColumns=True
    )
    return SharedTotals(facts, work_table(subtotals), grains)


def summarize_facts(
    facts: Facts, keys: Sequence[str], *measures: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate named ``summarize`` measures from either the fact table or ``build_shared_totals`` output.

    ``keys`` may include ``campaign_phase``. For shared totals, the phase follows the rules they were built with.
    """
    if isinstance(facts, DataFrame):
        with_phase = (
            facts.withColumn("campaign_phase", campaign_phase(rules))
            if "campaign_phase" in keys
            else facts
        )
        return summarize(with_phase, keys, *measures)
    grain = facts.coarsest_grain(keys)
    needs_creator_count = "creator_count" in measures or "active_creators" in measures
    creator_grain = (
        facts.coarsest_grain([*keys, "creator_handle"])
        if needs_creator_count
        else grain
    )
    if not creator_grain or (
        grain == "creator_months" and not _MONTHLY_MEASURES.issuperset(measures)
    ):
        raise ValueError(f"Shared totals cannot give {measures} by {keys}")
    subtotals = facts.cells.filter(
        col("grain").isin([grain, "repeats"] if "video_count" in measures else [grain])
    )
    if creator_grain != grain:
        creators = facts.cells.filter(col("grain") == creator_grain).select(
            *keys, "creator_handle"
        )
        subtotals = subtotals.unionByName(creators, allowMissingColumns=True)
    return subtotals.groupBy(*keys).agg(
        *(_ROLLUP_MEASURES[name]().alias(name) for name in measures)
    )
