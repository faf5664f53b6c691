"""Shared aggregates that keep measure definitions consistent across reports."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from reachledger.functions.numeric import mean, percentage, total

# Means are unweighted means of per-video ratios, not ratios of sums.
_MEASURES: dict[str, Callable[[], Column]] = {
    "row_count": lambda: count("*"),
    "video_count": lambda: count_distinct("video_id"),
    "creator_count": lambda: count_distinct("creator_handle"),
    "active_creators": lambda: count_distinct("creator_handle"),
    "audience_size": lambda: F.max("audience_size"),
    "total_views": lambda: F.sum("view_count"),
    "total_engagements": lambda: F.sum("total_engagements"),
    "total_spend": lambda: total("modeled_spend_usd", 2),
    "avg_er": lambda: mean("engagement_rate", 5),
    "avg_reach_ratio": lambda: mean("view_reach_ratio", 4),
    "avg_cpe": lambda: mean("cost_per_engagement", 4),
    "avg_wti": lambda: mean("watch_time_index", 3),
    "pct_strong_er": lambda: percentage(
        count_if(col("er_flag") == "Strong"), count("*")
    ),
    # Unrounded, for labels and ratios.
    "spend": lambda: total("modeled_spend_usd"),
    "mean_er": lambda: mean("engagement_rate"),
    "mean_reach_ratio": lambda: mean("view_reach_ratio"),
    "mean_cpe": lambda: mean("cost_per_engagement"),
}


def _aggregate_measures(
    facts: DataFrame, keys: Sequence[str | Column], measures: Sequence[str | Column]
) -> DataFrame:
    aggregates = (
        _MEASURES[measure]().alias(measure) if isinstance(measure, str) else measure
        for measure in measures
    )
    return facts.groupBy(*keys).agg(*aggregates)


def merge_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine summaries that have the same keys and different measures. Unlike a join, this matches null keys."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def summarize(
    facts: DataFrame, keys: Sequence[str | Column], *measures: str | Column
) -> DataFrame:
    """Group by ``keys``, including nulls, and compute ``measures``, given as shared measure names or expressions.

    Counting distinct videos shuffles a row per video, and Spark attaches the partial sums of all other measures
    to each, unless creators are counted as well. Counting videos in a separate aggregation halves that shuffle.
    """
    names = [measure if isinstance(measure, str) else None for measure in measures]
    if (
        "video_count" not in names
        or len(names) == 1
        or {"creator_count", "active_creators"}.intersection(names)
    ):
        return _aggregate_measures(facts, keys, measures)
    video_count_index = names.index("video_count")
    summary = _aggregate_measures(
        facts, keys, measures[:video_count_index] + measures[video_count_index + 1 :]
    )
    columns = summary.columns
    columns.insert(len(keys) + video_count_index, "video_count")
    return merge_summaries(
        columns[: len(keys)], summary, _aggregate_measures(facts, keys, ["video_count"])
    ).select(*columns)
