"""Forecast each creator's engagement rate for an upcoming period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    when,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.numeric import (
    is_finite,
    mean,
    number,
    pooled_mean,
    partial_mean_aggs,
)
from reachledger.operators.keyed import attach
from reachledger.workspace import materialize


def forecast_engagement(
    facts: DataFrame,
    start_date: date = date(2025, 4, 1),
    end_date: date = date(2025, 6, 30),
    prior_weight: float = 1.0,
) -> DataFrame:
    """Compute ``forecast_er`` per creator and platform, using only videos published before ``start_date``.

    The forecast shrinks the creator's mean towards the mean of peers on the same platform and in the same size class.
    The peer mean counts as ``prior_weight`` additional videos, so shorter histories get more shrinkage.
    ``actual_er`` is the observed rate through ``end_date``, if available, and ``baseline_er`` is the platform mean.
    """
    published_date = col("published_date")
    rate = col("engagement_rate")
    is_history = published_date < lit(start_date)
    valid_facts = facts.filter(
        all_not_null("creator_handle")
        & (published_date <= lit(end_date))
        & number("engagement_rate").isNotNull()
    )
    creator_stats = materialize(
        valid_facts.withColumns(
            {
                "earlier": when(is_history & is_finite("engagement_rate"), rate),
                "later": when(~is_history, rate),
            }
        )
        .groupBy("creator_handle", "platform")
        .agg(
            count_if(is_history).alias("history_rows"),
            mean("later").alias("actual_er"),
            mean("earlier").alias("own_er"),
            *partial_mean_aggs("earlier"),
            floor(log2(F.max(when(is_history, col("audience_size"))))).alias(
                "size_class"
            ),
        )
        .filter(col("history_rows") > 0)
    )
    peer_means = creator_stats.groupBy("platform", "size_class").agg(
        avg("own_er").alias("peer_er")
    )
    platform_means = creator_stats.groupBy("platform").agg(
        pooled_mean("earlier").alias("baseline_er")
    )
    creator_weight = col("earlier_count") / (col("earlier_count") + prior_weight)
    smoothed_er = col("own_er") * creator_weight + col("peer_er") * (1 - creator_weight)
    return attach(
        creator_stats,
        peer_means.join(platform_means, "platform"),
        ["platform", "size_class"],
        match_nulls=True,
    ).select(
        "creator_handle",
        "platform",
        "history_rows",
        "actual_er",
        F.round(greatest(coalesce(smoothed_er, "peer_er"), lit(0.0)), 8).alias(
            "forecast_er"
        ),
        "baseline_er",
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the baseline over rows that have an ``actual_er``."""
    return forecasts.selectExpr(
        "count(actual_er) AS checked_creators",
        "avg(abs(forecast_er - actual_er)) AS forecast_error",
        "avg(abs(baseline_er - actual_er)) AS baseline_error",
    )
