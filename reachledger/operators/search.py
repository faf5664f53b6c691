"""Relate creator content to brand interest, using branded search as the consideration signal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.numeric import total
from reachledger.rules import DEFAULT_RULES, Rules


def weekly_index(search: DataFrame) -> DataFrame:
    """Return the latest non-null search index per brand and week. Weeks without one are omitted, not zero-filled."""
    return (
        search.filter(all_not_null("search_index"))
        .groupBy("brand", "week_start")
        .agg(max_by("search_index", "fetched_at").alias("search_index"))
    )


def search_change(
    campaign_windows: DataFrame, search: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compare a brand's mean index from a campaign's ``start_date`` to ``end_date`` with the preceding baseline."""
    week = col("week_start")
    start = col("start_date")
    baseline_index = when(
        week.between(start - baseline_days, start - 1), col("search_index")
    )
    campaign_index = when(week.between(start, col("end_date")), col("search_index"))
    # Divide integer products once, so that floating-point error cannot push an exact ratio below the goal.
    lift = try_divide(
        F.sum(campaign_index) * count(baseline_index),
        F.sum(baseline_index) * count(campaign_index),
    )
    return (
        campaign_windows.join(weekly_index(search), "brand", "left")
        .groupBy("campaign", "brand")
        .agg(
            avg(baseline_index).alias("baseline_index"),
            avg(campaign_index).alias("campaign_index"),
            lift.alias("lift_ratio"),
        )
    )


def branded_search_lift(
    playbooks: DataFrame,
    search: DataFrame,
    facts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each campaign met the search lift goal, with the views and spend in its date range."""
    campaign_totals = (
        facts.join(playbooks.drop("brand"), "campaign")
        .filter("published_date BETWEEN start_date AND end_date")
        .groupBy("campaign")
        .agg(
            F.sum("view_count").alias("window_views"),
            total("modeled_spend_usd").alias("window_spend"),
        )
    )
    return (
        search_change(playbooks, search)
        .withColumn("goal_met", col("lift_ratio") >= rules.search_lift_goal)
        .join(campaign_totals, "campaign", "left")
        .fillna(0, ["window_views", "window_spend"])
    )


def _varies(column: str) -> Column:
    """Check whether a column has more than one distinct value in a group."""
    return F.min(column) < F.max(column)


def search_lag_correlation(
    facts: DataFrame, search: DataFrame, max_lag_weeks: int = 4
) -> DataFrame:
    """Compute the correlation between each brand's weekly search index and its lagged weekly post count.

    The result is a directional signal, not a causal claim. It is null for under three weeks or a constant series.
    """
    lags = explode(sequence(lit(0), lit(max_lag_weeks)))
    lagged = (
        weekly_index(search)
        .withColumn("lag_weeks", lags)
        .withColumn("posting_week", expr("date_sub(week_start, 7 * lag_weeks)"))
    )
    week_keys = ["brand", "posting_week"]
    # Explode weeks into days so that posts can be equi-joined, whichever weekday a week starts on.
    days = explode(sequence("posting_week", date_add("posting_week", 6)))
    post_counts = (
        facts.join(
            lagged.select(*week_keys).distinct().withColumn("published_date", days),
            ["brand", "published_date"],
        )
        .groupBy(*week_keys)
        .agg(count_distinct("platform", "video_id").alias("posts"))
    )
    pearson = covar_pop("search_index", "posts") / (
        stddev_pop("search_index") * stddev_pop("posts")
    )
    is_defined = (count("*") >= 3) & _varies("search_index") & _varies("posts")
    return (
        lagged.join(post_counts, week_keys, "left")
        .fillna({"posts": 0})
        .groupBy("brand", "lag_weeks")
        .agg(
            count("*").alias("week_count"),
            when(is_defined, pearson).alias("correlation"),
        )
    )
