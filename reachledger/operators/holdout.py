"""Incrementality tests: pause a holdout group of creators and measure the effect on branded search."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    lit,
    sha2,
    sqrt,
    stddev_samp,
    struct,
    to_json,
    when,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.student import t_critical
from reachledger.operators.keyed import attach, top_per_key
from reachledger.workspace import work_table

HOLDOUT, ACTIVE = "holdout", "active"
BASELINE_DAYS = 28

_COUNTS = ("test_count", "paused_count", "active_count")


def assign_arms(roster: DataFrame, seed: int = 42, num_holdouts: int = 2) -> DataFrame:
    """Randomly hold out ``num_holdouts`` creators in every campaign that would still have an active one.

    Creators are ranked by a hash of the seed, campaign and handle. All are equally likely to be selected,
    and the assignment is independent of row order, duplicates and other campaigns.
    """
    creators = (
        roster.filter(all_not_null("campaign", "creator_handle"))
        .select("campaign", "creator_handle")
        .distinct()
    )
    sampling_hash = sha2(
        to_json(struct(lit(seed).alias("seed"), "campaign", "creator_handle")), 256
    )
    sampled = (
        top_per_key(
            creators.withColumn("lot", sampling_hash),
            ["campaign"],
            ["lot"],
            num_holdouts,
            "draw",
        )
        .groupBy("campaign")
        .agg(collect_list("creator_handle").alias("drawn"))
    )
    campaigns = (
        creators.groupBy("campaign")
        .agg(count("*").alias("campaign_creators"))
        .join(sampled, "campaign")
    )
    is_holdout = (col("campaign_creators") > num_holdouts) & array_contains(
        "drawn", col("creator_handle")
    )
    return attach(creators, campaigns, ["campaign"], "inner").select(
        "campaign",
        "creator_handle",
        "campaign_creators",
        when(is_holdout, HOLDOUT).otherwise(ACTIVE).alias("arm"),
    )


def build_tests_and_arms(
    assignment: DataFrame, playbooks: DataFrame, first_day: date, last_day: date
) -> tuple[DataFrame, DataFrame]:
    """Convert a stored assignment and its ``seed`` to tests and arms, with one test per campaign with a playbook."""
    campaign_seeds = assignment.groupBy("campaign").agg(
        F.max("seed").alias("draw_seed")
    )
    tests = campaign_seeds.join(
        playbooks.select("campaign", "brand"), "campaign"
    ).withColumns(
        {
            "test_id": col("campaign"),
            "first_day": lit(first_day),
            "last_day": lit(last_day),
        }
    )
    return tests, assignment.selectExpr("campaign AS test_id", "creator_handle", "arm")


def weekly_searches(volumes: DataFrame) -> DataFrame:
    """Return the latest valid search volume per brand, creator and week, breaking ties by highest volume."""
    valid_volumes = volumes.filter(
        all_not_null("creator_handle") & (col("searches") >= 0)
    )
    latest_searches = F.max(struct("fetched_at", "searches"))["searches"]
    return valid_volumes.groupBy("brand", "creator_handle", "week_start").agg(
        latest_searches.alias("searches")
    )


def pause_effects(tests: DataFrame, arms: DataFrame, volumes: DataFrame) -> DataFrame:
    """Compute each test's log ratio of search growth in the active arm to that in the holdout arm.

    Growth compares mean weekly searches during the pause with those in the ``BASELINE_DAYS`` before it. Creators
    who are listed in both arms, or lack data in either period, are excluded. A test needs searches in both arms
    and both periods.
    """
    assigned = arms.filter(
        all_not_null("creator_handle") & col("arm").isin(HOLDOUT, ACTIVE)
    )
    members = assigned.groupBy("test_id", "creator_handle").agg(
        F.min("arm").alias("arm"), F.max("arm").alias("other")
    )
    design = (
        when(all_not_null("draw_seed"), "randomized")
        .otherwise("observational")
        .alias("design")
    )
    test_metadata = tests.select("test_id", design, "brand", "first_day", "last_day")
    members = attach(members.filter("arm = other"), test_metadata, ["test_id"], "inner")

    week = col("week_start")
    first_day = col("first_day")
    periods = {
        "before": week.between(first_day - BASELINE_DAYS, first_day - 1),
        "during": week.between(first_day, col("last_day")),
    }
    test_keys = ["test_id", "design", "brand"]
    creator_means = (
        attach(members, weekly_searches(volumes), ["brand", "creator_handle"], "inner")
        .filter(periods["before"] | periods["during"])
        .groupBy(*test_keys, "creator_handle", "arm")
        .agg(
            *(
                avg(when(in_period, col("searches"))).alias(name)
                for name, in_period in periods.items()
            )
        )
        .filter(all_not_null(*periods))
    )
    sum_exprs = {
        f"{arm}_{period}": F.sum(when(col("arm") == arm, col(period)))
        for arm in (HOLDOUT, ACTIVE)
        for period in periods
    }
    test_totals = creator_means.groupBy(*test_keys).agg(
        count_if(col("arm") == HOLDOUT).alias("paused_count"),
        count_if(col("arm") == ACTIVE).alias("active_count"),
        *(expr.alias(name) for name, expr in sum_exprs.items()),
    )
    effect = "ln((active_during / active_before) / (holdout_during / holdout_before)) AS effect"
    valid_tests = test_totals.filter(" AND ".join(f"{name} > 0" for name in sum_exprs))
    return valid_tests.selectExpr(*test_keys, "paused_count", "active_count", effect)


def _pooled_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _COUNTS),
        avg("effect").alias("effect"),
        stddev_samp("effect").alias("spread"),
        count("*").alias("values"),
    ]


def incremental_search_lift(
    tests: DataFrame, arms: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Estimate the ratio of active to holdout growth in branded search, with a 95% t confidence interval.

    Randomized and observational tests are pooled separately. Each brand's row averages its tests. The null-brand row
    averages the brands, because tests of one brand are not independent. An interval needs at least two values.
    """
    effects = pause_effects(tests, arms, volumes).withColumn("test_count", lit(1))
    by_brand = work_table(effects.groupBy("design", "brand").agg(*_pooled_aggregates()))
    pooled = by_brand.unionByName(
        by_brand.groupBy("design").agg(*_pooled_aggregates()), allowMissingColumns=True
    )
    effect = col("effect")
    margin = t_critical(col("values") - 1) * col("spread") / sqrt("values")
    log_ratios = {
        "lift_ratio": effect,
        "lift_low": effect - margin,
        "lift_high": effect + margin,
    }
    return pooled.select(
        "design",
        "brand",
        *_COUNTS,
        *(exp(expr).alias(name) for name, expr in log_ratios.items()),
    )
