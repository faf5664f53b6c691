"""Test double-precision results against exact rational arithmetic, including rounding ties."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, lit

from reachledger.functions import metrics, numeric
from reachledger.schemas import COUNT, NUMBER, layout
from reachledger.workspace import create_small_df
from tests.support import make_facts_df, values

GROUPED = layout(key=COUNT, x=NUMBER)


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(magnitude if value >= 0 else -magnitude, 10**places))


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (2.675, 2.68),
        (0.125, 0.13),
        (1.005, 1.01),
        (-1.005, -1.01),
        (1.00499999999, 1.0),
    ],
)
def test_ties_round_away_from_zero(spark, value, expected):
    assert (
        spark.range(1).select(numeric.round_half_up(lit(value), 2)).first()[0]
        == expected
    )


def test_rounding_does_not_return_negative_zero(spark):
    assert (
        str(spark.range(1).select(numeric.round_half_up(lit(-0.001), 2)).first()[0])
        == "0.0"
    )


def test_quotient_rounding_at_and_near_ties(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(20_000):
        factor = rng.randrange(1, 10 ** rng.randrange(1, 5))
        cents = factor * (2 * rng.randrange(10 ** rng.randrange(1, 7)) + 1)
        cases.append(
            (cents * rng.choice([1, -1]), 200 * factor + rng.choice([0, 0, 1, -1]))
        )
    facts = make_facts_df(
        spark,
        [{"modeled_spend_usd": c / 100, "total_engagements": n} for c, n in cases],
    )
    costs = values(facts.withColumn("cost", metrics.cost_per_engagement()), "cost")
    assert costs == [
        round_half_away_from_zero(Fraction(cents, 100 * count), 4)
        for cents, count in cases
    ]


def test_product_rounding_at_and_near_ties(spark):
    rng = random.Random(2)
    cases = [
        (
            rng.randrange(20_000),
            rng.randrange(10**6),
            250 * rng.randrange(10**8) + rng.randrange(2),
        )
        for _ in range(20_000)
    ]
    facts = make_facts_df(
        spark,
        [
            {"duration_sec": s, "engagement_rate": r / 1e5, "view_count": v}
            for s, r, v in cases
        ],
    )
    metrics_df = facts.select(
        metrics.watch_time_index().alias("index"),
        metrics.spend_from_views(lit(38.54)).alias("spend"),
    )
    assert values(metrics_df) == [
        (
            round_half_away_from_zero(Fraction(seconds * rate, 6 * 10**5), 4),
            round_half_away_from_zero(Fraction(views * 3854, 10**5), 2),
        )
        for seconds, rate, views in cases
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-(10**12), 10**12), min_size=1, max_size=8),
        min_size=10,
        max_size=40,
    )
)
def test_sums_and_means_match_exact_fractions(spark, groups):
    df = create_small_df(
        spark,
        [(key, x / 1e5) for key, group in enumerate(groups) for x in group],
        GROUPED,
    )
    summary = df.groupBy("key").agg(
        numeric.total("x", 4).alias("total"),
        numeric.mean("x", 5).alias("mean"),
        numeric.mean("x").alias("raw"),
    )
    exact_stats = [(Fraction(sum(group), 10**5), len(group)) for group in groups]
    assert values(summary.orderBy("key"), "total", "mean", "raw") == [
        (
            round_half_away_from_zero(total, 4),
            round_half_away_from_zero(total / count, 5),
            float(total / count),
        )
        for total, count in exact_stats
    ]


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_mean_of_many_rows_equals_benchmark_exactly(spark, partitions):
    rates = spark.range(0, 3_000_000, 1, partitions).selectExpr(
        "array(0.01D, 0.02D, 0.06D)[id % 3] AS x"
    )
    assert rates.agg(numeric.mean("x")).first()[0] == 0.03


@pytest.mark.parametrize("partitions", [1, 4, 64])
def test_trillion_scale_total_is_exact_to_the_cent(spark, partitions):
    amounts = spark.range(0, 100_000_001, 1, partitions).selectExpr(
        "if(id = 0, 0.005D, 12345.67D) AS x"
    )
    assert amounts.agg(numeric.total("x", 2)).first()[0] == 1_234_567_000_000.01


def test_merged_partial_sums_and_sum_excluding_max_are_exact(spark):
    amounts = spark.range(3_000_001).selectExpr("id % 7 AS key", "1234567.89D AS x")
    merged_df = (
        amounts.groupBy("key")
        .agg(*numeric.partial_sum_aggs("x"))
        .agg(numeric.merge_partial_sums("x", 2))
    )
    assert merged_df.first()[0] == float(Fraction(123456789, 100) * 3_000_001)
    assert (
        amounts.agg(numeric.sum_excluding_max("x", 2)).first()[0] == 3_703_703_670_000.0
    )


def test_totals_exceeding_decimal_limits_fall_back_to_doubles(spark):
    rows = [
        (0, 1e300),
        (0, 1e300),
        (1, math.inf),
        (1, 1.0),
        (2, 1 / 3),
        (2, 1e-12),
        (3, math.nan),
    ]
    totals = (
        create_small_df(spark, rows, GROUPED)
        .groupBy("key")
        .agg(numeric.total("x").alias("total"))
    )
    *actual, all_nan_total = values(totals.orderBy("key"), "total")
    assert all_nan_total is None
    assert actual == pytest.approx([2e300, math.inf, 1 / 3 + 1e-12], rel=1e-15)


def test_mean_skips_missing_values_and_preserves_precision(spark):
    rows = [(0, None), (0, math.nan), (1, 1 / 3), (1, math.nan), (2, 1e-12), (3, 1e300)]
    means = (
        create_small_df(spark, rows, GROUPED)
        .groupBy("key")
        .agg(numeric.mean("x").alias("mean"))
    )
    all_missing_mean, *actual = values(means.orderBy("key"), "mean")
    assert all_missing_mean is None
    assert actual == pytest.approx([1 / 3, 1e-12, 1e300], rel=1e-15, abs=0)


def test_falls_below_excludes_exact_threshold(spark):
    rates = spark.range(1, 20_000).selectExpr(
        "5 * id / 1e5 AS base", "4 * id / 1e5 AS at", "at - 1e-9 AS under"
    )
    count_exprs = (
        count_if(numeric.falls_below(col(name), 0.8, col("base")))
        for name in ("at", "under")
    )
    assert tuple(rates.agg(*count_exprs).first()) == (0, 19_999)
