"""Test incremental search lift against a pure-Python reference and simulated effects."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean, stdev

import pytest
from pyspark.sql.functions import col, log, sqrt

from reachledger.functions.student import t_critical
from reachledger.operators import holdout
from reachledger.plans import studies
from reachledger.queries import lift
from reachledger.schemas import (
    HOLDOUT_ARMS,
    HOLDOUT_TESTS,
    PLAYBOOKS,
    ROSTER,
    SEARCH_VOLUME,
)
from reachledger.sources.tables import read_table
from reachledger.workspace import create_small_df
from tests.support import NOON, make_df, values

START = date(2025, 2, 3)
END = START + timedelta(27)


def test_t_critical_matches_reference_values(spark):
    # Two-sided 95% critical values of Student's t, keyed by degrees of freedom.
    expected = {
        1: 12.7062047362,
        2: 4.3026527297,
        5: 2.5705818356,
        30: 2.0422724563,
        1000: 1.9623390808,
    }
    actual = dict(values(spark.range(1001).withColumn("t", t_critical(col("id")))))
    assert {dof: actual[dof] for dof in expected} == pytest.approx(expected, rel=1e-10)
    assert actual[0] is None
    assert actual[199] - actual[200] == pytest.approx(
        actual[200] - actual[201], rel=0.011
    )


def test_lift_is_averaged_per_brand_before_pooling(spark):
    cases = {
        1: ("a", 7, 2),
        2: ("a", 7, 8),
        3: ("b", 7, 1),
        4: ("b", None, 3),
        5: ("b", 7, 0),
    }
    tests = [
        (test_id, "c", brand, START, END, seed)
        for test_id, (brand, seed, _) in cases.items()
    ]
    arms = [
        (test_id, f"{arm}{test_id}", arm)
        for test_id in cases
        for arm in ("holdout", "active")
    ]
    volumes = []
    for test_id, handle, arm in arms:
        brand, _, growth_factor = cases[test_id]
        volumes.append((brand, handle, START - timedelta(28), 10, NOON))
        volumes.append(
            (
                brand,
                handle,
                START + timedelta(21),
                10 * growth_factor if arm == "active" else 10,
                NOON,
            )
        )
    inputs = zip((tests, arms, volumes), (HOLDOUT_TESTS, HOLDOUT_ARMS, SEARCH_VOLUME))
    lift_df = holdout.incremental_search_lift(
        *(create_small_df(spark, *args) for args in inputs)
    )
    actual = {row[:2]: row[2:] for row in values(lift_df)}
    ci_factor = 2**12.7062047362
    assert actual == {
        ("randomized", "a"): pytest.approx((2, 2, 2, 4, 4 / ci_factor, 4 * ci_factor)),
        ("randomized", "b"): (1, 1, 1, 1, None, None),
        ("randomized", None): pytest.approx((3, 3, 3, 2, 2 / ci_factor, 2 * ci_factor)),
        ("observational", "b"): pytest.approx((1, 1, 1, 3, None, None)),
        ("observational", None): pytest.approx((1, 1, 1, 3, None, None)),
    }


def test_recovers_simulated_lift_from_stored_assignment(spark, tmp_path):
    creators = [{"campaign": str(i % 40), "creator_handle": str(i)} for i in range(400)]
    arms = values(
        studies.assign_holdouts(make_df(spark, ROSTER, creators), str(tmp_path)),
        "creator_handle",
        "arm",
    )
    rng, volumes = random.Random(1), []
    for handle, arm in sorted(arms):
        brand = int(handle) % 8
        baseline = rng.randrange(500, 5000)
        for week in range(-4, 4):
            # Each brand has its own trend, and the active arm gets an additional 25% lift.
            mean_volume = baseline * (
                1 if week < 0 else (1 + brand / 10) * (1.25 if arm == "active" else 1)
            )
            volumes.append(
                (
                    str(brand),
                    handle,
                    START + timedelta(weeks=week),
                    round(rng.gauss(mean_volume, 30)),
                    NOON,
                )
            )
    playbooks = make_df(
        spark, PLAYBOOKS, [{"campaign": str(i), "brand": str(i % 8)} for i in range(40)]
    )
    arms_df = spark.read.parquet(f"{tmp_path}/assignment")
    volumes = create_small_df(spark, volumes, SEARCH_VOLUME)
    (overall,) = (
        studies.measure_assignment(
            arms_df, playbooks, volumes, str(tmp_path), START, END
        )
        .filter("brand IS NULL")
        .collect()
    )
    assert overall[:5] == ("randomized", None, 40, 80, 320)
    assert 1.23 < overall.lift_low < 1.25 < overall.lift_high < 1.27


def test_lift_matches_python_reference_on_edge_case_data(spark, awkward_dir):
    tests, arms, volumes = (
        values(read_table(spark, awkward_dir, table_name))
        for table_name in ("holdout_tests", "holdout_arms", "creator_search_volume")
    )
    series = defaultdict(dict)
    members = defaultdict(set)
    log_lifts = defaultdict(list)
    valid_volumes = [row for row in volumes if row[3] is not None and row[3] >= 0]
    for brand, handle, week, searches, _ in sorted(
        valid_volumes, key=lambda row: (row[4], row[3])
    ):
        series[brand, handle][week] = searches
    for test_id, handle, arm in arms:
        members[test_id, arm] |= {handle} - {None}

    for test_id, _, brand, start, end, seed in tests:
        growth_ratios = []
        for arm, other_arm in (("active", "holdout"), ("holdout", "active")):
            means = []
            for weeks in (
                series[brand, handle].items()
                for handle in members[test_id, arm] - members[test_id, other_arm]
            ):
                pre_period = [
                    searches
                    for week, searches in weeks
                    if 0 < (start - week).days <= 28
                ]
                if pre_period and (
                    test_period := [
                        searches for week, searches in weeks if start <= week <= end
                    ]
                ):
                    means.append((mean(test_period), mean(pre_period)))
            if means and min(sums := [*map(sum, zip(*means))]) > 0:
                growth_ratios.append(sums[0] / sums[1])
        if len(growth_ratios) == 2:
            log_lifts["observational" if seed is None else "randomized", brand].append(
                math.log(growth_ratios[0] / growth_ratios[1])
            )

    actual = lift.holdout_incremental_lift(spark, awkward_dir).filter(
        "brand IS NOT NULL"
    )
    log_lift_stddev = (
        log(col("lift_high") / col("lift_ratio"))
        * sqrt("test_count")
        / t_critical(col("test_count") - 1)
    )
    actual = values(
        actual.withColumn("spread", log_lift_stddev),
        "design",
        "brand",
        "test_count",
        "lift_ratio",
        "spread",
    )
    assert len(log_lifts) > 10
    assert {row[:2]: row[2:] for row in actual} == {
        key: pytest.approx(
            (
                len(samples),
                math.exp(mean(samples)),
                stdev(samples) if samples[1:] else None,
            )
        )
        for key, samples in log_lifts.items()
    }
