"""Test scores, recommendations, alerts and budgets against hand-calculated values."""

import math

import pytest
from pyspark.errors import PySparkException

from reachledger import DEFAULT_RULES
from reachledger.operators import readout, scorecard, spend, views
from reachledger.rules import DOCUMENTED_RULES
from reachledger.schemas import NUMBER, TEXT, TIKTOK_SNAPSHOT, layout
from reachledger.workspace import create_small_df
from tests.support import make_facts_df, make_df, values

MEASURES = (
    "platform",
    "engagement_rate",
    "view_reach_ratio",
    "watch_time_index",
    "cost_per_engagement",
)


def test_scores_and_recommendations_match_expected_values(spark):
    cases = {
        ("TikTok", 0.14175, 1.07386, 2.04733, 0.01143): (123.1, "Scale", 123.1),
        ("TikTok", 0.0598, 0.21471, 0.71949, 0.04287): (95.3, "Scale", 65.2),
        ("YouTube", 0.01042, 0.84429, 0.01778, 0.31647): (66.6, "Optimize", 66.6),
        ("YouTube", 0.00599, 0.10633, 0.06461, 0.0649): (38.9, "Cut", 38.9),
        ("YouTube", 0.03, 0.12475, 0.0, 0.0): (70.0, "Scale", 70.0),
        ("Elsewhere", 0.03, 0.0, 0.0, None): (45.0, "Optimize", 45.0),
        ("YouTube", 0.9, 9.0, math.nan, 0.01): (None, "Cut", None),
    }
    facts = make_facts_df(
        spark,
        [
            dict(zip(MEASURES, case), creator_handle=str(i))
            for i, case in enumerate(cases)
        ],
    )
    rescored_df = scorecard.reach_benchmark_effect(facts).orderBy("creator_handle")
    assert values(
        rescored_df, "performance_score", "recommendation", "corrected_score"
    ) == list(cases.values())
    assert values(rescored_df.filter("changed"), "corrected_recommendation") == [
        "Optimize"
    ]


def test_rollup_counts_duplicates_and_drops_null_keys_unlike_view(spark):
    facts = make_facts_df(spark, [{}, {}, {"tier": None}], video_id="v")
    assert values(
        scorecard.creator_rollup(facts), "tier", "total_videos", "total_views"
    ) == [("Mid", 2, 0)]
    view = views.creator_scorecard(facts).orderBy("tier")
    assert values(view, "tier", "video_count", "total_views") == [
        (None, 1, None),
        ("Mid", 1, None),
    ]


def test_labels_use_unrounded_values(spark):
    facts = make_facts_df(spark, [{"cost_per_engagement": 0.03004}])
    assert values(views.creator_scorecard(facts), "avg_cpe", "cpe_efficiency") == [
        (0.03, "Average")
    ]


def test_documented_scorecard_is_stricter_and_includes_best_format(spark):
    rows = [
        {"content_format": "Review"},
        {"content_format": "Haul"},
        {"content_format": "A", "engagement_rate": None},
    ]
    facts = make_facts_df(spark, rows, engagement_rate=0.012)
    assert values(views.creator_scorecard(facts), "recommendation") == ["Optimize"]
    documented_df = views.creator_scorecard(facts, DOCUMENTED_RULES)
    assert values(documented_df, "recommendation", "best_format") == [("Cut", "Haul")]


def test_alerts_compare_with_previous_active_month(spark):
    cases = {
        (0.5, 0.39): (-22.0, "Declining ER (>20% drop)"),
        (0.5, 0.4): (-20.0, "Slight ER Decline"),
        (0.5, 0.45): (-10.0, "Stable"),
        (0.14788, 0.00442): (-97.0, "Declining ER (>20% drop)"),
        (0.06, 0.06003): (0.1, "Stable"),
        (0.06, 0.05997): (-0.1, "Stable"),
        (0.0, 0.1): (None, "Stable"),
        (0.1, None): (None, "Stable"),
    }
    rows = [
        {"creator_handle": str(i), "period_month": month, "engagement_rate": rate}
        for i, rates in enumerate([*cases, (0.3,), (None, 0.2)])
        for month, rate in zip(("2025-01", "2025-04"), rates)
    ]
    alerts = views.alerts(make_facts_df(spark, rows)).orderBy("creator_handle")
    assert values(alerts, "er_pct_change", "alert_status") == list(cases.values())


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (DEFAULT_RULES, ["Mega", "Micro", None, "Nano", "Partner"]),
        (DOCUMENTED_RULES, [None, "Partner", "Mega", "Micro", "Nano"]),
    ],
)
def test_unknown_tier_sort_order_depends_on_rules(spark, rules, expected):
    facts = make_facts_df(spark, [{"tier": tier} for tier in reversed(expected)])
    tiers = views.dashboard_views(rules)["vw_tier_analysis"].with_positions(facts)
    assert values(tiers.orderBy("sort_position"), "tier") == expected


def test_readout_returns_all_rows_for_empty_facts(spark):
    empty_df = make_facts_df(spark, [])
    assert sorted(values(readout.program_numbers(empty_df))) == [
        ("Combined", None, None, 0, 0.0, 0, None, 0.0, None, 0.0),
        ("TikTok", 0, 0, 0, 0.0, 0, None, 0.0, None, None),
        ("YouTube", 0, 0, 0, 0.0, 0, None, 0.0, None, None),
    ]
    assert values(readout.budget_reallocation(scorecard.build_scorecard(empty_df))) == [
        (0, 0, 0.0)
    ]


@pytest.mark.parametrize(
    ("pool", "expected"),
    [
        (0.0, [0, 0, 0]),
        (28.0, [10, 10, 8]),
        (100.0, [10, 50, 40]),
        (200.0, [10, 60, 130]),
        (9000.0, [10, 60, 1000]),
    ],
)
def test_budget_above_cap_is_reallocated_to_other_creators(spark, pool, expected):
    schema = layout(
        campaign=TEXT,
        creator_handle=TEXT,
        platform=TEXT,
        tier=TEXT,
        recommendation=TEXT,
        performance_score=NUMBER,
        total_spend=NUMBER,
    )
    rows = [
        ("spring", "a", "TikTok", "Nano", "Scale", 100.0, 1.0),
        ("spring", "b", "TikTok", "Micro", "Scale", 100.0, 6.0),
        ("spring", "c", "TikTok", "Nano", "Scale", 80.0, 100.0),
        ("spring", "large", "TikTok", "Mega", "Scale", 140.0, 5.0),
        ("spring", "cut", "YouTube", "Mega", "Cut", None, pool),
        ("spring", "refunded", "YouTube", "Mega", "Cut", 3.0, -50.0),
        ("autumn", "cut", "YouTube", "Mega", "Cut", 3.0, 500.0),
    ]
    plan = spend.capped_budget_plan(create_small_df(spark, rows, schema))
    assert values(plan.orderBy("creator_handle"), "extra_spend") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("tier", "named"), [("Mid ", "'Mid '"), (None, "NULL")])
def test_strict_pricing_error_includes_unknown_tier(spark, tier, named):
    valid_df = make_df(
        spark, TIKTOK_SNAPSHOT, [{"tier": "Mid", "total_engagements": 1000}]
    )
    assert values(
        spend.price_from_rate_card(valid_df, strict=True), "rate_card_spend"
    ) == [22.0]
    with pytest.raises(PySparkException, match=f"No TikTok rate for tier {named}"):
        spend.price_from_rate_card(
            make_df(spark, TIKTOK_SNAPSHOT, [{"tier": tier}]), strict=True
        ).collect()
