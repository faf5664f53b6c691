"""Test per-video formulas and labels against hand-calculated values."""

import math
from datetime import date

import pytest

from reachledger import DEFAULT_RULES
from reachledger.functions import dates, labels, metrics
from reachledger.functions.text import parse_tags
from reachledger.operators.normalize import normalize_tiktok, normalize_youtube
from reachledger.operators.views import video_metrics
from reachledger.rules import DOCUMENTED_RULES
from reachledger.schemas import FACTS, LEGACY_EXTRACT, TIKTOK_SNAPSHOT, YOUTUBE_SNAPSHOT
from tests.support import make_facts_df, make_df, values


def evaluate_formula(spark, formula, **inputs):
    rows = [dict(zip(inputs, row)) for row in zip(*inputs.values())]
    return values(make_facts_df(spark, rows).withColumn("result", formula), "result")


def test_duration_parsing_is_anchored_to_start_of_string(spark):
    cases = {
        "PT1H2M3S": 3723,
        "PT2M": 120,
        "PT": 0,
        "P1DT2H": 0,
        "xPT5S": 0,
        "PT1M2.5S": 60,
        None: 0,
    }
    cases |= {"PT5S2M": 5, f"PT{'9' * 30}H": 0}
    assert evaluate_formula(
        spark, dates.duration_seconds("title"), title=cases
    ) == list(cases.values())


def test_content_format_uses_duration_then_keyword_priority(spark):
    cases = {
        ("Tutorial", 59): "Short",
        ("Tutorial", 60): "Tutorial",
        ("Honest NIGHT review", 300): "Routine",
        ("Prettier skin", 300): "Test/Rank",
        ("New PR", 300): "Vlog/Other",
        ("New PR box", 300): "Haul",
        ("x" * 50_000 + "\nhaul", 300): "Haul",
        (None, 300): "Vlog/Other",
    }
    titles, durations = zip(*cases)
    assert evaluate_formula(
        spark, labels.content_format(), title=titles, duration_sec=durations
    ) == list(cases.values())


def test_benchmark_thresholds_are_inclusive_and_missing_values_are_weak(spark):
    flag = labels.benchmark_flags(DEFAULT_RULES.youtube)["er_flag"]
    rates = [0.03, 0.01, 0.00999, None, math.nan]
    assert evaluate_formula(spark, flag, engagement_rate=rates) == [
        "Strong",
        "Average",
        "Weak",
        "Weak",
        "Weak",
    ]


def test_duration_buckets(spark):
    buckets = evaluate_formula(
        spark, labels.duration_bucket(), duration_sec=[59, 60, 180, 600, None]
    )
    assert [bucket.split()[0] for bucket in buckets] == [
        "Short",
        "Medium",
        "Long",
        "Deep",
        "Deep",
    ]


def test_campaign_phase_boundaries(spark):
    days = [
        date(2025, 1, 14),
        date(2025, 1, 15),
        date(2025, 2, 28),
        date(2025, 3, 1),
        None,
    ]
    assert [
        phase[0]
        for phase in evaluate_formula(
            spark, labels.campaign_phase(), published_date=days
        )
    ] == list("12233")


@pytest.mark.parametrize(
    ("rules", "uneven"), [(DEFAULT_RULES, "Average"), (DOCUMENTED_RULES, "Mixed")]
)
def test_overall_performance(spark, rules, uneven):
    assert evaluate_formula(
        spark,
        labels.overall_performance(rules),
        er_flag=["Strong", "Weak", "Average", "Average", "Weak"],
        reach_flag=["Strong", "Strong", "Average", "Weak", "Weak"],
    ) == ["Top Performer", "Strong", "Average", uneven, "Underperformer"]


def test_watch_time_is_truncated_without_floating_point_error(spark):
    assert evaluate_formula(
        spark,
        metrics.watch_time_total(),
        duration_sec=[120, 100, 3, 60],
        view_count=[58_268, 1, -1, 10],
        watch_through_rate=[0.411, 0.29, 0.5, math.nan],
    ) == [2_873_777, 29, -1, None]


def test_published_date_parsing(spark):
    inputs = ["2025-03-01T23:59:59Z", "2025-02-30T00:00:00Z", "2025", "", None]
    assert evaluate_formula(spark, dates.published_date("title"), title=inputs) == [
        date(2025, 3, 1),
        None,
        None,
        None,
        None,
    ]


def test_parse_tags_lowercases_trims_and_deduplicates(spark):
    long_tag = f"a{' ' * 200_000}b"
    tags = [" SPF |spf||  | Lip  Oil|\tCrème ", "", None, long_tag]
    assert evaluate_formula(spark, parse_tags("title"), title=tags) == [
        ["spf", "lip  oil", "\tcrème"],
        [],
        None,
        [long_tag],
    ]


def test_youtube_dashboard_metrics_from_raw_row(spark):
    counts = {
        "subscriber_count": 810_000,
        "view_count": 878_739,
        "like_count": 560,
        "comment_count": 33,
    }
    raw = make_df(
        spark,
        LEGACY_EXTRACT,
        [counts],
        tier="Mid",
        duration_sec=161,
        content_format="Livestream",
    )
    raw = raw.withColumn("engagement_rate", metrics.engagement_rate("subscriber_count"))
    video = video_metrics(
        normalize_youtube(
            raw.withColumn("watch_time_index", metrics.watch_time_index())
        )
    ).first()
    assert (video.engagement_rate, video.watch_time_index, video.total_engagements) == (
        0.00073,
        0.0196,
        593,
    )
    assert (
        video.modeled_spend_usd,
        video.cost_per_engagement,
        video.cost_per_view,
    ) == (8787.39, 14.8185, 0.01)
    assert (video.funnel_stage, video.er_flag, video.reach_flag) == (
        "Awareness",
        "Weak",
        "Strong",
    )


def test_tiktok_dashboard_metrics_from_raw_row(spark):
    measures = {
        "engagement_rate": 0.15456,
        "view_follower_ratio": 1.2139,
        "modeled_spend_usd": 80.15,
    }
    metadata = {
        "content_format": "Livestream",
        "tiktok_handle": "@ada",
        "duration_sec": 120,
    }
    facts = normalize_tiktok(
        make_df(
            spark,
            TIKTOK_SNAPSHOT,
            [measures | metadata],
            view_count=58_268,
            share_count=370,
        )
    )
    assert facts.dtypes == [
        (column.name, column.dataType.simpleString()) for column in FACTS
    ]
    video = video_metrics(facts).first()
    assert (video.watch_time_index, video.cost_per_view, video.share_rate) == (
        3.0912,
        0.001376,
        0.00635,
    )
    assert (video.title, video.funnel_stage) == ("Livestream · @ada", "Engagement")
    assert video.overall_performance == "Top Performer"


def test_reach_is_derived_only_when_column_is_missing_from_schema(spark):
    row = {"subscriber_count": 0, "view_count": 500, "tier": "Partner"}
    columns = (
        "view_reach_ratio",
        "reach_flag",
        "modeled_spend_usd",
        "cost_per_engagement",
    )
    assert values(
        normalize_youtube(make_df(spark, LEGACY_EXTRACT, [row])), *columns
    ) == [(500.0, "Strong", 5.0, 0.0)]
    assert values(
        normalize_youtube(make_df(spark, YOUTUBE_SNAPSHOT, [row])), *columns
    ) == [(None, "Weak", 5.0, 0.0)]


def test_rules_can_be_overridden_from_dict(spark):
    rules = DEFAULT_RULES.with_overrides(
        {
            "youtube": {"good_er": 0.05},
            "mid_campaign_from": "2026-02-01",
            "format_keywords": {"Quiz": ["Q&A (live"]},
        }
    )
    assert (rules.youtube.good_er, rules.youtube.average_er) == (0.05, 0.01)
    assert rules.mid_campaign_from == date(2026, 2, 1)
    assert evaluate_formula(
        spark, labels.content_format(rules), title=["my q&a (live)"], duration_sec=[90]
    ) == ["Quiz"]
    with pytest.raises(ValueError, match="god_er"):
        DEFAULT_RULES.with_overrides({"youtube": {"god_er": 0.05}})
