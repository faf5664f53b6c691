"""Edge case tests for the analyses, with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from reachledger.operators import (
    breakdowns,
    history,
    lift,
    quality,
    readout,
    search,
    spend,
    trends,
)
from reachledger.operators.extracts import newest_snapshots, union_platforms
from reachledger.operators.scorecard import build_scorecard
from reachledger.schemas import (
    CONTRACTED_RATES,
    PLAYBOOKS,
    SEARCH_INTEREST,
    TIKTOK_EXTRACTS,
    YOUTUBE_EXTRACTS,
)
from tests.support import NOON, make_facts_df, make_df, values

MONDAY = date(2025, 2, 3)


def day(offset):
    return MONDAY + timedelta(offset)


def week(offset):
    return NOON + timedelta(weeks=offset)


def rows(columns, *records):
    return [dict(zip(columns.split(), row, strict=True)) for row in records]


def make_extracts_df(spark, youtube_rows, **defaults):
    return union_platforms(
        make_df(spark, YOUTUBE_EXTRACTS, youtube_rows, **defaults),
        make_df(spark, TIKTOK_EXTRACTS, []),
    )


def test_rate_applies_from_effective_date_and_higher_id_breaks_ties(spark):
    rates = rows(
        "rate_id valid_from rate_usd",
        (2, day(0), 5.0),
        (1, day(0), 9.0),
        (0, day(5), 7.0),
        (3, day(6), None),
    )
    rates_df = make_df(
        spark, CONTRACTED_RATES, rates, creator_handle="ada", platform="YouTube"
    )
    posts = rows(
        "published_date view_count",
        (day(-1), 1),
        (None, 1),
        (day(0), 201),
        (day(4), None),
        (day(6), 1000),
    )
    result_df = spend.contracted_spend(
        make_facts_df(spark, posts, modeled_spend_usd=100.0), rates_df
    )
    assert values(result_df) == [("ada", "YouTube", 5, 3, 500.0, 208.01)]


def test_cube_distinguishes_null_tier_from_subtotal(spark):
    posts = rows(
        "tier video_id view_count",
        (None, "v", 1),
        ("Mid", "v", 2),
        ("Mid", "w", 4),
        ("Mid", None, 8),
    )
    cube_df = breakdowns.dashboard_cube(make_facts_df(spark, posts))
    actual = values(
        cube_df.filter("rollup_level IN (13, 15)"),
        "rollup_level",
        "tier",
        "video_count",
        "total_views",
    )
    assert set(actual) == {(13, None, 1, 1), (13, "Mid", 2, 14), (15, None, 2, 15)}


def test_day_29_falls_in_earlier_rolling_window(spark):
    posts = rows(
        "published_date engagement_rate",
        (day(0), 0.05),
        (day(27), 0.04),
        (day(28), 0.04),
        (day(56), 0.03),
    )
    result_df = trends.rolling_creator_engagement(make_facts_df(spark, posts)).orderBy(
        "published_date"
    )
    assert values(result_df, "recent_rows", "recent_er", "earlier_er", "declining") == [
        (1, 0.05, None, False),
        (2, 0.045, None, False),
        (2, 0.04, 0.05, False),
        (1, 0.03, 0.04, True),
    ]


def test_week_ends_on_sunday_and_ratio_is_null_after_gap(spark):
    posts = rows(
        "published_date view_count",
        (day(0), 1),
        (day(6), 3),
        (day(7), 6),
        (day(21), 0),
        (day(28), 5),
    )
    result_df = trends.weekly_platform_trend(make_facts_df(spark, posts)).orderBy(
        "week_start"
    )
    assert values(result_df, "week_start", "views_ratio") == [
        (day(0), None),
        (day(7), 1.5),
        (day(21), None),
        (day(28), None),
    ]


def test_follow_up_window_is_one_to_seven_days_inclusive(spark):
    posts = [
        {"campaign": str(gap_days), "platform": platform, "published_date": day(offset)}
        for gap_days in (-1, 0, 1, 7, 8)
        for platform, offset in (("YouTube", 0), ("TikTok", gap_days))
    ]
    result_df = lift.cross_platform_sequencing(make_facts_df(spark, posts)).filter(
        "sequenced_rows = 1 AND solo_rows = 0"
    )
    assert sorted(values(result_df, "campaign")) == ["1", "1", "7", "7"]


def test_search_lift_of_exactly_15_percent_meets_goal(spark):
    playbook_df = make_df(
        spark,
        PLAYBOOKS,
        [{"start_date": day(0), "end_date": day(7)}],
        campaign="spring",
        brand="b",
    )
    weekly_interest = [
        (day(-35), 99),
        (day(-28), 10),
        (day(-7), 30),
        (day(0), 20),
        (day(7), 26),
        (day(14), 99),
    ]
    interest_rows = rows("week_start search_index", *weekly_interest)
    interest_rows += rows(
        "week_start search_index fetched_at",
        (day(0), 77, week(-1)),
        (day(7), None, week(1)),
    )
    posts_df = make_facts_df(
        spark, rows("published_date view_count", (day(-1), 1), (day(7), 2), (day(8), 4))
    )
    result_df = search.branded_search_lift(
        playbook_df,
        make_df(spark, SEARCH_INTEREST, interest_rows, brand="b", fetched_at=NOON),
        posts_df,
    )
    assert values(result_df) == [("spring", "b", 20.0, 23.0, 1.15, True, 2, 0.0)]


def test_search_correlation_detects_one_week_lag(spark):
    interest_rows = rows(
        "week_start search_index", (day(7), 20), (day(14), 10), (day(21), 30)
    )
    interest_df = make_df(
        spark, SEARCH_INTEREST, interest_rows, brand="b", fetched_at=NOON
    )
    posts = rows(
        "published_date video_id",
        (day(6), "a"),
        (day(6), "a"),
        (day(14), "b"),
        (day(20), "c"),
        (day(8), None),
    )
    result_df = search.search_lag_correlation(
        make_facts_df(spark, posts, brand="b"), interest_df
    ).orderBy("lag_weeks")
    assert values(result_df, "correlation") == pytest.approx(
        [-math.sqrt(0.75), 1, -math.sqrt(0.75), math.sqrt(0.75), None]
    )


def test_changes_compare_max_values_of_latest_two_snapshots(spark):
    older_rows = [
        (week(0), "ancient", 1),
        (week(1), "gone", 1),
        (week(1), "same", 5),
        (week(1), "hidden", 0),
    ]
    newer_rows = [
        (week(2), "same", 5),
        (week(2), "same", None),
        (week(2), "hidden", None),
        (week(2), "new", None),
    ]
    latest_df = newest_snapshots(
        make_extracts_df(
            spark, rows("snapshot_ts video_id view_count", *older_rows, *newer_rows)
        ),
        2,
    )
    actual = dict(
        values(history.snapshot_changes(latest_df), "video_id", "change_type")
    )
    assert actual == {"gone": "removed", "hidden": "changed", "new": "added"}


def test_view_growth_skips_null_counts_and_can_be_negative(spark):
    view_counts = rows(
        "snapshot_ts view_count",
        (week(0), 10),
        (week(0), 4),
        (week(1), None),
        (week(2), 38),
        (week(2.5), 31),
    )
    result_df = history.view_growth(
        make_extracts_df(spark, view_counts, video_id="v")
    ).orderBy("snapshot_ts")
    assert values(result_df, "prior_snapshot_ts", "views_gained", "views_per_day") == [
        (week(0), 28, 2.0),
        (week(2), -7, -2.0),
    ]


def test_recommendation_changes_exactly_at_benchmark(spark):
    rates = [
        (0, 0.01, 0.15),
        (1, 0.01, 0.1),
        (1, 0.05, 0.2),
        (2, 0.03, 0.15),
        (4, 0.9, None),
        (5, 0.00999, 9.0),
    ]
    posts = rows(
        "snapshot_ts engagement_rate view_reach_ratio",
        *((week(offset), *metrics) for offset, *metrics in rates)
    )
    result_df = history.recommendation_changes(
        make_extracts_df(spark, posts, creator_handle="ada")
    ).orderBy("snapshot_ts")
    expected = [(week(0), "Scale"), (week(2), "Optimize"), (week(4), "Cut")]
    assert values(result_df, "prior_snapshot_ts", "recommendation") == expected


def test_metric_audit_tolerance_is_inclusive(spark):
    reported_metrics = [
        ("fits", 6, 51, 0.50015),
        ("off", 7, 52, 0.50016),
        ("missing", None, 49, 0.5),
    ]
    videos = rows(
        "video_id total_engagements watch_time_total_sec view_follower_ratio",
        *reported_metrics
    )
    counts = {
        "like_count": 1,
        "comment_count": 2,
        "share_count": 3,
        "view_count": 10,
        "follower_count": 20,
    }
    tiktok_df = make_df(
        spark,
        TIKTOK_EXTRACTS,
        videos,
        **counts,
        duration_sec=10,
        watch_through_rate=0.509
    )
    assert sorted(
        values(
            quality.tiktok_metric_audit(tiktok_df), "video_id", "metric", "recomputed"
        )
    ) == [
        ("missing", "total_engagements", 6),
        ("off", "total_engagements", 6),
        ("off", "view_follower_ratio", 0.5),
        ("off", "watch_time_total_sec", 50),
    ]


def test_duplicate_video_excess_sums_all_but_the_max_row(spark):
    duplicates = [
        ("v", "a", 5, 0.1),
        ("v", "b", 5, math.nan),
        ("v", None, 2, 0.7),
        *[("w", None, None, None)] * 2,
    ]
    posts = rows(
        "video_id campaign view_count modeled_spend_usd",
        *duplicates,
        ("x", "a", 1, 1.0),
        *[(None, "a", 1, 1.0)] * 2
    )
    result_df = quality.duplicate_videos(make_facts_df(spark, posts))
    assert sorted(values(result_df)) == [
        ("YouTube", "v", 3, 2, 7, 0.1),
        ("YouTube", "w", 2, 0, 0, 0.0),
    ]


def test_phase_start_dates_are_inclusive(spark):
    dates = [
        date(2025, 1, 14),
        date(2025, 1, 15),
        date(2025, 2, 28),
        date(2025, 3, 1),
        None,
    ]
    posts = rows(
        "published_date engagement_rate", *zip(dates, [0.25, 0.25, 0.75, 0.125, 9.0])
    )
    assert values(lift.creator_phase_lift(make_facts_df(spark, posts))) == [
        ("ada", "YouTube", 0.25, 0.5, 0.125, 2.0, 0.5)
    ]


def test_cpe_gap_weights_creators_equally_and_divides_before_rounding(spark):
    costs = [
        ("YouTube", "a", 0.0),
        ("YouTube", "a", 0.02),
        ("YouTube", "b", 0.05),
        ("YouTube", None, 9.0),
    ]
    posts = rows(
        "platform creator_handle cost_per_engagement",
        *costs,
        ("TikTok", "c", 0.00015),
        ("TikTok", "d", None)
    )
    assert values(readout.cpe_gap(build_scorecard(make_facts_df(spark, posts)))) == [
        (0.03, 0.0002, 200.0)
    ]
