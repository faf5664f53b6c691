"""Test API response parsing. All responses are synthetic, and some are deliberately malformed."""

from datetime import datetime
from pathlib import Path

import pytest

from reachledger.operators import responses as api
from reachledger.plans.ingest import pull_youtube
from reachledger.plans.quarantine import quarantine_responses
from reachledger.schemas import API_RESPONSES, ROSTER, YOUTUBE_SNAPSHOT
from tests.support import (
    read_exported_rows,
    read_file_contents,
    make_df,
    response,
    values,
)

VALID_BODIES = [
    '{"items":[]}',
    " {\n} ",
    '{"items":5}',
    '{"a":1,"a":2}',
    '{"items":[{"snippet":7}],"x":[[]]}',
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{} x",
    "{}{}",
    "{}}",
    "{'items':[]}",
    '{"a":NaN}',
    '{"items":[{}]',
]
MALFORMED_BODIES += [
    '{"items":[{}]},"etag":"x"',
    '{},"complete":true}',
    "{}],[1",
    "{},{}",
    '{"items":[5,{}]},"x":1',
]


def make_listing_items(*videos):
    return [
        {"id": {"videoId": video_id}, "snippet": {"publishedAt": ts, "title": "Haul"}}
        for video_id, ts in videos
    ]


def test_body_must_be_single_complete_json_object(spark):
    full_body = '{"items":[{"snippet":{"channelId":"c","title":"a \\" } b"}}]}'
    bodies = [
        *VALID_BODIES,
        *MALFORMED_BODIES,
        *(full_body[:length] for length in range(len(full_body))),
    ]
    responses = make_df(
        spark,
        API_RESPONSES,
        [
            response(i, "channel_search", str(i), [], body=body)
            for i, body in enumerate(bodies)
        ],
    )
    reasons = values(responses.withColumn("reason", api.failure_reason()), "reason")
    assert reasons == [None] * len(VALID_BODIES) + ["bad_body"] * (
        len(bodies) - len(VALID_BODIES)
    )
    assert sorted(values(api.channel_search_hits(responses))) == [
        (str(i), None, None) for i in range(len(VALID_BODIES))
    ]


@pytest.mark.parametrize("stray", [5, '{"id":"x"}', None, [{}], True])
def test_non_object_item_does_not_affect_other_items(spark, stray):
    channel_item = {
        "snippet": {"channelId": "c", "title": "t"},
        "statistics": {"viewCount": 7},
    }
    video_item = {
        "id": "v",
        "statistics": {"viewCount": "8"},
        "snippet": {"tags": ["a", "b"]},
        "contentDetails": 1,
    }
    first_item, last_item = make_listing_items(("v", "2025"), ("w", None))
    rows = [
        response(1, "channel_search", "first", [channel_item, stray]),
        response(2, "channel_search", "second", [stray, channel_item]),
        response(3, "channel_stats", "first", [channel_item, stray]),
        response(4, "channel_stats", "second", [stray, channel_item]),
        response(5, "video_listing", "c", [first_item, stray, last_item]),
        response(6, "video_stats", None, [stray, video_item]),
    ]
    responses = make_df(spark, API_RESPONSES, rows)
    assert sorted(values(api.channel_search_hits(responses))) == [
        ("first", "c", "t"),
        ("second", None, None),
    ]
    assert sorted(values(api.channel_stats(responses))) == [
        ("first", "t", 0, 7, 0),
        ("second", "", 0, 0, 0),
    ]
    assert values(api.listed_videos(responses)) == [
        (5, 1, "c", "v", "2025", "Haul"),
        (5, 3, "c", "w", None, "Haul"),
    ]
    assert values(api.video_stats(responses)) == [("v", 8, 0, 0, 0, "a|b")]


def test_channel_stats_use_latest_successful_response_even_if_empty(spark):
    items = [{"statistics": {"subscriberCount": "5000000000", "viewCount": "many"}}]
    rows = [
        response(2, "channel_stats", "emptied", []),
        response(1, "channel_stats", "emptied", items),
        response(3, "channel_stats", "kept", items),
        response(4, "channel_stats", "kept", [], http_status=500),
        response(5, "channel_stats", None, items),
    ]
    assert values(api.channel_stats(make_df(spark, API_RESPONSES, rows))) == [
        ("kept", "", 5_000_000_000, 0, 0)
    ]


def test_video_stats_keep_last_item_and_first_ten_tags(spark):
    tags = ["a", "", "a", *"bcdefghij"]
    items = [
        {"id": "v", "statistics": {"viewCount": "1"}},
        {"id": "v", "statistics": {"viewCount": "2"}, "snippet": {"tags": tags}},
        {"id": ""},
        {"id": "w", "contentDetails": {"duration": "PT2M"}},
    ]
    stats = api.video_stats(
        make_df(spark, API_RESPONSES, [response(1, "video_stats", None, items)] * 2)
    )
    assert sorted(values(stats)) == [
        ("v", 2, 0, 0, 0, "a||a|b|c|d|e|f|g|h"),
        ("w", 0, 0, 0, 120, ""),
    ]


def test_recent_videos_break_ties_by_position(spark):
    videos = [
        ("undated", None),
        ("", "2026"),
        *((f"tie{i:02}", "2024") for i in range(20)),
        ("new", "2025"),
    ]
    responses = make_df(
        spark,
        API_RESPONSES,
        [response(1, "video_listing", "c", make_listing_items(*videos))] * 2,
    )
    recent_df = api.recent_videos(responses).orderBy("recency_rank")
    assert values(recent_df, "video_id") == ["new", *(f"tie{i:02}" for i in range(14))]
    assert sorted(values(api.listed_videos(responses), "item_position")) == [
        1,
        *range(3, 24),
    ]


@pytest.fixture
def pull_inputs(spark):
    names = ["found", "no_channel", "no_stats", "no_videos"]
    roster = make_df(
        spark, ROSTER, [{"creator_handle": name, "search_text": name} for name in names]
    )
    channel_items = [{"statistics": {"subscriberCount": "1000"}}]
    video_item = {
        "id": "v",
        "statistics": {"viewCount": "50", "likeCount": "7"},
        "contentDetails": {"duration": "PT5M"},
    }
    calls = [
        *(
            ("channel_search", name, [{"snippet": {"channelId": name}}])
            for name in names
            if name != "no_channel"
        ),
        ("channel_stats", "found", channel_items),
        ("channel_stats", "no_videos", channel_items),
        (
            "video_listing",
            "found",
            make_listing_items(("v", "2025-07-01T10:00:00Z"), ("uncounted", "soon")),
        ),
        ("video_stats", None, [video_item]),
    ]
    return roster, make_df(
        spark, API_RESPONSES, [response(i, *call) for i, call in enumerate(calls)]
    )


def test_pull_writes_snapshot_and_reports_and_preserves_existing_files(
    pull_inputs, tmp_path
):
    (tmp_path / "youtube_raw_20250101_000000.csv").write_text("video_id\nold\n")
    existing_files = read_file_contents(tmp_path)
    pull = pull_youtube(*pull_inputs, str(tmp_path), datetime(2025, 7, 8, 6, 5, 4))

    assert existing_files.items() <= read_file_contents(tmp_path).items()
    assert (
        list(read_exported_rows(tmp_path / "youtube_raw_20250708_060504")[0])
        == YOUTUBE_SNAPSHOT.names
    )
    columns = (
        "video_id",
        "content_format",
        "engagement_rate",
        "view_reach_ratio",
        "watch_time_index",
        "tags",
    )
    assert sorted(values(pull.videos, *columns)) == [
        ("uncounted", "Short", 0.0, 0.0, 0.0, ""),
        ("v", "Haul", 0.007, 0.05, 0.35, ""),
    ]
    skipped_rows = read_exported_rows(Path(pull.report_dir, "skipped_creators"))
    assert len(skipped_rows) == pull.skipped_creators == 3
    assert all(row["reason"] == row["creator_handle"] for row in skipped_rows)
    assert read_exported_rows(Path(pull.report_dir, "creator_profile")) == [
        {"creator_handle": "found", "avg_views": "25.0", "avg_er": "0.0035"}
    ]


@pytest.mark.parametrize("kept", ["endpoint != 'video_listing'", "false"])
def test_pull_without_videos_writes_no_snapshot(pull_inputs, tmp_path, kept):
    roster, responses = pull_inputs
    pull = pull_youtube(
        roster, responses.filter(kept), str(tmp_path), datetime(2025, 7, 8)
    )
    assert (pull.snapshot_path, pull.videos.count(), pull.skipped_creators) == (
        None,
        0,
        4,
    )
    assert [path.name for path in tmp_path.iterdir()] == ["pull_reports"]


def test_quarantine_preserves_bodies_and_deduplicates_responses(spark, tmp_path):
    rows = [
        response(1, "channel_stats", "a", [], http_status=None, body=None),
        response(2, "channel_stats", "a", []),
        response(3, "channel_stats", "a", [], body='{"items":['),
        response(4, "video_stats", None, [], http_status=403, body="quota"),
    ]
    failed_df = quarantine_responses(
        make_df(spark, API_RESPONSES, rows * 2), str(tmp_path)
    )
    assert sorted(values(failed_df, "response_id", "recovered")) == [
        (1, True),
        (3, False),
        (4, None),
    ]
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/responses/outcome=quarantine"
    ).orderBy("response_id")
    assert values(quarantined_df, "reason", "body") == [
        ("no_reply", None),
        ("bad_body", '{"items":['),
        ("http_error", "quota"),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/responses/outcome=accepted"), "response_id"
    ) == [2]
