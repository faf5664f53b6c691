"""Tests that streaming results match batch results regardless of arrival order, batch sizes and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reachledger.queries import dashboard_sql, streams_sql
from reachledger.schemas import API_RESPONSES, FACTS, TABLES
from reachledger.sources.stored_table import StoredTable
from reachledger.sources.tables import read_landing_stream, table_path
from reachledger.streaming import alerts, facts, matching, responses
from tests.support import (
    NOON,
    assert_same_table,
    make_facts_df,
    final_plan,
    make_df,
    response,
    run_sql,
    values,
)


def make_table_reader(table_factory):
    return lambda spark, job_dir: table_factory(spark, job_dir).read()


# Maps each job's start function to its input tables, result reader and reference SQL query.
JOBS = {
    facts.start_fact_append: (
        ["youtube_raw", "tiktok_raw"],
        facts.appended_facts,
        streams_sql.APPENDED_FACTS,
    ),
    facts.start_platform_trend: (
        ["video_facts"],
        facts.platform_trend,
        dashboard_sql.MONTHLY_KPIS,
    ),
    alerts.start_er_alerts: (
        ["video_facts"],
        alerts.open_alerts,
        streams_sql.OPEN_ALERTS,
    ),
    responses.start_pull_health: (
        ["api_responses"],
        make_table_reader(responses.pull_health_table),
        streams_sql.PULL_HEALTH,
    ),
    responses.start_video_counts: (
        ["api_responses"],
        make_table_reader(responses.video_counts_table),
        streams_sql.LATEST_VIDEO_COUNTS,
    ),
    matching.start_listing_match: (
        ["api_responses"],
        make_table_reader(matching.match_table),
        streams_sql.LISTING_MATCHES,
    ),
}


def write_landing_file(table, folder: Path) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (job_dir / "checkpoint/commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("start", JOBS, ids=lambda start: start.__name__)
def test_out_of_order_micro_batches_with_replay_match_batch_result(
    spark, awkward_dir, tmp_path, start
):
    table_names, read_result, reference_sql = JOBS[start]
    tables = {
        name: pq.read_table(table_path(awkward_dir, name)) for name in table_names
    }
    job_dir = tmp_path / "job"
    for run_index, batch_bounds in enumerate(
        [[(0, 0), (0, 0.3), (0.3, 0.35)], [(0.35, 1)]]
    ):
        for name, table in tables.items():
            for lower, upper in batch_bounds:
                write_landing_file(
                    table[int(lower * len(table)) : int(upper * len(table))],
                    tmp_path / name,
                )
        if run_index:
            delete_last_commit(job_dir)
        streams = (
            read_landing_stream(
                spark, str(tmp_path / name), TABLES[name], files_per_batch=1
            )
            for name in table_names
        )
        start(*streams, str(job_dir)).awaitTermination()
    assert_same_table(
        read_result(spark, str(job_dir)).toArrow(), run_sql(awkward_dir, reference_sql)
    )


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    job_dir = str(tmp_path / "job")
    landing_dir = tmp_path / "landing"
    with pytest.raises(FileNotFoundError):
        read_landing_stream(spark, str(landing_dir), FACTS)
    landing_dir.mkdir()
    original_conf = spark.conf.getAll
    query = facts.start_platform_trend(
        read_landing_stream(spark, str(landing_dir), FACTS),
        job_dir,
        every="100 milliseconds",
    )
    try:
        assert spark.conf.getAll == original_conf
        for index, (video_id, expected) in enumerate(
            [("v", (1, 1, 5)), ("v", (1, 1, 10)), ("w", (1, 2, 15))]
        ):
            pq.write_table(
                make_facts_df(
                    spark, [{"video_id": video_id, "view_count": 5}]
                ).toArrow(),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(landing_dir / f"{index}.parquet")
            # Wait twice: a file listing that started just before the file arrived would end the first wait early.
            for _ in range(2):
                query.processAllAvailable()
            trend_df = facts.platform_trend(spark, job_dir)
            assert values(
                trend_df, "active_creators", "video_count", "total_views"
            ) == [expected]
    finally:
        query.stop()


def test_alerts_are_raised_updated_and_withdrawn_without_duplicate_notifications(
    spark, tmp_path, monkeypatch
):
    job_dir = str(tmp_path / "job")
    landing_dir = tmp_path / "landing"

    def run_and_collect_alerts():
        alerts.start_er_alerts(
            read_landing_stream(spark, str(landing_dir), FACTS), job_dir
        ).awaitTermination()
        return values(
            alerts.open_alerts(spark, job_dir),
            "period_month",
            "prior_month",
            "current_er",
        )

    def write_monthly_rates(**rates):
        rows = [
            {"period_month": month, "engagement_rate": rate}
            for month, rate in rates.items()
        ]
        write_landing_file(make_facts_df(spark, rows).toArrow(), landing_dir)

    original_add = StoredTable.add

    def fail_on_notification_write(table, *args):
        if table.path.endswith("notifications"):
            raise InterruptedError("made-up failure")
        return original_add(table, *args)

    write_monthly_rates(m1=0.10, m3=0.05)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(StoredTable, "add", fail_on_notification_write)
        run_and_collect_alerts()
    assert run_and_collect_alerts() == [("m3", "m1", 0.05)]
    write_monthly_rates(m3=0.07)
    assert run_and_collect_alerts() == [("m3", "m1", 0.06)]
    write_monthly_rates(m2=0.07)
    assert run_and_collect_alerts() == [("m2", "m1", 0.07)]
    delete_last_commit(Path(job_dir))
    assert run_and_collect_alerts() == [("m2", "m1", 0.07)]
    assert sorted(
        values(
            alerts.notification_table(spark, job_dir).read(),
            "batch",
            "period_month",
            "change",
        )
    ) == [
        (0, "m3", "raised"),
        (2, "m2", "raised"),
        (2, "m3", "withdrawn"),
    ]


def test_listings_match_late_statistics_across_restarts(spark, tmp_path):
    rng = random.Random(11)
    time_offsets = [
        hours * 3600 + seconds
        for hours in (0, 6, 12)
        for seconds in (-600, -599.5, -1, 0, 0.5, 599, 600, 601)
    ]
    api_calls = []
    for response_id in rng.sample(range(1000), 160):
        video_ids, time_offset = rng.choices("abcdefgh", k=2), rng.choice(time_offsets)
        if response_id % 3:
            items = [{"id": {"videoId": video_id}} for video_id in video_ids]
        else:
            items = [
                {"id": video_id, "statistics": {"viewCount": str(rng.randrange(99))}}
                for video_id in video_ids
            ]
        api_calls.append(
            (
                response_id,
                "video_listing" if response_id % 3 else "video_stats",
                None,
                items,
                time_offset,
            )
        )

    def compute_expected_matches(received_calls):
        matches = {}
        for response_id, endpoint, _, items, time_offset in received_calls:
            for video_id in {
                item["id"]["videoId"] for item in items if endpoint == "video_listing"
            }:
                candidates = {
                    stats_id: (
                        stats_id,
                        NOON + timedelta(seconds=stats_offset),
                        int(item["statistics"]["viewCount"]),
                    )
                    for stats_id, _, _, stats_items, stats_offset in received_calls
                    for item in stats_items
                    if item["id"] == video_id and 0 <= stats_offset - time_offset <= 600
                }
                matches[response_id, video_id] = min(
                    candidates.values(), default=(None, None, None)
                )
        return sorted((*key, *match) for key, match in matches.items())

    job_dir = str(tmp_path / "job")
    landing_dir = tmp_path / "landing"
    for start, end in [(0, 100), (100, 101), (101, 102), (102, 104), (104, 160)]:
        write_landing_file(
            make_df(
                spark, API_RESPONSES, [response(*call) for call in api_calls[start:end]]
            ).toArrow(),
            landing_dir,
        )
        matching.start_listing_match(
            read_landing_stream(spark, str(landing_dir), API_RESPONSES), job_dir
        ).awaitTermination()
        matches_df = (
            matching.match_table(spark, job_dir).read().drop("channel_id", "listed_at")
        )
        assert sorted(values(matches_df)) == compute_expected_matches(api_calls[:end])


def test_new_response_rereads_only_the_affected_time_range(spark, tmp_path):
    listings = [
        response(
            hour, "video_listing", "c", [{"id": {"videoId": "v"}}], 3600 * hour + 1800
        )
        for hour in range(5)
    ]
    stats = [response(9, "video_stats", None, [{"id": "v"}], 3600 * 2 + 2000)]
    matching.extract_video_events(
        make_df(spark, API_RESPONSES, listings + stats)
    ).write.partitionBy("period").parquet(f"{tmp_path}/s")
    matches_df = matching.recompute_matches(
        matching.extract_video_events(make_df(spark, API_RESPONSES, stats)),
        f"{tmp_path}/s",
    )
    assert values(matches_df, "listing_id", "stats_id") == [(2, 9)]
    assert len({Path(path).parent for path in matches_df.inputFiles()}) == 1
    assert "GreaterThanOrEqual(fetched_at" in final_plan(matches_df)


def test_skewed_video_id_is_matched_once_per_timestamp(spark):
    events_df = spark.range(200_000).selectExpr(
        "'v' AS video_id",
        "'c' AS channel_id",
        "timestamp_seconds(id % 4 * 300) AS fetched_at",
        "if(id % 2 = 0, id, NULL) AS listing_id",
        "if(id % 2 = 1, id, NULL) AS stats_id",
        "1 AS item_position",
        "id AS view_count",
    )
    matches_df = matching.match_listings(events_df)
    assert sorted(values(matches_df.groupBy("stats_id").count())) == [
        (1, 50_000),
        (3, 50_000),
    ]
    assert "partial_min" in final_plan(matches_df).rpartition("Window")[2]
