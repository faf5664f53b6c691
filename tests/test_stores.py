"""Tests for stored tables under reloads, duplicate writes, late snapshots and interruptions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import raise_error

from reachledger.operators import history
from reachledger.operators.extracts import latest_snapshot_timestamps, in_snapshots
from reachledger.operators.normalize import conform_to_schema
from reachledger.plans import stores
from reachledger.schemas import COUNT, TEXT, TIKTOK_EXTRACTS, YOUTUBE_EXTRACTS, layout
from reachledger.sources import fact_store
from reachledger.sources.stored_table import StoredTable
from reachledger.sources.tables import read_extracts
from reachledger.workspace import create_small_df
from tests.support import (
    NOON,
    assert_same_rows,
    make_facts_df,
    read_file_contents,
    make_df,
    values,
)

PAIRS = layout(key=TEXT, value=COUNT)


@pytest.mark.parametrize("newest_by", ["step_number", "value"])
def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path, newest_by):
    table = StoredTable(
        spark,
        str(tmp_path),
        PAIRS,
        keys=("key",),
        newest_by=newest_by,
        consolidate_every=3,
    )
    rng, expected_states = random.Random(5), [{}]
    for _ in range(8):
        updates = {
            key: rng.randrange(1000)
            for key in rng.sample([None, *"abcde"], rng.randrange(4))
        }
        assert table.add(create_small_df(spark, updates.items(), PAIRS))
        if newest_by == "value":
            updates = {
                key: max(value, expected_states[-1].get(key, 0))
                for key, value in updates.items()
            }
        expected_states.append(expected_states[-1] | updates)
    assert [
        dict(values(table.read(before=step))) for step in range(9)
    ] == expected_states
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3


def test_step_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), PAIRS)
    df = spark.range(1).selectExpr("'a' AS key", "id AS value")
    with pytest.raises(Exception, match="made-up failure"):
        table.add(
            df.withColumn("key", raise_error("made-up failure").cast("string")), 0
        )
    assert values(table.read()) == []
    assert [table.add(df, step) for step in (0, 0, 1)] == [True, False, True]
    assert values(table.read()) == [("a", 0)] * 2


def test_reloading_a_month_leaves_other_partitions_unchanged(spark, tmp_path):
    months = ["2025-01", "2025-01", "2025-02", None, "", "007", "a/b=%"]
    facts_df = make_facts_df(
        spark,
        [{"period_month": month} for month in months],
        engagement_rate=float("nan"),
    )
    stores.store_facts_by_month(facts_df, str(tmp_path))
    assert_same_rows(
        fact_store.read_partitions(spark, str(tmp_path)),
        conform_to_schema(facts_df).distinct(),
    )

    other_files = {
        path: data
        for path, data in read_file_contents(tmp_path).items()
        if "2025-02" not in path
    }
    corrected_df = make_facts_df(
        spark, [{"period_month": "2025-02", "view_count": views} for views in (1, 1, 2)]
    )
    assert values(stores.store_facts_by_month(corrected_df, str(tmp_path))) == [
        ("YouTube", "2025-02", 3, 2, 3)
    ]
    assert other_files.items() <= read_file_contents(tmp_path).items()


@pytest.mark.parametrize(
    "job", [stores.upsert_video_metrics, stores.update_tier_history]
)
def test_handles_out_of_order_and_replayed_snapshots(spark, awkward_dir, tmp_path, job):
    extracts = read_extracts(spark, awkward_dir)
    snapshot_times = [latest_snapshot_timestamps(df, 4) for df in extracts]
    for index in (3, 0, 2, 0, 1):
        batch_dfs = (
            df.filter(in_snapshots(times[index]))
            for df, times in zip(extracts, snapshot_times)
        )
        result_df = job(*batch_dfs, f"{tmp_path}/shuffled")
    assert_same_rows(result_df, job(*extracts, f"{tmp_path}/in_order"))


def test_upsert_resumes_after_interruption(spark, tiny_dir, tmp_path, monkeypatch):
    youtube_df, tiktok_df = read_extracts(spark, tiny_dir)
    tiktok_df = tiktok_df.limit(0)
    expected_df = stores.upsert_video_metrics(
        youtube_df, tiktok_df, f"{tmp_path}/clean"
    )
    original_merge = history.merge_video_metrics
    attempts = []

    def fail_on_third_merge(current_df, snapshot_df):
        attempts.append(snapshot_df)
        if len(attempts) == 3:
            raise InterruptedError
        return original_merge(current_df, snapshot_df)

    monkeypatch.setattr(history, "merge_video_metrics", fail_on_third_merge)
    with pytest.raises(InterruptedError):
        stores.upsert_video_metrics(youtube_df, tiktok_df, f"{tmp_path}/stopped")
    assert_same_rows(
        stores.upsert_video_metrics(youtube_df, tiktok_df, f"{tmp_path}/stopped"),
        expected_df,
    )
    assert len(attempts) == 5


def test_late_snapshot_rows_can_split_a_tier_period(spark, tmp_path):
    weeks = [NOON + timedelta(weeks=week) for week in range(3)]
    initial_rows = [{"snapshot_ts": week, "tier": "Mid"} for week in weeks]
    late_rows = [{"snapshot_ts": weeks[1], "tier": "Nano"}] * 2

    def update_and_collect_periods(rows):
        youtube_df = make_df(spark, YOUTUBE_EXTRACTS, rows, creator_handle="ada")
        history_df = stores.update_tier_history(
            youtube_df, make_df(spark, TIKTOK_EXTRACTS, []), str(tmp_path)
        )
        return sorted(
            values(history_df, "valid_from", "valid_to", "tier", "snapshot_count")
        )

    assert update_and_collect_periods(initial_rows) == [(weeks[0], None, "Mid", 3)]
    assert update_and_collect_periods(initial_rows + late_rows) == [
        (weeks[0], weeks[1], "Mid", 1),
        (weeks[1], weeks[2], "Nano", 1),
        (weeks[2], None, "Mid", 1),
    ]


def test_changed_snapshot_with_same_row_count_updates_both_stores(spark, tmp_path):
    tiktok_df = make_df(spark, TIKTOK_EXTRACTS, [])
    for video_id, tier in (("a", "Mid"), ("b", "Nano"), ("a", "Mid"), ("a", "Mid")):
        youtube_df = make_df(
            spark,
            YOUTUBE_EXTRACTS,
            [{"video_id": video_id, "tier": tier}],
            snapshot_ts=NOON,
            creator_handle="c",
        )
        videos_df = stores.upsert_video_metrics(
            youtube_df, tiktok_df, f"{tmp_path}/videos"
        )
        assert values(
            stores.update_tier_history(youtube_df, tiktok_df, f"{tmp_path}/tiers"),
            "tier",
        ) == [tier]
    assert sorted(values(videos_df, "video_id")) == ["a", "b"]
    assert [
        spark.read.parquet(str(step_dir)).count()
        for step_dir in tmp_path.glob("videos/youtube/*")
    ] == [1, 1, 1]


def test_single_key_lookup_reads_one_bucket_per_step(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path),
        PAIRS,
        keys=("key",),
        consolidate_every=3,
        bucket_by=("key",),
    )
    StoredTable(spark, str(tmp_path), PAIRS).add(
        create_small_df(spark, [("7", 7)], PAIRS)
    )
    for step in range(1, 5):
        table.add(
            spark.range(0 if step == 2 else 200).selectExpr(
                "string(id) AS key", f"id + {step} AS value"
            )
        )
    keys_df = create_small_df(spark, [("7", None)], PAIRS)
    assert [
        values(table.read_matching(keys_df, before), "value")
        for before in (0, 1, 3, None)
    ] == [[], [7], [8], [11]]
    assert (
        len({path.split("/")[-2] for path in table.read_matching(keys_df).inputFiles()})
        == 1
    )
    assert table.read().count() == 200


def test_only_superseded_steps_from_current_run_expire(spark, tmp_path):
    previous_run_df = spark.range(1).selectExpr(
        "0L AS step_number", "'old' AS key", "id AS value"
    )
    previous_run_df.write.parquet(f"{tmp_path}/0000000000-changes-added")
    table = StoredTable(
        spark, str(tmp_path), PAIRS, keys=("key",), consolidate_every=2, expires=True
    )
    for step in range(1, 7):
        table.add(create_small_df(spark, [(str(step % 2), step)], PAIRS))
    assert sorted(int(step.name[:10]) for step in tmp_path.iterdir()) == [0, 4, 5, 6]
    assert dict(values(table.read())) == {"old": 0, "0": 6, "1": 5}
