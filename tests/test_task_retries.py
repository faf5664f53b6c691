"""Tests that retrying a partially completed task neither drops nor duplicates rows."""

import pytest
from pyspark import TaskContext

from reachledger.operators.keyed import attach_salted
from reachledger.operators.ordering import with_sort_position
from reachledger.plans.output import write_counted
from reachledger.sources.snapshots import write_snapshots
from tests.support import read_exported_rows, values

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def unreliable(spark):
    """Return a DataFrame of sequential IDs whose tasks each fail on the first attempt, after emitting their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    df = spark.range(0, NUM_ROWS, 1, 3)
    return df.mapInArrow(fail_once, df.schema)


def test_exported_rows_and_count_are_correct_after_retry(unreliable, tmp_path):
    assert write_counted(unreliable, f"{tmp_path}/export") == NUM_ROWS
    assert sorted(
        int(row["id"]) for row in read_exported_rows(tmp_path / "export")
    ) == list(range(NUM_ROWS))


def test_snapshot_row_counts_are_correct_after_retry(unreliable, tmp_path):
    write_snapshots(
        unreliable.selectExpr("timestamp_seconds(id % 2) AS snapshot_ts", "id"),
        str(tmp_path),
        "raw_",
    )
    assert [
        len(read_exported_rows(snapshot_dir)) for snapshot_dir in tmp_path.glob("raw_*")
    ] == [NUM_ROWS // 2] * 2


def test_sort_positions_are_correct_after_retry(unreliable):
    assert sorted(values(with_sort_position(unreliable, ["id"]))) == [
        (row_id, row_id + 1) for row_id in range(NUM_ROWS)
    ]


def test_salted_join_is_correct_after_retry(spark, unreliable):
    joined_df = attach_salted(
        unreliable.selectExpr("id", "0L AS key"),
        spark.range(1).toDF("key"),
        ["key"],
        "inner",
    )
    assert sorted(values(joined_df, "id")) == list(range(NUM_ROWS))
