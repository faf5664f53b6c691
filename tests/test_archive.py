"""Test the archive readers against Python's built-in CSV and JSON parsers. Malformed files are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from reachledger.plans.stores import backfill_archive, report_unreadable_files
from reachledger.queries import archive as queries
from reachledger.queries.facts_sql import youtube_facts
from reachledger.schemas import (
    ARCHIVE_FILES,
    COUNT,
    DATE,
    LEGACY_EXTRACT,
    TEXT,
    prepend_columns,
)
from reachledger.sources import archive
from reachledger.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    assert_same_table,
    read_exported_rows,
    make_df,
    run_sql,
    values,
)

RECORDS = prepend_columns(LEGACY_EXTRACT, file_path=TEXT)


def cast_value(value, data_type):
    if value in (None, "") or data_type == TEXT:
        return value or None
    try:
        if data_type == DATE and isinstance(value, str):
            return date.fromisoformat(value)
        if data_type == DATE:
            return date(1970, 1, 1) + timedelta(milliseconds=value)
        number = float(value)
    except ValueError:
        return None
    if data_type == COUNT:
        return int(number) if number.is_integer() else None
    return None if math.isnan(number) else number


def parse_file(path, text):
    if path.endswith(".csv"):
        return list(csv.DictReader(io.StringIO(text, newline="")))
    try:
        return json.loads(text)
    except ValueError:
        return []


def expected_records(spark, files, suffix=(".csv", ".json")):
    rows = [
        {
            "file_path": path,
            **{
                field.name: cast_value(record.get(field.name), field.dataType)
                for field in LEGACY_EXTRACT
            },
        }
        for path, text in files.items()
        if path.endswith(suffix)
        for record in parse_file(path, text)
    ]
    return make_df(spark, RECORDS, rows)


def make_files_df(spark, files):
    return make_df(
        spark,
        ARCHIVE_FILES,
        [{"file_path": path, "file_text": text} for path, text in files.items()],
    )


def write_files(folder, files):
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    rows = pq.read_table(table_path(sample_dir, "legacy_files")).to_pylist()
    return {row["file_path"]: row["file_text"] for row in rows}


def test_sample_archive_matches_python_parsers(spark, sample_dir, sample_files):
    assert_same_rows(
        queries.read_legacy_csv(spark, sample_dir),
        expected_records(spark, sample_files, ".csv"),
    )
    assert_same_rows(
        queries.read_legacy_json(spark, sample_dir),
        expected_records(spark, sample_files, ".json"),
    )


def test_reads_latest_snapshot_from_sample_archive(spark, sample_dir, sample_files):
    snapshot_name = max(
        path.split("/")[0].removesuffix(".csv") for path in sample_files
    )
    latest_df = queries.read_latest_snapshot(spark, sample_dir)
    assert set(values(latest_df, "snapshot_name")) == {snapshot_name}
    latest_files = {
        path: text
        for path, text in sample_files.items()
        if path.startswith(snapshot_name)
    }
    assert_same_rows(
        latest_df.drop("snapshot_name"), expected_records(spark, latest_files, ".csv")
    )


def test_sample_archive_backfill_matches_reference_sql(
    spark, sample_dir, sample_files, tmp_path
):
    pq.write_table(
        expected_records(spark, sample_files).toArrow(), tmp_path / "records.parquet"
    )
    source_sql = f"""(
        SELECT *, view_count / if(subscriber_count = 0, 1, subscriber_count) AS view_reach_ratio,
               NULL::BIGINT AS share_count, NULL::DOUBLE AS watch_through_rate,
               NULL AS modeled_spend_usd, NULL AS cost_per_engagement
        FROM '{tmp_path}/records.parquet')"""
    expected = run_sql(sample_dir, youtube_facts(source_sql, "file_path,"))
    assert_same_table(
        queries.backfill_legacy_facts(spark, sample_dir).toArrow(), expected
    )


def test_archive_directory_matches_archive_table(spark, sample_files, tmp_path):
    folder = tmp_path / "old extracts ü"
    write_files(folder, sample_files)
    files_df = archive.read_archive_files(spark, f"{folder}/")
    assert_same_rows(
        archive.parse_all_records(files_df), expected_records(spark, sample_files)
    )


def test_csv_quoting_round_trips_random_text(spark):
    rng = random.Random(3)
    files = {}
    for i in range(200):
        header = rng.sample(
            ["title", "tags", "brand", "notes", "tier"], rng.randint(1, 5)
        )
        buffer = io.StringIO(newline="")
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(rng.randrange(6)):
            writer.writerow(
                "".join(rng.choices('",\r\n\\ $aé🧴', k=rng.randrange(6)))
                for _ in header
            )
        files[f"{i}.csv"] = buffer.getvalue()
    assert_same_rows(
        archive.parse_csv_records(make_files_df(spark, files)),
        expected_records(spark, files),
    )


def test_parses_malformed_and_edge_case_csv(spark):
    files = {
        "empty.csv": "",
        "header_only.csv": "title,view_count\r\n",
        "ragged.csv": 'title,view_count\n\n5" heels,370.0\r\n\r\nshort\nlong,1,2,3\n"a"b,off\n x ,1.5',
        "numbers.csv": "engagement_rate,published_date,like_count\n1e-3,2025-02-30,1e3\nNaN,2025-01-02,-4\n1d,x,1f\n",
        "long.csv": 'title\n"' + '""x,\n' * 25_000 + '"\n',
    }
    assert_same_rows(
        archive.parse_csv_records(make_files_df(spark, files)),
        expected_records(spark, files),
    )
    bom_df = make_files_df(
        spark, {"a.csv": f"{chr(0xFEFF)}view_count\n9007199254740993\n"}
    )
    assert values(archive.parse_csv_records(bom_df), "view_count") == [9007199254740993]


def test_malformed_json_is_skipped_and_reported(spark, tmp_path):
    malformed_files = {
        "cut.json": '[{"title": "a"}, {"title": "b"',
        "object.json": '{"title": "a"}',
        "mixed.json": '[{"title": "a"}, 3]',
        "gap.json": '[{"title": "a"}, null]',
        "trailing.json": '[{"title": "a"}] []',
        "members.json": '[{"title": "a"}],"x":1',
        "blank.json": "",
    }
    valid_files = {
        "none.json": "[]",
        "odd.json": '[{"title": "", "like_count": "off", "engagement_rate": NaN, "published_date": -1, "x": {}},\n{}]',
    }
    files_df = make_files_df(spark, malformed_files | valid_files)
    assert_same_rows(
        archive.parse_json_records(files_df), expected_records(spark, valid_files)
    )
    assert report_unreadable_files(files_df, str(tmp_path)) == len(malformed_files)
    assert {
        row["file_path"] for row in read_exported_rows(tmp_path / "unreadable_files")
    } == set(malformed_files)


@pytest.mark.parametrize(
    "newest",
    ["youtube_raw_3.csv", "youtube_raw_3/part.csv", "youtube_raw_3/deep/part.csv"],
)
def test_selects_latest_snapshot_by_file_or_directory_name(spark, tmp_path, newest):
    files = {
        newest: "title\nnew\n",
        "youtube_raw_1.csv": "title\nwritten later\n",
        "youtube_raw_2/part.csv": "title\nolder\n",
        "youtube_raw_4/part.json": "[{}]",
        "zebra.csv": "title\nother\n",
    }
    write_files(tmp_path, files)
    from_disk_df = archive.read_latest_snapshot(spark, str(tmp_path))
    for latest_df in (
        archive.parse_latest_snapshot(make_files_df(spark, files)),
        from_disk_df,
    ):
        assert values(latest_df, "snapshot_name", "file_path", "title") == [
            ("youtube_raw_3", newest, "new")
        ]
    assert [path.endswith(newest) for path in from_disk_df.inputFiles()] == [True]


def test_archive_without_snapshots_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="youtube_raw_"):
        archive.parse_latest_snapshot(make_files_df(spark, {"notes.csv": "a\n"}))
    with pytest.raises(FileNotFoundError, match="youtube_raw_"):
        archive.read_latest_snapshot(spark, str(tmp_path))


def test_backfill_loads_each_file_exactly_once(spark, tmp_path):
    initial_files = {"a.csv": "video_id\nv\nv\n", "b.json": '[{"video_id": "w"'}
    assert values(
        backfill_archive(make_files_df(spark, initial_files), str(tmp_path)), "video_id"
    ) == ["v", "v"]
    repaired_df = make_files_df(
        spark, initial_files | {"b.json": '[{"video_id": "w"}]'}
    )
    for _ in range(2):
        assert sorted(
            values(backfill_archive(repaired_df, str(tmp_path)), "video_id")
        ) == ["v", "v", "w"]
