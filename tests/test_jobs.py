"""Test batch job outputs, failure handling and recovery."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, upper

from reachledger import cli
from reachledger.operators import views
from reachledger.operators.extracts import newest_snapshots
from reachledger.plans import ingest, model, quarantine, readout, report, studies
from reachledger.plans.refresh import refresh
from reachledger.rules import DOCUMENTED_RULES
from reachledger.schemas import FACTS, TIKTOK_SNAPSHOT, YOUTUBE_SNAPSHOT
from reachledger.sources import snapshots
from reachledger.sources.csv_files import read_csv, read_export, write_csv
from reachledger.sources.tables import read_extracts, read_facts, read_table, table_path
from tests.support import assert_same_rows, read_exported_rows, make_facts_df, values

RUN_TIME = datetime(2025, 7, 9, 6, tzinfo=UTC)
REFRESH_INPUTS = ("creator_roster", "api_responses", "tiktok_raw")


def test_csv_round_trip_preserves_text(spark, tmp_path):
    titles = [
        "",
        None,
        " padded ",
        'say "hi", then',
        "a\r\nb",
        "\n\n",
        "back\\",
        '\\"',
        "#1 🧴",
        "NaN",
    ]
    facts = make_facts_df(
        spark,
        [
            {"title": title, "platform": title, "engagement_rate": 1e-7}
            for title in titles
        ],
    )
    write_csv(facts, f"{tmp_path}/facts")
    assert_same_rows(read_export(spark, f"{tmp_path}/facts", FACTS), facts)
    assert_same_rows(read_csv(spark, f"{tmp_path}/facts", FACTS), facts)


def test_external_csv_columns_are_matched_by_name(spark, tmp_path):
    text = 'view_count,notes,title\r\n370.0,x,"two\nlines ""quoted"""\r\noff,,\r\n'
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    df = read_csv(spark, f"{tmp_path}/a.csv", YOUTUBE_SNAPSHOT)
    assert df.columns == ["title", "view_count"]
    assert values(df) == [('two\nlines "quoted"', 370), (None, None)]


def test_snapshot_names_are_in_utc():
    assert (
        snapshots.format_timestamp(
            datetime(2025, 1, 1, 1, 2, 3, tzinfo=timezone(timedelta(hours=2)))
        )
        == "20241231_230203"
    )


def test_landing_is_atomic_and_idempotent(spark, tiny_dir, tmp_path):
    tiktok = read_table(spark, tiny_dir, "tiktok_raw")
    with pytest.raises(Exception, match="made-up failure"):
        ingest.land_tiktok(
            tiktok.withColumn("brand", raise_error("made-up failure").cast("string")),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())

    ingest.land_tiktok(tiktok, str(tmp_path))
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    ingest.land_tiktok(tiktok.repartition(3), str(tmp_path))
    ingest.land_newest(tiktok, str(tmp_path), snapshots.TIKTOK_PREFIX)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == original_mtimes
    snapshot_dirs = [
        str(path) for path in tmp_path.glob("tiktok_synthetic_2025????_??????")
    ]
    assert len(snapshot_dirs) == 4
    assert_same_rows(
        read_export(spark, snapshot_dirs, TIKTOK_SNAPSHOT).fillna(-1),
        tiktok.drop("snapshot_ts").fillna(-1),
    )


def test_landing_updates_snapshots_with_late_and_corrected_rows(
    spark, tiny_dir, tmp_path
):
    tiktok = read_table(spark, tiny_dir, "tiktok_raw")
    batches = [
        tiktok.filter("hash(video_id) > 0"),
        tiktok,
        tiktok.withColumn("tier", upper("tier")),
    ]
    for i, batch_df in enumerate(batches):
        expected = ingest.land_tiktok(batch_df, f"{tmp_path}/fresh{i}")
        assert_same_rows(ingest.land_tiktok(batch_df, f"{tmp_path}/reused"), expected)


def test_next_refresh_ingests_late_arriving_rows(spark, tiny_dir, tmp_path):
    roster, responses, tiktok = (
        read_table(spark, tiny_dir, name) for name in REFRESH_INPUTS
    )
    for day, batch_df in enumerate([tiktok.filter("hash(video_id) > 0"), tiktok]):
        counts = refresh(
            roster, responses, batch_df, str(tmp_path), RUN_TIME + timedelta(day)
        )
        assert values(counts.filter("platform = 'TikTok'"), "row_count") == [
            newest_snapshots(batch_df).count()
        ]
    assert [
        row["status"] for row in read_exported_rows(tmp_path / "readout/data_sources")
    ] == ["current"] * 2


def test_build_model_reads_only_latest_snapshots_by_filename(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "model"
    raw_dir.mkdir()
    header = "creator_handle,tier,campaign,video_id,published_date,content_format,view_count,engagement_rate"
    youtube_header = (
        f"{header},like_count,comment_count,subscriber_count,watch_time_index\n"
    )
    (raw_dir / "youtube_raw_20250102_000000.csv").write_text(
        f"{youtube_header}ada,Mid,c,v,2025-01-01,Haul,100,0.03,2,1,100,5\n"
    )
    (raw_dir / "youtube_raw_20250101_000000.csv").write_text(
        "written later, and not even a table"
    )
    latest_df = snapshots.read_latest_snapshot(
        spark, str(raw_dir), snapshots.YOUTUBE_PREFIX, YOUTUBE_SNAPSHOT
    )
    assert values(latest_df, "video_id") == ["v"]
    with pytest.raises(FileNotFoundError, match="tiktok_synthetic_"):
        model.build_model(spark, str(raw_dir), str(output_dir))
    assert not output_dir.exists()

    tiktok_csv = (
        f"{header},follower_count,view_follower_ratio,duration_sec,tiktok_handle\n"
    )
    tiktok_csv += "bo,Nano,c,t,2025-02-01,Haul,9,0.12,9,1,600,@bo\n"
    (raw_dir / "tiktok_synthetic_20250101_000000.csv").write_text(tiktok_csv)
    for _ in range(2):
        counts = model.build_model(spark, str(raw_dir), str(output_dir))
    assert counts.tables == {
        "analytics": 2,
        "creator_scorecard": 2,
        "platform_summary": 2,
    }
    assert counts.platforms == {"YouTube": 1, "TikTok": 1}
    assert [
        row["performance_score"]
        for row in read_exported_rows(output_dir / "creator_scorecard")
    ] == ["140.0", "112.5"]
    assert [
        row["period_month"]
        for row in read_exported_rows(output_dir / "platform_summary")
    ] == ["2025-02", "2025-01"]


def test_exports_preserve_view_rows_and_sort_order(spark, tiny_dir, tmp_path):
    facts = read_facts(spark, tiny_dir)
    spark.range(1).createOrReplaceTempView("vw_alerts")
    row_counts = report.export_views(facts, str(tmp_path))
    assert spark.sql("SELECT * FROM analytics").count() == facts.count()
    for name, view in views.dashboard_views().items():
        exported_df = report.read_view(spark, str(tmp_path), name)
        assert_same_rows(exported_df, spark.sql(f"SELECT * FROM {name}"))
        exported_rows = read_exported_rows(tmp_path / name)
        assert len(exported_rows) == row_counts[name]
        if view.order:
            string_cols = [
                col for col, dtype in exported_df.dtypes if dtype == "string"
            ]
            expected = view.with_positions(facts).orderBy("sort_position").fillna("")
            assert [
                tuple(row[col] for col in string_cols) for row in exported_rows
            ] == values(expected, *string_cols)


def test_failed_registration_preserves_existing_views(spark):
    views.register_views(make_facts_df(spark, [{}]))
    with pytest.raises(AnalysisException, match="watch_time_index"):
        views.register_views(make_facts_df(spark, [{}, {}]).drop("watch_time_index"))
    assert spark.table("analytics").count() == 1


def test_report_cli_applies_documented_rules(spark, tiny_dir, tmp_path, capsys):
    facts_path = table_path(tiny_dir, "video_facts")
    assert (
        cli.main(
            [
                "report",
                "--facts",
                facts_path,
                "--export-dir",
                str(tmp_path),
                "--documented",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count(" rows\n") == 8
    header = list(read_exported_rows(tmp_path / "vw_creator_scorecard")[0])
    assert header[header.index("avg_wti") + 1] == "best_format"
    assert "Mixed" in {
        row["overall_performance"]
        for row in read_exported_rows(tmp_path / "vw_creator_video_metrics")
    }
    assert {
        row["alert_status"] for row in read_exported_rows(tmp_path / "vw_alerts")
    } == {
        "🔴 Declining ER (>20% drop)",
        "🟡 Slight ER Decline",
        "🟢 Stable",
    }


def test_readout_exports_every_section(spark, sample_dir, tmp_path):
    sections = readout.deliver_readout(read_facts(spark, sample_dir), str(tmp_path))
    assert all((tmp_path / name / "part-000000.csv").exists() for name in sections)
    rows_by_section = {name: read_exported_rows(tmp_path / name) for name in sections}
    assert [row["tier"] for row in rows_by_section.pop("tier_comparison")][:4] == [
        "Mega",
        "Macro",
        "Mid",
        "Micro",
    ]
    assert {name: len(rows) for name, rows in rows_by_section.items()} == {
        "program_numbers": 3,
        "top_performers": 3,
        "top_formats": 5,
        "funnel_distribution": 6,
        "budget_reallocation": 1,
        "cpe_gap": 1,
    }


def test_refresh_resumes_after_interruption_at_each_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    inputs = [read_table(spark, tiny_dir, name) for name in REFRESH_INPUTS]
    baseline_dir = tmp_path / "clean"
    resumed_dir = tmp_path / "stopped"
    expected = refresh(*inputs, str(baseline_dir), RUN_TIME)

    calls = []

    def interrupt_after_first_call(module, name):
        original_func = getattr(module, name)

        def wrapper(*args, **kwargs):
            result = original_func(*args, **kwargs)
            calls.append(name)
            if calls.count(name) == 1:
                raise InterruptedError(name)
            return result

        monkeypatch.setattr(module, name, wrapper)

    stages = {
        "pull_youtube": ingest,
        "build_model": model,
        "export_views": report,
        "deliver_readout": readout,
    }
    for name, module in stages.items():
        interrupt_after_first_call(module, name)
    for name in stages:
        with pytest.raises(InterruptedError, match=name):
            refresh(*inputs, str(resumed_dir), RUN_TIME)
    for _ in range(2):
        assert_same_rows(refresh(*inputs, str(resumed_dir), RUN_TIME), expected)
    assert calls == [name for name in stages for _ in range(2)]
    for export_dir in [
        *baseline_dir.glob("dashboard/*"),
        *baseline_dir.glob("readout/*"),
        baseline_dir / "model/creator_scorecard",
    ]:
        resumed_rows = read_exported_rows(
            resumed_dir / export_dir.relative_to(baseline_dir)
        )
        assert sorted(map(str, resumed_rows)) == sorted(
            map(str, read_exported_rows(export_dir))
        )

    with pytest.raises(ValueError, match="new run time"):
        refresh(*inputs, str(resumed_dir), RUN_TIME - timedelta(days=7))
    with pytest.raises(ValueError, match="new run time"):
        refresh(*inputs, str(resumed_dir), RUN_TIME, DOCUMENTED_RULES)


def test_validation_keeps_every_row_unchanged(spark, sample_dir, tmp_path):
    youtube, tiktok = read_extracts(spark, sample_dir)
    with pytest.raises(
        ValueError, match="TikTok extract lacks required columns: like_count, tier"
    ):
        quarantine.validate_snapshots(
            youtube, tiktok.drop("tier", "like_count"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())

    quarantine.validate_snapshots(youtube, tiktok, str(tmp_path))
    validated_df = spark.read.parquet(f"{tmp_path}/tiktok")
    assert_same_rows(
        validated_df.drop("verdict", "outcome").fillna(-1), tiktok.fillna(-1)
    )
    assert set(
        values(validated_df.withColumn("ok", F.col("verdict") == "ok"), "outcome", "ok")
    ) == {
        ("accepted", True),
        ("quarantine", False),
    }


def test_phase_reports_are_partitioned_by_campaign(spark, tiny_dir, tmp_path):
    facts = read_facts(spark, tiny_dir)
    playbooks = read_table(spark, tiny_dir, "campaign_playbooks")
    campaigns = set(
        values(
            studies.report_playbook_phases(facts, playbooks, str(tmp_path)), "campaign"
        )
    ) - {None}
    assert len(campaigns) > 1
    for campaign in campaigns:
        rows = read_exported_rows(tmp_path / "phase_reports" / f"report={campaign}")
        assert {row["campaign"] for row in rows} == {campaign}


def test_refresh_with_empty_pull_keeps_previous_snapshot(spark, tiny_dir, tmp_path):
    roster, responses, tiktok = (
        read_table(spark, tiny_dir, name) for name in REFRESH_INPUTS
    )

    def refresh_with_empty_pull(week):
        counts = refresh(
            roster,
            responses.limit(0),
            tiktok,
            str(tmp_path),
            RUN_TIME + timedelta(weeks=week),
        )
        status = read_exported_rows(tmp_path / "readout/data_sources")[0]["status"]
        return values(counts.filter("platform = 'YouTube'"), "row_count"), status

    assert refresh_with_empty_pull(week=0) == ([0], "absent")
    pull = ingest.pull_youtube(
        roster, responses, f"{tmp_path}/raw", RUN_TIME + timedelta(weeks=1)
    )
    assert refresh_with_empty_pull(week=2) == ([pull.videos.count()], "stale")
