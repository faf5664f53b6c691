"""Tests for the command-line interface."""

import json

import pytest

from reachledger import cli
from reachledger.sources.csv_files import write_csv
from reachledger.sources.tables import table_path
from tests.support import read_exported_rows, make_facts_df

INPUT_TABLES = {
    "--roster": "creator_roster",
    "--responses": "api_responses",
    "--youtube": "youtube_raw",
    "--tiktok": "tiktok_raw",
    "--facts": "video_facts",
    "--planned": "video_facts",
    "--playbooks": "campaign_playbooks",
    "--tests": "holdout_tests",
    "--arms": "holdout_arms",
    "--volumes": "creator_search_volume",
}


@pytest.mark.parametrize(
    "script",
    [
        "pull-youtube --roster --responses --raw-dir raw; land-tiktok --tiktok --raw-dir raw;"
        "model --raw-dir raw --model-dir out --fact-csv",
        "export-facts --facts --export-dir out",
        "quarantine-responses --responses --output-dir out",
        "validate-snapshots --youtube --tiktok --output-dir out",
        "backfill --files archive --store-dir out",
        "store-months --facts --store-dir out",
        "upsert-videos --youtube --tiktok --store-dir out",
        "phase-reports --facts --playbooks --output-dir out",
        "assign-holdouts --roster --output-dir out --seed=3;"
        "measure-assignment --assignment out/assignment --playbooks --volumes --output-dir out"
        " --first-day=2025-02-03 --last-day=2025-03-02",
        "measure-holdouts --tests --arms --volumes --output-dir out",
        "forecast --facts --output-dir out --first-day=2025-03-01",
        "train-strong-er --facts --output-dir fit; score-strong-er --planned --model-dir fit/model --output-dir out",
        "stream-pull-health --responses --job-dir out --files-per-batch=1",
    ],
    ids=lambda script: script.split()[0],
)
def test_commands_run_and_write_their_output(spark, tiny_dir, tmp_path, script):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive/youtube_raw_1.csv").write_text("video_id\nv\n")
    for line in script.split(";"):
        command, *tokens = line.split()
        arguments = [command]
        for token in tokens:
            arguments.append(token if token.startswith("--") else str(tmp_path / token))
            if token in INPUT_TABLES:
                arguments.append(table_path(tiny_dir, INPUT_TABLES[token]))
        assert cli.main(arguments) == 0
    assert [*tmp_path.glob("out/**/*.parquet"), *tmp_path.glob("out/**/*.csv")]


def test_query_command_prints_or_exports_results(spark, tiny_dir, tmp_path, capsys):
    assert cli.main(["query", "top_formats", "--data-dir", tiny_dir]) == 0
    assert "content_format" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "top_formats",
                "--data-dir",
                tiny_dir,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(read_exported_rows(tmp_path / "top_formats")) == 5


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--" in capsys.readouterr().out


def test_cli_applies_rule_overrides_and_reads_csv_facts(spark, tmp_path, capsys):
    measures = {
        "engagement_rate": 0.01,
        "view_reach_ratio": 0.05,
        "watch_time_index": 1.0,
    }
    write_csv(make_facts_df(spark, [measures]), f"{tmp_path}/facts.csv")
    (tmp_path / "rules.json").write_text(json.dumps({"scoring": {"scale_from": 10}}))
    options = ["--facts", f"{tmp_path}/facts.csv", "--readout-dir", f"{tmp_path}/out"]
    assert cli.main(["readout", *options, "--rules", f"{tmp_path}/rules.json"]) == 0
    assert "top_performers:" in capsys.readouterr().out
    assert (
        read_exported_rows(tmp_path / "out/budget_reallocation")[0]["scale_count"]
        == "1"
    )


def test_cli_reports_missing_input_columns(spark, tiny_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "report",
                "--facts",
                table_path(tiny_dir, "tiktok_raw"),
                "--export-dir",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "lacks required columns: audience_size" in capsys.readouterr().err
