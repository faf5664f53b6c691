"""Test physical plan properties that determine query performance at scale."""

import re
from types import SimpleNamespace

import pytest

from reachledger import workspace
from reachledger.queries import (
    archive,
    content,
    dashboard,
    facts,
    history,
    identity,
    ingest,
    lift,
    scorecards,
    spend,
)
from reachledger.sources import fact_store
from tests.support import make_facts_df, final_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single)", plan))


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (facts.analytics_table, 0),
        (facts.tiktok_metric_audit, 0),
        (archive.read_legacy_csv, 0),
        (archive.read_legacy_json, 0),
        (dashboard.vw_creator_video_metrics, 0),
        (ingest.flatten_video_stats, 1),
        (ingest.recent_videos, 1),
        (scorecards.scorecard_platform_reach, 1),
        (scorecards.top_performers, 1),
        (history.snapshot_changes, 1),
        (identity.cross_platform_creator_totals, 1),
        (scorecards.recommendation_disagreement, 2),
        (dashboard.rolling_creator_engagement, 2),
        (content.top_videos_per_campaign, 2),
        (lift.cross_platform_sequencing, 3),
        (spend.contracted_spend, 5),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(
    spark, sample_dir, query, most_shuffles
):
    plan = final_plan(query(spark, sample_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = final_plan(scorecards.program_totals(spark, sample_dir))
    assert (
        "ReadSchema: struct<view_count:bigint,total_engagements:bigint,modeled_spend_usd:double>"
        in plan
    )


def test_snapshot_filter_is_pushed_down(spark, sample_dir):
    plan = final_plan(facts.analytics_table(spark, sample_dir))
    assert len(re.findall(r"PushedFilters: .*EqualTo\(snapshot_ts", plan)) == 2


@pytest.mark.parametrize(
    "query",
    [ingest.flatten_channel_search, ingest.recent_videos, ingest.flatten_video_stats],
)
def test_endpoint_filter_is_pushed_down_and_json_is_parsed_once(
    spark, sample_dir, query
):
    plan = final_plan(query(spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "EqualTo(endpoint," in plan


def test_archived_json_is_parsed_once(spark, sample_dir):
    assert (
        final_plan(archive.read_legacy_json(spark, sample_dir)).count("from_json(") == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .*, 10, Partial",
        final_plan(content.top_videos_per_campaign(spark, sample_dir)),
    )


def test_month_filter_prunes_partitions(spark, tmp_path):
    facts_df = make_facts_df(
        spark, [{"period_month": "2025-01"}, {"period_month": "2025-02"}]
    )
    fact_store.overwrite_partitions(facts_df, str(tmp_path))
    for part_file in tmp_path.glob("*/period_month=2025-02/*.parquet"):
        part_file.write_text("made-up damage, which reading the file would trip over")
    assert (
        len(
            fact_store.read_partitions(spark, str(tmp_path))
            .where("period_month = '2025-01'")
            .collect()
        )
        == 1
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (part_file,) = workspace.work_table(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in part_file


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.workspace_root(mock_spark)
