"""Tests for stable export file names, recovery from failed writes, and reuse of shared aggregates."""

import math
import re
from datetime import date

import pytest
from pyspark.sql.functions import array, explode, lit, raise_error

from reachledger.operators import readout, shared_totals, views
from reachledger.operators.normalize import conform_to_schema
from reachledger.plans import report
from reachledger.plans.output import write_parquet
from reachledger.rules import DEFAULT_RULES, DOCUMENTED_RULES
from reachledger.schemas import FACTS
from reachledger.sources import filesystem
from reachledger.sources.csv_files import write_csv
from reachledger.sources.tables import read_facts
from tests.support import (
    assert_same_rows,
    read_exported_rows,
    make_facts_df,
    read_file_contents,
    final_plan,
    values,
)


def test_part_files_are_numbered_sequentially_when_partition_count_changes(
    spark, tmp_path
):
    for num_partitions in (1, 12, 2):
        write_csv(
            spark.range(0, num_partitions, 1, num_partitions), f"{tmp_path}/export/"
        )
        assert sorted(
            part_file.name for part_file in tmp_path.glob("export/*.csv")
        ) == [f"part-{n:06d}.csv" for n in range(num_partitions)]
        assert [
            int(row["id"]) for row in read_exported_rows(tmp_path / "export")
        ] == list(range(num_partitions))
    assert len(list(tmp_path.glob(f"{filesystem.SUPERSEDED_DIR}/export-*"))) == 2


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_failed_write_or_publish_preserves_previous_output(
    spark, tmp_path, monkeypatch, write
):
    write(spark.range(3), f"{tmp_path}/output")
    original_contents = read_file_contents(tmp_path)
    original_publish = filesystem.publish
    with pytest.raises(Exception, match="made-up failure"):
        write(
            spark.range(3).select(
                raise_error("made-up failure").cast("long").alias("id")
            ),
            f"{tmp_path}/output",
        )

    def fail_staging_publish(session, source, target):
        if ".staging-" in source:
            raise InterruptedError
        original_publish(session, source, target)

    monkeypatch.setattr(filesystem, "publish", fail_staging_publish)
    with pytest.raises(InterruptedError):
        write(spark.range(5), f"{tmp_path}/output")
    assert read_file_contents(tmp_path) == original_contents


def test_fact_export_round_trips_values_except_empty_strings_and_nan(spark, tmp_path):
    titles = ["NA", "null", " x ", " ", 'a,"b"\\', "\r", "a\rb\nc\r\nd", "Ünï 🧴", None]
    common_fields = {
        "view_count": 2**62,
        "engagement_rate": 0.1 + 0.2,
        "published_date": date(1969, 12, 31),
    }
    lossless_df = make_facts_df(
        spark, [{"title": title} for title in titles * 2], **common_fields
    )
    lossy_df = make_facts_df(spark, [{"title": "", "engagement_rate": math.nan}])
    exported = report.export_facts(
        lossless_df.union(lossy_df).withColumn("extra", lit(1)), str(tmp_path)
    )
    assert sorted(values(exported), key=str) == sorted(
        values(lossless_df.union(make_facts_df(spark, [{}]))), key=str
    )
    first_row = read_exported_rows(tmp_path / "analytics")[0]
    assert (list(first_row), first_row["published_date"]) == (FACTS.names, "1969-12-31")
    assert all(path.endswith(".csv") for path in spark.table("vw_alerts").inputFiles())


def test_registered_sql_views_preserve_sort_order(spark, tiny_dir):
    facts = read_facts(spark, tiny_dir)
    views.register_views(facts)
    for name, view in views.dashboard_views().items():
        if view.order:
            expected = (
                view.with_positions(facts)
                .orderBy("sort_position")
                .drop("sort_position")
                .collect()
            )
            assert spark.sql(f"SELECT * FROM {name}").collect() == expected
    assert spark.sql("SELECT * FROM vw_alerts LIMIT 5").collect() == expected[:5]


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, DOCUMENTED_RULES], ids=["standard", "documented"]
)
def test_shared_totals_produce_same_views_with_skewed_video_id(
    spark, awkward_dir, rules
):
    facts = read_facts(spark, awkward_dir)
    if rules is DEFAULT_RULES:
        skewed_df = facts.withColumns(
            {"video_id": lit("viral"), "copy": explode(array(lit(1), lit(2)))}
        )
        facts = facts.union(conform_to_schema(skewed_df))
    totals = shared_totals.build_shared_totals(facts, rules)
    for build in [
        *(view.build for view in views.dashboard_views(rules).values() if view.order),
        readout.program_numbers,
    ]:
        assert_same_rows(build(totals), build(facts))


def test_summaries_use_two_scans_and_one_video_level_shuffle(
    spark, tiny_dir, monkeypatch
):
    facts = read_facts(spark, tiny_dir)
    totals = shared_totals.build_shared_totals(facts)
    views_scanning_facts = [
        name
        for name, view in views.dashboard_views().items()
        if view.build(totals).inputFiles() == facts.inputFiles()
    ]
    assert views_scanning_facts == ["vw_creator_video_metrics"]
    monkeypatch.setattr(shared_totals, "work_table", final_plan)
    plan = shared_totals.build_shared_totals(facts).cells
    assert plan.count("FileScan") == 2
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "grain",
        "repeated_id",
    ]
