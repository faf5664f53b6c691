"""Entry point for the scheduled refresh, which runs the pull, land, model, report and readout stages."""

import hashlib
import json
import logging
import posixpath
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reachledger.plans import ingest, model, readout, report
from reachledger.plans.output import run_concurrently
from reachledger.rules import DEFAULT_RULES, TIKTOK, YOUTUBE, Rules
from reachledger.schemas import COUNT, TEXT, layout
from reachledger.sources import filesystem
from reachledger.sources.snapshots import TIKTOK_PREFIX, format_timestamp
from reachledger.workspace import create_small_df

log = logging.getLogger(__name__)


class _StageCheckpoints:
    """Per-stage checkpoints for one run, each written only after all of the stage's outputs are complete."""

    def __init__(
        self, spark: SparkSession, output_dir: str, run_time: datetime, rules: Rules
    ) -> None:
        run_ts = format_timestamp(run_time)
        run_id = f"{run_ts}-{hashlib.sha256(repr(rules).encode()).hexdigest()[:12]}"
        # Checkpoints are valid only as long as no other run has written to the shared output directories.
        conflicting_runs = [
            run
            for run in filesystem.list_names(spark, f"{output_dir}/runs")
            if run != run_id and run >= run_ts
        ]
        if conflicting_runs:
            raise ValueError(
                f"Run {conflicting_runs[-1]} has a later time or other rules; start again with a new run time"
            )
        self._spark = spark
        self._folder = f"{output_dir}/runs/{run_id}"
        self.once("started", lambda: {"rules": repr(rules)})

    def once(self, stage: str, task: Callable[[], dict]) -> dict:
        """Return the stage's checkpointed result, running ``task`` and saving its result if there is none yet."""
        checkpoint_file = f"{stage}.json"
        if filesystem.exists(self._spark, f"{self._folder}/{checkpoint_file}"):
            log.info("Stage %s is already done", stage)
            return json.loads(
                filesystem.read_text(self._spark, f"{self._folder}/{checkpoint_file}")
            )
        result = task()
        filesystem.write_text(
            self._spark, self._folder, checkpoint_file, json.dumps(result)
        )
        return result


def row_count_table(spark: SparkSession, counts: model.RowCounts) -> DataFrame:
    """Convert row counts to a DataFrame. ``platform`` is null for table-level totals."""
    rows = [(table, None, count) for table, count in counts.tables.items()]
    rows += [
        (model.FACT_TABLE, platform, count)
        for platform, count in counts.platforms.items()
    ]
    return create_small_df(
        spark, rows, layout(table_name=TEXT, platform=TEXT, row_count=COUNT)
    )


def data_sources(
    spark: SparkSession, counts: model.RowCounts, ingested_paths: dict[str, str | None]
) -> DataFrame:
    """Report each platform's snapshot freshness: ``current`` if this run ingested it, else ``stale`` or ``absent``."""
    rows = []
    for platform, path in ingested_paths.items():
        source_path = counts.snapshots.get(platform)
        status = (
            "absent"
            if source_path is None
            else "current" if path and source_path >= path else "stale"
        )
        if status != "current":
            log.warning("The %s data of this refresh is %s", platform, status)
        rows.append(
            (
                platform,
                status,
                source_path and posixpath.basename(source_path),
                counts.platforms[platform],
            )
        )
    return create_small_df(
        spark,
        rows,
        layout(platform=TEXT, status=TEXT, snapshot_name=TEXT, row_count=COUNT),
    )


def refresh(
    roster: DataFrame,
    responses: DataFrame,
    tiktok: DataFrame,
    output_dir: str,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``raw``, ``model``, ``dashboard`` and ``readout`` under ``output_dir``, and return the row counts.

    Rerunning with the same run time skips completed stages. A stage starts only after its upstream stages
    finish, so it never reads partial output. A platform with no input rows falls back to its previous
    snapshot, if any, and this is reported in the readout's ``data_sources`` section.
    """
    spark = roster.sparkSession
    checkpoints = _StageCheckpoints(spark, output_dir, run_time, rules)
    raw_dir, model_dir, export_dir, readout_dir = (
        f"{output_dir}/{name}" for name in ("raw", "model", "dashboard", "readout")
    )

    def pull_youtube() -> dict:
        result = ingest.pull_youtube(roster, responses, raw_dir, run_time, rules)
        return {
            "snapshot": result.snapshot_path,
            "skipped_creators": result.skipped_creators,
        }

    def land_tiktok() -> dict:
        return {"snapshot": ingest.land_newest(tiktok, raw_dir, TIKTOK_PREFIX)}

    def build_model() -> dict:
        return asdict(
            model.build_model(spark, raw_dir, model_dir, rules, need_both=False)
        )

    def export_views() -> dict:
        return report.export_views(
            model.read_facts(spark, model_dir), export_dir, rules
        )

    def deliver_readout() -> dict:
        sections = readout.deliver_readout(
            model.read_facts(spark, model_dir),
            readout_dir,
            rules,
            scorecard=model.read_scorecard(spark, model_dir),
            read_view=partial(report.read_view, spark, export_dir, rules=rules),
            sources=data_sources(spark, model_counts, ingested_paths),
        )
        return {"sections": list(sections)}

    ingest_tasks = {YOUTUBE: pull_youtube, TIKTOK: land_tiktok}
    results = run_concurrently(
        spark,
        {
            name: partial(checkpoints.once, name.lower(), task)
            for name, task in ingest_tasks.items()
        },
    )
    ingested_paths = {
        platform: result["snapshot"] for platform, result in results.items()
    }
    model_counts = model.RowCounts(**checkpoints.once("model", build_model))
    export_counts = checkpoints.once("report", export_views)
    checkpoints.once("readout", deliver_readout)
    return row_count_table(
        spark,
        model.RowCounts(model_counts.tables | export_counts, model_counts.platforms),
    )
