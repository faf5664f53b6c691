"""Command-line interface. Each command runs a predefined query or a job, with options derived from its signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachledger import queries, schemas
from reachledger.plans import (
    ingest,
    model,
    quarantine,
    readout,
    refresh,
    report,
    stores,
    studies,
)
from reachledger.plans.output import export_tables
from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.session import build_session
from reachledger.sources import archive
from reachledger.sources.tables import read_input, read_landing_stream
from reachledger.streaming import alerts, facts, matching, responses

JOBS: dict[str, Callable] = {
    "refresh": refresh.refresh,
    "pull-youtube": ingest.pull_youtube,
    "land-tiktok": ingest.land_tiktok,
    "model": model.build_model,
    "report": report.export_views,
    "export-facts": report.export_facts,
    "readout": readout.deliver_readout,
    "quarantine-responses": quarantine.quarantine_responses,
    "validate-snapshots": quarantine.validate_snapshots,
    "check-archive": stores.report_unreadable_files,
    "backfill": stores.backfill_archive,
    "store-months": stores.store_facts_by_month,
    "upsert-videos": stores.upsert_video_metrics,
    "tier-history": stores.update_tier_history,
    "phase-reports": studies.report_playbook_phases,
    "assign-holdouts": studies.assign_holdouts,
    "measure-holdouts": studies.measure_holdouts,
    "measure-assignment": studies.measure_assignment,
    "distinct-trend": studies.estimate_distinct_trend,
    "forecast": studies.forecast_quarter,
    "train-strong-er": studies.train_strong_er,
    "score-strong-er": studies.score_strong_er,
    "suggest-formats": studies.suggest_formats,
    "segment-creators": studies.segment_creators,
    "stream-facts": facts.start_fact_append,
    "stream-trend": facts.start_platform_trend,
    "stream-alerts": alerts.start_er_alerts,
    "stream-pull-health": responses.start_pull_health,
    "stream-video-counts": responses.start_video_counts,
    "stream-listing-match": matching.start_listing_match,
}

# Read schema for each job parameter that takes a table.
TABLE_SCHEMAS = {
    "roster": schemas.ROSTER,
    "responses": schemas.API_RESPONSES,
    "youtube": schemas.YOUTUBE_EXTRACTS,
    "tiktok": schemas.TIKTOK_EXTRACTS,
    "facts": schemas.FACTS,
    "planned": schemas.PLANNED_VIDEOS,
    "playbooks": schemas.PLAYBOOKS,
    "tests": schemas.HOLDOUT_TESTS,
    "arms": schemas.HOLDOUT_ARMS,
    "assignment": schemas.HOLDOUT_ASSIGNMENT,
    "volumes": schemas.SEARCH_VOLUME,
}
MAX_DISPLAY_ROWS = 40


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding keyword-only ones, which are reserved for calls from other jobs."""
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind != param.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    option = f"--{parameter.name.replace('_', '-')}"
    if name in TABLE_SCHEMAS:
        parser.add_argument(
            option,
            required=True,
            metavar="PATH",
            help="Parquet; batch jobs also read .csv",
        )
    elif name == "files":
        parser.add_argument(
            option,
            required=True,
            metavar="FOLDER",
            help="the archive of older extracts",
        )
    elif name.endswith("_dir"):
        parser.add_argument(option, required=True, metavar="FOLDER")
    elif name == "rules":
        parser.add_argument(
            option,
            type=Path,
            metavar="FILE",
            help="JSON overrides of the default rules",
        )
        parser.add_argument(
            "--documented",
            action="store_true",
            help="use the documented view definitions",
        )
    elif name == "run_time":
        now = datetime.now(UTC)
        parser.add_argument(
            option,
            type=datetime.fromisoformat,
            default=now,
            help="ISO time; now by default",
        )
    elif name == "every":
        parser.add_argument(
            option, metavar="INTERVAL", help="such as '1 minute'; or catch up and stop"
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="default: all that have landed",
        )
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif name != "spark":
        arg_type = (
            date.fromisoformat if parameter.annotation is date else parameter.annotation
        )
        if parameter.default is parameter.empty:
            parser.add_argument(option, type=arg_type, required=True)
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="reachledger", description="Measure creator campaigns on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)

    query_subparsers = subparsers.add_parser(
        "query", help="Answer a ready-made question about a folder of tables."
    ).add_subparsers(dest="query", required=True, metavar="NAME")
    for name, query in queries.discover_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            metavar="FOLDER",
            help="holds the <name>.parquet tables",
        )
        subparser.add_argument(
            "--output-dir",
            metavar="FOLDER",
            help="export all rows as CSV instead of showing some",
        )
    return parser


def _build_rules(args: argparse.Namespace) -> Rules:
    overrides = json.loads(args.rules.read_text(encoding="utf-8")) if args.rules else {}
    if args.documented:
        overrides["documented_views"] = True
    return DEFAULT_RULES.with_overrides(overrides)


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> object:
    if name == "spark":
        return spark
    if name == "rules":
        return _build_rules(args)
    if name == "files":
        return archive.read_archive_files(spark, args.files)
    if name in TABLE_SCHEMAS and "every" in args:
        return read_landing_stream(
            spark, getattr(args, name), TABLE_SCHEMAS[name], args.files_per_batch
        )
    if name in TABLE_SCHEMAS:
        return read_input(spark, getattr(args, name), TABLE_SCHEMAS[name])
    return getattr(args, name)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.command == "query":
        result_df = queries.discover_queries()[args.query](spark, args.data_dir)
        return (
            export_tables(spark, {args.query: result_df}, args.output_dir)
            if args.output_dir
            else result_df
        )
    job = JOBS[args.command]
    return job(
        *(
            _resolve_argument(spark, args, parameter.name)
            for parameter in _get_job_parameters(job)
        )
    )


def _handle_result(result: object) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame():
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        case ingest.PullResult():
            print(f"snapshot: {result.snapshot_path}\nreports: {result.report_dir}")
        case model.RowCounts():
            _handle_result(result.tables | result.platforms)
        case dict():
            for name, value in result.items():
                print(name, end=":\n" if isinstance(value, DataFrame) else ": ")
                _handle_result(value)
        case _:
            print(f"{result} rows")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reachledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        _handle_result(_run_job(spark, args))
    except (OSError, ValueError, AnalysisException) as exc:
        print(f"reachledger {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0
