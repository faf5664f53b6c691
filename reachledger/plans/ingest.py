"""Ingestion jobs that write landed data as snapshots in the raw directory."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from reachledger.operators import pull
from reachledger.operators.extracts import (
    creator_profile,
    latest_snapshot_timestamps,
    in_snapshots,
    tier_profile,
)
from reachledger.plans.output import run_concurrently, write_counted
from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.schemas import TIKTOK_EXTRACTS, TIKTOK_SNAPSHOT, YOUTUBE_SNAPSHOT
from reachledger.sources import snapshots
from reachledger.sources.csv_files import read_export
from reachledger.workspace import work_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PullResult:
    """The result of a YouTube pull. ``snapshot_path`` is None if no videos were found."""

    snapshot_path: str | None
    videos: DataFrame
    skipped_creators: int
    report_dir: str


def pull_youtube(
    roster: DataFrame,
    responses: DataFrame,
    raw_dir: str,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> PullResult:
    """Build the YouTube snapshot for ``run_time`` from the roster and the landed API responses.

    Also writes two reports to ``pull_reports`` in ``raw_dir``: the skipped creators with their skip reasons,
    and each pulled creator's mean views and engagement rate.
    """
    spark = roster.sparkSession
    report_dir = f"{raw_dir}/pull_reports/{snapshots.format_timestamp(run_time)}"
    # Materialize these once: parsing is expensive, and both the snapshot and the skipped-creators report use them.
    parse_tasks = {
        "channels": lambda: work_table(pull.look_up_channels(roster, responses)),
        "videos": lambda: work_table(pull.channel_videos(responses, rules)),
    }
    channels_df, uploads_df = run_concurrently(spark, parse_tasks).values()

    extract_df = pull.assemble_extract(channels_df, uploads_df, rules)
    write_tasks = {
        "snapshot": partial(
            snapshots.write_snapshot,
            extract_df,
            raw_dir,
            snapshots.YOUTUBE_PREFIX,
            run_time,
        ),
        "skipped": partial(
            write_counted,
            pull.skipped_creators(channels_df, uploads_df),
            f"{report_dir}/skipped_creators",
        ),
    }
    path, skipped_count = run_concurrently(spark, write_tasks).values()
    if skipped_count:
        log.warning(
            "Skipped %d roster entries; see %s/skipped_creators",
            skipped_count,
            report_dir,
        )
    if path is None:
        log.warning("The pull found no videos, so no snapshot was written")
    videos_df = read_export(spark, [path] if path else [], YOUTUBE_SNAPSHOT)
    write_counted(creator_profile(videos_df), f"{report_dir}/creator_profile")
    return PullResult(path, videos_df, skipped_count, report_dir)


def land_tiktok(tiktok: DataFrame, raw_dir: str) -> DataFrame:
    """Write each TikTok extract as a snapshot, and return the tier profile computed from the written files."""
    extracts = tiktok.selectExpr(*TIKTOK_EXTRACTS.names)
    paths = snapshots.write_snapshots(extracts, raw_dir, snapshots.TIKTOK_PREFIX)
    snapshots_df = snapshots.read_snapshots(
        extracts.sparkSession, paths, TIKTOK_SNAPSHOT
    )
    return tier_profile(snapshots_df, per=["snapshot_name"])


def land_newest(extracts: DataFrame, raw_dir: str, prefix: str) -> str | None:
    """Write only the latest extract as a snapshot and return its path, or None if ``extracts`` is empty."""
    latest_micros = max(latest_snapshot_timestamps(extracts), default=None)
    if latest_micros is None:
        return None
    latest_df = extracts.filter(in_snapshots(latest_micros)).drop("snapshot_ts")
    return snapshots.write_snapshot(
        latest_df, raw_dir, prefix, datetime.fromtimestamp(latest_micros // 10**6, UTC)
    )


def land_both_platforms(youtube: DataFrame, tiktok: DataFrame, raw_dir: str) -> None:
    """Write each platform's latest extract as a snapshot, so that extracts stored in tables can be modelled."""
    sources = {snapshots.YOUTUBE_PREFIX: youtube, snapshots.TIKTOK_PREFIX: tiktok}
    write_tasks = {
        prefix: partial(land_newest, df, raw_dir, prefix)
        for prefix, df in sources.items()
    }
    run_concurrently(youtube.sparkSession, write_tasks)
