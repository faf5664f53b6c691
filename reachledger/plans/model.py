"""Modelling job that builds the fact table, scorecard and platform summary from the latest snapshots."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachledger.operators.normalize import TIKTOK_INPUTS, YOUTUBE_INPUTS, build_facts
from reachledger.operators.scorecard import (
    platform_summary,
    score_order,
    build_scorecard,
)
from reachledger.plans.output import run_concurrently, write_counted, write_parquet
from reachledger.plans.report import write_fact_csv
from reachledger.rules import DEFAULT_RULES, PLATFORMS, TIKTOK, YOUTUBE, Rules
from reachledger.schemas import (
    FACTS,
    TIKTOK_SNAPSHOT,
    YOUTUBE_SNAPSHOT,
    require_columns,
)
from reachledger.sources.csv_files import read_csv, read_export
from reachledger.sources.snapshots import (
    TIKTOK_PREFIX,
    YOUTUBE_PREFIX,
    latest_snapshot_path,
)
from reachledger.workspace import create_small_df

log = logging.getLogger(__name__)

FACT_TABLE = "analytics"
SCORECARD = "creator_scorecard"
PLATFORM_SUMMARY = "platform_summary"


@dataclass(frozen=True)
class RowCounts:
    """Row counts per output table, fact row counts per platform, and the source snapshot paths."""

    tables: dict[str, int]
    platforms: dict[str, int]
    snapshots: dict[str, str] = field(default_factory=dict)


def build_model(
    spark: SparkSession,
    raw_dir: str,
    model_dir: str,
    rules: Rules = DEFAULT_RULES,
    fact_csv: bool = False,
    *,
    need_both: bool = True,
) -> RowCounts:
    """Overwrite the three modelled tables in ``model_dir`` from each platform's latest snapshot.

    If a platform has no snapshot, the job fails before writing anything, unless ``need_both`` is False. The
    input CSV is parsed only once: the facts are written as Parquet, and the two CSV tables are derived from that.
    If ``fact_csv`` is True, the facts are also exported as CSV to ``analytics_csv``.
    """
    snapshot_paths = {}

    def read_latest_snapshot(
        platform: str, prefix: str, schema: StructType, required_columns: Sequence[str]
    ) -> DataFrame:
        try:
            snapshot_paths[platform] = latest_snapshot_path(spark, raw_dir, prefix)
        except FileNotFoundError as exc:
            if need_both:
                raise
            log.warning("%s; modelling without it", exc)
            return create_small_df(spark, [], schema)
        df = read_csv(spark, snapshot_paths[platform], schema)
        require_columns(df, required_columns, f"The newest {prefix}* snapshot")
        return df

    youtube = read_latest_snapshot(
        YOUTUBE, YOUTUBE_PREFIX, YOUTUBE_SNAPSHOT, YOUTUBE_INPUTS
    )
    tiktok = read_latest_snapshot(TIKTOK, TIKTOK_PREFIX, TIKTOK_SNAPSHOT, TIKTOK_INPUTS)
    facts = write_parquet(
        build_facts(youtube, tiktok, rules), f"{model_dir}/{FACT_TABLE}"
    )
    if fact_csv:
        write_fact_csv(facts, f"{model_dir}/{FACT_TABLE}_csv")
    counts = run_concurrently(
        spark,
        {
            FACT_TABLE: lambda: dict(facts.groupBy("platform").count().collect()),
            SCORECARD: lambda: write_counted(
                build_scorecard(facts, rules).orderBy(*score_order()),
                f"{model_dir}/{SCORECARD}",
            ),
            PLATFORM_SUMMARY: lambda: write_counted(
                platform_summary(facts).orderBy("platform", "period_month"),
                f"{model_dir}/{PLATFORM_SUMMARY}",
            ),
        },
    )
    platform_counts = dict.fromkeys(PLATFORMS, 0) | counts[FACT_TABLE]
    log.info(
        "Wrote %d rows to %s/%s: %s",
        sum(platform_counts.values()),
        model_dir,
        FACT_TABLE,
        platform_counts,
    )
    return RowCounts(
        counts | {FACT_TABLE: sum(platform_counts.values())},
        platform_counts,
        snapshot_paths,
    )


def read_facts(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the fact table written by ``build_model``."""
    return spark.read.schema(FACTS).parquet(f"{model_dir}/{FACT_TABLE}")


def read_scorecard(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the scorecard written by ``build_model``."""
    return read_export(
        spark,
        f"{model_dir}/{SCORECARD}",
        build_scorecard(read_facts(spark, model_dir)).schema,
    )
