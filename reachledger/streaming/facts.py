"""Streaming jobs that incrementally update the fact table and the monthly platform KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from reachledger.functions.numeric import (
    partial_sum_aggs,
    pooled_mean,
    merge_partial_sums,
    partial_mean_aggs,
)
from reachledger.operators.measures import summarize
from reachledger.operators.normalize import build_facts
from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.schemas import (
    COUNT,
    FACTS,
    NUMBER,
    TEXT,
    TIMESTAMP,
    layout,
    prepend_columns,
)
from reachledger.sources.stored_table import StoredTable
from reachledger.streaming.runner import (
    accumulate_into,
    deduplicate_stream,
    start,
    start_foreach_batch,
)

_PLATFORM_MONTH_KEY = ("platform", "period_month")
_MONTHLY_SUMS = layout(
    platform=TEXT,
    period_month=TEXT,
    active_creators=COUNT,
    video_count=COUNT,
    total_views=COUNT,
    total_engagements=COUNT,
    engagement_rate_sum=NUMBER,
    engagement_rate_count=COUNT,
    modeled_spend_usd_units=NUMBER,
    modeled_spend_usd_millionths=NUMBER,
)


def start_fact_append(
    youtube: DataFrame,
    tiktok: DataFrame,
    job_dir: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that normalizes both platforms' raw rows and appends them to the fact table.

    The query is stateless and needs no shuffle. The file sink's metadata log guarantees exactly-once output.
    """
    facts_df = build_facts(youtube, tiktok, rules, keep=["snapshot_ts"])
    return start(
        facts_df.writeStream.format("parquet").option("path", f"{job_dir}/facts"),
        job_dir,
        every,
    )


def appended_facts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the fact rows written so far by ``start_fact_append``."""
    return spark.read.schema(prepend_columns(FACTS, snapshot_ts=TIMESTAMP)).parquet(
        f"{job_dir}/facts"
    )


def _monthly_sums_table(spark: SparkSession, job_dir: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{job_dir}/platform_trend",
        _MONTHLY_SUMS,
        keys=_PLATFORM_MONTH_KEY,
        expires=True,
    )


def platform_trend(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the KPIs per platform and month from the aggregates written so far by ``start_platform_trend``."""
    return (
        _monthly_sums_table(spark, job_dir)
        .read()
        .groupBy(
            *_PLATFORM_MONTH_KEY,
            "active_creators",
            "video_count",
            "total_views",
            "total_engagements",
        )
        .agg(
            F.round(pooled_mean("engagement_rate"), 5).alias("avg_er"),
            merge_partial_sums("modeled_spend_usd", 2).alias("total_spend"),
        )
    )


def start_platform_trend(
    facts: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the monthly KPIs, with exact distinct counts of creators and videos.

    Creators and videos are deduplicated per platform and month, which makes every aggregate additive. State
    is evenly distributed by ID. There is no watermark, so late-arriving rows are always counted.
    """
    ids_df = facts.selectExpr(
        *_PLATFORM_MONTH_KEY,
        "stack(2, true, creator_handle, false, video_id) AS (is_creator, id)",
    )
    measures_df = facts.select(
        *_PLATFORM_MONTH_KEY,
        "view_count",
        "total_engagements",
        "engagement_rate",
        "modeled_spend_usd",
    )
    increments_df = measures_df.unionByName(
        deduplicate_stream(ids_df.filter("id IS NOT NULL")), allowMissingColumns=True
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return summarize(
            batch_df,
            _PLATFORM_MONTH_KEY,
            count_if(col("is_creator")).alias("active_creators"),
            count_if(~col("is_creator")).alias("video_count"),
            "total_views",
            "total_engagements",
            *partial_mean_aggs("engagement_rate"),
            *partial_sum_aggs("modeled_spend_usd"),
        )

    table = _monthly_sums_table(facts.sparkSession, job_dir)
    return start_foreach_batch(
        increments_df, accumulate_into(table, aggregate_batch), job_dir, every
    )
