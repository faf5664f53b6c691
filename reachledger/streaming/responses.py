"""Streaming jobs that monitor a running YouTube pull: API health and the latest counts per video."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from reachledger.functions.dates import utc_hour
from reachledger.operators import responses as api
from reachledger.schemas import COUNT, TEXT, TIMESTAMP, layout
from reachledger.sources.stored_table import StoredTable
from reachledger.streaming.runner import (
    accumulate_into,
    deduplicate_stream,
    start_foreach_batch,
)

# HTTP status codes that the API returns once the quota is exhausted.
QUOTA_STATUSES = (403, 429)

_PULL_HEALTH = layout(
    endpoint=TEXT,
    hour_start=TIMESTAMP,
    call_count=COUNT,
    quota_errors=COUNT,
    other_errors=COUNT,
    bad_bodies=COUNT,
)
_VIDEO_COUNTS = layout(
    video_id=TEXT,
    response_id=COUNT,
    fetched_at=TIMESTAMP,
    view_count=COUNT,
    like_count=COUNT,
    comment_count=COUNT,
)


def pull_health_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the table of call and failure counts per endpoint and UTC hour, written by ``start_pull_health``."""
    return StoredTable(
        spark,
        f"{job_dir}/pull_health",
        _PULL_HEALTH,
        keys=("endpoint", "hour_start"),
        expires=True,
    )


def start_pull_health(
    responses: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count calls and failures as responses arrive, to detect quota exhaustion while the pull is still running.

    A response may be redelivered at any time, so the deduplication state retains every id. Response bodies
    are validated and dropped before the shuffle.
    """
    is_quota_error = col("http_status").isin(*QUOTA_STATUSES)
    calls_df = responses.select(
        "response_id",
        "endpoint",
        utc_hour("fetched_at").alias("hour_start"),
        when(is_quota_error, "quota").otherwise(api.failure_reason()).alias("failure"),
    )

    def aggregate_calls(batch_df: DataFrame) -> DataFrame:
        failure = col("failure")
        return batch_df.groupBy("endpoint", "hour_start").agg(
            count("*").alias("call_count"),
            count_if(failure == "quota").alias("quota_errors"),
            count_if(failure.isin("no_reply", "http_error")).alias("other_errors"),
            count_if(failure == "bad_body").alias("bad_bodies"),
        )

    table = pull_health_table(responses.sparkSession, job_dir)
    return start_foreach_batch(
        deduplicate_stream(calls_df),
        accumulate_into(table, aggregate_calls),
        job_dir,
        every,
    )


def video_counts_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the table of latest counts per video, written by ``start_video_counts``."""
    path = f"{job_dir}/video_counts"
    return StoredTable(
        spark,
        path,
        _VIDEO_COUNTS,
        keys=("video_id",),
        newest_by="response_id",
        expires=True,
    )


def start_video_counts(
    responses: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert video counts as statistics responses arrive.

    The table keeps the row with the highest response id, so a late-arriving older response has no effect and
    the stream can be stateless.
    """
    table = video_counts_table(responses.sparkSession, job_dir)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.add(api.latest_item_per_video(batch_df), batch_id)

    items_df = api.stats_items(responses).select(*_VIDEO_COUNTS.names, "item_position")
    return start_foreach_batch(items_df, upsert, job_dir, every)
