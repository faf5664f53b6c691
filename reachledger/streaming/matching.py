"""Match listed videos to the statistics fetched within the following ten minutes.

A stream-stream outer join would need a watermark, which drops late responses and delays the most recent
listings. Instead, video events are partitioned by time, and each micro-batch recomputes the affected matches.
A listing is written immediately as unmatched and is updated when its statistics arrive, however late.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reachledger.functions.dates import periods_since_epoch
from reachledger.operators import responses as api
from reachledger.operators.keyed import attach, attach_salted
from reachledger.schemas import COUNT, INTEGER, TEXT, TIMESTAMP, layout
from reachledger.sources.filesystem import list_names
from reachledger.sources.stored_table import StoredTable
from reachledger.streaming.runner import start_foreach_batch

MATCH_WINDOW_SECONDS = 600

# Each partition spans more than the match window, so a match is always in the same partition or the next one.
_PARTITION_SECONDS = 3600

_VIDEO_EVENTS = layout(
    video_id=TEXT,
    fetched_at=TIMESTAMP,
    listing_id=COUNT,
    channel_id=TEXT,
    stats_id=COUNT,
    item_position=INTEGER,
    view_count=COUNT,
    period=COUNT,
)
_MATCHES = layout(
    listing_id=COUNT,
    video_id=TEXT,
    channel_id=TEXT,
    listed_at=TIMESTAMP,
    stats_id=COUNT,
    stats_at=TIMESTAMP,
    view_count=COUNT,
)


def match_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the table of listed videos and their statistics, which are null if none fall in the match window."""
    return StoredTable(
        spark,
        f"{job_dir}/matches",
        _MATCHES,
        keys=("listing_id", "video_id"),
        expires=True,
    )


def extract_video_events(responses: DataFrame) -> DataFrame:
    """Return one event per video item in a listing (with ``listing_id``) or statistics response (with ``stats_id``)."""
    listings_df = api.listing_items(
        api.parse_usable_responses(responses, "video_listing")
    ).selectExpr("video_id", "fetched_at", "response_id AS listing_id", "channel_id")
    stats_df = api.stats_items(responses).selectExpr(
        "video_id",
        "fetched_at",
        "response_id AS stats_id",
        "item_position",
        "view_count",
    )
    events_df = listings_df.unionByName(stats_df, allowMissingColumns=True)
    return events_df.withColumn(
        "period", periods_since_epoch("fetched_at", _PARTITION_SECONDS)
    )


def match_listings(events_df: DataFrame) -> DataFrame:
    """Match each listed video to the lowest-id statistics fetched 0 to ``MATCH_WINDOW_SECONDS`` seconds later.

    Time is split into blocks the length of the match window. A listing's window then covers the rest of its
    own block and the start of the next, up to the same offset. Both parts are running minima, which avoids
    joining a listing to all its candidates. Events are first aggregated to one row per video and timestamp,
    and listings are joined back afterwards, so a video that appears in many responses does not cause skew.
    Duplicate events do not affect the result.
    """
    window_micros = MATCH_WINDOW_SECONDS * 1_000_000
    event_micros = unix_micros("fetched_at")
    stats_struct = struct(
        "stats_id",
        (-col("item_position")).alias("last_first"),
        "fetched_at",
        "view_count",
    )
    aggregated_df = events_df.groupBy("video_id", "fetched_at").agg(
        F.min(when(col("stats_id").isNotNull(), stats_struct)).alias("reading"),
        bool_or(col("listing_id").isNotNull()).alias("listed"),
    )
    # Replicate statistics into the previous block so that its listings can match across the block boundary.
    blocks_back = explode(sequence(lit(0), col("reading").isNotNull().cast("int")))
    blocks_df = aggregated_df.withColumn("back", blocks_back).withColumns(
        {
            "block": floor(event_micros / window_micros) - col("back"),
            "offset": pmod(event_micros, lit(window_micros)),
        }
    )
    block_window = Window.partitionBy("video_id", "block")
    same_block_match = F.min(when(col("back") == 0, col("reading"))).over(
        block_window.orderBy(desc("offset"))
    )
    next_block_match = F.min(when(col("back") == 1, col("reading"))).over(
        block_window.orderBy("offset")
    )
    matches_df = blocks_df.withColumn(
        "match", least(same_block_match, next_block_match)
    ).filter("listed AND back = 0")

    listings_df = events_df.filter("listing_id IS NOT NULL").select(
        "listing_id", "video_id", "channel_id", "fetched_at"
    )
    join_keys = ["video_id", "fetched_at"]
    return attach(
        listings_df.distinct(), matches_df.select(*join_keys, "match"), join_keys
    ).selectExpr(
        "listing_id",
        "video_id",
        "channel_id",
        "fetched_at AS listed_at",
        "match.stats_id",
        "match.fetched_at AS stats_at",
        "match.view_count",
    )


def _between(timestamp_col: str, first_second: int, last_second: int) -> Column:
    """Build an inclusive time range predicate from literals, so it is pushed down to the Parquet scan."""
    start, end = (
        timestamp_seconds(lit(second)) for second in (first_second, last_second + 1)
    )
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def recompute_matches(arrived: DataFrame, path: str) -> DataFrame:
    """Recompute matches for the listings that the ``arrived`` events could affect, using the events at ``path``.

    Reads only the partitions and time range within the match window of the new events.
    """
    spark = arrived.sparkSession
    event_seconds = unix_seconds("fetched_at")
    time_ranges = [
        row[1:]
        for row in arrived.groupBy("period")
        .agg(F.min(event_seconds), F.max(event_seconds))
        .collect()
    ]
    if not time_ranges:
        return match_listings(arrived)
    # New statistics can match listings up to one window earlier, and listings need statistics up to one window later.
    earliest = min(time_ranges)[0] - MATCH_WINDOW_SECONDS
    latest = max(time_ranges)[1]
    listing_periods = {
        ts // _PARTITION_SECONDS
        for first, last in time_ranges
        for ts in (first - MATCH_WINDOW_SECONDS, last)
    }
    last_period = (latest + MATCH_WINDOW_SECONDS) // _PARTITION_SECONDS
    required_partitions = {
        f"period={min(period + offset, last_period)}"
        for period in listing_periods
        for offset in (0, 1)
    }
    partition_paths = [
        f"{path}/{name}"
        for name in list_names(spark, path)
        if name in required_partitions
    ]
    stored_df = (
        spark.read.schema(_VIDEO_EVENTS)
        .option("basePath", path)
        .parquet(*partition_paths)
    )
    stored_df = stored_df.filter(
        _between("fetched_at", earliest, latest + MATCH_WINDOW_SECONDS)
    )
    affected_df = attach_salted(
        stored_df, arrived.select("video_id").distinct(), ["video_id"], "left_semi"
    )
    in_listing_periods = periods_since_epoch("listed_at", _PARTITION_SECONDS).isin(
        *listing_periods
    )
    return match_listings(affected_df).filter(
        in_listing_periods & _between("listed_at", earliest, latest)
    )


def _apply_batch(job_dir: str, arrived: DataFrame, batch: int) -> None:
    path = f"{job_dir}/hourly_sightings"
    arrived.persist()
    try:
        # A replayed batch is appended twice, which is safe because duplicate events do not affect matching.
        arrived.hint("rebalance", "period").write.mode("append").partitionBy(
            "period"
        ).parquet(path)
        match_table(arrived.sparkSession, job_dir).add(
            recompute_matches(arrived, path), batch
        )
    finally:
        arrived.unpersist()


def start_listing_match(
    responses: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``match_table`` as listings and statistics arrive, in either order."""
    return start_foreach_batch(
        extract_video_events(responses), partial(_apply_batch, job_dir), job_dir, every
    )
