"""Selecting and profiling raw extracts, which hold one row per snapshot and video."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, timestamp_micros, unix_micros

from reachledger.functions.conditions import all_not_null
from reachledger.functions.numeric import mean
from reachledger.operators.measures import summarize
from reachledger.rules import TIKTOK, YOUTUBE


def union_platforms(youtube: DataFrame, tiktok: DataFrame) -> DataFrame:
    """Union both platforms' raw rows under common column names, overwriting ``platform`` with the source."""
    tiktok = tiktok.withColumnRenamed("view_follower_ratio", "view_reach_ratio")
    return youtube.withColumn("platform", lit(YOUTUBE)).unionByName(
        tiktok.withColumn("platform", lit(TIKTOK)), allowMissingColumns=True
    )


def latest_snapshot_timestamps(extracts: DataFrame, count: int = 1) -> list[int]:
    """Return the timestamps of the latest ``count`` snapshots, oldest first, in epoch microseconds."""
    times = (
        extracts.filter(all_not_null("snapshot_ts"))
        .select(unix_micros("snapshot_ts").alias("instant"))
        .distinct()
    )
    return sorted(ts for (ts,) in times.orderBy(desc("instant")).take(count))


def in_snapshots(*epoch_micros: int) -> Column:
    """Build a filter for the given snapshots. Comparing with literals allows predicate pushdown to Parquet."""
    return col("snapshot_ts").isin([timestamp_micros(lit(ts)) for ts in epoch_micros])


def newest_snapshots(extracts: DataFrame, count: int = 1) -> DataFrame:
    """Return the rows of the latest ``count`` snapshots, flagging the most recent snapshot with ``is_newest``."""
    timestamps = latest_snapshot_timestamps(extracts, count)
    return extracts.filter(in_snapshots(*timestamps)).withColumn(
        "is_newest", in_snapshots(*timestamps[-1:])
    )


def creator_profile(youtube: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute mean views and engagement rate per creator, as a sanity check on a YouTube extract."""
    return (
        youtube.filter(all_not_null("creator_handle"))
        .groupBy(*per, "creator_handle")
        .agg(
            F.round(avg("view_count"), 4).alias("avg_views"),
            mean("engagement_rate", 4).alias("avg_er"),
        )
    )


def tier_profile(tiktok: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute mean engagement, reach and cost per tier, as a sanity check on a TikTok extract."""
    return summarize(
        tiktok.filter(all_not_null("tier")),
        [*per, "tier"],
        "row_count",
        mean("engagement_rate", 4).alias("avg_er"),
        mean("view_follower_ratio", 4).alias("avg_reach_ratio"),
        "avg_cpe",
    )
