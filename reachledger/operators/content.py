"""Performance reports for videos, tags and sounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from reachledger.functions import labels, metrics
from reachledger.functions.conditions import all_not_null
from reachledger.functions.text import parse_tags
from reachledger.operators.keyed import (
    HOT_KEY_ROWS,
    attach,
    first_per_key,
    find_hot_keys,
    top_per_key,
)
from reachledger.operators.measures import summarize
from reachledger.schemas import CREATOR
from reachledger.workspace import work_table

RANKING = ("campaign", "platform")


def _prefilter_top_candidates(df: DataFrame, top_n: int) -> DataFrame:
    """Filter to rows that could be in their ranking's ``top_n`` videos, without shuffling the input rows.

    Videos are hashed into buckets by id. Each bucket's maximum comes from a different video, so the n-th
    highest maximum is a lower bound for the top n. Rankings with fewer non-empty buckets keep all rows.
    """
    bucket = pmod(xxhash64("video_id"), lit(8 * top_n))
    bucket_maxima = df.groupBy(*RANKING, bucket).agg(
        F.max("total_engagements").alias("bar")
    )
    thresholds = top_per_key(
        bucket_maxima, RANKING, [desc("bar")], top_n, "place"
    ).filter(col("place") == top_n)
    return attach(df, work_table(thresholds.select(*RANKING, "bar")), RANKING).filter(
        "bar IS NULL OR total_engagements >= bar"
    )


def top_videos(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` videos by engagements per campaign and platform, deduplicated by video id."""
    videos = first_per_key(
        _prefilter_top_candidates(
            facts.filter(all_not_null("campaign", "video_id", "total_engagements")),
            top_n,
        ),
        [*RANKING, "video_id"],
        [
            desc("total_engagements"),
            desc("view_count"),
            asc_nulls_last("creator_handle"),
        ],
    )
    ranked = top_per_key(
        videos, RANKING, [desc("total_engagements"), "video_id"], top_n, "video_rank"
    )
    return ranked.select(
        *RANKING,
        "video_rank",
        "video_id",
        "creator_handle",
        "total_engagements",
        "view_count"
    )


def tag_performance(youtube: DataFrame) -> DataFrame:
    """Aggregate views and engagement by snapshot and tag."""
    tagged = youtube.withColumn("tag", explode(parse_tags()))
    return summarize(
        tagged,
        ["snapshot_ts", "tag"],
        "video_count",
        "creator_count",
        "total_views",
        "avg_er",
    )


def sound_watch_time(tiktok: DataFrame) -> DataFrame:
    """Recompute watch time by snapshot, sound type and duration bucket, using only rows with valid inputs."""
    valid_rows = tiktok.filter(
        "view_count >= 0 AND duration_sec >= 0 AND watch_through_rate BETWEEN 0 AND 1"
    )
    views_watched_through = F.sum(col("view_count") * col("watch_through_rate"))
    return summarize(
        valid_rows,
        [
            "snapshot_ts",
            "sound_type",
            labels.duration_bucket().alias("duration_bucket"),
        ],
        "row_count",
        "total_views",
        F.sum(metrics.watch_time_total()).alias("watch_time_sec"),
        try_divide(views_watched_through, F.sum("view_count")).alias(
            "weighted_watch_through"
        ),
    )


def _distributed_medians(videos: DataFrame) -> DataFrame:
    """Compute the exact ``median_views`` and number of ``videos`` for a bounded set of hot-key creators.

    View counts are bucketed into bands by their square root. A histogram of the bands locates the middle
    videos, and counts per value within their bands give the median. Window partitions are therefore limited
    to about twice the square root of the highest view count, regardless of the number of videos.
    """
    banded = videos.withColumn(
        "band", expr("floor(signum(view_count) * sqrt(abs(view_count)))")
    )
    band_keys = [*CREATOR, "band"]
    creator_window = Window.partitionBy(*CREATOR)
    group_size = col("count")
    # A group contains a median position if at most half of the videos sort before it and at most half after it.
    contains_median = "2 * before <= videos AND 2 * (before + count) >= videos"
    median_bands = (
        banded.groupBy(*band_keys)
        .count()
        .withColumn(
            "before",
            F.sum(group_size).over(creator_window.orderBy("band")) - group_size,
        )
        .withColumn("videos", F.sum(group_size).over(creator_window))
        .filter(contains_median)
        .drop("count")
    )
    band_window = Window.partitionBy(*band_keys).orderBy("view_count")
    return (
        banded.join(broadcast(median_bands), band_keys)
        .groupBy(*band_keys, "videos", "before", "view_count")
        .count()
        .withColumn(
            "before", col("before") + F.sum(group_size).over(band_window) - group_size
        )
        .filter(contains_median)
        .groupBy(*CREATOR, "videos")
        .agg(avg("view_count").alias("median_views"))
    )


def _with_medians(videos: DataFrame) -> DataFrame:
    """Add ``median_views`` and the number of ``videos``, sorting each creator's videos in one task."""
    rank_window = Window.partitionBy(*CREATOR).orderBy("view_count")
    creator_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_views = expr("if(2 * place BETWEEN videos AND videos + 2, view_count, NULL)")
    return (
        videos.withColumns(
            {
                "place": row_number().over(rank_window),
                "videos": count("*").over(creator_window),
            }
        )
        .withColumn("median_views", avg(middle_views).over(creator_window))
        .drop("place")
    )


def breakout_videos(
    facts: DataFrame,
    min_multiple: float = 5.0,
    min_videos: int = 5,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return videos with at least ``min_multiple`` times their creator's exact median views on the platform.

    Most creators need one shuffle and a window. To avoid skew, those with ``hot_rows`` rows or more, such as
    networks that book many accounts, stay distributed and get their medians through a broadcast join.
    """

    def deduplicate_videos(df: DataFrame) -> DataFrame:
        return df.groupBy(*CREATOR, "video_id").agg(
            F.max("view_count").alias("view_count")
        )

    required_cols = [*CREATOR, "video_id", "view_count"]
    valid_rows = facts.filter(all_not_null(*required_cols)).select(*required_cols)
    hot_keys = broadcast(find_hot_keys(valid_rows, CREATOR, hot_rows))
    regular_videos = deduplicate_videos(
        valid_rows.join(hot_keys, list(CREATOR), "left_anti").repartition(*CREATOR)
    )
    hot_key_videos = deduplicate_videos(
        valid_rows.join(hot_keys, list(CREATOR), "left_semi")
    )
    return (
        _with_medians(regular_videos)
        .unionByName(
            hot_key_videos.join(
                broadcast(_distributed_medians(hot_key_videos)), list(CREATOR)
            )
        )
        .filter((col("videos") >= min_videos) & (col("median_views") > 0))
        .filter(col("view_count") >= col("median_views") * min_multiple)
        .selectExpr(
            *required_cols, "median_views", "view_count / median_views AS view_multiple"
        )
    )
