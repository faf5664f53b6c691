"""Change tracking across snapshots. Inputs are raw rows as returned by ``union_platforms``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    sort_array,
    struct,
    unix_micros,
    when,
)

from reachledger.functions.conditions import first_match, all_not_null
from reachledger.functions.dates import SECONDS_PER_DAY
from reachledger.functions.labels import rule_recommendation
from reachledger.functions.numeric import MILLION, mean
from reachledger.operators.keyed import first_per_key
from reachledger.rules import DEFAULT_RULES, Rules

_VIDEO_KEYS = ("platform", "video_id")
_CREATOR_KEYS = ("platform", "creator_handle")
_COUNTS = {"view_count": "views", "like_count": "likes", "comment_count": "comments"}


def _counts_struct() -> Column:
    """Pack the counts into a struct. Taking its maximum deduplicates a video within a snapshot."""
    return struct(*_COUNTS)


def snapshot_changes(two_snapshots: DataFrame) -> DataFrame:
    """Return videos added, removed or changed in the ``is_newest`` snapshot, compared with the previous one."""
    is_newest = col("is_newest")
    old = col("old")
    new = col("new")
    video_counts = (
        two_snapshots.filter(all_not_null("video_id"))
        .groupBy(*_VIDEO_KEYS)
        .agg(
            F.max(when(~is_newest, _counts_struct())).alias("old"),
            F.max(when(is_newest, _counts_struct())).alias("new"),
        )
    )
    change_type = first_match(
        [(old.isNull(), "added"), (new.isNull(), "removed")], "changed"
    )
    count_cols = (
        col(f"{version}.{name}").alias(f"{version}_{suffix}")
        for name, suffix in _COUNTS.items()
        for version in ("old", "new")
    )
    return video_counts.filter(~old.eqNullSafe(new)).select(
        *_VIDEO_KEYS, change_type.alias("change_type"), *count_cols
    )


def view_growth(extracts: DataFrame) -> DataFrame:
    """Compute the views each video gained since its previous count. Downward corrections stay negative."""
    valid_rows = extracts.filter(all_not_null("video_id", "view_count"))
    snapshot_views = valid_rows.groupBy(*_VIDEO_KEYS, "snapshot_ts").agg(
        F.max("view_count").alias("view_count")
    )
    video_window = Window.partitionBy(*_VIDEO_KEYS).orderBy("snapshot_ts")
    elapsed_days = (unix_micros("snapshot_ts") - unix_micros("prior_snapshot_ts")) / (
        SECONDS_PER_DAY * MILLION
    )
    return (
        snapshot_views.select(
            *_VIDEO_KEYS,
            "snapshot_ts",
            lag("snapshot_ts").over(video_window).alias("prior_snapshot_ts"),
            "view_count",
            (col("view_count") - lag("view_count").over(video_window)).alias(
                "views_gained"
            ),
        )
        .filter(all_not_null("prior_snapshot_ts"))
        .withColumn("views_per_day", col("views_gained") / elapsed_days)
    )


def recommendation_changes(
    extracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each snapshot in which a creator's rule-based recommendation differs from their previous one."""
    recommendation = rule_recommendation(
        mean("engagement_rate"), mean("view_reach_ratio"), rules
    )
    creator_window = Window.partitionBy(*_CREATOR_KEYS).orderBy("snapshot_ts")
    return (
        extracts.filter(all_not_null("creator_handle"))
        .groupBy(*_CREATOR_KEYS, "snapshot_ts")
        .agg(recommendation.alias("recommendation"))
        .select(
            *_CREATOR_KEYS,
            "snapshot_ts",
            lag("snapshot_ts").over(creator_window).alias("prior_snapshot_ts"),
            "recommendation",
            lag("recommendation").over(creator_window).alias("prior_recommendation"),
        )
        .filter("recommendation != prior_recommendation")
    )


def merge_video_metrics(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot into ``current``, keeping one row per video with its latest counts.

    The merge only takes minima and maxima, so it is idempotent and independent of snapshot order.
    """
    updates = snapshot.filter(all_not_null("video_id")).selectExpr(
        *_VIDEO_KEYS,
        "snapshot_ts AS first_seen_ts",
        "snapshot_ts AS last_seen_ts",
        *_COUNTS,
    )
    return (
        current.unionByName(updates)
        .groupBy(*_VIDEO_KEYS)
        .agg(
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max(struct("last_seen_ts", *_COUNTS)).alias("latest"),
        )
        .select(*_VIDEO_KEYS, "first_seen_ts", "latest.*")
    )


def merge_tier_history(periods: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the SCD Type 2 tier history, using each creator's most frequent tier in it.

    Each period lists the ``snapshots`` in which its tier was observed. This makes the merge idempotent
    and lets a late-arriving snapshot split the period it falls into.
    """
    snapshot_keys = (*_CREATOR_KEYS, "snapshot_ts")
    tier_counts = (
        snapshot.filter(all_not_null("creator_handle", "tier"))
        .groupBy(*snapshot_keys, "tier")
        .count()
    )
    existing_tiers = periods.selectExpr(
        *_CREATOR_KEYS, "explode(snapshots) AS snapshot_ts", "tier", "0L AS count"
    )
    candidates = tier_counts.unionByName(existing_tiers).repartition(*_CREATOR_KEYS)
    tiers = first_per_key(candidates, snapshot_keys, [desc("count"), "tier"])

    creator_window = Window.partitionBy(*_CREATOR_KEYS).orderBy("snapshot_ts")
    starts_period = ~col("tier").eqNullSafe(lag("tier").over(creator_window))
    return (
        tiers.withColumn("start", when(starts_period, col("snapshot_ts")))
        .withColumn("valid_from", F.max("start").over(creator_window))
        .groupBy(*_CREATOR_KEYS, "valid_from", "tier")
        .agg(
            count("*").alias("snapshot_count"),
            sort_array(collect_list("snapshot_ts")).alias("snapshots"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*_CREATOR_KEYS).orderBy("valid_from")
            ),
        )
    )
