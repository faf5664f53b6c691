"""Identity resolution: linking handles that belong to the same creator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lower,
    regexp_replace,
    trim,
    when,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.numeric import mean, null_to_zero, total
from reachledger.operators.components import connected_components
from reachledger.operators.keyed import attach
from reachledger.rules import PLATFORMS, TIKTOK, YOUTUBE
from reachledger.workspace import materialize

# Shorter stems produce too many false matches at edit distance 1.
MIN_STEM_FOR_EDIT = 6


def creator_totals(facts: DataFrame) -> DataFrame:
    """Aggregate each creator's metrics, pivoted by platform. Handles are lowercased and trimmed.

    The YouTube and TikTok audiences are summed, assuming no overlap between them.
    """
    pivoted = facts.filter(col("platform").isin(*PLATFORMS)).select(
        trim(lower("creator_handle")).alias("creator_key"),
        *(
            when(col("platform") == platform, col(name)).alias(
                f"{platform.lower()}_{name}"
            )
            for platform in PLATFORMS
            for name in (
                "view_count",
                "modeled_spend_usd",
                "engagement_rate",
                "audience_size",
            )
        ),
    )
    prefixes = [platform.lower() for platform in PLATFORMS]
    return (
        pivoted.filter(col("creator_key") != "")
        .groupBy("creator_key")
        .agg(
            *(
                F.sum(f"{prefix}_view_count").alias(f"{prefix}_views")
                for prefix in prefixes
            ),
            *(
                total(f"{prefix}_modeled_spend_usd", 2).alias(f"{prefix}_spend")
                for prefix in prefixes
            ),
            *(
                mean(f"{prefix}_engagement_rate", 5).alias(f"{prefix}_er")
                for prefix in prefixes
            ),
            sum(
                null_to_zero(F.max(f"{prefix}_audience_size")) for prefix in prefixes
            ).alias("total_audience"),
        )
    )


def handle_stem(handle_col: str = "creator_handle") -> Column:
    """Normalize a handle to lowercase letters and digits, and strip any ``yt`` or ``tt`` suffix."""
    return regexp_replace(
        regexp_replace(lower(handle_col), r"[^\p{L}\p{Nd}]", ""), "(yt|tt)$", ""
    )


def _wildcard_patterns(handles: DataFrame, column: str) -> DataFrame:
    """Generate blocking keys for each long enough stem by substituting or inserting one wildcard.

    Two different stems share a pattern if and only if their edit distance is 1, and the number of stems per
    pattern is bounded by the alphabet size. Joining on patterns therefore never compares non-matching stems.
    """
    return (
        handles.filter(length(column) >= MIN_STEM_FOR_EDIT)
        .select(column)
        .distinct()
        .selectExpr(column, f"explode(sequence(0, 2 * length({column}))) AS slot")
        # Even slots insert the wildcard; odd slots substitute it for a character.
        .selectExpr(
            column,
            f"concat(left({column}, slot >> 1), '*', substr({column}, (slot + 3) >> 1)) AS pattern",
        )
    )


def handle_match_candidates(facts: DataFrame) -> DataFrame:
    """Return pairs of non-identical YouTube and TikTok handles whose stems are within edit distance 1."""
    handles = materialize(
        facts.filter(all_not_null("creator_handle") & col("platform").isin(*PLATFORMS))
        .select("platform", "creator_handle")
        .distinct()
        .withColumn("stem", handle_stem())
    )
    youtube, tiktok = (
        handles.filter((col("platform") == platform) & (col("stem") != "")).selectExpr(
            f"creator_handle AS {platform.lower()}_creator",
            f"stem AS {platform.lower()}_stem",
        )
        for platform in (YOUTUBE, TIKTOK)
    )
    fuzzy_pairs = (
        _wildcard_patterns(youtube, "youtube_stem")
        .join(_wildcard_patterns(tiktok, "tiktok_stem"), "pattern")
        .filter("youtube_stem != tiktok_stem")
        .drop("pattern")
    )
    exact_pairs = youtube.selectExpr("youtube_stem", "youtube_stem AS tiktok_stem")
    stem_pairs = fuzzy_pairs.unionByName(exact_pairs).distinct()
    return (
        attach(
            attach(youtube, stem_pairs, ["youtube_stem"], "inner"),
            tiktok,
            ["tiktok_stem"],
            "inner",
        )
        .filter("youtube_creator != tiktok_creator")
        .selectExpr(
            "youtube_creator",
            "tiktok_creator",
            "int(youtube_stem != tiktok_stem) AS stem_distance",
        )
    )


def identity_groups(youtube: DataFrame, tiktok: DataFrame) -> DataFrame:
    """Assign every handle in the raw extracts to a group of transitively linked handles.

    Handles are linked by a shared YouTube channel, a shared TikTok account, or a case-insensitive match. Each
    gets an edge only to the minimum handle of a link, which connects them all without generating every pair.
    """
    accounts = materialize(
        youtube.selectExpr("creator_handle", "'channel' AS kind", "channel_id AS link")
        .unionByName(
            tiktok.selectExpr(
                "creator_handle", "'account' AS kind", "tiktok_handle AS link"
            )
        )
        .filter(col("creator_handle") != "")
        .distinct()
    )
    handles = accounts.select("creator_handle").distinct()
    links = accounts.filter(col("link") != "").unionByName(
        handles.selectExpr(
            "creator_handle", "'spelling' AS kind", "lower(creator_handle) AS link"
        )
    )
    min_handles = links.groupBy("kind", "link").agg(
        F.min("creator_handle").alias("first_handle")
    )
    edges = attach(links, min_handles, ["kind", "link"], "inner").select(
        "creator_handle", "first_handle"
    )

    members = connected_components(edges).toDF("creator_handle", "group_handle")
    non_root_counts = members.groupBy("group_handle").count()
    grouped = handles.join(members, "creator_handle", "left").withColumn(
        "group_handle", coalesce("group_handle", "creator_handle")
    )
    return attach(grouped, non_root_counts, ["group_handle"]).select(
        "creator_handle",
        "group_handle",
        (null_to_zero("count") + 1).alias("group_size"),
    )
