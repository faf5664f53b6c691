"""Parse and flatten landed YouTube API responses.

A response is usable if its status is 200 and its body is one complete JSON object. A later call for the
same request has a higher ``response_id`` and supersedes earlier ones; rows that share an id are duplicates.
Bodies are parsed map-side, so only the extracted fields are ever shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    try_variant_get,
    when,
)

from reachledger.functions.conditions import first_match, all_not_null
from reachledger.functions.dates import duration_seconds
from reachledger.functions.numeric import null_to_zero
from reachledger.functions.text import (
    is_json_object,
    parse_json_object_variant,
    with_parsed_json,
)
from reachledger.operators.keyed import attach, first_per_key, top_per_key
from reachledger.rules import DEFAULT_RULES, Rules

# Item schema for each endpoint, limited to the fields in use. The API sends counts as strings.
ITEM_FIELDS = {
    "channel_search": "snippet: STRUCT<channelId: STRING, title: STRING>",
    "channel_stats": """
        snippet: STRUCT<title: STRING>,
        statistics: STRUCT<subscriberCount: STRING, viewCount: STRING, videoCount: STRING>""",
    "video_listing": """
        id: STRUCT<videoId: STRING>,
        snippet: STRUCT<publishedAt: STRING, title: STRING>""",
    "video_stats": """
        id: STRING,
        statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>,
        contentDetails: STRUCT<duration: STRING>,
        snippet: STRUCT<tags: ARRAY<STRING>>""",
}
HTTP_OK = 200


def _count(field: str) -> Column:
    return null_to_zero(col(f"item.statistics.{field}").try_cast("long"))


def parse_usable_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's usable responses with ``items`` parsed. Supports batch and streaming input.

    Non-object array elements become null and keep their position. The fast schema-based parser rejects
    such arrays, so bodies for which it returns null ``items`` fall back to variant parsing.
    """
    successful = responses.filter(
        (col("endpoint") == endpoint) & (col("http_status") == HTTP_OK)
    )
    items_schema = f"ARRAY<STRUCT<{ITEM_FIELDS[endpoint]}>>"
    is_parsed = expr("complete AND content.items IS NOT NULL")
    fallback_variant = when(is_parsed, None).otherwise(
        parse_json_object_variant("body")
    )
    items = when(is_parsed, col("content.items")).otherwise(
        try_variant_get("again", "$.items", items_schema)
    )
    return (
        with_parsed_json(successful, "body", f"STRUCT<items: {items_schema}>")
        .withColumn("again", fallback_variant)
        .filter("(complete AND content IS NOT NULL) OR again IS NOT NULL")
        .select("response_id", "request_key", "fetched_at", items.alias("items"))
    )


def failure_reason() -> Column:
    """Return a response's failure reason: ``no_reply``, ``http_error`` or ``bad_body``; null if it is usable."""
    status = col("http_status")
    return first_match(
        [
            (status.isNull(), "no_reply"),
            (status != HTTP_OK, "http_error"),
            (is_json_object("body"), None),
        ],
        "bad_body",
    )


def _latest_per_request(parsed: DataFrame) -> DataFrame:
    return first_per_key(
        parsed.filter(all_not_null("request_key")),
        ["request_key"],
        [desc("response_id")],
    )


def _latest_first_item(responses: DataFrame, endpoint: str) -> DataFrame:
    parsed = parse_usable_responses(responses, endpoint)
    return _latest_per_request(
        parsed.select("request_key", "response_id", get("items", 0).alias("item"))
    )


def channel_search_hits(responses: DataFrame) -> DataFrame:
    """Return the first hit for each search, with null channel columns if there were no results."""
    return _latest_first_item(responses, "channel_search").selectExpr(
        "request_key AS search_text",
        "item.snippet.channelId AS channel_id",
        "item.snippet.title AS channel_name",
    )


def channel_stats(responses: DataFrame) -> DataFrame:
    """Return each channel's name and counts, omitting channels whose latest response is empty."""
    parsed = parse_usable_responses(responses, "channel_stats")
    latest = _latest_per_request(parsed.withColumn("items", F.slice("items", 1, 1)))
    return latest.withColumn("item", explode("items")).select(
        col("request_key").alias("channel_id"),
        coalesce("item.snippet.title", lit("")).alias("channel_name"),
        _count("subscriberCount").alias("subscriber_count"),
        _count("viewCount").alias("total_view_count"),
        _count("videoCount").alias("video_count"),
    )


def listing_items(listings: DataFrame) -> DataFrame:
    """Explode parsed listings into one row per item with a video id. Positions are assigned before filtering."""
    return (
        listings.select("*", posexplode("items").alias("index", "item"))
        .selectExpr(
            "response_id",
            "index + 1 AS item_position",
            "request_key AS channel_id",
            "item.id.videoId AS video_id",
            "item.snippet.publishedAt AS published_at",
            "item.snippet.title AS title",
            "fetched_at",
        )
        .filter(col("video_id") != "")
    )


def listed_videos(responses: DataFrame) -> DataFrame:
    """Return the videos from all usable listings, including superseded ones."""
    listings = parse_usable_responses(responses, "video_listing").dropDuplicates(
        ["response_id"]
    )
    return listing_items(listings).drop("fetched_at")


def recent_videos(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the most recent videos in each channel's latest listing, breaking ties by earliest item position."""
    listings = _latest_per_request(parse_usable_responses(responses, "video_listing"))
    recency_order = [desc("published_at"), "item_position"]
    return top_per_key(
        listing_items(listings),
        ["channel_id"],
        recency_order,
        rules.videos_per_channel,
        "recency_rank",
    ).select("channel_id", "recency_rank", "video_id", "published_at", "title")


def stats_items(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode usable video statistics responses into one row per item. Missing or malformed counts default to 0."""
    tags = array_join(F.slice("item.snippet.tags", 1, rules.tags_per_video), "|")
    return (
        parse_usable_responses(responses, "video_stats")
        .select("response_id", "fetched_at", posexplode("items").alias("index", "item"))
        .select(
            "response_id",
            "fetched_at",
            (col("index") + 1).alias("item_position"),
            col("item.id").alias("video_id"),
            _count("viewCount").alias("view_count"),
            _count("likeCount").alias("like_count"),
            _count("commentCount").alias("comment_count"),
            duration_seconds("item.contentDetails.duration").alias("duration_sec"),
            coalesce(tags, lit("")).alias("tags"),
        )
        .filter(col("video_id") != "")
    )


def latest_item_per_video(
    items: DataFrame, keys: Sequence[str] = ("video_id",)
) -> DataFrame:
    """Deduplicate items, keeping each video's last item in the latest response that contains it."""
    return first_per_key(items, keys, [desc("response_id"), desc("item_position")])


def video_stats(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest counts, duration and tags for each video."""
    return latest_item_per_video(stats_items(responses, rules)).drop(
        "response_id", "fetched_at", "item_position"
    )


def with_recovery_flag(failed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Flag each failed response as ``recovered`` if a later call succeeded; null if it has no request key."""
    join_keys = ["endpoint", "request_key"]
    latest = (
        accepted.filter(all_not_null("request_key"))
        .groupBy(*join_keys)
        .agg(F.max("response_id").alias("latest"))
    )
    is_superseded = coalesce(col("latest") > col("response_id"), lit(False))
    return attach(failed, latest, join_keys).select(
        *failed.columns,
        when(all_not_null("request_key"), is_superseded).alias("recovered"),
    )
