"""Build the YouTube extract by joining the creator roster with flattened API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reachledger.functions import metrics
from reachledger.functions.conditions import first_match, all_not_null
from reachledger.functions.dates import published_date
from reachledger.functions.labels import content_format
from reachledger.operators import responses as api
from reachledger.operators.keyed import attach, attach_salted
from reachledger.operators.normalize import conform_to_schema
from reachledger.rules import DEFAULT_RULES, YOUTUBE, Rules
from reachledger.schemas import ROSTER, YOUTUBE_SNAPSHOT

_DEFAULT_STATS = {
    "view_count": 0,
    "like_count": 0,
    "comment_count": 0,
    "duration_sec": 0,
    "tags": "",
}


def look_up_channels(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each roster row with its matching channel and that channel's subscriber count.

    ``channel_id`` is null if the search had no hits. ``subscriber_count`` is null if there are no statistics.
    """
    hits = api.channel_search_hits(responses).filter(col("channel_id") != "")
    subscribers = api.channel_stats(responses).select("channel_id", "subscriber_count")
    enriched = attach_salted(
        roster, attach(hits, subscribers, ["channel_id"]), ["search_text"]
    )
    return enriched.select(
        *ROSTER.names, "channel_id", "channel_name", "subscriber_count"
    )


def resolved_channels(channels: DataFrame) -> DataFrame:
    """Filter ``look_up_channels`` output to rows that have both a channel and its statistics."""
    return channels.filter(all_not_null("channel_id", "subscriber_count"))


def channel_videos(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Left join each channel's recent videos to their statistics, defaulting missing counts to zero."""
    recent = api.recent_videos(responses, rules)
    stats = api.video_stats(responses, rules)
    return attach(recent, stats, ["video_id"]).fillna(_DEFAULT_STATS)


def skipped_creators(channels: DataFrame, recent_videos: DataFrame) -> DataFrame:
    """Return the ``look_up_channels`` rows that yield no recent videos, with the first failed step as the reason."""
    latest_videos = recent_videos.filter(col("recency_rank") == 1).select(
        "channel_id", "video_id"
    )
    reason_by_column = {
        "channel_id": "no_channel",
        "subscriber_count": "no_stats",
        "video_id": "no_videos",
    }
    reason = first_match(
        (col(column).isNull(), label) for column, label in reason_by_column.items()
    )
    return (
        attach_salted(channels, latest_videos, ["channel_id"])
        .select("creator_handle", "search_text", "campaign", reason.alias("reason"))
        .filter(all_not_null("reason"))
    )


def assemble_extract(
    channels: DataFrame, videos: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join ``look_up_channels`` to ``channel_videos`` output, giving one snapshot row per roster row and video."""
    with_metrics = attach_salted(
        resolved_channels(channels), videos, ["channel_id"], "inner"
    ).withColumns(
        {
            "platform": lit(YOUTUBE),
            "published_date": published_date(),
            "content_format": content_format(rules),
            "engagement_rate": metrics.engagement_rate("subscriber_count"),
            "view_reach_ratio": metrics.reach_ratio("subscriber_count"),
        }
    )
    return conform_to_schema(
        with_metrics.withColumn("watch_time_index", metrics.watch_time_index()),
        YOUTUBE_SNAPSHOT,
    )


def classify_listed_videos(
    responses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify the content format of every video ever listed, using its latest title and duration."""
    titles = api.latest_item_per_video(
        api.listing_items(api.parse_usable_responses(responses, "video_listing"))
    )
    durations = api.video_stats(responses, rules).select("video_id", "duration_sec")
    return (
        titles.select("video_id", "title")
        .join(durations, "video_id", "left")
        .fillna({"duration_sec": 0})
        .withColumn("content_format", content_format(rules))
    )
