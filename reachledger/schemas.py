"""Schemas for the input tables, snapshot files and fact table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = IntegerType()
COUNT = LongType()
NUMBER = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Composite key: a creator handle is unique only within a platform.
CREATOR = ("creator_handle", "platform")


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def prepend_columns(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given columns prepended."""
    return StructType([*layout(**columns), *schema])


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise a ``ValueError`` listing all required columns missing from ``df``, if any."""
    missing_columns = sorted(set(required_columns) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"{description} lacks required columns: {', '.join(missing_columns)}"
        )


ROSTER = layout(
    creator_handle=TEXT, search_text=TEXT, tier=TEXT, campaign=TEXT, brand=TEXT
)

API_RESPONSES = layout(
    response_id=COUNT,
    endpoint=TEXT,
    request_key=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INTEGER,
    body=TEXT,
)

YOUTUBE_SNAPSHOT = layout(
    platform=TEXT,
    creator_handle=TEXT,
    channel_name=TEXT,
    channel_id=TEXT,
    tier=TEXT,
    video_id=TEXT,
    title=TEXT,
    published_at=TEXT,
    published_date=DATE,
    content_format=TEXT,
    subscriber_count=COUNT,
    view_count=COUNT,
    like_count=COUNT,
    comment_count=COUNT,
    share_count=COUNT,
    duration_sec=COUNT,
    engagement_rate=NUMBER,
    view_reach_ratio=NUMBER,
    watch_through_rate=NUMBER,
    watch_time_index=NUMBER,
    modeled_spend_usd=NUMBER,
    cost_per_engagement=NUMBER,
    tags=TEXT,
    campaign=TEXT,
    brand=TEXT,
)

TIKTOK_SNAPSHOT = layout(
    platform=TEXT,
    creator_handle=TEXT,
    tiktok_handle=TEXT,
    tier=TEXT,
    video_id=TEXT,
    content_format=TEXT,
    sound_type=TEXT,
    published_date=DATE,
    follower_count=COUNT,
    view_count=COUNT,
    like_count=COUNT,
    comment_count=COUNT,
    share_count=COUNT,
    duration_sec=COUNT,
    watch_through_rate=NUMBER,
    watch_time_total_sec=COUNT,
    engagement_rate=NUMBER,
    view_follower_ratio=NUMBER,
    total_engagements=COUNT,
    modeled_spend_usd=NUMBER,
    cost_per_engagement=NUMBER,
    campaign=TEXT,
    brand=TEXT,
)

LEGACY_EXTRACT = layout(
    platform=TEXT,
    creator_handle=TEXT,
    channel_id=TEXT,
    tier=TEXT,
    country=TEXT,
    video_id=TEXT,
    title=TEXT,
    published_at=TEXT,
    content_format=TEXT,
    subscriber_count=COUNT,
    channel_total_views=COUNT,
    view_count=COUNT,
    like_count=COUNT,
    comment_count=COUNT,
    duration_sec=COUNT,
    engagement_rate=NUMBER,
    view_sub_ratio=NUMBER,
    watch_time_index=NUMBER,
    tags=TEXT,
    campaign=TEXT,
    brand=TEXT,
    published_date=DATE,
)

FACTS = layout(
    platform=TEXT,
    campaign=TEXT,
    brand=TEXT,
    creator_handle=TEXT,
    tier=TEXT,
    video_id=TEXT,
    title=TEXT,
    published_date=DATE,
    period_month=TEXT,
    content_format=TEXT,
    funnel_stage=TEXT,
    audience_size=COUNT,
    view_count=COUNT,
    like_count=COUNT,
    comment_count=COUNT,
    share_count=COUNT,
    duration_sec=COUNT,
    total_engagements=COUNT,
    engagement_rate=NUMBER,
    view_reach_ratio=NUMBER,
    watch_through_rate=NUMBER,
    watch_time_index=NUMBER,
    modeled_spend_usd=NUMBER,
    cost_per_engagement=NUMBER,
    er_flag=TEXT,
    reach_flag=TEXT,
)

YOUTUBE_EXTRACTS = prepend_columns(YOUTUBE_SNAPSHOT, snapshot_ts=TIMESTAMP)
TIKTOK_EXTRACTS = prepend_columns(TIKTOK_SNAPSHOT, snapshot_ts=TIMESTAMP)

PLANNED_VIDEOS = layout(
    video_id=TEXT,
    platform=TEXT,
    creator_handle=TEXT,
    tier=TEXT,
    content_format=TEXT,
    duration_sec=COUNT,
    audience_size=COUNT,
)

ARCHIVE_FILES = layout(file_path=TEXT, modified_at=TIMESTAMP, file_text=TEXT)

CONTRACTED_RATES = layout(
    rate_id=COUNT, creator_handle=TEXT, platform=TEXT, valid_from=DATE, rate_usd=NUMBER
)

PLAYBOOKS = layout(
    campaign=TEXT,
    brand=TEXT,
    start_date=DATE,
    mid_date=DATE,
    late_date=DATE,
    end_date=DATE,
    youtube_good_er=NUMBER,
    tiktok_good_er=NUMBER,
)

SEARCH_INTEREST = layout(
    brand=TEXT, week_start=DATE, search_index=INTEGER, fetched_at=TIMESTAMP
)

HOLDOUT_TESTS = layout(
    test_id=COUNT,
    campaign=TEXT,
    brand=TEXT,
    first_day=DATE,
    last_day=DATE,
    draw_seed=COUNT,
)
HOLDOUT_ARMS = layout(test_id=COUNT, creator_handle=TEXT, arm=TEXT)
HOLDOUT_ASSIGNMENT = layout(campaign=TEXT, creator_handle=TEXT, arm=TEXT, seed=COUNT)
SEARCH_VOLUME = layout(
    brand=TEXT,
    creator_handle=TEXT,
    week_start=DATE,
    searches=COUNT,
    fetched_at=TIMESTAMP,
)

TABLES = {
    "creator_roster": ROSTER,
    "api_responses": API_RESPONSES,
    "youtube_raw": YOUTUBE_EXTRACTS,
    "tiktok_raw": TIKTOK_EXTRACTS,
    "legacy_files": ARCHIVE_FILES,
    "video_facts": FACTS,
    "contracted_rates": CONTRACTED_RATES,
    "campaign_playbooks": PLAYBOOKS,
    "brand_search_interest": SEARCH_INTEREST,
    "holdout_tests": HOLDOUT_TESTS,
    "holdout_arms": HOLDOUT_ARMS,
    "creator_search_volume": SEARCH_VOLUME,
}
