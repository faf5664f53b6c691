"""DuckDB SQL for the ingestion queries."""

from reachledger.queries.exact_sql import AVG_CPE, SCALE_FACTOR, mean, quotient, units

IS_JSON_OBJECT = "coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false)"


def _usable_responses(endpoint: str) -> str:
    return f"""
    SELECT DISTINCT response_id, request_key, fetched_at, TRY_CAST(body AS JSON) AS reply
    FROM api_responses WHERE endpoint = '{endpoint}' AND http_status = 200 AND {IS_JSON_OBJECT}"""


def _latest_responses(endpoint: str) -> str:
    return f"""
    SELECT *, reply -> '$.items[0]' AS item FROM ({_usable_responses(endpoint)}) WHERE request_key IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key)"""


def _unnest_items(responses_sql: str) -> str:
    return f"""
    SELECT response_id, request_key, fetched_at, unnest(items) AS item,
           generate_subscripts(items, 1)::INTEGER AS item_position
    FROM (SELECT *, reply -> '$.items[*]' AS items FROM ({responses_sql}))"""


def _count(field: str) -> str:
    return f"coalesce(TRY_CAST(item ->> '$.statistics.{field}' AS BIGINT), 0)"


def _listing_items(responses_sql: str) -> str:
    return f"""
    SELECT response_id, item_position, request_key AS channel_id, item ->> '$.id.videoId' AS video_id,
           item ->> '$.snippet.publishedAt' AS published_at, item ->> '$.snippet.title' AS title, fetched_at
    FROM ({_unnest_items(responses_sql)}) WHERE video_id != ''"""


LISTED_ITEMS = _listing_items(_usable_responses("video_listing"))

STATS_ITEMS = rf"""
SELECT response_id, fetched_at, item_position, item ->> '$.id' AS video_id,
       {_count("viewCount")} AS view_count, {_count("likeCount")} AS like_count,
       {_count("commentCount")} AS comment_count,
       item ->> '$.contentDetails.duration' AS duration,
       regexp_extract(duration, '^PT(\d+H)?(\d+M)?(\d+S)?') AS leading_part,
       coalesce(TRY_CAST(regexp_extract(leading_part, '(\d+)H', 1) AS BIGINT), 0) * 3600
         + coalesce(TRY_CAST(regexp_extract(leading_part, '(\d+)M', 1) AS BIGINT), 0) * 60
         + coalesce(TRY_CAST(regexp_extract(leading_part, '(\d+)S', 1) AS BIGINT), 0) AS duration_sec,
       coalesce(array_to_string((item ->> '$.snippet.tags[*]')[:10], '|'), '') AS tags
FROM ({_unnest_items(_usable_responses("video_stats"))})"""

CHANNEL_SEARCH_HITS = f"""
SELECT request_key AS search_text, item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.title' AS channel_name
FROM ({_latest_responses("channel_search")})"""

CHANNEL_STATS = f"""
SELECT request_key AS channel_id, coalesce(item ->> '$.snippet.title', '') AS channel_name,
       {_count("subscriberCount")} AS subscriber_count, {_count("viewCount")} AS total_view_count,
       {_count("videoCount")} AS video_count
FROM ({_latest_responses("channel_stats")}) WHERE json_array_length(reply, '$.items') > 0"""

LISTED_VIDEOS = f"SELECT * EXCLUDE (fetched_at) FROM ({LISTED_ITEMS})"

LATEST_ITEM_FILTER = """
WHERE video_id != ''
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY response_id DESC, item_position DESC) = 1"""

VIDEO_STATS = f"""
SELECT video_id, view_count, like_count, comment_count, duration_sec, tags
FROM ({STATS_ITEMS}) {LATEST_ITEM_FILTER}"""

RECENT_VIDEOS = f"""
SELECT channel_id, row_number() OVER newest_first::INTEGER AS recency_rank, video_id, published_at, title
FROM ({_listing_items(_latest_responses("video_listing"))})
WINDOW newest_first AS (PARTITION BY channel_id ORDER BY published_at DESC NULLS LAST, item_position)
QUALIFY recency_rank <= 15"""

RESOLVED_CHANNELS = f"""
SELECT creator_roster.*, hit.channel_id, hit.channel_name, stats.subscriber_count
FROM creator_roster
JOIN ({CHANNEL_SEARCH_HITS}) hit USING (search_text)
JOIN ({CHANNEL_STATS}) stats USING (channel_id)
WHERE channel_id != ''"""

SKIPPED_CREATORS = f"""
SELECT creator_handle, search_text, campaign,
       CASE WHEN coalesce(channel_id, '') = '' THEN 'no_channel'
            WHEN channel_id NOT IN (SELECT channel_id FROM ({CHANNEL_STATS})) THEN 'no_stats'
            WHEN channel_id NOT IN (SELECT channel_id FROM ({RECENT_VIDEOS})) THEN 'no_videos' END AS reason
FROM creator_roster LEFT JOIN ({CHANNEL_SEARCH_HITS}) USING (search_text)
WHERE reason IS NOT NULL"""

_FORMAT = """
CASE WHEN duration_sec < 60 THEN 'Short'
     WHEN regexp_matches(lower(title), 'routine|grwm|get ready|morning|night') THEN 'Routine'
     WHEN regexp_matches(lower(title), 'review|honest|worth it|first impression') THEN 'Review'
     WHEN regexp_matches(lower(title), 'tutorial|how to|technique') THEN 'Tutorial'
     WHEN regexp_matches(lower(title), 'haul|unboxing|pr ') THEN 'Haul'
     WHEN regexp_matches(lower(title), 'rank|tier|testing|tried') THEN 'Test/Rank'
     ELSE 'Vlog/Other' END AS content_format"""

VIDEO_FORMATS = f"""
SELECT *, {_FORMAT} FROM (
    SELECT video_id, title, coalesce(duration_sec, 0) AS duration_sec
    FROM (FROM ({LISTED_ITEMS}) {LATEST_ITEM_FILTER}) LEFT JOIN ({VIDEO_STATS}) USING (video_id))"""

YOUTUBE_EXTRACT = f"""
WITH videos AS (
    SELECT channel.*, video_id, title, published_at, coalesce(view_count, 0) AS view_count,
           coalesce(like_count, 0) AS like_count, coalesce(comment_count, 0) AS comment_count,
           coalesce(duration_sec, 0) AS duration_sec, coalesce(tags, '') AS tags
    FROM ({RESOLVED_CHANNELS}) channel
    JOIN ({RECENT_VIDEOS}) USING (channel_id)
    LEFT JOIN ({VIDEO_STATS}) USING (video_id))
SELECT 'YouTube' AS platform, creator_handle, channel_name, channel_id, tier, video_id, title, published_at,
       TRY_CAST(published_at[:10] AS DATE) AS published_date, {_FORMAT},
       subscriber_count, view_count, like_count, comment_count, NULL::BIGINT AS share_count, duration_sec,
       if(subscriber_count > 0, {quotient("like_count + comment_count", "subscriber_count", 5)}, 0)
         AS engagement_rate,
       if(subscriber_count > 0, {quotient("view_count", "subscriber_count", 4)}, 0) AS view_reach_ratio,
       NULL::DOUBLE AS watch_through_rate,
       {quotient("duration_sec * " + units("engagement_rate"), 6 * SCALE_FACTOR, 4)} AS watch_time_index,
       NULL::DOUBLE AS modeled_spend_usd, NULL::DOUBLE AS cost_per_engagement, tags, campaign, brand
FROM videos"""

_TIER_MEASURES = f"""
tier, count(*) AS row_count, {mean("engagement_rate", 4)} AS avg_er,
{mean("view_follower_ratio", 4)} AS avg_reach_ratio, {AVG_CPE}"""

TIER_PROFILE = f"SELECT snapshot_ts, {_TIER_MEASURES} FROM tiktok_raw WHERE tier IS NOT NULL GROUP BY 1, 2"

SNAPSHOT_TIER_PROFILE = f"""
SELECT 'tiktok_synthetic_' || strftime(make_timestamp(epoch_us(snapshot_ts)), '%Y%m%d_%H%M%S')
         AS snapshot_name, {_TIER_MEASURES}
FROM tiktok_raw WHERE tier IS NOT NULL GROUP BY 1, 2"""

CREATOR_PROFILE = f"""
SELECT snapshot_ts, creator_handle, {mean("view_count", 4)} AS avg_views,
       {mean("engagement_rate", 4)} AS avg_er
FROM youtube_raw WHERE creator_handle IS NOT NULL GROUP BY 1, 2"""

FAILED_RESPONSES = f"""
WITH checked AS (
    SELECT DISTINCT response_id, endpoint, request_key,
           CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status != 200 THEN 'http_error'
                WHEN NOT {IS_JSON_OBJECT} THEN 'bad_body' END AS reason
    FROM api_responses)
SELECT *, CASE WHEN request_key IS NOT NULL THEN EXISTS (
           FROM checked later
           WHERE later.reason IS NULL AND later.endpoint = failed.endpoint
             AND later.request_key = failed.request_key AND later.response_id > failed.response_id
       ) END AS recovered
FROM checked failed WHERE reason IS NOT NULL"""
