"""DuckDB SQL for the expected output of the streaming jobs after processing all available input."""

from reachledger.queries.dashboard_sql import CURRENT_AND_PRIOR_ER, MONTH_PAIRS
from reachledger.queries.facts_sql import TIKTOK_FACTS, YOUTUBE_FACTS
from reachledger.queries.ingest_sql import (
    IS_JSON_OBJECT,
    LATEST_ITEM_FILTER,
    LISTED_ITEMS,
    STATS_ITEMS,
)

APPENDED_FACTS = f"{YOUTUBE_FACTS} UNION ALL {TIKTOK_FACTS}"

OPEN_ALERTS = f"""
SELECT creator_handle, platform, period_month, prior_month, {CURRENT_AND_PRIOR_ER}
FROM ({MONTH_PAIRS})
WHERE creator_handle IS NOT NULL AND prior_month IS NOT NULL
  AND 5 * rate_sum * prior_rates < 4 * prior_sum * rates"""

PULL_HEALTH = f"""
SELECT endpoint, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS call_count,
       count(*) FILTER (http_status IN (403, 429)) AS quota_errors,
       count(*) FILTER (http_status IS NULL OR http_status NOT IN (200, 403, 429)) AS other_errors,
       count(*) FILTER (http_status = 200 AND NOT {IS_JSON_OBJECT}) AS bad_bodies
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY 1, 2"""

LATEST_VIDEO_COUNTS = f"""
SELECT video_id, response_id, fetched_at, view_count, like_count, comment_count
FROM ({STATS_ITEMS}) {LATEST_ITEM_FILTER}"""

LISTING_MATCHES = f"""
SELECT listing.response_id AS listing_id, listing.video_id, channel_id, listing.fetched_at AS listed_at,
       stats.response_id AS stats_id, stats.fetched_at AS stats_at, view_count
FROM ({LISTED_ITEMS}) listing
LEFT JOIN ({STATS_ITEMS}) stats ON stats.video_id = listing.video_id
 AND epoch_us(stats.fetched_at) - epoch_us(listing.fetched_at) BETWEEN 0 AND 600000000
QUALIFY row_number() OVER (
    PARTITION BY listing_id, listing.video_id ORDER BY stats_id, stats.item_position DESC) = 1"""
