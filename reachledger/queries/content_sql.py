"""DuckDB SQL for the content queries."""

from reachledger.queries.exact_sql import AVG_ER, TOTAL_VIEWS, VIDEO_COUNT
from reachledger.queries.formulas_sql import DURATION_BUCKET, WATCH_SECONDS

TOP_VIDEOS = """
WITH videos AS (
    FROM video_facts WHERE campaign IS NOT NULL AND video_id IS NOT NULL AND total_engagements IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign, platform, video_id
        ORDER BY total_engagements DESC, view_count DESC NULLS LAST, creator_handle NULLS LAST) = 1)
SELECT campaign, platform, row_number() OVER ranking::INTEGER AS video_rank, video_id, creator_handle,
       total_engagements, view_count
FROM videos
WINDOW ranking AS (PARTITION BY campaign, platform ORDER BY total_engagements DESC, video_id)
QUALIFY video_rank <= 10"""

BREAKOUT_VIDEOS = """
SELECT *, median(view_count) OVER creator AS median_views, view_count / median_views AS view_multiple
FROM (SELECT creator_handle, platform, video_id, max(view_count) AS view_count FROM video_facts
      WHERE creator_handle IS NOT NULL AND video_id IS NOT NULL AND view_count IS NOT NULL GROUP BY 1, 2, 3)
WINDOW creator AS (PARTITION BY creator_handle, platform)
QUALIFY count(*) OVER creator >= 5 AND median_views > 0 AND view_count >= 5 * median_views"""

TAG_USES = """
FROM (SELECT *, unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(lower(tags), '|')])) AS tag
      FROM youtube_raw)
WHERE tag != ''"""

TAG_PERFORMANCE = f"""
SELECT snapshot_ts, tag, {VIDEO_COUNT}, count(DISTINCT creator_handle) AS creator_count, {TOTAL_VIEWS}, {AVG_ER}
FROM ({TAG_USES}) GROUP BY 1, 2"""

SOUND_WATCH_TIME = f"""
SELECT snapshot_ts, sound_type, duration_bucket, count(*) AS row_count, {TOTAL_VIEWS},
       sum({WATCH_SECONDS})::BIGINT AS watch_time_sec,
       sum(view_count * watch_through_rate) / nullif(sum(view_count), 0) AS weighted_watch_through
FROM (SELECT *, {DURATION_BUCKET} AS duration_bucket FROM tiktok_raw)
WHERE view_count >= 0 AND duration_sec >= 0 AND watch_through_rate BETWEEN 0 AND 1
GROUP BY 1, 2, 3"""
