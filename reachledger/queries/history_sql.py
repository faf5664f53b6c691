"""DuckDB SQL for the snapshot history queries."""

from reachledger.queries.dashboard_sql import recommendation_rule
from reachledger.queries.facts_sql import COMBINED_EXTRACTS

_SNAPSHOT_METRICS = f"""
FROM (SELECT *, dense_rank() OVER (PARTITION BY platform ORDER BY snapshot_ts DESC) AS age
      FROM ({COMBINED_EXTRACTS}))
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY platform, video_id, snapshot_ts
    ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST) = 1"""

SNAPSHOT_CHANGES = f"""
WITH readings AS ({_SNAPSHOT_METRICS})
SELECT platform, video_id,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.view_count AS old_views, n.view_count AS new_views, o.like_count AS old_likes,
       n.like_count AS new_likes, o.comment_count AS old_comments, n.comment_count AS new_comments
FROM (FROM readings WHERE age = 2) o FULL JOIN (FROM readings WHERE age = 1) n USING (platform, video_id)
WHERE change_type != 'changed' OR old_views IS DISTINCT FROM new_views
   OR old_likes IS DISTINCT FROM new_likes OR old_comments IS DISTINCT FROM new_comments"""

VIEW_GROWTH = f"""
SELECT platform, video_id, snapshot_ts, lag(snapshot_ts) OVER history AS prior_snapshot_ts, view_count,
       view_count - lag(view_count) OVER history AS views_gained,
       views_gained / ((epoch_us(snapshot_ts) - epoch_us(prior_snapshot_ts)) / 86400e6) AS views_per_day
FROM (SELECT platform, video_id, snapshot_ts, max(view_count) AS view_count FROM ({COMBINED_EXTRACTS})
      WHERE video_id IS NOT NULL AND view_count IS NOT NULL GROUP BY 1, 2, 3)
WINDOW history AS (PARTITION BY platform, video_id ORDER BY snapshot_ts)
QUALIFY prior_snapshot_ts IS NOT NULL"""

RECOMMENDATION_CHANGES = f"""
SELECT platform, creator_handle, snapshot_ts, lag(snapshot_ts) OVER history AS prior_snapshot_ts,
       recommendation, lag(recommendation) OVER history AS prior_recommendation
FROM (SELECT platform, creator_handle, snapshot_ts, {recommendation_rule()} AS recommendation
      FROM ({COMBINED_EXTRACTS}) WHERE creator_handle IS NOT NULL GROUP BY 1, 2, 3)
WINDOW history AS (PARTITION BY platform, creator_handle ORDER BY snapshot_ts)
QUALIFY recommendation != prior_recommendation"""

CURRENT_VIDEO_METRICS = f"""
SELECT platform, video_id, min(snapshot_ts) OVER video AS first_seen_ts, snapshot_ts AS last_seen_ts,
       view_count, like_count, comment_count, age = 1 AS in_newest_snapshot
FROM ({_SNAPSHOT_METRICS})
WINDOW video AS (PARTITION BY platform, video_id)
QUALIFY age = min(age) OVER video"""

TIER_HISTORY = f"""
WITH tiers AS (
    SELECT platform, creator_handle, snapshot_ts, first(tier ORDER BY votes DESC, tier) AS tier
    FROM (SELECT platform, creator_handle, snapshot_ts, tier, count(*) AS votes FROM ({COMBINED_EXTRACTS})
          WHERE creator_handle IS NOT NULL AND tier IS NOT NULL GROUP BY 1, 2, 3, 4)
    GROUP BY 1, 2, 3),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY platform, creator_handle ORDER BY snapshot_ts)
              - row_number() OVER (PARTITION BY platform, creator_handle, tier ORDER BY snapshot_ts) AS run
    FROM tiers)
SELECT platform, creator_handle, min(snapshot_ts) AS valid_from,
       lead(min(snapshot_ts)) OVER (PARTITION BY platform, creator_handle ORDER BY min(snapshot_ts)) AS valid_to,
       tier, count(*) AS snapshot_count
FROM runs GROUP BY platform, creator_handle, tier, run"""
