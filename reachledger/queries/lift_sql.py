"""DuckDB SQL for the lift queries."""

from reachledger.queries.exact_sql import (
    AVG_ER,
    AVG_REACH,
    TOTAL_VIEWS,
    VIDEO_COUNT,
    number,
)

_RATE = number("engagement_rate")
_WEEKLY_INDEX = """
SELECT brand, week_start, arg_max(search_index, fetched_at) AS search_index
FROM brand_search_interest WHERE search_index IS NOT NULL GROUP BY 1, 2"""

CREATOR_PHASE_LIFT = f"""
SELECT creator_handle, platform,
       avg({_RATE}) FILTER (published_date < DATE '2025-01-15') AS pre_er,
       avg({_RATE}) FILTER (published_date BETWEEN DATE '2025-01-15' AND DATE '2025-02-28') AS mid_er,
       avg({_RATE}) FILTER (published_date >= DATE '2025-03-01') AS late_er,
       mid_er / nullif(pre_er, 0) AS mid_ratio, late_er / nullif(pre_er, 0) AS late_ratio
FROM video_facts WHERE creator_handle IS NOT NULL AND published_date IS NOT NULL GROUP BY 1, 2"""

PLAYBOOK_PHASES = f"""
SELECT campaign, platform,
       CASE WHEN start_date IS NULL THEN 'Unplanned'
            WHEN (published_date BETWEEN start_date AND end_date) IS NOT TRUE THEN 'Outside'
            WHEN published_date < mid_date THEN '1_Pre-Campaign'
            WHEN published_date < late_date THEN '2_Mid-Campaign'
            ELSE '3_Late-Campaign' END AS campaign_phase,
       {VIDEO_COUNT}, {TOTAL_VIEWS}, {AVG_ER}, {AVG_REACH},
       if(count(start_date) = 0, NULL,
          count(*) FILTER ({_RATE} >= if(platform = 'YouTube', youtube_good_er, tiktok_good_er))) AS strong_rows
FROM video_facts LEFT JOIN campaign_playbooks USING (campaign) GROUP BY 1, 2, 3"""

CROSS_PLATFORM_SEQUENCING = f"""
WITH posts AS (
    FROM video_facts WHERE platform IN ('YouTube', 'TikTok') AND campaign IS NOT NULL
     AND creator_handle IS NOT NULL AND published_date IS NOT NULL),
judged AS (
    SELECT *, EXISTS (
        FROM posts partner
        WHERE partner.campaign = post.campaign AND partner.creator_handle = post.creator_handle
          AND partner.platform != post.platform
          AND (partner.published_date - post.published_date) * if(post.platform = 'YouTube', 1, -1)
              BETWEEN 1 AND 7) AS sequenced
    FROM posts post)
SELECT campaign, platform, count(*) FILTER (sequenced) AS sequenced_rows,
       count(*) FILTER (NOT sequenced) AS solo_rows, avg({_RATE}) FILTER (sequenced) AS sequenced_er,
       avg({_RATE}) FILTER (NOT sequenced) AS solo_er, sequenced_er / nullif(solo_er, 0) AS er_ratio
FROM judged GROUP BY 1, 2"""

BRANDED_SEARCH_LIFT = f"""
WITH weeks AS (
    SELECT campaign, brand,
           if(week_start BETWEEN start_date - 28 AND start_date - 1, search_index, NULL) AS baseline,
           if(week_start BETWEEN start_date AND end_date, search_index, NULL) AS during
    FROM campaign_playbooks LEFT JOIN ({_WEEKLY_INDEX}) USING (brand)),
bought AS (
    SELECT campaign, sum(view_count) AS views, sum({number("modeled_spend_usd")}) AS spend
    FROM video_facts JOIN campaign_playbooks USING (campaign)
    WHERE published_date BETWEEN start_date AND end_date GROUP BY 1)
SELECT campaign, brand, avg(baseline) AS baseline_index, avg(during) AS campaign_index,
       campaign_index / nullif(baseline_index, 0) AS lift_ratio,
       100 * sum(during) * count(baseline) >= 115 * nullif(sum(baseline), 0) * count(during) AS goal_met,
       coalesce(max(views), 0)::BIGINT AS window_views, coalesce(max(spend), 0) AS window_spend
FROM weeks LEFT JOIN bought USING (campaign) GROUP BY 1, 2"""

SEARCH_LAG_CORRELATION = f"""
SELECT brand, lag_weeks, count(*) AS week_count,
       if(count(*) >= 3 AND count(DISTINCT posts) > 1 AND count(DISTINCT search_index) > 1,
          corr(search_index, posts), NULL) AS correlation
FROM (SELECT *, (SELECT count(DISTINCT (platform, video_id)) FROM video_facts facts
                 WHERE facts.brand = weeks.brand AND video_id IS NOT NULL
                   AND published_date - (week_start - 7 * lag_weeks) BETWEEN 0 AND 6) AS posts
      FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS lag_weeks FROM ({_WEEKLY_INDEX})) weeks)
GROUP BY 1, 2"""
