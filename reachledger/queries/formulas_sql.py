"""DuckDB SQL for the per-video formulas."""

from reachledger.queries.exact_sql import SCALE_FACTOR, number, quotient, units
from reachledger.queries.ingest_sql import STATS_ITEMS


def flag(expr: str, strong_min: float | str, average_min: float | str) -> str:
    """Build a CASE expression that labels a metric Strong, Average or Weak using two benchmark thresholds."""
    metric = number(expr)
    return f"CASE WHEN {metric} >= {strong_min} THEN 'Strong' WHEN {metric} >= {average_min} THEN 'Average' ELSE 'Weak' END"


def _numeric_column(name: str) -> str:
    return f"{number(name)} AS {name}"


YOUTUBE_RATE = "CASE tier WHEN 'Mega' THEN 18 WHEN 'Macro' THEN 14 WHEN 'Micro' THEN 7 WHEN 'Nano' THEN 4 ELSE 10 END"
YOUTUBE_SPEND = quotient(f"view_count * {YOUTUBE_RATE}", 1000, 2)
WATCH_INDEX = quotient(
    f"duration_sec * {units('engagement_rate')}", 6 * SCALE_FACTOR, 4
)
WATCH_SECONDS = f"(duration_sec::HUGEINT * view_count * {units('watch_through_rate')} // {SCALE_FACTOR})::BIGINT"
ENGAGEMENT_COST = f"""
if(total_engagements > 0, {quotient(units("modeled_spend_usd"), f"total_engagements::HUGEINT * {SCALE_FACTOR}", 4)}, 0)"""
VIEW_COST = f"if(view_count > 0, {quotient(units('modeled_spend_usd'), f'view_count::HUGEINT * {SCALE_FACTOR}', 6)}, NULL)"
SHARES_PER_VIEW = f"if(platform = 'TikTok' AND view_count > 0, {quotient('share_count', 'view_count', 5)}, NULL)"
STAGE = """
CASE WHEN content_format IN ('Routine', 'Short', 'Vlog/Other', 'GRWM', 'Skincare Routine') THEN 'Awareness'
     WHEN content_format IN ('Haul', 'Duet/Stitch', 'Trending Sound') THEN 'Engagement'
     WHEN content_format IN ('Tutorial', 'Review', 'Test/Rank', 'Product Review') THEN 'Consideration'
     ELSE if(platform = 'TikTok', 'Engagement', 'Awareness') END"""
FLAGS = f"""
if(platform = 'TikTok', {flag("engagement_rate", 0.06, 0.04)}, {flag("engagement_rate", 0.03, 0.01)})
  AS er_flag,
if(platform = 'TikTok', {flag("view_reach_ratio", 0.5, 0.3)}, {flag("view_reach_ratio", 0.15, 0.05)})
  AS reach_flag"""

DURATION_BUCKET = """
CASE WHEN duration_sec < 60 THEN 'Short (<1 min)'
     WHEN duration_sec < 180 THEN 'Medium (1-3 min)'
     WHEN duration_sec < 600 THEN 'Long (3-10 min)'
     ELSE 'Deep (10+ min)' END"""
PHASE = """
CASE WHEN published_date < DATE '2025-01-15' THEN '1_Pre-Campaign'
     WHEN published_date < DATE '2025-03-01' THEN '2_Mid-Campaign'
     ELSE '3_Late-Campaign' END"""
STANDARD_LABEL = """
CASE WHEN er_flag = 'Strong' AND reach_flag = 'Strong' THEN 'Top Performer'
     WHEN er_flag = 'Strong' OR reach_flag = 'Strong' THEN 'Strong'
     WHEN er_flag = 'Weak' AND reach_flag = 'Weak' THEN 'Underperformer'
     ELSE 'Average' END"""
DOCUMENTED_LABEL = """
CASE WHEN er_flag = 'Strong' AND reach_flag = 'Strong' THEN 'Top Performer'
     WHEN er_flag = 'Strong' OR reach_flag = 'Strong' THEN 'Strong'
     WHEN er_flag = 'Weak' AND reach_flag = 'Weak' THEN 'Underperformer'
     WHEN er_flag = 'Average' AND reach_flag = 'Average' THEN 'Average'
     ELSE 'Mixed' END"""

DURATION_SECONDS = f"SELECT video_id, duration, duration_sec FROM ({STATS_ITEMS})"

PUBLISH_PERIOD = """
SELECT *, strftime(published_date, '%Y-%m') AS period_month
FROM (SELECT video_id, published_at, TRY_CAST(published_at[:10] AS DATE) AS published_date FROM youtube_raw)"""

TOTAL_ENGAGEMENTS = """
SELECT video_id, platform, like_count, comment_count, share_count,
       like_count + comment_count + if(platform = 'TikTok', share_count, 0) AS total_engagements
FROM video_facts"""

ENGAGEMENT_RATE = f"""
SELECT video_id, like_count, comment_count, audience_size,
       if(audience_size > 0, {quotient("like_count + comment_count", "audience_size", 5)}, 0) AS engagement_rate
FROM video_facts"""

REACH_RATIO = f"""
SELECT video_id, view_count, audience_size,
       if(audience_size > 0, {quotient("view_count", "audience_size", 4)}, 0) AS view_reach_ratio,
       view_count / if(audience_size = 0, 1, audience_size) AS fallback_reach_ratio
FROM video_facts"""

WATCH_TIME_INDEX = f"""
SELECT video_id, duration_sec, {_numeric_column("engagement_rate")}, {WATCH_INDEX} AS watch_time_index
FROM video_facts"""

WATCH_TIME_TOTAL = f"""
SELECT video_id, duration_sec, view_count, {_numeric_column("watch_through_rate")},
       {WATCH_SECONDS} AS watch_time_total_sec
FROM tiktok_raw"""

SPEND_FROM_VIEWS = f"""
SELECT video_id, tier, view_count, ({YOUTUBE_RATE})::DOUBLE AS rate_usd, {YOUTUBE_SPEND} AS modeled_spend_usd
FROM youtube_raw"""

COST_PER_ENGAGEMENT = f"""
SELECT video_id, {_numeric_column("modeled_spend_usd")}, total_engagements, {ENGAGEMENT_COST} AS cost_per_engagement
FROM video_facts"""

COST_PER_VIEW = f"""
SELECT video_id, {_numeric_column("modeled_spend_usd")}, view_count, {VIEW_COST} AS cost_per_view FROM video_facts"""

SHARE_RATE = f"""
SELECT video_id, platform, share_count, view_count, {SHARES_PER_VIEW} AS share_rate FROM video_facts"""

FUNNEL_STAGES = f"SELECT video_id, platform, content_format, {STAGE} AS funnel_stage FROM video_facts"

BENCHMARK_FLAGS = f"""
SELECT video_id, platform, {_numeric_column("engagement_rate")}, {_numeric_column("view_reach_ratio")}, {FLAGS}
FROM video_facts"""

DURATION_BUCKETS = f"SELECT video_id, duration_sec, {DURATION_BUCKET} AS duration_bucket FROM video_facts"

OVERALL_PERFORMANCE = f"""
SELECT video_id, er_flag, reach_flag, {STANDARD_LABEL} AS overall_performance,
       {DOCUMENTED_LABEL} AS documented_performance
FROM video_facts"""

CAMPAIGN_PHASES = (
    f"SELECT video_id, published_date, {PHASE} AS campaign_phase FROM video_facts"
)
