"""DuckDB SQL for the dashboard queries."""

from reachledger.queries import formulas_sql as formulas
from reachledger.queries.exact_sql import (
    AVG_CPE,
    AVG_ER,
    AVG_REACH,
    AVG_WTI,
    SCALE_FACTOR,
    PCT_STRONG,
    TOTAL_ENGAGEMENTS,
    TOTAL_SPEND,
    TOTAL_VIEWS,
    VIDEO_COUNT,
    compare_mean,
    number,
    quotient,
    units,
)
from reachledger.schemas import FACTS, NUMBER

FACT_COLUMNS = ", ".join(
    f"{number(field.name)} AS {field.name}" if field.dataType == NUMBER else field.name
    for field in FACTS
)
_RATE = units("engagement_rate")
_CREATOR_COUNT = "count(DISTINCT creator_handle)"
_COST_LABEL = f"""
if({compare_mean("cost_per_engagement", "<=", 0.03)}, 'Efficient',
   if({compare_mean("cost_per_engagement", "<=", 0.05)}, 'Average', 'Expensive')) AS cpe_efficiency"""


def recommendation_rule(youtube_floor: float = 0.01) -> str:
    """Build the benchmark-based recommendation expression for a group of rows from a single platform."""

    def build_rule(min_er: float, min_reach: float, er_floor: float) -> str:
        should_scale = f"{compare_mean('engagement_rate', '>=', min_er)} AND {compare_mean('view_reach_ratio', '>=', min_reach)}"
        return f"if({should_scale}, 'Scale', if({compare_mean('engagement_rate', '>=', er_floor)}, 'Optimize', 'Cut'))"

    return f"if(platform = 'YouTube', {build_rule(0.03, 0.15, youtube_floor)}, {build_rule(0.06, 0.5, 0.04)})"


def with_sort_position(query: str, *sort_keys: str) -> str:
    """Add ``sort_position``. Nulls come first in ascending order and last in descending order."""
    order_by = ", ".join(
        f"{key} NULLS {'LAST' if key.endswith('DESC') else 'FIRST'}"
        for key in sort_keys
    )
    return f"SELECT *, row_number() OVER (ORDER BY {order_by}) AS sort_position FROM ({query})"


VIDEO_METRICS = f"""
SELECT {FACT_COLUMNS}, {formulas.VIEW_COST} AS cost_per_view, {formulas.SHARES_PER_VIEW} AS share_rate,
       {formulas.DURATION_BUCKET} AS duration_bucket, {formulas.STANDARD_LABEL} AS overall_performance
FROM video_facts"""

_CREATOR_ROWS = f"""
SELECT creator_handle, platform, tier, max(audience_size) AS audience_size, {VIDEO_COUNT}, {TOTAL_VIEWS},
       {TOTAL_ENGAGEMENTS}, {AVG_ER}, {AVG_REACH}, {TOTAL_SPEND}, {AVG_CPE}, {AVG_WTI}, {PCT_STRONG},
       {_COST_LABEL}, {recommendation_rule()} AS recommendation
FROM video_facts GROUP BY 1, 2, 3"""
CREATOR_SCORECARD = with_sort_position(
    _CREATOR_ROWS, "avg_er DESC", "creator_handle", "platform", "tier"
)

_STAGE_ROWS = f"""
SELECT funnel_stage, platform, {VIDEO_COUNT}, {TOTAL_VIEWS}, {TOTAL_ENGAGEMENTS}, {AVG_ER}, {TOTAL_SPEND},
       {AVG_CPE}
FROM video_facts GROUP BY 1, 2"""
_STAGE_RANK = (
    "CASE funnel_stage WHEN 'Awareness' THEN 1 WHEN 'Engagement' THEN 2 ELSE 3 END"
)
FUNNEL_STAGES = with_sort_position(_STAGE_ROWS, _STAGE_RANK, "platform", "funnel_stage")

MONTHLY_KPIS = f"""
SELECT platform, period_month, {_CREATOR_COUNT} AS active_creators, {VIDEO_COUNT}, {TOTAL_VIEWS},
       {TOTAL_ENGAGEMENTS}, {AVG_ER}, {TOTAL_SPEND}
FROM video_facts GROUP BY 1, 2"""
PLATFORM_TREND = with_sort_position(MONTHLY_KPIS, "platform", "period_month")

_FORMAT_ROWS = f"""
SELECT platform, content_format, funnel_stage, {VIDEO_COUNT}, {AVG_ER}, {AVG_REACH}, {AVG_WTI}, {AVG_CPE},
       {PCT_STRONG}
FROM video_facts GROUP BY 1, 2, 3"""
FORMAT_PERFORMANCE = with_sort_position(
    _FORMAT_ROWS, "avg_er DESC", "platform", "content_format", "funnel_stage"
)

_POSITIVE_SPEND = f"greatest(sum({units('modeled_spend_usd')}), 0)"
_TIER_ROWS = f"""
SELECT platform, tier, {_CREATOR_COUNT} AS creator_count, {VIDEO_COUNT}, {AVG_ER}, {AVG_REACH}, {AVG_CPE},
       {TOTAL_SPEND}, {TOTAL_VIEWS},
       {quotient(f"sum(view_count) * {SCALE_FACTOR}", _POSITIVE_SPEND, 2)} AS views_per_dollar
FROM video_facts GROUP BY 1, 2"""
_TIER_RANK = "CASE tier WHEN 'Mega' THEN 1 WHEN 'Macro' THEN 2 WHEN 'Mid' THEN 3 WHEN 'Micro' THEN 4 ELSE 5 END"
TIER_ANALYSIS = with_sort_position(_TIER_ROWS, "platform", _TIER_RANK, "tier")

_PHASE_ROWS = f"""
SELECT platform, campaign_phase, {VIDEO_COUNT}, {AVG_ER}, {AVG_REACH}, {TOTAL_VIEWS}
FROM (SELECT *, {formulas.PHASE} AS campaign_phase FROM video_facts) GROUP BY 1, 2"""
PHASE_COMPARISON = with_sort_position(_PHASE_ROWS, "platform", "campaign_phase")

# Keep rate sums and counts for the current and previous active month so means can be compared by cross-multiplying.
MONTH_PAIRS = f"""
SELECT *, lag(period_month) OVER history AS prior_month, lag(rate_sum) OVER history AS prior_sum,
       lag(rates) OVER history AS prior_rates
FROM (SELECT creator_handle, platform, period_month, count(*) AS row_count, sum({_RATE}) AS rate_sum,
             count({_RATE})::HUGEINT AS rates
      FROM video_facts GROUP BY 1, 2, 3)
WINDOW history AS (PARTITION BY creator_handle, platform ORDER BY period_month NULLS FIRST)"""
CURRENT_AND_PRIOR_ER = f"""
{quotient("rate_sum", f"rates * {SCALE_FACTOR}", 5)} AS current_er,
{quotient("prior_sum", f"prior_rates * {SCALE_FACTOR}", 5)} AS prior_er"""

_ALERT_ROWS = f"""
SELECT creator_handle, platform, period_month, {CURRENT_AND_PRIOR_ER},
       {quotient("100 * (rate_sum * prior_rates - prior_sum * rates)", "prior_sum * rates", 1)} AS er_pct_change,
       if(10 * rate_sum * prior_rates < 8 * prior_sum * rates, 'Declining ER (>20% drop)',
          if(10 * rate_sum * prior_rates < 9 * prior_sum * rates, 'Slight ER Decline', 'Stable')) AS alert_status
FROM ({MONTH_PAIRS}) WHERE prior_rates > 0"""
ALERTS = with_sort_position(
    _ALERT_ROWS, "er_pct_change", "creator_handle", "platform", "period_month"
)

CREATOR_MONTHLY_TREND = f"""
SELECT creator_handle, platform, period_month, row_count, rate_sum / (rates * {SCALE_FACTOR}) AS period_er, prior_month,
       prior_sum / (prior_rates * {SCALE_FACTOR}) AS prior_er
FROM ({MONTH_PAIRS})"""

# View name -> (query, column count, view count column).
_EXPORTS = {
    "vw_creator_video_metrics": (VIDEO_METRICS, 30, "view_count"),
    "vw_creator_scorecard": (_CREATOR_ROWS, 15, "total_views"),
    "vw_funnel_stage": (_STAGE_ROWS, 8, "total_views"),
    "vw_platform_trend": (MONTHLY_KPIS, 8, "total_views"),
    "vw_format_performance": (_FORMAT_ROWS, 9, "NULL"),
    "vw_tier_analysis": (_TIER_ROWS, 10, "total_views"),
    "vw_incrementality_proxy": (_PHASE_ROWS, 6, "total_views"),
    "vw_alerts": (_ALERT_ROWS, 7, "NULL"),
}
EXPORT_SIZES = " UNION ALL ".join(
    f"""SELECT '{view_name}' AS view_name, count(*) AS row_count, {column_count} AS column_count,
               sum({views_column})::BIGINT AS total_views FROM ({query})"""
    for view_name, (query, column_count, views_column) in _EXPORTS.items()
)

DECLINES_OF_SCALED_CREATORS = f"""
FROM ({_ALERT_ROWS}) SEMI JOIN (FROM ({_CREATOR_ROWS}) WHERE recommendation = 'Scale') USING (creator_handle, platform)
WHERE alert_status = 'Declining ER (>20% drop)'"""

CPE_EFFICIENCY = f"""
SELECT creator_handle, platform, tier, avg({number("cost_per_engagement")}) AS mean_cpe, {_COST_LABEL}
FROM video_facts GROUP BY 1, 2, 3"""

RULE_RECOMMENDATIONS = f"""
SELECT creator_handle, platform, tier, avg({number("engagement_rate")}) AS mean_er,
       avg({number("view_reach_ratio")}) AS mean_reach_ratio, {recommendation_rule()} AS recommendation,
       {recommendation_rule(youtube_floor=0.018)} AS documented_recommendation
FROM video_facts GROUP BY 1, 2, 3"""

BEST_FORMAT = f"""
SELECT creator_handle, platform,
       first(content_format ORDER BY er DESC NULLS LAST, content_format NULLS FIRST) AS best_format
FROM (SELECT creator_handle, platform, content_format, sum({_RATE}) / count({_RATE}) AS er
      FROM video_facts GROUP BY 1, 2, 3)
GROUP BY 1, 2"""

DOCUMENTED_SCORECARD = f"""
SELECT creator_handle, platform, tier, avg_er, best_format, recommendation
FROM (SELECT creator_handle, platform, tier, {AVG_ER}, {recommendation_rule(youtube_floor=0.018)} AS recommendation
      FROM video_facts GROUP BY 1, 2, 3)
LEFT JOIN ({BEST_FORMAT}) USING (creator_handle, platform)"""

WEEKLY_PLATFORM_TREND = f"""
WITH weeks AS (
    SELECT platform, date_trunc('week', published_date)::DATE AS week_start, {_CREATOR_COUNT} AS active_creators,
           {VIDEO_COUNT}, {TOTAL_VIEWS}, {AVG_ER}
    FROM video_facts WHERE published_date IS NOT NULL GROUP BY 1, 2)
SELECT weeks.*, weeks.total_views / nullif(earlier.total_views, 0) AS views_ratio
FROM weeks
LEFT JOIN weeks earlier ON earlier.platform = weeks.platform AND earlier.week_start = weeks.week_start - 7"""

ROLLING_ENGAGEMENT = f"""
WITH days AS (
    SELECT creator_handle, platform, published_date, count(*) AS n, sum({_RATE}) AS s, count({_RATE}) AS c
    FROM video_facts WHERE creator_handle IS NOT NULL AND published_date IS NOT NULL GROUP BY 1, 2, 3),
spans AS (
    SELECT creator_handle, platform, today.published_date, other.n, other.s, other.c,
           today.published_date - other.published_date < 28 AS recent
    FROM days today JOIN days other USING (creator_handle, platform)
    WHERE today.published_date - other.published_date BETWEEN 0 AND 55)
SELECT creator_handle, platform, published_date, sum(n) FILTER (recent)::BIGINT AS recent_rows,
       sum(s) FILTER (recent) / sum(c) FILTER (recent) / {SCALE_FACTOR} AS recent_er,
       sum(s) FILTER (NOT recent) / sum(c) FILTER (NOT recent) / {SCALE_FACTOR} AS earlier_er,
       (5 * sum(s) FILTER (recent) * sum(c) FILTER (NOT recent)
          < 4 * sum(s) FILTER (NOT recent) * sum(c) FILTER (recent)) IS TRUE AS declining
FROM spans GROUP BY 1, 2, 3"""

PERFORMANCE_LABEL_MIX = f"""
SELECT campaign, platform, overall_performance, count(*) AS row_count,
       {quotient("100 * count(*)", "max(all_rows)", 1)} AS pct_of_rows, {TOTAL_SPEND}
FROM (SELECT *, {formulas.DOCUMENTED_LABEL} AS overall_performance,
             count(*) OVER (PARTITION BY campaign, platform) AS all_rows
      FROM video_facts)
GROUP BY 1, 2, 3"""

COMPARABLE_ENGAGEMENT = f"""
SELECT platform, tier, count(*) AS row_count, avg(supplied) AS supplied_er, avg(comparable) AS comparable_er,
       count(*) FILTER (supplied >= good) AS strong_supplied,
       count(*) FILTER (comparable >= good) AS strong_comparable
FROM (SELECT *, {number("engagement_rate")} AS supplied, if(platform = 'TikTok', 0.06, 0.03) AS good,
             {quotient("like_count + comment_count", "audience_size", 5)} AS comparable
      FROM video_facts WHERE audience_size > 0)
WHERE supplied IS NOT NULL AND comparable IS NOT NULL GROUP BY 1, 2"""

DASHBOARD_CUBE = f"""
SELECT grouping(campaign, platform, tier, funnel_stage)::INTEGER AS rollup_level, campaign, platform, tier,
       funnel_stage, {_CREATOR_COUNT} AS creator_count, {VIDEO_COUNT}, {TOTAL_VIEWS}, {TOTAL_ENGAGEMENTS},
       {TOTAL_SPEND}, {AVG_ER}
FROM video_facts GROUP BY CUBE (campaign, platform, tier, funnel_stage) HAVING count(*) > 0"""
