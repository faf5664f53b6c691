"""DuckDB SQL for the scorecard and readout queries."""

from reachledger.queries import dashboard_sql as dashboard
from reachledger.queries.exact_sql import (
    AVG_CPE,
    AVG_ER,
    SCALE_FACTOR,
    PCT_STRONG,
    VIDEO_COUNT,
    mean,
    quotient,
    total,
    units,
)

_KEYS = "creator_handle, platform, tier, campaign"
_VIEWS = "coalesce(sum(view_count), 0)::BIGINT AS total_views"
_ENGAGEMENTS = "coalesce(sum(total_engagements), 0)::BIGINT AS total_engagements"


def _score(tiktok_reach_percent: int) -> str:
    """Build the score SQL as a single integer fraction. Capped terms are scaled by ``1500 * SCALE_FACTOR``."""
    weighted_sum_sql = " + ".join(
        f"{weight} * if({ratio_sql} > {2250 * SCALE_FACTOR}, {2250 * SCALE_FACTOR}, {ratio_sql})"
        for weight, ratio_sql in (
            (40, f"{units('avg_er')} * 150000 // if(platform = 'TikTok', 6, 3)"),
            (
                30,
                f"{units('avg_reach_ratio')} * 150000 // if(platform = 'TikTok', {tiktok_reach_percent}, 15)",
            ),
            (20, f"{units('avg_wti')} * 300"),
        )
    )
    one_plus_cpe_sql = (
        f"({SCALE_FACTOR} + if(avg_cpe > 0, {units('avg_cpe')}, {SCALE_FACTOR}))"
    )
    return quotient(
        f"({weighted_sum_sql}) * {one_plus_cpe_sql} + {15000 * SCALE_FACTOR * SCALE_FACTOR}",
        f"{1500 * SCALE_FACTOR} * {one_plus_cpe_sql}",
        1,
    )


def _recommendation(score_col: str) -> str:
    return f"if({score_col} >= 70, 'Scale', if({score_col} >= 45, 'Optimize', 'Cut'))"


CREATOR_ROLLUP = f"""
SELECT {_KEYS}, max(audience_size) AS audience_size, count(video_id) AS total_videos, {_VIEWS}, {_ENGAGEMENTS},
       {AVG_ER}, {mean("view_reach_ratio", 5)} AS avg_reach_ratio,
       coalesce({total("modeled_spend_usd", 5)}, 0) AS total_spend,
       {mean("cost_per_engagement", 5)} AS avg_cpe, {mean("watch_time_index", 5)} AS avg_wti, {PCT_STRONG}
FROM video_facts WHERE (creator_handle || platform || tier || campaign) IS NOT NULL GROUP BY {_KEYS}"""

SCORECARD = f"""
SELECT *, {_score(15)} AS performance_score, {_recommendation("performance_score")} AS recommendation
FROM ({CREATOR_ROLLUP})"""

RANKED_SCORECARD = dashboard.with_sort_position(
    SCORECARD, "performance_score DESC", _KEYS
)

REACH_BENCHMARK_EFFECT = f"""
SELECT {_KEYS}, performance_score, recommendation, {_score(50)} AS corrected_score,
       {_recommendation("corrected_score")} AS corrected_recommendation,
       recommendation != corrected_recommendation AS changed
FROM ({SCORECARD})"""

RECOMMENDATION_DISAGREEMENT = f"""
SELECT {_KEYS}, performance_score, scored.recommendation AS score_recommendation,
       ruled.recommendation AS rule_recommendation
FROM ({SCORECARD}) scored JOIN ({dashboard.CREATOR_SCORECARD}) ruled USING (creator_handle, platform, tier)
WHERE score_recommendation != rule_recommendation"""

PLATFORM_SUMMARY = f"""
SELECT platform, period_month, {_VIEWS}, {_ENGAGEMENTS}, {mean("engagement_rate", 4)} AS avg_er,
       coalesce({total("modeled_spend_usd", 4)}, 0) AS total_spend, count(video_id) AS video_count,
       count(DISTINCT creator_handle) AS creator_count
FROM video_facts WHERE platform IS NOT NULL AND period_month IS NOT NULL GROUP BY 1, 2"""

_HEADLINE = f"""
{_VIEWS}, coalesce({quotient("sum(view_count)", 10**6, 1)}, 0) AS views_millions, {_ENGAGEMENTS},
coalesce({total("modeled_spend_usd", 0)}, 0) AS total_spend"""
_RATE = units("engagement_rate")
_SPEND = units("modeled_spend_usd")

PLATFORM_KPIS = f"""
SELECT platform, count(DISTINCT creator_handle) AS creator_count, {VIDEO_COUNT}, {_HEADLINE},
       {quotient(f"100 * sum({_RATE})", f"count({_RATE})::HUGEINT * {SCALE_FACTOR}", 2)} AS avg_er_pct, {AVG_CPE}
FROM (VALUES ('YouTube'), ('TikTok')) AS platforms (platform) LEFT JOIN video_facts USING (platform)
GROUP BY 1"""

PROGRAM_TOTALS = f"""
SELECT {_HEADLINE},
       coalesce({quotient(f"sum({_SPEND})", f"sum(total_engagements) * {SCALE_FACTOR}", 4)}, 0) AS blended_cpe
FROM video_facts"""

PROGRAM_NUMBERS = f"""
SELECT coalesce(platform, 'Combined') AS platform_scope, creator_count, video_count, total_views,
       views_millions, total_engagements, avg_er_pct, total_spend, avg_cpe, blended_cpe
FROM (({PLATFORM_KPIS}) UNION ALL BY NAME ({PROGRAM_TOTALS}))"""

TOP_PERFORMERS = f"""
SELECT sort_position, {_KEYS}, avg_er, avg_reach_ratio, avg_cpe, performance_score
FROM ({RANKED_SCORECARD}) WHERE performance_score >= 70 AND sort_position <= 3"""

TOP_FORMATS = f"""
SELECT sort_position, platform, content_format, funnel_stage, avg_er, avg_cpe, pct_strong_er
FROM ({dashboard.FORMAT_PERFORMANCE}) WHERE sort_position <= 5"""

TIER_COMPARISON = f"""
SELECT tier, avg_er, avg_reach_ratio, avg_cpe, views_per_dollar
FROM ({dashboard.TIER_ANALYSIS}) WHERE platform = 'TikTok'"""

FUNNEL_DISTRIBUTION = f"""
SELECT funnel_stage, platform, video_count, total_views, avg_er FROM ({dashboard.FUNNEL_STAGES})"""

BUDGET_REALLOCATION = f"""
WITH scorecard AS ({SCORECARD})
SELECT count(*) FILTER (recommendation = 'Scale') AS scale_count,
       count(*) FILTER (recommendation = 'Cut') AS cut_count,
       (SELECT coalesce({total("modeled_spend_usd", 2)}, 0)
        FROM video_facts JOIN scorecard USING ({_KEYS}) WHERE recommendation = 'Cut') AS cut_spend
FROM scorecard"""

CPE_GAP = f"""
SELECT {quotient("youtube_sum", f"youtube_rows * {SCALE_FACTOR}", 4)} AS youtube_creator_cpe,
       {quotient("tiktok_sum", f"tiktok_rows * {SCALE_FACTOR}", 4)} AS tiktok_creator_cpe,
       {quotient("youtube_sum * tiktok_rows", "tiktok_sum * youtube_rows", 1)} AS cpe_gap
FROM (SELECT sum(price) FILTER (platform = 'YouTube') AS youtube_sum,
             count(price) FILTER (platform = 'YouTube') AS youtube_rows,
             sum(price) FILTER (platform = 'TikTok') AS tiktok_sum,
             count(price) FILTER (platform = 'TikTok') AS tiktok_rows
      FROM (SELECT platform, {units("avg_cpe")} AS price FROM ({CREATOR_ROLLUP})))"""
