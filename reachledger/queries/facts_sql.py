"""DuckDB SQL for the queries that build, validate and store the fact table."""

from reachledger.queries import formulas_sql as formulas
from reachledger.queries.dashboard_sql import EXPORT_SIZES, FACT_COLUMNS
from reachledger.queries.exact_sql import (
    SCALE_FACTOR,
    TOTAL_VIEWS,
    number,
    quotient,
    units,
)
from reachledger.queries.ingest_sql import YOUTUBE_EXTRACT
from reachledger.queries.scorecards_sql import PLATFORM_SUMMARY, SCORECARD

_DERIVED_COLUMNS = f"strftime(published_date, '%Y-%m') AS period_month, {formulas.STAGE} AS funnel_stage, {formulas.FLAGS}"


def youtube_facts(source: str, passthrough_columns: str = "") -> str:
    """Build SQL that normalizes raw YouTube rows to the fact schema, selecting ``passthrough_columns`` first."""
    return f"""
    SELECT {passthrough_columns} {FACT_COLUMNS} FROM (
        SELECT * REPLACE ({formulas.ENGAGEMENT_COST} AS cost_per_engagement), {_DERIVED_COLUMNS} FROM (
            SELECT * REPLACE ('YouTube' AS platform, {formulas.YOUTUBE_SPEND} AS modeled_spend_usd),
                   subscriber_count AS audience_size, like_count + comment_count AS total_engagements
            FROM {source}))"""


def _tiktok_facts(source: str, passthrough_columns: str = "") -> str:
    return f"""
    SELECT {passthrough_columns} {FACT_COLUMNS} FROM (
        SELECT *, {_DERIVED_COLUMNS} FROM (
            SELECT * REPLACE ('TikTok' AS platform), follower_count AS audience_size,
                   view_follower_ratio AS view_reach_ratio, content_format || ' · ' || tiktok_handle AS title,
                   {formulas.WATCH_INDEX} AS watch_time_index
            FROM {source}))"""


def _latest_snapshot(table: str) -> str:
    return f"(FROM {table} WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM {table}))"


COMBINED_EXTRACTS = """
SELECT * REPLACE ('YouTube' AS platform) FROM youtube_raw
UNION ALL BY NAME
SELECT * REPLACE ('TikTok' AS platform), view_follower_ratio AS view_reach_ratio FROM tiktok_raw"""

YOUTUBE_FACTS = youtube_facts("youtube_raw", "snapshot_ts,")
TIKTOK_FACTS = _tiktok_facts("tiktok_raw", "snapshot_ts,")
LATEST_FACTS = f"{youtube_facts(_latest_snapshot('youtube_raw'))} UNION ALL {_tiktok_facts(_latest_snapshot('tiktok_raw'))}"

LATEST_SCORECARD = f"WITH video_facts AS ({LATEST_FACTS}) {SCORECARD}"

REFRESH_ROW_COUNTS = f"""
WITH video_facts AS MATERIALIZED (
    {youtube_facts(f"({YOUTUBE_EXTRACT})")} UNION ALL {_tiktok_facts(_latest_snapshot("tiktok_raw"))})
SELECT 'analytics' AS table_name, platform, count(er_flag) AS row_count
FROM (VALUES ('YouTube'), ('TikTok')) AS platforms (platform) LEFT JOIN video_facts USING (platform)
GROUP BY ROLLUP (platform)
UNION ALL SELECT 'creator_scorecard', NULL, count(*) FROM ({SCORECARD})
UNION ALL SELECT 'platform_summary', NULL, count(*) FROM ({PLATFORM_SUMMARY})
UNION ALL SELECT view_name, NULL, row_count FROM ({EXPORT_SIZES})"""

VERDICT_COUNTS = f"""
SELECT platform, snapshot_ts,
       CASE WHEN coalesce(video_id, '') = '' OR coalesce(creator_handle, '') = '' THEN 'missing_id'
            WHEN published_date IS NULL OR published_date > make_timestamp(epoch_us(snapshot_ts))::DATE
              THEN 'bad_date'
            WHEN view_count IS NULL OR like_count IS NULL OR comment_count IS NULL
              OR least(view_count, like_count, comment_count, share_count) < 0 THEN 'bad_count'
            WHEN tier IS NULL OR tier NOT IN ('Mega', 'Macro', 'Mid', 'Micro', 'Nano') THEN 'unknown_tier'
            WHEN coalesce({number("engagement_rate")}, -1) < 0
              OR {number("watch_through_rate")} NOT BETWEEN 0 AND 1 THEN 'bad_rate'
            WHEN copies > 1 THEN 'repeated_video'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM (SELECT *, count(*) OVER (PARTITION BY platform, snapshot_ts, video_id) AS copies FROM ({COMBINED_EXTRACTS}))
GROUP BY 1, 2, 3"""

# Audited metric -> (recomputation formula, tolerance).
_AUDITS = {
    "total_engagements": ("like_count + comment_count + share_count", "0"),
    "watch_time_total_sec": (formulas.WATCH_SECONDS, "1"),
    "view_follower_ratio": (
        f"if(follower_count <= 0, 0 * view_count, {quotient('view_count', 'follower_count', 4)})",
        "0.00015",
    ),
    "cost_per_engagement": (
        f"if({number('modeled_spend_usd')} + total_engagements IS NULL, NULL, {formulas.ENGAGEMENT_COST})",
        "0.00015",
    ),
}
METRIC_MISMATCHES = " UNION ALL ".join(
    f"""FROM (SELECT snapshot_ts, video_id, '{metric}' AS metric, {number(metric + "::DOUBLE")} AS supplied,
                     ({formula})::DOUBLE AS recomputed FROM tiktok_raw)
        WHERE recomputed IS NOT NULL
          AND (supplied IS NULL OR abs(supplied - recomputed) > 2
               OR abs({units("supplied")} - {units("recomputed")}) > {units(tolerance)})"""
    for metric, (formula, tolerance) in _AUDITS.items()
)

_SPEND = units("modeled_spend_usd")
DUPLICATE_VIDEOS = f"""
SELECT platform, video_id, count(*) AS row_count, count(DISTINCT campaign) AS campaign_count,
       coalesce(sum(view_count) - max(view_count), 0)::BIGINT AS excess_views,
       coalesce({quotient(f"sum({_SPEND}) - max({_SPEND})", SCALE_FACTOR, 2)}, 0) AS excess_spend
FROM video_facts WHERE video_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

STORED_MONTHS = f"""
SELECT platform, period_month, sum(copies)::BIGINT AS input_rows, count(*) AS stored_rows, {TOTAL_VIEWS}
FROM (SELECT *, count(*) AS copies FROM (SELECT {FACT_COLUMNS} FROM video_facts) GROUP BY ALL)
GROUP BY 1, 2"""
