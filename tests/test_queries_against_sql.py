"""Compare each query that has an exact result with its reference SQL, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reachledger.queries import (
    content,
    content_sql,
    dashboard,
    dashboard_sql,
    facts,
    facts_sql,
    formulas,
    formulas_sql,
    history,
    history_sql,
    identity,
    identity_sql,
    ingest,
    ingest_sql,
    lift,
    lift_sql,
    scorecards,
    scorecards_sql,
    spend,
    spend_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    ingest.flatten_channel_search: ingest_sql.CHANNEL_SEARCH_HITS,
    ingest.flatten_channel_stats: ingest_sql.CHANNEL_STATS,
    ingest.flatten_video_listing: ingest_sql.LISTED_VIDEOS,
    ingest.flatten_video_stats: ingest_sql.VIDEO_STATS,
    ingest.recent_videos: ingest_sql.RECENT_VIDEOS,
    ingest.resolve_channels: ingest_sql.RESOLVED_CHANNELS,
    ingest.skipped_creators: ingest_sql.SKIPPED_CREATORS,
    ingest.classify_video_format: ingest_sql.VIDEO_FORMATS,
    ingest.assemble_youtube_raw: ingest_sql.YOUTUBE_EXTRACT,
    ingest.youtube_pull_job: ingest_sql.YOUTUBE_EXTRACT,
    ingest.tiktok_snapshot_job: ingest_sql.SNAPSHOT_TIER_PROFILE,
    ingest.quarantine_api_responses: ingest_sql.FAILED_RESPONSES,
    ingest.youtube_creator_profile: ingest_sql.CREATOR_PROFILE,
    ingest.tier_profile: ingest_sql.TIER_PROFILE,
    facts.normalize_youtube: facts_sql.YOUTUBE_FACTS,
    facts.normalize_tiktok: facts_sql.TIKTOK_FACTS,
    facts.analytics_table: facts_sql.LATEST_FACTS,
    facts.campaign_model_job: facts_sql.LATEST_SCORECARD,
    facts.full_refresh_job: facts_sql.REFRESH_ROW_COUNTS,
    facts.validate_snapshots: facts_sql.VERDICT_COUNTS,
    facts.tiktok_metric_audit: facts_sql.METRIC_MISMATCHES,
    facts.duplicate_video_audit: facts_sql.DUPLICATE_VIDEOS,
    facts.store_facts_by_month: facts_sql.STORED_MONTHS,
    formulas.duration_seconds: formulas_sql.DURATION_SECONDS,
    formulas.publish_period: formulas_sql.PUBLISH_PERIOD,
    formulas.total_engagements: formulas_sql.TOTAL_ENGAGEMENTS,
    formulas.engagement_rate: formulas_sql.ENGAGEMENT_RATE,
    formulas.reach_ratio: formulas_sql.REACH_RATIO,
    formulas.watch_time_index: formulas_sql.WATCH_TIME_INDEX,
    formulas.watch_time_total: formulas_sql.WATCH_TIME_TOTAL,
    formulas.spend_from_views: formulas_sql.SPEND_FROM_VIEWS,
    formulas.cost_per_engagement: formulas_sql.COST_PER_ENGAGEMENT,
    formulas.cost_per_view: formulas_sql.COST_PER_VIEW,
    formulas.share_rate: formulas_sql.SHARE_RATE,
    formulas.assign_funnel_stage: formulas_sql.FUNNEL_STAGES,
    formulas.benchmark_flags: formulas_sql.BENCHMARK_FLAGS,
    formulas.duration_bucket: formulas_sql.DURATION_BUCKETS,
    formulas.overall_performance: formulas_sql.OVERALL_PERFORMANCE,
    formulas.campaign_phase: formulas_sql.CAMPAIGN_PHASES,
    scorecards.creator_rollup: scorecards_sql.CREATOR_ROLLUP,
    scorecards.scored_scorecard: scorecards_sql.RANKED_SCORECARD,
    scorecards.scorecard_platform_reach: scorecards_sql.REACH_BENCHMARK_EFFECT,
    scorecards.recommendation_disagreement: scorecards_sql.RECOMMENDATION_DISAGREEMENT,
    scorecards.platform_summary: scorecards_sql.PLATFORM_SUMMARY,
    scorecards.platform_kpis: scorecards_sql.PLATFORM_KPIS,
    scorecards.program_totals: scorecards_sql.PROGRAM_TOTALS,
    scorecards.top_performers: scorecards_sql.TOP_PERFORMERS,
    scorecards.top_formats: scorecards_sql.TOP_FORMATS,
    scorecards.tier_comparison: scorecards_sql.TIER_COMPARISON,
    scorecards.funnel_distribution: scorecards_sql.FUNNEL_DISTRIBUTION,
    scorecards.budget_reallocation: scorecards_sql.BUDGET_REALLOCATION,
    scorecards.cpe_gap: scorecards_sql.CPE_GAP,
    scorecards.executive_readout_job: scorecards_sql.PROGRAM_NUMBERS,
    dashboard.vw_creator_video_metrics: dashboard_sql.VIDEO_METRICS,
    dashboard.vw_creator_scorecard: dashboard_sql.CREATOR_SCORECARD,
    dashboard.vw_funnel_stage: dashboard_sql.FUNNEL_STAGES,
    dashboard.vw_platform_trend: dashboard_sql.PLATFORM_TREND,
    dashboard.vw_format_performance: dashboard_sql.FORMAT_PERFORMANCE,
    dashboard.vw_tier_analysis: dashboard_sql.TIER_ANALYSIS,
    dashboard.vw_incrementality_proxy: dashboard_sql.PHASE_COMPARISON,
    dashboard.vw_alerts: dashboard_sql.ALERTS,
    dashboard.report_export_job: dashboard_sql.EXPORT_SIZES,
    dashboard.documented_report_job: dashboard_sql.DOCUMENTED_SCORECARD,
    dashboard.register_views: dashboard_sql.DECLINES_OF_SCALED_CREATORS,
    dashboard.cpe_efficiency: dashboard_sql.CPE_EFFICIENCY,
    dashboard.rule_recommendation: dashboard_sql.RULE_RECOMMENDATIONS,
    dashboard.best_format: dashboard_sql.BEST_FORMAT,
    dashboard.creator_monthly_trend: dashboard_sql.CREATOR_MONTHLY_TREND,
    dashboard.weekly_platform_trend: dashboard_sql.WEEKLY_PLATFORM_TREND,
    dashboard.rolling_creator_engagement: dashboard_sql.ROLLING_ENGAGEMENT,
    dashboard.performance_label_mix: dashboard_sql.PERFORMANCE_LABEL_MIX,
    dashboard.comparable_engagement_rate: dashboard_sql.COMPARABLE_ENGAGEMENT,
    dashboard.dashboard_cube: dashboard_sql.DASHBOARD_CUBE,
    spend.tiktok_rate_card_spend: spend_sql.RATE_CARD_SPEND,
    spend.contracted_spend: spend_sql.CONTRACTED_SPEND,
    spend.spend_concentration: spend_sql.SPEND_CONCENTRATION,
    spend.capped_budget_plan: spend_sql.CAPPED_BUDGET_PLAN,
    history.snapshot_changes: history_sql.SNAPSHOT_CHANGES,
    history.video_view_growth: history_sql.VIEW_GROWTH,
    history.recommendation_changes: history_sql.RECOMMENDATION_CHANGES,
    history.upsert_video_metrics: history_sql.CURRENT_VIDEO_METRICS,
    history.creator_tier_history: history_sql.TIER_HISTORY,
    identity.cross_platform_creator_totals: identity_sql.CREATOR_TOTALS,
    identity.handle_match_candidates: identity_sql.HANDLE_MATCHES,
    identity.creator_identity_groups: identity_sql.IDENTITY_GROUPS,
    lift.creator_phase_lift: lift_sql.CREATOR_PHASE_LIFT,
    lift.playbook_phase_report: lift_sql.PLAYBOOK_PHASES,
    lift.cross_platform_sequencing: lift_sql.CROSS_PLATFORM_SEQUENCING,
    lift.branded_search_lift: lift_sql.BRANDED_SEARCH_LIFT,
    lift.search_lag_correlation: lift_sql.SEARCH_LAG_CORRELATION,
    content.top_videos_per_campaign: content_sql.TOP_VIDEOS,
    content.breakout_videos: content_sql.BREAKOUT_VIDEOS,
    content.tag_performance: content_sql.TAG_PERFORMANCE,
    content.sound_watch_time: content_sql.SOUND_WATCH_TIME,
    streams.stream_fact_append: streams_sql.APPENDED_FACTS,
    streams.stream_platform_trend: dashboard_sql.MONTHLY_KPIS,
    streams.stream_er_alerts: streams_sql.OPEN_ALERTS,
    streams.stream_pull_health: streams_sql.PULL_HEALTH,
    streams.stream_video_stats_upsert: streams_sql.LATEST_VIDEO_COUNTS,
    streams.stream_listing_stats_match: streams_sql.LISTING_MATCHES,
}


@pytest.fixture(scope="module")
def answers(request, spark, sample_dir, awkward_dir):
    """Compute Spark and DuckDB results for the selected tests concurrently, since small queries leave cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def run_on_both_engines(tables, query):
        return query(spark.newSession(), data_dirs[tables]).toArrow(), run_sql(
            data_dirs[tables], STATEMENTS[query]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(run_on_both_engines, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, answers, tables, query):
    actual, expected = answers[request.node.name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
