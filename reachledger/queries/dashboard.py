"""Dashboard views, export jobs and additional breakdowns of the fact table."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.functions import labels
from reachledger.functions.numeric import mean
from reachledger.operators import breakdowns, trends, views
from reachledger.operators.measures import summarize
from reachledger.plans.report import export_facts, export_views, read_view, reconcile
from reachledger.rules import DOCUMENTED_RULES
from reachledger.sources.tables import read_facts
from reachledger.workspace import new_temp_path


def _build_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    return views.dashboard_views()[view_name].with_positions(
        read_facts(spark, data_dir)
    )


def vw_creator_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video with its cost per view, share rate, duration bucket and overall performance label."""
    return _build_view(spark, data_dir, "vw_creator_video_metrics")


def vw_creator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank creators by engagement rate, with their cost efficiency and rule-based recommendation."""
    return _build_view(spark, data_dir, "vw_creator_scorecard")


def vw_funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by funnel stage and platform, with sort positions in funnel order."""
    return _build_view(spark, data_dir, "vw_funnel_stage")


def vw_platform_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by platform and month."""
    return _build_view(spark, data_dir, "vw_platform_trend")


def vw_format_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank content formats by engagement rate."""
    return _build_view(spark, data_dir, "vw_format_performance")


def vw_tier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by platform and tier, with sort positions from Mega to Nano."""
    return _build_view(spark, data_dir, "vw_tier_analysis")


def vw_incrementality_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by platform and campaign phase."""
    return _build_view(spark, data_dir, "vw_incrementality_proxy")


def vw_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank changes in creators' monthly engagement rates, largest decline first."""
    return _build_view(spark, data_dir, "vw_alerts")


def report_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and export the eight views, then reconcile the exported files."""
    export_dir = new_temp_path(spark, "dashboard")
    export_views(read_facts(spark, data_dir), export_dir)
    return reconcile(spark, export_dir)


def documented_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and export the views with ``DOCUMENTED_RULES``; return scorecard best formats and recommendations."""
    export_dir = new_temp_path(spark, "dashboard")
    export_views(read_facts(spark, data_dir), export_dir, DOCUMENTED_RULES)
    return read_view(
        spark, export_dir, "vw_creator_scorecard", DOCUMENTED_RULES
    ).select(
        "creator_handle", "platform", "tier", "avg_er", "best_format", "recommendation"
    )


def fact_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table to CSV, register the SQL views over the export, and return the reloaded facts."""
    return export_facts(read_facts(spark, data_dir), new_temp_path(spark, "hand-over"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and query the months in which a Scale-rated creator's engagement rate fell over 20%."""
    views.register_views(read_facts(spark, data_dir))
    return spark.sql("""
        SELECT * FROM vw_alerts
        SEMI JOIN (SELECT * FROM vw_creator_scorecard WHERE recommendation = 'Scale') USING (creator_handle, platform)
        WHERE alert_status LIKE 'Declining%'
        """)


def cpe_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard scorecard row's cost efficiency label and the underlying unrounded mean."""
    mean_cpe = mean("cost_per_engagement")
    label = labels.cpe_efficiency(mean_cpe).alias("cpe_efficiency")
    return summarize(
        read_facts(spark, data_dir),
        views.CREATOR_KEYS,
        mean_cpe.alias("mean_cpe"),
        label,
    )


def rule_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard scorecard row's default and documented recommendations and their unrounded input means."""
    mean_er = mean("engagement_rate")
    mean_reach_ratio = mean("view_reach_ratio")
    return summarize(
        read_facts(spark, data_dir),
        views.CREATOR_KEYS,
        mean_er.alias("mean_er"),
        mean_reach_ratio.alias("mean_reach_ratio"),
        labels.rule_recommendation(mean_er, mean_reach_ratio).alias("recommendation"),
        labels.rule_recommendation(mean_er, mean_reach_ratio, DOCUMENTED_RULES).alias(
            "documented_recommendation"
        ),
    )


def best_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format with the highest mean engagement rate for each creator and platform."""
    return views.best_format(read_facts(spark, data_dir))


def creator_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each creator's monthly engagement rate with that of their previous active month."""
    return trends.creator_monthly_trend(read_facts(spark, data_dir))


def weekly_platform_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by platform and week, including the week-over-week view ratio."""
    return trends.weekly_platform_trend(read_facts(spark, data_dir))


def rolling_creator_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rolling 28-day engagement rate with the prior 28 days for each creator and publish date."""
    return trends.rolling_creator_engagement(read_facts(spark, data_dir))


def performance_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each campaign's videos and spend by the five performance labels."""
    return breakdowns.performance_label_mix(read_facts(spark, data_dir))


def comparable_engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's source engagement rate with the rate excluding shares."""
    return breakdowns.comparable_engagement(read_facts(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over campaign, platform, tier and funnel stage."""
    return breakdowns.dashboard_cube(read_facts(spark, data_dir))
