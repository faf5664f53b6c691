"""Queries for creator scorecards and the executive readout built on them."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators import readout, scorecard, views
from reachledger.operators.ordering import with_sort_position
from reachledger.plans.readout import deliver_readout
from reachledger.sources.tables import read_facts
from reachledger.workspace import new_temp_path


def _build_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.build_scorecard(read_facts(spark, data_dir))


def creator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and averages per creator, platform, tier and campaign."""
    return scorecard.creator_rollup(read_facts(spark, data_dir))


def scored_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's score and recommendation per campaign, ranked by descending score."""
    return with_sort_position(
        _build_scorecard(spark, data_dir), scorecard.score_order()
    )


def scorecard_platform_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag recommendations that change when TikTok reach is scored against the TikTok benchmark."""
    return scorecard.reach_benchmark_effect(read_facts(spark, data_dir))


def recommendation_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creators whose score-based recommendation differs from the dashboard's rule-based one."""
    return scorecard.recommendation_disagreement(read_facts(spark, data_dir))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance metrics and modelled spend per platform and month."""
    return scorecard.platform_summary(read_facts(spark, data_dir))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-level KPIs for each platform."""
    return readout.platform_kpis(read_facts(spark, data_dir))


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute programme-wide views, engagements, spend and blended cost per engagement."""
    return readout.program_totals(read_facts(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three creators with a Scale recommendation."""
    return readout.top_performers(_build_scorecard(spark, data_dir))


def top_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five content formats by engagement rate."""
    return readout.top_formats(readout.format_results(read_facts(spark, data_dir)))


def tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare TikTok tiers by engagement, reach, cost and views per dollar."""
    return readout.tier_comparison(views.tier_analysis(read_facts(spark, data_dir)))


def funnel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video count, views and engagement rate per funnel stage and platform."""
    return readout.funnel_distribution(views.funnel_stage(read_facts(spark, data_dir)))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Scale and Cut candidates and sum the Cut spend available for reallocation."""
    rollup = scorecard.creator_rollup(read_facts(spark, data_dir), spend_places=None)
    return readout.budget_reallocation(scorecard.with_scores(rollup))


def cpe_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average creator cost per engagement on each platform and the YouTube-to-TikTok ratio."""
    return readout.cpe_gap(creator_rollup(spark, data_dir))


def executive_readout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readout sections and return the programme metrics."""
    return deliver_readout(
        read_facts(spark, data_dir), new_temp_path(spark, "readout")
    )["program_numbers"]
