"""Queries that measure campaign lift in engagement and branded search."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.models.bootstrap import phase_lift_interval
from reachledger.operators import lift, search
from reachledger.plans import studies
from reachledger.sources.tables import read_facts, read_table
from reachledger.workspace import new_temp_path


def _read_playbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_playbooks")


def _read_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "brand_search_interest")


def creator_phase_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of in-campaign to pre-campaign engagement rate for each creator."""
    return lift.creator_phase_lift(read_facts(spark, data_dir))


def playbook_phase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a phase report for each campaign using its playbook and return the combined reports."""
    facts = read_facts(spark, data_dir)
    playbooks = _read_playbooks(spark, data_dir)
    return studies.report_playbook_phases(
        facts, playbooks, new_temp_path(spark, "phase-reports")
    )


def cross_platform_sequencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement of sequenced posts (YouTube, then TikTok within a week) and standalone posts."""
    return lift.cross_platform_sequencing(read_facts(spark, data_dir))


def bootstrap_phase_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for engagement lift per platform and tier."""
    return phase_lift_interval(read_facts(spark, data_dir))


def branded_search_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's branded search lift with the 15% target."""
    return search.branded_search_lift(
        _read_playbooks(spark, data_dir),
        _read_search_interest(spark, data_dir),
        read_facts(spark, data_dir),
    )


def search_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weekly post counts with branded search at lags of zero to four weeks."""
    return search.search_lag_correlation(
        read_facts(spark, data_dir), _read_search_interest(spark, data_dir)
    )


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two holdout creators per campaign and write the assignments."""
    return studies.assign_holdouts(
        read_table(spark, data_dir, "creator_roster"), new_temp_path(spark, "holdouts")
    )


def holdout_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute branded search lift of active over holdout creators, by brand and whether tests were randomized."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("holdout_tests", "holdout_arms", "creator_search_volume")
    )
    return studies.measure_holdouts(*inputs, new_temp_path(spark, "holdout-lift"))
