"""Queries based on approximate aggregations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.models import regression
from reachledger.models.themes import discover_themes
from reachledger.operators import sketches
from reachledger.plans import studies
from reachledger.sources.tables import read_facts, read_table
from reachledger.workspace import new_temp_path


def approx_distinct_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct creator and video counts by month, by platform and overall."""
    return studies.estimate_distinct_trend(
        read_facts(spark, data_dir), new_temp_path(spark, "sketches")
    )


def approx_benchmark_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 90th percentile of engagement, reach and cost by platform and tier."""
    return sketches.benchmark_quantiles(read_facts(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags in each YouTube snapshot."""
    return sketches.frequent_tags(read_table(spark, data_dir, "youtube_raw"))


def creator_adjusted_format_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each format's engagement multiplier, controlling for creator."""
    return regression.estimate_format_effects(read_facts(spark, data_dir))


def engagement_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit engagement multipliers for tier, format and duration."""
    return regression.fit_engagement_regression(read_facts(spark, data_dir))


def strong_er_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on videos published before March 2025 and predict which later videos reach Strong engagement."""
    return studies.train_strong_er(
        read_facts(spark, data_dir), new_temp_path(spark, "strong-er")
    )


def format_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each YouTube video's content format from its tags."""
    return studies.suggest_formats(
        read_table(spark, data_dir, "youtube_raw"), new_temp_path(spark, "tag-formats")
    )


def creator_er_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's forecast and actual engagement rates for Q2 2025."""
    return studies.forecast_quarter(
        read_facts(spark, data_dir), new_temp_path(spark, "forecast")
    )


def creator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each creator to a performance segment."""
    return studies.segment_creators(
        read_facts(spark, data_dir), new_temp_path(spark, "segments")
    )


def title_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topic and product themes in YouTube videos and report their engagement."""
    return discover_themes(read_table(spark, data_dir, "youtube_raw"))
