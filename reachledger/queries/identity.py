"""Creator identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators import identity
from reachledger.sources.tables import read_extracts, read_facts


def cross_platform_creator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate YouTube and TikTok metrics into one row per creator."""
    return identity.creator_totals(read_facts(spark, data_dir))


def handle_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match YouTube and TikTok handles that may belong to the same creator."""
    return identity.handle_match_candidates(read_facts(spark, data_dir))


def creator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group handles into connected components based on shared accounts."""
    return identity.identity_groups(*read_extracts(spark, data_dir))
