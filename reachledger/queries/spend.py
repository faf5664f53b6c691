"""Pricing, spend and budget allocation queries."""

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators import spend
from reachledger.operators.scorecard import creator_rollup, with_scores
from reachledger.sources.tables import read_facts, read_table


def tiktok_rate_card_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate card spend for each raw TikTok row and flag rows with an unknown tier."""
    return spend.price_from_rate_card(
        read_table(spark, data_dir, "tiktok_raw").select(
            "snapshot_ts", "creator_handle", "video_id", "tier", "total_engagements"
        )
    )


def contracted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each creator's modelled spend with their spend at contracted rates."""
    return spend.contracted_spend(
        read_facts(spark, data_dir), read_table(spark, data_dir, "contracted_rates")
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative spend and engagement shares per platform, ranking creators by descending spend."""
    return spend.spend_concentration(read_facts(spark, data_dir))


def capped_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each campaign's Cut spend to its top Nano and Micro TikTok creators, capped per creator."""
    return spend.capped_budget_plan(
        with_scores(creator_rollup(read_facts(spark, data_dir), spend_places=None))
    )
