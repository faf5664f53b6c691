"""Parquet fact table, partitioned by platform and month so that a single month can be read or reloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reachledger.schemas import FACTS

PARTITION_COLUMNS = ("platform", "period_month")

# Spark writes empty strings and nulls to the same default partition; this sentinel keeps them distinct.
_EMPTY_STRING_SENTINEL = "__EMPTY__"


def _replace_partition_values(facts_df: DataFrame, old: str, new: str) -> DataFrame:
    return facts_df.withColumns(
        {
            name: when(col(name) == old, new).otherwise(col(name))
            for name in PARTITION_COLUMNS
        }
    )


def overwrite_partitions(facts_df: DataFrame, path: str) -> None:
    """Overwrite only the platform-month partitions present in ``facts_df``.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = (
        _replace_partition_values(facts_df, "", _EMPTY_STRING_SENTINEL)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.partitionBy(*PARTITION_COLUMNS)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored fact table. Filters on platform or month benefit from partition pruning."""
    return _replace_partition_values(
        spark.read.schema(FACTS).parquet(path), _EMPTY_STRING_SENTINEL, ""
    ).selectExpr(*FACTS.names)
