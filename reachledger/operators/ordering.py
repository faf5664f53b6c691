"""Row numbers and running totals in a global order, without sorting a whole table in one task.

Rows are split into balanced range partitions, identified by ``_slice``. Each is numbered or summed independently,
then offset by the totals of the preceding partitions. The partitions are materialized because their boundaries
are sampled and would differ if recomputed. Sort orders must end in a unique key to break ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from reachledger.functions.conditions import lookup_value
from reachledger.functions.numeric import null_to_zero
from reachledger.workspace import materialize

Order = Sequence[Column | str]


def category_rank(
    column: str, categories: Sequence[str], *, unknown_first: bool = False
) -> Column:
    """Build a sort key in ``categories`` order. Unknown labels tie with the last, unless ``unknown_first`` is set."""
    ranks = {label: rank for rank, label in enumerate(categories, start=1)}
    return lookup_value(
        column, ranks, otherwise=0 if unknown_first else len(categories)
    )


def with_sort_position_single_partition(summary: DataFrame, order: Order) -> DataFrame:
    """Add ``sort_position`` to a top-k list, using a single partition."""
    return summary.withColumn(
        "sort_position", row_number().over(Window.orderBy(*order)).cast("long")
    )


def with_sort_position(df: DataFrame, order: Order) -> DataFrame:
    """Add a 1-based ``sort_position`` to a table of any size."""
    # These ids are consecutive within a partition.
    helper_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned = materialize(df.orderBy(*order).withColumns(helper_cols))
    if partitioned.rdd.getNumPartitions() == 1:
        return partitioned.withColumn("sort_position", col("_id") + 1).drop(
            *helper_cols
        )
    partition_stats = partitioned.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_position = F.sum("size").over(Window.orderBy("_slice"))
    # One row per partition, so the broadcast is bounded by the number of shuffle partitions.
    offsets = broadcast(
        partition_stats.select(
            "_slice", (last_position - col("last_id")).alias("_shift")
        )
    )
    return (
        partitioned.join(offsets, "_slice")
        .withColumn("sort_position", col("_id") + col("_shift"))
        .drop(*helper_cols, "_shift")
    )


def with_running_totals(
    df: DataFrame, group: str, order: Order, amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_running`` (up to and including the row) and ``<amount>_overall`` within each group.

    A group may span any number of partitions. The amounts must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(group, *order).withColumn("_slice", spark_partition_id())
    )
    partitioned = partitioned.withColumn("_part", struct(group, "_slice"))

    group_window = Window.partitionBy(group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    offsets = broadcast(
        partitioned.groupBy(group, "_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            struct(group, "_slice").alias("_part"),
            count("*").over(group_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"_{name}_overall")
                for name in amounts
            ),
        )
        .filter(col("_slices") > 1)
    )

    local_window = Window.partitionBy(group, "_slice").orderBy(*order)
    local_running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in amounts:
        totals[f"{name}_running"] = null_to_zero(f"_{name}_before") + F.sum(name).over(
            local_running_window
        )
        totals[f"{name}_overall"] = coalesce(
            f"_{name}_overall", F.sum(name).over(local_total_window)
        )
    return (
        partitioned.join(offsets, "_part", "left")
        .withColumns(totals)
        .select(*df.columns, *totals)
    )
