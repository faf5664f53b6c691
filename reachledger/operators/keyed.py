"""Per-key row selection and lookup joins that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reachledger.workspace import materialize

HOT_KEY_ROWS = 100_000

# Bounds the broadcast of hot keys. Any beyond the limit have the fewest rows and are handled as regular keys.
_MAX_HOT_KEYS = 100_000

_MIN_ROWS_FOR_SALTING = 10_000
_SAMPLE_FRACTION = 0.02


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a lookup with few rows per key onto ``rows``, whose keys may be heavily skewed.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, but a lookup that was just
    aggregated by the same keys would skip its shuffle. Adding the key hash to the join keys forces both
    sides to shuffle, and gives the sort a cheap numeric prefix.
    """
    join_keys = ["_key_hash", *keys]
    # Cast first, because equal values of different types hash differently.
    key_hash = xxhash64(
        *(col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    rows, lookup = (df.withColumn("_key_hash", key_hash) for df in (rows, lookup))
    if not match_nulls:
        return rows.join(lookup, join_keys, how).drop("_key_hash")
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        "_key_hash", *aliases.values()
    )


def skewed_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with at least 1% of a sample and enough rows to salt, or None if none qualify."""
    sample = rows.select(xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    sample_size, top_key_counts = sample.selectExpr(
        "count(*)", "approx_top_k(key, 100, 2000)"
    ).first()
    min_count = max(sample_size / 100, _MIN_ROWS_FOR_SALTING * _SAMPLE_FRACTION)
    hot_key_hashes = [
        key_hash for key_hash, count in top_key_counts if count >= min_count
    ]
    return xxhash64(*keys).isin(hot_key_hashes) if hot_key_hashes else None


def attach_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join like ``attach``, salting hot keys regardless of byte size. ``rows`` should be cheap to read twice.

    AQE detects skew by compressed size, so it misses large numbers of identical rows, and rows that fan out in
    the join. Instead, sampling finds the keys with at least 1% of the rows. Their rows are salted with the input
    partition id, which is stable across task retries, and their lookup rows are replicated for every salt.
    """
    is_hot = skewed_key_predicate(rows, keys)
    if is_hot is None:
        return attach(rows, lookup, keys, how, match_nulls=match_nulls)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(is_hot, num_partitions).otherwise(1)
    return attach(
        rows.withColumn("_salt", spark_partition_id() % num_salts),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
        match_nulls=match_nulls,
    ).drop("_salt")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the keys with at least ``min_rows`` rows, most frequent first, as a table small enough to broadcast."""
    key_counts = rows.groupBy(*keys).count().filter(col("count") >= min_rows)
    return materialize(
        key_counts.orderBy(desc("count"), *keys).limit(_MAX_HOT_KEYS).drop("count")
    )
