"""Bootstrap confidence interval for the change in engagement rate after the campaign's ramp-up."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    percentile,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.numeric import number
from reachledger.operators.keyed import attach
from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.workspace import materialize

_GROUP_KEYS = ["platform", "tier"]
_STRATUM_KEYS = [*_GROUP_KEYS, "is_post"]
_RESAMPLE_SCHEMA = "platform STRING, tier STRING, is_post BOOLEAN, resample BIGINT, rows BIGINT, rate_sum DOUBLE"

# Resample 0 holds the observed data, so a single aggregation yields both the means and the interval.
_OBSERVED_RESAMPLE_ID = 0


def _make_shard_resampler(resamples: int) -> Callable[[pa.Table], pa.Table]:
    def resample_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rate")
        rates = shard["rate"].to_numpy()
        counts = shard["count"].to_numpy()
        seed, shard_id, rows_by_depth = (
            shard[name][0].as_py() for name in ("seed", "shard", "rows_by_depth")
        )

        def make_rng(depth: int) -> np.random.Generator:
            return np.random.default_rng([seed % 2**64, depth, shard_id % 2**depth])

        # Shards under the same tree node repeat that node's draw, so their sample sizes add up without coordination.
        sample_sizes = np.full(resamples, rows_by_depth[0])
        for depth, (parent_rows, child_rows) in enumerate(pairwise(rows_by_depth)):
            is_right = shard_id >> depth & 1
            left_sizes = make_rng(depth).binomial(
                sample_sizes,
                (parent_rows - child_rows if is_right else child_rows) / parent_rows,
            )
            sample_sizes = sample_sizes - left_sizes if is_right else left_sizes
        resampled_counts = make_rng(len(rows_by_depth) - 1).multinomial(
            sample_sizes, counts / counts.sum()
        )
        weights = np.vstack([counts, resampled_counts])
        return pa.table(
            {
                **{
                    name: pa.repeat(shard[name][0], len(weights))
                    for name in _STRATUM_KEYS
                },
                "resample": np.arange(len(weights)),
                "rows": weights.sum(axis=1),
                "rate_sum": (weights * rates).sum(axis=1),
            }
        )

    return resample_shard


def compute_resampled_sums(
    rates: DataFrame, resamples: int, seed: int, shard_size: int
) -> DataFrame:
    """Compute ``rows`` and ``rate_sum`` per shard and resample from the ``count`` of each ``rate`` in each stratum.

    A stratum's shards are the leaves of a binary tree. The low-order bits of a shard ID identify its ancestors.
    """
    height = greatest(ceil(log2(count("*") / shard_size)), lit(0)).cast("int")
    sharded = attach(
        rates,
        rates.groupBy(*_STRATUM_KEYS).agg(height.alias("height")),
        _STRATUM_KEYS,
        "inner",
        match_nulls=True,
    )
    sharded = sharded.withColumn(
        "shard", expr("pmod(xxhash64(rate), shiftleft(1L, height))")
    )
    ancestors = (
        sharded.groupBy(*_STRATUM_KEYS, "shard", "height")
        .agg(F.sum("count").alias("count"))
        .withColumn("depth", explode(sequence(lit(0), "height")))
        .withColumn("node", expr("pmod(shard, shiftleft(1L, depth))"))
    )
    node_keys = [*_STRATUM_KEYS, "depth", "node"]
    shard_keys = [*_STRATUM_KEYS, "shard"]
    path_counts = (
        attach(
            ancestors,
            ancestors.groupBy(*node_keys).agg(F.sum("count").alias("rows")),
            node_keys,
            "inner",
            match_nulls=True,
        )
        .groupBy(*shard_keys)
        .agg(sort_array(collect_list("rows"), asc=False).alias("rows_by_depth"))
    )
    # Sampling is CPU-bound despite the small input, so set the partition count explicitly to prevent coalescing.
    num_partitions = int(rates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        attach(sharded, path_counts, shard_keys, "inner", match_nulls=True)
        .withColumn("seed", xxhash64(lit(seed), *_STRATUM_KEYS))
        .repartition(num_partitions, *shard_keys)
        .groupBy(*shard_keys)
        .applyInArrow(_make_shard_resampler(resamples), _RESAMPLE_SCHEMA)
    )


def phase_lift_interval(
    facts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    resamples: int = 1000,
    seed: int = 42,
    shard_size: int = 2000,
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for the mean engagement rate after ramp-up minus the mean before.

    Rows are never replicated. Each stratum (platform, tier and pre/post period) is aggregated to counts per distinct
    rate and split into shards of up to about ``shard_size`` rates. Each resample's rows are allocated to shards by
    binomial draws, then sampled within each shard. This is the standard bootstrap, with exact sample sizes at any scale.

    A shard's draws depend only on the seed and the data, so task retries are deterministic.
    """
    is_post = col("published_date") >= lit(rules.mid_campaign_from)
    rates = materialize(
        facts.filter(
            all_not_null("published_date") & number("engagement_rate").isNotNull()
        )
        .groupBy(
            *_GROUP_KEYS, is_post.alias("is_post"), col("engagement_rate").alias("rate")
        )
        .count()
    )
    resampled_sums = compute_resampled_sums(rates, resamples, seed, shard_size)
    period_aggs = [
        expr(sql)
        for period, filter_clause in {
            "pre": "FILTER (WHERE NOT is_post)",
            "post": "FILTER (WHERE is_post)",
        }.items()
        for sql in (
            f"sum(rows) {filter_clause} AS {period}_rows",
            f"try_divide(sum(rate_sum) {filter_clause}, sum(rows) {filter_clause}) AS {period}_er",
        )
    ]
    means = resampled_sums.groupBy(*_GROUP_KEYS, "resample").agg(*period_aggs)

    is_observed = col("resample") == _OBSERVED_RESAMPLE_ID
    lift = when(~is_observed, col("post_er") - col("pre_er"))
    metric_columns = ("pre_rows", "post_rows", "pre_er", "post_er")
    return (
        means.groupBy(*_GROUP_KEYS)
        .agg(
            *(
                F.max(when(is_observed, col(name))).alias(name)
                for name in metric_columns
            ),
            percentile(lift, 0.025).alias("lift_low"),
            percentile(lift, 0.975).alias("lift_high"),
        )
        .filter("pre_rows >= 2 AND post_rows >= 2")
    )
