"""Shared similarity join logic: verify candidate groups in bounded tiles and cluster the linked nodes.

Pairs are never shuffled. For each member, a tile emits only the number of linked rows and the smallest reachable
node id, which is enough to compute link counts and connected components.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from reachledger.llm.tasks import (
    Batches,
    consecutive_groups,
    repartition_round_robin,
    map_batches,
)
from reachledger.operators.components import connected_components
from reachledger.workspace import work_table

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

# Takes a tile's rows and each row's join side. Yields batches of linked row pairs from different sides.
Verifier = Callable[[pa.RecordBatch, np.ndarray], Pairs]


def assign_stripe(stripe_count_col: str) -> Column:
    """Assign each node to a stripe by uniform hashing, given the column that holds the stripe count."""
    return pmod(xxhash64("node"), stripe_count_col)


def find_links_in_groups(
    members: DataFrame, group_cols: Sequence[str], verifier: Verifier
) -> DataFrame:
    """Return ``node``, ``links`` and ``root`` for each node with at least one link.

    ``members`` must contain ``group_cols``, ``node``, ``copies`` (the number of rows the node represents), the
    columns ``verifier`` reads, ``stripe`` (the node's stripe within the group) and ``partners`` (the number of
    stripes to compare against, starting from 0). Each compared pair of stripes forms a tile, so a group of any size
    can be spread across tasks. If a pair occurs in several groups, ``verifier`` must accept it in only one.
    """
    stripe = col("stripe")
    other_stripe = col("other_stripe")
    low = least(stripe, other_stripe)
    high = greatest(stripe, other_stripe)
    tiles = (
        members.withColumn(
            "other_stripe", explode(sequence(lit(0), col("partners") - 1))
        )
        .withColumns(
            {
                "tile": shiftright(high * (high + 1), 1) + low,
                "diagonal": stripe == other_stripe,
            }
        )
        .drop("partners", "other_stripe")
    )
    tile_keys = [*group_cols, "tile"]
    partitioned = repartition_round_robin(
        tiles, F.hash(*group_cols) + col("tile")
    ).sortWithinPartitions(*tile_keys)

    def verify_tiles(batches: Batches) -> Batches:
        for tile in consecutive_groups(batches, tile_keys):
            if len(tile) > 1:
                sides = (
                    np.arange(len(tile))
                    if tile["diagonal"][0].as_py()
                    else tile["stripe"].to_numpy()
                )
                yield _summarize_links(tile, verifier(tile, sides))

    tile_links = work_table(
        map_batches(partitioned, verify_tiles, "node long, links long, root long")
    )
    roots = connected_components(tile_links.select("node", "root"))
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _summarize_links(tile: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sort_order = np.argsort(nodes)
    link_counts, root_ranks = np.zeros(len(tile)), np.argsort(sort_order)
    for left, right in pairs:
        if len(left):
            link_counts += np.bincount(left, copies[right], len(tile)) + np.bincount(
                right, copies[left], len(tile)
            )
            root_ranks = least_reachable(
                len(tile), root_ranks[left], root_ranks[right]
            )[root_ranks]
    summary = {
        "node": nodes,
        "links": link_counts.astype(np.int64),
        "root": nodes[sort_order[root_ranks]],
    }
    return pa.record_batch(
        {name: column[link_counts > 0] for name, column in summary.items()}
    )


def least_reachable(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label the nodes 0 to ``n_nodes - 1`` of a small graph with the smallest node in their connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
