"""Find near-duplicate embeddings with a subspace pigeonhole join, which has no false negatives.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``. After a random
rotation to spread the variance evenly, the coordinates are split into blocks, each with a proportional share of that
distance budget. A matching pair must be within the budget of at least one block. Each block is therefore
range-joined, using grid partitioning across tasks and a plane sweep within each task, and the candidates are verified
against the original vectors. A pair is counted only in the first block that matches it.
"""

from dataclasses import dataclass
from functools import lru_cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    floor,
    forall,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from reachledger.llm.joins import join_lookup_table
from reachledger.llm.links import Pairs, find_links_in_groups, assign_stripe
from reachledger.llm.tasks import Batches, map_batches
from reachledger.llm.words import mix, ragged
from reachledger.operators.keyed import first_per_key
from reachledger.workspace import work_table

_CELL_KEYS = ["space", "block", "cell"]

# Prevents rounding errors from pushing a matching pair over the distance budget in every block.
_DISTANCE_TOLERANCE = 1e-9
_VECTOR_BATCH_SIZE = 512
_MAX_BATCH_ELEMENTS = 1 << 19


@dataclass(frozen=True)
class _Subspaces:
    threshold: float
    block_dimensions: int

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize and rotate the vectors, then split their coordinates into blocks."""
        dimensions = vectors.shape[1]
        rotated = (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ _rotation_matrix(dimensions)
        )
        return np.array_split(rotated, -(-dimensions // self.block_dimensions), axis=1)

    def budget(self, block: np.ndarray, dimensions: int) -> float:
        return (2 - 2 * self.threshold) * block.shape[
            1
        ] / dimensions + _DISTANCE_TOLERANCE


@lru_cache(maxsize=4)
def _rotation_matrix(dimensions: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(dimensions).normal(size=(dimensions, dimensions))
    ).Q


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    block_dimensions: int = 8,
    cell_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    The input must contain ``vec_id``, ``embedding`` and ``label``. Vectors with the same label and dimensionality are
    linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the smallest id
    in the connected component, and that vector is marked ``kept``. A label's grid is bisected as long as the resulting
    cells average at least ``cell_rows`` vectors, and cells that remain oversized are split into tiles. Shuffling a
    vector costs as much as thousands of comparisons, so smaller cells are not worthwhile.

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a null or non-finite
    value. Rows with a null id are dropped. Rows are deduplicated by id, keeping the one with the smallest hash.
    Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must be between -1 and 1")
    spaces = _Subspaces(threshold, block_dimensions)
    vectors = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).filter("vec_id IS NOT NULL")
    # Two differently seeded hashes form a 128-bit fingerprint.
    fingerprint = {
        name: xxhash64(lit(name), "label", "embedding")
        for name in ("print_a", "print_b")
    }
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    vectors = vectors.withColumn("usable", is_valid).withColumns(
        {name: when(col("usable"), value) for name, value in fingerprint.items()}
    )
    vectors = work_table(
        first_per_key(vectors, ["vec_id"], [asc_nulls_last("print_a")])
    )

    representative = min_by(
        struct(col("vec_id").alias("node"), "label", "embedding"), "vec_id"
    )
    nodes = (
        vectors.filter("usable")
        .groupBy(*fingerprint)
        .agg(representative.alias("first"), count("*").alias("copies"))
    )
    nodes = work_table(
        nodes.select(*fingerprint, "first.*", "copies").withColumn(
            "size", size("embedding")
        )
    )

    linked_nodes = find_links_in_groups(
        _build_cell_members(nodes, spaces, cell_rows),
        _CELL_KEYS,
        partial(_verify_candidates, spaces=spaces),
    )
    clusters = nodes.join(linked_nodes, "node", "left").select(
        *fingerprint,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    return (
        join_lookup_table(
            vectors.select("vec_id", *fingerprint),
            work_table(clusters.filter("n_links > 0")),
            list(fingerprint),
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _build_cell_members(
    nodes: DataFrame, spaces: _Subspaces, cell_rows: int
) -> DataFrame:
    """Return one row per vector, block and assigned cell. ``at_home`` is true in the primary cell, false for replicas."""
    n_splits = greatest(floor(log2(count("*") / cell_rows)), lit(0))
    grids = nodes.groupBy("label", "size").agg(
        F.min("node").alias("space"), n_splits.alias("halvings")
    )
    nodes_with_grid = join_lookup_table(
        nodes, work_table(grids), ["label", "size"], "inner"
    )
    nodes_with_grid = nodes_with_grid.select(
        "node", "copies", "embedding", "space", "size", "halvings"
    )
    input_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in nodes_with_grid.dtypes
    )
    output_schema = f"{input_schema}, places array<struct<block: long, cell: long, at_home: boolean>>"
    assignments = work_table(
        map_batches(
            nodes_with_grid, partial(_assign_cells, spaces=spaces), output_schema
        )
    )

    members = assignments.select(
        "node", "copies", "embedding", "space", inline("places")
    )
    is_primary = col("at_home")
    stripe_conditions = {"home_stripes": is_primary, "guest_stripes": ~is_primary}
    stripe_counts = (
        ceil(count_if(condition) / cell_rows).alias(name)
        for name, condition in stripe_conditions.items()
    )
    oversized_cells = (
        members.groupBy(*_CELL_KEYS)
        .agg(*stripe_counts, count("*").alias("rows"))
        .filter(col("rows") > 3 * cell_rows)
    )
    # In an oversized cell, replicas get separate stripes, which do not need to be compared with each other.
    primary_stripes, replica_stripes = map(col, stripe_conditions)
    stripe = when(is_primary, assign_stripe("home_stripes")).otherwise(
        primary_stripes + assign_stripe("guest_stripes")
    )
    n_partners = when(is_primary, primary_stripes + replica_stripes).otherwise(
        primary_stripes
    )
    return (
        join_lookup_table(members, work_table(oversized_cells.drop("rows")), _CELL_KEYS)
        .withColumns(
            {
                "stripe": coalesce(stripe, lit(0)),
                "partners": coalesce(n_partners, lit(1)),
            }
        )
        .filter("partners > 0")
        .drop(*stripe_conditions)
    )


def _to_scaled_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to avoid overflow and underflow when squared."""
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_cells(batches: Batches, spaces: _Subspaces) -> Batches:
    for batch in batches:
        grids = np.stack(
            [batch["size"].to_numpy(), batch["halvings"].to_numpy()], axis=1
        )
        for grid in np.unique(grids, axis=0):
            grid_rows = batch.filter((grids == grid).all(axis=1))
            for start in range(0, len(grid_rows), _VECTOR_BATCH_SIZE):
                chunk = grid_rows.slice(start, _VECTOR_BATCH_SIZE)
                yield chunk.append_column(
                    "places",
                    _compute_cell_assignments(
                        _to_scaled_vectors(chunk), int(grid[1]), spaces
                    ),
                )


def _compute_cell_assignments(
    vectors: np.ndarray, n_splits: int, spaces: _Subspaces
) -> pa.ListArray:
    dimensions = vectors.shape[1]
    block_assignments = []
    for block_idx, block in enumerate(spaces.blocks(vectors)):
        point_idx, cell, is_primary = _find_candidate_cells(
            block, spaces.budget(block, dimensions), n_splits, dimensions
        )
        block_assignments.append(
            (point_idx, np.full(len(point_idx), block_idx), cell, is_primary)
        )
    point_idx, *fields = map(np.concatenate, zip(*block_assignments, strict=True))
    order = np.argsort(point_idx, kind="stable")
    assignments = pa.StructArray.from_arrays(
        [field[order] for field in fields], ["block", "cell", "at_home"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(point_idx[order], np.arange(len(vectors) + 1)), assignments
    )


def _find_candidate_cells(
    points: np.ndarray, max_sq_dist: float, n_splits: int, dimensions: int
) -> tuple[np.ndarray, ...]:
    """Return each point's primary cell and the neighboring cells within ``max_sq_dist`` it must be replicated to.

    Splits are assigned to the axes round-robin, with bin edges at the quantiles of a random unit vector's coordinate.
    """
    point_idx = np.arange(len(points))
    cell = np.zeros_like(point_idx)
    primary_cell = np.zeros_like(point_idx)
    sq_dist = np.zeros(len(points))
    for axis, coordinates in enumerate(points.T[:n_splits]):
        n_bins = 1 << len(range(axis, n_splits, points.shape[1]))
        quantiles = np.array(NormalDist(0, dimensions**-0.5).quantiles(n_bins))
        primary_cell = primary_cell * n_bins + np.searchsorted(quantiles, coordinates)
        value = coordinates[point_idx]
        radius = np.sqrt(np.maximum(max_sq_dist - sq_dist, 0))
        first_bin = np.searchsorted(quantiles, value - radius)
        source_idx, bin_offset = ragged(
            np.searchsorted(quantiles, value + radius) - first_bin + 1
        )
        bin_idx = first_bin[source_idx] + bin_offset
        value = value[source_idx]
        edges = np.concatenate([[-np.inf], quantiles, [np.inf]])
        gap = value - np.clip(value, edges[bin_idx], edges[bin_idx + 1])
        point_idx = point_idx[source_idx]
        cell = cell[source_idx] * n_bins + bin_idx
        sq_dist = sq_dist[source_idx] + gap**2
    # Replicate in only one direction per pair of cells. A hash picks the direction to balance replicas across cells.
    primary_cell = primary_cell[point_idx]
    replicate_to_higher = (
        mix((cell + primary_cell + cell * primary_cell).view(np.uint64)) >> 63 == 0
    )
    is_assigned = (cell == primary_cell) | (
        (cell > primary_cell) == replicate_to_higher
    )
    return (
        point_idx[is_assigned],
        cell[is_assigned],
        (cell == primary_cell)[is_assigned],
    )


def _range_join(points: np.ndarray, max_sq_dist: float) -> Pairs:
    """Yield the index pairs within squared distance ``max_sq_dist``, using a plane sweep along the first axis."""
    order = np.argsort(points[:, 0])
    points = points[order]
    window_ends = np.searchsorted(
        points[:, 0], points[:, 0] + max_sq_dist**0.5, "right"
    )
    # Rewrite |a - b|^2 <= max_sq_dist as a sign test on a single dot product.
    norm_terms = (np.square(points).sum(axis=1, keepdims=True) - max_sq_dist / 2) / 2
    ones = np.ones_like(norm_terms)
    left_matrix = np.hstack([points, -norm_terms, ones])
    right_matrix = np.hstack([points, ones, -norm_terms])
    chunk_size = _MAX_BATCH_ELEMENTS // len(points) + 1
    for start in range(0, len(points), chunk_size):
        window = right_matrix[start : window_ends[start : start + chunk_size].max()]
        left, right = np.divmod(
            np.flatnonzero(left_matrix[start : start + chunk_size] @ window.T >= 0),
            len(window),
        )
        yield order[start + left[left < right]], order[start + right[left < right]]


def _verify_candidates(
    tile: pa.RecordBatch, sides: np.ndarray, spaces: _Subspaces
) -> Pairs:
    vectors = _to_scaled_vectors(tile)
    is_primary = tile["at_home"].to_numpy(zero_copy_only=False)
    dimensions = vectors.shape[1]
    *previous_blocks, current_block = spaces.blocks(vectors)[
        : tile["block"][0].as_py() + 1
    ]
    *previous_sq_norms, sq_norms = (
        np.square(matrix).sum(axis=1) for matrix in (*previous_blocks, vectors)
    )
    for left, right in _range_join(
        current_block, spaces.budget(current_block, dimensions)
    ):
        belongs_to_tile = (sides[left] != sides[right]) & (
            is_primary[left] | is_primary[right]
        )
        left = left[belongs_to_tile]
        right = right[belongs_to_tile]
        for block, block_sq_norms in zip(
            previous_blocks, previous_sq_norms, strict=True
        ):
            belongs_to_tile = block_sq_norms[left] + block_sq_norms[
                right
            ] - 2 * _dot_products(block, left, right) > spaces.budget(block, dimensions)
            left = left[belongs_to_tile]
            right = right[belongs_to_tile]
        is_match = (
            _dot_products(vectors, left, right)
            / np.sqrt(sq_norms[left] * sq_norms[right])
            >= spaces.threshold
        )
        yield left[is_match], right[is_match]


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    chunk_size = _MAX_BATCH_ELEMENTS // vectors.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    return products
