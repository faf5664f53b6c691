"""Test the subspace pigeonhole join against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from reachledger.llm.subspace_join import cluster_embeddings
from tests.llm.support import add_conflicting_columns, find_connected_components, table
from tests.support import values

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(
    ("dimensions", "settings", "plan"),
    [
        (64, {}, "spark"),
        (64, {"cell_rows": 16}, "without_broadcasts"),
        (7, {"cell_rows": 8, "block_dimensions": 2, "threshold": 0.96}, "spark"),
    ],
)
def test_finds_each_similar_pair_exactly_once(
    request, spark, dimensions, settings, plan
):
    request.getfixturevalue(plan)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, dimensions))[
        np.maximum(rng.integers(-20, 40, 600), 0)
    ]
    noise = rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.25, 0.28, 0.3], (600, 1)
    )
    vectors = ((centroids + noise) * rng.choice([1, 3], (600, 1))).astype(np.float32)
    labels = rng.choice([0, 0, 1], 600)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = (unit_vectors @ unit_vectors.T >= settings.get("threshold", 0.93)) & (
        labels[:, None] == labels
    )
    edges = np.argwhere(np.triu(is_similar, 1)).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(600), edges)
    clusters_df = cluster_embeddings(
        table(spark, VECTORS, zip(range(600), vectors.tolist(), labels.tolist())),
        **settings
    )
    assert sorted(values(clusters_df)) == [
        (node, degrees[node], components[node], components[node] == node)
        for node in range(600)
    ]


def test_invalid_or_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((vector, 1) for vector in invalid_vectors * 2),
        *[([1.0, 1.0], None)] * 2,
        ([1.0, 1.0, 0.0], 1),
        ([1.0, 1.0], 2),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(rows)]
    matching_rows = [
        (-5, [1e300, 1e300], 1),
        *[(20, [1e-300, 1e-300], 1)] * 2,
        (20, None, 1),
        (None, [1.0, 1.0], 1),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, VECTORS.replace("float", "double"), rows + matching_rows),
        "usable",
        "node",
        "kept",
    )
    assert sorted(values(cluster_embeddings(vectors_df))) == [
        (-5, 1, -5, True),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in rows),
        (20, 1, -5, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, VECTORS, [])).collect() == []
