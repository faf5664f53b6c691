"""Test the MinHash similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reachledger.llm import jaccard_join, minhash, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    find_connected_components,
    documents,
    random_words,
    table,
)
from tests.support import values


def brute_force(texts: dict, shingle_size=5, threshold=0.8):
    shingles = {}
    for doc_id, text in texts.items():
        if words := re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()):
            shingles[doc_id] = {
                hash(tuple(words[start : start + shingle_size]))
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    components = find_connected_components(texts, edges)
    return [
        (doc_id, components[doc_id], degrees[doc_id], components[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = str(rng.random())
    return words


@pytest.mark.parametrize(
    ("stripe_rows", "plan"), [(256, "spark"), (16, "without_broadcasts")]
)
def test_dense_clusters_chains_and_duplicates_match_brute_force(
    request, spark, stripe_rows, plan
):
    request.getfixturevalue(plan)
    rng = random.Random(0)
    original = random_words(rng, 120)
    shared_prefix = random_words(rng, 80)
    chain = [random_words(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        *(apply_random_edits(rng, original, rng.randrange(4)) for _ in range(150)),
    ]
    texts += [shared_prefix + random_words(rng, rng.randrange(40)) for _ in range(60)]
    texts = rng.sample(
        [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2],
        len(texts) + 2 * len(EDGE_CASE_TEXTS),
    )
    clusters_df = jaccard_join.cluster_by_jaccard(
        documents(spark, texts), stripe_rows=stripe_rows
    )
    assert sorted(values(clusters_df)) == brute_force(dict(enumerate(texts)))


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(104)]
    long_doc = random_words(rng, 200_000)
    texts = [
        words,
        words[:84],
        words[21:],
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        long_doc[:100_000] + random_words(rng, 100_000),
    ]
    clusters_df = jaccard_join.cluster_by_jaccard(
        documents(spark, [*map(" ".join, texts), "Two words", "two\nWORDS "])
    )
    assert values(clusters_df.orderBy("doc_id"), "class_id") == [0, 0, 2, 3, 3, 5, 6, 6]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = dict(
        values(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert sorted(
        values(queries.near_duplicate_documents(spark, sample_dir))
    ) == brute_force(texts)


def test_keeps_one_row_per_cluster(spark, without_broadcasts):
    rows = [
        (5, "a"),
        (3, "a"),
        (3, "a"),
        (7, "b"),
        (7, "c"),
        (None, "d"),
        (8, None),
        (8, None),
        (9, None),
    ]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "version",
        "kept",
        "stays",
        "row",
        "node",
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert (deduped_df.columns, sorted(values(deduped_df, "doc_id"))) == (
        docs.columns,
        [3, 7, 8, 9],
    )


def test_handles_empty_input(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).collect() == []


def test_lsh_banding_meets_theoretical_and_empirical_recall():
    banding = minhash.choose_banding(0.8, 0.9, 64)
    assert banding.bands * banding.rows <= 64
    assert (
        minhash.Banding(banding.bands - 1, banding.rows).recall(0.8)
        < 0.9
        <= banding.recall(0.8)
    )
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(3000)
        for size in (54, 44)
    ]
    keys = minhash.band_keys(*minhash.hash_shingles(pa.array(texts), 5), banding)
    assert np.mean((keys[::2] == keys[1::2]).any(axis=1)) == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.choose_banding(0.1, 0.999, 4)
