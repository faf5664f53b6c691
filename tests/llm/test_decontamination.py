"""Test greedy string tiling against a reference implementation, and contamination detection on synthetic documents."""

import random

import pytest

from reachledger.llm import decontamination, queries
from reachledger.llm.tiling import greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    random_words,
    table,
)
from tests.support import values

ITEMS = "item_id long, text string"


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(a, b):
        size = 0
        while (
            a + size < len(item)
            and b + size < len(doc)
            and item[a + size] == doc[b + size]
        ):
            size += 1
        return size

    while item and doc:
        a, b = max(
            ((a, b) for a in range(len(item)) for b in range(len(doc))),
            key=lambda pair: match_length(*pair),
        )
        if (size := match_length(a, b)) < min_match:
            break
        tiles.append((a, b, size))
        item[a : a + size], doc[b : b + size] = ["used here"] * size, [
            "used there"
        ] * size
    return tiles


def test_greedy_tiles_match_reference_implementation():
    rng = random.Random(0)
    for _ in range(500):
        item, doc = (
            rng.choices(range(rng.randrange(1, 4)), k=rng.randrange(25))
            for _ in range(2)
        )
        min_match = rng.randrange(1, 5)
        assert greedy_tiles(item, doc, min_match) == reference_tiles(
            item, doc, min_match
        )


def test_seed_join_finds_all_matches_across_blocks(spark):
    rng = random.Random(1)
    boilerplate = "which of the following".split()
    items = [boilerplate + rng.choices("abcd", k=rng.randrange(10)) for _ in range(70)]
    texts = [
        rng.choices("abcd", k=rng.randrange(12)) + boilerplate * rng.randrange(2)
        for _ in range(40)
    ]
    tiled_pairs = (
        (d, i, sorted(reference_tiles(item, text, 3)))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    )
    expected = [
        (d, i, tiles)
        for d, i, tiles in tiled_pairs
        if sum(tile[2] for tile in tiles) >= 0.75 * len(items[i])
    ]
    docs = documents(spark, map(" ".join, texts))
    benchmark_df = table(spark, ITEMS, enumerate(map(" ".join, items)))
    matches_df = decontamination.find_benchmark_matches(
        docs, benchmark_df, min_match=3, threshold=0.75, block_bytes=2000
    )
    assert (
        sorted((row.doc_id, row.item_id, row.tiles) for row in matches_df.collect())
        == expected
    )


def test_detects_injected_contamination_and_handles_edge_case_rows(
    spark, without_broadcasts
):
    rng = random.Random(2)
    item = [f"t{i}" for i in range(40)]
    filler = random_words(rng, 30)
    reordered = [
        word for start in (30, 10, 0, 20) for word in item[start : start + 10] + filler
    ]
    contaminated = [
        item,
        reordered,
        random_words(rng, 400_000) + item,
        item[20:],
        [f"“{word.upper()}”," for word in item],
    ]
    clean = [item[21:] * 5, item[::-1], filler]
    rows = [*enumerate([*map(" ".join, contaminated + clean), *EDGE_CASE_TEXTS])]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, text string", [*rows, rows[0], (None, "x")]),
        "coverage",
        "item_id",
    )
    benchmark_df = table(
        spark, ITEMS, [*[(7, " ".join(item))] * 2, (8, None), (None, ""), (9, "t1 t2")]
    )
    matches_df = decontamination.find_benchmark_matches(
        docs, add_conflicting_columns(benchmark_df, "doc_id")
    )
    assert sorted(
        values(decontamination.build_contamination_report(docs, matches_df))
    ) == [
        *[(0, True, 1, 1.0, 7, 1)] * 2,
        (1, True, 1, 1.0, 7, 4),
        (2, True, 1, 1.0, 7, 1),
        (3, True, 1, 0.5, 7, 1),
        (4, True, 1, 1.0, 7, 1),
        *((doc_id, False, 0, 0.0, None, 0) for doc_id, _ in rows[5:]),
    ]
    clean_df = decontamination.drop_contaminated(docs, matches_df)
    assert (clean_df.columns, sorted(values(clean_df, "doc_id"))) == (
        docs.columns,
        [doc_id for doc_id, _ in rows[5:]],
    )


def test_document_containing_entire_benchmark_matches_every_item(spark):
    rng = random.Random(3)
    items = [" ".join(random_words(rng, 50)) for _ in range(5000)]
    docs = documents(spark, ["\n".join(items)])
    matches_df = decontamination.find_benchmark_matches(
        docs, table(spark, ITEMS, enumerate(items))
    )
    assert values(decontamination.build_contamination_report(docs, matches_df)) == [
        (0, True, 5000, 1.0, 0, 1)
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d")]), (["a b c d"], [])]
)
def test_handles_empty_input(spark, texts, items):
    docs = documents(spark, texts)
    matches_df = decontamination.find_benchmark_matches(
        docs, table(spark, ITEMS, items)
    )
    assert values(
        decontamination.build_contamination_report(docs, matches_df), "contaminated"
    ) == [False] * len(texts)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(text.split())
        for text in values(
            queries.read_corpus_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    texts = values(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected_ids = {
        doc_id
        for doc_id, text in texts
        if any(item in " ".join(text.split()) for item in items)
    }
    assert (
        set(
            values(
                queries.benchmark_contamination(spark, sample_dir).filter(
                    "contaminated"
                ),
                "doc_id",
            )
        )
        == expected_ids
    )
    assert expected_ids
