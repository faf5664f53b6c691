"""Helpers for building small test corpora. All texts are generated from a synthetic vocabulary."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reachledger.workspace import create_small_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pé ra so tü vi".split()
WORDS = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in ("", *SYLLABLES[:6])
]

# Tokenizer edge cases: null or blank text, unusual whitespace, non-Latin scripts and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "ÉCOLE\u00a0İ  x\x0b\x1cy\u3000 z \u2028 ",
    "日本語 🧴 Ωμέγα's",
    "a\x00b",
    "q" * 70_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(WORDS, k=num_words)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(
        {
            name: lit("clutter")
            for name in (*names, "_rank", "_salt", "_key_hash", "count", "a.b")
        }
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by brute force."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
