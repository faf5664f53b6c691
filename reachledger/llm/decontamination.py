"""Detect benchmark items in documents using greedy string tiling, which tolerates reordered passages.

Every tile contains a seed: an n-gram of ``min_match`` words. A hash join of document seeds with item seeds
therefore finds every pair that could reach the threshold, and only those candidates are tiled. Items are
broadcast in size-bounded blocks, so the corpus is scanned once per block and never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from reachledger.llm.joins import join_lookup_table, quoted
from reachledger.llm.tasks import (
    Batches,
    arrow_schema,
    select_id_and_text,
    map_batches,
    records_to_batches,
    split_text_batches,
)
from reachledger.llm.tiling import Tile, greedy_tiles
from reachledger.llm.words import split_normalized_words, ragged, hash_ngrams
from reachledger.workspace import work_table

_MATCHES_SCHEMA = """doc_id long, item_id long, item_words long, covered_words long, coverage double,
    tiles array<struct<item_start: long, doc_start: long, length: long>>"""

_PRESENCE_BITS = 22
_FREQUENT_SEED_THRESHOLD = 16


class SeedIndex:
    """Sorted index of the seeds in one block of benchmark items.

    A phrase shared by many items would pair each of them with every document containing it. Frequent seeds are
    excluded from the join if they alone cannot bring an item to the threshold; tiling still counts them.
    """

    def __init__(self, items: pa.Table, min_match: int, threshold: float) -> None:
        words = split_normalized_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.min_match = min_match
        self.words = words.hashes()
        self.bounds = words.bounds
        item_lengths = np.diff(self.bounds)
        self.needed = np.maximum(np.ceil(threshold * item_lengths - 1e-9), 1)

        item_indices, offsets = ragged(np.maximum(item_lengths - min_match + 1, 0))
        starts = self.bounds[item_indices] + offsets
        seeds = hash_ngrams(self.words, min_match)[starts]
        _, inverse, seed_counts = np.unique(
            seeds, return_inverse=True, return_counts=True
        )
        is_frequent = seed_counts[inverse] > _FREQUENT_SEED_THRESHOLD
        frequent_word_counts = np.diff(
            np.searchsorted(
                _covered_positions(starts[is_frequent], min_match), self.bounds
            )
        )
        self.credit = np.where(
            frequent_word_counts < self.needed, frequent_word_counts, 0
        )
        join_indices = np.flatnonzero(~is_frequent | (self.credit[item_indices] == 0))
        join_indices = join_indices[np.argsort(seeds[join_indices])]
        self.seeds = seeds[join_indices]
        self.seed_items = item_indices[join_indices]
        self.possible = np.zeros(1 << _PRESENCE_BITS, bool)
        self.possible[self.seeds >> 64 - _PRESENCE_BITS] = True

    def hits(self, seeds: np.ndarray) -> np.ndarray:
        """Return the positions of the input seeds that are present in the index."""
        positions = np.flatnonzero(
            self.possible[(seeds >> 64 - _PRESENCE_BITS).view(np.int64)]
        )
        return positions[
            self.seeds.take(np.searchsorted(self.seeds, seeds[positions]), mode="clip")
            == seeds[positions]
        ]

    def candidates(self, shared_seeds: np.ndarray) -> np.ndarray:
        """Return the items that could reach the coverage threshold, given one document's distinct seeds."""
        items, hit_counts = np.unique(
            self.seed_items[_find_seed_positions(self.seeds, shared_seeds)],
            return_counts=True,
        )
        return items[
            self.credit[items] + hit_counts * self.min_match >= self.needed[items]
        ]

    def tile(
        self, items: np.ndarray, doc_words: np.ndarray
    ) -> Iterator[tuple[int, list[Tile]]]:
        """Tile each item against one document, considering only document words covered by a shared seed.

        The document's seeds are sorted once, so a page that quotes a whole benchmark is not rescanned per item.
        """
        doc_seeds = hash_ngrams(doc_words, self.min_match)
        order = np.argsort(doc_seeds)
        doc_seeds = doc_seeds[order]
        for item in items:
            item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
            shared_indices = _find_seed_positions(
                doc_seeds, np.unique(hash_ngrams(item_words, self.min_match))
            )
            positions = _covered_positions(order[shared_indices], self.min_match)
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            excerpt, positions = (
                np.insert(doc_words[positions], gaps, 0),
                np.insert(positions, gaps, -1).tolist(),
            )
            tiles = greedy_tiles(item_words.tolist(), excerpt.tolist(), self.min_match)
            yield item, sorted(
                tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles
            )


def _find_seed_positions(
    sorted_seeds: np.ndarray, query_seeds: np.ndarray
) -> np.ndarray:
    """Return every position in ``sorted_seeds`` that matches one of the distinct ``query_seeds``."""
    starts = np.searchsorted(sorted_seeds, query_seeds)
    query_indices, offsets = ragged(
        np.searchsorted(sorted_seeds, query_seeds, "right") - starts
    )
    return starts[query_indices] + offsets


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    return np.unique(starts[:, None] + np.arange(length))


def _iter_matches(batches: Batches, index: SeedIndex) -> Iterator[tuple]:
    for batch in split_text_batches(batches):
        words = split_normalized_words(batch["text"])
        hashes = words.hashes()
        seeds = hash_ngrams(hashes, index.min_match)
        hits = index.hits(seeds)
        starts, ends = np.searchsorted(
            hits, [words.bounds[:-1], words.bounds[1:] - index.min_match + 1]
        )
        for row in np.flatnonzero(ends > starts):
            items = index.candidates(np.unique(seeds[hits[starts[row] : ends[row]]]))
            if not len(items):
                continue
            for item, tiles in index.tile(
                items, hashes[words.bounds[row] : words.bounds[row + 1]]
            ):
                n_covered = sum(tile.length for tile in tiles)
                n_words = int(index.bounds[item + 1] - index.bounds[item])
                if n_covered >= index.needed[item]:
                    yield batch["doc_id"][row].as_py(), index.item_ids[
                        item
                    ], n_words, n_covered, n_covered / n_words, tiles


def _match_block(batches: Batches, index: Broadcast, schema: pa.Schema) -> Batches:
    return records_to_batches(_iter_matches(batches, index.value), schema)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    threshold: float = 0.5,
    block_bytes: int = 16 << 20
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with coverage >= ``threshold``.

    Words are alphanumeric sequences, compared case-insensitively. ``tiles`` holds the word positions of the matching
    spans, each at least ``min_match`` words long. ``coverage`` is the fraction of the item's words they cover.

    Null or empty texts and texts shorter than ``min_match`` words never match, on either side. Null ids are
    preserved. Duplicate items count once; duplicate document rows are matched separately.
    Long texts are not truncated. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A match needs one word at least, and the threshold must be in (0, 1]"
        )
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).filter("text != ''")
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    block_matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct()
        index = docs.sparkSession.sparkContext.broadcast(
            SeedIndex(block_items.toArrow(), min_match, threshold)
        )
        match_fn = partial(
            _match_block, index=index, schema=arrow_schema(_MATCHES_SCHEMA)
        )
        block_matches.append(
            work_table(map_batches(select_id_and_text(docs), match_fn, _MATCHES_SCHEMA))
        )
        index.unpersist()
    return reduce(DataFrame.union, block_matches)


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document row's ``contaminated`` flag, matched item count and highest-coverage item.

    A match applies to all rows with its ``doc_id``. Rows with a null id cannot be identified and are dropped.
    """
    best_match = F.min(
        struct(-col("coverage"), "item_id", size("tiles").cast("long").alias("n_tiles"))
    )
    doc_stats = matches.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("coverage").alias("coverage"),
        best_match.alias("best"),
    )
    doc_ids = select_id_and_text(docs).select("doc_id").filter("doc_id IS NOT NULL")
    return join_lookup_table(doc_ids, work_table(doc_stats), ["doc_id"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0) AS coverage",
        "best.item_id",
        "coalesce(best.n_tiles, 0) AS n_tiles",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows that ``build_contamination_report`` marks as uncontaminated, preserving all columns."""
    clean_docs = join_lookup_table(
        docs.filter("doc_id IS NOT NULL"),
        matches.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    return clean_docs.select(*map(quoted, docs.columns))
