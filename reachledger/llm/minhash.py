"""Word shingling, MinHash LSH band keys, and banding selection for a target recall."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachledger.llm.words import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix,
    ragged,
    hash_ngrams,
    split_on_whitespace,
)

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, target_recall: float, max_hashes: int) -> Banding:
    """Return the banding that meets the target recall at the threshold with the fewest false positives."""
    if not (0 < threshold <= 1 and 0 < target_recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    options = []
    for rows in range(1, max_hashes + 1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= target_recall:
            bands = (
                1
                if threshold == 1
                else math.ceil(
                    math.log1p(-target_recall) / math.log1p(-(threshold**rows))
                )
            )
            options.append(Banding(bands, rows))
    if not options:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {target_recall} at {threshold}"
        )
    return min(
        options,
        key=lambda banding: sum(map(banding.recall, np.linspace(0, threshold, 50))),
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased word shingles and their bounds per text.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = split_on_whitespace(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0
    )
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    text_idx, position = ragged(shingle_counts)
    return hash_ngrams(padded_hashes, shingle_size)[
        starts[text_idx] + position
    ], sizes_to_bounds(shingle_counts)


def band_keys(hashes: np.ndarray, bounds: np.ndarray, banding: Banding) -> np.ndarray:
    """Return one signed 64-bit key per text and band. Keys differ across bands; texts without shingles get zeros."""
    has_shingles = np.diff(bounds) > 0
    keys = np.zeros((len(has_shingles), banding.bands), np.uint64)
    values = hashes.astype(np.uint32)
    starts = bounds[:-1][has_shingles]
    permuted = np.empty_like(values)
    seeds = mix(
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        * GOLDEN_RATIO_64
    ).reshape(banding.bands, -1)
    for band, band_seeds in enumerate(seeds):
        key = np.full(len(starts), band_seeds[0])
        # The values are already well mixed, so multiplying by an odd number serves as a random permutation.
        for multiplier in band_seeds.astype(np.uint32) | 1:
            key = mix(
                key
                + np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
            )
        keys[has_shingles, band] = key
    return keys.view(np.int64)


def jaccard_matrix(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarities on the full shingle sets.

    Intended for a few hundred texts, each of which must have at least one shingle.
    """
    n_texts = len(bounds) - 1
    shingle_ids = (
        pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    occurrences = np.sort(
        shingle_ids * n_texts + np.repeat(np.arange(n_texts), np.diff(bounds))
    )
    shingle_ids, text_idx = np.divmod(
        occurrences[np.diff(occurrences, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_idx, minlength=n_texts)

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    text_idx = text_idx[is_shared]
    shared_ids = np.cumsum(np.diff(shingle_ids[is_shared], prepend=-1) > 0) - 1
    intersection_sizes = np.zeros((n_texts, n_texts))
    chunk_size = max(_MAX_MATRIX_CELLS // n_texts, 1)
    for start in range(0, shared_ids.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(shared_ids, [start, start + chunk_size]))
        incidence = np.zeros((shared_ids[chunk][-1] - start + 1, n_texts), np.float32)
        incidence[shared_ids[chunk] - start, text_idx[chunk]] = 1
        intersection_sizes += incidence.T @ incidence
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
