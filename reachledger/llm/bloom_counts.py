"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in about a byte per key.

Each count is quantized down to a level on a logarithmic scale, and its key is inserted once per level up to that
level. A lookup probes successive levels until the first miss, so it never underestimates the level.

The filter is blocked (Putze et al., 2007): each entry sets a bit pattern in one 64-bit word, and a key's levels
use adjacent words. Most lookups therefore touch a single cache line, regardless of filter size.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reachledger.llm.words import GOLDEN_RATIO_64, mix

_PATTERN_BITS = 14
_KEY_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class LogFrequencyCode:
    """Count encoding with levels growing by a factor of ``base``. The default false positive rate is 1/14 per level."""

    base: float = 1.5
    hashes: int = 4
    bits_per_entry: float = 6.0

    def __post_init__(self) -> None:
        if self.base <= 1 or self.hashes < 1 or self.bits_per_entry <= 0:
            raise ValueError(
                "The base must be above 1, and an entry needs a hash function and some room"
            )

    @cached_property
    def floors(self) -> np.ndarray:
        """The minimum count for each level, starting at level 0."""
        exponents = np.arange(math.ceil(math.log(2**53, self.base)) + 1)
        return np.unique(np.concatenate([[0], np.ceil(float(self.base) ** exponents)]))

    @cached_property
    def estimates(self) -> np.ndarray:
        """The midpoint of each level's count range."""
        return (self.floors[:-1] + self.floors[1:] - 1) / 2

    @cached_property
    def _patterns(self) -> np.ndarray:
        hash_values = mix(
            np.arange(1, (self.hashes << _PATTERN_BITS) + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        return np.bitwise_or.reduce(
            np.uint64(1) << (hash_values.reshape(self.hashes, -1) >> 58)
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.floors, counts, "right") - 1

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter from distinct keys and their counts, returned as an array of 64-bit words."""
        levels = self.levels(counts)
        words = np.zeros(
            math.ceil(levels.sum() * self.bits_per_entry / 64) + 1, np.uint64
        )
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            batch = slice(start, start + _KEY_BATCH_SIZE)
            self._insert(words, mix(keys[batch]), levels[batch])
        return words

    def _insert(self, words: np.ndarray, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, levels.max() + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            word_indices, patterns = self._entries(keys, np.array([level]), len(words))
            np.bitwise_or.at(words, word_indices % len(words), patterns)

    def probe(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, or 0 if absent. The few keys that keep matching probe levels in growing batches."""
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        keys = mix(keys)
        last_level = 0
        while len(active_indices) and len(
            probe_levels := np.arange(
                last_level + 1, min(last_level**2 + 2, len(self.estimates))
            )
        ):
            word_indices, patterns = self._entries(
                keys[active_indices], probe_levels[:, None], len(words)
            )
            is_present = words.take(word_indices, mode="wrap") & patterns == patterns
            if len(probe_levels) > 1:
                levels[active_indices] += is_present.argmin(axis=0)
            active_indices = active_indices[is_present.all(axis=0)]
            last_level = probe_levels[-1]
            levels[active_indices] = last_level
        return levels

    def _entries(
        self, keys: np.ndarray, levels: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index (before wraparound) and bit pattern for each hashed key at each level."""
        base_indices = ((keys >> 32) * np.uint64(num_words) >> 32).view(np.int64)
        pattern_indices = (
            keys * (mix(levels.astype(np.uint64)) | 1) >> 64 - _PATTERN_BITS
        )
        return base_indices + levels, self._patterns.take(
            pattern_indices.view(np.int64)
        )
