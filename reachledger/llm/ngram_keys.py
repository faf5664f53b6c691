"""Map the words and n-grams of a corpus to integer keys so that their counts can be sharded.

Texts are ASCII-lowercased and split on ASCII whitespace, and one end token is appended to each.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachledger.llm.words import GOLDEN_RATIO_64, mix, split_on_whitespace

FIRST_WORD_KEY = np.uint64(1 << 63)

_END, _START = GOLDEN_RATIO_64, ~GOLDEN_RATIO_64
_KEYS_PER_BYTE = 16


@dataclass(frozen=True)
class KeySpace:
    """Key ranges for words and n-grams. Words are counted exactly and use 63-bit hashes offset by ``FIRST_WORD_KEY``.

    Higher-order n-grams are hashed into ``span`` keys per shard. The key range grows with the corpus, so the
    collision rate stays around 1% at any scale, well below the Bloom filter's false positive rate. Wider keys
    would only increase shuffle size, and a fixed-width key space would saturate.
    """

    order: int
    n_shards: int
    span: int

    @classmethod
    def for_corpus(
        cls, order: int, text_bytes: int, text_bytes_per_shard: int
    ) -> "KeySpace":
        span = _KEYS_PER_BYTE * max(order - 1, 1) * text_bytes_per_shard
        return cls(order, text_bytes // text_bytes_per_shard + 1, span)

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram key matrix and the token bounds per text.

        Row ``n - 1`` holds the key of the n-gram ending at each token.
        """
        words = split_on_whitespace(pc.ascii_lower(texts))
        bounds = words.bounds + np.arange(len(words.bounds))
        tokens = ngrams = np.insert(words.hashes(), words.bounds[1:], _END)
        keys = [tokens | FIRST_WORD_KEY]
        hashes_per_key = np.uint64(2**64 // (self.n_shards * self.span) + 1)
        for history_length in range(1, self.order):
            history = np.roll(ngrams, 1)
            history[bounds[:-1]] = _START + np.uint64(history_length)
            ngrams = mix(history * GOLDEN_RATIO_64 + tokens)
            keys.append(ngrams // hashes_per_key)
        return np.stack(keys), bounds

    def runs(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split sorted keys into contiguous runs by shard, and return each run's shard and the run bounds."""
        ngram_keys, word_keys = np.split(
            sorted_keys, [np.searchsorted(sorted_keys, FIRST_WORD_KEY)]
        )
        word_span = np.uint64(2**63 // self.n_shards + 1)
        shards = np.concatenate(
            [
                ngram_keys // np.uint64(self.span),
                (word_keys - FIRST_WORD_KEY) // word_span,
            ]
        ).view(np.int64)
        run_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        return shards[run_starts], np.append(run_starts, len(shards))
