"""Batch tokenization from a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reachledger.llm.words import (
    sizes_to_bounds,
    is_ascii_space,
    mark_non_ascii,
    to_utf8_buffer,
)

_PIECES_PER_CALL = 256
_REMEMBERED_BYTES = 32 << 20
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges a word with its trailing whitespace, so for those tokenizers texts are split at
    that boundary and only uncached pieces are tokenized. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _splits_at_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts are treated as empty."""
        if not self._by_piece:
            ids = pa.array(
                [self._ids(text or "") for text in texts.to_pylist()], _TOKEN_IDS_TYPE
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_utf8_buffer(texts)
        splits = np.zeros(len(data) + 1, bool)
        # Unicode control and separator categories cover everything a tokenizer may treat as whitespace.
        splits[1:-1] = (
            is_ascii_space(data[1:]) > mark_non_ascii(data <= 0x20, data, "CZ")[:-1]
        )
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        ids = self._look_up(
            pa.LargeStringArray.from_buffers(
                len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
            )
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        is_split = isinstance(text, list)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_split, add_special_tokens=False
        )[0].ids

    def _look_up(self, pieces: pa.Array) -> pa.LargeListArray:
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        cache_indices = encoded.indices[n_cached:]
        self._pieces = encoded.dictionary
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(self._pieces[n_cached:])]
        )
        use_counts = np.bincount(cache_indices.to_numpy(), minlength=len(self._pieces))
        use_counts[:n_cached] += self._uses
        self._uses = use_counts
        ids = self._piece_ids.take(cache_indices)
        while self._pieces.nbytes + self._piece_ids.nbytes > _REMEMBERED_BYTES:
            most_frequent = np.argsort(-self._uses)[: len(self._uses) // 2]
            self._pieces, self._piece_ids = self._pieces.take(
                most_frequent
            ), self._piece_ids.take(most_frequent)
            self._uses = self._uses[most_frequent]
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        chunks = (
            pieces.slice(start, _PIECES_PER_CALL)
            for start in range(0, len(pieces), _PIECES_PER_CALL)
        )
        ids = np.array(
            [token_id for chunk in chunks for token_id in self._ids(chunk.to_pylist())],
            np.uint32,
        )
        _, piece_offsets = to_utf8_buffer(pieces)
        token_offsets = sizes_to_bounds(self._token_bytes[ids])
        if token_offsets[-1] != piece_offsets[-1]:
            raise ValueError("The tokenizer's vocabulary lacks some bytes")
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, piece_offsets), ids
        )


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not all("!" <= char <= "~" for char in token["content"])
            for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return one cached encoder per Python worker, so successive tasks reuse its piece cache."""
    return Encoder(definition)
