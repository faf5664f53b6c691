"""Vectorized tokenization and 64-bit word hashing for batches of text, without creating a Python object per word."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio constant (odd) and the two SplitMix64 finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within its segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_bounds(sizes)[segment_ids],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_chunks = (lengths[long_spans] - 1) // 8
        segment_ids, positions = ragged(n_chunks)
        span_ids = long_spans[segment_ids]
        offsets = 8 * (positions + 1)
        values = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix(mix(values) + offsets.astype(np.uint64)), sizes_to_bounds(n_chunks)[:-1]
        )
    return mix(hashes)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive words."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += word_hashes[offset : offset + n_ngrams]
    return mix(ngram_hashes)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@cache
def _category_table(categories: str) -> np.ndarray:
    return np.array(
        [
            unicodedata.category(chr(codepoint))[0] in categories
            for codepoint in range(sys.maxunicode + 1)
        ]
    )


def mark_non_ascii(mask: np.ndarray, data: np.ndarray, categories: str) -> np.ndarray:
    """Set ``mask`` in place for all bytes of non-ASCII characters whose major Unicode category is in ``categories``."""
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_offsets].astype(np.int32)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    codepoints = lead_bytes & (0x7F >> widths)
    for i in range(1, widths.max(initial=0)):
        codepoints = np.where(
            widths > i,
            codepoints << 6 | data.take(lead_offsets + i, mode="clip") & 0x3F,
            codepoints,
        )
    in_category = _category_table(categories).take(codepoints, mode="clip")
    for i in range(widths.max(initial=0)):
        mask.put(lead_offsets[in_category & (widths > i)] + i, True, mode="clip")
    return mask


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def _mask_to_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask > continues_word[:-1])
    ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Tokenize on ASCII whitespace without normalizing the text."""
    data, offsets = to_utf8_buffer(texts)
    return _mask_to_spans(data, offsets, ~is_ascii_space(data))


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Lowercase and tokenize into runs of Unicode letters, marks and digits, treating punctuation as a delimiter."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    alphanumeric = (data - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    return _mask_to_spans(data, offsets, mark_non_ascii(alphanumeric, data, "LMN"))
