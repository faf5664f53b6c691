"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_RADIX = 1_000_003


class Tile(NamedTuple):
    """A token span shared by a test item and a document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """Prefix hashes of a token sequence, with a mask marking the tokens already covered by tiles."""

    def __init__(self, tokens: Sequence[int]) -> None:
        self.marks = bytearray(len(tokens))
        self._prefixes = list(
            accumulate(
                tokens, lambda acc, token: (acc * _RADIX + token) % _MODULUS, initial=0
            )
        )

    def free_runs(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and Karp-Rabin hash of every unmarked span of the given length."""
        shift = pow(_RADIX, length, _MODULUS)
        prefixes = self._prefixes
        run_start = self.marks.find(0)
        while run_start >= 0:
            run_end = self.marks.find(1, run_start)
            run_end = len(self.marks) if run_end < 0 else run_end
            for start in range(run_start, run_end - length + 1):
                yield start, (
                    prefixes[start + length] - prefixes[start] * shift
                ) % _MODULUS
            run_start = self.marks.find(0, run_end)

    def is_free(self, start: int, length: int) -> bool:
        # Earlier tiles are at least as long as this span, so any overlapping tile covers one of its endpoints.
        return not (self.marks[start] or self.marks[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self.marks[start : start + length] = b"\x01" * length


def greedy_tiles(item: Sequence[int], doc: Sequence[int], min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common unmarked span, down to ``min_match`` tokens.

    Tiles never overlap in either sequence and may appear in a different order in each.
    Ties in match length are broken by earliest position in the item, then in the document.
    """
    pattern = _TokenSequence(item)
    text = _TokenSequence(doc)
    tiles = []
    length = min(len(item), len(doc))
    while (
        length := _longest_match_length(pattern, text, min_match, length)
    ) >= min_match:
        doc_starts_by_hash = defaultdict(list)
        for start, span_hash in text.free_runs(length):
            doc_starts_by_hash[span_hash].append(start)
        for start, span_hash in list(pattern.free_runs(length)):
            if not pattern.is_free(start, length):
                continue
            for doc_start in doc_starts_by_hash.get(span_hash, ()):
                if (
                    text.is_free(doc_start, length)
                    and item[start : start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    pattern.mark(start, length)
                    text.mark(doc_start, length)
                    tiles.append(Tile(start, doc_start, length))
                    break
        length -= 1
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest hash match, trying ``max_length`` first. Return ``min_length - 1`` if none."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        pattern_hashes = {span_hash for _, span_hash in pattern.free_runs(length)}
        if pattern_hashes and any(
            span_hash in pattern_hashes for _, span_hash in text.free_runs(length)
        ):
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length
