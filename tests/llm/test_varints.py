"""Round-trip tests for varint encoding of integer sequences."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reachledger.llm import varints
from reachledger.llm.words import sizes_to_bounds

BOUNDARY_VALUES = [
    0,
    *(2**bits - offset for bits in range(7, 64, 7) for offset in (1, 0)),
    2**64 - 1,
]
NUMBERS = st.one_of(st.integers(0, 2**64 - 1), st.sampled_from(BOUNDARY_VALUES))


def flat(sequences):
    return np.array(
        [number for seq in sequences for number in seq], np.uint64
    ), sizes_to_bounds(list(map(len, sequences)))


def split_by_bounds(numbers, bounds):
    return [numbers[start:stop].tolist() for start, stop in pairwise(bounds)]


def test_pack_uses_leb128_encoding():
    assert varints.pack(*flat([[0, 127], [], [128, 300]])).to_pylist() == [
        b"\x00\x7f",
        b"",
        b"\x80\x01\xac\x02",
    ]


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS)))
def test_sequences_round_trip(sequences):
    packed = varints.pack(*flat(sequences))
    assert split_by_bounds(*varints.unpack(packed)) == sequences
    assert split_by_bounds(*varints.unpack(packed[1:])) == sequences[1:]


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS, min_size=1).map(sorted), min_size=1))
def test_sorted_sequences_round_trip_in_any_row_order(sequences):
    packed = varints.pack_ascending(*flat(sequences))
    assert split_by_bounds(*varints.unpack_ascending(packed[::-1])) == sequences[::-1]
