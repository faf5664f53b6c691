"""Elias-Fano coding: n ascending integers up to u in about n * (2 + log2(u / n)) bits, with random access."""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

_HEADER = struct.Struct("<IIB")
_BLOCK_BYTES = 64

# Row b lists the positions of the set bits in byte b.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Each value's ``width`` low bits are packed in ``lows``, and value ``i`` sets bit
    ``i + (value >> width)`` of ``highs``. For select, ``ones_before`` holds a 32-bit prefix count per 512-bit block.
    """

    count: int
    width: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode unsigned integers sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in ascending order")
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        lows = np.packbits(
            np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width],
            bitorder="little",
        )
        high_bits = np.zeros(
            (
                (count + (max_value >> width)) // (8 * _BLOCK_BYTES) + 1,
                8 * _BLOCK_BYTES,
            ),
            bool,
        )
        high_bits.put((values >> width).astype(np.int64) + np.arange(count), True)
        popcounts = high_bits.sum(axis=1)
        return cls(
            count,
            width,
            lows,
            np.packbits(high_bits, 1, "little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at ``ranks``. Each lookup binary-searches the prefix counts and scans one block."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        rows = np.arange(len(ranks))
        block = np.searchsorted(self.ones_before, ranks, "right") - 1
        popcounts = np.bitwise_count(self.highs[block])
        remaining = (ranks - self.ones_before[block]).astype(np.int16)[
            :, None
        ] - popcounts.cumsum(axis=1, dtype=np.int16)
        byte = (remaining < 0).argmax(axis=1)
        bit = _SET_BITS[
            self.highs[block, byte], remaining[rows, byte] + popcounts[rows, byte]
        ]
        values = ((block * _BLOCK_BYTES + byte) * 8 + bit - ranks).astype(
            np.uint64
        ) << self.width
        for bit_offset in range(self.width):
            position = ranks * self.width + bit_offset
            values |= (self.lows[position >> 3] >> (position & 7) & 1).astype(
                np.uint64
            ) << bit_offset
        return values

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.highs), self.width)
        return (
            header
            + self.ones_before.tobytes()
            + self.highs.tobytes()
            + self.lows.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        count, n_blocks, width = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        prefix_counts, highs, lows = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count,
            width,
            lows,
            highs.reshape(n_blocks, _BLOCK_BYTES),
            prefix_counts.view("<u4"),
        )
