"""Varint (LEB128) encoding of uint64 sequences as Arrow binary values, using seven data bits per byte.

Encoding is vectorized across sequences, so a million short sequences cost about as much as one long one.
"""

import numpy as np
import pyarrow as pa

from reachledger.llm.words import sizes_to_bounds, to_utf8_buffer


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each sequence as one binary value. Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    values = values.astype(np.uint64, copy=False)
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    offsets = sizes_to_bounds(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original values and bounds."""
    data, offsets = to_utf8_buffer(encoded)
    last_byte_offsets = np.flatnonzero(data < 128)
    values = data[last_byte_offsets].astype(np.uint64)
    widths = np.diff(last_byte_offsets, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    for step in range(1, widths.max(initial=0)):
        values[pending] = (
            values[pending] << 7 | data[last_byte_offsets[pending] - step] & 127
        )
        pending = pending[widths[pending] > step + 1]
    return values, np.searchsorted(last_byte_offsets, offsets)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` sorted, non-empty sequences. The first value of each sequence is stored as is."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_ascending(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_ascending`` into the original values and bounds."""
    deltas, bounds = unpack(encoded)
    # Subtract each sequence's last value from the next one's first, so a single cumsum (mod 2 ** 64) decodes them all.
    deltas[bounds[1:-1]] -= np.add.reduceat(deltas, bounds[:-1])[:-1]
    return np.cumsum(deltas, out=deltas), bounds
