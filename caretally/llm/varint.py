"""Varint-encode sequences of non-negative integers, seven bits per byte, to keep n-gram shuffles small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from caretally.llm.text import lengths_to_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice `values[offsets[i]:offsets[i + 1]]` as one binary value. The high bit marks continuation."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into its `values` and `offsets`."""
    byte_strings = encoded.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(byte_strings), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    values = (data[starts[:-1]] & 127).astype(np.int64)
    remaining = np.flatnonzero(np.diff(starts) > 1)
    byte_index = 1
    while len(remaining):
        next_bytes = data[starts[remaining] + byte_index]
        values[remaining] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        remaining = remaining[next_bytes > 127]
        byte_index = byte_index + 1
    return values, np.searchsorted(
        starts, lengths_to_offsets(np.fromiter(map(len, byte_strings), np.int64))
    )
