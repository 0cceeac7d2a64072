"""LEB128 varint encoding for lists of unsigned integers, to reduce shuffle size for small counts."""

import numpy as np
import pyarrow as pa

from policylake.llm.arrays import to_binary_array, sizes_to_offsets, concat_bytes


def pack(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode each row of a ragged array of integers in [0, 2**63 - 1] as one binary value."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return to_binary_array(data, byte_offsets[row_offsets])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat integer array and its row offsets."""
    data, byte_offsets = concat_bytes(packed)
    data = np.frombuffer(data, np.uint8)
    last_byte_indices = np.flatnonzero(data < 128)
    values = data[last_byte_indices].astype(np.int64)
    sizes = np.diff(last_byte_indices, prepend=-1)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[last_byte_indices[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return values, np.searchsorted(last_byte_indices, byte_offsets)
