"""Pack many small numeric values into a few binary rows to reduce shuffle overhead.

Shuffling a row costs several times the eight bytes of a hash, so each task packs all its values for a shard into
one binary blob. Blobs are sliced from whole arrays with vectorized operations. With very many shards, each blob
shrinks to a single value and the cost approaches that of an ordinary row shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tapemill.llm.arrays import lengths_to_offsets, get_utf8_buffers

_LAST_BYTE_FLAG = 0x80


class ShardRouting(NamedTuple):
    """Values grouped by shard: their stable sort ``order``, the non-empty ``shards`` and their ``bounds`` in it."""

    order: np.ndarray
    shards: np.ndarray
    bounds: np.ndarray


def route_to_shards(shard_ids: np.ndarray) -> ShardRouting:
    """Group values by shard, given each value's non-negative shard id."""
    downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = downcast_ids.argsort(kind="stable")
    sorted_ids = downcast_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    return ShardRouting(order, sorted_ids[starts], np.append(starts, len(sorted_ids)))


def pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive bounds into one binary blob."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int64))
    blobs = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return blobs.cast(pa.binary())


def unpack_values(blobs: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all blobs and the bounds of each blob."""
    data, offsets = get_utf8_buffers(blobs.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``pack_values``, but varint-encode mostly small counts: seven bits per byte, with the last byte flagged."""
    byte_lengths = np.ones(len(counts), np.uint8)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        byte_lengths += counts >= 1 << bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    last_byte_idx = offsets[1:] - 1
    data[last_byte_idx] = counts.astype(np.uint8) | _LAST_BYTE_FLAG
    for offset_from_end in range(1, byte_lengths.max(initial=1)):
        count_idx = np.flatnonzero(byte_lengths > offset_from_end)
        data[last_byte_idx[count_idx] - offset_from_end] = (
            counts[count_idx] >> 7 * offset_from_end
        ) % _LAST_BYTE_FLAG
    return pack_values(data, offsets[bounds])


def unpack_counts(blobs: pa.ChunkedArray) -> np.ndarray:
    """Decode the varint counts of all blobs into a single array."""
    data, _ = unpack_values(blobs, np.uint8)
    last_byte_idx = np.flatnonzero(data >= _LAST_BYTE_FLAG)
    leading_byte_idx = np.flatnonzero(data < _LAST_BYTE_FLAG)
    counts = (data[last_byte_idx] - _LAST_BYTE_FLAG).astype(np.int64)
    count_idx = leading_byte_idx - np.arange(len(leading_byte_idx))
    np.add.at(
        counts,
        count_idx,
        data[leading_byte_idx].astype(np.int64)
        << 7 * (last_byte_idx[count_idx] - leading_byte_idx),
    )
    return counts
