"""Vectorised NumPy utilities for processing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of about ``max_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        split_points = np.linspace(
            0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
        )
        for start, end in pairwise(
            sorted({*np.searchsorted(offsets, split_points).tolist(), batch.num_rows})
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty sorted array, returning an in-bounds index and a found flag for each key."""
    index = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return index, sorted_keys[index] == keys


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative keys and their inverse indices.

    When a key and its position fit in one int64, a plain sort is several times faster than ``np.unique``.
    """
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = np.sort(keys << position_bits | np.arange(len(keys)))
    sorted_keys = packed >> position_bits
    inverse = np.empty(len(keys), np.int64)
    is_first = np.diff(sorted_keys, prepend=-1) > 0
    inverse[packed & ((1 << position_bits) - 1)] = is_first.cumsum() - 1
    return sorted_keys[is_first], inverse


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based byte offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with the hash of its next item."""
    return splitmix64(hashes * _GOLDEN_RATIO + next_hashes)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing all words together in eight-byte chunks."""
    data, offsets = get_utf8_buffers(words)
    lengths = np.diff(offsets)
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(lengths))
    for bytes_read in range(0, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - bytes_read
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        hashes[pending] = combine_hashes(
            hashes[pending], uint64_view[offsets[pending] + bytes_read] << excess_bits
        )
        pending = pending[remaining_bytes > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[offsets[word_index] : offsets[word_index + 1]]
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items. The result is empty if the input is shorter than ``width``."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= _GOLDEN_RATIO
        window_hashes += hashes[offset : offset + n_windows]
    return splitmix64(window_hashes)
