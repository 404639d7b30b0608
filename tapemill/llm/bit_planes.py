"""Exact integer inner products using the Method of Four Russians.

Each candidate is stored as two's complement bit planes, with eight dimensions packed per byte. For each group of
eight dimensions, an anchor has a lookup table of all 256 subset sums, so one lookup replaces eight multiplications.
Shifting and adding the per-plane sums gives the full inner product.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIMS_PER_GROUP = 8


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded to a multiple of ``DIMS_PER_GROUP``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), DIMS_PER_GROUP * -(-lengths.max(initial=1) // DIMS_PER_GROUP)),
        np.int64,
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def pack_planes(matrix: np.ndarray) -> np.ndarray:
    """Pack a matrix into the fewest bit planes needed, sign first, as bytes indexed by ``[plane, group, row]``."""
    magnitude_bits = int(np.maximum(matrix, ~matrix).max()).bit_length()
    planes = (
        ((matrix >> bit) & 1).astype(np.uint8) for bit in range(magnitude_bits, -1, -1)
    )
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little").T for plane in planes]
    )


class SubsetSums(NamedTuple):
    """Subset sums for a batch of anchors, as ``tables[group, byte, anchor]``, with a ``bound`` on any sum's magnitude."""

    tables: np.ndarray
    bound: int

    @classmethod
    def of(cls, anchors: np.ndarray) -> "SubsetSums":
        """Build the lookup tables, doubling them for each dimension by appending the subsets that include it."""
        bound = int(np.abs(anchors.astype(object)).sum(axis=1).max())
        components = anchors.T.reshape(-1, DIMS_PER_GROUP, len(anchors)).astype(
            _smallest_int_dtype(bound)
        )
        tables = np.zeros_like(components[:, :1])
        for dimension in range(DIMS_PER_GROUP):
            tables = np.concatenate(
                (tables, tables + components[:, dimension, None]), axis=1
            )
        return cls(np.ascontiguousarray(tables), bound)

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Compute the inner product of every packed candidate with every anchor. Missing dimensions count as zero."""
        sign_plane, *magnitude_planes = planes
        scores = -self._selected_sums(sign_plane).astype(
            _smallest_int_dtype(self.bound << len(magnitude_planes))
        )
        for plane in magnitude_planes:
            scores <<= 1
            scores += self._selected_sums(plane)
        return scores

    def _selected_sums(self, plane: np.ndarray) -> np.ndarray:
        sums = self.tables[0].take(plane[0], axis=0)
        for table, subset_masks in zip(self.tables[1:], plane[1:]):
            sums += table.take(subset_masks, axis=0)
        return sums


def _smallest_int_dtype(bound: int) -> type:
    """Return the smallest supported integer dtype that holds ``bound``, since lookup cost scales with bytes copied."""
    for dtype in (np.int16, np.int32, np.int64):
        if bound <= np.iinfo(dtype).max:
            return dtype
    raise OverflowError(
        "These vectors' products may not fit 64 bits; normalise them or lower the scale"
    )
