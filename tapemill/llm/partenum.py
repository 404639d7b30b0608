"""PartEnum signatures (Arasu, Ganti and Kaushik 2006) for set-similarity joins with no false negatives.

Sets are grouped into bands by size. Within a band, the Jaccard threshold bounds the Hamming distance between two
similar sets. The element domain is split into more partitions than half that bound, and each partition into cells. A
signature hashes a set's elements in one subset of a partition's cells, and all subsets of a fixed size are enumerated.
The differing elements can change only a bounded number of signatures, so a known number are guaranteed to match.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np

from tapemill.llm.arrays import splitmix64

CELLS = 3
SUBSET_CELLS = 2
SLACK = 1.3
"""Multiplier on the minimum partition count. Similar sets then share many signatures, so frequent ones can be skipped."""

BAND_SHIFT = 58
BANDS = 32


class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``.

    Band ``b`` covers the pairs whose smaller set has more than ``2 ** (b - 1)`` and at most ``2 ** b`` elements.
    """

    def __init__(self, percent: int) -> None:
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be a percentage above 0")
        self.percent = percent
        self._subsets = np.array(list(combinations(range(CELLS), SUBSET_CELLS)))
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def guaranteed(self, band: int) -> int:
        """Return the minimum number of signatures that two similar sets share in the smaller set's band."""
        return self._partitions(band) * len(self._subsets) - self._spoiled(
            band, self._band_differences(band)
        )

    def signatures(self, elements: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the signatures of a set of sorted, uniform 64-bit hashes for each band in which it could have a match.

        Each signature is a positive long with its band in the high bits. Only as many as the guarantee requires are
        returned, ordered by descending element count: this ranking is consistent across sets, and signatures that
        cover more elements are more selective.
        """
        size = len(elements)
        if not size:
            return
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), elements.cumsum()))
        min_match_size = -(-size * self.percent // 100)
        for band in range(
            (min_match_size - 1).bit_length(), (size - 1).bit_length() + 1
        ):
            cell_starts, cells, salts = self._layout(band)
            bounds = np.append(elements.searchsorted(cell_starts), size)
            boundary_sums = prefix_sums[bounds]
            n_signatures = self._spoiled(
                band, self._differences(size, band)
            ) + self.guaranteed(band)
            top_idx = (
                (bounds[:-1] - bounds[1:])[cells]
                .sum(axis=0)
                .argsort(kind="stable")[:n_signatures]
            )
            hashes = splitmix64(
                ((boundary_sums[1:] - boundary_sums[:-1])[cells].sum(axis=0) + salts)[
                    top_idx
                ]
            )
            yield (hashes >> (64 - BAND_SHIFT)).view(np.int64) | (band << BAND_SHIFT)

    def _band_differences(self, band: int) -> int:
        return (1 << band) * (100 - self.percent) // self.percent

    def _differences(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance between a set of this size and a similar set, for pairs in this band."""
        if size <= 1 << band:
            return size * (100 - self.percent) // self.percent
        return (size + (1 << band)) * (100 - self.percent) // (100 + self.percent)

    def _partitions(self, band: int) -> int:
        diffs_to_invalidate_partition = CELLS - SUBSET_CELLS + 1
        return ceil(
            SLACK * (self._band_differences(band) + 1) / diffs_to_invalidate_partition
        )

    def _spoiled(self, band: int, n_diffs: int) -> int:
        """Return the maximum number of signatures that ``n_diffs`` differences can change (worst case: evenly spread)."""
        n_partitions = self._partitions(band)
        diffs_per_partition, remainder = divmod(n_diffs, n_partitions)
        n_unchanged, n_unchanged_with_extra = (
            comb(max(CELLS - diffs, 0), SUBSET_CELLS)
            for diffs in (diffs_per_partition, diffs_per_partition + 1)
        )
        return (
            n_partitions * len(self._subsets)
            - (n_partitions - remainder) * n_unchanged
            - remainder * n_unchanged_with_extra
        )

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the band's cell lower bounds, cell indices (one column per signature) and per-signature salts."""
        if band not in self._layouts:
            n_cells = self._partitions(band) * CELLS
            cells = (
                np.arange(0, n_cells, CELLS)[:, None, None] + self._subsets
            ).reshape(-1, SUBSET_CELLS)
            cell_starts = np.arange(n_cells, dtype=np.uint64) * np.uint64(
                (1 << 64) // n_cells
            )
            self._layouts[band] = (
                cell_starts,
                cells.T.copy(),
                splitmix64(np.arange(1, len(cells) + 1, dtype=np.uint64)),
            )
        return self._layouts[band]
