"""Compute p-values for the two-sided, two-sample Kolmogorov-Smirnov test.

Spark aggregates each pair of samples to a KS statistic and two sample sizes; only those are passed to Python.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of lattice points updated per vectorized step, across all tests in a batch.
_POINTS_PER_STEP = 1 << 15
_MAX_LOG_PATHS = 650

# Beyond this many standard errors, the p-value underflows a double.
_UNDERFLOW_THRESHOLD = 20


def ks_p_value(
    statistic: Column | str, first_size: Column | str, second_size: Column | str
) -> Column:
    """Return the exact KS p-value for any sample sizes.

    The cost is proportional to the number of lattice points in the diagonal band defined by the statistic.
    """

    @F.arrow_udf(DoubleType())
    def ks_p_value(
        statistics: pa.Array, first_sizes: pa.Array, second_sizes: pa.Array
    ) -> pa.Array:
        return pa.array(
            compute_p_values(
                statistics.to_numpy(), first_sizes.to_numpy(), second_sizes.to_numpy()
            )
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return ks_p_value.asNondeterministic()(statistic, first_size, second_size)


def compute_p_values(
    statistics: np.ndarray, first_sizes: np.ndarray, second_sizes: np.ndarray
) -> np.ndarray:
    """Compute p-values for multiple KS tests, batching those with similar sample sizes."""
    smaller, larger = np.sort([first_sizes, second_sizes], axis=0)
    scaled_statistics = statistics / np.sqrt(1 / larger + 1 / smaller)
    size_buckets = 64 * np.log2(larger).astype(int) + np.log2(smaller).astype(int)
    needs_computation = (scaled_statistics > 0) & (
        scaled_statistics < _UNDERFLOW_THRESHOLD
    )
    p_values = np.where(scaled_statistics > 0, 0.0, 1.0)
    for size_bucket in np.unique(size_buckets[needs_computation]):
        test_indices = np.flatnonzero(needs_computation & (size_buckets == size_bucket))
        batch_size = max(_POINTS_PER_STEP // larger[test_indices].max(), 1)
        for batch in np.split(
            test_indices, range(batch_size, len(test_indices), batch_size)
        ):
            p_values[batch] = _fraction_of_paths_outside_band(
                statistics[batch], larger[batch], smaller[batch]
            )
    return p_values.clip(0.0, 1.0)


def _fraction_of_paths_outside_band(
    statistics: np.ndarray, larger: np.ndarray, smaller: np.ndarray
) -> np.ndarray:
    """Return the fraction of sample interleavings whose empirical CDFs differ by at least the KS statistic.

    An interleaving is a lattice path (Hodges, 1958) through ``i`` values of the larger sample and ``j`` of the
    smaller. The number of paths that reach a point after leaving the band is a cumulative sum over ``i`` of the
    previous row, so the loop iterates over the smaller sample and vectorizes each row. The larger sample is processed
    in strips to bound memory and keep path count ratios within the range of a double. Storing fractions instead of
    counts prevents overflow, and avoiding subtraction preserves the precision of very small values.
    """
    n, m = larger[:, None], smaller[:, None]
    half_width = np.rint(statistics[:, None] * n * m).astype(np.int64)
    prev_column = (np.arange(smaller.max() + 1) * n >= half_width).astype(float)
    p_values, start = np.ones(len(statistics)), 1
    while start <= larger.max():
        i, rows = _next_strip(start, n, m, half_width)
        scaled_i = i * m
        fractions = np.ones((len(statistics), len(i)))
        ends_in_strip = (start <= larger) & (larger <= i[-1])
        for j in rows:
            path_ratios = np.cumprod((i + j) / i)
            is_outside_band = (scaled_i >= j * n + half_width) | (
                scaled_i <= j * n - half_width
            )
            fractions[is_outside_band] = 1.0
            fractions = (
                prev_column[:, j, None]
                + np.cumsum(fractions * (path_ratios * j / (i + j)), axis=1)
            ) / path_ratios
            fractions[is_outside_band] = 1.0
            prev_column[:, j] = fractions[:, -1]
            completed_tests = np.flatnonzero(ends_in_strip & (smaller == j))
            p_values[completed_tests] = fractions[
                completed_tests, larger[completed_tests] - start
            ]
        start += len(i)
    return p_values


def _next_strip(
    start: int, n: np.ndarray, m: np.ndarray, half_width: np.ndarray
) -> tuple[np.ndarray, range]:
    """Return the column indices of the strip beginning at ``start`` and the rows that may intersect the band."""
    strip_width = min(max(_POINTS_PER_STEP // len(n), 1), n.max() + 1 - start)
    while True:
        end = start + strip_width
        max_row = min(m.max(), (((end - 1) * m + half_width) // n).max())
        log_paths = (
            math.lgamma(end + max_row)
            - math.lgamma(end)
            - math.lgamma(start + max_row)
            + math.lgamma(start)
        )
        if log_paths < _MAX_LOG_PATHS:
            return np.arange(start, end), range(
                max(((start * m - half_width) // n).min(), 0), max_row + 1
            )
        strip_width //= 2
