"""KS and PSI drift statistics for groups that fit in one task. A grouped Arrow UDF sorts each feature's values once."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Proportion substituted for empty bins to avoid log(0).
EMPTY_BIN_PROPORTION = 0.0001

_RESULT_SCHEMA = (
    "feature string, step int, baseline_count bigint, current_count bigint, "
    "statistic double, edge_count int, psi double"
)


def compare_time_windows(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    time_col: Column,
    windows: Sequence[tuple[int, int]],
    min_values: int,
    bins: int,
) -> DataFrame:
    """Compare the finite values in each time window with all earlier ones, per group and feature.

    ``time_col`` must hold non-null integers. Window bounds are inclusive, and ``step`` is the zero-based window index.
    """
    window_bounds = np.array(windows, np.int64).reshape(-1, 2)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)
    feature_by_alias = {f"_value_{index}": name for index, name in enumerate(features)}

    def compare_group(group: pa.Table) -> pa.Table:
        times = group["_time"].to_numpy()
        records = [
            dict(zip(arrow_schema.names, (name, *comparison)))
            for alias, name in feature_by_alias.items()
            for comparison in _iter_comparisons(
                group[alias].to_numpy(), times, window_bounds, max(min_values, 1), bins
            )
        ]
        result = pa.Table.from_pylist(records, arrow_schema)
        for key in reversed(keys):
            result = result.add_column(0, key, pa.repeat(group[key][0], len(records)))
        return result

    value_columns = (
        F.expr(f"double(`{name}`) AS {alias}")
        for alias, name in feature_by_alias.items()
    )
    groups = df.select(*keys, time_col.alias("_time"), *value_columns).groupBy(*keys)
    return groups.applyInArrow(
        compare_group, StructType([*(df.schema[key] for key in keys), *result_schema])
    )


def _iter_comparisons(
    values: np.ndarray,
    times: np.ndarray,
    window_bounds: np.ndarray,
    min_values: int,
    bins: int,
) -> Iterator[tuple]:
    finite_indices = np.flatnonzero(np.isfinite(values))
    sorted_indices = finite_indices[values[finite_indices].argsort()]
    values = values[sorted_indices]
    times = times[sorted_indices]
    baseline_counts, cumulative_counts = (
        np.sort(times).searchsorted(window_bounds + (0, 1)).T
    )
    for step in np.flatnonzero(
        np.minimum(baseline_counts, cumulative_counts - baseline_counts) >= min_values
    ).tolist():
        start, end = window_bounds[step]
        baseline = values[times < start]
        current = values[(times >= start) & (times <= end)]
        edges = _distinct_bin_edges(baseline, bins)
        yield step, len(baseline), len(current), _ks_statistic(baseline, current), len(
            edges
        ), _population_stability_index(baseline, current, edges)


def _ks_statistic(baseline: np.ndarray, current: np.ndarray) -> float:
    """Compute the KS statistic of two sorted samples. Their ECDFs differ most at or just below a ``current`` value."""
    n, m = len(baseline), len(current)
    scaled_ranks = np.arange(m) * n
    d_plus = baseline.searchsorted(current) * m - scaled_ranks
    d_minus = scaled_ranks + n - baseline.searchsorted(current, "right") * m
    return float(max(d_plus.max(), d_minus.max())) / (n * m)


def _distinct_bin_edges(sorted_values: np.ndarray, bins: int) -> np.ndarray:
    indices, remainders = np.divmod(
        np.arange(bins + 1) * (len(sorted_values) - 1), bins
    )
    lower = sorted_values[indices]
    upper = sorted_values[indices + (remainders > 0)]
    return np.unique(lower + (upper - lower) * (remainders / bins))


def _population_stability_index(
    baseline: np.ndarray, current: np.ndarray, edges: np.ndarray
) -> float:
    if len(edges) < 3:
        return 0.0
    expected = _bin_proportions(baseline, edges)
    actual = _bin_proportions(current, edges)
    return float(((actual - expected) * np.log(actual / expected)).sum())


def _bin_proportions(sorted_values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the proportion of values per bin. Bins are left-closed, and the last also includes its upper edge."""
    cumulative_counts = sorted_values.searchsorted(edges)
    cumulative_counts[-1] = sorted_values.searchsorted(edges[-1], "right")
    counts = cumulative_counts[1:] - cumulative_counts[:-1]
    return np.where(counts, counts / len(sorted_values), EMPTY_BIN_PROPORTION)
