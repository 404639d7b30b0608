"""Compare recent values with a presorted baseline, for drift monitoring after every batch.

A profile is one row per ticker with a sorted array of each feature's finite values. The KS statistic and PSI then
need only binary searches, so the baseline is never shuffled or sorted again. A ticker with too many baseline or
recent rows for a profile falls back to the general comparison, which distributes it across many tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.numeric import count_matching_prefix, finite_or_null
from tapemill.operators.distributions import PSI_BINS, compare_distributions
from tapemill.operators.samples import EMPTY_BIN_PROPORTION
from tapemill.workspace import materialize

MAX_PROFILE_ROWS = 16_000


class SortedBaseline(NamedTuple):
    """A baseline's rows, its profiles bucketed by ticker, the bucket count, and the tickers too large to profile."""

    rows: DataFrame
    profiles: DataFrame
    buckets: int
    oversized: DataFrame


def oversized_tickers(rows: DataFrame) -> DataFrame:
    """Return the tickers too large to profile. A null ticker is always included, as it never matches in an equi-join."""
    counts_df = rows.groupBy("ticker").count()
    return counts_df.filter(
        (F.col("count") > MAX_PROFILE_ROWS) | F.isnull("ticker")
    ).select("ticker")


def build_profiles(
    rows: DataFrame,
    features: Sequence[str],
    oversized_df: DataFrame | None,
    num_buckets: int,
) -> DataFrame:
    """Build a profile per ticker not in ``oversized_df``, partitioned to match a table with ``num_buckets`` buckets."""
    eligible_df = (
        rows
        if oversized_df is None
        else _join_on_ticker(rows, oversized_df, "left_anti")
    )
    sorted_arrays = (
        F.sort_array(F.collect_list(finite_or_null(name))).alias(name)
        for name in features
    )
    return (
        eligible_df.repartition(num_buckets, "ticker")
        .groupBy("ticker")
        .agg(*sorted_arrays)
    )


def compare_with_sorted_baseline(
    baseline: SortedBaseline,
    samples_df: DataFrame,
    features: Sequence[str],
    min_values: int,
) -> DataFrame:
    """Compute per-ticker :func:`compare_distributions` results. The baseline sample must be ``baseline.rows``."""
    recent_df = samples_df.filter("NOT is_baseline")
    oversized_df = materialize(
        baseline.oversized.union(oversized_tickers(recent_df)), "oversized-tickers"
    )
    all_within_limit = oversized_df.isEmpty()
    recent_profiles_df = build_profiles(
        recent_df,
        features,
        None if all_within_limit else oversized_df,
        baseline.buckets,
    )
    comparison_df = _compare_profiles(
        baseline.profiles, recent_profiles_df, features, min_values
    )
    if all_within_limit:
        return comparison_df
    fallback_df = _join_on_ticker(samples_df, oversized_df, "left_semi")
    return comparison_df.unionByName(
        compare_distributions(fallback_df, ["ticker"], features, min_values)
    )


def _join_on_ticker(rows: DataFrame, tickers: DataFrame, how: str) -> DataFrame:
    return rows.join(tickers.toDF("listed"), F.expr("ticker <=> listed"), how)


def _compare_profiles(
    baseline: DataFrame, recent: DataFrame, features: Sequence[str], min_values: int
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', baseline.`{name}`, recent.`{name}`" for name in features
    )
    joined_df = baseline.alias("baseline").join(
        recent.alias("recent").hint("shuffle_hash"), "ticker"
    )
    long_df = joined_df.selectExpr(
        "ticker", f"stack({len(features)}, {stack_args}) AS (feature, before, after)"
    )
    before = F.col("before")
    after = F.col("after")
    edges = F.col("edges")
    psi_terms = F.zip_with(
        _bin_proportions(before, edges),
        _bin_proportions(after, edges),
        lambda b, a: (a - b) * F.ln(a / b),
    )
    return (
        long_df.filter(F.least(F.size(before), F.size(after)) >= max(min_values, 1))
        .withColumn("edges", _distinct_bin_edges(before))
        .select(
            "ticker",
            "feature",
            F.size(before).cast("long").alias("baseline_count"),
            F.size(after).cast("long").alias("current_count"),
            _ks_statistic(before, after).alias("statistic"),
            F.size(edges).alias("edge_count"),
            F.when(F.size(edges) < 3, 0.0)
            .otherwise(F.aggregate(psi_terms, F.lit(0.0), F.try_add))
            .alias("psi"),
        )
    )


def _count_below(values: Column, bound: Column) -> Column:
    return count_matching_prefix(values, lambda value: value < bound, MAX_PROFILE_ROWS)


def _count_at_or_below(values: Column, bound: Column) -> Column:
    return count_matching_prefix(values, lambda value: value <= bound, MAX_PROFILE_ROWS)


def _ks_statistic(before: Column, after: Column) -> Column:
    """Compute the two-sample KS statistic. The empirical CDFs differ most either at or just before a recent value."""
    n = F.size(before).cast("double")
    m = F.size(after).cast("double")

    def scaled_cdf_distance(value: Column, index: Column) -> Column:
        return F.greatest(
            _count_below(before, value) * m - index * n,
            (index + 1) * n - _count_at_or_below(before, value) * m,
        )

    return F.array_max(F.transform(after, scaled_cdf_distance)) / (n * m)


def _distinct_bin_edges(values: Column) -> Column:
    def quantile(edge_index: Column) -> Column:
        scaled_position = edge_index * (F.size(values) - 1)
        lower, upper = (
            values[round_func(scaled_position / PSI_BINS).cast("int")]
            for round_func in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (scaled_position % PSI_BINS / PSI_BINS) + 0.0

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.lit(PSI_BINS)), quantile)
    )


def _bin_proportions(values: Column, edges: Column) -> Column:
    """Compute the proportion of values per bin. Bins include their lower edge; the last also includes its upper edge."""

    def proportion(upper: Column, index: Column) -> Column:
        end = F.when(
            index == F.size(edges) - 2, _count_at_or_below(values, upper)
        ).otherwise(_count_below(values, upper))
        return F.coalesce(
            F.nullifzero(end - _count_below(values, edges[index])) / F.size(values),
            F.lit(EMPTY_BIN_PROPORTION),
        )

    return F.transform(F.slice(edges, 2, PSI_BINS), proportion)
