"""Exact two-sample comparison per group: Kolmogorov-Smirnov (KS) statistic and population stability index (PSI).

Both are computed from a single sort of each group's values. A group that fits in one task can be processed as arrays
(see ``samples``). Larger groups are never collected into one task: they are range-partitioned by value, with a
cumulative count for each sample. The same call therefore scales from one ticker's history to the whole market's.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.numeric import is_finite
from tapemill.operators.groups import GroupSizeSplit, SegmentedGroups, OrderedGroups
from tapemill.operators.keyed import melt
from tapemill.operators.samples import EMPTY_BIN_PROPORTION, compare_time_windows

PSI_BINS = 10

# Above this many end dates, use block summaries of the history instead of one pass per date.
_MAX_PASSES = 120

_EPOCH = date(1970, 1, 1)


def melt_finite_values(
    rows: DataFrame, keep: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the feature columns into ``(feature, value)`` rows, keeping only finite values."""
    doubles_df = rows.selectExpr(
        *keep, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return melt(doubles_df, keep, features, "feature", "value").filter(
        is_finite("value")
    )


def compare_distributions(
    samples_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    min_values: int,
    bins: int = PSI_BINS,
) -> DataFrame:
    """Compare the baseline (``is_baseline``) and current samples for each group of ``keys`` and each feature.

    Groups with at least ``min_values`` finite values in both samples produce one row, with both counts and:

    - ``statistic``: the maximum distance between the two empirical CDFs.
    - ``psi``: the population stability index over the baseline's quantile bins. Bin edges are deduplicated,
      leaving ``edge_count``; with fewer than three, the PSI is 0. A current value outside the baseline's
      range is not assigned to a bin but still counts towards the current sample size.
    """
    sample_index = F.expr("IF(is_baseline, 0, 1)")
    return GroupSizeSplit.split(samples_df, keys, row_cost=1).apply(
        lambda df: compare_time_windows(
            df, keys, features, sample_index, [(1, 1)], min_values, bins
        ).drop("step"),
        lambda df: _compare(
            _melt_large_groups(df, keys, features, "is_baseline"), min_values, bins
        ),
    )


def compute_psi_history(
    dataset: DataFrame,
    features: Sequence[str],
    end_dates: Sequence[date],
    lookback_days: int,
    min_values: int,
    bins: int = PSI_BINS,
) -> DataFrame:
    """Compute each ticker's PSI at each ``end_date``, comparing the lookback window with all earlier rows.

    The baselines overlap almost entirely, so rows are not duplicated per date: a ticker's values are sorted once,
    and both samples for each date are selected from them. With very many dates, or a ticker too large for one task,
    each date instead uses its lookback rows and a block summary of its baseline. The summary preserves the bin edges
    and counts of n rows in about sqrt(n) rows.
    """
    keys, ends = ["ticker"], sorted(set(end_dates))
    has_many_dates = len(ends) > _MAX_PASSES
    end_date = F.get(F.lit(ends).cast("array<date>"), "step").alias("end_date")

    def compare_steps(groups: OrderedGroups) -> DataFrame:
        samples_df = _build_samples_by_step(
            _build_blocks_by_step(groups, ends, lookback_days), groups.keys, bins
        )
        return _compare(
            groups.of(samples_df, ["step", *groups.keys], groups.order),
            min_values,
            bins,
        )

    def compare_small_groups(df: DataFrame) -> DataFrame:
        if has_many_dates:
            return compare_steps(_melt_small_groups(df, keys, features, "trade_date"))
        windows = [
            ((end - _EPOCH).days - lookback_days, (end - _EPOCH).days) for end in ends
        ]
        return compare_time_windows(
            df,
            keys,
            features,
            F.datediff("trade_date", F.lit(_EPOCH)),
            windows,
            min_values,
            bins,
        )

    row_cost = len(features) * math.isqrt(len(ends)) if has_many_dates else 1
    split = GroupSizeSplit.split(dataset.dropna(subset="trade_date"), keys, row_cost)
    history_df = split.apply(
        compare_small_groups,
        lambda df: compare_steps(_melt_large_groups(df, keys, features, "trade_date")),
    )
    return history_df.select(end_date, "*").drop("step", "statistic")


def _build_blocks_by_step(
    values: OrderedGroups, end_dates: Sequence[date], lookback_days: int
) -> DataFrame:
    """Split the sorted values into blocks and add a row per block and ``step`` with its baseline count (``filled``).

    ``step`` indexes ``end_dates`` and is null on the original value rows. A value is in the current sample from step
    ``enters`` until step ``joins``, when it moves to the baseline. Equal values share a block.
    """
    ranked_df = (
        values.totals(F.sum, total="weight").running_sums(rank="weight").to_frame()
    )
    block_window = Window.partitionBy(*values.keys, "block").orderBy("joins")
    return (
        ranked_df.withColumn("block", F.expr("(rank - 1) div ceil(sqrt(total) / 4)"))
        .withColumn("enters", _count_ends_before(F.col("trade_date"), end_dates))
        .withColumn(
            "joins",
            _count_ends_before(F.date_add("trade_date", lookback_days + 1), end_dates),
        )
        .withColumns(
            {
                "filled": F.sum("weight").over(block_window),
                "until": F.lead("joins", 1, len(end_dates)).over(block_window),
            }
        )
        .withColumn(
            "step",
            F.explode(
                F.array_prepend(_step_range("joins", "until"), F.lit(None).cast("int"))
            ),
        )
    )


def _build_samples_by_step(
    blocks: DataFrame, keys: Sequence[str], bins: int
) -> DataFrame:
    """Build each step's weighted samples. A block with no value next to an edge is in one bin and becomes one row."""
    is_value_row = F.isnull("step")
    running_window = Window.partitionBy(
        *keys, "step", F.when(is_value_row, F.col("block"))
    ).orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    edge_spacing = F.greatest(F.sum("filled").over(full_window) - 1, F.lit(1))
    next_edge_distance = edge_spacing - F.pmod(
        (F.sum("filled").over(running_window) - F.col("filled") - 1) * bins,
        edge_spacing,
    )
    is_single_bin = F.col("is_plain")
    expanded_steps = F.filter("edge_steps", lambda step: step >= F.col("joins"))
    steps = F.when(is_single_bin, F.array("step")).when(
        is_value_row, F.concat(expanded_steps, _step_range("enters", "joins"))
    )
    return (
        blocks.withColumn(
            "is_plain",
            ~is_value_row & (next_edge_distance >= (F.col("filled") + 1) * bins),
        )
        .withColumn("edge_step", F.when(~is_single_bin, F.col("step")))
        .withColumn(
            "edge_steps",
            F.collect_list("edge_step").over(
                Window.partitionBy(*keys, "block", is_single_bin)
            ),
        )
        .withColumn("step", F.explode(steps))
        .selectExpr(
            "step",
            *keys,
            "value",
            "IF(is_plain, filled, weight) AS weight",
            "step >= joins AS is_baseline",
        )
    )


def _step_range(first: str, stop: str) -> Column:
    return F.expr(f"IF({first} < {stop}, sequence({first}, {stop} - 1), array())")


def _count_ends_before(
    day: Column, end_dates: Sequence[date], offset: int = 0
) -> Column:
    """Count the sorted ``end_dates`` that fall before ``day``, using binary search."""
    if not end_dates:
        return F.lit(offset)
    mid = len(end_dates) // 2
    upper_count = _count_ends_before(day, end_dates[mid + 1 :], offset + mid + 1)
    return F.when(day > end_dates[mid], upper_count).otherwise(
        _count_ends_before(day, end_dates[:mid], offset)
    )


def _compare(values: OrderedGroups, min_values: int, bins: int) -> DataFrame:
    baseline_weight = F.expr("IF(is_baseline, weight, 0)")
    current_weight = F.expr("IF(is_baseline, 0, weight)")
    ranked = (
        values.totals(
            F.sum, baseline_count=baseline_weight, current_count=current_weight
        )
        .running_sums(baseline_upto=baseline_weight, current_upto=current_weight)
        .then(
            lambda rows: rows.withColumns(
                {"in_baseline": baseline_weight, "in_current": current_weight}
            )
        )
    )
    return _compute_stats_from_ranks(ranked, min_values, bins)


def _melt_small_groups(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label_col: str
) -> OrderedGroups:
    """Unpivot the features of small groups, keeping ``label_col`` and giving each value a ``weight`` of 1."""
    values = melt_finite_values(df, [*keys, label_col], features)
    return OrderedGroups(
        values.withColumn("weight", F.lit(1)), [*keys, "feature"], ["value"]
    )


def _melt_large_groups(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label_col: str
) -> OrderedGroups:
    """Unpivot the features of large groups. Equal values cannot span segments, so duplicates become a weighted row."""
    values = melt_finite_values(df, [*keys, label_col], features)
    weighted_df = values.groupBy(values.columns).agg(F.count("*").alias("weight"))
    return SegmentedGroups.of(weighted_df, [*keys, "feature"], ["value"])


def _weight_sum_aggregates() -> list[Column]:
    return [
        F.expr("sum(in_baseline) AS in_baseline"),
        F.expr("sum(in_current) AS in_current"),
    ]


def _compute_stats_from_ranks(
    ranked: OrderedGroups, min_values: int, bins: int
) -> DataFrame:
    """Compute the KS statistic and PSI from each sample's row weights, cumulative counts and total count."""
    group_cols = [*ranked.keys, "baseline_count", "current_count"]
    testable = ranked.then(
        lambda rows: rows.filter(
            f"least(baseline_count, current_count) >= {max(min_values, 1)}"
        )
    )
    runs = testable.then(lambda rows: _merge_runs(rows, group_cols, bins))
    bin_index_sql = " + ".join(
        f"int(edge_{k} <= value AND edge_{k} < edge_{bins})" for k in range(bins)
    )
    bin_count_sql = " + ".join(f"int(edge_{k} < edge_{k + 1})" for k in range(bins))
    per_bin_df = (
        _with_bin_edges(runs, bins)
        .withColumn(
            "bin",
            F.expr(
                f"IF(value >= edge_0 AND value <= edge_{bins}, {bin_index_sql}, NULL)"
            ),
        )
        .groupBy(*group_cols, "bin")
        .agg(
            *_weight_sum_aggregates(),
            F.expr("max(gap) AS gap"),
            F.expr(f"max(1 + {bin_count_sql}) AS edge_count"),
        )
    )
    baseline_share = (
        f"IF(in_baseline = 0, {EMPTY_BIN_PROPORTION}D, in_baseline / baseline_count)"
    )
    current_share = (
        f"IF(in_current = 0, {EMPTY_BIN_PROPORTION}D, in_current / current_count)"
    )
    psi_term = (
        f"({current_share} - {baseline_share}) * ln({current_share} / {baseline_share})"
    )
    return per_bin_df.groupBy(group_cols).agg(
        F.expr("max(gap) / (double(baseline_count) * current_count) AS statistic"),
        F.expr("max(edge_count) AS edge_count"),
        F.expr(f"sum(IF(bin IS NULL OR edge_count < 3, 0D, {psi_term})) AS psi"),
    )


def _merge_runs(
    ranked_df: DataFrame, group_cols: Sequence[str], bins: int
) -> DataFrame:
    """Merge each run of values that no bin edge can separate into one row, keeping the run's maximum CDF gap.

    Rank alone determines which edges precede a value, unless an edge falls between the two surrounding baseline
    values, or the value is at or above the baseline maximum. Only those values remain separate rows.
    """
    last_edge = f"floor(try_divide((baseline_upto - 1) * {bins}, baseline_count - 1))"
    is_mergeable = f"(run + 1) * (baseline_count - 1) >= baseline_upto * {bins} AND baseline_upto < baseline_count"
    runs_df = ranked_df.withColumn("run", F.expr(last_edge)).withColumn(
        "exception", F.expr(f"IF({is_mergeable}, NULL, value)")
    )
    return runs_df.groupBy(*group_cols, "run", "exception").agg(
        *_weight_sum_aggregates(),
        F.expr("min(value) AS value"),
        F.expr("min(baseline_upto) AS baseline_upto"),
        F.expr(
            "max(abs(double(baseline_upto) * current_count - double(current_upto) * baseline_count)) AS gap"
        ),
    )


def _with_bin_edges(ranked: OrderedGroups, bins: int) -> DataFrame:
    """Add the baseline's linearly interpolated quantiles as columns ``edge_0`` to ``edge_<bins>``."""
    positions = {k: f"{k} * (baseline_count - 1)" for k in range(bins + 1)}
    lower = {
        f"below_{k}": F.expr(f"IF(baseline_upto * {bins} > {pos}, value, NULL)")
        for k, pos in positions.items()
    }
    upper = {
        f"above_{k}": F.expr(f"IF((baseline_upto - 1) * {bins} >= {pos}, value, NULL)")
        for k, pos in positions.items()
    }
    edges = [
        f"below_{k} + (above_{k} - below_{k}) * ({pos} % {bins} / {bins}) AS edge_{k}"
        for k, pos in positions.items()
    ]
    return ranked.totals(F.min, **lower, **upper).to_frame().selectExpr("*", *edges)
