"""Exact window operations over groups of any size, including skewed keys.

A Spark window sorts each group in one task. That is fine for daily bars, where the calendar bounds
a ticker's rows, but one ticker may hold a third of all ticks, and a pooled feature holds every row.
Such groups are range-partitioned into segments at sampled boundaries. Each segment is windowed
independently, and a one-row summary per segment propagates results across the boundaries. Sampling
only affects load balancing: any boundaries give the same result.

Write the transformation once against :class:`OrderedGroups` and pass it to :func:`apply_over_groups`.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.workspace import materialize

SEGMENT_ROWS_SETTING = "spark.tapemill.segmentRows"
DEFAULT_SEGMENT_ROWS = 50_000

TASK_ROWS_SETTING = "spark.tapemill.taskRows"
DEFAULT_TASK_ROWS = 400_000

# At this many segments, segment size grows with the data, which bounds every broadcast in this module.
MAX_SEGMENTS = 32_768
_SAMPLES_PER_SEGMENT = 16

_SEGMENT_COLUMN = "_segment"

Transform = Callable[[DataFrame], DataFrame]
Aggregate = Callable[[Column | str], Column]
WindowTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


def segment_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the target number of rows per segment for a table with ``total_rows`` rows."""
    return max(
        int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))),
        total_rows // MAX_SEGMENTS,
    )


def spread(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``row_count`` rows, in multiples of the default parallelism.

    Spark would size partitions by compressed bytes, which is a poor estimate of the memory that chained sorts need.
    """
    if not keys:
        return df
    spark = df.sparkSession
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(math.ceil(num_tasks / parallelism) * parallelism, *keys)
        if num_tasks > 1
        else df.repartition(*keys)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, where each group fits in one task."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> Self:
        """Create groups of the same class from the given DataFrame."""
        return cls(df, keys, order_cols)

    def to_frame(self) -> DataFrame:
        """Return the underlying DataFrame, including any added columns."""
        return self.rows

    def then(self, transform: Transform) -> Self:
        """Apply ``transform`` to the rows, keeping the same grouping and ordering."""
        return replace(self, rows=transform(self.rows))

    def running_sums(self, **values: Column | str) -> Self:
        """Add the cumulative sum of each value within the group, including rows tied with the current row."""
        sums = {name: F.sum(value).over(self._window) for name, value in values.items()}
        return self.then(lambda df: df.withColumns(sums))

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group. The ordering must have no ties."""
        return self.running_sums(**{name: F.lit(1)})

    def totals(self, aggregate: Aggregate, **values: Column | str) -> Self:
        """Add an aggregate of each value over the whole group."""
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: aggregate(value).over(full_window) for name, value in values.items()
        }
        return self.then(lambda df: df.withColumns(totals))

    def carry_forward(self, name: str) -> Self:
        """Forward-fill nulls in a column with the last non-null value in the group."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self.then(
            lambda df: df.withColumn(
                name, F.last(name, ignorenulls=True).over(running_window)
            )
        )

    def looking_back(self, lookback: int, transform: WindowTransform) -> Self:
        """Apply ``transform(df, partition_columns)``, where each result depends on ``lookback`` preceding rows."""
        return self.then(lambda df: transform(df, self.keys))

    @cached_property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


@dataclass(frozen=True)
class SegmentedGroups(OrderedGroups):
    """:class:`OrderedGroups` operations for a bounded number of groups that are each too large for one task.

    Every operation scans its input twice, once to compute the summaries. Inputs that are expensive to recompute
    are materialized first.
    """

    segment_rows: int
    row_count: int
    is_costly: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> Self:
        """Materialize the DataFrame, sample segment boundaries, and assign each row to a segment."""
        df = materialize(df, "large-groups")
        row_count = df.count()
        segment_size = segment_rows(df.sparkSession, row_count)
        bounds_df = materialize(
            _compute_segment_bounds(df, keys, order_cols, segment_size), "cut-points"
        )
        segmented_df = _with_segment(
            df, bounds_df, keys, order_cols, most_cuts=2 * row_count // segment_size
        )
        return cls(segmented_df, keys, order_cols, segment_size, row_count)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SEGMENT_COLUMN)

    def then(self, transform: Transform) -> Self:
        return replace(self, rows=transform(self.rows), is_costly=True)

    def running_sums(self, **values: Column | str) -> Self:
        summaries = {f"_before_{name}": F.sum(value) for name, value in values.items()}
        per_segment = OrderedGroups.running_sums(
            self._with_earlier(F.sum, summaries), **values
        )
        sums = {
            name: F.expr(f"{name} + coalesce(_before_{name}, 0)") for name in values
        }
        return per_segment.then(lambda df: df.withColumns(sums).drop(*summaries))

    def totals(self, aggregate: Aggregate, **values: Column | str) -> Self:
        materialized = self._stored()
        totals_df = materialized.rows.groupBy(*self.keys).agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        return replace(
            materialized,
            rows=materialized.rows.join(
                F.broadcast(totals_df), list(self.keys), "left"
            ),
        )

    def carry_forward(self, name: str) -> Self:
        last_value = F.max_by(name, F.when(F.isnotnull(name), F.struct(*self.order)))
        seeded = self._with_earlier(
            lambda value: F.last(value, ignorenulls=True), {"_before": last_value}
        )
        per_segment = OrderedGroups.carry_forward(seeded, name)
        return per_segment.then(
            lambda df: df.withColumn(name, F.coalesce(name, "_before")).drop("_before")
        )

    def looking_back(self, lookback: int, transform: WindowTransform) -> Self:
        """Apply ``transform`` to equal-sized segments, each padded with copies of the preceding ``lookback`` rows."""
        segment_size = max(self.segment_rows, lookback)
        primary_segment = F.expr(f"(_place - 1) div {segment_size}")
        target_segments = F.sequence(
            primary_segment, F.expr(f"(_place - 1 + {lookback}) div {segment_size}")
        )
        padded = self.numbered("_place").then(
            lambda df: df.withColumn(_SEGMENT_COLUMN, F.explode(target_segments))
        )
        transformed = padded.then(
            lambda df: transform(self._by_segment(df), (*self.keys, _SEGMENT_COLUMN))
        )
        return transformed.then(
            lambda df: df.filter(F.col(_SEGMENT_COLUMN) == primary_segment).drop(
                "_place"
            )
        )

    @cached_property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SEGMENT_COLUMN).orderBy(*self.order)

    def _by_segment(self, df: DataFrame) -> DataFrame:
        return spread(df, [*self.keys, _SEGMENT_COLUMN], self.row_count)

    def _stored(self) -> Self:
        return (
            replace(self, rows=materialize(self.rows, "large-groups"), is_costly=False)
            if self.is_costly
            else self
        )

    def _with_earlier(self, aggregate: Aggregate, summaries: dict[str, Column]) -> Self:
        """Add columns that hold an ``aggregate`` over the summaries of the group's preceding segments."""
        materialized = self._stored()
        segment_keys = [*self.keys, _SEGMENT_COLUMN]
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SEGMENT_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs_df = (
            materialized.rows.groupBy(segment_keys)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .withColumns(
                {name: aggregate(name).over(preceding_window) for name in summaries}
            )
        )
        return replace(
            materialized,
            rows=self._by_segment(materialized.rows).join(
                F.broadcast(prefix_aggs_df), segment_keys, "left"
            ),
        )


class GroupSizeSplit(NamedTuple):
    """A DataFrame split by whether each group fits in one task. A part that is known to be empty is None."""

    small: DataFrame | None
    large: DataFrame | None

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], row_cost: int | None = None
    ) -> Self:
        """Split the groups by size, using a count that scans only the key columns.

        Fewer than ``MAX_SEGMENTS`` groups can be large, so their keys are broadcast and no large group is
        ever shuffled by its key alone. ``row_cost`` is each row's downstream cost, measured in narrow rows.
        If it is given, the small groups are repartitioned with :func:`spread` to bound the task size.
        """
        sizes_df = df.groupBy(*keys).count()
        total_rows, max_group_rows = sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        threshold = 2 * segment_rows(df.sparkSession, total_rows or 0)

        def repartition_small(small_df: DataFrame) -> DataFrame:
            return (
                small_df
                if row_cost is None
                else spread(small_df, keys, (total_rows or 0) * row_cost)
            )

        if (max_group_rows or 0) <= threshold:
            return cls(repartition_small(df), None)
        if max_group_rows == total_rows:
            return cls(None, df)
        large_keys_df = F.broadcast(
            materialize(
                sizes_df.filter(F.col("count") > threshold).select(*keys), "large-keys"
            )
        )
        small_df, large_df = (
            df.join(large_keys_df, list(keys), how).select(df.columns)
            for how in ("left_anti", "left_semi")
        )
        return cls(repartition_small(small_df), large_df)

    def apply(
        self, transform_small: Transform, transform_large: Transform
    ) -> DataFrame:
        """Apply the matching transform to each part and union the results."""
        results = (
            transform(df)
            for transform, df in zip((transform_small, transform_large), self)
            if df is not None
        )
        return reduce(DataFrame.unionByName, results)


def apply_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    transform: Callable[[OrderedGroups], OrderedGroups],
) -> DataFrame:
    """Apply a window ``transform`` to all groups. If no group is large, the plan uses standard Spark windows."""
    return GroupSizeSplit.split(df, keys, row_cost=1).apply(
        lambda small_df: transform(
            OrderedGroups(small_df, keys, order_cols)
        ).to_frame(),
        lambda large_df: transform(
            SegmentedGroups.of(large_df, keys, order_cols)
        ).to_frame(),
    )


def _compute_segment_bounds(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], segment_size: int
) -> DataFrame:
    """Sample a sorted array of boundaries for each group, about ``segment_size`` rows apart."""
    stride = min(_SAMPLES_PER_SEGMENT, segment_size)
    sort_keys = F.sort_array(F.collect_list(F.struct(*order_cols)))
    bounds = F.filter(sort_keys, lambda _, index: index % stride == stride - 1)
    return (
        df.sample(stride / segment_size, seed=0)
        .groupBy(*keys)
        .agg(bounds.alias("_cuts"))
    )


def _with_segment(
    df: DataFrame,
    bounds_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    most_cuts: int,
) -> DataFrame:
    """Add each row's segment ID: the number of boundaries at or before its sort key.

    The binary search is unrolled into projections, so it stays in generated code and never copies the
    array. Do not filter or inner-join on the segment ID: Catalyst would inline all the steps.
    """
    segmented_df = df.join(F.broadcast(bounds_df), list(keys), "left").withColumn(
        _SEGMENT_COLUMN, F.lit(0)
    )
    segment = F.col(_SEGMENT_COLUMN)
    sort_key = F.struct(*order_cols)
    for power in reversed(range(most_cuts.bit_length())):
        reached_bound = F.get("_cuts", segment + (2**power - 1)) <= sort_key
        segmented_df = segmented_df.withColumn(
            _SEGMENT_COLUMN, segment + F.when(reached_bound, 2**power).otherwise(0)
        )
    return segmented_df.drop("_cuts")


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    max_broadcast: int = MAX_SEGMENTS,
) -> DataFrame:
    """Join each row to its group's single row in ``stats_df``, where ``size_col`` holds the group's row count.

    With at most ``max_broadcast`` groups, all stats are broadcast. Otherwise only skewed groups, those with more than
    ``1 / max_broadcast`` of the rows, are broadcast. At most ``max_broadcast`` qualify, and the rest shuffle evenly.
    """
    keys = list(keys)
    stats_df = materialize(stats_df, "group-facts")
    group_count, row_count = stats_df.agg(F.count("*"), F.sum(size_col)).first()
    if group_count <= max_broadcast:
        return df.join(F.broadcast(stats_df), keys)
    skewed_stats_df = F.broadcast(
        stats_df.filter(F.col(size_col) > row_count / max_broadcast)
    )
    return df.join(skewed_stats_df, keys).unionByName(
        df.join(skewed_stats_df, keys, "left_anti").join(stats_df, keys)
    )
