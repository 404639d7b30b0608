"""Lightweight drift detection based on the relative change in a column's mean and standard deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.columns import BAR_VALUES
from tapemill.functions.numeric import is_finite, relative_change, sample_stddev
from tapemill.operators.keyed import melt

MOMENT_THRESHOLD = 0.1
MIN_BARS_TO_SPLIT = 100


def compute_moment_drift(
    samples_df: DataFrame, columns: Sequence[str], threshold: float = MOMENT_THRESHOLD
) -> DataFrame:
    """Compute the relative change in each column's mean and standard deviation for tickers in both samples.

    The verdict is 'missing' if there are no current values, otherwise 'mean' or 'stddev' for the first change above
    the threshold, otherwise 'none'. Columns with no baseline values are omitted.
    """
    long_df = melt(
        samples_df, ["ticker", "is_baseline"], columns, "column_name", "value"
    )
    is_baseline = F.col("is_baseline")
    value = F.when(is_finite("value"), F.col("value"))
    moments_df = (
        long_df.withColumns(
            {"before": F.when(is_baseline, value), "after": F.when(~is_baseline, value)}
        )
        .groupBy("ticker", "column_name")
        .agg(
            F.avg("before").alias("ref_mean"),
            F.avg("after").alias("cur_mean"),
            sample_stddev("before").alias("ref_std"),
            sample_stddev("after").alias("cur_std"),
            F.bool_or(~is_baseline).alias("has_current_rows"),
        )
        .filter("has_current_rows AND ref_mean IS NOT NULL")
    )
    verdict = (
        F.when(F.isnull("cur_mean"), "missing")
        .when(F.col("mean_drift") > threshold, "mean")
        .when(F.col("std_drift") > threshold, "stddev")
        .otherwise("none")
    )
    return moments_df.select(
        "ticker",
        "column_name",
        "ref_mean",
        "cur_mean",
        relative_change(F.col("ref_mean"), F.col("cur_mean")).alias("mean_drift"),
        relative_change(F.col("ref_std"), F.col("cur_std")).alias("std_drift"),
    ).withColumn("verdict", verdict)


def split_half_drift(
    bars: DataFrame,
    min_bars: int = MIN_BARS_TO_SPLIT,
    threshold: float = MOMENT_THRESHOLD,
) -> DataFrame:
    """Run :func:`compute_moment_drift` on each ticker's older and newer half of bars. The newer gets any extra bar."""
    date_window = Window.partitionBy("ticker").orderBy("trade_date")
    bar_count = F.count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_df = bars.withColumns(
        {"bar_count": bar_count, "row_no": F.row_number().over(date_window)}
    )
    samples_df = numbered_df.filter(F.col("bar_count") >= min_bars).selectExpr(
        "ticker",
        "row_no * 2 <= bar_count AS is_baseline",
        *(f"double({name}) AS {name}" for name in BAR_VALUES),
    )
    return compute_moment_drift(samples_df, BAR_VALUES, threshold)
