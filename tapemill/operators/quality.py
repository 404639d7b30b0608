"""Data quality checks on daily bars. Checks report violations and never drop rows.

Unless stated otherwise, the input has one row per ticker and day, so the size of each per-ticker
window partition is bounded by the date range.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.columns import BAR_VALUES, DAILY_KEY, PRICES
from tapemill.functions.numeric import finite_or_null, ratio_to_hundredths
from tapemill.functions.rules import (
    PRICE_RULES,
    RANGE_RULES,
    any_violation_sql,
    count_rule_violations,
)
from tapemill.operators.bars import is_complete
from tapemill.operators.keyed import melt
from tapemill.operators.layouts import add_missing_columns
from tapemill.operators.lookups import get_latest_rows
from tapemill.settings import QualityPolicy

MAX_GAP_DAYS = 5
OUTLIER_FACTOR = 3.0

# Penalties deducted from a quality score of 100. Null and outlier penalties are each capped, while
# price and range violations incur fixed penalties. A score must exceed MIN_PASSING_SCORE to pass.
MAX_CELL_PENALTY = 20
PRICE_PENALTY = 30
RANGE_PENALTY = 20
MIN_PASSING_SCORE = 80

# Requirements for releasing a feature dataset.
RELEASE_COLUMNS = ("ticker", "trade_date", "close_price", "sma_20", "rsi_14")
RELEASE_MIN_ROWS = 1_000

_RANGE_COUNT_COLUMNS = (*RANGE_RULES, "gap_count")


def _by_date() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _full_history_window() -> WindowSpec:
    return _by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_gap_days(bars: DataFrame) -> DataFrame:
    return bars.withColumn(
        "gap_days", F.datediff("trade_date", F.lag("trade_date").over(_by_date()))
    )


def _range_count_aggregates() -> list[Column]:
    return count_rule_violations(
        {**RANGE_RULES, "gap_count": f"gap_days > {MAX_GAP_DAYS}"}
    )


def _all_zero(*count_columns: str) -> Column:
    return F.expr(f"{' + '.join(count_columns)} = 0")


def _quartiles(value: str, history: WindowSpec) -> Column:
    return F.expr(f"percentile({value}, array(0.25, 0.75))").over(history)


def _iqr_bounds(quartiles: str, factor: float) -> tuple[str, str]:
    margin = f"{float(factor)}D * ({quartiles}[1] - {quartiles}[0])"
    return f"{quartiles}[0] - {margin}", f"{quartiles}[1] + {margin}"


def _melt_bar_values(
    bars: DataFrame, measure_fn: Callable[[str, WindowSpec], Column]
) -> DataFrame:
    """Compute a ``measure`` for each OHLCV column, then unpivot to one row per bar and column."""
    history = _full_history_window()
    with_measures = bars.withColumns(
        {f"{name}_measure": measure_fn(name, history) for name in BAR_VALUES}
    )
    stack_args = ", ".join(
        f"'{name}', double({name}), {name}_measure" for name in BAR_VALUES
    )
    return with_measures.selectExpr(
        *DAILY_KEY,
        f"stack({len(BAR_VALUES)}, {stack_args}) AS (column_name, cell_value, measure)",
    )


def count_price_violations(bars: DataFrame) -> DataFrame:
    """Count violations of each price rule per ticker. Input missing a price column is always invalid."""
    has_prices = set(PRICES) <= set(bars.columns)
    return (
        add_missing_columns(bars, dict.fromkeys(PRICES, "double"))
        .groupBy("ticker")
        .agg(F.count("*").alias("bar_count"), *count_rule_violations(PRICE_RULES))
        .withColumn("is_valid", _all_zero(*PRICE_RULES) & F.lit(has_prices))
    )


def count_range_violations(
    bars: DataFrame, min_bars: int = QualityPolicy.min_daily_bars
) -> DataFrame:
    """Count range violations and date gaps in each ticker's complete bars, keeping tickers with no complete bars."""
    masked_bars = bars.select(
        "ticker",
        F.when(is_complete(), F.struct("trade_date", *BAR_VALUES)).alias("bar"),
    )
    return (
        _with_gap_days(masked_bars.select("ticker", "bar.*"))
        .groupBy("ticker")
        .agg(F.count("trade_date").alias("bar_count"), *_range_count_aggregates())
        .withColumns(
            {
                "is_valid": _all_zero(*_RANGE_COUNT_COLUMNS),
                "short_history": F.col("bar_count") < min_bars,
            }
        )
    )


def find_date_gaps(bars: DataFrame, max_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Find consecutive bars more than ``max_days`` apart. The default allows for a long weekend."""
    gaps = _with_gap_days(bars).filter(F.col("gap_days") > max_days)
    return gaps.selectExpr(
        "ticker",
        "date_sub(trade_date, gap_days) AS previous_date",
        "trade_date AS next_date",
        "gap_days",
    )


def find_iqr_outliers(bars: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find OHLCV values more than ``factor`` interquartile ranges outside their ticker's exact quartiles."""
    lower, upper = _iqr_bounds("measure", factor)
    with_bounds = _melt_bar_values(bars, _quartiles).selectExpr(
        "*", f"{lower} AS lower_fence", f"{upper} AS upper_fence"
    )
    return with_bounds.drop("measure").filter(
        "cell_value < lower_fence OR cell_value > upper_fence"
    )


def find_zscore_outliers(
    bars: DataFrame, threshold: float = OUTLIER_FACTOR
) -> DataFrame:
    """Find OHLCV values more than ``threshold`` standard deviations from their ticker's mean."""

    def abs_zscore(name: str, history: WindowSpec) -> Column:
        return F.try_divide(
            F.abs(F.col(name) - F.avg(name).over(history)),
            F.stddev_samp(name).over(history),
        )

    return (
        _melt_bar_values(bars, abs_zscore)
        .withColumnRenamed("measure", "z_score")
        .filter(F.col("z_score") > threshold)
    )


def profile_bars(bars: DataFrame) -> DataFrame:
    """Run all checks in one pass, returning each ticker's counts and a ``quality_score`` from 0 to 100.

    ``null_counts`` has an entry per non-key input column, and ``outlier_counts`` has one per OHLCV
    column. Null and outlier penalties are normalised by row count, not cell count.
    """
    value_columns = [name for name in bars.columns if name not in DAILY_KEY]
    history = _full_history_window()
    # Compare decimal prices in whole cents so that quartile arithmetic in doubles is exact.
    dtypes = dict(bars.dtypes)
    value_exprs = {
        name: f"double({name} * 100)" if "decimal" in dtypes[name] else name
        for name in BAR_VALUES
    }

    def outlier_count_sql(name: str) -> str:
        lower, upper = _iqr_bounds(f"{name}_quartiles", OUTLIER_FACTOR)
        return (
            f"count_if({value_exprs[name]} < {lower} OR {value_exprs[name]} > {upper})"
        )

    null_counts = ", ".join(
        f"'{name}', count_if(`{name}` IS NULL)" for name in value_columns
    )
    outlier_counts = ", ".join(
        f"'{name}', {outlier_count_sql(name)}" for name in BAR_VALUES
    )
    # Scale the score by the row count so that only the final division can introduce rounding error.
    scaled_score = f"""(100 - IF(ohlc_valid, 0, {PRICE_PENALTY}) - IF(ranges_valid, 0, {RANGE_PENALTY})) * total_rows
                 - least({MAX_CELL_PENALTY} * total_rows, 100 * null_cells)
                 - least({MAX_CELL_PENALTY} * total_rows, 100 * outlier_cells)"""
    return (
        _with_gap_days(bars)
        .withColumns(
            {
                f"{name}_quartiles": _quartiles(value_exprs[name], history)
                for name in BAR_VALUES
            }
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("total_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.expr(f"map({null_counts}) AS null_counts"),
            F.expr(f"map({outlier_counts}) AS outlier_counts"),
            *count_rule_violations(PRICE_RULES),
            *_range_count_aggregates(),
        )
        .withColumns(
            {
                "null_cells": F.expr(
                    "aggregate(map_values(null_counts), 0L, (total, n) -> total + n)"
                ),
                "outlier_cells": F.expr(
                    "aggregate(map_values(outlier_counts), 0L, (total, n) -> total + n)"
                ),
                "ohlc_valid": _all_zero(*PRICE_RULES),
                "ranges_valid": _all_zero(*_RANGE_COUNT_COLUMNS),
            }
        )
        .withColumn("quality_score", F.expr(f"({scaled_score}) / total_rows"))
    )


def profile_columns(bars: DataFrame) -> DataFrame:
    """Return the null and outlier counts from :func:`profile_bars` as one row per ticker and OHLCV column."""
    exploded = profile_bars(bars).selectExpr(
        "*", "explode(outlier_counts) AS (column_name, outlier_count)"
    )
    return exploded.selectExpr(
        "ticker",
        "column_name",
        "null_counts[column_name] AS null_count",
        "outlier_count",
    )


def build_cleaning_warnings(
    bars: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return a ``(ticker, warning, occurrences)`` row for each check that a ticker's cleaned bars fail."""
    profiles = profile_bars(bars.select(*DAILY_KEY, *BAR_VALUES)).selectExpr(
        "*",
        *(f"outlier_counts['{name}'] AS {name}_outliers" for name in BAR_VALUES),
        f"IF(total_rows < {policy.min_daily_bars}, 1L, 0L) AS short_history",
    )
    check_columns = [
        *(PRICE_RULES if policy.check_price_order else ()),
        *(f"{name}_outliers" for name in BAR_VALUES),
        *_RANGE_COUNT_COLUMNS,
        "short_history",
    ]
    return melt(profiles, ["ticker"], check_columns, "warning", "occurrences").filter(
        "occurrences > 0"
    )


def check_recent_quality(serving_df: DataFrame, row_count: int = 100) -> DataFrame:
    """Pass or fail each ticker on its latest serving rows. The null percentage covers all columns except the date."""
    cells_per_row = len(serving_df.columns) - 1
    return profile_bars(get_latest_rows(serving_df, row_count).drop("age")).selectExpr(
        "ticker",
        "total_rows AS rows_analyzed",
        "null_cells",
        f"100 * null_cells / ({cells_per_row} * total_rows) AS null_percentage",
        "outlier_cells",
        "ohlc_valid",
        "ranges_valid",
        "quality_score",
        f"IF(quality_score > {MIN_PASSING_SCORE}, 'pass', 'fail') AS verdict",
    )


def compute_completeness(df: DataFrame) -> DataFrame:
    """Compute the non-null percentage of each column in any table, and the mean across columns."""
    column_names = df.columns
    totals = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, column_names)).alias("filled"),
    )
    completeness = F.transform(
        "filled",
        lambda non_null_count: ratio_to_hundredths(
            non_null_count * 100, F.col("row_count")
        ),
    )
    completeness_sum = F.expr("aggregate(share, 0L, (total, n) -> total + n)")
    return (
        totals.filter("row_count > 0")
        .withColumns({"column_name": F.lit(column_names), "share": completeness})
        .select(
            "row_count",
            ratio_to_hundredths(completeness_sum, F.lit(100 * len(column_names))).alias(
                "overall"
            ),
            F.inline(F.arrays_zip("column_name", "filled", "share")),
        )
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            "CAST(share * 0.01 AS decimal(5,2)) AS complete_pct",
            "CAST(overall * 0.01 AS decimal(5,2)) AS overall_pct",
        )
    )


def check_release_readiness(dataset: DataFrame, today: date) -> DataFrame:
    """Check a feature dataset for required columns, enough rows, no future dates and valid prices; return one row."""
    has_required_columns = set(RELEASE_COLUMNS) <= set(dataset.columns)
    conformed = add_missing_columns(
        dataset, {"trade_date": "date", **dict.fromkeys(PRICES, "double")}
    )
    counts = conformed.withColumns({name: finite_or_null(name) for name in PRICES}).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("trade_date") > F.lit(today)).alias("future_rows"),
        *count_rule_violations({"ohlc_rows": any_violation_sql(PRICE_RULES)}),
    )
    has_enough_rows = F.col("row_count") > RELEASE_MIN_ROWS
    return counts.withColumn(
        "passed",
        F.lit(has_required_columns)
        & has_enough_rows
        & _all_zero("future_rows", "ohlc_rows"),
    )
