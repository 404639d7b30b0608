"""Short-term drift detection: the z-score of a ticker's recent mean against the preceding baseline window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.functions.numeric import bin_number, exact_mean, sample_stddev
from tapemill.operators.keyed import melt
from tapemill.operators.lookups import get_latest_rows

# Monitored features, keyed by the suffix used in their output columns.
MONITORED_FEATURES = {"return": "daily_return", "rsi": "rsi_14"}


@dataclass(frozen=True)
class ZScoreWindows:
    """Baseline and current window sizes, in rows, and the inclusive z-score threshold for drift."""

    baseline_rows: int = 30
    current_rows: int = 7
    threshold: float = 2.0

    @property
    def rows(self) -> int:
        """Number of rows a ticker needs for one drift check."""
        return self.baseline_rows + self.current_rows


def compute_latest_zscores(
    serving_df: DataFrame, windows: ZScoreWindows = ZScoreWindows()
) -> DataFrame:
    """Compute drift z-scores on each ticker's latest rows, with the underlying statistics and a confidence label."""
    aggregates = [F.expr("count(*) AS row_count")]
    is_current = f"age <= {windows.current_rows}"
    for suffix, name in MONITORED_FEATURES.items():
        baseline_expr = f"IF({is_current}, NULL, {name})"
        current_expr = f"IF({is_current}, {name}, NULL)"
        aggregates += [
            exact_mean(baseline_expr).alias(f"baseline_mean_{suffix}"),
            sample_stddev(baseline_expr).alias(f"baseline_std_{suffix}"),
            exact_mean(current_expr).alias(f"current_mean_{suffix}"),
        ]
    ticker_stats = (
        get_latest_rows(serving_df, windows.rows)
        .groupBy("ticker")
        .agg(*aggregates)
        .filter(f"row_count = {windows.rows}")
    )
    confidence = "CASE WHEN z_score > 3 THEN 'high' WHEN z_score > 2 THEN 'medium' ELSE 'low' END AS confidence"
    return ticker_stats.selectExpr(
        "* EXCEPT (row_count)", *_drift_status_exprs(windows), confidence
    )


def compute_zscore_history(
    serving_df: DataFrame, windows: ZScoreWindows = ZScoreWindows()
) -> DataFrame:
    """Compute rolling z-scores and drift status as of every date with enough history."""
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    baseline_window = by_date.rowsBetween(1 - windows.rows, -windows.current_rows)
    current_window = by_date.rowsBetween(1 - windows.current_rows, 0)
    rolling_stats = {"row_no": F.row_number().over(by_date)}
    for suffix, name in MONITORED_FEATURES.items():
        rolling_stats[f"baseline_mean_{suffix}"] = F.avg(name).over(baseline_window)
        rolling_stats[f"baseline_std_{suffix}"] = F.stddev_samp(name).over(
            baseline_window
        )
        rolling_stats[f"current_mean_{suffix}"] = F.avg(name).over(current_window)
    # Z-scores are scale-invariant, so scale to whole numbers: doubles sum them exactly and are cheaper than decimals.
    scaled = serving_df.selectExpr(
        *DAILY_KEY,
        *(
            f"rint(double({name}) * 1e6) AS {name}"
            for name in MONITORED_FEATURES.values()
        ),
    )
    daily_stats = scaled.withColumns(rolling_stats).filter(
        F.col("row_no") >= windows.rows
    )
    return daily_stats.selectExpr(*DAILY_KEY, *_drift_status_exprs(windows))


def get_window_values(
    serving_df: DataFrame, windows: ZScoreWindows = ZScoreWindows(), bins: int = 30
) -> DataFrame:
    """Return the values used by :func:`compute_latest_zscores`, numbered by date, in bins shared by both windows."""
    decimal_rows = _select_latest_windows(serving_df, windows).withColumns(
        {
            name: F.col(name).cast("decimal(10,6)")
            for name in MONITORED_FEATURES.values()
        }
    )
    values = melt(
        decimal_rows,
        [*DAILY_KEY, "side"],
        list(MONITORED_FEATURES.values()),
        "feature",
        "feature_value",
    ).dropna()
    feature_window = Window.partitionBy("ticker", "feature")
    min_value = F.min("feature_value").over(feature_window)
    max_value = F.max("feature_value").over(feature_window)
    return values.select(
        "ticker",
        "feature",
        "trade_date",
        "side",
        F.row_number()
        .over(Window.partitionBy("ticker", "feature", "side").orderBy("trade_date"))
        .alias("row_no"),
        "feature_value",
        bin_number(F.col("feature_value"), min_value, max_value, F.lit(bins)).alias(
            "bin_no"
        ),
    )


def _select_latest_windows(serving_df: DataFrame, windows: ZScoreWindows) -> DataFrame:
    """Select the latest rows of tickers with enough history, labelled 'baseline' or 'current' in ``side``."""
    latest_rows = get_latest_rows(
        serving_df.select(*DAILY_KEY, *MONITORED_FEATURES.values()), windows.rows
    )
    return (
        latest_rows.withColumn("rows", F.max("age").over(Window.partitionBy("ticker")))
        .filter(F.col("rows") == windows.rows)
        .withColumn(
            "side",
            F.when(F.col("age") <= windows.current_rows, "current").otherwise(
                "baseline"
            ),
        )
    )


def _drift_status_exprs(windows: ZScoreWindows) -> list[str]:
    """Build SQL expressions for each feature's z-score (0 if undefined), the maximum z-score and the drift status."""
    mean_shifts = {
        suffix: f"abs(current_mean_{suffix} - baseline_mean_{suffix})"
        for suffix in MONITORED_FEATURES
    }
    return [
        *(
            f"coalesce(try_divide({shift}, baseline_std_{suffix}), 0) AS z_{suffix}"
            for suffix, shift in mean_shifts.items()
        ),
        f"greatest({', '.join(f'z_{suffix}' for suffix in MONITORED_FEATURES)}) AS z_score",
        f"IF(z_score >= double('{windows.threshold}'), 'detected', 'normal') AS drift_status",
    ]
