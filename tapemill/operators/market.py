"""Daily, per-ticker and market-wide aggregations of the serving table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.grading import map_label
from tapemill.functions.numeric import bin_number, exact_mean, sample_stddev
from tapemill.operators.keyed import melt
from tapemill.operators.lookups import latest_per_ticker, get_training_data

HISTOGRAM_BINS = {"daily_return": 30, "rsi_14": 20}

# Wide enough to hold every decimal column in the serving table without losing precision.
_COMMON_DECIMAL_TYPE = "decimal(16,6)"


def daily_summary(served: DataFrame) -> DataFrame:
    """Compute the ticker count, mean and standard deviation of returns, and maximum volume per trade date."""
    return served.groupBy("trade_date").agg(
        F.count("*").alias("ticker_count"),
        exact_mean("daily_return").alias("avg_return"),
        sample_stddev("daily_return").alias("market_volatility"),
        F.max("volume").alias("max_volume"),
    )


def compute_ticker_stats(
    served: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Compute return, risk and volume statistics per ticker over a date range.

    The Sharpe ratio is the mean daily return divided by its standard deviation, with no annualisation or risk-free rate.
    """
    first_close = "min_by(close_price, trade_date)"
    last_close = "max_by(close_price, trade_date)"
    price_change = F.expr(
        f"try_divide(double({last_close} - {first_close}) * 100, double({first_close}))"
    )
    stats_df = (
        get_training_data(served, start, end)
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS total_days"),
            exact_mean("daily_return").alias("avg_return"),
            sample_stddev("daily_return").alias("std_return"),
            exact_mean("rsi_14").alias("avg_rsi"),
            F.expr(
                "sum(CAST(volume AS decimal(20,0))) DIV nullifzero(count(volume)) AS avg_volume"
            ),
            price_change.alias("price_change_pct"),
        )
    )
    return stats_df.selectExpr(
        "*", "coalesce(try_divide(avg_return, std_return), 0) AS sharpe_ratio"
    )


def compute_market_overview(served: DataFrame) -> DataFrame:
    """Return one row with the table's counts and date range, and the mean of each ticker's latest return and RSI."""
    per_ticker_df = served.groupBy("ticker").agg(
        F.count("*").alias("rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("daily_return", "trade_date").alias("daily_return"),
        F.max_by("rsi_14", "trade_date").alias("rsi_14"),
    )
    return per_ticker_df.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count("*").alias("ticker_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (F.count("*") > 0).alias("has_data"),
        exact_mean("daily_return").alias("avg_return"),
        exact_mean("rsi_14").alias("avg_rsi"),
    )


def compute_histograms(
    df: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each feature from its minimum to its maximum, including empty bins."""
    decimal_df = df.select(*(F.col(name).cast(_COMMON_DECIMAL_TYPE) for name in bins))
    long_df = melt(decimal_df, [], list(bins), "feature", "value").dropna()
    ranges_df = (
        long_df.groupBy("feature")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn(
            "bins",
            F.when(F.expr("low < high"), map_label("feature", bins)).otherwise(1),
        )
    )
    # Safe to broadcast: there is one range per feature, regardless of table size.
    binned_df = long_df.join(F.broadcast(ranges_df), "feature").select(
        *ranges_df.columns,
        bin_number(*map(F.col, ("value", "low", "high", "bins"))).alias("bin_no"),
        "value",
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), "bins"))
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*all_bins_df.columns)
        .agg(F.count("value").alias("value_count"))
        .selectExpr(
            "feature",
            "bin_no",
            "double(low * bins + (bin_no - 1) * (high - low)) / bins AS bin_low",
            "double(low * bins + bin_no * (high - low)) / bins AS bin_high",
            "value_count",
        )
    )


def compute_latest_and_historic_histograms(served: DataFrame) -> DataFrame:
    """Compute return and RSI histograms for two populations: each ticker's latest row, and the full history."""
    latest_df = compute_histograms(latest_per_ticker(served)).selectExpr(
        "'latest' AS population", "*"
    )
    return latest_df.unionByName(
        compute_histograms(served).selectExpr("'history' AS population", "*")
    )
