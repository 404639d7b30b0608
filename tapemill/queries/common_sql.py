"""DuckDB SQL fragments shared by the reference queries.

The SQL favours clarity over performance and evaluates recurrences step by step. It shares no code with
the Spark implementation.
"""

from collections.abc import Iterable

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
MONITORED_FEATURES = (
    "sma_20",
    "sma_50",
    "rsi_14",
    "macd",
    "volatility",
    "daily_return",
)

NOW = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def hours_since(timestamp: str) -> str:
    """Return SQL for the fractional hours from ``timestamp`` to ``NOW``."""
    return f"((epoch_us({NOW}) - epoch_us({timestamp})) / 3600000000)"


def ema_expr(value: str, alpha: str) -> str:
    """Return SQL for the exponential moving average over window ``w``, seeded with its first non-null value."""
    values = f"list({value}) FILTER ({value} IS NOT NULL) OVER w"
    return f"list_reduce({values}, lambda y, x: (1 - {alpha}) * y + {alpha} * x)"


def with_indicators(bars: str, partition_by: str, order_by: str) -> str:
    """Return SQL that adds all indicators used by the daily and intraday jobs to the bars."""
    sma_columns = expand_template(
        "IF(row_no >= #, avg(close_price) OVER (w ROWS # - 1 PRECEDING), NULL) AS sma_#",
        ("5", "20", "50"),
    )
    return f"""
    SELECT *, ema_12 - ema_26 AS macd, IF(row_no > 14, 100 * gains / nullif(gains + losses, 0), NULL) AS rsi_14
    FROM (
        SELECT *, {sma_columns},
               IF(count(daily_return) OVER (w ROWS 19 PRECEDING) = 20,
                  stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING), NULL) AS volatility,
               {ema_expr("close_price", "2 / 13")} AS ema_12,
               {ema_expr("close_price", "2 / 27")} AS ema_26,
               {ema_expr("(abs(change) + change) / 2", "1 / 14")} AS gains,
               {ema_expr("(abs(change) - change) / 2", "1 / 14")} AS losses
        FROM (
            SELECT *, row_number() OVER w AS row_no, close_price - lag(close_price) OVER w AS change,
                   close_price / nullif(lag(close_price) OVER w, 0) - 1 AS daily_return
            FROM ({bars}) WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by})
        ) WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by})
    )"""


def convert_to_inr(bars: str) -> str:
    """Return SQL that converts prices to INR where a rate is available and adds ``currency`` and ``fx_rate``."""
    return f"""
    SELECT * EXCLUDE (rate, in_dollars, fx_rate) REPLACE ({expand_template("# * coalesce(fx_rate, 1) AS #", PRICE_COLUMNS)}),
           IF(in_dollars AND fx_rate IS NULL, 'USD', 'INR') AS currency, fx_rate
    FROM (
        SELECT bars.*, rate, right(ticker, 3) NOT IN ('.NS', '.BO') AS in_dollars,
               IF(in_dollars, coalesce(rate, arg_min(rate, trade_date) OVER (PARTITION BY ticker)), NULL) AS fx_rate
        FROM ({bars}) AS bars
        ASOF LEFT JOIN (FROM fx_rates WHERE isfinite(rate)) AS rates ON trade_date >= rate_date
    )"""


def complete(bars: str) -> str:
    """Return SQL that selects bars with no null OHLCV values."""
    return f"SELECT * FROM ({bars}) WHERE {expand_template('# IS NOT NULL', OHLCV_COLUMNS, ' AND ')}"


def latest_serving_rows(limit: int) -> str:
    """Return SQL for the latest ``limit`` serving rows per ticker, ranked by ``age`` (1 is the most recent)."""
    return f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS age FROM stock_features
    ) WHERE age <= {limit}"""


FINITE_PRICES = expand_template("IF(isfinite(#), #, NULL) AS #", PRICE_COLUMNS)

MERGED_BARS = f"""
SELECT ticker, trade_date, {FINITE_PRICES}, volume FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY arrival_id DESC) = 1
"""

CLEAN_BARS = complete(MERGED_BARS)

CURRENT_SNAPSHOT = "SELECT * FROM feature_snapshots WHERE snapshot_name = 'current'"
BASELINE_SNAPSHOT = "SELECT * FROM feature_snapshots WHERE snapshot_name = 'baseline'"

INVALID_OHLC_CONDITION = """high_price < low_price OR high_price < open_price OR high_price < close_price
                OR low_price > open_price OR low_price > close_price"""
