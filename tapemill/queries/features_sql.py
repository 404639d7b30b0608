"""Expected results of the indicator queries and feature pipelines, in DuckDB SQL."""

from tapemill.queries import drift_sql, ingest_sql, serving_sql
from tapemill.queries.common_sql import (
    OHLCV_COLUMNS,
    CLEAN_BARS,
    CURRENT_SNAPSHOT,
    complete,
    expand_template,
    convert_to_inr,
    ema_expr,
    with_indicators,
)

_INDICATOR_COLUMNS = (
    "daily_return",
    "sma_20",
    "sma_50",
    "rsi_14",
    "macd",
    "volatility",
)


def _daily_features(bars_sql: str) -> str:
    return f"""
    SELECT ticker, trade_date, {expand_template("#", OHLCV_COLUMNS)}, currency, {expand_template("#", _INDICATOR_COLUMNS)}
    FROM ({with_indicators(convert_to_inr(bars_sql), "ticker", "trade_date")}) WHERE {expand_template("# IS NOT NULL", _INDICATOR_COLUMNS, " AND ")}"""


def _select_close_indicators(columns: str) -> str:
    indicators_sql = with_indicators(CLEAN_BARS, "ticker", "trade_date")
    return f"SELECT ticker, trade_date, close_price, {columns} FROM ({indicators_sql})"


RETURNS_VOLATILITY = _select_close_indicators("daily_return, volatility")
SIMPLE_MOVING_AVERAGES = _select_close_indicators("sma_20, sma_50")
EMA_MACD = _select_close_indicators("ema_12, ema_26, macd")
RELATIVE_STRENGTH_INDEX = _select_close_indicators("rsi_14")

SMOOTH_CLOSE = f"""
WITH chart AS (
    SELECT ticker, trade_date, close_price FROM stock_features WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 60
), sized AS (
    SELECT *, least(20, greatest(3, count(*) OVER t // 4))::INT AS window_size
    FROM chart WINDOW t AS (PARTITION BY ticker) QUALIFY count(*) OVER t >= 3
)
SELECT *, avg(close_price) OVER (w ROWS window_size - 1 PRECEDING) AS sma_close,
       {ema_expr("close_price::DOUBLE", "2 / (window_size + 1)")} AS ema_close
FROM sized WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
"""

DAILY_FEATURES_BUILD = _daily_features(CLEAN_BARS)

DAILY_FEATURES_REFRESH = _daily_features(complete(ingest_sql.DAILY_FETCH_INCREMENTAL))

DAILY_FEATURES_NEXT_DAY = DAILY_FEATURES_REFRESH

DAILY_FEATURES_RESTATE = f"""
SELECT ticker, trade_date, restate_from, close_price, {expand_template("#", _INDICATOR_COLUMNS)}
FROM ({DAILY_FEATURES_BUILD}) JOIN (
    SELECT ticker, min(trade_date) AS restate_from FROM daily_bars
    WHERE fetched_at >= TIMESTAMPTZ '2025-12-29 00:00:00+00' GROUP BY ticker
) USING (ticker) WHERE trade_date >= restate_from
"""

DAILY_RUN_SUMMARY = f"""
SELECT count(*) AS total_tickers, count(*) FILTER (processed) AS processed_count,
       count(*) FILTER (NOT processed) AS failed_count,
       coalesce(string_agg(ticker, ',' ORDER BY ticker) FILTER (NOT processed), '') AS failed_tickers,
       (SELECT count(*) FROM ({DAILY_FEATURES_REFRESH})) AS feature_rows, processed_count > 0 AS success
FROM (
    SELECT ticker, ticker IN (SELECT ticker FROM ({ingest_sql.DAILY_FETCH_INCREMENTAL})) AS processed
    FROM ticker_config
)
"""

INTRADAY_FEATURES_BUILD = f"""
SELECT ticker, bar_interval, bar_ts, {expand_template("#", OHLCV_COLUMNS)},
       daily_return AS bar_return, sma_5, sma_20, rsi_14, volatility
FROM ({with_indicators(complete(ingest_sql.INTRADAY_FETCH_MERGE), "ticker, bar_interval", "bar_ts")})
WHERE daily_return + sma_5 + sma_20 + rsi_14 + volatility IS NOT NULL
"""

INTRADAY_FILES_REFRESH = f"""
WITH merged AS MATERIALIZED (
    SELECT ticker, bar_interval, bar_ts, {expand_template("#", OHLCV_COLUMNS)}, origin FROM (
        SELECT *, 'stored' AS origin FROM ({ingest_sql.INTRADAY_FILES_PARSE}) SEMI JOIN ticker_config USING (ticker)
        UNION ALL BY NAME SELECT *, 'fetched' AS origin FROM ({ingest_sql.LAST_SESSIONS})
    ) WHERE bar_ts IS NOT NULL AND ticker != '' AND bar_interval IN ('1m', '5m', '15m', '60m')
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, bar_ts ORDER BY origin, line_no DESC) = 1
)
FROM merged LEFT JOIN (
    SELECT ticker, bar_interval, bar_ts, daily_return AS bar_return, sma_5, sma_20, rsi_14, volatility
    FROM ({with_indicators(complete("FROM merged"), "ticker, bar_interval", "bar_ts")})
    WHERE daily_return + sma_5 + sma_20 + rsi_14 + volatility IS NOT NULL
) USING (ticker, bar_interval, bar_ts)
"""

ML_DATASET_EXPORT = f"""
SELECT * EXCLUDE (currency) FROM ({DAILY_FEATURES_BUILD})
WHERE ticker IN (SELECT ticker FROM ticker_config WHERE enabled)
  AND trade_date >= '2025-01-01' AND trade_date < '2025-12-01'
"""

FEATURE_DATASET_EXPORT = f"""
SELECT year(trade_date)::INT AS trade_year, ticker, count(*) AS row_count, count(DISTINCT trade_date) AS date_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       {expand_template("#(close_price) FILTER (isfinite(close_price)) AS #_close", ("min", "max"))}
FROM ({CURRENT_SNAPSHOT}) GROUP BY ALL
"""

NIGHTLY_RUN = f"""
WITH raw AS MATERIALIZED ({ingest_sql.DAILY_FETCH_INCREMENTAL}),
     built AS MATERIALIZED (
         SELECT *, 0 AS row_id, NULL::DOUBLE AS adj_close FROM ({_daily_features(complete("FROM raw"))})),
     judged AS MATERIALIZED ({serving_sql.with_violations("FROM built")})
SELECT 'raw_bars' AS measure_name, count(*) AS total FROM raw
UNION ALL SELECT 'clean_bars', count(*) FROM ({complete("FROM raw")})
UNION ALL SELECT 'feature_rows', count(*) FROM built
UNION ALL SELECT 'drift_warnings', count(*) FROM ({drift_sql.split_half_drift_query(convert_to_inr(complete("FROM raw")))})
    WHERE verdict != 'none'
UNION ALL SELECT 'rejected_rows', count(*) FROM judged WHERE violations != ''
UNION ALL SELECT 'serving_rows', count(*) FROM (
    SELECT ticker, trade_date FROM judged WHERE violations = '' UNION SELECT ticker, trade_date FROM stock_features)
UNION ALL SELECT 'alerts', count(*) FROM ({drift_sql.tests("FROM built")}) WHERE drifted
"""
