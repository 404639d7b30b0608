"""DuckDB SQL for the expected final results of the batch and streaming tick queries."""

from tapemill.queries import (
    drift_sql,
    features_sql,
    ingest_sql,
    retraining_sql,
    serving_sql,
)
from tapemill.queries.common_sql import (
    CURRENT_SNAPSHOT,
    FINITE_PRICES,
    NOW,
    complete,
    ema_expr,
    with_indicators,
)

VALID_TICKS = "SELECT DISTINCT * FROM price_ticks WHERE isfinite(price)"

TICK_EMA_SERIES = f"""
SELECT *, {ema_expr("price", "2 / 21")} AS ema_20
FROM ({VALID_TICKS}) WINDOW w AS (PARTITION BY ticker ORDER BY ts, tick_id)
"""

STREAM_TICK_BUFFER = f"""
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY ts, tick_id)::INT AS slot_no, tick_id, ts, price
FROM (FROM ({VALID_TICKS}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, tick_id DESC) <= 100)
"""

STREAM_LAST_PRICE = f"""
SELECT ticker, ts AS last_ts, price AS last_price, lag(price) OVER w AS previous_price,
       price - previous_price AS price_change
FROM ({VALID_TICKS}) WINDOW w AS (PARTITION BY ticker ORDER BY ts, tick_id) QUALIFY lead(tick_id) OVER w IS NULL
"""

STREAM_TICK_BARS = f"""
SELECT ticker, to_timestamp(floor(epoch(ts) / 300) * 300) AS bar_start,
       first(price ORDER BY ts, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, tick_id) AS close_price, count(*) AS tick_count
FROM ({VALID_TICKS}) GROUP BY ALL
"""

STREAM_INTRADAY_FEATURES = features_sql.INTRADAY_FEATURES_BUILD

STREAM_VENDOR_INTRADAY = f"""
WITH known AS (
    SELECT ticker, bar_interval, bar_ts, {FINITE_PRICES}, volume, polled_at
    FROM ({ingest_sql.TIMESTAMPED_ARRIVALS}) SEMI JOIN ticker_config USING (ticker)
    JOIN (SELECT {NOW} - to_days(unnest(range(9))::INT) AS polled_at) ON fetched_at <= polled_at
    WHERE bar_ts IS NOT NULL AND ticker != '' AND bar_interval IN ('1m', '5m', '15m', '60m')
    QUALIFY row_number() OVER (PARTITION BY polled_at, ticker, bar_interval, bar_ts ORDER BY arrival_id DESC) = 1
), replies AS (
    FROM known QUALIFY dense_rank() OVER (PARTITION BY polled_at, ticker, bar_interval ORDER BY bar_ts::DATE DESC) <= 5
), stored AS MATERIALIZED (
    SELECT * EXCLUDE (polled_at), min(polled_at) OVER bar AS first_polled_at, polled_at AS last_polled_at
    FROM replies WINDOW bar AS (PARTITION BY ticker, bar_interval, bar_ts) QUALIFY polled_at = max(polled_at) OVER bar
)
FROM stored LEFT JOIN (
    SELECT ticker, bar_interval, bar_ts, daily_return AS bar_return, sma_5, sma_20, rsi_14, volatility
    FROM ({with_indicators(complete("FROM stored"), "ticker, bar_interval", "bar_ts")})
    WHERE daily_return + sma_5 + sma_20 + rsi_14 + volatility IS NOT NULL
) USING (ticker, bar_interval, bar_ts)
"""

STREAM_MODEL_HEALTH = """
SELECT ticker, to_timestamp((floor(epoch(detected_at) / 21600) + ahead) * 21600) AS check_at, count(*) AS alert_count,
       count(*) FILTER (severity = 'CRITICAL') AS critical_count, max(detected_at) AS latest_detected_at
FROM (SELECT *, unnest([1, 2, 3, 4]) AS ahead FROM model_health_alerts WHERE detected_at IS NOT NULL) GROUP BY ALL
"""

STREAM_SYNC_DRIFT_MONITOR = f"""
SELECT ticker, serving_rows, last_date, last_close, coalesce(drifted_count, 0) AS drifted_count, severity
FROM (
    SELECT ticker, count(*) AS serving_rows, max(trade_date) AS last_date,
           last(close_price ORDER BY trade_date) AS last_close
    FROM ({serving_sql.SERVING_SYNC}) GROUP BY ticker
) LEFT JOIN ({drift_sql.TICKER_DRIFT_SUMMARY}) USING (ticker)
"""


def _drifted_tickers_after_batch(start: str, end: str) -> str:
    streamed_sql = f"{CURRENT_SNAPSHOT} AND trade_date < '{end}'"
    valid_batch_sql = f"FROM ({serving_sql.with_violations(streamed_sql)}) WHERE violations = '' AND trade_date >= '{start}'"
    return f"FROM ({drift_sql.drifted_tickers(streamed_sql)}) WHERE EXISTS ({valid_batch_sql})"


_DRIFTED_BY_HOUR = {
    0: _drifted_tickers_after_batch("-infinity", "2025-12-24"),
    3: _drifted_tickers_after_batch("2025-12-24", "2025-12-31"),
    6: _drifted_tickers_after_batch("2025-12-31", "infinity"),
}

STREAM_SYNC_RETRAINING = f"""
SELECT * EXCLUDE (drifted_count) FROM ({retraining_sql.successive_decisions(_DRIFTED_BY_HOUR)})
"""
