"""DuckDB reference SQL that computes the expected results of the serving queries."""

from tapemill.queries.common_sql import (
    CURRENT_SNAPSHOT,
    INVALID_OHLC_CONDITION,
    NOW,
    PRICE_COLUMNS,
    expand_template,
    latest_serving_rows,
)

_QUOTE_COLUMNS = "ticker, trade_date, close_price, daily_return, rsi_14"

_DECIMAL_PRECISIONS = {
    **dict.fromkeys((*PRICE_COLUMNS, "sma_20", "sma_50", "adj_close"), "12, 2"),
    "daily_return": "10, 6",
    "rsi_14": "6, 2",
    "macd": "12, 4",
    "volatility": "10, 6",
}


def with_violations(source_sql: str) -> str:
    """Build SQL that casts feature rows to the serving table's types and adds a ``violations`` column."""
    casts = ", ".join(
        f"try_cast(IF(abs({name}) < 1e-7, 0, {name})::VARCHAR AS DECIMAL({precision_scale})) AS {name}"
        for name, precision_scale in _DECIMAL_PRECISIONS.items()
    )
    overflow = expand_template(
        "# IS NULL AND given.#::VARCHAR NOT LIKE '%nan'",
        (*_DECIMAL_PRECISIONS, "volume"),
        " OR ",
    )
    return f"""
    SELECT * EXCLUDE (given), concat_ws(',',
               IF(length(ticker) > 20, 'ticker_length', NULL), IF({overflow}, 'overflow', NULL),
               IF({INVALID_OHLC_CONDITION}, 'valid_ohlc', NULL), IF(rsi_14 NOT BETWEEN 0 AND 100, 'valid_rsi', NULL),
               IF(volume < 0, 'positive_volume', NULL)) AS violations
    FROM (
        SELECT row_id, ticker, trade_date, {casts}, try_cast(trunc(volume) AS BIGINT) AS volume, given
        FROM ({source_sql}) AS given
    )"""


SERVING_SYNC = f"""
WITH incoming AS (
    SELECT * EXCLUDE (row_id, violations) FROM ({with_violations(CURRENT_SNAPSHOT)}) WHERE violations = ''
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY row_id DESC) = 1
)
SELECT * FROM stock_features ANTI JOIN incoming USING (ticker, trade_date)
UNION ALL BY NAME
SELECT incoming.*, IF(old.ticker IS NULL, {NOW}, old.created_at) AS created_at, {NOW} AS updated_at
FROM incoming LEFT JOIN stock_features AS old ON (old.ticker, old.trade_date) = (incoming.ticker, incoming.trade_date)
"""

SERVING_SYNC_DRY_RUN = f"""
SELECT count(*) AS total_records, count(*) FILTER (violations = '') AS success_count,
       count(*) FILTER (violations != '') AS error_count,
       count(DISTINCT (ticker, trade_date)) FILTER (violations = '' AND known IS NULL) AS insert_count,
       count(DISTINCT (ticker, trade_date)) FILTER (violations = '' AND known) AS update_count,
       success_count - insert_count - update_count AS superseded_count,
       ceil(total_records / 1000)::BIGINT AS batch_count
FROM ({with_violations(CURRENT_SNAPSHOT)})
LEFT JOIN (SELECT ticker, trade_date, true AS known FROM stock_features) USING (ticker, trade_date)
"""

SYNC_REJECTS = f"SELECT row_id, ticker, trade_date, violations FROM ({with_violations(CURRENT_SNAPSHOT)}) WHERE violations != ''"

SERVING_DATABASE_MIRROR = """
SELECT ticker, count(*) AS row_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(close_price) AS close_count, sum(close_price)::DECIMAL(22, 2) AS close_sum
FROM stock_features GROUP BY ticker
"""

TRAINING_DATA_RANGE = "SELECT * FROM stock_features WHERE trade_date BETWEEN '2024-07-01' AND '2025-10-31'"

TRAILING_TRAINING_DATA = """
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)::INT AS row_no
FROM stock_features WHERE trade_date >= '2025-10-03'
"""

CHANGED_SINCE = "SELECT * FROM stock_features WHERE updated_at > TIMESTAMPTZ '2025-12-31 00:00:00+00'"

TICKER_SERIES = """
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)::INT AS row_no
FROM stock_features WHERE trade_date >= '2024-06-03' QUALIFY row_no <= 100
"""

RECENT_BARS = f"""
SELECT ticker, trade_date, {expand_template("#", PRICE_COLUMNS)}, volume, rsi_14, daily_return,
       row_number() OVER (PARTITION BY ticker ORDER BY trade_date)::INT AS row_no
FROM ({latest_serving_rows(30)})
"""

LATEST_PER_TICKER = (
    f"SELECT {_QUOTE_COLUMNS}, updated_at FROM ({latest_serving_rows(1)})"
)

LATEST_SNAPSHOT = f"""
WITH newest AS (
    SELECT ticker, trade_date, {expand_template("#::DOUBLE AS #", ("close_price", "daily_return", "rsi_14"))}, 'serving' AS origin
    FROM ({latest_serving_rows(1)})
    UNION ALL
    SELECT ticker, trade_date, {expand_template("IF(isfinite(#), #, NULL)", ("close_price", "daily_return", "rsi_14"))}, 'dataset'
    FROM ({CURRENT_SNAPSHOT}) WHERE NOT EXISTS (FROM stock_features)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC, row_id DESC) = 1
)
SELECT *, row_number() OVER (ORDER BY IF(origin = 'dataset', trade_date, NULL) DESC, ticker)::INT AS row_no
FROM newest QUALIFY row_no <= 10
"""

TOP_PERFORMERS_BY_DAY = f"""
SELECT {_QUOTE_COLUMNS}, row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, ticker)::INT AS rank_no
FROM stock_features WHERE daily_return IS NOT NULL QUALIFY rank_no <= 10
"""

TOP_PERFORMERS = f"""
SELECT * FROM ({TOP_PERFORMERS_BY_DAY}) WHERE trade_date = (SELECT max(trade_date) FROM stock_features)
"""

RSI_SCREEN = f"""
SELECT {_QUOTE_COLUMNS}, IF(rsi_14 <= 30, 'oversold', 'overbought') AS rsi_zone,
       row_number() OVER (PARTITION BY rsi_zone ORDER BY rsi_14, ticker, trade_date) AS row_no
FROM stock_features WHERE rsi_14 BETWEEN 0 AND 30 OR rsi_14 BETWEEN 70 AND 100
"""

PAGINATE_FEATURES = """
SELECT *, row_number() OVER (ORDER BY trade_date DESC, ticker) AS row_no
FROM stock_features QUALIFY row_no BETWEEN 201 AND 300
"""

TICKER_RANGE_FUNCTION = """
SELECT * EXCLUDE (created_at, updated_at, adj_close),
       row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC)::INT AS row_no
FROM stock_features
WHERE ticker IN (SELECT ticker FROM ticker_config WHERE is_critical)
  AND trade_date BETWEEN '2025-10-01' AND '2025-12-15'
"""

DAILY_MARKET_SUMMARY = """
SELECT trade_date, count(DISTINCT ticker) AS ticker_count, avg(daily_return) AS avg_return,
       stddev_samp(daily_return) AS market_volatility, max(volume) AS max_volume
FROM stock_features GROUP BY trade_date
"""

TICKER_STATS = """
SELECT ticker, count(*) AS total_days, avg(daily_return) AS avg_return, stddev_samp(daily_return) AS std_return,
       avg(rsi_14) AS avg_rsi, (sum(volume) // count(volume))::BIGINT AS avg_volume,
       100 * (last(close_price ORDER BY trade_date)::DOUBLE / nullif(first(close_price ORDER BY trade_date), 0) - 1)
           AS price_change_pct,
       IF(std_return > 0, avg_return / std_return, 0) AS sharpe_ratio
FROM stock_features WHERE trade_date BETWEEN '2024-01-01' AND '2026-01-01' GROUP BY ticker
"""

MARKET_OVERVIEW = """
SELECT count(*) AS row_count, count(DISTINCT ticker) AS ticker_count, min(trade_date) AS first_date,
       max(trade_date) AS last_date, row_count > 0 AS has_data,
       avg(daily_return) FILTER (is_newest) AS avg_return, avg(rsi_14) FILTER (is_newest) AS avg_rsi
FROM (SELECT *, trade_date = max(trade_date) OVER (PARTITION BY ticker) AS is_newest FROM stock_features)
"""

FEATURE_HISTOGRAM = f"""
WITH populations AS (
    SELECT 'history' AS population, daily_return, rsi_14 FROM stock_features
    UNION ALL SELECT 'latest', daily_return, rsi_14 FROM ({latest_serving_rows(1)})
), millionths AS (
    SELECT population, 'daily_return' AS feature, 30 AS n, (daily_return * 1000000)::BIGINT AS x FROM populations
    UNION ALL SELECT population, 'rsi_14', 20, (rsi_14 * 1000000)::BIGINT FROM populations
), spans AS (
    SELECT population, feature, n, min(x) AS low, max(x) - min(x) AS span, list(x) AS xs
    FROM millionths WHERE x IS NOT NULL GROUP BY ALL
)
SELECT population, feature, bin_no::INT AS bin_no,
       (low + (bin_no - 1) * span / n) / 1e6 AS bin_low, (low + bin_no * span / n) / 1e6 AS bin_high,
       len(list_filter(xs, lambda x: span = 0 OR least(n, 1 + n * (x - low) // span) = bin_no)) AS value_count
FROM (SELECT *, unnest(generate_series(1, IF(span = 0, 1, n))) AS bin_no FROM spans)
"""

STORED_QUARTER_SUMMARY = f"FROM ({DAILY_MARKET_SUMMARY}) WHERE trade_date BETWEEN '2025-10-01' AND '2025-12-31'"

SERVING_DATABASE_REQUESTS = f"""
WITH loaded AS (
    FROM stock_features
    WHERE (length(ticker) > 20 OR {INVALID_OHLC_CONDITION} OR rsi_14 NOT BETWEEN 0 AND 100 OR volume < 0) IS NOT TRUE
), leaders AS (
    SELECT row_number() OVER (ORDER BY daily_return DESC, ticker)::INT AS row_no, * FROM loaded
    WHERE daily_return IS NOT NULL AND trade_date = (SELECT max(trade_date) FROM loaded) QUALIFY row_no <= 10
), newest AS (
    FROM loaded SEMI JOIN leaders USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 30
)
SELECT 'training' AS request_name, NULL::INT AS row_no, * FROM loaded
WHERE trade_date BETWEEN '2024-07-01' AND '2025-10-31'
UNION ALL SELECT 'top', * FROM leaders
UNION ALL SELECT 'recent', row_number() OVER (PARTITION BY ticker ORDER BY trade_date)::INT, * FROM newest
"""
