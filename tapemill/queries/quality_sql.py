"""DuckDB SQL for the expected results of the data quality queries."""

from tapemill.queries.common_sql import (
    OHLCV_COLUMNS,
    CLEAN_BARS,
    CURRENT_SNAPSHOT,
    INVALID_OHLC_CONDITION,
    FINITE_PRICES,
    MERGED_BARS,
    MONITORED_FEATURES,
    PRICE_COLUMNS,
    expand_template,
    latest_serving_rows,
)

_SERVING_VALUE_COLUMNS = (
    *OHLCV_COLUMNS,
    *MONITORED_FEATURES,
    "created_at",
    "updated_at",
    "adj_close",
)
_INVALID_BAR_CONDITION = (
    f"open_price <= 0 OR close_price <= 0 OR {INVALID_OHLC_CONDITION}"
)
_NONPOSITIVE_PRICE_CONDITION = expand_template("# <= 0", PRICE_COLUMNS, " OR ")
_EXTREME_PRICE_CONDITION = expand_template("# > 1000000", PRICE_COLUMNS, " OR ")


def _with_previous_date(bars_sql: str) -> str:
    return f"SELECT *, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_date FROM ({bars_sql})"


def _unpivot_ohlcv(bars_sql: str, data_type: str = "DOUBLE") -> str:
    return f"""
    UNPIVOT (SELECT ticker, trade_date, {expand_template(f"#::{data_type} AS #", OHLCV_COLUMNS)} FROM ({bars_sql}))
    ON {expand_template("#", OHLCV_COLUMNS)} INTO NAME column_name VALUE cell_value"""


def _outliers(bars_sql: str, data_type: str = "DOUBLE") -> str:
    return f"""
    SELECT ticker, trade_date, column_name, cell_value,
           q25 - 3 * (q75 - q25) AS lower_fence, q75 + 3 * (q75 - q25) AS upper_fence
    FROM ({_unpivot_ohlcv(bars_sql, data_type)}) JOIN (
        SELECT ticker, column_name, quantile_cont(cell_value, 0.25) AS q25, quantile_cont(cell_value, 0.75) AS q75
        FROM ({_unpivot_ohlcv(bars_sql, data_type)}) GROUP BY ALL
    ) USING (ticker, column_name)
    WHERE cell_value NOT BETWEEN lower_fence AND upper_fence"""


def _quality_score_query(
    bars_sql: str, nullable_columns: tuple[str, ...], data_type: str
) -> str:
    return f"""
    SELECT ticker, count(*) AS total_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
           sum({expand_template("(# IS NULL)::INT", nullable_columns, " + ")})::BIGINT AS null_cells,
           coalesce(any_value(outliers), 0) AS outlier_cells,
           count(*) FILTER ({_INVALID_BAR_CONDITION}) = 0 AS ohlc_valid,
           count(*) FILTER ({_NONPOSITIVE_PRICE_CONDITION} OR {_EXTREME_PRICE_CONDITION} OR volume < 0 OR trade_date - previous_date > 5) = 0
               AS ranges_valid,
           100 - least(20, 100 * null_cells / total_rows) - least(20, 100 * outlier_cells / total_rows)
               - IF(ohlc_valid, 0, 30) - IF(ranges_valid, 0, 20) AS quality_score
    FROM ({_with_previous_date(bars_sql)})
    LEFT JOIN (SELECT ticker, count(*) AS outliers FROM ({_outliers(bars_sql, data_type)}) GROUP BY ticker) USING (ticker)
    GROUP BY ticker"""


VALIDATE_OHLC = f"""
SELECT ticker, count(*) AS bar_count,
       {expand_template("count(*) FILTER (#_price <= 0) AS #_not_positive", ("close", "open"))},
       {expand_template("count(*) FILTER (high_price < #_price) AS high_below_#", ("low", "open", "close"))},
       {expand_template("count(*) FILTER (low_price > #_price) AS low_above_#", ("open", "close"))},
       NOT bool_or({_INVALID_BAR_CONDITION}) AS is_valid
FROM ({CLEAN_BARS}) GROUP BY ticker
"""

VALIDATE_RANGES = f"""
SELECT ticker, count(trade_date) AS bar_count, count(*) FILTER ({_NONPOSITIVE_PRICE_CONDITION}) AS nonpositive_bars,
       count(*) FILTER ({_EXTREME_PRICE_CONDITION}) AS extreme_bars, count(*) FILTER (volume < 0) AS negative_volume_bars,
       count(*) FILTER (trade_date - previous_date > 5) AS gap_count,
       nonpositive_bars + extreme_bars + negative_volume_bars + gap_count = 0 AS is_valid,
       bar_count < 50 AS short_history
FROM (SELECT DISTINCT ticker FROM daily_bars) LEFT JOIN ({_with_previous_date(CLEAN_BARS)}) USING (ticker)
GROUP BY ticker
"""

DATE_GAPS = f"""
SELECT ticker, previous_date, trade_date AS next_date, (trade_date - previous_date)::INT AS gap_days
FROM ({_with_previous_date(CLEAN_BARS)}) WHERE gap_days > 5
"""

OUTLIERS_IQR = _outliers(CLEAN_BARS)

OUTLIERS_ZSCORE = f"""
SELECT *, abs(cell_value - avg(cell_value) OVER w) / nullif(stddev_samp(cell_value) OVER w, 0) AS z_score
FROM ({_unpivot_ohlcv(CLEAN_BARS)}) WINDOW w AS (PARTITION BY ticker, column_name) QUALIFY z_score > 3
"""

QUALITY_REPORT = _quality_score_query(MERGED_BARS, OHLCV_COLUMNS, "DOUBLE")

QUALITY_BY_COLUMN = f"""
SELECT ticker, column_name, count(*) FILTER (is_null) AS null_count, count(cell_value) AS outlier_count
FROM (
    SELECT ticker, trade_date, unnest([{expand_template("'#'", OHLCV_COLUMNS)}]) AS column_name,
           unnest([{expand_template("# IS NULL", OHLCV_COLUMNS)}]) AS is_null
    FROM ({MERGED_BARS})
) LEFT JOIN ({_outliers(MERGED_BARS)}) USING (ticker, trade_date, column_name) GROUP BY ALL
"""

CLEANING_WARNINGS = f"""
SELECT * FROM (
    UNPIVOT (
        SELECT rules.* EXCLUDE (bar_count, is_valid),
               nonpositive_bars, extreme_bars, negative_volume_bars, gap_count, short_history::BIGINT AS short_history
        FROM ({VALIDATE_OHLC}) AS rules JOIN ({VALIDATE_RANGES}) USING (ticker)
    ) ON COLUMNS(* EXCLUDE (ticker)) INTO NAME warning VALUE occurrences
) WHERE occurrences > 0
UNION ALL SELECT ticker, column_name || '_outliers', count(*) FROM ({OUTLIERS_IQR}) GROUP BY ALL
"""

RECENT_QUALITY = f"""
SELECT ticker, total_rows AS rows_analyzed, null_cells, 100 * null_cells / (15 * total_rows) AS null_percentage,
       outlier_cells, ohlc_valid, ranges_valid, quality_score, IF(quality_score > 80 + 1e-9, 'pass', 'fail') AS verdict
FROM ({_quality_score_query(latest_serving_rows(100), _SERVING_VALUE_COLUMNS, "DECIMAL(24, 4)")})
"""

_COMPLETENESS_COLUMNS = (
    "ticker",
    "trade_date",
    "close_price",
    "daily_return",
    "rsi_14",
    "updated_at",
)

COMPLETENESS = f"""
WITH shares AS (
    SELECT column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
           round(10000 * (row_count - null_count) / row_count) AS hundredths
    FROM (
        SELECT unnest([{expand_template("'#'", _COMPLETENESS_COLUMNS)}]) AS column_name, unnest([{expand_template("# IS NULL", _COMPLETENESS_COLUMNS)}]) AS is_null
        FROM ({latest_serving_rows(1)})
    ) GROUP BY column_name
)
SELECT column_name, row_count, null_count, (hundredths / 100)::DECIMAL(5, 2) AS complete_pct,
       (round(avg(hundredths) OVER ()) / 100)::DECIMAL(5, 2) AS overall_pct
FROM shares
"""

DATASET_RELEASE_CHECK = f"""
SELECT count(*) AS row_count, count(*) FILTER (trade_date > '2026-01-01') AS future_rows,
       count(*) FILTER ({_INVALID_BAR_CONDITION}) AS ohlc_rows, row_count > 1000 AND future_rows = 0 AND ohlc_rows = 0 AS passed
FROM (SELECT trade_date, {FINITE_PRICES} FROM ({CURRENT_SNAPSHOT}))
"""
