"""Expected results of the ingest queries, in DuckDB SQL."""

from tapemill.queries import monitoring_sql
from tapemill.queries.common_sql import (
    OHLCV_COLUMNS,
    CLEAN_BARS,
    FINITE_PRICES,
    MERGED_BARS,
    expand_template,
    convert_to_inr,
)

_PRICE_HEADERS = ("open", "high", "low", "close")
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([+-][0-9]{{2}}:[0-9]{{2}})?"


def _split_csv_files(archive_table: str) -> str:
    return f"""
    SELECT left(file_name, -8) AS ticker, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM {archive_table} WHERE ends_with(file_name, '_raw.csv')"""


def _lines(archive_table: str, time_expr: str) -> str:
    return f"""
    WITH numbered AS (
        SELECT ticker, string_split(lines[1], ',') AS header, unnest(lines) AS line,
               generate_subscripts(lines, 1)::INT AS line_no
        FROM ({_split_csv_files(archive_table)})
    ), cells AS (
        SELECT ticker, line_no, generate_subscripts(header, 1) AS place,
               lower(split_part(trim(unnest(header), ' '), '.', 1)) AS name,
               trim(unnest(string_split(line, ',')), ' ') AS cell
        FROM numbered WHERE line_no > 1 AND line != ''
    ), typed AS (
        SELECT *, IF(place > 1 AND regexp_full_match(cell, '{_NUMBER_PATTERN}'), try_cast(cell AS DOUBLE), NULL) AS number
        FROM cells
    )
    SELECT ticker, line_no, {time_expr},
           {expand_template("arg_min(number, place) FILTER (name = '#' AND isfinite(number)) AS #_price", _PRICE_HEADERS)},
           arg_min(number, place) FILTER (name = 'volume' AND isfinite(number)) AS volume,
           arg_min(number, place) FILTER (name = 'adj close' AND isfinite(number)) AS adj_close,
           count(*) FILTER (place > 1 AND name = 'adj close') > 0 AS has_adj_close
    FROM typed GROUP BY ticker, line_no"""


_DAILY_FILES = _split_csv_files("raw_files")

_ALL_LINES = _lines(
    "raw_files",
    f"max(try_cast(left(cell, 10) AS DATE)) FILTER (place = 1 AND regexp_matches(cell, '^{_DATE_PATTERN}( |$)')) AS trade_date",
)

_LINES_WITH_TICKER = f"SELECT * FROM ({_ALL_LINES}) WHERE ticker != ''"

_CLASSIFIED_LINES = f"""
SELECT *, CASE WHEN trade_date IS NULL THEN 'bad_date'
               WHEN line_no < max(line_no) OVER (PARTITION BY ticker, trade_date) THEN 'superseded'
               WHEN {expand_template("# IS NULL", OHLCV_COLUMNS, " OR ")} OR has_adj_close AND adj_close IS NULL THEN 'incomplete'
               ELSE 'kept' END AS fate
FROM ({_LINES_WITH_TICKER})
"""

RAW_FILES_PARSE = f"SELECT * EXCLUDE (has_adj_close) FROM ({_LINES_WITH_TICKER})"

RAW_FILES_AUDIT = f"""
SELECT ticker, count(fate) AS data_lines,
       {expand_template("count(*) FILTER (fate = '#') AS #_lines", ("bad_date", "superseded", "incomplete", "kept"))},
       min(trade_date) FILTER (fate = 'kept') AS first_date, max(trade_date) FILTER (fate = 'kept') AS last_date
FROM (SELECT ticker FROM ({_DAILY_FILES}) WHERE ticker != '') LEFT JOIN ({_CLASSIFIED_LINES}) USING (ticker) GROUP BY ticker
"""

RAW_FILES_EXPORT = f"SELECT * REPLACE (volume::DOUBLE AS volume) FROM ({MERGED_BARS}) WHERE ticker != ''"


def _fetch_ranges(lines_sql: str) -> str:
    return f"""
    SELECT ticker, max(trade_date) AS last_stored_date,
           coalesce(last_stored_date + 1, DATE '2024-01-01') AS fetch_start,
           DATE '2026-01-01' AS fetch_end, fetch_start < fetch_end AS needs_fetch
    FROM ticker_config LEFT JOIN ({lines_sql}) USING (ticker) GROUP BY ticker"""


INCREMENTAL_FETCH_RANGES = _fetch_ranges(_ALL_LINES)

DAILY_FETCH_INCREMENTAL = f"""
SELECT ticker, trade_date, {expand_template("#", OHLCV_COLUMNS)}, 'stored' AS origin
FROM ({_CLASSIFIED_LINES}) SEMI JOIN ticker_config USING (ticker) WHERE fate IN ('incomplete', 'kept')
UNION ALL
SELECT ticker, trade_date, {expand_template("#", OHLCV_COLUMNS)}, 'fetched'
FROM ({MERGED_BARS}) JOIN ({_fetch_ranges(_LINES_WITH_TICKER)}) USING (ticker)
WHERE trade_date >= fetch_start AND trade_date < fetch_end
"""

DAILY_FILES_UPDATE = f"""
WITH lines AS MATERIALIZED ({_CLASSIFIED_LINES}),
fetched AS MATERIALIZED (FROM ({DAILY_FETCH_INCREMENTAL}) WHERE origin = 'fetched'),
afterwards AS (
    FROM lines WHERE fate IN ('incomplete', 'kept') OR ticker NOT IN (SELECT ticker FROM fetched)
    UNION ALL BY NAME SELECT *, 0 AS line_no FROM fetched
), counted AS (
    SELECT ticker, status, count(origin) AS fetched_bars, count(line_no) AS data_lines,
           count(trade_date) FILTER ({expand_template("# IS NOT NULL", OHLCV_COLUMNS, " AND ")}) AS complete_lines,
           count(adj_close) AS adjusted_lines, max(trade_date) AS last_stored_date,
           last(close_price ORDER BY trade_date, line_no) FILTER (trade_date IS NOT NULL) AS last_close
    FROM ({monitoring_sql.FILE_FRESHNESS}) LEFT JOIN afterwards USING (ticker) WHERE ticker != '' GROUP BY ALL
)
SELECT ticker, CASE WHEN fetched_bars > 0 THEN IF(status = 'missing', 'created', 'updated')
                    ELSE IF(status = 'missing', 'absent', 'unchanged') END AS file_action,
       * EXCLUDE (ticker, status), coalesce(last_stored_date < DATE '2025-12-31', true) AS needs_fetch,
       IF(fetched_bars > 0, 'fresh', status) AS freshness
FROM counted
"""

DAILY_FILES_CLEAN = convert_to_inr(
    f"SELECT ticker, trade_date, {expand_template('#', OHLCV_COLUMNS)}, adj_close FROM ({_CLASSIFIED_LINES}) WHERE fate = 'kept'"
)

DAILY_BARS_MERGE = f"""
SELECT ticker, trade_date, arrival_id, {FINITE_PRICES}, volume,
       CASE WHEN NOT incoming THEN 'kept' WHEN bool_and(incoming) OVER bar THEN 'inserted' ELSE 'replaced' END
           AS change_type
FROM (SELECT *, fetched_at >= TIMESTAMPTZ '2025-12-24 00:00:00+00' AS incoming FROM daily_bars)
WINDOW bar AS (PARTITION BY ticker, trade_date)
QUALIFY row_number() OVER (bar ORDER BY incoming DESC, arrival_id DESC) = 1
"""

FX_ASOF_CONVERT = convert_to_inr(CLEAN_BARS)

TIMESTAMPED_ARRIVALS = f"""
SELECT *, try_strptime(left(bar_time, 19), '%Y-%m-%d %H:%M:%S') AS bar_ts FROM intraday_bars
WHERE bar_ts IS NOT NULL AND regexp_full_match(bar_time, '{_DATE_PATTERN} [0-9:]{{8}}([+-][0-9]{{2}}:[0-9]{{2}})?')
"""

INTRADAY_FETCH_MERGE = f"""
SELECT ticker, bar_interval, bar_ts, {FINITE_PRICES}, volume FROM ({TIMESTAMPED_ARRIVALS})
QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, bar_ts ORDER BY arrival_id DESC) = 1
"""

LAST_SESSIONS = f"""
FROM ({INTRADAY_FETCH_MERGE}) SEMI JOIN ticker_config USING (ticker)
QUALIFY dense_rank() OVER (PARTITION BY ticker, bar_interval ORDER BY bar_ts::DATE DESC) <= 5
"""

VENDOR_INTRADAY_DOWNLOAD = (
    f"SELECT * EXCLUDE (bar_interval) FROM ({LAST_SESSIONS}) WHERE bar_interval = '5m'"
)

_BAR_TS = f"max(try_cast(left(cell, 19) AS TIMESTAMP)) FILTER (place = 1 AND regexp_full_match(cell, '{_TIMESTAMP_PATTERN}'))"

INTRADAY_FILES_PARSE = f"""
SELECT unnest(series), * EXCLUDE (series, ticker, has_adj_close) FROM (
    SELECT regexp_extract(ticker, '(?s)^(.+)_([0-9]+[a-z]+)$', ['ticker', 'bar_interval']) AS series, *
    FROM ({_lines("intraday_files", f"{_BAR_TS} AS bar_ts")})
) WHERE series.ticker != ''
"""

INTRADAY_FILES_REIMPORT = f"""
WITH filed AS (
    FROM ({INTRADAY_FILES_PARSE}) WHERE bar_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, bar_ts ORDER BY line_no DESC) = 1
), fetched AS (
    SELECT * REPLACE (volume::DOUBLE AS volume), true AS is_fetched FROM ({LAST_SESSIONS})
    WHERE ticker != '' AND bar_interval IN ('1m', '5m', '15m', '60m')
)
SELECT ticker, bar_interval, bar_ts, {expand_template("IF(is_fetched, fetched.#, filed.#) AS #", OHLCV_COLUMNS)},
       CASE WHEN line_no IS NULL THEN 'added'
            WHEN is_fetched AND ({expand_template("fetched.# IS DISTINCT FROM filed.#", OHLCV_COLUMNS, " OR ")}) THEN 'revised'
            ELSE 'unchanged' END AS change_type
FROM filed FULL JOIN fetched USING (ticker, bar_interval, bar_ts)
"""
