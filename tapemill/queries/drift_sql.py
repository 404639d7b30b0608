"""Expected results of the drift queries, in DuckDB SQL."""

from tapemill.queries.common_sql import (
    OHLCV_COLUMNS,
    BASELINE_SNAPSHOT,
    CLEAN_BARS,
    CURRENT_SNAPSHOT,
    MONITORED_FEATURES,
    NOW,
    expand_template,
    convert_to_inr,
    latest_serving_rows,
)

FEATURE_ORDER = (
    f"list_position([{expand_template("'#'", MONITORED_FEATURES)}], feature)"
)


def _severity_expr(score: str) -> str:
    return f"""CASE WHEN {score} < 0.3 THEN 'LOW' WHEN {score} < 0.6 THEN 'MEDIUM'
                    WHEN {score} < 0.85 THEN 'HIGH' ELSE 'CRITICAL' END"""


def _drift_windows(current_sql: str) -> str:
    return f"""
    SELECT *, true AS is_baseline FROM ({BASELINE_SNAPSHOT})
    UNION ALL BY NAME
    SELECT *, false AS is_baseline FROM ({current_sql}) QUALIFY trade_date >= max(trade_date) OVER () - 60"""


def sorted_samples(windows_sql: str, group_keys: str) -> str:
    """Return SQL for each group's sorted finite baseline (``xs``, size ``n``) and current (``ys``, size ``m``) values."""
    return f"""
    SELECT {group_keys}, list(x ORDER BY x) FILTER (is_baseline) AS xs, list(x ORDER BY x) FILTER (NOT is_baseline) AS ys,
           count(*) FILTER (is_baseline) AS n, count(*) FILTER (NOT is_baseline) AS m
    FROM (UNPIVOT ({windows_sql}) ON {expand_template("#", MONITORED_FEATURES)} INTO NAME feature VALUE x)
    WHERE isfinite(x) GROUP BY {group_keys}"""


def _psi_query(windows_sql: str, group_keys: str) -> str:
    def bin_proportion_expr(values: str, sample_size: str) -> str:
        in_bin = "v >= edges[bin] AND (v < edges[bin + 1] OR bin + 1 = len(edges) AND v = edges[bin + 1])"
        return f"coalesce(nullif(len(list_filter({values}, lambda v: {in_bin})) / {sample_size}, 0), 0.0001)"

    lower = "xs[k * (n - 1) // 10 + 1]"
    upper = "xs[(k * (n - 1) + 9) // 10 + 1]"
    return f"""
    WITH edged AS (
        SELECT *, list_sort(list_distinct(list_transform(
                   range(11), lambda k: {lower} + ({upper} - {lower}) * (k * (n - 1) % 10 / 10)))) AS edges
        FROM ({sorted_samples(windows_sql, group_keys)}) WHERE least(n, m) >= 30
    ), shares AS (
        SELECT *, {bin_proportion_expr("xs", "n")} AS b, {bin_proportion_expr("ys", "m")} AS c
        FROM (SELECT *, unnest(range(1, greatest(len(edges), 2))) AS bin FROM edged)
    )
    SELECT {group_keys}, n AS baseline_count, m AS current_count, len(edges)::INT AS edge_count,
           sum(IF(len(edges) < 3, 0, (c - b) * ln(c / b))) AS psi
    FROM shares GROUP BY ALL"""


def _max_cdf_gaps(windows_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, n, m, max(abs(gap))::BIGINT AS h FROM (
        SELECT *, sum(step) OVER (PARTITION BY {group_keys} ORDER BY x) AS gap FROM (
            SELECT {group_keys}, n, m, unnest(xs || ys) AS x, IF(generate_subscripts(xs || ys, 1) <= n, m, -n) AS step
            FROM ({sorted_samples(windows_sql, group_keys)}) WHERE least(n, m) >= 30)
    ) GROUP BY ALL"""


def tests(current_sql: str) -> str:
    """Return SQL for the KS and PSI tests against the baseline. The exact p-value is a recursive sum over lattice paths."""
    return f"""
    WITH RECURSIVE gaps AS ({_max_cdf_gaps(_drift_windows(current_sql), "ticker, feature")}),
    walk AS (
        SELECT DISTINCT n, m, h, 0 AS i, 0 AS j, 1::DOUBLE AS chance FROM gaps
        UNION ALL
        SELECT n, m, h, i + di, j + 1 - di, sum(chance * IF(di = 1, n - i, m - j) / (n + m - i - j))
        FROM (SELECT *, unnest([0, 1]) AS di FROM walk)
        WHERE abs(i * m - j * n) < h AND i + di <= n AND j + 1 - di <= m GROUP BY ALL
    ),
    chances AS (SELECT n, m, h, least(1, sum(chance)) AS p_value FROM walk WHERE abs(i * m - j * n) >= h GROUP BY ALL)
    SELECT ticker, feature, baseline_count, current_count, h / (n * m) AS statistic, p_value, psi,
           0.7 * (1 - p_value) + 0.3 * least(psi / 0.3, 1) AS drift_score, {_severity_expr("drift_score")} AS severity,
           p_value < 0.05 OR psi >= 0.2 AS drifted
    FROM gaps JOIN chances USING (n, m, h)
    JOIN ({_psi_query(_drift_windows(current_sql), "ticker, feature")}) USING (ticker, feature)"""


def drifted_tickers(current_sql: str) -> str:
    """Return SQL for one summary row per ticker with at least one drifted feature."""
    return f"""
    SELECT ticker, count(*)::INT AS drifted_count,
           string_agg(feature, ',' ORDER BY {FEATURE_ORDER}) AS drifted_features,
           avg(drift_score) AS avg_drift_score, {_severity_expr("avg_drift_score")} AS severity
    FROM ({tests(current_sql)}) WHERE drifted GROUP BY ticker"""


def _moment_drift_query(windows_sql: str, columns: tuple[str, ...]) -> str:
    def relative_change_expr(stat: str) -> str:
        return f"""CASE WHEN ref_{stat} != 0 THEN abs((cur_{stat} - ref_{stat}) / ref_{stat})
                        WHEN ref_{stat} = cur_{stat} THEN 0
                        WHEN ref_{stat} != cur_{stat} THEN 'inf'::DOUBLE END"""

    return f"""
    WITH shared AS (
        SELECT ticker, is_baseline, {expand_template("#::DOUBLE AS #", columns)} FROM ({windows_sql})
        QUALIFY count(DISTINCT is_baseline) OVER (PARTITION BY ticker) = 2
    ), figures AS (
        SELECT ticker, column_name,
               avg(x) FILTER (is_baseline) AS ref_mean, avg(x) FILTER (NOT is_baseline) AS cur_mean,
               stddev_samp(x) FILTER (is_baseline) AS ref_std, stddev_samp(x) FILTER (NOT is_baseline) AS cur_std
        FROM (UNPIVOT shared ON {expand_template("#", columns)} INTO NAME column_name VALUE x) WHERE isfinite(x) GROUP BY ALL
    )
    SELECT ticker, column_name, ref_mean, cur_mean, {relative_change_expr("mean")} AS mean_drift, {relative_change_expr("std")} AS std_drift,
           CASE WHEN cur_mean IS NULL THEN 'missing' WHEN mean_drift > 0.1 THEN 'mean'
                WHEN std_drift > 0.1 THEN 'stddev' ELSE 'none' END AS verdict
    FROM figures WHERE ref_mean IS NOT NULL"""


def split_half_drift_query(bars_sql: str) -> str:
    """Return SQL for the drift in mean and standard deviation from the older to the newer half of each ticker's bars."""
    windows_sql = f"""
    SELECT *, row_number() OVER (t ORDER BY trade_date) <= count(*) OVER t // 2 AS is_baseline
    FROM ({bars_sql}) WINDOW t AS (PARTITION BY ticker) QUALIFY count(*) OVER t >= 100"""
    return _moment_drift_query(windows_sql, OHLCV_COLUMNS)


DRIFT_WINDOWS = _drift_windows(CURRENT_SNAPSHOT)

BASELINE_CREATE = expand_template(
    f"""SELECT '#' AS feature, count(#) AS value_count, avg(#) AS mean_value, stddev_samp(#) AS stddev_value,
               min(#) AS min_value, max(#) AS max_value
        FROM ({CURRENT_SNAPSHOT}) WHERE isfinite(#)""",
    ("sma_20", "rsi_14", "volatility"),
    " UNION ALL ",
)

DRIFT_COVERAGE = expand_template(
    f"""SELECT ticker, '#' AS feature, count(*) FILTER (is_baseline AND isfinite(#)) AS baseline_count,
               count(*) FILTER (NOT is_baseline AND isfinite(#)) AS current_count,
               CASE WHEN NOT bool_or(is_baseline) THEN 'no_baseline' WHEN bool_and(is_baseline) THEN 'no_current'
                    WHEN baseline_count < 30 OR current_count < 30 THEN 'too_few' ELSE 'tested' END AS status
        FROM ({DRIFT_WINDOWS}) GROUP BY ticker""",
    MONITORED_FEATURES,
    " UNION ALL ",
)

FEATURE_DRIFT = tests(CURRENT_SNAPSHOT)

KS_TEST = f"SELECT ticker, feature, baseline_count, current_count, statistic, p_value FROM ({FEATURE_DRIFT})"

POPULATION_STABILITY = f"""
SELECT ticker, feature, edge_count, psi FROM ({_psi_query(DRIFT_WINDOWS, "ticker, feature")})
"""

TICKER_DRIFT_SUMMARY = drifted_tickers(CURRENT_SNAPSHOT)

ALERTS_WITHOUT_IDS = f"""
SELECT ticker, feature, p_value, statistic, 0.05::DOUBLE AS alpha, baseline_count::INT AS baseline_sample_size,
       current_count::INT AS current_sample_size, {NOW} AS detected_at, drift_score::DECIMAL(5, 4) AS drift_score,
       {_severity_expr("avg(drift_score) OVER (PARTITION BY ticker)")} AS severity, psi::DECIMAL(6, 4) AS psi,
       false AS acknowledged
FROM ({FEATURE_DRIFT}) WHERE drifted
"""

MARKET_WIDE_DRIFT = f"""
SELECT feature, baseline_count, current_count, h / (n * m) AS statistic, psi
FROM ({_max_cdf_gaps(DRIFT_WINDOWS, "feature")}) JOIN ({_psi_query(DRIFT_WINDOWS, "feature")}) USING (feature)
"""

_MONTHLY_DRIFT_WINDOWS = f"""
SELECT *, trade_date < month_end - 60 AS is_baseline
FROM ({CURRENT_SNAPSHOT}) JOIN (SELECT DISTINCT last_day(trade_date) AS month_end FROM ({CURRENT_SNAPSHOT})) ON trade_date <= month_end
"""

PSI_MONTHLY_HISTORY = f"""
SELECT * EXCLUDE (edge_count), psi >= 0.2 AS drifted FROM ({_psi_query(_MONTHLY_DRIFT_WINDOWS, "month_end, ticker, feature")})
"""

MOMENT_DRIFT = _moment_drift_query(
    DRIFT_WINDOWS, (*OHLCV_COLUMNS, *MONITORED_FEATURES, "adj_close")
)

SPLIT_HALF_DRIFT = split_half_drift_query(convert_to_inr(CLEAN_BARS))

_Z_SCORE = "coalesce(abs(current_mean_# - baseline_mean_#) / nullif(baseline_std_#, 0), 0) AS z_#"

_DAILY_ZSCORES = f"""
SELECT *, {expand_template(_Z_SCORE, ("return", "rsi"))},
       greatest(z_return, z_rsi) AS z_score, IF(z_score >= 2, 'detected', 'normal') AS drift_status
FROM (
    SELECT ticker, trade_date,
           avg(daily_return) OVER earlier AS baseline_mean_return,
           list_stddev_samp(list(daily_return) OVER earlier) AS baseline_std_return,
           avg(daily_return) OVER lately AS current_mean_return,
           avg(rsi_14) OVER earlier AS baseline_mean_rsi,
           list_stddev_samp(list(rsi_14) OVER earlier) AS baseline_std_rsi,
           avg(rsi_14) OVER lately AS current_mean_rsi
    FROM stock_features
    WINDOW earlier AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 36 PRECEDING AND 7 PRECEDING),
           lately AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING)
    QUALIFY count(*) OVER earlier = 30
)"""

ZSCORE_DRIFT = f"""
SELECT * EXCLUDE (trade_date),
       CASE WHEN z_score > 3 THEN 'high' WHEN z_score > 2 THEN 'medium' ELSE 'low' END AS confidence
FROM ({_DAILY_ZSCORES}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""

ZSCORE_DRIFT_HISTORY = f"SELECT ticker, trade_date, z_return, z_rsi, z_score, drift_status FROM ({_DAILY_ZSCORES})"

DRIFT_DISTRIBUTIONS = f"""
WITH windows AS (
    SELECT ticker, trade_date, IF(age > 7, 'baseline', 'current') AS side,
           daily_return, rsi_14::DECIMAL(10, 6) AS rsi_14
    FROM ({latest_serving_rows(37)}) QUALIFY count(*) OVER (PARTITION BY ticker) = 37
), cells AS (
    SELECT *, (feature_value * 1000000)::BIGINT AS x
    FROM (UNPIVOT windows ON daily_return, rsi_14 INTO NAME feature VALUE feature_value)
)
SELECT ticker, feature, trade_date, side,
       row_number() OVER (PARTITION BY ticker, feature, side ORDER BY trade_date)::INT AS row_no, feature_value,
       least(30, 1 + 30 * (x - min(x) OVER w) // greatest(max(x) OVER w - min(x) OVER w, 1))::INT AS bin_no
FROM cells WINDOW w AS (PARTITION BY ticker, feature)
"""
