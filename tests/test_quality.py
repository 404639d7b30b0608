"""Test boundary conditions of data quality checks and health reports."""

from decimal import Decimal

import pytest

from tapemill.columns import FEATURES
from tapemill.operators import health, quality
from tapemill.schemas import ALERTS, DAILY_BARS, RUN_LOG, SERVING
from tapemill.settings import QualityPolicy
from tests.builders import (
    INF,
    NOW,
    bar,
    collect_as_dict,
    day,
    hours_ago,
    rows,
    make_daily_bars,
    table,
)

NON_NULL_DEFAULTS = {**dict.fromkeys(FEATURES, 1), "created_at": NOW, "updated_at": NOW}


def test_input_without_a_price_column_is_invalid(spark):
    bars_df = table(spark, DAILY_BARS, make_daily_bars("A", [1]))
    assert rows(quality.count_price_violations(bars_df), "is_valid") == [(True,)]
    assert rows(
        quality.count_price_violations(bars_df.drop("low_price")), "is_valid"
    ) == [(False,)]


def test_reports_only_date_gaps_longer_than_five_days(spark):
    bars_df = table(
        spark, DAILY_BARS, [bar("A", day_offset, 1.0) for day_offset in (0, 5, 11)]
    )
    assert rows(quality.find_date_gaps(bars_df)) == [("A", day(5), day(11), 6)]


def test_incomplete_bars_create_gaps_but_ticker_is_still_reported(spark):
    bars = [
        bar("A", 0, 1.0),
        bar("A", 3, -1.0, volume=None),
        bar("A", 6, 1e6),
        bar("HOLLOW", 0, None),
    ]
    assert rows(
        quality.count_range_violations(table(spark, DAILY_BARS, bars), min_bars=2)
    ) == [
        ("A", 2, 0, 0, 0, 1, False, False),
        ("HOLLOW", 0, 0, 0, 0, 0, True, True),
    ]


def test_constant_column_has_no_outliers_unless_one_value_differs(spark):
    records = (
        make_daily_bars("FLAT", [0.1] * 20)
        + make_daily_bars("SPIKE", [0.1] * 19 + [0.2])
        + make_daily_bars("ONE", [1])
    )
    bars_df = table(spark, DAILY_BARS, records)
    for outliers_df in (
        quality.find_iqr_outliers(bars_df),
        quality.find_zscore_outliers(bars_df),
    ):
        assert rows(outliers_df, "ticker", "cell_value") == [("SPIKE", 0.2)] * 4


def test_price_exactly_on_iqr_bound_is_not_an_outlier(spark):
    records = make_daily_bars("ON", [0.1, 0.1, 0.2, 0.3, 0.9]) + make_daily_bars(
        "BEYOND", [0.1, 0.1, 0.2, 0.3, 0.91]
    )
    actual = collect_as_dict(
        quality.check_recent_quality(table(spark, SERVING, records)),
        "ticker",
        "outlier_cells",
    )
    assert actual == {"ON": 0, "BEYOND": 4}


def test_score_of_80_fails_quality_check_but_is_green_on_dashboard(spark):
    serving_df = table(
        spark,
        SERVING,
        make_daily_bars("BARE", [1] * 3, **NON_NULL_DEFAULTS)
        + make_daily_bars("FULL", [1] * 3, **NON_NULL_DEFAULTS, adj_close=1),
    )
    assert rows(
        quality.check_recent_quality(serving_df), "quality_score", "verdict"
    ) == [(80, "fail"), (100, "pass")]
    tickers_df = table(spark, {"ticker": "string"}, [("BARE",), ("NONE",)])
    dashboard_df = health.build_health_dashboard(
        tickers_df, serving_df, table(spark, ALERTS, []), NOW
    )
    assert rows(
        dashboard_df,
        "ticker",
        "freshness",
        "quality_band",
        "nulls_ok",
        "drift_status",
        "model_status",
    ) == [
        ("BARE", "fresh", "green", False, "unknown", "stable"),
        ("NONE", "no_data", None, None, "unknown", "stable"),
    ]


def test_price_order_warnings_can_be_disabled(spark):
    bars_df = table(spark, DAILY_BARS, [bar("A", 0, 2.0, high_price=1.0)])
    warnings_df = quality.build_cleaning_warnings(
        bars_df, QualityPolicy(check_price_order=False)
    )
    assert rows(warnings_df, "warning") == [("short_history",)]


def test_completeness_rounds_half_up_and_is_empty_without_rows(spark):
    df = spark.range(800).selectExpr("'' AS text", "IF(id = 0, 1, NULL) AS rare")
    assert rows(quality.compute_completeness(df)) == [
        ("rare", 800, 799, Decimal("0.13"), Decimal("50.07")),
        ("text", 800, 0, 100, Decimal("50.07")),
    ]
    assert quality.compute_completeness(df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("extra", "dropped", "passed"),
    [
        ([bar("A", 0, 1.0, low_price=INF)], [], True),
        ([], [], False),
        ([bar("A", 1, 1.0)], [], False),
        ([bar("A", 0, 0.0)], [], False),
        ([bar("A", 0, 1.0)], ["close_price"], False),
    ],
    ids=["sound", "too small", "future date", "zero price", "absent column"],
)
def test_release_readiness(spark, extra, dropped, passed):
    df = table(
        spark,
        {**DAILY_BARS, "sma_20": "double", "rsi_14": "double"},
        [bar("A", 0, 1.0)] * 1_000 + extra,
    )
    assert rows(
        quality.check_release_readiness(df.drop(*dropped), day(0)), "passed"
    ) == [(passed,)]


def test_health_scores_at_thresholds_and_on_store_failure(spark):
    update_times = {
        "A": hours_ago(0.99),
        "B": hours_ago(1),
        "C": hours_ago(24),
        "D": None,
    }
    serving_df = table(
        spark,
        SERVING,
        [
            bar(ticker, 0, 1, updated_at=updated_at)
            for ticker, updated_at in update_times.items()
        ],
    )
    scores = collect_as_dict(
        health.compute_health_scores(serving_df, serving_df, NOW),
        "ticker",
        "health_score",
    )
    assert scores == {"A": 100, "B": 80, "C": 60, "D": 50}
    degraded_scores_df = health.compute_health_scores(
        serving_df, serving_df, NOW, store_ok=False
    )
    assert collect_as_dict(degraded_scores_df, "health_score", "health_band") == {
        70: "yellow",
        50: "yellow",
        30: "red",
        20: "red",
    }


def test_freshness_reports_no_data_for_empty_serving_table(spark):
    assert rows(health.check_row_freshness(table(spark, SERVING, []), NOW)) == [
        (None, None, None, "no_data")
    ]


def test_run_metrics_deduplicate_entries_and_count_crashes_as_failures(spark):
    completed = ("r1", "A", True, 7_200, hours_ago(1), NOW)
    crashed = ("B", None, 5, hours_ago(1), None)
    run_log_df = table(
        spark, RUN_LOG, [completed, completed, ("r1", *crashed), ("r2", *crashed)]
    )
    assert rows(health.compute_run_metrics(run_log_df)) == [
        ("r1", 1, 1, 7_200, NOW, 3_600, 3_600, 2, 50, False),
        ("r2", 0, 1, 0, None, None, 0, 0, 0, True),
    ]
