"""Test indicators against hand-computed values and pandas on short, edge-case and very long series."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tapemill.operators.indicators import (
    compute_daily_features,
    compute_daily_indicators,
    intraday_features,
    smooth_recent_closes,
)
from tapemill.schemas import DAILY_BARS, INTRADAY_BARS, SERVING
from tapemill.settings import IndicatorConfig
from tests.builders import (
    collect_as_dict,
    collect_sorted_columns,
    make_daily_bars,
    table,
    make_zigzag_prices,
)


def compute_indicators(spark, closes, config):
    return collect_sorted_columns(
        compute_daily_indicators(
            table(spark, DAILY_BARS, make_daily_bars("A", closes)), config
        )
    )


def pandas_rsi(closes: pd.Series, period: int) -> pd.Series:
    def smooth(values):
        return values.ewm(alpha=1 / period, adjust=False, min_periods=period).mean()

    return 100 * smooth(closes.diff().clip(lower=0)) / smooth(closes.diff().abs())


def test_indicators_match_hand_computed_values(spark):
    actual = compute_indicators(
        spark,
        [10, 11, 10.5, 12, 11, 13],
        IndicatorConfig([3], [3], rsi=3, macd=(2, 4), volatility=3),
    )
    expected = {
        "daily_return": [None, 0.1, -0.045455, 0.142857, -0.083333, 0.181818],
        "sma_3": [None, None, 10.5, 11.166667, 11.166667, 12],
        "ema_3": [10, 10.5, 10.5, 11.25, 11.125, 12.0625],
        "rsi_3": [None, None, None, 89.473684, 60.714286, 80],
        "macd": [0, 0.266667, 0.115556, 0.454519, 0.134440, 0.567907],
        "volatility": [None, None, None, 0.098704, 0.121146, 0.143170],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name


def test_rsi_of_rising_falling_and_flat_prices(spark):
    bars = (
        make_daily_bars("UP", range(1, 5))
        + make_daily_bars("DOWN", range(5, 1, -1))
        + make_daily_bars("FLAT", [3] * 4)
    )
    result_df = compute_daily_indicators(
        table(spark, DAILY_BARS, bars + make_daily_bars("ONCE", [1, 2, 2, 2])),
        IndicatorConfig(rsi=3),
    )
    last_day_df = result_df.where("trade_date = DATE '2025-01-04'")
    assert collect_as_dict(last_day_df, "ticker", "rsi_3") == {
        "UP": 100,
        "DOWN": 0,
        "FLAT": None,
        "ONCE": 100,
    }


def test_return_and_volatility_are_null_after_zero_close(spark):
    actual = compute_indicators(
        spark, [2, 4, 0, 3, 6, 12], IndicatorConfig(volatility=2)
    )
    assert actual["daily_return"] == [None, 1, -1, None, 1, 1]
    assert actual["volatility"] == pytest.approx([None, None, 2**0.5, None, None, 0])


def test_features_start_on_the_fiftieth_bar(spark):
    bars_df = table(
        spark,
        DAILY_BARS,
        make_daily_bars("A", make_zigzag_prices(49))
        + make_daily_bars("B", make_zigzag_prices(50))
        + make_daily_bars("FLAT", [1] * 60),
    )
    assert collect_as_dict(
        compute_daily_features(bars_df).groupBy("ticker").count(), "ticker", "count"
    ) == {"B": 1}


def test_ema_and_rsi_propagate_large_spike_across_blocks(spark):
    closes = pd.Series(np.random.default_rng(1).uniform(90, 110, 9_000))
    closes[100] = 1e200
    actual = compute_indicators(spark, closes, IndicatorConfig(ema=[3, 26], rsi=14))
    for period in (3, 26):
        np.testing.assert_allclose(
            actual[f"ema_{period}"],
            closes.ewm(span=period, adjust=False).mean(),
            rtol=1e-10,
        )
    np.testing.assert_allclose(
        actual["rsi_14"][14:], pandas_rsi(closes, 14)[14:], rtol=1e-10
    )


def test_series_split_across_tasks_preserves_rsi_over_long_flat_period(
    spark, tiny_segments
):
    random_prices = np.random.default_rng(2).uniform(90, 110, 12_000)
    closes = pd.Series(
        [*random_prices, *[random_prices[-1]] * 24_000, *random_prices[:500]]
    )
    start_ts = datetime(2025, 1, 1)
    bars = [
        (
            ticker,
            "1m",
            start_ts + timedelta(minutes=minute),
            0,
            close,
            close,
            close,
            close,
            1,
        )
        for ticker, prices in (("LONG", closes), ("SHORT", closes[:21]))
        for minute, close in enumerate(prices)
    ]
    result_pdf = (
        intraday_features(table(spark, INTRADAY_BARS, bars))
        .toArrow()
        .to_pandas()
        .sort_values("bar_ts")
    )
    actual = result_pdf[result_pdf.ticker == "LONG"]

    expected_rsi = pandas_rsi(closes, 14).mask(closes.diff() == 0).ffill()
    np.testing.assert_allclose(actual.rsi_14, expected_rsi[20:], atol=1e-9)
    np.testing.assert_allclose(
        actual.sma_20, closes.rolling(20).mean()[20:], rtol=1e-10
    )
    np.testing.assert_allclose(
        actual.volatility, closes.pct_change().rolling(20).std()[20:], atol=1e-8
    )
    assert (result_pdf.ticker == "SHORT").sum() == 1


@pytest.mark.parametrize(
    ("count", "window", "expected_window"), [(7, None, 3), (30, None, 7), (30, 12, 12)]
)
def test_chart_moving_averages_use_only_selected_rows(
    spark, count, window, expected_window
):
    serving_df = table(
        spark,
        SERVING,
        make_daily_bars("A", [*make_zigzag_prices(50), None])
        + make_daily_bars("SHORT", [1, 2]),
    )
    actual = collect_sorted_columns(smooth_recent_closes(serving_df, count, window))
    closes = pd.Series(make_zigzag_prices(50)[-count:])
    assert set(actual["ticker"]) == {"A"} and set(actual["window_size"]) == {
        expected_window
    }
    np.testing.assert_allclose(
        actual["sma_close"], closes.rolling(expected_window, min_periods=1).mean()
    )
    np.testing.assert_allclose(
        actual["ema_close"], closes.ewm(span=expected_window, adjust=False).mean()
    )


def test_rejects_period_below_two():
    with pytest.raises(ValueError):
        IndicatorConfig(sma=[1])
