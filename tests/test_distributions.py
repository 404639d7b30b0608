"""Tests for drift statistics, checked against brute-force enumeration, exact integer counts and NumPy."""

import math
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapemill.functions.grading import drift_severity
from tapemill.functions.kolmogorov import compute_p_values
from tapemill.operators import distributions, drift
from tapemill.operators.distributions import compare_distributions
from tapemill.operators.moments import compute_moment_drift, split_half_drift
from tapemill.operators.zscores import (
    ZScoreWindows,
    compute_latest_zscores,
    compute_zscore_history,
)
from tapemill.schemas import DAILY_BARS, SERVING
from tapemill.settings import DriftPolicy
from tests.builders import (
    INF,
    NAN,
    bar,
    collect_as_dict,
    day,
    max_partition_fraction,
    rows,
    make_daily_bars,
    table,
)
from tests.compare import assert_tables_equal

SAMPLE_SCHEMA = {"ticker": "string", "is_baseline": "boolean", "x": "double"}
SINGLE_FEATURE_POLICY = DriftPolicy(features=["x"])


def make_samples_df(spark, samples):
    records = [
        (ticker, is_baseline, value)
        for ticker, pair in samples.items()
        for is_baseline, values in zip((True, False), pair)
        for value in values
    ]
    return table(spark, SAMPLE_SCHEMA, records)


def p_value(statistic, n, m):
    return compute_p_values(np.array([statistic]), np.array([n]), np.array([m]))[0]


def exact_ks_p_value(scaled_statistic, n, m):
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (
                0
                if abs(i * m - j * n) >= scaled_statistic
                else path_counts[j] + (path_counts[j - 1] if j else 0)
            )
    return float(1 - Fraction(path_counts[m], math.comb(n + m, m)))


def reference_ks_statistic(baseline, current):
    points = np.concatenate([baseline, current])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (baseline, current)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def reference_psi(baseline, current):
    decile_positions = np.arange(11) * (len(baseline) - 1) / 10
    edges = np.unique(
        np.interp(decile_positions, np.arange(len(baseline)), np.sort(baseline))
    )
    if len(edges) < 3:
        return len(edges), 0.0
    bin_fractions = (
        np.histogram(sample, edges)[0] / len(sample) for sample in (baseline, current)
    )
    expected, actual = (
        np.where(fractions == 0, 0.0001, fractions) for fractions in bin_fractions
    )
    return len(edges), ((actual - expected) * np.log(actual / expected)).sum()


@settings(deadline=None, database=None)
@given(st.integers(1, 7), st.integers(1, 7), st.integers(0, 49))
def test_p_value_matches_brute_force_enumeration(n, m, scaled_statistic):
    scaled_statistic = min(scaled_statistic, n * m)
    is_extreme = [
        max(
            map(
                abs,
                accumulate(
                    m if position in baseline_positions else -n
                    for position in range(n + m)
                ),
            )
        )
        >= scaled_statistic
        for baseline_positions in combinations(range(n + m), n)
    ]
    assert p_value(scaled_statistic / (n * m), n, m) == pytest.approx(
        np.mean(is_extreme), abs=1e-14
    )


def test_mixed_batch_p_values_are_exact_even_when_tiny():
    cases = [
        (450, 42, 3_000),
        (30, 30, 900),
        (42, 450, 15_000),
        (10_000, 31, 60_000),
        (700, 650, 30_000),
    ]
    cases += [
        (1_500, 1_400, 90_000),
        (1_100, 1_999, 700_000),
        (300, 33, 1),
        (511, 63, 9_000),
        (256, 32, 8_192),
    ]
    n, m, scaled_statistics = map(np.array, zip(*cases))
    expected = [
        exact_ks_p_value(h, baseline_size, current_size)
        for baseline_size, current_size, h in cases
    ]
    np.testing.assert_allclose(
        compute_p_values(scaled_statistics / (n * m), n, m), expected, rtol=1e-11
    )


@pytest.mark.parametrize("n", [10_001, 50_000, 200_000])
def test_p_value_is_exact_for_large_baseline_and_small_window(n):
    scaled_statistic = round(0.244 * n * 30)
    assert p_value(scaled_statistic / (n * 30), n, 30) == pytest.approx(
        exact_ks_p_value(scaled_statistic, n, 30), rel=0, abs=1e-13
    )


def test_p_value_varies_smoothly_with_sample_size():
    assert p_value(0.03, 10_001, 3_000) == pytest.approx(
        p_value(0.03, 10_000, 3_000), rel=0.01
    )
    p_exact, p_next_size, p_large_sample = (
        p_value(0.244, n, 30) for n in (100_000, 100_001, 5_000_000)
    )
    assert p_next_size == pytest.approx(p_exact, rel=1e-4)
    assert 0.99 * p_exact < p_large_sample < p_exact
    assert p_value(0.0, 10**12, 10**12) == 1


def test_feature_drift_matches_known_values(spark):
    baseline = range(1, 41)
    samples = {
        "same": (baseline, [*baseline, None, NAN, INF]),
        "nudged": (baseline, range(6, 46)),
        "shifted": (baseline, range(13, 53)),
        "apart": (baseline, range(101, 141)),
        "constant": ([1] * 40, baseline),
        "too few": (baseline, [*range(29), NAN]),
    }
    drift_df = drift.compute_feature_drift(
        make_samples_df(spark, samples), SINGLE_FEATURE_POLICY
    )
    actual = rows(
        drift_df, "ticker", "statistic", "p_value", "psi", "drift_score", "drifted"
    )
    assert {ticker: metrics for ticker, *metrics in actual} == {
        "same": [0, 1, 0, 0, False],
        "nudged": pytest.approx([0.125, 0.918805, 0.697277, 0.356836, True], rel=1e-5),
        "shifted": pytest.approx([0.3, 0.0541411, 2.070254, 0.962101, True], rel=1e-5),
        "apart": pytest.approx([1, 1.86034e-23, 6.900848, 1, True], rel=1e-5, abs=0),
        "constant": pytest.approx([0.975, 1.48827e-21, 0, 0.7, True], rel=1e-5, abs=0),
    }


@pytest.mark.parametrize("cut", [False, True])
def test_statistics_with_ties_and_heavy_tails_match_numpy(spark, request, cut):
    if cut:
        request.getfixturevalue("tiny_segments")
    rng = np.random.default_rng(4)
    samples = {
        "smooth": (rng.normal(size=700), rng.normal(0.3, 1.2, 300)),
        "tied": (rng.integers(0, 4, 500) * 1.0, rng.integers(-1, 6, 90) * 1.0),
        "tied at the top": (
            rng.normal(size=201).clip(max=0),
            rng.normal(size=31).clip(max=0),
        ),
        "heavy": (rng.standard_cauchy(30), rng.standard_cauchy(400)),
        "two values": (np.array([0.0, -0.0] * 20 + [1.0]), np.ones(30)),
    }
    comparison_df = compare_distributions(
        make_samples_df(spark, samples), ["ticker"], ["x"], min_values=30
    )
    actual = {
        ticker: metrics
        for ticker, *metrics in rows(
            comparison_df, "ticker", "statistic", "edge_count", "psi"
        )
    }
    assert actual == {
        ticker: pytest.approx([reference_ks_statistic(*pair), *reference_psi(*pair)])
        for ticker, pair in samples.items()
    }


def test_monthly_psi_matches_numpy_for_long_and_short_series(spark, tiny_segments):
    rng = np.random.default_rng(10)
    days_by_ticker = {"LONG": rng.integers(0, 1_000, 600), "SHORT": np.arange(40) * 3}
    prices = {ticker: rng.normal(days / 300) for ticker, days in days_by_ticker.items()}
    bars = [
        bar(ticker, int(n), price)
        for ticker in days_by_ticker
        for n, price in zip(days_by_ticker[ticker], prices[ticker])
    ]
    history = drift.compute_monthly_psi(
        table(spark, DAILY_BARS, bars), DriftPolicy(["close_price"], min_values=4)
    )

    expected = {}
    for end in (n for n in range(1_010) if day(n + 1).day == 1):
        for ticker, days in days_by_ticker.items():
            pair = (
                prices[ticker][days < end - 60],
                prices[ticker][(days >= end - 60) & (days <= end)],
            )
            if min(map(len, pair)) >= 4:
                expected[day(end), ticker] = reference_psi(*pair)[1]
    actual = {
        (end, ticker): psi
        for end, ticker, psi in rows(history, "month_end", "ticker", "psi")
    }
    assert actual == pytest.approx(expected)


def test_monthly_psi_does_not_duplicate_long_history_per_month(spark, monkeypatch):
    row_counts = []
    original_compare = distributions._compare

    def count_and_compare(values, *args):
        row_counts.append(values.to_frame().count())
        return original_compare(values, *args)

    monkeypatch.setattr(distributions, "_compare", count_and_compare)
    prices = np.random.default_rng(11).normal(size=6_000).round(3)
    bars = table(
        spark, DAILY_BARS, [bar("A", n, price) for n, price in enumerate(prices)]
    )
    history = drift.compute_monthly_psi(bars, DriftPolicy(["close_price"]))
    actual = rows(history, "baseline_count", "current_count", "psi")
    assert len(actual) > 190 and sum(row_counts) < sum(n + m for n, m, _ in actual) / 5
    assert [psi for *_, psi in actual] == pytest.approx(
        [reference_psi(prices[:n], prices[n:][:m])[1] for n, m, _ in actual]
    )


def test_monthly_psi_for_many_tickers_scales_out_and_matches_summary_based_result(
    spark, tiny_tasks, monkeypatch
):
    rng = np.random.default_rng(12)
    policy = DriftPolicy(["close_price"], min_values=5)
    prices = rng.choice(
        [*np.arange(-2, 2, 0.25), *[0.0, -0.0] * 4, NAN, INF, None], (40, 130)
    )
    bars = table(
        spark,
        DAILY_BARS,
        [
            row
            for n, closes in enumerate(prices)
            for row in make_daily_bars(f"T{n}", closes)
        ],
    )
    history = drift.compute_monthly_psi(bars, policy)
    assert max_partition_fraction(history) < 0.25
    monkeypatch.setattr(distributions, "_MAX_PASSES", 0)
    assert_tables_equal(history, drift.compute_monthly_psi(bars, policy))


def test_feature_missing_from_either_sample_is_skipped(spark):
    current = table(spark, DAILY_BARS, make_daily_bars("A", range(40)))
    policy = DriftPolicy(features=["close_price", "open_price", "unknown"])
    drift_df = drift.compute_feature_drift(
        drift.build_monitor_samples(current.drop("open_price"), current, policy), policy
    )
    assert rows(drift_df, "feature") == [("close_price",)]


def test_severity_thresholds_are_inclusive_lower_bounds(spark):
    scores = table(spark, {"score": "double"}, [(0.29,), (0.3,), (0.6,), (0.85,)])
    levels = collect_as_dict(
        scores.withColumn("level", drift_severity(F.col("score"))), "score", "level"
    )
    assert list(levels.values()) == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def test_moment_drift_verdicts(spark):
    samples = {
        "level": ([9, 11], [19, 21]),
        "spread": ([9, 11], [5, 15]),
        "steady": ([0.1] * 7, [0.1] * 3),
        "from zero": ([0, 0], [1, 1]),
        "single": ([5], [5]),
        "emptied": ([1, 2], [NAN]),
        "no baseline value": ([None], [1]),
        "one side": ([1, 2], []),
    }
    assert rows(
        compute_moment_drift(make_samples_df(spark, samples), ["x"]),
        "ticker",
        "mean_drift",
        "std_drift",
        "verdict",
    ) == [
        ("emptied", None, None, "missing"),
        ("from zero", INF, 0, "mean"),
        ("level", 1, 0, "mean"),
        ("single", 0, None, "none"),
        ("spread", 0, pytest.approx(4), "stddev"),
        ("steady", pytest.approx(0), 0, "none"),
    ]


def test_split_half_drift_assigns_middle_bar_to_newer_half(spark):
    bars = table(
        spark,
        DAILY_BARS,
        make_daily_bars("A", [1, 1, 4, 1, 1]) + make_daily_bars("SHORT", [1, 2]),
    )
    close_drift_df = split_half_drift(bars, min_bars=5).filter(
        "column_name = 'close_price'"
    )
    assert rows(close_drift_df, "ticker", "ref_mean", "cur_mean") == [("A", 1, 2)]


def test_zscore_of_exactly_two_is_detected_with_low_confidence(spark):
    rsi_by_ticker = {
        "EDGE": [49, 50, 51, 52],
        "FLAT": [50, 50, 50, 90],
        "HOLE": [49, 50, 51, None],
        "SHORT": [1, 2, 3],
    }
    records = [
        bar(ticker, n, 1, rsi_14=value)
        for ticker, values in rsi_by_ticker.items()
        for n, value in enumerate(values)
    ]
    serving_df = table(spark, SERVING, records)
    windows = ZScoreWindows(baseline_rows=3, current_rows=1)
    expected = [("EDGE", 2, "detected"), ("FLAT", 0, "normal"), ("HOLE", 0, "normal")]
    latest = rows(
        compute_latest_zscores(serving_df, windows),
        "ticker",
        "z_score",
        "drift_status",
        "confidence",
    )
    assert latest == [(*row, "low") for row in expected]
    assert (
        rows(
            compute_zscore_history(serving_df, windows),
            "ticker",
            "z_score",
            "drift_status",
        )
        == expected
    )
