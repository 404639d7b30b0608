"""Tests that approximations stay within their error bounds, including with ties, heavy tails and missing values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapemill.operators import sketches
from tapemill.operators.ticks import count_outlier_ticks
from tapemill.queries import drift, drift_sql, ingest, live, live_sql
from tapemill.schemas import TICKS
from tapemill.settings import DriftPolicy
from tests.builders import INF, NAN, NOW, collect_as_dict, rows, table
from tests.compare import run_duckdb_sql
from tests.test_distributions import reference_ks_statistic

SCHEMA = {
    "row_id": "bigint",
    "is_baseline": "boolean",
    "heavy": "double",
    "tied": "double",
    "sparse": "double",
}
FEATURES = ["heavy", "tied", "sparse"]


@pytest.fixture(scope="module")
def values():
    rng, count = np.random.default_rng(5), 30_000
    is_baseline = rng.random(count) < 0.7
    return {
        "row_id": np.arange(count),
        "is_baseline": is_baseline,
        "heavy": rng.standard_cauchy(count) + is_baseline / 3,
        "tied": (rng.random(count) * np.where(is_baseline, 3, 4)).round(),
        "sparse": np.where(
            np.arange(count) < 40, 1.0, rng.choice([NAN, INF, -INF], count)
        ),
    }


@pytest.fixture(scope="module")
def frame(spark, values):
    return table(spark, SCHEMA, zip(*values.values()))


def assert_rank_is_close(estimate, quantile, population):
    count = len(population)
    assert (population < estimate).sum() <= (quantile + 0.001) * count + 1
    assert (population <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_sample_has_exact_size_and_is_representative_and_deterministic(frame, values):
    sample = rows(sketches.sample_values(frame, FEATURES))
    assert sample == rows(sketches.sample_values(frame.repartition(5), FEATURES))
    for name, size in (("heavy", 5_000), ("tied", 5_000), ("sparse", 40)):
        sampled_values = {
            row_id: value for feature, row_id, value in sample if feature == name
        }
        assert len(sampled_values) == size
        assert list(sampled_values.values()) == list(values[name][list(sampled_values)])
        assert (
            reference_ks_statistic(
                list(sampled_values.values()), values[name][np.isfinite(values[name])]
            )
            < 0.04
        )


def test_approximate_deciles_have_bounded_rank_error_and_exact_min_max(frame, values):
    deciles = rows(sketches.approximate_deciles(frame, FEATURES))
    assert len(deciles) == 33
    for name, decile, count, edge in deciles:
        population = values[name][np.isfinite(values[name])]
        assert count == len(population)
        assert_rank_is_close(edge, decile / 10, population)
        assert edge == {0: population.min(), 10: population.max()}.get(decile, edge)


def test_approximate_ks_statistic_is_within_error_bound(frame, values):
    estimates = collect_as_dict(
        sketches.approximate_market_drift(frame, DriftPolicy(FEATURES)),
        "feature",
        "statistic",
    )
    is_baseline = values["is_baseline"]
    expected = {
        name: reference_ks_statistic(
            values[name][is_baseline], values[name][~is_baseline]
        )
        for name in ("heavy", "tied")
    }
    assert estimates == pytest.approx(expected, abs=0.003)


def test_monthly_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    feed_df = spark.range(90_000).selectExpr(
        "IF(id < 3, '', string(id div 3)) AS ticker",
        "date_add(DATE '2025-03-01', int(id % 3)) AS trade_date",
    )
    [(_, row_count, *estimates)] = rows(sketches.compute_monthly_counts(feed_df))
    assert row_count == 90_000 and estimates == pytest.approx(
        [30_000, 90_000], rel=0.05
    )
    duplicated_df = feed_df.union(feed_df.orderBy(F.desc("ticker")))
    assert rows(
        sketches.compute_monthly_counts(duplicated_df),
        "ticker_estimate",
        "bar_estimate",
    ) == [tuple(estimates)]


def test_outlier_tick_counts_are_exact_for_approximate_iqr_bounds(spark):
    heavy_tailed_prices = np.random.default_rng(6).standard_cauchy(20_000)
    prices = {
        "BUSY": heavy_tailed_prices,
        "FLAT": np.array([5.0] * 9 + [0]),
        "ONE": np.ones(1),
    }
    quotes = [
        (ticker, price)
        for ticker, values in prices.items()
        for price in (*values, None, NAN)
    ] + [("DEAD", INF)]
    ticks = [
        (tick_id, ticker, NOW, price) for tick_id, (ticker, price) in enumerate(quotes)
    ]
    result = rows(count_outlier_ticks(table(spark, TICKS, ticks + ticks[::2])))
    assert [row[0] for row in result] == list(prices)
    for ticker, count, q25, q75, lower, upper, outlier_count in result:
        assert count == len(prices[ticker])
        assert_rank_is_close(q25, 0.25, prices[ticker])
        assert_rank_is_close(q75, 0.75, prices[ticker])
        assert (lower, upper) == (q25 - 3 * (q75 - q25), q75 + 3 * (q75 - q25))
        assert (
            outlier_count == ((prices[ticker] < lower) | (prices[ticker] > upper)).sum()
        )


def test_drift_estimates_match_duckdb_on_sample_tables(spark, data_dir):
    reference_rows = run_duckdb_sql(
        drift_sql.sorted_samples(drift_sql.DRIFT_WINDOWS, "feature"), data_dir
    ).to_pylist()
    samples = {
        row["feature"]: {
            "baseline": np.array(row["xs"]),
            "current": np.array(row["ys"]),
        }
        for row in reference_rows
    }

    statistics = collect_as_dict(
        drift.market_wide_drift_approx(spark, data_dir), "feature", "statistic"
    )
    assert statistics == pytest.approx(
        {name: reference_ks_statistic(**pair) for name, pair in samples.items()},
        abs=0.003,
    )

    deciles = rows(drift.baseline_deciles_approx(spark, data_dir))
    assert len(deciles) == 11 * len(samples)
    for name, decile, _, edge in deciles:
        assert_rank_is_close(edge, decile / 10, samples[name]["baseline"])

    sizes = rows(drift.drift_sample(spark, data_dir).groupBy("feature", "side").count())
    assert sizes == sorted(
        (name, side, min(5_000, len(pair[side])))
        for name, pair in samples.items()
        for side in pair
    )


def test_count_estimates_match_duckdb_on_sample_tables(spark, data_dir):
    monthly_counts_sql = """SELECT date_trunc('month', trade_date)::DATE, count(DISTINCT (ticker, trade_date))
                FROM daily_bars GROUP BY 1"""
    expected_bar_counts = dict(
        zip(*run_duckdb_sql(monthly_counts_sql, data_dir).to_pydict().values())
    )
    estimates = collect_as_dict(
        ingest.feed_census_approx(spark, data_dir), "month_start", "bar_estimate"
    )
    assert estimates == pytest.approx(expected_bar_counts, rel=0.05)

    expected_tick_counts = run_duckdb_sql(
        f"SELECT ticker, count(*) FROM ({live_sql.VALID_TICKS}) GROUP BY 1", data_dir
    )
    tick_counts = collect_as_dict(
        live.tick_outliers_approx(spark, data_dir), "ticker", "tick_count"
    )
    assert tick_counts == dict(zip(*expected_tick_counts.to_pydict().values()))
