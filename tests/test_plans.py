"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from tapemill.operators.constraints import upsert_serving_rows
from tapemill.operators.indicators import compute_daily_features
from tapemill.operators.ticks import get_latest_ticks
from tapemill.queries import drift, ingest, live, monitoring, quality, serving
from tapemill.queries.common import NOW, read_serving_table
from tapemill.sources.inputs import read_input
from tapemill.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_indicators_use_one_shuffle_and_no_python_udfs(spark, data_dir, plan_of):
    closes_df = read_serving_table(spark, data_dir).selectExpr(
        "ticker", "trade_date", "double(close_price) AS close_price"
    )
    plan = plan_of(compute_daily_features(closes_df))
    assert nodes(plan, "Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (drift.feature_drift, 1),
        (drift.ticker_drift_summary, 2),
        (drift.psi_monthly_history, 1),
        (drift.zscore_drift, 1),
        (quality.recent_quality, 1),
        (quality.quality_report, 2),
        (live.tick_ema_series, 1),
        (monitoring.model_health, 1),
    ],
)
def test_query_has_expected_shuffle_count(spark, data_dir, plan_of, query, shuffles):
    assert nodes(plan_of(query(spark, data_dir)), "Exchange") == shuffles


def test_p_values_are_computed_once_and_only_when_used(spark, data_dir, plan_of):
    assert (
        nodes(plan_of(drift.ticker_drift_summary(spark, data_dir)), "ArrowEvalPython")
        == 1
    )
    assert (
        nodes(plan_of(drift.population_stability(spark, data_dir)), "ArrowEvalPython")
        == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.fx_asof_convert,
        serving.ticker_range_function,
        serving.top_performers,
        drift.psi_monthly_history,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, data_dir, plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query(spark, data_dir)))


@pytest.mark.parametrize(
    "query",
    [monitoring.recent_alerts, serving.top_performers_by_day, serving.recent_bars],
)
def test_window_group_limit_applies_before_shuffle(spark, data_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, data_dir)))


def test_tick_limit_applies_before_single_shuffle(spark, data_dir, plan_of):
    plan = plan_of(get_latest_ticks(read_input(spark, data_dir, "price_ticks"), 100))
    assert nodes(plan, "Exchange") == 1
    assert re.search(r"dense_rank\(.*\), 100, Partial\s+\(\d+\) Exchange", plan)


def test_small_upsert_does_not_shuffle_serving_table(spark, data_dir, plan_of):
    serving_df = read_serving_table(spark, data_dir)
    updates_df = materialize(
        serving_df.filter("trade_date = DATE '2025-12-30'"), "one-day"
    )
    assert (
        nodes(plan_of(upsert_serving_rows(serving_df, updates_df, NOW)), "Exchange")
        == 0
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(
        serving.training_data_range(spark, data_dir, tickers=["A", "B"]).select("macd")
    )
    assert "In(ticker" in plan and "GreaterThanOrEqual(trade_date" in plan
    assert "close_price" not in plan


def test_file_freshness_does_not_read_file_content(spark, data_dir, plan_of):
    assert "csv_text" not in plan_of(monitoring.file_freshness(spark, data_dir))


def test_feature_drift_on_small_tickers_sorts_once_without_explode_or_window(
    spark, data_dir, plan_of
):
    plan = plan_of(drift.feature_drift(spark, data_dir))
    assert (nodes(plan, "Sort"), nodes(plan, "Generate"), nodes(plan, "Window")) == (
        1,
        0,
        0,
    )
