"""Tests that a baseline written once, bucketed and sorted, gives the same drift results without another shuffle."""

import random
import re

import pytest

from tapemill.operators import drift, profiles
from tapemill.plans.retraining import monitor_and_respond
from tapemill.schemas import FEATURE_SNAPSHOTS
from tapemill.settings import DriftPolicy, Settings
from tapemill.sources.baseline import get_or_create_sorted_baseline
from tapemill.streaming.sync import StreamingSync
from tests.builders import (
    INF,
    NAN,
    NOW,
    day,
    hours_ago,
    numbered,
    make_daily_bars,
    table,
)
from tests.compare import assert_tables_equal
from tests.faults import list_parquet_files, corrupt_parquet_files

POLICY = DriftPolicy(features=("macd", "rsi_14", "absent"), min_values=1)
CLOSE_PRICE_SETTINGS = Settings(
    notify=True, drift=DriftPolicy(features=["close_price"])
)


def make_samples_df(spark, seed, row_counts):
    """Generate per-ticker samples with one continuous feature and one with ties, nulls and non-finite values."""
    rng = random.Random(seed)
    discrete_values = [-0.0, 0.0, 0.0, 1.0, 2.0 + seed, None, NAN, INF]
    records = [
        {
            "ticker": ticker,
            "trade_date": day(0),
            "macd": rng.gauss(seed / 3),
            "rsi_14": rng.choice(discrete_values),
        }
        for ticker, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    return table(
        spark,
        FEATURE_SNAPSHOTS,
        [*records, *[{"ticker": "FLAT", "trade_date": day(0), "macd": 1.0}] * 9],
    )


def make_snapshots_df(spark, closes, first_day=0):
    return table(
        spark,
        FEATURE_SNAPSHOTS,
        numbered(make_daily_bars("A", closes, first_day), "row_id", first_day),
    )


@pytest.mark.parametrize("max_rows", [profiles.MAX_PROFILE_ROWS, 64])
def test_drift_results_match_with_and_without_sorted_baseline(
    spark, tmp_path, monkeypatch, max_rows
):
    monkeypatch.setattr(profiles, "MAX_PROFILE_ROWS", max_rows)
    shared_counts = {
        f"T{row_count}": row_count for row_count in (1, 2, 3, 11, 31, 63, 64)
    } | {None: 5}
    baseline_df = make_samples_df(
        spark, 0, shared_counts | {"HOT BEFORE": 900, "HOT AFTER": 40, "OLD": 9}
    )
    samples = drift.build_monitor_samples(
        baseline_df,
        make_samples_df(spark, 1, shared_counts | {"HOT BEFORE": 40, "HOT AFTER": 500}),
        POLICY,
    )
    sorted_baseline = get_or_create_sorted_baseline(
        baseline_df, str(tmp_path), POLICY.features
    )
    assert_tables_equal(
        drift.compute_feature_drift(samples, POLICY, sorted_baseline),
        drift.compute_feature_drift(samples, POLICY),
    )


def test_baseline_is_written_once_and_leaves_no_catalog_table(spark, tmp_path):
    file_sets = []
    for closes in (range(40), range(40), range(1, 41)):
        get_or_create_sorted_baseline(
            make_snapshots_df(spark, closes), str(tmp_path), ["close_price"]
        )
        file_sets.append(list_parquet_files(tmp_path))
    assert file_sets[0] == file_sets[1] < file_sets[2]
    assert [
        entry.name for entry in spark.catalog.listTables() if not entry.isTemporary
    ] == []


def test_micro_batch_avoids_baseline_shuffle_and_reads_only_lookback_partitions(
    spark, lake, capsys
):
    sync = StreamingSync(
        lake, make_snapshots_df(spark, range(40)), lambda: NOW, CLOSE_PRICE_SETTINGS
    )
    sync.apply(make_snapshots_df(spark, range(100, 250)), 0)
    corrupt_parquet_files(lake.streamed_features.path, "month=2025-0[12]-01")
    sync.apply(make_snapshots_df(spark, [7.0], first_day=150), 1)
    assert sorted(
        run_id for (run_id,) in lake.alerts.read().select("run_id").collect()
    ) == ["batch-0", "batch-1"]

    samples = drift.build_monitor_samples(
        sync.baseline, sync.recent_rows(), CLOSE_PRICE_SETTINGS.drift
    )
    drift.compute_feature_drift(
        samples, CLOSE_PRICE_SETTINGS.drift, sync.presorted
    ).explain()
    plan = capsys.readouterr().out
    baseline_subplan = plan[
        plan.index("ShuffledHashJoin") : plan.index("Bucketed: true")
    ]
    assert (
        not re.search(r"Exchange|\bSort\b", baseline_subplan)
        and plan.count("Exchange") == 1
    )


def test_run_and_retry_read_only_current_day_log_partitions(spark, lake):
    baseline_df = make_snapshots_df(spark, range(40))
    current_df = make_snapshots_df(spark, range(100, 140))
    for now in (hours_ago(48), NOW):
        original_result = monitor_and_respond(
            lake, baseline_df, current_df, now, CLOSE_PRICE_SETTINGS
        )
    for log in (lake.alerts, lake.decisions, lake.notifications):
        corrupt_parquet_files(log.path, "day=2025-12-30")
    report, outcome = monitor_and_respond(
        lake, baseline_df, current_df, NOW, CLOSE_PRICE_SETTINGS
    )
    assert (report.alerts_created, outcome) == (
        1,
        original_result[1],
    ) and outcome.messages_queued == 1
