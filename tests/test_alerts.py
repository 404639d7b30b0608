"""Tests for the drift monitor and the alert log."""

import random
from datetime import timedelta

import pytest

from tapemill.operators import alerts
from tapemill.operators.cooldown import replay_cooldown
from tapemill.plans import upkeep
from tapemill.plans.monitor import run_monitor
from tapemill.schemas import ALERTS, CALLS, DAILY_BARS
from tapemill.settings import DriftPolicy
from tapemill.sources.inputs import get_input_path
from tapemill.sources.lake import Lake
from tests.builders import (
    NOW,
    collect_as_dict,
    hours_ago,
    numbered,
    rows,
    make_daily_bars,
    table,
)

CLOSE_PRICE_POLICY = DriftPolicy(features=["close_price"])


def make_alert(ticker, detected_at, **overrides):
    return {
        "ticker": ticker,
        "feature": "close_price",
        "detected_at": detected_at,
        "acknowledged": False,
        **overrides,
    }


def make_alerts_df(spark, records):
    return table(spark, ALERTS, numbered(records, "alert_id"))


def test_monitor_status_reports_why_checks_were_skipped(spark, lake):
    bars_a, bars_b = (
        table(spark, DAILY_BARS, make_daily_bars(ticker, range(40)))
        for ticker in ("A", "B")
    )
    cases = {
        "baseline_missing": (None, bars_a),
        "current_missing": (bars_a, None),
        "bad_schema": (bars_a, bars_a.drop("trade_date")),
        "no_common_tickers": (bars_b, bars_a),
        "ok": (bars_a, bars_a),
    }
    for status, (baseline, current) in cases.items():
        report = run_monitor(lake, baseline, current, NOW, CLOSE_PRICE_POLICY)
        assert (report.status, report.alerts_created, report.alerts.count()) == (
            status,
            0,
            0,
        )


def test_retry_is_idempotent_and_existing_alerts_do_not_suppress_new_ones(spark, lake):
    lake.alerts.replace(make_alerts_df(spark, [make_alert("A", NOW)]))
    baseline, current = (
        table(spark, DAILY_BARS, make_daily_bars("A", range(start, start + 40)))
        for start in (0, 100)
    )
    first, retry = (
        run_monitor(lake, baseline, current, NOW, CLOSE_PRICE_POLICY) for _ in range(2)
    )
    assert (retry.status, retry.alerts_created, retry.tickers_with_drift) == (
        "ok",
        1,
        1,
    )
    assert rows(first.alerts) == rows(retry.alerts)
    assert list(
        collect_as_dict(lake.alerts.read(), "alert_id", "severity").values()
    ) == [None, "CRITICAL"]


def test_model_health_lookback_includes_24_hour_boundary(spark):
    alerts_df = make_alerts_df(
        spark,
        [make_alert("A", hours_ago(24))] * 2
        + [make_alert("B", hours_ago(24.1)), make_alert("C", None)],
    )
    status = alerts.model_health(
        alerts_df, table(spark, {"ticker": "string"}, [("D",)]), NOW
    )
    assert rows(status, "ticker", "alert_count", "model_status", "latest_alert_id") == [
        ("A", 2, "drifted", 1),
        *[(ticker, 0, "stable", None) for ticker in "BCD"],
    ]


def test_alert_feed_sorts_null_timestamps_last(spark):
    records = [
        make_alert("A", None),
        make_alert("A", hours_ago(2)),
        make_alert("B", NOW),
        make_alert("A", NOW, feature="macd"),
    ]
    assert collect_as_dict(
        alerts.get_alert_feed(make_alerts_df(spark, records), ticker="A"),
        "row_no",
        "alert_id",
    ) == {1: 4, 2: 2, 3: 1}


def test_acknowledge_closes_only_open_alerts_and_only_once(spark, lake):
    records = [
        make_alert("A", NOW, psi=1),
        make_alert("A", None),
        make_alert("A", NOW, acknowledged=None),
        make_alert("a", NOW),
    ]
    lake.alerts.replace(make_alerts_df(spark, records))
    calls = table(
        spark,
        CALLS,
        [(7, "A", "acknowledge", NOW, None)] * 2 + [(8, "a", "ping", NOW, "someone")],
    )
    for expected_closed_counts in ([("A", 2)], []):
        upkeep.acknowledge(lake, calls)
        assert rows(lake.acknowledgements.read()) == expected_closed_counts
        assert rows(
            lake.alerts.read(),
            "alert_id",
            "psi",
            "acknowledged",
            "acknowledged_by",
            "acknowledged_at",
        ) == [
            (1, 1, True, "auto_system", NOW),
            (2, None, True, "auto_system", NOW),
            (3, None, None, None, None),
            (4, None, False, None, None),
        ]


def test_skewed_ticker_alerts_match_first_call_at_or_after_detection(
    spark, tiny_segments
):
    rng = random.Random(7)
    timestamps = [None, *(hours_ago(rng.randrange(100)) for _ in range(300))]
    calls = [
        (call_id, "A", "acknowledge", hours_ago(rng.choice([10, 11, 50, 90])))
        for call_id in range(12)
    ]
    alerts_df = make_alerts_df(spark, [make_alert("A", ts) for ts in timestamps])
    matches = alerts.match_acknowledgements(alerts_df, table(spark, CALLS, calls))

    expected = {}
    for alert_id, detected_at in enumerate(timestamps, 1):
        if candidates := [
            (ts, call_id)
            for call_id, _, _, ts in calls
            if detected_at is None or ts >= detected_at
        ]:
            expected[alert_id] = min(candidates)[1]
    assert collect_as_dict(matches, "alert_id", "call_id") == expected


@pytest.mark.parametrize("busy", [False, True], ids=["walked", "jumped"])
def test_cooldown_replay_matches_reference_implementation(spark, request, busy):
    if busy:
        request.getfixturevalue("tiny_segments")
    rng = random.Random(8)
    timestamps_by_ticker = {
        "BUSY": [hours_ago(rng.randrange(160) / 4) for _ in range(400)]
        + [hours_ago(500)],
        "EDGE": [
            hours_ago(12),
            hours_ago(6) - timedelta(microseconds=1),
            hours_ago(6),
            hours_ago(1),
        ],
    }
    alerts_df = make_alerts_df(
        spark,
        [
            make_alert(ticker, ts)
            for ticker, timestamps in timestamps_by_ticker.items()
            for ts in (*timestamps, None)
        ],
    )

    expected = []
    for ticker, timestamps in timestamps_by_ticker.items():
        triggers = []
        for ts in sorted(timestamps):
            if not triggers or ts >= triggers[-1][0] + timedelta(hours=6):
                triggers.append([ts, 0])
            triggers[-1][1] += 1
        expected += [
            (ticker, trigger_number, *trigger)
            for trigger_number, trigger in enumerate(triggers, 1)
        ]
    assert rows(replay_cooldown(alerts_df)) == expected


def test_migration_backfills_only_rows_missing_the_added_columns(spark, tmp_path):
    legacy_df = make_alerts_df(spark, [make_alert("OLD", NOW)]).drop(
        *upkeep.ADDED_ALERT_COLUMNS
    )
    legacy_df.write.parquet(get_input_path(str(tmp_path), "model_health_alerts"))
    lake = Lake(spark, str(tmp_path / "lake"), adopt_from=str(tmp_path))
    lake.alerts.append(
        make_alerts_df(
            spark, [make_alert("NEW", NOW, acknowledged=None, severity="LOW")]
        )
    )
    assert [
        upkeep.migrate_added_columns(lake.alerts, upkeep.ADDED_ALERT_COLUMNS)
        for _ in range(2)
    ] == [1, 0]
    migrated = rows(lake.alerts.read(), "ticker", "severity", "acknowledged")
    assert migrated == [("NEW", "LOW", None), ("OLD", None, False)]
