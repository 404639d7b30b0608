"""Tests for retraining decisions, outboxes, the job log and the models. All calls and responses are synthetic."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapemill.operators import models
from tapemill.operators.constraints import JOB_RULES, POLICY_RULES, enforce_constraints
from tapemill.plans import retraining, training, upkeep
from tapemill.queries import retraining as queries
from tapemill.schemas import ALERTS, CALLS, JOBS, POLICIES, POLICY_CHANGES, SERVING
from tapemill.settings import RetrainPolicy, Settings
from tests.builders import (
    NOW,
    bar,
    collect_as_dict,
    day,
    hours_ago,
    collect_sorted_columns,
    rows,
    make_daily_bars,
    table,
)

AUTO_RETRAIN_POLICY = RetrainPolicy(automatic=True)
STABLE_FEATURES = {
    "sma_20": 1,
    "sma_50": 1,
    "rsi_14": 50,
    "macd": 0,
    "volatility": 0.01,
}


@pytest.fixture
def gated(spark, lake):
    """Seed the lake with policies and jobs so that each ticker exercises a different retraining rule."""
    jobs = [
        ("ASK", 1, "pending"),
        ("WAIT", 5.5, "pending"),
        ("DUE", 6, "pending"),
        ("DONE", 1, "completed"),
    ]
    lake.policies.replace(
        table(
            spark,
            POLICIES,
            [{"ticker": "ASK", "requires_approval": True}, {"ticker": "DUE"}],
        )
    )
    lake.jobs.replace(
        table(
            spark,
            JOBS,
            [
                {"ticker": t, "triggered_at": hours_ago(age), "status": status}
                for t, age, status in jobs
            ],
        )
    )
    return lake


def drifted(spark, *tickers):
    return table(
        spark,
        ALERTS,
        [
            {"ticker": t, "feature": "macd", "p_value": 0.0, "severity": "HIGH"}
            for t in tickers
        ],
    )


def area_under_roc(labels, scores):
    positive_scores = np.array(scores)[np.array(labels)]
    negative_scores = np.array(scores)[~np.array(labels)]
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_decision_uses_first_matching_rule(spark, gated):
    tickers_df = drifted(spark, "ASK", "WAIT", "DUE", "DONE", "NEW").select("ticker")
    assert rows(
        retraining.decide_from_stored_state(
            gated, tickers_df, NOW, AUTO_RETRAIN_POLICY
        ),
        "ticker",
        "decision",
        "hours_remaining",
    ) == [
        ("ASK", "needs_approval", None),
        ("DONE", "trigger", None),
        ("DUE", "trigger", None),
        ("NEW", "trigger", None),
        ("WAIT", "cooldown", 0.5),
    ]
    assert (
        rows(
            retraining.decide_from_stored_state(
                gated, tickers_df, NOW, RetrainPolicy()
            ),
            "decision",
        )
        == [("disabled",)] * 5
    )


def test_decision_raises_when_policies_and_job_log_are_missing(spark, lake):
    with pytest.raises(FileNotFoundError):
        retraining.decide_from_stored_state(
            lake, drifted(spark, "A"), NOW, AUTO_RETRAIN_POLICY
        )


def test_respond_to_alerts_is_idempotent(spark, gated):
    gated.serving.replace(
        table(
            spark,
            SERVING,
            make_daily_bars("DUE", [1, 2, 3], 274) + make_daily_bars("ASK", [1], 300),
        )
    )
    for _ in range(2):
        alerts_df = drifted(spark, "ASK", "WAIT", "DUE")
        retraining.respond_to_alerts(
            gated, alerts_df, NOW, Settings(notify=True, retraining=AUTO_RETRAIN_POLICY)
        )
    assert rows(gated.requests.read(), "ticker", "drift_features") == [("DUE", "macd")]
    assert rows(gated.training_sets.read(), "ticker", "close_price") == [
        ("DUE", 2),
        ("DUE", 3),
    ]
    assert rows(gated.notifications.read(), "kind", "ticker") == [
        ("approval_request", "ASK"),
        *[("drift_alert", ticker) for ticker in ("ASK", "DUE", "WAIT")],
        ("rate_limit", "WAIT"),
    ]


def test_queued_request_starts_cooldown_and_late_retry_returns_same_outcome(
    spark, gated
):
    alerts_df = drifted(spark, "ASK", "DUE")
    settings = Settings(retraining=AUTO_RETRAIN_POLICY)
    outcomes = [
        retraining.respond_to_alerts(gated, alerts_df, hours_ago(-delay), settings)
        for delay in (0, 1, 0, 6)
    ]
    requested = retraining.RetrainingOutcome(1, 1, 0, 0)
    rate_limited = retraining.RetrainingOutcome(0, 1, 1, 0)
    assert outcomes == [requested, rate_limited, requested, requested]
    assert rows(gated.requests.read(), "ticker", "triggered_at") == [
        ("DUE", NOW),
        ("DUE", hours_ago(-6)),
    ]


def test_record_calls_deduplicates_overlapping_batches(spark, lake):
    successful_call = {
        "call_id": 1,
        "call_type": "auto_retrain",
        "outcome": "success",
        "response_body": '{"id": 5}',
    }
    no_outcome_call = {
        "call_id": 2,
        "call_type": "manual_retrain",
        "response_body": '{"id": 6}',
    }
    for batch in (
        [successful_call, successful_call],
        [successful_call, no_outcome_call],
    ):
        calls = [{**call, "ticker": "A", "called_at": NOW} for call in batch]
        retraining.record_calls(lake, table(spark, CALLS, calls))
    assert rows(lake.jobs.read(), "call_id", "status", "ml_job_id") == [
        (1, "pending", "5"),
        (2, "failed", None),
    ]
    assert len(collect_as_dict(lake.jobs.read(), "job_id", "call_id")) == 2
    assert rows(lake.requests.read(), "call_id", "reason") == [
        (2, "manual_api_request")
    ]
    assert rows(lake.notifications.read(), "call_id", "kind") == [
        (1, "retrain_started")
    ]


def test_seeding_preserves_existing_policies(spark, gated):
    gated.serving.replace(
        table(
            spark, SERVING, make_daily_bars("DUE", [1]) + make_daily_bars("NEW", [1, 2])
        )
    )
    assert [upkeep.seed_default_policies(gated, NOW) for _ in range(2)] == [1, 0]
    assert collect_as_dict(gated.policies.read(), "ticker", "enabled") == {
        "ASK": None,
        "DUE": None,
        "NEW": True,
    }


def test_policy_change_updates_only_specified_columns(spark, gated):
    changes_df = table(
        spark,
        {"ticker": "string", "is_critical": "boolean"},
        [("ASK", True), ("NEW", True)],
    )
    upkeep.update_policies(gated, changes_df, NOW)
    assert rows(
        gated.policies.read(),
        "ticker",
        "is_critical",
        "requires_approval",
        "created_at",
        "updated_at",
    ) == [
        ("ASK", True, True, None, NOW),
        ("DUE", None, None, None, None),
        ("NEW", True, False, NOW, NOW),
    ]


def test_invalid_policy_change_is_rejected_without_partial_update(spark, gated):
    changes = [
        {"drift_threshold": 0.0125, "enabled": True},
        {"drift_threshold": 0.9995, "enabled": False},
        {"psi_threshold": float("nan"), "min_retrain_interval_hours": -1},
        {"is_critical": True},
    ]
    records = [
        {"ticker": "DUE", "change_id": n, "changed_at": NOW, **change}
        for n, change in enumerate(changes)
    ]
    assert (
        upkeep.update_policies(gated, table(spark, POLICY_CHANGES, records * 2), NOW)
        == 2
    )
    updated_df = gated.policies.read().where("ticker = 'DUE'")
    assert rows(updated_df, "drift_threshold", "enabled", "is_critical") == [
        (Decimal("0.013"), True, True)
    ]
    violations = collect_as_dict(
        gated.refused_changes.read(), "change_id", "violations"
    )
    assert violations == {1: "valid_drift_threshold", 2: "overflow,valid_interval"}


def test_enforce_constraints_raises_on_violations_and_allows_nulls(spark):
    assert (
        enforce_constraints(
            table(spark, JOBS, [{"status": None}, {"status": "running"}]), JOB_RULES
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="valid_status"):
        enforce_constraints(
            table(spark, JOBS, [{"status": "Pending"}]), JOB_RULES
        ).count()
    policies_df = table(
        spark, POLICIES, [{"drift_threshold": 1, "min_retrain_interval_hours": -1}]
    )
    with pytest.raises(Exception, match="valid_drift_threshold,valid_interval"):
        enforce_constraints(policies_df, POLICY_RULES).count()


def make_autocorrelated_rows(ticker, autocorrelation, count, seed):
    """Generate serving rows whose daily returns follow an AR(1) process."""
    rng = np.random.default_rng(seed)
    daily_return = 0.0
    records = []
    for day_offset in range(count):
        daily_return = round(autocorrelation * daily_return + rng.normal(0, 0.01), 6)
        records.append(
            bar(ticker, day_offset, 1, daily_return=daily_return, **STABLE_FEATURES)
        )
    return records


def test_trains_one_model_per_ticker_without_holdout_leakage(spark, lake):
    zero_features = dict.fromkeys(
        ["daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility"], 0
    )
    records = make_autocorrelated_rows("TREND", 0.8, 260, 1) + make_autocorrelated_rows(
        "REVERT", -0.8, 260, 2
    )
    records += make_autocorrelated_rows("YOUNG", 0.8, 260, 3)[170:] + make_daily_bars(
        "ZEROS", [0] * 260, **zero_features
    )
    records[5]["macd"], records[9]["daily_return"] = None, 9_999
    lake.serving.replace(table(spark, SERVING, records))

    predictions = training.train_return_models(lake, day(200)).toArrow().to_pandas()
    assert predictions.groupby("ticker").train_count.max().to_dict() == {
        "REVERT": 199,
        "TREND": 198,
        "ZEROS": 199,
    }
    assert (
        np.isfinite(predictions.predicted_return).all() and len(predictions) == 3 * 60
    )
    for _, _, model_error, no_change_error in rows(
        lake.return_model_errors.read().where("ticker != 'ZEROS'")
    ):
        assert model_error < 0.9 * no_change_error

    train_df = lake.serving.read().where(F.col("trade_date") < F.lit(day(200)))
    expected_models_df = models.fit_return_models(models.examples(train_df, day(200)))
    assert collect_sorted_columns(
        expected_models_df, "ticker"
    ) == collect_sorted_columns(lake.return_models.read(), "ticker")


def test_direction_model_learns_autocorrelation_and_reports_auc(spark, tmp_path):
    records = make_autocorrelated_rows("A", 0.7, 300, 4)
    records[7].update(volatility=0, sma_20=0, sma_50=0)
    report = training.train_direction_model(
        table(spark, SERVING, records), day(200), str(tmp_path / "model")
    )
    labels, scores = zip(*rows(report.predictions, "went_up", "up_probability"))
    assert report.area_under_roc == pytest.approx(area_under_roc(labels, scores))
    assert report.area_under_roc > 0.7 and (tmp_path / "model").exists()


def test_direction_model_predicts_equal_probabilities_without_training_data(
    spark, tmp_path
):
    serving_df = table(spark, SERVING, make_autocorrelated_rows("A", 0.7, 3, 5))
    report = training.train_direction_model(serving_df, day(0), str(tmp_path / "model"))
    assert rows(report.predictions, "up_probability") == [(0.5,)] * 2


@pytest.mark.parametrize(("daily_return", "probability"), [(-0.01, 0), (0.01, 1)])
def test_direction_model_handles_single_class_training_data(
    spark, tmp_path, daily_return, probability
):
    serving_df = table(
        spark,
        SERVING,
        make_daily_bars("A", [1] * 5, daily_return=daily_return, **STABLE_FEATURES),
    )
    report = training.train_direction_model(serving_df, day(4), str(tmp_path / "model"))
    assert rows(report.predictions, "up_probability") == [(probability,)]


def test_both_models_beat_chance_on_sample_holdout_set(spark, data_dir):
    returns = pd.DataFrame(
        rows(
            queries.ticker_return_models(spark, data_dir),
            "actual_return",
            "predicted_return",
        )
    )
    assert len(returns) >= 500 and returns.rank().corr().iloc[0, 1] >= 0.05
    directions = rows(
        queries.next_day_direction_model(spark, data_dir), "went_up", "up_probability"
    )
    assert len(directions) >= 500 and area_under_roc(*zip(*directions)) >= 0.53
