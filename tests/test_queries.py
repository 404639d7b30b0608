"""Test each built-in query against its reference SQL on the sample tables."""

import importlib
import json

import pyarrow.parquet as pq
import pytest

from tapemill.queries import drift, drift_sql, retraining, retraining_sql
from tapemill.queries.index import all_queries
from tapemill.schemas import INPUT_TABLES
from tests.builders import make_arrow_table
from tests.compare import assert_tables_equal, run_duckdb_sql

QUERIES = all_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb_sql(EXPECTED_SQL[name], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "sql", "id_column", "log"),
    [
        (
            drift.drift_monitor_run,
            drift_sql.ALERTS_WITHOUT_IDS,
            "alert_id",
            "model_health_alerts",
        ),
        (
            retraining.retraining_job_log,
            retraining_sql.ATTEMPTS_WITHOUT_IDS,
            "job_id",
            "retraining_jobs",
        ),
    ],
    ids=["alerts", "jobs"],
)
def test_appended_rows_match_sql_and_have_unique_ids(
    spark, data_dir, query, sql, id_column, log
):
    appended = query(spark, data_dir).toArrow()
    assert_tables_equal(appended.drop_columns(id_column), run_duckdb_sql(sql, data_dir))
    ids = (
        appended[id_column].to_pylist()
        + run_duckdb_sql(f"SELECT {id_column} FROM {log}", data_dir)[0].to_pylist()
    )
    assert None not in ids and len(set(ids)) == len(ids)


def test_refresh_preserves_schema_on_empty_input(spark, tmp_path):
    for table_name, schema in INPUT_TABLES.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{table_name}.parquet")
    query_name = "daily_features_refresh"
    assert_tables_equal(
        QUERIES[query_name](spark, str(tmp_path)),
        run_duckdb_sql(EXPECTED_SQL[query_name], str(tmp_path)),
    )


def test_retrain_requests_match_sql_and_payloads_match_row_values(spark, data_dir):
    requests = retraining.retrain_requests(spark, data_dir).toArrow()
    assert_tables_equal(
        requests.drop_columns("payload"),
        run_duckdb_sql(retraining_sql.REQUESTS_WITHOUT_PAYLOADS, data_dir),
    )
    for request in requests.to_pylist():
        assert json.loads(request["payload"]) == {
            **{
                name: request[name]
                for name in ("ticker", "reason", "drift_severity", "triggered_by")
            },
            "drift_features": (
                request["drift_features"].split(",")
                if request["drift_features"]
                else []
            ),
            "triggered_at": f"{request['triggered_at']:%Y-%m-%dT%H:%M:%S.%f}Z",
        }


def test_notifications_match_sql_and_payloads_include_kind_specific_field(
    spark, data_dir
):
    messages = retraining.notification_outbox(spark, data_dir).toArrow()
    assert_tables_equal(
        messages.drop_columns("payload"),
        run_duckdb_sql(retraining_sql.MESSAGES_WITHOUT_PAYLOADS, data_dir),
    )
    required_field_by_kind = {
        "drift_alert": "features",
        "approval_request": "features",
        "rate_limit": "hours_remaining",
        "retrain_started": "ml_job_id",
        "retrain_error": "error_message",
    }
    for message in messages.to_pylist():
        payload = json.loads(message["payload"])
        assert payload["ticker"] == message["ticker"]
        assert required_field_by_kind[message["kind"]] in payload
