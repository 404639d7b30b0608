"""Tests for loading and querying the serving table in a shared SQLite file on clusters without a database server."""

import sqlite3
from contextlib import closing
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tapemill.columns import DAILY_KEY
from tapemill.plans import serving_database as database
from tapemill.queries.serving import serving_database_requests
from tapemill.queries.serving_sql import SERVING_DATABASE_REQUESTS
from tapemill.schemas import SERVING
from tapemill.sources.inputs import get_input_path
from tapemill.sources.jdbc import JDBC_URL_CONF_KEY
from tests.builders import (
    NOW,
    make_arrow_table,
    bar,
    day,
    hours_ago,
    rows,
    make_daily_bars,
    table,
)
from tests.compare import assert_tables_equal, run_duckdb_sql


@pytest.fixture
def cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up:7077")
    monkeypatch.setattr("tapemill.workspace.shared_folder", lambda _: tmp_path.as_uri())


@pytest.fixture
def served(spark, tmp_path):
    serving_table = database.get_serving_table(spark, f"sqlite3:{tmp_path}/market.db")
    assert not serving_table.exists()
    database.create_table(serving_table)
    assert serving_table.exists()
    return serving_table


def run_query(sqlite_table, query):
    with closing(sqlite3.connect(sqlite_table.path)) as connection:
        return connection.execute(query).fetchall()


def test_cluster_without_database_serves_requests_from_shared_sqlite_file(
    spark, cluster, tmp_path
):
    tickers = [
        "A",
        "A ",
        "a",
        "",
        "007",
        "O'K",
        "N\0L",
        "\uffee",
        "\U0001f600" * 20,
        "B",
        "C",
        "X" * 21,
    ]
    records = [
        record
        for ticker in tickers
        for record in make_daily_bars(ticker, range(35), 280, daily_return=0.5)
    ]
    input_dir = str(tmp_path)
    pq.write_table(
        make_arrow_table(SERVING, records), get_input_path(input_dir, "stock_features")
    )
    expected = run_duckdb_sql(SERVING_DATABASE_REQUESTS, input_dir)
    pq.write_table(
        make_arrow_table(SERVING, records * 2),
        get_input_path(input_dir, "stock_features"),
    )
    assert_tables_equal(serving_database_requests(spark, input_dir), expected)
    assert len(list(tmp_path.rglob("market.db"))) == 1


def test_cluster_prefers_configured_jdbc_url_and_requires_it_on_object_store(
    spark, cluster, monkeypatch
):
    spark.conf.set(JDBC_URL_CONF_KEY, "jdbc:made-up:market")
    try:
        assert database.get_shared_database_url(spark) == "jdbc:made-up:market"
    finally:
        spark.conf.unset(JDBC_URL_CONF_KEY)
    monkeypatch.setattr("tapemill.files.qualified", lambda *_: "s3a://made-up/shared")
    with pytest.raises(RuntimeError, match=JDBC_URL_CONF_KEY):
        database.get_shared_database_url(spark)


def test_parallel_upsert_preserves_values_and_is_idempotent(
    spark, lake, served, tiny_tasks
):
    schema_before = run_query(served, "SELECT sql FROM sqlite_master")
    database.load(
        lake,
        served,
        table(
            spark,
            SERVING,
            make_daily_bars("A", [1, 1], macd=5, created_at=hours_ago(1e-6)),
        ),
    )
    timestamps = {
        "created_at": datetime(1800, 1, 1, tzinfo=UTC),
        "updated_at": datetime(2025, 11, 2, 6, 30, tzinfo=UTC),
    }
    updates = [
        bar("A", 1, None, volume=2**62 + 1, **timestamps),
        bar("A ", 1, "9999999999.99", macd="-99999999.9999"),
    ]
    updates += [
        bar(f"T{n % 30}", n, n / 100, daily_return=f"{n}.{n:06d}") for n in range(1_500)
    ]
    expected = make_daily_bars("A", [1], macd=5, created_at=hours_ago(1e-6)) + updates
    for _ in range(2):
        assert (
            database.load(
                lake,
                served,
                table(spark, SERVING, updates + updates[:2]),
                batch_rows=50,
            )
            == 0
        )
        assert_tables_equal(served.read(), table(spark, SERVING, expected))
    assert run_query(served, "SELECT sql FROM sqlite_master") == schema_before


def test_upsert_returns_rejected_rows_and_loads_rest_of_batch(spark, served):
    invalid_records = [
        bar("X" * 21, 0, 1),
        bar("A", 1, 9, low_price=10),
        bar("A", 2, 1, rsi_14=-1),
        bar("A", 3, 1, volume=-1),
    ]
    invalid_records.append(bar(None, 0, 1, created_at=NOW))
    valid_records = [bar("A", 0, 1), bar("A", 4, 10, low_price=9)]
    rejected_df = served.upsert(
        table(spark, SERVING, invalid_records * 2 + valid_records), DAILY_KEY
    )
    assert_tables_equal(
        rejected_df.drop("refusal"), table(spark, SERVING, invalid_records)
    )
    assert all(
        "constraint failed" in reason for (reason,) in rows(rejected_df, "refusal")
    )
    assert served.upsert(table(spark, SERVING, []), DAILY_KEY).count() == 0
    assert_tables_equal(served.read(), table(spark, SERVING, valid_records))
    with pytest.raises(ValueError, match="exactly"):
        served.upsert(
            table(spark, {**SERVING, "macd": "decimal(16,4)"}, valid_records), DAILY_KEY
        )


def test_upsert_with_case_insensitive_collation_does_not_overwrite_other_ticker(
    spark, served
):
    nocase_table = database.get_serving_table(spark, f"sqlite3:{served.path}", "theirs")
    nocase_table.execute(
        "CREATE TABLE theirs (ticker TEXT COLLATE NOCASE, date, volume, PRIMARY KEY (ticker, date))"
    )
    incoming_df = table(
        spark,
        {name: SERVING[name] for name in (*DAILY_KEY, "volume")},
        [("a", day(0), 2)],
    )
    nocase_table.execute(f"INSERT INTO theirs VALUES ('A', '{day(0)}', 1)")
    assert rows(nocase_table.upsert(incoming_df, DAILY_KEY), "ticker") == [("a",)]
    assert run_query(nocase_table, "SELECT ticker, volume FROM theirs") == [("A", 1)]


def test_sqlite_filters_sorts_and_limits_externally_inserted_rows(served):
    returns = {"'A'": 1, "'b'": 2, "'B'": 2, "'O''K'": 10, "'N'": "NULL"}
    values = [
        f"({ticker}, '{day(n)}', {value})"
        for ticker, value in returns.items()
        for n in range(20)
    ]
    served.execute(
        f"INSERT INTO {served.name} (ticker, date, daily_return) VALUES {', '.join(values)}, ('A ', '{day(18)}', 9)",
        f"UPDATE {served.name} SET created_at = '2026-01-01 00:00:00', updated_at = '2026-01-01T05:30:00+05:30'",
    )
    filtered_df = served.between("trade_date", day(3), day(18), ticker=["A", "O'K"])
    assert rows(filtered_df, *DAILY_KEY) == [
        (ticker, day(n)) for ticker in ("A", "O'K") for n in range(3, 19)
    ]
    assert rows(
        served.highest("trade_date", 1, [served.equals("ticker", "A")]), *DAILY_KEY
    ) == [("A", day(19))]
    assert rows(
        database.read_training_rows(served, day(3), day(3), ["A"]),
        "created_at",
        "updated_at",
    ) == [(NOW, NOW)]
    assert rows(database.read_top_returns(served, 2), "row_no", *DAILY_KEY) == [
        (1, "O'K", day(19)),
        (2, "B", day(19)),
    ]
    assert rows(
        database.read_top_returns(
            served, 9, day(18), ["A", "N", *map(str, range(2_000))]
        ),
        "ticker",
    ) == [("A",)]
    recent_df = database.recent_rows(served, ["A", "O'K", "A", "UNKNOWN"], 2)
    assert rows(recent_df, *DAILY_KEY, "row_no") == [
        (ticker, day(17 + n), n) for ticker in ("A", "O'K") for n in (1, 2)
    ]
    assert database.read_training_rows(served, day(3), day(2)).count() == 0
    assert (
        database.recent_rows(served, []).count()
        == database.recent_rows(served, ["A"], 0).count()
        == 0
    )
