"""Tests for loading and querying an existing table in a Derby database embedded in the Spark driver process."""

import pytest

from tapemill.columns import DAILY_KEY
from tapemill.plans import serving_database as database
from tapemill.schemas import SERVING
from tapemill.sources.jdbc import JdbcTable, get_session_jdbc_url
from tests.builders import NOW, bar, day, hours_ago, rows, make_daily_bars, table
from tests.compare import assert_tables_equal


@pytest.fixture(scope="module")
def url(spark):
    return get_session_jdbc_url(spark)


@pytest.fixture
def served(spark, url, request):
    serving_table = database.get_serving_table(spark, url, request.node.name[:60])
    assert not serving_table.exists()
    database.create_table(serving_table)
    return serving_table


def list_user_tables(spark, url):
    return rows(
        JdbcTable(
            spark,
            url,
            "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names",
        ).read()
    )


def test_load_upserts_idempotently(spark, lake, served, url):
    tables_before = list_user_tables(spark, url)
    dtypes_before = served.read().dtypes
    database.load(
        lake,
        served,
        table(
            spark,
            SERVING,
            make_daily_bars("A", [1, 1], macd=5, created_at=hours_ago(1e-6)),
        ),
    )
    updates = [
        bar("A", 1, None, volume=2**62 + 1, updated_at=NOW),
        *make_daily_bars("M&M'S é", [2.25] * 5),
    ]
    for _ in range(2):
        assert (
            database.load(
                lake, served, table(spark, SERVING, updates + updates[:2]), batch_rows=4
            )
            == 0
        )
        expected = (
            make_daily_bars("A", [1], macd=5, created_at=hours_ago(1e-6)) + updates
        )
        assert_tables_equal(served.read(), table(spark, SERVING, expected))
    assert (list_user_tables(spark, url), served.read().dtypes) == (
        tables_before,
        dtypes_before,
    )


def test_load_quarantines_invalid_rows_and_writes_valid_rows(spark, lake, served):
    served.execute(
        f'ALTER TABLE {served.name} ADD CONSTRAINT unlucky CHECK ("close" <> 13)'
    )
    invalid_records = [bar(None, 0, 1), bar("X" * 21, 0, 1), bar("B", 0, 1, rsi_14=101)]
    records = make_daily_bars("A", range(40)) + invalid_records + [bar("A ", 0, 99)]
    assert (
        database.load(
            lake, served, table(spark, SERVING, records).coalesce(1), batch_rows=16
        )
        == 5
    )
    assert rows(served.read(), "close_price") == [
        (price,) for price in range(40) if price != 13
    ]
    errors = dict(rows(lake.database_refusals.read(), "ticker", "refusal"))
    assert (
        "UNLUCKY" in errors["A"]
        and "duplicate key" in errors["A "]
        and errors["B"] == "valid_rsi"
    )
    assert (
        database.load(
            lake, served, table(spark, SERVING, make_daily_bars("A", range(1, 41)))
        )
        == 1
    )
    assert rows(
        served.read().filter("close_price BETWEEN 12 AND 14"), "close_price"
    ) == [(12,), (12,), (14,)]


def test_database_enforces_table_constraints(spark, served):
    invalid_records = [
        bar("X" * 21, 0, 1),
        bar("A", 0, 1, low_price=2),
        bar("A", 1, 1, rsi_14=-1),
        bar("A", 2, 1, volume=-1),
    ]
    assert served.upsert(table(spark, SERVING, invalid_records), DAILY_KEY).count() == 4
    assert (
        served.upsert(table(spark, SERVING, []), DAILY_KEY).count()
        == served.read().count()
        == 0
    )
    assert (
        database.read_top_returns(served).count()
        == database.recent_rows(served, []).count()
        == 0
    )


def test_pushes_down_filter_sort_and_limit_on_externally_populated_table(
    spark, url, capsys
):
    external_table = database.get_serving_table(spark, url, "their_features")
    returns = {"'A'": 1, "'b'": 2, "'B'": 2, "'O''K'": 3, "'N'": "NULL"}
    values = [
        f"({ticker}, '{day(n)}', {value})"
        for ticker, value in returns.items()
        for n in range(20)
    ]
    external_table.execute(
        'CREATE TABLE their_features (ticker VARCHAR(20), "DATE" DATE, daily_return DECIMAL(10, 6))',
        f"INSERT INTO their_features VALUES {', '.join(values)}, ('A ', '{day(18)}', 9)",
    )
    training_df = database.read_training_rows(
        external_table, day(3), day(18), ["A", "O'K"]
    )
    assert rows(training_df, *DAILY_KEY) == [
        (ticker, day(n)) for ticker in ("A", "O'K") for n in range(3, 19)
    ]
    top_returns_df = database.read_top_returns(external_table, 2)
    assert rows(top_returns_df, "row_no", *DAILY_KEY) == [
        (1, "O'K", day(19)),
        (2, "B", day(19)),
    ]
    assert rows(
        database.read_top_returns(external_table, 9, day(18), ["A", "N"]), "ticker"
    ) == [("A",)]
    recent_df = database.recent_rows(external_table, ["A", "O'K", "A", "UNKNOWN"], 2)
    assert rows(recent_df, *DAILY_KEY, "row_no") == [
        (ticker, day(17 + n), n) for ticker in ("A", "O'K") for n in (1, 2)
    ]

    def get_query_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    expected_fragments = (
        "*GreaterThanOrEqual(DATE",
        "*LessThanOrEqual(DATE",
        "*In(TICKER",
        "numPartitions=8",
    )
    assert all(
        fragment in get_query_plan(training_df) for fragment in expected_fragments
    )
    assert all(
        "DESC FETCH FIRST 2 ROWS ONLY" in get_query_plan(df)
        for df in (top_returns_df, recent_df)
    )
