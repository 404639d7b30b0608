"""Tests for serving table syncs, database mirroring and lookups."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tapemill.columns import DAILY_KEY
from tapemill.operators import lookups, market
from tapemill.operators.constraints import accepted_rows, rejected_rows
from tapemill.plans.sync import sync_features
from tapemill.schemas import FEATURE_SNAPSHOTS, SERVING
from tapemill.sources import catalog
from tapemill.sources.database import Database
from tests.builders import (
    INF,
    NAN,
    NOW,
    bar,
    collect_as_dict,
    day,
    hours_ago,
    collect_sorted_columns,
    numbered,
    rows,
    make_daily_bars,
    table,
)
from tests.compare import assert_tables_equal
from tests.faults import list_parquet_files, corrupt_parquet_files


def dataset(spark, records):
    return table(spark, FEATURE_SNAPSHOTS, numbered(records, "row_id"))


def test_casts_values_using_shortest_string_representation(spark):
    record = bar(
        "A", 0, 102.675, volume=1286852.9, macd=-0.00005, rsi_14=100.004, volatility=NAN
    )
    accepted_df = accepted_rows(dataset(spark, [record]))
    assert rows(
        accepted_df, "close_price", "volume", "macd", "rsi_14", "volatility"
    ) == [(Decimal("102.68"), 1286852, Decimal("-0.0001"), 100, None)]


def test_rejected_rows_list_all_violations(spark):
    records = [
        bar("X" * 21, 0, 1.0, high_price=0.5, rsi_14=100.005, volume=-1, macd=INF),
        bar("A", 0, 9999999999.995),
        bar("A", 0, 1.0, volume=2.0**63),
        bar("A", 0, 1.0, trade_date=None),
        bar("X" * 20, 0, 1.0, high_price=0.996, low_price=None, volume=-0.9),
    ]
    assert collect_as_dict(
        rejected_rows(dataset(spark, records)), "row_id", "violations"
    ) == {
        1: "ticker_length,overflow,valid_ohlc,valid_rsi,positive_volume",
        2: "overflow",
        3: "overflow",
        4: "missing_key",
    }


def test_sync_upserts_and_quarantines_idempotently(spark, lake):
    lake.serving.replace(
        table(
            spark,
            SERVING,
            make_daily_bars("A", [1, 1], -1, macd=5, created_at=hours_ago(9)),
        )
    )
    incoming_df = dataset(
        spark, [bar("A", 0, 2.0), bar("A", 0, 3.0), bar("A", 0, INF), bar("B", 0, 4.0)]
    )

    files_before = list_parquet_files(lake.serving.path)
    dry_run_report = sync_features(lake, incoming_df, NOW, dry_run=True)
    assert (
        dry_run_report.accepted_rows,
        dry_run_report.rejected_rows,
        dry_run_report.wrote_rows,
    ) == (3, 1, False)
    assert (
        list_parquet_files(lake.serving.path) == files_before
        and not lake.quarantine.exists()
    )

    for _ in range(2):
        report = sync_features(lake, incoming_df, NOW)
        assert (report.total_rows, report.accepted_rows, report.rejected_rows) == (
            4,
            3,
            1,
        )
        assert rows(
            lake.serving.read(),
            "ticker",
            "close_price",
            "macd",
            "created_at",
            "updated_at",
        ) == [
            ("A", 1, 5, hours_ago(9), None),
            ("A", 3, None, hours_ago(9), NOW),
            ("B", 4, None, NOW, NOW),
        ]
        assert rows(lake.quarantine.read(), "close_price", "violations") == [
            (INF, "overflow")
        ]


def test_sync_raises_on_missing_column_before_writing(spark, lake):
    lake.serving.replace(table(spark, SERVING, make_daily_bars("A", [1], rsi_14=50)))
    files_before = list_parquet_files(lake.serving.path)
    with pytest.raises(ValueError, match="rsi_14"):
        sync_features(
            lake,
            dataset(spark, make_daily_bars("A", [2.0])).withColumnRenamed(
                "rsi_14", "rsi_10"
            ),
            NOW,
        )
    assert (
        list_parquet_files(lake.serving.path) == files_before
        and not lake.quarantine.exists()
    )


def test_sync_and_range_read_prune_month_partitions(spark, lake):
    lake.serving.replace(table(spark, SERVING, make_daily_bars("A", range(90))))
    files_before = list_parquet_files(lake.serving.path)
    sync_features(lake, dataset(spark, [bar("A", 40, 2.0)]).drop("adj_close"), NOW)
    assert {
        path.parent.name
        for path in files_before ^ list_parquet_files(lake.serving.path)
    } == {"month=2025-02-01"}
    assert lake.serving.read().count() == 90
    corrupt_parquet_files(lake.serving.path, "month=2025-0[12]-01")
    assert len(rows(lake.serving.between(day(70)))) == 20


def test_mirror_preserves_values_and_distinguishes_padded_tickers(spark):
    edge_values = {
        "created_at": hours_ago(1e-6),
        "daily_return": "-0.000001",
        "volume": 2**63 - 1,
    }
    updates = (
        make_daily_bars("A", [9999999999.99, None], 1, **edge_values)
        + make_daily_bars("A ", [3], 1)
        + make_daily_bars("L" * 5000, [3])
    )
    database = replace(Database.from_session(spark), connections=1)
    database.upsert(
        table(spark, SERVING, make_daily_bars("A", [1, 1])), "mirror", DAILY_KEY
    )
    report = database.upsert(
        table(spark, SERVING, updates), "mirror", DAILY_KEY, batch_rows=3
    )
    assert (report.loaded_rows, report.batches, report.failed_batches) == (4, 2, 0)
    assert_tables_equal(
        database.read("mirror", SERVING),
        table(spark, SERVING, make_daily_bars("A", [1]) + updates),
    )
    assert rows(
        database.read("mirror", {"ticker": "string"}, where="close_price IS NULL")
    ) == [("A",)]


def test_cluster_without_database_mirrors_to_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up:7077")
    monkeypatch.setattr("tapemill.workspace.shared_folder", lambda _: tmp_path.as_uri())
    database = Database.from_session(spark)
    serving_df = table(
        spark, SERVING, make_daily_bars("A", [1, 2]) + make_daily_bars("B", [3])
    )
    for _ in range(2):
        database.upsert(serving_df, "mirror", DAILY_KEY, series=["ticker"])
    assert len(list(tmp_path.rglob("mirror.db"))) == 1
    assert_tables_equal(database.read("mirror", SERVING), serving_df)


def test_invalid_row_fails_only_its_own_batch(spark):
    database = replace(Database.from_session(spark), connections=3)
    records = [*make_daily_bars("A", range(90)), bar(None, 0, 1)]
    report = database.upsert(
        table(spark, SERVING, records), "mirror", DAILY_KEY, batch_rows=10
    )
    assert (report.total_rows, report.failed_batches) == (91, 1)
    assert 10 <= report.batches <= 12 and 1 <= report.failed_rows <= 10
    assert database.read("mirror", SERVING).count() == report.loaded_rows


def test_snapshot_falls_back_to_dataset_when_serving_table_is_empty(spark):
    records = [
        bar("A", 0, 1.0),
        bar("B", 1, 2.0),
        bar("B", 1, NAN),
        bar("B", 0, 3.0),
        bar("C", 0, 4.0),
    ]
    snapshot_df = lookups.get_latest_snapshot(
        table(spark, SERVING, []), dataset(spark, records), limit=2
    )
    assert rows(snapshot_df, "row_no", "ticker", "close_price", "origin") == [
        (1, "B", None, "dataset"),
        (2, "A", 1, "dataset"),
    ]


def test_pagination_has_no_overlaps_or_gaps(spark):
    serving_df = table(
        spark,
        SERVING,
        make_daily_bars("B", [1, None, 2]) + make_daily_bars("A", [2, 2]),
    )
    pages = [
        rows(
            lookups.page(serving_df, n, 2, "close_price"),
            "row_no",
            "ticker",
            "trade_date",
        )
        for n in range(4)
    ]
    assert pages == [
        [(1, "A", day(0)), (2, "A", day(1))],
        [(3, "B", day(2)), (4, "B", day(0))],
        [(5, "B", day(1))],
        [],
    ]


@pytest.mark.parametrize("number", [3, 9])
def test_deep_pagination_returns_page_without_collecting_preceding_rows(
    spark, tiny_segments, number
):
    closes = [*range(150), *[99] * 100, *[None] * 25]
    sorted_indices = sorted(
        range(275), key=lambda n: (closes[n] is None, -(closes[n] or 0), n)
    )
    expected = [(row_no, day(n)) for row_no, n in enumerate(sorted_indices, 1)][
        number * 27 :
    ][:27]
    page_df = lookups.page(
        table(spark, SERVING, make_daily_bars("A", closes)), number, 27, "close_price"
    )
    assert rows(page_df, "row_no", "trade_date") == expected


def test_rsi_screen_numbers_rows_consecutively_across_partitions(spark, tiny_segments):
    serving_df = table(
        spark,
        SERVING,
        [bar(f"T{n:03}", 0, 1, rsi_14=30 if n > 9 else 30.01) for n in range(200)],
    )
    result = collect_sorted_columns(
        lookups.screen_by_rsi(serving_df, day=day(0)), "row_no"
    )
    assert result["ticker"] == [f"T{n:03}" for n in range(10, 200)]
    assert result["row_no"] == list(range(1, 191))


@pytest.mark.parametrize(
    ("start", "limit", "expected"),
    [(None, 0, [1, 2, 3]), (day(1), None, [2, 3]), (None, 1, [1])],
)
def test_ticker_series_supports_optional_start_and_limit(spark, start, limit, expected):
    serving_df = table(spark, SERVING, make_daily_bars("A", [1, 2, 3]))
    assert (
        collect_sorted_columns(
            lookups.get_ticker_series(serving_df, start, limit), "row_no"
        )["close_price"]
        == expected
    )


def test_training_data_filters_tickers_and_excludes_future_dates(spark):
    serving_df = table(
        spark,
        SERVING,
        [
            *make_daily_bars("A", [1, 2]),
            bar("A", 99_999, 3),
            *make_daily_bars("B", [4, 5]),
        ],
    )
    assert rows(
        lookups.get_training_data(serving_df, day(1), tickers=["A"]), "close_price"
    ) == [(2,)]


def test_ticker_stats_handle_degenerate_inputs(spark):
    records = make_daily_bars("FLAT", [0, 5], daily_return=0.1) + [
        bar("NEG", 0, 4, volume=-1),
        bar("NEG", 1, 5, volume=-2),
    ]
    stats_df = market.compute_ticker_stats(
        table(spark, SERVING, records), day(0), day(1)
    )
    assert rows(
        stats_df,
        "ticker",
        "std_return",
        "sharpe_ratio",
        "avg_volume",
        "price_change_pct",
    ) == [
        ("FLAT", 0, 0, 100, None),
        ("NEG", None, 0, -1, 25),
    ]


def test_histogram_edges_are_exact(spark):
    returns = [0.1, 0.3, 0.4, None]
    serving_df = table(
        spark,
        SERVING,
        [bar("A", n, 7, daily_return=value) for n, value in enumerate(returns)],
    )
    histograms_df = market.compute_histograms(
        serving_df, {"daily_return": 3, "close_price": 5, "macd": 5}
    )
    assert rows(histograms_df, "feature", "bin_no", "value_count") == [
        ("close_price", 1, 4),
        ("daily_return", 1, 1),
        ("daily_return", 2, 0),
        ("daily_return", 3, 2),
    ]


def test_range_function_is_callable_from_sql(spark):
    catalog.register_range_function(
        table(
            spark,
            SERVING,
            make_daily_bars("A", [1, 2, 3]) + make_daily_bars("a", [4, 5, 6]),
        )
    )
    result_df = spark.sql(
        "SELECT close_price FROM get_ticker_data('A', DATE '2025-01-02', DATE '2025-01-03')"
    )
    assert rows(result_df) == [(2,), (3,)]
