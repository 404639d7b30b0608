"""Tests for the daily jobs: downloads, currency conversion, incremental runs and restatements."""

import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tapemill.operators.bars import clean_daily_bars
from tapemill.operators.currency import convert_to_rupees
from tapemill.operators.indicators import compute_daily_features
from tapemill.plans import daily, exports, features
from tapemill.schemas import DAILY_ARRIVALS, DAILY_BARS, FX_RATES, RAW_FILES
from tapemill.settings import IndicatorConfig, Settings
from tapemill.sources.lake import Lake
from tapemill.sources.text_folder import read_text_folder, write_text_folder
from tapemill.sources.vendor import (
    ClientVendor,
    BulkFeedVendor,
    download_daily_bars,
    download_fx_rates,
)
from tests.builders import (
    NAN,
    NOW,
    bar,
    collect_as_dict,
    day,
    hours_ago,
    max_partition_fraction,
    numbered,
    rows,
    make_daily_bars,
    table,
    make_zigzag_prices,
)
from tests.compare import assert_tables_equal
from tests.faults import list_parquet_files, crash_before_rename

SHORT = Settings(
    start_date=day(0), end_date=day(6), indicators=IndicatorConfig(sma=[2], macd=(2, 4))
)


def make_raw_file(ticker, closes, modified_at=NOW):
    lines = [
        f"{day(offset)},{close},{close},{close},{close},100"
        for offset, close in closes.items()
    ]
    return (
        f"{ticker}_raw.csv",
        modified_at,
        "\n".join(["Date,Open,High,Low,Close,Volume", *lines]),
    )


def arrivals(spark, bars, first_id=1):
    return table(spark, DAILY_ARRIVALS, numbered(bars, "arrival_id", first_id))


def tickers(spark, *symbols):
    return table(spark, {"ticker": "string"}, [(symbol,) for symbol in symbols])


@pytest.fixture
def sources(spark, tmp_path):
    raw_files = [
        make_raw_file("M&M.NS", {0: 1, 2: 3}, hours_ago(99)),
        make_raw_file("OTHER", {0: 1}),
    ]
    write_text_folder(table(spark, RAW_FILES, raw_files), str(tmp_path / "raw"))
    return daily.Sources(
        tickers=tickers(spark, "M&M.NS", "NEW", "GONE"),
        folder=str(tmp_path / "raw"),
        vendor=BulkFeedVendor(
            arrivals(
                spark,
                make_daily_bars("M&M.NS", make_zigzag_prices(8))
                + make_daily_bars("NEW", make_zigzag_prices(8), -2),
            )
        ),
        rates=table(spark, FX_RATES, [(day(0), 80.0)]),
    )


@pytest.fixture
def client(tmp_path):
    """Return a fake vendor client that logs each call to a file and fails or returns no data for some tickers."""

    def download(ticker, **request):
        with open(tmp_path / f"{ticker}.calls", "a") as log:
            print(request, file=log)
        attempt = len((tmp_path / f"{ticker}.calls").read_text().splitlines())
        if ticker == "DOWN" or (ticker == "FLAKY" and attempt < 3):
            raise ConnectionError(ticker)
        if ticker == "EMPTY":
            return pd.DataFrame()
        columns = pd.MultiIndex.from_product(
            [["Close", "High", "Low", "Open", "Volume"], [ticker]]
        )
        return pd.DataFrame(
            2.0,
            pd.date_range("2024-12-31 00:15", periods=4, tz="Asia/Kolkata"),
            columns,
        )

    return download


def read_call_counts(folder):
    return {
        path.stem: len(path.read_text().splitlines()) for path in folder.glob("*.calls")
    }


def test_daily_download_skips_ticker_after_three_failed_attempts(
    spark, client, tmp_path
):
    requests = tickers(spark, "GOOD", "FLAKY", "DOWN", "EMPTY").selectExpr(
        "ticker", "DATE '2025-01-01' AS fetch_start", "DATE '2025-01-03' AS fetch_end"
    )
    bars = download_daily_bars(
        ClientVendor(client, connections=2, retry_seconds=0), requests
    )
    assert rows(bars, "ticker", "trade_date") == [
        (ticker, day(n)) for ticker in ("FLAKY", "GOOD") for n in (0, 1)
    ]
    assert read_call_counts(tmp_path) == {"GOOD": 1, "FLAKY": 3, "DOWN": 3, "EMPTY": 3}
    assert (
        tmp_path / "GOOD.calls"
    ).read_text() == "{'start': '2025-01-01', 'end': '2025-01-03'}\n"


def test_intraday_download_does_not_retry_and_preserves_wall_clock_times(
    spark, client, tmp_path
):
    bars = ClientVendor(client, connections=2).intraday_bars(
        tickers(spark, "GOOD", "FLAKY", "EMPTY"), "5m", 5
    )
    assert rows(bars, "ticker", "bar_interval", "bar_ts", "volume") == [
        ("GOOD", "5m", timestamp, 2)
        for timestamp in pd.date_range("2024-12-31 00:15", periods=4)
    ]
    assert read_call_counts(tmp_path) == {"GOOD": 1, "FLAKY": 1, "EMPTY": 1}


def test_download_succeeds_on_third_attempt_after_two_vendor_errors(spark, sources):
    failures = [ConnectionError("made-up outage")] * 2

    def fetch_with_failures(requests):
        if failures:
            raise failures.pop()
        return sources.vendor.daily_bars(requests)

    vendor = SimpleNamespace(daily_bars=fetch_with_failures, retry_seconds=0)
    empty_df = table(spark, DAILY_BARS, [])
    assert (
        daily.download_missing_bars(
            tickers(spark, "NEW"), vendor, empty_df, day(0), day(2)
        ).count()
        == 2
    )


def test_fx_rate_download_includes_full_history(spark):
    vendor = BulkFeedVendor(
        arrivals(
            spark,
            [
                bar("USDINR=X", -2000, 70),
                *make_daily_bars("USDINR=X", [81, 82]),
                bar("A", 0, 1),
            ],
        )
    )
    assert rows(download_fx_rates(spark, vendor, day(1))) == [
        (day(-2000), 70),
        (day(0), 81),
    ]


def test_usd_bars_use_as_of_rate_or_backfill_first_matched_rate(spark):
    rates = table(
        spark, FX_RATES, [(day(2), 80.0), (day(4), 90.0), (day(5), NAN), (day(6), None)]
    )
    days_by_ticker = {
        "US": [0, 5, 400],
        "a.ns": [3],
        "EARLY": [1],
        "A.NS": [3],
        "B.BO": [3],
    }
    bars = table(
        spark,
        DAILY_BARS,
        [
            bar(ticker, n, 2.0)
            for ticker, offsets in days_by_ticker.items()
            for n in offsets
        ],
    )
    assert rows(
        convert_to_rupees(bars, rates),
        "ticker",
        "close_price",
        "volume",
        "currency",
        "fx_rate",
    ) == [
        ("A.NS", 2, 100, "INR", None),
        ("B.BO", 2, 100, "INR", None),
        ("EARLY", 2, 100, "USD", None),
        *[("US", 180, 100, "INR", 90)] * 3,
        ("a.ns", 160, 100, "INR", 80),
    ]
    assert rows(
        convert_to_rupees(bars.where("ticker = 'a.ns'"), rates.limit(0)), "currency"
    ) == [("USD",)]


def test_incremental_refresh_fetches_only_new_days_once_and_picks_up_file_edits(
    lake, sources
):
    first_run_rows = rows(
        daily.refresh_raw_bars(lake, sources, day(0), day(5), NOW),
        "ticker",
        "trade_date",
        "origin",
    )
    assert first_run_rows == [
        *[("M&M.NS", day(offset), "stored") for offset in (0, 2)],
        *[("M&M.NS", day(offset), "fetched") for offset in (3, 4)],
        *[("NEW", day(offset), "fetched") for offset in range(5)],
    ]
    edited_file = Path(sources.folder, "M&M.NS_raw.csv")
    edited_file.write_text(edited_file.read_text().replace(",3.0", ",7.0"))
    written_at = edited_file.stat().st_mtime_ns
    rerun_df = daily.refresh_raw_bars(lake, sources, day(0), day(5), NOW)
    assert edited_file.stat().st_mtime_ns == written_at
    assert rows(rerun_df, "ticker", "trade_date", "origin") == first_run_rows
    assert collect_as_dict(
        rerun_df.where("origin = 'stored'"), "trade_date", "close_price"
    ) == {day(0): 1, day(2): 7}


def test_refreshed_files_are_up_to_date_and_not_reparsed_or_rewritten(
    lake, sources, monkeypatch
):
    def snapshot_raw_files():
        return {
            path: (path.read_bytes(), path.stat().st_mtime_ns)
            for path in Path(sources.folder).iterdir()
        }

    daily.refresh(lake, sources, NOW, SHORT)
    raw_snapshot = snapshot_raw_files()
    clean_files = list_parquet_files(lake.clean_bars.path)
    monkeypatch.setattr(daily, "filed_bars", lambda _: 1 / 0)
    daily.refresh(lake, sources, hours_ago(-1), SHORT)
    report = daily.update_raw_files(lake, sources, day(0), day(6), NOW)
    assert rows(
        report, "ticker", "file_action", "data_lines", "needs_fetch", "freshness"
    ) == [
        ("GONE", "absent", 0, True, "missing"),
        ("M&M.NS", "unchanged", 5, False, "fresh"),
        ("NEW", "unchanged", 6, False, "fresh"),
    ]
    assert (snapshot_raw_files(), list_parquet_files(lake.clean_bars.path)) == (
        raw_snapshot,
        clean_files,
    )


def test_cleaning_after_refresh_preserves_fetched_bars(spark, lake, sources):
    Path(sources.folder, "NEW_raw.csv").write_text(
        f"Date,Open,High,Low,Close,Volume,Adj Close\n{day(0)},1,1,1,1,1,1"
    )
    daily.refresh(lake, sources, NOW, SHORT)
    refreshed_rows = rows(lake.clean_bars.read(), *DAILY_BARS)
    daily.clean_raw_files(
        lake, read_text_folder(spark, sources.folder), sources.rates, NOW
    )
    assert (
        rows(lake.clean_bars.read().where("ticker != 'OTHER'"), *DAILY_BARS)
        == refreshed_rows
    )


def test_interrupted_run_completes_on_retry(lake, sources, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(daily, "update_features", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.refresh(lake, sources, NOW, SHORT)
    report = daily.refresh(lake, sources, NOW, SHORT)
    assert report == daily.RunReport(processed_count=2, failed_count=1, feature_rows=9)
    assert rows(lake.run_log.read(), "ticker", "succeeded", "row_count") == [
        ("GONE", False, 0),
        ("M&M.NS", True, 4),
        ("NEW", True, 5),
    ]
    assert lake.clean_bars.read().count() == 11


def test_single_day_refresh_rewrites_only_its_month_partition(spark, lake, sources):
    feed = arrivals(spark, make_daily_bars("NEW", make_zigzag_prices(125)))
    sources = replace(
        sources, tickers=tickers(spark, "NEW"), vendor=BulkFeedVendor(feed)
    )
    layers = (lake.raw_bars, lake.clean_bars, lake.features, lake.feature_marks)
    daily.refresh(lake, sources, NOW, Settings(start_date=day(0), end_date=day(124)))
    files_before = [list_parquet_files(layer.path) for layer in layers]
    daily.refresh(
        lake, sources, hours_ago(-24), Settings(start_date=day(0), end_date=day(125))
    )
    for layer, files in zip(layers, files_before):
        assert {
            path.parent.name for path in files ^ list_parquet_files(layer.path)
        } == {"month=2025-05-01"}
    rebuilt_df = features.rupee_features(clean_daily_bars(feed), sources.rates)
    assert_tables_equal(lake.features.read().drop("volume"), rebuilt_df.drop("volume"))


def test_incremental_features_match_full_build_after_changes_or_crash(spark, lake):
    def update_and_verify(
        records, indicators=IndicatorConfig(sma=[3], macd=(12, 26), rsi=14)
    ):
        bars = table(spark, DAILY_BARS, records)
        features.update_features(lake, bars, indicators)
        assert_tables_equal(
            lake.features.read(), compute_daily_features(bars, indicators)
        )

    base_bars = (
        make_daily_bars("HALTED", make_zigzag_prices(20))
        + make_daily_bars("DELISTED", make_zigzag_prices(40))
        + make_daily_bars("YOUNG", make_zigzag_prices(50), 55)
    )
    flat_bars = make_daily_bars("FLAT", [*make_zigzag_prices(30), *[5.0] * 70])
    update_and_verify(base_bars + flat_bars[:70])
    update_and_verify(base_bars + flat_bars + make_daily_bars("HALTED", [1, 2], 95))
    assert crash_before_rename(
        4,
        lambda: update_and_verify(
            base_bars + flat_bars + make_daily_bars("HALTED", [8, 9], 95)
        ),
        only="feature_marks",
    )
    update_and_verify(base_bars + flat_bars + make_daily_bars("HALTED", [1, 2], 95))
    update_and_verify(base_bars[:60] + flat_bars[:40])
    update_and_verify(base_bars[:60] + flat_bars[:40], IndicatorConfig(sma=[2]))


def test_run_without_bars_preserves_published_features(spark, lake, sources):
    lake.features.replace(table(spark, DAILY_BARS, make_daily_bars("A", [1])))
    published_files = lake.features.read().inputFiles()
    assert not daily.refresh(
        lake, replace(sources, tickers=tickers(spark, "GONE")), NOW, SHORT
    ).success
    assert lake.features.read().inputFiles() == published_files


def test_cleaning_warns_without_dropping_rows_and_replaces_only_input_tickers(
    spark, lake, sources
):
    lake.clean_bars.replace(
        table(
            spark,
            DAILY_BARS,
            make_daily_bars("A.NS", [9] * 3) + make_daily_bars("UNTOUCHED", [9]),
        )
    )
    raw_files = [
        make_raw_file("A.NS", {0: 0, 9: 1}, hours_ago(25)),
        ("EMPTY_raw.csv", hours_ago(24), ""),
    ]
    daily.clean_raw_files(lake, table(spark, RAW_FILES, raw_files), sources.rates, NOW)
    assert rows(lake.clean_bars.read(), "ticker", "close_price") == [
        ("A.NS", 0),
        ("A.NS", 1),
        ("UNTOUCHED", 9),
    ]
    bar_warnings = [
        "close_not_positive",
        "gap_count",
        "nonpositive_bars",
        "open_not_positive",
        "short_history",
    ]
    assert rows(lake.quality_warnings.read()) == [
        ("A.NS", warning, 1) for warning in (*bar_warnings, "stale_file")
    ]


@pytest.mark.parametrize(
    "corrections",
    [
        [bar("A.NS", 1, None), bar("A.NS", 2, 50.0), bar("A.NS", 9, 60.0)],
        [bar("US", 0, None)],
    ],
    ids=[
        "corrected, removed and new bars",
        "a removal that changes last year's borrowed rate",
    ],
)
def test_restatement_matches_full_rebuild(spark, lake, corrections):
    rates = table(spark, FX_RATES, [(day(0), 80.0), (day(1), 90.0)])
    history = arrivals(
        spark,
        [
            row
            for ticker in ("A.NS", "B.NS", "US")
            for row in make_daily_bars(ticker, make_zigzag_prices(9), -4)
        ],
    )
    late_arrivals = arrivals(spark, corrections, first_id=1_000)
    features.build_features(lake, history, rates, SHORT)
    features.restate_features(lake, late_arrivals, rates, SHORT)
    rebuilt_df = features.rupee_features(
        clean_daily_bars(history.union(late_arrivals)), rates, SHORT.indicators
    )
    assert_tables_equal(lake.features.read(), rebuilt_df)


def test_restatement_retried_after_crash_at_any_rename_matches_full_rebuild(
    spark, lake, tmp_path
):
    rates = table(spark, FX_RATES, [])
    late_arrivals = arrivals(spark, [bar("A.NS", -2, 50.0)], first_id=1_000)
    history = arrivals(
        spark,
        [
            row
            for ticker in ("A.NS", "UNTOUCHED.NS")
            for row in make_daily_bars(ticker, make_zigzag_prices(45), -40)
        ],
    )
    features.build_features(lake, history, rates, SHORT)
    rebuilt_table = features.rupee_features(
        clean_daily_bars(history.union(late_arrivals)), rates, SHORT.indicators
    ).toArrow()
    for step in count():
        root = str(shutil.copytree(lake.root, tmp_path / f"stop-{step}"))
        if not crash_before_rename(
            step,
            lambda: features.restate_features(
                Lake(spark, root), late_arrivals, rates, SHORT
            ),
        ):
            break
        features.restate_features(Lake(spark, root), late_arrivals, rates, SHORT)
        assert_tables_equal(Lake(spark, root).features.read(), rebuilt_table)
    assert step == 10


def test_overwrite_bars_applies_batch_with_lower_ids_and_is_idempotent(spark, lake):
    features.store_arrivals(
        lake, arrivals(spark, make_daily_bars("A", [1, 1]), first_id=100)
    )
    batch = arrivals(spark, make_daily_bars("A", [NAN, 2], first_day=1))
    changes = collect_as_dict(
        features.overwrite_bars(lake, batch), "trade_date", "change_type"
    )
    assert changes == {day(1): "replaced", day(2): "inserted"}
    features.overwrite_bars(lake, batch)
    assert collect_as_dict(lake.vendor_bars.read(), "trade_date", "close_price") == {
        day(0): 1,
        day(1): None,
        day(2): 2,
    }


def test_modeller_export_renames_columns_and_computes_indicators_on_full_history(
    spark, sources, tmp_path
):
    feed = arrivals(
        spark,
        make_daily_bars("A.NS", [1, 3, 5, 7]) + make_daily_bars("B.NS", [1, 2, 3]),
    )
    path = str(tmp_path / "export")
    exports.export_for_modellers(
        feed,
        sources.rates,
        ["A.NS", "UNKNOWN"],
        day(2),
        day(3),
        path,
        IndicatorConfig(sma=[3]),
    )
    assert rows(spark.read.parquet(path), "Ticker", "trade_date", "SMA_3") == [
        ("A.NS", day(2), 3)
    ]


def test_export_by_year_fully_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    exports.export_by_year(
        table(spark, DAILY_BARS, make_daily_bars("OLD", [1], -1)), path
    )
    manifest = exports.export_by_year(
        table(spark, DAILY_BARS, make_daily_bars("A", [NAN, 2]) * 2), path
    )
    assert rows(manifest) == [(2025, "A", 4, 2, day(0), day(1), 2, 2)]
    assert spark.read.parquet(path).count() == len(pd.read_parquet(path)) == 4


def test_feature_build_and_restatement_scale_out_across_partitions(
    spark, lake, tiny_tasks, monkeypatch
):
    def compute_and_record_skew(*args, compute=features.rupee_features):
        max_fractions.append(max_partition_fraction(features_df := compute(*args)))
        return features_df

    max_fractions = []
    symbols = [f"T{i}" for i in range(100)]
    rates = table(spark, FX_RATES, [(day(0), 80.0)])
    history = arrivals(
        spark,
        [
            row
            for symbol in symbols
            for row in make_daily_bars(symbol, make_zigzag_prices(20))
        ],
    )
    late_arrivals = arrivals(
        spark, [bar(symbol, 20, 99.0) for symbol in symbols], first_id=10_000
    )
    rebuilt_df = features.rupee_features(
        clean_daily_bars(history.union(late_arrivals)), rates, SHORT.indicators
    )
    monkeypatch.setattr(features, "rupee_features", compute_and_record_skew)
    features.build_features(lake, history, rates, SHORT)
    features.restate_features(lake, late_arrivals, rates, SHORT)
    assert len(max_fractions) == 2 and max(max_fractions) < 0.25
    assert_tables_equal(lake.features.read(), rebuilt_df)
