"""Test split reads of large files and incremental writes in the intraday CSV layers. All files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapemill import workspace
from tapemill.operators import csv_files
from tapemill.operators.bars import filter_complete_bars, parse_intraday_times
from tapemill.operators.indicators import intraday_features
from tapemill.plans import intraday, intraday_files
from tapemill.schemas import INTRADAY_ARRIVALS, RAW_FILES
from tapemill.session import configured
from tapemill.sources.text_folder import read_text_folder, write_text_folder
from tapemill.sources.vendor import BulkFeedVendor, fetch_and_materialize
from tests.builders import NOW, day, rows, table, make_zigzag_prices
from tests.compare import assert_tables_equal
from tests.faults import SimulatedCrash, crash_before_rename

HEADER = "Datetime,Open,High,Low,Close,Volume"


def line(day_offset, price, volume=1):
    return f"{day(day_offset)} 10:00:00,{price},{price},{price},{price},{volume}"


def make_feed_df(spark, prices, ticker="A"):
    """Build a vendor feed with one hourly bar for each day offset in `prices`."""
    records = [
        (n, ticker, "60m", f"{day(n)} 10:00:00", *[price] * 4, 1, NOW)
        for n, price in prices.items()
    ]
    return table(spark, INTRADAY_ARRIVALS, records)


@pytest.fixture
def layers(tmp_path):
    """Return CSV layers with six weeks of raw data for two tickers."""
    (tmp_path / "raw").mkdir()
    for ticker in "AB":
        lines = [
            line(day_offset, price)
            for day_offset, price in enumerate(make_zigzag_prices(40))
        ]
        (tmp_path / "raw" / f"{ticker}_60m_raw.csv").write_text(
            "\n".join([HEADER, *lines])
        )
    return intraday_files.CsvLayers(
        *(str(tmp_path / name) for name in ("raw", "cleaned", "final"))
    )


@pytest.fixture
def refresh(spark, lake, layers, tmp_path):
    """Provide a function that refreshes from the given prices for ticker A and returns the written file names."""

    def get_file_mtimes():
        return {
            (path.name, path.stat().st_mtime_ns) for path in tmp_path.rglob("*.csv")
        }

    def run_refresh(prices):
        mtimes_before = get_file_mtimes()
        tickers_df = table(spark, {"ticker": "string"}, ["A", "B"])
        intraday_files.refresh_files(
            lake,
            layers,
            tickers_df,
            BulkFeedVendor(intraday=make_feed_df(spark, prices)),
            ["60m"],
        )
        return sorted(name for name, _ in get_file_mtimes() - mtimes_before)

    return run_refresh


def test_split_read_of_large_file_matches_whole_file_read(spark, tmp_path):
    malformed_lines = [
        "",
        "\r",
        "junk",
        "é" * 3_000,
        f"{line(1, 2)}\r\r",
        f"{line(2, 3)}\rtail",
    ]
    body = [
        (
            f"{line(n, n)}\r"
            if n % 3
            else malformed_lines[n % 7 % 6] if n % 2 else line(n, n)
        )
        for n in range(1_500)
    ]
    file_contents = {
        "BIG_1m_raw.csv": "\n".join(["Datetime,Volume,Close,Low,High,Open\r", *body]),
        "M&M +%41^é_5m_raw.csv": f"\ufeff{HEADER}\r\n{line(0, 1)}\r\n{line(1, 2)}\r",
        "_A_5m_raw.csv": f"{HEADER}\n{line(0, 1)}\r",
        "B_5m_raw.csv": f"\ufeff{HEADER}\r\n{line(0, 1)}\r\n",
        "HEADLESS_5m_raw.csv": f"\n{line(0, 1)}\n",
        "EMPTY_5m_raw.csv": "",
        "A_5m_raw.csv.bak": f"{HEADER}\n{line(0, 1)}",
    }
    folder = str(tmp_path / "raw")
    write_text_folder(
        table(
            spark,
            RAW_FILES,
            [(name, NOW, text) for name, text in file_contents.items()],
        ),
        folder,
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        lines_df = intraday_files.read_unpartitioned_lines(spark, folder)
        assert_tables_equal(
            lines_df,
            csv_files.parse_lines(
                csv_files.select_intraday_files(read_text_folder(spark, folder))
            ),
        )
        assert (
            lines_df.filter("ticker = 'BIG'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 5
        )


def test_missing_or_empty_folder_returns_no_lines(spark, tmp_path):
    assert [
        intraday_files.read_raw_lines(spark, str(path)).count()
        for path in (tmp_path, tmp_path / "none")
    ] == [0, 0]


def test_refresh_writes_only_changed_weeks(spark, layers, refresh):
    assert len(refresh({39: make_zigzag_prices(40)[39]})) == 2 * 2 * 6
    assert refresh({30: 7.0, 39: make_zigzag_prices(40)[39]}) == [
        "2025-01-27_A_60m_cleaned.csv",
        "2025-01-27_A_60m_final.csv",
        "2025-01-27_A_60m_raw.csv",
        "2025-02-03_A_60m_final.csv",
    ]
    assert refresh({30: 7.0}) == []


@pytest.mark.parametrize("layer", ["final", "cleaned"])
def test_refresh_recovers_from_crash_between_layers(
    spark, layers, refresh, monkeypatch, layer
):
    def write_or_crash(
        files_df, folder, original_write=intraday_files.write_text_files
    ):
        if folder == getattr(layers, layer):
            raise SimulatedCrash
        return original_write(files_df, folder)

    refresh({})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(intraday_files, "write_text_files", write_or_crash)
        refresh({30: 7.0})
    assert "2025-01-27_A_60m_cleaned.csv" in refresh({})
    stored_df = intraday_files.read_stored_indicators(spark, layers)
    bars_df = csv_files.deduplicate_intraday_lines(
        intraday_files.read_raw_lines(spark, layers.raw)
    )
    assert_tables_equal(stored_df, intraday_features(bars_df).select(stored_df.columns))


def test_import_applies_latest_refresh_without_overwriting_fetched_bars(
    spark, lake, layers
):
    def refresh_and_import(prices):
        vendor = BulkFeedVendor(intraday=make_feed_df(spark, prices))
        intraday_files.update_raw_weekly_files(
            layers.raw, table(spark, {"ticker": "string"}, ["A"]), vendor, ["60m"]
        )
        return rows(
            intraday_files.import_files(lake, layers.raw).selectExpr(
                "date(bar_ts) AS day", "change_type"
            )
        )

    Path(layers.raw, "C_1m_raw.csv").write_text(f"{HEADER}\n{line(0, 1, volume=2.5)}")
    intraday.merge_fetched_bars(
        lake, parse_intraday_times(make_feed_df(spark, {0: 5.0}))
    )
    assert intraday_files.import_files(lake, layers.raw).count() == 80
    assert refresh_and_import({39: 1.0, 40: 2.0}) == [
        (day(39), "revised"),
        (day(40), "added"),
    ]
    assert refresh_and_import({40: None}) == [(day(40), "revised")]
    edge_cases_df = lake.intraday_raw.read().filter(
        "close_price IS NULL OR close_price < 100"
    )
    assert rows(edge_cases_df, "close_price", "filed_volume") == [
        (1, 1),
        (1, 2.5),
        (5, None),
        (None, 1),
    ]


def test_retry_builds_all_series_after_initial_feature_write_crashes(spark, lake):
    history_df = parse_intraday_times(
        make_feed_df(spark, dict(enumerate(make_zigzag_prices(40))), "OLD")
    )
    fetched_df = parse_intraday_times(
        make_feed_df(spark, dict(enumerate(make_zigzag_prices(30), 20)))
    )
    intraday.merge_fetched_bars(lake, history_df)
    assert crash_before_rename(
        0, lambda: intraday.refresh_features(lake, fetched_df), only="intraday/features"
    )
    intraday.refresh_features(lake, fetched_df)
    assert_tables_equal(
        lake.intraday_features.read(),
        intraday_features(filter_complete_bars(history_df.union(fetched_df))),
    )


def test_fetch_suppresses_vendor_errors_but_raises_write_errors(
    spark, tmp_path, monkeypatch
):
    assert fetch_and_materialize(lambda: 1 / 0, "bars") is None
    (tmp_path / "not-a-folder").touch()
    monkeypatch.setattr(
        workspace, "shared_folder", lambda _: str(tmp_path / "not-a-folder")
    )
    with pytest.raises(Exception, match="not-a-folder"):
        fetch_and_materialize(lambda: spark.range(1), "bars")
