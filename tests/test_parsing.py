"""Test strict text parsing. All malformed files, timestamps and responses are synthetic."""

from datetime import date, datetime

import pytest

from tapemill.columns import INTRADAY_KEY
from tapemill.functions.parsing import extract_json_identifier, parse_wall_clock
from tapemill.operators import csv_files
from tapemill.operators.bars import deduplicate_intraday_bars
from tapemill.operators.layouts import union_standardized, to_modeller_names
from tapemill.plans.daily import filed_bars
from tapemill.plans.exports import export_csv_files
from tapemill.schemas import DAILY_BARS, RAW_FILES
from tapemill.sources.text_folder import read_text_folder, write_text_folder
from tests.builders import NOW, bar, collect_as_dict, day, rows, table
from tests.compare import assert_tables_equal


def files(spark, file_contents):
    return csv_files.ticker_files(
        table(
            spark,
            RAW_FILES,
            [(name, NOW, text) for name, text in file_contents.items()],
        )
    )


def apply_parser(spark, parser, texts):
    input_df = table(spark, {"text": "string"}, [(text,) for text in texts])
    return collect_as_dict(
        input_df.withColumn("value", parser("text")), "text", "value"
    )


def test_parses_only_plain_finite_numbers(spark):
    cases = {"1200.0": 1200, " -1.5e2 ": -150, "+.5": 0.5, "7.": 7}
    cases |= dict.fromkeys(
        [
            "NaN",
            "inf",
            "1e999",
            "12.5d",
            "0x10",
            "1_000",
            "",
            ".",
            "1 2",
            "\t3",
            '"4"',
            "١٢",
        ]
    )
    text = "Date,Close\n" + "\n".join(f"2025-01-01,{cell}" for cell in cases)
    actual = collect_as_dict(
        csv_files.parse_lines(files(spark, {"A_raw.csv": text})),
        "line_no",
        "close_price",
    )
    assert list(actual.values()) == list(cases.values())


def test_parses_only_valid_dates(spark):
    cases = dict.fromkeys(
        ["2025-01-01", " 2025-01-01 ", "2025-01-01 23:00:00-05:00"], day(0)
    )
    cases |= dict.fromkeys(
        [
            "2025-02-30",
            "2025-1-1",
            "2025",
            "2025-01-01T00:00",
            "0000-01-01",
            "Ticker",
            " ",
        ]
    )
    text = "Date\r\n" + "\r\n".join(cases)
    actual = collect_as_dict(
        csv_files.parse_lines(files(spark, {"A_raw.csv": text})),
        "line_no",
        "trade_date",
    )
    assert list(actual.values()) == list(cases.values())


def test_parses_each_file_using_its_own_header(spark):
    file_contents = {
        "A_raw.csv": "Close, VOLUME ,close,Close.1,Closed\r\n2025-01-01,5,x,2,9,9\r\n\r\n2025-01-02,6\r\n",
        "B_raw.csv": "Date,Adj Close,Close\n2025-01-01,3,4",
        "EMPTY_raw.csv": "",
        "_raw.csv": "Date,Close\n2025-01-01,1",
        "C_raw.csv.bak": "Date,Close\n2025-01-01,1",
    }
    lines_df = csv_files.parse_lines(files(spark, file_contents))
    assert rows(
        lines_df, "ticker", "line_no", "close_price", "volume", "adj_close"
    ) == [
        ("A", 2, 2, 5, None),
        ("A", 4, None, 6, None),
        ("B", 2, 4, None, 3),
    ]


def test_intraday_file_bars_have_lower_precedence_than_fetched_bars(spark, tmp_path):
    (tmp_path / "older").mkdir()
    text = "Datetime,Close,Volume\n2025-01-01 09:15:00,1,7.0\n2025-01-01 09:15:00+05:30,2,7.0\nTicker,A_B,A_B"
    for name in ("A_B_5m_raw.csv", "5m_raw.csv", "older/C_5m_raw.csv"):
        (tmp_path / name).write_text(text)
    lines_df = csv_files.parse_lines(
        csv_files.select_intraday_files(read_text_folder(spark, str(tmp_path)))
    )
    bars_df = deduplicate_intraday_bars(
        csv_files.to_intraday_arrivals(lines_df)
    ).filter("arrival_id < 0")
    assert rows(bars_df, *INTRADAY_KEY, "close_price", "volume") == [
        ("A_B", "5m", datetime(2025, 1, 1, 9, 15), 2, 7)
    ]


def test_audit_accounts_for_every_line(spark):
    lines = [
        "junk",
        "2025-01-01,1,1,1,1,1,1",
        "2025-01-01,1,1,1,1,1,",
        "2025-01-02,,,,,,",
        "2025-01-02,1,1,1,1,1,1",
    ]
    file_contents = {
        "A_raw.csv": "\n".join(["Date,Open,High,Low,Close,Volume,Adj Close", *lines]),
        "EMPTY_raw.csv": "",
    }
    assert rows(csv_files.audit_lines(files(spark, file_contents))) == [
        ("A", 5, 1, 2, 1, 1, day(1), day(1)),
        ("EMPTY", 0, 0, 0, 0, 0, None, None),
    ]


def test_csv_round_trip_with_special_characters_in_file_names(spark, tmp_path):
    tickers = [
        "M&M.NS",
        "^IDX",
        "A B+C",
        "a/b:c",
        "_HIDDEN",
        ".DOT",
        "100%41",
        "[x]*{y}?#",
        "Ünï",
        "USDINR=X",
    ]
    records = [bar(ticker, 0, 0.1 + 0.2) for ticker in tickers] + [
        bar("^IDX", 1, 1e-7, high_price=None, volume=1e15)
    ]
    bars_df = table(spark, DAILY_BARS, records)
    folder = str(tmp_path / "raw files")
    assert export_csv_files(bars_df, folder) == len(tickers)
    assert (
        (tmp_path / "raw files" / "M&M.NS_raw.csv")
        .read_text()
        .startswith("Date,Open,High,Low,Close,Volume\n")
    )
    assert_tables_equal(
        filed_bars(csv_files.ticker_files(read_text_folder(spark, folder))).drop(
            "adj_close"
        ),
        bars_df,
    )


def test_folder_restore_preserves_mtimes_and_rejects_overwrite(spark, tmp_path):
    archive_df = table(spark, RAW_FILES, [("A_raw.csv", NOW, "Date\r\n✓")])
    folder = str(tmp_path / "raw")
    assert read_text_folder(spark, folder).isEmpty()
    write_text_folder(archive_df, folder)
    assert_tables_equal(read_text_folder(spark, folder).drop("size"), archive_df)
    with pytest.raises(FileExistsError):
        write_text_folder(archive_df, folder)


def test_bar_timestamps_preserve_exchange_local_time(spark):
    valid_inputs = [
        "2025-03-09 02:30:00",
        "2025-03-09 02:30:00+05:30",
        "2025-03-09 02:30:00-05:00",
    ]
    invalid_inputs = [
        "2025-12-32 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025-03-09T02:30:00",
        "NaT",
        "",
        None,
    ]
    invalid_inputs += [
        "2025-03-09 02:30:00Z",
        "2025-03-09 02:30:00\n",
        " 2025-03-09 02:30:00",
        "2025-03-09",
    ]
    expected = dict.fromkeys(valid_inputs, datetime(2025, 3, 9, 2, 30)) | dict.fromkeys(
        invalid_inputs
    )
    assert apply_parser(spark, parse_wall_clock, expected) == expected


def test_job_id_must_be_nonempty_string_or_nonzero_integer(spark):
    expected = {
        '{"id": 7, "job_id": "j"}': "j",
        '{"job_id": "", "id": -7}': "-7",
        '{"job_id": 0, "id": "0"}': "0",
        ' {"id": 1, "id": 2} ': "2",
        '{"id": 123456789012345678901234}': "123456789012345678901234",
    }
    expected |= dict.fromkeys(
        [
            '{"id": 1.5}',
            '{"id": 12.0}',
            '{"id": true}',
            '{"id": [1]}',
            '{"data": {"id": 1}}',
        ]
    )
    expected |= dict.fromkeys(['{"ID": 1}', '[{"id": 1}]', "{'id': 1}", '{"id": 1} ok'])
    expected |= dict.fromkeys(['{"id": 1, "s": "cut', "", None])
    assert (
        apply_parser(
            spark, lambda body: extract_json_identifier(body, "job_id", "id"), expected
        )
        == expected
    )


def test_union_standardizes_legacy_column_names(spark):
    legacy_schema = {
        "Ticker": "string",
        "Date": "string",
        "Close": "double",
        "Close.1": "double",
        "ma_20": "double",
    }
    current_schema = {
        "ticker": "string",
        "trade_date": "date",
        "close_price": "double",
        "Adj Close": "double",
    }
    dfs = [
        table(
            spark,
            legacy_schema,
            [("A", "2025-01-01", None, 2, 3), ("A", "junk", 1, 2, 3)],
        ),
        table(spark, current_schema, [("B", date(2025, 1, 2), 4, 5)]),
    ]
    assert rows(
        union_standardized(dfs),
        "ticker",
        "trade_date",
        "close_price",
        "sma_20",
        "adj_close",
    ) == [
        ("A", day(0), 2, 3, None),
        ("A", None, 1, 3, None),
        ("B", day(1), 4, None, 5),
    ]


def test_modeller_names_preserve_indicator_periods():
    column_names = [
        "ticker",
        "trade_date",
        "daily_return",
        "sma_10",
        "rsi_14",
        "macd",
        "volatility",
    ]
    assert to_modeller_names(column_names) == [
        "Ticker",
        "trade_date",
        "Return",
        "SMA_10",
        "RSI_14",
        "MACD",
        "Volatility",
    ]
