"""Test vendor polling as a streaming source, using fake clients and synthetic bars."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import product

import pandas as pd
import pytest

from tapemill.operators.bars import filter_complete_bars
from tapemill.operators.indicators import intraday_features
from tapemill.schemas import INTRADAY_ARRIVALS
from tapemill.sources import recorded
from tapemill.sources.polling import Poller, PollSchedule, read_single_poll
from tapemill.sources.recorded import create_replay_client
from tapemill.streaming import intraday
from tapemill.streaming.arrivals import drain_and_stop
from tests.builders import NOW, day, hours_ago, rows, table
from tests.compare import assert_tables_equal


def midnight(day_of_month):
    return datetime(2025, 3, day_of_month, tzinfo=UTC)


def tickers(spark, *symbols):
    return table(spark, {"ticker": "string"}, [(symbol,) for symbol in symbols])


@pytest.fixture
def client(tmp_path):
    """Fake client that returns the last 48 hourly bars with poll-dependent prices and logs each call to a file."""

    def download(ticker, *, interval, period, end):
        with open(tmp_path / "calls", "a") as log:
            log.write(f"{ticker} {end.day}\n")
        if ticker == "DOWN":
            raise ConnectionError(ticker)
        timestamps = pd.date_range(
            end=end, periods=0 if ticker == "EMPTY" else 48, freq="h"
        )
        prices = 100.0 + end.day + timestamps.hour * 7 % 11
        return pd.DataFrame(
            dict.fromkeys(["Open", "High", "Low", "Close", "Volume"], prices),
            timestamps,
        )

    return download


def test_restarted_stream_resumes_from_first_uncommitted_poll(
    spark, lake, client, tmp_path, monkeypatch
):
    def poll_until(last_day):
        schedule = PollSchedule(midnight(3), timedelta(days=1), midnight(last_day))
        tickers_df = tickers(spark, "A", "A", "DOWN", "EMPTY", "")
        drain_and_stop(
            intraday.start_intraday_stream(
                lake, Poller(client, ["60m"], 2, connections=2), tickers_df, schedule, 2
            )
        )

    def refresh_then_fail_on_second_batch(
        *args, original_refresh=intraday.refresh_features
    ):
        original_refresh(*args)
        if next(batch_ids):
            raise RuntimeError("made-up stop")

    batch_ids = iter([0, 1])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(intraday, "refresh_features", refresh_then_fail_on_second_batch)
        poll_until(7)
    for last_day in (7, 5, 8):
        poll_until(last_day)

    expected_calls = {
        f"{symbol} {n}": 2 if n in (5, 6) else 1
        for symbol in ("A", "DOWN", "EMPTY")
        for n in range(3, 9)
    }
    assert Counter((tmp_path / "calls").read_text().splitlines()) == expected_calls
    stored_df = lake.intraday_raw.read()
    assert stored_df.count() == 7 * 24
    assert rows(
        stored_df.where("hour(bar_ts) = 0"),
        "close_price",
        "first_polled_at",
        "last_polled_at",
    ) == [
        (100 + last, midnight(first), midnight(last))
        for first, last in [(3, 3), (3, 4), (4, 5), (5, 6), (6, 7), (7, 8), (8, 8)]
    ]
    assert_tables_equal(
        lake.intraday_features.read(),
        intraday_features(filter_complete_bars(stored_df)),
    )


def test_replay_client_returns_sessions_and_versions_as_of_poll_time(spark):
    def make_arrival(arrival_id, day_offset, price, age_hours, volume=1, ticker="A"):
        return (
            arrival_id,
            ticker,
            "5m",
            f"{day(day_offset)} 10:00:00+05:30",
            *[price] * 4,
            volume,
            hours_ago(age_hours),
        )

    records = [
        make_arrival(1, 0, 1.0, 9),
        make_arrival(2, 5, 2.0, 9),
        make_arrival(4, 6, None, 0, None),
        make_arrival(3, 6, 3.0, 1),
    ]
    records += [
        make_arrival(5, 5, 5.0, 0, 2**62 + 1),
        make_arrival(6, 7, 6.0, -1e-6),
        make_arrival(7, 9, 7.0, 9, ticker="OTHER"),
    ]
    poller = Poller(
        create_replay_client(table(spark, INTRADAY_ARRIVALS, records)),
        ["5m", "1m"],
        2,
        connections=2,
    )
    bars_df = read_single_poll(poller, tickers(spark, "A", "UNKNOWN"), NOW)
    assert rows(bars_df, "bar_ts", "close_price", "volume", "polled_at") == [
        (datetime(2025, 1, 6, 10), 5.0, 2**62 + 1, NOW),
        (datetime(2025, 1, 7, 10), None, None, NOW),
    ]


@pytest.mark.parametrize("held_rows", [0, 100_000])
def test_replay_client_caches_reads_within_row_limit(spark, monkeypatch, held_rows):
    def spy_by_series(row_group, original_by_series=recorded._by_series):
        read_sizes.append(len(row_group))
        return original_by_series(row_group)

    read_sizes, symbols = [], ["A", "L" * 5_000, "É"]
    versions = [
        (symbol, day_offset, age_hours)
        for symbol in symbols
        for day_offset in range(300)
        for age_hours in (2, 1, 0)
    ]
    records = [
        (
            arrival_id,
            symbol,
            "5m",
            f"{day(day_offset)} 10:00:00",
            *[day_offset + age_hours / 4] * 4,
            1,
            hours_ago(age_hours),
        )
        for arrival_id, (symbol, day_offset, age_hours) in enumerate(versions)
    ]
    monkeypatch.setattr(recorded, "_ROW_GROUP_BYTES", 4_000)
    monkeypatch.setattr(recorded, "_HELD_ROWS", held_rows)
    monkeypatch.setattr(recorded, "_by_series", spy_by_series)
    client = create_replay_client(table(spark, INTRADAY_ARRIVALS, records[::-1]))
    for symbol, age_hours in product(symbols, range(3)):
        response = client(
            symbol, interval="5m", period="200d", end=hours_ago(age_hours)
        )
        assert list(response["close_price"]) == [
            day_offset + age_hours / 4 for day_offset in range(100, 300)
        ]
        assert client(symbol, interval="1m", period="200d", end=NOW).empty
        assert client(f"{symbol}?", interval="5m", period="200d", end=NOW).empty
    assert (sum(read_sizes) == len(records)) == (held_rows > 0)
    assert sum(size for size, _ in client._held.values()) <= held_rows + max(read_sizes)


def test_schedule_includes_both_endpoints_without_duplicate_polls():
    schedule = PollSchedule(NOW, timedelta(seconds=10), NOW + timedelta(seconds=30))
    start_ts = int(NOW.timestamp())
    poll_times = [
        *schedule.between(0, start_ts + 11),
        *schedule.between(start_ts + 11, start_ts + 999),
    ]
    assert poll_times == [start_ts, start_ts + 10, start_ts + 20, start_ts + 30]
    with pytest.raises(ValueError):
        PollSchedule(NOW, timedelta(0))
