"""Test that streaming results match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tapemill.operators import ticks as tick_operators
from tapemill.operators.bars import (
    filter_complete_bars,
    deduplicate_intraday_bars,
    parse_intraday_times,
)
from tapemill.operators.indicators import intraday_features
from tapemill.plans.intraday import refresh_features, run_intraday
from tapemill.plans.retraining import read_decision_log
from tapemill.schemas import (
    ALERTS,
    FEATURE_SNAPSHOTS,
    INTRADAY_ARRIVALS,
    JOBS,
    POLICIES,
    TICKS,
)
from tapemill.settings import DriftPolicy, RetrainPolicy, Settings
from tapemill.sources import staging
from tapemill.sources.dataset import Dataset
from tapemill.sources.lake import Lake
from tapemill.streaming import arrivals, sync, tick_state, ticks
from tapemill.streaming.health import follow_model_health
from tapemill.streaming.intraday import follow_intraday
from tests.builders import (
    INF,
    NAN,
    NOW,
    make_arrow_table,
    bar,
    collect_as_dict,
    day,
    hours_ago,
    collect_sorted_columns,
    numbered,
    rows,
    make_daily_bars,
    table,
    make_zigzag_prices,
)
from tests.compare import assert_tables_equal


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to the input directory and returns a new stream over it."""
    input_dir = tmp_path / "arrivals"
    file_ids = count()
    input_dir.mkdir()

    def write_batch(schema, records):
        pq.write_table(
            make_arrow_table(schema, records), input_dir / f"{next(file_ids)}.parquet"
        )
        return arrivals.read_file_stream(spark, str(input_dir), schema)

    return write_batch


@pytest.fixture
def stop_after_first_batch(monkeypatch):
    """Make a tick stream fail once, after it writes its tables but before Spark commits the micro-batch."""
    failures = [RuntimeError("made-up stop")]

    def start_with_failure(stream, process_batch, *args):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if failures:
                raise failures.pop()

        return arrivals.start(stream, process_and_fail_once, *args)

    monkeypatch.setattr(ticks, "start", start_with_failure)


def tick(tick_id, offset_seconds, price, ticker="A"):
    return tick_id, ticker, NOW + timedelta(seconds=offset_seconds), price


def make_intraday_bar(arrival_id, minute, price, ticker="A", interval="1m"):
    bar_time = f"{day(minute // 5)} 10:{minute:02}:00+05:30"
    return arrival_id, ticker, interval, bar_time, price, price, price, price, 1, NOW


def follow_sync(lake, features):
    return sync.StreamingSync(lake, None, lambda: NOW).follow(features)


def test_tick_buffer_keeps_latest_ticks_by_event_time(lake, deliver):
    first_batch = [tick(n, 10 * n, float(n)) for n in range(12)]
    late_batch = [
        first_batch[-1],
        tick(20, 105, 0.0),
        tick(21, 1, 7.0),
        tick(22, 500, NAN),
        tick(23, 0, 1.0, "B"),
    ]
    for batch in (first_batch, late_batch):
        ticks.follow_tick_buffer(
            lake, deliver(TICKS, batch), size=10
        ).awaitTermination()
    buffer_df = ticks.tick_buffer(lake)
    assert collect_sorted_columns(buffer_df.where("ticker = 'A'"), "slot_no")[
        "tick_id"
    ] == [3, 4, 5, 6, 7, 8, 9, 10, 20, 11]
    assert buffer_df.count() == 11


def test_state_store_size_stays_bounded_across_restarts(lake, deliver):
    assert ticks.tick_buffer(lake).count() == 0
    state_dir = Path(lake.stream_checkpoint("tick_buffer"), "state")
    state_sizes = []
    for run in range(20):
        batch = [
            tick(tick_id, tick_id, tick_id / 7, "AB"[tick_id % 2])
            for tick_id in range(300 * run, 300 * run + 300)
        ]
        ticks.follow_tick_buffer(lake, deliver(TICKS, batch)).awaitTermination()
        state_sizes.append(
            sum(path.stat().st_size for path in state_dir.rglob("*") if path.is_file())
        )
    assert max(state_sizes[10:]) <= 1.05 * max(state_sizes[:6])
    assert rows(ticks.tick_buffer(lake), "tick_id") == [
        (tick_id,) for tick_id in range(5_800, 6_000)
    ]
    assert [path.name for path in Path(lake.root).iterdir()] == ["streams"]


def test_tick_buffer_prunes_skewed_ticker_before_shuffle(spark, lake, deliver, capsys):
    rng = random.Random(3)
    records = [
        tick(n, rng.randrange(500), float(n), "HOT" if n % 50 else "COLD")
        for n in range(25_000)
    ]
    deliver(TICKS, records)
    query = ticks.follow_tick_buffer(lake, deliver(TICKS, records[::-3]), size=10)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.index("WithState") < plan.index("Exchange") < plan.index("MapInPandas")
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    buffer_df = ticks.tick_buffer(lake)
    assert_tables_equal(
        buffer_df,
        tick_operators.get_latest_ticks(table(spark, TICKS, records), 10).select(
            buffer_df.columns
        ),
    )


def test_tick_buffer_has_no_duplicates_after_failure_before_commit(
    lake, deliver, stop_after_first_batch
):
    with pytest.raises(Exception, match="made-up stop"):
        ticks.follow_tick_buffer(
            lake, deliver(TICKS, [tick(1, 0, 1.0), tick(2, 1, 2.0)])
        ).awaitTermination()
    ticks.follow_tick_buffer(lake, deliver(TICKS, [tick(3, 0, 3.0)])).awaitTermination()
    assert rows(ticks.tick_buffer(lake), "slot_no", "tick_id") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]


@pytest.mark.parametrize(
    ("follow", "schema", "records", "result"),
    [
        (
            ticks.follow_last_price,
            TICKS,
            [tick(1, 0, 1.0), tick(2, 1, 2.0)],
            "price_updates",
        ),
        (
            follow_intraday,
            INTRADAY_ARRIVALS,
            [make_intraday_bar(n, n, n + 1.0) for n in range(22)],
            "intraday_features",
        ),
        (
            follow_model_health,
            ALERTS,
            [{"ticker": "A", "detected_at": NOW}],
            "health_checks",
        ),
        (
            follow_sync,
            FEATURE_SNAPSHOTS,
            [bar("A", 0, 1.0, row_id=1), bar("A", 1, INF, row_id=2)],
            "serving",
        ),
    ],
    ids=["prices", "intraday", "health", "sync"],
)
def test_stream_restarted_after_first_write_matches_uninterrupted_run(
    spark, lake, deliver, tmp_path, monkeypatch, follow, schema, records, result
):
    def publish_and_fail(*args, publish=staging.publish):
        publish(*args)
        raise RuntimeError("made-up stop")

    stream = deliver(schema, records)
    reference_lake = Lake(spark, str(tmp_path / "unbroken"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(staging, "publish", publish_and_fail)
        follow(lake, stream).awaitTermination()
    for target_lake in (lake, reference_lake):
        follow(target_lake, stream).awaitTermination()
    assert (
        rows(getattr(lake, result).read())
        == rows(getattr(reference_lake, result).read())
        != []
    )


def test_tick_buffer_rejects_size_below_minimum(lake, deliver):
    with pytest.raises(ValueError):
        ticks.follow_tick_buffer(lake, deliver(TICKS, []), size=9)


def test_prices_are_published_once_per_batch_for_updated_tickers(
    lake, deliver, stop_after_first_batch
):
    with pytest.raises(Exception, match="made-up stop"):
        ticks.follow_last_price(
            lake, deliver(TICKS, [tick(1, 10, 5.0), tick(2, 0, 1.0, "B")])
        ).awaitTermination()
    ticks.follow_last_price(
        lake, deliver(TICKS, [tick(3, 9, 3.0), tick(4, 20, None, "B")])
    ).awaitTermination()
    assert rows(lake.price_updates.read(), "batch_id", "ticker") == [
        (0, "A"),
        (0, "B"),
        (1, "A"),
    ]
    assert rows(
        ticks.read_published_prices(lake), "ticker", "last_price", "price_change"
    ) == [("A", 5, 2), ("B", 1, None)]
    assert_tables_equal(ticks.current_prices(lake), ticks.read_published_prices(lake))


def test_tick_bars_include_late_ticks_and_ignore_duplicates(
    lake, deliver, stop_after_first_batch
):
    first_batch = [
        tick(5, -1, 9.0),
        tick(2, 0, 2.0),
        tick(3, 299, 3.0),
        tick(4, 300, 4.0),
    ]
    with pytest.raises(Exception, match="made-up stop"):
        ticks.follow_tick_bars(lake, deliver(TICKS, first_batch)).awaitTermination()
    ticks.follow_tick_bars(
        lake, deliver(TICKS, [first_batch[1], tick(1, 0, 8.0), tick(6, 1, INF)])
    ).awaitTermination()
    assert rows(lake.tick_bars.read()) == [
        ("A", NOW - timedelta(minutes=5), 9, 9, 9, 9, 1),
        ("A", NOW, 8, 8, 2, 3, 3),
        ("A", NOW + timedelta(minutes=5), 4, 4, 4, 4, 1),
    ]


def test_alert_is_counted_in_four_health_checks_even_when_late(lake, deliver):
    first_batch = [
        {"ticker": "A", "detected_at": NOW, "severity": "CRITICAL"},
        {"ticker": "A", "detected_at": None},
    ]
    for batch in (first_batch, [{"ticker": "A", "detected_at": hours_ago(7)}]):
        follow_model_health(lake, deliver(ALERTS, batch)).awaitTermination()
    assert rows(
        lake.health_checks.read(), "check_at", "alert_count", "critical_count"
    ) == [
        (hours_ago(-hours), alert_count, critical_count)
        for hours, alert_count, critical_count in [
            (-6, 1, 0),
            (0, 1, 0),
            (6, 2, 1),
            (12, 2, 1),
            (18, 1, 1),
            (24, 1, 1),
        ]
    ]


def test_features_after_streamed_corrections_match_full_rebuild(spark, lake, deliver):
    prices = list(enumerate(make_zigzag_prices(40)))
    first_batch = [
        make_intraday_bar(base_id + n, n, price, ticker)
        for base_id, ticker in ((100, "A"), (200, "B"))
        for n, price in prices
    ]
    corrections = [
        make_intraday_bar(300, 27, 500.0),
        make_intraday_bar(301, 30, None),
        make_intraday_bar(1, 33, 9.0),
        first_batch[35],
    ]
    for batch in (first_batch, corrections):
        follow_intraday(lake, deliver(INTRADAY_ARRIVALS, batch)).awaitTermination()
    deduplicated_df = deduplicate_intraday_bars(
        parse_intraday_times(table(spark, INTRADAY_ARRIVALS, first_batch + corrections))
    )
    assert_tables_equal(
        lake.intraday_features.read(),
        intraday_features(filter_complete_bars(deduplicated_df)),
    )
    assert lake.intraday_raw.read().count() == 80


@pytest.mark.parametrize("is_cut", [False, True])
def test_incremental_refresh_matches_full_rebuild_without_reading_old_partitions(
    spark, lake, monkeypatch, request, is_cut
):
    def make_arrivals_df(records):
        return parse_intraday_times(table(spark, INTRADAY_ARRIVALS, records))

    def make_bars(ticker, prices, first_day=0):
        daily_prices = enumerate(prices, first_day)
        return [
            (n, ticker, "60m", f"{day(n)} 10:00:00", *[price] * 4, 1, NOW)
            for n, price in daily_prices
        ]

    def read_spy(dataset, periods=None, original_read=Dataset.read):
        weeks_read.extend([periods] if dataset is lake.intraday_raw else [])
        return original_read(dataset, periods)

    if is_cut:
        request.getfixturevalue("tiny_segments")
    records = (
        make_bars("A", make_zigzag_prices(100))
        + make_bars("FLAT", [*make_zigzag_prices(60), *[5.0] * 40])
        + make_bars("NEW", make_zigzag_prices(25), 75)
    )
    refresh_features(
        lake, make_arrivals_df([record for record in records if record[0] < 91])
    )
    weeks_read = []
    monkeypatch.setattr(Dataset, "read", read_spy)
    refresh_features(
        lake, make_arrivals_df([record for record in records if record[0] >= 89])
    )
    assert min(map(min, weeks_read)) > str(day(60))
    assert_tables_equal(
        lake.intraday_features.read(),
        intraday_features(filter_complete_bars(make_arrivals_df(records))),
    )


def test_run_intraday_filters_by_interval_and_warns_on_short_series(spark, lake):
    records = [
        make_intraday_bar(n, n, price) for n, price in enumerate(make_zigzag_prices(21))
    ]
    records += [
        make_intraday_bar(50, 0, None, "HOLLOW"),
        make_intraday_bar(51, 0, 1.0, interval="5m"),
    ]
    run_intraday(
        lake, parse_intraday_times(table(spark, INTRADAY_ARRIVALS, records)), "1m"
    )
    layers = (lake.intraday_raw, lake.intraday_clean, lake.intraday_features)
    assert [layer.read().count() for layer in layers] == [22, 21, 1]
    assert rows(lake.intraday_warnings.read()) == [("HOLLOW", "1m", 0)]


def test_sync_keeps_highest_valid_row_id_across_batches_when_monitoring_fails(
    lake, deliver, monkeypatch
):
    monkeypatch.setattr(sync, "monitor_and_respond", lambda *_: 1 / 0)
    job = sync.StreamingSync(lake, None, lambda: NOW)
    first_batch = [bar("A", 0, 5.0, row_id=5), bar("A", 1, 1.0, row_id=1)]
    second_batch = [
        bar("A", 0, 4.0, row_id=4),
        bar("A", 1, 2.0, row_id=2),
        bar("A", 1, INF, row_id=9),
    ]
    for batch in (first_batch, second_batch):
        job.follow(deliver(FEATURE_SNAPSHOTS, batch)).awaitTermination()
    assert collect_as_dict(lake.serving.read(), "trade_date", "close_price") == {
        day(0): 5,
        day(1): 2,
    }
    assert rows(lake.streamed_quarantine.read(), "row_id") == [(9,)]


def test_sync_is_idempotent_when_batch_is_replayed(spark, lake):
    baseline_df, batch_df = (
        table(
            spark,
            FEATURE_SNAPSHOTS,
            numbered(make_daily_bars("A", range(start, start + 40)), "row_id"),
        )
        for start in (0, 100)
    )
    for dataset, schema in ((lake.policies, POLICIES), (lake.jobs, JOBS)):
        dataset.replace(table(spark, schema, []))
    settings = Settings(
        notify=True,
        drift=DriftPolicy(features=["close_price"]),
        retraining=RetrainPolicy(True, 0),
    )
    clock = count()
    job = sync.StreamingSync(
        lake, baseline_df, lambda: hours_ago(-next(clock)), settings
    )
    for _ in range(2):
        job.apply(batch_df, 0)
    assert [
        dataset.read().count()
        for dataset in (lake.streamed_features, lake.serving, lake.alerts)
    ] == [40, 40, 1]
    assert rows(
        read_decision_log(lake), "decision", "request_count", "message_count"
    ) == [("trigger", 1, 1)]


def test_tick_ema_is_continuous_across_segments_for_skewed_ticker(spark, tiny_segments):
    prices = pd.Series(np.random.default_rng(9).uniform(1, 100, 3_000))
    records = [tick(n, n // 700, price) for n, price in prices.items()]
    records += [*records[:50], tick(9_000, 0, NAN), tick(9_001, 0, 7.0, "B")]
    random.Random(9).shuffle(records)
    actual = collect_sorted_columns(
        tick_operators.compute_tick_ema(table(spark, TICKS, records), period=2),
        "tick_id",
    )
    np.testing.assert_allclose(
        actual["ema_2"], [*prices.ewm(span=2, adjust=False).mean(), 7], rtol=1e-10
    )


def test_get_latest_ticks_per_chunk_yields_before_consuming_all_input(monkeypatch):
    def generate_chunks():
        for offset in range(0, 1_050, 50):
            consumed_offsets.append(offset)
            ids = np.arange(offset, offset + 50)
            tickers = ["HOT" if tick_id % 2 else f"T{tick_id}" for tick_id in ids]
            yield pd.DataFrame(
                {"ticker": tickers, "micros": ids, "tick_id": ids, "price": 1.0}
            )

    consumed_offsets = []
    monkeypatch.setattr(tick_state, "RUN_ROWS", 100)
    output_chunks = tick_state.get_latest_ticks_per_chunk(generate_chunks(), 2)
    first_chunk = next(output_chunks)
    assert consumed_offsets == [0, 50]
    expected_hot_ids = [
        end - offset for end in (*range(100, 1_001, 100), 1_050) for offset in (1, 3)
    ]
    assert sorted(pd.concat([first_chunk, *output_chunks])["tick_id"]) == sorted(
        [*range(0, 1_050, 2), *expected_hot_ids]
    )
