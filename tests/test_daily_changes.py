"""Tests that incremental daily runs convert only bars that may have changed and still match a full build."""

from dataclasses import dataclass, field, replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tapemill.operators.bars import filter_complete_bars
from tapemill.operators.currency import convert_to_rupees
from tapemill.operators.lookups import filter_by_tickers
from tapemill.plans import daily, features
from tapemill.schemas import DAILY_ARRIVALS, DAILY_BARS, FX_RATES
from tapemill.settings import IndicatorConfig, Settings
from tapemill.sources.lake import Lake
from tapemill.sources.vendor import BulkFeedVendor
from tests.builders import (
    NOW,
    day,
    numbered,
    rows,
    make_daily_bars,
    table,
    make_zigzag_prices,
)
from tests.compare import assert_tables_equal

SHORT = IndicatorConfig(sma=[3], macd=(2, 4))
RATES = {0: 80.0, 40: 82.0}

# Day offsets of February 1 and March 1.
FEBRUARY, MARCH = 31, 59


@dataclass
class DailyRunHarness:
    """Run daily refreshes against one lake and record the number of bars in each currency conversion."""

    lake: Lake
    sources: daily.Sources
    converted: list[int] = field(default_factory=list)

    def convert(self, bars: DataFrame, rates: DataFrame) -> DataFrame:
        self.converted.append(bars.count())
        return convert_to_rupees(bars, rates)

    def refresh(
        self,
        end_day: int,
        rates: dict[int, float] = RATES,
        indicators: IndicatorConfig = SHORT,
    ) -> None:
        """Refresh up to `end_day` and assert that the features match a full rebuild from the raw files."""
        rates_df = table(
            self.lake.spark,
            FX_RATES,
            [(day(offset), rate) for offset, rate in rates.items()],
        )
        settings = Settings(
            start_date=day(0), end_date=day(end_day), indicators=indicators
        )
        daily.refresh(self.lake, replace(self.sources, rates=rates_df), NOW, settings)
        bars = filter_complete_bars(
            daily.filed_bars(self.sources.ticker_files())
        ).select(*DAILY_BARS)
        assert_tables_equal(
            self.lake.features.read(),
            features.rupee_features(bars, rates_df, indicators),
        )


@pytest.fixture
def feed(spark) -> DataFrame:
    bars = make_daily_bars("US", make_zigzag_prices(80)) + make_daily_bars(
        "A.NS", make_zigzag_prices(80)
    )
    return table(spark, DAILY_ARRIVALS, numbered(bars, "arrival_id", 1))


@pytest.fixture
def runs(spark, lake, feed, tmp_path, monkeypatch) -> DailyRunHarness:
    (tmp_path / "raw").mkdir()
    tickers = table(spark, {"ticker": "string"}, [("US",), ("A.NS",)])
    harness = DailyRunHarness(
        lake,
        daily.Sources(
            tickers,
            str(tmp_path / "raw"),
            BulkFeedVendor(feed),
            table(spark, FX_RATES, []),
        ),
    )
    monkeypatch.setattr(daily, "convert_to_rupees", harness.convert)
    return harness


def test_new_day_converts_only_its_month_and_noop_run_converts_nothing(runs):
    runs.refresh(MARCH + 3)
    for _ in range(2):
        runs.refresh(MARCH + 4, {**RATES, MARCH + 3: 85.0})
    assert runs.converted == [2 * (MARCH + 3), 2 * 4]


def test_bars_fetched_between_runs_are_processed(runs):
    runs.refresh(MARCH - 2)
    daily.refresh_raw_bars(runs.lake, runs.sources, day(0), day(MARCH + 1), NOW)
    runs.refresh(MARCH + 2)
    assert runs.converted[-1] == 2 * (MARCH + 2 - FEBRUARY)


def test_output_of_failed_run_with_different_rates_is_recomputed(runs, monkeypatch):
    runs.refresh(MARCH + 3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "publish_warnings", lambda *_: 1 / 0)
        runs.refresh(MARCH + 3, {**RATES, 40: 99.0})
    runs.refresh(MARCH + 3)
    assert runs.converted[1:] == [2 * (MARCH + 3 - FEBRUARY)] * 2


def test_first_fx_rate_backfills_earlier_months(runs):
    runs.refresh(MARCH + 3, {MARCH + 3: 80.0})
    runs.refresh(MARCH + 4, {MARCH + 3: 80.0})
    assert set(
        rows(
            filter_by_tickers(runs.lake.clean_bars.read(), ["US"]),
            "currency",
            "fx_rate",
        )
    ) == {("INR", 80)}


@pytest.mark.parametrize("change", ["file", "tickers", "indicators", "another build"])
def test_undated_change_triggers_full_history_scan(runs, feed, change):
    runs.refresh(MARCH + 3)
    if change == "file":
        path = Path(runs.sources.folder, "US_raw.csv")
        path.write_text(
            "".join(
                line
                for line in path.read_text().splitlines(True)
                if str(day(9)) not in line
            )
        )
    elif change == "tickers":
        runs.sources = replace(
            runs.sources, tickers=runs.sources.tickers.filter("ticker = 'US'")
        )
    elif change == "another build":
        features.build_features(
            runs.lake, feed, runs.sources.rates, Settings(indicators=SHORT)
        )
    runs.refresh(
        MARCH + 4,
        indicators=IndicatorConfig(sma=[2]) if change == "indicators" else SHORT,
    )
