"""Test the nightly workflow's stage flags and failure handling, settings loading and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from tapemill import cli
from tapemill.columns import FEATURES
from tapemill.plans import daily, nightly, retraining
from tapemill.schemas import (
    DAILY_ARRIVALS,
    DAILY_BARS,
    FX_RATES,
    INTRADAY_ARRIVALS,
    SERVING,
)
from tapemill.settings import Settings, load_settings
from tapemill.sources.inputs import get_input_path
from tapemill.sources.jdbc import get_session_jdbc_url
from tapemill.sources.lake import Lake
from tapemill.sources.vendor import BulkFeedVendor
from tests.builders import (
    NOW,
    bar,
    collect_as_dict,
    day,
    numbered,
    rows,
    make_daily_bars,
    table,
    make_zigzag_prices,
)

DATASET_SCHEMA = {**DAILY_BARS, **dict.fromkeys(FEATURES, "double")}


@pytest.fixture
def built(spark, lake):
    lake.features.replace(table(spark, DATASET_SCHEMA, make_daily_bars("A", [1, 2])))
    return lake


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command with a minimal config in a temporary directory."""
    monkeypatch.setattr(cli, "create_session", lambda _: spark)
    config_path = tmp_path / "settings.toml"
    config_path.write_text(f"""
        tickers = ["A"]
        start_date = "2025-01-01"
        [folders]
        lake = "{tmp_path}/lake"
        inputs = "{tmp_path}"
        raw_files = "{tmp_path}/raw"
        baseline = "{tmp_path}/baseline.parquet"
        [indicators]
        sma = [20, 50, 55]
    """)
    return lambda *args: cli.main(
        ["--config", str(config_path), "--now", "2026-01-01", *map(str, args)]
    )


def test_drift_check_and_monitor_failures_do_not_roll_back_sync(built, monkeypatch):
    monkeypatch.setattr(nightly, "monitor_and_respond", lambda *_: 1 / 0)
    report = nightly.run_nightly(
        built, None, None, NOW, nightly.Stages(build=False, check_drift=True, sync=True)
    )
    assert sorted(report.failed_stages) == ["drift check", "monitor"]
    assert collect_as_dict(report.totals(), "measure_name", "total") == dict.fromkeys(
        nightly.MEASURES, 0
    ) | {"serving_rows": 2}
    with pytest.raises(RuntimeError, match="drift check, monitor"):
        report.raise_if_crashed()


def test_run_interrupted_at_each_stage_matches_uninterrupted_totals(
    spark, tmp_path, monkeypatch
):
    feed_df = table(
        spark,
        DAILY_ARRIVALS,
        numbered(
            make_daily_bars("A.NS", [*make_zigzag_prices(60), *range(200, 260)]),
            "arrival_id",
        ),
    )
    baseline_df = table(
        spark, DATASET_SCHEMA, [bar("A.NS", n, 1, sma_20=n) for n in range(40)]
    )

    def run_workflow(name):
        folder = str(tmp_path / f"{name}-raw")
        rates_df = table(spark, FX_RATES, [])
        sources = daily.Sources(
            feed_df.select("ticker").distinct(),
            folder,
            BulkFeedVendor(feed_df),
            rates_df,
        )
        stages = nightly.Stages(check_drift=True, sync=True)
        return nightly.run_nightly(
            Lake(spark, str(tmp_path / name)), sources, baseline_df, NOW, stages
        )

    def interrupt(*_):
        raise KeyboardInterrupt

    steps = [
        (daily, "write_text_files"),
        (daily, "_log_run"),
        (nightly, "sync_features"),
    ]
    for module, step in [*steps, (retraining, "respond_to_alerts")]:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(module, step, interrupt)
            run_workflow("stopped")
    totals = collect_as_dict(run_workflow("stopped").totals(), "measure_name", "total")
    assert totals == collect_as_dict(
        run_workflow("unbroken").totals(), "measure_name", "total"
    )
    assert (totals["serving_rows"], totals["alerts"]) == (71, 1)


def test_dry_run_skips_writes_and_monitoring(built, monkeypatch):
    monkeypatch.setattr(nightly, "monitor_and_respond", lambda *_: 1 / 0)
    report = nightly.run_nightly(
        built, None, None, NOW, nightly.Stages(build=False, sync=True, dry_run=True)
    )
    assert not report.failed_stages and not built.serving.exists()


def test_workflow_stops_if_no_ticker_was_processed(built, monkeypatch):
    monkeypatch.setattr(daily, "refresh", lambda *_: daily.RunReport(0, 3, 0))
    assert nightly.run_nightly(
        built, None, None, NOW, nightly.Stages(sync=True)
    ).failed_stages == ["build"]
    assert not built.serving.exists()


def test_example_settings_match_defaults():
    example_settings = load_settings(
        str(Path(__file__).parents[1] / "settings.example.toml")
    )
    assert example_settings == Settings()
    assert example_settings.fetch_end(date(2025, 12, 31)) == date(2026, 1, 1)


def test_rejects_unknown_setting(tmp_path):
    (tmp_path / "settings.toml").write_text("[drift]\nalhpa = 0.01")
    with pytest.raises(TypeError, match="alhpa"):
        load_settings(str(tmp_path / "settings.toml"))


def test_cli_end_to_end_from_feed_to_serving_table(spark, run, tmp_path):
    inputs = {
        "daily_bars": table(
            spark,
            DAILY_ARRIVALS,
            numbered(make_daily_bars("A", make_zigzag_prices(59)), "arrival_id"),
        ),
        "intraday_bars": table(
            spark,
            INTRADAY_ARRIVALS,
            [(1, "A", "5m", "2025-01-01 10:00:00", 1, 1, 1, 1, 1, NOW)],
        ),
        "fx_rates": table(spark, FX_RATES, [(day(0), 80.0)]),
    }
    for name, df in inputs.items():
        df.write.parquet(get_input_path(str(tmp_path), name))

    assert run("nightly", "--sync") == 0
    assert run("monitor") == 1
    assert run("baseline") == 0
    assert run("monitor") == 0
    assert run("nightly", "--intraday") == 0
    assert run("export-csv", tmp_path / "csv") == 0
    assert (
        run(
            "sql",
            "SELECT ticker, close_price FROM latest_stock_data",
            "--output",
            tmp_path / "answer",
        )
        == 0
    )

    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("A", 80 * make_zigzag_prices(59)[-1])
    ]
    assert len((tmp_path / "csv" / "A_final.csv").read_text().splitlines()) == 1 + 5
    assert Lake(spark, str(tmp_path / "lake")).intraday_clean.read().count() == 1


def test_cli_sync_fails_on_rejected_rows_or_missing_dataset(spark, run, tmp_path):
    table(spark, DATASET_SCHEMA, [bar("A", 0, 1.0, volume=-5)]).write.parquet(
        str(tmp_path / "dataset")
    )
    assert run("sync", "--dry-run", "--dataset", tmp_path / "dataset") == 1
    with pytest.raises(FileNotFoundError):
        run("sync")


def test_cli_loads_and_queries_database(spark, run, tmp_path):
    Lake(spark, str(tmp_path / "lake")).serving.replace(
        table(spark, SERVING, make_daily_bars("A", range(40)))
    )
    url = get_session_jdbc_url(spark)
    output_path = tmp_path / "answer"
    assert run("load-database", "--url", url, "--create", "--since", day(37)) == 0
    assert (
        run(
            "ask-database",
            "recent",
            "--url",
            url,
            "--tickers",
            "A",
            "--output",
            output_path,
        )
        == 0
    )
    assert rows(spark.read.parquet(str(output_path)), "row_no", "close_price") == [
        (1, 37),
        (2, 38),
        (3, 39),
    ]


def test_cli_merges_polled_and_imported_bars_and_lists_superseded_copies(
    spark, run, tmp_path, capsys
):
    feed_df = table(
        spark,
        INTRADAY_ARRIVALS,
        [(1, "A", "5m", "2025-01-01 10:00:00", 1, 1, 1, 1, 1, NOW)],
    )
    feed_df.write.parquet(get_input_path(str(tmp_path), "intraday_bars"))
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "A_5m_raw.csv").write_text(
        "Datetime,Close\n2025-01-01 10:00:00,7\n2025-01-01 10:05:00,2"
    )
    assert run("poll", NOW, "--last", NOW) == 0
    assert (
        run("import-intraday", tmp_path / "raw", "--raw-only")
        == run("live", "last-price")
        == 0
    )
    assert rows(
        Lake(spark, str(tmp_path / "lake")).intraday_raw.read(), "close_price"
    ) == [(1,), (2,)]
    assert run("superseded") == 0
    assert "intraday/raw_bars.superseded/" in capsys.readouterr().out


def test_cli_compact_skips_already_compact_table_unless_forced(
    spark, run, tmp_path, capsys
):
    serving = Lake(spark, str(tmp_path / "lake")).serving
    serving.replace(table(spark, SERVING, make_daily_bars("A", range(40))))
    for options, superseded_count in [((), 0), (("--all",), 1)]:
        assert run("compact", "serving", *options) == 0
        assert (
            capsys.readouterr().out.count("stock_features.superseded/")
            == superseded_count
        )
    assert serving.read().count() == 40
