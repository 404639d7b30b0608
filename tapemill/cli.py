"""Command-line interface with one subcommand per job. A command that returns False exits with code 1."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from tapemill import schemas
from tapemill.columns import DAILY_KEY
from tapemill.deployment import Deployment
from tapemill.operators import csv_files
from tapemill.operators.quality import check_release_readiness
from tapemill.plans import (
    daily,
    exports,
    features,
    intraday,
    intraday_files,
    nightly,
    retraining,
    serving_database,
    training,
    upkeep,
)
from tapemill.plans.runs import run_id
from tapemill.plans.sync import sync_features
from tapemill.queries.index import all_queries
from tapemill.session import create_session
from tapemill.settings import Settings, load_settings
from tapemill.sources import catalog
from tapemill.sources.database import BATCH_SIZE, Database
from tapemill.sources.dataset import read_dataset
from tapemill.sources.polling import Poller, PollSchedule
from tapemill.streaming import health, ticks
from tapemill.streaming.arrivals import drain_and_stop, read_file_stream
from tapemill.streaming.intraday import follow_intraday, start_intraday_stream
from tapemill.streaming.sync import StreamingSync

Options = argparse.Namespace
Command = Callable[[Deployment, Options], bool | None]

# Filename suffixes for the layers that can be exported as one CSV file per ticker.
CSV_SUFFIXES = {
    "raw_bars": csv_files.RAW_SUFFIX,
    "clean_bars": csv_files.CLEANED_SUFFIX,
    "features": csv_files.FINAL_SUFFIX,
}

STREAMS = {
    "intraday": (schemas.INTRADAY_ARRIVALS, follow_intraday),
    "tick-buffer": (schemas.TICKS, ticks.follow_tick_buffer),
    "last-price": (schemas.TICKS, ticks.follow_last_price),
    "tick-bars": (schemas.TICKS, ticks.follow_tick_bars),
    "model-health": (schemas.ALERTS, health.follow_model_health),
}

LIVE_STATES = {"tick-buffer": ticks.tick_buffer, "last-price": ticks.current_prices}


def _run_nightly(site: Deployment, options: Options) -> bool:
    """Refresh the features, then optionally check for drift, sync and monitor."""
    stages = nightly.Stages(
        build=not options.skip_build,
        intraday=options.intraday,
        check_drift=options.check_drift,
        sync=options.sync,
        dry_run=options.dry_run,
    )
    sources = site.sources if stages.build else None
    baseline_df = site.baseline() if stages.sync else None
    report = nightly.run_nightly(
        site.lake, sources, baseline_df, site.now, stages, site.settings
    )
    report.totals().show()
    return not report.failed_stages


def _fetch_raw_bars(site: Deployment, _: Options) -> None:
    """Fetch new bars from the vendor into the raw CSV files, without running downstream stages."""
    end_date = site.settings.fetch_end(site.now.date())
    report_df = daily.update_raw_files(
        site.lake, site.sources, site.settings.start_date, end_date, site.now
    )
    report_df.groupBy("file_action", "freshness").count().show()


def _refresh_features(site: Deployment, _: Options) -> bool:
    """Incrementally load the raw layer from the vendor, clean it and publish the features."""
    return daily.refresh(site.lake, site.sources, site.now, site.settings).success


def _clean_raw_bars(site: Deployment, _: Options) -> None:
    """Build the cleaned layer from the raw CSV files, without downloading bars."""
    daily.clean_raw_files(
        site.lake, site.raw_files, site.rates, site.now, site.settings.quality
    )


def _build_features(site: Deployment, _: Options) -> None:
    """Build features for all tickers in the vendor's bulk feed."""
    features.build_features(
        site.lake, site.input("daily_bars"), site.rates, site.settings
    )


def _restate_features(site: Deployment, options: Options) -> None:
    """Restate existing features using newly fetched bars from the feed."""
    feed_df = site.input("daily_bars")
    features.restate_features(
        site.lake,
        feed_df.filter(feed_df["fetched_at"] >= options.since),
        site.rates,
        site.settings,
    )


def _refresh_intraday(site: Deployment, options: Options) -> None:
    """Download intraday bars for the latest trading sessions and refresh the intraday layers."""
    bars_df = site.vendor.intraday_bars(site.tickers, options.interval, options.days)
    intraday.run_intraday(site.lake, bars_df, policy=site.settings.quality)


def _import_intraday(site: Deployment, options: Options) -> None:
    """Import a directory of <ticker>_<interval>_raw.csv files, including refreshed weeks, into the intraday layers."""
    if options.raw_only:
        intraday_files.import_files(site.lake, options.folder).groupBy(
            "change_type"
        ).count().show()
    else:
        bars_df = intraday_files.read_raw_arrivals(site.spark, options.folder)
        intraday.run_intraday(site.lake, bars_df, policy=site.settings.quality)


def _refresh_intraday_files(site: Deployment, options: Options) -> None:
    """Incrementally update the raw intraday CSV files from the vendor, then write the cleaned and final layers."""
    layers = intraday_files.CsvLayers(options.raw, options.cleaned, options.final)
    intraday_files.refresh_files(
        site.lake,
        layers,
        site.tickers,
        site.vendor,
        options.intervals,
        options.days,
        site.settings.quality,
    )


def _validate_features(site: Deployment, options: Options) -> bool:
    """Validate a feature dataset before release."""
    result = check_release_readiness(
        site.dataset(options.dataset), site.now.date()
    ).first()
    print(result.asDict())
    return result.passed


def _sync_serving_table(site: Deployment, options: Options) -> bool:
    """Upsert a feature dataset into the serving table, then monitor for drift. Fails if any row is rejected."""
    features_df = site.dataset(options.dataset)
    report = sync_features(site.lake, features_df, site.now, options.dry_run)
    if report.wrote_rows:
        nightly.monitor_after_sync(
            site.lake, site.baseline(), features_df, site.now, site.settings
        )
    return report.rejected_rows == 0


def _mirror_serving_table(site: Deployment, options: Options) -> bool:
    """Upsert the serving table into a database. Fails if any batch is rejected."""
    database = (
        Database(site.spark, options.database)
        if options.database
        else Database.from_session(site.spark)
    )
    return (
        database.upsert(
            site.lake.serving.read(), options.table, DAILY_KEY, options.batch_rows
        ).failed_batches
        == 0
    )


def _load_database(site: Deployment, options: Options) -> bool:
    """Upsert the serving table into an existing JDBC table. Fails if any row is rejected."""
    table = serving_database.get_serving_table(site.spark, options.url, options.table)
    if options.create:
        serving_database.create_table(table)
    serving_df = (
        site.lake.serving.between(options.since)
        if options.since
        else site.lake.serving.read()
    )
    return serving_database.load(site.lake, table, serving_df) == 0


def _query_database(site: Deployment, options: Options) -> None:
    """Query the serving table in a JDBC database for training, leaderboard or chart data."""
    table = serving_database.get_serving_table(site.spark, options.url, options.table)
    limit = options.limit
    if options.request == "training":
        start = options.start or site.settings.start_date
        end = options.end or site.now.date()
        _write_or_show(
            serving_database.read_training_rows(table, start, end, options.tickers),
            options,
        )
    elif options.request == "top":
        _write_or_show(
            serving_database.read_top_returns(
                table, limit or 10, options.end, options.tickers
            ),
            options,
        )
    else:
        _write_or_show(
            serving_database.recent_rows(table, options.tickers, limit or 30), options
        )


def _create_baseline(site: Deployment, options: Options) -> None:
    """Snapshot a feature dataset as a new drift baseline."""
    exports.create_baseline(
        site.dataset(options.dataset), options.output or site.settings.folders.baseline
    ).show()


def _monitor_drift(site: Deployment, options: Options) -> bool:
    """Check a feature dataset for drift against the baseline, then log and handle any alerts."""
    try:
        current_df = site.dataset(options.dataset)
    except FileNotFoundError:
        current_df = None
    baseline_df = site.baseline(options.baseline)
    report, _ = retraining.monitor_and_respond(
        site.lake, baseline_df, current_df, site.now, site.settings
    )
    return report.status == "ok"


def _apply_control_calls(site: Deployment, _: Options) -> None:
    """Apply the control calls: acknowledgements, manual requests and training service responses."""
    calls_df = site.input("control_calls")
    upkeep.acknowledge(site.lake, calls_df)
    retraining.record_calls(site.lake, calls_df)


def _migrate_tables(site: Deployment, _: Options) -> None:
    """Add absent columns to older tables, and default policies for new tickers."""
    upkeep.migrate(site.lake)
    upkeep.seed_default_policies(site.lake, site.now)


def _update_policies(site: Deployment, options: Options) -> bool:
    """Update policies from a Parquet dataset of per-ticker settings. Fails if any update is rejected."""
    return (
        upkeep.update_policies(
            site.lake, read_dataset(site.spark, options.changes), site.now
        )
        == 0
    )


def _compact_table(site: Deployment, options: Options) -> None:
    """Compact a table's fragmented partitions and list the superseded directories that can be expired."""
    table = site.lake.tables()[options.table]
    upkeep.compact(
        table, None if options.all else upkeep.find_fragmented_partitions(table)
    )
    _list_superseded_data(site, options)


def _list_superseded_data(site: Deployment, _: Options) -> None:
    """List the size in bytes and path of each superseded data directory. These are no longer read."""
    for table in site.lake.tables().values():
        for folder, size_bytes in upkeep.list_superseded_versions(table).items():
            print(size_bytes, folder, sep="\t")


def _train_models(site: Deployment, options: Options) -> None:
    """Retrain the next-day models on the serving table."""
    training.train_return_models(site.lake, options.holdout_from)
    model_path = f"{site.lake.root}/models/next_day_direction/{run_id(site.now)}"
    training.train_direction_model(
        site.lake.serving.read(), options.holdout_from, model_path
    )


def _export_dataset(site: Deployment, options: Options) -> None:
    """Build and export a modelling dataset from the vendor's bulk feed."""
    exports.export_for_modellers(
        site.input("daily_bars"),
        site.rates,
        options.tickers or site.tickers,
        options.start or site.settings.start_date,
        options.end or site.settings.fetch_end(site.now.date()),
        options.output,
        site.settings.indicators,
    )


def _export_by_year(site: Deployment, options: Options) -> None:
    """Export a feature dataset partitioned by year."""
    exports.export_by_year(site.dataset(options.dataset), options.output).show()


def _export_csv(site: Deployment, options: Options) -> None:
    """Write a daily layer as one CSV file per ticker."""
    exports.export_csv_files(
        getattr(site.lake, options.layer).read(),
        options.output,
        CSV_SUFFIXES[options.layer],
    )


def _stream_live_table(site: Deployment, options: Options) -> None:
    """Stream Parquet files from a landing directory into a live table."""
    schema, start_stream = STREAMS[options.name]
    start_stream(
        site.lake,
        read_file_stream(site.spark, options.folder, schema),
        every=options.every,
    ).awaitTermination()


def _poll_vendor(site: Deployment, options: Options) -> None:
    """Run a streaming query that polls the vendor and updates the intraday bars and features."""
    schedule = PollSchedule(
        options.first, timedelta(minutes=options.minutes), options.last
    )
    query = start_intraday_stream(
        site.lake,
        Poller(site.client, options.intervals, options.days),
        site.tickers,
        schedule,
    )
    if options.last is None:
        query.awaitTermination()
    else:
        query.awaitTermination(
            max((options.last - datetime.now(UTC)).total_seconds(), 0) + 1
        )
        drain_and_stop(query)


def _stream_sync(site: Deployment, options: Options) -> None:
    """Stream incoming feature rows into the serving table, detecting and handling drift after each micro-batch."""
    sync = StreamingSync(
        site.lake, site.baseline(), lambda: datetime.now(UTC), site.settings
    )
    sync.follow(
        read_file_stream(site.spark, options.folder, schemas.FEATURE_SNAPSHOTS),
        options.every,
    ).awaitTermination()


def _read_stream_state(site: Deployment, options: Options) -> None:
    """Read the current state of a tick stream."""
    _write_or_show(LIVE_STATES[options.name](site.lake), options)


def _run_query(site: Deployment, options: Options) -> None:
    """Run a predefined query on the input tables."""
    _write_or_show(
        all_queries()[options.name](site.spark, site.settings.folders.inputs), options
    )


def _sql(site: Deployment, options: Options) -> None:
    """Run SQL on the serving table, its views and its table function."""
    serving_df = site.lake.serving.dated()
    catalog.register_views(serving_df)
    catalog.register_range_function(serving_df)
    _write_or_show(site.spark.sql(options.statement), options)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapemill", description="Market bars to features and drift alerts."
    )
    parser.add_argument("--config", help="TOML file of settings")
    parser.add_argument(
        "--now",
        type=_parse_timestamp,
        help="the run's time, in UTC; repeat it to retry a stopped run",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def make_parent(
        flag: str, help_text: str, **kwargs: object
    ) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        parent.add_argument(flag, help=help_text, **kwargs)
        return parent

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    dataset = make_parent(
        "--dataset", "path of a feature dataset; by default the lake's"
    )
    dry_run = make_parent(
        "--dry-run", "count what a sync would do without writing", action="store_true"
    )
    target = make_parent("output", "the folder to write")
    output = make_parent("--output", "write Parquet to this new folder")
    trigger_interval = make_parent(
        "--every", "an interval such as '1 minute'; by default, stop once caught up"
    )
    url = make_parent(
        "--url", "a JDBC URL; by default the session's spark.tapemill.jdbcUrl"
    )
    database_table = make_parent(
        "--table", "the serving table's name in the database", default="stock_features"
    )
    intervals = make_parent(
        "--intervals", "bar lengths", nargs="+", default=intraday_files.INTERVALS
    )
    days = make_parent(
        "--days",
        "how many sessions to download",
        type=int,
        default=intraday.DEFAULT_PERIOD_DAYS,
    )

    add_argument = add_command("nightly", _run_nightly, dry_run)
    add_argument(
        "--intraday",
        nargs="?",
        const=intraday.DEFAULT_INTERVAL,
        metavar="INTERVAL",
        help="build intraday bars",
    )
    add_argument(
        "--check-drift",
        action="store_true",
        help="compare the two halves of each ticker's bars",
    )
    add_argument(
        "--sync",
        action="store_true",
        help="sync the serving table, then run the drift monitor",
    )
    add_argument(
        "--skip-build", action="store_true", help="use the features as they are"
    )
    add_command("fetch", _fetch_raw_bars)
    add_command("refresh", _refresh_features)
    add_command("clean", _clean_raw_bars)
    add_command("build", _build_features)
    add_argument = add_command("restate", _restate_features)
    add_argument(
        "since",
        type=_parse_timestamp,
        help="the fetch time from which arrivals are new",
    )
    add_argument = add_command("intraday", _refresh_intraday, days)
    add_argument(
        "--interval", default=intraday.DEFAULT_INTERVAL, help="bar length, such as 5m"
    )
    add_argument = add_command("import-intraday", _import_intraday)
    add_argument("folder")
    add_argument(
        "--raw-only",
        action="store_true",
        help="merge just the new and revised bars into the raw layer",
    )
    add_argument = add_command(
        "refresh-intraday-files", _refresh_intraday_files, intervals, days
    )
    for layer in ("raw", "cleaned", "final"):
        add_argument(layer, help=f"the folder of the {layer} layer")
    add_command("check", _validate_features, dataset)
    add_command("sync", _sync_serving_table, dataset, dry_run)
    add_argument = add_command("mirror", _mirror_serving_table, database_table)
    add_argument(
        "--database",
        help="as module:connection; by default the session's spark.tapemill.database",
    )
    add_argument(
        "--batch-rows", type=int, default=BATCH_SIZE, help="rows per transaction"
    )
    add_argument = add_command("load-database", _load_database, url, database_table)
    add_argument(
        "--create",
        action="store_true",
        help="first define the table, with its key and checks",
    )
    add_argument(
        "--since", type=date.fromisoformat, help="load only the rows from this day on"
    )
    add_argument = add_command(
        "ask-database", _query_database, url, database_table, output
    )
    add_argument("request", choices=["training", "top", "recent"])
    add_argument(
        "--tickers",
        nargs="+",
        default=[],
        help="by default all; a recent request needs some",
    )
    add_argument(
        "--start", type=date.fromisoformat, help="the first day of a training request"
    )
    add_argument(
        "--end",
        type=date.fromisoformat,
        help="its last day, or the day of a top request",
    )
    add_argument(
        "--limit",
        type=int,
        help="the rows of a top request, or per ticker of a recent one",
    )
    add_command("baseline", _create_baseline, dataset, output)
    add_argument = add_command("monitor", _monitor_drift, dataset)
    add_argument(
        "--baseline", help="path of the baseline; by default the configured one"
    )
    add_command("calls", _apply_control_calls)
    add_command("migrate", _migrate_tables)
    add_argument = add_command("policies", _update_policies)
    add_argument("changes", help="path of the dataset")
    add_argument = add_command("compact", _compact_table)
    add_argument("table", help="a table of the lake, such as raw_bars or alerts")
    add_argument("--all", action="store_true", help="rewrite every period")
    add_command("superseded", _list_superseded_data)
    add_argument = add_command("train", _train_models)
    add_argument(
        "holdout_from",
        type=date.fromisoformat,
        help="the first day that is scored rather than trained on",
    )
    add_argument = add_command("export-dataset", _export_dataset, target)
    add_argument("--tickers", nargs="+", help="by default the configured ones")
    add_argument("--start", type=date.fromisoformat, help="the first day")
    add_argument("--end", type=date.fromisoformat, help="the day after the last")
    add_command("export-years", _export_by_year, target, dataset)
    add_argument = add_command("export-csv", _export_csv, target)
    add_argument("--layer", choices=CSV_SUFFIXES, default="features")
    add_argument = add_command("stream", _stream_live_table, trigger_interval)
    add_argument("name", choices=STREAMS)
    add_argument("folder", help="where the files arrive")
    add_argument = add_command("poll", _poll_vendor, intervals, days)
    add_argument("first", type=_parse_timestamp, help="the time of the first poll")
    add_argument("--minutes", type=float, default=5, help="the time between polls")
    add_argument(
        "--last",
        type=_parse_timestamp,
        help="the time of the last poll; by default there is none",
    )
    add_argument = add_command("stream-sync", _stream_sync, trigger_interval)
    add_argument("folder", help="where the files arrive")
    add_argument = add_command("live", _read_stream_state, output)
    add_argument("name", choices=LIVE_STATES)
    add_argument = add_command("query", _run_query, output)
    add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_argument = add_command("sql", _sql, output)
    add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapemill").setLevel(logging.INFO)
    settings = load_settings(options.config) if options.config else Settings()
    deployment = Deployment(
        create_session("tapemill"), settings, options.now or datetime.now(UTC)
    )
    return 1 if options.run(deployment, options) is False else 0
