"""Resolve settings into the tables and data sources used by the jobs."""

import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.operators.layouts import standardize
from tapemill.plans.daily import Sources
from tapemill.schemas import INPUT_TABLES
from tapemill.settings import Settings
from tapemill.sources.baseline import load_baseline
from tapemill.sources.dataset import read_dataset
from tapemill.sources.inputs import get_input_path, create_empty_df, read_input
from tapemill.sources.lake import Lake
from tapemill.sources.recorded import create_replay_client
from tapemill.sources.text_folder import read_text_folder
from tapemill.sources.vendor import (
    ClientVendor,
    BulkFeedVendor,
    Vendor,
    download_fx_rates,
)


@dataclass(frozen=True)
class Deployment:
    """Job context holding the Spark session, settings and run timestamp. Tables and sources are loaded lazily."""

    spark: SparkSession
    settings: Settings
    now: datetime

    @cached_property
    def lake(self) -> Lake:
        """The data lake tables."""
        folders = self.settings.folders
        return Lake(
            self.spark,
            folders.lake,
            adopt_from=folders.inputs,
            daily_split=self.settings.daily_split,
        )

    @cached_property
    def tickers(self) -> DataFrame:
        """The configured tickers, falling back to those in the policy table."""
        if not self.settings.tickers:
            return self.lake.policies.read().select("ticker")
        return self.spark.range(1).select(
            F.explode(F.lit(sorted(set(self.settings.tickers)))).alias("ticker")
        )

    @cached_property
    def client(self) -> Callable[..., pd.DataFrame]:
        """The vendor client configured as ``module:function``, falling back to a replay of the intraday input table."""
        if self.settings.vendor_client:
            return pkgutil.resolve_name(self.settings.vendor_client)
        return create_replay_client(self.input("intraday_bars"))

    @cached_property
    def vendor(self) -> Vendor:
        """The vendor backed by the configured client, falling back to the bulk feeds available in the inputs."""
        if self.settings.vendor_client:
            return ClientVendor(self.client)
        return BulkFeedVendor(
            self._input_or_nothing("daily_bars"),
            self._input_or_nothing("intraday_bars"),
        )

    @cached_property
    def rates(self) -> DataFrame:
        """The exchange rates from the vendor client if one is configured, otherwise from the input table."""
        if not self.settings.vendor_client:
            return self.input("fx_rates")
        return download_fx_rates(
            self.spark, self.vendor, self.settings.fetch_end(self.now.date())
        )

    @cached_property
    def raw_files(self) -> DataFrame:
        """The raw per-ticker CSV files as a DataFrame."""
        return read_text_folder(self.spark, self.settings.folders.raw_files)

    @property
    def sources(self) -> Sources:
        """The data sources required for a build."""
        return Sources(
            self.tickers, self.settings.folders.raw_files, self.vendor, self.rates
        )

    def input(self, name: str) -> DataFrame:
        """Read an input table, raising an error if it is missing."""
        return read_input(self.spark, self.settings.folders.inputs, name)

    def dataset(self, path: str | None = None) -> DataFrame:
        """Read a feature dataset (the lake's by default) and standardize its column names. Raises if it is missing."""
        return standardize(
            read_dataset(self.spark, path) if path else self.lake.features.read()
        )

    def baseline(self, path: str | None = None) -> DataFrame | None:
        """Load the drift baseline, or return None if there is none."""
        return load_baseline(
            self.spark,
            path or self.settings.folders.baseline,
            self.settings.drift.features,
        )

    def _input_or_nothing(self, name: str) -> DataFrame:
        if files.exists(self.spark, get_input_path(self.settings.folders.inputs, name)):
            return self.input(name)
        return create_empty_df(self.spark, INPUT_TABLES[name])
