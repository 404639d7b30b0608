"""Job settings, their defaults, and loading of overrides from TOML."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from pathlib import Path
from typing import Any

HISTORY_START = date(2024, 1, 1)

# Values of end_date that mean "up to and including today".
OPEN_END_DATES = ("today", "now", "current", "")


@dataclass(frozen=True)
class IndicatorConfig:
    """Indicators to compute. Periods are measured in rows and appear in column names, as in ``sma_20``."""

    sma: Sequence[int] = ()
    ema: Sequence[int] = ()
    rsi: int | None = None
    macd: Sequence[int] = ()
    volatility: int | None = None
    return_column: str = "daily_return"

    def __post_init__(self) -> None:
        periods = (*self.sma, *self.ema, *self.macd, self.rsi, self.volatility)
        if any(period is not None and period < 2 for period in periods):
            raise ValueError("An indicator period must be at least 2")
        if len(self.macd) not in (0, 2):
            raise ValueError("macd takes a fast and a slow period")

    @property
    def columns(self) -> list[str]:
        """Names of the columns that these indicators add."""
        return [
            self.return_column,
            *(f"sma_{period}" for period in self.sma),
            *(f"ema_{period}" for period in self.ema),
            *([f"rsi_{self.rsi}"] if self.rsi else []),
            *(["macd"] if self.macd else []),
            *(["volatility"] if self.volatility else []),
        ]


DAILY_INDICATORS = IndicatorConfig(sma=(20, 50), rsi=14, macd=(12, 26), volatility=20)
INTRADAY_INDICATORS = IndicatorConfig(
    sma=(5, 20), rsi=14, volatility=20, return_column="bar_return"
)


@dataclass(frozen=True)
class DriftPolicy:
    """Features, lookback window and thresholds for drift detection."""

    features: Sequence[str] = (
        "sma_20",
        "sma_50",
        "rsi_14",
        "macd",
        "volatility",
        "daily_return",
    )
    lookback_days: int = 60
    alpha: float = 0.05
    psi_threshold: float = 0.2
    min_values: int = 30


@dataclass(frozen=True)
class RetrainPolicy:
    """Settings for automatic retraining on drift, including the per-ticker cooldown."""

    automatic: bool = False
    cooldown_hours: float = 6


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the data quality warnings raised during cleaning. Warnings never drop rows."""

    check_price_order: bool = True
    min_daily_bars: int = 50
    min_intraday_bars: int = 5
    max_file_age_hours: float = 24


@dataclass(frozen=True)
class StoragePaths:
    """Storage locations for a deployment. Any path that Spark can read is supported."""

    lake: str = "data/lake"
    inputs: str = "data/inputs"
    raw_files: str = "data/raw"
    baseline: str = "data/baseline.parquet"


@dataclass(frozen=True)
class Settings:
    """Configuration for a scheduled run. Empty ``tickers`` selects every ticker in the policy table."""

    tickers: Sequence[str] = ()
    start_date: date = HISTORY_START
    end_date: date | None = None
    vendor_client: str | None = None
    notify: bool = False
    daily_split: str = "month"
    folders: StoragePaths = StoragePaths()
    indicators: IndicatorConfig = DAILY_INDICATORS
    quality: QualityPolicy = QualityPolicy()
    drift: DriftPolicy = DriftPolicy()
    retraining: RetrainPolicy = RetrainPolicy()

    def fetch_end(self, today: date) -> date:
        """Return the exclusive end of the fetch range: ``end_date`` if set, otherwise tomorrow."""
        return self.end_date or today + timedelta(days=1)


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file. Omitted keys keep their defaults; unknown keys raise an error."""
    overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if str(overrides.get("end_date", "")).lower() in OPEN_END_DATES:
        overrides["end_date"] = None
    for key in ("start_date", "end_date"):
        if isinstance(overrides.get(key), str):
            overrides[key] = date.fromisoformat(overrides[key])
    return _apply_override(Settings(), overrides)


def _apply_override(default: Any, override: Any) -> Any:
    """Apply a TOML value to a default, recursively merging tables into dataclasses and converting lists to tuples."""
    if isinstance(override, dict):
        return replace(
            default,
            **{
                key: _apply_override(getattr(default, key, None), value)
                for key, value in override.items()
            },
        )
    return tuple(override) if isinstance(override, list) else override
