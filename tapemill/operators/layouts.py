"""Normalize legacy and vendor schemas to the library's column names and types."""

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps lowercase column names from vendors and legacy feature files to standard names.
COLUMN_ALIASES = {
    "date": "trade_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "adj close": "adj_close",
    "return": "daily_return",
}

# Modeller-facing names for columns without a period suffix. Columns with one are uppercased, e.g. SMA_20.
MODELLER_COLUMN_NAMES = {
    "ticker": "Ticker",
    "daily_return": "Return",
    "macd": "MACD",
    "volatility": "Volatility",
}


def standardize_column_name(name: str) -> str:
    """Return a source column's standard name, e.g. ``close_price`` for ``Close.1`` and ``sma_20`` for ``ma_20``."""
    normalized = name.partition(".")[0].strip().lower()
    return COLUMN_ALIASES.get(normalized, re.sub(r"^ma_(?=\d+$)", "sma_", normalized))


def standardize(rows: DataFrame) -> DataFrame:
    """Rename all columns to standard names. Columns that map to the same name are coalesced left to right."""
    source_columns: dict[str, list[str]] = {}
    for position, name in enumerate(rows.columns):
        source_columns.setdefault(standardize_column_name(name), []).append(
            f"_{position}"
        )
    positional_df = rows.toDF(
        *(f"_{position}" for position in range(len(rows.columns)))
    )
    renamed_df = positional_df.select(
        *(F.coalesce(*columns).alias(name) for name, columns in source_columns.items())
    )
    if "trade_date" in source_columns:
        return renamed_df.withColumn("trade_date", F.col("trade_date").try_cast("date"))
    return renamed_df


def union_standardized(dfs: Iterable[DataFrame]) -> DataFrame:
    """Standardize DataFrames with different schemas and union them by name. Missing columns are filled with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(standardize, dfs),
    )


def add_missing_columns(
    rows: DataFrame,
    types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add any missing columns in ``types``, filled with their default or null. Existing columns are unchanged."""
    existing, defaults = set(rows.columns), defaults or {}
    missing = {
        name: F.lit(defaults.get(name)).cast(dtype)
        for name, dtype in types.items()
        if name not in existing
    }
    return rows.withColumns(missing) if missing else rows


def to_modeller_names(columns: Iterable[str]) -> list[str]:
    """Map column names to those used in datasets delivered to modellers."""
    has_period = re.compile(r"(sma|ema|rsi)_\d+").fullmatch
    return [
        name.upper() if has_period(name) else MODELLER_COLUMN_NAMES.get(name, name)
        for name in columns
    ]
