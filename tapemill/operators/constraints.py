"""Enforce the column types and check constraints of stored tables before writing to them."""

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.functions.rules import (
    PRICE_ORDER_RULES,
    Rules,
    any_violation_sql,
    violated_rule_names,
)
from tapemill.operators.keyed import get_latest_by_key, upsert
from tapemill.operators.layouts import add_missing_columns
from tapemill.schemas import POLICY_CHANGES, POLICY_SETTINGS, SERVING

SYNC_BATCH_ROWS = 1_000
MAX_TICKER_LENGTH = 20

_SERVING_VALUE_TYPES = {
    name: dtype
    for name, dtype in SERVING.items()
    if name not in DAILY_KEY and dtype != "timestamp"
}

_OVERFLOW_CONDITIONS = (
    f"{name} IS NULL AND nanvl(original.{name}, NULL) IS NOT NULL"
    for name in _SERVING_VALUE_TYPES
)

SERVING_RULES = {
    "missing_key": "ticker IS NULL OR trade_date IS NULL",
    "ticker_length": f"length(ticker) > {MAX_TICKER_LENGTH}",
    "overflow": " OR ".join(_OVERFLOW_CONDITIONS),
    "valid_ohlc": any_violation_sql(PRICE_ORDER_RULES),
    "valid_rsi": "rsi_14 < 0 OR rsi_14 > 100",
    "positive_volume": "volume < 0",
}
JOB_RULES = {
    "valid_status": "status NOT IN ('pending', 'running', 'completed', 'failed', 'cancelled')"
}
POLICY_RULES = {
    "valid_drift_threshold": "drift_threshold <= 0 OR drift_threshold >= 1",
    "valid_psi_threshold": "psi_threshold < 0",
    "valid_interval": "min_retrain_interval_hours < 0",
}


def enforce_constraints(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails the job if any row violates a rule."""
    violations = violated_rule_names(rules)
    return df.filter(
        F.isnull(
            F.assert_true(
                violations == "", F.concat(F.lit("Broken checks: "), violations)
            )
        )
    )


def validate_policy_changes(changes: DataFrame) -> DataFrame:
    """Cast each change to the policy table's types, and add the ``original`` row and its ``violations``.

    Thresholds are rounded before validation. A missing column, like a null, leaves its setting unchanged.
    """
    aligned = (
        add_missing_columns(changes, POLICY_CHANGES)
        .select(*POLICY_CHANGES)
        .withColumn("original", F.struct("*"))
    )
    typed = aligned.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in POLICY_SETTINGS.items()}
    )
    overflows = (
        f"{name} IS NULL AND original.{name} IS NOT NULL" for name in POLICY_SETTINGS
    )
    key_rules = {
        "missing_key": "ticker IS NULL",
        "ticker_length": SERVING_RULES["ticker_length"],
    }
    return typed.withColumn(
        "violations",
        violated_rule_names(
            {**key_rules, "overflow": " OR ".join(overflows), **POLICY_RULES}
        ),
    )


def accepted_rows(dataset: DataFrame) -> DataFrame:
    """Return the valid row for each ticker and day, cast to the serving table's types.

    NaN becomes null, volume is truncated, and decimals are rounded half away from zero. Rules are evaluated
    after casting. If the dataset has a ``row_id``, duplicate keys resolve to the valid row with the highest id.
    """
    valid = _cast_and_validate(dataset).filter("violations = ''")
    if "row_id" not in dataset.columns:
        return valid.select(*DAILY_KEY, *_SERVING_VALUE_TYPES)
    return get_latest_by_key(
        valid.select(*DAILY_KEY, *_SERVING_VALUE_TYPES, "original.row_id"),
        DAILY_KEY,
        "row_id",
    ).drop("row_id")


def rejected_rows(dataset: DataFrame) -> DataFrame:
    """Return the original rows that fail the serving constraints, with the names of all ``violations``."""
    return (
        _cast_and_validate(dataset, only_suspects=True)
        .filter("violations != ''")
        .select("original.*", "violations")
    )


def upsert_serving_rows(
    existing: DataFrame, accepted: DataFrame, now: datetime
) -> DataFrame:
    """Upsert accepted rows into the serving rows, setting ``updated_at`` on every synced row, changed or not."""
    updates = accepted.withColumns({"created_at": F.lit(now), "updated_at": F.lit(now)})
    return upsert(existing, updates, DAILY_KEY, keep=["created_at"])


def preview_sync(
    dataset: DataFrame, existing: DataFrame, batch_size: int = SYNC_BATCH_ROWS
) -> DataFrame:
    """Return a one-row summary of how many rows a sync would reject, insert, update and supersede."""
    key_stats = (
        dataset.selectExpr(
            *DAILY_KEY, "1 AS offered", "0 AS rejected", "false AS stored"
        )
        .union(rejected_rows(dataset).selectExpr(*DAILY_KEY, "0", "1", "false"))
        .union(existing.selectExpr(*DAILY_KEY, "0", "0", "true"))
        .groupBy(*DAILY_KEY)
        .agg(
            F.expr("sum(offered) AS offered"),
            F.expr("sum(offered - rejected) AS accepted"),
            F.expr("bool_or(stored) AS stored"),
        )
    )
    return key_stats.selectExpr(
        "coalesce(sum(offered), 0) AS total_records",
        "coalesce(sum(accepted), 0) AS success_count",
        "coalesce(sum(offered - accepted), 0) AS error_count",
        "count_if(accepted > 0 AND NOT stored) AS insert_count",
        "count_if(accepted > 0 AND stored) AS update_count",
        "coalesce(sum(greatest(accepted - 1, 0)), 0) AS superseded_count",
        f"(coalesce(sum(offered), 0) + {batch_size - 1}) div {batch_size} AS batch_count",
    )


def _cast_and_validate(dataset: DataFrame, only_suspects: bool = False) -> DataFrame:
    """Cast each row to the serving table's types, and add the ``original`` row and its ``violations``."""
    candidates = add_missing_columns(dataset, {"adj_close": "double"})
    if missing_columns := sorted(
        {*DAILY_KEY, *_SERVING_VALUE_TYPES} - set(candidates.columns)
    ):
        raise ValueError(
            f"The dataset lacks {', '.join(missing_columns)}; syncing it would erase the served values"
        )
    if only_suspects:
        # Rounding is monotonic, so rows that are already valid and not close to overflow can skip the expensive casts.
        near_limits = (
            f"abs(double({name})) >= {_safe_magnitude(dtype)}"
            for name, dtype in _SERVING_VALUE_TYPES.items()
        )
        candidates = candidates.filter(
            any_violation_sql({**SERVING_RULES, "overflow": " OR ".join(near_limits)})
        )
    casts = {
        name: f"try_cast({name} AS {dtype})"
        for name, dtype in _SERVING_VALUE_TYPES.items()
    }
    # Spark would otherwise cast the double 2^63 to the largest bigint instead of treating it as an overflow.
    casts["volume"] = f"IF(volume < {2**63}, {casts['volume']}, NULL)"
    typed = candidates.selectExpr(
        *DAILY_KEY,
        *(f"{sql} AS {name}" for name, sql in casts.items()),
        "struct(*) AS original",
    )
    # The explode blocks predicate pushdown, which would re-evaluate each cast for every rule.
    return typed.withColumn(
        "violations", F.explode(F.array(violated_rule_names(SERVING_RULES)))
    )


def _safe_magnitude(dtype: str) -> int:
    """Return a magnitude below which every value fits the given bigint or ``decimal(precision,scale)`` type."""
    precision, scale = map(int, re.findall(r"\d+", dtype) or (18, 0))
    return 10 ** (precision - scale) - 1
