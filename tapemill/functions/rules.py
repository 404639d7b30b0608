"""Data quality rules: named SQL conditions that flag invalid rows. A comparison with null is not a violation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, str]

PRICE_ORDER_RULES = {
    "high_below_low": "high_price < low_price",
    "high_below_open": "high_price < open_price",
    "high_below_close": "high_price < close_price",
    "low_above_open": "low_price > open_price",
    "low_above_close": "low_price > close_price",
}
PRICE_RULES = {
    "close_not_positive": "close_price <= 0",
    "open_not_positive": "open_price <= 0",
    **PRICE_ORDER_RULES,
}
RANGE_RULES = {
    "nonpositive_bars": "least(open_price, high_price, low_price, close_price) <= 0",
    "extreme_bars": "greatest(open_price, high_price, low_price, close_price) > 1000000",
    "negative_volume_bars": "volume < 0",
}


def any_violation_sql(rules: Rules) -> str:
    """Build a SQL predicate that matches rows violating at least one rule."""
    return " OR ".join(f"({condition})" for condition in rules.values())


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )


def count_rule_violations(rules: Rules) -> list[Column]:
    """Return one aggregate expression per rule, counting the rows that violate it."""
    return [
        F.expr(f"count_if({condition}) AS {name}") for name, condition in rules.items()
    ]
