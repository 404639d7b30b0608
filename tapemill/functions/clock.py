"""Elapsed-time expressions. The current time is always passed in, so reruns are deterministic."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def hours_since(timestamp: Column | str, now: datetime) -> Column:
    """Return the fractional hours from ``timestamp`` to ``now``; negative for future timestamps."""
    return (F.unix_micros(F.lit(now)) - F.unix_micros(timestamp)) / MICROS_PER_HOUR
