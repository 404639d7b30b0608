"""Numeric expressions that handle invalid input safely, with or without ANSI mode."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinity in the named column with null."""
    return F.expr(f"IF(abs(`{col_name}`) < double('inf'), `{col_name}`, NULL)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals exactly, truncating towards zero. A zero divisor returns null."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def exact_mean(value: str) -> Column:
    """Aggregate a decimal SQL expression to its mean as a double, avoiding the limited decimal scale of ``avg``."""
    return F.expr(f"try_divide(double(sum({value})), count({value}))")


def sample_stddev(value: str) -> Column:
    """Aggregate a SQL expression to its sample standard deviation.

    Returns exactly 0 if all values are equal, and null if there are fewer than two.
    """
    return F.expr(
        f"IF(min({value}) < max({value}), stddev_samp({value}), IF(count({value}) > 1, 0D, NULL))"
    )


def relative_change(before: Column, after: Column) -> Column:
    """Return the absolute relative change from ``before`` to ``after``. Any change from zero returns infinity."""
    return F.when(before != 0, F.abs((after - before) / before)).when(
        before == 0, F.when(after == 0, 0.0).when(after != 0, math.inf)
    )


def bin_number(value: Column, low: Column, high: Column, num_bins: Column) -> Column:
    """Return the 1-based bin index of a decimal among ``num_bins`` equal-width bins from ``low`` to ``high``.

    The last bin includes ``high``, and a zero-width range is treated as a single bin.
    """
    offset = F.coalesce(integer_divide(num_bins * (value - low), high - low), F.lit(0))
    return F.least(num_bins, offset + 1).cast("int")


def ratio_to_hundredths(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of non-negative integers in hundredths, rounded half up using only integer arithmetic."""
    return integer_divide(numerator * 200 + denominator, denominator * 2)


def count_matching_prefix(
    items: Column, predicate: Callable[[Column], Column], max_size: int
) -> Column:
    """Count the matching items in a sorted array by binary search. ``predicate`` must be true only for a prefix."""

    def advance(acc: Column, step: Column) -> Column:
        return F.when(predicate(F.get(items, acc + step - 1)), acc + step).otherwise(
            acc
        )

    steps = ", ".join(
        str(1 << power) for power in reversed(range(max(max_size, 1).bit_length()))
    )
    return F.aggregate(F.expr(f"array({steps})"), F.lit(0), advance)
