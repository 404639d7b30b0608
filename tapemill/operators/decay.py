"""Compute exponentially decayed running sums with built-in Spark window functions.

Every exponential average uses the recurrence ``s[t] = decay * s[t-1] + value[t]``, which has no Spark
window function. It equals a rescaled running sum of ``value * decay ** -t``, but those powers overflow
on a long series. The sum is therefore computed in blocks short enough to stay within the range of a
double, and the totals of earlier blocks are added back until their weight underflows to zero.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A weight underflows to zero after decaying by this many orders of magnitude; a block spans half that range.
_UNDERFLOW_EXPONENT = 324


@dataclass(frozen=True)
class Decay:
    """A decay factor as a SQL expression, constant within a series, with its lower and upper bounds."""

    sql: str
    lowest: float
    highest: float

    @classmethod
    def fixed(cls, factor: float) -> "Decay":
        """Create a decay with the same factor for every series."""
        return cls(f"{factor!r}D", factor, factor)


def memory(factor: float) -> int:
    """Return the number of rows after which a value's weight underflows to zero in double precision."""
    return math.ceil(_UNDERFLOW_EXPONENT / -math.log10(factor))


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    row_no_column: str,
    sums: Mapping[str, tuple[str, Decay]],
) -> DataFrame:
    """Add a decayed running sum for each ``name: (value as SQL, decay)``. Null values count as zero.

    ``row_no_column`` must hold the 1-based row number within each series.
    """
    if not sums:
        return df
    decays = list(dict.fromkeys(decay for _, decay in sums.values()))
    block_size = math.ceil(memory(min(decay.lowest for decay in decays)) / 2)
    block_lags = range(
        1, math.ceil(memory(max(decay.highest for decay in decays)) / block_size) + 1
    )
    rows_to_block_end = f"pmod(-{row_no_column}, {block_size})"
    weight_columns = {decay: f"_weight_{index}" for index, decay in enumerate(decays)}

    def build_total_sql(name: str, decay: Decay) -> str:
        prior_blocks_sql = " + ".join(
            f"coalesce(_back_{lag}.{name}, 0) * pow({decay.sql}, {(lag - 1) * block_size})"
            for lag in block_lags
        )
        return f"{name} / {weight_columns[decay]} + ({prior_blocks_sql}) * (pow({decay.sql}, {block_size}) / {weight_columns[decay]})"

    # Both windows require the sort order (keys, block, row), so Spark sorts only once.
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(row_no_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    series_window = Window.partitionBy(*keys).orderBy("_block", row_no_column)
    return (
        df.selectExpr(
            "*",
            f"({row_no_column} - 1) div {block_size} AS _block",
            *(
                f"pow({decay.sql}, {rows_to_block_end}) AS {weight_columns[decay]}"
                for decay in decays
            ),
        )
        .withColumns(
            {
                name: F.expr(
                    f"sum(coalesce({value}, 0) * {weight_columns[decay]})"
                ).over(block_window)
                for name, (value, decay) in sums.items()
            }
        )
        .withColumn(
            "_block_total", F.when(F.expr(f"{rows_to_block_end} = 0"), F.struct(*sums))
        )
        .withColumns(
            {
                f"_back_{lag}": F.expr(f"lag(_block_total, {lag}) IGNORE NULLS").over(
                    series_window
                )
                for lag in block_lags
            }
        )
        .withColumns(
            {
                name: F.expr(build_total_sql(name, decay))
                for name, (_, decay) in sums.items()
            }
        )
        .select(*dict.fromkeys([*df.columns, *sums]))
    )
