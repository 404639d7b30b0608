"""Live tick operators. Data can be heavily skewed by ticker, so large tickers are never sorted in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.columns import TICK_ORDER
from tapemill.functions.clock import MICROS_PER_SECOND
from tapemill.functions.numeric import is_finite
from tapemill.operators.groups import (
    GroupSizeSplit,
    SegmentedGroups,
    OrderedGroups,
    join_group_stats,
)
from tapemill.operators.indicators import add_indicators
from tapemill.operators.keyed import top_n_per_group
from tapemill.operators.quality import OUTLIER_FACTOR
from tapemill.operators.sketches import QUANTILE_ACCURACY
from tapemill.settings import IndicatorConfig

BAR_MINUTES = 5


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks without a finite price (failed polls). Zero prices and spikes are kept."""
    return ticks.filter(is_finite("price")).select("tick_id", "ticker", "ts", "price")


def compute_tick_ema(ticks: DataFrame, period: int = 20) -> DataFrame:
    """Deduplicate priced ticks and add the exponential moving average (EMA) of each ticker's price."""
    priced_ticks = filter_priced_ticks(ticks)

    def add_ema(groups: OrderedGroups) -> DataFrame:
        with_ema = add_indicators(groups, IndicatorConfig(ema=[period]), "price")
        return with_ema.to_frame().select(*priced_ticks.columns, f"ema_{period}")

    # Split before deduplicating, so small tickers are deduplicated in the shuffle their window already requires.
    return GroupSizeSplit.split(priced_ticks, ["ticker"], row_cost=1).apply(
        lambda small_groups: add_ema(
            OrderedGroups(small_groups.distinct(), ["ticker"], TICK_ORDER)
        ),
        lambda large_groups: add_ema(
            SegmentedGroups.of(large_groups.distinct(), ["ticker"], TICK_ORDER)
        ),
    )


def get_latest_ticks(ticks: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` distinct priced ticks per ticker, numbered oldest first in ``slot_no``.

    Duplicates share a dense rank, so deduplication can follow the limit, which Spark applies before the shuffle.
    """
    newest_first = list(map(F.desc, TICK_ORDER))
    latest_ticks = top_n_per_group(
        filter_priced_ticks(ticks), ["ticker"], newest_first, limit, "age", F.dense_rank
    ).distinct()
    return latest_ticks.withColumn(
        "slot_no", F.max("age").over(Window.partitionBy("ticker")) - F.col("age") + 1
    ).drop("age")


def bar_start(minutes: int = BAR_MINUTES) -> Column:
    """Floor a tick's timestamp to the start of its UTC-aligned bar interval."""
    return F.expr(
        f"timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), {minutes * 60 * MICROS_PER_SECOND}))"
    )


def tick_bars(ticks: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """Aggregate ticks into OHLC bars with tick counts, one per ticker and non-empty interval."""
    sort_key = F.struct(*TICK_ORDER)
    return (
        filter_priced_ticks(ticks)
        .distinct()
        .groupBy("ticker", bar_start(minutes).alias("bar_start"))
        .agg(
            F.min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", sort_key).alias("close_price"),
            F.count("*").alias("tick_count"),
        )
    )


def count_outlier_ticks(ticks: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Compute each ticker's IQR bounds from approximate price quartiles, and the exact count of ticks outside them."""
    deduplicated = (
        filter_priced_ticks(ticks)
        .groupBy("tick_id", "ticker", "price")
        .agg(F.count("*").alias("copies"))
    )
    quartiles = F.percentile_approx("price", [0.25, 0.75], QUANTILE_ACCURACY)
    margin = F.expr("q75 - q25") * factor
    bounds = (
        deduplicated.groupBy("ticker")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("tick_count"),
            quartiles[0].alias("q25"),
            quartiles[1].alias("q75"),
        )
        .withColumns(
            {"lower_fence": F.col("q25") - margin, "upper_fence": F.col("q75") + margin}
        )
    )
    # In-bounds ticks all map to null, so only the few outlier ids are shuffled.
    outlier_count = F.expr(
        "count(DISTINCT IF(price < lower_fence OR price > upper_fence, tick_id, NULL))"
    )
    with_bounds = join_group_stats(
        filter_priced_ticks(ticks), bounds, ["ticker"], "rows"
    )
    return with_bounds.groupBy(*bounds.drop("rows").columns).agg(
        outlier_count.alias("outlier_count")
    )
