"""Fast approximate statistics with known error, for exploring data that is expensive to sort."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.operators.distributions import melt_finite_values
from tapemill.settings import DriftPolicy

SAMPLE_SIZE = 5_000
SAMPLE_SEED = 42

# At this accuracy, the quantile sketch has a relative rank error of at most 1/5,000.
QUANTILE_ACCURACY = 5_000
_GRID_POINTS = 500

# Distinct counts are exact up to 2^14 and have a standard error of 0.8 percent above that.
_DISTINCT_SKETCH_BITS = 14


def sample_values(
    df: DataFrame,
    features: Sequence[str],
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Uniformly sample ``size`` finite values per feature (all of them if fewer), with their ``row_id``.

    Values are ranked by a seeded hash of their id, so the sample does not depend on row order. High hashes
    are filtered out during the scan, leaving about ``size`` plus twelve standard deviations to rank.
    """
    values = melt_finite_values(df, ["row_id"], features)
    feature_counts = values.groupBy("feature").agg(F.count("*").alias("population"))
    sample_hash = F.xxhash64(F.lit(seed), "feature", "row_id")
    oversample_size = size + 12 * math.sqrt(size) + 150
    # The counts are safe to broadcast: one row per feature, regardless of table size.
    candidates = values.join(F.broadcast(feature_counts), "feature").filter(
        (sample_hash / 2.0**64 + 0.5) * F.col("population") <= oversample_size
    )
    ranked = candidates.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy("feature").orderBy(sample_hash, "row_id")
        ),
    )
    return ranked.filter(F.col("place") <= size).selectExpr(
        "feature", "row_id", "value AS feature_value"
    )


def approximate_deciles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return eleven edges per feature across all tickers: the exact min and max, and nine approximate deciles."""
    inner_edges = F.percentile_approx(
        "value", [decile / 10 for decile in range(1, 10)], QUANTILE_ACCURACY
    )
    profiles = (
        melt_finite_values(df, [], features)
        .groupBy("feature")
        .agg(
            F.count("*").alias("value_count"),
            F.concat(
                F.array(F.min("value")), inner_edges, F.array(F.max("value"))
            ).alias("edges"),
        )
    )
    edges = profiles.select(
        "feature", "value_count", F.posexplode("edges").alias("decile", "edge_value")
    )
    return edges.select("feature", "decile", "value_count", "edge_value")


def approximate_market_drift(
    samples: DataFrame, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Estimate each feature's pooled Kolmogorov-Smirnov statistic to within 0.003, in one scan with no input sort.

    The baseline and current samples are each summarised by 500 evenly spaced quantiles. The resulting
    CDF is within 1/1,000 + 1/5,000 of the exact empirical CDF everywhere, including ties and tails.
    """
    percentiles_sql = f"array({', '.join(f'{(point + 0.5) / _GRID_POINTS}D' for point in range(_GRID_POINTS))})"
    quantile_grids = (
        melt_finite_values(samples, ["is_baseline"], policy.features)
        .groupBy("feature", "is_baseline")
        .agg(
            F.count("*").alias("size"),
            F.expr(
                f"percentile_approx(value, {percentiles_sql}, {QUANTILE_ACCURACY}) AS grid"
            ),
        )
    )
    cumulative_diff = F.expr("sum(IF(is_baseline, 1, -1))").over(
        Window.partitionBy("feature").orderBy("value")
    )
    return (
        quantile_grids.selectExpr(
            "feature", "is_baseline", "size", "explode(grid) AS value"
        )
        .withColumn("lead", cumulative_diff)
        .groupBy("feature")
        .agg(
            F.expr("max(IF(is_baseline, size, 0)) AS baseline_count"),
            F.expr("max(IF(is_baseline, 0, size)) AS current_count"),
            F.expr(f"max(abs(lead)) / {_GRID_POINTS} AS statistic"),
        )
        .filter(F.least("baseline_count", "current_count") >= policy.min_values)
    )


def compute_monthly_counts(raw_bars: DataFrame) -> DataFrame:
    """Compute a raw feed's exact row count and approximate distinct ticker and bar counts per month."""
    key_hashes = {
        "ticker_estimate": F.xxhash64("ticker"),
        "bar_estimate": F.xxhash64(*DAILY_KEY),
    }
    return raw_bars.groupBy(F.trunc("trade_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_estimate(
                F.theta_sketch_agg(key_hash, _DISTINCT_SKETCH_BITS)
            ).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
