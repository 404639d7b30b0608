"""Lightweight next-day return models, refitted on the serving table's features during retraining."""

import sys
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tapemill.columns import DAILY_KEY, FEATURES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Model inputs. Each is independent of the price level and bounded by tanh, so an outlier price cannot dominate a fit.
SIGNALS = {
    "shock": "3 * tanh(daily_return / unit / 3)",
    "stretch": "tanh((rsi_14 - 50) / 25)",
    "trend": "tanh(10 * coalesce(try_divide(sma_20, sma_50) - 1, 0))",
    "momentum": "tanh(50 * coalesce(try_divide(macd, sma_20), 0))",
}
RIDGE_PENALTY = 25.0

# Lower bound on the volatility used to scale a ticker's returns.
_MIN_RETURN_SCALE = 1e-4


def examples(served: DataFrame, holdout_start: date) -> DataFrame:
    """Build model inputs and the ``actual_return`` label from rows with all features and a known next-day return.

    ``is_training`` is true if the label is dated before ``holdout_start``, so holdout data never
    leaks into training, even through labels.
    """
    date_window = Window.partitionBy("ticker").orderBy("trade_date")
    labelled_df = served.selectExpr(
        *DAILY_KEY, *(f"double({name}) AS {name}" for name in FEATURES)
    ).withColumns(
        {
            "actual_return": F.lead("daily_return").over(date_window),
            "is_training": F.lead("trade_date").over(date_window)
            < F.lit(holdout_start),
            "unit": F.greatest("volatility", F.lit(_MIN_RETURN_SCALE)),
        }
    )
    return labelled_df.dropna().selectExpr(
        *DAILY_KEY,
        "is_training",
        "actual_return",
        "unit",
        *(f"{sql} AS {name}" for name, sql in SIGNALS.items()),
    )


def fit_return_models(training_df: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit one ridge regression per ticker and return ``(ticker, train_count, weights)``.

    Spark aggregates the normal equations, so only one small linear system per ticker is sent to Python.
    """
    num_signals = len(SIGNALS)

    @F.arrow_udf(ArrayType(DoubleType()))
    def solve_ridge(xtx: pa.Array, xty: pa.Array) -> pa.Array:
        systems = xtx.flatten().to_numpy().reshape(
            -1, num_signals, num_signals
        ) + RIDGE_PENALTY * np.eye(num_signals)
        weights = np.linalg.solve(
            systems, xty.flatten().to_numpy().reshape(-1, num_signals, 1)
        )
        return pa.FixedSizeListArray.from_arrays(weights.ravel(), num_signals).cast(
            pa.list_(pa.float64())
        )

    xtx_sql = ", ".join(
        f"sum({left} * {right})" for left in SIGNALS for right in SIGNALS
    )
    xty_sql = ", ".join(f"sum({name} * target)" for name in SIGNALS)
    return (
        training_df.withColumn("target", F.expr("3 * tanh(actual_return / unit / 3)"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("train_count"),
            F.expr(f"array({xtx_sql}) AS products"),
            F.expr(f"array({xty_sql}) AS responses"),
        )
        .filter(F.col("train_count") >= min_examples)
        .select(
            "ticker",
            "train_count",
            solve_ridge("products", "responses").alias("weights"),
        )
    )


def predict_returns(holdout_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each example with its ticker's model. Tickers without a model are dropped."""
    weighted_sum = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(SIGNALS)
    )
    return holdout_df.join(models_df, "ticker").selectExpr(
        *DAILY_KEY,
        "train_count",
        "actual_return",
        f"unit * ({weighted_sum}) AS predicted_return",
    )


def compute_prediction_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute the per-ticker RMSE of the model and of a baseline that always predicts a zero return."""
    return predictions_df.groupBy("ticker").agg(
        F.count("*").alias("held_out_count"),
        F.expr("sqrt(avg(pow(predicted_return - actual_return, 2))) AS model_error"),
        F.expr("sqrt(avg(pow(actual_return, 2))) AS no_change_error"),
    )
