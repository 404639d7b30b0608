"""Retrain the next-day models from the serving table, save them and evaluate them on a holdout period."""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.operators import models
from tapemill.sources.lake import Lake
from tapemill.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DirectionReport:
    """Holdout predictions and ROC AUC for the direction model."""

    predictions: DataFrame = field(repr=False)
    area_under_roc: float


def train_return_models(lake: Lake, holdout_start: date) -> DataFrame:
    """Fit one return model per ticker, save the models and their holdout errors, and return the predictions."""
    examples = models.examples(lake.serving.read(), holdout_start)
    model_count = lake.return_models.replace(
        models.fit_return_models(examples.filter("is_training"))
    )
    predictions = models.predict_returns(
        examples.filter("NOT is_training"), lake.return_models.read()
    )
    predictions = materialize(predictions, "predicted-returns")
    lake.return_model_errors.replace(models.compute_prediction_errors(predictions))
    logger.info(
        "Fitted %d models; their errors are in %s",
        model_count,
        lake.return_model_errors.path,
    )
    return predictions


def train_direction_model(
    serving_rows: DataFrame, holdout_start: date, model_path: str
) -> DirectionReport:
    """Fit a single logistic regression across all tickers to predict a positive next-day return.

    The model is saved to ``model_path``, which must not exist yet, and reloaded to score the holdout set.
    If the training set is empty, no model is saved and every probability is 0.5.
    """
    examples = materialize(
        models.examples(serving_rows, holdout_start), "examples"
    ).select(
        *DAILY_KEY,
        "is_training",
        F.expr("double(actual_return > 0) AS label"),
        array_to_vector(F.array(*models.SIGNALS)).alias("features"),
    )
    training_set = examples.filter("is_training")
    holdout_set = examples.filter("NOT is_training")
    if training_set.isEmpty():
        predictions = holdout_set.withColumn("up_probability", F.lit(0.5))
    else:
        LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(training_set).save(
            model_path
        )
        model = LogisticRegressionModel.load(model_path)
        predictions = model.transform(holdout_set).withColumn(
            "up_probability", vector_to_array(F.col("probability"))[1]
        )
    report = DirectionReport(
        predictions.selectExpr(*DAILY_KEY, "label = 1 AS went_up", "up_probability"),
        BinaryClassificationEvaluator(rawPredictionCol="up_probability").evaluate(
            predictions
        ),
    )
    logger.info("Direction model: %s", report)
    return report
