"""Model training and forecasting jobs.

Trained models (weights with their dataset id) and their evaluation are
saved under a new folder inside the session's checkpoint folder
(``spark.checkpoint.dir``) for each run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import models as M
from runlens.plans.common import table
from runlens.session import scratch_path


def _model_dir(spark: SparkSession) -> str:
    return scratch_path(spark, f"models-{uuid.uuid4().hex}")


def train_tabular_models(spark: SparkSession, base: str) -> DataFrame:
    """Per tabular dataset: chosen model's test score against the majority / mean baseline."""
    scores, _ = M.train_tabular_models(spark, table(spark, base, "training_rows"), _model_dir(spark))
    return scores


def score_rows_with_saved_models(spark: SparkSession, base: str) -> DataFrame:
    """Every training row's prediction, by the models that a training run saved."""
    rows, folder = table(spark, base, "training_rows"), _model_dir(spark)
    M.TabularModels(spark, rows, folder)
    return M.score_rows(spark, rows, folder)


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Actual x predicted class counts of each classifier on its test part."""
    _, predictions = M.train_tabular_models(spark, table(spark, base, "training_rows"), _model_dir(spark))
    return M.confusion_matrix(predictions)


def evaluation_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Model families per dataset ranked by test accuracy / r2."""
    return M.evaluation_leaderboard(spark, table(spark, base, "training_rows"), _model_dir(spark))


def forecast_series(spark: SparkSession, base: str) -> DataFrame:
    """prediction_length-step forecasts of every series by the dataset's best forecaster."""
    forecasts, _ = M.forecast_series(table(spark, base, "series_points"), table(spark, base, "dataset_manifest"))
    return forecasts


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Test-part mean absolute error of each forecaster per time-series dataset."""
    _, backtest = M.forecast_series(table(spark, base, "series_points"), table(spark, base, "dataset_manifest"))
    return backtest
