"""Boosted-tree regression and classification pipelines on numeric
feature columns, with the binarizing and scoring steps they use."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Binarizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame


def binarize(df: DataFrame, column: str, threshold: float, out: str) -> DataFrame:
    """``out`` = 1.0 when ``column`` is strictly above ``threshold``, else 0.0."""
    return Binarizer(threshold=threshold, inputCol=column, outputCol=out).transform(df)


def keep_for_training(rows: DataFrame) -> DataFrame:
    """Keep ``rows`` in memory, in no more parts than the cluster has cores.

    Training runs over all parts a thousand times or more, and every part
    reports to the driver each time.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist()


def fit_gbt_regressor(df: DataFrame, features: list[str], label: str, max_iter: int = 100,
                      max_depth: int = 5, seed: int = 42) -> PipelineModel:
    """Assemble ``features`` and fit boosted regression trees on ``label``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip"),
        GBTRegressor(featuresCol="features", labelCol=label, maxIter=max_iter,
                     maxDepth=max_depth, seed=seed),
    ]).fit(df)


def fit_gbt_classifier(df: DataFrame, features: list[str], label: str, max_iter: int = 100,
                       max_depth: int = 5, seed: int = 42) -> PipelineModel:
    """Assemble ``features`` and fit binary boosted trees on a 0/1 ``label``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip"),
        GBTClassifier(featuresCol="features", labelCol=label, maxIter=max_iter,
                      maxDepth=max_depth, seed=seed),
    ]).fit(df)
