"""Model metrics as single aggregations over prediction tables."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(predictions: DataFrame, label: str = "tmax",
                       prediction: str = "prediction") -> DataFrame:
    """One row (r2, rmse) over rows with both values, in one pass."""
    rows = predictions.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = (F.col(prediction) - F.col(label)).cast("double")
    agg = rows.agg(F.avg(err * err).alias("_mse"), F.var_pop(F.col(label).cast("double")).alias("_var"))
    return agg.select((1 - F.try_divide(F.col("_mse"), F.col("_var"))).alias("r2"),
                      F.sqrt("_mse").alias("rmse"))


def multiclass_f1(predictions: DataFrame, label: str = "label",
                  prediction: str = "prediction") -> float:
    """Weighted F1 of class predictions."""
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction,
                                             metricName="f1").evaluate(predictions)


def binary_auc(predictions: DataFrame, label: str = "label",
               raw: str = "rawPrediction") -> float:
    """Area under the ROC curve from raw scores and a binary label."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw,
                                         metricName="areaUnderROC").evaluate(predictions)
