"""Daily maximum-temperature forecasting with gradient-boosted trees.

The saved model is a whole pipeline whose first stage is SQL: it pairs
each row with the same station's row exactly one day earlier (an equi-join
on station and date, never bridging gaps) and derives day of year, so the
model accepts raw (station, date, latitude, longitude, elevation, tmax)
rows. Pairs are formed before the 75/25 split, so both sides keep their
previous-day features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.ml.metrics import binary_auc, regression_metrics
from spindle.ml.split import split_sides, train_validation_split
from spindle.ml.trees import binarize, fit_gbt_classifier, keep_for_training
from spindle.session import output_dir
from spindle.sources.readers import file_state, read_table

BASE_FEATURES = ["latitude", "longitude", "elevation", "day_of_year"]
WITH_YESTERDAY = BASE_FEATURES + ["yesterday_tmax"]

# Every reading is carried over to the next day and meets that day's rows.
YESTERDAY_SQL = """
WITH carried AS (SELECT station, date_add(date, 1) AS date, tmax AS yesterday_tmax FROM __THIS__)
SELECT *, dayofyear(date) AS day_of_year FROM __THIS__ JOIN carried USING (station, date)
"""

TODAY_SQL = """
SELECT station, date, latitude, longitude, elevation, tmax, dayofyear(date) AS day_of_year
FROM __THIS__
"""


def tmax_with_yesterday(tmax: DataFrame) -> DataFrame:
    """Each row paired with every row of the same station one day earlier."""
    return feature_stage(True).transform(tmax).select(
        "station", "date", "latitude", "longitude", "elevation", "tmax", "yesterday_tmax")


def feature_stage(use_yesterday: bool) -> SQLTransformer:
    return SQLTransformer(statement=YESTERDAY_SQL if use_yesterday else TODAY_SQL)


def complete(df: DataFrame, features: list[str], label: str = "tmax") -> DataFrame:
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def train_forecast(tmax: DataFrame, use_yesterday: bool = True, seed: int = 42,
                   max_iter: int = 100, max_depth: int = 5) -> tuple[PipelineModel, DataFrame]:
    """Fit the forecast pipeline; returns (model, validation (r2, rmse)).

    The returned model chains the SQL feature stage, the assembler and the
    fitted trees, so it scores raw tmax rows.
    """
    features = WITH_YESTERDAY if use_yesterday else BASE_FEATURES
    sql = feature_stage(use_yesterday)
    pairs = complete(sql.transform(tmax), features)
    train, validation = train_validation_split(pairs, seed)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    gbt = GBTRegressor(featuresCol="features", labelCol="tmax", maxIter=max_iter,
                       maxDepth=max_depth, seed=seed)
    train = keep_for_training(train)
    fitted = Pipeline(stages=[assembler, gbt]).fit(train)
    train.unpersist()
    model = PipelineModel(stages=[sql] + fitted.stages)
    metrics = regression_metrics(fitted.transform(validation))
    return model, metrics


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline; an existing path is an error, never replaced."""
    model.write().save(path)


def evaluate_forecast(model_path: str, tmax: DataFrame) -> DataFrame:
    """(r2, rmse) of a saved model on raw held-out rows."""
    model = PipelineModel.load(model_path)
    features = WITH_YESTERDAY if "yesterday" in model.stages[0].getStatement() else BASE_FEATURES
    scored = model.transform(tmax)
    return regression_metrics(complete(scored, features))


def forecast_next_day(model_path: str, tmax: DataFrame) -> DataFrame:
    """(station, date, prediction) for the day after each station's latest
    reading with a known tmax.

    The latest row per station is one partial aggregation; a placeholder
    row for the next day (tmax unknown) is added beside it and the saved
    model's own stages pair the two.
    """
    model = PipelineModel.load(model_path)
    known = tmax.where(F.col("tmax").isNotNull())
    latest = (known.groupBy("station")
                   .agg(F.max(F.struct("date", "latitude", "longitude", "elevation", "tmax")).alias("_l"))
                   .select("station", "_l.*"))
    nxt = latest.select("station", F.date_add("date", 1).alias("date"), "latitude", "longitude",
                        "elevation", F.lit(None).cast("float").alias("tmax"))
    scored = model.transform(latest.unionByName(nxt))
    return (scored.join(nxt.select("station", "date"), ["station", "date"])
                  .select("station", "date", F.col("prediction").cast("double").alias("prediction")))


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, importance): the trees' normalised importances."""
    names = model.stages[1].getInputCols()
    values = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(names, [float(v) for v in values])),
                                 "feature STRING, importance DOUBLE")


def tmax_split(tmax: DataFrame, seed: int = 42) -> DataFrame:
    """(side, n): rows assigned to training and validation."""
    return split_sides(tmax, seed).groupBy("side").agg(F.count(F.lit(1)).alias("n"))


def warm_day_classifier(tmax: DataFrame, threshold: float = 20.0, seed: int = 42, max_iter: int = 100) -> float:
    """Train boosted trees that tell whether a day gets warmer than
    ``threshold`` from place, day of year and yesterday's value; returns the
    area under the ROC curve on the quarter of the pairs left out."""
    pairs = complete(feature_stage(True).transform(tmax), WITH_YESTERDAY).withColumn("tmax", F.col("tmax").cast("double"))
    train, validation = train_validation_split(binarize(pairs, "tmax", threshold, "warm"), seed)
    train = keep_for_training(train)
    model = fit_gbt_classifier(train, WITH_YESTERDAY, "warm", max_iter=max_iter, seed=seed)
    train.unpersist()
    return binary_auc(model.transform(validation), "warm")


# ------------------------------------------------------------- runners

# Saved models and their scores, by session and exact input files.
_TRAINED: dict[tuple, tuple[str, float, float]] = {}


def _tmax(spark, table_dir):
    return read_table(spark, table_dir, "tmax")


def trained_model_path(spark: SparkSession, table_dir: str, use_yesterday: bool = True,
                       seed: int = 42, held_out_stations: bool = False,
                       model_path: str | None = None, anew: bool = False) -> tuple[str, DataFrame]:
    """Train and save a forecast model; returns (path, validation metrics).

    Without ``model_path`` the model goes to a fresh folder, and later calls
    in the session reuse it while the input files stay the same, unless they
    ask for one trained ``anew``. With ``held_out_stations`` a quarter of the stations is kept out of
    training entirely.
    """
    tmax = _tmax(spark, table_dir)
    key = (spark.sparkContext.applicationId, file_state(tmax), use_yesterday, seed, held_out_stations)
    schema = "r2 DOUBLE, rmse DOUBLE"
    if model_path is None and not anew and key in _TRAINED:
        path, *scores = _TRAINED[key]
        return path, spark.createDataFrame([tuple(scores)], schema)
    if held_out_stations:
        tmax = split_sides(tmax, seed, columns=["station"]).where("side = 'train'").drop("side")
    model, metrics = train_forecast(tmax, use_yesterday, seed)
    path = model_path or output_dir(spark, "forecast-model")
    save_model(model, path)
    scores = tuple(metrics.select("r2", "rmse").first())
    if model_path is None:
        _TRAINED[key] = (path, *scores)
    return path, spark.createDataFrame([scores], schema)


def run_train_forecast(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit with yesterday's value, save to ``model_path`` (or a fresh
    folder), and report validation r2/rmse."""
    return trained_model_path(spark, table_dir, True, model_path=model_path, anew=True)[1]


def run_train_forecast_today_only(spark: SparkSession, table_dir: str,
                                  model_path: str | None = None) -> DataFrame:
    """Fit without yesterday's value, save, and report validation r2/rmse."""
    return trained_model_path(spark, table_dir, False, model_path=model_path, anew=True)[1]


def run_evaluate_forecast(spark: SparkSession, table_dir: str, seed: int = 42) -> DataFrame:
    """Train on three quarters of the stations, then load the saved model
    and score the raw rows of the held-out stations."""
    path, _ = trained_model_path(spark, table_dir, True, seed, held_out_stations=True)
    held_out = split_sides(_tmax(spark, table_dir), seed, columns=["station"]) \
        .where("side = 'validation'").drop("side")
    return evaluate_forecast(path, held_out)


def run_forecast_next_day(spark: SparkSession, table_dir: str) -> DataFrame:
    path, _ = trained_model_path(spark, table_dir, True)
    return forecast_next_day(path, _tmax(spark, table_dir))


def run_forecast_feature_importances(spark: SparkSession, table_dir: str) -> DataFrame:
    path, _ = trained_model_path(spark, table_dir, True)
    return feature_importances(spark, PipelineModel.load(path))


def run_warm_day_classifier(spark: SparkSession, table_dir: str, threshold: float = 20.0) -> DataFrame:
    return spark.createDataFrame([(warm_day_classifier(_tmax(spark, table_dir), threshold),)], "auc DOUBLE")


def run_tmax_with_yesterday(spark: SparkSession, table_dir: str) -> DataFrame:
    return tmax_with_yesterday(_tmax(spark, table_dir))


def run_tmax_split(spark: SparkSession, table_dir: str, seed: int = 42) -> DataFrame:
    return tmax_split(_tmax(spark, table_dir), seed)


TMAX_WITH_YESTERDAY_SQL = """
SELECT t.station, t.date, t.latitude, t.longitude, t.elevation, t.tmax, y.tmax AS yesterday_tmax
FROM tmax t JOIN tmax y ON t.station = y.station AND y.date = t.date - INTERVAL 1 DAY
"""
