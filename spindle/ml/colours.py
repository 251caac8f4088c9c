"""Colour-name classification on RGB or CIELAB features.

Colour-space features are native column expressions (see
``spindle.functions.colour``) wrapped as pipeline stages, so a saved model
converts raw R, G, B bytes itself. The classifier is a multilayer
perceptron with one hidden layer of 30 units.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.colour import hsv_columns, lab_columns, lab_sql, rgb_from_lab
from spindle.ml.metrics import multiclass_f1
from spindle.ml.perceptron import PerceptronClassifier
from spindle.ml.split import train_validation_split

HIDDEN_UNITS = 30


def with_lab(df: DataFrame, r: str = "R", g: str = "G", b: str = "B",
             input_bytes: bool = True) -> DataFrame:
    """Add lab_l, lab_a, lab_b, keeping every other column."""
    lab = lab_columns(r, g, b, input_bytes)
    return df.withColumns({"lab_l": lab[0], "lab_a": lab[1], "lab_b": lab[2]})


def with_hsv(df: DataFrame, r: str = "R", g: str = "G", b: str = "B",
             input_bytes: bool = True) -> DataFrame:
    """Add h, s, v (each in 0..1), keeping every other column."""
    hsv = hsv_columns(F.col(r), F.col(g), F.col(b), input_bytes)
    return df.withColumns({"h": hsv[0], "s": hsv[1], "v": hsv[2]})


def nearest_named_colour(r: Column, g: Column, b: Column,
                         palette: list[tuple[str, int, int, int]]) -> Column:
    """The palette name nearest to (r, g, b) by squared distance; ties go
    to the alphabetically first name."""
    candidates = [F.struct(((r - pr) * (r - pr) + (g - pg) * (g - pg) + (b - pb) * (b - pb))
                           .cast("double").alias("d"), F.lit(name).alias("name"))
                  for name, pr, pg, pb in palette]
    return F.least(*candidates).getField("name")


def lab_stage(r: str = "R", g: str = "G", b: str = "B") -> SQLTransformer:
    """LAB features as a SQL pipeline stage, so a saved model accepts raw
    R, G, B bytes."""
    l_, a_, b_ = lab_sql(f"`{r}`", f"`{g}`", f"`{b}`")
    return SQLTransformer(statement=f"SELECT *, {l_} AS lab_l, {a_} AS lab_a, {b_} AS lab_b FROM __THIS__")


SPACES = {"rgb": ["R", "G", "B"], "lab": ["lab_l", "lab_a", "lab_b"]}


def colour_pipeline(space: str, n_labels: int, seed: int = 42, max_iter: int = 100) -> Pipeline:
    stages = []
    if space == "lab":
        stages.append(lab_stage())
    stages += [
        VectorAssembler(inputCols=SPACES[space], outputCol="features"),
        StringIndexer(inputCol="word", outputCol="label", stringOrderType="frequencyDesc"),
        PerceptronClassifier(layers=[3, HIDDEN_UNITS, n_labels], seed=seed, maxIter=max_iter,
                             featuresCol="features", labelCol="label"),
    ]
    return Pipeline(stages=stages)


def fit_colour_model(colours: DataFrame, space: str, seed: int = 42, n_labels: int = 11
                     ) -> tuple[PipelineModel, float]:
    """Fit on 75% of the colours; returns (model, weighted F1 on the rest)."""
    # Kept before the split, whose filter would otherwise repeat the whole
    # expression behind each column, in code too long for Java to compile.
    colours = colours.select("R", "G", "B", "word").persist()
    train, validation = train_validation_split(colours, seed)
    model = colour_pipeline(space, n_labels, seed).fit(train)
    f1 = multiclass_f1(model.transform(validation))
    colours.unpersist()
    return model, f1


def colour_classifier(colours: DataFrame, seed: int = 42, n_labels: int = 11,
                      model_dir: str | None = None) -> DataFrame:
    """(space, f1) for an RGB and a LAB model; with ``model_dir`` each
    fitted pipeline is saved to ``<model_dir>/<space>``."""
    spark = colours.sparkSession
    rows = []
    for space in ("rgb", "lab"):
        model, f1 = fit_colour_model(colours, space, seed, n_labels)
        if model_dir:
            model.write().save(f"{model_dir.rstrip('/')}/{space}")
        rows.append((space, float(f1)))
    return spark.createDataFrame(rows, "space STRING, f1 DOUBLE")


def prediction_grid(spark: SparkSession, model: PipelineModel, lum: float = 70.0,
                    resolution: int = 256, low: float = -100.0, high: float = 100.0) -> DataFrame:
    """Score a resolution x resolution slice of LAB space at lightness
    ``lum``: each cell's exact inverse RGB (clipped to 0..255, unrounded)
    goes through the model, and the predicted index is decoded to a
    name."""
    step = (high - low) / (resolution - 1)
    cells = spark.range(resolution * resolution).select(
        (F.col("id") / resolution).cast("int").alias("a_index"),
        (F.col("id") % resolution).cast("int").alias("b_index"))
    # Grid coordinates get their own names so the model's LAB stage can
    # add its lab_* columns beside them.
    cells = cells.withColumns({"cell_a": low + step * F.col("a_index"),
                               "cell_b": low + step * F.col("b_index")})
    r, g, b = rgb_from_lab(F.lit(lum), F.col("cell_a"), F.col("cell_b"))
    cells = cells.withColumns({"R": r, "G": g, "B": b})
    scored = model.transform(cells)
    labels = [s for s in model.stages if hasattr(s, "labels")][0].labels
    decoded = IndexToString(inputCol="prediction", outputCol="word", labels=labels).transform(scored)
    return decoded.select("a_index", "b_index", F.col("cell_a").alias("lab_a"),
                          F.col("cell_b").alias("lab_b"), "R", "G", "B", "word")
