import numpy as np
import pytest
from pyspark.ml.classification import (MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from spindle.ml.colours import colour_pipeline
from spindle.ml.perceptron import PerceptronClassifier, block_sums


@pytest.fixture(scope="module")
def points(spark):
    # Points made up for the test, labelled by the third of the circle they lie in.
    rows = spark.range(0, 9000, 1, 3).select(
        F.cos("id").alias("x"), (F.sin("id") * (F.col("id") % 7 + 1)).alias("y"))
    third = F.floor((F.atan2("y", "x") + np.pi) / (2 * np.pi + 1e-9) * 3).cast("double")
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        rows.withColumn("label", third)).select("features", "label").persist()


def mean_loss(model, rows):
    own = F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1)
    return model.transform(rows).agg(F.avg(-F.log(own))).first()[0]


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    layers = [2, 5, 4, 3]
    weights = rng.normal(size=3 * 5 + 6 * 4 + 5 * 3)
    x, labels = rng.normal(size=(2, 50)).astype(np.float32), rng.integers(0, 3, 50)
    sums = block_sums(weights, layers, x, labels)
    assert sums[-1] == 50
    for i in range(len(weights)):
        step = np.zeros(len(weights))
        step[i] = 0.01
        slope = (block_sums(weights + step, layers, x, labels)[-2]
                 - block_sums(weights - step, layers, x, labels)[-2]) / 0.02
        assert sums[i] == pytest.approx(slope, abs=0.02)


def test_colours_train_in_blocks_and_as_well_as_mllib(spark, points, tmp_path):
    assert isinstance(colour_pipeline("rgb", 11).getStages()[-1], PerceptronClassifier)
    models = [kind(layers=[2, 6, 3], seed=3, maxIter=40).fit(points)
              for kind in (MultilayerPerceptronClassifier, PerceptronClassifier)]
    losses = [mean_loss(m, points) for m in models]
    assert losses[1] <= 1.1 * losses[0] + 0.01
    models[1].write().save(str(tmp_path / "model"))
    loaded = MultilayerPerceptronClassificationModel.load(str(tmp_path / "model"))
    assert loaded.weights == models[1].weights and loaded.getMaxIter() == 40


def test_labels_outside_the_last_layer_are_refused(points):
    with pytest.raises(Exception, match="whole numbers from 0 to 1"):
        PerceptronClassifier(layers=[2, 6, 2], seed=3, maxIter=2).fit(points)
