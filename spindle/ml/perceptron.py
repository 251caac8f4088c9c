"""Multilayer perceptrons trained by matrix products over blocks of rows.

Spark keeps the training rows as blocks spread over the cluster. Each round
sums every block's gradient where the block lies, and only those sums, as
large as the weights, reach the optimiser. The fitted model is MLlib's own,
so it is saved, loaded and applied like any other.
"""

from __future__ import annotations

from collections import deque
from functools import partial
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small enough for a core's cache, which makes the products fastest.
BLOCK_ROWS = 4_000
# Past steps that shape the next one, and rounds over which progress counts.
MEMORY, PROGRESS_ROUNDS = 10, 20


class PerceptronClassifier(MultilayerPerceptronClassifier):
    """MLlib's perceptron with faster training: the same start, loss, number
    of rounds and tolerance, in single precision with sums in double.
    ``blockSize`` has no effect, and only the l-bfgs solver is offered."""

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        if self.getSolver() != "l-bfgs":
            raise ValueError(f"solver {self.getSolver()!r} is not supported, only 'l-bfgs'")
        layers = self.getLayers()
        start = self._untrained(dataset).weights.toArray()
        blocks = row_blocks(dataset, self.getFeaturesCol(), self.getLabelCol(), layers[-1]).rdd
        blocks.persist(StorageLevel.MEMORY_AND_DISK)

        def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            # the last two numbers are the summed loss and the number of rows
            total = blocks.mapPartitions(partial(partition_sums, weights, layers)).reduce(np.add)
            return total[-2] / total[-1], total[:-2] / total[-1]

        try:
            weights = minimise(mean_loss, start, self.getMaxIter(), self.getTol())
        finally:
            blocks.unpersist()
        # a copy leaves out the summary, which knows nothing of the training
        return self._copyValues(self._untrained(dataset, weights).copy())

    def _untrained(self, dataset: DataFrame, weights: np.ndarray | None = None
                   ) -> MultilayerPerceptronClassificationModel:
        """MLlib's model with ``weights``, or with those that training starts from."""
        params = {self.maxIter: 0}
        if weights is not None:
            params[self.initialWeights] = Vectors.dense(weights)
        row = dataset.sparkSession.createDataFrame(
            [(Vectors.dense([0.0] * self.getLayers()[0]), 0.0)], [self.getFeaturesCol(), self.getLabelCol()])
        return MultilayerPerceptronClassifier._fit(self.copy(params), row)


def row_blocks(rows: DataFrame, features: str, label: str, n_labels: int) -> DataFrame:
    """``rows`` as blocks of features and labels, dealt evenly to all cores."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = part["x"].flatten().to_numpy().reshape(part.num_rows, -1)
                labels = part["label"].to_numpy(zero_copy_only=False)
                if not np.isin(labels, np.arange(n_labels)).all():
                    raise ValueError(f"labels must be whole numbers from 0 to {n_labels - 1}")
                yield pa.RecordBatch.from_pydict({"x": [x.T.tobytes()],
                                                  "labels": [labels.astype(np.int32).tobytes()]})

    return (rows.select(vector_to_array(features, "float32").alias("x"), F.col(label).cast("double").alias("label"))
            .mapInArrow(pack, "x binary, labels binary")
            .repartition(rows.sparkSession.sparkContext.defaultParallelism))


def partition_sums(weights: np.ndarray, layers: list[int], blocks: Iterator) -> Iterator[np.ndarray]:
    """The sums of ``block_sums`` over one partition."""
    total = np.zeros(len(weights) + 2)
    for x, labels in blocks:
        labels = np.frombuffer(labels, np.int32)
        total += block_sums(weights, layers, np.frombuffer(x, np.float32).reshape(-1, len(labels)), labels)
    yield total


def block_sums(weights: np.ndarray, layers: list[int], x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Gradient of the cross-entropy of a block, then its loss and number of
    rows. ``x`` has a column for each row.

    Each layer's weights are a matrix with a row for each of its inputs and
    a last one for the bias, so inputs end with a row of ones.
    """
    ends = np.cumsum([(i + 1) * o for i, o in zip(layers, layers[1:])])
    matrices = [m.reshape(-1, o) for m, o in zip(np.split(weights.astype(np.float32), ends[:-1]), layers[1:])]
    n = len(labels)
    inputs = [np.vstack([x, np.ones((1, n), np.float32)])]
    with np.errstate(over="ignore"):  # exp of a large number: the unit is 0
        for m in matrices[:-1]:
            units = np.ones((m.shape[1] + 1, n), np.float32)
            np.matmul(-m.T, inputs[-1], out=units[:-1])
            np.exp(units[:-1], out=units[:-1])
            units[:-1] += 1
            np.reciprocal(units[:-1], out=units[:-1])
            inputs.append(units)
    error = matrices[-1].T @ inputs[-1]
    error -= error.max(axis=0)
    own = labels, np.arange(n)
    loss = -error[own].sum(dtype=float)
    np.exp(error, out=error)
    total = error.sum(axis=0)
    loss += np.log(total).sum(dtype=float)
    error /= total
    error[own] -= 1
    gradient = []
    for layer in reversed(range(len(matrices))):
        gradient.insert(0, (inputs[layer] @ error.T).ravel())
        if layer:
            units = inputs[layer][:-1]
            error = matrices[layer][:-1] @ error
            error *= units
            error *= 1 - units
    return np.concatenate([*gradient, [loss, n]])


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray,
             rounds: int, tolerance: float) -> np.ndarray:
    """Lower a function by L-BFGS steps, starting at ``x``; ``evaluate`` gives
    its value and gradient. Stops after ``rounds`` steps, or once the last 20
    together gained less than ``tolerance`` of the first value."""
    value, gradient = evaluate(x)
    values, steps = [value], deque(maxlen=MEMORY)
    for _ in range(rounds):
        direction = descent(gradient, steps)
        slope = gradient @ direction
        low, high, length = 0.0, np.inf, 1.0 if steps else 1 / max(np.linalg.norm(gradient), 1e-12)
        for _ in range(20):
            new_value, new_gradient = evaluate(x + length * direction)
            if not new_value <= value + 1e-4 * length * slope:
                high = length
            elif new_gradient @ direction < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 2 * low
        else:
            break
        steps.append((length * direction, new_gradient - gradient))
        x, value, gradient = x + length * direction, new_value, new_gradient
        values.append(value)
        if len(values) > PROGRESS_ROUNDS and values[-1 - PROGRESS_ROUNDS] - value < tolerance * abs(values[0]):
            break
    return x


def descent(gradient: np.ndarray, steps: deque) -> np.ndarray:
    """The direction of the next step, by the curvature seen in past steps."""
    direction, shares = -gradient, []
    for step, change in reversed(steps):
        shares.append(step @ direction / (step @ change))
        direction = direction - shares[-1] * change
    if steps:
        step, change = steps[-1]
        direction = direction * (step @ change / (change @ change))
    for (step, change), share in zip(steps, reversed(shares)):
        direction = direction + (share - change @ direction / (step @ change)) * step
    return direction
