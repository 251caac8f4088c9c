"""Repeatable 75/25 splits that do not depend on partitioning.

A row's side is a function of its content and the seed (a 64-bit hash
scaled to [0, 1)), so the same input and seed give the same assignment on
any cluster layout and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_63 = float(2 ** 63)


def unit_hash(columns: list[str], seed: int) -> Column:
    """A uniform value in [0, 1) from the hash of ``columns`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (F.abs(h.cast("double")) / TWO_POW_63)


def split_sides(df: DataFrame, seed: int, validation_share: float = 0.25,
                columns: list[str] | None = None, out: str = "side") -> DataFrame:
    """Add ``side`` = 'validation' or 'train' to every row."""
    cols = columns or df.columns
    return df.withColumn(out, F.when(unit_hash(cols, seed) < validation_share, "validation")
                               .otherwise("train"))


def train_validation_split(df: DataFrame, seed: int, validation_share: float = 0.25,
                           columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    sided = split_sides(df, seed, validation_share, columns, "_side")
    return (sided.where("_side = 'train'").drop("_side"),
            sided.where("_side = 'validation'").drop("_side"))

