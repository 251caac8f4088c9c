"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spindle.session import output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it from there: later
    steps don't compute it again, and a lost executor costs nothing."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
