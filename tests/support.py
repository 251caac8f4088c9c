"""Shared fixtures, and the comparison of a job's rows with SQL."""

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from spindle.sources.writers import EXACT_CSV

TABLES = ["comments", "pagecounts", "observations", "access_log", "adjacency",
          "customers", "paymentmethods", "purchases", "amenities", "postal_prefixes",
          "tmax", "messages", "events", "documents"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("spindle-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spindle-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def readings_csv(spark, sf_dir, compression="none"):
    """The observations as the headerless CSV that the weather jobs read."""
    path = os.path.join(tempfile.mkdtemp(prefix="readings-"), "csv")
    spark.read.parquet(os.path.join(sf_dir, "observations.parquet")).write.options(compression=compression, **EXACT_CSV).csv(path)
    return path


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):  # Decimal
        return round(float(v), 6)
    return v


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_con, sql, rel_tol=1e-9):
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_con.execute(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = normalize(got), normalize(want)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
