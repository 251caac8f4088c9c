import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same
from spindle import schemas
from spindle.streaming import points


def write_batch(spark, folder, name, values, topic="t"):
    rows = [(topic, 0, i, None, None, v.encode("utf-8")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, "
                                     "key BINARY, value BINARY")
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def run_once(spark, src, out, agg):
    stream = (spark.readStream.schema(schemas.MESSAGES)
              .option("recursiveFileLookup", "true").parquet(src))
    result = agg(points.parse_points(stream))
    points.emit_updates(result, os.path.join(out, "updates"), os.path.join(out, "checkpoint"))
    return points.latest_results(spark, os.path.join(out, "updates"), ["topic"], result.schema)


def test_validity_rules(spark):
    values = ["1 3", "", "nan 1", "17.5", "1.5  2.5", " 7 8", "12,5 30", "1e400 2", "2 5 9",
              "-.5 +1e2", "3. 4", "x y", "0x10 1"]
    df = spark.createDataFrame([("t", v.encode()) for v in values], "topic STRING, value BINARY")
    got = [(r.x, r.y) for r in points.parse_points(df).collect()]
    assert got == [(1.0, 3.0), (2.0, 5.0), (-0.5, 100.0), (3.0, 4.0)]


def test_running_regression_across_batches_and_restart(spark):
    src = tempfile.mkdtemp(prefix="msgs-")
    out = tempfile.mkdtemp(prefix="reg-")
    write_batch(spark, src, "b1", ["1 3", "2 5", "bad"])
    first = run_once(spark, src, out, points.point_regression).collect()
    assert [(r.n, r.slope, r.intercept) for r in first] == [(2, pytest.approx(2.0), pytest.approx(1.0))]
    write_batch(spark, src, "b2", ["3 10"])
    second = run_once(spark, src, out, points.point_regression).collect()
    assert [(r.n, r.slope, r.intercept) for r in second] == [(3, pytest.approx(3.5), pytest.approx(-1.0))]
    batches = spark.read.parquet(os.path.join(out, "updates")).select("batch_id").distinct().count()
    assert batches == 2


def test_empty_stream_gives_empty_result(spark):
    src = tempfile.mkdtemp(prefix="msgs-")
    got = run_once(spark, src, tempfile.mkdtemp(prefix="reg-"), points.point_totals)
    assert got.count() == 0 and got.columns == ["topic", "n", "sum_x", "sum_y", "sum_xy", "sum_xx"]


def test_single_x_gives_null_line(spark):
    src = tempfile.mkdtemp(prefix="msgs-")
    write_batch(spark, src, "b1", ["1 3", "1 5"])
    row = run_once(spark, src, tempfile.mkdtemp(prefix="reg-"), points.point_regression).first()
    assert row.n == 2 and row.slope is None and row.intercept is None


def test_stream_equals_batch(spark, sf_dir, duck):
    assert_same(points.run_streaming_point_totals(spark, sf_dir), duck, points.STREAMING_POINT_TOTALS_SQL)
    streamed = points.run_streaming_regression(spark, sf_dir)
    assert_same(streamed, duck, points.STREAMING_REGRESSION_SQL)
    batch = points.point_regression(points.parse_points(
        spark.read.parquet(os.path.join(sf_dir, "messages.parquet"))))
    a = {r.topic: (r.n, r.slope) for r in streamed.collect()}
    b = {r.topic: (r.n, r.slope) for r in batch.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1])


def test_no_python_evaluation_in_plans(spark, sf_dir):
    batch = points.point_totals(points.parse_points(spark.read.parquet(os.path.join(sf_dir, "messages.parquet"))))
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
