"""Running statistics over a stream of ``"x y"`` point messages.

Messages arrive from a message bus (any streaming source with ``topic``
and ``value`` columns: Kafka on a cluster, or files of exported messages).
Each value is decoded as UTF-8 and split at single spaces; the first two
fields must be decimal numbers with finite double values. Per-topic sums
and the least-squares line are kept as streaming aggregation state (one
state row per topic, so state size is independent of the message count).
After every micro-batch the changed topics are appended, tagged with the
batch id, to an output table; re-running a batch after a failure appends
identical rows, and readers keep the latest batch per topic, so the
result is exactly-once. The checkpoint folder lets a stopped query resume
where it left off, counting each message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import types as T

from spindle import schemas
from spindle.operators.relational import linear_fit_columns
from spindle.session import output_dir

DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_point_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A streaming DataFrame of messages (topic, partition, offset,
    timestamp, key, value) from files of exported messages; for a live
    bus pass ``fmt='kafka'`` and its options instead."""
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**options)
    return reader.load(path) if fmt != "kafka" else reader.load()


def _number(text: Column) -> Column:
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def parse_points(messages: DataFrame) -> DataFrame:
    """(topic, x, y) of every message whose first two fields are valid
    finite decimal numbers; other messages are skipped."""
    text = F.col("value").cast("string")
    parts = F.split(text, " ", -1)
    points = messages.select("topic", _number(F.get(parts, 0)).alias("x"),
                             _number(F.get(parts, 1)).alias("y"))
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def point_totals(points: DataFrame) -> DataFrame:
    """Per topic: n, sum_x, sum_y, sum_xy, sum_xx."""
    return points.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"),
        F.sum(F.col("x") * F.col("y")).alias("sum_xy"), F.sum(F.col("x") * F.col("x")).alias("sum_xx"))


def point_regression(points: DataFrame) -> DataFrame:
    """Per topic: n, slope and intercept of the least-squares line."""
    return points.groupBy("topic").agg(F.count(F.lit(1)).alias("n"),
                                       *linear_fit_columns(F.col("x"), F.col("y")))


def minute_traffic(messages: DataFrame) -> DataFrame:
    """Per topic and clock minute: messages, and those without a valid point.

    Copies of a message count once, however late they arrive, so the state
    keeps the place of every message in its topic.
    """
    fields = F.split(F.col("value").cast("string"), " ", -1)
    valid = _number(F.get(fields, 0)).isNotNull() & _number(F.get(fields, 1)).isNotNull()
    once = messages.select("topic", "partition", "offset", "timestamp", valid.alias("valid")).dropDuplicates(["topic", "partition", "offset"])
    minute = F.date_trunc("minute", "timestamp").cast("timestamp_ntz")
    return once.groupBy("topic", minute.alias("minute")).agg(
        F.count("*").alias("messages"), F.count_if(~F.col("valid")).alias("malformed"))


def emit_updates(result: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, timeout: float | None = None):
    """Run a streaming aggregation in update mode, appending each batch's
    changed rows with their ``batch_id`` to Parquet at ``out``. With
    ``available_now`` it processes everything present and stops."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    writer = (result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                    .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    elif timeout is not None:
        query.awaitTermination(timeout)
        query.stop()
    return query


def latest_results(spark: SparkSession, out: str, keys: list[str],
                   schema: T.StructType | None = None) -> DataFrame:
    """The latest emitted row per key from an ``emit_updates`` table; an
    empty table of ``schema`` when the stream has emitted nothing yet."""
    try:
        if schema is None:
            emitted = spark.read.parquet(out)
        else:
            full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
            emitted = spark.read.schema(full).parquet(out)
    except AnalysisException as err:
        if schema is None or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (emitted.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                   .drop("_rn", "batch_id"))


def table_stream_path(table_dir: str, name: str) -> str:
    """A file-stream path for ``<table_dir>/<name>.parquet``: a pattern
    matching the table's file or folder, since a file stream needs a
    folder or a pattern rather than a single file."""
    return f"{table_dir.rstrip('/')}/{name}.parquet*"


def _run(spark, table_dir, out, name, aggregate):
    base = out or output_dir(spark, name)
    stream = read_point_stream(spark, table_stream_path(table_dir, "messages"))
    result = aggregate(parse_points(stream))
    emit_updates(result, f"{base}/updates", f"{base}/checkpoint")
    return latest_results(spark, f"{base}/updates", ["topic"], result.schema)


def run_streaming_point_totals(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Running per-topic totals of valid points over the message stream."""
    return _run(spark, table_dir, out, "streaming_point_totals", point_totals).select(
        "topic", "n", "sum_x", "sum_y", "sum_xy", "sum_xx")


def run_streaming_regression(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Running per-topic least-squares line over the message stream."""
    return _run(spark, table_dir, out, "streaming_regression", point_regression).select(
        "topic", "n", "slope", "intercept")


_POINTS = r"""
SELECT topic, TRY_CAST(xs AS DOUBLE) AS x, TRY_CAST(ys AS DOUBLE) AS y FROM (
  SELECT topic, string_split(decode(value), ' ')[1] AS xs, string_split(decode(value), ' ')[2] AS ys
  FROM messages)
WHERE regexp_full_match(xs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(ys, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(xs AS DOUBLE)) AND isfinite(TRY_CAST(ys AS DOUBLE))
"""

STREAMING_POINT_TOTALS_SQL = f"""
SELECT topic, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy, sum(x * x) AS sum_xx
FROM ({_POINTS}) GROUP BY topic
"""

STREAMING_REGRESSION_SQL = f"""
SELECT topic, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM ({_POINTS}) GROUP BY topic
"""


def run_streaming_minute_traffic(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Messages and malformed messages per topic and minute of the stream."""
    base = out or output_dir(spark, "streaming_minute_traffic")
    result = minute_traffic(read_point_stream(spark, table_stream_path(table_dir, "messages")))
    emit_updates(result, f"{base}/updates", f"{base}/checkpoint")
    return latest_results(spark, f"{base}/updates", ["topic", "minute"], result.schema)


STREAMING_MINUTE_TRAFFIC_SQL = r"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp, string_split(decode(value), ' ') AS f FROM messages),
n AS (SELECT *, list_transform([f[1], f[2]], lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(x AS DOUBLE))) AS ok FROM m)
SELECT topic, date_trunc('minute', timestamp)::TIMESTAMP AS minute, count(*) AS messages,
       count(*) FILTER (NOT (coalesce(ok[1], false) AND coalesce(ok[2], false))) AS malformed
FROM n GROUP BY 1, 2
"""
