"""Scans: every read declares its schema so Spark never infers types and
can prune columns and push filters into the file reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle import schemas
from spindle.functions.text import hour_from_file_name


#: Start of the settings that name a raw input for a table, such as
#: ``spark.spindle.input.comments``.
RAW_INPUT = "spark.spindle.input."


def read_table(spark: SparkSession, table_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet`` with its declared schema, or the
    raw files that the session names for this table (see :func:`read_raw`)."""
    schema = schema or schemas.TABLES.get(name)
    raw = spark.conf.get(RAW_INPUT + name, None)
    if raw:
        return read_raw(spark, name, raw)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A table from the files it comes in: text for ``access_log`` and
    ``adjacency``, space-separated text for ``pagecounts``, headerless CSV for
    ``observations`` and ``tmax``, JSON lines for all others; plain or gzip."""
    schema = schemas.TABLES[name]
    if name in ("access_log", "adjacency"):
        columns = {"file_name": F.col("_metadata.file_name"), "line": F.col("value")}
        return spark.read.text(path).select(*(columns[c].alias(c) for c in schema.names))
    if name == "pagecounts":
        return read_pagecounts(spark, path).where("not malformed").select(*schema.names)
    return (read_csv if name in ("observations", "tmax") else read_json)(spark, path, schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of a file or folder, plain or gzip."""
    return spark.read.text(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType,
              mode: str = "PERMISSIVE") -> DataFrame:
    """JSON-lines scan with a declared schema."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def file_state(table: DataFrame) -> tuple:
    """Tells whether the files behind a table changed: their number and a
    hash of their paths, sizes and times of change."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             mode: str = "PERMISSIVE", sep: str = ",", **options) -> DataFrame:
    """Typed, headerless CSV scan; an empty field reads as NULL unless
    ``options`` name another text for it."""
    return (spark.read.schema(schema).option("header", "false")
            .option("mode", mode).option("sep", sep).options(**options).csv(path))


def read_pagecounts(spark: SparkSession, path: str) -> DataFrame:
    """``language title views size`` lines: one space between the fields, no
    quoting, the hour in the name of the file.

    Lines are split as plain text, so quotes, backslashes and tabs stay in
    the title. Lines that break the format are ``malformed`` and keep their
    text in ``line``; their fields are NULL, as ``line`` is for the others.
    """
    fields = F.split("value", " ")
    views, size = (F.when(f.rlike(r"^-?[0-9]+\z"), f.try_cast("bigint")) for f in (F.get(fields, 2), F.get(fields, 3)))
    good = ((F.size(fields) == 4) & (F.get(fields, 0) != "") & (F.get(fields, 1) != "") & views.isNotNull() & size.isNotNull()
            & ~F.col("value").contains("\r"))
    rows = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_name").alias("file_name"), good.alias("good"))
    columns = {"language": F.get(fields, 0), "title": F.get(fields, 1), "views": views, "size": size, "line": F.col("value")}
    return rows.select(
        "file_name", hour_from_file_name(F.col("file_name")).alias("hour"),
        *(F.when(F.col("good") == (name != "line"), value).alias(name) for name, value in columns.items()), (~F.col("good")).alias("malformed"))


def read_filtered_csv(spark: SparkSession, uri: str, schema: T.StructType,
                      where, columns: list[str], **options) -> DataFrame:
    """Gzip or plain CSV from any Hadoop file-system URI (``s3a://``,
    ``abfss://``, ``gs://``, ``hdfs://``, ``file:``), with the row filter
    and column choice declared on the scan.

    The filter and projection sit directly on the relation, so Catalyst
    pushes them into the CSV reader (``PushedFilters``/``ReadSchema``) and
    rows that fail never leave the scan.
    """
    return read_csv(spark, uri, schema, **options).where(where).select(*columns)


def read_keyed_table(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Scan a keyed table by format and options (Parquet, or any
    connector on the class path such as a wide-column store)."""
    return spark.read.format(fmt).options(**options).load()


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores (a single
    large file, an unsplittable gzip) over ``min_partitions`` tasks
    (default: the default parallelism) before CPU-heavy per-row work.

    Large inputs already arrive in many splits and pass through unchanged,
    so this never adds a shuffle where the scan is already parallel.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as is.
        return df
    return df.repartition(target) if splits < target else df


def read_nested_json(spark: SparkSession, path: str, schema: T.StructType | str,
                     skip_malformed: bool = True) -> DataFrame:
    """JSON lines whose schema may declare open nested values as VARIANT
    (a missing field reads as NULL) or closed ones as STRUCT; malformed
    lines are skipped unless ``skip_malformed`` is False, in which case
    the first one aborts the scan."""
    mode = "DROPMALFORMED" if skip_malformed else "FAILFAST"
    return spark.read.schema(schema).option("mode", mode).json(path)


AMENITY_JSON_SCHEMA = ("amenid STRING, lat DOUBLE, lon DOUBLE, ts TIMESTAMP_NTZ, "
                       "`timestamp` TIMESTAMP_NTZ, amenity STRING, amname STRING, tags VARIANT")


def read_amenities_json(spark: SparkSession, path: str, skip_malformed: bool = True) -> DataFrame:
    """Amenity JSON with open ``tags``; the edit time is accepted under
    either of its two field names, ``ts`` or ``timestamp``."""
    df = read_nested_json(spark, path, AMENITY_JSON_SCHEMA, skip_malformed)
    return df.select("amenid", "lat", "lon", F.coalesce("ts", "timestamp").alias("ts"),
                     "amenity", "amname", "tags")


def generate_table(spark: SparkSession, n: int, ranges: dict[str, tuple[float, float]],
                   seed: int = 42) -> DataFrame:
    """``n`` rows of independent uniform columns, each in its [low, high)
    range. Values are hashes of (row id, seed, column name), so they do
    not depend on partitioning or task retries."""
    cols = []
    for name, (low, high) in ranges.items():
        unit = F.abs(F.xxhash64(F.col("id"), F.lit(seed), F.lit(name)).cast("double")) / float(2 ** 63)
        cols.append((F.lit(low) + unit * (high - low)).alias(name))
    return spark.range(n).select(*cols)
