"""Sinks. Each writes one DataFrame in a single pass.

Every sink refuses to write over an existing path unless the caller asks
for ``mode="overwrite"``, so no job removes data it did not create.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: CSV options that keep every text as it is: NULL has a mark of its own (a
#: control character), an empty text is quoted, and outer spaces stay.
EXACT_CSV = {"nullValue": "\x1c", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_text(df: DataFrame, path: str, template: str, columns: list[str],
               mode: str = "errorifexists", compression: str | None = None) -> None:
    """Formatted text lines such as ``'%s\\t%d'`` or ``'%s\\t(%d, %s)'``."""
    line = F.format_string(template, *[F.col(c) for c in columns])
    writer = df.select(line.alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_json(df: DataFrame, path: str, compression: str | None = None,
               mode: str = "errorifexists") -> None:
    """JSON lines, optionally gzip; ``mode="overwrite"`` replaces earlier
    output."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV; outer spaces of a text stay."""
    (df.write.mode(mode).option("header", "false").option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_split(df: DataFrame, path: str, routes: list[tuple[str, Column]],
                fmt: str = "json", route_col: str = "route",
                mode: str = "errorifexists") -> None:
    """Send each row to one folder per route in a single pass.

    ``routes`` is an ordered list of (label, predicate); the first true
    predicate wins and rows matching none are dropped. Folders are named
    ``route=<label>``.
    """
    label = None
    for name, predicate in routes:
        label = (F.when(predicate, F.lit(name)) if label is None
                 else label.when(predicate, F.lit(name)))
    labelled = df.withColumn(route_col, label).where(F.col(route_col).isNotNull())
    labelled.write.mode(mode).partitionBy(route_col).format(fmt).save(path)


def clustered(df: DataFrame, partition_key: list[str], sort_key: list[str] | None = None,
              derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Cluster rows by ``partition_key`` for a write, sorted by
    ``sort_key`` within each task.

    A rebalance hint hash-partitions on the key and lets adaptive execution
    split any partition that grows too large, so a key holding a large
    share of the rows is written by several tasks instead of one, without
    the extra sampling pass a range partitioning would need.

    ``derive`` makes the rows to write from the clustered ones. Rows that take
    less room before than after it are cheaper to shuffle that way.
    """
    out = df.hint("rebalance", *partition_key)
    if derive:
        out = derive(out)
    return out.sortWithinPartitions(*(sort_key or partition_key))


def append_keyed_table(df: DataFrame, key: list[str], fmt: str = "parquet",
                       partition_key: list[str] | None = None,
                       derive: Callable[[DataFrame], DataFrame] | None = None, **options) -> None:
    """Append rows to a keyed table, co-located by its partition key
    (default: the first key column) and sorted by the full key. ``derive``
    may make the rows once they are co-located (see :func:`clustered`)."""
    (clustered(df, partition_key or key[:1], key, derive)
       .write.format(fmt).mode("append").options(**options).save())
