"""Hourly page-view jobs: peak views, top pages (three tie rules) and
per-language totals.

The per-hour leaders use a rank filter, which lets Spark run a partial
group limit inside each scan task, so only each task's local leaders for
an hour are shuffled however many rows an hour has. The single-title
variant is one partial aggregation over max(views, title).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.text import hour_from_file_name
from spindle.operators.relational import argmax_concat, argmax_one, top_per_group
from spindle.session import computed_once, output_dir
from spindle.sources.readers import read_json, read_pagecounts, read_table
from spindle.sources.writers import write_json, write_text

POPULAR_SCHEMA = T.StructType([T.StructField("hour", T.StringType()),
                               T.StructField("title", T.StringType()),
                               T.StructField("views", T.LongType())])


def english_articles(pages: DataFrame, language: str = "en",
                     excluded_title: str = "Main_Page",
                     excluded_prefix: str = "Special:") -> DataFrame:
    """(hour, title, views) of one language's pages, without the main page
    and special pages (case-sensitive), and without NULL title or views."""
    return (pages.where((F.col("language") == language) & F.col("title").isNotNull()
                        & F.col("views").isNotNull() & (F.col("title") != excluded_title)
                        & ~F.col("title").startswith(excluded_prefix))
                 .select(hour_from_file_name(F.col("file_name")).alias("hour"), "title", "views"))


def peak_views(pages: DataFrame) -> DataFrame:
    """(hour, views): the largest view count per hour."""
    return english_articles(pages).groupBy("hour").agg(F.max("views").alias("views"))


def popular_pages(pages: DataFrame) -> DataFrame:
    """(hour, title, views): every title reaching its hour's maximum."""
    leaders = top_per_group(english_articles(pages), ["hour"], "views")
    return leaders.select("hour", "title", "views").distinct()


def popular_pages_joined(pages: DataFrame) -> DataFrame:
    """(hour, title, views): tied titles sorted and joined by ', '."""
    return argmax_concat(english_articles(pages), ["hour"], "views", "title")


def popular_pages_greatest(pages: DataFrame) -> DataFrame:
    """(hour, title, views): one title per hour, ties to the greatest."""
    return argmax_one(english_articles(pages), ["hour"], "views", "title")


def next_hour(hour: Column) -> Column:
    """``YYYYMMDD-HH`` one clock hour later."""
    day, clock = F.substring(hour, 1, 8), F.substring(hour, 10, 2).cast("int")
    later = F.date_format(F.date_add(F.try_to_date(day, "yyyyMMdd"), 1), "yyyyMMdd")
    return F.when(clock < 23, F.format_string("%s-%02d", day, clock + 1)).otherwise(F.concat(later, F.lit("-00")))


def trending_pages(pages: DataFrame, top: int = 10) -> DataFrame:
    """(hour, title, views, previous_views, rise): the ``top`` English
    articles whose views rose most since the clock hour before, with ties. An
    article that wasn't seen then rose from 0; an hour that follows a gap in
    the data has no rows.

    Each article's largest count goes to its own hour and to the next one, so
    a single aggregation brings both together.
    """
    peaks = english_articles(pages).where("hour is not null").groupBy("hour", "title").agg(F.max("views").alias("views"))
    none = F.lit(None).cast("bigint")
    both = peaks.select("title", F.explode(F.array(
        F.struct("hour", "views", none.alias("before")),
        F.struct(next_hour(F.col("hour")).alias("hour"), none.alias("views"), F.col("views").alias("before")))).alias("at"))
    rises = (both.groupBy("at.hour", "title").agg(F.max("at.views").alias("views"), F.max("at.before").alias("before"))
             .withColumn("previous_views", F.coalesce("before", F.lit(0))).withColumn("rise", F.col("views") - F.col("previous_views")))
    # Hours that follow a gap: none of their articles was seen before.
    seen = peaks.select(next_hour(F.col("hour")).alias("hour")).distinct()
    order = Window.partitionBy("hour").orderBy(F.desc("rise"))
    return (rises.where("rise > 0").join(seen, "hour", "left_semi").withColumn("place", F.rank().over(order)).where(F.col("place") <= top)
            .select("hour", "title", "views", "previous_views", "rise"))


def run_trending_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return trending_pages(_pages(spark, table_dir))


def load_pagecounts(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Load raw page-count files (``language title views size`` lines, the
    hour in the file's name) into a table at ``out``, and return its rows.

    Lines that break the format are set aside, as they are, in the same pass:
    they stand in ``out`` under ``malformed=true``.
    """
    read_pagecounts(spark, raw).write.mode("errorifexists").partitionBy("malformed").parquet(out)
    return spark.read.parquet(out).where("malformed = 'false'").select("hour", "language", "title", "views", "size")


def run_load_pagecounts(spark: SparkSession, raw: str, out: str | None = None) -> DataFrame:
    return load_pagecounts(spark, raw, out or output_dir(spark, "load_pagecounts"))


def hourly_language_views(pages: DataFrame) -> DataFrame:
    """Rows, views and bytes per (hour, language), no filter."""
    return (pages.withColumn("hour", hour_from_file_name(F.col("file_name")))
                 .groupBy("hour", "language")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("views").alias("total_views"),
                      F.sum("size").alias("total_size")))


def _pages(spark, table_dir):
    return read_table(spark, table_dir, "pagecounts").select("file_name", "language", "title", "views")


def run_peak_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return peak_views(_pages(spark, table_dir))


def run_popular_pages(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Top pages per hour (ties kept), written as JSON lines sorted by
    hour and title."""
    path = out or output_dir(spark, "popular_pages")
    write_json(popular_pages(_pages(spark, table_dir)).orderBy("hour", "title"), path)
    return read_json(spark, path, POPULAR_SCHEMA).orderBy("hour", "title")


def run_popular_pages_joined(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Top pages per hour with tied titles joined, written as
    'hour<TAB>(views, title)' lines sorted by hour."""
    path = out or output_dir(spark, "popular_pages_joined")
    result = computed_once(popular_pages_joined(_pages(spark, table_dir)).orderBy("hour"))
    write_text(result, path, "%s\t(%d, %s)", ["hour", "views", "title"])
    return result


def run_popular_pages_greatest(spark: SparkSession, table_dir: str) -> DataFrame:
    return popular_pages_greatest(_pages(spark, table_dir))


def run_hourly_language_views(spark: SparkSession, table_dir: str) -> DataFrame:
    pages = read_table(spark, table_dir, "pagecounts").select("file_name", "language", "views", "size")
    return hourly_language_views(pages)


_EN = r"""
  SELECT regexp_extract(file_name, '-(\d{8}-\d{2})', 1) AS hour, title, views
  FROM pagecounts
  WHERE language = 'en' AND title IS NOT NULL AND views IS NOT NULL
    AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
"""

PEAK_VIEWS_SQL = f"SELECT hour, max(views) AS views FROM ({_EN}) GROUP BY hour"

POPULAR_PAGES_SQL = f"""
WITH en AS ({_EN}), m AS (SELECT hour, max(views) AS v FROM en GROUP BY hour)
SELECT DISTINCT en.hour, en.title, en.views FROM en JOIN m ON en.hour = m.hour AND en.views = m.v
ORDER BY 1, 2
"""

POPULAR_PAGES_JOINED_SQL = f"""
WITH en AS ({_EN}), m AS (SELECT hour, max(views) AS v FROM en GROUP BY hour),
t AS (SELECT DISTINCT en.hour, en.title, en.views FROM en JOIN m ON en.hour = m.hour AND en.views = m.v)
SELECT hour, string_agg(title, ', ' ORDER BY title) AS title, max(views) AS views
FROM t GROUP BY hour ORDER BY hour
"""

POPULAR_PAGES_GREATEST_SQL = f"""
WITH en AS ({_EN}), m AS (SELECT hour, max(views) AS v FROM en GROUP BY hour)
SELECT en.hour, max(en.title) AS title, max(en.views) AS views
FROM en JOIN m ON en.hour = m.hour AND en.views = m.v GROUP BY en.hour
"""

HOURLY_LANGUAGE_VIEWS_SQL = r"""
SELECT regexp_extract(file_name, '-(\d{8}-\d{2})', 1) AS hour, language, count(*) AS n_rows,
       sum(views)::BIGINT AS total_views, sum(size)::BIGINT AS total_size
FROM pagecounts GROUP BY 1, 2
"""

TRENDING_PAGES_SQL = f"""
WITH p AS (SELECT strptime(hour, '%Y%m%d-%H') AS h, title, max(views) AS views FROM ({_EN}) WHERE hour <> '' GROUP BY ALL),
r AS (
  SELECT p.h, p.title, p.views, coalesce(q.views, 0) AS previous_views, p.views - coalesce(q.views, 0) AS rise
  FROM p LEFT JOIN p q ON q.title = p.title AND q.h = p.h - INTERVAL 1 HOUR
  WHERE p.h - INTERVAL 1 HOUR IN (SELECT h FROM p))
SELECT strftime(h, '%Y%m%d-%H') AS hour, title, views, previous_views, rise
FROM r WHERE rise > 0 QUALIFY rank() OVER (PARTITION BY h ORDER BY rise DESC) <= 10
"""

LOAD_PAGECOUNTS_SQL = r"""
SELECT nullif(regexp_extract(file_name, '-(\d{8}-\d{2})', 1), '') AS hour, language, title, views, size
FROM pagecounts
WHERE views IS NOT NULL AND size IS NOT NULL AND NOT regexp_matches(language, '^$|[ \r\n]') AND NOT regexp_matches(title, '^$|[ \r\n]')
"""
