import os
import tempfile

from pyspark.sql import functions as F

from spindle.operators.relational import (broadcast_when_small, join_group_max, join_small,
                                          top_per_group, union_keep_min)
from spindle.sources.readers import read_pagecounts
from spindle.sources.writers import write_split, write_text


def test_top_per_group_equals_join_back(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "pagecounts.parquet")).where(
        F.col("title").isNotNull() & F.col("views").isNotNull())
    a = top_per_group(pages, ["file_name", "language"], "views")
    b = join_group_max(pages, ["file_name", "language"], "views").select(*pages.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_broadcast_check_falls_back_beyond_bound(spark):
    big = spark.range(1000).select((F.col("id") % 10).alias("k"), "id")
    small = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    _, ok = broadcast_when_small(small, max_rows=10)
    _, too_big = broadcast_when_small(small, max_rows=5)
    assert ok and not too_big
    a = join_small(big, small, "k", max_rows=100).orderBy("id").collect()
    b = join_small(big, small, "k", max_rows=5).orderBy("id").collect()
    assert a == b and len(a) == 1000


def test_union_keep_min(spark):
    a = spark.createDataFrame([("n1", 3, "x"), ("n2", 1, "y")], "node STRING, cost INT, via STRING")
    b = spark.createDataFrame([("n1", 2, "z"), ("n1", 2, "a"), ("n3", 5, "q")], "node STRING, cost INT, via STRING")
    got = sorted(tuple(r) for r in union_keep_min(a, b, "node", "cost", tie="via").collect())
    assert got == [("n1", 2, "a"), ("n2", 1, "y"), ("n3", 5, "q")]


def test_pagecount_text_reader(spark):
    folder = tempfile.mkdtemp(prefix="pc-")
    # made-up page-count lines; a title starting with a quote must not swallow the line
    with open(os.path.join(folder, "pagecounts-20160801-120000"), "w") as fh:
        fh.write('en Main_Page 10 100\nen "Quoted_Title 7 70\nde Seite 3 30\nbroken line\n')
    df = read_pagecounts(spark, folder)
    rows = sorted((r.hour, r.language, r.title, r.views) for r in df.where("views IS NOT NULL").collect())
    assert rows == [("20160801-12", "de", "Seite", 3), ("20160801-12", "en", '"Quoted_Title', 7),
                    ("20160801-12", "en", "Main_Page", 10)]


def test_split_writer_and_text_lines(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="split-"), "o")
    df = spark.createDataFrame([("a", 1), ("b", -1), ("c", 0)], "k STRING, v INT")
    write_split(df, out, [("positive", F.col("v") > 0), ("negative", F.col("v") <= 0)])
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=negative", "route=positive"]
    back = spark.read.json(out)
    assert sorted((r.k, r.route) for r in back.collect()) == [("a", "positive"), ("b", "negative"), ("c", "negative")]
    text_out = os.path.join(tempfile.mkdtemp(prefix="text-"), "t")
    write_text(df.orderBy("k"), text_out, "%s\t(%d)", ["k", "v"])
    assert sorted(r.value for r in spark.read.text(text_out).collect()) == ["a\t(1)", "b\t(-1)", "c\t(0)"]
