"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.storage import saved


def settled(edges: DataFrame) -> bool:
    """Whether each node with an edge up hangs on one root, and nothing on it."""
    ends = edges.selectExpr("u node", "v").unionByName(edges.selectExpr("v node", "cast(null as bigint) v"))
    return (ends.groupBy("node").agg(F.count("*").alias("n"), F.count("v").alias("up"), F.min("v").alias("low"), F.max("v").alias("high"))
            .where("up > 0 and (n > up or low != high)").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """Label each node of undirected ``links`` (a, b) with the smallest node
    that it reaches: columns ``node``, ``component``.

    Alternates two steps until only stars are left: every node hangs its larger
    neighbours, then its smaller ones, on the smallest of them. The number
    of rounds grows with the logarithm of the longest path. Self links,
    repeated links and an empty table are fine.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    edges = saved(edges, "edges")
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.withColumnRenamed("m", "v")))
        edges = saved(edges, "edges")
    roots = edges.select(F.col("v").alias("u"), "v")
    return edges.unionByName(roots).distinct().toDF("node", "component")
