"""Graph jobs over adjacency-list text: edges, degrees, breadth-first
distances and shortest paths from a source node.

Node ids are compared as text, so ids of any length work. Degrees are
distinct counts done as distinct-then-count, both partial aggregations,
so hub nodes linked from everywhere are pre-reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators.graph import (adjacency_heads, adjacency_to_edges,
                                     breadth_first, link_components, page_rank, walk_back)
from spindle.session import output_dir
from spindle.sources.readers import read_table

SOURCE = "0"
MAX_HOPS = 6


def graph_edges(lines: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) edges, self loops kept."""
    return adjacency_to_edges(lines).distinct()


def graph_out_degree(lines: DataFrame) -> DataFrame:
    """(node, out_degree) for every node heading a line; an empty list
    gives 0."""
    degrees = graph_edges(lines).groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("out_degree"))
    return (adjacency_heads(lines).join(degrees, "node", "left")
            .select("node", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def graph_in_degree(lines: DataFrame) -> DataFrame:
    """(node, in_degree) for every node that is someone's neighbour."""
    return graph_edges(lines).groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("in_degree"))


def hop_distances(spark: SparkSession, lines: DataFrame, source: str = SOURCE,
                  max_hops: int = MAX_HOPS, snapshot_dir: str | None = None) -> DataFrame:
    """(node, parent, distance) of every node within ``max_hops`` of
    ``source``; parent is the smallest node one hop closer."""
    return breadth_first(spark, adjacency_to_edges(lines), source, max_hops, snapshot_dir)


def reachable_by_distance(known: DataFrame) -> DataFrame:
    """(distance, nodes) from a hop_distances result."""
    return known.groupBy("distance").agg(F.count(F.lit(1)).alias("nodes"))


def shortest_path(spark: SparkSession, lines: DataFrame, destination: str,
                  source: str = SOURCE, max_hops: int = MAX_HOPS,
                  snapshot_dir: str | None = None) -> DataFrame:
    """(step, node) from ``source`` (step 0) to ``destination``; the search
    stops as soon as the destination is known. No rows if unreachable."""
    known = breadth_first(spark, adjacency_to_edges(lines), source, max_hops,
                          snapshot_dir, stop_at=destination)
    return walk_back(spark, known, destination)


def _lines(spark, table_dir):
    return read_table(spark, table_dir, "adjacency")


def run_graph_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    return graph_edges(_lines(spark, table_dir))


def run_graph_out_degree(spark: SparkSession, table_dir: str) -> DataFrame:
    return graph_out_degree(_lines(spark, table_dir))


def run_graph_in_degree(spark: SparkSession, table_dir: str) -> DataFrame:
    return graph_in_degree(_lines(spark, table_dir))


def run_hop_distances(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """BFS from node '0' up to six hops, saving snapshot iter-i after each
    round under ``out``."""
    path = out or output_dir(spark, "hop_distances")
    return hop_distances(spark, _lines(spark, table_dir), snapshot_dir=path)


def run_reachable_by_distance(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    path = out or output_dir(spark, "reachable_by_distance")
    return reachable_by_distance(hop_distances(spark, _lines(spark, table_dir), snapshot_dir=path))


def farthest_reachable(known: DataFrame) -> str | None:
    """A default destination: the smallest node at the greatest distance."""
    row = known.orderBy(F.col("distance").desc(), F.col("node")).select("node").first()
    return row["node"] if row else None


def run_shortest_path(spark: SparkSession, table_dir: str, destination: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Path from '0' to ``destination``, written as text lines
    'step<TAB>node'. Without a destination, the smallest node at the
    greatest reachable distance is used."""
    path = out or output_dir(spark, "shortest_path")
    lines = _lines(spark, table_dir)
    if destination is None:
        # The whole search is needed to pick the destination; its result
        # already holds the parents to walk back along.
        known = hop_distances(spark, lines, snapshot_dir=f"{path}/snapshots")
        route = walk_back(spark, known, farthest_reachable(known))
    else:
        route = shortest_path(spark, lines, destination, snapshot_dir=f"{path}/snapshots")
    route.select(F.format_string("%d\t%s", "step", "node").alias("value")) \
         .write.mode("errorifexists").text(f"{path}/path")
    back = spark.read.text(f"{path}/path")
    return back.select(F.split("value", "\t").getItem(0).cast("int").alias("step"),
                       F.split("value", "\t").getItem(1).alias("node")).orderBy("step")


def run_page_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """(node, rank): how important each node is by the nodes linking to it."""
    return page_rank(_lines(spark, table_dir))


def run_link_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """(node, component, size): which nodes hang together, whatever the
    direction of their links."""
    return link_components(_lines(spark, table_dir))


_EDGES_CTE = r"""
heads AS (
  SELECT regexp_replace(substr(line, 1, strpos(line, ':') - 1),
                        '^[\x09-\x0d\x1c-\x1f\x85\p{Z}]+|[\x09-\x0d\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS src,
         substr(line, strpos(line, ':') + 1) AS rest
  FROM adjacency WHERE strpos(line, ':') > 0),
edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT src, unnest(regexp_split_to_array(rest, '[\x09-\x0d\x1c-\x1f\x85\p{Z}]+')) AS dst
    FROM heads WHERE src <> '') WHERE dst <> '')
"""

GRAPH_EDGES_SQL = f"WITH {_EDGES_CTE} SELECT src, dst FROM edges"

GRAPH_OUT_DEGREE_SQL = f"""
WITH {_EDGES_CTE}
SELECT h.src AS node, count(e.dst) AS out_degree
FROM (SELECT DISTINCT src FROM heads WHERE src <> '') h LEFT JOIN edges e ON h.src = e.src
GROUP BY h.src
"""

GRAPH_IN_DEGREE_SQL = f"""
WITH {_EDGES_CTE} SELECT dst AS node, count(*) AS in_degree FROM edges GROUP BY dst
"""

# Breadth-first search as a recursive query: walks may revisit nodes, so
# the shortest distance is taken afterwards, then the smallest parent.
HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
walk(node, distance) AS (
  SELECT '0', 0
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.distance < 6),
best AS (SELECT node, min(distance) AS distance FROM walk GROUP BY node)
SELECT b.node,
       (SELECT min(p.node) FROM best p JOIN edges e ON e.src = p.node
        WHERE e.dst = b.node AND p.distance = b.distance - 1) AS parent,
       b.distance::INTEGER AS distance
FROM best b
"""

REACHABLE_BY_DISTANCE_SQL = f"""
SELECT distance, count(*) AS nodes FROM ({HOP_DISTANCES_SQL}) GROUP BY distance
"""
