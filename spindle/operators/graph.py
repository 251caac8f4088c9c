"""Directed-graph operators: adjacency parsing, breadth-first search, page
ranks, and the ends of link chains.

The search is a frontier loop. Each round joins the current frontier to
the edge table, keeps the smallest parent per newly reached node (a
partial aggregation, so hub nodes reached from everywhere do not pile up
in one task), merges them into the known nodes by their least distance, and
writes these as a snapshot table, which also cuts the plan's lineage so
later rounds neither grow nor recompute earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.text import WHITESPACE_CLASS
from spindle.operators.relational import broadcast_when_small, join_small, union_keep_min
from spindle.session import computed_once

KNOWN_SCHEMA = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("distance", T.IntegerType()),
])


def adjacency_to_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """``NODE: N1 N2 ...`` lines to (src, dst) rows, one per listed
    neighbour (repeats kept).

    The node is the text before the first ':' with white space trimmed;
    lines without ':' or with an empty node are ignored; neighbours are the
    rest split on runs of white space, empty tokens dropped.
    """
    text = F.col(line)
    pos = F.instr(text, ":")
    node = F.regexp_replace(F.substring(text, F.lit(1), pos - 1),
                            f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    rest = F.substring(text, pos + 1, F.length(text))
    heads = (lines.where(pos > 0)
                  .select(node.alias("src"), rest.alias("_rest"))
                  .where(F.col("src") != ""))
    return (heads.select("src", F.explode(F.split("_rest", f"[{WHITESPACE_CLASS}]+")).alias("dst"))
                 .where(F.col("dst") != ""))


def adjacency_heads(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every distinct node that heads at least one line (even an empty
    list)."""
    text = F.col(line)
    pos = F.instr(text, ":")
    node = F.regexp_replace(F.substring(text, F.lit(1), pos - 1),
                            f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    return (lines.where(pos > 0).select(node.alias("node"))
                 .where(F.col("node") != "").distinct())


def distinct_edges(lines: DataFrame) -> DataFrame:
    return adjacency_to_edges(lines).distinct()


def prepare_edges(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct edges without self loops, hash-partitioned by ``src`` and
    persisted, which keeps the partitioning: every search round shuffles only
    its frontier. The caller releases them."""
    spark = edges.sparkSession
    n = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    # Hash partitioning on src already clusters every (src, dst) pair, so
    # the de-duplication after it needs no second shuffle.
    prepared = (edges.where(F.col("src") != F.col("dst"))
                     .repartition(n, "src").dropDuplicates(["src", "dst"]))
    return prepared.persist()


def breadth_first(spark: SparkSession, edges: DataFrame, source: str,
                  max_hops: int, snapshot_dir: str | None = None,
                  stop_at: str | None = None) -> DataFrame:
    """Distances and parents from ``source`` up to ``max_hops``.

    Returns (node, parent, distance): parent is NULL for the source and
    otherwise the smallest node (text order) at distance - 1 with an edge
    to the node. After round i the known nodes (distance <= i + 1) are
    written to ``<snapshot_dir>/iter-<i>`` when a folder is given, else
    checkpointed. The loop ends early on an empty frontier or once
    ``stop_at`` is known.
    """
    known = spark.createDataFrame([(source, None, 0)], KNOWN_SCHEMA)
    frontier = known
    prepared = prepare_edges(edges)
    for i in range(max_hops):
        reached = (frontier.select(F.col("node").alias("src"))
                           .join(prepared, "src")
                           .groupBy(F.col("dst").alias("node"))
                           .agg(F.min("src").alias("parent"))
                           .withColumn("distance", F.lit(i + 1)))
        known = union_keep_min(known, reached, "node", "distance", tie="parent").select(*KNOWN_SCHEMA.names)
        if snapshot_dir:
            path = f"{snapshot_dir.rstrip('/')}/iter-{i}"
            known.write.mode("errorifexists").parquet(path)
            known = spark.read.schema(KNOWN_SCHEMA).parquet(path)
        else:
            known = known.checkpoint(eager=True)
        if i == max_hops - 1:
            break
        if stop_at is not None and not known.where(F.col("node") == stop_at).isEmpty():
            break
        frontier = known.where(F.col("distance") == i + 1)
        if frontier.isEmpty():
            break
    prepared.unpersist()
    return known


def walk_back(spark: SparkSession, known: DataFrame, destination: str) -> DataFrame:
    """Follow parents from ``destination`` back to the source: rows
    (step, node) with step 0 at the source. At most one one-row lookup per
    hop; no rows when the destination is unknown."""
    path = []
    node = destination
    row = known.where(F.col("node") == node).select("parent", "distance").first()
    if row is None:
        return spark.createDataFrame([], "step INT, node STRING")
    distance = row["distance"]
    path.append((distance, node))
    while row["parent"] is not None:
        node = row["parent"]
        row = known.where(F.col("node") == node).select("parent", "distance").first()
        path.append((row["distance"], node))
    return spark.createDataFrame(sorted(path), "step INT, node STRING")


# Out-links of a node are dealt in parts of about so many to different tasks.
LINKS_PER_PART = 100_000
BLOCK_ROUNDS = 6


def node_number(node: str, seed: int) -> Column:
    """A 64-bit number for the text in column ``node``."""
    return F.xxhash64(F.lit(seed), node)


def page_rank(lines: DataFrame, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """(node, rank) of every node that heads a line or is a neighbour.

    A node passes ``damping`` of its rank on to its distinct neighbours in
    equal parts, or to all nodes when it has none, and the rest of all rank is
    spread evenly. Each rank is within ``tolerance`` of the exact solution, as
    a share of it.

    Every round adds the rank that arrives over walks one step longer. When
    what each node gets shrinks by factors between ``low`` and ``high``,
    everything still to come lies between two geometric series. The rounds stop
    when these are close enough, and their middle is added. Graphs that swing
    from round to round may still shrink evenly over blocks of six rounds; in
    all others the rounds stop when all that is left could not move any rank by
    more than ``tolerance``.

    The rounds know nodes by number, which is quicker to join than text.
    """
    edges = computed_once(distinct_edges(lines))
    unlinked = F.lit(None).cast("long").alias("link")
    ends = edges.select("src", F.lit(1).cast("long")).union(edges.select("dst", unlinked))
    nodes = adjacency_heads(lines).select("node", unlinked).union(ends).groupBy("node").agg(F.sum("link").alias("degree"))
    nodes = computed_once(nodes)
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    # A node with very many links gives its rank under several keys.
    extra_parts = F.coalesce(F.expr(f"degree div {LINKS_PER_PART}"), F.lit(0))
    keys = F.transform(F.sequence(F.lit(0).cast("long"), extra_parts), lambda part: F.col("id").bitwiseXOR(part))
    seed, distinct_keys, all_keys = -1, 0, n
    while distinct_keys < all_keys:  # Two nodes with one number are very rare, and then all get others.
        seed += 1
        numbered = nodes.select(node_number("node", seed).alias("id"), "degree")
        given_keys = numbered.select(F.explode(keys).alias("key")).groupBy("key").count()
        distinct_keys, all_keys = given_keys.agg(F.count("*"), F.sum("count")).first()
    hubs = numbered.where(extra_parts > 0).select(F.col("id").alias("src"), extra_parts.alias("extra"))
    links = (edges.select(node_number("src", seed).alias("src"), node_number("dst", seed).alias("dst"))
             .join(F.broadcast(hubs), "src", "left")
             .select(F.expr("src ^ pmod(hash(dst), 1 + coalesce(extra, 0))").alias("key"), "dst")
             .repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key").persist())
    start = (1 - damping) / n
    ranks = numbered.select("*", *(F.lit(start).alias(c) for c in ("rank", "step", "block")), F.lit(None).cast("double").alias("last"))
    loose = F.coalesce(F.sum(F.when(F.col("degree").isNull(), F.col("step"))), F.lit(0.0))
    given_to_all = ranks.agg(loose).first()[0]
    more, rounds = None, 1
    while more is None:
        given = ranks.where("degree > 0").select(F.explode(keys).alias("key"), (F.col("step") / F.col("degree")).alias("given"))
        got = links.join(given.hint("shuffle_hash"), "key").groupBy(F.col("dst").alias("id")).agg(F.sum("given").alias("got"))
        step = damping * (F.coalesce("got", F.lit(0.0)) + given_to_all / n)
        new_block = rounds % BLOCK_ROUNDS == 0
        ranks = computed_once(ranks.join(got.hint("shuffle_hash"), "id", "left").select(
            "id", "degree", (F.col("rank") + step).alias("rank"), step.alias("step"), F.col("step").alias("before"),
            (step if new_block else F.col("block") + step).alias("block"), F.col("block" if new_block else "last").alias("last")))
        rounds += 1
        pairs = [("step", "before")] + [("block", "last")] * (rounds % BLOCK_ROUNDS == 0)
        given_to_all, left, *shrunk = ranks.agg(loose, F.sum("step"), *(
            F.struct(F.min(F.try_divide(now, last)), F.max(F.try_divide(now, last)), F.max(F.col(now) / F.col("rank")))
            for now, last in pairs)).first()
        if left * damping / (1 - damping) <= tolerance * start:
            more = F.lit(0.0)
        for (now, _), (low, high, share) in zip(pairs, shrunk):
            if more is None and high is not None and high < 1:
                low, high = low / (1 - low), high / (1 - high)
                if share * (high - low) / 2 <= tolerance:
                    more = F.col(now) * (low + high) / 2
    links.unpersist()
    return (nodes.select("node", node_number("node", seed).alias("id"))
            .join(ranks.select("id", (F.col("rank") + more).alias("rank")), "id").select("node", "rank"))


def follow_links(links: DataFrame) -> DataFrame:
    """Where the links of a forest lead: (node, root, steps) for ``links``
    (node, up), one row per node.

    ``root`` is the first id reached that has no row of its own, after
    ``steps`` links; both are null for nodes that run into a circle. Each
    round doubles the links followed, so a chain of a million takes twenty. A
    round that ends no chain leaves only circles.
    """
    known = links.select(F.col("node").alias("up"), F.lit(True).alias("known"))
    rows = computed_once(links.select("node", "up").join(known, "up", "left")
                         .select("node", "up", F.lit(1).alias("steps"), F.col("known").isNull().alias("ends")))
    done, going = [rows.where("ends")], rows.where("not ends")
    left = going.count()
    while left:
        # The rows ahead: those still going, and all whose chain has ended.
        ahead = reduce(DataFrame.unionByName, [*done, going]).toDF("at", "next", "more", "ended")
        near, _ = broadcast_when_small(going.drop("ends"), materialize=False)
        joined = ahead.join(near, F.col("at") == F.col("up")).select(
            "node", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ended").alias("ends"))
        # A union has the tasks of all its parts, which would double every round.
        rows = computed_once(joined.coalesce(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        going = rows.where("not ends")
        before, left = left, going.count()
        done.append(rows.where("ends"))
        if left == before:
            break
    circles = going.select("node", F.lit(None).cast("string").alias("up"), F.lit(None).cast("int").alias("steps"))
    return reduce(DataFrame.unionByName, [*(d.drop("ends") for d in done), circles]).withColumnRenamed("up", "root")


def link_components(lines: DataFrame) -> DataFrame:
    """The separate parts of a graph whose links lead both ways: (node,
    component, size) for every node, where ``component`` is the smallest id of
    its part.

    Links point from the greater id to the smaller. Each round hangs the ends
    of a node's links on the smallest id next to it, first for its greater
    neighbours, then for its smaller ones, until every node hangs on the
    smallest of its part. Rounds grow with the logarithm of the longest chain.
    """
    edges = adjacency_to_edges(lines)
    nodes = adjacency_heads(lines).union(edges.select("dst")).distinct()
    links = computed_once(edges.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("up")).distinct())
    state, last = None, ()
    while state != last:
        beside = links.union(links.select("up", "node")).groupBy("node").agg(F.min("up").alias("least"))
        beside = beside.select(F.col("node").alias("up"), F.least("node", "least").alias("least"))
        links = computed_once(join_small(links, beside, "up").select("node", F.col("least").alias("up")).distinct())
        below = links.groupBy("node").agg(F.min("up").alias("least"))
        ends = join_small(links, below, "node").select(F.explode(F.array("node", "up")).alias("node"), F.col("least").alias("up"))
        links = computed_once(ends.where("node != up").distinct())
        last, state = state, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first())
    found = computed_once(nodes.join(links, "node", "left").select("node", F.coalesce("up", "node").alias("component")))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return join_small(found, sizes, "component").select("node", "component", "size")
