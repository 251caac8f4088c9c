import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_same
from spindle.operators.graph import follow_links
from spindle.plans import graph
from spindle.session import computed_once

CASE = ["1: 2 30", "2: 1 4", "30: 4", "4:", "5: 1"]


def adjacency(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line STRING")


def test_distances_and_parents(spark):
    known = graph.hop_distances(spark, adjacency(spark, CASE), source="1")
    got = sorted((r.node, r.parent, r.distance) for r in known.collect())
    assert got == [("1", None, 0), ("2", "1", 1), ("30", "1", 1), ("4", "2", 2)]


def test_shortest_path_cases(spark):
    df = adjacency(spark, CASE)
    assert [tuple(r) for r in graph.shortest_path(spark, df, "4", source="1").collect()] == [
        (0, "1"), (1, "2"), (2, "4")]
    assert graph.shortest_path(spark, df, "5", source="1").count() == 0
    assert [tuple(r) for r in graph.shortest_path(spark, df, "1", source="1").collect()] == [(0, "1")]


def test_messy_lines_long_ids_and_cycles(spark):
    rows = ["  100000000001 :\t200000000002  200000000002 100000000001 ", "", "no colon here",
            " : 7", "200000000002: 100000000001 300000000003", "300000000003:",
            "100000000001: 300000000003"]
    df = adjacency(spark, rows)
    edges = sorted(tuple(r) for r in graph.graph_edges(df).collect())
    assert edges == [("100000000001", "100000000001"), ("100000000001", "200000000002"),
                     ("100000000001", "300000000003"), ("200000000002", "100000000001"),
                     ("200000000002", "300000000003")]
    out = {r.node: r.out_degree for r in graph.graph_out_degree(df).collect()}
    assert out == {"100000000001": 3, "200000000002": 2, "300000000003": 0}
    known = graph.hop_distances(spark, df, source="100000000001")
    assert sorted((r.node, r.distance) for r in known.collect()) == [
        ("100000000001", 0), ("200000000002", 1), ("300000000003", 1)]


def test_hop_limit(spark):
    chain = [f"{i}: {i + 1}" for i in range(10)]
    known = graph.hop_distances(spark, adjacency(spark, chain), source="0", max_hops=6)
    assert known.agg(F.max("distance")).first()[0] == 6 and known.count() == 7


def test_snapshots_written(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="bfs-"), "snap")
    known = graph.run_hop_distances(spark, sf_dir, out)
    for i in range(6):
        snap = spark.read.parquet(os.path.join(out, f"iter-{i}"))
        assert snap.agg(F.max("distance")).first()[0] <= i + 1
    assert known.count() == spark.read.parquet(os.path.join(out, "iter-5")).count()


def test_graph_jobs_match_sql(spark, sf_dir, duck):
    assert_same(graph.run_graph_edges(spark, sf_dir), duck, graph.GRAPH_EDGES_SQL)
    assert_same(graph.run_graph_out_degree(spark, sf_dir), duck, graph.GRAPH_OUT_DEGREE_SQL)
    assert_same(graph.run_graph_in_degree(spark, sf_dir), duck, graph.GRAPH_IN_DEGREE_SQL)
    assert_same(graph.run_hop_distances(spark, sf_dir), duck, graph.HOP_DISTANCES_SQL)
    reach = graph.run_reachable_by_distance(spark, sf_dir)
    assert_same(reach, duck, graph.REACHABLE_BY_DISTANCE_SQL)
    assert reach.where("distance = 0").first().nodes == 1


def test_path_follows_parents(spark, sf_dir):
    known = {r.node: r for r in graph.run_hop_distances(spark, sf_dir).collect()}
    path = graph.run_shortest_path(spark, sf_dir).collect()
    assert path[0].node == "0"
    for prev, cur in zip(path, path[1:]):
        assert known[cur.node].parent == prev.node and cur.step == prev.step + 1


def test_search_matches_python_bfs(spark, sf_dir):
    import pyarrow.parquet as pq
    lines = pq.read_table(os.path.join(sf_dir, "adjacency.parquet")).column(0).to_pylist()
    succ = {}
    for line in lines:
        if ":" not in line:
            continue
        node, rest = line.split(":", 1)
        node = node.strip()
        if node:
            succ.setdefault(node, set()).update(t for t in rest.split() if t)
    dist, parent, frontier = {"0": 0}, {"0": None}, ["0"]
    for d in range(1, 7):
        reached = {}
        for u in frontier:
            for v in succ.get(u, ()):
                if v not in dist:
                    reached[v] = min(reached.get(v, u), u)
        for v, p in reached.items():
            dist[v], parent[v] = d, p
        frontier = list(reached)
    got = {r.node: (r.parent, r.distance) for r in graph.run_hop_distances(spark, sf_dir).collect()}
    assert got == {n: (parent[n], dist[n]) for n in dist}
    far = max(dist.values())
    dest = min(n for n in dist if dist[n] == far)
    path = [dest]
    while parent[path[-1]] is not None:
        path.append(parent[path[-1]])
    assert [r.node for r in graph.run_shortest_path(spark, sf_dir).collect()] == path[::-1]


def exact_ranks(lines):
    """The same ranks as the solution of a linear system."""
    edges, names = set(), set()
    for node, _, rest in (line.partition(":") for line in lines if ":" in line):
        if node.strip():
            names |= {node.strip(), *rest.split()}
            edges |= {(node.strip(), x) for x in rest.split()}
    names = sorted(names)
    n, at = len(names), {x: i for i, x in enumerate(names)}
    given = np.zeros((n, n))
    for a, b in edges:
        given[at[b], at[a]] = 1
    out = given.sum(axis=0)
    given = np.where(out > 0, given / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * given, np.full(n, 0.15 / n))))


def test_page_rank_equals_the_exact_solution(spark, data_root, monkeypatch):
    monkeypatch.setattr("spindle.operators.graph.LINKS_PER_PART", 7)  # so that hubs are dealt over several tasks
    real = [r.line for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "adjacency.parquet")).collect()]
    for lines in (real, ["a: b c", "b: d", "c: d", "d: a", "e: a e", " : x", "none"]):
        got = {r.node: r.rank for r in graph.page_rank(adjacency(spark, lines)).collect()}
        want = exact_ranks(lines)
        assert got.keys() == want.keys()
        assert all(abs(got[x] / want[x] - 1) < 0.01 for x in want)
        assert abs(sum(got.values()) - 1) < 0.01
    assert graph.page_rank(adjacency(spark, ["", "x y"])).count() == 0


def test_page_ranks_settle_in_few_rounds(spark, data_root, monkeypatch):
    kept = []
    monkeypatch.setattr("spindle.operators.graph.computed_once", lambda df: kept.append(computed_once(df)) or kept[-1])
    real = spark.read.parquet(os.path.join(data_root, "sf0.001", "adjacency.parquet"))
    assert graph.page_rank(real).count() > 0
    assert len(kept) <= 16  # links, nodes, and one table a round


def test_page_rank_tells_nodes_with_one_number_apart(spark, monkeypatch):
    def first_numbers_clash(node, seed):
        return F.length(node).cast("long") if seed == 0 else F.xxhash64(F.lit(seed), node)

    monkeypatch.setattr("spindle.operators.graph.node_number", first_numbers_clash)
    lines = ["a: b c", "b: d", "c: d", "d: a"]
    got = {r.node: r.rank for r in graph.page_rank(adjacency(spark, lines)).collect()}
    assert got == pytest.approx(exact_ranks(lines), rel=0.01)


def test_long_chains_and_circles(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(10_000)]
    circle = [("x", "y"), ("y", "z"), ("z", "x"), ("into", "x"), ("self", "self"), ("alone", "post")]
    links = spark.createDataFrame(chain + circle, "node STRING, up STRING")
    got = {r.node: (r.root, r.steps) for r in follow_links(links).collect()}
    assert len(got) == len(chain) + len(circle)
    assert all(got[f"c{i}"] == ("c10000", 10_000 - i) for i in range(10_000))
    assert got["alone"] == ("post", 1) and {got[x] for x in ("x", "y", "z", "into", "self")} == {(None, None)}
