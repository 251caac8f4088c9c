import numpy as np
import pytest

from spindle.llm.multi_index import cells_by_distance, first_pairs, nearest, search_depth


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, part int")


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in queries:
        score = np.einsum("vd,d->v", x, np.array(v, np.float32).astype(float))
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_cells_come_in_order_of_distance():
    pick = np.random.default_rng(1)
    a, b = pick.random(7), pick.random(5)
    cells, last = cells_by_distance(a, b, [1] * 35, 20)
    order = np.argsort((a[:, None] + b).ravel())
    assert cells == order[:20].tolist() and last == (a[:, None] + b).ravel()[order[19]]


def test_few_pairs_are_looked_at_and_ties_come_in_order():
    near = first_pairs(512, 512, 500)
    assert len(near[0]) < 4_000
    pick = np.random.default_rng(5)
    for enough in (1, 30, 200, 10_000):
        a, b, counts = pick.integers(0, 4, 9) / 2, pick.integers(0, 4, 12) / 2, pick.integers(0, 5, 108)
        pairs = sorted((x + y, i, j) for i, x in enumerate(np.sort(a)) for j, y in enumerate(np.sort(b)))
        rows, columns = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        want, seen = [], 0
        for last, i, j in pairs:
            cell = rows[i] * 12 + columns[j]
            want += [cell] * int(counts[cell] > 0)
            seen += counts[cell]
            if seen >= enough:
                break
        assert cells_by_distance(a, b, counts, enough) == (want, last)


def test_small_tables_are_searched_whole_with_ties_by_id(spark):
    pick = np.random.default_rng(2)
    rows = [(i, pick.normal(size=6).tolist()) for i in range(60)] + [(i, [1.0] * 6) for i in range(100, 140)]
    odd = [(200, None), (201, [0.0] * 6), (202, [float("nan")] * 6), (203, [1.0, None] * 3), (204, [1.0]), (205, [float("inf")] * 6)]
    queries = rows[::7]
    assert found(nearest(table(spark, rows + odd), table(spark, queries + odd), k=5)) == brute_force(rows, queries, 5)
    few = rows[:3]
    assert found(nearest(table(spark, few), table(spark, few), k=5)) == brute_force(few, few, 5)
    assert nearest(table(spark, []), table(spark, []), k=5).count() == 0


def test_recall_on_a_large_table_with_many_equal_vectors(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(10, 32))
    x = centres[pick.integers(0, 10, 12_000)] + pick.normal(size=(12_000, 32))
    x[::3] = x[0]
    rows = list(enumerate((x / np.linalg.norm(x, axis=1)[:, None]).tolist()))
    queries = rows[::200]
    got, best = found(nearest(table(spark, rows), table(spark, queries), k=20)), brute_force(rows, queries, 20)
    recall = np.mean([len(set(got[i]) & set(best[i])) / 20 for i in best])
    assert recall >= 0.9


def test_search_depth_counts_the_vectors_before_the_wanted_cells():
    first, second = np.array([[0.0, 10.0]]), np.array([[0.0, 1.0]])
    counts = np.array([5, 7, 0, 9])  # in the order of distance for this query
    assert search_depth(first, second, [[0, 0, 1, 3]], counts, 1.0) == 13
    assert search_depth(first, second, [[0, 0, 1, 3]], counts, 0.5) == 6
    assert search_depth(first, second, [[0, 0, 1, 3]], counts, 0.3) == 1


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_recall_for_well_clustered_and_for_directionless_vectors(spark, spread):
    pick = np.random.default_rng(4)
    x = pick.normal(size=(40, 16))[pick.integers(0, 40, 6_000)] + spread * pick.normal(size=(6_000, 16))
    rows = list(enumerate((x / np.linalg.norm(x, axis=1)[:, None]).tolist()))
    queries = rows[::50]
    got, best = found(nearest(table(spark, rows), table(spark, queries), k=10, least=100)), brute_force(rows, queries, 10)
    assert np.mean([len(set(got[i]) & set(best[i])) / 10 for i in best]) >= 0.9
