"""Approximate nearest neighbours by an inverted multi-index.

Each vector is cut into two halves, which are quantised separately. A cell
holds the vectors with the same pair of centroids, so a few centroids per half
make many small cells. A query visits the cells in order of the summed
distance of its halves to their centroids, until it has seen enough vectors,
and ranks those by their exact inner product. Distance here is the negative
inner product, so long vectors count as near.

How many vectors are enough depends on how well they cluster, so it is
measured: some queries are also searched exactly, in one pass over the table,
which tells how far each would have had to go to find its true neighbours.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.storage import saved
from spindle.sources.readers import read_table

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000

#: Centroids per half, at most; smaller tables have fewer, so that a cell holds
#: about CELL vectors.
CENTROIDS, CELL = 512, 4

#: Queries that are also searched exactly, to learn how far to search.
TRIALS = 200

#: Share of the true neighbours to find, and the least number of vectors ranked.
RECALL, LEAST = 0.95, 2_000

#: Vectors that a task holds at a time, at least and at most.
BLOCK = 1_024, 16_384

#: Queries whose cells are looked up by one task, at most.
LOOKUPS = 4_096


def usable(vectors: DataFrame, vector: str, width: int | None = None) -> DataFrame:
    """Vectors that are neither null nor zero, without null or non-finite
    components, of the given width."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & ~odd & F.exists(vector, lambda x: x != 0))
    return rows if width is None else rows.where(F.size(vector) == width)


def centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means, started from rows spread over the sample."""
    found = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((found**2).sum(1) - 2 * x @ found.T).argmin(1)
        sums, n = np.zeros_like(found), np.bincount(nearest, minlength=k)
        np.add.at(sums, nearest, x)
        found[n > 0] = sums[n > 0] / n[n > 0, None]
    return found


@lru_cache(maxsize=32)
def first_pairs(rows: int, columns: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of a grid that can be among the ``most`` smallest sums of
    two sorted lists: (i + 1) * (j + 1) - 1 others are never larger."""
    i, j = np.ogrid[1:rows + 1, 1:columns + 1]
    return np.nonzero(i * j <= most)


def cells_by_distance(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> tuple[list[int], float]:
    """Cells in order of summed distance, until they hold ``enough`` vectors,
    and the distance of the last one.

    ``first`` and ``second`` are the distances of a query's halves to their
    centroids. Only as much of the grid of sorted pairs is looked at as the
    nearest cells can lie in; that part doubles until it holds enough.
    """
    a, b, counts = np.argsort(first, kind="stable"), np.argsort(second, kind="stable"), np.asarray(counts)
    x, y = first[a], second[b]
    most = enough // CELL + 1
    while True:
        i, j = first_pairs(len(a), len(b), most)
        sums = x[i] + y[j]
        order = np.argsort(sums, kind="stable")[:most]
        cells = a[i[order]] * len(b) + b[j[order]]
        seen = np.cumsum(counts[cells])
        if seen[-1] >= enough or most >= len(a) * len(b):
            break
        most *= 2
    end = min(np.searchsorted(seen, enough) + 1, len(cells))
    return cells[:end][counts[cells[:end]] > 0].tolist(), float(sums[order[end - 1]])


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def best_cells(index: DataFrame, asking: pa.Table, k: int) -> list[tuple[int, int]]:
    """(number of the query, cell) of the k nearest vectors of a few queries,
    by exact search in one pass over the index. Each task passes on its own k
    nearest per query."""
    own, q = asking["vec_id"].to_numpy(), matrix(asking["embedding"])

    def search(batches):
        score, cell = np.full((len(q), k), -np.inf), np.zeros((len(q), k), np.int64)
        for batch in batches:
            new = q @ matrix(batch.column("embedding")).T
            new[own[:, None] == batch.column("vec_id").to_numpy()] = -np.inf
            score = np.hstack([score, new])
            cell = np.hstack([cell, np.broadcast_to(batch.column("cell").to_numpy(), new.shape)])
            top = np.argpartition(-score, k - 1, axis=1)[:, :k]
            score, cell = np.take_along_axis(score, top, 1), np.take_along_axis(cell, top, 1)
        query, place = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(cell[query, place]), pa.array(score[query, place])],
                                         names=["query", "cell", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "cell")
    return [tuple(r) for r in index.mapInArrow(search, "query long, cell long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "cell").collect()]


def search_depth(first: np.ndarray, second: np.ndarray, wanted: list[list[int]], counts: np.ndarray, recall: float) -> int:
    """How many vectors queries have to see, cell by cell, so that they reach
    the share ``recall`` of the cells ``wanted`` by each."""
    seen = [np.empty(0, np.int64)]
    for a, b, cells in zip(first, second, wanted):
        order = np.argsort((a[:, None] + b).ravel(), kind="stable")
        before = np.empty_like(counts)
        before[order] = np.cumsum(counts[order]) - counts[order]
        seen.append(before[cells])
    seen = np.concatenate(seen)
    return 1 + int(np.quantile(seen, recall, method="higher")) if len(seen) else 0


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, least: int = LEAST,
            sample: int = SAMPLE) -> DataFrame:
    """The k vectors of largest inner product with each query, itself left
    out: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the
    smaller id.

    Both tables have ``vec_id`` and ``embedding``. Every usable vector is
    indexed; the centroids come from at most ``sample`` of them. Each query
    ranks as many vectors as it takes to find the share ``recall`` of the true
    neighbours of TRIALS queries, and ``least`` or more. Rows that are null,
    zero, not finite or of another width than most take no part.

    The vectors are dealt over tasks in parts of bounded size, each of them
    once. The queries that visit a part's cells stream past it, so no task
    holds more than one part and a batch of queries.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.select("vec_id", "embedding") for df in (vectors, queries))
    schema = "query_id long, rank int, vec_id long, score double"
    widths = usable(vectors, "embedding").groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], schema)
    width, n = widths
    vectors, queries = (usable(df, "embedding", width) for df in (vectors, queries))
    asked = queries.count()
    if not asked:
        return spark.createDataFrame([], schema)
    half = width // 2
    by_hash = F.xxhash64("vec_id"), "vec_id"
    rows = matrix(vectors.orderBy(*by_hash).limit(sample).toArrow()["embedding"])
    size = int(np.clip(np.sqrt(n / CELL), 1, min(CENTROIDS, len(rows))))
    books = [centroids(rows[:, :half], size), centroids(rows[:, half:], size)]

    def to_cells(batches):
        for batch in batches:
            x = matrix(batch.column("embedding")).reshape(-1, width)
            first, second = (((b**2).sum(1) - 2 * part @ b.T).argmin(1) for part, b in zip((x[:, :half], x[:, half:]), books))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first * size + second)],
                                             names=["vec_id", "embedding", "cell"])

    index = saved(vectors.mapInArrow(to_cells, "vec_id long, embedding array<float>, cell long"), "vector-cells")
    counts = np.zeros(size * size, np.int64)
    for cell, held in index.groupBy("cell").count().collect():  # one row per cell
        counts[cell] = held

    def distances(x: np.ndarray) -> list[np.ndarray]:
        return [np.einsum("qd,cd->qc", -part, b) for part, b in zip((x[:, :half], x[:, half:]), books)]

    enough = max(least, k + 1)
    if enough < n:
        trials = queries.orderBy(*by_hash).limit(TRIALS).toArrow()
        cells = [[] for _ in range(len(trials))]
        for query, cell in best_cells(index, trials, k):
            cells[query].append(cell)
        enough = max(enough, search_depth(*distances(matrix(trials["embedding"])), cells, counts, recall))

    # A part is several small cells, or a piece of a large one.
    tasks = spark.sparkContext.defaultParallelism
    block = int(np.clip(n // (4 * tasks), *BLOCK))
    ends = np.cumsum(counts)
    first_part, last_part = (ends - counts) // block, np.maximum(ends - 1, 0) // block

    def to_parts(batches):
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            spread = batch.column("spread").to_numpy() % (last_part[cell] - first_part[cell] + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(first_part[cell] + spread)],
                                             names=["vec_id", "embedding", "cell", "part"])

    def visits(batches):
        for batch in batches:
            parts, reach = [], []
            for first, second in zip(*distances(matrix(batch.column("embedding")).reshape(-1, width))):
                cells, last = cells_by_distance(first, second, counts, enough)
                met = np.zeros(last_part[-1] + 2, np.int64)
                np.add.at(met, first_part[cells], 1)
                np.add.at(met, last_part[cells] + 1, -1)
                parts.append(np.flatnonzero(np.cumsum(met)))
                reach.append(last)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach, pa.float64()), pa.array(parts, pa.list_(pa.int64()))],
                                             names=["vec_id", "embedding", "reach", "parts"])

    def rank(batches):
        """Rows come part by part, the vectors of a part (without ``reach``)
        before its queries."""
        part, pieces, ready = None, [], None
        for batch in batches:
            numbers = batch.column("part").to_numpy()
            asks = batch.column("reach").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks) != 0)) + 1
            out = []
            for low, high in zip([0, *cuts], [*cuts, len(numbers)]):
                if numbers[low] != part:
                    part, pieces, ready = numbers[low], [], None
                rows = batch.slice(low, high - low)
                if not asks[low]:
                    pieces.append(rows)
                elif pieces:
                    if ready is None:
                        found = pa.Table.from_batches(pieces).sort_by("vec_id")
                        cell = found["cell"].to_numpy()
                        ready = found["vec_id"].to_numpy(), matrix(found["embedding"]), cell // size, cell % size
                    out.extend(rank_part(*ready, rows))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    def rank_part(ids, x, row, column, asking):
        q = matrix(asking.column("embedding"))
        longest = np.sqrt(np.einsum("vd,vd->v", x, x).max())
        for query, reach, own, first, second in zip(
                asking.column("vec_id").to_pylist(), asking.column("reach").to_pylist(), q, *distances(q)):
            near = np.flatnonzero((first[row] + second[column] <= reach) & (ids != query))
            if len(near) > k:  # a fast product finds those that can be among the k best, whatever its rounding
                rough = (x @ own)[near]
                slack = 4 * width * np.finfo(float).eps * longest * np.linalg.norm(own)
                near = near[rough >= np.partition(rough, -k)[-k] - slack]
            # einsum adds up every pair alike, so equal vectors tie.
            score = np.einsum("vd,d->v", x[near], own)
            top = np.argsort(-score, kind="stable")[:k]
            yield np.full(len(top), query), ids[near[top]], score[top]

    kept = (index.withColumn("spread", F.shiftrightunsigned(F.xxhash64("vec_id"), 1))
            .mapInArrow(to_parts, "vec_id long, embedding array<float>, cell long, part long"))
    asking = (queries.repartition(max(tasks, -(-asked // LOOKUPS)), "vec_id")
              .mapInArrow(visits, "vec_id long, embedding array<float>, reach double, parts array<long>")
              .withColumn("part", F.explode("parts")).drop("parts"))
    met = (kept.unionByName(asking, allowMissingColumns=True)
           .repartition(int(last_part[-1]) + 1, "part").sortWithinPartitions("part", F.col("reach").isNotNull()))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(rank, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest(spark: SparkSession, table_dir: str, every: int = 20) -> DataFrame:
    """Neighbours of every vector whose id is divisible by ``every``, among
    all vectors."""
    vectors = read_table(spark, table_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
