"""Documents that share most of their word n-grams, over a whole corpus.

All n-grams have one global order: rare ones first. That order is cut into
fragments, and a document's set of n-grams is cut with it. The overlap of two
documents is counted in each fragment separately and summed per pair.

Which pairs to count follows from the order. Two sets that are similar enough
share an n-gram among the first few of each, so documents meet in the block of
each of their first n-grams. A block of many documents is not turned into all
of its pairs: each member is compared with one other, and after that only
members that no chain of links joins yet, with more and more compared in each
round until no two parts of any block are left uncompared. So a large group of
near copies costs about as many comparisons as it has members, and no link
between two groups is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.components import components
from spindle.llm.storage import saved
from spindle.llm.text_arrays import LOWER_CODES, chunks, distinct, mix, per_text, shingles, span_hashes, words
from spindle.sources.readers import read_table

WORDS = 5
PERCENT = 80

#: Counters of frequent n-grams, and bits of the filter of candidates. Both
#: have a fixed size; as they fill up, work grows but results stay the same.
COUNTERS = 1 << 20
FILTER_BITS = 1 << 24

#: A gram's code: 4 bits for how frequent it is, then 59 bits of its hash.
#: Fragments are ranges of codes: eight for each frequency.
LEVEL_SHIFT, FRAGMENT_SHIFT = np.uint64(59), np.uint64(56)


def grams(batches, width: int, levels: np.ndarray | None = None):
    """For each chunk of a batch: the batch, the chunk, each text's distinct
    grams in the global order, and their offsets."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found = words(chunk)
            hashes = span_hashes(chunk.data, found.starts, found.ends, LOWER_CODES)
            codes, offsets = shingles(hashes, found.offsets, width, whole=True)
            if levels is not None:
                level = levels[(codes % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                codes, offsets = distinct((level << LEVEL_SHIFT) | (codes >> np.uint64(5)), offsets)
            yield batch, chunk, codes, offsets


def set_ids(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set of grams: equal sets have equal ids."""
    return mix(per_text(mix(codes), offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the grams of each counter are over all documents: 0, or
    up to 15 for the most frequent. Each task reports the counters that stand
    out from its own mean, so at most COUNTERS rows reach the driver."""
    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for _, _, codes, _ in grams(batches, width):
            counts += np.bincount((codes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        high = np.flatnonzero(counts >= 16 + 4 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(counts[high])], names=["counter", "n"])

    totals = (docs.select("text").mapInArrow(count, "counter long, n long")
              .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    levels = np.zeros(COUNTERS, np.uint8)
    n = totals["n"].to_numpy()
    levels[totals["counter"].to_numpy()] = np.minimum(15, np.log2(np.maximum(n, 16) / 8)).astype(np.uint8)
    return levels


def describe_sets(docs: DataFrame, width: int, levels: np.ndarray) -> DataFrame:
    """Per document: id, size of its set, and the set's id (null if empty)."""
    def run(batches):
        for batch, chunk, codes, offsets in grams(batches, width, levels):
            n = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(chunk.row, len(n)), pa.array(n),
                 pa.array(set_ids(codes, offsets), mask=n == 0)], names=["doc_id", "n_shingles", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, node long")


def first_seen(ids: np.ndarray, seen: set[int]) -> np.ndarray:
    """Mark ids that a task meets for the first time."""
    return np.fromiter((not (i in seen or seen.add(i)) for i in ids.tolist()), bool, len(ids))


def first_grams(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Each set's first grams, enough that two similar sets share one, with
    the number of grams ``before`` each."""
    def run(batches):
        seen: set[int] = set()
        for _, _, codes, offsets in grams(batches, width, levels):
            n, ids = np.diff(offsets), set_ids(codes, offsets)
            count = np.where((n > 0) & first_seen(ids, seen), n - (percent * n + 99) // 100 + 1, 0)
            place = np.arange(len(codes)) - np.repeat(offsets[:-1], n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[place < np.repeat(count, n)].view(np.int64)), pa.array(np.repeat(ids, count)),
                 pa.array(np.repeat(n, count).astype(np.int32)), pa.array(place[place < np.repeat(count, n)].astype(np.int32))],
                names=["gram", "node", "n", "before"])

    return docs.select("text").mapInArrow(run, "gram long, node long, n int, before int")


def node_filter(nodes: DataFrame) -> np.ndarray:
    """A bit for each node, by its remainder: of fixed size, so it lets some
    others pass, and more of them the more nodes there are."""
    held = (nodes.groupBy(F.expr(f"cast(pmod(node, {FILTER_BITS}) div 64 as int)").alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(node, {FILTER_BITS}) % 64 as int)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[held["word"].to_numpy()] = held["bits"].to_numpy()
    return bits.view(np.uint8)


def chosen_sets(batches, width: int, levels: np.ndarray, passed: np.ndarray):
    """Ids, sizes, grams and owners of the sets that pass a node filter, each
    once per task."""
    seen: set[int] = set()
    for _, _, codes, offsets in grams(batches, width, levels):
        n, ids = np.diff(offsets), set_ids(codes, offsets)
        at = ids % FILTER_BITS
        keep = (n > 0) & ((passed[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)
        keep[keep] = first_seen(ids[keep], seen)
        yield ids[keep], n[keep], codes[np.repeat(keep, n)], np.repeat(np.arange(keep.sum()), n[keep])


def parity_bits(docs: DataFrame, width: int, levels: np.ndarray, nodes: DataFrame) -> DataFrame:
    """A short bit set for each set: every gram flips one bit. Two bit sets of
    one length differ in no more bits than their sets differ in grams.

    The length is the next power of two from the set's size. Each node also has
    half that length, to be compared with somewhat smaller sets.
    """
    passed = node_filter(nodes)

    def run(batches):
        for ids, n, codes, owner in chosen_sets(batches, width, levels, passed):
            full = np.maximum(64, 1 << np.frexp(n - 1)[1].astype(np.int64))
            for bits in (full, np.maximum(64, full // 2)):
                ends = np.cumsum(bits // 64)
                place = codes.astype(np.int64) & (bits[owner] - 1)
                flipped = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
                np.bitwise_xor.at(flipped, (ends - bits // 64)[owner] + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(bits.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(flipped.view(np.int64)))],
                    names=["node", "bits", "flipped"])

    return (docs.select("text").mapInArrow(run, "node long, bits int, flipped array<long>")
            .repartition("node").dropDuplicates(["node", "bits"]))


def fragments(docs: DataFrame, width: int, levels: np.ndarray, nodes: DataFrame) -> DataFrame:
    """The sets of ``nodes``, cut into fragments: node, fragment, grams."""
    passed = node_filter(nodes)

    def run(batches):
        for ids, _, codes, owner in chosen_sets(batches, width, levels, passed):
            part = (codes >> FRAGMENT_SHIFT).astype(np.int32)
            cut = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))[:len(codes)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner[cut]]), pa.array(part[cut]),
                 pa.ListArray.from_arrays(pa.array(np.append(cut, len(codes)).astype(np.int32)), pa.array(codes.view(np.int64)))],
                names=["node", "fragment", "grams"])

    return (docs.select("text").mapInArrow(run, "node long, fragment int, grams array<long>")
            .repartition("node").dropDuplicates(["node", "fragment"]))


def similar(docs: DataFrame, pairs: DataFrame, parity: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The pairs (a, b, n_a, n_b) whose sets are similar enough.

    Most candidates differ in more bits than similar sets may in grams. For the
    others, partial overlaps are counted in each fragment and summed per pair.
    """
    def sides(df: DataFrame, value: str) -> list[DataFrame]:
        return [df.withColumnsRenamed({"node": x, value: f"{value}_{x}"}) for x in "ab"]

    left, right = sides(parity, "flipped")
    differing = F.reduce(F.zip_with("flipped_a", "flipped_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    likely = saved(pairs.withColumn("bits", F.expr("greatest(64, shiftleft(1, length(bin(least(n_a, n_b) - 1))))"))
                   .join(right, ["b", "bits"]).join(left, ["a", "bits"])
                   .where((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                   .select("a", "b", "n_a", "n_b"), "likely-pairs")
    if likely.isEmpty():
        return likely.select("a", "b")
    left, right = sides(fragments(docs, width, levels, likely.select(F.explode(F.array("a", "b")).alias("node"))), "grams")
    return (likely.join(right, "b").join(left, ["a", "fragment"])
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("shared"))
            .where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b"))


def jaccard_components(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents joined by chains of links. Two documents link when
    the Jaccard similarity of their sets of word n-grams is ``percent`` or
    more. Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id in the group), one row per row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than ``width`` words has one n-gram, all its words. A null
    text or one without words has none and is a group of its own. Rows with a
    null id take part, but name a group only if it has no other id. N-grams
    and sets are told apart by 64-bit hashes.
    """
    levels = frequency_levels(docs, width)
    texts = saved(describe_sets(docs, width, levels), "gram-sets")
    firsts = saved(first_grams(docs, width, percent, levels), "first-grams")
    several = firsts.groupBy("gram").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(firsts.join(several, "gram", "left_semi").distinct(), "shared-grams")
    # An original shares more of its grams than its changed copies do, and is
    # similar to more of them than they are to each other: it comes first.
    central = shared.groupBy("node").agg((-F.count("*") / F.first("n")).alias("rank"))
    ranked = shared.join(central, "node")
    heads = ranked.groupBy("gram").agg(F.min(F.struct("rank", "node", "n")).alias("hub"), F.count("*").alias("members"))
    # Ids are spread evenly, so an id tells a member's place in its block
    # about as well as sorting the block would.
    place = (F.col("node") / 2.0 ** 64 + 0.5) * F.col("members")
    blocks = saved(shared.join(heads, "gram").select("gram", "node", "n", "before", "hub", place.alias("place")), "gram-blocks")
    parity = saved(parity_bits(docs, width, levels, blocks.select("node")), "parity-bits")

    def links_of(pairs: DataFrame) -> DataFrame:
        return saved(similar(docs, pairs, parity, width, percent, levels), "links")

    # Sets of too different sizes can't be similar.
    alike = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    # First each set meets one other, the most central that leads a block of its.
    first = blocks.where("hub.node != node").groupBy("node", "n").agg(F.min("hub").alias("hub"))
    links = links_of(first.selectExpr("hub.node a", "node b", "hub.n n_a", "n n_b").where(alike))
    labels = saved(components(links), "labels")
    # Nor can sets with too few grams left from the first one that they share.
    enough = f"{percent} * (n_a + n_b) <= {100 + percent} * least(n_a - before_a, n_b - before_b)"
    low, high = 0, 16
    while True:
        # Members not yet compared with all of their block, where the block
        # still has parts that no chain of links joins.
        rest = (blocks.where(f"place >= {low}").join(labels, "node", "left")
                .select("gram", "node", "n", "before", "place", F.coalesce("component", "node").alias("part")))
        mixed = rest.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
        rest = saved(rest.join(mixed.select("gram"), "gram", "left_semi"), "unjoined")
        if rest.isEmpty():
            break
        hubs = rest.where(f"place < {high}").selectExpr("gram", "node a", "n n_a", "before before_a", "part part_a")
        others = rest.selectExpr("gram", "node b", "n n_b", "before before_b", "part part_b")
        more = links_of(hubs.join(others, "gram").where(f"b > a and part_a != part_b and {alike} and {enough}")
                        .select("a", "b", "n_a", "n_b").distinct())
        if not more.isEmpty():
            labels = saved(components(labels.toDF("a", "b").unionByName(more)), "labels")
        low, high = high, 16 * high

    grouped = texts.join(labels, "node", "left").withColumn("group", F.coalesce("component", "node"))
    names = grouped.groupBy("group").agg(F.min("doc_id").alias("name")).where("group is not null")
    return grouped.join(names, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"))


def run_jaccard_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group all documents by shared five-word shingles."""
    return jaccard_components(read_table(spark, table_dir, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document
    with the smallest id stays. Rows with equal ids and texts count as one
    document, those with other texts don't; rows with a null id all stay."""
    # Ids of which each belongs to one text, in the order of the given ids.
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = saved(jaccard_components(docs.select(key.alias("doc_id"), "text")), "groups").where("doc_id is not null")
    leave = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_key")).distinct()
    repeated = groups.groupBy(F.col("doc_id").alias("_key")).count().where("count > 1").select("_key")
    docs, columns = docs.withColumn("_key", key), docs.columns
    once = docs.join(leave.unionByName(repeated).distinct(), "_key", "left_anti")
    again = docs.join(repeated.join(leave, "_key", "left_anti"), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(again).select(columns)
