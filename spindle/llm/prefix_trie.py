"""The trie of conversation prefixes: which conversations start alike, for
how long, and how much text they share.

Conversations that start alike go into one container, named by the turns
they share: its head. A container with too many conversations bursts: its
conversations move on to containers by their next turn, and the head stays
behind as a node of the trie. The remaining containers are spread over all
tasks, where each is sorted and swept into nodes.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.storage import saved
from spindle.llm.text_arrays import mix

#: A container bursts when it holds more conversations than this, and more
#: than one for every so many turns of the table. So no table has more burst
#: containers than the second number, and these fit in the driver.
LEAST_BURST = 200
MOST_HEADS = 200_000
#: Each round looks so many times deeper into the containers that burst.
DEEPER = 8
ROOT = 0

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long")


class Trie(NamedTuple):
    """``nodes`` has a row for each node; ``ends`` lists the conversations that
    end at it, or is null at a node that burst. There they are the rows of
    ``burst_ends`` with the same ``conv_id`` and ``depth``, as ``member``."""

    nodes: DataFrame
    burst_ends: DataFrame


class Sequences(NamedTuple):
    """Conversations as flat arrays: all turns' ids and lengths, and the
    place of each conversation's first turn."""

    ids: np.ndarray
    chars: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Sequences:
        ids, chars = batch.column("ids"), batch.column("chars")
        offsets = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        return cls(ids.flatten().to_numpy(), chars.flatten().to_numpy(), offsets)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def levels(self) -> np.ndarray:
        """The place of each turn in its conversation, from 0."""
        return np.arange(len(self.ids)) - self.offsets[self.rows()]

    def prefixes(self) -> np.ndarray:
        """A name for the turns of a conversation up to each one."""
        steps = mix(self.ids.view(np.uint64) + (self.levels() + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(steps)))
        return mix(sums[1:] - sums[self.offsets[self.rows()]]).view(np.int64)


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, chars): each conversation's turns in order, as 64-bit
    hashes of role and text, and the length of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("id"), F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.col("t.id").alias("ids"), F.col("t.chars").alias("chars")))


def crowded(seqs: DataFrame, heads: np.ndarray, low: int, high: int, limit: int) -> list:
    """Prefixes of ``low + 1`` to ``high`` turns that more than ``limit``
    conversations start with. Those of ``low`` turns are among ``heads``."""
    def run(batches):
        for batch in batches:
            seq = Sequences.of(batch)
            names, levels, rows = seq.prefixes(), seq.levels(), seq.rows()
            inside = np.ones(len(seq.offsets) - 1, bool)
            if low:
                inside[:] = False
                inside[rows[levels == low - 1]] = np.isin(names[levels == low - 1], heads)
            at = np.flatnonzero((levels >= low) & (levels < high) & inside[rows])
            parents = np.where(levels[at] > 0, names[at - 1], ROOT)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (names[at], parents, levels[at] + 1, seq.chars[at].astype(np.int64))]
                + [batch.column("conv_id").take(pa.array(rows[at]))], names=["head", "parent", "depth", "chars", "conv_id"])

    found = seqs.mapInArrow(run, "head long, parent long, depth long, chars long, conv_id long")
    return (found.groupBy("head", "parent", "depth", "chars").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
            .where(F.col("n_convs") > limit).collect())


def burst(seqs: DataFrame, least: int) -> dict[int, dict]:
    """All containers that burst, by the name of their head; the root always does."""
    n, first, turns = seqs.agg(F.count("*"), F.min("conv_id"), F.sum(F.size("ids"))).first()
    if not n:
        return {}
    heads = {ROOT: {"parent": None, "depth": 0, "chars": 0, "n_convs": n, "conv_id": first}}
    limit = max(least, turns // MOST_HEADS)
    low, high, names = 0, 1, np.array([ROOT])
    while len(names):
        found = crowded(seqs, names, low, high, limit)
        heads |= {r["head"]: r.asDict() for r in found}
        names = np.array([r["head"] for r in found if r["depth"] == high], np.int64)
        low, high = high, high * DEEPER
    return heads


def contain(seqs: DataFrame, heads: np.ndarray) -> DataFrame:
    """Put each conversation under its longest head: (conv_id, head, box,
    depth, ids, chars), with the turns after the head, and the container named
    by the first of them. Without any, the container is null."""
    def run(batches):
        for batch in batches:
            seq = Sequences.of(batch)
            names, rows = seq.prefixes(), seq.rows()
            n = len(seq.offsets) - 1
            burst = np.isin(names, heads)
            depth = np.bincount(rows[burst], minlength=n)  # all shorter prefixes of a head are heads
            lengths, start = np.diff(seq.offsets), seq.offsets[:-1] + depth
            padded = np.append(names, ROOT)
            head = np.where(depth > 0, padded[start - 1], ROOT)
            offsets = pa.array(np.concatenate(([0], np.cumsum(lengths - depth))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array(head), pa.array(padded[start], mask=depth == lengths), pa.array(depth),
                pa.ListArray.from_arrays(offsets, pa.array(seq.ids[~burst])),
                pa.ListArray.from_arrays(offsets, pa.array(seq.chars[~burst]))], names=["conv_id", "head", "box", "depth", "ids", "chars"])

    return seqs.mapInArrow(run, "conv_id long, head long, box long, depth long, ids array<long>, chars array<int>")


def sweep(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes of whole containers, whose conversations are in order of
    container, turns and id. Nodes come out parents first."""
    seq, conv = Sequences.of(rows), rows.column("conv_id").to_numpy()
    box, row, level = rows.column("box").to_numpy(), seq.rows(), seq.levels()
    # A turn is a new node unless the conversation before has had the same ones up to it.
    lengths = np.concatenate(([0], np.diff(seq.offsets)))
    above = np.where(level < lengths[row], np.arange(len(row)) - lengths[row], 0)
    differs = (level >= lengths[row]) | (seq.ids != seq.ids[above]) | (box[row] != box[row - 1])
    seen = np.cumsum(differs)
    new = seen > np.where(seq.offsets[row] > 0, seen[seq.offsets[row] - 1], 0)
    created = np.flatnonzero(new)
    n = len(created)

    # Level by level, the members of a node stand side by side.
    order = np.argsort(level, kind="stable")
    starts = np.flatnonzero(new[order])
    names = (np.cumsum(new) - 1)[order[starts]]
    members = np.diff(np.append(starts, len(order)))
    node = np.empty(len(order), np.int64)
    node[order] = np.repeat(names, members)
    n_convs, least = np.empty(n, np.int64), np.empty(n, np.int64)
    n_convs[names], least[names] = members, np.minimum.reduceat(conv[row[order]], starts)

    top = level[created] == 0
    parent = np.where(top, -1, node[created - 1])
    n_children = np.bincount(parent[~top], minlength=n)
    # All nodes below one were made by its members, after it.
    until = np.searchsorted(created, seq.offsets[row[created] + n_convs])

    def below(x):
        sums = np.concatenate(([0], np.cumsum(x)))
        return sums[until] - sums[:-1]

    ends = np.bincount(node[seq.offsets[1:] - 1], minlength=n)
    columns = {
        "conv_id": pa.array(least), "depth": pa.array((rows.column("depth").to_numpy()[row] + level + 1)[created].astype(np.int32)),
        "parent_conv_id": pa.array(least[parent], mask=top), "n_convs": pa.array(n_convs), "n_children": pa.array(n_children),
        "n_leaves": pa.array(below(n_children == 0)), "saved_tokens": pa.array(below((n_convs - 1) * seq.chars[created])),
        "ends": pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(ends))).astype(np.int32)), pa.array(conv)),
        "head": pa.array(rows.column("head").to_numpy()[row[created]], mask=~top)}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def sweep_all(batches):
    """Sweep container after container; one can go on in the next batch."""
    held = []
    for batch in batches:
        box = batch.column("box").to_numpy()
        cut = int(np.searchsorted(box, box[-1])) if len(box) else 0
        if held and len(box) and (cut or held[-1].column("box")[-1].as_py() != box[0]):
            yield sweep(pa.concat_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield sweep(batch.slice(0, cut))
        held.append(batch.slice(cut))
    held = [b for b in held if b.num_rows]
    if held:
        yield sweep(pa.concat_batches(held))


def head_rows(heads: dict[int, dict], below: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """The nodes that burst, with what hangs below them: (children, leaves,
    saved text) of the containers right under each."""
    total = {name: np.array(below.get(name, (0, 0, 0)), object) for name in heads}
    rows = []
    for name, head in sorted(heads.items(), key=lambda x: -x[1]["depth"]):
        children, leaves, spared = total[name]
        leaves, spared = leaves or 1, spared + (head["n_convs"] - 1) * head["chars"]
        parent = head["parent"]
        if parent is not None:
            total[parent] += np.array((1, leaves, spared), object)
        rows.append((head["conv_id"], head["depth"], None if parent is None else heads[parent]["conv_id"],
                     head["n_convs"], children, leaves, spared))
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, least_burst: int = LEAST_BURST) -> Trie:
    """Build the trie of ``turns`` (conv_id, turn, role, text).

    Each distinct sequence of first turns is a node, from the root, where all
    conversations start. Per node: the smallest ``conv_id`` among its members
    (the conversations that start with it), ``depth`` in turns, its parent's
    ``conv_id`` (null at the root), the number of members, of children, and of
    childless nodes below it or itself, and the characters saved by keeping
    each shared turn once, here and below.

    Turns are in order of ``turn``, null first; of those with equal numbers
    each counts, in an order that depends on their content alone. A null role
    or text counts as empty. ``conversations`` can name some that have no
    turns: they end at the root. No conversation, no node. Other columns are
    not read. A task holds one container, and the hashes of one conversation's
    turns, but no texts.
    """
    spark = turns.sparkSession
    seqs = saved(sequences(turns, conversations), "conversations")
    heads = burst(seqs, least_burst)
    boxes = contain(seqs, np.fromiter((h for h in heads if h != ROOT), np.int64))
    nodes = saved(boxes.where("box is not null").repartition("box").sortWithinPartitions("box", "ids", "conv_id")
                  .mapInArrow(sweep_all, f"{NODE}, ends array<long>, head long"), "nodes")
    below = {r[0]: tuple(r[1:]) for r in nodes.where("head is not null").groupBy("head")
             .agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).collect()}
    names = F.broadcast(spark.createDataFrame([(k, v["conv_id"]) for k, v in heads.items()], "head long, above long"))
    nodes = (nodes.join(names, "head", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("head", "above")
             .unionByName(spark.createDataFrame(head_rows(heads, below), NODE), allowMissingColumns=True))
    ends = boxes.where("box is null").select("head", "depth", F.col("conv_id").alias("member")).join(names, "head")
    return Trie(nodes, ends.select(F.col("above").alias("conv_id"), F.col("depth").cast("int"), "member"))


def joined_digests(burst_ends: DataFrame) -> DataFrame:
    """(conv_id, depth, digest): SHA-256 of each node's members in ascending
    order, joined by commas. They are put together in blocks of nearby ids,
    and a digest reads one block after the other."""
    blocks = (burst_ends.groupBy("conv_id", "depth", F.expr("shiftright(member, 12)").alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids")))

    def run(batches):
        key = digest = None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if row[:2] == key:
                    digest.update(b"," + row[2].encode())
                    continue
                if key:
                    yield one(key, digest)
                key, digest = row[:2], hashlib.sha256(row[2].encode())
        if key:
            yield one(key, digest)

    def one(key, digest):
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]], pa.int32()), pa.array([digest.hexdigest()])],
                                          names=["conv_id", "depth", "digest"])

    return (blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
            .mapInArrow(run, "conv_id long, depth int, digest string"))


def trie_report(trie: Trie) -> DataFrame:
    """The nodes with a digest in place of the conversations that end there:
    SHA-256 of their ids in ascending order, joined by commas."""
    # As many rows as nodes that burst, at most.
    digests = F.broadcast(joined_digests(trie.burst_ends))
    own = F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256)
    return (trie.nodes.join(digests, ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce(own, "digest", F.sha2(F.lit(""), 256))).drop("ends", "digest"))
