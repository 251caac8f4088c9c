"""Byte-level byte-pair encoding and decoding of a whole corpus.

Two tiers resolve a piece of text. A minimal perfect hash over the
vocabulary finds the pieces that are tokens themselves; the rest are merged
byte by byte, lowest rank first, with a heap over a linked list of parts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spindle.llm.piece_store import PieceStore, gather
from spindle.llm.text_arrays import chunks, mix, span_hashes
from spindle.sources.readers import read_table

_OPEN: dict[str, PieceStore] = {}

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys, n slots.

    Keys fall into small buckets. Each bucket, largest first, stores the
    first seed that sends all its keys to free slots; a bucket of one key
    stores its slot.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.seeds = np.zeros(max(1, n), np.int64)
        self.keys = np.zeros(n, np.uint64)
        self.rows = np.zeros(n, np.int64)
        bucket = (keys % np.uint64(len(self.seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=len(self.seeds))
        ends = np.cumsum(sizes)
        free = np.ones(n, bool)
        for b in np.argsort(-sizes, kind="stable").tolist():
            rows = order[ends[b] - sizes[b]:ends[b]]
            if len(rows) < 2:
                break
            found, tried = [], 0
            while not found:
                seeds = np.arange(tried + 1, tried + 33)
                tried += 32
                slots = self.slots(keys[rows], seeds[:, None])
                found = [i for i in np.flatnonzero(free[slots].all(axis=1)).tolist()
                         if len(set(slots[i].tolist())) == len(rows)]
            self.seeds[b], slots = seeds[found[0]], slots[found[0]]
            free[slots] = False
            self.keys[slots], self.rows[slots] = keys[rows], rows
        single = order[ends[sizes == 1] - 1]
        slots = np.flatnonzero(free)
        self.seeds[bucket[single]] = -1 - slots
        self.keys[slots], self.rows[slots] = keys[single], single

    def slots(self, keys: np.ndarray, seeds) -> np.ndarray:
        seeds = np.asarray(seeds).astype(np.uint64)
        return (mix(keys + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1 for a key that was not given."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        seeds = self.seeds[(keys % np.uint64(len(self.seeds))).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, self.slots(keys, np.maximum(seeds, 0)))
        return np.where(self.keys[slots] == keys, self.rows[slots], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours whose joint bytes rank lowest, the leftmost
    first, until no two neighbours form a token."""
    n = len(piece)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1)
            if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = after[i]
        if middle >= end or after[middle] != end:
            continue  # one of the two parts has changed since
        after[i], after[middle], before[end] = end, n + 1, i  # n + 1: no longer a part
        if end < n and (rank := ranks.get(piece[i:after[end]])) is not None:
            heappush(heap, (rank, i, after[end]))
        if i and (rank := ranks.get(piece[before[i]:end])) is not None:
            heappush(heap, (rank, before[i], end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class BytePairCodec:
    """Encodes texts to token ids and ids back to bytes.

    ``tokens`` holds each token's bytes by id. Every single byte must be a
    token, so that any text can be encoded.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        flat = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
        self.index = PerfectHash(span_hashes(flat, starts, ends))
        self.flat, self.starts, self.lengths = flat, starts, ends - starts
        self.name = hashlib.sha256(repr(tokens).encode()).hexdigest()
        self._open()

    def _open(self) -> None:
        # One store for each vocabulary and process, so that the tasks of a
        # worker share what it has merged.
        if self.name not in _OPEN:
            ranks = {token: i for i, token in enumerate(self.tokens)}
            _OPEN[self.name] = PieceStore(lambda found, keys: [
                [row] if row >= 0 else merge_bytes(piece, ranks)
                for piece, row in zip(found, self.index.find(keys).tolist())])
        self.store = _OPEN[self.name]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "store"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Read lines of ``base64(token) rank``, whose ranks are 0, 1, 2 ..."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks[i] for i in range(len(ranks))])

    def encode(self, chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk's texts, and the offset of each text in them."""
        return self.store.encode(chunk)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[ids], self.lengths[ids])


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Per document: its id, the number of tokens, the ids, and digests of
    the ids and of the bytes decoded from them.

    A null text counts as empty: no tokens, digests of nothing. Equal rows
    give equal rows; no row is dropped. Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                ids, offsets = codec.encode(chunk)
                rows = {"n_tokens": np.diff(offsets), "ids": [], "ids_sha256": [], "decoded_sha256": []}
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    data = ids[a:b].astype("<u4").tobytes()
                    rows["ids"].append(data)
                    rows["ids_sha256"].append(hashlib.sha256(data).hexdigest())
                    rows["decoded_sha256"].append(hashlib.sha256(codec.decode(ids[a:b])).hexdigest())
                doc_id = batch.column("doc_id").slice(chunk.row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([doc_id, *map(pa.array, rows.values())],
                                                 names=["doc_id", *rows])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string")


def run_byte_pair_digests(spark: SparkSession, table_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; return counts and digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = BytePairCodec.from_rank_file(os.path.join(folder, RANK_FILE))
    return encode_and_decode(read_table(spark, table_dir, "documents"), codec).drop("ids")
