"""Fingerprints that tell how much two documents have in common, from the
documents' least ordinary passages.

Every window of 64 bytes has an entropy, and the rarer its entropy is in the
whole corpus, the more the window says about the text it stands in. The
windows that are the rarest of their surroundings become features. They go
into Bloom filters of 2,048 bits, a new filter after every 160 features, and
two texts are compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_arrays import Chunk, chunks, mix, span_hashes

WINDOW = 64
#: Entropy from 0 to 6 bits in so many classes. Windows of the lowest tenth,
#: such as lines of dashes, look alike in unrelated texts and don't count.
CLASSES, LEAST_CLASS = 1000, 100
#: A feature is the rarest window in at least so many of the 64 groups of 64
#: neighbours that it stands in.
LEAST_WINS = 16
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
FILTER_BYTES = FILTER_BITS // 8

#: c * log2(c) for each number of equal bytes in a window, in whole steps, so
#: that sums don't depend on where they start.
_COUNTS = np.arange(1, WINDOW + 1)
ORDER = np.concatenate(([0], np.round(_COUNTS * np.log2(_COUNTS) * (1 << 16)))).astype(np.int64)
STEP = np.diff(ORDER).astype(np.int32)
BLOCK = 1 << 16
ROWS = 1000


def changes(data: np.ndarray) -> np.ndarray:
    """By how much the order of a window changes with each step to the right."""
    n = len(data) - WINDOW
    # How often a window holds its first byte, and the byte that follows it.
    leaving, entering = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        entering[k:] += same
        leaving[:-k] += same
    same = data[:n] == data[WINDOW:]
    return np.where(same, 0, STEP[entering[WINDOW:]] - STEP[leaving[:n]])


def entropy_classes(chunk: Chunk) -> np.ndarray:
    """The entropy class of the window at each byte; -1 where a window would
    cross the end of its text."""
    data, n = chunk.data, len(chunk.data) - WINDOW + 1
    out = np.full(len(data), -1, np.int16)
    if n < 1:
        return out
    order = ORDER[np.bincount(data[:WINDOW])].sum()
    for low in range(0, n, BLOCK):
        high = min(n, low + BLOCK)
        orders = np.cumsum(np.concatenate(([order], changes(data[low:high + WINDOW]))))
        out[low:high] = (ORDER[-1] - orders[:high - low]) * (CLASSES / ORDER[-1])
        order = orders[-1]
    ends = chunk.offsets[1:]
    for back in range(1, WINDOW):
        at = ends - back
        out[at[at >= chunk.offsets[:-1]]] = -1
    return out


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of each entropy class among all windows of all texts, the
    rarest first. Texts can only be compared by fingerprints of one ranking."""
    def run(batches):
        total = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = entropy_classes(chunk)
                total += np.bincount(found[found >= 0], minlength=CLASSES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["kind", "n"])

    counts = np.zeros(CLASSES + 1)
    for kind, n in docs.select(text).mapInArrow(run, "kind long, n long").groupBy("kind").agg(F.sum("n")).collect():
        counts[kind] = n
    ranks = np.empty(CLASSES + 1, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CLASSES + 1)
    return ranks


def features(chunk: Chunk, ranks: np.ndarray) -> np.ndarray:
    """Where the windows stand that are rarest among their neighbours; of
    equally rare ones the first counts."""
    kinds = entropy_classes(chunk)
    n = len(kinds)
    bits = max(1, n.bit_length())
    whole = np.int32 if bits <= 21 else np.int64
    none = np.iinfo(whole).max
    keys = np.full(n + 2 * WINDOW, none, whole)
    first = np.where(np.arange(CLASSES + 1) < LEAST_CLASS, none, ranks << bits)
    first = np.append(first, none).astype(whole)[kinds]  # the class -1 is the last one
    keys[WINDOW:WINDOW + n] = np.where(first < none, first + np.arange(n, dtype=whole), none)
    for k in (1, 2, 4, 8, 16, 32):
        keys = np.minimum(keys[:-k], keys[k:])
    wins = np.bincount(keys[keys < none] & ((1 << bits) - 1), minlength=n)
    return np.flatnonzero(wins >= LEAST_WINS)


def filters(chunk: Chunk, ranks: np.ndarray) -> Iterator[bytes]:
    """The chained filters of each text. A text without features, for it is
    short or monotonous, is a single feature as a whole; an empty text has none."""
    starts = features(chunk, ranks)
    text = np.searchsorted(chunk.offsets, starts, "right") - 1
    hashes = span_hashes(chunk.data, starts, starts + WINDOW)
    n = len(chunk.offsets) - 1
    alone = np.flatnonzero((np.bincount(text, minlength=n) == 0) & (np.diff(chunk.offsets) > 0))
    text = np.concatenate((text, alone))
    hashes = np.concatenate((hashes, span_hashes(chunk.data, chunk.offsets[alone], chunk.offsets[alone + 1])))

    # Each feature once, in text order.
    _, first = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)
    first = first[np.lexsort((first, text[first]))]
    text, hashes = text[first], hashes[first]
    counts = np.bincount(text, minlength=n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = -(-counts // FILTER_FEATURES)
    ends = np.cumsum(sizes)
    which = (ends - sizes)[text] + place // FILTER_FEATURES
    bits = np.zeros((int(sizes.sum()), FILTER_BITS), np.uint8)
    for k in range(BITS_PER_FEATURE):
        bits[which, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
    data = np.packbits(bits, axis=1).tobytes()
    for a, b in zip((ends - sizes).tolist(), ends.tolist()):
        yield data[a * FILTER_BYTES:b * FILTER_BYTES]


def share(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the features in the filters ``a`` is in the filters ``b``.

    Each filter counts by its best match: the shared bits beyond those
    expected by chance and two standard deviations, over the most that could
    be shared. As chains may be cut at other places, two neighbours can match
    together.
    """
    b = np.vstack((b, b[:-1] | b[1:])).astype(np.float32)
    n, m = a.sum(axis=1, dtype=np.float32)[:, None], b.sum(axis=1)[None, :]
    best = np.empty(len(a))
    for low in range(0, len(a), 1024):
        part = slice(low, low + 1024)
        chance, most = n[part] * m / FILTER_BITS, np.minimum(n[part], m)
        chance += 2 * np.sqrt(chance * (1 - n[part] / FILTER_BITS) * (1 - m / FILTER_BITS))
        chance = np.minimum(chance, 0.95 * most)
        best[part] = ((a[part].astype(np.float32) @ b.T - chance) / (most - chance)).max(axis=1)
    return float(np.average(best.clip(0, 1), weights=n[:, 0]))


def likeness(a: bytes, b: bytes) -> float:
    """How much of the text with fewer filters is in the other, from 0 to 1;
    with equally many, the mean of both directions. Equal fingerprints give 1,
    also empty ones; an empty one and another give 0."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8).reshape(-1, FILTER_BYTES), axis=1) for x in (a, b))
    return share(a, b) if len(a) < len(b) else (share(a, b) + share(b, a)) / 2


def with_fingerprints(df: DataFrame, ranks: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Replace each text column in ``columns`` by a column with its
    fingerprint, in base 64, under the name given for it.

    Equal texts have equal fingerprints. A null text counts as empty, whose
    fingerprint is the empty string. Other columns stay as they are, and so do
    the number and order of rows. A task holds one text at a time, or several
    short ones.
    """
    kept = [f for f in df.schema.fields if f.name not in columns]

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                # Texts that stand in several rows or columns are done once.
                texts = pa.chunked_array([part.column(name).fill_null("") for name in columns]).combine_chunks().dictionary_encode()
                found = pa.array([base64.b64encode(x).decode() for chunk in chunks(texts.dictionary) for x in filters(chunk, ranks)], pa.string())
                found = found.take(texts.indices)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *(found.slice(i * len(part), len(part)) for i in range(len(columns)))],
                    names=[*(f.name for f in kept), *columns.values()])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{x}` string" for x in columns.values())])
    return df.mapInArrow(run, schema)


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each pair of fingerprint columns in ``pairs``: how
    alike they are, from 0 to 1. A null fingerprint counts as empty."""
    def run(batches):
        for batch in batches:
            read = {c: [base64.b64decode(x or "") for x in batch.column(c).to_pylist()] for c in {c for p in pairs.values() for c in p}}
            found = [pa.array(map(likeness, read[a], read[b]), pa.float64()) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *pairs])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), *(f"`{x}` double" for x in pairs)])
    return df.mapInArrow(run, schema)
