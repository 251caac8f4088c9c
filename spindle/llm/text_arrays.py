"""Columns of texts as flat numpy arrays: byte spans, their 64-bit hashes,
words, and word shingles.

All functions work on one chunk of an Arrow batch at a time, so a task's
memory follows the chunk size and its longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
HASH_BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)

#: Word separators: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: A fixed random 64-bit code for each byte value, and the same with A-Z
#: taking the codes of a-z.
BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


class Chunk(NamedTuple):
    """Consecutive texts: row of the first one, UTF-8 bytes, and the byte
    offset of each text (one more than there are texts)."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string array into chunks of about ``max_bytes``; a longer text
    is a chunk of its own. A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Chunk(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, HASH_BLOCK + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span. Spans are in order and
    don't overlap."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + HASH_BLOCK, "right")))
        base, length = starts[low], int(ends[high - 1] - starts[low])
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(codes[data[base:base + length]] * powers(BASE, length), out=sums[1:])
        a, b = starts[low:high] - base, ends[low:high] - base
        out[low:high] = mix((sums[b] - sums[a]) * powers(INVERSE, length + 1)[a])
        low = high
    return out


class Spans(NamedTuple):
    """Byte spans in text order; text i has spans ``offsets[i]:offsets[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each span belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def runs(chunk: Chunk, inside: np.ndarray) -> Spans:
    """Maximal runs of the bytes marked in ``inside``, none over a text's end."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[chunk.offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return Spans(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, chunk.offsets))


def words(chunk: Chunk) -> Spans:
    """Runs of bytes that are not word separators."""
    return runs(chunk, ~IS_SPACE[chunk.data])


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int,
             whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words, and their offsets per text.

    With ``whole``, a text with fewer words, but any, gives one shingle: all
    its words.
    """
    n = np.diff(offsets)
    factors = mix(np.arange(1, width + 2, dtype=np.uint64))
    size = max(0, len(hashes) - width + 1)
    windows = np.zeros(size, np.uint64)
    for k in range(width):
        windows += hashes[k:k + size] * factors[k]
    counts = np.maximum(n - width + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    windows = windows[text[:size] == text[len(text) - size:]] if size else windows
    if not whole or not (short := (n > 0) & (n < width)).any():
        return mix(windows), np.concatenate(([0], np.cumsum(counts)))
    which = np.flatnonzero(short)
    total = n[which].astype(np.uint64) * factors[width]
    for k in range(width - 1):
        has = n[which] > k
        total[has] += hashes[offsets[which[has]] + k] * factors[k]
    at = np.cumsum(counts)[which]
    return (mix(np.insert(windows, at, total)),
            np.concatenate(([0], np.cumsum(counts + short))))


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted, once each, with new offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][offsets[:-1] < len(values)]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    return np.diff(np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))[offsets])
