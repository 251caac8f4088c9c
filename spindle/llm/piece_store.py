"""Token ids of whole texts, put together from those of their pieces."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from spindle.llm.pieces import pieces
from spindle.llm.text_arrays import Chunk, span_hashes

# What a tokenizer returns for a piece takes a hundred times its ids' memory.
MERGED_AT_ONCE = 2000


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class PieceStore:
    """Remembers the ids of the pieces that a worker has met, by 64-bit hash,
    so that each is merged once. Past ``limit`` pieces it starts anew."""

    def __init__(self, merge: Callable[[list[bytes], np.ndarray], list[list[int]]],
                 limit: int = 2_000_000):
        self.merge, self.limit = merge, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int32)
        self.lengths = np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def add(self, keys: np.ndarray, data: bytes, spans: list[tuple[int, int]]) -> None:
        """Merge new pieces, given by ascending keys and their spans in ``data``."""
        lengths, ids = np.empty(len(keys), np.int32), [self.ids]
        for low in range(0, len(keys), MERGED_AT_ONCE):
            part = slice(low, low + MERGED_AT_ONCE)
            found = self.merge([data[a:b] for a, b in spans[part]], keys[part])
            lengths[part] = np.fromiter(map(len, found), np.int32, len(found))
            ids.append(np.fromiter((i for one in found for i in one), np.uint32, int(lengths[part].sum())))
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, np.cumsum(lengths) - lengths + len(self.ids))
        self.lengths = np.insert(self.lengths, at, lengths)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate(ids)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk's texts, and the offset of each text in them."""
        spans = pieces(chunk)
        keys, first, which = np.unique(span_hashes(chunk.data, spans.starts, spans.ends),
                                       return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            found = first[new]
            self.add(keys[new], chunk.data.tobytes(), list(zip(spans.starts[found].tolist(), spans.ends[found].tolist())))
            at = np.searchsorted(self.keys, keys)
        starts, lengths = self.starts[at][which], self.lengths[at][which]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return gather(self.ids, starts, lengths), ends[spans.offsets]
