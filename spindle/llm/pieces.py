"""Splits texts into the pieces that byte-level tokenizers merge within:
contractions, words, numbers, punctuation and white space.

The split is that of this pattern, found for a whole chunk at once from the
boundaries between character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

from spindle.llm.text_arrays import Chunk, Spans

OTHER, SPACE, LETTER, NUMBER = range(4)
APOSTROPHE = ord("'")
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def classes() -> np.ndarray:
    """The class of every Unicode code point."""
    table = np.zeros(0x110000, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):  # all but surrogates
        text = np.arange(low, high, dtype="<u4").tobytes().decode("utf-32-le")
        for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for found in regex.finditer(pattern, text):
                table[low + found.start():low + found.end()] = kind
    return table


def pieces(chunk: Chunk) -> Spans:
    """Byte spans of all pieces of each text, which must be valid UTF-8."""
    if not len(chunk.data):
        none = np.empty(0, np.int64)
        return Spans(none, none, np.zeros(len(chunk.offsets), np.int64))
    points = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    leads = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    kind = classes()[points]
    n = len(points)

    text_start = np.zeros(n + 1, bool)
    text_start[np.searchsorted(leads, chunk.offsets)] = True
    starts = text_start[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]

    # The last white space before another class stands alone, or, if it is a
    # plain space, joins what follows.
    after = np.flatnonzero(starts & (kind != SPACE) & ~text_start[:n])
    after = after[kind[after - 1] == SPACE]
    starts[after - 1] = True
    starts[after[points[after - 1] == 32]] = False

    # Ends of the texts, to keep contractions within one.
    quotes = np.flatnonzero(starts & (points == APOSTROPHE))
    for letters in CONTRACTIONS:
        at = quotes[quotes + len(letters) < n]
        for k, letter in enumerate(letters, 1):
            at = at[(points[at + k] == ord(letter)) & ~text_start[at + k]]
        starts[at + 1] = False
        rest = at + 1 + len(letters)
        starts[rest[rest < n]] = True
    first = leads[starts]
    return Spans(first, np.append(first[1:], len(chunk.data)), np.searchsorted(first, chunk.offsets))
