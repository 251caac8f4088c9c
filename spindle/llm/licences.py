"""Licence texts, standard headers and short notices inside documents.

Documents are cut into overlapping windows, and MinHash bands of a window's
word n-grams look up the notices it may hold. A window that holds a notice
shares at least a third of its n-grams with it, and the bands are so many that
such a pair meets in one of them but for one case in ten thousand. The notice's
own n-grams are then looked for in the window, which decides.
"""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spindle.llm.text_arrays import IS_SPACE, LOWER_CODES, chunks, mix, runs, shingles, span_hashes, words
from spindle.sources.readers import read_table

WORDS = 5
PERCENT = 80

#: Bands of one MinHash value each. With windows of twice a notice's n-grams
#: and 80 % of them found, the similarity is 0.8 / 2.2 = 0.36 at least, and
#: all 24 bands miss with a chance of 0.64 ** 24 = 0.00002.
BANDS = 24

#: White space and ASCII punctuation, which includes the marks of comments.
IS_BETWEEN = IS_SPACE.copy()
IS_BETWEEN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

#: Notices by which documents name their licence.
NOTICES = {
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
}


def known_licences() -> list[tuple[str, str]]:
    """Name and text of the short notices, and of the licence texts and headers
    in ``licence_texts``, whose file names are NAME.txt or NAME_header.txt."""
    stored = sorted((f.name, f.read_text("utf-8")) for f in (files("spindle.llm") / "licence_texts").iterdir())
    return [*NOTICES.items(), *((name.removesuffix(".txt").removesuffix("_header"), text) for name, text in stored)]


class Notice(NamedTuple):
    name: str
    grams: np.ndarray
    least: list[np.uint64]


def word_grams(texts: pa.Array, width: int):
    """For each chunk: the chunk, its words without punctuation, and their
    n-grams with offsets."""
    for chunk in chunks(texts):
        found = runs(chunk, ~IS_BETWEEN[chunk.data])
        hashes = span_hashes(chunk.data, found.starts, found.ends, LOWER_CODES)
        yield chunk, found, *shingles(hashes, found.offsets, width)


def band_hashes(grams: np.ndarray, band: int) -> np.ndarray:
    return mix(grams ^ np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def scan_chunk(grams: np.ndarray, offsets: np.ndarray, notices: list[Notice], percent: int):
    """Yield (text, first n-gram, notice, n-grams found) for each match, in
    windows whose length follows the notice's."""
    by_size: dict[int, list[int]] = {}
    for i, notice in enumerate(notices):
        by_size.setdefault(len(notice.grams), []).append(i)
    n = np.diff(offsets)
    if not len(grams):
        return
    windows = []
    for size, own in by_size.items():
        # Blocks of `size` n-grams; a window is a block and the next one.
        blocks = -(-n // size)
        text = np.repeat(np.arange(len(n)), blocks)
        place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        windows.append((size, own, text, offsets[text] + place * size, text[1:] == text[:-1], np.zeros((len(own), len(text)), bool)))
    for band in range(BANDS):
        hashes = band_hashes(grams, band)
        for _, own, _, cuts, joined, candidates in windows:
            least = np.minimum.reduceat(hashes, cuts)
            least[:-1] = np.where(joined, np.minimum(least[:-1], least[1:]), least[:-1])
            for row, i in enumerate(own):
                candidates[row] |= least == notices[i].least[band]
    for size, own, text, cuts, _, candidates in windows:
        for row, i in enumerate(own):
            for w in np.flatnonzero(candidates[row]).tolist():
                start, stop = int(cuts[w]), int(min(cuts[w] + 2 * size, offsets[text[w] + 1]))
                at = np.flatnonzero(np.isin(grams[start:stop], notices[i].grams))
                held = len(np.unique(grams[start + at]))
                if 100 * held >= percent * size:
                    yield int(text[w]), start + int(at[0]), i, held


def scan_licences(docs: DataFrame, notices: dict[str, str] | None = None, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per licence and place in a document: ``doc_id``, ``licence``,
    ``first_word`` (from 0) and ``containment``, the share of the notice's
    word n-grams found there, ``percent`` or more.

    Words are compared without punctuation and the case of A-Z. ``first_word``
    counts words between white space. A null or short text has no
    n-grams and matches nothing, and so does a notice of fewer than ``width``
    words. Notices are sent to every task, so their table is a short list.
    """
    known = known_licences() if notices is None else notices.items()
    templates = [Notice(name, np.unique(grams), [band_hashes(grams, band).min() for band in range(BANDS)]) for name, text in known
                 for _, _, grams, _ in word_grams(pa.array([text]), width) if len(grams)]

    def run(batches):
        for batch in batches:
            for chunk, parts, grams, offsets in word_grams(batch.column("text"), width):
                spaced = words(chunk)
                found: dict[tuple[int, int, str], float] = {}
                for text, first, i, held in scan_chunk(grams, offsets, templates, percent):
                    start = parts.starts[parts.offsets[text] + first - offsets[text]]
                    word = int(np.searchsorted(spaced.starts, start, "right")) - 1 - int(spaced.offsets[text])
                    key = (text, word, templates[i].name)
                    found[key] = max(held / len(templates[i].grams), found.get(key, 0.0))
                keys = sorted(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([chunk.row + t for t, _, _ in keys], pa.int64())),
                     pa.array([name for _, _, name in keys], pa.string()),
                     pa.array([w for _, w, _ in keys], pa.int64()),
                     pa.array([found[k] for k in keys], pa.float64())],
                    names=["doc_id", "licence", "first_word", "containment"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licence string, first_word long, containment double")


def run_licence_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licences(read_table(spark, table_dir, "documents"))
