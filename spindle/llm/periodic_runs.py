"""Finds text that loops: the same words four times or more in a row, as
broken crawls, stuck generators and padded pages leave behind.

Words ``i`` and ``i + lag`` of a loop are equal, over a stretch of at least
three lags. So some sequence of that many words, the seed, stands at ``i``
and again at ``i + lag``. Seeds are indexed once for each doubling of the
lag, and their occurrence pairs within one text are stretched as far as the
words agree. Along each lag the furthest covered word is kept, and a pair
that starts before it belongs to a stretch already found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_arrays import Chunk, chunks, mix, span_hashes, words

#: A run has at least so many periods, and so many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6

NOWHERE = -1


class Runs(NamedTuple):
    """Runs in order of text, start and period; starts count all words of the chunk."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def joined(names: np.ndarray, gap: int) -> np.ndarray:
    """Name each pair of neighbours ``gap`` apart, equal pairs alike. Pairs
    found once, or with an unnamed part, have no name: nothing repeats there."""
    out = np.full(len(names), NOWHERE)
    if gap >= len(names):
        return out
    at = np.flatnonzero((names[:-gap] >= 0) & (names[gap:] >= 0))
    _, name, count = np.unique(names[at] * len(names) + names[at + gap], return_inverse=True, return_counts=True)
    again = count[name] > 1
    out[at[again]] = name[again]
    return out


def stretches(seeds: np.ndarray, width: int, low: int, high: int) -> Runs:
    """Maximal stretches with a lag in ``low .. high - 1``, from seeds of
    ``width`` words and their next occurrence."""
    at = np.flatnonzero(seeds >= 0)
    at = at[np.argsort(seeds[at], kind="stable")]
    lags = np.diff(at)
    pair = (seeds[at[1:]] == seeds[at[:-1]]) & (lags >= low) & (lags < high)
    starts, lags = at[:-1][pair], lags[pair]
    order = np.lexsort((starts, lags))
    starts, lags = starts[order], lags[order]
    new = np.ones(len(starts), bool)
    covered = starts[:-1] + width
    new[1:] = (lags[1:] != lags[:-1]) | (starts[1:] > covered)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return Runs(starts[first], starts[last] + width + lags[first] - starts[first], lags[first])


def find_runs(hashes: np.ndarray, offsets: np.ndarray) -> Runs:
    """All maximal runs among the words of each text, by their hashes."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).astype(np.uint64)
    _, names, count = np.unique(hashes ^ mix(text + np.uint64(1)), return_inverse=True, return_counts=True)
    names = np.where(count[names] > 1, names, NOWHERE)
    names = joined(joined(names, 1), 2)
    # A lag of one repeats over five words at least, one of two over six.
    found = [stretches(joined(names, 1), LEAST_WORDS - 1, 1, 2)]
    lag = 2
    while (names >= 0).any():  # names of 2 * lag words
        found.append(stretches(joined(names, lag), 3 * lag, lag, 2 * lag))
        lag *= 2
        names = joined(names, lag)
    starts, lengths, periods = map(np.concatenate, zip(*found))
    keep = np.flatnonzero(lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods))
    keep = keep[np.lexsort((periods[keep], starts[keep]))]
    return Runs(starts[keep], lengths[keep], periods[keep])


def repeats(runs: Runs, n: int) -> np.ndarray:
    """Marks the words that a run holds after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs.starts + runs.periods, 1)
    np.add.at(change, runs.starts + runs.lengths, -1)
    return np.cumsum(change)[:n] > 0


def collapse(chunk: Chunk, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> pa.Array:
    """Each text's given words, joined by single spaces."""
    # A word that another one follows has a separator behind it to keep.
    spaced = ends[:-1][texts[:-1] == texts[1:]]
    change = np.zeros(len(chunk.data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    keep = np.cumsum(change, dtype=np.int8)[:-1] > 0
    data = chunk.data.copy()
    data[spaced], keep[spaced] = 32, True
    offsets = np.concatenate(([0], np.cumsum(keep)))[chunk.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[keep]))


def structs(starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (starts, lengths, periods)],
                                      names=["start", "length", "period"], mask=None if mask is None else pa.array(mask))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its ``runs`` (first word, length and period in words, in
    order of start and period), the ``strongest`` one and the ``collapsed``
    text.

    A run is a stretch of words with a smallest period q, at least 6 words
    and 4 q long, that can't grow to either side. The strongest run has the
    greatest length for its period; ties go to the smaller start, then the
    smaller period. The collapsed text keeps each run's first period alone,
    with all words joined by single spaces.

    Words are runs of anything but ASCII white space, compared exactly. A
    null text counts as empty: no runs, null as the strongest, an empty text.
    Equal rows give equal rows; no row is dropped. Columns other than
    ``doc_id`` and ``text`` are not read. A task holds one text at a time, or
    several short ones.
    """
    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                spans = words(chunk)
                runs = find_runs(span_hashes(chunk.data, spans.starts, spans.ends), spans.offsets)
                text = np.searchsorted(spans.offsets, runs.starts, "right") - 1
                first = runs.starts - spans.offsets[text]
                order = np.lexsort((runs.periods, first, -runs.lengths / runs.periods, text))
                has, best = np.unique(text[order], return_index=True)
                best, n = order[best], len(chunk.offsets) - 1
                top = np.zeros((3, n), np.int64)
                top[:, has] = first[best], runs.lengths[best], runs.periods[best]
                keep = ~repeats(runs, len(spans.starts))
                counts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(chunk.row, n),
                    pa.ListArray.from_arrays(pa.array(counts), structs(first, runs.lengths, runs.periods)),
                    structs(*top, mask=~np.isin(np.arange(n), has)),
                    collapse(chunk, spans.starts[keep], spans.ends[keep], spans.texts()[keep]),
                ], names=["doc_id", "runs", "strongest", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    one = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<{one}>, strongest {one}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """A short row for each document of :func:`periodic_runs`: the number of
    runs, the strongest one with its number of periods in thousandths, and
    digests of all runs (``start,length,period`` lines) and of the collapsed
    text, to compare two loads by."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
