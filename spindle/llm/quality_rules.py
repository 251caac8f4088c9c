"""Quality rules: boosted trees over statistics of each document.

The statistics count words, symbols, repeated lines and repeated phrases. A
small model is fitted on labelled documents and flattened into arrays of
nodes, so that a task scores a whole chunk of documents at once. More
repetition or more symbols can only lower a document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.text_arrays import IS_SPACE, Chunk, chunks, distinct, per_text, runs, shingles, span_hashes, words
from spindle.sources.readers import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 20_000

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
IS_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
IS_MARK = np.isin(np.arange(256), list(b".,;:!?"))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Features, and whether a larger value may only lower (-1) the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "capitals": -1, "digits": 0, "marks": 0, "distinct_words": 0}


def statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    """The COUNTS of each text, and the FEATURES made from them."""
    found, n_texts = words(chunk), len(chunk.offsets) - 1
    n = np.diff(found.offsets)

    def per_byte(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[chunk.offsets])

    lines = runs(chunk, chunk.data != 10)
    held = np.searchsorted(found.starts, lines.starts) < np.searchsorted(found.starts, lines.ends)
    line_offsets = np.concatenate(([0], np.cumsum(held)))[lines.offsets]
    _, once = distinct(span_hashes(chunk.data, lines.starts[held], lines.ends[held]), line_offsets)

    hashes = span_hashes(chunk.data, found.starts, found.ends)
    windows, offsets = shingles(hashes, found.offsets, 3)
    text = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(offsets))
    _, which, times = np.unique(windows + text * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    at = np.arange(len(windows)) + np.repeat(found.offsets[:-1] - offsets[:-1], np.diff(offsets))
    at, repeated = at[times[which] > 1], np.zeros(len(hashes), np.int64)
    for k in range(3):
        repeated[at + k] = 1

    out = {
        "n_words": n,
        "word_chars": per_byte(~IS_SPACE[chunk.data] & ((chunk.data & 0xC0) != 0x80)),
        "n_symbols": per_byte(IS_SYMBOL[chunk.data]),
        "n_dup_lines": np.diff(line_offsets) - np.diff(once),
        "n_repeat_words": per_text(repeated, found.offsets),
    }
    some, chars = np.maximum(n, 1), np.maximum(out["word_chars"], 1)
    return out | {
        "log_words": np.log1p(n),
        "word_length": out["word_chars"] / some,
        "symbols": out["n_symbols"] / some,
        "repeated_lines": out["n_dup_lines"] / np.maximum(np.diff(line_offsets), 1),
        "repeated_words": out["n_repeat_words"] / some,
        "capitals": per_byte(IS_UPPER[chunk.data]) / chars,
        "digits": per_byte(IS_DIGIT[chunk.data]) / chars,
        "marks": per_byte(IS_MARK[chunk.data]) / some,
        "distinct_words": np.diff(distinct(hashes, found.offsets)[1]) / some,
    }


class Trees(NamedTuple):
    """All trees of a model in flat arrays. A node sends a row to ``child``,
    or to the one after it if the row's value is above ``cut``; a leaf sends
    rows to itself. ``roots`` are the first nodes."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row (columns as in FEATURES)."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = self.child[node] + (x[rows, self.feature[node]] > self.cut[node])
            total += self.value[node]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, direction: list[int], n_trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 64, least: float = 1.0) -> Trees:
    """Boosted trees for a yes-or-no label by Newton steps on the log loss.

    Where ``direction`` is 1 or -1, the score never falls or never rises with
    that feature: such a split must order its two sides, and all that grows
    below them stays on its side of their middle.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[:-1])) if len(x) else column for column in x.T]
    codes = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    feature, cut, child, value, roots = [], [], [], [], []

    def leaf(v: float) -> int:
        for column, item in ((feature, 0), (cut, np.inf), (child, len(child)), (value, v)):
            column.append(item)
        return len(value) - 1

    def grow(node: int, rows: np.ndarray, left: int, low: float, high: float) -> None:
        g, h = slope[rows], weight[rows]
        best = (1e-6, None)
        for j in range(x.shape[1] if left else 0):
            gs, hs = (np.cumsum(np.bincount(codes[rows, j], w, len(cuts[j]) + 1))[:-1] for w in (g, h))
            rest_g, rest_h = g.sum() - gs, h.sum() - hs
            a = np.clip(gs / (hs + 1), low, high)
            b = np.clip(rest_g / (rest_h + 1), low, high)
            gain = 2 * gs * a - (hs + 1) * a**2 + 2 * rest_g * b - (rest_h + 1) * b**2
            allowed = (hs >= least) & (rest_h >= least) & (direction[j] * (b - a) >= 0)
            gain = np.where(allowed, gain, -np.inf) - (2 * g.sum() * raw[node] - (h.sum() + 1) * raw[node]**2)
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (j, k, a[k], b[k]))
        if best[1] is None:
            return
        j, k, a, b = best[1]
        first, second = leaf(rate * a), leaf(rate * b)
        raw[first], raw[second] = a, b
        feature[node], cut[node], child[node] = j, cuts[j][k], first
        middle, goes_left = (a + b) / 2, codes[rows, j] <= k
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                  -1: ((middle, high), (low, middle))}[direction[j]]
        grow(first, rows[goes_left], left - 1, *bounds[0])
        grow(second, rows[~goes_left], left - 1, *bounds[1])

    score = np.full(len(x), np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    roots.append(leaf(float(score[0]) if len(x) else 0.0))
    for _ in range(n_trees if len(x) else 0):
        p = 1 / (1 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        start = slope.sum() / (weight.sum() + 1)
        roots.append(leaf(rate * start))
        raw = {roots[-1]: start}
        grow(roots[-1], np.arange(len(x)), depth, -np.inf, np.inf)
        tree = Trees(np.array(roots[-1:]), *map(np.array, (feature, cut, child, value)), depth)
        score = score + tree.score(x)
    # A leaf's cut is infinite, so its rows stay where they are.
    return Trees(np.array(roots), *map(np.array, (feature, cut, child, value)), depth)


def described(docs: DataFrame, extra: str, add) -> DataFrame:
    """Per document: its other columns, the COUNTS, and what ``add`` makes of
    the features (``extra`` is its schema)."""
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = statistics(chunk)
                n = len(chunk.offsets) - 1
                added = add(np.column_stack([found[f] for f in FEATURES]), found)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).slice(chunk.row, n) for f in others),
                     *(pa.array(found[c]) for c in COUNTS), *map(pa.array, added.values())],
                    names=[*(f.name for f in others), *COUNTS, *added])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"{c} long" for c in COUNTS]
    return docs.mapInArrow(run, ", ".join([*schema, extra]))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their
    id. ``labels`` has ``doc_id`` and ``quality`` (1 for good). Without labels
    the model accepts everything."""
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = described(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ", ".join(f"{f} double" for f in FEATURES),
                     lambda x, _: dict(zip(FEATURES, np.ascontiguousarray(x.T)))).select("quality", *FEATURES).toArrow()
    x = np.column_stack([rows[f].to_numpy() for f in FEATURES]) if len(rows) else np.empty((0, len(FEATURES)))
    return fit_trees(x, rows["quality"].to_numpy().astype(float), list(FEATURES.values()))


def apply_quality_rules(docs: DataFrame, trees: Trees) -> DataFrame:
    """Per document: ``doc_id``, the COUNTS, ``base_failed`` (too short or
    mostly repeated phrases), ``score`` (the model's log odds of being good)
    and ``kept``.

    A null text counts as one without words, and fails. Equal texts get equal
    results.
    """
    def verdict(x, found):
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
        score = trees.score(x)
        return {"base_failed": failed, "kept": ~failed & (score >= 0), "score": score}

    return described(docs.select("doc_id", "text"), "base_failed boolean, kept boolean, score double", verdict)


def run_quality_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit on the labelled documents and judge all of them."""
    docs = read_table(spark, table_dir, "documents")
    return apply_quality_rules(docs, fit_quality_rules(docs, read_table(spark, table_dir, "labels")))
