"""Quality classifier by importance resampling.

Two generative models of hashed word n-grams, one of good documents and one of
all text, give each document a log weight: how much likelier the first is to
have written it. Adding Gumbel noise and taking the top k samples k documents
in proportion to their weights.

Toxic text is otherwise normal prose, so a few telling words hardly move that
weight. A second log ratio, of clean against toxic documents, counts only words
that are surely more common in toxic ones, and has a threshold of its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.storage import saved
from spindle.llm.text_arrays import LOWER_CODES, chunks, mix, per_text, shingles, span_hashes, words
from spindle.sources.readers import read_table

BUCKETS = 10_000

#: Buckets of single words for the second ratio: many, so that a telling word
#: rarely shares one with a common word.
WORD_BUCKETS = 1 << 18

#: Standard deviations by which a toxic word exceeds its expected documents.
SURE = 4

#: Good documents that the models are fitted on, at most, and toxic ones.
SAMPLE = 20_000

#: Share of the good documents that each of the two thresholds allows for.
RECALL = 0.999


class Ngrams(NamedTuple):
    """Hashed words and word pairs of a chunk, with their offsets per text."""

    ones: np.ndarray
    ones_at: np.ndarray
    twos: np.ndarray
    twos_at: np.ndarray
    words: np.ndarray

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often the chosen texts have each bucket."""
        return sum(np.bincount(buckets[np.repeat(chosen, np.diff(at))], minlength=BUCKETS)
                   for buckets, at in ((self.ones, self.ones_at), (self.twos, self.twos_at)))


def ngrams(chunk) -> Ngrams:
    found = words(chunk)
    hashes = span_hashes(chunk.data, found.starts, found.ends, LOWER_CODES)
    pairs, at = shingles(hashes, found.offsets, 2)
    spread = mix(hashes)
    return Ngrams((spread % np.uint64(BUCKETS)).astype(np.int64), found.offsets,
                  (pairs % np.uint64(BUCKETS)).astype(np.int64), at, (spread % np.uint64(WORD_BUCKETS)).astype(np.int64))


def words_of(found: Ngrams, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and word bucket of the chosen words, once for each text."""
    text = np.repeat(np.arange(len(found.ones_at) - 1), np.diff(found.ones_at))
    return np.divmod(np.unique(text[chosen] * WORD_BUCKETS + found.words[chosen]), WORD_BUCKETS)


class ImportanceModel(NamedTuple):
    """Log weight of each bucket and of each toxic word, and the least key and
    least second ratio of a sampled document."""

    weights: np.ndarray
    toxic_words: np.ndarray
    threshold: float
    least_clean: float

    def samples(self) -> Column:
        return (F.col("_key") >= self.threshold) & (F.col("_clean") >= self.least_clean)


def fit_toxic_words(docs: DataFrame, fitted: DataFrame) -> np.ndarray:
    """Log ratio of clean to toxic documents with a word of each bucket, or 0
    if the word isn't surely more common in toxic ones. ``fitted`` has
    ``doc_id`` and ``toxic``."""
    def count(batches):
        # The last place counts the documents.
        counts = np.zeros((2, WORD_BUCKETS + 1), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found, n = ngrams(chunk), len(chunk.offsets) - 1
                toxic = batch.column("toxic").slice(chunk.row, n).to_numpy(zero_copy_only=False)
                text, word = words_of(found, np.ones(len(found.words), bool))
                for kind in (0, 1):
                    counts[kind] += np.bincount(word[toxic[text] == kind], minlength=WORD_BUCKETS + 1)
                    counts[kind, -1] += (toxic == kind).sum()
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, counts[:, held])], names=["word", "clean", "toxic"])

    totals = (docs.select("doc_id", "text").join(F.broadcast(fitted), "doc_id").select("text", "toxic")
              .mapInArrow(count, "word long, clean long, toxic long")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    clean, toxic = np.zeros((2, WORD_BUCKETS + 1))
    clean[totals["word"].to_numpy()], toxic[totals["word"].to_numpy()] = totals["clean"].to_numpy(), totals["toxic"].to_numpy()
    expected = (clean + toxic) * toxic[-1] / max(clean[-1] + toxic[-1], 1)
    ratio = np.log((clean + 0.5) / (clean[-1] + 1)) - np.log((toxic + 0.5) / (toxic[-1] + 1))
    return np.where(toxic - expected > SURE * np.sqrt(expected + 1), ratio, 0.0)[:-1]


def weigh(docs: DataFrame, weights: np.ndarray, toxic_words: np.ndarray, seed: int = 0) -> DataFrame:
    """``docs`` with ``_weight``, the log weight, ``_key``, the same plus
    Gumbel noise drawn by document id, and ``_clean``, the second log ratio. A
    null text weighs 0."""
    schema = docs.withColumn("_noise", F.lit(0.0)).schema

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                n = len(chunk.offsets) - 1
                found = ngrams(chunk)
                weight = (per_text(weights[found.ones], found.ones_at) + per_text(weights[found.twos], found.twos_at))
                text, word = words_of(found, toxic_words[found.words] != 0)
                clean = np.bincount(text, toxic_words[word], minlength=n).astype(float)
                rows = batch.slice(chunk.row, n)
                noise = rows.column("_noise").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(weight), pa.array(weight + noise), pa.array(clean)],
                    names=[*rows.schema.names[:-1], "_weight", "_key", "_clean"])

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields[:-1])
    return (docs.withColumn("_noise", -F.log(-F.log(uniform)))
            .mapInArrow(run, f"{fields}, _weight double, _key double, _clean double"))


def kth_largest(df: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value of a column without nulls, by histograms that
    close in on it; at most ``few`` values reach the driver."""
    low, high, n = df.agg(F.min(column), F.max(column), F.count("*")).first()
    if k < 1 or not n:
        return float("inf")
    k = min(k, n)
    while low < high and n > few:
        step = (high - low) / 1000
        slot = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        inside = df.where(F.col(column).between(low, high))
        for row in sorted(inside.groupBy(slot.alias("slot")).agg(
                F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True):
            if k <= row.n:
                low, high, n = row.low, row.high, row.n
                break
            k -= row.n
    if low == high:
        return low
    return sorted((r[0] for r in df.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)[k - 1]


def fit_importance(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   recall: float = RECALL) -> tuple[ImportanceModel, DataFrame]:
    """Fit the models and find the sample's size and thresholds. Also returns
    the saved weights: ``doc_id``, ``_weight``, ``_key``, ``_clean``.

    The target model takes at most ``sample`` labelled documents (``quality``
    1 and not ``toxic``), chosen by a hash of their id; the raw model takes
    every document. A fifth of the labelled ones is held out: the sample's
    size is the number of documents that weigh as much as all but
    ``1 - recall`` of those. Documents whose second ratio is lower than that of
    all but ``1 - recall`` of them are toxic and never sampled. Without labels
    every document weighs 0 and is kept.
    """
    def chosen(condition: str) -> DataFrame:
        return (labels.where("doc_id is not null").where(condition).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                .withColumn("good", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) > 0))

    good = F.broadcast(saved(chosen("quality = 1 and coalesce(toxic, 0) = 0"), "good-documents"))
    toxic = chosen("toxic = 1").where("good").select("doc_id", F.lit(True).alias("toxic"))
    toxic_words = fit_toxic_words(docs, good.where("good").select("doc_id", F.lit(False).alias("toxic")).unionByName(toxic))

    def count(batches):
        target, raw = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found, n = ngrams(chunk), len(chunk.offsets) - 1
                target += found.counts(batch.column("good").slice(chunk.row, n).to_numpy(zero_copy_only=False))
                raw += found.counts(np.ones(n, bool))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(target), pa.array(raw)],
                                         names=["bucket", "target", "raw"])

    totals = (docs.select("doc_id", "text").join(good, "doc_id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(count, "bucket long, target long, raw long")
              .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).orderBy("bucket").toArrow())
    weights = np.zeros(BUCKETS)
    if len(totals) and sum(totals["target"].to_pylist()):
        target, raw = (totals[c].to_numpy() + 1.0 for c in ("target", "raw"))
        weights = np.log(target / target.sum()) - np.log(raw / raw.sum())

    weighed = saved(weigh(docs.select("doc_id", "text"), weights, toxic_words).drop("text"), "importance")
    known = weighed.join(good, "doc_id").where("not good").select("_weight", "_clean").toArrow()
    least, least_clean = (float(np.quantile(known[c].to_numpy(), 1 - recall)) if len(known) else -np.inf for c in ("_weight", "_clean"))
    clean = weighed.where(F.col("_clean") >= least_clean)
    k = clean.where(F.col("_weight") >= least).count()
    return ImportanceModel(weights, toxic_words, kth_largest(clean, "_key", k), least_clean), weighed


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are sampled, with their columns."""
    model, _ = fit_importance(docs, labels)
    return weigh(docs, model.weights, model.toxic_words).where(model.samples()).select(docs.columns)


def run_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its log weight, its key, its log ratio of clean to toxic
    text, and whether it is sampled."""
    model, weighed = fit_importance(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))
    return weighed.select("doc_id", F.col("_weight").alias("log_weight"), F.col("_key").alias("key"),
                          F.col("_clean").alias("log_clean"), model.samples().alias("kept"))
