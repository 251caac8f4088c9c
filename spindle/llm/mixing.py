"""Mix a corpus to target weights of its domains.

No document belongs to one domain for sure: a classifier fitted on a table of
labels gives each the probabilities of all. Each document gets a rate, how
often it is used, such that the expected tokens of every domain match their
targets. The clean text is used whole and sets the size of the mix; a domain
that holds less than its target is used whole too, so that scarce toxic or poor
text costs no clean document and is not repeated to fill its share. The rates
are a nonnegative least-squares solution, found by projected gradient steps
that start from using each document once. A step needs only the domains'
totals and second moments, one row from the whole corpus.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.storage import saved
from spindle.sources.readers import read_table

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 4_000

DOMAINS = ["clean", "toxic", "poor"]

#: Shares of a mix that is nearly free of toxic and poor text.
WEIGHTS = {"clean": 0.97, "toxic": 0.01, "poor": 0.02}

#: The classifier's probabilities are raised to this power. It is a little unsure
#: of every text, and over a whole corpus of clean texts these doubts would
#: add up to more toxic and poor text than there is.
SHARPNESS = 4

NO_WORDS = r"[\x20\x09-\x0D]+"


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` (its place in DOMAINS) from quality labels."""
    return labels.where("doc_id is not null and quality is not null").select(
        "doc_id", F.when(F.col("quality") == 0, 2).when(F.col("toxic") == 1, 1).otherwise(0).cast("double").alias("domain"))


def fit_domains(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """Fit a classifier of words on at most ``sample`` labelled documents,
    chosen by a hash of their id. None without labelled documents."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
                 .join(F.broadcast(chosen), "doc_id").select("_text", "domain"), "labelled-texts")
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        RegexTokenizer(pattern=NO_WORDS, inputCol="_text", outputCol="_words"),
        HashingTF(numFeatures=1 << 15, binary=True, inputCol="_words", outputCol="_found"),
        LogisticRegression(labelCol="domain", featuresCol="_found", probabilityCol="_domains", family="multinomial",
                           standardization=False, regParam=0.002, maxIter=25),
    ]).fit(rows.coalesce(2))


def with_domains(docs: DataFrame, model: PipelineModel | None, n: int) -> DataFrame:
    """``docs`` with ``_tokens``, their words, and ``_p``, the probability of
    each domain. Without a model all are equally likely."""
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    if model is None:
        words = F.size(F.filter(F.split("_text", NO_WORDS), lambda w: w != ""))
        return docs.select("*", words.alias("_tokens"), F.array(*[F.lit(1 / n)] * n).alias("_p")).drop("_text")
    # Domains after the last one in the labelled rows have no probability.
    padded = F.array(*[F.coalesce(F.get("_p", F.lit(i)), F.lit(0.0)) for i in range(n)])
    powers = F.transform("_p", lambda p: F.pow(p, F.lit(SHARPNESS)))
    sharp = F.transform("_p", lambda p: p / F.col("_sum"))
    return (model.transform(docs).withColumn("_tokens", F.size("_words")).withColumn("_p", vector_to_array("_domains"))
            .withColumn("_p", powers).withColumn("_sum", F.reduce("_p", F.lit(0.0), lambda a, b: a + b)).withColumn("_p", sharp).withColumn("_p", padded).drop("_sum")
            .drop("_text", "_words", "_found", "_domains", "rawPrediction", "prediction"))


def rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the given gradient steps."""
    out = F.lit(1.0)
    for step in steps:
        out = F.greatest(F.lit(0.0), out - sum((F.col("_p")[k] * float(g) for k, g in enumerate(step)), F.lit(0.0)))
    return out


def fit_rates(docs: DataFrame, weights: list[float], rounds: int = 50, tolerance: float = 1e-3) -> list[np.ndarray]:
    """Gradient steps to rates whose expected tokens per domain match
    ``weights``, in a mix that uses all of the first domain that has both a
    weight and tokens. A domain with fewer tokens than its share keeps them.

    ``docs`` has ``_tokens`` and ``_p``. The gradient is scaled by the domains'
    second moments over documents whose rate is above 0, as only these can
    give way. That makes a step exact but for documents that reach 0 in it.
    Targets that can't be met, within ``tolerance`` of all tokens, give a
    warning.
    """
    n, target = len(weights), np.array(weights) / sum(weights)
    p = [F.col("_p")[k] for k in range(n)]

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rated = docs.select("_tokens", "_p", rate(steps).alias("_rate"))
        free = F.when(F.col("_rate") > 0, F.col("_tokens")).otherwise(0)
        sums = rated.agg(*[F.sum(F.col("_tokens") * F.col("_rate") * x) for x in p], *[F.sum(free * x * y) for x in p for y in p]).first()
        sums = np.array([x or 0.0 for x in sums])
        return sums[:n], sums[n:].reshape(n, n)

    held, moments = totals([])
    present = np.flatnonzero((target > 0) & (held > 0))
    wanted = np.minimum(held, target * held[present[0]] / target[present[0]]) if len(present) else np.zeros(n)
    steps: list[np.ndarray] = []
    while np.abs(held - wanted).max() > tolerance * max(wanted.sum(), 1):
        if len(steps) == rounds:
            warnings.warn(f"the mix misses its targets after {rounds} rounds: {held.round()} tokens instead of {wanted.round()}")
            break
        steps.append(np.linalg.pinv(moments, rcond=1e-9) @ (held - wanted))
        held, moments = totals(steps)
    return steps


def copies(seed: int = 0) -> Column:
    """A whole number of uses whose mean is ``_rate``, drawn by document id."""
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    return F.floor(F.col("_rate") + uniform).cast("int")


def fit_mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float]) -> tuple[PipelineModel | None, DataFrame, list[np.ndarray]]:
    """The classifier, its saved result per document, and the steps. Without
    labelled documents no domain is known, and each document is used once."""
    model = fit_domains(docs, domain_labels(labels))
    known = saved(with_domains(docs.select("doc_id", "text"), model, len(DOMAINS)).drop("text"), "domains")
    return model, known, [] if model is None else fit_rates(known, [weights[d] for d in DOMAINS])


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them: not at all, once,
    or repeatedly. A text without words has no tokens to balance, and is used
    by the same rule. Rows with equal ids and texts are used alike."""
    model, _, steps = fit_mix(docs, labels, weights or WEIGHTS)
    used = with_domains(docs, model, len(DOMAINS)).withColumn("_rate", rate(steps)).withColumn("_copies", copies())
    return (used.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def run_mix(spark: SparkSession, table_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Per document: tokens, probability of each domain, rate and uses."""
    _, known, steps = fit_mix(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"), weights or WEIGHTS)
    return known.withColumn("_rate", rate(steps)).select(
        "doc_id", F.col("_tokens").cast("long").alias("n_tokens"), *[F.col("_p")[k].alias(f"p_{d}") for k, d in enumerate(DOMAINS)],
        F.col("_rate").alias("rate"), copies().alias("copies"))
