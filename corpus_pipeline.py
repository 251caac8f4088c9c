"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, as a table read
from Parquet, and its decisions take effect: rejected documents and near
copies go, secrets are masked, domains are balanced, and the rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spindle.llm import byte_pairs, importance, jaccard_join, mixing, secrets
from spindle.llm.storage import saved
from spindle.sources.readers import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written like those labelled good."""
    return importance.resample(docs, read_table(spark, sf_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_per_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with passwords, keys and linked credentials masked."""
    return secrets.mask_secrets(docs)


def balanced_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of the domains ask for."""
    return mixing.mix(docs, read_table(spark, sf_dir, "labels"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with digests to check them by."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    return byte_pairs.encode_and_decode(docs, byte_pairs.BytePairCodec.from_rank_file(path))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", without_near_copies),
    ("secret scans", without_secrets),
    ("mixing to target weights", balanced_domains),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
