import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.llm.importance import fit_importance, kth_largest, resample
from spindle.llm.quality_rules import FEATURES, apply_quality_rules, fit_quality_rules, fit_trees


def counted(text):
    """Word, symbol, line and phrase counts by plain loops."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def corpus(n=600, seed=4):
    """Invented documents: half plain prose, half shouting and symbols."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        found = pick.choices(vocabulary, k=pick.randint(60, 300))
        rows.append((i, " ".join(found) + "." if i % 2 else " ".join(w.upper() + pick.choice(["!!", "###", "$$$"]) for w in found)))
    return rows


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(300)] + [(None, 1, 0), (9999, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_statistics_equal_plain_loops(texts, labels):
    pick = random.Random(6)
    bits = ["a", "b", "Ab", "é", "😀", "#", "|x|", "<", " ", " ", "  ", "\n", "\n", "\r\n", "\t", " "]
    rows = [None, "", "\n\n", "x", "a b c\na b c", "word " * 30_000, *("".join(pick.choices(bits, k=pick.randint(1, 80))) for _ in range(400))]
    rows = list(enumerate(rows)) + [(3, "x"), (None, "a b")]
    docs = texts(rows)
    got = apply_quality_rules(docs, fit_quality_rules(docs, labels)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted(
        (str(i), *counted(t)) for i, t in rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_rules_judge_unseen_documents(texts, labels):
    docs = texts(corpus())
    got = {r.doc_id: r.kept for r in apply_quality_rules(docs, fit_quality_rules(docs, labels)).collect()}
    assert np.mean([got[i] == bool(i % 2) for i in range(300, 600)]) > 0.98


def test_trees_keep_their_direction():
    pick = np.random.default_rng(1)
    x = pick.random((3000, 3))
    y = (x[:, 0] + np.sin(6 * x[:, 1]) + 0.3 * np.sin(20 * x[:, 2]) + 0.2 * pick.normal(size=3000) > 0.5).astype(float)
    trees = fit_trees(x, y, [1, 0, -1])
    assert ((trees.score(x) > 0) == y).mean() > 0.7
    grid = np.repeat(pick.random((200, 1, 3)), 50, axis=1)
    for feature, sign in ((0, 1), (2, -1)):
        line = grid.copy()
        line[:, :, feature] = np.linspace(0, 1, 50)
        score = trees.score(line.reshape(-1, 3)).reshape(200, 50)
        assert (sign * np.diff(score, axis=1) >= -1e-12).all()


def test_no_labels_or_documents(spark, texts, labels):
    docs = texts(corpus(10))
    assert apply_quality_rules(docs, fit_quality_rules(docs, labels.limit(0))).where("kept").count() == 10
    assert apply_quality_rules(texts([]), fit_quality_rules(texts([]), labels)).count() == 0
    assert resample(docs, labels.limit(0)).count() == 10
    assert resample(texts([]), labels).count() == 0
    assert list(FEATURES)


def test_resampling_takes_documents_like_the_good_ones(texts, labels):
    rows = corpus() + [(3, corpus()[3][1])]
    docs = texts(rows)
    kept = resample(docs, labels)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.select("doc_id").collect())
    assert ids[3] == 2
    assert np.mean([ids[i] > 0 for i in range(1, 600, 2)]) > 0.97
    assert np.mean([ids[i] > 0 for i in range(0, 600, 2)]) < 0.03


def test_toxic_words_in_normal_prose_are_rejected(spark, texts):
    # Made up for the test: every third text has three invented insults.
    pick = random.Random(8)
    rows = []
    for i, text in corpus(3000):
        if i % 2:
            found = text.split()
            for _ in range(3 if i % 3 == 0 else 0):
                found.insert(pick.randrange(len(found)), pick.choice(["zounderhead", "zumbler", "zitwit"]))
            rows.append((i, " ".join(found)))
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in rows if i < 2000], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample(texts(rows), labels).select("doc_id").collect()}
    assert np.mean([i in kept for i, _ in rows if i >= 2000 and i % 3 == 0]) < 0.05
    assert np.mean([i in kept for i, _ in rows if i % 3]) > 0.97


def test_sample_size_is_exact(spark, texts, labels):
    model, weighed = fit_importance(texts(corpus()), labels)
    values = sorted((r[0] for r in weighed.select("_key").collect()), reverse=True)
    for k in (1, 2, 300, 600, 900):
        assert kth_largest(weighed, "_key", k, few=20) == values[min(k, 600) - 1]
    assert kth_largest(spark.range(50).select(F.lit(1.5).alias("v")), "v", 20, few=5) == 1.5
