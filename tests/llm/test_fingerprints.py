"""Fingerprints: entropies by definition, and likeness of texts whose common
share is known."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from spindle.llm.fingerprints import CLASSES, WINDOW, entropy_classes, likeness, rarity, with_fingerprints, with_likeness
from spindle.llm.text_arrays import chunks

FINGERPRINTS = {"text": "one", "other": "two"}


def prose(seed, n=600):
    """Words made up for the test, of no language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(n))


def test_entropy_classes_equal_their_definition():
    chunk = next(chunks(pa.array(["", "short", prose(1, 90), "é" * 70, "-" * 64, None, prose(2, 40)])))
    found = entropy_classes(chunk)
    assert len(found) == len(chunk.data)
    for low, high in zip(chunk.offsets, chunk.offsets[1:]):
        for at in range(low, high):
            if at + WINDOW > high:
                assert found[at] == -1
                continue
            counts = Counter(chunk.data[at:at + WINDOW].tolist()).values()
            entropy = math.log2(WINDOW) - sum(c * math.log2(c) for c in counts) / WINDOW
            assert abs(found[at] - entropy / math.log2(WINDOW) * CLASSES) <= 1.01


def table(spark, rows):
    return spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(rows)], "doc_id long, text string, other string, one_more string")


def compared(spark, rows):
    df = table(spark, rows)
    found = with_likeness(with_fingerprints(df, rarity(df), FINGERPRINTS), {"near": ("one", "two")})
    return sorted(found.collect(), key=lambda r: r.doc_id)


def test_likeness_follows_the_common_share(spark):
    text = [prose(i) for i in range(40)]
    half = [(a, a[:len(a) // 2] + b[len(b) // 2:]) for a, b in zip(text, text[1:])]
    tenth = [(a, a[:len(a) * 9 // 10] + b[len(b) * 9 // 10:]) for a, b in zip(text, text[1:])]
    near = [np.mean([r.near for r in compared(spark, rows)]) for rows in (list(zip(text, text[1:])), half, tenth, list(zip(text, text)))]
    assert near[0] < 0.05 and 0.35 < near[1] < 0.65 and 0.8 < near[2] < 1 and near[3] == 1


def test_odd_texts(spark):
    long = prose(3, 400_000)
    rows = [(None, ""), ("", "a"), ("a", "a"), ("a", "b"), ("-" * 500, "-" * 500), (long, long[1000:]), (long[:5000], long), (prose(4), prose(4))]
    got = compared(spark, rows)
    assert [r.near for r in got[:5]] == [1, 0, 1, 0, 1] and got[0].one == "" != got[1].two
    assert got[5].near > 0.9 and got[6].near > 0.9 and got[7].one == got[7].two
    assert [r.one_more for r in got] == ["x"] * len(rows)
    assert compared(spark, rows) == got
    none = table(spark, rows).limit(0)
    assert with_fingerprints(none, rarity(none), FINGERPRINTS).count() == 0


def test_likeness_has_no_side():
    rng = np.random.default_rng(5)
    for n, m in ((1, 1), (2, 5), (3, 3)):
        a, b = (np.packbits(rng.random((k, 2048)) < 0.3).tobytes() for k in (n, m))
        assert abs(likeness(a, b) - likeness(b, a)) < 1e-12
