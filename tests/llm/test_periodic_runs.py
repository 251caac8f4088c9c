"""Loops in texts against a search that tries every start and period."""

import hashlib
import random

import numpy as np

from spindle.llm.periodic_runs import periodic_runs, run_report


def brute_force(words):
    """Every maximal run by definition, as (start, length, period)."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q):
                found.setdefault((start, length), q)  # the smallest period comes first
            start = end + 1
    return sorted((s, l, q) for (s, l), q in found.items())


def collapsed(words, runs):
    drop = {i for s, l, q in runs for i in range(s + q, s + l)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def made_up_texts():
    """Random words with loops of random length in them, made up for the test."""
    rng = random.Random(7)
    for i in range(300):
        words, size = [], rng.choice([0, 5, 30, 200])
        while len(words) < size:
            part = [rng.choice("abc" if i % 2 else ["é", "fish", "x" * 40, "B", "b"]) for _ in range(rng.randint(1, 9))]
            words += part * rng.choice([1, 1, 3, 4, 5, 9])
            words += words[-rng.randint(1, 5):]
        yield "".join(rng.choice(["", " ", "\n"]) + w + rng.choice([" ", "\t ", "\r\n"]) for w in words)


def test_runs_equal_brute_force(spark, texts):
    rows = list(enumerate(made_up_texts()))
    got = {r.doc_id: r for r in periodic_runs(texts(rows)).collect()}
    assert len(got) == len(rows)
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, text in rows:
        words = text.split()
        runs = brute_force(words)
        assert [tuple(r) for r in got[i].runs] == runs, (i, words)
        assert got[i].collapsed == collapsed(words, runs)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (got[i].strongest and tuple(got[i].strongest)) == best


def test_odd_texts(spark, texts):
    long = "very long text " * 300_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a a a a a"), (5, "a a a a a a"), (5, "a a a a a a"), (6, long),
            (7, " ".join(map(str, np.arange(200_000))))]
    got = sorted(periodic_runs(texts(rows)).collect(), key=lambda r: r.doc_id)
    assert [[tuple(x) for x in r.runs] for r in got] == [
        [], [], [], [], [(0, 6, 1)], [(0, 6, 1)], [(0, 900_000, 3)], []]
    assert [r.collapsed for r in got[:7]] == ["", "", "", "a a a a a", "a", "a", "very long text"]
    assert got[7].collapsed == rows[7][1]
    assert periodic_runs(texts([]).limit(0)).count() == 0


def test_report(spark, texts):
    report = run_report(periodic_runs(texts([(1, "x " + "a b " * 4), (2, None)]))).orderBy("doc_id").collect()
    assert report[0][1:6] == (1, 1, 8, 2, 4000)
    assert report[1][1:6] == (0, None, None, None, None)
    assert report[0].runs_sha256 == hashlib.sha256(b"1,8,2\n").hexdigest()
    assert report[0].collapsed_sha256 == hashlib.sha256(b"x a b").hexdigest()
    assert report[1].runs_sha256 == report[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
