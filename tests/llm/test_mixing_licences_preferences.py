import random
import warnings

import numpy as np
import pytest

from spindle.llm.licences import NOTICES, known_licences, scan_licences
from spindle.llm.mixing import DOMAINS, fit_mix, fit_rates, mix, rate
from spindle.llm.preferences import format_preferences


def labelled_corpus(spark, texts, n=400):
    """Invented texts of three kinds, and labels for half of them."""
    pick, rows, labels = random.Random(1), [], []
    for i in range(n):
        found = pick.choices([f"w{k}" for k in range(200)], k=pick.randint(5, 120))
        kind = i % 4  # two in four are clean
        found += {2: ["badword"] * 2, 3: ["#junk#"] * 30}.get(kind, [])
        rows.append((i, " ".join(found)))
        if i < n // 2:
            labels.append((i, int(kind != 3), int(kind == 2)))
    return texts(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_expected_tokens_match_targets(spark, texts):
    docs, labels = labelled_corpus(spark, texts)
    weights = {"clean": 0.8, "toxic": 0.05, "poor": 0.15}
    _, known, steps = fit_mix(docs, labels, weights)
    rows = known.withColumn("_rate", rate(steps)).collect()
    p, tokens, rates = (np.array([r[c] for r in rows]) for c in ("_p", "_tokens", "_rate"))
    totals = (tokens * rates) @ p
    assert (rates >= 0).all()
    assert np.allclose(totals / totals.sum(), [weights[d] for d in DOMAINS], atol=3e-3)
    held_out = {r.doc_id: int(np.argmax(r._p)) for r in rows if r.doc_id >= 200}
    assert np.mean([held_out[i] == {2: 1, 3: 2}.get(i % 4, 0) for i in held_out]) > 0.9


def test_unsure_clean_text_and_missed_targets(spark):
    # Clean texts that each look a little toxic, as many as are surely toxic.
    rows = [(10, [1 - 0.001 * (i % 9), 0.001 * (i % 9), 0.0]) for i in range(900)] + [(10, [0.0, 1.0, 0.0])] * 100
    docs = spark.createDataFrame(rows, "_tokens int, _p array<double>")
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        steps = fit_rates(docs, [0.97, 0.03, 0.0])
    totals = np.array([sum(t * r * p[k] for t, p, r in docs.select("_tokens", "_p", rate(steps)).collect()) for k in range(3)])
    assert np.allclose(totals / totals.sum(), [0.97, 0.03, 0], atol=2e-3)
    assert docs.where(rate(steps) > 0.9).count() == 900
    with pytest.warns(UserWarning, match="misses its targets"):
        fit_rates(docs, [0.97, 0.03, 0.0], rounds=0)


def test_mix_repeats_and_drops_whole_rows(spark, texts):
    docs, labels = labelled_corpus(spark, texts)
    out = mix(docs, labels, {"clean": 0.98, "toxic": 0.01, "poor": 0.01})
    assert out.columns == docs.columns
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert np.mean([i % 4 < 2 for i in ids]) > 0.9 and sum(i % 4 < 2 for i in set(ids)) > 180


def test_clean_text_stays_when_other_text_is_scarce(spark, texts):
    docs, labels = labelled_corpus(spark, texts)
    clean = docs.where("doc_id % 4 < 2")
    for left in (docs.where("doc_id % 4 < 2 or doc_id in (2, 3)"), clean):
        ids = {r.doc_id for r in mix(left, labels).select("doc_id").collect()}
        assert sum(i % 4 < 2 for i in ids) >= 198
    assert mix(docs, labels.limit(0)).count() == docs.count()


def test_mix_without_labels_words_or_rows(spark, texts):
    _, labels = labelled_corpus(spark, texts)
    odd = texts([(1, None), (1, None), (2, ""), (None, "some words")])
    assert mix(odd, labels.limit(0)).count() <= 4
    assert mix(odd, labels).count() <= 4
    assert mix(texts([]), labels).count() == 0


def test_notices_are_found_anywhere_and_only_there(texts):
    pick = random.Random(2)
    filler = lambda n: " ".join(pick.choices(["the", "License", "under", "version", "x", "y", "GNU"], k=n))
    rows, expected = [], set()
    for i in range(300):
        name = pick.choice(list(NOTICES))
        before = pick.randint(0, 40)
        rows.append((i, filler(before) + ("\n" if before else "") + NOTICES[name].upper() + " " + filler(pick.randint(0, 40))))
        expected.add((i, name, before))
    rows += [(1000, None), (1001, ""), (1002, "MIT License"), (1003, filler(5000)), (0, rows[0][1])]
    got = scan_licences(texts(rows)).where("containment = 1").collect()
    assert {(r.doc_id, r.licence, r.first_word) for r in got} == expected
    assert sum(r.doc_id == 0 for r in got) == 2
    assert scan_licences(texts([])).count() == 0


def test_notice_with_a_changed_end_is_still_found(texts):
    long = " ".join(f"term{i}" for i in range(60))
    rows = [(1, "intro " + long.replace("term58", "other")), (2, " ".join(long.split()[:30]))]
    got = scan_licences(texts(rows), {"own": long}).collect()
    assert {r.doc_id for r in got} == {1} and 0.9 < max(r.containment for r in got) < 1


def test_licence_texts_and_headers_are_found_in_comments(texts):
    known = known_licences()
    rows = [(i, "int x;\n" + "\n".join(f" * {line}" for line in text.split("\n"))) for i, (_, text) in enumerate(known)]
    rows.append((len(known), "Released under the MIT License, see below"))
    found = {(r.doc_id, r.licence) for r in scan_licences(texts(rows)).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(known)} | {(len(known), "MIT")}


# The chat turns below are made up for the test.
def test_common_turns_are_the_prompt(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", "more?")]
    pairs = {
        1: (chat + [("assistant", "yés")], chat + [("assistant", "no"), ("user", "why")]),
        2: (chat, chat),
        3: (chat, chat + [("assistant", None)]),
        4: ([("user", "a")], [("user", "b")]),
        5: (chat, []),
    }
    rows = [(pair, side, n, role, text, "x") for pair, sides in pairs.items() for side, turns in zip(("chosen", "rejected"), sides)
            for n, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, "chosen", 0, "user", "x", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string, prompt string")
    got = {r.pair_id: r for r in format_preferences(turns).collect()}
    assert set(got) == {1, 3, 4}
    write = lambda turns: "".join(f"<|{r}|>\n{t or ''}\n<|end|>\n" for r, t in turns)
    assert got[1].prompt == got[3].prompt == write(chat) and got[4].prompt == ""
    assert got[1].rejected == write([("assistant", "no"), ("user", "why")]) and got[3].chosen == ""
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_mask] == ["yés\n<|end|>\n"]
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_mask] == ["no\n<|end|>\n"]
    assert format_preferences(turns.limit(0)).count() == 0
