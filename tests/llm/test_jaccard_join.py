import random
import re

from spindle.llm.components import components
from spindle.llm.jaccard_join import jaccard_components, one_per_group


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    names = {}
    for g, (doc_id, _) in zip(group, rows):
        names[g] = min(names.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), names[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def changed(pick, text, n):
    found = text.split()
    for _ in range(n):
        found[pick.randrange(len(found))] = str(pick.random())
    return " ".join(found)


def test_groups_equal_brute_force(texts):
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    write = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage = write(70)
    bases = [write(pick.randint(20, 200)) for _ in range(12)]
    rows = [None, "", " \n", "Two words", "two WORDS", "É é", "é é", "same " * 300, "same " * 50, passage]
    rows += [changed(pick, pick.choice(bases), pick.randint(0, 6)) for _ in range(150)]
    rows += [passage + " " + write(pick.choice([1, 2, 3, 15, 40, 200])) for _ in range(60)]
    drift = bases[0]
    for _ in range(25):  # a chain whose ends are not similar
        drift = changed(pick, drift, 2)
        rows.append(drift)
    rows = list(zip(pick.sample(range(10_000), len(rows)), rows))
    assert sorted(map(tuple, jaccard_components(texts(rows)).collect())) == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(texts):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    got = sorted(map(tuple, jaccard_components(texts(rows)).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 0, None)], key=str)
    assert jaccard_components(texts([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100)}


def test_equal_ids_with_other_texts_are_no_copies(texts):
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(2, a), (5, a), (5, b), (7, b), (7, b), (9, None), (9, None), (None, a)]
    kept = one_per_group(texts(rows))
    assert kept.columns == ["doc_id", "text", "start"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(2, a), (5, b), (9, None), (None, a)], key=str)
