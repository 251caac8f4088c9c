"""The conversation trie against one built node by node from whole texts."""

import hashlib
import random

import pytest

from spindle.llm.prefix_trie import prefix_trie, trie_report

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """{depth and smallest member: the other columns} from {id: [(role, text)]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, spared = 0, (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in children.get(node, []):
            more = below(child)
            leaves, spared = leaves + more[0], spared + more[1]
        return leaves or 1, spared

    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])),
                 *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations(n=700):
    """Turns made up for the test: a third of the conversations are the same,
    many others share their start, and some have no turns."""
    rng = random.Random(3)
    same = [("user", "hello"), ("assistant", "hi"), ("user", "ä𝄞?")] * 4
    for conv in range(n):
        if conv % 3 == 0:
            yield conv * 7, same
        else:
            start = same[:rng.randint(0, 12)] if conv % 3 == 1 else []
            yield conv * 7, start + [(rng.choice(["user", "tool"]), rng.choice(["a", "bb", ""])) for _ in range(rng.randint(0, 5))]


def rows(spark, conversations):
    turns = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    return spark.createDataFrame(turns, COLUMNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("least_burst", [1, 20, 200, 10_000])
def test_trie_equals_brute_force(spark, least_burst):
    conversations = dict(made_up_conversations())
    got = trie_report(prefix_trie(*rows(spark, conversations), least_burst=least_burst)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(conversations)


def test_odd_turns(spark):
    turns = spark.createDataFrame([
        (1, None, "user", None, "x"), (1, 0, None, "b", "x"), (2, -5, "user", "", "x"), (2, 7, "", "b", "x"),
        (3, 0, "user", "b", "x"), (3, 0, "user", "b", "x"), (4, 1, "user", "long " * 500_000, "x")], COLUMNS)
    got = {tuple(r) for r in trie_report(prefix_trie(turns)).collect()}
    assert got == brute_force({1: [("user", ""), ("", "b")], 2: [("user", ""), ("", "b")], 3: [("user", "b")] * 2,
                               4: [("user", "long " * 500_000)]})
    # Turns with equal numbers keep an order of their own, however they are stored.
    tied = [(c, 0, "user", x, "x") for c, order in ((1, "abc"), (2, "cab")) for x in order]
    assert trie_report(prefix_trie(spark.createDataFrame(tied, COLUMNS))).count() == 4


def test_no_turns(spark):
    turns = spark.createDataFrame([], COLUMNS)
    assert trie_report(prefix_trie(turns)).count() == 0
    some = spark.createDataFrame([(5,), (3,), (3,)], "conv_id long")
    assert {tuple(r) for r in trie_report(prefix_trie(turns, some)).collect()} == brute_force({3: [], 5: []})
