import random
import re

from pyspark.sql import functions as F

from spindle.llm.secrets import find_secrets, listed, mask_secrets

# All credentials here are made up for the test.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def expected(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text or "") if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text or "") if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))


def test_plain_secrets_equal_brute_force(texts):
    pick = random.Random(2)
    bits = ["password", "Token", "API_KEY", "apikey", "secret", "=", ":", " ", "  ", '"', "'", "abc", "abcdef", "x=y=z",
            "AKIA", "AKIA" + "Q7" * 8, "0123456789abcdef", "deadbeef" * 3, "é", "😀", "\n", "G", "-"]
    rows = [None, "", "secret=secret: abcdefgh", "token = abcdef " * 2000, "a" * 30_000, "same token=123456", "same token=123456"]
    rows += ["".join(pick.choices(bits, k=pick.randint(1, 25))) for _ in range(800)]
    rows = list(enumerate(rows)) + [(6, "same token=123456"), (None, "token=abcdef")]
    got = find_secrets(texts(rows)).select("doc_id", listed(F.filter("spans", lambda s: s["kind"] < 3))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, expected(t)) for i, t in rows), key=str)


def test_assignments_match_either_case_of_every_letter(texts):
    rows = ["\u017fecret=abcdef", "TO\u212aEN: abcdef", "ap\u0130key = abcdef", "token=abc\u0131\u017f\u212a.", "token=abcd\u00e9f"]
    got = find_secrets(texts(list(enumerate(rows)))).select("doc_id", listed(F.col("spans"))).collect()
    assert sorted(map(tuple, got)) == [(i, expected(t)) for i, t in enumerate(rows)]
    assert dict(map(tuple, got)) == {0: "assign:0:13", 1: "assign:0:13", 2: "assign:0:15", 3: "assign:0:13", 4: ""}


def test_weak_parts_need_a_complementary_part_nearby(texts):
    mixed = "Qx7" * 12
    far = " word" * 60
    rows = [
        (1, f"see https://db.example.org/x and {mixed}"),
        (2, f"see https://db.example.org/x{far} and {mixed}"),
        (3, "see https://db.example.org/x"),
        (4, "login: anna, password: hunter22"),
        (5, "login: anna, login: otto"),
        (6, f"token={mixed} at https://db.example.org/x"),
    ]
    got = {r.doc_id: r.spans for r in find_secrets(texts(rows)).select("doc_id", listed(F.col("spans")).alias("spans")).collect()}
    assert got == {1: "address:4:28,mixed:33:69", 2: "", 3: "", 4: "account:0:11,assign:13:31", 5: "",
                   6: "assign:0:42,address:46:70"}


def test_masking_keeps_rows_columns_and_lengths(texts):
    rows = [(1, "a token=abcdef b"), (1, "a token=abcdef b"), (2, None), (3, "é AKIA" + "A" * 16 + " é")]
    got = mask_secrets(texts(rows))
    assert got.columns == ["doc_id", "text", "start"]
    assert sorted(((r.doc_id, r.text) for r in got.collect())) == [
        (1, "a " + "*" * 12 + " b"), (1, "a " + "*" * 12 + " b"), (2, None), (3, "é " + "*" * 20 + " é")]


def test_empty_table(texts):
    assert find_secrets(texts([])).count() == 0
