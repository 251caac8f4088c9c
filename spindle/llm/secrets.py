"""Secrets in texts: passwords and keys that show by themselves, and the
scattered parts of credentials.

Assigned passwords or tokens, cloud access ids and long hexadecimal strings
are always reported. Other strings are weak candidates: an account name, a
service address or a long mixed string means little alone. They are reported
only when a complementary part stands close by: a name or an address next to
a secret, or a mixed string next to a name, an access id or an address.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.storage import saved
from spindle.sources.readers import read_table

#: Code points within which parts belong together.
SCOPE = 200

IDENTIFIER, SECRET, ADDRESS = "identifier", "secret", "address"


class Kind(NamedTuple):
    """A pattern whose last group is the value, with its least length."""

    name: str
    role: str
    weak: bool
    pattern: str
    least: int


#: In the order in which spans with the same start are listed. Assignments are
#: found in either case by Unicode's rules, where long s and the kelvin sign are
#: forms of s and k.
KINDS = [
    Kind("assign", SECRET, False,
         r"""(?iu)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Kind("access", IDENTIFIER, False, r"(AKIA[A-Z0-9]+)", 20),
    Kind("hex", SECRET, False, r"([0-9a-f]{24,})", 24),
    Kind("account", IDENTIFIER, True,
         r"""(?i:user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 3),
    Kind("address", ADDRESS, True, r"""((?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+)""", 10),
    Kind("mixed", SECRET, True, r"((?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2})", 32),
]


def row_key() -> Column:
    """Tells rows apart by id and text; equal rows share their findings."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def parts(docs: DataFrame) -> DataFrame:
    """Every match of every kind, weak or not: key, kind (its place in KINDS),
    start and end in code points, the end exclusive."""
    def matches(kind: int) -> Column:
        pattern = F.lit(KINDS[kind].pattern)
        found = F.arrays_zip(
            F.transform(F.split("text", KINDS[kind].pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(1)), F.length).alias("value"))
        return F.struct(F.lit(kind).alias("kind"), F.when(F.col("text").rlike(KINDS[kind].pattern), found).alias("found"))

    # The text between matches, and the matches before it, give each start.
    before = Window.partitionBy("key", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    least = F.array(*[F.lit(k.least) for k in KINDS])
    return (docs.select(row_key().alias("key"), F.inline(F.array(*map(matches, range(len(KINDS))))))
            .where("found is not null").dropDuplicates(["key", "kind"])
            .select("key", "kind", F.posexplode("found").alias("at", "m")).where("m.size is not null")
            .withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(before))
            .where(F.col("m.value") >= least[F.col("kind")])
            .select("key", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end"))


def linked(found: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have a complementary part within ``scope`` and
    overlap no part that is reported anyway."""
    def is_in(column: str, chosen) -> Column:
        return F.col(column).isin([i for i, k in enumerate(KINDS) if chosen(k)])

    # Texts are cut into intervals of one scope; a part meets those that
    # start in its own interval or a neighbouring one, or that run into it.
    def intervals(margin: int) -> Column:
        return F.explode(F.sequence(F.floor((F.col("start") - margin) / scope), F.floor((F.col("end") - 1 + margin) / scope)))

    weak = found.where(is_in("kind", lambda k: k.weak)).withColumn("interval", intervals(scope))
    others = found.select("key", F.col("kind").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"),
                          F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor((F.col("end") - 1) / scope))).alias("interval"))
    apart = F.greatest(F.col("from") - F.col("end"), F.col("start") - F.col("to"))
    complementary = F.when(is_in("kind", lambda k: k.role == SECRET), is_in("other", lambda k: k.role != SECRET)).otherwise(
        is_in("other", lambda k: k.role == SECRET))
    return (weak.join(others, ["key", "interval"]).where(apart <= scope)
            .groupBy("key", "kind", "start", "end")
            .agg(F.bool_or(complementary & (apart >= 0)).alias("joined"),
                 F.bool_or((apart < 0) & is_in("other", lambda k: not k.weak)).alias("known"))
            .where("joined and not known").select("key", "kind", "start", "end"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Reported spans per row of ``docs``: ``key``, ``doc_id`` and ``spans``,
    an array of (start, kind, end) in order, empty where there is none.

    A null text counts as empty. Matches of one kind don't overlap; those of
    different kinds can. Equal rows give equal rows.
    """
    found = saved(parts(docs), "secret-parts")  # used three times, found once
    strong = found.where(F.col("kind").isin([i for i, k in enumerate(KINDS) if not k.weak]))
    spans = (strong.unionByName(linked(found, scope)).groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    return (docs.select(row_key().alias("key"), "doc_id").join(spans, "key", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def mask_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``docs`` with every reported span overwritten by as many asterisks; all
    rows, columns and text lengths stay."""
    spans = find_secrets(docs, scope).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    masked = F.reduce("_spans", F.col("text"), lambda text, s: F.overlay(
        text, F.repeat(F.lit("*"), (s["end"] - s["start"]).cast("int")), (s["start"] + 1).cast("int")))
    return (docs.withColumn("_key", row_key())
            .join(spans.withColumnsRenamed({"key": "_key", "spans": "_spans"}), "_key", "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked))
            .select(docs.columns))


def run_secret_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets of all documents: how many of each kind that shows by itself, a
    digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, table_dir, "documents"))
    base = [(i, k) for i, k in enumerate(KINDS) if not k.weak]
    counts = [F.size(F.filter("spans", lambda s, i=i: s["kind"] == i)).cast("long").alias(f"n_{k.name}") for i, k in base]
    shown = F.filter("spans", lambda s: reduce(lambda a, b: a | b, [s["kind"] == i for i, _ in base]))
    return found.select("doc_id", *counts, F.sha2(listed(shown), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
