"""Word counts over document texts and comment bodies.

Tokens are exploded inside the scan stage and counted with a partial
aggregation, so frequent words are pre-summed in every task before the
shuffle; the final sort is a range-partitioned total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.text import WHITESPACE_RUN, WORD_SEPARATOR_RUN, explode_tokens
from spindle.session import computed_once, output_dir
from spindle.sources.readers import read_table, spread_input
from spindle.sources.writers import write_text

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("n", T.LongType())])


def word_count(lines: DataFrame, column: str = "text") -> DataFrame:
    """Whitespace tokens, case and punctuation kept: (word, n)."""
    tokens = explode_tokens(lines, column, WHITESPACE_RUN)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_normalized(lines: DataFrame, column: str = "text") -> DataFrame:
    """Lower-cased words split on ASCII punctuation and white space."""
    tokens = explode_tokens(lines, column, WORD_SEPARATOR_RUN, lower=True)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _write_and_reread(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write 'word<TAB>n' lines sorted by word and return them re-read."""
    write_text(counts.orderBy("word"), path, "%s\t%d", ["word", "n"])
    lines = spark.read.text(path)
    # A token never holds white space, so the last tab splits word from n.
    pos = F.length("value") - F.instr(F.reverse("value"), "\t") + 1
    return (lines.select(F.substring("value", F.lit(1), pos - 1).alias("word"),
                         F.substring("value", pos + 1, F.length("value")).cast("long").alias("n"))
                 .orderBy("word"))


def run_word_count(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Count whitespace-separated tokens over all document texts and write
    one 'word<TAB>n' line per word, sorted by word."""
    docs = spread_input(read_table(spark, table_dir, "documents").select("text"))
    return _write_and_reread(spark, word_count(docs), out or output_dir(spark, "word_count"))


def run_word_count_normalized(spark: SparkSession, table_dir: str,
                              out: str | None = None) -> DataFrame:
    """Lower-cased word counts over document texts, written sorted by word."""
    docs = spread_input(read_table(spark, table_dir, "documents").select("text"))
    return _write_and_reread(spark, word_count_normalized(docs),
                             out or output_dir(spark, "word_count_normalized"))


def run_comment_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normalized word counts over every comment body."""
    bodies = spread_input(read_table(spark, table_dir, "comments").select("body"))
    return word_count_normalized(bodies, "body")


_WS = r"[\x09-\x0d\x1c-\x1f\x85\p{Z}]"
_SEP = r"[!-/:-@\[-`{-~\x09-\x0d\x1c-\x1f\x85\p{Z}]"

WORD_COUNT_SQL = rf"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '{_WS}+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word ORDER BY word
"""

WORD_COUNT_NORMALIZED_SQL = rf"""
SELECT lower(word) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '{_SEP}+')) AS word FROM documents)
WHERE word <> ''
GROUP BY 1 ORDER BY 1
"""

COMMENT_WORD_COUNT_SQL = rf"""
SELECT lower(word) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(body, '{_SEP}+')) AS word FROM comments)
WHERE word <> ''
GROUP BY 1
"""


def forum_keywords(comments: DataFrame, top: int = 10) -> DataFrame:
    """(subreddit, rank, word, n, forums, score): the words that set a forum's
    comments apart: used often there, and in few of the other forums.

    ``score`` is the number of uses times the logarithm of all forums over
    those using the word. Deleted and removed comments don't count.
    """
    said = comments.where("subreddit is not null and body not in ('[deleted]', '[removed]')")
    words = said.select("subreddit", F.explode(F.split("body", WORD_SEPARATOR_RUN)).alias("word")).where("word != ''")
    uses = computed_once(words.groupBy("subreddit", F.lower("word").alias("word")).agg(F.count("*").alias("n")))
    all_forums = uses.select("subreddit").distinct().count()
    spread = uses.groupBy("word").agg(F.count("*").alias("forums")).where(F.col("forums") < all_forums)
    scored = uses.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(all_forums) / F.col("forums")))
    order = Window.partitionBy("subreddit").orderBy(F.desc(F.round("score", 6)), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("subreddit", "rank", "word", "n", "forums", "score"))


def run_forum_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    return forum_keywords(read_table(spark, table_dir, "comments").select("subreddit", "body"))


FORUM_KEYWORDS_SQL = rf"""
WITH w AS (SELECT subreddit, unnest(regexp_split_to_array(body, '{_SEP}+')) AS word FROM comments
           WHERE subreddit IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')),
u AS (SELECT subreddit, lower(word) AS word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1, 2),
f AS (SELECT word, count(*) AS forums FROM u GROUP BY 1),
s AS (SELECT *, n * ln((SELECT count(DISTINCT subreddit) FROM u) / forums) AS score FROM u JOIN f USING (word)
      WHERE forums < (SELECT count(DISTINCT subreddit) FROM u))
SELECT subreddit, (row_number() OVER (PARTITION BY subreddit ORDER BY round(score, 6) DESC, word))::INTEGER AS rank, word, n, forums, score
FROM s QUALIFY rank <= 10
"""
