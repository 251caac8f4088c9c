"""Forum-comment jobs: mean score per forum, routed ETL, score relative
to the forum mean, top comments and per-forum summaries.

Forum statistics are partial aggregations (one row per forum per task
before the shuffle), so a forum holding a large share of the comments
costs no more shuffle than a small one. Per-comment results need the
forum mean next to each comment: the means table is small (one row per
forum), so it is broadcast after its size is checked and the comments are
never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.operators.graph import follow_links
from spindle.operators.relational import join_group_max, join_in_slices
from spindle.schemas import COMMENTS
from spindle.session import computed_once, output_dir
from spindle.sources.readers import read_json, read_table
from spindle.sources.writers import write_csv, write_split

ETL_SCHEMA = T.StructType([T.StructField("subreddit", T.StringType()),
                           T.StructField("score", T.LongType()),
                           T.StructField("author", T.StringType()),
                           T.StructField("route", T.StringType())])


def average_score(comments: DataFrame) -> DataFrame:
    """(subreddit, avg_score): mean of non-NULL scores per forum; NULL
    subreddit is a group of its own."""
    return comments.groupBy("subreddit").agg(F.avg(F.col("score").cast("double")).alias("avg_score"))


def run_average_score(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Mean comment score per forum, also written as headerless CSV."""
    path = out or output_dir(spark, "average_score")
    comments = read_table(spark, table_dir, "comments").select("subreddit", "score")
    result = computed_once(average_score(comments))
    write_csv(result, path)
    return result


def comment_etl(comments: DataFrame, contains: str = "e") -> DataFrame:
    """Comments of forums whose name contains ``contains`` (case-sensitive)
    with a non-NULL score, labelled ``positive`` (score > 0) or
    ``negative``."""
    kept = comments.where(F.col("subreddit").contains(contains) & F.col("score").isNotNull())
    return kept.select("subreddit", "score", "author",
                       F.when(F.col("score") > 0, "positive").otherwise("negative").alias("route"))


def run_comment_etl(spark: SparkSession, table_dir: str, out: str | None = None,
                    contains: str = "e") -> DataFrame:
    """Route comments into ``route=positive`` and ``route=negative`` JSON
    folders in one pass over the input, and return what was written."""
    path = out or output_dir(spark, "comment_etl")
    comments = read_table(spark, table_dir, "comments").select("subreddit", "score", "author")
    kept = comments.where(F.col("subreddit").contains(contains) & F.col("score").isNotNull())
    write_split(kept, path, [("positive", F.col("score") > 0), ("negative", F.col("score") <= 0)])
    return read_json(spark, path, ETL_SCHEMA).select("subreddit", "score", "author", "route")


def forum_means(comments: DataFrame) -> DataFrame:
    """(subreddit, mean) for forums whose mean score is positive."""
    return (comments.where(F.col("subreddit").isNotNull())
                    .groupBy("subreddit").agg(F.avg(F.col("score").cast("double")).alias("_mean"))
                    .where(F.col("_mean") > 0))


def relative_score(comments: DataFrame, broadcast: bool = False) -> DataFrame:
    """(relative_score, author) = score / forum mean for forums with a
    positive mean, sorted descending.

    With ``broadcast`` the means are computed once and sent to every task,
    in slices of bounded size, so the comments are scanned in place and never
    shuffled for the join. Without it the join is left to the optimizer.
    """
    scored = comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
    means = forum_means(comments)
    joined = join_in_slices(scored, means, "subreddit") if broadcast else scored.join(means, "subreddit")
    return by_relative_score(joined.select((F.col("score") / F.col("_mean")).alias("relative_score"), "author"))


def by_relative_score(rows: DataFrame) -> DataFrame:
    """Sort descending. A number per row tells equal scores apart, so that a
    score shared by many rows is sorted by several tasks."""
    return (rows.withColumn("_row", F.monotonically_increasing_id())
            .orderBy(F.desc("relative_score"), F.xxhash64("_row")).drop("_row"))


def _run_relative(spark, table_dir, out, broadcast, name):
    path = out or output_dir(spark, name)
    comments = read_table(spark, table_dir, "comments").select("subreddit", "score", "author")
    result = relative_score(comments, broadcast=broadcast)
    # One text line per comment: the score, a tab, then the author as JSON
    # text so a NULL author stays distinguishable from the string 'null'.
    lines = result.select(F.format_string("%s\t%s", F.col("relative_score").cast("string"),
                                          F.to_json(F.struct("author"))).alias("value"))
    lines.write.mode("errorifexists").text(path)
    back = spark.read.text(path)
    parts = F.split("value", "\t", 2)
    return by_relative_score(back.select(
        F.get(parts, 0).cast("double").alias("relative_score"),
        F.from_json(F.get(parts, 1), "author STRING").getField("author").alias("author")))


def run_relative_score(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Relative scores with an optimizer-chosen join, written as text
    lines sorted by relative score descending."""
    return _run_relative(spark, table_dir, out, False, "relative_score")


def run_relative_score_broadcast(spark: SparkSession, table_dir: str,
                                 out: str | None = None) -> DataFrame:
    """Relative scores with the forum means broadcast to every task."""
    return _run_relative(spark, table_dir, out, True, "relative_score_broadcast")


def top_comment_per_subreddit(comments: DataFrame) -> DataFrame:
    """(subreddit, id, author, score): comments whose score equals their
    forum's maximum; ties kept, copies of one id collapsed."""
    leaders = join_group_max(comments.select("subreddit", "id", "author", "score"), ["subreddit"], "score")
    return leaders.dropDuplicates(["subreddit", "id"])


def run_top_comment_per_subreddit(spark: SparkSession, table_dir: str) -> DataFrame:
    return top_comment_per_subreddit(read_table(spark, table_dir, "comments"))


def subreddit_score_summary(comments: DataFrame) -> DataFrame:
    """Per forum: rows, scored rows, total, minimum and maximum score."""
    return comments.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("score").alias("n_scored"),
        F.sum("score").alias("total_score"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"))


def run_subreddit_score_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return subreddit_score_summary(read_table(spark, table_dir, "comments"))


def forum_daily_activity(comments: DataFrame) -> DataFrame:
    """(subreddit, day, comments, scored, avg_score) per forum and UTC day
    of ``created_utc`` (epoch seconds as text); rows whose time does not
    parse are left out, NULL forums form their own group."""
    seconds = F.col("created_utc").try_cast("bigint")
    day = F.to_date(F.timestamp_seconds(seconds))
    dated = comments.select("subreddit", "score", day.alias("day")).where(F.col("day").isNotNull())
    return dated.groupBy("subreddit", "day").agg(
        F.count(F.lit(1)).alias("comments"), F.count("score").alias("scored"),
        F.avg(F.col("score").cast("double")).alias("avg_score"))


def run_forum_daily_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    comments = read_table(spark, table_dir, "comments").select("subreddit", "score", "created_utc")
    return forum_daily_activity(comments)


def comment_threads(comments: DataFrame) -> DataFrame:
    """(name, root, depth): the post, or the missing comment, that each
    comment's chain of parents leads to, and how many replies down it stands; a
    direct reply has depth 1. Both are NULL for comments whose parents run in a
    circle. Copies of a comment count once; if they name several parents, the
    smallest is taken."""
    parents = comments.groupBy("name").agg(F.min("parent_id").alias("up"))
    return follow_links(parents.withColumnRenamed("name", "node")).toDF("name", "root", "depth")


def run_comment_threads(spark: SparkSession, table_dir: str) -> DataFrame:
    return comment_threads(read_table(spark, table_dir, "comments").select("name", "parent_id"))


COMMENT_THREADS_SQL = """
WITH RECURSIVE c AS (SELECT name, min(parent_id) AS parent FROM comments GROUP BY name),
top AS (SELECT name, parent FROM c WHERE parent NOT IN (SELECT name FROM c)),
down(name, root, depth) AS (
  SELECT name, parent, 1 FROM top
  UNION ALL
  SELECT c.name, d.root, d.depth + 1 FROM down d JOIN c ON c.parent = d.name)
SELECT c.name, d.root, d.depth::INTEGER AS depth FROM c LEFT JOIN down d ON c.name = d.name
"""

FORUM_DAILY_ACTIVITY_SQL = """
SELECT subreddit, day, count(*) AS comments, count(score) AS scored, avg(score::DOUBLE) AS avg_score
FROM (SELECT subreddit, score, CAST(to_timestamp(TRY_CAST(created_utc AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day
      FROM comments)
WHERE day IS NOT NULL GROUP BY 1, 2
"""

AVERAGE_SCORE_SQL = """
SELECT subreddit, avg(score::DOUBLE) AS avg_score FROM comments GROUP BY subreddit
"""

COMMENT_ETL_SQL = """
SELECT subreddit, score, author, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS route
FROM comments WHERE contains(subreddit, 'e') AND score IS NOT NULL
"""

RELATIVE_SCORE_SQL = """
WITH means AS (
  SELECT subreddit, avg(score::DOUBLE) AS m FROM comments
  WHERE subreddit IS NOT NULL GROUP BY subreddit HAVING avg(score::DOUBLE) > 0)
SELECT c.score / m.m AS relative_score, c.author
FROM comments c JOIN means m USING (subreddit)
WHERE c.score IS NOT NULL
ORDER BY relative_score DESC
"""

TOP_COMMENT_PER_SUBREDDIT_SQL = """
WITH m AS (SELECT subreddit, max(score) AS s FROM comments
           WHERE subreddit IS NOT NULL GROUP BY subreddit)
SELECT DISTINCT c.subreddit, c.id, c.author, c.score
FROM comments c JOIN m ON c.subreddit = m.subreddit AND c.score = m.s
"""

SUBREDDIT_SCORE_SUMMARY_SQL = """
SELECT subreddit, count(*) AS n_rows, count(score) AS n_scored, sum(score)::BIGINT AS total_score,
       min(score) AS min_score, max(score) AS max_score
FROM comments GROUP BY subreddit
"""


TIME_TEXT = r"^[0-9]{1,10}\z"


def load_comments(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Load raw JSON lines into a typed table that holds the latest version of
    each comment, and return it.

    Comments are fetched again as they change. The version fetched last
    counts; ties go to the greatest score, then body and the other texts, so
    that the order of the lines changes nothing. Lines that are no JSON, or
    whose ``created_utc`` is no time, are set aside unchanged in
    ``out``/malformed; the table is ``out``/comments.
    """
    versions = ["retrieved_on", "score", "body", "author", "subreddit", "edited", "created_utc"]
    schema = T.StructType([COMMENTS[c] for c in ["id", *versions]])
    lines = spark.read.option("lineSep", "\n").text(raw).select("value", F.from_json("value", schema).alias("row"))
    good = F.coalesce(F.col("row.created_utc").rlike(TIME_TEXT), F.lit(False))
    lines.where(~good).select("value").write.text(f"{out}/malformed")

    def time(column):
        text = F.when(F.col(column).rlike(TIME_TEXT), F.col(column))
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=text.cast("decimal(18,6)"))

    latest = lines.where(good).select("row.*").groupBy("id").agg(F.max(F.struct(*versions)).alias("row")).select("id", "row.*")
    latest.select("id", "subreddit", "author", "body", "score", time("created_utc").alias("created"),
                  time("edited").alias("edited"), "retrieved_on").write.parquet(f"{out}/comments")
    return spark.read.parquet(f"{out}/comments")


def run_load_comments(spark: SparkSession, raw: str, out: str | None = None) -> DataFrame:
    return load_comments(spark, raw, out or output_dir(spark, "load_comments"))


LOAD_COMMENTS_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST, body DESC NULLS LAST,
             author DESC NULLS LAST, subreddit DESC NULLS LAST, edited DESC NULLS LAST, created_utc DESC) AS place
           FROM comments WHERE regexp_full_match(created_utc, '[0-9]{1,10}'))
SELECT id, subreddit, author, body, score, make_timestamp(created_utc::BIGINT * 1000000) AS created,
       CASE WHEN regexp_full_match(edited, '[0-9]{1,10}') THEN make_timestamp(try_cast(edited AS BIGINT) * 1000000) END AS edited, retrieved_on
FROM r WHERE place = 1
"""
