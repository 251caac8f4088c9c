import os

from pyspark.sql import functions as F

from support import assert_same
from spindle.plans import comments, text


def test_word_count_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("Don't stop, don't STOP_now",), (None,)], "text STRING")
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == {"Don't": 1, "stop,": 1, "don't": 1, "STOP_now": 1}


def test_word_count_normalized_example(spark):
    df = spark.createDataFrame([("Don't stop, don't STOP_now",)], "text STRING")
    got = {r.word: r.n for r in text.word_count_normalized(df).collect()}
    assert got == {"don": 2, "t": 2, "stop": 2, "now": 1}


def test_unicode_white_space_and_separators(spark):
    # no-break space, line separator, ideographic space, U+001C and NEL split words;
    # an em dash and a zero-width space do not.
    line = "a\u00a0b\u2028c\u3000d\x1ce\x85f g\u2014h i\u200bj"
    df = spark.createDataFrame([(line,)], "text STRING")
    got = sorted(r.word for r in text.word_count(df).collect())
    assert got == sorted(["a", "b", "c", "d", "e", "f", "g\u2014h", "i\u200bj"])


def test_normalized_counts_ignore_case(spark):
    df = spark.createDataFrame([("Alpha ALPHA alpha. Straße STRASSE",)], "text STRING")
    upper = spark.createDataFrame([("ALPHA alpha Alpha, straße strasse",)], "text STRING")
    a = {r.word: r.n for r in text.word_count_normalized(df).collect()}
    b = {r.word: r.n for r in text.word_count_normalized(upper).collect()}
    assert a == b == {"alpha": 3, "straße": 1, "strasse": 1}


def test_word_count_written_and_sorted(spark, sf_dir, duck):
    out = os.path.join(__import__("tempfile").mkdtemp(prefix="wc-"), "out")
    df = text.run_word_count(spark, sf_dir, out)
    assert os.path.isdir(out)
    words = [r.word for r in df.limit(50).collect()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert_same(df, duck, text.WORD_COUNT_SQL)


def test_normalized_word_counts_match_sql(spark, sf_dir, duck):
    assert_same(text.run_word_count_normalized(spark, sf_dir), duck, text.WORD_COUNT_NORMALIZED_SQL)
    assert_same(text.run_comment_word_count(spark, sf_dir), duck, text.COMMENT_WORD_COUNT_SQL)


COMMENTS = [("tea", 1, "a", "c1"), ("tea", 3, "b", "c2"), ("zero", 0, "c", "c3"),
            ("Elm", -2, "d", "c4"), (None, 5, "e", "c5"), ("tea", None, "f", "c6")]


def comment_rows(spark):
    return spark.createDataFrame(COMMENTS, "subreddit STRING, score BIGINT, author STRING, id STRING")


def test_average_score(spark):
    got = {r.subreddit: r.avg_score for r in comments.average_score(comment_rows(spark)).collect()}
    assert got == {"tea": 2.0, "zero": 0.0, "Elm": -2.0, None: 5.0}


def test_comment_etl_routes(spark):
    rows = comments.comment_etl(comment_rows(spark)).collect()
    got = sorted((r.author, r.route) for r in rows)
    assert got == [("a", "positive"), ("b", "positive"), ("c", "negative")]


def test_relative_score_both_joins(spark):
    for bcast in (False, True):
        rows = comments.relative_score(comment_rows(spark), broadcast=bcast).collect()
        assert [(r.relative_score, r.author) for r in rows] == [(1.5, "b"), (0.5, "a")]


def test_relative_score_broadcast_plan_keeps_comments_in_place(spark, sf_dir):
    df = comments.relative_score(
        spark.read.parquet(os.path.join(sf_dir, "comments.parquet")), broadcast=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_comments_keep_ties(spark):
    df = spark.createDataFrame(
        [("f", 5, "x", "1"), ("f", 5, "y", "2"), ("f", 5, "x", "1"), ("f", 4, "z", "3"),
         ("g", None, "w", "4"), ("f", 3, "x", "1")],
        "subreddit STRING, score BIGINT, author STRING, id STRING")
    got = sorted((r.subreddit, r.id) for r in comments.top_comment_per_subreddit(df).collect())
    assert got == [("f", "1"), ("f", "2")]


def test_summary_law(spark, sf_dir, duck):
    df = comments.run_subreddit_score_summary(spark, sf_dir)
    assert df.where("n_scored > n_rows").count() == 0
    assert_same(df, duck, comments.SUBREDDIT_SCORE_SUMMARY_SQL)


def test_comment_jobs_match_sql(spark, sf_dir, duck):
    assert_same(comments.run_average_score(spark, sf_dir), duck, comments.AVERAGE_SCORE_SQL)
    assert_same(comments.run_comment_etl(spark, sf_dir), duck, comments.COMMENT_ETL_SQL)
    assert_same(comments.run_relative_score(spark, sf_dir), duck, comments.RELATIVE_SCORE_SQL)
    assert_same(comments.run_relative_score_broadcast(spark, sf_dir), duck, comments.RELATIVE_SCORE_SQL)
    assert_same(comments.run_top_comment_per_subreddit(spark, sf_dir), duck,
                comments.TOP_COMMENT_PER_SUBREDDIT_SQL)


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    df = comments.run_average_score(spark, odd)
    assert df.count() == spark.read.parquet(os.path.join(odd, "comments.parquet")) \
        .select("subreddit").distinct().count()
    assert comments.run_relative_score(spark, odd).where(F.col("relative_score").isNull()).count() == 0


def test_forum_daily_activity(spark, sf_dir, duck):
    rows = [("f", 3, "86400"), ("f", None, "86399"), ("f", 5, "not a time"), (None, 1, "0")]
    df = spark.createDataFrame(rows, "subreddit STRING, score BIGINT, created_utc STRING")
    got = sorted((r.subreddit or "", str(r.day), r.comments, r.scored) for r in
                 comments.forum_daily_activity(df).collect())
    assert got == [("", "1970-01-01", 1, 1), ("f", "1970-01-01", 1, 0), ("f", "1970-01-02", 1, 1)]
    assert_same(comments.run_forum_daily_activity(spark, sf_dir), duck, comments.FORUM_DAILY_ACTIVITY_SQL)
