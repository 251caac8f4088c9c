"""Graph parts, spend by province and type, completed temperatures, related
amenities, keywords of forums, comment files and traffic per minute."""

import datetime as dt
import json
import math
import random
from decimal import Decimal

import pytest

from support import assert_same
from spindle.plans import comments, graph, purchases, text, weather
from spindle.streaming import points


@pytest.mark.parametrize("job, sql", [
    (purchases.run_spend_report, purchases.SPEND_REPORT_SQL),
    (weather.run_fill_tmax_gaps, weather.FILL_TMAX_GAPS_SQL),
    (text.run_forum_keywords, text.FORUM_KEYWORDS_SQL),
    (points.run_streaming_minute_traffic, points.STREAMING_MINUTE_TRAFFIC_SQL)])
def test_jobs_match_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def parts(lines):
    """Components by repeated merging of sets."""
    found = {}
    for line in lines:
        node, _, rest = line.partition(":")
        for other in [node.strip(), *rest.split()]:
            a, b = found.setdefault(node.strip(), {node.strip()}), found.setdefault(other, {other})
            if a is not b:
                a |= b
                found.update(dict.fromkeys(b, a))
    return sorted((node, min(part), len(part)) for node, part in found.items())


def test_graph_parts(spark):
    pick = random.Random(7)
    chain = list(range(600))
    pick.shuffle(chain)
    lines = [f"{a}: {b}" for a, b in zip(chain, chain[1:])]  # one long chain of shuffled ids
    lines += [f"x{pick.randrange(300)}: x{pick.randrange(300)} x{pick.randrange(300)}" for _ in range(90)]
    lines += ["hub: " + " ".join(f"h{i}" for i in range(500)), "alone:", "self: self", "self: self"]
    df = spark.createDataFrame([(line,) for line in [*lines, "no colon", " : 5"]], "line STRING")
    assert sorted(map(tuple, graph.link_components(df).collect())) == parts(lines)
    assert graph.link_components(df.limit(0)).count() == 0


def test_spend_subtotals(spark):
    bought = spark.createDataFrame([("a", "x", Decimal(1)), ("a", "x", Decimal(1)), ("a", "y", None), ("b", "y", Decimal(5)), ("b", "gone", Decimal(9))],
                                   "custid STRING, amenid STRING, amount DECIMAL(7,2)")
    who = spark.createDataFrame([("a", "BC"), ("b", None)], "custid STRING, province STRING")
    where = spark.createDataFrame([("x", "cafe"), ("y", "bar")], "amenid STRING, amenity STRING")
    got = {tuple(r) for r in purchases.spend_report(bought, who, where).collect()}
    assert got == {("BC", "cafe", False, False, 2, 1, 2), ("BC", "bar", False, False, 1, 1, None), (None, "bar", False, False, 1, 1, 5),
                   ("BC", None, False, True, 3, 1, 2), (None, None, False, True, 1, 1, 5),
                   (None, "cafe", True, False, 2, 1, 2), (None, "bar", True, False, 2, 2, 5), (None, None, True, True, 4, 2, 7)}
    assert purchases.spend_report(bought.limit(0), who, where).count() == 0


def test_gaps_lie_on_a_straight_line(spark):
    rows = [("s", dt.date(2015, 2, 27), 10.0), ("s", dt.date(2015, 3, 2), 16.0), ("s", dt.date(2015, 3, 2), 3.0),
            ("s", dt.date(2015, 3, 9), math.nan), ("s", dt.date(2015, 1, 1), None), ("s", dt.date(2014, 1, 1), math.inf), ("t", dt.date(2015, 1, 1), -1.5)]
    filled = weather.fill_tmax_gaps(spark.createDataFrame(rows, "station STRING, date DATE, tmax FLOAT"))
    assert sorted(map(tuple, filled.collect())) == [
        ("s", dt.date(2015, 2, 27), 10.0, False), ("s", dt.date(2015, 2, 28), 12.0, True), ("s", dt.date(2015, 3, 1), 14.0, True),
        ("s", dt.date(2015, 3, 2), 16.0, False), ("t", dt.date(2015, 1, 1), -1.5, False)]
    again = weather.fill_tmax_gaps(filled).select("station", "date", "tmax")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, filled.drop("filled").collect()))


def test_keywords_leave_out_words_of_every_forum(spark):
    rows = [("a", "Tea tea, the POT"), ("a", "[deleted]"), ("b", "the pot"), ("b", None), (None, "tea"), ("c", "the"), ("d", "[removed]")]
    got = text.forum_keywords(spark.createDataFrame(rows, "subreddit STRING, body STRING")).collect()
    assert sorted((r.subreddit, r["rank"], r.word, r.n, r.forums, round(r.score, 6)) for r in got) == [
        ("a", 1, "tea", 2, 1, round(2 * math.log(3), 6)), ("a", 2, "pot", 1, 2, round(math.log(1.5), 6)), ("b", 1, "pot", 1, 2, round(math.log(1.5), 6))]


def test_comment_files_keep_the_latest_version(spark, tmp_path):
    body = 'a "quote" \\ back\nline\ttab   é 😀'
    # Comments made up for the test.
    rows = [{"id": "1", "created_utc": "10", "retrieved_on": 5, "body": "old", "score": 9}, {"id": "1", "created_utc": "10", "retrieved_on": 6, "body": body, "edited": "70"},
            {"id": "2", "created_utc": "9999999999", "edited": "false", "score": 1}, {"id": "2", "created_utc": "0", "score": 2, "author": "x"},
            {"id": "3", "created_utc": "12345678901"}, {"id": "4"}]
    lines = [json.dumps(r, ensure_ascii=False) for r in rows] + ["broken {"]
    for name, order in (("a", lines), ("b", lines[::-1] + lines[:3])):
        (tmp_path / f"{name}.json").write_text("\n".join(order), encoding="utf-8")
        got = comments.load_comments(spark, str(tmp_path / f"{name}.json"), str(tmp_path / name))
        assert sorted(map(tuple, got.collect())) == [
            ("1", None, None, body, None, dt.datetime(1970, 1, 1, 0, 0, 10), dt.datetime(1970, 1, 1, 0, 1, 10), 6),
            ("2", None, "x", None, 2, dt.datetime(1970, 1, 1), None, None)]
        assert sorted(r.value for r in spark.read.text(str(tmp_path / name / "malformed")).collect()) == sorted(lines[4:])


def test_comment_files_match_sql(spark, sf_dir, duck, tmp_path):
    spark.read.parquet(f"{sf_dir}/comments.parquet").write.json(str(tmp_path / "raw"))
    assert_same(comments.run_load_comments(spark, str(tmp_path / "raw"), str(tmp_path / "out")), duck, comments.LOAD_COMMENTS_SQL)


def test_copies_of_a_message_count_once_over_a_restart(spark, tmp_path):
    schema = "topic STRING, partition INT, offset LONG, timestamp TIMESTAMP_NTZ, key BINARY, value BINARY"
    minute = dt.datetime(2020, 1, 1, 5, 6)
    values = [b"1 2", b"1.5  2.5", b" 7 8", b"1e400 2", None, b"nan", b".5 -1e3 more"]
    rows = [("t", 0, i, minute + dt.timedelta(seconds=8 * i), None, v) for i, v in enumerate(values)]
    (tmp_path / "in").mkdir()
    result = points.minute_traffic(points.read_point_stream(spark, str(tmp_path / "in")))
    for batch in (rows[:4], rows[2:], [("t", 1, 0, minute, None, b"1 2")]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(str(tmp_path / "in"))
        points.emit_updates(result, str(tmp_path / "out"), str(tmp_path / "state"))
    got = points.latest_results(spark, str(tmp_path / "out"), ["topic", "minute"])
    assert [tuple(r) for r in got.collect()] == [("t", minute, 8, 5)]
