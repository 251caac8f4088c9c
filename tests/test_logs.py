import os
import tempfile

from pyspark.sql import functions as F

from support import assert_same
from spindle.functions.logs import parse_log_lines
from spindle.operators.relational import pearson
from spindle.plans import logs
from spindle.sources.writers import clustered

GOOD = 'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10'
LINES = [
    GOOD,
    'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 404 -',
    "junk",
    "",
    'h2 - bob [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10',
    'h2 - - [01/Aug/1995:00:00:01 -0400] "get /a HTTP/1.0" 200 10',
    'h2 - - [01/Aug/1995:00:00:01 -0400] "GET /a" 200 10',
    'h2 - - [01/Aug/1995:00:00:01 -0400] "GET /a b HTTP/1.0" 200 10',
    'h2 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 2147483648',
    'h3 - - [31/Jun/2003:10:00:00 -0400] "POST /x?q=1 HTTP/1.1" 200 2147483647',
    GOOD + "\n",
    'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10 extra',
]


def lines(spark):
    rows = [("f1.log", line) for line in LINES] + [("f1.log", GOOD)]
    return spark.createDataFrame(rows, "file_name STRING, line STRING")


def test_grammar(spark):
    got = [(r.line, r.valid) for r in parse_log_lines(lines(spark)).collect()]
    valid = [line for line, ok in got if ok]
    assert valid == [GOOD, LINES[9], GOOD]


def test_valid_rows_and_impossible_dates(spark):
    rows = logs.load_logs(lines(spark).withColumn("_source", F.lit("s"))
                          .withColumn("_row", F.monotonically_increasing_id())).collect()
    assert len(rows) == 3
    by_host = {r.host: r for r in rows}
    assert str(by_host["h1"].datetime) == "1995-08-01 00:00:01"
    assert by_host["h3"].datetime is None and by_host["h3"].bytes == 2147483647
    assert by_host["h3"].path == "/x?q=1"
    assert len({r.id for r in rows}) == 3


def test_daily_traffic_skips_impossible_dates(spark):
    got = [tuple(r) for r in logs.daily_log_traffic(lines(spark)).collect()]
    assert [(str(d), n, b) for d, n, b in got] == [("1995-08-01", 2, 20)]


def test_correlation_example(spark):
    df = spark.createDataFrame([(1, 10), (2, 30), (3, 20)], "x INT, y INT")
    r = pearson(df, "x", "y").first()
    assert abs(r.r - 0.5) < 1e-12 and abs(r.r2 - 0.25) < 1e-12
    flat = spark.createDataFrame([(1, 10), (1, 30)], "x INT, y INT")
    assert tuple(pearson(flat, "x", "y").first()) == (None, None)
    one = spark.createDataFrame([(1, 10)], "x INT, y INT")
    assert tuple(pearson(one, "x", "y").first()) == (None, None)


def test_malformed_plus_valid_is_everything(spark, sf_dir):
    total = spark.read.parquet(os.path.join(sf_dir, "access_log.parquet")).count()
    bad = logs.run_malformed_log_lines(spark, sf_dir).count()
    good = logs.run_load_logs(spark, sf_dir).count()
    assert bad + good == total


def test_ids_unique_and_stable(spark, sf_dir):
    a = logs.run_load_logs(spark, sf_dir)
    b = logs.run_load_logs(spark, sf_dir)
    assert a.select("id").distinct().count() == a.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_twice_equals_once(spark, sf_dir):
    once = logs.run_load_logs(spark, sf_dir)
    merged = logs.run_upsert_logs(spark, sf_dir)
    assert merged.count() == once.count()
    assert merged.exceptAll(once).count() == 0


def test_upsert_last_write_wins(spark):
    from spindle.operators.relational import upsert
    base = spark.createDataFrame([(10, "kept"), (20, "replaced"), (30, "kept too")], "k INT, v STRING")
    upd = spark.createDataFrame([(20, "later"), (5, "added")], "k INT, v STRING")
    got = sorted(tuple(r) for r in upsert(base, upd, ["k"]).collect())
    assert got == [(5, "added"), (10, "kept"), (20, "later"), (30, "kept too")]


def test_keyed_table_is_written_and_read_back(spark, sf_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="logs-"), "table")
    df = logs.run_load_logs(spark, sf_dir, path)
    assert os.path.isdir(path)
    assert df.columns == ["host", "datetime", "path", "bytes", "id"]


def test_log_jobs_match_sql(spark, sf_dir, duck):
    assert_same(logs.run_host_request_bytes(spark, sf_dir), duck, logs.HOST_REQUEST_BYTES_SQL)
    assert_same(logs.run_daily_log_traffic(spark, sf_dir), duck, logs.DAILY_LOG_TRAFFIC_SQL)
    assert_same(logs.run_total_log_bytes(spark, sf_dir), duck, logs.TOTAL_LOG_BYTES_SQL)
    assert_same(logs.run_requests_per_path(spark, sf_dir), duck, logs.REQUESTS_PER_PATH_SQL)
    assert_same(logs.run_log_correlation(spark, sf_dir), duck, logs.LOG_CORRELATION_SQL)
    assert_same(logs.run_log_correlation_from_table(spark, sf_dir), duck, logs.LOG_CORRELATION_SQL)
    assert_same(logs.run_malformed_log_lines(spark, sf_dir), duck, logs.MALFORMED_LOG_LINES_SQL)


def test_grammar_regex_runs_once_per_line(spark, sf_dir):
    df = logs.daily_log_traffic(spark.read.parquet(os.path.join(sf_dir, "access_log.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert "RLIKE(line" not in plan


def test_host_hourly_peaks(spark, sf_dir, duck):
    rows = [("f", 'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 1'),
            ("f", 'h1 - - [01/Aug/1995:00:59:01 -0400] "GET /b HTTP/1.0" 200 1'),
            ("f", 'h1 - - [01/Aug/1995:01:00:01 -0400] "GET /a HTTP/1.0" 200 1'),
            ("f", 'h2 - - [01/Aug/1995:03:00:01 -0400] "GET /a HTTP/1.0" 200 1'),
            ("f", 'h2 - - [01/Aug/1995:04:00:01 -0400] "GET /a HTTP/1.0" 200 1')]
    df = spark.createDataFrame(rows, "file_name STRING, line STRING")
    got = sorted(tuple(r) for r in logs.host_hourly_peaks(df).collect())
    assert got == [("h1", "1995-08-01 00", 2), ("h2", "1995-08-01 03", 1), ("h2", "1995-08-01 04", 1)]
    assert_same(logs.run_host_hourly_peaks(spark, sf_dir), duck, logs.HOST_HOURLY_PEAKS_SQL)


def test_load_logs_matches_python_parser(spark, sf_dir):
    import datetime as dt
    import re

    import pyarrow.parquet as pq
    # Python's \S on text excludes exactly the Unicode white space and
    # U+001C..U+001F that the grammar forbids inside a token.
    tok = r"(\S+)"
    grammar = re.compile(rf"{tok} - - \[{tok} [+-][0-9]+\] \"[A-Z]+ {tok} HTTP/[0-9]\.[0-9]\" [0-9]+ ([0-9]+)")
    want = []
    for line in pq.read_table(os.path.join(sf_dir, "access_log.parquet"), columns=["line"]).column(0).to_pylist():
        m = grammar.fullmatch(line)
        if not m or int(m.group(4)) > 2**31 - 1:
            continue
        try:
            when = dt.datetime.strptime(m.group(2), "%d/%b/%Y:%H:%M:%S")
        except ValueError:
            when = None
        want.append((m.group(1), when, m.group(3), int(m.group(4))))
    got = [(r.host, r.datetime, r.path, r.bytes) for r in
           logs.run_load_logs(spark, sf_dir).select("host", "datetime", "path", "bytes").collect()]
    def key(r):
        return (r[0], str(r[1]), r[2], r[3])

    assert sorted(got, key=key) == sorted(want, key=key)


def test_ids_follow_occurrences_not_storage(spark):
    import hashlib
    rows = [("a.log", GOOD, "s1", 0), ("a.log", GOOD, "s1", 5), ("b.log", GOOD, "s2", 0),
            ("a.log", LINES[9], "s2", 7)]
    df = spark.createDataFrame(rows, "file_name STRING, line STRING, _source STRING, _row BIGINT")
    moved = spark.createDataFrame([(f, line, "other", 100 - r) for f, line, _, r in rows],
                                  "file_name STRING, line STRING, _source STRING, _row BIGINT")
    a = sorted(r.id for r in logs.load_logs(df).collect())
    b = sorted(r.id for r in logs.load_logs(moved).collect())
    assert a == b and len(set(a)) == 4

    def md5(*parts):
        return hashlib.md5("\n".join(parts).encode()).hexdigest()

    assert a == sorted([md5("a.log", GOOD, "1"), md5("a.log", GOOD, "2"), md5("b.log", GOOD, "1"),
                        md5("a.log", LINES[9], "1")])


def test_lines_are_clustered_by_host_before_they_are_parsed(spark, tmp_path):
    rows = [("a.log", GOOD)] * 3 + [("b.log", GOOD), ("a.log", LINES[9]), ("a.log", None), ("a.log", ""), ("a.log", "nospace")]
    raw = spark.createDataFrame(rows, "file_name STRING, line STRING")
    counted = logs.counted_lines(raw)
    plan = clustered(counted, ["host"], logs.LOG_KEY, logs.load_logs)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("regexp_replace") < plan.index("REBALANCE") and plan.count("regexp_replace") == 1
    for name, table in (("lines", counted), ("rows", logs.load_logs(raw)), ("none", counted.limit(0))):
        logs.write_log_table(table, str(tmp_path / name))
    got, want, none = (logs.read_log_table(spark, str(tmp_path / name)) for name in ("lines", "rows", "none"))
    assert got.count() == 5 and got.exceptAll(want).count() == want.exceptAll(got).count() == none.count() == 0
    assert none.dtypes == want.dtypes


def test_one_line_many_times(spark):
    lines = spark.range(50_000).select(F.lit("a.log").alias("file_name"), F.lit(GOOD).alias("line"))
    ids = logs.load_logs(lines).select("id")
    assert ids.count() == ids.distinct().count() == 50_000


def visits(spark, times):
    line = 'h{} - - [{} -0400] "GET /p HTTP/1.0" 200 7'
    rows = spark.createDataFrame([(line.format(*t),) for t in times], "line STRING")
    return sorted((r.host, str(r.started)[5:16], str(r.ended)[5:16], r.requests, r.bytes) for r in logs.visitor_sessions(rows).collect())


def test_visits_end_after_thirty_idle_minutes(spark):
    assert visits(spark, [
        (1, "01/Jul/2003:23:50:00"), (1, "02/Jul/2003:00:20:00"), (1, "02/Jul/2003:00:20:00"), (1, "02/Jul/2003:00:50:01"),
        (2, "01/Jul/2003:10:29:00"), (2, "01/Jul/2003:10:31:00"), (2, "31/Jun/2003:10:31:00"), (3, "01/Jul/2003:10:31:00")]) == [
        ("h1", "07-01 23:50", "07-02 00:20", 3, 21), ("h1", "07-02 00:50", "07-02 00:50", 1, 7),
        ("h2", "07-01 10:29", "07-01 10:31", 2, 14), ("h3", "07-01 10:31", "07-01 10:31", 1, 7)]


def test_visits_match_sql_and_a_busy_host_is_summed_before_the_shuffle(spark, sf_dir, duck):
    found = logs.run_visitor_sessions(spark, sf_dir)
    assert_same(found, duck, logs.VISITOR_SESSIONS_SQL)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("partial_min(datetime") < plan.index("FileScan")


def test_ids_with_many_repeated_lines(spark, data_root):
    odd = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(odd, "access_log.parquet"))
    assert raw.count() > raw.dropDuplicates(["file_name", "line"]).count()
    a = logs.run_load_logs(spark, odd)
    b = logs.run_load_logs(spark, odd)
    assert a.select("id").distinct().count() == a.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    merged = logs.run_upsert_logs(spark, odd)
    assert merged.count() == a.count() and merged.exceptAll(a).count() == 0
