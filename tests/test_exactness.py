"""Values that text files, clocks and loose JSON readers tend to change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import readings_csv
from spindle.sources.writers import EXACT_CSV
from spindle.operators.relational import join_in_slices
from spindle.plans import comments, logs, pageviews, purchases, weather


def folder(tmp_path, name, df):
    df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_forum_names_stay_as_they_are(spark, tmp_path):
    names = [" tea", "tea", "a\nb", "", None]
    rows = spark.createDataFrame([(n, 4) for n in names], "subreddit string, score long")
    got = comments.run_average_score(spark, folder(tmp_path, "comments", rows)).collect()
    assert {(r.subreddit, r.avg_score) for r in got} == {(n, 4.0) for n in names}


def test_title_with_a_line_break_keeps_its_hour(spark, tmp_path):
    rows = spark.createDataFrame([("pagecounts-20120601-000000", "en", "a\nb", 5), ("pagecounts-20120601-010000", "en", "c", 1)],
                                 "file_name string, language string, title string, views long")
    got = pageviews.run_popular_pages_joined(spark, folder(tmp_path, "pagecounts", rows)).collect()
    assert [(r.title, r.views) for r in got] == [("a\nb", 5), ("c", 1)]


def test_blank_flags_are_flags(spark, tmp_path):
    rows = spark.createDataFrame([(f"CA{i}", "20170101", "TMAX", 100, None, q, None, None) for i, q in enumerate([None, "", " ", "X"])],
                                 "station string, date string, observation string, value int, mflag string, qflag string, sflag string, obstime string")
    path = folder(tmp_path, "observations", rows)
    for run in (weather.run_weather_etl, weather.run_weather_etl_remote):
        assert [r.station for r in run(spark, readings_csv(spark, path), **EXACT_CSV).collect()] == ["CA0"]


def test_anomalies_lie_strictly_beyond_the_limit(spark):
    rows = [("S", f"201701{d:02}", v) for d, v in ((1, 0), (2, 0), (3, 300), (3, 290))] + [("T", "20170101", 0), ("T", "20170102", 200)]
    df = spark.createDataFrame([(*r, "TMAX", None) for r in rows], "station string, date string, value int, observation string, qflag string")
    got = weather.station_tmax_anomalies(df).collect()
    assert [(r.station, r.date, r.tmax, r.month_mean, r.departure) for r in got] == [("S", "20170103", 30.0, 10.0, 20.0)]


def test_log_times_and_statuses(spark):
    line = 'h - - [{} -0400] "GET /p HTTP/1.0" {} 7'
    lines = spark.createDataFrame([(line.format(t, s),) for t, s in (
        ("31/Jul/2003:23:59:60", 200), ("31/Jul/2003:25:10:10", 204), ("31/Jun/2003:10:10:10", 99))], "line string")
    assert [(r.day, r.requests) for r in logs.daily_log_traffic(lines).collect()] == [(dt.date(2003, 7, 31), 2)]
    assert {(r.status_class, r.requests) for r in logs.path_status_mix(lines).collect()} == {("2xx", 2), ("other", 1)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_load_stops_at_a_record_that_does_not_fit(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        schema = spark.createDataFrame([], "d date").schema
        rows = spark.createDataFrame([("2020-01-02",), (None,)], "d string")
        assert purchases.typed_for_load(rows, schema).count() == 2
        with pytest.raises(Exception, match="does not fit"):
            purchases.typed_for_load(rows.unionAll(spark.createDataFrame([("soon",)], "d string")), schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_existing_tables_are_not_replaced(spark, tmp_path):
    name = purchases.fresh_name("kept")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(Exception, match="already exists"):
        purchases.create_partitioned_table(spark, name, str(tmp_path))
    assert spark.table(name).count() == 3
    purchases.drop_tables(spark, [name, "never_there"])
    assert not spark.catalog.tableExists(name)


def test_join_in_slices_equals_a_join(spark):
    big = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    small = spark.createDataFrame([(i, "x" * i) for i in range(5)], "k long, v string")
    assert join_in_slices(big, small, "k", max_bytes=100).exceptAll(big.join(small, "k")).isEmpty()
    assert join_in_slices(big, small, "k", max_bytes=100).count() == big.join(small, "k").count()
