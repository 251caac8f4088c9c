import os

from support import assert_same, readings_csv
from spindle.sources.writers import EXACT_CSV
from spindle.plans import pageviews, weather

HOUR = "pagecounts-20160801-120000"


def pages(spark):
    rows = [(HOUR, "en", "A", 7), (HOUR, "en", "B", 7), (HOUR, "en", "C", 2),
            (HOUR, "en", "Main_Page", 99), (HOUR, "en", "Special:X", 98), (HOUR, "de", "D", 97),
            (HOUR, "en", "special:y", 1), (HOUR, "en", None, 500), (HOUR, "en", "B", 7),
            ("pagecounts-20160801-130001", "en", "Main_page", 3)]
    return spark.createDataFrame(rows, "file_name STRING, language STRING, title STRING, views BIGINT")


def test_peak_and_tie_rules(spark):
    df = pages(spark)
    assert sorted(tuple(r) for r in pageviews.peak_views(df).collect()) == [
        ("20160801-12", 7), ("20160801-13", 3)]
    assert sorted(tuple(r) for r in pageviews.popular_pages(df).collect()) == [
        ("20160801-12", "A", 7), ("20160801-12", "B", 7), ("20160801-13", "Main_page", 3)]
    joined = {r.hour: r.title for r in pageviews.popular_pages_joined(df).collect()}
    assert joined["20160801-12"] == "A, B"
    greatest = {r.hour: r.title for r in pageviews.popular_pages_greatest(df).collect()}
    assert greatest["20160801-12"] == "B"


def test_hourly_language_views_law(spark, sf_dir, duck):
    df = pageviews.run_hourly_language_views(spark, sf_dir)
    total = spark.read.parquet(os.path.join(sf_dir, "pagecounts.parquet")).count()
    assert df.groupBy().sum("n_rows").first()[0] == total
    assert_same(df, duck, pageviews.HOURLY_LANGUAGE_VIEWS_SQL)


def test_page_jobs_match_sql(spark, sf_dir, duck):
    assert_same(pageviews.run_peak_views(spark, sf_dir), duck, pageviews.PEAK_VIEWS_SQL)
    assert_same(pageviews.run_popular_pages(spark, sf_dir), duck, pageviews.POPULAR_PAGES_SQL)
    assert_same(pageviews.run_popular_pages_joined(spark, sf_dir), duck, pageviews.POPULAR_PAGES_JOINED_SQL)
    assert_same(pageviews.run_popular_pages_greatest(spark, sf_dir), duck,
                pageviews.POPULAR_PAGES_GREATEST_SQL)


def observations(spark):
    d = "20170101"
    rows = [("CA1", d, "TMAX", 250, None), ("CA1", d, "TMIN", 100, None),
            ("US1", d, "TMAX", 200, None), ("US1", d, "TMIN", 50, None),
            ("CA2", d, "TMAX", 400, "X"), ("CA2", d, "TMIN", 0, None),
            ("CA3", d, "TMAX", 300, None), ("Ca4", d, "TMAX", 100, None)]
    return spark.createDataFrame(rows, "station STRING, date STRING, observation STRING, value INT, qflag STRING")


def test_weather_etl_case(spark):
    got = sorted(tuple(r) for r in weather.weather_etl(observations(spark)).collect())
    assert got == [("CA1", "20170101", 25.0), ("CA3", "20170101", 30.0)]


def test_temperature_range_case(spark):
    got = [tuple(r) for r in weather.temperature_range(observations(spark)).collect()]
    assert got == [("20170101", "CA1", 15.0), ("20170101", "US1", 15.0)]


def test_range_pairs_conflicting_readings(spark):
    d = "20170102"
    rows = [("S", d, "TMAX", 300, None), ("S", d, "TMAX", 310, None), ("S", d, "TMIN", 100, None),
            ("T", d, "TMAX", 310, None), ("T", d, "TMIN", 100, None), ("T", d, "TMIN", 100, None)]
    df = spark.createDataFrame(rows, "station STRING, date STRING, observation STRING, value INT, qflag STRING")
    got = [tuple(r) for r in weather.temperature_range(df).collect()]
    assert got == [(d, "S", 21.0), (d, "T", 21.0)]
    extremes = sorted(tuple(r) for r in weather.station_day_extremes(df).collect())
    assert extremes == [("S", d, 300, 100), ("S", d, 310, 100), ("T", d, 310, 100)]


def test_weather_jobs_match_sql(spark, sf_dir, duck):
    assert_same(weather.run_weather_etl(spark, readings_csv(spark, sf_dir), **EXACT_CSV), duck, weather.WEATHER_ETL_SQL)
    assert_same(weather.run_weather_etl_remote(spark, readings_csv(spark, sf_dir, "gzip"), **EXACT_CSV), duck, weather.WEATHER_ETL_SQL)
    assert_same(weather.run_temperature_range(spark, sf_dir), duck, weather.TEMPERATURE_RANGE_SQL)
    assert_same(weather.run_station_day_extremes(spark, sf_dir), duck, weather.STATION_DAY_EXTREMES_SQL)


def test_remote_scan_pushes_filter_and_projection(spark, sf_dir):
    import tempfile
    from spindle import schemas
    from spindle.sources.readers import read_filtered_csv
    path = os.path.join(tempfile.mkdtemp(prefix="obs-"), "csv")
    spark.read.parquet(os.path.join(sf_dir, "observations.parquet")).write \
        .option("compression", "gzip").csv(path)
    df = read_filtered_csv(spark, path, schemas.OBSERVATIONS, weather.tmax_filter("CA"),
                           ["station", "date", "value"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(qflag), StringStartsWith(station,CA), IsNotNull(observation), " \
           "EqualTo(observation,TMAX)]" in plan or "StringStartsWith(station,CA)" in plan
    assert "ReadSchema: struct<station:string,date:string,observation:string,value:int,qflag:string>" in plan


def test_monthly_station_tmax(spark, sf_dir, duck):
    got = {(r.station, r.month): (r.days, r.mean_tmax) for r in
           weather.monthly_station_tmax(observations(spark)).collect()}
    assert got == {("CA1", "201701"): (1, 25.0), ("US1", "201701"): (1, 20.0),
                   ("CA3", "201701"): (1, 30.0), ("Ca4", "201701"): (1, 10.0)}
    assert_same(weather.run_monthly_station_tmax(spark, sf_dir), duck, weather.MONTHLY_STATION_TMAX_SQL)


def test_weather_output_is_replaced_only_on_request(spark, sf_dir):
    import tempfile

    import pytest
    out = os.path.join(tempfile.mkdtemp(prefix="wx-"), "tmax")
    raw = readings_csv(spark, sf_dir)
    first = weather.run_weather_etl(spark, raw, out, **EXACT_CSV).count()
    with pytest.raises(Exception):
        weather.run_weather_etl(spark, raw, out, prefix="US", **EXACT_CSV)
    assert spark.read.json(out).count() == first > 0
    replaced = weather.run_weather_etl(spark, raw, out, prefix="US", replace_output=True, **EXACT_CSV)
    assert replaced.count() > 0 and replaced.where("station NOT LIKE 'US%'").count() == 0


def views(spark, rows):
    """(hour, title, views) rows as page counts."""
    return spark.createDataFrame([(f"pagecounts-{h}0000", "en", t, v) for h, t, v in rows], "file_name STRING, language STRING, title STRING, views LONG")


def test_trends_over_midnight_gaps_and_ties(spark):
    day = [("20120630-23", "a", 5), ("20120701-00", "a", 9), ("20120701-00", "a", 9), ("20120701-00", "new", 2), ("20120701-00", "Main_Page", 99),
           ("20120701-02", "a", 50), ("20120701-03", "a", 49)]
    got = {tuple(r) for r in pageviews.trending_pages(views(spark, day)).collect()}
    assert got == {("20120701-00", "a", 9, 5, 4), ("20120701-00", "new", 2, 0, 2)}
    tied = [("20120701-00", "x", 1)] + [("20120701-01", f"t{i:02}", max(3, 20 - i)) for i in range(30)]
    rises = [r.rise for r in pageviews.trending_pages(views(spark, tied)).collect()]
    assert sorted(rises, reverse=True) == list(range(20, 10, -1))
    tied = [("20120701-00", "x", 1)] + [("20120701-01", f"t{i:02}", 7 if i else 8) for i in range(30)]
    assert pageviews.trending_pages(views(spark, tied)).count() == 30


def test_trends_match_sql(spark, sf_dir, duck):
    assert_same(pageviews.run_trending_pages(spark, sf_dir), duck, pageviews.TRENDING_PAGES_SQL)


def test_raw_page_counts_keep_titles_as_they_are(spark, tmp_path):
    # Made-up lines: odd titles that are fine, then lines that break the format.
    good = ['"Quoted', "back\\slash", "tab\there", "%C3%A9", "é𝄞", "#x"]
    bad = ["en  3 4", "en T  4", "en T 3 ", "en a b 3 4", "en T\r 3 4", "en T x 4", "", " T 3 4", "en T 3 99999999999999999999"]
    raw = tmp_path / "pagecounts-20120601-070000"
    raw.write_bytes("\n".join([f"en {t} 3 4" for t in good] + bad).encode())
    out = str(tmp_path / "table")
    got = pageviews.load_pagecounts(spark, str(raw), out)
    assert got.dtypes == [("hour", "string"), ("language", "string"), ("title", "string"), ("views", "bigint"), ("size", "bigint")]
    assert sorted(got.collect()) == sorted(("20120601-07", "en", t, 3, 4) for t in good)
    assert sorted(r.line for r in spark.read.parquet(out).where("malformed = 'true'").collect()) == sorted(bad)
