"""Weather-observation jobs: maximum-temperature ETL, widest daily range
and side-by-side extremes.

Filters on the raw readings sit directly on the scan, so they are pushed
into the Parquet/CSV reader together with the column choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle import schemas
from spindle.operators.relational import pair_measures, top_per_group
from spindle.session import computed_once, output_dir
from spindle.sources.readers import read_csv, read_filtered_csv, read_json, read_table
from spindle.sources.writers import write_csv, write_json

TMAX_SCHEMA = T.StructType([T.StructField("station", T.StringType()),
                            T.StructField("date", T.StringType()),
                            T.StructField("tmax", T.DoubleType())])


def tmax_filter(prefix: str = "CA"):
    return (F.col("qflag").isNull() & F.col("station").startswith(prefix)
            & (F.col("observation") == "TMAX"))


def weather_etl(observations: DataFrame, prefix: str = "CA") -> DataFrame:
    """(station, date, tmax): unflagged TMAX readings of stations starting
    with ``prefix``, in degrees (value / 10)."""
    return (observations.where(tmax_filter(prefix))
                        .select("station", "date", (F.col("value") / 10.0).alias("tmax")))


def run_weather_etl(spark: SparkSession, raw: str, out: str | None = None,
                    prefix: str = "CA", replace_output: bool = False, **options) -> DataFrame:
    """Read the readings at ``raw`` as headerless CSV with a declared schema,
    keep unflagged TMAX of ``prefix`` stations and write gzip JSON lines to
    ``out``. ``options`` go to the CSV reader.

    With ``replace_output`` the caller lets a rerun replace the earlier
    output at ``out``; otherwise an existing output is an error and nothing
    is deleted.
    """
    path = out or output_dir(spark, "weather_etl")
    write_json(weather_etl(read_csv(spark, raw, schemas.OBSERVATIONS, **options), prefix), path, compression="gzip",
               mode="overwrite" if replace_output else "errorifexists")
    return read_json(spark, path, TMAX_SCHEMA)


def run_weather_etl_remote(spark: SparkSession, uri: str, out: str | None = None,
                           prefix: str = "CA", replace_output: bool = False, **options) -> DataFrame:
    """The same ETL from gzip CSV at a file-system URI (an object store on
    a cluster), with the filter and projection declared on the scan so
    the reader drops rows and columns before they reach the rest of the
    plan."""
    path = out or output_dir(spark, "weather_etl_remote")
    scanned = read_filtered_csv(spark, uri, schemas.OBSERVATIONS, tmax_filter(prefix),
                                ["station", "date", "value"], **options)
    result = scanned.select("station", "date", (F.col("value") / 10.0).alias("tmax"))
    write_json(result, path, compression="gzip",
               mode="overwrite" if replace_output else "errorifexists")
    return read_json(spark, path, TMAX_SCHEMA)


def station_day_extremes(observations: DataFrame) -> DataFrame:
    """(station, date, tmax, tmin): every distinct unflagged TMAX/TMIN pair
    of a station-day, in tenths."""
    unflagged = observations.where(F.col("qflag").isNull())
    pairs = pair_measures(unflagged, ["station", "date"], "observation", "TMAX", "TMIN",
                          "value", "tmax", "tmin")
    return pairs.distinct()


def temperature_range(observations: DataFrame) -> DataFrame:
    """(date, station, range): per date, the stations whose unflagged
    TMAX - TMIN (in degrees, rounded half away from zero to 2 places)
    equals the date's widest range; sorted by date and station."""
    # Of repeated readings the highest maximum and the lowest minimum give
    # the station-day's widest range, the only one that can lead its date.
    def reading(element: str):
        return F.when(F.col("observation") == element, F.col("value"))

    days = (observations.where(F.col("qflag").isNull() & F.col("observation").isin("TMAX", "TMIN"))
            .groupBy("date", "station").agg(F.max(reading("TMAX")).alias("tmax"), F.min(reading("TMIN")).alias("tmin")))
    ranged = days.where("tmax is not null and tmin is not null").select(
        "date", "station", F.round(F.col("tmax") / 10.0 - F.col("tmin") / 10.0, 2).alias("range"))
    return top_per_group(ranged, ["date"], "range").orderBy("date", "station")


def run_temperature_range(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Widest daily range per date, written as headerless CSV sorted by
    date and station."""
    path = out or output_dir(spark, "temperature_range")
    obs = read_table(spark, table_dir, "observations")
    result = computed_once(temperature_range(obs))
    write_csv(result, path)
    return result


def run_station_day_extremes(spark: SparkSession, table_dir: str) -> DataFrame:
    obs = read_table(spark, table_dir, "observations").select("station", "date", "observation", "value", "qflag")
    return station_day_extremes(obs)


def station_tmax_anomalies(observations: DataFrame, degrees: float = 10.0) -> DataFrame:
    """(station, date, tmax, month_mean, departure): station-days whose
    maximum lies more than ``degrees`` from the mean of the station's maxima
    in that month. Flagged and missing (-9999) readings are left out; of
    repeated ones the highest counts."""
    days = (observations.where(F.col("qflag").isNull() & (F.col("observation") == "TMAX") & (F.col("value") != -9999))
            .groupBy("station", "date").agg(F.max("value").alias("tenths"))
            .withColumn("month", F.substring("date", 1, 6)))
    months = days.groupBy("station", "month").agg(F.sum("tenths").alias("total"), F.count("*").alias("n"))
    # Compared in whole tenths times days, so that no rounding decides.
    apart = F.abs(F.col("tenths") * F.col("n") - F.col("total"))
    mean = F.col("total") / F.col("n") / 10
    return (days.join(months, ["station", "month"]).where(apart > degrees * 10 * F.col("n"))
            .select("station", "date", (F.col("tenths") / 10).alias("tmax"), mean.alias("month_mean"),
                    (F.col("tenths") / 10 - mean).alias("departure")))


def run_station_tmax_anomalies(spark: SparkSession, table_dir: str, degrees: float = 10.0) -> DataFrame:
    return station_tmax_anomalies(read_table(spark, table_dir, "observations"), degrees)


def monthly_station_tmax(observations: DataFrame) -> DataFrame:
    """(station, month, days, mean_tmax, min_tmax, max_tmax): unflagged
    daily maxima per station and calendar month ('yyyyMM'), in degrees;
    repeated readings each count."""
    tmax = observations.where(F.col("qflag").isNull() & (F.col("observation") == "TMAX"))
    return (tmax.groupBy("station", F.substring("date", 1, 6).alias("month"))
                .agg(F.count(F.lit(1)).alias("days"), (F.avg("value") / 10.0).alias("mean_tmax"),
                     (F.min("value") / 10.0).alias("min_tmax"), (F.max("value") / 10.0).alias("max_tmax")))


def run_monthly_station_tmax(spark: SparkSession, table_dir: str) -> DataFrame:
    obs = read_table(spark, table_dir, "observations").select("station", "date", "observation", "value", "qflag")
    return monthly_station_tmax(obs)


MONTHLY_STATION_TMAX_SQL = """
SELECT station, substr(date, 1, 6) AS month, count(*) AS days, avg(value) / 10.0 AS mean_tmax,
       min(value) / 10.0 AS min_tmax, max(value) / 10.0 AS max_tmax
FROM observations WHERE qflag IS NULL AND observation = 'TMAX' GROUP BY 1, 2
"""

WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM observations
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

STATION_DAY_EXTREMES_SQL = """
SELECT DISTINCT a.station, a.date, a.value AS tmax, b.value AS tmin
FROM observations a JOIN observations b ON a.station = b.station AND a.date = b.date
WHERE a.qflag IS NULL AND b.qflag IS NULL AND a.observation = 'TMAX' AND b.observation = 'TMIN'
"""

TEMPERATURE_RANGE_SQL = """
WITH p AS (
  SELECT a.date, a.station, round(a.value / 10.0 - b.value / 10.0, 2) AS range
  FROM observations a JOIN observations b ON a.station = b.station AND a.date = b.date
  WHERE a.qflag IS NULL AND b.qflag IS NULL AND a.observation = 'TMAX' AND b.observation = 'TMIN'),
m AS (SELECT date, max(range) AS r FROM p GROUP BY date)
SELECT DISTINCT p.date, p.station, p.range FROM p JOIN m ON p.date = m.date AND p.range = m.r
ORDER BY 1, 2
"""


def fill_tmax_gaps(tmax: DataFrame) -> DataFrame:
    """(station, date, tmax, filled): a maximum for every day from a station's
    first to its last.

    Days without a finite value lie on the straight line between the nearest
    days that have one. Of several values for a day the greatest counts. A
    station's days are sorted in one task; they are bounded by the calendar.
    """
    value = F.col("tmax").cast("double")
    days = (tmax.where(~F.isnan(value) & (F.abs(value) < float("inf")))
            .groupBy("station", "date").agg(F.max(value).alias("value")))
    order = Window.partitionBy("station").orderBy("date")
    spans = days.select("*", F.lead("date").over(order).alias("next"), F.lead("value").over(order).alias("to"))
    spans = spans.withColumn("length", F.coalesce(F.datediff("next", "date"), F.lit(1)))
    step = F.when(F.col("day") == 0, F.col("value")).otherwise(F.col("value") + (F.col("to") - F.col("value")) * F.col("day") / F.col("length"))
    return (spans.withColumn("day", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
            .select("station", F.date_add("date", F.col("day")).alias("date"), F.round(step, 6).alias("tmax"), (F.col("day") > 0).alias("filled")))


def run_fill_tmax_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    return fill_tmax_gaps(read_table(spark, table_dir, "tmax").select("station", "date", "tmax"))


FILL_TMAX_GAPS_SQL = """
WITH d AS (SELECT station, date, max(tmax)::DOUBLE AS v FROM tmax WHERE isfinite(tmax) GROUP BY ALL),
s AS (SELECT *, lead(date) OVER w AS next, lead(v) OVER w AS upto FROM d WINDOW w AS (PARTITION BY station ORDER BY date)),
g AS (SELECT *, unnest(range(coalesce(next - date, 1))) AS i FROM s)
SELECT station, date + i::INTEGER AS date, round(CASE WHEN i = 0 THEN v ELSE v + (upto - v) * i / (next - date) END, 6) AS tmax, i > 0 AS filled FROM g
"""
