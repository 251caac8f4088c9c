"""Web-server access-log jobs: validation, per-host/day/path traffic,
host correlation, and a keyed log table with idempotent reloads.

Only lines that follow the log grammar (see ``spindle.functions.logs``)
count; the rest are quarantined as they are. Every aggregate is a partial
aggregation, so a crawler host that sends a large share of the requests
is pre-summed in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle import schemas
from spindle.functions.logs import calendar_date, parse_log_lines, valid_log_lines
from spindle.operators.relational import pearson, top_per_group, upsert
from spindle.session import output_dir
from spindle.sources.readers import read_keyed_table, read_table, spread_input
from spindle.sources.writers import append_keyed_table

LOG_COLUMNS = ["host", "datetime", "path", "bytes", "id"]
LOG_KEY = ["host", "id"]


def read_access_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw log lines."""
    return spread_input(read_table(spark, table_dir, "access_log"))


def host_request_bytes(lines: DataFrame) -> DataFrame:
    """(host, requests, bytes) over valid lines."""
    valid = parse_log_lines(lines).where("valid")
    return valid.groupBy("host").agg(F.count(F.lit(1)).alias("requests"),
                                     F.sum("bytes").alias("bytes"))


def daily_log_traffic(lines: DataFrame) -> DataFrame:
    """(day, requests, bytes) per calendar date of the request time as
    written; lines with an impossible date are left out."""
    valid = parse_log_lines(lines).where("valid").withColumn("day", calendar_date(F.col("time_text")))
    return (valid.where("day is not null").groupBy("day")
                 .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))


def total_log_bytes(lines: DataFrame) -> DataFrame:
    """One row: valid lines and their bytes."""
    valid = parse_log_lines(lines).where("valid")
    return valid.agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))


def path_status_mix(lines: DataFrame) -> DataFrame:
    """(path, status_class, requests) over valid lines: the class is 1xx to
    5xx by the first digit of a three-digit status, else other."""
    status = F.when(F.col("status").rlike(r"^[1-5][0-9]{2}\z"), F.concat(F.substring("status", 1, 1), F.lit("xx"))).otherwise("other")
    return (parse_log_lines(lines).where("valid").groupBy("path", status.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests")))


def requests_per_path(lines: DataFrame) -> DataFrame:
    """(path, requests, bytes) per requested path, compared exactly."""
    valid = parse_log_lines(lines).where("valid")
    return valid.groupBy("path").agg(F.count(F.lit(1)).alias("requests"),
                                     F.sum("bytes").alias("bytes"))


def log_correlation(lines: DataFrame) -> DataFrame:
    """(r, r2): correlation across hosts of request count and bytes."""
    per_host = host_request_bytes(lines)
    return pearson(per_host, "requests", "bytes")


def host_hourly_peaks(lines: DataFrame) -> DataFrame:
    """(host, hour, requests): for each host, the clock hours
    ('yyyy-MM-dd HH' of the wall-clock time) with its most valid requests,
    ties kept; lines with an impossible date are left out. Counting is a
    partial aggregation and the per-host leaders a partial group limit, so
    a crawler host is never gathered into one task."""
    valid = valid_log_lines(lines).where(F.col("datetime").isNotNull())
    hourly = valid.groupBy("host", F.date_format("datetime", "yyyy-MM-dd HH").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"))
    return top_per_group(hourly, ["host"], "requests")


def run_host_hourly_peaks(spark: SparkSession, table_dir: str) -> DataFrame:
    return host_hourly_peaks(read_access_log(spark, table_dir))


def visitor_sessions(lines: DataFrame) -> DataFrame:
    """(host, started, ended, requests, bytes) of each visit: a host's valid
    requests with at most 30 minutes from one to the next, over all files.

    Requests in the same half hour always belong together, so they are summed
    first, in every task before the shuffle. Visits are then put together
    from a host's half hours, at most 48 a day however busy it is.
    """
    idle = F.expr("INTERVAL 30 MINUTES")
    half_hour = [F.to_date("datetime"), F.hour("datetime"), F.minute("datetime") >= 30]
    parts = valid_log_lines(lines).where("datetime is not null").groupBy("host", *half_hour).agg(
        F.min("datetime").alias("started"), F.max("datetime").alias("ended"),
        F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    order = Window.partitionBy("host").orderBy("started")
    first = F.coalesce(F.col("started") > F.lag("ended").over(order) + idle, F.lit(True))
    visits = parts.select("host", "started", "ended", "requests", "bytes", first.cast("int").alias("first"))
    return (visits.withColumn("visit", F.sum("first").over(order)).groupBy("host", "visit")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")).drop("visit"))


def run_visitor_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return visitor_sessions(read_access_log(spark, table_dir))


def malformed_log_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line) of every row whose line breaks the grammar."""
    return (parse_log_lines(lines).where(~F.col("valid")).select("file_name", "line"))


def counted_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line, copies, host): each distinct line of a file, counted
    in every task before the shuffle. ``host`` is the text before the first
    space, which is the host if the line is valid."""
    return (lines.groupBy("file_name", "line").agg(F.count("*").alias("copies"))
            .withColumn("host", F.substring_index("line", " ", 1)))


def load_logs(lines: DataFrame) -> DataFrame:
    """Typed log rows (host, datetime, path, bytes, id) of valid lines.

    ``id`` is the hex MD5 of the log file name, the line and the line's
    occurrence number among identical lines of that file. It is unique per row
    and depends only on the log's content: loading the same log again, however
    it is stored, reproduces every id.

    Identical lines differ in nothing but that number. So they are counted,
    and each distinct line is parsed once and written as often as it was
    counted. ``lines`` may come from :func:`counted_lines` already.
    """
    counted = lines if "copies" in lines.columns else counted_lines(lines)
    valid = valid_log_lines(counted.drop("host")).withColumn("occurrence", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    ident = F.md5(F.concat_ws("\n", "file_name", "line", F.col("occurrence").cast("string")))
    return valid.select("host", "datetime", "path", "bytes", ident.alias("id"))


def write_log_table(logs: DataFrame, path: str) -> None:
    """Append to the keyed log table at ``path``, clustered by host.

    ``logs`` are rows of the table, or :func:`counted_lines`. Those are parsed
    after they are clustered, as a line takes less room than its row with id.
    """
    derive = load_logs if "copies" in logs.columns else None
    append_keyed_table(logs if derive else logs.select(*LOG_COLUMNS), LOG_KEY, derive=derive, fmt="parquet", path=path)


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed_table(spark, "parquet", path=path).select(*LOG_COLUMNS)


def run_load_logs(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Parse the access log into the keyed log table and return it."""
    path = out or output_dir(spark, "load_logs")
    write_log_table(counted_lines(read_access_log(spark, table_dir)), path)
    return read_log_table(spark, path)


def run_log_correlation_from_table(spark: SparkSession, table_dir: str,
                                   out: str | None = None) -> DataFrame:
    """Host correlation computed from the keyed log table, read back by
    format and options after loading it from the access log."""
    path = out or output_dir(spark, "log_table")
    write_log_table(counted_lines(read_access_log(spark, table_dir)), path)
    logs = read_keyed_table(spark, "parquet", path=path)
    per_host = logs.groupBy("host").agg(F.count(F.lit(1)).alias("requests"),
                                        F.sum("bytes").alias("bytes"))
    return pearson(per_host, "requests", "bytes")


def run_upsert_logs(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Load the logs, merge a second load into them (an update replaces
    the row with the same (host, id)), and write the merged table to a new
    path."""
    base_path = out or output_dir(spark, "upsert_logs")
    write_log_table(counted_lines(read_access_log(spark, table_dir)),
                    f"{base_path}/v1")
    base = read_log_table(spark, f"{base_path}/v1")
    updates = load_logs(read_access_log(spark, table_dir))
    merged = upsert(base, updates, LOG_KEY)
    write_log_table(merged, f"{base_path}/v2")
    return read_log_table(spark, f"{base_path}/v2")


def run_malformed_log_lines(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Write the rejected lines to a quarantine folder and return them."""
    path = out or output_dir(spark, "malformed_log_lines")
    malformed_log_lines(read_access_log(spark, table_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.ACCESS_LOG).parquet(path)


def run_host_request_bytes(spark: SparkSession, table_dir: str) -> DataFrame:
    return host_request_bytes(read_access_log(spark, table_dir))


def run_daily_log_traffic(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily_log_traffic(read_access_log(spark, table_dir))


def run_path_status_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    return path_status_mix(read_access_log(spark, table_dir))


def run_total_log_bytes(spark: SparkSession, table_dir: str) -> DataFrame:
    return total_log_bytes(read_access_log(spark, table_dir))


def run_requests_per_path(spark: SparkSession, table_dir: str) -> DataFrame:
    return requests_per_path(read_access_log(spark, table_dir))


def run_log_correlation(spark: SparkSession, table_dir: str) -> DataFrame:
    return log_correlation(read_access_log(spark, table_dir))


# DuckDB's RE2 spelling of the same grammar; RE2 has no \z, and
# regexp_full_match anchors the whole text instead.
_WS = r"\x09-\x0d\x1c-\x1f\x85\p{Z}"
_DUCK_LINE = (rf"([^{_WS}]+) - - \[([^{_WS}]+) [+-][0-9]+\] "
              rf"\"([A-Z]+) ([^{_WS}]+) HTTP/[0-9]\.[0-9]\" ([0-9]+) ([0-9]+)")

VALID_LOG_LINES_SQL = rf"""
SELECT * FROM (
  SELECT file_name, line,
         regexp_extract(line, '^{_DUCK_LINE}$', 1) AS host,
         regexp_extract(line, '^{_DUCK_LINE}$', 2) AS time_text,
         regexp_extract(line, '^{_DUCK_LINE}$', 4) AS path,
         TRY_CAST(regexp_extract(line, '^{_DUCK_LINE}$', 6) AS INTEGER) AS bytes
  FROM access_log WHERE regexp_full_match(line, '{_DUCK_LINE}'))
WHERE bytes IS NOT NULL
"""

HOST_REQUEST_BYTES_SQL = f"""
SELECT host, count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM ({VALID_LOG_LINES_SQL}) GROUP BY host
"""

DAILY_LOG_TRAFFIC_SQL = f"""
SELECT d AS day, count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM (
  SELECT bytes, try_strptime(time_text, '%d/%b/%Y:%H:%M:%S')::DATE AS d FROM ({VALID_LOG_LINES_SQL}))
WHERE d IS NOT NULL GROUP BY d
"""

TOTAL_LOG_BYTES_SQL = f"""
SELECT count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM ({VALID_LOG_LINES_SQL})
"""

REQUESTS_PER_PATH_SQL = f"""
SELECT path, count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM ({VALID_LOG_LINES_SQL}) GROUP BY path
"""

LOG_CORRELATION_SQL = f"""
WITH h AS (SELECT host, count(*)::DOUBLE AS x, sum(bytes)::DOUBLE AS y FROM ({VALID_LOG_LINES_SQL}) GROUP BY host),
r AS (SELECT CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL
                  ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r FROM h)
SELECT r, r * r AS r2 FROM r
"""

HOST_HOURLY_PEAKS_SQL = f"""
WITH h AS (
  SELECT host, strftime(t, '%Y-%m-%d %H') AS hour, count(*) AS requests FROM (
    SELECT host, try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') AS t FROM ({VALID_LOG_LINES_SQL}))
  WHERE t IS NOT NULL GROUP BY 1, 2),
m AS (SELECT host, max(requests) AS r FROM h GROUP BY host)
SELECT h.host, h.hour, h.requests FROM h JOIN m ON h.host = m.host AND h.requests = m.r
"""

MALFORMED_LOG_LINES_SQL = f"""
SELECT file_name, line FROM access_log
EXCEPT ALL
SELECT file_name, line FROM ({VALID_LOG_LINES_SQL})
"""

VISITOR_SESSIONS_SQL = f"""
WITH l AS (
  SELECT host, bytes, try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') AS t FROM ({VALID_LOG_LINES_SQL})),
f AS (SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true)::INTEGER AS first
      FROM l WHERE t IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY t)),
v AS (SELECT *, sum(first) OVER (PARTITION BY host ORDER BY t) AS visit FROM f)
SELECT host, min(t) AS started, max(t) AS ended, count(*) AS requests, sum(bytes)::BIGINT AS bytes
FROM v GROUP BY host, visit
"""
