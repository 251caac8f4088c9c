"""Star-schema purchase analytics: purchases (fact) against customers,
payment methods, amenities and postal prefixes (dimensions).

Joins are left to the optimizer, which broadcasts a dimension when its
file statistics are under the broadcast threshold and otherwise shuffles
with adaptive skew splitting (a few popular restaurants and very active
customers take a large share of purchases). The one join against a tiny
lookup, the postal prefixes, is broadcast after an explicit size check.
Means are exact decimal sums over counts; medians are computed from
per-amount counts (see ``exact_summary``), so a group holding most
purchases needs memory for its distinct amounts only.
"""

from __future__ import annotations

import uuid

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle import schemas
from spindle.functions.json_tags import tag_integer, tag_text
from spindle.operators.relational import (exact_mean, exact_summary,
                                          membership_flag, steps_to_threshold)
from spindle.session import output_dir
from spindle.sources.readers import read_table

PREFIX_LENGTH = 3
LOCAL_PROVINCE = "BC"


# ------------------------------------------------------------ customers

def local_customers(customers: DataFrame, prefixes: DataFrame, *others: str) -> DataFrame:
    """(custid, ``others``, in_vancouver): 1 when the first three characters
    of the postal code, as stored, are a listed prefix."""
    flagged = membership_flag(customers.select("custid", "postalcode", *others),
                              F.substring("postalcode", 1, PREFIX_LENGTH),
                              prefixes, "pcprefix", "in_vancouver")
    return flagged.select("custid", *others, F.col("in_vancouver").cast("int").alias("in_vancouver"))


def run_local_customers(spark: SparkSession, table_dir: str,
                        view_name: str = "local_customers") -> DataFrame:
    """Flag customers as local and register the result as a view."""
    result = local_customers(read_table(spark, table_dir, "customers"),
                             read_table(spark, table_dir, "postal_prefixes"))
    result.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _amount_stats(grouped, amount="amount"):
    return [F.count(amount).alias("count"), exact_mean(F.col(amount)).alias("average")]


# ---------------------------------------------------------------- spend

def spend_by_payment_type(purchases: DataFrame, customers: DataFrame,
                          methods: DataFrame, province: str = "ON") -> DataFrame:
    """(mtype, avg_amount) for purchases of customers in ``province``."""
    joined = (purchases.select("custid", "pmid", "amount")
              .join(customers.where(F.col("province") == province).select("custid"), "custid")
              .join(methods.select("pmid", "mtype"), "pmid"))
    return joined.groupBy("mtype").agg(exact_mean(F.col("amount")).alias("avg_amount"))


def origin_groups(purchases: DataFrame, customers: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Purchases with (from_bc_non_van, from_van) customer origin flags."""
    joined = purchases.select("custid", "amount").join(local_customers(customers, prefixes, "province"), "custid")
    return joined.select(
        (F.coalesce(F.col("province") == LOCAL_PROVINCE, F.lit(False))
         & (F.col("in_vancouver") == 0)).alias("from_bc_non_van"),
        (F.col("in_vancouver") == 1).alias("from_van"), "amount")


def spend_by_origin(purchases: DataFrame, customers: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Count, exact mean and exact median per origin group, sorted by
    median."""
    keys = ["from_bc_non_van", "from_van"]
    summary = exact_summary(origin_groups(purchases, customers, prefixes), keys, "amount")
    return summary.select(*keys, "count", "average", "median").orderBy("median")


def approx_spend_by_origin(purchases: DataFrame, customers: DataFrame, prefixes: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """As :func:`spend_by_origin` with an approximate median (a sketch with
    rank error about count/accuracy), for value domains too wide for
    exact medians."""
    groups = origin_groups(purchases, customers, prefixes)
    return (groups.groupBy("from_bc_non_van", "from_van")
                  .agg(*_amount_stats(groups),
                       F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("median_approx")))


def sushi_places(amenities: DataFrame, term: str = "sushi") -> DataFrame:
    """Restaurants whose cuisine tag contains ``term`` in any ASCII case."""
    cuisine = tag_text(F.col("tags"), "cuisine")
    return (amenities.where((F.col("amenity") == "restaurant") & cuisine.rlike(f"(?i){term}"))
                     .select("amenid"))


def spend_by_cuisine(purchases: DataFrame, amenities: DataFrame, customers: DataFrame,
                     prefixes: DataFrame, term: str = "sushi") -> DataFrame:
    """(avg_amount, in_vancouver) at restaurants serving ``term``."""
    places = sushi_places(amenities, term)
    locals_ = local_customers(customers, prefixes)
    joined = (purchases.select("custid", "amenid", "amount").join(places, "amenid")
                       .join(locals_, "custid"))
    return (joined.groupBy("in_vancouver").agg(exact_mean(F.col("amount")).alias("avg_amount"))
                  .select("avg_amount", "in_vancouver").orderBy("in_vancouver"))


def daily_spend(purchases: DataFrame, month: int = 8, before_day: int = 6) -> DataFrame:
    """(pdate, avg_amount) for the first days of a month in any year;
    on a date-partitioned table the filter prunes partitions."""
    days = purchases.where((F.month("pdate") == month) & (F.dayofmonth("pdate") < before_day))
    return (days.groupBy("pdate").agg(exact_mean(F.col("amount")).alias("avg_amount"))
                .orderBy("pdate"))


def median_spend_by_province(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count, exact mean and exact median amount per customer province."""
    joined = purchases.select("custid", "amount").join(customers.select("custid", "province"), "custid")
    return exact_summary(joined, ["province"], "amount").select("province", "count", "average", "median")


def spend_by_amenity_type(purchases: DataFrame, amenities: DataFrame) -> DataFrame:
    """Purchases, mean and total spend per amenity type."""
    joined = purchases.select("amenid", "amount").join(amenities.select("amenid", "amenity"), "amenid")
    return joined.groupBy("amenity").agg(
        F.count(F.lit(1)).alias("purchases"), exact_mean(F.col("amount")).alias("avg_amount"),
        F.sum("amount").alias("total_amount"))


def spend_report(purchases: DataFrame, customers: DataFrame, amenities: DataFrame) -> DataFrame:
    """Purchases, distinct customers and spend by province and amenity type,
    with subtotals for each province, each type and everything.

    ``all_provinces`` and ``all_types`` mark the subtotals, as a NULL province
    also stands for customers without one. A customer's purchases at a place
    are added up before the joins.
    """
    spent = purchases.groupBy("custid", "amenid").agg(F.count("*").alias("n"), F.sum("amount").alias("spent"))
    rows = spent.join(customers.select("custid", "province"), "custid").join(amenities.select("amenid", "amenity"), "amenid")
    return rows.cube("province", "amenity").agg(
        (F.grouping("province") == 1).alias("all_provinces"), (F.grouping("amenity") == 1).alias("all_types"),
        F.sum("n").alias("purchases"), F.countDistinct("custid").alias("customers"),
        F.sum("spent").cast("decimal(17,2)").alias("total_amount"))


def run_spend_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return spend_report(*(read_table(spark, table_dir, name) for name in ("purchases", "customers", "amenities")))


SPEND_REPORT_SQL = """
SELECT province, amenity, grouping(province) = 1 AS all_provinces, grouping(amenity) = 1 AS all_types,
       count(*) AS purchases, count(DISTINCT custid) AS customers, sum(amount)::DECIMAL(17,2) AS total_amount
FROM purchases JOIN customers USING (custid) JOIN amenities USING (amenid)
GROUP BY CUBE (province, amenity) HAVING count(*) > 0
"""


def purchases_per_customer(purchases: DataFrame) -> DataFrame:
    """Purchases, total spend and first and last date per customer."""
    return purchases.groupBy("custid").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total_amount"),
        F.min("pdate").alias("first_pdate"), F.max("pdate").alias("last_pdate"))


def purchases_to_threshold(purchases: DataFrame, threshold: Decimal = Decimal("500.00")) -> DataFrame:
    """Per customer, the number of purchases (by date, then id) until the
    running spend first reaches ``threshold``; NULL if it never does."""
    return steps_to_threshold(purchases, "custid", ["pdate", "purchid"], "amount",
                              F.lit(threshold), out="purchases_needed")


# ------------------------------------------------------------ amenities

def amenity_tags_flat(amenities: DataFrame) -> DataFrame:
    """Typed columns from the open JSON tags."""
    tags = F.col("tags")
    return amenities.select("amenid", "amenity", "amname",
                            tag_text(tags, "cuisine").alias("cuisine"),
                            tag_text(tags, "opening_hours").alias("opening_hours"),
                            tag_text(tags, "website").alias("website"),
                            tag_integer(tags, "capacity").alias("capacity"))


def amenity_cuisine_counts(amenities: DataFrame) -> DataFrame:
    """(cuisine, amenities, restaurants) per distinct cuisine text."""
    flat = amenities.select("amenity", tag_text(F.col("tags"), "cuisine").alias("cuisine"))
    return (flat.where(F.col("cuisine").isNotNull()).groupBy("cuisine")
                .agg(F.count(F.lit(1)).alias("amenities"),
                     F.count(F.when(F.col("amenity") == "restaurant", 1)).alias("restaurants")))


# -------------------------------------------------------------- quality

def orphan_purchases(purchases: DataFrame, customers: DataFrame, methods: DataFrame,
                     amenities: DataFrame) -> DataFrame:
    """Purchases whose customer, payment method or amenity does not
    resolve, or whose payment method belongs to another customer."""
    c = customers.select(F.col("custid").alias("_c"))
    m = methods.select(F.col("pmid").alias("_m"), F.col("custid").alias("_mc"))
    a = amenities.select(F.col("amenid").alias("_a"))
    joined = (purchases.select("purchid", "custid", "pmid", "amenid")
              .join(c, F.col("custid") == F.col("_c"), "left")
              .join(m, F.col("pmid") == F.col("_m"), "left")
              .join(a, F.col("amenid") == F.col("_a"), "left"))
    flags = joined.select(
        "purchid",
        F.col("_c").isNull().alias("bad_customer"),
        F.col("_m").isNull().alias("bad_payment"),
        (F.col("_m").isNotNull() & ~F.col("_mc").eqNullSafe(F.col("custid"))).alias("foreign_payment"),
        F.col("_a").isNull().alias("bad_amenity"))
    return flags.where("bad_customer OR bad_payment OR foreign_payment OR bad_amenity")


def repeated_purchases(purchases: DataFrame) -> DataFrame:
    """(purchid, copies, identical) for ids on two or more rows; rows are
    identical when equal in every column, NULLs equal to NULLs."""
    row = F.struct(*[F.col(c) for c in purchases.columns])
    return (purchases.groupBy("purchid")
                     .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"),
                          F.max(row).alias("_hi"))
                     .where(F.col("copies") > 1)
                     .select("purchid", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


# ------------------------------------------------------------- profiles

PROFILE_SCHEMA = "table_name STRING, metric STRING, key STRING, value DOUBLE"


def profile_tables(customers: DataFrame, methods: DataFrame, purchases: DataFrame,
                   amenities: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(table_name, metric, key, value) rows describing the tables."""
    def rows(df, name):
        return df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit(name).alias("table_name"), F.lit("rows").alias("metric"),
            F.lit(None).cast("string").alias("key"), "value")

    def by(df, name, column):
        return df.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("metric"),
            F.col(column).cast("string").alias("key"), "value")

    span = purchases.agg(F.min("pdate").alias("lo"), F.max("pdate").alias("hi"))
    dates = span.select(F.lit("purchases").alias("table_name"),
                        F.explode(F.array(
                            F.struct(F.lit("first_pdate").alias("metric"), F.col("lo").cast("string").alias("key")),
                            F.struct(F.lit("last_pdate").alias("metric"), F.col("hi").cast("string").alias("key")),
                        )).alias("_m")).select("table_name", "_m.metric", "_m.key",
                                               F.lit(None).cast("double").alias("value"))
    amounts = exact_summary(purchases.select(F.lit(1).alias("_all"), "amount"), ["_all"], "amount")
    mean_median = amounts.select(F.lit("purchases").alias("table_name"), F.explode(F.array(
        F.struct(F.lit("avg_amount").alias("metric"), F.col("average").alias("value")),
        F.struct(F.lit("median_amount").alias("metric"), F.col("median").alias("value")),
    )).alias("_m")).select("table_name", "_m.metric", F.lit(None).cast("string").alias("key"), "_m.value")
    parts = [rows(customers, "customers"), rows(methods, "paymentmethods"),
             rows(purchases, "purchases"), rows(amenities, "amenities"),
             rows(prefixes, "postal_prefixes"), by(amenities, "amenities", "amenity"),
             by(methods, "paymentmethods", "mtype"), by(customers, "customers", "province"),
             dates, mean_median]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------- warehouse

WAREHOUSE_TABLES = {
    "customers": schemas.CUSTOMERS,
    "paymentmethods": schemas.PAYMENTMETHODS,
    "purchases": schemas.PURCHASES,
    "amenities": schemas.AMENITIES,
    "postal_prefixes": schemas.POSTAL_PREFIXES,
}


def typed_for_load(df: DataFrame, schema: T.StructType, open_json: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column to its declared type; the load aborts on the first
    record that does not fit, whatever the session's ANSI setting. Columns in
    ``open_json`` become VARIANT, failing on malformed JSON."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.name in open_json:
            cols.append(F.parse_json(c).alias(field.name))
        else:
            fitted = c.try_cast(field.dataType)
            odd = F.raise_error(F.concat(F.lit(f"{field.name} does not fit its type: "), c.cast("string")))
            cols.append(F.when(c.isNotNull() & fitted.isNull(), odd.cast(field.dataType)).otherwise(fitted).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, database: str, name: str, df: DataFrame,
               schema: T.StructType, open_json: tuple[str, ...] = ()) -> int:
    """Drop ``database.name`` if present, then create it from ``df`` with
    the declared types; returns the loaded row count."""
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    typed_for_load(df, schema, open_json).write.format("parquet").saveAsTable(qualified)
    return spark.table(qualified).count()


def load_table_from_files(spark: SparkSession, database: str, name: str, path: str,
                          fmt: str, schema: T.StructType | str) -> int:
    """Drop ``database.name`` if present, then bulk-load it from headerless
    CSV or JSON-lines files with the declared schema. The scan runs in
    FAILFAST mode, so the load aborts on the first record that does not
    fit; a VARIANT column in the schema keeps an open JSON value."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    df = reader.option("header", "false").csv(path) if fmt == "csv" else reader.json(path)
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    df.write.format("parquet").saveAsTable(qualified)
    return spark.table(qualified).count()


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def drop_tables(spark: SparkSession, names: list[str], database: str | None = None,
                drop_database: bool = False) -> None:
    """Drop tables if present (external files survive), optionally the
    database itself."""
    for name in names:
        qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    if drop_database and database:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")


def fresh_name(name: str) -> str:
    """A catalog name that nothing has yet."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def run_load_warehouse_tables(spark: SparkSession, table_dir: str, database: str | None = None,
                              location: str | None = None) -> DataFrame:
    """Drop, create and load the five warehouse tables; report row counts.
    Without ``database`` they go to a fresh one."""
    database = database or fresh_name("warehouse")
    create_database(spark, database, location or output_dir(spark, "warehouse"))
    counts = []
    for name, schema in WAREHOUSE_TABLES.items():
        df = read_table(spark, table_dir, name)
        opened = ("tags",) if name == "amenities" else ()
        counts.append((name, load_table(spark, database, name, df, schema, opened)))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


# ---------------------------------------------------------- partitioned

PARTITIONED_COLUMNS = ["purchid", "custid", "pmid", "amenid", "amount"]


def write_partitioned_purchases(purchases: DataFrame, path: str) -> None:
    """Headerless CSV folders ``pdate=YYYY-MM-DD``.

    Range partitioning on (pdate, purchid) keeps each date's rows in few
    files, splits a busy date over several write tasks, and keeps the
    write parallel however small the table is. Its sampling pass re-reads
    only a plain scan here, so it costs little.
    """
    n = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (purchases.select(*PARTITIONED_COLUMNS, "pdate")
              .repartitionByRange(n, "pdate", "purchid")
              .sortWithinPartitions("pdate", "purchid")
              .write.mode("errorifexists").option("header", "false")
              .partitionBy("pdate").csv(path))


def create_partitioned_table(spark: SparkSession, name: str, path: str, replace: bool = False) -> None:
    """External CSV table over ``path`` partitioned by pdate, with every
    partition folder registered. Dropping it leaves the files. An existing
    table of that name is an error unless the caller asks to ``replace`` it."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"""
        CREATE TABLE {name} (purchid STRING, custid STRING, pmid STRING, amenid STRING,
                             amount DECIMAL(7,2), pdate DATE)
        USING csv OPTIONS (header 'false') PARTITIONED BY (pdate) LOCATION '{path}'""")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def partition_summary(table: DataFrame) -> DataFrame:
    return table.groupBy("pdate").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.sum("amount").alias("total_amount"))


def run_load_partitioned_purchases(spark: SparkSession, table_dir: str,
                                   table_name: str | None = None, out: str | None = None,
                                   replace: bool = False) -> DataFrame:
    """Store purchases as date folders, expose them as an external table
    with all partitions registered, and report each partition. Without
    ``table_name`` the table gets a fresh name."""
    table_name = table_name or fresh_name("purchases_by_date")
    path = out or output_dir(spark, "purchases_by_date")
    write_partitioned_purchases(read_table(spark, table_dir, "purchases"), path)
    create_partitioned_table(spark, table_name, path, replace)
    registered = spark.sql(f"SHOW PARTITIONS {table_name}").select(
        F.regexp_extract("partition", r"pdate=(.*)", 1).cast("date").alias("pdate"))
    return registered.join(partition_summary(spark.table(table_name)), "pdate", "left")


def run_drop_warehouse_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the warehouse tables and the external purchases table under fresh
    names, drop them all, and report the rows each had and those still in the
    external table's files."""
    database, table, path = fresh_name("warehouse"), fresh_name("purchases_by_date"), output_dir(spark, "purchases_by_date")
    loaded = run_load_warehouse_tables(spark, table_dir, database).collect()  # five rows
    write_partitioned_purchases(read_table(spark, table_dir, "purchases"), path)
    create_partitioned_table(spark, table, path)
    held = spark.table(table).count()
    drop_tables(spark, [table])
    drop_tables(spark, list(WAREHOUSE_TABLES), database, drop_database=True)
    files = spark.read.schema("purchid STRING, custid STRING, pmid STRING, amenid STRING, amount DECIMAL(7,2), pdate DATE")
    return spark.createDataFrame([(r.table_name, r.row_count, None) for r in loaded]
                                 + [("purchases_by_date", held, files.csv(path).count())],
                                 "table_name STRING, rows_before BIGINT, rows_in_files BIGINT")


# ------------------------------------------------------------- runners

def _t(spark, table_dir, name):
    return read_table(spark, table_dir, name)


def run_spend_by_payment_type(spark: SparkSession, table_dir: str) -> DataFrame:
    return spend_by_payment_type(_t(spark, table_dir, "purchases"), _t(spark, table_dir, "customers"),
                                 _t(spark, table_dir, "paymentmethods"))


def run_spend_by_origin(spark: SparkSession, table_dir: str) -> DataFrame:
    return spend_by_origin(_t(spark, table_dir, "purchases"), _t(spark, table_dir, "customers"),
                           _t(spark, table_dir, "postal_prefixes"))


def run_approx_spend_by_origin(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx_spend_by_origin(_t(spark, table_dir, "purchases"), _t(spark, table_dir, "customers"),
                                  _t(spark, table_dir, "postal_prefixes"))


def run_spend_by_cuisine(spark: SparkSession, table_dir: str) -> DataFrame:
    return spend_by_cuisine(_t(spark, table_dir, "purchases"), _t(spark, table_dir, "amenities"),
                            _t(spark, table_dir, "customers"), _t(spark, table_dir, "postal_prefixes"))


def run_daily_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily_spend(_t(spark, table_dir, "purchases"))


def run_median_spend_by_province(spark: SparkSession, table_dir: str) -> DataFrame:
    return median_spend_by_province(_t(spark, table_dir, "purchases"), _t(spark, table_dir, "customers"))


def run_spend_by_amenity_type(spark: SparkSession, table_dir: str) -> DataFrame:
    return spend_by_amenity_type(_t(spark, table_dir, "purchases"), _t(spark, table_dir, "amenities"))


def run_purchases_per_customer(spark: SparkSession, table_dir: str) -> DataFrame:
    return purchases_per_customer(_t(spark, table_dir, "purchases"))


def run_purchases_to_threshold(spark: SparkSession, table_dir: str) -> DataFrame:
    return purchases_to_threshold(_t(spark, table_dir, "purchases"))


def run_amenity_tags_flat(spark: SparkSession, table_dir: str) -> DataFrame:
    return amenity_tags_flat(_t(spark, table_dir, "amenities"))


def run_amenity_cuisine_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return amenity_cuisine_counts(_t(spark, table_dir, "amenities"))


def run_orphan_purchases(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Write flagged purchases to a quarantine table and return it."""
    path = out or output_dir(spark, "orphan_purchases")
    flagged = orphan_purchases(_t(spark, table_dir, "purchases"), _t(spark, table_dir, "customers"),
                               _t(spark, table_dir, "paymentmethods"), _t(spark, table_dir, "amenities"))
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_repeated_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    return repeated_purchases(_t(spark, table_dir, "purchases"))


def run_profile_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile_tables(_t(spark, table_dir, "customers"), _t(spark, table_dir, "paymentmethods"),
                          _t(spark, table_dir, "purchases"), _t(spark, table_dir, "amenities"),
                          _t(spark, table_dir, "postal_prefixes"))


# ------------------------------------------------------------------ SQL

_LOCAL = """
SELECT c.custid, CASE WHEN EXISTS (SELECT 1 FROM postal_prefixes p
                                   WHERE p.pcprefix = substr(c.postalcode, 1, 3)) THEN 1 ELSE 0 END AS in_vancouver
FROM customers c
"""

LOCAL_CUSTOMERS_SQL = _LOCAL

SPEND_BY_PAYMENT_TYPE_SQL = """
SELECT m.mtype, sum(p.amount)::DOUBLE / count(p.amount) AS avg_amount
FROM purchases p JOIN customers c ON p.custid = c.custid JOIN paymentmethods m ON p.pmid = m.pmid
WHERE c.province = 'ON' GROUP BY m.mtype
"""

_ORIGIN = f"""
SELECT coalesce(c.province = 'BC', false) AND l.in_vancouver = 0 AS from_bc_non_van,
       l.in_vancouver = 1 AS from_van, p.amount
FROM purchases p JOIN customers c ON p.custid = c.custid JOIN ({_LOCAL}) l ON l.custid = c.custid
"""

SPEND_BY_ORIGIN_SQL = f"""
SELECT from_bc_non_van, from_van, count(amount) AS count, sum(amount)::DOUBLE / count(amount) AS average,
       quantile_cont(amount::DOUBLE, 0.5) AS median
FROM ({_ORIGIN}) GROUP BY 1, 2 ORDER BY median
"""

SPEND_BY_CUISINE_SQL = f"""
SELECT sum(p.amount)::DOUBLE / count(p.amount) AS avg_amount, l.in_vancouver
FROM purchases p
JOIN (SELECT amenid FROM amenities WHERE amenity = 'restaurant'
      AND regexp_matches(json_extract_string(tags, '$.cuisine'), '(?i)sushi')) s ON p.amenid = s.amenid
JOIN ({_LOCAL}) l ON l.custid = p.custid
GROUP BY l.in_vancouver ORDER BY l.in_vancouver
"""

DAILY_SPEND_SQL = """
SELECT pdate, sum(amount)::DOUBLE / count(amount) AS avg_amount FROM purchases
WHERE month(pdate) = 8 AND day(pdate) < 6 GROUP BY pdate ORDER BY pdate
"""

MEDIAN_SPEND_BY_PROVINCE_SQL = """
SELECT c.province, count(p.amount) AS count, sum(p.amount)::DOUBLE / count(p.amount) AS average,
       quantile_cont(p.amount::DOUBLE, 0.5) AS median
FROM purchases p JOIN customers c ON p.custid = c.custid GROUP BY c.province
"""

SPEND_BY_AMENITY_TYPE_SQL = """
SELECT a.amenity, count(*) AS purchases, sum(p.amount)::DOUBLE / count(p.amount) AS avg_amount,
       sum(p.amount) AS total_amount
FROM purchases p JOIN amenities a ON p.amenid = a.amenid GROUP BY a.amenity
"""

PURCHASES_PER_CUSTOMER_SQL = """
SELECT custid, count(*) AS purchases, sum(amount) AS total_amount, min(pdate) AS first_pdate,
       max(pdate) AS last_pdate
FROM purchases GROUP BY custid
"""

PURCHASES_TO_THRESHOLD_SQL = """
WITH r AS (
  SELECT custid, row_number() OVER w AS pos, sum(amount) OVER w AS running
  FROM purchases WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY custid ORDER BY pdate, purchid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT k.custid, min(r.pos)::INTEGER AS purchases_needed
FROM (SELECT DISTINCT custid FROM purchases) k LEFT JOIN r ON r.custid = k.custid AND r.running >= 500.00
GROUP BY k.custid
"""

AMENITY_TAGS_FLAT_SQL = """
SELECT amenid, amenity, amname,
       json_extract_string(tags, '$.cuisine') AS cuisine,
       json_extract_string(tags, '$.opening_hours') AS opening_hours,
       json_extract_string(tags, '$.website') AS website,
       CASE WHEN regexp_full_match(json_extract_string(tags, '$.capacity'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(tags, '$.capacity') AS BIGINT) END AS capacity
FROM amenities
"""

AMENITY_CUISINE_COUNTS_SQL = """
SELECT cuisine, count(*) AS amenities, count(*) FILTER (WHERE amenity = 'restaurant') AS restaurants
FROM (SELECT amenity, json_extract_string(tags, '$.cuisine') AS cuisine FROM amenities)
WHERE cuisine IS NOT NULL GROUP BY cuisine
"""

ORPHAN_PURCHASES_SQL = """
SELECT * FROM (
  SELECT p.purchid,
         NOT EXISTS (SELECT 1 FROM customers c WHERE c.custid = p.custid) AS bad_customer,
         NOT EXISTS (SELECT 1 FROM paymentmethods m WHERE m.pmid = p.pmid) AS bad_payment,
         EXISTS (SELECT 1 FROM paymentmethods m WHERE m.pmid = p.pmid AND m.custid IS DISTINCT FROM p.custid)
           AS foreign_payment,
         NOT EXISTS (SELECT 1 FROM amenities a WHERE a.amenid = p.amenid) AS bad_amenity
  FROM purchases p)
WHERE bad_customer OR bad_payment OR foreign_payment OR bad_amenity
"""

REPEATED_PURCHASES_SQL = """
SELECT purchid, count(*) AS copies,
       count(DISTINCT (purchid, custid, pmid, amenid, pdate, amount)) = 1 AS identical
FROM purchases GROUP BY purchid HAVING count(*) > 1
"""

PROFILE_TABLES_SQL = """
SELECT 'customers' AS table_name, 'rows' AS metric, NULL::VARCHAR AS key, count(*)::DOUBLE AS value FROM customers
UNION ALL SELECT 'paymentmethods', 'rows', NULL, count(*) FROM paymentmethods
UNION ALL SELECT 'purchases', 'rows', NULL, count(*) FROM purchases
UNION ALL SELECT 'amenities', 'rows', NULL, count(*) FROM amenities
UNION ALL SELECT 'postal_prefixes', 'rows', NULL, count(*) FROM postal_prefixes
UNION ALL SELECT 'amenities', 'amenity', amenity, count(*) FROM amenities GROUP BY amenity
UNION ALL SELECT 'paymentmethods', 'mtype', mtype, count(*) FROM paymentmethods GROUP BY mtype
UNION ALL SELECT 'customers', 'province', province, count(*) FROM customers GROUP BY province
UNION ALL SELECT 'purchases', 'first_pdate', min(pdate)::VARCHAR, NULL FROM purchases
UNION ALL SELECT 'purchases', 'last_pdate', max(pdate)::VARCHAR, NULL FROM purchases
UNION ALL SELECT 'purchases', 'avg_amount', NULL, sum(amount)::DOUBLE / count(amount) FROM purchases
UNION ALL SELECT 'purchases', 'median_amount', NULL, quantile_cont(amount::DOUBLE, 0.5) FROM purchases
"""

LOAD_PARTITIONED_PURCHASES_SQL = """
SELECT pdate, count(*) AS n_rows, sum(amount) AS total_amount FROM purchases GROUP BY pdate
"""

LOAD_WAREHOUSE_TABLES_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'paymentmethods', count(*) FROM paymentmethods
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'amenities', count(*) FROM amenities
UNION ALL SELECT 'postal_prefixes', count(*) FROM postal_prefixes
"""
