"""Customer habits: who spends most, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.session import computed_once
from spindle.sources.readers import read_table

#: Totals are counted in so many ranges to find those that hold a cut point.
RANGES = 1000


def cut_points(totals: DataFrame, value: str, parts: int) -> list:
    """The exact values that cut the rows into ``parts`` equal parts: for each
    k, the smallest value that at least k / parts of all rows don't exceed.

    Rows are counted in ranges of about equal size. Only the ranges that a
    cut falls in are sorted, each on its own, and only their distinct values.
    """
    n = totals.count()
    if not n:
        return []
    edges = sorted(set(totals.agg(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES + 1)], 10 * RANGES)).first()[0]))
    place = F.size(F.filter(F.lit(edges), lambda edge: edge < F.col(value)))
    values = computed_once(totals.groupBy(value).agg(F.count("*").alias("n")).withColumn("place", place))
    before, wanted, cuts = 0, list(range(1, parts + 1)), {}
    for place, held in sorted(values.groupBy("place").agg(F.sum("n")).collect()):
        inside = [k for k in wanted if k * n <= (before + held) * parts]
        if inside:
            cuts[place] = (before, inside)
            wanted = wanted[len(inside):]
        before += held
    order = Window.partitionBy("place").orderBy(value)
    rows = F.broadcast(totals.sparkSession.createDataFrame(
        [(p, b, k) for p, (b, ks) in cuts.items() for k in ks], "place int, before long, k int"))
    running = values.where(F.col("place").isin(list(cuts))).withColumn("upto", F.sum("n").over(order))
    found = (running.join(rows, "place").where(F.col("k") * n <= (F.col("before") + F.col("upto")) * parts)
             .groupBy("k").agg(F.min(value)).collect())
    return [cut for _, cut in sorted(found)]


def customer_spend_deciles(purchases: DataFrame) -> DataFrame:
    """(custid, total_amount, decile, cut_point): customers by their total
    spend, 1 for the lowest tenth to 10, with exact cut points. Equal totals
    share a decile, so some can be empty. Customers without an amount are
    left out."""
    totals = computed_once(purchases.where("amount is not null").groupBy("custid")
                           .agg(F.sum("amount").cast("decimal(17,2)").alias("total_amount")))
    cuts = cut_points(totals, "total_amount", 10)
    if not cuts:
        return totals.selectExpr("*", "0 decile", "total_amount cut_point")
    cuts = F.lit(cuts)
    decile = F.size(F.filter(cuts, lambda cut: cut < F.col("total_amount"))) + 1
    return totals.withColumn("decile", decile).withColumn("cut_point", F.get(cuts, F.col("decile") - 1).cast("decimal(17,2)"))


def customer_retention(purchases: DataFrame) -> DataFrame:
    """(cohort, months_after, customers, share): of the customers who first
    bought in the month ``cohort``, how many bought again so many months
    later. One row per customer, with the months they bought in, is all that
    is shuffled."""
    months = purchases.groupBy("custid").agg(F.collect_set(F.trunc("pdate", "month")).alias("months"))
    active = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .selectExpr("cohort", "cast(12 * (year(month) - year(cohort)) + month(month) - month(cohort) as int) months_after")
              .groupBy("cohort", "months_after").agg(F.count("*").alias("customers")))
    # Everyone of a cohort buys in its first month.
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("share", F.col("customers") / everyone)


def run_customer_spend_deciles(spark: SparkSession, table_dir: str) -> DataFrame:
    return customer_spend_deciles(read_table(spark, table_dir, "purchases").select("custid", "amount"))


def run_customer_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, table_dir, "purchases").select("custid", "pdate"))


CUSTOMER_SPEND_DECILES_SQL = """
WITH t AS (SELECT custid, sum(amount)::DECIMAL(17,2) AS total FROM purchases WHERE amount IS NOT NULL GROUP BY custid),
r AS (SELECT total, count(*) OVER (ORDER BY total) AS upto, count(*) OVER () AS n FROM t),
c AS (SELECT k, min(total) AS cut FROM r, range(1, 11) ks(k) WHERE 10 * upto >= k * n GROUP BY k),
d AS (SELECT t.custid, t.total, min(k) AS decile FROM t JOIN c ON c.cut >= t.total GROUP BY 1, 2)
SELECT custid, total AS total_amount, decile::INTEGER AS decile, cut AS cut_point FROM d JOIN c ON c.k = d.decile
"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT custid, date_trunc('month', pdate)::DATE AS month FROM purchases),
c AS (SELECT custid, min(month) AS cohort FROM m GROUP BY custid),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT c.cohort, date_diff('month', c.cohort, m.month)::INTEGER AS months_after, count(*) AS customers,
       count(*)::DOUBLE / any_value(s.n) AS share
FROM m JOIN c ON m.custid = c.custid JOIN s ON s.cohort = c.cohort GROUP BY 1, 2
"""
