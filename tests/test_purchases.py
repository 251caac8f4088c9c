import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import assert_same
from spindle.operators.relational import exact_median, steps_to_threshold
from spindle.plans import purchases as P

PURCHASE_SCHEMA = "purchid STRING, custid STRING, pmid STRING, amenid STRING, pdate DATE, amount DECIMAL(7,2)"


def test_local_flag_counts_prefix_once(spark):
    customers = spark.createDataFrame(
        [("c1", "V5A1S6"), ("c2", "K1A0B1"), ("c3", None), ("c4", "v5a1s6"), ("c5", "V5")],
        "custid STRING, postalcode STRING")
    prefixes = spark.createDataFrame([("Burnaby", "V5A"), ("Vancouver", "V5A")], "city STRING, pcprefix STRING")
    got = sorted(tuple(r) for r in P.local_customers(customers, prefixes).collect())
    assert got == [("c1", 1), ("c2", 0), ("c3", 0), ("c4", 0), ("c5", 0)]


def test_exact_median_odd_even_nulls(spark):
    rows = [("a", Decimal("1.01")), ("a", Decimal("1.02")), ("b", Decimal("3.00")),
            ("b", Decimal("1.00")), ("b", Decimal("2.00")), ("b", None), ("c", None),
            (None, Decimal("5.00")), (None, Decimal("5.00")), (None, Decimal("7.00"))]
    df = spark.createDataFrame(rows, "k STRING, v DECIMAL(7,2)")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 1.015, "b": 2.0, None: 5.0}


def test_exact_median_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("xyz"), Decimal(rng.randint(-500, 5000)) / 100) for _ in range(2001)]
    df = spark.createDataFrame(rows, "k STRING, v DECIMAL(7,2)")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    for k in "xyz":
        vals = sorted(v for kk, v in rows if kk == k)
        n = len(vals)
        want = float((vals[(n - 1) // 2] + vals[n // 2]) / 2)
        assert got[k] == pytest.approx(want, abs=1e-9)


def test_steps_to_threshold_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        cust = f"c{rng.randint(0, 12)}"
        amount = None if rng.random() < 0.05 else Decimal(rng.randint(-3000, 20000)) / 100
        rows.append((f"p{i:04d}", cust, "m", "a", __import__("datetime").date(2021, 1, rng.randint(1, 9)), amount))
    rows.append(rows[5])  # an exact repeated row
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    got = {r.custid: r.purchases_needed for r in P.purchases_to_threshold(df).collect()}
    want = {}
    for cust in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == cust and r[5] is not None), key=lambda r: (r[4], r[0]))
        total, hit = Decimal(0), None
        for pos, r in enumerate(seq, 1):
            total += r[5]
            if total >= Decimal("500.00"):
                hit = pos
                break
        want[cust] = hit
    assert got == want


def test_steps_example(spark):
    df = spark.createDataFrame([("a", 1, 0.5), ("a", 2, 0.5), ("a", 3, 0.25), ("b", 1, 0.25), ("b", 2, 0.25)],
                               "k STRING, o INT, v DOUBLE")
    got = {r.k: r.steps for r in steps_to_threshold(df.withColumn("d", F.lit(1)), "k", ["d", "o"], "v",
                                                   F.lit(1.0)).collect()}
    assert got == {"a": 2, "b": None}


def test_repeated_purchases_identical_with_nulls(spark):
    d = __import__("datetime").date(2021, 8, 1)
    rows = [("p1", "c", "m", "a", d, None), ("p1", "c", "m", "a", d, None),
            ("p2", "c", "m", "a", d, Decimal("1.00")), ("p2", "c", "m", "a", d, Decimal("2.00")),
            ("p3", "c", "m", "a", d, Decimal("1.00"))]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    got = sorted(tuple(r) for r in P.repeated_purchases(df).collect())
    assert got == [("p1", 2, True), ("p2", 2, False)]


def test_tag_fields(spark):
    # made-up amenity tags for the test
    rows = [("1", "restaurant", None, '{"cuisine": "SUSHI ", "capacity": 12, "website": "w"}'),
            ("2", "restaurant", None, '{"cuisine":"japanese;sushi","capacity":"40"}'),
            ("3", "cafe", "x", "{}"), ("4", "bench", None, None), ("5", "restaurant", None, "[1]"),
            ("6", "restaurant", None, '{"Cuisine": "sushi", "capacity": 1.5}'),
            ("7", "restaurant", None, "not json")]
    df = spark.createDataFrame(rows, "amenid STRING, amenity STRING, amname STRING, tags STRING")
    flat = {r.amenid: (r.cuisine, r.capacity, r.website) for r in P.amenity_tags_flat(df).collect()}
    assert flat == {"1": ("SUSHI ", 12, "w"), "2": ("japanese;sushi", 40, None), "3": (None, None, None),
                    "4": (None, None, None), "5": (None, None, None), "6": (None, None, None),
                    "7": (None, None, None)}
    assert sorted(r.amenid for r in P.sushi_places(df).collect()) == ["1", "2"]


def test_partitioned_table_prunes_and_matches_daily_spend(spark, sf_dir, duck):
    out = os.path.join(tempfile.mkdtemp(prefix="pt-"), "purchases")
    name = "purchases_by_date_test"
    summary = P.run_load_partitioned_purchases(spark, sf_dir, name, out)
    assert_same(summary, duck, P.LOAD_PARTITIONED_PURCHASES_SQL)
    assert any(d.startswith("pdate=") for d in os.listdir(out))
    daily = P.daily_spend(spark.table(name))
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pdate" in plan and "month(pdate" in plan
    assert_same(daily, duck, P.DAILY_SPEND_SQL)
    spark.sql(f"DROP TABLE {name}")
    assert any(d.startswith("pdate=") for d in os.listdir(out))


def test_warehouse_load_counts_and_aborts(spark, sf_dir, duck):
    loc = os.path.join(tempfile.mkdtemp(prefix="wh-"), "db")
    counts = P.run_load_warehouse_tables(spark, sf_dir, "warehouse_test", loc)
    assert_same(counts, duck, P.LOAD_WAREHOUSE_TABLES_SQL)
    tags = spark.sql("SELECT try_variant_get(tags, '$.cuisine', 'string') AS c, "
                     "try_variant_get(tags, '$.no_such_field', 'string') AS m FROM warehouse_test.amenities")
    assert tags.where("m IS NOT NULL").count() == 0 and tags.where("c IS NOT NULL").count() > 0
    bad = spark.createDataFrame([("p1", "c", "m", "a", "2021-13-45", "1.00")],
                                "purchid STRING, custid STRING, pmid STRING, amenid STRING, pdate STRING, amount STRING")
    with pytest.raises(Exception):
        P.load_table(spark, "warehouse_test", "bad_purchases", bad, P.WAREHOUSE_TABLES["purchases"])


def test_origin_groups_and_approx_median(spark, sf_dir, duck):
    exact = {(r.from_bc_non_van, r.from_van): r for r in P.run_spend_by_origin(spark, sf_dir).collect()}
    approx = P.run_approx_spend_by_origin(spark, sf_dir).collect()
    groups = P.origin_groups(spark.read.parquet(os.path.join(sf_dir, "purchases.parquet")),
                             spark.read.parquet(os.path.join(sf_dir, "customers.parquet")),
                             spark.read.parquet(os.path.join(sf_dir, "postal_prefixes.parquet")))
    for r in approx:
        e = exact[(r.from_bc_non_van, r.from_van)]
        assert r["count"] == e["count"] and r.average == pytest.approx(e.average)
        amounts = sorted(float(x.amount) for x in groups.where(
            (F.col("from_bc_non_van") == r.from_bc_non_van) & (F.col("from_van") == r.from_van)
            & F.col("amount").isNotNull()).collect())
        ranks = [i for i, a in enumerate(amounts, 1) if a == r.median_approx]
        assert ranks and min(abs(i - r["count"] / 2) for i in ranks) <= 0.01 * r["count"] + 1


def test_purchase_jobs_match_sql(spark, sf_dir, duck):
    cases = [
        (P.run_local_customers, P.LOCAL_CUSTOMERS_SQL),
        (P.run_spend_by_payment_type, P.SPEND_BY_PAYMENT_TYPE_SQL),
        (P.run_spend_by_origin, P.SPEND_BY_ORIGIN_SQL),
        (P.run_spend_by_cuisine, P.SPEND_BY_CUISINE_SQL),
        (P.run_daily_spend, P.DAILY_SPEND_SQL),
        (P.run_median_spend_by_province, P.MEDIAN_SPEND_BY_PROVINCE_SQL),
        (P.run_spend_by_amenity_type, P.SPEND_BY_AMENITY_TYPE_SQL),
        (P.run_purchases_per_customer, P.PURCHASES_PER_CUSTOMER_SQL),
        (P.run_purchases_to_threshold, P.PURCHASES_TO_THRESHOLD_SQL),
        (P.run_amenity_tags_flat, P.AMENITY_TAGS_FLAT_SQL),
        (P.run_amenity_cuisine_counts, P.AMENITY_CUISINE_COUNTS_SQL),
        (P.run_orphan_purchases, P.ORPHAN_PURCHASES_SQL),
        (P.run_repeated_purchases, P.REPEATED_PURCHASES_SQL),
        (P.run_profile_tables, P.PROFILE_TABLES_SQL),
    ]
    for fn, sql in cases:
        assert_same(fn(spark, sf_dir), duck, sql)
    assert spark.table("local_customers").count() == spark.read.parquet(
        os.path.join(sf_dir, "customers.parquet")).count()


def test_purchase_jobs_on_odd_tables(spark, data_root):
    import duckdb
    from support import TABLES
    odd = os.path.join(data_root, "odd")
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(odd, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for fn, sql in [(P.run_spend_by_origin, P.SPEND_BY_ORIGIN_SQL),
                    (P.run_purchases_to_threshold, P.PURCHASES_TO_THRESHOLD_SQL),
                    (P.run_repeated_purchases, P.REPEATED_PURCHASES_SQL),
                    (P.run_orphan_purchases, P.ORPHAN_PURCHASES_SQL),
                    (P.run_profile_tables, P.PROFILE_TABLES_SQL)]:
        assert_same(fn(spark, odd), con, sql)


def test_bulk_load_from_files_aborts_on_bad_record(spark, tmp_path):
    loc = str(tmp_path / "db")
    P.create_database(spark, "warehouse_files", loc)
    good = tmp_path / "good"
    good.mkdir()
    # made-up purchase rows for the test
    (good / "p.csv").write_text("p1,c1,m1,a1,2021-08-01,12.50\np2,c1,m1,a1,2021-08-02,\n")
    n = P.load_table_from_files(spark, "warehouse_files", "purchases", str(good), "csv",
                                P.WAREHOUSE_TABLES["purchases"])
    assert n == 2
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "p.csv").write_text("p1,c1,m1,a1,2021-08-01,12.50\np2,c1,m1,a1,not-a-date,1.00\n")
    with pytest.raises(Exception):
        P.load_table_from_files(spark, "warehouse_files", "purchases_bad", str(bad), "csv",
                                P.WAREHOUSE_TABLES["purchases"])


def test_exact_summary_keeps_all_null_groups(spark):
    from spindle.operators.relational import exact_summary
    rows = [("a", Decimal("1.00")), ("a", Decimal("3.00")), ("a", None), ("b", None), ("b", None)]
    df = spark.createDataFrame(rows, "k STRING, v DECIMAL(7,2)")
    got = {r.k: (r["count"], r.total, r.average, r.median) for r in exact_summary(df, ["k"], "v").collect()}
    assert got == {"a": (2, Decimal("4.00"), 2.0, 2.0), "b": (0, None, None, None)}
