"""Spend deciles, customers who come back, and the fields of nested tags."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from support import assert_same
from spindle.plans import customers


def spend(spark, totals):
    return spark.createDataFrame([(f"c{i}", None if t is None else Decimal(t)) for i, t in enumerate(totals)], "custid STRING, amount DECIMAL(7,2)")


def test_deciles_of_equal_totals(spark):
    got = sorted(tuple(r)[1:] for r in customers.customer_spend_deciles(spend(spark, [10, 20, 20, 40, None])).collect())
    assert got == [(10, 1, 10), (20, 3, 20), (20, 3, 20), (40, 8, 40)]
    assert customers.customer_spend_deciles(spend(spark, [None])).count() == 0


@pytest.mark.parametrize("ranges", [1, 7, 1000])
def test_cut_points_equal_those_of_a_full_sort(spark, monkeypatch, ranges):
    monkeypatch.setattr(customers, "RANGES", ranges)
    rng = random.Random(ranges)
    for n in (3, 50, 2000):
        totals = [rng.choice([rng.randint(-500, 500), 7]) for _ in range(n)]
        order = sorted(totals)
        want = [order[-(-k * n // 10) - 1] for k in range(1, 11)]
        assert customers.cut_points(spend(spark, totals), "amount", 10) == want


def test_customer_jobs_match_sql(spark, sf_dir, duck):
    found = customers.run_customer_spend_deciles(spark, sf_dir)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    assert_same(found, duck, customers.CUSTOMER_SPEND_DECILES_SQL)
    assert_same(customers.run_customer_retention(spark, sf_dir), duck, customers.CUSTOMER_RETENTION_SQL)


def test_cohorts(spark):
    rows = [("a", "2020-11-30"), ("a", "2020-11-01"), ("a", "2021-01-05"), ("b", "2020-11-09"), ("c", "2021-01-01"), ("c", "2021-01-01")]
    df = spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, d in rows], "custid STRING, pdate DATE")
    got = sorted(tuple(r) for r in customers.customer_retention(df).collect())
    assert got == [(dt.date(2020, 11, 1), 0, 2, 1.0), (dt.date(2020, 11, 1), 2, 1, 0.5), (dt.date(2021, 1, 1), 0, 1, 1.0)]
