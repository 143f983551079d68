"""Reports against their plain-SQL statements; approximate aggregates against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from ingot.plans import reports as R
from ingot.plans.snapshot import Snapshot
from tests.sql_compare import assert_same, duckdb_rows

EXACT = [
    "customer_behavior",
    "product_performance",
    "sales_trends",
    "sales_by_country_year",
    "revenue_rollup",
    "customer_cohort_retention",
    "shipping_lead_time",
    "late_shipments",
    "age_band_revenue",
    "customer_rfm",
]


@pytest.fixture(scope="module")
def snap(spark, sf001):
    return Snapshot(spark, sf001)


@pytest.fixture(scope="module")
def odd_snap(spark, odd):
    return Snapshot(spark, odd)


@pytest.mark.parametrize("name", EXACT)
def test_report(spark, sf001, snap, name):
    df = getattr(R, name)(spark, sf001, snap)
    assert assert_same(df, sf001, getattr(R, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", EXACT)
def test_report_on_odd_rows(spark, odd, odd_snap, name):
    df = getattr(R, name)(spark, odd, odd_snap)
    assert_same(df, odd, getattr(R, f"{name.upper()}_SQL"))


def test_age_bands_edges(spark):
    import datetime as dt

    as_of = dt.date(2025, 1, 1)
    rows = [
        (dt.date(2000, 1, 1), 25, "25-34"),
        (dt.date(2000, 1, 2), 24, "under 25"),
        (dt.date(1960, 1, 1), 65, "65+"),
        (dt.date(1960, 1, 2), 64, "55-64"),
        (None, None, "unknown"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "b date")
    out = df.select(
        R.completed_years(F.col("b"), as_of).alias("age"),
        R.age_band(R.completed_years(F.col("b"), as_of)).alias("band"),
    ).collect()
    assert [(r.age, r.band) for r in out] == [(r[1], r[2]) for r in rows]


def test_approx_distinct_customers(spark, sf001, snap):
    got = {r.month: r.customers for r in R.approx_distinct_customers(spark, sf001, snap).collect()}
    exact = {
        r.month: r.n
        for r in snap.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy(R.month_of("order_date").alias("month"))
        .agg(F.count_distinct("customer_key").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_approx_sales_percentiles(spark, sf001, snap):
    got = {r.category: r for r in R.approx_sales_percentiles(spark, sf001, snap).collect()}
    _, rows = duckdb_rows(
        sf001,
        """SELECT d.category, f.sales_amount FROM fact_sales f
        LEFT JOIN dim_products d ON f.product_key = d.product_key
        WHERE f.sales_amount IS NOT NULL""",
    )
    groups = {}
    for category, amount in rows:
        groups.setdefault(category, []).append(amount)
    assert got.keys() == groups.keys()
    for category, values in groups.items():
        values.sort()
        n = len(values)
        row = got[category]
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a percentile must be a value of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_top_products(spark, sf001, snap):
    got = {r.sls_prd_key: r.est_quantity for r in R.approx_top_products(spark, sf001, snap).collect()}
    _, rows = duckdb_rows(
        sf001,
        """SELECT sls_prd_key, sum(sls_quantity) FROM crm_sales_details
        WHERE sls_prd_key IS NOT NULL AND sls_quantity IS NOT NULL GROUP BY 1""",
    )
    totals = dict(rows)
    n_total = sum(totals.values())
    t = sorted(totals.values(), reverse=True)[19]
    assert len(got) == 20
    for key, est in got.items():
        assert totals[key] >= t - 0.001 * n_total
        assert abs(est - totals[key]) <= 0.001 * n_total
    for key, q in totals.items():
        if q > t + 0.001 * n_total:
            assert key in got
