"""Business reports over the star schema.

Reports aggregate the fact before they touch the customer dimension: the fact
grows with every order line, the dimension only with customers, so joining
per-customer (or per-customer-and-order) partial results moves far less data
than joining raw lines.  Distinct counts are planned by Spark as two-level
aggregations keyed by (group, value), which also spreads a customer holding a
third of all lines over many reducers.

Each ``*_SQL`` constant states the report in plain SQL over the bronze tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.operators.joins import BROADCAST_ROW_LIMIT, bounded_count, left_join
from ingot.plans.snapshot import Snapshot, snapshot_of
from ingot.session import task_count

# Customer age bands, as (lowest age, label), youngest first.
AGE_BANDS = [
    (0, "under 25"),
    (25, "25-34"),
    (35, "35-44"),
    (45, "45-54"),
    (55, "55-64"),
    (65, "65+"),
]


def month_of(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c)).cast("bigint")


def completed_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of`` (the birthday counts on its day)."""
    before_birthday = (F.lit(as_of.month) < F.month(birth)) | (
        (F.lit(as_of.month) == F.month(birth)) & (F.lit(as_of.day) < F.dayofmonth(birth))
    )
    return F.lit(as_of.year) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    """Label of the band an age falls in; 'unknown' for a NULL age."""
    expr = F.when(age.isNull(), F.lit("unknown"))
    for (_, label), (upper, _) in zip(AGE_BANDS, AGE_BANDS[1:]):
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][1]))


def month_index(c: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(c) * 12 + F.month(c)


def _customer_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "customer_key",
    *,
    matched_only: bool = False,
    right_rows: int | None = None,
) -> DataFrame:
    """Join pre-aggregated rows to the customer dimension on the customer key.

    The left side is already collapsed per customer (or per customer and
    order), so no key is hot the way raw lines can be; NULL keys are still
    scattered and adaptive skew handling splits what remains.  A left join by
    default; ``matched_only`` keeps only rows that found a dimension row.
    """
    renamed = right.withColumnRenamed(key, "_dim_key")
    joined = left_join(left, renamed, key, "_dim_key", right_rows=right_rows)
    if matched_only:
        joined = joined.where(F.col("_dim_key").isNotNull())
    return joined.drop("_dim_key")


def customer_behavior(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Per customer: distinct orders, revenue, quantity, first and last order date."""
    snap = snapshot_of(spark, bronze_dir, snap)
    per_customer = (
        snap.fact_sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            _sum_long("sales_amount").alias("revenue"),
            _sum_long("quantity").alias("quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    names = snap.dim_customers.select("customer_key", "customer_number")
    joined = _customer_join(
        per_customer, names, matched_only=True, right_rows=snap.star.customer_rows
    )
    return joined.select(
        "customer_key", "customer_number", "orders", "revenue", "quantity",
        "first_order_date", "last_order_date",
    )


def product_performance(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Per product: revenue, quantity, distinct customers and revenue rank within its category."""
    snap = snapshot_of(spark, bronze_dir, snap)
    # A task counts the customers of its own lines, so it gets a bounded number of them.
    tasks = task_count(spark, snap.silver("crm_sales_details").count())
    per_product = (
        snap.fact_sales.where(F.col("product_key").isNotNull())
        .select("product_key", "customer_key", "sales_amount", "quantity")
        .repartition(tasks, "product_key", "customer_key")
        .groupBy("product_key")
        .agg(
            _sum_long("sales_amount").alias("revenue"),
            _sum_long("quantity").alias("quantity"),
            F.count_distinct("customer_key").alias("customers"),
        )
    )
    products = snap.dim_products.select(
        F.col("product_key").alias("_pk"), "product_number", "category"
    )
    joined = left_join(per_product, products, "product_key", "_pk", right_rows=snap.star.product_rows)
    by_category = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    return joined.select(
        "product_key", "product_number", "category", "revenue", "quantity", "customers",
        F.rank().over(by_category).cast("int").alias("rank_in_category"),
    )


def sales_trends(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Per month: revenue, orders, customers, running revenue and change from the previous month."""
    snap = snapshot_of(spark, bronze_dir, snap)
    monthly = (
        snap.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            _sum_long("sales_amount").alias("revenue"),
            F.count_distinct("order_number").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
        )
    )
    # One row per month: the unpartitioned window sees a few hundred rows at most.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = Window.orderBy("month")
    return monthly.select(
        "month", "revenue", "orders", "customers",
        F.sum("revenue").over(so_far).cast("bigint").alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(previous)).cast("bigint").alias("change"),
    )


def sales_by_country_year(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Revenue, distinct orders and lines per customer country and order year."""
    snap = snapshot_of(spark, bronze_dir, snap)
    # Collapse lines to (customer, year, order) first; the order number is kept
    # so that distinct orders can still be counted per country.
    partial = (
        snap.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy("customer_key", F.year("order_date").alias("year"), "order_number")
        .agg(F.sum("sales_amount").alias("_revenue"), F.count(F.lit(1)).alias("_lines"))
    )
    countries = snap.dim_customers.select("customer_key", "country")
    joined = _customer_join(partial, countries, right_rows=snap.star.customer_rows)
    return joined.groupBy("country", "year").agg(
        F.sum("_revenue").cast("bigint").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )


def revenue_rollup(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Revenue and lines by category, subcategory and year, with subtotals and a grand total."""
    snap = snapshot_of(spark, bronze_dir, snap)
    categories = snap.dim_products.select(F.col("product_key").alias("_pk"), "category", "subcategory")
    lines = left_join(
        snap.fact_sales.select("product_key", "order_date", "sales_amount"),
        categories, "product_key", "_pk", right_rows=snap.star.product_rows,
    ).select("category", "subcategory", F.year("order_date").alias("year"), "sales_amount")
    rolled = lines.rollup("category", "subcategory", "year").agg(
        (F.grouping("category") + F.grouping("subcategory") + F.grouping("year"))
        .cast("int").alias("level"),
        _sum_long("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    return rolled.select("level", "category", "subcategory", "year", "revenue", "lines")


def customer_cohort_retention(
    spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None
) -> DataFrame:
    """Customers by first-order month, and how many of them order in each later month."""
    snap = snapshot_of(spark, bronze_dir, snap)
    active = (
        snap.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_of("order_date").alias("month"))
        .distinct()
    )
    first = Window.partitionBy("customer_key")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(first))
    counted = with_cohort.groupBy(
        "cohort_month",
        (month_index(F.col("month")) - month_index(F.col("cohort_month"))).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counted.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    # One size per cohort month.
    if bounded_count(sizes, BROADCAST_ROW_LIMIT) is not None:
        sizes = F.broadcast(sizes)
    return counted.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def shipping_lead_time(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Days from order to shipment per order month, and lines shipped before they were ordered."""
    snap = snapshot_of(spark, bronze_dir, snap)
    days = F.datediff("shipping_date", "order_date")
    return (
        snap.fact_sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(days).alias("avg_days"),
            F.min(days).cast("int").alias("min_days"),
            F.max(days).cast("int").alias("max_days"),
            F.count_if(days < 0).alias("negative_lines"),
        )
    )


def late_shipments(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Fact lines shipped after their due date, with the days late."""
    snap = snapshot_of(spark, bronze_dir, snap)
    return snap.fact_sales.where(F.col("shipping_date") > F.col("due_date")).select(
        "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
        F.datediff("shipping_date", "due_date").cast("int").alias("days_late"),
    )


def age_band_revenue(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Revenue and customers per age band (at the as-of date) and gender."""
    snap = snapshot_of(spark, bronze_dir, snap)
    per_customer = (
        snap.fact_sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("_revenue"))
    )
    people = snap.dim_customers.select("customer_key", "gender", "birthdate")
    joined = _customer_join(
        per_customer, people, matched_only=True, right_rows=snap.star.customer_rows
    )
    banded = joined.select(
        "customer_key", "_revenue", "gender",
        age_band(completed_years(F.col("birthdate"), snap.as_of)).alias("age_band"),
    )
    return banded.groupBy("age_band", "gender").agg(
        F.sum("_revenue").cast("bigint").alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
    )


def customer_rfm(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value per customer at the as-of date."""
    snap = snapshot_of(spark, bronze_dir, snap)
    return rfm_table(snap.fact_sales, snap.as_of)


def rfm_table(fact: DataFrame, as_of: dt.date) -> DataFrame:
    eligible = fact.where(
        F.col("customer_key").isNotNull()
        & F.col("order_date").isNotNull()
        & (F.col("order_date") <= F.lit(as_of))
    )
    return eligible.groupBy("customer_key").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        _sum_long("sales_amount").alias("monetary"),
    )


# --- Approximate aggregates --------------------------------------------------

SMALL_DISTINCT = 100


def approx_distinct_customers(
    spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None, *, rsd: float = 0.01
) -> DataFrame:
    """Distinct buying customers per month, estimated with HyperLogLog++.

    Months whose estimate is small are recounted exactly, so counts under 100
    are exact; the recount reads only those months' lines.
    """
    snap = snapshot_of(spark, bronze_dir, snap)
    lines = snap.fact_sales.where(F.col("order_date").isNotNull()).select(
        month_of("order_date").alias("month"), "customer_key"
    )
    estimate = lines.groupBy("month").agg(
        F.approx_count_distinct("customer_key", rsd).alias("_estimate")
    ).checkpoint(eager=True)
    # An estimate this far above 100 cannot hide a true count below it.
    margin = int(SMALL_DISTINCT * (1 + 10 * rsd)) + 10
    small = [r[0] for r in estimate.where(F.col("_estimate") < margin).select("month").collect()]
    exact = (
        lines.where(F.col("month").isin(small))
        .groupBy("month")
        .agg(F.count_distinct("customer_key").alias("_exact"))
    )
    # One row per month on each side; the recounted months are a checked short list.
    return estimate.join(F.broadcast(exact), "month", "left").select(
        "month", F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("customers")
    )


def approx_sales_percentiles(
    spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None, *, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per product category (rank error 1/accuracy)."""
    snap = snapshot_of(spark, bronze_dir, snap)
    categories = snap.dim_products.select(F.col("product_key").alias("_pk"), "category")
    lines = left_join(
        snap.fact_sales.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount"),
        categories, "product_key", "_pk", right_rows=snap.star.product_rows,
    )
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    per_category = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per_category.select(
        "category", "lines",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(
    spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None, *, top: int = 20
) -> DataFrame:
    """The best-selling product numbers by quantity.

    Totals are exact: a grouped sum with map-side combining ships one partial
    row per product and task, so the top-k selection runs over the small
    per-product table with no global sort.
    """
    sales = snapshot_of(spark, bronze_dir, snap).silver("crm_sales_details")
    totals = (
        sales.where(F.col("sls_prd_key").isNotNull() & F.col("sls_quantity").isNotNull())
        .groupBy("sls_prd_key")
        .agg(F.sum("sls_quantity").cast("bigint").alias("est_quantity"))
    )
    return totals.orderBy(F.col("est_quantity").desc(), F.col("sls_prd_key")).limit(top)


# --- The same reports in plain SQL (DuckDB dialect) -------------------------

CUSTOMER_BEHAVIOR_SQL = (
    """SELECT f.customer_key, d.customer_number, count(DISTINCT f.order_number) AS orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fact_sales f JOIN dim_customers d ON f.customer_key = d.customer_key
GROUP BY f.customer_key, d.customer_number"""
)
PRODUCT_PERFORMANCE_SQL = (
    """WITH per_product AS (
  SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT customer_key) AS customers
  FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key)
SELECT a.product_key, d.product_number, d.category, a.revenue, a.quantity, a.customers,
       CAST(rank() OVER (PARTITION BY d.category ORDER BY a.revenue DESC NULLS LAST) AS INTEGER)
         AS rank_in_category
FROM per_product a LEFT JOIN dim_products d ON a.product_key = d.product_key"""
)
SALES_TRENDS_SQL = (
    """WITH monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(sum(sales_amount) AS BIGINT) AS revenue,
         count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, revenue, orders, customers,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS BIGINT) AS change
FROM monthly"""
)
SALES_BY_COUNTRY_YEAR_SQL = (
    """SELECT d.country, CAST(year(f.order_date) AS INTEGER) AS year,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
       count(DISTINCT f.order_number) AS orders, count(*) AS lines
FROM fact_sales f LEFT JOIN dim_customers d ON f.customer_key = d.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2"""
)
REVENUE_ROLLUP_SQL = (
    """SELECT CAST(grouping(category) + grouping(subcategory) + grouping(year) AS INTEGER) AS level,
       category, subcategory, year,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines
FROM (SELECT d.category, d.subcategory, CAST(year(f.order_date) AS INTEGER) AS year, f.sales_amount
      FROM fact_sales f LEFT JOIN dim_products d ON f.product_key = d.product_key) lines
GROUP BY ROLLUP (category, subcategory, year)"""
)
CUSTOMER_COHORT_RETENTION_SQL = (
    """WITH active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month))
            AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size
FROM active a JOIN cohorts c ON a.customer_key = c.customer_key
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size"""
)
SHIPPING_LEAD_TIME_SQL = (
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       avg(shipping_date - order_date) AS avg_days,
       CAST(min(shipping_date - order_date) AS INTEGER) AS min_days,
       CAST(max(shipping_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE shipping_date < order_date) AS negative_lines
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY 1"""
)
LATE_SHIPMENTS_SQL = (
    """SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       CAST(shipping_date - due_date AS INTEGER) AS days_late
FROM fact_sales WHERE shipping_date > due_date"""
)
AGE_BAND_REVENUE_SQL = (
    """WITH aged AS (
  SELECT f.customer_key, f.sales_amount, d.gender,
         2025 - year(d.birthdate)
           - CASE WHEN 1 < month(d.birthdate) OR (1 = month(d.birthdate) AND 1 < day(d.birthdate))
                  THEN 1 ELSE 0 END AS age
  FROM fact_sales f JOIN dim_customers d ON f.customer_key = d.customer_key)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
            ELSE '65+' END AS age_band,
       gender, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT customer_key) AS customers
FROM aged GROUP BY 1, 2"""
)
CUSTOMER_RFM_SQL = (
    """SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_number) AS frequency, CAST(sum(sales_amount) AS BIGINT) AS monetary
FROM fact_sales
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND order_date <= DATE '2025-01-01'
GROUP BY customer_key"""
)
