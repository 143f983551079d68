"""How many orders each customer will place in the year to come.

A customer's own pace, recent years counting more, is corrected by what earlier
customers of the same kind went on to do: kinds are told apart by years since
the first order, years since the last one, and pace in doublings.  A customer
silent for two years is so expected to order less than the pace alone says, and
the largest buyer keeps its own scale.

Everything is learned by grouped sums over (customer, year) counts; the learned
table has a row per kind, however many customers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.plans.silver import silver_sales

# What a year's orders weigh, compared with those of the year after it.
FADING = 0.8
# Years before the forecast year whose outcome is learned from.
LEARNED_YEARS = 3
# Orders' worth of trust in the average over all kinds.
PRIOR_ORDERS = 20.0

KIND = ["_age", "_silence", "_doublings"]


def yearly_orders(sales: DataFrame) -> DataFrame:
    """Orders per customer and year; an order is dated by its earliest line."""
    known = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_num").isNotNull())
    orders = known.groupBy(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num").agg(F.min("sls_order_dt").alias("_at"))
    dated = orders.where(F.col("_at").isNotNull())
    return dated.groupBy("customer_id", F.year("_at").alias("year")).agg(F.count(F.lit(1)).alias("orders"))


def _customers_at(yearly: DataFrame, first: int, last: int) -> DataFrame:
    """Each customer as known at the start of the years ``first`` to ``last``, and the orders placed in that year.

    Only years before ``_year`` decide the kind and pace.
    """
    starts = F.explode(F.sequence(F.greatest(F.col("year"), F.lit(first)), F.lit(last))).alias("_year")
    seen = yearly.where(F.col("year") <= last).select("*", starts)
    before = F.col("year") < F.col("_year")
    weight = F.pow(F.lit(FADING), F.col("_year") - 1 - F.col("year"))
    known = seen.groupBy("customer_id", "_year").agg(
        F.sum(F.when(before, F.col("orders") * weight)).alias("_weighted"),
        F.min(F.when(before, F.col("year"))).alias("_first"),
        F.max(F.when(before, F.col("year"))).alias("_last"),
        F.sum(F.when(before, F.lit(0)).otherwise(F.col("orders"))).alias("actual"),
    ).where(F.col("_first").isNotNull())
    age = F.col("_year") - F.col("_first")
    # The weights of all years since the first order.
    weights = (1 - F.pow(F.lit(FADING), age)) / (1 - FADING)
    paced = known.withColumn("_pace", F.col("_weighted") / weights)
    return paced.select(
        "customer_id", "_year", "actual", "_pace",
        age.alias("_age"),
        (F.col("_year") - F.col("_last")).alias("_silence"),
        F.floor(F.log2("_pace")).alias("_doublings"),
    )


def _learned(customers: DataFrame, years: list[int]) -> tuple[DataFrame, DataFrame]:
    """Orders placed per order expected by pace, by kind, and overall, for the forecast of each of ``years``."""
    outcome = lambda year: (F.col("_year") < year) & (F.col("_year") >= year - LEARNED_YEARS)
    targets = F.explode(F.filter(F.array(*map(F.lit, years)), outcome)).alias("_for")
    sums: list[Column] = [F.sum("actual").alias("_placed"), F.sum("_pace").alias("_expected")]
    by_kind = customers.select("*", targets).groupBy("_for", *KIND).agg(*sums)
    overall = by_kind.groupBy("_for").agg((F.sum("_placed") / F.sum("_expected")).alias("_overall"))
    return by_kind, overall


def forecast_orders(yearly: DataFrame, year: int) -> DataFrame:
    """Orders expected per customer in ``year`` and, as a test, in the year before it.

    The forecast for a year learns from earlier years only.  Customers without
    an order before ``year`` are left out.
    """
    tested = year - 1
    customers = _customers_at(yearly, tested - LEARNED_YEARS, year)
    by_kind, overall = _learned(customers, [tested, year])
    now = customers.where(F.col("_year") >= tested).withColumnRenamed("_year", "_for")
    told = now.join(by_kind, ["_for", *KIND], "left").join(overall, "_for", "left")
    general = F.coalesce("_overall", F.lit(1.0))
    ratio = (F.coalesce("_placed", F.lit(0)) + PRIOR_ORDERS * general) / (F.coalesce("_expected", F.lit(0.0)) + PRIOR_ORDERS)
    expected = F.col("_pace") * ratio
    of = lambda wanted, value: F.max(F.when(F.col("_for") == wanted, value))
    known = told.groupBy("customer_id").agg(
        of(year, expected).alias(f"expected_{year}"), of(tested, expected).alias(f"expected_{tested}")
    )
    placed = yearly.where(F.col("year") == tested).select("customer_id", F.col("orders").alias("_orders"))
    return known.join(placed, "customer_id", "left").select(
        "customer_id",
        f"expected_{year}",
        f"expected_{tested}",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias(f"actual_{tested}"),
    )


def repeat_purchase_forecast(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders each customer will place in 2025, with the same forecast for 2024 beside what was ordered then."""
    return forecast_orders(yearly_orders(silver_sales(spark, bronze_dir)).checkpoint(), 2025)
