"""How reported revenue changed after the fact, as late lines and corrected files arrived.

A file counts, at the end of each calendar month, with the latest delivery that
had landed by then.  A delivery is therefore in force from the month it landed
in until the month in which the next one lands.  Each delivery's revenue is
summed by order month first; that sum is added in the month the delivery comes
into force and taken off again in the month it is replaced.  No month's state is
ever rebuilt from the lines, so the work doesn't grow with the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.functions.cleanse import int_to_date, repaired_sales
from ingot.operators.joins import lookup
from ingot.plans import silver as S
from ingot.plans.reports import month_of
from ingot.plans.whole_files import file_records
from ingot.sources.feed_lines import parse, typed_rows
from ingot.sources.tables import read_feed_lines, read_table

SALES = "crm_sales_details"
DELIVERY = ["source", "file_name", "landed_at"]


def deliveries_in_force(deliveries: DataFrame) -> DataFrame:
    """The deliveries that count at some month's end: the month each comes into force, and the one it is replaced in.

    Of several deliveries of a file in one month only the last one counts.
    ``replaced`` is NULL while a delivery is the file's latest.
    """
    month = month_of(F.col("landed_at").cast("date"))
    last = deliveries.groupBy("source", "file_name", month.alias("closing_month")).agg(F.max("landed_at").alias("landed_at"))
    of_file = Window.partitionBy("source", "file_name").orderBy("closing_month")
    return last.select("*", F.lead("closing_month").over(of_file).alias("replaced"))


def restate(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Changes of each order month's sales rows and revenue, by the month at whose end they first showed.

    ``lines`` are landed lines and ``files`` whole files of sales; a name in
    both stands for two files.
    """
    lines = lines.where(F.col("feed") == SALES).withColumn("source", F.lit("lines"))
    files = files.where(F.col("feed") == SALES)
    records = file_records(files).drop("line_feeds").withColumn("source", F.lit("files"))
    # A delivery without a single record still replaces the one before it.
    landed = lines.select(DELIVERY).unionByName(files.select(F.lit("files").alias("source"), *DELIVERY[1:]))
    in_force = lookup(deliveries_in_force(landed.distinct()))

    sales = typed_rows(parse(lines.unionByName(records), SALES), SALES, keep=["source", "landed_at"])
    usable = sales.where(~S.unusable_sale()).select(
        *DELIVERY,
        month_of(int_to_date("sls_order_dt")).alias("order_month"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("amount"),
    )
    totals = usable.where(F.col("order_month").isNotNull()).groupBy(*DELIVERY, "order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")
    )
    step = lambda month, sign: F.struct(
        F.col(month).alias("closing_month"), (sign * F.col("lines")).alias("lines"), (sign * F.col("revenue")).alias("revenue")
    )
    steps = totals.join(in_force, DELIVERY).select(
        "order_month", F.inline(F.array(step("closing_month", 1), step("replaced", -1)))
    )
    changes = (
        steps.where(F.col("closing_month").isNotNull())
        .groupBy("order_month", "closing_month")
        .agg(F.sum("lines").alias("_lines"), F.sum("revenue").alias("revenue_change"))
        .where((F.col("_lines") != 0) | (F.col("revenue_change") != 0))
    )
    so_far = Window.partitionBy("order_month").orderBy("closing_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "order_month",
        "closing_month",
        F.sum("_lines").over(so_far).alias("lines"),
        F.sum("revenue_change").over(so_far).alias("revenue"),
        "revenue_change",
    )


def restated_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per order month as it stood at each month's end at which it had changed.

    Reads all deliveries of sales files, landed as lines or whole.  Lines that
    cannot be loaded, and sales without an order date, are left out.
    """
    return restate(read_feed_lines(spark, landing_dir), read_table(spark, landing_dir, "feed_files"))
