"""Records as they were: customer versions, merged customer files, and what products cost when they were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.operators.joins import BROADCAST_ROW_LIMIT, bounded_count
from ingot.plans import silver as S
from ingot.sources.feed_lines import LINEAGE, bad_lines, typed_rows
from ingot.sources.publish import Warehouse
from ingot.sources.tables import read_bronze
from ingot.plans.ingest import parsed_feed

CUSTOMERS = "crm_cust_info"


def customer_history(spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every distinct customer record as a version with its validity dates; stored as the history table.

    Versions run from the oldest to the record that the silver table keeps,
    which is the current one.  A version ends the day before the next begins.
    """
    records = read_bronze(spark, bronze_dir, CUSTOMERS).distinct()
    # The exact reverse of the order by which the silver table picks its record.
    oldest_first = [F.col("cst_create_date").asc_nulls_last(), *[F.col(c).desc_nulls_first() for c in S.CUSTOMER_TIES]]
    versions = Window.partitionBy("cst_id").orderBy(*oldest_first)
    following = F.lead(F.struct("cst_create_date")).over(versions)
    history = records.select(
        "*", F.row_number().over(versions).alias("version"), following.alias("_next")
    ).select(
        *S.customer_columns(),
        "version",
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("_next.cst_create_date"), 1).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
    columns = [c for c in history.columns if c not in ("cst_id", "version")]
    return Warehouse(spark, warehouse_dir).replace("customer_history", history.select("cst_id", "version", *columns))


def merge_customers(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """The customer master with the landed customer files merged in, each customer new, changed or unchanged.

    Landed and existing records compete by the silver table's own rule, so
    neither the order of the files nor merging them again matters.  The merged
    master and the quarantined lines are stored.
    """
    wh = Warehouse(spark, warehouse_dir)
    existing = read_bronze(spark, folder, CUSTOMERS)
    parsed = parsed_feed(spark, folder, CUSTOMERS)
    landed = typed_rows(parsed, CUSTOMERS).drop(*LINEAGE)
    after = S.cleanse_customers(existing.unionByName(landed)).drop(S.AUDIT_COLUMN)
    before = S.cleanse_customers(existing).drop(S.AUDIT_COLUMN)
    # One row per customer on either side: the two masters meet in one aggregation, NULL ids included.
    sides = after.select("cst_id", F.struct(*after.columns).alias("new"), F.lit(None).alias("old")).unionByName(
        before.select("cst_id", F.lit(None).alias("new"), F.struct(*before.columns).alias("old"))
    )
    both = sides.groupBy("cst_id").agg(
        F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old")
    )
    change = (
        F.when(F.col("old").isNull(), "new").when(F.col("new").eqNullSafe(F.col("old")), "unchanged").otherwise("changed")
    )
    wh.replace("customer_quarantine", bad_lines(parsed))
    return wh.replace("customer_master", both.select("new.*", change.alias("change")))


def product_price_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every order line with the product version valid on its order date, and what its goods cost then.

    Lines without a valid version stay, with NULLs.  Versions are looked up once
    per product and day, so the many lines of a best-seller share one row.
    """
    sales = S.silver_sales(spark, bronze_dir)
    versions = S.silver_products(spark, bronze_dir).drop(S.AUDIT_COLUMN)
    if bounded_count(versions, BROADCAST_ROW_LIMIT) is not None:
        versions = F.broadcast(versions)
    days = sales.select(F.col("sls_prd_key").alias("_number"), F.col("sls_order_dt").alias("_day")).distinct()
    valid = (
        (F.col("prd_key") == F.col("_number"))
        & (F.col("prd_start_dt") <= F.col("_day"))
        & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("_day")))
    )
    ties = [F.col(c).asc_nulls_last() for c in ("cat_id", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    latest = Window.partitionBy("_number", "_day").orderBy(F.col("prd_start_dt").desc(), *ties)
    found = days.join(versions, valid).withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    found = found.select("_number", "_day", "prd_start_dt", "prd_end_dt", "prd_cost", "prd_line")
    if bounded_count(found, BROADCAST_ROW_LIMIT) is not None:
        found = F.broadcast(found)
    same = (F.col("sls_prd_key") == F.col("_number")) & (F.col("sls_order_dt") == F.col("_day"))
    return sales.join(found, same, "left").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        (F.col("sls_quantity").cast("bigint") * F.col("prd_cost")).alias("cost_amount"),
    )
