"""Erasing the personal data of customers who have long been inactive, in every layer.

The bronze tables are rewritten without it; silver, gold and the check results
are then built anew from these and published with them in one step, so readers
see all tables before the erasure or all after it.  Earlier runs, which still
hold the erased values in their tables, quarantine and check results, are
removed right after.  Sales are left as they are: totals don't change.

Erased customers keep their id, which no longer leads to a person, so their
sales keep their place in the star schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.operators.joins import left_join
from ingot.plans.loads import refresh_warehouse
from ingot.plans.silver import cleanse_sales
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import FEEDS
from ingot.sources.tables import read_bronze

ACTIVE_SINCE = dt.date(2022, 1, 1)
ERASURE = "erasure"
CUSTOMERS, SALES = "crm_cust_info", "crm_sales_details"
# The column that holds the customer number.
NUMBERED = {CUSTOMERS: "cst_key", "erp_cust_az12": "cid", "erp_loc_a101": "cid"}


def plain_number(column: str) -> Column:
    """A customer number without the marks in which its spellings differ: case, spaces, hyphens, one leading NAS."""
    return F.regexp_replace(F.translate(F.upper(column), " -", ""), "^NAS", "")


def inactive_customers(customers: DataFrame, sales: DataFrame, since: dt.date) -> DataFrame:
    """Ids of customers without a record or a silver sale dated ``since`` or later; a record without a date is recent."""
    recent = customers.where(F.col("cst_create_date").isNull() | (F.col("cst_create_date") >= F.lit(since))).select("cst_id")
    buying = sales.where(F.col("sls_order_dt") >= F.lit(since)).select(F.col("sls_cust_id").alias("cst_id"))
    known = customers.where(F.col("cst_id").isNotNull()).select("cst_id").distinct()
    return known.join(recent.unionByName(buying).distinct(), "cst_id", "left_anti")


def erased_tables(bronze: dict[str, DataFrame], erased: DataFrame) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The bronze tables without the personal data of the ``erased`` ids, and how many rows of each table that changed."""
    ids = erased.select(F.col("cst_id").alias("_id"), F.lit(True).alias("_erased"))
    customers = left_join(bronze[CUSTOMERS], ids, "cst_id", "_id")
    number = plain_number("cst_key").alias("_number")
    gone = customers.where("_erased").select(number).where(F.col("_number").isNotNull()).distinct()
    kept = customers.where(F.col("_erased").isNull() & F.col("cst_id").isNotNull()).select(number)
    numbers = gone.join(kept, "_number", "left_anti").withColumn("_unowned", F.lit(True)).checkpoint()
    count = numbers.count()

    tables, changed = dict(bronze), {}
    for table, column in NUMBERED.items():
        rows = (customers if table == CUSTOMERS else bronze[table]).withColumn("_own", plain_number(column))
        marked = left_join(rows, numbers, "_own", "_number", right_rows=count)
        delete, blank = F.col("_unowned").isNotNull(), F.lit(False)
        if table == CUSTOMERS:
            delete, blank = delete & F.col("cst_id").isNull(), F.col("_erased").isNotNull()
        changed[table] = marked.where(delete | blank).count()
        values = [F.col(c) if c == "cst_id" else F.when(~blank, F.col(c)).alias(c) for c in bronze[table].columns]
        tables[table] = marked.where(~delete).select(values)
    return tables, changed


def erase_customers(wh: Warehouse, bronze: dict[str, DataFrame], since: dt.date = ACTIVE_SINCE) -> list[str]:
    """Erase customers inactive ``since`` a date from every layer; no other load may be at work.

    The ids erased so far, and the rows that each erasure changed per table, are
    stored in the layer ``erasure``.  Returns the other runs that are still
    there, because a reader holds them, another process made them or another
    layer is published from them: it is for their owner to remove them.
    """
    spark, run = wh.spark, wh.new_run()
    erased = inactive_customers(bronze[CUSTOMERS], cleanse_sales(bronze[SALES]), since)
    erased = spark.read.parquet(wh.write(run, ERASURE, "newly_erased", erased))
    tables, changed = erased_tables(bronze, erased)
    counts = spark.createDataFrame([(run, *c) for c in changed.items()], "run string, table_name string, erased_rows bigint")
    every = erased
    if ERASURE in wh.published():
        every = every.unionByName(wh.read(ERASURE, "erased_ids")).distinct()
        counts = counts.unionByName(wh.read(ERASURE, "erased_rows"))
    wh.write(run, ERASURE, "erased_ids", every)
    wh.write(run, ERASURE, "erased_rows", counts.coalesce(1))
    refresh_warehouse(spark, "", wh.root, bronze=tables, run=run, also=(ERASURE,))
    wh.retire_runs(unpublished=True)
    return [other for other in wh.runs() if other != run]


def erase_inactive_customers(spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Erase customers inactive since the end of 2021; the customer dimension afterwards, and who was erased.

    Works on the warehouse's published bronze tables or, where it has none yet,
    on the given ones.
    """
    wh = Warehouse(spark, warehouse_dir)
    loaded = "bronze" in wh.published()
    bronze = {t: wh.read("bronze", t) if loaded else read_bronze(spark, bronze_dir, t) for t in FEEDS}
    erase_customers(wh, bronze)
    ids = wh.read(ERASURE, "erased_ids").select(F.col("cst_id").alias("_id"), F.lit(True).alias("_erased"))
    marked = left_join(wh.read("gold", "dim_customers"), ids, "customer_id", "_id")
    return marked.select(*[c for c in marked.columns if c not in ("_id", "_erased")], F.coalesce("_erased", F.lit(False)).alias("erased"))
