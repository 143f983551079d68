"""Silver layer: the six feeds de-duplicated, standardised and repaired.

Each ``cleanse_*`` function turns one bronze DataFrame into its silver table.
Apart from the customer de-duplication and the product validity window, every
step is one projection of native column expressions (no shuffle).  All six
share one load stamp and one as-of date, passed in, so that a whole load is
stamped alike and reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions import cleanse as C
from ingot.operators.history import latest_per_key, validity_end
from ingot.sources.feed_lines import LINEAGE
from ingot.sources.schemas import AUDIT_COLUMN
from ingot.sources.tables import read_bronze

LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
AS_OF = dt.date(2025, 1, 1)


def load_stamp(load_ts: dt.datetime = LOAD_TS):
    """The audit column: one zone-less timestamp for the whole load."""
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias(AUDIT_COLUMN)


# Of a customer's records with the same date, the one smallest in these columns is kept.
CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_columns() -> list[Column]:
    """A customer record's id and attributes, cleansed."""
    return [
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key"),
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.marital_status("cst_marital_status").alias("cst_marital_status"),
        C.crm_gender("cst_gndr").alias("cst_gndr"),
    ]


def cleanse_customers(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Latest record per customer id, names trimmed, marital status and gender decoded.

    ``cst_key`` is not trimmed.  This is the only silver step that drops rows.
    """
    latest = latest_per_key(bronze, "cst_id", "cst_create_date", CUSTOMER_TIES)
    return latest.select(*customer_columns(), "cst_create_date", load_stamp(load_ts))


def cleanse_products(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Product versions with category id and product number split out of the key.

    The source end date is discarded: a version ends the day before the next
    version of the same full raw key starts.  The window runs on the raw key,
    before the key is shortened.
    """
    end = validity_end(
        "prd_key", "prd_start_dt", ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    )
    return bronze.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_cost("prd_cost").alias("prd_cost"),
        C.product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        end.alias("prd_end_dt"),
        load_stamp(load_ts),
    )


def cleanse_sales(
    bronze: DataFrame, load_ts: dt.datetime = LOAD_TS, *, lenient_dates: bool = False
) -> DataFrame:
    """Order lines with real dates and repaired amounts; one projection, no shuffle.

    Both repairs read the raw amounts, so a repaired line can still be
    inconsistent.  The file and line a row came from are kept where known.  An eight-digit date that is no calendar date fails the job
    unless ``lenient_dates``.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        *[
            C.int_to_date(c, lenient=lenient_dates).alias(c)
            for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
        ],
        C.repaired_sales(s, q, p).alias(s),
        F.col(q),
        C.repaired_price(s, q, p).alias(p),
        load_stamp(load_ts),
        *[c for c in LINEAGE if c in bronze.columns],
    )


def unusable_sale() -> Column:
    """Whether ``cleanse_sales`` would fail on a bronze order line: an impossible date or an overflow."""
    s, q, p = [F.col(c).cast("bigint") for c in ("sls_sales", "sls_quantity", "sls_price")]
    too_large = lambda value: value.isNotNull() & value.try_cast("int").isNull()
    dates = [F.col(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    impossible = [
        F.coalesce(F.length(d.cast("string")) == 8, F.lit(False)) & C.int_to_date(d, lenient=True).isNull()
        for d in dates
    ]
    quotient = F.when(p.isNull() | (p <= 0), F.call_function("div", s, F.nullif(q, F.lit(0))))
    # The absolute value of the least integer is itself out of range.
    overflows = too_large(F.abs(p)) | too_large(q * F.abs(p)) | too_large(quotient)
    return reduce(lambda a, b: a | b, impossible) | overflows


def cleanse_demographics(
    bronze: DataFrame, load_ts: dt.datetime = LOAD_TS, as_of: dt.date = AS_OF
) -> DataFrame:
    """Birth dates and genders: legacy ``NAS`` prefix removed, future dates dropped."""
    return bronze.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after("bdate", as_of).alias("bdate"),
        C.erp_gender("gen").alias("gen"),
        load_stamp(load_ts),
    )


def cleanse_locations(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Customer countries: hyphens removed from the id, country codes named."""
    return bronze.select(
        C.remove_all("cid", "-").alias("cid"),
        C.country("cntry").alias("cntry"),
        load_stamp(load_ts),
    )


def cleanse_categories(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """The subcategory lookup, copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(load_ts))


CLEANSERS = {
    "crm_cust_info": cleanse_customers,
    "crm_prd_info": cleanse_products,
    "crm_sales_details": cleanse_sales,
    "erp_cust_az12": cleanse_demographics,
    "erp_loc_a101": cleanse_locations,
    "erp_px_cat_g1v2": cleanse_categories,
}


def cleanse(table: str, bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """The silver table of a feed."""
    return CLEANSERS[table](bronze, load_ts)


def silver_table(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """Silver table of a feed, computed from the bronze folder."""
    return cleanse(table, read_bronze(spark, bronze_dir, table))


def silver_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return silver_table(spark, bronze_dir, "crm_cust_info")


def silver_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return silver_table(spark, bronze_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return silver_table(spark, bronze_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return silver_table(spark, bronze_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return silver_table(spark, bronze_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return silver_table(spark, bronze_dir, "erp_px_cat_g1v2")
