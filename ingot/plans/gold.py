"""Gold layer: the star schema of customer and product dimensions and the sales fact.

Dimensions are enriched with left joins and numbered with gap-free surrogate
keys in a total order (``ingot.operators.keys``).  The fact swaps the natural
keys of each silver order line for those surrogate keys; unmatched lines stay
with a NULL key, and a natural key found on several dimension rows multiplies
the line, as the source model does.

Joins are planned for scale: the product dimension and the category lookup are
broadcast once their row counts are checked; the customer dimension, which
grows with the data, is joined by a shuffle whose NULL and hot customer ids are
salted (``ingot.operators.joins``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.cleanse import prefer_known
from ingot.operators.history import current_rows
from ingot.operators.joins import BROADCAST_ROW_LIMIT, hot_keys, left_join
from ingot.operators.keys import sequence_key
from ingot.plans import silver as S
from ingot.sources.feed_lines import LINEAGE

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]
FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def _asc_last(columns):
    return [F.col(c).asc_nulls_last() for c in columns]


def build_dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Silver customers with ERP birth date, gender and country, keyed 1..N by customer id.

    The CRM gender wins unless it is N/A; then the ERP gender; then N/A.  Ties
    in the key order are broken by the remaining columns, NULLs last.
    """
    return keyed_dim_customers(customers, demographics, locations)[0]


def keyed_dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> tuple[DataFrame, int]:
    """``build_dim_customers`` and its row count, known from the key assignment."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    enriched = left_join(customers, demo, "cst_key", "_demo_cid")
    enriched = left_join(enriched, loc, "cst_key", "_loc_cid")
    named = enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_known("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return sequence_key(named, "customer_key", _asc_last(DIM_CUSTOMER_COLUMNS))


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with category names, keyed 1..N by start date and product number."""
    return keyed_dim_products(products, categories)[0]


def keyed_dim_products(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """``build_dim_products`` and its row count, known from the key assignment."""
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    current = current_rows(products, "prd_end_dt")
    enriched = left_join(current, cats, "cat_id", "_cat_id")
    named = enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = ["start_date", "product_number"] + [
        c for c in DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_number")
    ]
    return sequence_key(named, "product_key", _asc_last(order))


def build_fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    *,
    product_rows: int | None = None,
    customer_rows: int | None = None,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    skewed_customers: list | None = None,
) -> DataFrame:
    """Silver order lines with surrogate keys in place of natural keys.

    The current product version is used whatever the order date.  A dimension
    is broadcast when its row count (passed in, or counted) is small; the
    order lines are then never shuffled.  Otherwise customer ids that hold an
    outsized share of the lines are found from a sample of the raw key column
    and salted (or given as ``skewed_customers``).  ``broadcast_limit`` is the
    largest dimension, in rows, that is broadcast.
    """
    products = dim_products.select(F.col("product_number").alias("_pn"), "product_key")
    customers = dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    with_product = left_join(
        sales, products, "sls_prd_key", "_pn",
        right_rows=product_rows, broadcast_limit=broadcast_limit,
    )
    def sampled_hot_customers():
        return hot_keys(sales, "sls_cust_id")

    # Sampled only if the join actually shuffles.
    skewed = sampled_hot_customers if skewed_customers is None else skewed_customers
    with_customer = left_join(
        with_product, customers, "sls_cust_id", "_cid",
        right_rows=customer_rows, broadcast_limit=broadcast_limit, skewed_keys=skewed, left_rows=sales.count,
    )
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[c for c in LINEAGE if c in sales.columns],
    )


@dataclass
class Star:
    """A consistent star schema: both dimensions and the fact from one silver snapshot."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int | None = None
    product_rows: int | None = None


def build_star(silver: dict[str, DataFrame]) -> Star:
    dim_c, customer_rows = keyed_dim_customers(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
    )
    dim_p, product_rows = keyed_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = build_fact_sales(
        silver["crm_sales_details"], dim_p, dim_c,
        product_rows=product_rows, customer_rows=customer_rows,
    )
    return Star(dim_c, dim_p, fact, customer_rows, product_rows)


def silver_tables(spark: SparkSession, bronze_dir: str, tables=None) -> dict[str, DataFrame]:
    names = tables or list(S.CLEANSERS)
    return {name: S.silver_table(spark, bronze_dir, name) for name in names}


def dim_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_tables(spark, bronze_dir, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_tables(spark, bronze_dir, ["crm_prd_info", "erp_px_cat_g1v2"])
    return build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def star(spark: SparkSession, bronze_dir: str) -> Star:
    return build_star(silver_tables(spark, bronze_dir))


def fact_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return star(spark, bronze_dir).fact_sales
