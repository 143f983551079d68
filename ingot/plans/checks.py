"""Data-quality checks and value profiles over the bronze, silver and gold layers.

``check_*`` queries return offending rows, so an empty result means the check
passes.  ``profile_*`` queries list the distinct values of a decoded column for
a person to review.  Some checks deliberately read bronze: they show what the
cleansing had to repair.

Every query takes ``(spark, bronze_dir)`` and an optional ``Snapshot``; pass
one snapshot to run several queries over the same silver and gold rows.  Each
``*_SQL`` constant states the query in plain SQL over the bronze tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.functions.cleanse import has_stray_spaces
from ingot.operators.joins import BROADCAST_ROW_LIMIT, bounded_count, hot_keys, left_join, with_key_found
from ingot.operators.quality import distinct_values, outside_range, repeated_keys, row_copies, rows_where
from ingot.plans.snapshot import Snapshot, snapshot_of
from ingot.sources.schemas import BRONZE, SILVER

# Oldest plausible birth date; later than the as-of date is in the future.
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
# Plausible range of raw yyyymmdd integer dates.
RAW_DATE_LOW, RAW_DATE_HIGH = 19000101, 20500101


def _table(snap: Snapshot, layer: str, table: str) -> DataFrame:
    return snap.bronze(table) if layer == "bronze" else snap.silver(table)


def _padded(*columns: str):
    return reduce(lambda a, b: a | b, [has_stray_spaces(c) for c in columns])


def _bad_raw_date(column: str):
    c = F.col(column)
    return (
        (c <= 0)
        | outside_range(c, RAW_DATE_LOW, RAW_DATE_HIGH)
        | (F.length(c.cast("string")) != 8)
    )


# Checks that flag single rows: name -> (layer, table, predicate of the snapshot,
# output columns, or a function building them).  Each is one filter; a summary
# judges all of a table's row checks in one pass.
ROW_CHECKS = {
    "check_firstname_spaces": ("silver", "crm_cust_info", lambda snap: _padded("cst_firstname"), ["cst_firstname"]),
    "check_lastname_spaces": ("silver", "crm_cust_info", lambda snap: _padded("cst_lastname"), ["cst_lastname"]),
    "check_product_name_spaces": ("silver", "crm_prd_info", lambda snap: _padded("prd_nm"), ["prd_nm"]),
    "check_product_cost": (
        "silver", "crm_prd_info",
        lambda snap: (F.col("prd_cost") < 0) | F.col("prd_cost").isNull(), ["prd_cost"],
    ),
    "check_product_dates": (
        "silver", "crm_prd_info", lambda snap: F.col("prd_end_dt") < F.col("prd_start_dt"), None,
    ),
    "check_order_number_spaces": (
        "bronze", "crm_sales_details", lambda snap: _padded("sls_ord_num"), ["sls_ord_num"],
    ),
    "check_order_date": (
        "bronze", "crm_sales_details", lambda snap: _bad_raw_date("sls_order_dt"),
        lambda: [F.nullif(F.col("sls_order_dt"), F.lit(0)).alias("sls_order_dt")],
    ),
    "check_due_date": (
        "bronze", "crm_sales_details", lambda snap: _bad_raw_date("sls_due_dt"),
        lambda: [F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt")],
    ),
    "check_sales_date_order": (
        "bronze", "crm_sales_details",
        lambda snap: (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_ship_dt") > F.col("sls_due_dt")),
        ["sls_order_dt"],
    ),
    "check_birthdate_range": (
        "bronze", "erp_cust_az12",
        lambda snap: outside_range(F.col("bdate"), OLDEST_BIRTHDATE, snap.as_of), ["bdate"],
    ),
    "check_category_spaces": (
        "silver", "erp_px_cat_g1v2", lambda snap: _padded("cat", "subcat", "maintenance"), None,
    ),
}


def row_check(name: str, spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Rows flagged by the row check ``name``, projected to its output columns."""
    snap = snapshot_of(spark, bronze_dir, snap)
    layer, table, predicate, columns = ROW_CHECKS[name]
    if callable(columns):
        columns = columns()
    return rows_where(_table(snap, layer, table), predicate(snap), columns)


def failing_rows(table: DataFrame, checks: list[str], snap: Snapshot) -> DataFrame:
    """Rows of ``table`` that fail some of ``checks``, once for each, named in ``query_name``; all in one pass."""
    found = {name: ROW_CHECKS[name][2](snap) for name in checks}
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in found.items()]))
    # Most rows pass; only the others get a list of what they fail.
    return table.where(reduce(lambda a, b: a | b, found.values())).withColumn("query_name", F.explode(failed))


def store_row_checks(snap: Snapshot, out_dir: str) -> dict[str, int]:
    """Keep the failing rows of every row check, one scan per table, and return how many there are.

    Rows are stored whole, in one folder per check; ``stored_failures`` reads them.
    """
    by_table: dict[tuple[str, str], list[str]] = {}
    for name, (layer, table, _, _) in ROW_CHECKS.items():
        by_table.setdefault((layer, table), []).append(name)
    counts = {}
    for (layer, table), names in by_table.items():
        found = Observation()
        rows = failing_rows(_table(snap, layer, table), names, snap)
        rows = rows.observe(found, *[F.count_if(F.col("query_name") == n).alias(n) for n in names])
        rows.write.mode("overwrite").partitionBy("query_name").parquet(f"{out_dir}/row_checks/{layer}/{table}")
        counts.update({n: found.get[n] for n in names})
    return counts


def stored_failures(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The offending rows of a failing check, or the values of a profile, as ``run_quality_checks`` kept them."""
    if name not in ROW_CHECKS:
        return spark.read.parquet(f"{out_dir}/{name}")
    layer, table, _, columns = ROW_CHECKS[name]
    # Where no row fails there are no files to take the columns from.
    schema = T.StructType([*(BRONZE if layer == "bronze" else SILVER)[table].fields, T.StructField("query_name", T.StringType())])
    stored = spark.read.schema(schema).parquet(f"{out_dir}/row_checks/{layer}/{table}")
    rows = stored.where(F.col("query_name") == name).drop("query_name")
    return rows.select(*(columns() if callable(columns) else columns or rows.columns))


# --- silver customers -------------------------------------------------------


def check_customer_id(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Customer ids that repeat, and the NULL id if present, with their row counts."""
    s = snapshot_of(spark, bronze_dir, snap).silver("crm_cust_info")
    return repeated_keys(s, "cst_id", report_null=True)


def check_firstname_spaces(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """First names that trimming spaces would change."""
    return row_check("check_firstname_spaces", spark, bronze_dir, snap)


def check_lastname_spaces(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Last names that trimming spaces would change."""
    return row_check("check_lastname_spaces", spark, bronze_dir, snap)


def profile_crm_gender(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Distinct decoded CRM genders."""
    return distinct_values(snapshot_of(spark, bronze_dir, snap).silver("crm_cust_info"), "cst_gndr")


def profile_marital_status(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Distinct decoded marital statuses."""
    return distinct_values(
        snapshot_of(spark, bronze_dir, snap).silver("crm_cust_info"), "cst_marital_status"
    )


# --- silver products ---------------------------------------------------------


def check_product_id(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Product ids that repeat, and the NULL id if present, with their row counts."""
    s = snapshot_of(spark, bronze_dir, snap).silver("crm_prd_info")
    return repeated_keys(s, "prd_id", report_null=True)


def check_product_name_spaces(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Product names that trimming spaces would change."""
    return row_check("check_product_name_spaces", spark, bronze_dir, snap)


def check_product_cost(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Negative or missing product costs (0 passes)."""
    return row_check("check_product_cost", spark, bronze_dir, snap)


def profile_product_line(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Distinct decoded product lines."""
    return distinct_values(snapshot_of(spark, bronze_dir, snap).silver("crm_prd_info"), "prd_line")


def check_product_dates(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Product versions whose derived end falls before their start (versions sharing a start)."""
    return row_check("check_product_dates", spark, bronze_dir, snap)


# --- bronze and silver sales -------------------------------------------------


def check_order_number(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Raw order numbers on more than one line (multi-line orders included)."""
    b = snapshot_of(spark, bronze_dir, snap).bronze("crm_sales_details")
    return repeated_keys(b, "sls_ord_num")


def check_order_number_spaces(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Raw order numbers with leading or trailing spaces."""
    return row_check("check_order_number_spaces", spark, bronze_dir, snap)


def check_order_date(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Raw order dates that are not positive, out of range or not eight characters (0 shown as NULL)."""
    return row_check("check_order_date", spark, bronze_dir, snap)


def check_due_date(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Raw due dates that are not positive, out of range or not eight characters (0 shown as NULL)."""
    return row_check("check_due_date", spark, bronze_dir, snap)


def check_sales_date_order(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Raw lines ordered after shipping or shipped after their due date (raw integers)."""
    return row_check("check_sales_date_order", spark, bronze_dir, snap)


def check_sales_consistency(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Distinct silver (sales, quantity, price) triples that are inconsistent, missing or not positive.

    The product is taken in 64 bits so that a huge line is reported, not an overflow.
    """
    s = snapshot_of(spark, bronze_dir, snap).silver("crm_sales_details")
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (
        (sales.cast("bigint") != qty.cast("bigint") * price.cast("bigint"))
        | sales.isNull() | qty.isNull() | price.isNull()
        | (sales <= 0) | (qty <= 0) | (price <= 0)
    )
    triples = rows_where(s, bad, ["sls_sales", "sls_quantity", "sls_price"]).distinct()
    return triples.orderBy(sales.asc_nulls_last(), qty.asc_nulls_last(), price.asc_nulls_last())


# --- ERP tables --------------------------------------------------------------


def check_birthdate_range(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Raw birth dates before 1924 or after the as-of date."""
    return row_check("check_birthdate_range", spark, bronze_dir, snap)


def profile_erp_gender(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Distinct normalised ERP genders."""
    return distinct_values(snapshot_of(spark, bronze_dir, snap).silver("erp_cust_az12"), "gen")


def profile_country(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Distinct normalised countries, sorted."""
    return distinct_values(
        snapshot_of(spark, bronze_dir, snap).silver("erp_loc_a101"), "cntry", sort=True
    )


def check_category_spaces(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Category rows with a padded category, subcategory or maintenance flag."""
    return row_check("check_category_spaces", spark, bronze_dir, snap)


def profile_maintenance(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Distinct maintenance flags."""
    return distinct_values(
        snapshot_of(spark, bronze_dir, snap).silver("erp_px_cat_g1v2"), "maintenance"
    )


# --- gold --------------------------------------------------------------------


def check_customer_key(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Customer surrogate keys on more than one dimension row."""
    return customer_key_repeats(snapshot_of(spark, bronze_dir, snap).dim_customers)


def customer_key_repeats(dim_customers: DataFrame) -> DataFrame:
    return repeated_keys(dim_customers, "customer_key", count_name="duplicate_count")


def check_product_key(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Product surrogate keys on more than one dimension row."""
    return product_key_repeats(snapshot_of(spark, bronze_dir, snap).dim_products)


def product_key_repeats(dim_products: DataFrame) -> DataFrame:
    return repeated_keys(dim_products, "product_key", count_name="duplicate_count")


def check_fact_orphans(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Fact rows without a matching customer or product, with whatever did match."""
    snap = snapshot_of(spark, bronze_dir, snap)
    star = snap.star
    return fact_orphans(
        star.fact_sales, star.dim_customers, star.dim_products,
        customer_rows=star.customer_rows, product_rows=star.product_rows,
    )


def fact_orphans(
    fact: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    *,
    customer_rows: int | None = None,
    product_rows: int | None = None,
) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row, with both matches."""
    customers = dim_customers.withColumnRenamed("customer_key", "c_customer_key")
    products = dim_products.withColumnRenamed("product_key", "p_product_key")
    # The whole fact is only held against the keys; the few orphans then get the columns of what did match.
    keyed = with_key_found(fact, "customer_key", customers, "c_customer_key", "_customer")
    keyed = with_key_found(keyed, "product_key", products, "p_product_key", "_product")
    # Stored first, so that the joins with both dimensions run over the orphans alone.
    orphans = keyed.where(~F.col("_customer") | ~F.col("_product")).drop("_customer", "_product").checkpoint()
    described = left_join(
        orphans, customers, "customer_key", "c_customer_key", right_rows=customer_rows
    )
    return left_join(described, products, "product_key", "p_product_key", right_rows=product_rows)


def check_dimension_natural_keys(
    spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None
) -> DataFrame:
    """Customer ids and product numbers found on several dimension rows (they multiply fact rows)."""
    snap = snapshot_of(spark, bronze_dir, snap)

    def repeats(dim: DataFrame, name: str, key: str) -> DataFrame:
        counts = repeated_keys(dim.where(F.col(key).isNotNull()), key, count_name="rows")
        return counts.select(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("natural_key"), "rows"
        )

    return repeats(snap.dim_customers, "dim_customers", "customer_id").unionByName(
        repeats(snap.dim_products, "dim_products", "product_number")
    )


def check_product_category_orphans(
    spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None
) -> DataFrame:
    """Category ids of current products that have no row in the category lookup."""
    snap = snapshot_of(spark, bronze_dir, snap)
    ids = snap.silver("erp_px_cat_g1v2").select(F.col("id").alias("_id")).distinct()
    dim = snap.dim_products
    if bounded_count(ids, BROADCAST_ROW_LIMIT) is not None:
        ids = F.broadcast(ids)
    # An anti-join keeps rows whose id matches nothing, NULL ids included.
    orphans = dim.join(ids, dim["category_id"] == ids["_id"], "left_anti")
    return orphans.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))


def bronze_sales_duplicates(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """Raw order lines delivered more than once as exact copies, with their number of copies."""
    b = snapshot_of(spark, bronze_dir, snap).bronze("crm_sales_details")
    return row_copies(b).where(F.col("copies") > 1)


def fact_join_fanout(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> DataFrame:
    """How many silver lines match 0, 1 or several dimension rows, per side, and the fact rows they give."""
    snap = snapshot_of(spark, bronze_dir, snap)
    sales = snap.silver("crm_sales_details").select("sls_prd_key", "sls_cust_id")
    p_counts = snap.dim_products.groupBy(F.col("product_number").alias("_pn")).agg(
        F.count(F.lit(1)).alias("_p")
    )
    c_counts = snap.dim_customers.groupBy(F.col("customer_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    # Each count table has at most as many rows as its dimension.
    star = snap.star
    matched = left_join(sales, p_counts, "sls_prd_key", "_pn", right_rows=star.product_rows)
    matched = left_join(
        matched, c_counts, "sls_cust_id", "_cid",
        right_rows=star.customer_rows, skewed_keys=lambda: hot_keys(sales, "sls_cust_id"),
    )
    p = F.coalesce(F.col("_p"), F.lit(0))
    c = F.coalesce(F.col("_c"), F.lit(0))
    rows = F.greatest(p, F.lit(1)) * F.greatest(c, F.lit(1))
    sides = matched.select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("side"), p.alias("matches"), rows.alias("r")),
                F.struct(F.lit("customer").alias("side"), c.alias("matches"), rows.alias("r")),
            )
        ).alias("s")
    )
    return sides.groupBy(
        F.col("s.side").alias("side"), F.col("s.matches").cast("bigint").alias("matches")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("s.r").cast("bigint").alias("fact_rows"))


# Every check and profile, with its kind, in the order the summary lists them.
QUALITY_QUERIES = {
    "check_customer_id": ("check", check_customer_id),
    "check_firstname_spaces": ("check", check_firstname_spaces),
    "check_lastname_spaces": ("check", check_lastname_spaces),
    "profile_crm_gender": ("profile", profile_crm_gender),
    "profile_marital_status": ("profile", profile_marital_status),
    "check_product_id": ("check", check_product_id),
    "check_product_name_spaces": ("check", check_product_name_spaces),
    "check_product_cost": ("check", check_product_cost),
    "profile_product_line": ("profile", profile_product_line),
    "check_product_dates": ("check", check_product_dates),
    "check_order_number": ("check", check_order_number),
    "check_order_number_spaces": ("check", check_order_number_spaces),
    "check_order_date": ("check", check_order_date),
    "check_due_date": ("check", check_due_date),
    "check_sales_date_order": ("check", check_sales_date_order),
    "check_sales_consistency": ("check", check_sales_consistency),
    "check_birthdate_range": ("check", check_birthdate_range),
    "profile_erp_gender": ("profile", profile_erp_gender),
    "profile_country": ("profile", profile_country),
    "check_category_spaces": ("check", check_category_spaces),
    "profile_maintenance": ("profile", profile_maintenance),
    "check_customer_key": ("check", check_customer_key),
    "check_product_key": ("check", check_product_key),
    "check_fact_orphans": ("check", check_fact_orphans),
    "check_dimension_natural_keys": ("check", check_dimension_natural_keys),
    "check_product_category_orphans": ("check", check_product_category_orphans),
}


# --- The same queries in plain SQL (DuckDB dialect) ---------------------------

CHECK_CUSTOMER_ID_SQL = (
    "SELECT cst_id, count(*) AS count FROM silver_crm_cust_info GROUP BY cst_id "
    "HAVING count(*) > 1 OR cst_id IS NULL"
)
CHECK_FIRSTNAME_SPACES_SQL = (
    "SELECT cst_firstname FROM silver_crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ')"
)
CHECK_LASTNAME_SPACES_SQL = (
    "SELECT cst_lastname FROM silver_crm_cust_info WHERE cst_lastname <> trim(cst_lastname, ' ')"
)
PROFILE_CRM_GENDER_SQL = ("SELECT DISTINCT cst_gndr FROM silver_crm_cust_info")
PROFILE_MARITAL_STATUS_SQL = (
    "SELECT DISTINCT cst_marital_status FROM silver_crm_cust_info"
)
CHECK_PRODUCT_ID_SQL = (
    "SELECT prd_id, count(*) AS count FROM silver_crm_prd_info GROUP BY prd_id "
    "HAVING count(*) > 1 OR prd_id IS NULL"
)
CHECK_PRODUCT_NAME_SPACES_SQL = (
    "SELECT prd_nm FROM silver_crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')"
)
CHECK_PRODUCT_COST_SQL = (
    "SELECT prd_cost FROM silver_crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"
)
PROFILE_PRODUCT_LINE_SQL = ("SELECT DISTINCT prd_line FROM silver_crm_prd_info")
CHECK_PRODUCT_DATES_SQL = (
    "SELECT * FROM silver_crm_prd_info WHERE prd_end_dt < prd_start_dt"
)
CHECK_ORDER_NUMBER_SQL = (
    "SELECT sls_ord_num, count(*) AS count FROM crm_sales_details GROUP BY sls_ord_num "
    "HAVING count(*) > 1"
)
CHECK_ORDER_NUMBER_SPACES_SQL = (
    "SELECT sls_ord_num FROM crm_sales_details WHERE sls_ord_num <> trim(sls_ord_num, ' ')"
)
CHECK_SALES_DATE_ORDER_SQL = (
    "SELECT sls_order_dt FROM crm_sales_details "
    "WHERE sls_order_dt > sls_ship_dt OR sls_ship_dt > sls_due_dt"
)
CHECK_BIRTHDATE_RANGE_SQL = (
    "SELECT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'"
)
PROFILE_ERP_GENDER_SQL = ("SELECT DISTINCT gen FROM silver_erp_cust_az12")
PROFILE_COUNTRY_SQL = (
    "SELECT DISTINCT cntry FROM silver_erp_loc_a101 ORDER BY cntry"
)
CHECK_CATEGORY_SPACES_SQL = (
    """SELECT * FROM silver_erp_px_cat_g1v2
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')"""
)
PROFILE_MAINTENANCE_SQL = (
    "SELECT DISTINCT maintenance FROM silver_erp_px_cat_g1v2"
)
CHECK_CUSTOMER_KEY_SQL = (
    "SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key "
    "HAVING count(*) > 1"
)
CHECK_PRODUCT_KEY_SQL = (
    "SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key "
    "HAVING count(*) > 1"
)
CHECK_DIMENSION_NATURAL_KEYS_SQL = (
    """SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS rows
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, count(*)
FROM dim_products WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1"""
)
CHECK_PRODUCT_CATEGORY_ORPHANS_SQL = (
    """SELECT category_id, count(*) AS products FROM dim_products d
WHERE NOT EXISTS (SELECT 1 FROM silver_erp_px_cat_g1v2 c WHERE c.id = d.category_id)
GROUP BY category_id"""
)
BRONZE_SALES_DUPLICATES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""
FACT_JOIN_FANOUT_SQL = (
    """WITH counted AS (
  SELECT coalesce(p.n, 0) AS p, coalesce(c.n, 0) AS c
  FROM silver_crm_sales_details s
  LEFT JOIN (SELECT product_number, count(*) AS n FROM dim_products GROUP BY product_number) p
    ON s.sls_prd_key = p.product_number
  LEFT JOIN (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY customer_id) c
    ON s.sls_cust_id = c.customer_id)
SELECT 'product' AS side, CAST(p AS BIGINT) AS matches, count(*) AS lines,
       CAST(sum(greatest(p, 1) * greatest(c, 1)) AS BIGINT) AS fact_rows
FROM counted GROUP BY p
UNION ALL
SELECT 'customer', CAST(c AS BIGINT), count(*), CAST(sum(greatest(p, 1) * greatest(c, 1)) AS BIGINT)
FROM counted GROUP BY c"""
)
