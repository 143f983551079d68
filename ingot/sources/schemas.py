"""Typed layouts of the six feeds in the bronze and silver layers.

Every column is nullable and no key is declared: integrity is checked after
loading (see ``ingot.plans.checks``), never enforced on write.  Text columns
carry a declared width in characters, kept here beside the schemas because a
Spark string column has no length of its own.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()
STAMP = T.TimestampNTZType()

FEEDS = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRONZE: dict[str, T.StructType] = {
    "crm_cust_info": _struct(
        ("cst_id", LONG),
        ("cst_key", TEXT),
        ("cst_firstname", TEXT),
        ("cst_lastname", TEXT),
        ("cst_marital_status", TEXT),
        ("cst_gndr", TEXT),
        ("cst_create_date", DATE),
    ),
    "crm_prd_info": _struct(
        ("prd_id", LONG),
        ("prd_key", TEXT),
        ("prd_nm", TEXT),
        ("prd_cost", INT),
        ("prd_line", TEXT),
        ("prd_start_dt", DATE),
        ("prd_end_dt", DATE),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", TEXT),
        ("sls_prd_key", TEXT),
        ("sls_cust_id", LONG),
        ("sls_order_dt", INT),
        ("sls_ship_dt", INT),
        ("sls_due_dt", INT),
        ("sls_sales", INT),
        ("sls_quantity", INT),
        ("sls_price", INT),
    ),
    "erp_cust_az12": _struct(("cid", TEXT), ("bdate", DATE), ("gen", TEXT)),
    "erp_loc_a101": _struct(("cid", TEXT), ("cntry", TEXT)),
    "erp_px_cat_g1v2": _struct(
        ("id", TEXT), ("cat", TEXT), ("subcat", TEXT), ("maintenance", TEXT)
    ),
}

# Declared text widths that differ from the default of 50 characters.
NARROW_WIDTHS = {
    ("erp_cust_az12", "gen"): 10,
    ("erp_px_cat_g1v2", "id"): 10,
    ("erp_px_cat_g1v2", "maintenance"): 5,
}
DEFAULT_WIDTH = 50

AUDIT_COLUMN = "dwh_create_date"


def text_width(table: str, column: str) -> int:
    """Declared width in characters of a text column of a feed."""
    return NARROW_WIDTHS.get((table, column), DEFAULT_WIDTH)


def text_columns(table: str) -> list[str]:
    return [f.name for f in BRONZE[table].fields if isinstance(f.dataType, T.StringType)]


def silver_schema(table: str) -> T.StructType:
    """The silver layout: the bronze columns plus the load stamp, with two changes.

    Products gain ``cat_id`` as their second column; sales hold real dates
    instead of ``yyyymmdd`` integers.
    """
    fields = list(BRONZE[table].fields)
    if table == "crm_prd_info":
        fields.insert(1, T.StructField("cat_id", TEXT, True))
    if table == "crm_sales_details":
        fields = [
            T.StructField(f.name, DATE, True) if f.name.endswith("_dt") else f
            for f in fields
        ]
    fields.append(T.StructField(AUDIT_COLUMN, STAMP, True))
    return T.StructType(fields)


SILVER: dict[str, T.StructType] = {name: silver_schema(name) for name in FEEDS}
