"""Compare a Spark query with its plain-SQL statement, run by DuckDB over the same Parquet tables.

Statements may also read the silver and gold tables, which plain Python works out.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb

from tests.expected_layers import expected_arrow

TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "feed_lines",
)


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = f"{folder}/{table}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
    if re.search(r"silver_|dim_|fact_sales", sql):
        for name, table in expected_arrow(folder).items():
            con.register(name, table)
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, rows_of(result.fetchall())


def assert_same(df, folder: str, sql: str, *, ordered: bool = False) -> int:
    """Assert equal columns and rows (as a bag, or as a sequence when ``ordered``)."""
    columns, expected = duckdb_rows(folder, sql)
    got = rows_of(df.collect())
    assert df.columns == columns
    if ordered:
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
    return len(got)
