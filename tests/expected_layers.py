"""The silver and gold tables of a folder, worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq

STAMP = dt.datetime(2025, 1, 1)
AS_OF = dt.date(2025, 1, 1)
DAY = dt.timedelta(days=1)


def order_key(*values):
    """Sorts by the values in turn: NULLs last, text by its bytes."""
    return tuple((v is None, v.encode() if isinstance(v, str) else (v if v is not None else 0)) for v in values)


def rows_of(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def spaces_off(text):
    return None if text is None else text.strip(" ")


def upper(text):
    return (text or "").upper()


def customers(rows):
    best = {}
    for r in rows:
        created = r["cst_create_date"]
        rank = (
            created is not None,
            -(created.toordinal() if created else 0),
            order_key(*(r[c] for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"))),
        )
        if r["cst_id"] not in best or rank < best[r["cst_id"]][0]:
            best[r["cst_id"]] = (rank, r)
    for _, r in best.values():
        yield {
            "cst_id": r["cst_id"],
            "cst_key": r["cst_key"],
            "cst_firstname": spaces_off(r["cst_firstname"]),
            "cst_lastname": spaces_off(r["cst_lastname"]),
            "cst_marital_status": {"S": "Single", "M": "Married"}.get(upper(r["cst_marital_status"]), "N/A"),
            "cst_gndr": {"F": "Female", "M": "Male"}.get(upper(r["cst_gndr"]), "N/A"),
            "cst_create_date": r["cst_create_date"],
        }


def products(rows):
    versions = defaultdict(list)
    for r in rows:
        versions[r["prd_key"]].append(r)
    for key, own in versions.items():
        own.sort(key=lambda r: order_key(*(r[c] for c in ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"))))
        for r, later in zip(own, [*own[1:], None]):
            start = later["prd_start_dt"] if later else None
            yield {
                "prd_id": r["prd_id"],
                "cat_id": None if key is None else key[:5].replace("-", "_"),
                "prd_key": None if key is None else key[6:],
                "prd_nm": r["prd_nm"],
                "prd_cost": r["prd_cost"] or 0,
                "prd_line": {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}.get(upper(spaces_off(r["prd_line"])), "N/A"),
                "prd_start_dt": r["prd_start_dt"],
                "prd_end_dt": start - DAY if start else None,
            }


def whole_quotient(a, b):
    if a is None or not b:
        return None
    size = abs(a) // abs(b)
    return size if (a < 0) == (b < 0) else -size


def sales(rows):
    def date(number):
        return dt.datetime.strptime(str(number), "%Y%m%d").date() if number and len(str(number)) == 8 else None

    for r in rows:
        amount, quantity, price = r["sls_sales"], r["sls_quantity"], r["sls_price"]
        product = None if quantity is None or price is None else quantity * abs(price)
        wrong = amount is None or amount <= 0 or product is not None and amount != product
        yield {
            **{c: r[c] for c in ("sls_ord_num", "sls_prd_key", "sls_cust_id")},
            **{c: date(r[c]) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")},
            "sls_sales": product if wrong else amount,
            "sls_quantity": quantity,
            "sls_price": whole_quotient(amount, quantity) if price is None or price <= 0 else price,
        }


def demographics(rows):
    for r in rows:
        gender = spaces_off(r["gen"]) or "N/A"
        yield {
            "cid": r["cid"][3:] if r["cid"] and r["cid"].startswith("NAS") else r["cid"],
            "bdate": r["bdate"] if r["bdate"] and r["bdate"] <= AS_OF else None,
            "gen": {"F": "Female", "M": "Male"}.get(gender.upper(), gender),
        }


def locations(rows):
    names = {"DE": "Germany", "US": "United States", "USA": "United States"}
    for r in rows:
        country = spaces_off(r["cntry"]) or "N/A"
        yield {"cid": r["cid"] and r["cid"].replace("-", ""), "cntry": names.get(country, country)}


SILVER = {
    "crm_cust_info": customers,
    "crm_prd_info": products,
    "crm_sales_details": sales,
    "erp_cust_az12": demographics,
    "erp_loc_a101": locations,
    "erp_px_cat_g1v2": lambda rows: rows,
}


def matches(rows, key):
    """Looks up the rows with a value in ``key``; one empty row where there is none."""
    found = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            found[r[key]].append(r)
    return lambda value: found.get(value) or [defaultdict(lambda: None)]


def numbered(rows, name, first=()):
    rows = sorted(rows, key=lambda r: order_key(*(r[c] for c in first), *r.values()))
    return [{name: i, **r} for i, r in enumerate(rows, 1)]


def dim_customers(silver):
    person, place = matches(silver["erp_cust_az12"], "cid"), matches(silver["erp_loc_a101"], "cid")
    rows = [
        {
            "customer_id": c["cst_id"],
            "customer_number": c["cst_key"],
            "first_name": c["cst_firstname"],
            "last_name": c["cst_lastname"],
            "country": at["cntry"],
            "marital_status": c["cst_marital_status"],
            "gender": c["cst_gndr"] if c["cst_gndr"] != "N/A" else p["gen"] or "N/A",
            "birthdate": p["bdate"],
            "create_date": c["cst_create_date"],
        }
        for c in silver["crm_cust_info"]
        for p in person(c["cst_key"])
        for at in place(c["cst_key"])
    ]
    return numbered(rows, "customer_key")


def dim_products(silver):
    category = matches(silver["erp_px_cat_g1v2"], "id")
    rows = [
        {
            "product_id": p["prd_id"],
            "product_number": p["prd_key"],
            "product_name": p["prd_nm"],
            "category_id": p["cat_id"],
            "category": c["cat"],
            "subcategory": c["subcat"],
            "maintenance": c["maintenance"],
            "cost": p["prd_cost"],
            "product_line": p["prd_line"],
            "start_date": p["prd_start_dt"],
        }
        for p in silver["crm_prd_info"]
        if p["prd_end_dt"] is None
        for c in category(p["cat_id"])
    ]
    return numbered(rows, "product_key", ("start_date", "product_number"))


def fact_sales(silver, by_customer, by_product):
    customer, product = matches(by_customer, "customer_id"), matches(by_product, "product_number")
    return [
        {
            "order_number": s["sls_ord_num"],
            "product_key": p["product_key"],
            "customer_key": c["customer_key"],
            "order_date": s["sls_order_dt"],
            "shipping_date": s["sls_ship_dt"],
            "due_date": s["sls_due_dt"],
            "sales_amount": s["sls_sales"],
            "quantity": s["sls_quantity"],
            "price": s["sls_price"],
        }
        for s in silver["crm_sales_details"]
        for p in product(s["sls_prd_key"])
        for c in customer(s["sls_cust_id"])
    ]


@lru_cache(maxsize=2)
def expected_tables(folder: str) -> dict[str, list[dict]]:
    """``silver_<feed>`` and the three gold tables as lists of rows."""
    silver = {feed: list(rule(rows_of(folder, feed))) for feed, rule in SILVER.items()}
    by_customer, by_product = dim_customers(silver), dim_products(silver)
    stamped = {f"silver_{feed}": [{**r, "dwh_create_date": STAMP} for r in rows] for feed, rows in silver.items()}
    fact = fact_sales(silver, by_customer, by_product)
    return {**stamped, "dim_customers": by_customer, "dim_products": by_product, "fact_sales": fact}


_KINDS = {"bdate": pa.date32(), "birthdate": pa.date32(), "maintenance": pa.string(), "category": pa.string(), "subcategory": pa.string()}
_NARROW = {"prd_cost", "cost", "sls_sales", "sls_quantity", "sls_price", "sales_amount", "quantity", "price"}


@lru_cache(maxsize=2)
def expected_arrow(folder: str) -> dict[str, pa.Table]:
    """The same tables in Arrow, amounts as 32-bit integers."""
    tables = {}
    for name, rows in expected_tables(folder).items():
        table = pa.Table.from_pylist(rows)
        for i, column in enumerate(table.column_names):
            kind = pa.int32() if column in _NARROW else _KINDS.get(column)
            if kind:
                table = table.set_column(i, column, table[column].cast(kind))
        tables[name] = table
    return tables
