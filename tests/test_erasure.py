"""Erasure of inactive customers against plain Python rules, and a search for what is left of them."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ingot.plans import loads as L
from ingot.plans.erasure import erase_inactive_customers
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import FEEDS
from tests import expected_layers as E

OLD, NEW = dt.date(2021, 12, 31), dt.date(2022, 1, 1)
ERP = ("erp_cust_az12", "erp_loc_a101")
# Made-up customers: id, number, first name, creation date.
PEOPLE = [
    (1, "CK01", "Gone1", OLD), (1, "ck-01 ", "Gone1b", OLD), (2, "CK02", "Buys", OLD), (3, "CK03", "Recent", NEW),
    (4, "CK04", "Undated", None), (5, "CK05", "Gone5", OLD), (6, "NASCK05", "SharesNumber", NEW), (7, "CK07", "OldBuyer", OLD),
    (8, "CK08", "Mixed", OLD), (8, "CK08", "Mixed", NEW), (None, "CK01", "Gone1c", NEW), (None, "CK03", "Nobody", OLD), (9, None, "Gone9", OLD),
    (None, None, "Unnumbered", OLD), (9, None, "Gone9", OLD),
]


def made_up(folder, source):
    """The made-up customers, with one sale each of customers 2 and 7; other tables as in ``source``."""
    os.makedirs(folder)
    rows = {t: E.rows_of(source, t)[:40] for t in FEEDS}
    names = ("cst_id", "cst_key", "cst_firstname", "cst_create_date")
    rows["crm_cust_info"] = [dict(zip(names, p)) for p in PEOPLE]
    sale = next(r for r in rows["crm_sales_details"] if r["sls_order_dt"])
    buyers = ((2, 20220101), (7, 20211231), (7, None), (None, 20230101), (1, 0))
    rows["crm_sales_details"] = [{**sale, "sls_cust_id": c, "sls_order_dt": at} for c, at in buyers]
    for table in ERP:
        rows[table] = [{"cid": n} for n in ("NASCK01", "CK-01", "nas ck-01", "CK02", "CK-05", "CK-07", "NASNASCK01", None, "CK99")]
    for table in FEEDS:
        schema = pq.read_schema(f"{source}/{table}.parquet")
        pq.write_table(pa.Table.from_pylist(rows[table], schema), f"{folder}/{table}.parquet")
    return folder


def number(text):
    return None if text is None else text.upper().replace(" ", "").replace("-", "").removeprefix("NAS")


def erased(folder):
    """The bronze tables after the erasure, and the erased ids."""
    rows = {t: E.rows_of(folder, t) for t in FEEDS}
    people = rows["crm_cust_info"]
    active = {s["sls_cust_id"] for s in E.sales(rows["crm_sales_details"]) if s["sls_order_dt"] and s["sls_order_dt"] > OLD}
    active |= {p["cst_id"] for p in people if p["cst_create_date"] is None or p["cst_create_date"] > OLD}
    ids = {p["cst_id"] for p in people} - active - {None}
    kept = {number(p["cst_key"]) for p in people if p["cst_id"] not in ids and p["cst_id"] is not None}
    gone = {number(p["cst_key"]) for p in people if p["cst_id"] in ids} - kept - {None}
    blank = dict.fromkeys(people[0])
    rows["crm_cust_info"] = [
        {**blank, "cst_id": p["cst_id"]} if p["cst_id"] in ids else p
        for p in people if p["cst_id"] is not None or number(p["cst_key"]) not in gone
    ]
    for table in ERP:
        rows[table] = [r for r in rows[table] if number(r["cid"]) not in gone]
    return rows, ids


@pytest.mark.parametrize("given", [True, False])
def test_nothing_is_left_of_erased_customers(spark, sf0001, scratch, given):
    folder = sf0001 if given else made_up(f"{scratch}/tables", sf0001)
    wh = Warehouse(spark, f"{scratch}/wh")
    fact = lambda: wh.read("gold", "fact_sales").selectExpr("count(*)", "sum(sales_amount)").first()
    if not given:
        # An earlier load, and one that failed half-way.
        L.refresh_warehouse(spark, folder, wh.root, bronze={t: spark.read.parquet(f"{folder}/{t}.parquet") for t in FEEDS})
        wh.write(wh.new_run(), "quarantine", "rows", spark.read.parquet(f"{folder}/crm_cust_info.parquet"))
        totals = fact()

    result = erase_inactive_customers(spark, folder, wh.root).collect()
    tables, ids = erased(folder)
    assert ids and (given or ids == {1, 5, 7, 9})
    silver = {t: list(rule(tables[t])) for t, rule in E.SILVER.items()}
    want = [tuple(r.values()) + (r["customer_id"] in ids,) for r in E.dim_customers(silver)]
    assert sorted(map(tuple, result)) == sorted(want)
    stored = {t: Counter(map(tuple, wh.read("bronze", t).collect())) for t in FEEDS}
    assert stored == {t: Counter(tuple(r.values()) for r in tables[t]) for t in FEEDS}
    # All other runs are gone, and no file of the warehouse holds an erased name.
    assert wh.runs() == [wh.published()["gold"]]
    if given:
        return
    assert fact() == totals
    files = [os.path.join(at, f) for at, _, names in os.walk(wh.root) for f in names if f.endswith(".parquet")]
    assert files and not [f for f in files if "Gone" in str(pq.ParquetFile(f).read().to_pylist())]
    rows = {r.table_name: r.erased_rows for r in wh.read("erasure", "erased_rows").collect()}
    assert rows == {"crm_cust_info": 7, "erp_cust_az12": 4, "erp_loc_a101": 4}

    again = erase_inactive_customers(spark, folder, wh.root).collect()
    assert sorted(map(tuple, again)) == sorted(want)
    assert stored == {t: Counter(map(tuple, wh.read("bronze", t).collect())) for t in FEEDS}
