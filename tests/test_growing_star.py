"""The growing star schema against loads replayed one by one in plain Python."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ingot.plans import growing_star as G
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import BRONZE
from ingot.sources.tables import read_bronze
from tests import expected_layers as E
from tests.test_csv_files import records
from tests.test_feed_lines import judge
from tests.test_reconciliation import usable

TABLES = (G.CUSTOMERS, G.PRODUCTS, G.SALES)


def replayed(folder):
    """Customer keys, product keys, and the fact as counted rows."""
    files = pq.read_table(f"{folder}/feed_files.parquet").to_pylist()
    customers, products, sales = {}, {}, {}

    def arrive(new_customers, new_products):
        for keys, new in ((customers, new_customers), (products, new_products)):
            for name in sorted(new - {None} - set(keys), key=lambda n: n.encode() if isinstance(n, str) else n):
                keys[name] = len(keys) + 1

    number = lambda row: row["prd_key"] and row["prd_key"][6:]
    for at in sorted({f["landed_at"] for f in files}):
        new = {t: [] for t in TABLES}
        for f in files:
            if f["landed_at"] == at:
                judged = [judge(f["feed"], r) for r in records(f["content"])[1:]]
                good = [dict(zip([c.name for c in BRONZE[f["feed"]].fields], v)) for reason, v in judged if reason is None]
                new.setdefault(f["feed"], []).extend(good)
                if f["feed"] == G.SALES:
                    sales[f["file_name"]] = good
        arrive({r["cst_id"] for r in new[G.CUSTOMERS]}, {number(r) for r in new[G.PRODUCTS]})
    central = {t: E.rows_of(folder, t) for t in TABLES}
    arrive({r["cst_id"] for r in central[G.CUSTOMERS]}, {number(r) for r in central[G.PRODUCTS]})
    sales[None] = central[G.SALES]
    fact = Counter(
        (s["sls_ord_num"], products.get(s["sls_prd_key"]), customers.get(s["sls_cust_id"]), s["sls_order_dt"],
         s["sls_ship_dt"], s["sls_due_dt"], s["sls_sales"], s["sls_quantity"], s["sls_price"])
        for rows in sales.values() for s in E.sales([r for r in rows if usable(r)])
    )
    return customers, products, fact


def state(wh):
    keys = [{r.id: r.key for r in wh.read(G.KEYS, t).collect()} for t in ("customers", "products")]
    return *keys, Counter(map(tuple, G.grown_fact(wh).collect()))


def test_all_at_once(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    assert Counter(map(tuple, G.grow_star_schema(spark, sf0001, scratch).collect())) == replayed(sf0001)[2]
    assert state(wh) == replayed(sf0001)
    before = wh.published()
    G.grow_star_schema(spark, sf0001, scratch)
    assert wh.published() == before


def test_load_by_load_with_a_stop_between(spark, sf0001, scratch, monkeypatch):
    wh, files = Warehouse(spark, scratch), spark.read.parquet(f"{sf0001}/feed_files.parquet")
    times = sorted(r[0] for r in files.select("landed_at").distinct().collect())
    for until in (times[0], times[len(times) // 2]):
        G.load_deliveries(wh, files.where(files.landed_at <= until))
    before = state(wh)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            G.load_deliveries(wh, files)
    assert state(wh) == before
    G.load_deliveries(wh, files)
    G.load_tables(wh, "central tables", *[read_bronze(spark, sf0001, t) for t in TABLES])
    after = state(wh)
    assert after == replayed(sf0001)
    assert all(after[i][name] == key for i in (0, 1) for name, key in before[i].items())


def test_corrections_and_late_customers(spark, scratch):
    # Made-up deliveries, the second correcting the first, the last one late.
    header, day = "header\n", lambda n: dt.datetime(2024, 1, n)
    sales = lambda *rows: header + "".join(f"SO{n},P-1,{c},20240101,,,5,1,5\n" for n, c in rows)
    wh = Warehouse(spark, scratch)
    schema = "feed string, file_name string, landed_at timestamp_ntz, content string"
    load = lambda *files: G.load_deliveries(wh, spark.createDataFrame(files, schema))
    rows = lambda: sorted((r.order_number, r.customer_key) for r in G.grown_fact(wh).collect())
    load((G.SALES, "a", day(2), sales((1, 70), (2, 80))), (G.SALES, "b", day(2), sales((3, 70))))
    assert rows() == [("SO1", None), ("SO2", None), ("SO3", None)]
    load((G.CUSTOMERS, "c", day(3), header + "80,CK80,,,,,\n"))
    assert rows() == [("SO1", None), ("SO2", 1), ("SO3", None)]
    load((G.SALES, "a", day(4), sales((1, 80))), (G.CUSTOMERS, "c", day(4), header + "70,CK70,,,,,\n75,CK75\n"))
    assert rows() == [("SO1", 1), ("SO3", 2)]
    load((G.SALES, "a", day(1), sales((9, 70))), (G.SALES, "b", day(5), header))
    assert rows() == [("SO1", 1)]
    assert [(r.file_name, r.line_no, r.reason) for r in wh.read(G.KEYS, "quarantine").collect()] == [("c", 3, "field_count")]
