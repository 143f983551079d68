"""Landed files: through to the star schema, and whole files with line breaks inside fields."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingot.plans import from_files, versions, whole_files
from ingot.plans import gold as G
from ingot.plans import loads as L
from ingot.plans import silver as S
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import BRONZE

LINES = "feed string, file_name string, landed_at timestamp_ntz, line_no long, line string"
FILES = "feed string, file_name string, landed_at timestamp_ntz, content string"


@pytest.fixture
def table_names(spark):
    """Forget the names a load gives its tables; the tables are external, so no data goes with them."""
    yield
    for layer, table in from_files.TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")


def day(n):
    return dt.datetime(2024, 1, n)


def land(spark, folder, files):
    """Made-up deliveries: (feed, file name, day it landed, data lines)."""
    rows = [
        (feed, name, day(at), no, line)
        for feed, name, at, lines in files
        for no, line in enumerate(["header", *lines], 1)
    ]
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(f"{folder}/feed_lines.parquet")
    return folder


SALES = ["SO1,A-1,7,20240105,20240106,20240107,10,2,5", "SO2,A-1,9,20240105,20240106,20240107,,2,5",
         "SO3,A-1,7,20230230,20240106,20240107,10,2,5", "SO4,A-1,7,20240105,20240106,20240107,1,2147483647,2", "bad"]


def test_files_become_a_star_schema(spark, scratch, table_names):
    landing = land(spark, f"{scratch}/landing", [
        ("crm_sales_details", "s.csv", 2, SALES),
        ("crm_sales_details", "s.csv", 1, ["SO9,A-1,7,20240105,20240106,20240107,10,2,5"]),
        ("crm_cust_info", "c.csv", 1, ["7,AW7, Ann ,Lee,S,F,2024-01-01"]),
        ("crm_prd_info", "p.csv", 1, ["1,CO-BI-A-1,Bike,3,R,2020-01-01,"]),
    ])
    wh = Warehouse(spark, f"{scratch}/wh")
    for _ in range(2):
        fact = from_files.gold_from_files(spark, landing, wh.root)
        got = sorted((r.order_number, r.product_key, r.customer_key, r.sales_amount, r.file_name, r.line_no) for r in fact.collect())
        assert got == [("SO1", 1, 1, 10, "s.csv", 2), ("SO2", 1, None, 10, "s.csv", 3)]
    runs = wh.published()
    assert runs["bronze"] == runs["silver"] == runs["gold"]
    bad = spark.read.parquet(wh.table_path(runs["bronze"], "quarantine", "bad_lines")).collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [(4, "unusable"), (5, "unusable"), (6, "field_count")]
    other = spark.newSession()
    assert other.table("gold.fact_sales").count() == 2
    assert other.table("silver.crm_cust_info").first().cst_firstname == "Ann"
    assert other.table("bronze.erp_loc_a101").count() == 0
    audit = L.read_audit(wh).where(F.col("run") == runs["gold"]).collect()
    assert len(audit) == 15 and {r.status for r in audit} == {"ok"}


def test_a_failed_load_publishes_nothing_and_audits_every_table(spark, scratch, monkeypatch):
    landing = land(spark, f"{scratch}/landing", [("crm_sales_details", "s.csv", 2, SALES)])

    def broken(silver):
        raise RuntimeError("made up")

    monkeypatch.setattr(G, "build_star", broken)
    with pytest.raises(RuntimeError):
        from_files.gold_from_files(spark, landing, f"{scratch}/wh")
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.published() == {}
    status = {(r.layer, r.table_name): r.status for r in L.read_audit(wh).collect()}
    assert len(status) == 15 and status.pop(("gold", "dim_customers")) == "failed"
    assert set(status.values()) == {"rolled_back"}


def test_unusable_sales_are_those_that_silver_fails_on(spark):
    low, high = -(2**31), 2**31 - 1
    amounts = [(low, -1, None), (low, 1, None), (1, high, 2), (1, 1, low), (None, None, None), (5, 0, 0), (high, 1, high)]
    dates = [20240105, 20230230, 0, -1239799, 5, None]
    rows = [("o", "p", 1, 20240105, None, 0, *a) for a in amounts] + [("o", "p", 1, d, 0, None, 1, 1, 1) for d in dates]
    for row in rows:
        one = spark.createDataFrame([row], BRONZE["crm_sales_details"])
        try:
            S.cleanse_sales(one).collect()
            fails = False
        except Exception:
            fails = True
        assert one.select(S.unusable_sale()).first()[0] == fails, row


def records_by_hand(content):
    """The rule read character by character."""
    out, start, quotes = [], 0, 0
    for i, ch in enumerate(content):
        quotes += ch == '"'
        if ch == "\n" and quotes % 2 == 0:
            out.append(content[start:i])
            start = i + 1
    return out + ([content[start:]] if start < len(content) else [])


def test_a_line_break_after_an_open_quote_is_text(spark, scratch):
    # Made-up deliveries that differ in their last line break only.
    rows = [("erp_px_cat_g1v2", "a", day(n), f'h\n1,"open{end}') for n, end in ((1, ""), (2, "\n"))]
    spark.createDataFrame(rows, FILES).write.parquet(f"{scratch}/feed_files.parquet")
    changes = whole_files.redelivery_changes(spark, scratch).collect()
    assert {(r.record, r.records_before, r.records_after) for r in changes} == {('1,"open', 1, 0), ('1,"open\n', 0, 1)}


def test_records_end_outside_quotes(spark):
    texts = ["", "\n", "h\n\nx", 'h\r\n"a\nb",c\r\n', 'h\n"open\nto the end', 'a"b\nc"d\ne', '""\n"""\n"\n', 'h\n"' + "x\n" * 50_000 + '"\nz']
    files = spark.createDataFrame([("f", str(i), day(1), t) for i, t in enumerate(texts)], FILES)
    got = {}
    for r in whole_files.file_records(files).orderBy("line_no").collect():
        got.setdefault(int(r.file_name), []).append(r.line)
    assert [got.get(i, []) for i in range(len(texts))] == [records_by_hand(t) for t in texts]


def test_whole_files_are_loaded_and_compared(spark, scratch):
    head = "id,cat,subcat,maintenance\r\n"
    feed = "erp_px_cat_g1v2"
    rows = [
        (feed, "a", day(1), head + "1,x,y,Yes\n2,x,y,No\n"),
        (feed, "a", day(3), head + '1,"x\nz",,""\r\n2,x,y,No\n2,x,y,No\nq"q",1,2,3\n4,x,y,"to""o long"'),
        (feed, "b", day(1), head + "1,x,y,Yes"),
        (feed, "b", day(2), head),
    ]
    spark.createDataFrame(rows, FILES).write.parquet(f"{scratch}/feed_files.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    got = whole_files.load_whole_files(spark, scratch, wh.root).orderBy("record_no").collect()
    assert [(r.file_name, r.record_no, r.first_line, r.fields, r.reason) for r in got] == [
        ("a", 2, 2, ["1", "x\nz", None, ""], None),
        ("a", 3, 4, ["2", "x", "y", "No"], None),
        ("a", 4, 5, ["2", "x", "y", "No"], None),
        ("a", 5, 6, None, "field_count"),
        ("a", 6, 7, ["4", "x", "y", 'to"o long'], "width"),
    ]
    assert wh.read("whole_files", feed).count() == 3
    changes = whole_files.redelivery_changes(spark, scratch).collect()
    assert {(r.file_name, r.landed_at.day, r.record, r.records_before, r.records_after) for r in changes} == {
        ("a", 3, "1,x,y,Yes", 1, 0), ("a", 3, '1,"x\nz",,""', 0, 1), ("a", 3, "2,x,y,No", 1, 2),
        ("a", 3, 'q"q",1,2,3', 0, 1), ("a", 3, '4,x,y,"to""o long"', 0, 1), ("b", 2, "1,x,y,Yes", 1, 0),
    }


def test_customer_versions(spark, odd, scratch):
    history = versions.customer_history(spark, odd, scratch)
    current = history.where("is_current").drop("version", "valid_to", "is_current")
    silver = S.silver_customers(spark, odd).drop(S.AUDIT_COLUMN)
    rows = lambda df: sorted(map(repr, map(tuple, df.collect())))
    assert rows(current) == rows(silver)
    by_id = {}
    for r in history.orderBy("version").collect():
        by_id.setdefault(r.cst_id, []).append(r)
    assert any(len(v) > 1 for v in by_id.values())
    for found in by_id.values():
        assert [r.version for r in found] == list(range(1, len(found) + 1))
        for r, after in zip(found, [*found[1:], None]):
            ends = after and after.valid_from
            assert r.valid_to == (ends - dt.timedelta(1) if ends else None)


def test_merged_customers(spark, scratch):
    old = [(1, "A", "Ann", "L", "S", "F", day(5).date()), (2, "B", "Bob", "L", "S", "M", day(5).date()),
           (None, "C", None, None, None, None, None)]
    spark.createDataFrame(old, BRONZE["crm_cust_info"]).write.parquet(f"{scratch}/crm_cust_info.parquet")
    land(spark, scratch, [("crm_cust_info", "c.csv", 1, [
        "1,A,Anna,L,S,F,2024-01-06", "2,B,Rob,L,S,M,2024-01-04", "3,D,Dan,L,M,M,2024-01-01", "x"])])
    got = versions.merge_customers(spark, scratch, f"{scratch}/wh").collect()
    assert {(r.cst_id, r.cst_firstname, r.change) for r in got} == {
        (1, "Anna", "changed"), (2, "Bob", "unchanged"), (3, "Dan", "new"), (None, None, "unchanged")}


def test_product_prices_on_the_order_date(spark, odd):
    got = versions.product_price_history(spark, odd).collect()
    products = S.silver_products(spark, odd).collect()
    last = lambda v: (v is None, v if v is not None else 0)
    want = []
    for s in S.silver_sales(spark, odd).collect():
        valid = [p for p in products if None not in (p.prd_key, s.sls_order_dt, p.prd_start_dt) and p.prd_key == s.sls_prd_key
                 and p.prd_start_dt <= s.sls_order_dt and (p.prd_end_dt is None or p.prd_end_dt >= s.sls_order_dt)]
        order = lambda p: (-p.prd_start_dt.toordinal(), *[last(p[c]) for c in ("cat_id", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")])
        p = min(valid, key=order, default=None)
        cost = None if p is None or s.sls_quantity is None else s.sls_quantity * p.prd_cost
        version = (p.prd_start_dt, p.prd_end_dt, p.prd_cost, p.prd_line) if p else (None,) * 4
        want.append((s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales, *version, cost))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
