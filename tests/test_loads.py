"""Loads: typed layers, strict all-or-nothing bronze, silver and gold publication, resumable increments."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ingot.plans import checks as Q
from ingot.plans import gold as G
from ingot.plans import ingest
from ingot.plans import loads as L
from ingot.plans import silver as S
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import BRONZE, FEEDS, text_columns, text_width
from tests.sql_compare import duckdb_rows
from tests.test_feed_lines import expected as expected_lines
from tests.test_feed_lines import judge


def test_create_layers(spark, sf001, scratch):
    cols = L.create_layers(spark, sf001, f"{scratch}/wh").collect()
    assert len({(r.layer, r.table_name) for r in cols}) == 12
    by_table = {}
    for r in cols:
        by_table.setdefault((r.layer, r.table_name), []).append(r)
    for feed in FEEDS:
        bronze = by_table[("bronze", feed)]
        assert [r.column_name for r in bronze] == [f.name for f in BRONZE[feed].fields]
        silver = by_table[("silver", feed)]
        assert silver[-1].column_name == "dwh_create_date" and silver[-1].data_type == "timestamp_ntz"
        for r in bronze:
            expected = text_width(feed, r.column_name) if r.data_type == "string" else None
            assert r.max_chars == expected
    assert [r.column_name for r in by_table[("silver", "crm_prd_info")]][1] == "cat_id"
    assert {r.data_type for r in by_table[("silver", "crm_sales_details")] if r.column_name.endswith("_dt")} == {"date"}
    assert spark.table("silver.crm_cust_info").count() == 0
    # Creating again keeps the existing tables.
    L.create_layers(spark, sf001, f"{scratch}/wh")


def test_enforce_widths(spark, odd):
    got = {(r.table_name, r.column_name, r.value): (r.chars, r.rows) for r in L.enforce_widths(spark, odd).collect()}
    want = {}
    for feed in FEEDS:
        for row in pq.read_table(f"{odd}/{feed}.parquet").to_pylist():
            for c in text_columns(feed):
                v = row[c]
                w = text_width(feed, c)
                if v is not None and len(v) > w and v[w:].strip(" "):
                    chars, n = want.get((feed, c, v), (len(v), 0))
                    want[(feed, c, v)] = (chars, n + 1)
    assert got == want
    assert want


def _landing_without_bad_lines(spark, folder, out):
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    bad = ingest.validate_feed_lines(spark, folder).select("file_name", "landed_at", "line_no")
    lines.join(bad, ["file_name", "landed_at", "line_no"], "left_anti").write.parquet(
        f"{out}/feed_lines.parquet"
    )
    return out


def test_load_bronze_strict(spark, sf001, scratch):
    wh_dir = f"{scratch}/wh"
    result = {r.feed: r for r in L.load_bronze(spark, sf001, wh_dir).collect()}
    bad, good = expected_lines(sf001)
    for feed, r in result.items():
        n_bad = sum(1 for b in bad if b[0] == feed)
        assert r.bad_lines == n_bad
        assert r.data_lines == n_bad + len(good[feed])
    assert {r.status for r in result.values()} <= {"failed", "rolled_back"}
    assert "failed" in {r.status for r in result.values()}
    assert Warehouse(spark, wh_dir).published() == {}

    clean = _landing_without_bad_lines(spark, sf001, f"{scratch}/clean")
    first = L.load_bronze(spark, clean, wh_dir).collect()
    assert {r.status for r in first} == {"loaded"}
    wh = Warehouse(spark, wh_dir)
    counts = {f: wh.read("bronze", f).count() for f in FEEDS}
    assert counts == {f: len(good[f]) for f in FEEDS}
    sales = Counter(tuple(r) for r in wh.read("bronze", "crm_sales_details").collect())
    assert sales == Counter(row[:-2] for row in good["crm_sales_details"])

    # A broken landing fails and leaves the published tables as they were.
    L.load_bronze(spark, sf001, wh_dir)
    assert {f: wh.read("bronze", f).count() for f in FEEDS} == counts
    # Loading the clean landing again replaces, never appends.
    L.load_bronze(spark, clean, wh_dir)
    assert {f: wh.read("bronze", f).count() for f in FEEDS} == counts


def _sql_count(folder, sql):
    return duckdb_rows(folder, f"SELECT count(*) FROM ({sql}) q")[1][0][0]


def test_load_silver_publishes_all_or_nothing(spark, sf001, scratch):
    wh_dir = f"{scratch}/wh"
    rows = {r.table_name: r for r in L.load_silver(spark, sf001, wh_dir).collect()}
    for feed in FEEDS:
        assert rows[feed].status == "ok"
        assert rows[feed].rows_read == _sql_count(sf001, f"SELECT * FROM {feed}")
        assert rows[feed].rows_written == _sql_count(sf001, f"SELECT * FROM silver_{feed}")
    wh = Warehouse(spark, wh_dir)
    before = wh.published()["silver"]

    # Made-up bronze tables whose sales hold an impossible yyyymmdd date.
    broken = f"{scratch}/broken"
    for feed in FEEDS:
        df = spark.read.parquet(f"{sf001}/{feed}.parquet")
        if feed == "crm_sales_details":
            df = df.withColumn(
                "sls_order_dt", F.when(F.col("sls_order_dt") == 20230202, F.lit(20230230)).otherwise(F.col("sls_order_dt"))
            )
        df.write.parquet(f"{broken}/{feed}.parquet")
    with pytest.raises(Exception):
        L.load_silver(spark, broken, wh_dir)
    assert wh.published()["silver"] == before
    audit = L.read_audit(wh).where(F.col("status") == "failed").collect()
    assert [r.table_name for r in audit] == ["crm_sales_details"]
    others = L.read_audit(wh).where(F.col("status") == "rolled_back").collect()
    assert {r.table_name for r in others} == set(FEEDS) - {"crm_sales_details"}


def test_publish_gold_and_refresh(spark, sf001, scratch):
    wh_dir = f"{scratch}/wh"
    expected = {
        "dim_customers": _sql_count(sf001, "SELECT * FROM dim_customers"),
        "dim_products": _sql_count(sf001, "SELECT * FROM dim_products"),
        "fact_sales": _sql_count(sf001, "SELECT * FROM fact_sales"),
    }
    published = {r.view_name: r.rows for r in L.publish_gold(spark, sf001, wh_dir).collect()}
    assert published == expected
    assert spark.table("fact_sales").count() == expected["fact_sales"]

    first = {r.table_name: r.rows for r in L.refresh_warehouse(spark, sf001, wh_dir).collect()}
    assert first == expected
    wh = Warehouse(spark, wh_dir)
    keys = sorted(tuple(r) for r in wh.read("gold", "dim_customers").collect())
    L.refresh_warehouse(spark, sf001, wh_dir)
    assert sorted(tuple(r) for r in wh.read("gold", "dim_customers").collect()) == keys
    layers = wh.published()
    assert layers["silver"] == layers["gold"]
    summary = spark.read.parquet(f"{wh.root}/runs/{layers['gold']}/quality/summary")
    assert summary.count() == len(Q.QUALITY_QUERIES)


def test_run_quality_checks_counts(spark, sf001):
    summary = {r.query_name: r for r in L.run_quality_checks(spark, sf001).collect()}
    assert set(summary) == set(Q.QUALITY_QUERIES)
    for name, (kind, _) in Q.QUALITY_QUERIES.items():
        n = summary[name].rows
        sql = getattr(Q, f"{name.upper()}_SQL", None)
        assert sql is None or n == _sql_count(sf001, sql), name
        assert summary[name].kind == kind
        assert summary[name].passed == ((n == 0) if kind == "check" else None)


def _expected_incremental(folder):
    rows = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["feed"] == "crm_sales_details":
            latest[r["file_name"]] = max(latest.get(r["file_name"], r["landed_at"]), r["landed_at"])
    out = set()
    for r in rows:
        if r["feed"] != "crm_sales_details" or r["line_no"] == 1 or r["landed_at"] != latest[r["file_name"]]:
            continue
        reason, typed = judge("crm_sales_details", r["line"])
        if reason is None:
            out.add((*typed, r["file_name"], r["line_no"], r["landed_at"]))
    return out


def test_incremental_sales_load_resumes(spark, sf001, scratch):
    want = _expected_incremental(sf001)
    whole = {tuple(r) for r in L.incremental_sales_load(spark, sf001, f"{scratch}/a").collect()}
    assert whole == want
    # A load stopped after two runs of one delivery, then resumed, gives the same table.
    L.incremental_sales_load(spark, sf001, f"{scratch}/b", deliveries_per_run=1, max_runs=2)
    resumed = L.incremental_sales_load(spark, sf001, f"{scratch}/b", deliveries_per_run=1)
    got = [tuple(r) for r in resumed.collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    # Nothing is pending any more: another run changes nothing.
    again = {tuple(r) for r in L.incremental_sales_load(spark, sf001, f"{scratch}/b").collect()}
    assert again == want


def _landing(spark, path, deliveries):
    """Made-up sales deliveries: (file name, day it landed, data lines)."""
    rows = [
        ("crm_sales_details", name, dt.datetime(2024, 1, day), no, line)
        for name, day, lines in deliveries
        for no, line in enumerate(["header", *lines], 1)
    ]
    schema = "feed string, file_name string, landed_at timestamp_ntz, line_no long, line string"
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{path}/feed_lines.parquet")


def test_incremental_load_follows_the_latest_delivery(spark, scratch):
    good = "SO1,P-1,7,20240101,20240102,20240103,{},1,{}"
    landing, wh = f"{scratch}/landing", f"{scratch}/wh"
    load = lambda: {(r.file_name, r.sls_sales) for r in L.incremental_sales_load(spark, landing, wh).collect()}
    _landing(spark, landing, [("a.csv", 5, [good.format(5, 5)]), ("b.csv", 5, [good.format(6, 6)])])
    assert load() == {("a.csv", 5), ("b.csv", 6)}
    # An older delivery that turns up late replaces nothing.
    _landing(spark, landing, [("a.csv", 3, [good.format(9, 9)])])
    assert load() == {("a.csv", 5), ("b.csv", 6)}
    # A correction without a good line replaces the file's earlier rows.
    _landing(spark, landing, [("b.csv", 8, ["broken"])])
    assert load() == {("a.csv", 5)}
    bad = L.incremental_sales(Warehouse(spark, wh), "quarantine").collect()
    assert [(r.file_name, r.reason) for r in bad] == [("b.csv", "field_count")]


def test_incremental_load_takes_lines_that_arrive_later(spark, scratch):
    good = "SO1,P-1,7,20240101,20240102,20240103,{},1,{}"
    landing, wh = f"{scratch}/landing", f"{scratch}/wh"
    load = lambda: sorted(r.sls_sales for r in L.incremental_sales_load(spark, landing, wh).collect())
    _landing(spark, landing, [("a.csv", 5, [good.format(5, 5)])])
    assert load() == [5]
    # The rest of the same delivery.
    more = [("crm_sales_details", "a.csv", dt.datetime(2024, 1, 5), no, good.format(no, no)) for no in (3, 4)]
    schema = "feed string, file_name string, landed_at timestamp_ntz, line_no long, line string"
    spark.createDataFrame(more, schema).write.mode("append").parquet(f"{landing}/feed_lines.parquet")
    assert load() == [3, 4, 5]
    assert load() == [3, 4, 5]


def _categories(spark, path):
    # A made-up category file.
    rows = [("erp_px_cat_g1v2", "c.csv", dt.datetime(2024, 1, 1), no, line) for no, line in enumerate(["header", "1,a,b,Yes"], 1)]
    spark.createDataFrame(rows, "feed string, file_name string, landed_at timestamp_ntz, line_no long, line string").write.parquet(f"{path}/feed_lines.parquet")
    return path


@pytest.mark.parametrize("step", ["write", "publish"])
def test_a_load_that_breaks_off_is_audited(spark, scratch, monkeypatch, step):
    landing, wh = _categories(spark, f"{scratch}/landing"), Warehouse(spark, f"{scratch}/wh")
    whole = getattr(Warehouse, step)

    def broken(self, *args):
        if step == "publish" or args[1:3] == ("bronze", "crm_prd_info"):
            raise OSError("made up for the test")
        return whole(self, *args)

    monkeypatch.setattr(Warehouse, step, broken)
    with pytest.raises(OSError):
        L.load_bronze(spark, landing, wh.root)
    assert wh.published() == {}
    status = {r.table_name: r.status for r in L.read_audit(wh).collect()}
    assert status.pop("crm_prd_info" if step == "write" else "bronze") == "failed"
    assert set(status.values()) == {"rolled_back"} and set(status) | {"crm_prd_info"} == set(FEEDS)


def test_enforce_widths_matches_sql(spark, sf001):
    from tests.sql_compare import assert_same

    assert_same(L.enforce_widths(spark, sf001), sf001, L.ENFORCE_WIDTHS_SQL)


def test_load_audit(spark, sf001, scratch):
    rows = L.load_audit(spark, sf001, f"{scratch}/wh").collect()
    assert {(r.layer, r.table_name) for r in rows} == {("silver", f) for f in FEEDS} | {
        ("gold", g) for g in L.GOLD_TABLES
    }
    assert {r.status for r in rows} == {"ok"}
    silver = {r.table_name: r for r in rows if r.layer == "silver"}
    for feed in FEEDS:
        assert silver[feed].rows_written == _sql_count(sf001, f"SELECT * FROM silver_{feed}")
    assert all(r.seconds >= 0 for r in rows)


def test_reports_read_a_published_warehouse(spark, sf001, scratch):
    from ingot.plans import reports as R
    from ingot.plans.snapshot import published_snapshot
    from tests.sql_compare import assert_same

    L.refresh_warehouse(spark, sf001, f"{scratch}/wh")
    snap = published_snapshot(spark, sf001, f"{scratch}/wh")
    assert_same(R.customer_behavior(spark, sf001, snap), sf001, R.CUSTOMER_BEHAVIOR_SQL)
