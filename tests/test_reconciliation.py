"""The account of landed rows, worked out in plain Python; and the removal of replaced runs."""

from collections import Counter

import pyarrow.parquet as pq

from ingot.plans import loads as L
from ingot.plans.reconciliation import load_reconciliation
from ingot.plans.retention import retire_old_runs
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import BRONZE, FEEDS
from tests import expected_layers as E
from tests.test_feed_lines import expected as expected_lines


def usable(row):
    try:
        (sale,) = E.sales([row])
    except ValueError:
        return False
    return all(abs(sale[c] or 0) < 1 << 31 for c in ("sls_sales", "sls_price"))


def account(folder):
    """Rows by feed, stage and cause."""
    found = Counter()
    lines = [r for r in pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()]
    newest = {}
    for r in lines:
        newest[r["file_name"]] = max(newest.get(r["file_name"], r["landed_at"]), r["landed_at"])
    for r in lines:
        found[r["feed"], "landed", "total"] += r["line_no"] > 1
        found[r["feed"], "bronze", "redelivered"] -= r["line_no"] > 1 and r["landed_at"] != newest[r["file_name"]]
    bad, good = expected_lines(folder)
    for feed, *_, reason in bad:
        found[feed, "bronze", reason] -= 1
    bronze = {t: [dict(zip([f.name for f in BRONZE[t].fields], row)) for row in good[t]] for t in FEEDS}
    taken = {**bronze, "crm_sales_details": [r for r in bronze["crm_sales_details"] if usable(r)]}
    found["crm_sales_details", "silver", "unusable"] = len(taken["crm_sales_details"]) - len(bronze["crm_sales_details"])
    silver = {t: list(E.SILVER[t](taken[t])) for t in FEEDS}
    found["crm_cust_info", "silver", "older_version"] = len(silver["crm_cust_info"]) - len(taken["crm_cust_info"])
    fact = E.fact_sales(silver, E.dim_customers(silver), E.dim_products(silver))
    found["crm_sales_details", "fact", "repeated_match"] = len(fact) - len(silver["crm_sales_details"])

    ids, numbers = ({s[c] for s in silver["crm_sales_details"]} - {None} for c in ("sls_cust_id", "sls_prd_key"))
    people = silver["crm_cust_info"]
    open_products = [p for p in silver["crm_prd_info"] if p["prd_end_dt"] is None]
    keys = lambda rows, column: {r[column] for r in rows} - {None}
    sold_to, sold = [p for p in people if p["cst_id"] in ids], [p for p in open_products if p["prd_key"] in numbers]
    reached = {
        "crm_cust_info": (people, sold_to),
        "crm_prd_info": (open_products, sold),
        "erp_px_cat_g1v2": [[r for r in silver["erp_px_cat_g1v2"] if r["id"] in keys(rows, "cat_id")] for rows in (open_products, sold)],
    } | {t: [[r for r in silver[t] if r["cid"] in keys(rows, "cst_key")] for rows in (people, sold_to)] for t in ("erp_cust_az12", "erp_loc_a101")}
    for feed, (placed, used) in reached.items():
        found[feed, "fact", "not_in_dimension"] = len(placed) - len(silver[feed])
        found[feed, "fact", "not_sold"] = len(used) - len(placed)
    totals = {(t, "bronze"): len(bronze[t]) for t in FEEDS} | {(t, "silver"): len(silver[t]) for t in FEEDS}
    totals |= {(t, "fact"): len(used) for t, (_, used) in reached.items()} | {("crm_sales_details", "fact"): len(fact)}
    return {k: n for k, n in found.items() if n or k[2] == "total"} | {(*k, "total"): n for k, n in totals.items()}


def test_every_landed_row_is_accounted_for(spark, sf001, scratch):
    rows = load_reconciliation(spark, sf001, scratch).collect()
    got = {(r.feed, r.stage, r.cause): r.rows for r in rows}
    assert len(got) == len(rows)
    assert got == account(sf001)
    for feed in {r.feed for r in rows}:
        before = got[feed, "landed", "total"]
        for stage in ("bronze", "silver", "fact"):
            causes = sum(n for (f, s, cause), n in got.items() if (f, s) == (feed, stage) and cause != "total")
            assert got[feed, stage, "total"] == before + causes
            before = got[feed, stage, "total"]


def test_old_runs_go_but_not_under_a_reader(spark, sf0001, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = {(r.run, r.table_name): r for r in retire_old_runs(spark, sf0001, wh.root).collect()}
    assert len(rows) == 9
    assert {r.run: r.state for r in rows.values()} == {1: "read", 2: "removed", 3: "current"}
    assert all((r.stored_bytes == 0) == (r.state == "removed") for r in rows.values())
    fact = [rows[run, "fact_sales"].rows for run in (1, 2, 3)]
    assert fact[0] < fact[1] <= fact[2]
    assert rows[1, "dim_customers"].rows == rows[2, "dim_customers"].rows <= rows[3, "dim_customers"].rows
    # The reader has finished: only the current run is left, and the audit of all three.
    assert wh.tables("", "") == [wh.published()["gold"]]
    assert {wh.published()[layer] for layer in ("bronze", "silver", "gold")} == {wh.published()["gold"]}
    assert L.read_audit(wh).select("run").distinct().count() == 3
