"""The data dictionary against values counted in Python, and the one-pass row checks."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ingot.plans import checks as Q
from ingot.plans import loads as L
from ingot.plans.dictionary import data_dictionary, describe
from ingot.plans.snapshot import Snapshot
from ingot.sources.schemas import FEEDS
from tests.expected_layers import expected_tables


def text(value):
    return str(value)[:19] if isinstance(value, dt.datetime) else None if value is None else str(value)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_column_is_described(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    rows = data_dictionary(spark, folder, scratch).collect()
    tables = {("bronze", t): pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in FEEDS}
    made = expected_tables(folder)
    tables |= {("silver", t): made[f"silver_{t}"] for t in FEEDS} | {("gold", t): made[t] for t in L.GOLD_TABLES}
    assert len(rows) == sum(len(t[0]) for t in tables.values())
    for r in rows:
        table = tables[r.layer, r.table_name]
        assert list(table[0])[r.position - 1] == r.column_name
        values = [row[r.column_name] for row in table]
        known = {v for v in values if v is not None}
        order = {"key": str.encode} if r.data_type == "string" else {}
        ends = [text(pick(known, **order, default=None)) for pick in (min, max)]
        assert [r.rows, r.nulls, r.distinct_values, r.min_value, r.max_value] == [len(table), values.count(None), len(known), *ends], r


def test_columns_of_an_empty_table(spark):
    (row,) = describe({("gold", "t"): spark.createDataFrame([], "a date")}).collect()
    assert tuple(row) == ("gold", "t", 1, "a", "date", 0, 0, 0, None, None)


def test_row_checks_scan_a_table_once(spark, sf001, scratch):
    snap = Snapshot(spark, sf001)
    names = [n for n, check in Q.ROW_CHECKS.items() if check[:2] == ("bronze", "crm_sales_details")]
    assert len(names) == 4
    plan = Q.failing_rows(snap.bronze("crm_sales_details"), names, snap)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    summary = {r.query_name: r.rows for r in L.run_quality_checks(spark, sf001, scratch).collect()}
    for name in Q.ROW_CHECKS:
        kept = Q.stored_failures(spark, scratch, name)
        want = Q.row_check(name, spark, sf001)
        assert kept.columns == want.columns
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, want.collect()))
        assert kept.count() == summary[name]
