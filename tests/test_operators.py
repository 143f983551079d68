"""General operators: gap-free keys, skew-safe joins, connected components, and plan shapes."""

import random

import pytest
from pyspark.sql import functions as F

from ingot.operators.graph import connected_components
from ingot.operators.joins import hot_keys, left_join
from ingot.operators.keys import with_sequence_key
from ingot.plans import gold as G
from ingot.plans import silver as S


def _rows(n, seed):
    rnd = random.Random(seed)
    # Made-up rows with repeats, NULLs and ties in the first ordering column.
    return [
        (rnd.choice([None, *range(20)]), rnd.choice(["a", "b", "c", None]), rnd.randint(0, 3))
        for _ in range(n)
    ]


@pytest.mark.parametrize("parts,ranges", [(1, None), (7, None), (13, 5), (3, 40)])
def test_sequence_key_is_gap_free_and_ordered(spark, parts, ranges):
    rows = _rows(500, parts)
    df = spark.createDataFrame(rows, "x int, y string, z int").repartition(parts)
    order = [F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last(), F.col("z").asc_nulls_last()]
    keyed = with_sequence_key(df, "k", order, ranges=ranges).collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(rows) + 1))

    def sort_key(r):
        return (r[0] is None, r[0] or 0, r[1] is None, r[1] or "", r[2])

    by_key = [tuple(r)[1:] for r in sorted(keyed, key=lambda r: r.k)]
    assert by_key == sorted(rows, key=sort_key)


def test_sequence_key_on_empty_input(spark):
    df = spark.createDataFrame([], "x int")
    assert with_sequence_key(df, "k", [F.col("x").asc()]).count() == 0


def test_salted_join_matches_plain_join(spark):
    # Made-up skewed rows: key 1 holds most of the left side, NULL keys are frequent.
    left_rows = [(1, i) for i in range(400)] + [(None, i) for i in range(100)] + [(k, k) for k in range(2, 50)]
    right_rows = [(k, f"r{k}") for k in range(1, 40)] + [(1, "again")]
    left = spark.createDataFrame(left_rows, "lk int, lv int")
    right = spark.createDataFrame(right_rows, "rk int, rv string")
    plain = left.join(right, left["lk"] == right["rk"], "left")
    salted = left_join(left, right, "lk", "rk", broadcast_limit=0, skewed_keys=[1], salt_buckets=8)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_keys_are_found_from_a_sample(spark):
    rows = [(1,)] * 5000 + [(k,) for k in range(2, 2000)] + [(None,)] * 3000
    df = spark.createDataFrame(rows, "k int")
    assert hot_keys(df, "k", fraction=0.2, min_rows=1000) == [1]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 60)}", f"n{rnd.randint(0, 60)}") for _ in range(50)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(30)]
    edges += [("x", None)]
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {v for e in edges for v in e if v is not None and None not in e}
    want = {v: find(v) for v in nodes}
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_level_silver_steps_do_not_shuffle(spark, sf001):
    for table in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        plan = _plan(S.silver_table(spark, sf001, table))
        assert "Exchange" not in plan, table


def test_no_python_in_the_star_schema(spark, sf001):
    fact = G.fact_sales(spark, sf001)
    fact.write.format("noop").mode("overwrite").save()
    plan = _plan(fact)
    assert "Python" not in plan


def test_scans_are_pruned(spark, sf001):
    plan = _plan(S.silver_sales(spark, sf001).select("sls_ord_num"))
    assert "ReadSchema: struct<sls_ord_num:string>" in plan


def test_fact_through_the_shuffle_path_matches_sql(spark, sf001):
    from ingot.plans.snapshot import Snapshot
    from tests.sql_compare import assert_same

    snap = Snapshot(spark, sf001)
    star = snap.star
    # Nothing is broadcast, NULL customer ids are scattered and the reseller account is salted.
    fact = G.build_fact_sales(
        snap.silver("crm_sales_details"), star.dim_products, star.dim_customers,
        broadcast_limit=0, skewed_customers=[1000000],
    )
    fact.write.format("noop").mode("overwrite").save()
    plan = _plan(fact)
    assert "SortMergeJoin" in plan and "__ingot_salt" in plan
    assert_same(fact, sf001, "SELECT * FROM fact_sales")


def test_keys_over_many_ranges(spark):
    from ingot.operators import keys

    # Every third range holds no row, every other one as many as its last digit.
    rows = spark.range(100_000).where("id % 3 > 0").selectExpr("id AS r", "explode(sequence(0L, id % 10)) AS p")
    tagged = rows.selectExpr(f"(r << {keys._POSITION_BITS}) + p AS {keys._ROW_ID}", "r", "p")
    found, total = keys.numbered(tagged, "n")
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 10_000
    want = [(r, p) for r in range(100_000) if r % 3 for p in range(r % 10 + 1)]
    assert total == len(want)
    assert [(x.r, x.p) for x in found.orderBy("n").collect()] == want
    assert found.selectExpr("min(n)", "max(n)").first() == (1, total)
