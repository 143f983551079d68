"""Cleansing rules, windows and joins on small hand-made rows, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingot.functions import cleanse as C
from ingot.plans import gold as G
from ingot.plans import silver as S
from ingot.sources.schemas import BRONZE


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, rule, values, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(rule(F.col("v"))).collect()]


def test_trim_removes_spaces_only(spark):
    assert apply(spark, C.trim_spaces, [" Ann ", "Bo\t", " Cy", None]) == ["Ann", "Bo\t", " Cy", None]


def test_marital_status_does_not_trim(spark):
    got = apply(spark, C.marital_status, ["s", "M", "M ", "", None, "Married"])
    assert got == ["Single", "Married", "N/A", "N/A", "N/A", "N/A"]


def test_crm_gender(spark):
    assert apply(spark, C.crm_gender, ["f", " F", "Male", None, "m"]) == ["Female", "N/A", "N/A", "N/A", "Male"]


def test_key_slicing(spark):
    df = one_column(spark, ["AA-BB-X1-9", "AA-B", None])
    got = df.select(C.category_id("v"), C.product_number("v")).collect()
    assert [tuple(r) for r in got] == [("AA_BB", "X1-9"), ("AA_B", ""), (None, None)]


def test_product_line(spark):
    got = apply(spark, C.product_line, ["r ", "S", "X", None, " t", "Touring"])
    assert got == ["Road", "Other sales", "N/A", "N/A", "Touring", "N/A"]


def test_int_dates(spark):
    values = [20240229, 20600101, 0, 1234, 200001011, None]
    want = [dt.date(2024, 2, 29), dt.date(2060, 1, 1), None, None, None, None]
    assert apply(spark, C.int_to_date, values, "int") == want
    assert apply(spark, lambda c: C.int_to_date(c, lenient=True), [20230229, 20240229], "int") == [
        None,
        dt.date(2024, 2, 29),
    ]


@pytest.mark.parametrize("value", [20230229, 20231301, 20230100])
def test_impossible_int_date_fails(spark, value):
    with pytest.raises(Exception):
        one_column(spark, [value], "int").select(C.int_to_date("v")).collect()


def test_strip_prefix_and_separators(spark):
    got = apply(spark, lambda c: C.strip_prefix(c, "NAS"), ["NASCU1", "NASNAS1", "NAS", "nasCU1", None])
    assert got == ["CU1", "NAS1", "", "nasCU1", None]
    assert apply(spark, lambda c: C.remove_all(c, "-"), ["C-U-1"]) == ["CU1"]


def test_future_birthdates(spark):
    as_of = dt.date(2025, 1, 1)
    values = [as_of, as_of + dt.timedelta(days=1), dt.date(1915, 6, 1), None]
    assert apply(spark, lambda c: C.null_after(c, as_of), values, "date") == [as_of, None, dt.date(1915, 6, 1), None]


def test_erp_gender(spark):
    got = apply(spark, C.erp_gender, [" m ", " ", None, " female", "Not specified", "F"])
    assert got == ["Male", "N/A", "N/A", "female", "Not specified", "Female"]


def test_country(spark):
    got = apply(spark, C.country, ["USA ", "de", "", None, " DE", "US", "Deutschland"])
    assert got == ["United States", "de", "N/A", "N/A", "Germany", "United States", "Deutschland"]


def test_prefer_known(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "crm string, erp string")
    assert [r[0] for r in df.select(C.prefer_known("crm", "erp")).collect()] == ["Male", "Female", "N/A"]


# sales, quantity, price -> repaired sales, repaired price, flagged by the consistency check
REPAIRS = [
    (20, 2, 10, 20, 10, False),
    (None, 2, 10, 20, 10, False),
    (-20, 2, 10, 20, 10, False),
    (25, 2, 10, 20, 10, False),
    (20, 2, None, 20, 10, False),
    (20, 2, -10, 20, 10, False),
    (25, 2, None, 25, 12, True),
    (30, 2, -10, 20, 15, True),
    (None, 2, -10, 20, None, True),
    (20, 2, 0, 0, 10, True),
    (-25, 2, None, None, -12, True),
    (20, 0, None, 20, None, True),
    (20, None, 10, 20, 10, True),
    (None, 2, None, None, None, True),
]


def _sales_rows(spark, rows):
    schema = BRONZE["crm_sales_details"]
    data = [("SO1", "P1", 1, 20240101, 20240102, 20240103, s, q, p) for s, q, p in rows]
    return spark.createDataFrame(data, schema)


def test_sales_repair_truth_table(spark):
    silver = S.cleanse_sales(_sales_rows(spark, [r[:3] for r in REPAIRS]))
    got = [(r.sls_sales, r.sls_price) for r in silver.collect()]
    assert got == [(r[3], r[4]) for r in REPAIRS]
    from ingot.plans.checks import check_sales_consistency
    from ingot.plans.snapshot import Snapshot

    snap = Snapshot(spark, "unused", bronze={"crm_sales_details": _sales_rows(spark, [r[:3] for r in REPAIRS])})
    flagged = {tuple(r) for r in check_sales_consistency(spark, "unused", snap).collect()}
    for r in REPAIRS:
        assert ((r[3], r[1], r[4]) in flagged) == r[5]


def test_sales_repair_overflow_fails(spark):
    with pytest.raises(Exception):
        S.cleanse_sales(_sales_rows(spark, [(None, 2**30, 4)])).collect()


def _customers(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"])


def test_latest_customer_record(spark):
    jan, mar = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    rows = [
        (1, "K1", "Jan", "x", "S", "M", jan),
        (1, "K1", "Mar", "x", "S", "M", mar),
        (2, "K2", "Mar", "x", "S", "M", mar),
        (2, "K2", "Null", "x", "S", "M", None),
        (None, "K3", "a", "x", "S", "M", jan),
        (None, "K4", "b", "x", "S", "M", jan),
        (None, "K5", "c", "x", "S", "M", jan),
        (3, "KB", "tie", "x", "S", "M", jan),
        (3, "KA", "tie", "x", "S", "M", jan),
    ]
    got = {r.cst_id: (r.cst_key, r.cst_firstname) for r in S.cleanse_customers(_customers(spark, rows)).collect()}
    assert got == {1: ("K1", "Mar"), 2: ("K2", "Null"), None: ("K3", "a"), 3: ("KA", "tie")}


def _products(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_prd_info"])


def test_product_validity_ranges(spark):
    d = dt.date
    rows = [
        (1, "AA-BB-P1", "n", 1, "M", d(2020, 1, 1), d(1990, 1, 1)),
        (2, "AA-BB-P1", "n", 1, "M", d(2020, 3, 1), None),
        (3, "AA-BB-P2", "n", 1, "M", d(2021, 1, 1), None),
        (4, "AA-BB-P2", "n", 1, "M", d(2021, 1, 1), None),
        (5, "AA-BB-P3", "n", 1, "M", d(2021, 1, 1), None),
        (6, "AA-BB-P3", "n", 1, "M", None, None),
        (7, "CC-DD-P1", "n", 1, "M", d(2019, 1, 1), None),
    ]
    got = {r.prd_id: (r.prd_key, r.prd_end_dt) for r in S.cleanse_products(_products(spark, rows)).collect()}
    assert got[1] == ("P1", d(2020, 2, 29))
    assert got[2] == ("P1", None)
    assert {got[3][1], got[4][1]} == {d(2020, 12, 31), None}
    assert got[3][1] == d(2020, 12, 31)
    assert got[5] == ("P3", None) and got[6] == ("P3", None)
    # The window runs on the full raw key: CC-DD-P1 is another product than AA-BB-P1.
    assert got[7] == ("P1", None)


def test_customer_keys_follow_id_order(spark):
    d = dt.date(2020, 1, 1)
    customers = S.cleanse_customers(
        _customers(spark, [(5, "K5", "a", "b", "S", "M", d), (None, "KN", "a", "b", "S", "M", d), (2, "K2", "a", "b", "S", "M", d)])
    )
    empty_demo = S.cleanse_demographics(spark.createDataFrame([], BRONZE["erp_cust_az12"]))
    empty_loc = S.cleanse_locations(spark.createDataFrame([], BRONZE["erp_loc_a101"]))
    dim = G.build_dim_customers(customers, empty_demo, empty_loc)
    assert {r.customer_id: r.customer_key for r in dim.collect()} == {2: 1, 5: 2, None: 3}


def test_repeated_erp_ids_multiply_customers_and_sales(spark):
    d = dt.date(2020, 1, 1)
    customers = S.cleanse_customers(_customers(spark, [(1, "CU1", "a", "b", "S", "M", d)]))
    demo = S.cleanse_demographics(
        spark.createDataFrame([("NASCU1", d, "F"), ("CU1", d, "F")], BRONZE["erp_cust_az12"])
    )
    loc = S.cleanse_locations(spark.createDataFrame([], BRONZE["erp_loc_a101"]))
    dim_c = G.build_dim_customers(customers, demo, loc)
    assert dim_c.count() == 2
    products = S.cleanse_products(
        _products(spark, [(1, "AA-BB-X1", "n", 1, "M", d, None), (2, "CC-DD-X1", "n", 1, "M", d, None)])
    )
    cats = S.cleanse_categories(spark.createDataFrame([], BRONZE["erp_px_cat_g1v2"]))
    dim_p = G.build_dim_products(products, cats)
    sales = S.cleanse_sales(
        spark.createDataFrame(
            [("SO1", "X1", 1, 20200101, 20200102, 20200103, 10, 1, 10)], BRONZE["crm_sales_details"]
        )
    )
    fact = G.build_fact_sales(sales, dim_p, dim_c)
    assert fact.count() == 4
    assert fact.select("product_key").distinct().count() == 2
    assert fact.select("customer_key").distinct().count() == 2


def test_a_negative_date_of_eight_characters_fails(spark):
    from ingot.functions.cleanse import int_to_date

    values = spark.createDataFrame([(-1239799,)], "v int")
    with pytest.raises(Exception):
        values.select(int_to_date("v")).collect()
    assert values.select(int_to_date("v", lenient=True)).first()[0] is None
