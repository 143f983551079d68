"""Each warehouse query against rows worked out in plain Python or SQL, on the sf0.01 tables and on odd rows."""

import pytest

from ingot.plans import checks as Q
from ingot.plans import gold as G
from ingot.plans import silver as S
from ingot.plans.snapshot import Snapshot
from tests.expected_layers import expected_tables, order_key, rows_of
from tests.sql_compare import assert_same

LAYERS = {
    "silver_crm_cust_info": S.silver_customers,
    "silver_crm_prd_info": S.silver_products,
    "silver_crm_sales_details": S.silver_sales,
    "silver_erp_cust_az12": S.silver_demographics,
    "silver_erp_loc_a101": S.silver_locations,
    "silver_erp_px_cat_g1v2": S.silver_categories,
    "dim_customers": G.dim_customers,
    "dim_products": G.dim_products,
    "fact_sales": G.fact_sales,
}
ORDERED = {"check_sales_consistency", "profile_country"}
CHECKS = [*Q.QUALITY_QUERIES, "bronze_sales_duplicates", "fact_join_fanout"]


def same_rows(got, want):
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def raw_date_rows(folder, column):
    values = [r[column] for r in rows_of(folder, "crm_sales_details")]
    return [(v or None,) for v in values if v is not None and not (19000101 <= v <= 20500101 and len(str(v)) == 8)]


def orphan_rows(folder, _):
    tables = expected_tables(folder)
    customers = {r["customer_key"]: tuple(r.values()) for r in tables["dim_customers"]}
    products = {r["product_key"]: tuple(r.values()) for r in tables["dim_products"]}
    for fact in tables["fact_sales"]:
        c, p = customers.get(fact["customer_key"]), products.get(fact["product_key"])
        if c is None or p is None:
            yield (*fact.values(), *(c or (None,) * 10), *(p or (None,) * 11))


def inconsistent_sales(folder, _):
    """The distinct amounts that are not the product of two positive numbers, NULLs last."""
    found = set()
    for r in expected_tables(folder)["silver_crm_sales_details"]:
        triple = amount, quantity, price = r["sls_sales"], r["sls_quantity"], r["sls_price"]
        if None in triple or min(triple) <= 0 or amount != quantity * price:
            found.add(triple)
    return sorted(found, key=lambda triple: order_key(*triple))


COUNTED = {
    "check_sales_consistency": (inconsistent_sales, None),
    "check_order_date": (raw_date_rows, "sls_order_dt"),
    "check_due_date": (raw_date_rows, "sls_due_dt"),
    "check_fact_orphans": (orphan_rows, None),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[request.param])


@pytest.fixture(scope="module")
def snap(spark, folder):
    return Snapshot(spark, folder)


@pytest.mark.parametrize("name", list(LAYERS))
def test_layers(spark, folder, name):
    got = LAYERS[name](spark, folder)
    want = expected_tables(folder)[name]
    assert got.columns == list(want[0])
    same_rows([tuple(r) for r in got.collect()], [tuple(r.values()) for r in want])


@pytest.mark.parametrize("name", CHECKS)
def test_checks(spark, folder, snap, name):
    found = getattr(Q, name)(spark, folder, snap)
    if name in COUNTED:
        rule, column = COUNTED[name]
        got, want = [tuple(r) for r in found.collect()], rule(folder, column)
        same_rows(got, want)
        assert name not in ORDERED or got == want
    else:
        assert_same(found, folder, getattr(Q, f"{name.upper()}_SQL"), ordered=name in ORDERED)
