"""Properties: checks fail on input that must fail, and results do not depend on partitioning."""


from pyspark.sql import functions as F

from ingot.plans import checks as Q
from ingot.plans import gold as G
from ingot.plans.snapshot import Snapshot
from ingot.sources.tables import read_bronze


def test_space_checks_report_untrimmed_names(spark, sf001):
    # Bronze customers keep their padding, so the checks must find rows there.
    bronze = read_bronze(spark, sf001, "crm_cust_info")
    snap = Snapshot(spark, sf001, silver={"crm_cust_info": bronze})
    first = Q.check_firstname_spaces(spark, sf001, snap).count()
    last = Q.check_lastname_spaces(spark, sf001, snap).count()
    want = bronze.where(
        (F.col("cst_firstname") != F.trim("cst_firstname")) | (F.col("cst_lastname") != F.trim("cst_lastname"))
    ).count()
    assert first + last >= want > 0


def test_key_checks_report_repeated_dimension_rows(spark, sf001):
    snap = Snapshot(spark, sf001)
    dim_c = snap.dim_customers
    repeated = dim_c.unionByName(dim_c.limit(3))
    got = {r.customer_key: r.duplicate_count for r in Q.customer_key_repeats(repeated).collect()}
    assert len(got) == 3 and set(got.values()) == {2}
    dim_p = snap.dim_products
    assert Q.product_key_repeats(dim_p.unionByName(dim_p)).count() == dim_p.count()
    assert Q.customer_key_repeats(dim_c).count() == 0


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_star_does_not_depend_on_partitioning(spark, sf001):
    base = G.star(spark, sf001)
    reshuffled = Snapshot(
        spark,
        sf001,
        bronze={
            t: read_bronze(spark, sf001, t).repartition(5, F.rand(seed=11))
            for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")
        },
    ).star
    for name in ("dim_customers", "dim_products", "fact_sales"):
        assert _sorted_rows(getattr(base, name)) == _sorted_rows(getattr(reshuffled, name)), name
    assert sorted(r.customer_key for r in base.dim_customers.collect()) == list(range(1, base.customer_rows + 1))
    assert sorted(r.product_key for r in base.dim_products.collect()) == list(range(1, base.product_rows + 1))


def test_unique_lookup_keys_keep_one_fact_row_per_line(spark, sf001):
    snap = Snapshot(spark, sf001)
    sales = snap.silver("crm_sales_details")
    dim_c = snap.dim_customers.dropDuplicates(["customer_id"])
    dim_p = snap.dim_products.dropDuplicates(["product_number"])
    fact = G.build_fact_sales(sales, dim_p, dim_c)
    assert fact.count() == sales.count()
