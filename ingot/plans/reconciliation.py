"""Accounting for every landed row on its way to the sales fact."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.operators.joins import lookup
from ingot.plans.from_files import SALES, load_files
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import FEEDS
from ingot.sources.tables import read_feed_lines

ACCOUNT = "feed string, stage string, cause string, rows bigint"


def _per_feed(rows: DataFrame, count=None, cause: str = "reason") -> dict[tuple[str, str], int]:
    """Rows per feed and cause: a few dozen numbers."""
    counted = rows.groupBy("feed", cause).agg(count if count is not None else F.count(F.lit(1)))
    return {(r[0], r[1]): r[2] for r in counted.collect()}


def _landed(lines: DataFrame) -> dict[tuple[str, str], int]:
    """Data lines per feed: ``latest``, of the latest delivery of each file, and ``redelivered``, of all others."""
    deliveries = lines.groupBy("feed", "file_name", "landed_at").agg(F.count_if(F.col("line_no") > 1).alias("lines"))
    deliveries = deliveries.checkpoint()
    newest = deliveries.groupBy("file_name").agg(F.max("landed_at").alias("_newest"))
    kind = F.when(F.col("landed_at") == F.col("_newest"), "latest").otherwise("redelivered")
    return _per_feed(deliveries.join(lookup(newest), "file_name").withColumn("reason", kind), F.sum("lines"))


def _reached(silver: dict[str, DataFrame], star: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Per feed but sales: silver rows in some dimension row, and those in one that a fact row uses."""
    fact, customers, products = star["fact_sales"], star["dim_customers"], star["dim_products"]
    used = lambda dimension, key: dimension.join(fact.select(key).distinct(), key, "left_semi")
    sold_to, sold = used(customers, "customer_key").checkpoint(), used(products, "product_key").checkpoint()

    def matched(table: str, column: str, dimension: DataFrame, name: str) -> int:
        names = dimension.select(F.col(name).alias("_name")).distinct()
        return silver[table].join(names, F.col(column) == F.col("_name"), "left_semi").count()

    # Every customer has a dimension row, also the one without an id.
    found = {"crm_cust_info": (silver["crm_cust_info"].count(), matched("crm_cust_info", "cst_id", sold_to, "customer_id"))}
    for table, column, dimension, in_use, name in (
        ("erp_cust_az12", "cid", customers, sold_to, "customer_number"),
        ("erp_loc_a101", "cid", customers, sold_to, "customer_number"),
        ("erp_px_cat_g1v2", "id", products, sold, "category_id"),
    ):
        found[table] = matched(table, column, dimension, name), matched(table, column, in_use, name)
    # Only current product versions are in the dimension; a product number sells all of its versions there.
    current = silver["crm_prd_info"].where(F.col("prd_end_dt").isNull())
    numbers = sold.select(F.col("product_number").alias("_name")).distinct()
    found["crm_prd_info"] = current.count(), current.join(numbers, F.col("prd_key") == F.col("_name"), "left_semi").count()
    return found


def reconcile(wh: Warehouse, run: str, lines: DataFrame) -> DataFrame:
    """Where the landed ``lines`` of a run went: a total per feed and stage, and a row per cause of a difference.

    Losses are negative.  Totals are counted from the stored tables, causes by
    themselves.  Feeds without landed lines have no rows.
    """
    spark = wh.spark
    stored = lambda layer, table: spark.read.parquet(wh.table_path(run, layer, table))
    bronze, silver = ({t: stored(layer, t) for t in FEEDS} for layer in ("bronze", "silver"))
    star = {t: stored("gold", t) for t in ("fact_sales", "dim_customers", "dim_products")}
    landed, bad = _landed(lines), _per_feed(stored("quarantine", "bad_lines"))
    reached = _reached(silver, star)
    account = []
    for feed in sorted({feed for feed, _ in landed}):
        latest, repeated = landed.get((feed, "latest"), 0), landed.get((feed, "redelivered"), 0)
        reasons = {reason: n for (owner, reason), n in bad.items() if owner == feed}
        unusable = reasons.pop("unusable", 0)
        in_bronze, in_silver = bronze[feed].count(), silver[feed].count()
        stages = [
            ("landed", latest + repeated, {}),
            ("bronze", in_bronze, {"redelivered": -repeated, **{reason: -n for reason, n in reasons.items()}}),
            ("silver", in_silver, {"unusable": -unusable, "older_version": in_silver - in_bronze + unusable}),
        ]
        if feed == SALES:
            sold = star["fact_sales"].count()
            stages.append(("fact", sold, {"repeated_match": sold - in_silver}))
        else:
            placed, sold = reached[feed]
            stages.append(("fact", sold, {"not_in_dimension": placed - in_silver, "not_sold": sold - placed}))
        for stage, total, causes in stages:
            account.append((feed, stage, "total", total))
            account += [(feed, stage, cause, n) for cause, n in causes.items() if n]
    return spark.createDataFrame(account, ACCOUNT)


def load_reconciliation(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all landed files up to the sales fact and account for every landed row on the way.

    Per feed and stage (``landed``, ``bronze``, ``silver``, ``fact``) the rows
    it holds, and every cause that made them fewer or more than before: repeated
    deliveries, each kind of bad line, unusable sales, older customer versions,
    rows that no dimension takes, dimension rows never sold, repeated matches.
    """
    wh = Warehouse(spark, warehouse_dir)
    lines = read_feed_lines(spark, landing_dir)
    run = load_files(wh, lines)
    return wh.replace("reconciliation", reconcile(wh, run, lines))
