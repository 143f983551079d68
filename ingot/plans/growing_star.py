"""A star schema that grows delivery by delivery and never renumbers a customer or product.

A customer or product gets the next free key when its id first arrives, and
keeps it for good.  Two small tables hold the keys.  The fact is stored in
segments, one per load, each row with its natural keys beside the surrogate
ones.  A load rewrites only the segments that it changes: those with sales of a
file that it corrects, and those with sales that waited for a customer or
product it brings.  They are merged into the load's own segment.

Key tables, segments, quarantine and the log of loaded deliveries become visible by one
publication.  A load that stops before it leaves nothing behind, and its
deliveries are simply taken by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.cleanse import product_number
from ingot.operators.joins import hot_keys, left_join, lookup
from ingot.operators.keys import sequence_key
from ingot.plans import silver as S
from ingot.plans.gold import FACT_COLUMNS
from ingot.plans.whole_files import file_records
from ingot.sources.feed_lines import bad_lines, parse, typed_rows
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import FEEDS
from ingot.sources.tables import read_bronze, read_table

KEYS, SEGMENT = "star_keys", "star_sales"
CUSTOMERS, PRODUCTS, SALES = "crm_cust_info", "crm_prd_info", "crm_sales_details"
DELIVERY = ["file_name", "landed_at"]
# New ids that one task numbers.
RANGE_ROWS = 1_000_000

# Empty tables to start from: natural and surrogate keys, the deliveries loaded so far, and the records left out.
EMPTY = {
    "customers": "id bigint, key bigint",
    "products": "id string, key bigint",
    "deliveries": "file_name string, landed_at timestamp_ntz",
    "quarantine": "feed string, file_name string, landed_at timestamp_ntz, line_no bigint, reason string",
}
# Columns of the fact and the silver columns they come from.
SALE = dict(zip(
    [c for c in FACT_COLUMNS if not c.endswith("_key")],
    ["sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"],
))
NATURAL = {"customer_key": "customer_id", "product_key": "product_number"}


def _empty(spark: SparkSession, table: str) -> DataFrame:
    columns = [c.split(" ") for c in EMPTY[table].split(", ")]
    return spark.range(0).select([F.lit(None).cast(dtype).alias(name) for name, dtype in columns])


def _stored(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(KEYS, table) if KEYS in wh.published() else _empty(wh.spark, table)


def segments(wh: Warehouse) -> dict[str, str]:
    """The published segments of the fact: layer name and folder."""
    found = wh.published()
    return {layer: wh.table_path(run, SEGMENT, "sales") for layer, run in found.items() if layer.startswith(f"{SEGMENT}/")}


def _with_new(known: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The key table with the ids of ``arrived`` (``id``, ``at``) that it lacks, and these alone.

    Ids are numbered by first arrival, then by id; those without a time come last.
    """
    first = arrived.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.coalesce("at", F.lit("9999-12-31").cast("timestamp_ntz"))).alias("at"))
    fresh = first.join(known, "id", "left_anti").checkpoint()
    ranges = 1 + fresh.count() // RANGE_ROWS
    numbered, _ = sequence_key(fresh, "_n", [F.col("at").asc(), F.col("id").asc()], ranges=ranges)
    # Keys have no gaps, so the greatest one is the number of rows.
    new = numbered.select("id", (F.col("_n") + known.count()).alias("key")).checkpoint()
    return known.unionByName(new), new


def _keyed(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with the keys of their customer and product, NULL where it hasn't arrived."""
    named = lambda keys, key: keys.select(F.col("id").alias("_id"), F.col("key").alias(key))
    found = left_join(sales, named(products, "product_key"), "product_number", "_id", skewed_keys=lambda: hot_keys(sales, "product_number")).drop("_id")
    return left_join(found, named(customers, "customer_key"), "customer_id", "_id", skewed_keys=lambda: hot_keys(sales, "customer_id")).drop("_id")


def _touched(wh: Warehouse, corrected: DataFrame, new: dict[str, DataFrame]) -> list[str]:
    """Segments with sales of ``corrected`` files, or with sales that waited for one of the ``new`` ids."""
    held = segments(wh)
    if not held:
        return []
    rows = reduce(DataFrame.unionByName, [wh.spark.read.parquet(path).withColumn("_segment", F.lit(layer)) for layer, path in held.items()])
    hits = [rows.join(corrected, "file_name", "left_semi")]
    for key, natural in NATURAL.items():
        waiting = rows.where(F.col(key).isNull() & F.col(natural).isNotNull())
        hits.append(waiting.join(new[key].select(F.col("id").alias(natural)), natural, "left_semi"))
    found = reduce(DataFrame.unionByName, [hit.select("_segment") for hit in hits]).distinct()
    return [row[0] for row in found.collect()]


def load(wh: Warehouse, deliveries: DataFrame, ids: dict[str, DataFrame], sales: DataFrame, bad: DataFrame) -> None:
    """Add ``deliveries`` to the star schema, with the customer and product ``ids`` and bronze ``sales`` they bring.

    ``sales`` of a file replace its earlier ones if their delivery is newer.
    """
    spark, run = wh.spark, wh.new_run()
    known = _stored(wh, "deliveries")
    latest = known.groupBy("file_name").agg(F.max("landed_at").alias("_before"))
    newer = F.col("_before").isNull() | (F.col("landed_at") > F.col("_before"))
    current = deliveries.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")).join(latest, "file_name", "left")
    corrected = lookup(current.where(newer).select("file_name"))

    customers, new_customers = _with_new(_stored(wh, "customers"), ids[CUSTOMERS])
    products, new_products = _with_new(_stored(wh, "products"), ids[PRODUCTS])
    touched = _touched(wh, corrected, {"customer_key": new_customers, "product_key": new_products})

    unusable = sales.where(S.unusable_sale()).select(F.lit(SALES).alias("feed"), *DELIVERY, "line_no", F.lit("unusable").alias("reason"))
    columns = [F.col(silver).alias(name) for name, silver in SALE.items()]
    natural = [F.col("sls_cust_id").alias("customer_id"), F.col("sls_prd_key").alias("product_number"), "file_name"]
    rows = S.cleanse_sales(sales.where(~S.unusable_sale())).select(*columns, *natural).join(corrected, "file_name", "left_semi")
    if touched:
        held = segments(wh)
        old = spark.read.parquet(*[held[layer] for layer in touched]).join(corrected, "file_name", "left_anti")
        rows = rows.unionByName(old.select(rows.columns))

    customers = spark.read.parquet(wh.write(run, KEYS, "customers", customers))
    products = spark.read.parquet(wh.write(run, KEYS, "products", products))
    wh.write(run, KEYS, "deliveries", known.unionByName(deliveries))
    wh.write(run, SEGMENT, "sales", _keyed(rows, customers, products))
    wh.write(run, KEYS, "quarantine", reduce(DataFrame.unionByName, [_stored(wh, "quarantine"), bad, unusable]))
    wh.publish({**dict.fromkeys(touched), KEYS: run, f"{SEGMENT}/{run}": run})


def _arrived(rows: DataFrame, number: str | Column, at: Column) -> DataFrame:
    return rows.select((F.col(number) if isinstance(number, str) else number).alias("id"), at.alias("at"))


def load_deliveries(wh: Warehouse, files: DataFrame) -> None:
    """Load the whole files that haven't been loaded yet, as if one by one in the order they landed."""
    new = files.join(_stored(wh, "deliveries"), DELIVERY, "left_anti")
    deliveries = new.select(DELIVERY).distinct().checkpoint()
    if deliveries.isEmpty():
        return
    every = file_records(new).drop("line_feeds").checkpoint()
    typed = lambda feed: typed_rows(parse(every, feed), feed, keep=["landed_at"])
    ids = {
        CUSTOMERS: _arrived(typed(CUSTOMERS), "cst_id", F.col("landed_at")),
        PRODUCTS: _arrived(typed(PRODUCTS), product_number("prd_key"), F.col("landed_at")),
    }
    # Of several deliveries of a file only the last one's sales count, even if it has none.
    last = lookup(deliveries.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")))
    sales = parse(every.join(last, DELIVERY, "left_semi"), SALES)
    bad = reduce(DataFrame.unionByName, [bad_lines(parse(every, feed)) for feed in FEEDS])
    load(wh, deliveries, ids, typed_rows(sales, SALES, keep=["landed_at"]), bad)


def load_tables(wh: Warehouse, name: str, customers: DataFrame, products: DataFrame, sales: DataFrame) -> None:
    """Load bronze tables as one delivery called ``name``; nothing happens if one of that name has been loaded."""
    if not _stored(wh, "deliveries").where(F.col("file_name") == name).isEmpty():
        return
    at = F.lit(None).cast("timestamp_ntz")
    delivery = wh.spark.range(1).select(F.lit(name).alias("file_name"), at.alias("landed_at"))
    ids = {CUSTOMERS: _arrived(customers, "cst_id", at), PRODUCTS: _arrived(products, product_number("prd_key"), at)}
    placed = sales.select("*", F.lit(name).alias("file_name"), at.alias("landed_at"), F.lit(None).cast("bigint").alias("line_no"))
    load(wh, delivery, ids, placed, _empty(wh.spark, "quarantine"))


def grown_fact(wh: Warehouse) -> DataFrame:
    """The sales fact as published, over all segments."""
    return wh.spark.read.parquet(*segments(wh).values()).select(FACT_COLUMNS)


def grow_star_schema(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """The sales fact after the stores' files and then the central bronze tables were added to it."""
    wh = Warehouse(spark, warehouse_dir)
    load_deliveries(wh, read_table(spark, folder, "feed_files"))
    load_tables(wh, "central tables", *[read_bronze(spark, folder, t) for t in (CUSTOMERS, PRODUCTS, SALES)])
    return grown_fact(wh)
