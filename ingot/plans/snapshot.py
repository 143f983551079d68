"""One consistent view of the three layers, shared by the checks and reports of a run."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ingot.plans import gold as G
from ingot.plans import silver as S
from ingot.session import scratch_path
from ingot.sources.schemas import FEEDS
from ingot.sources.tables import read_bronze


class Snapshot:
    """Bronze tables read from a folder, silver and gold derived from them once.

    Every silver table and the star schema are built at most once per snapshot,
    so all queries run over one snapshot see the same rows and surrogate keys.
    ``materialize`` stores them as Parquet under the shared checkpoint folder, so
    later queries read the stored columns they need instead of recomputing lineage.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        *,
        load_ts: dt.datetime = S.LOAD_TS,
        as_of: dt.date = S.AS_OF,
        bronze: dict[str, DataFrame] | None = None,
        silver: dict[str, DataFrame] | None = None,
        star: G.Star | None = None,
    ):
        self.spark = spark
        self.bronze_dir = bronze_dir
        self.load_ts = load_ts
        self.as_of = as_of
        self._bronze = dict(bronze or {})
        self._silver: dict[str, DataFrame] = dict(silver or {})
        if star is not None:
            self.star = star

    def bronze(self, table: str) -> DataFrame:
        if table not in self._bronze:
            self._bronze[table] = read_bronze(self.spark, self.bronze_dir, table)
        return self._bronze[table]

    def silver(self, table: str) -> DataFrame:
        if table not in self._silver:
            if table == "erp_cust_az12":
                df = S.cleanse_demographics(self.bronze(table), self.load_ts, self.as_of)
            else:
                df = S.cleanse(table, self.bronze(table), self.load_ts)
            self._silver[table] = df
        return self._silver[table]

    @cached_property
    def star(self) -> G.Star:
        return G.build_star({t: self.silver(t) for t in FEEDS})

    @property
    def dim_customers(self) -> DataFrame:
        return self.star.dim_customers

    @property
    def dim_products(self) -> DataFrame:
        return self.star.dim_products

    @property
    def fact_sales(self) -> DataFrame:
        return self.star.fact_sales

    def materialize(self) -> Snapshot:
        """Store the six silver tables and the fact, so each is computed once."""
        folder = scratch_path(self.spark, "snapshot")

        def stored(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return self.spark.read.parquet(f"{folder}/{name}")

        for table in FEEDS:
            self._silver[table] = stored(table, self.silver(table))
        star = self.star
        self.star = G.Star(
            star.dim_customers,
            star.dim_products,
            stored("fact_sales", star.fact_sales),
            star.customer_rows,
            star.product_rows,
        )
        return self


def published_snapshot(spark: SparkSession, bronze_dir: str, warehouse_dir: str) -> Snapshot:
    """A snapshot over the silver and gold tables last published in a warehouse folder.

    Reports and checks then read stored tables instead of rebuilding the star
    schema; bronze tables are still read from ``bronze_dir``.
    """
    from ingot.sources.publish import Warehouse

    wh = Warehouse(spark, warehouse_dir)
    # One look at the publication log, so that all tables come from the same publication.
    runs = wh.published()
    stored = lambda layer, table: spark.read.parquet(wh.table_path(runs[layer], layer, table))
    silver = {t: stored("silver", t) for t in FEEDS}
    star = G.Star(*[stored("gold", name) for name in ("dim_customers", "dim_products", "fact_sales")])
    return Snapshot(spark, bronze_dir, silver=silver, star=star)


def snapshot_of(spark: SparkSession, bronze_dir: str, snap: Snapshot | None = None) -> Snapshot:
    return snap if snap is not None else Snapshot(spark, bronze_dir)
