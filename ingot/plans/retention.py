"""Freeing the space of replaced warehouse runs while readers are at work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ingot.plans import silver as S
from ingot.plans.ingest import ingest_customer_files, ingest_sales_files
from ingot.plans.loads import GOLD_TABLES, refresh_warehouse
from ingot.sources.publish import Warehouse
from ingot.sources.readers import Reader
from ingot.sources.schemas import BRONZE, FEEDS
from ingot.sources.tables import read_bronze

SALES, CUSTOMERS = "crm_sales_details", "crm_cust_info"


def retire_old_runs(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the warehouse as new files arrive, removing replaced runs; what is stored while a reader holds the first.

    The first run has the bronze tables, the second also the landed sales
    files, the third also the landed customer files.  Sales that silver cannot
    take are left out.  One row per run and gold table: its rows, whether it is
    being ``read``, was ``removed`` or is ``current``, and the bytes it takes.
    The reader then finishes and its run goes too.
    """
    wh = Warehouse(spark, warehouse_dir)
    bronze = {t: read_bronze(spark, folder, t) for t in FEEDS}
    bronze[SALES] = bronze[SALES].where(~S.unusable_sale())
    arrivals = [None, (SALES, ingest_sales_files), (CUSTOMERS, ingest_customer_files)]
    runs, rows, reader = [], [], None
    for arrival in arrivals:
        if arrival:
            table, ingest = arrival
            # What the last run stored is already checked; the next run takes it from there.
            bronze = {t: wh.read("bronze", t) for t in FEEDS}
            # Parsed files are stored in a warehouse of their own.
            new = ingest(spark, folder).select([f.name for f in BRONZE[table].fields])
            bronze[table] = bronze[table].unionByName(new.where(~S.unusable_sale()) if table == SALES else new)
        counts = refresh_warehouse(spark, folder, wh.root, bronze=bronze, keep_replaced=dt.timedelta(0))
        runs.append(wh.published()["gold"])
        rows.append({r.table_name: r.rows for r in counts.collect()})
        if reader is None:
            reader = Reader(wh)
            held = {name: reader.table("gold", name) for name in GOLD_TABLES}
    with reader:
        rows[0] = {name: table.count() for name, table in held.items()}
        found = []
        for number, (run, count) in enumerate(zip(runs, rows), 1):
            stored = {name: wh.stored_bytes(wh.table_path(run, "gold", name)) for name in GOLD_TABLES}
            state = "current" if run == runs[-1] else "read" if run in reader.runs.values() else "removed"
            found += [(number, name, count[name], state, stored[name]) for name in GOLD_TABLES]
    wh.retire_runs()
    return spark.createDataFrame(found, "run int, table_name string, rows bigint, state string, stored_bytes bigint")
