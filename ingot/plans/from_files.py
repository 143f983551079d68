"""The whole warehouse in one run: landed CSV files through bronze and silver to the star schema.

All fifteen tables are written to one run folder and published by one log
entry, so readers get tables of the same run or none.  Order lines keep the
file and line they came from in every layer.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ingot.plans import gold as G
from ingot.plans import silver as S
from ingot.plans.loads import (
    GOLD_TABLES,
    audit_failure,
    name_layers,
    publish_audited,
    rolled_back,
    row_count,
    staged_lines,
    write_audit,
    write_gold,
    write_silver,
)
from ingot.sources.feed_lines import bad_lines, judge_fields, latest_deliveries, typed_rows
from ingot.sources.publish import Warehouse, timed
from ingot.sources.schemas import FEEDS
from ingot.sources.tables import read_feed_lines

SALES = "crm_sales_details"
LINE = ["feed", "file_name", "landed_at", "line_no"]
TABLES = [(layer, t) for layer in ("bronze", "silver") for t in FEEDS] + [("gold", t) for t in GOLD_TABLES]


def gold_from_files(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the latest delivery of every landed file up to the sales fact; the fact with its source lines.

    Bad lines, and sales lines that silver could not take ('unusable'), are
    quarantined and the rest is loaded.  A feed without files gives empty
    tables.  The tables can be queried as ``bronze.<feed>``, ``silver.<feed>``
    and ``gold.<table>`` afterwards.  When a step fails nothing is published,
    and the audit still has a row for every table.
    """
    wh = Warehouse(spark, warehouse_dir)
    run = load_files(wh, read_feed_lines(spark, landing_dir))
    name_layers(wh)
    return spark.read.parquet(wh.table_path(run, "gold", "fact_sales"))


def load_files(wh: Warehouse, landed: DataFrame) -> str:
    """Write the fifteen tables of a new run from landed lines and publish them; returns the run."""
    spark, run = wh.spark, wh.new_run()
    audit: list[tuple] = []

    def stop(failure: Exception):
        reached = {(row[1], row[2]) for row in audit}
        missed = [(run, *t, None, None, 0.0, "rolled_back", None, None) for t in TABLES if t not in reached]
        write_audit(wh, run, rolled_back(audit) + missed)
        raise failure

    bronze, failure = _write_bronze(wh, run, landed, audit)
    if failure is not None:
        stop(failure)
    usable = {**bronze, SALES: bronze[SALES].where(~S.unusable_sale())}
    rows, failure = write_silver(wh, run, usable, S.LOAD_TS, S.AS_OF)
    audit += rows
    if failure is not None:
        stop(failure)
    silver = {t: spark.read.parquet(wh.table_path(run, "silver", t)) for t in FEEDS}
    _, rows, failure = write_gold(wh, run, cache(lambda: G.build_star(silver)))
    audit += rows
    if failure is not None:
        stop(failure)
    publish_audited(wh, run, ["bronze", "silver", "gold"], audit)
    return run


def _write_bronze(
    wh: Warehouse, run: str, landed: DataFrame, audit: list[tuple]
) -> tuple[dict[str, DataFrame], Exception | None]:
    """Write the typed bronze tables and the quarantine; add to ``audit`` what was written."""
    table, bronze = FEEDS[0], {}
    with timed() as t:
        try:
            split = staged_lines(wh, run, latest_deliveries(landed))
            judged = {feed: judge_fields(split, feed, LINE) for feed in FEEDS}
            for table in FEEDS:
                written = Observation()
                rows = typed_rows(judged[table], table, keep=["landed_at"], cut=True)
                with timed() as one:
                    path = wh.write(run, "bronze", table, rows.observe(written, row_count()))
                n = written.get["rows"]
                audit.append((run, "bronze", table, n, n, one.seconds, "ok", None, None))
                bronze[table] = wh.spark.read.parquet(path)
            unusable = bronze[SALES].where(S.unusable_sale()).select(
                F.lit(SALES).alias("feed"), *LINE[1:], F.lit("unusable").alias("reason")
            )
            bad = [bad_lines(lines) for lines in judged.values()]
            wh.write(run, "quarantine", "bad_lines", reduce(DataFrame.unionByName, bad, unusable))
        except Exception as exc:
            failure = exc
        else:
            return bronze, None
    audit[:] = [row for row in audit if row[2] != table]
    audit.append(audit_failure(run, "bronze", table, t.seconds, failure))
    return bronze, failure
