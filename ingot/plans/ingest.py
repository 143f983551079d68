"""Landed CSV files into typed bronze rows, with bad lines quarantined.

Only the latest delivery of each file counts: a file delivered again replaces
its earlier copy.  Each good data line becomes one typed bronze row that keeps
its ``file_name`` and ``line_no``; each bad line is reported with the first
reason it cannot be loaded (see ``ingot.sources.feed_lines``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ingot.sources.feed_lines import bad_lines, latest_deliveries, parse, typed_rows
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import FEEDS
from ingot.sources.tables import read_feed_lines


def latest_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return latest_deliveries(read_feed_lines(spark, landing_dir))


def parsed_feed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    return parse(latest_lines(spark, landing_dir), feed)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every bad data line of every feed in ``lines``, with its reason.

    Each feed is judged in its own branch, which keeps every branch's
    generated code small enough to compile.
    """
    return reduce(DataFrame.unionByName, [bad_lines(parse(lines, feed)) for feed in FEEDS])


def validate_feed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed data line (latest deliveries) that cannot be loaded, with the first reason."""
    return quarantine(latest_lines(spark, landing_dir))


def ingest_files(spark: SparkSession, landing_dir: str, feed: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the good data lines of ``feed`` as typed bronze rows and the bad ones in quarantine.

    Returns the stored rows, with the file and line each came from.
    """
    wh = Warehouse(spark, warehouse_dir)
    parsed = parsed_feed(spark, landing_dir, feed)
    wh.replace(f"{feed}_quarantine", bad_lines(parsed))
    return wh.replace(f"{feed}_files", typed_rows(parsed, feed))


def ingest_sales_files(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return ingest_files(spark, landing_dir, "crm_sales_details", warehouse_dir)


def ingest_customer_files(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return ingest_files(spark, landing_dir, "crm_cust_info", warehouse_dir)


def ingest_product_files(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return ingest_files(spark, landing_dir, "crm_prd_info", warehouse_dir)
