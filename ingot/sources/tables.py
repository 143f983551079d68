"""Reading the layers from a folder that holds one Parquet dataset per table.

A layer folder looks like ``<folder>/<table>.parquet``.  Reads select the
declared columns in their declared order, so a Parquet scan reads only what a
job uses once Catalyst prunes the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.sources.schemas import BRONZE, FEEDS


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of a layer folder, as stored."""
    return spark.read.parquet(table_path(folder, table))


def read_bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A bronze feed, cast to its declared column types and order."""
    if table not in BRONZE:
        raise ValueError(f"unknown feed {table!r}; expected one of {', '.join(FEEDS)}")
    df = read_table(spark, folder, table)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE[table].fields]
    )


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed CSV files, one row per line per delivery."""
    return read_table(spark, folder, "feed_lines")
