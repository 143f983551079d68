"""The data model, documented from the stored data: every column of every layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.plans.snapshot import Snapshot
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import FEEDS

GOLD = ("dim_customers", "dim_products", "fact_sales")
COLUMNS = "table_no int, layer string, table_name string, position int, column_name string, data_type string"


def _cell(position: int, field: T.StructField) -> Column:
    """A column's value as a number or a text that sorts like it."""
    value, number, text = F.col(f"`{field.name}`"), F.lit(None).cast("bigint"), F.lit(None).cast("string")
    if isinstance(field.dataType, T.DateType):
        number = F.unix_date(value).cast("bigint")
    elif isinstance(field.dataType, T.IntegralType):
        number = value.cast("bigint")
    elif isinstance(field.dataType, (T.StringType, T.TimestampNTZType)):
        text = value.cast("string")
    else:
        raise TypeError(f"{field.name}: columns of type {field.dataType.simpleString()} are not profiled")
    return F.struct(F.lit(position).alias("position"), number.alias("number"), text.alias("text"))


def column_profiles(tables: list[DataFrame]) -> DataFrame:
    """Per table and column (``table_no`` from 0, ``position`` from 1): rows, NULLs, distinct values, least and greatest.

    Every table is read once.  Its cells are counted by column and value, which
    makes distinct counts exact and leaves a value of a third of all rows as
    one row per task; columns are then summed up from their values.  Columns of
    tables without rows are missing.
    """
    cells = [
        table.select(F.lit(i).alias("table_no"), F.explode(F.array(*[_cell(p, f) for p, f in enumerate(table.schema.fields, 1)])).alias("cell"))
        for i, table in enumerate(tables)
    ]
    values = reduce(DataFrame.unionByName, cells).select("table_no", "cell.*").groupBy("table_no", "position", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("number").isNull() & F.col("text").isNull()
    return values.groupBy("table_no", "position").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(~missing).alias("distinct_values"),
        *[pick(kind).alias(f"{pick.__name__}_{kind}") for pick in (F.min, F.max) for kind in ("number", "text")],
    )


def describe(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """The dictionary of ``tables``, named by layer and table: one row per column."""
    spark = next(iter(tables.values())).sparkSession
    fields = [
        (i, layer, name, position, f.name, f.dataType.simpleString())
        for i, ((layer, name), table) in enumerate(tables.items())
        for position, f in enumerate(table.schema.fields, 1)
    ]
    kind = F.col("data_type")

    def shown(which: str) -> Column:
        number, text = F.col(f"{which}_number"), F.col(f"{which}_text")
        day = F.date_from_unix_date(F.when(kind == "date", number).cast("int")).cast("string")
        return (
            F.when(kind == "date", day).when(kind == "timestamp_ntz", F.substring(text, 1, 19)).otherwise(F.coalesce(text, number.cast("string")))
        )

    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    columns = spark.createDataFrame(fields, COLUMNS)
    return columns.join(column_profiles(list(tables.values())), ["table_no", "position"], "left").select(
        "layer", "table_name", "position", "column_name", "data_type",
        count("rows"), count("nulls"), count("distinct_values"),
        shown("min").alias("min_value"), shown("max").alias("max_value"),
    )


def data_dictionary(spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every column of the bronze, silver and gold tables with its type, rows, NULLs, distinct values and range.

    All tables belong to one snapshot.  The dictionary is stored as a table that each run replaces.
    """
    snap = Snapshot(spark, bronze_dir).materialize()
    tables = {("bronze", t): snap.bronze(t) for t in FEEDS}
    tables |= {("silver", t): snap.silver(t) for t in FEEDS}
    tables |= {("gold", t): getattr(snap, t) for t in GOLD}
    return Warehouse(spark, warehouse_dir).replace("data_dictionary", describe(tables))
