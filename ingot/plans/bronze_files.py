"""The bronze layer as six CSV files, and back, without loss.

The files are those that the loaders read: UTF-8, a header, commas between
fields, a bare empty field for NULL, ``""`` for an empty string, quotes around
text that needs them.  They move a bronze layer to another installation.

Tasks write a table's rows as parts in parallel.  The parts are then joined to
one file: by the file system itself where it can (HDFS moves no data for it),
otherwise by copying bytes, part after part.  Reading is parallel again, also
where a quoted line break lies at a block's edge (``ingot.sources.csv_files``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.operators.quality import row_copies
from ingot.plans.whole_files import file_records
from ingot.sources.csv_files import read_csv_lines
from ingot.sources.feed_lines import LINEAGE, judge_fields, latest_deliveries, parse, split_lines, typed_rows
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import BRONZE, FEEDS
from ingot.sources.tables import read_bronze, read_table

FILES = "csv"


def csv_field(column: str, dtype: T.DataType) -> Column:
    """A value as the text of a CSV field."""
    value = F.col(column).cast("string")
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.when((value == "") | value.rlike('[",\r\n]'), quoted).otherwise(value)
    return F.coalesce(value, F.lit(""))


def write_csv(wh: Warehouse, run: str, table: str, rows: DataFrame) -> str:
    """Write ``rows`` of a feed as one CSV file of the run, and return its path."""
    fields = BRONZE[table].fields
    folder = wh.table_path(run, "csv_parts", table)
    lines = rows.select(F.concat_ws(",", *[csv_field(f.name, f.dataType) for f in fields]).alias("line"))
    lines.write.option("lineSep", "\n").option("compression", "none").text(folder)
    path = f"{wh.table_path(run, FILES, table)}.csv"
    wh.join_parts(folder, path, ",".join(f.name for f in fields) + "\n")
    return path


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of a file by ``write_csv``, typed, with their file and record number.

    Text may be longer than its declared width, as it may in the bronze layer.
    Any other record that can't be loaded fails the job when it is read.
    """
    lines = read_csv_lines(spark, path, table)
    # Spark's CSV parser types records without quotes and the like, nearly all, in one go; what it leaves is judged field by field.
    special = F.col("line").rlike(r'["\\\x00\r\n]|^$')
    options = {"columnNameOfCorruptRecord": "_broken", "dateFormat": "yyyy-MM-dd"}
    typed = F.when(~special, F.from_csv("line", f"{BRONZE[table].toDDL()}, _broken STRING", options))
    # A generator output, so that the filters below don't parse a record once more.
    tried = lines.where(F.col("line_no") > 1).select("*", F.explode(F.array(typed)).alias("_row"))
    done = F.col("_row").isNotNull() & F.col("_row._broken").isNull()
    judged = judge_fields(split_lines(tried.where(~done).select(lines.columns)), table, LINEAGE)
    broken = F.raise_error(F.concat(F.lit(f"{table}, record "), F.col("line_no").cast("string"), F.lit(": "), F.col("_reason")))
    reason = F.when(F.col("_reason") != "width", broken.cast("string"))
    return tried.where(done).select("_row.*", *LINEAGE).drop("_broken").unionByName(typed_rows(judged.withColumn("_reason", reason), table, cut=False))


def export_bronze(wh: Warehouse, bronze: dict[str, DataFrame]) -> dict[str, str]:
    """Write the six tables as one CSV file each; the files are made current together.  Returns their paths."""
    run = wh.new_run()
    paths = {table: write_csv(wh, run, table, bronze[table]) for table in FEEDS}
    wh.publish({FILES: run})
    return paths


def import_bronze(wh: Warehouse, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Replace the bronze layer by the rows of six CSV files, all tables together or none."""
    run = wh.new_run()
    for table in FEEDS:
        wh.write(run, "bronze", table, read_csv(wh.spark, paths[table], table).drop(*LINEAGE))
    wh.publish({"bronze": run})
    return {table: wh.spark.read.parquet(wh.table_path(run, "bronze", table)) for table in FEEDS}


def restore_bronze(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the bronze tables, with the good records of the whole files, as CSV files and restore them from these.

    One row per table and distinct restored row: its values as text, and how
    often it occurs.
    """
    wh = Warehouse(spark, warehouse_dir)
    records = file_records(latest_deliveries(read_table(spark, folder, "feed_files"))).drop("line_feeds")
    bronze = {}
    for table in FEEDS:
        columns = [f.name for f in BRONZE[table].fields]
        new = typed_rows(parse(records, table), table, cut=False).select(columns)
        bronze[table] = read_bronze(spark, folder, table).unionByName(new)
    restored = import_bronze(wh, export_bronze(wh, bronze))
    counted = None
    for table, rows in restored.items():
        # Typed values are shorter than their text, so that is made last.
        fields = F.array(*[F.col(f.name).cast("string") for f in BRONZE[table].fields])
        part = row_copies(rows).select(F.lit(table).alias("table_name"), fields.alias("fields"), "copies")
        counted = part if counted is None else counted.unionByName(part)
    return counted
