"""CSV files on disk read as records, in the layout the loaders take.

A quoted field may hold line breaks, so a record can span lines, and a line can
only be understood by knowing whether it starts inside quotes.  Large files are
read in blocks by many tasks, none of which sees what comes before its block:

1. Lines are read block by block, and each block counts its quotes, and its
   record starts for both cases: starting outside quotes, or inside.
2. One row per block is enough to decide the case of every block and to number
   its records: the quotes of all earlier blocks of the file are added up.
3. Lines that are a record of their own, nearly all, stay where they are; only
   the lines of longer records are brought together.

A quote that is never closed would make one record of the rest of the file.
Such a record is broken in any case, so it is kept as its first line only.
The file's modification time is taken as its landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.operators.joins import lookup


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines by file and block, numbered in order; ``_odd`` is 1 if a line opens or closes a quoted part it doesn't hold whole."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("_seq"),
        (quotes % 2).alias("_odd"),
    )


def _lines_in_blocks(lines: DataFrame) -> DataFrame:
    """Stored lines, each with its number and the quotes before it in its block, and the block's records so far.

    Rows of one block come from one task in file order, so their sequence
    numbers follow each other.  Where no quoted part spans lines, that says it
    all; only the lines of other blocks are brought together and sorted.
    """
    block = ["file_name", "_block"]
    firsts = lookup(lines.groupBy(*block).agg(F.min("_seq").alias("_first"), (F.max("_odd") == 1).alias("_spans")))
    numbered = lines.join(firsts, block).withColumn("_n", F.col("_seq") - F.col("_first") + 1)
    plain = numbered.where(~F.col("_spans")).select(*lines.columns, "_n", F.lit(0).cast("bigint").alias("_before"), F.col("_n").alias("_outside"))
    in_block = Window.partitionBy(*block).orderBy("_seq")
    before = F.sum("_odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    spanning = (
        numbered.where("_spans")
        .select(*lines.columns, "_n", (F.coalesce(before, F.lit(0)) % 2).alias("_before"))
        .withColumn("_outside", F.count_if(F.col("_before") == 0).over(in_block))
    )
    return plain.unionByName(spanning.checkpoint(eager=True))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row per block: whether it starts inside quotes, and the lines and records before it in its file."""
    blocks = lines.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), (F.sum("_odd") % 2).alias("_odds"), F.max("_outside").alias("_starts")
    )
    in_file = Window.partitionBy("file_name").orderBy("_block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    added = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    inside = blocks.withColumn("_inside", added("_odds") % 2)
    starts = F.when(F.col("_inside") == 0, F.col("_starts")).otherwise(F.col("_lines") - F.col("_starts"))
    return inside.withColumn("_starts", starts).select(
        "file_name",
        "_block",
        "_inside",
        added("_lines").alias("_lines_before"),
        added("_starts").alias("_records_before"),
        F.sum("_starts").over(Window.partitionBy("file_name")).alias("_last_record"),
        (F.sum("_odds").over(Window.partitionBy("file_name")) % 2 == 1).alias("_unclosed"),
    )


def read_csv_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Records of the CSV files at ``path`` (a file, folder or glob) for ``feed``.

    Returns ``feed, file_name, landed_at, line_no, line``: ``line_no`` counts
    the records of a file from 1, the header, and ``line`` is the record's text
    without the line break that ends it (a carriage return before it stays).
    Where no quoted field holds a line break, records are the file's lines.
    """
    lines = _lines_in_blocks(_text_lines(spark, path).checkpoint(eager=True))
    placed = lines.join(lookup(_blocks(lines)), ["file_name", "_block"])
    outside, inside = F.col("_outside"), F.col("_inside")
    record = F.col("_records_before") + F.when(inside == 0, outside).otherwise(F.col("_n") - outside)
    starts = F.col("_before") == inside
    cut_off = F.col("_unclosed") & (record == F.col("_last_record"))
    lines = placed.select(
        "file_name",
        "landed_at",
        record.cast("bigint").alias("line_no"),
        "line",
        (F.col("_lines_before") + F.col("_n")).alias("_at"),
        starts.alias("_starts"),
        (starts & ((F.col("_odd") == 0) | cut_off)).alias("_whole"),
        cut_off.alias("_cut_off"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("_at", "line")))
    longer = (
        lines.where(~F.col("_whole") & ~F.col("_cut_off"))
        .groupBy("file_name", "landed_at", "line_no")
        .agg(F.array_join(F.transform(ordered, lambda part: part["line"]), "\n").alias("line"))
    )
    whole = lines.where("_whole").select("file_name", "landed_at", "line_no", "line")
    return whole.unionByName(longer).select(F.lit(feed).alias("feed"), "*")
