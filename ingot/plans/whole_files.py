"""CSV files landed whole, whose quoted fields may hold line breaks.

Each delivery of a file is one row with the file's text.  A text is cut into
records where a line feed stands outside quotes, by one regular expression
that never steps back; records are then judged like landed lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.operators.joins import lookup
from ingot.sources.feed_lines import (
    LINEAGE,
    field_value,
    judge_fields,
    latest_deliveries,
    split_lines,
    strip_cr,
    typed_rows,
)
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import FEEDS
from ingot.sources.tables import read_table

# Text outside quotes, or a quoted part; one that is never closed runs to the end.
_PART = r'(?:[^"\n]++|"[^"]*+(?:"|\z))'
# A record with its line feed, or the rest of the text when none follows.
RECORD_PATTERN = rf"({_PART}*+\n|{_PART}++)"


def file_records(files: DataFrame) -> DataFrame:
    """The records of each delivery's ``content``: ``line_no`` counts them, the header being 1, ``line`` is the text."""
    records = F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 1)
    cut = files.select("feed", "file_name", "landed_at", F.posexplode(records).alias("_at", "_record"))
    count = lambda mark: F.length("_record") - F.length(F.replace("_record", F.lit(mark), F.lit("")))
    # After a quote that never closes, the last line feed is still text.
    closed = count('"') % 2 == 0
    return cut.select(
        "feed", "file_name", "landed_at",
        (F.col("_at") + 1).cast("bigint").alias("line_no"),
        F.when(closed, F.regexp_replace("_record", r"\n\z", "")).otherwise(F.col("_record")).alias("line"),
        count("\n").alias("line_feeds"),
    )


def load_whole_files(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the latest delivery of every whole file; one row per record with its fields and what is wrong with it.

    Good records are stored, typed, in the bronze table of their feed and bad
    ones in quarantine.  The tables are replaced together by what the latest
    deliveries hold, so a correction replaces all earlier rows of its file and
    an older delivery that turns up late replaces nothing.
    """
    wh = Warehouse(spark, warehouse_dir)
    run = wh.new_run()
    records = file_records(latest_deliveries(read_table(spark, landing_dir, "feed_files")))
    earlier = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    first_line = (1 + F.coalesce(F.sum("line_feeds").over(earlier), F.lit(0))).cast("bigint")
    split = split_lines(records.withColumn("first_line", first_line).drop("line_feeds"))
    split = spark.read.parquet(wh.write(run, "staging", "records", split))
    values = F.when(F.col("_well_formed"), F.transform("_fields", field_value)).alias("fields")
    judged = []
    for feed in FEEDS:
        lines = judge_fields(split, feed, ["feed", "landed_at", *LINEAGE, "first_line", values])
        wh.write(run, "whole_files", feed, typed_rows(lines, feed))
        judged.append(
            lines.select(
                "file_name", F.col("line_no").alias("record_no"), "feed", "first_line", "fields",
                F.col("_reason").alias("reason"),
            )
        )
    result = spark.read.parquet(wh.write(run, "whole_files", "records", reduce(DataFrame.unionByName, judged)))
    wh.write(run, "whole_files", "quarantine", result.where(F.col("reason").isNotNull()))
    wh.publish({"whole_files": run})
    return result


def redelivery_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records that a repeated delivery of a file holds more or less often than the delivery before it.

    Every record counts for its own delivery and against the next one, so one
    aggregation compares all neighbouring deliveries.
    """
    files = read_table(spark, landing_dir, "feed_files")
    in_time = Window.partitionBy("file_name").orderBy("landed_at")
    deliveries = lookup(
        files.select("file_name", "landed_at").select(
            "*",
            F.lead("landed_at").over(in_time).alias("_next"),
            (F.row_number().over(in_time) > 1).alias("_repeated"),
        )
    )
    records = file_records(files).where("line_no > 1").join(deliveries, ["file_name", "landed_at"])
    count = lambda at, before, after: F.struct(
        at.alias("landed_at"), F.lit(before).alias("before"), F.lit(after).alias("after")
    )
    own = F.when(F.col("_repeated"), F.col("landed_at"))
    sides = F.explode(F.array(count(own, 0, 1), count(F.col("_next"), 1, 0))).alias("side")
    counted = (
        records.select("file_name", strip_cr(F.col("line")).alias("record"), sides)
        .where("side.landed_at IS NOT NULL")
        .groupBy("file_name", "side.landed_at", "record")
        .agg(F.sum("side.before").alias("records_before"), F.sum("side.after").alias("records_after"))
    )
    return counted.where("records_before <> records_after")
