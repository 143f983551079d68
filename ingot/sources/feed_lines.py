"""Parsing landed CSV lines into typed bronze rows, judging each line on the way.

The landing area is a table of lines: ``feed, file_name, landed_at, line_no,
line``, one row per line per delivery of a file.  Parsing is done with Spark's
own regular-expression functions, row by row inside whole-stage codegen, so it
splits across any number of executors and never groups a file into one task.

CSV rules: fields are comma-separated and may be double-quoted; inside quotes
a comma is data and ``""`` is one quote.  A bare empty field is NULL, ``""`` is
the empty string.  Line 1 of a file is its header.  One trailing carriage
return is dropped.

A data line is judged bad for the first of these reasons:

``field_count``  wrong number of fields, or broken quoting;
``integer``      an integer field that, without surrounding spaces, is not an
                 optional sign and ASCII digits within the column's range;
``date``         a date field that is not a real ``yyyy-mm-dd`` date;
``width``        text longer than its declared width, unless the excess is only
                 spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.operators.joins import lookup
from ingot.sources.schemas import BRONZE, text_width

# Possessive quantifiers never step back, so lines of any length need no stack.
_QUOTED = '"(?:[^"]++|"")*+"'
_BARE = '[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_BARE})"
# A whole line made of fields; \z anchors at the very end of the text.
LINE_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# One field, matched with the comma before it (a comma is prepended to the
# line), so that no match is empty and leading empty fields are kept.
FIELD_PATTERN = f",({_QUOTED}|{_BARE})"
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"

REASONS = ("field_count", "integer", "date", "width")

# Feeds whose text cells are cut to their declared width when the excess is
# only spaces (sales and customer tables store them that way); other feeds keep text
# exactly as landed.
CUT_TRAILING_SPACES = {"crm_cust_info", "crm_sales_details"}

LINEAGE = ["file_name", "line_no"]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(
        line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)


def split_fields(line: Column) -> Column:
    """Array of raw field texts of a well-formed line (quotes still on)."""
    # Without quotes every comma ends a field, which needs no pattern.
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def field_value(raw: Column) -> Column:
    """A raw field as a value: quotes removed and ``""`` unescaped; a bare empty field is NULL."""
    unquoted = F.replace(
        F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"'), unquoted).when(raw == "", F.lit(None)).otherwise(raw)


def _delivery(lines: DataFrame, pick) -> DataFrame:
    chosen = lookup(lines.groupBy(F.col("file_name").alias("_file")).agg(pick("landed_at").alias("_at")))
    cond = (lines["file_name"] == chosen["_file"]) & (lines["landed_at"] == chosen["_at"])
    return lines.join(chosen, cond, "left_semi")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery (greatest ``landed_at``) of each file name.

    The time per file is one row per file, so the lines themselves are not
    shuffled as long as the files are few enough to broadcast.
    """
    return _delivery(lines, F.max)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the first delivery (least ``landed_at``) of each file name."""
    return _delivery(lines, F.min)


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def integer_ok(value: Column, dtype: T.DataType) -> Column:
    trimmed = F.trim(value)
    # Nearly all integers are written just as Spark writes them; only others need the pattern.
    plain = value.eqNullSafe(value.try_cast(dtype).cast("string"))
    return plain | (trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast(dtype).isNotNull())


def date_ok(value: Column) -> Column:
    return value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()


def width_ok(value: Column, width: int) -> Column:
    excess = F.substring(value, width + 1, 1 << 30)
    return (F.length(value) <= width) | ~excess.rlike("[^ ]")


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of any feed with ``_well_formed`` and the raw ``_fields`` (header lines dropped)."""
    data = lines.where(F.col("line_no") > 1)
    text = strip_cr(F.col("line"))
    # Exploding a one-element array makes the split fields a generator output:
    # a later filter on the reason then reads them instead of being pushed
    # below the split and re-running the regular expression once per field.
    return data.select(
        *lines.columns,
        (~text.contains('"') | text.rlike(LINE_PATTERN)).alias("_well_formed"),
        F.explode(F.array(split_fields(text))).alias("_fields"),
    )


def _values(feed: str) -> list[Column]:
    return [F.get(F.col("_values"), i) for i in range(len(BRONZE[feed].fields))]


def reason_of(feed: str) -> Column:
    """The first reason a split line of ``feed`` with its ``_values`` cannot be loaded, or NULL when it can."""
    schema = BRONZE[feed]
    ints, dates, widths = [], [], []
    for v, f in zip(_values(feed), schema.fields):
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            ints.append(v.isNull() | integer_ok(v, f.dataType))
        elif isinstance(f.dataType, T.DateType):
            dates.append(v.isNull() | date_ok(v))
        else:
            widths.append(v.isNull() | width_ok(v, text_width(feed, f.name)))
    right_count = F.col("_well_formed") & (F.size("_fields") == len(schema.fields))
    return (
        F.when(~right_count, F.lit("field_count"))
        .when(~_all(ints), F.lit("integer"))
        .when(~_all(dates), F.lit("date"))
        .when(~_all(widths), F.lit("width"))
    )


def judge_fields(split: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """Split lines of ``feed`` with a ``_reason`` (NULL when loadable) and ``_v<i>`` values.

    ``columns`` are the landed-line columns to keep.
    """
    # A generator output again: each value is read many times below, but unquoted once.
    values = F.explode(F.array(F.transform("_fields", field_value))).alias("_values")
    return split.where(F.col("feed") == feed).select("*", values).select(
        *columns,
        reason_of(feed).alias("_reason"),
        *[v.alias(f"_v{i}") for i, v in enumerate(_values(feed))],
    )


def parse(lines: DataFrame, feed: str) -> DataFrame:
    """Data lines of ``feed`` with a ``_reason`` (NULL when loadable) and ``_v<i>`` field values.

    Header lines (line 1) are dropped.  Input columns are kept.
    """
    split = split_lines(lines.where(F.col("feed") == feed))
    return judge_fields(split, feed, lines.columns)


def typed_rows(
    parsed: DataFrame, feed: str, *, keep: list[str] | tuple = (), cut: bool | None = None
) -> DataFrame:
    """Good lines of ``parse`` output as bronze rows of ``feed``, plus ``file_name``, ``line_no`` and ``keep``.

    ``cut`` says whether text over its width, which then ends in spaces only,
    is cut to the width; by default that depends on the feed.
    """
    schema = BRONZE[feed]
    cut = feed in CUT_TRAILING_SPACES if cut is None else cut
    columns = []
    for i, f in enumerate(schema.fields):
        v = F.col(f"_v{i}")
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            columns.append(F.trim(v).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            columns.append(F.to_date(v, "yyyy-MM-dd").alias(f.name))
        elif cut:
            w = text_width(feed, f.name)
            columns.append(
                F.when(F.length(v) > w, F.substring(v, 1, w)).otherwise(v).alias(f.name)
            )
        else:
            columns.append(v.alias(f.name))
    return parsed.where(F.col("_reason").isNull()).select(*columns, *LINEAGE, *keep)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with their reason."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        "feed", "file_name", "landed_at", "line_no", F.col("_reason").alias("reason")
    )
