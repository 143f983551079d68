"""General data-quality operators: repeated keys, offending rows, value profiles.

Each returns the offending rows (empty means pass) or the values to review.
Keys and values are aggregated with map-side partial aggregation, so a key that
holds a third of a table is counted in each task before anything is shuffled.
Whole rows rarely repeat: they are dealt out first, a bounded number to a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.session import task_count


def repeated_keys(
    df: DataFrame, key: str, *, count_name: str = "count", report_null: bool = False
) -> DataFrame:
    """One row per ``key`` value on more than one row (NULLs form one value).

    With ``report_null`` the NULL key is reported whenever it occurs at all.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    offending = F.col(count_name) > 1
    if report_null:
        offending = offending | F.col(key).isNull()
    return counts.where(offending)


def row_copies(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` (NULLs are equal) and how many ``copies`` there are of each.

    Summing up before the shuffle would hold nearly every row of a task in
    memory and save nothing, so equal rows are first brought together in as
    many tasks as the rows need.
    """
    dealt = df.repartition(task_count(df.sparkSession, df.count()), *df.columns)
    return dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def rows_where(df: DataFrame, predicate: Column, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Rows for which ``predicate`` is true (NULL counts as false), projected to ``columns``."""
    selected = df.where(predicate)
    return selected.select(*columns) if columns else selected


def distinct_values(df: DataFrame, column: str, *, sort: bool = False) -> DataFrame:
    """The distinct values of a column, optionally in ascending binary order."""
    values = df.select(column).distinct()
    return values.orderBy(F.col(column).asc_nulls_first()) if sort else values


def outside_range(c: Column, low, high) -> Column:
    """True for a value below ``low`` or above ``high``; NULL for NULL."""
    return (c < F.lit(low)) | (c > F.lit(high))
