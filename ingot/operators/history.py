"""Operators over versioned rows: the latest row per key, validity ranges, current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__ingot_rank"


def _asc_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def latest_per_key(
    df: DataFrame, key: str, newest_by: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """One row per value of ``key`` (NULL keys form one group): the newest by ``newest_by``.

    A NULL ``newest_by`` counts as newer than any value.  Remaining ties go to
    the row smallest in ``tie_breakers`` (ascending, NULLs last), so the winner
    never depends on partitioning.

    The ``row_number() == 1`` shape lets Spark insert a partial group limit
    before the shuffle, so each map task ships at most one row per key: a key
    that holds a third of the table costs one row per task, not a third of the
    table in one reducer.
    """
    order = [F.col(newest_by).desc_nulls_first(), *_asc_last(tie_breakers)]
    ranked = df.withColumn(_RANK, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)


def validity_end(
    key: str, start: str, tie_breakers: Sequence[str], *, gap_days: int = 1
) -> Column:
    """End date of each version: the day before the next version of the same key starts.

    Versions are ordered by ``start`` ascending with NULLs last, then by
    ``tie_breakers``.  The last version, and a version followed by one with a
    NULL start, stays open (NULL).  The window is partitioned by the key, so
    each task sorts only the versions of its own keys.
    """
    order = [F.col(start).asc_nulls_last(), *_asc_last(tie_breakers)]
    following = F.lead(F.col(start)).over(Window.partitionBy(key).orderBy(*order))
    return F.date_sub(following, gap_days)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Versions still open, i.e. whose end date is NULL."""
    return df.where(F.col(end).isNull())
