"""Names for helper columns that no input column has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores behind it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
