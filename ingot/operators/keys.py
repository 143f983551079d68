"""Gap-free surrogate keys assigned in a global order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task.  Here the rows are range-partitioned on the ordering instead, numbered
within their range, and shifted by the row count of all earlier ranges:

1. range-partition and sort within ranges on the full ordering, and tag each
   row with ``monotonically_increasing_id`` (range index in the high bits,
   position in the low 33 bits);
2. checkpoint, so the sampled range bounds, the counts and the rows all come
   from one evaluation, and a lost executor cannot renumber rows;
3. count rows per range; the counts (one row per range, bounded by the number
   of ranges, not by the data) become offsets, shipped with the plan as one
   literal array indexed by range;
4. key = offset of the range + position within it + 1.

The number of ranges follows the input's estimated size, so each range stays
near ``RANGE_BYTES``.  The ordering must be total up to identical rows (pass
every column as a tie breaker), otherwise equal keys could be numbered
differently between runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.session import checkpoint_root, input_bytes

_ROW_ID = "__ingot_row_id"
_RANGE = "__ingot_range"
_OFFSET = "__ingot_offset"
_POSITION_BITS = 33
RANGE_BYTES = 128 * 1024 * 1024


def _range_of_row() -> Column:
    return F.shiftright(F.col(_ROW_ID), _POSITION_BITS)


def range_count(df: DataFrame) -> int:
    """Ranges for ``df``: the shuffle partition count, or more when its inputs are large."""
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = input_bytes(df)
    if size is None:
        return base
    return max(base, math.ceil(size / RANGE_BYTES))


def sequence_key(
    df: DataFrame, key: str, order: Sequence[Column], *, ranges: int | None = None
) -> tuple[DataFrame, int]:
    """``df`` with a first column ``key`` numbering its rows 1..N in ``order``, and N.

    ``order`` holds sort expressions such as ``F.col("x").asc_nulls_last()``.
    ``ranges`` fixes the number of range partitions (see ``range_count``).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(ranges or range_count(df), *order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return numbered(tagged, key)


def numbered(tagged: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Rows tagged with range and position, numbered 1..N by ``key`` instead, and N."""
    counts = tagged.groupBy(_range_of_row()).agg(F.count(F.lit(1))).toPandas().to_numpy(dtype=np.int64).reshape(-1, 2)
    counts = counts[np.argsort(counts[:, 0])]
    ends = np.cumsum(counts[:, 1])
    # One row per range, however many there are, so the plan doesn't grow with them.
    offsets = tagged.sparkSession.createDataFrame(pa.table({_RANGE: counts[:, 0], _OFFSET: ends - counts[:, 1]}))
    position = F.col(_ROW_ID).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    rows = tagged.join(F.broadcast(offsets), _range_of_row() == F.col(_RANGE))
    columns = [c for c in tagged.columns if c != _ROW_ID]
    return rows.select((F.col(_OFFSET) + position + 1).cast("bigint").alias(key), *columns), int(counts[:, 1].sum())


def with_sequence_key(
    df: DataFrame, key: str, order: Sequence[Column], *, ranges: int | None = None
) -> DataFrame:
    """``df`` with a first column ``key`` numbering its rows 1..N in ``order``."""
    return sequence_key(df, key, order, ranges=ranges)[0]
