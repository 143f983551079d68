"""Left equi-joins that stay fast when a side is small, or when keys are skewed.

``left_join`` broadcasts the right side only after counting it against a row
bound.  Beyond the bound it shuffles both sides on the key, with two guards
against a hot reducer:

* left rows with a NULL key can never match, so they are scattered over
  ``salt_buckets`` reducers instead of all hashing to one;
* keys found hot in a sample of the left side (say one customer holding a third
  of all order lines) are salted: their left rows spread over ``salt_buckets``
  reducers and the few right rows of those keys are copied once per bucket.

The left rows are then dealt to as many tasks as their number needs, so that
what follows the join in the same tasks has a bounded number of rows to work on.

Salts are hashes of the row, not random numbers, so a retried task sends every
row to the same reducer as before.  Adaptive skew-join splitting stays on as a
second line of defence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.session import estimated_bytes, task_count

_SALT = "__ingot_salt"
_RIGHT_SALT = "__ingot_right_salt"

BROADCAST_ROW_LIMIT = 1_000_000
# A side whose estimated size exceeds this is not counted at all: it shuffles.
COUNTABLE_BYTES = 512 * 1024 * 1024
# A stored lookup of more bytes than this is not broadcast.
LOOKUP_BYTES = 64 * 1024 * 1024
# Words of key bits that are broadcast at most; each has 32 bytes.
WORD_LIMIT = LOOKUP_BYTES // 32
SALT_BUCKETS = 32
HOT_KEY_SAMPLE = 0.001
HOT_KEY_ROWS = 2_000_000
HOT_KEY_LIMIT = 1_000


def bounded_count(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None.

    A side the optimizer already estimates above ``COUNTABLE_BYTES`` is not
    read at all; otherwise each task stops after ``limit + 1`` rows.
    """
    if estimated_bytes(df) > COUNTABLE_BYTES:
        return None
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def lookup(df: DataFrame, *, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = LOOKUP_BYTES) -> DataFrame:
    """``df``, stored, and marked for broadcast when it is measured to be small.

    For sides made by aggregation, such as one row per file: the optimizer's
    estimate for them follows the size of what was aggregated, so it says
    nothing.  The side is computed once, to the checkpoint folder, and its rows
    and bytes are then counted from there.
    """
    stored = df.checkpoint(eager=True)
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    row_bytes = sum(texts, F.lit(16 * len(df.columns)))
    rows, size = stored.agg(F.count(F.lit(1)), F.sum(row_bytes.cast("bigint"))).first()
    small = rows <= row_limit and (size or 0) <= byte_limit
    return F.broadcast(stored) if small else stored


def with_key_found(left: DataFrame, left_key: str, right: DataFrame, right_key: str, found: str) -> DataFrame:
    """``left`` with a column ``found``: whether its whole-number key is among the keys of ``right``; false for NULL.

    The keys are sent to the left rows as words of 64 neighbouring numbers: a
    surrogate key takes one bit, so the left rows stay where they are however
    many keys there are, and each is judged by looking at one bit of a number.
    """
    key, place = F.col(right_key).cast("bigint"), F.col(left_key).cast("bigint")
    words = lookup(
        right.where(key.isNotNull())
        .groupBy(F.shiftright(key, 6).alias("_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(63).cast("int"))).alias("_bits")),
        row_limit=WORD_LIMIT,
    )
    marked = left.join(words, F.shiftright(place, 6) == F.col("_word"), "left")
    is_set = F.getbit("_bits", place.bitwiseAND(63).cast("int")) == 1
    return marked.select(*left.columns, F.coalesce(is_set, F.lit(False)).alias(found))


def fits_broadcast(df: DataFrame, limit: int, rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``limit`` rows; ``rows`` may give the count when already known."""
    if rows is not None:
        return rows <= limit
    return bounded_count(df, limit) is not None


def hot_keys(
    df: DataFrame,
    key: str,
    *,
    fraction: float = HOT_KEY_SAMPLE,
    min_rows: int = HOT_KEY_ROWS,
    limit: int = HOT_KEY_LIMIT,
    seed: int = 7,
) -> list:
    """Non-NULL values of ``key`` estimated to hold at least ``min_rows`` rows.

    Estimated from a Bernoulli sample, which reads only the key column.  At most
    ``limit`` keys are returned: since each holds ``min_rows`` rows, the list is
    bounded by the table size divided by ``min_rows`` anyway.
    """
    threshold = max(1, int(min_rows * fraction))
    counts = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .sample(fraction=fraction, seed=seed)
        .groupBy(key)
        .count()
        .where(F.col("count") >= threshold)
        .orderBy(F.col("count").desc())
        .limit(limit)
    )
    return [row[0] for row in counts.collect()]


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    right_rows: int | None = None,
    skewed_keys: Sequence | Callable[[], Sequence] | None = None,
    salt_buckets: int = SALT_BUCKETS,
    left_rows: Callable[[], int] | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, all columns of both.

    Column names of the two sides must not overlap.  A NULL key never matches;
    a key repeated on the right multiplies the left row.  ``skewed_keys`` are
    the left key values to salt when the right side is too large to broadcast
    (see ``hot_keys``); pass a callable to find them only when that happens.
    ``right_rows`` is the right side's row count when the caller knows it;
    ``left_rows`` counts the left side, at least roughly, if that is cheap.
    """
    if fits_broadcast(right, broadcast_limit, right_rows):
        return left.join(F.broadcast(right), left[left_key] == right[right_key], "left")

    if callable(skewed_keys):
        skewed_keys = skewed_keys()
    hot = list(skewed_keys or [])
    lkey, rkey = F.col(left_key), F.col(right_key)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets))
    needs_salt = lkey.isNull() | (lkey.isin(hot) if hot else F.lit(False))
    salted_left = left.withColumn(_SALT, F.when(needs_salt, spread).otherwise(F.lit(0)))
    if left_rows is not None:
        # By just the keys that Spark joins on, or it would deal the rows anew: without hot keys the salt is no such key.
        keys = [left_key, _SALT] if hot else [left_key]
        salted_left = salted_left.repartition(task_count(left.sparkSession, left_rows()), *keys)
    if hot:
        copies = F.when(rkey.isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
            F.array(F.lit(0))
        )
        salted_right = right.withColumn(_RIGHT_SALT, F.explode(copies))
    else:
        salted_right = right.withColumn(_RIGHT_SALT, F.lit(0))
    joined = salted_left.join(
        salted_right,
        (salted_left[left_key] == salted_right[right_key])
        & (salted_left[_SALT] == salted_right[_RIGHT_SALT]),
        "left",
    )
    return joined.drop(_SALT, _RIGHT_SALT)
