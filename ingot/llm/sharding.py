"""Reproducible shuffled shards: a keyed permutation of row numbers, in native expressions.

Every row gets a global number from 0 to N - 1, and a Feistel permutation turns
it into a position in the shuffled order; shard and slot follow from the
position by division.  Nothing is sorted by a random number, so any row's place
can be computed on its own, and a rerun gives the same shards.

The permutation works on pairs (number // columns, number % columns): each round
shifts one half by a hash of the other.  The grid has a few more cells than
rows; a number that lands outside the rows walks on until it comes back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.columns import unused_name
from ingot.session import checkpoint_root
from ingot.sources.tables import read_table

SHARDS = 40
SEED = 20_240
ROUNDS = 6
# Rows are numbered in hashed groups of about this size.
GROUP_ROWS = 50_000
LEAST_GROUPS = 64


def _permuted(number: Column, rows: int, columns: int, seed: int) -> Column:
    """A permutation of 0 .. rows * columns - 1."""
    start = F.struct(F.call_function("div", number, F.lit(columns)).alias("high"), (number % columns).alias("low"))

    def turn(state: Column, key: Column) -> Column:
        high = (state["high"] + F.pmod(F.xxhash64(state["low"], key), F.lit(rows))) % rows
        low = (state["low"] + F.pmod(F.xxhash64(high, -key), F.lit(columns))) % columns
        return F.struct(high.alias("high"), low.alias("low"))

    keys = F.array(*[F.lit(seed * ROUNDS + i + 1).cast("bigint") for i in range(ROUNDS)])
    return F.aggregate(keys, start, turn, lambda state: state["high"] * columns + state["low"])


def shuffled(spark: SparkSession, number: Column, total: int, seed: int = SEED) -> Column:
    """The position of row ``number`` (a bigint from 0) among ``total`` shuffled rows."""
    checkpoint_root(spark)
    rows = max(1, math.isqrt(max(total, 1) - 1) + 1)
    columns = -(-max(total, 1) // rows)
    # The longest walk over the cells outside the rows, of which there are fewer than `rows`.
    # Cells that only lead to each other are never entered: once no more cells lead back, the walk is known.
    outside, left, walks = spark.range(total, rows * columns).select("id"), rows * columns - total, 0
    while left:
        outside = outside.select(_permuted(F.col("id"), rows, columns, seed).alias("id")).where(F.col("id") >= total)
        outside = outside.checkpoint()
        before, left = left, outside.count()
        if left == before:
            break
        walks += 1
    position = _permuted(number, rows, columns, seed)
    if not walks:
        return position
    steps = F.sequence(F.lit(1), F.lit(walks))
    back = lambda x, _: F.when(x < total, x).otherwise(_permuted(x, rows, columns, seed))
    return F.aggregate(steps, position, back)


def numbered(rows: DataFrame, order: list[str], name: str, total: int) -> DataFrame:
    """``rows`` with a column ``name`` numbering them from 0 without gaps.

    The numbers depend on the values in ``order`` only.  Rows equal there may
    swap numbers.
    """
    groups = max(LEAST_GROUPS, -(-total // GROUP_ROWS))
    group, of, count, before, within = (unused_name(rows, c) for c in ("_group", "_of", "_n", "_before", "_within"))
    grouped = rows.withColumn(group, F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = grouped.groupBy(F.col(group).alias(of)).agg(F.count(F.lit(1)).alias(count))
    starts = sizes.select(of, (F.sum(count).over(Window.orderBy(of)) - F.col(count)).alias(before))
    return (
        grouped.withColumn(within, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        .join(starts, F.col(group) == F.col(of))
        .select(*rows.columns, (F.col(before) + F.col(within) - 1).alias(name))
    )


def sharded(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: shuffled, and dealt out so that shard sizes differ by one at most.

    Slots count from 0 without gaps in each shard.  NULLs in ``order`` count as
    values, repeated rows get places of their own, and an empty table stays empty.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    total = rows.count()
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})
    number, place = unused_name(rows, "_row_number"), unused_name(rows, "_position")
    position = shuffled(rows.sparkSession, F.col(number), total, seed)
    placed = numbered(rows, order, number, total).withColumn(place, position)
    return placed.select(
        *[c for c in rows.columns if c.lower() not in ("shard", "slot")],
        (F.col(place) % shards).cast("int").alias("shard"),
        F.call_function("div", F.col(place), F.lit(shards)).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, text checksum, shard and slot."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    # A grown set of shards deals every row anew, so it has no place to name in advance.
    return sharded(slim, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
