"""Best-fit packing of documents into training sequences of a fixed capacity.

Best-fit decreasing takes the longest pieces first and puts each into the open
sequence with the least room that still holds it.  Pieces of one length are
interchangeable, so the plan depends only on how many pieces there are of each
length, at most one count per length up to the capacity, however large the
corpus.  ``plan`` makes it from these counts: a segment tree over remaining
capacities finds the tightest open sequences in logarithmic time and places a
whole run of equal pieces at once.  Spark then numbers the pieces of each
length and looks up each piece's place.

The plan's size is bounded by the capacity C alone.  Every length splits at
most one run of sequences and opens at most two, so there are at most 3 C runs,
and the distinct lengths in one run add up to C at most, so there are fewer
than sqrt(2 C) of them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.tokenize import token_bytes, tokenizer_path
from ingot.session import checkpoint_root, scratch_path
from ingot.sources.tables import read_table

CAPACITY = 2048
END_ID = 0


class OpenSequences:
    """Runs of equally full sequences by their remaining room, with a segment tree over the rooms in use."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, used: bool) -> None:
        node = room + self.size
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that is at least ``length``."""
        node = length + self.size
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from their counts.

    One row per run: length, number of the run's first piece among those of
    its length, pieces per sequence, first sequence, offset in the sequence.
    Rows are in order of length and first piece.
    """
    open_sequences, placed, opened = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = open_sequences.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, count = opened, -(-left // each)
                opened += count
            else:
                each = room // length
                first, count = open_sequences.take(room)
            placed.append((length, done, each, first, capacity - room))
            full, rest = divmod(left, each)
            if full >= count:
                open_sequences.add(room - each * length, first, count)
                done, left = done + count * each, left - count * each
            else:
                open_sequences.add(room - each * length, first, full)
                open_sequences.add(room - rest * length, first + full, 1)
                open_sequences.add(room, first + full + 1, count - full - 1)
                left = 0
    return np.array(sorted(placed), dtype=np.int64).reshape(-1, 5)


def place(pieces: DataFrame, length: str, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed best-fit decreasing.

    ``length`` names a column with values from 1 to ``capacity``; other values
    fail.  ``order`` names the columns that number pieces of equal length, so
    equal rows may swap places.  Each sequence is filled from offset 0 without
    gaps.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "pieces")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One length may hold a large part of all pieces: number them in hashed groups.
    pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups))).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy(F.col(length).alias("_length"), F.col("_group").alias("_of")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = {r[0]: r[1] for r in sizes.groupBy("_length").agg(F.sum("_n")).collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"{length} must be from 1 to {capacity}")
    runs = plan(counts, capacity)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def where(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = np.asarray(lengths).astype(np.int64), np.asarray(ranks).astype(np.int64)
        run = runs[np.searchsorted(keys, (size << 48) + rank, side="right") - 1]
        sequence, slot = np.divmod(rank - run[:, 1], run[:, 2])
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 3] + sequence), pa.array(run[:, 4] + slot * size)], ["sequence_id", "offset"]
        )

    before = F.sum("_n").over(Window.partitionBy("_length").orderBy("_of")) - F.col("_n")
    number = F.row_number().over(Window.partitionBy(length, "_group").orderBy(*order))
    return (
        stored.withColumn("_number", number)
        .join(
            sizes.select("_length", "_of", before.alias("_before")),
            (F.col(length) == F.col("_length")) & (F.col("_group") == F.col("_of")),
        )
        .withColumn("_place", where(F.col(length), F.col("_before") + F.col("_number") - 1))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def document_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """The token ids of each document, cut into pieces of ``capacity`` where it is longer.

    Columns: doc_id, piece (from 0), start (the document's ids before the
    piece), length, ids (little-endian unsigned 32-bit integers).  A document
    ends with ``end_id``; one with a NULL or empty text has that id only.  Rows
    that repeat are packed as often as they occur, other columns are dropped.
    """
    whole = docs.select("doc_id", token_bytes(F.col("text"), end_id, tokenizer).alias("_ids"))
    last = F.floor((F.length("_ids") / 4 - 1) / capacity).cast("int")
    cut = whole.select("doc_id", "_ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    ids = F.substring("_ids", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return cut.select("doc_id", "piece", ids.alias("ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / 4).cast("bigint").alias("length"),
        "ids",
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ids, its sequence and its place there."""
    pieces = document_pieces(docs, tokenizer or tokenizer_path(), capacity)
    return place(pieces, "length", ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents goes, with a checksum of its ids in place of the ids."""
    pieces = document_pieces(read_table(spark, folder, "documents"), tokenizer_path())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place(checked, "length", ["doc_id", "piece"])
