"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every row is compared with every anchor, but hardly ever in full:

1. Vectors are turned by a fixed random rotation and kept as one bit per
   component, the signs, plus two numbers: the *alignment*, the part of the
   vector that lies along its signs, and the length of the *residual*, the rest.
2. An anchor is rounded to a few bits per component.  Its product with a row's
   signs is then a sum of popcounts, and scaled by the alignment it estimates
   the score.  What the estimate misses is the product of the two residuals,
   which by Cauchy-Schwarz lies within the product of their lengths.  So every
   row has an interval that is certain to hold its score.
3. Rows whose interval cannot matter are dropped: below the positives found so
   far, or outside all score windows of an anchor.  All others are scored in
   integers, so the result is exact.

Anchors are taken in blocks of bounded size, each compared with all rows
without moving them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.session import scratch_path
from ingot.sources.tables import read_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative's score is at least this share of the positive's, in percent, and at most as high.
LEAST_PERCENT = 80
# Bits per component to which anchors are rounded.
ANCHOR_BITS = 6
# Anchors sent to the executors at a time, and compared at a time with a batch of rows.
ANCHORS = 20_000
TILE = 256
ROWS = 8_192
# Larger components could overflow the 64 bits of a score.
LARGEST = 1 << 24
# Covers the rounding of estimates, relative to the product of the vectors' lengths.
ROUNDING = 1e-9

CODES = "vec_id bigint, label int, is_anchor boolean, vector array<int>, code binary, alignment double, residual double"
LISTS = "list bigint, score bigint, vec_id bigint"


def whole_rows(rows: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, is_anchor, vector)`` of the rows with a label and a finite vector, components as ``floor(scale * x)``."""
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * F.lit(float(scale))))
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    checked = F.when(fits, F.col("vector").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a component exceeds {LARGEST // scale}, too large for exact scores"))
    )
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("int").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), whole.alias("vector")
    )
    return usable.withColumn("vector", checked)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as integer rows of ``width`` components, shorter ones filled with zeros."""
    ends = np.asarray(vectors.offsets).astype(np.int64)
    lengths, values = np.diff(ends), vectors.flatten().to_numpy(zero_copy_only=False)
    result = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    result[row, np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], lengths)] = values
    return result


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of ``width`` dimensions."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _coded(width: int):
    turned = rotation(width)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], width) @ turned
            alignment = np.abs(rows).sum(1) / np.sqrt(width)
            residual = np.sqrt(np.maximum(np.square(rows).sum(1) - np.square(alignment), 0))
            bits = np.packbits(rows >= 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(alignment), pa.array(residual)],
                ["vec_id", "label", "is_anchor", "vector", "code", "alignment", "residual"],
            )

    return code


class Anchors:
    """Some anchors, rounded to bit planes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bits: int = ANCHOR_BITS):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        turned = vectors @ rotation(vectors.shape[1])
        self.square = np.square(turned).sum(1)
        self.low = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.low) / ((1 << bits) - 1), 1e-9)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.lost = np.linalg.norm(turned - (self.low[:, None] + self.step[:, None] * levels), axis=1)
        self.total = levels.sum(1, dtype=np.int64)
        self.planes = [np.packbits(levels >> bit & 1, axis=1).view(np.uint64) for bit in range(bits)]

    def intervals(self, some: slice, code: np.ndarray, alignment: np.ndarray, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that every row can have with each of some anchors."""
        weighted = np.zeros((len(self.ids[some]), len(code)), np.int32)
        for bit, plane in enumerate(self.planes):
            for word in range(code.shape[1]):
                weighted += np.bitwise_count(plane[some, word, None] & code[:, word]).astype(np.int32) << bit
        ones, width = np.bitwise_count(code).sum(1, dtype=np.int64), self.vectors.shape[1]
        low, step, lost, square = (x[some, None] for x in (self.low, self.step, self.lost, self.square))
        # The rounded anchor times the row's signs: twice the components with a set bit, less all of them.
        along = (2 * (low * ones + step * weighted) - width * low - step * self.total[some, None]) / np.sqrt(width)
        aside = np.sqrt(np.maximum(square - np.square(np.maximum(np.abs(along) - lost, 0)), 0))
        reach = alignment * lost + residual * aside + ROUNDING * (1 + np.sqrt(square) * (alignment + residual))
        return alignment * along - reach, alignment * along + reach


class Best:
    """The first entries of each list: higher scores first, then lesser ids."""

    def __init__(self, lists: int, count: int):
        self.count, self.entries = count, np.empty((0, 3), np.int64)
        # The last score of every full list: lower ones cannot enter it any more.
        self.least = np.full(lists, -np.inf)

    def add(self, of: np.ndarray, score: np.ndarray, other: np.ndarray) -> None:
        entries = np.concatenate([self.entries, np.stack([of, score, other], 1)])
        entries = entries[np.lexsort((entries[:, 2], -entries[:, 1], entries[:, 0]))]
        starts = np.searchsorted(entries[:, 0], entries[:, 0])
        rank = np.arange(len(entries)) - starts
        self.entries = entries[rank < self.count]
        last = entries[rank == self.count - 1]
        self.least[last[:, 0]] = last[:, 1]


def _tiles(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[tuple]:
    """Batches of rows against some anchors at a time, with the interval of every score."""
    for whole in batches:
        for start in range(0, len(whole), ROWS):
            batch = whole.slice(start, ROWS)
            rows, ids, labels = matrix(batch["vector"], anchors.vectors.shape[1]), np.asarray(batch["vec_id"]), np.asarray(batch["label"])
            code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint64).reshape(len(batch), -1)
            for tile in range(0, len(anchors.ids), TILE):
                some = slice(tile, tile + TILE)
                low, high = anchors.intervals(some, code, np.asarray(batch["alignment"]), np.asarray(batch["residual"]))
                yield some, rows, ids, anchors.labels[some, None] == labels, low, high


def _scores(anchors: np.ndarray, rows: np.ndarray, anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Exact integer products of pairs of anchors and rows."""
    step = max(1, (1 << 22) // anchors.shape[1])
    parts = [np.einsum("ij,ij->i", anchors[anchor[i : i + step]], rows[row[i : i + step]]) for i in range(0, len(anchor), step)]
    return np.concatenate([np.empty(0, np.int64), *parts])


def _listed(best: Best) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in best.entries.T], ["list", "score", "vec_id"])


def _positives(shared, count: int):
    """The ``count`` best rows of each anchor's label in a partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = Best(len(anchors.ids), count)
        for some, rows, ids, same, low, high in _tiles(batches, anchors):
            same &= anchors.ids[some, None] != ids
            least = best.least[some]
            if len(ids) >= count:
                # As many rows as are wanted are certain to reach this score.
                least = np.maximum(least, np.partition(np.where(same, low, -np.inf), -count, 1)[:, -count])
            anchor, row = np.nonzero(same & (high >= least[:, None]))
            anchor += some.start
            best.add(anchor, _scores(anchors.vectors, rows, anchor, row), ids[row])
        yield _listed(best)

    return search


def _negatives(shared, count: int, percent: int):
    """The ``count`` best rows of other labels in the score window of each anchor's positives, in a partition.

    A positive that is missing or has a negative score has an empty window.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, tops = shared.value
        best = Best(tops.size, count)
        floors = np.where(tops >= 0, percent * tops / 100, np.inf)
        for some, rows, ids, same, low, high in _tiles(batches, anchors):
            least = np.maximum(floors, best.least.reshape(tops.shape))[some].min(1)
            anchor, row = np.nonzero(~same & (high >= least[:, None]) & (low <= tops[some].max(1)[:, None]))
            anchor += some.start
            scores = _scores(anchors.vectors, rows, anchor, row)
            for place in range(tops.shape[1]):
                top = tops[anchor, place]
                inside = (top >= 0) & (percent * top <= 100 * scores) & (scores <= top)
                best.add(anchor[inside] * tops.shape[1] + place, scores[inside], ids[row[inside]])
        yield _listed(best)

    return search


def _united(lists: DataFrame, count: int) -> DataFrame:
    """The first ``count`` entries of each list over all partitions, with their rank."""
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has vec_id, embedding and label; ``is_anchor`` is a condition on
    them.  An anchor's positives are the ``positives`` rows of its label that
    score highest with it, its negatives for a positive the first ``negatives``
    rows of other labels that score from ``least_percent`` percent of the
    positive's score to all of it.  Equal scores are ordered by vec_id.  The
    score is the product of the vectors as integers, ``floor(scale * x)``.

    Rows take no part when vec_id, label, vector or a component is NULL, or a
    component not finite.  Vectors of different lengths are compared as if the
    shorter were filled with zeros.  A row repeated with its id is listed as often
    as it occurs, but is one anchor, and never a positive of itself.  Other
    columns are ignored; an empty table gives no rows.
    """
    spark = rows.sparkSession
    usable = whole_rows(rows, is_anchor, scale)
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-width // 64) * 64
    path, found = scratch_path(spark, "codes"), scratch_path(spark, "negatives")
    usable.mapInArrow(_coded(width), CODES).write.parquet(path)
    coded = spark.read.schema(CODES).parquet(path)

    anchors = coded.where("is_anchor").select("vec_id", "label", "vector").distinct()
    blocks = -(-anchors.count() // ANCHORS)
    for block in range(max(blocks, 1)):
        own = anchors.where(F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(max(blocks, 1))) == block).toArrow().combine_chunks()
        ids = np.asarray(own["vec_id"])
        vectors = matrix(own["vector"].combine_chunks(), width) if len(own) else np.empty((0, width), np.int64)
        sought = Anchors(ids, np.asarray(own["label"]), vectors)
        lists = coded.mapInArrow(_positives(spark.sparkContext.broadcast(sought), positives), LISTS)
        nearest = _united(lists, positives).toPandas()
        tops, names = np.full((len(ids), positives), -1), np.zeros((len(ids), positives), np.int64)
        place = (nearest["list"], nearest["rank"] - 1)
        tops[place], names[place] = nearest["score"], nearest["vec_id"]
        lists = coded.mapInArrow(_negatives(spark.sparkContext.broadcast((sought, tops)), negatives, least_percent), LISTS)
        pairs = pa.table({"_list": np.arange(tops.size), "anchor_id": np.repeat(ids, positives), "positive_id": names.ravel(), "positive_score": tops.ravel()})
        _united(lists, negatives).join(F.broadcast(spark.createDataFrame(pairs)), F.col("list") == F.col("_list")).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(found)
    return spark.read.parquet(found)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth stored embedding.

    Every seventh row counts as mislabelled and gets the next of the ten labels, so that close
    rows of another label exist.
    """
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
