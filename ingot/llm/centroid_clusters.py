"""Clusters of vectors around centroids (Lloyd's algorithm), exact in integers.

Most vectors stay with their centroid from one round to the next.  Which ones
must do so follows from a few numbers:

* When bounds are taken, every vector stores its centroid and its ``slack``, by
  how much the next centroid is further away than its own.  The vectors of a
  centroid lie in a sphere around it.
* When centroid ``a`` has moved to ``b``, a vector ``x`` can have come closer by
  the whole drift ``|a - b|`` only if it lies right ahead of the move.  In the
  plane of ``a``, ``b`` and the sphere's centre, seen from the middle of the
  move, the sphere keeps some angle to the direction of the move; the distance
  changes by no more than the drift times the cosine of that angle.
* A vector whose slack exceeds what its own centroid can have withdrawn plus
  what any other can have approached keeps its centroid unseen.  All others
  are scanned: compared with every centroid in integers.

Stored rows are sorted by centroid and slack, so a round reads little more than
the row groups with vectors to scan, and only those that changed centroid touch
the sums.  Bounds always compare with the centroids at which they were taken
and are taken anew in rounds 1, 2, 4, 8 and so on, as centroids settle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.session import scratch_path
from ingot.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
SEED = 3
DIMENSIONS = 64
SCALE = 1024
# Larger components could overflow the 64 bits of a squared distance.
LARGEST = 1 << 26
# Covers the rounding of distances and angles, relative to the distances at hand.
ROUNDING = 1e-9

MEMBERS = "vec_id bigint, vector array<int>, cluster int, slack double, distance bigint"
ASSIGNED = "vec_id bigint, cluster int, distance bigint"
CHANGES = "cluster int, n bigint, reach double, sums array<bigint>"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` of the rows with ``dimensions`` finite components, each as ``floor(scale * x)``."""
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * F.lit(float(scale))))
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    checked = F.when(fits, F.col("vector").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a component exceeds {LARGEST // scale}, too large for exact distances"))
    )
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", whole.alias("vector")).withColumn("vector", checked)


def first_centroids(members: DataFrame, clusters: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors whose ids, hashed with the seed, come first; rows without an id only if there are no others."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = members.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], np.int64).reshape(-1, dimensions)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, a column per centroid."""
    return np.stack([np.square(vectors - c).sum(1) for c in centroids], 1)


def _assigned(centroids: np.ndarray):
    """Vectors with their nearest centroid, squared distance and slack."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = squared_distances(_matrix(batch["vector"]), centroids)
            nearest = squares.argmin(1)
            own = squares[np.arange(len(squares)), nearest]
            squares[np.arange(len(squares)), nearest] = np.iinfo(np.int64).max
            slack = np.sqrt(squares.min(1).astype(np.float64)) - np.sqrt(own.astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(nearest, pa.int32()), pa.array(slack), pa.array(own)],
                ["vec_id", "vector", "cluster", "slack", "distance"],
            )

    return assign


def _settled(centroids: np.ndarray, limits: np.ndarray):
    """Vectors with their nearest centroid and squared distance; only those within ``limits`` are scanned."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = _matrix(batch["vector"]), np.array(batch["cluster"])
            scanned = np.asarray(batch["slack"]) <= limits[cluster]
            cluster[scanned] = squared_distances(vectors[scanned], centroids).argmin(1)
            distance = np.square(vectors - centroids[cluster]).sum(1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return settle


def _changes(centroids: np.ndarray | None):
    """What the vectors of each batch add to the sums of centroids: all of it, or the difference to the stored ones."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, stored = _matrix(batch["vector"]), np.asarray(batch["cluster"])
            moves = [(1, stored, vectors, np.asarray(batch["distance"]))]
            if centroids is not None:
                now = squared_distances(vectors, centroids).argmin(1)
                moved = now != stored
                moves = [(sign, to[moved], vectors[moved], np.zeros(moved.sum())) for sign, to in ((-1, stored), (1, now))]
            rows = [
                (c, sign * int((to == c).sum()), float(np.sqrt(squares[to == c].max())), (sign * own[to == c].sum(0)).tolist())
                for sign, to, own, squares in moves
                for c in np.unique(to).tolist()
            ]
            kinds = [pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["cluster", "n", "reach", "sums"]
            )

    return add_up


def _totals(members: DataFrame, centroids: np.ndarray | None, clusters: int, dimensions: int) -> tuple[np.ndarray, ...]:
    """Count, greatest distance and sums per centroid, added up by Spark to one row for each."""
    changes = members.select("vector", "cluster", "distance").mapInArrow(_changes(centroids), CHANGES)
    sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dimensions)]
    count, reach, total = np.zeros(clusters, np.int64), np.zeros(clusters), np.zeros((clusters, dimensions), np.int64)
    for row in changes.groupBy("cluster").agg(F.sum("n"), F.max("reach"), *sums).collect():
        count[row[0]], reach[row[0]], total[row[0]] = row[1], row[2], row[3:]
    return count, reach, total


def greatest_gain(centre: np.ndarray, radius: float, before: np.ndarray, after: np.ndarray) -> float:
    """How much closer ``after`` can be than ``before`` to any point of the sphere, at most; never negative."""
    move = (after - before).astype(np.float64)
    drift = float(np.linalg.norm(move))
    away = centre - (before + after) / 2
    distance = float(np.linalg.norm(away))
    if drift == 0 or distance <= radius:
        return drift
    angle = np.arccos(np.clip(away @ move / (distance * drift), -1, 1)) - np.arcsin(radius / distance)
    return drift * max(0.0, float(np.cos(max(angle, 0.0))))


def loosened(taken: np.ndarray, now: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Per centroid, the slack up to which one of its vectors may have another nearest centroid now."""
    limits = np.zeros(len(taken))
    for own in range(len(taken)):
        withdrawn = greatest_gain(taken[own], reach[own], now[own], taken[own])
        others = [greatest_gain(taken[own], reach[own], taken[c], now[c]) for c in range(len(taken)) if c != own]
        size = reach[own] + np.abs(taken).max() + np.abs(now).max() + 1
        limits[own] = withdrawn + max(others, default=0.0) + ROUNDING * size * taken.shape[1]
    return limits


def ambiguous(limits: np.ndarray) -> Column:
    """Rows to scan, as ranges of the stored columns that a Parquet scan can skip by."""
    return reduce(or_, [(F.col("cluster") == c) & (F.col("slack") <= float(limit)) for c, limit in enumerate(limits)])


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` per vector of ``vectors`` (vec_id, embedding), and the centroids.

    Components become integers, ``floor(scale * x)``.  Each round gives every
    vector its nearest centroid, the one of smaller number if several are as
    near, and moves each centroid to the floor of its vectors' mean; one
    without vectors stays.  ``distance`` is squared.

    Vectors that are NULL, of another length, or hold NULL or non-finite
    components are left out.  Repeated rows each count.  With fewer vectors
    than ``clusters`` there are as many centroids as vectors, and none for an
    empty table.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    members = whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(members, clusters, seed, dimensions)
    if not len(centroids):
        return members.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids

    for done in range(rounds):
        if done & (done + 1) == 0:
            path = scratch_path(spark, "clusters")
            assigned = members.select("vec_id", "vector").mapInArrow(_assigned(centroids), MEMBERS)
            assigned.sortWithinPartitions("cluster", "slack").write.parquet(path)
            members, taken = spark.read.schema(MEMBERS).parquet(path), centroids
            count, reach, total = _totals(members, None, len(centroids), dimensions)
            more = moved = 0
        else:
            scanned = members.where(ambiguous(loosened(taken, centroids, reach)))
            more, _, moved = _totals(scanned, centroids, len(centroids), dimensions)
        held = count + more > 0
        centroids = centroids.copy()
        centroids[held] = (total + moved)[held] // (count + more)[held, None]
    return members.drop("distance").mapInArrow(_settled(centroids, loosened(taken, centroids, reach)), ASSIGNED), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, squared distance and centroid digest of every stored embedding, with the inertia of its cluster and of all."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    path = scratch_path(spark, "clustered")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    texts = [(c, inertia.get(c, 0), ",".join(map(str, centroid.tolist()))) for c, centroid in enumerate(centroids)]
    summary = spark.createDataFrame(texts, "_cluster int, cluster_inertia bigint, _centroid string")
    return found.join(F.broadcast(summary), F.col("cluster") == F.col("_cluster")).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.sha2("_centroid", 256).alias("centroid_sha256"),
    )
