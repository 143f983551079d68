"""Clusters around centroids, against plain Lloyd rounds in Python integers."""

import hashlib

import numpy as np
import pytest

from ingot.llm import centroid_clusters as clusters


def plain_rounds(vectors, ids, k, rounds, seed):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), vectors[i]))
    centroids = [list(vectors[i]) for i in order[:k]]
    for done in range(rounds + 1):
        squares = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        nearest = [row.index(min(row)) for row in squares]
        if done == rounds:
            return nearest, [row[n] for row, n in zip(squares, nearest)], centroids
        for c in range(len(centroids)):
            own = [v for v, n in zip(vectors, nearest) if n == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]


@pytest.mark.parametrize("rounds, spread", [(1, 0.3), (10, 0.05), (10, 0.4), (13, 1.0)])
def test_against_plain_rounds(spark, rounds, spread):
    rng = np.random.default_rng(rounds)
    centres = rng.normal(size=(6, 4))
    vectors = (centres[rng.integers(0, 6, 400)] + spread * rng.normal(size=(400, 4))).astype(np.float32)
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist(), i, 0.5) for i, v in enumerate(vectors)]
    odd = [None, [1.0] * 3, [float("nan")] * 4, [float("inf")] * 4, [None] * 4, []]
    rows += [(1_000 + i, v, 0, 0.0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster long, slack double").repartition(5)
    found, centroids = clusters.cluster_vectors(table, clusters=5, rounds=rounds, dimensions=4)
    got = {r.vec_id: (r.cluster, r.distance) for r in found.collect()}
    whole = np.floor(vectors.astype(np.float64) * 1024).astype(int).tolist()
    nearest, squares, want = plain_rounds(whole, range(400), 5, rounds, clusters.SEED)
    assert centroids.tolist() == want
    assert got == dict(enumerate(zip(nearest, squares)))


def test_gain_bounds_every_point_of_the_sphere():
    rng = np.random.default_rng(3)
    full = 0
    for _ in range(300):
        centre, before = rng.normal(size=(2, 3)) * 5
        after, radius = before + rng.normal(size=3), rng.uniform(0, 4)
        directions = rng.normal(size=(500, 3))
        points = centre + radius * directions / np.linalg.norm(directions, axis=1, keepdims=True)
        gain = (np.linalg.norm(points - before, axis=1) - np.linalg.norm(points - after, axis=1)).max()
        bound = clusters.greatest_gain(centre, radius, before, after)
        assert gain <= bound + 1e-12
        full += bound >= np.linalg.norm(after - before) * 0.999
    assert full < 150


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (None, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found, centroids = clusters.cluster_vectors(table, dimensions=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (2, 0, 0)]
    assert len(centroids) == 3
    assert clusters.cluster_vectors(table.limit(0), dimensions=2)[0].count() == 0
    with pytest.raises(Exception, match="too large"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1e30, 1.0])], table.schema), dimensions=2)


def test_query(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    whole = [np.floor(np.array(r.embedding, np.float64) * 1024).astype(int).tolist() for r in rows]
    nearest, squares, centroids = plain_rounds(whole, [r.vec_id for r in rows], 8, 10, 3)
    got = {r.vec_id: r for r in clusters.embedding_clusters(spark, sf001).collect()}
    assert len(got) == len(rows)
    for row, cluster, square in zip(rows, nearest, squares):
        own = sum(s for s, n in zip(squares, nearest) if n == cluster)
        digest = hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
        assert tuple(got[row.vec_id]) == (row.vec_id, cluster, square, own, sum(squares), digest)
