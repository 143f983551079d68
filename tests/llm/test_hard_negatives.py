"""Hard negatives, against a search by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingot.llm import hard_negatives


def brute_force(rows, anchors, scale=256):
    """``rows`` maps ids to a label and a vector."""
    whole = {i: np.floor(np.array(v, np.float64) * scale).astype(int) for i, (_, v) in rows.items()}
    found = set()
    for anchor in anchors:
        scores = sorted((-int((whole[anchor] * whole[i]).sum()), i) for i in rows if i != anchor)
        positives = [(-s, i) for s, i in scores if rows[i][0] == rows[anchor][0]][:5]
        for top, positive in positives:
            fits = [(-s, i) for s, i in scores if rows[i][0] != rows[anchor][0] and 80 * top <= -100 * s <= 100 * top]
            found |= {(anchor, positive, rank, i, top, s) for rank, (s, i) in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("width, block", [(5, 20_000), (64, 7), (100, 20_000)])
def test_against_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(12, width))
    vectors = centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, width)) * rng.choice([0, 0.2, 0.6], (600, 1))
    vectors[5] = 0
    rows = {i: (int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)}
    rows[3] = (9, rows[3][1])
    odd = [(700, None, 1, 0), (710, [float("nan")] * width, 1, 0), (720, [None] * width, 1, 0), (730, rows[0][1], None, 0), (None, rows[0][1], 1, 0)]
    table = spark.createDataFrame([(i, v, label, 1) for i, (label, v) in rows.items()] + odd, "vec_id long, embedding array<double>, label int, list int")
    got = hard_negatives.mine(table.repartition(4), F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, range(0, 600, 10))
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-300, 300, (500, 64)), rng.integers(-300, 300, (20, 64))
    rows[:20] = anchors
    turned = rows @ hard_negatives.rotation(64)
    alignment = np.abs(turned).sum(1) / 8
    residual = np.sqrt(np.square(turned).sum(1) - alignment**2)
    code = np.packbits(turned >= 0, axis=1).view(np.uint64)
    low, high = hard_negatives.Anchors(np.arange(20), np.zeros(20), anchors).intervals(slice(0, 20), code, alignment, residual)
    scores = anchors @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    # Far tighter than the product of the lengths for vectors that are alike.
    assert (high - low)[np.arange(20), np.arange(20)].max() < 1.1 * np.square(anchors).sum(1).max()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert hard_negatives.mine(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    copies = [(1, [1.0, 0.0], 0)] * 2 + [(2, [1.0], 0), (3, [0.9, 0.0], 1), (3, [0.9, 0.0], 1)]
    got = hard_negatives.mine(spark.createDataFrame(copies, schema), F.col("vec_id") == 1).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 1, 3, 65536, 58880), (1, 2, 2, 3, 65536, 58880)]


def test_query(spark, sf001):
    rows = {r.vec_id: (r.label, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    rows = {i: ((label + 1) % 10 if i % 7 == 0 else label, v) for i, (label, v) in rows.items()}
    got = {tuple(r) for r in hard_negatives.embedding_hard_negatives(spark, sf001).collect()}
    assert got == brute_force(rows, [i for i in rows if i % 100 == 0]) != set()
