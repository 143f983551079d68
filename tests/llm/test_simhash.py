"""SimHash groups against a comparison of every pair."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ingot.llm import simhash


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    label = np.arange(len(prints))
    while True:
        least = np.where(near, label[None, :], len(prints)).min(1)
        if (least == label).all():
            return label
        label = least


def scattered(rng, centres, rows, flips):
    found = centres[rng.integers(0, len(centres), rows)]
    for _ in range(flips):
        found = found ^ np.uint64(1) << rng.integers(0, 64, rows).astype(np.uint64)
    return found


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_buckets_match_a_comparison_of_all_pairs(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    buckets = [scattered(rng, centres, int(rng.integers(1, 200)), 3) for _ in range(12)]
    got = simhash.bucket_groups(np.concatenate(buckets), np.array([len(b) for b in buckets]), radius)
    start = 0
    for bucket in buckets:
        assert (got[start : start + len(bucket)] - start == plain_groups(bucket, radius)).all()
        start += len(bucket)


@pytest.mark.parametrize("rows", [10, 10**7, 10**10, 10**12])
def test_no_pair_within_the_radius_is_missed(rows):
    masks = simhash.agreeing_masks(rows, 4)
    rng = np.random.default_rng(1)
    for _ in range(500):
        apart = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not apart & m for m in masks)


@pytest.mark.parametrize("bucket_rows", [8, 4096])
def test_links_join_all_near_fingerprints(spark, bucket_rows):
    from ingot.operators.graph import connected_components

    rng = np.random.default_rng(5)
    prints = np.unique(scattered(rng, rng.integers(0, 2**63, 6, dtype=np.uint64), 400, 3))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = simhash.near_links(table, 4, bucket_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    own = [found.get(int(p), int(p)) for p in prints.view(np.int64)]
    want = plain_groups(prints, 4)
    assert len(set(own)) == len(set(want)) == len(set(zip(own, want.tolist())))


def test_documents_with_odd_rows(spark):
    text = "one two Three four five six seven eight nine ten"
    rows = [(5, text, "x"), (2, text.upper(), "x"), (9, None, "x"), (7, " \n", "x"), (3, "alone here", None), (5, text, "x"), (4, "ab " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id, r.fingerprint % 2**64) for r in simhash.near_duplicate_groups(docs).collect())
    group = {5: 2, 2: 2, 9: 7, 7: 7, 3: 3, 4: 4}
    assert got == sorted((i, group[i], plain_fingerprint(t)) for i, t, _ in rows)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 7]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text, other = "one two three four five six seven eight nine ten", "alone here"
    rows = [(1, text, "a"), (2, text, "b"), (2, other, "c"), (3, "twice", "d"), (3, "twice", "d"), (None, text, "e"), (None, "no id", "f"), (None, "no id", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in simhash.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=repr) == sorted([rows[0], rows[2], rows[3], rows[6]], key=repr)
