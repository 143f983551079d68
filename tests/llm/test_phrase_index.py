"""Phrases of test items in indexed documents, against a search by brute force."""

import hashlib
import random
import re

from ingot.llm import phrase_index


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_words_of_odd_texts():
    import pyarrow as pa

    texts = ["", None, "  ", "Ab-C d9é", "ÀB\x00中文,x", "\n"]
    found, counts = phrase_index.words_of(pa.array(["skipped", *texts]).slice(1))
    assert found.to_pylist() == [w for t in texts for w in words(t)]
    assert counts.tolist() == [len(words(t)) for t in texts]


def searched(spark, path, documents, items, monkeypatch=None):
    table = spark.createDataFrame(documents, "doc_id long, text string, term string, part int")
    phrase_index.write_index(table, path)
    tests = spark.createDataFrame(items, "item_id long, text string, kind string")
    return phrase_index.find_items(phrase_index.read_index(spark, path), tests)


def test_against_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrase_index, "ITEM_BYTES", 2_000)
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "dd", "É", "中", "9"]
    text = lambda n: " ".join(rng.choice(vocabulary).upper() for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 30])), "x") for i in range(40)] + [(40, "", "x"), (41, None, "x"), (42, "rare", "x"), (43, "nowhere", "x")]
    documents = []
    for i in range(150):
        parts = [text(rng.randint(0, 40)) for _ in range(3)]
        parts.insert(1, rng.choice(items)[1] or "")
        documents.append((i if i % 50 else None, ", ".join(parts), "x", 1))
    documents += [(200, None, "x", 1), (201, "", "x", 1), (202, items[4][1], "x", 1), (202, items[4][1], "x", 1), (203, "rare " * 2_000, "x", 1)]
    matches = searched(spark, f"{scratch}/i", documents, items).cache()

    want_exact, want_near = {}, set()
    for at, (doc_id, body, *_) in enumerate(documents):
        own, hit, held = words(body), set(), set()
        for item, passage, _ in items:
            sought = words(passage)
            for window in {tuple(sought[i : i + 10]) for i in range(max(1, len(sought) - 9)) if sought}:
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        held.add(str(item))
                if any(set(window) <= set(own[i : i + 15]) for i in range(len(own))):
                    want_near.add((doc_id, body, str(item)))
        if hit:
            want_exact.setdefault((doc_id, len(hit), tuple(sorted(held))), []).append(at)
    rows = phrase_index.contaminated_words(matches).join(matches.select("part", "row", "doc_id").distinct(), ["part", "row"]).collect()
    got = sorted((str(r.doc_id), r.n_hit, tuple(r.item_ids)) for r in rows)
    assert got == sorted((str(k[0]), *k[1:]) for k, at in want_exact.items() for _ in at)
    near = {(r.doc_id, r.item_id) for r in matches.where("kind = 'near'").select("doc_id", "item_id").collect()}
    assert near == {(d, i) for d, _, i in want_near}


def test_empty_tables(spark, scratch):
    assert searched(spark, f"{scratch}/a", [], [(1, "a", "x")]).count() == 0
    assert searched(spark, f"{scratch}/b", [(1, "a", "x", 1)], []).count() == 0


def test_query(spark, sf0001):
    found = phrase_index.benchmark_contamination(spark, sf0001)
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}
    owners = {}
    for item, sought in items.items():
        for i in range(max(1, len(sought) - 9)):
            owners.setdefault(tuple(sought[i : i + 10]), set()).add(str(item))
    assert min(map(len, owners)) == 10
    rows = found.collect()
    assert len(rows) == len(documents)
    for row in rows:
        own, hit, held = words(documents[row.doc_id]), set(), set()
        for i in range(len(own) - 9):
            if window := owners.get(tuple(own[i : i + 10])):
                held |= window
                hit.update(range(i, i + 10))
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(own), len(hit), len(held), digest, bool(hit))
        assert row.n_near_items >= row.n_items
