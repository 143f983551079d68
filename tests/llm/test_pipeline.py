"""The corpus pipeline stage by stage, on odd rows and clashing columns made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "ta", "ne"], "bb": ["str", "end", "ich", "un", "ab"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 3)))
    rows = [(i, " ".join(word(lang) for _ in range(80)), lang, "s", 1) for i in range(120) for lang in ["aa" if i % 2 else "bb"]]
    rows += [(200, rows[0][1], "bb", "s", 1), (None, rows[1][1], "aa", "s", 1), (None, rows[1][1], "aa", "s", 1)]
    rows += [(300, None, "aa", "s", None), (301, "", None, None, 0), (302, "too short", "aa", "s", 9)]
    rows += [(303, rows[5][1] + " write to jo.doe@mail.example.com", "aa", "s", 1)]
    rows += [(304, " ".join(word("aa") for _ in range(60_000)), "aa", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def stage(spark, folder, name, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    return dict(pipeline.STAGES)[name](spark, docs, folder)


def test_each_stage(spark, folder):
    ids = lambda rows: sorted((r.doc_id is None, r.doc_id or 0) for r in rows.select("doc_id").collect())
    every = ids(spark.read.parquet(f"{folder}/documents.parquet"))
    good = ids(stage(spark, folder, "quality rules"))
    assert not {(False, i) for i in (300, 301, 302)} & set(good) and len(good) >= 0.9 * 120
    assert {(False, 300), (False, 301)} <= set(every) - set(ids(stage(spark, folder, "language ID")))
    distinct = ids(stage(spark, folder, "SimHash near-dedup"))
    assert (False, 200) not in distinct and (True, 0) not in distinct
    assert {(False, i) for i in range(120)} <= set(distinct)
    clean = {r.doc_id: r for r in stage(spark, folder, "PII").collect()}
    assert clean[303].text.endswith("write to [email]") and clean[303].n_chars == len(clean[303].text)
    assert clean[300].text is None and len(clean) == len(set(every))


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_clashing_columns_and_empty_tables(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 40")
    clash = docs.withColumns({c: F.lit(7) for c in ("_quality", "_language", "_row", "fingerprint", "ids", "_group")})
    found = stage(spark, folder, name, clash)
    assert found.count() > 0
    if name != "best-fit packing":
        assert found.columns == clash.columns
        assert found.select("_quality", "_language", "_row", "fingerprint", "ids", "_group").distinct().collect() == [(7,) * 6]
    assert stage(spark, folder, name, clash.limit(0)).count() == 0


def test_run(spark, folder):
    pieces = pipeline.run(spark, folder).toPandas()
    assert 110 <= pieces.doc_id.nunique() <= 121
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
