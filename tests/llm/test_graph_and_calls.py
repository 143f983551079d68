"""Embedding near-duplicates, shards, token files, pieces and tool calls, on rows made up for the tests."""

import json
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingot.llm import embedding_dedup, sharding, token_files, tool_calls, unigram
from ingot.llm.tokenize import tokenizer_path


@pytest.mark.parametrize("shard_rows", [150, 1_500])
def test_vectors_against_brute_force(spark, shard_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = centres[rng.integers(0, 60, 500)] + rng.normal(size=(500, 16)) * rng.choice([0, 0.1], (500, 1))
    vectors[:120] = centres[0] + rng.normal(size=(120, 16)) * 0.05
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16]
    rows += [(500 + i, v, 0, "x") for i, v in enumerate(odd)] + [(600, rows[0][1], None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, shard_rows=shard_rows).collect()}
    assert len(got) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(500)[:, None] % 2 == np.arange(500) % 2)
    want = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(500)])
    assert (found == want).all()
    assert all(got[i].n_links == 0 and got[i].kept for i in [500, 501, 502, 503, 504, 600])
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_no_link_is_lost_between_shards(spark):
    rng = np.random.default_rng(4)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    first = unit(rng.normal(size=(1_000, 64)))
    vectors = np.concatenate([first, unit(first + 0.19 * unit(rng.normal(size=first.shape)))])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.component_id for r in embedding_dedup.near_duplicate_vectors(table, shard_rows=100).collect()}
    near = (first * vectors[1_000:]).sum(1) >= 0.98
    assert near.sum() > 900
    assert [i for i in np.flatnonzero(near) if got[1_000 + i] != i] == []


@pytest.mark.parametrize("total", [1, 2, 3, 7, 100, 1_000, 1_021])
def test_shuffle_is_a_permutation(spark, total):
    places = [r[0] for r in spark.range(total).select(sharding.shuffled(spark, F.col("id"), total)).collect()]
    assert sorted(places) == list(range(total))
    assert total < 100 or places != sorted(places)


def test_shards_are_even_and_reproducible(spark):
    rows = [(i if i % 7 else None, i % 3) for i in range(500)] + [(5, 5)] * 3
    table = spark.createDataFrame(rows, "doc_id long, slotted long")
    found = sharding.sharded(table, ["doc_id", "slotted"], shards=9).collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(9)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    again = sharding.sharded(table.repartition(5), ["doc_id", "slotted"], shards=9).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    assert sharding.sharded(table.limit(0), ["doc_id"]).count() == 0
    clash = table.withColumns({c: F.lit(c) for c in ("shard", "_group", "_row_number", "_n")})
    named = sharding.sharded(clash, ["doc_id", "slotted"], shards=9)
    assert named.columns == ["doc_id", "slotted", "_group", "_row_number", "_n", "shard", "slot"]
    assert {(r._group, r._row_number, r._n) for r in named.collect()} == {("_group", "_row_number", "_n")}


def test_token_files_round_trip(spark, scratch):
    from tests.llm.test_packing import TEXTS, direct_ids

    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS)]
    random.Random(1).shuffle(rows)
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids string"), f"{scratch}/t", tokenizer_path())
    found = sorted(token_files.read_tokens(spark, f"{scratch}/t").collect())
    start = 0
    for row, text in zip(found, TEXTS):
        assert row.ids == [*direct_ids(text), token_files.END_ID] and row.start == start and row.n_tokens == len(row.ids)
        start += row.n_tokens
    one = token_files.read_tokens(spark, f"{scratch}/t").where("doc_id = 9").select("ids", token_files.ids_checksum("ids").alias("crc")).first()
    assert one.crc == zlib.crc32(np.array(one.ids, "<u4").tobytes())


def test_pieces_match_the_library(tmp_path):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    # The library's own unigram search over the same pieces; it sums in 32 bits, so huge penalties are cut.
    proto = ModelProto()
    with open(unigram.model_path(), "rb") as source:
        proto.ParseFromString(source.read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = max(piece.score, -50_000)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    library, ours = SentencePieceProcessor(model_file=str(path)), unigram.UnigramModel.load(str(path))
    rng = random.Random(6)
    parts = ["the", "ing", " ", "  ", "Ab", "é", "中", "\U0001f600", "\n", "\t", "!!", "tion", "z"]
    texts = ["", " ", "\n", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(500)), "a" * 3000]
    for text, ids in zip(texts, ours.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text
        assert ours.decode(ids) == text


def test_tool_calls(spark):
    schemas = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"], "additionalProperties": False}}
    calls = [
        (1, "a", "add", '{"x": 1}', []),
        (1, "b", "add", '{"x":2}', ["a", "gone"]),
        (1, "c", "add", '{"y":2}', ["b", "a"]),
        (1, "d", "add", "{", None),
        (1, "e", "add", '{"x":true}', ["f"]),
        (1, "f", "add", '{"x":3}', ["e"]),
        (2, "a", "other", None, []),
        (2, "g", "add", '{"x": 1}', []),
        (1, "a", "add", '{"x": 1}', []),
        (None, "a", "add", "{}", []),
    ]
    results = [(1, "a", "é"), (1, "a", "z"), (1, "b", "2"), (1, "c", "3"), (1, "f", "4"), (2, "g", None)]
    linked = tool_calls.linked_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        schemas,
    )
    got = {(r.conv_id, r.call_id): (r.layer, r.n_results, r.problem) for r in linked.collect()}
    assert got == {
        (1, "a"): (0, 2, None),
        (1, "b"): (1, 1, None),
        (1, "c"): (2, 1, "arguments.x: missing"),
        (1, "d"): (0, 0, "arguments: not JSON"),
        (1, "e"): (None, 0, "waits for itself"),
        (1, "f"): (None, 1, "waits for itself"),
        (2, "a"): (0, 0, "unknown tool"),
        (2, "g"): (0, 0, "no result"),
    }
    message = linked.where("conv_id = 1 AND call_id = 'a'").first().message
    assert message == '{"arguments":{"x":1},"id":"a","name":"add","result":["z","é"]}' and json.loads(message)


def test_calls_that_share_an_id_all_stay(spark):
    # A made-up chat that names the first call of every turn alike.
    calls = [
        (1, "call_0", "add", '{"x": 1}', []),
        (1, "call_0", "add", '{"x": 1}', []),
        (1, "call_0", "add", '{"x": 2}', ["call_1"]),
        (1, "call_0", "sub", '{"x": 1}', None),
        (1, "call_1", "add", '{"x": 3}', []),
        (1, "call_2", "add", '{"x": 4}', ["call_0"]),
        (2, "call_0", "add", '{"x": 1}', []),
    ]
    results = [(1, "call_0", "2"), (1, "call_0", "1"), (1, "call_0", "2"), (1, "call_1", "3"), (1, "call_2", "4"), (2, "call_0", "1")]
    linked = tool_calls.linked_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        {"add": {"type": "object"}},
    )
    got = []
    for r in linked.collect():
        message = json.loads(r.message)
        got.append((r.conv_id, r.call_id, message["name"], message["arguments"]["x"], r.layer, r.n_results, r.problem, message["result"]))
    assert sorted(got) == [
        (1, "call_0", "add", 1, 0, 3, "repeated id", ["1", "2"]),
        (1, "call_0", "add", 2, 1, 3, "repeated id", ["1", "2"]),
        (1, "call_0", "sub", 1, 0, 3, "repeated id; unknown tool", ["1", "2"]),
        (1, "call_1", "add", 3, 0, 1, None, "3"),
        (1, "call_2", "add", 4, 2, 1, None, "4"),
        (2, "call_0", "add", 1, 0, 1, None, "1"),
    ]


def test_layers_by_conversation_and_by_joins(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        size = rng.randint(1, 12)
        for call in range(size):
            # Mostly earlier calls; some circles, unknown ids and ids that several calls share.
            after = [f"c{rng.randrange(max(call, 1) if rng.random() < 0.9 else size + 2)}" for _ in range(rng.randint(0, 3))]
            rows.append((len(rows), conv, f"c{call if rng.random() < 0.9 else 0}", after if after or call % 2 else None))
    # A chain that would need a thousand rounds of joins.
    chain = [(10_000 + i, 99, f"c{i}", [f"c{i - 1}"]) for i in range(1_000)]
    schema = "_row long, _conv long, _call string, _after array<string>"
    calls = spark.createDataFrame(rows, schema).checkpoint()
    by_joins = {tuple(r) for r in tool_calls.joined_layers(calls).collect()}
    assert {tuple(r) for r in tool_calls.layers(calls).collect()} == by_joins and len(by_joins) > 100
    assert {r.layer for r in tool_calls.layers(spark.createDataFrame(chain, schema)).collect()} == set(range(1_000))


def test_long_conversations_are_ordered_by_joins(spark, monkeypatch):
    monkeypatch.setattr(tool_calls, "ORDINARY_CALLS", 2)
    rows = [(1, 1, "a", None), (2, 1, "b", ["a"]), (3, 1, "c", ["b"]), (4, 2, "a", ["a"]), (5, 2, "b", None)]
    calls = spark.createDataFrame(rows, "_row long, _conv long, _call string, _after array<string>")
    assert {tuple(r) for r in tool_calls.layers(calls).collect()} == {(1, 0), (2, 1), (3, 2), (5, 0)}
    assert tool_calls.layers(calls.limit(0)).count() == 0


def test_token_files_of_odd_tables(spark, scratch):
    table = spark.createDataFrame([(None, "a"), (7, None), (7, ""), (7, "b"), (None, "a")], "doc_id long, text string")
    token_files.write_tokens(table, f"{scratch}/odd", tokenizer_path())
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in token_files.read_tokens(spark, f"{scratch}/odd").collect())
    assert found == [(0, None, 2), (2, None, 2), (4, 7, 1), (5, 7, 1), (6, 7, 2)]
    token_files.write_tokens(table.limit(0), f"{scratch}/none", tokenizer_path())
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_texts_are_encoded_and_restored_by_one_worker(spark, scratch):
    texts = [None, "", "Two  blanks and wörds", "an unknown \U0001f9ea"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = unigram.document_pieces(spark, scratch)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    model = unigram.model(unigram.model_path())
    assert [r.n_pieces for r in found.orderBy("doc_id").collect()] == [len(model.encode(t or "")) // 4 for t in texts]
    assert all(r.restored for r in found.collect())
