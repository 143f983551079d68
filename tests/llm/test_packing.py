"""Packing and tokenizing, against direct encoding and a plain best-fit decreasing pass."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ingot.llm import packing
from ingot.llm.tokenize import WordEncoder, tokenizer_path

# Invented texts: odd white space, marks, repeated words, a word without end.
TEXTS = [
    None,
    "",
    "   \n\t ",
    "Don't stop, the ends' meeting's at 10:45!",
    "a b c\x1cd e  f",
    "café ́lone ÉTÉ İstanbul ΣΣ",
    "word " * 3000,
    "x" * 5000,
    "<|endoftext|> plain <|startoftext|>glued",
    "\U0001f600 emoji 中文 한국어",
    "word " * 3000,
]


def direct_ids(text):
    found = Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False)
    return found.ids


def test_words_encode_like_whole_texts():
    ids, counts = WordEncoder(tokenizer_path()).encode(pa.array([t or "" for t in TEXTS]))
    split = np.split(ids, np.cumsum(counts)[:-1])
    assert [s.tolist() for s in split] == [direct_ids(t) for t in TEXTS]


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms), sorted(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_plan_equals_one_by_one_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 40, 100])
    lengths = [rng.randint(1, capacity if rng.random() < 0.3 else capacity // 3) for _ in range(300)]
    counts = Counter(lengths)
    used, seen = defaultdict(list), 0
    runs = packing.plan(counts, capacity)
    for i, (length, first, each, sequence, offset) in enumerate(runs):
        last = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for n in range(last - first):
            used[sequence + n // each].append((offset + n % each * length, length))
            seen += 1
    assert seen == len(lengths)
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    rooms = sorted(capacity - sum(n for _, n in p) for p in used.values())
    assert (len(used), rooms) == plain_best_fit(lengths, capacity)


def test_pieces_keep_every_id(spark):
    rows = [(i, t, "noise", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "noise", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, piece int")
    packed = packing.pack_documents(docs, capacity=100).toPandas()
    for doc_id, text in enumerate(TEXTS):
        mine = packed[packed.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in mine.ids])
        assert ids.tolist() == [*direct_ids(text), packing.END_ID]
        assert mine.start.tolist() == [100 * p for p in range(len(mine))]
    assert (packed.doc_id == 3).sum() == 2 * packed[packed.doc_id == 3].piece.nunique()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()][:-1]
        assert own.length.sum() <= 100


def test_empty_table_packs_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0


def test_query_over_tables(spark, sf0001):
    rows = packing.packed_documents(spark, sf0001).toPandas()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").toPandas()
    for doc_id, text in docs.sample(20, random_state=1)[["doc_id", "text"]].itertuples(index=False):
        ids = np.array([*direct_ids(text), 0], "<u4")
        mine = rows[rows.doc_id == doc_id].sort_values("piece")
        want = [zlib.crc32(ids[i : i + 2048].tobytes()) for i in range(0, len(ids), 2048)]
        assert mine.ids_crc32.tolist() == want


def test_every_letter_before_closing_marks():
    import sys

    from ingot.llm.tokenize import CLOSING_MARKS, encoder

    words = encoder(tokenizer_path())
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalnum()]
    composed = [c for c in letters if not words.ends_a_word(c)]
    assert {"\u0130", "\u0958"} <= set(composed)
    texts = [f"a{c}." for c in letters] + [f"a{c}{mark}" for c in composed for mark in CLOSING_MARKS]
    ids, counts = words.encode(pa.array(texts, pa.large_string()))
    direct = words.whole.encode_batch_fast(texts, add_special_tokens=False)
    assert counts.tolist() == [len(d.ids) for d in direct]
    assert ids.tolist() == [i for d in direct for i in d.ids]
