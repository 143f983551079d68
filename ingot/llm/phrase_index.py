"""A positional index of a text corpus, searched for the phrases of test items.

Training texts that hold passages of a benchmark make its results worthless.
The corpus is indexed once and can then be searched for any number of test
sets:

1. Texts are cut into blocks of whole documents.  Each block stores, per word,
   the ascending places where it occurs, so a block is an index of its own and
   a common word's list is spread over all blocks.
2. Only the lists of words that the test items hold are read, and each block
   is searched by itself.
3. A phrase starts from the list of its rarest word in the block.  Every other
   word's list, from rare to common, is shifted by the word's offset and
   intersected with what is left.  Near matches, all words of a phrase within a
   short span in any order, are narrowed down in the same way.

Words are runs of digits, letters and all characters beyond ASCII; A-Z counts
as a-z.  A phrase is a window of ``WINDOW`` words of an item, or the whole item
when it has fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.batches import filled, ragged_take, slices
from ingot.session import scratch_path
from ingot.sources.tables import read_table

WINDOW = 10
# Consecutive words that must hold all words of a window for a near match.
SPAN = 15
# Test items are searched for in groups of about this many bytes of text.
ITEM_BYTES = 8 << 20
# Places that are narrowed down at a time.
CANDIDATES = 1 << 20

INDEX = "part bigint, kind string, term string, doc_id bigint, places array<int>"
MATCHES = "part bigint, row int, doc_id bigint, item_id string, kind string, first int, length int"

_WORD_BYTES = np.full(256, ord(" "), np.uint8)
for _code in [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]:
    _WORD_BYTES[_code] = _code
_WORD_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one text after another, and how many each text has."""
    texts = filled(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = _WORD_BYTES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.empty(0, np.uint8)
    lower = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(letters))
    split = pc.ascii_split_whitespace(lower)
    pieces, ends = split.flatten(), np.asarray(split.offsets)
    full = pc.binary_length(pieces).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(full)])[ends - ends[0]]
    return pieces.filter(pa.array(full)), np.diff(before)


def _ints(places: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(places, pa.int32()))


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents: a row per document with its number, start and end, and a row per word."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId() << 32
    names = ["part", "kind", "term", "doc_id", "places"]
    for batch in batches:
        done = 0
        for texts in slices(filled(batch.column("text"))):
            words, counts = words_of(texts)
            ends = np.cumsum(counts)
            rows = np.stack([np.arange(len(texts)), ends - counts, ends], 1).ravel()
            ids = batch.column("doc_id").slice(done, len(texts))
            done += len(texts)
            same = lambda value, kind, n: pa.repeat(pa.scalar(value, kind), n)
            yield pa.RecordBatch.from_arrays(
                [same(part, pa.int64(), len(ids)), same("documents", pa.string(), len(ids)), same(None, pa.string(), len(ids)), ids, _ints(rows, 3 * np.arange(1, len(ids) + 1))],
                names,
            )
            coded = words.dictionary_encode()
            codes, terms = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.cast(pa.string())
            places = np.argsort(codes, kind="stable")
            ends = np.cumsum(np.bincount(codes, minlength=len(terms)))
            yield pa.RecordBatch.from_arrays(
                [same(part, pa.int64(), len(terms)), same("postings", pa.string(), len(terms)), terms, same(None, pa.int64(), len(terms)), _ints(places, ends)],
                names,
            )
            part += 1


def write_index(documents: DataFrame, path: str) -> None:
    """The positional index of ``documents`` (doc_id, text) at the new folder ``path``.

    NULL texts count as empty.  Ids may be NULL or repeat: every row is a
    document of its own.  Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(_indexed, INDEX).write.partitionBy("kind").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


class Phrases:
    """The windows of some test items, as codes of their distinct words."""

    def __init__(self, item_ids: list, texts: list, window: int = WINDOW):
        words, counts = words_of(pa.array(texts, pa.large_string()))
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).tolist()
        self.terms, self.items = coded.dictionary.to_pylist(), item_ids
        exact: dict[tuple, dict] = {}
        start = 0
        for item, count in enumerate(counts.tolist()):  # items are known by their number from here on
            own = codes[start : start + count]
            start += count
            for i in range(max(1, count - window + 1) if count else 0):
                exact.setdefault(tuple(own[i : i + window]), {})[item] = None
        self.exact = self._by_length(exact)
        near: dict[tuple, dict] = {}
        for words_in, owners in exact.items():
            near.setdefault(tuple(sorted(set(words_in))), {}).update(owners)
        self.near = self._by_length(near)

    @staticmethod
    def _by_length(found: dict[tuple, dict]) -> list[tuple]:
        """Windows of each length as a matrix, with the items that hold each and where its items end."""
        groups: dict[int, list] = {}
        for window in found:
            groups.setdefault(len(window), []).append(window)
        return [
            (np.array(group), np.concatenate([list(found[w]) for w in group]), np.cumsum([len(found[w]) for w in group]))
            for group in groups.values()
        ]


class Block:
    """The places of the sought words in one block of documents."""

    def __init__(self, phrases: Phrases, terms: list[str], places: pa.Array, documents: np.ndarray):
        code_of = {term: code for code, term in enumerate(phrases.terms)}
        codes = np.array([code_of[t] for t in terms], np.int64)
        lengths = pc.list_value_length(places).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        order = np.argsort(codes)
        self.counts = np.zeros(len(code_of), np.int64)
        self.counts[codes] = lengths
        self.starts = np.cumsum(self.counts) - self.counts
        flat = places.flatten().to_numpy(zero_copy_only=False)[ragged_take((ends - lengths)[order], lengths[order])]
        self.places = flat.astype(np.int64)
        # Lists lie in the order of their words, so word and place together ascend.
        self.keys = (np.repeat(np.arange(len(code_of)), self.counts) << 32) + self.places
        self.documents = documents[np.argsort(documents[:, 2], kind="stable")]

    def next_place(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Each word's first place at or after the given one; far away if there is none."""
        at = np.searchsorted(self.keys, (codes << 32) + np.maximum(places, 0))
        key = self.keys[np.minimum(at, len(self.keys) - 1)]
        return np.where((at < len(self.keys)) & (key >> 32 == codes), key & 0xFFFFFFFF, 1 << 40)

    def holder(self, places: np.ndarray) -> np.ndarray:
        """The index of the document that holds each place."""
        return np.searchsorted(self.documents[:, 2], places, side="right")

    def candidates(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows whose words all occur, from rare to common words, with every place of the rarest."""
        counts = self.counts[windows]
        usable = np.flatnonzero(counts.min(1) > 0)
        order = np.argsort(counts[usable], 1, kind="stable")
        rarest = windows[usable, order[:, 0]]
        total = np.cumsum(self.counts[rarest])
        low = 0
        while low < len(usable):
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + CANDIDATES, side="right")))
            own, many = rarest[low:high], self.counts[rarest[low:high]]
            yield np.repeat(usable[low:high], many), np.repeat(order[low:high], many, 0), self.places[ragged_take(self.starts[own], many)]
            low = high

    def exact(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of the windows: which window, which document, and the place of its first word."""
        found = []
        for window, order, place in self.candidates(windows):
            start = place - order[:, 0]
            for rank in range(1, windows.shape[1]):
                offset = order[:, rank]
                wanted = start + offset
                kept = self.next_place(windows[window, offset], wanted) == wanted
                window, order, start = window[kept], order[kept], start[kept]
            holder = self.holder(np.maximum(start, 0))
            inside = (start >= self.documents[holder, 1]) & (start + windows.shape[1] <= self.documents[holder, 2])
            found.append((window[inside], holder[inside], start[inside]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3

    def near(self, windows: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans that hold all words of a window: which window, which document, and the first place."""
        found = []
        for window, order, place in self.candidates(windows):
            for rank in range(1, windows.shape[1]):
                kept = self.next_place(windows[window, order[:, rank]], place - span + 1) < place + span
                window, order, place = window[kept], order[kept], place[kept]
            holder = self.holder(place)
            for back in range(span):
                start = place - back
                end = np.minimum(start + span, self.documents[holder, 2])
                whole = start >= self.documents[holder, 1]
                for rank in range(1, windows.shape[1]):
                    whole &= self.next_place(windows[window, order[:, rank]], start) < end
                found.append((window[whole], holder[whole], start[whole]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _runs(block: Block, found: tuple, items: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Occurrences as ``(document, item, first place, words)``, overlapping ones of an item united."""
    window, holder, start = found
    many = np.diff(ends, prepend=0)[window]
    item = items[ragged_take(ends[window] - many, many)]
    rows = np.stack([np.repeat(holder, many), item, np.repeat(start, many)], 1)
    rows = np.unique(rows, axis=0)
    if not len(rows):
        return np.empty((0, 4), np.int64)
    step = np.diff(rows, axis=0)
    opens = np.concatenate([[True], (step[:, :2] != 0).any(1) | (step[:, 2] > length)])
    first = np.flatnonzero(opens)
    last = np.concatenate([first[1:], [len(rows)]]) - 1
    return np.column_stack([rows[first], np.minimum(rows[last, 2] + length, block.documents[rows[first, 0], 2]) - rows[first, 2]])


def _searcher(phrases: Phrases, span: int):
    def search(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        is_document = pc.is_null(part["term"])
        held, postings = part.filter(is_document), part.filter(pc.invert(is_document))
        documents = held["places"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 3).astype(np.int64)
        columns = {name: [] for name in ("row", "id", "item", "kind", "first", "length")}
        if len(postings) and len(documents):
            block = Block(phrases, postings["term"].to_pylist(), postings["places"].combine_chunks(), documents)
            ids = held["doc_id"].take(pa.array(np.argsort(documents[:, 2], kind="stable"))).combine_chunks()
            for kind, groups in (("phrase", phrases.exact), ("near", phrases.near)):
                for windows, items, ends in groups:
                    found = block.exact(windows) if kind == "phrase" else block.near(windows, span)
                    rows = _runs(block, found, items, ends, windows.shape[1] if kind == "phrase" else span)
                    holder = block.documents[rows[:, 0]]
                    columns["row"].append(holder[:, 0])
                    columns["id"].append(ids.take(pa.array(rows[:, 0])))
                    columns["item"].append(rows[:, 1])
                    columns["kind"].append(np.repeat(kind, len(rows)))
                    columns["first"].append(rows[:, 2] - holder[:, 1])
                    columns["length"].append(rows[:, 3])
        flat = lambda name: np.concatenate([np.empty(0, np.int64), *columns[name]]).astype(np.int32)
        row = flat("row")
        return pa.table({
            "part": pa.repeat(part["part"][0], len(row)),
            "row": row,
            "doc_id": pa.chunked_array(columns["id"], pa.int64()),
            "item_id": pa.array(phrases.items, pa.string()).take(pa.array(flat("item"))),
            "kind": pa.array([k for kinds in columns["kind"] for k in kinds.tolist()], pa.string()),
            "first": flat("first"),
            "length": flat("length"),
        })

    return search


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, span: int = SPAN) -> DataFrame:
    """Where the indexed documents hold phrases of ``items`` (item_id, text).

    One row per unbroken run of words: ``part`` and ``row`` name the document,
    ``item_id`` the item as text, ``kind`` is ``phrase`` or ``near``, ``first``
    counts the document's words before the run and ``length`` those in it.  A
    near run covers the spans that hold all words of a window.  Items without words match
    nothing; equal items each have their own rows.  Test items are searched for in
    groups of bounded size, however many there are.
    """
    spark = index.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    groups = size // ITEM_BYTES + 1
    found = None
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toPandas()
        phrases = Phrases(own["item_id"].tolist(), own["text"].tolist(), window)
        terms = spark.createDataFrame([(t,) for t in phrases.terms], "sought string")
        postings = index.where("kind = 'postings'").join(F.broadcast(terms), F.col("term") == F.col("sought"), "left_semi")
        blocks = index.where("kind = 'documents'").unionByName(postings).select("part", "term", "doc_id", "places")
        matches = blocks.groupBy("part").applyInArrow(_searcher(phrases, max(span, window)), MATCHES)
        found = matches if found is None else found.unionByName(matches)
    return found


def contaminated_words(matches: DataFrame) -> DataFrame:
    """``(part, row, n_hit, item_ids)``: words of each document inside any phrase, each counted once, and the items found."""
    runs = matches.where("kind = 'phrase'").withColumn("_end", F.col("first") + F.col("length"))
    earlier = Window.partitionBy("part", "row").orderBy("first", "_end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("first", F.coalesce(F.max("_end").over(earlier), F.lit(0)))
    return (
        runs.withColumn("_new", F.greatest(F.col("_end") - reached, F.lit(0)))
        .groupBy("part", "row")
        .agg(F.sum("_new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its words, those inside windows of benchmark items, and the items.

    ``n_near_items`` counts the items with a window whose words all lie close
    together, in any order.  Documents with a NULL or empty text have no words and no hits.
    """
    path = scratch_path(spark, "phrases")
    write_index(read_table(spark, folder, "documents"), path)
    index = read_index(spark, path)
    matches = find_items(index, read_table(spark, folder, "benchmark"))
    stored = scratch_path(spark, "matches")
    matches.write.parquet(stored)
    matches = spark.read.schema(MATCHES).parquet(stored)

    near = matches.where("kind = 'near'").groupBy("part", "row").agg(F.count_distinct("item_id").alias("n_near_items"))
    documents = index.where("kind = 'documents'").select(
        "part", F.col("places")[0].alias("row"), "doc_id", (F.col("places")[2] - F.col("places")[1]).cast("bigint").alias("n_words")
    )
    hits, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("item_ids", F.array().cast("array<string>"))
    return (
        documents.join(contaminated_words(matches), ["part", "row"], "left")
        .join(near, ["part", "row"], "left")
        .select(
            "doc_id",
            "n_words",
            hits.cast("bigint").alias("n_hit"),
            F.size(items).cast("bigint").alias("n_items"),
            F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
            (hits > 0).alias("contaminated"),
            F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
        )
    )
