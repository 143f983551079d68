"""Token files: tokenized documents in Parquet, in document order, readable in parts.

Each file holds a range of documents in ascending order: id, number of tokens,
where they start among the file's tokens, and the token ids as a list of
integers.  Ids are dictionary-encoded and row groups and pages are kept small
enough that the page index lets a reader fetch a few documents, or only the
columns that describe them, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ingot.llm.batches import filled, slices
from ingot.llm.tokenize import SLICE_BYTES, encoder, tokenizer_path, with_end
from ingot.operators.keys import range_count
from ingot.session import scratch_path
from ingot.sources.tables import read_table

END_ID = 2
LAYOUT = {
    "parquet.block.size": 64 << 20,
    "parquet.page.size": 256 << 10,
    # Every id of a vocabulary of some 50,000 fits the dictionary, which packs it into 16 bits.
    "parquet.dictionary.page.size": 2 << 20,
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token files of ``docs`` to the new folder ``path``.

    A document's tokens end with ``end_id``; a NULL or empty text has that one
    only.  Rows with a NULL doc_id come first, repeated ids stay next to each
    other, and other columns are left out.  An empty table writes no tokens.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for part in slices(filled(batch["text"]), SLICE_BYTES):
                ids, counts = with_end(*encoder(tokenizer).encode(part), end_id)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(done, len(part)),
                        pa.array(np.full(len(part), shard, np.int32)),
                        pa.array(start + ends - counts),
                        pa.array(counts),
                        pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.view(np.int32)),
                    ],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"],
                )
                done += len(part)
                start += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast(LongType()), "text")
    ordered = ordered.repartitionByRange(range_count(ordered), "doc_id").sortWithinPartitions("doc_id", "text")
    schema = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
    ordered.mapInArrow(tokenize, schema).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, ``start`` among all tokens, n_tokens and ids.

    Filters on doc_id reach the page index, and columns that are not used are
    not read.  The starts of the files come from their descriptive columns, one
    number a file.
    """
    stored = spark.read.parquet(path)
    files = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("shard")
    before = files["n"].cumsum() - files["n"]
    starts = spark.createDataFrame(pa.table({"_shard": files["shard"].astype("int32"), "_before": before.astype("int64")}))
    placed = stored.join(F.broadcast(starts), F.col("shard") == F.col("_shard"))
    return placed.select("doc_id", (F.col("_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    flat = np.asarray(ids.flatten()).astype("<u4").tobytes()
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0))]) * 4
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files and report, from the files, where each document's tokens lie."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32"))
