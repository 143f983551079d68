"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Each text becomes one 64-bit fingerprint: the majority of the hashes of its
word shingles, bit by bit.  Documents are linked where their fingerprints
differ in at most ``radius`` bits, and groups follow the links.

1. Equal fingerprints are folded into one row, so groups of copies of any size
   cost one row.
2. The 64 bits are cut into blocks.  Two fingerprints within the radius agree in
   all blocks but ``radius`` of them, so they meet in the table of some choice
   of agreeing blocks.  More fingerprints get longer keys, which keeps the
   buckets small; no pair within the radius is ever missed.
3. Within a bucket, fingerprints are stored as bit planes: one word holds the
   same bit of 64 fingerprints.  A fingerprint is compared with 64 others at a
   time by adding the differing bits into carry-save counters, and a word is
   abandoned once all its lanes are beyond the radius.
4. A bucket over ``BUCKET_ROWS`` is cut into parts and every pair of parts is
   compared in a task of its own.  Each task returns its links as stars, never
   as all pairs, and the stars are joined into components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ingot.llm.batches import ragged_take
from ingot.llm.columns import unused_name
from ingot.operators.graph import connected_components
from ingot.session import checkpoint_root, scratch_path
from ingot.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BUCKET_ROWS = 4096
# Keys are lengthened when buckets would hold more fingerprints than this on average.
USUAL_BUCKET = 256
# Words of 64 lanes compared at once: bounds the memory of a comparison.
WORDS_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A UTF-8 text's fingerprint; zero for a text without words.

    Words are split at ASCII white space and ASCII letters lower-cased.  A text
    with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", count)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Each text's fingerprint as a signed 64-bit integer; a NULL text has none of its words set."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_string()).cast(pa.large_binary())
        found = [text_fingerprint(t.as_py() or b"", shingle_words) for t in raw]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints.asNondeterministic()(text)


def agreeing_masks(rows: int, radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree under at least one.

    With more ``rows`` the bits are cut into more blocks and more of them must
    agree, until a bucket holds ``USUAL_BUCKET`` rows on average.
    """
    blocks = radius + 1
    while True:
        cuts = [BITS * i // blocks for i in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
        if rows <= USUAL_BUCKET << min(m.bit_count() for m in masks) or blocks >= 2 * radius + 2:
            return masks
        blocks += 1


def roots(links: tuple[np.ndarray, np.ndarray], parent: np.ndarray) -> np.ndarray:
    """``parent`` after joining the linked members; each member then points at its group's first."""
    a, b = links
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_links = low < high
        if not open_links.any():
            return parent
        np.minimum.at(parent, high[open_links], low[open_links])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = a[open_links], b[open_links]


def bucket_groups(prints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of consecutive buckets, the first one of its group within its bucket."""
    total = len(prints)
    lanes = np.arange(total)
    ends = np.repeat(np.cumsum(sizes), sizes)
    padded = np.zeros(-(-total // 64) * 64, "<u8")
    padded[:total] = prints
    one = np.uint64(1)
    planes = [
        np.packbits(((padded >> np.uint64(b)) & one).astype(np.uint8).reshape(-1, 64), axis=1, bitorder="little")
        .view("<u8")
        .ravel()
        for b in range(BITS)
    ]
    full = ~np.uint64(0)
    counters = radius.bit_length()
    # Counters start so far up that they overflow on the first bit beyond the radius.
    head_start = (1 << counters) - 1 - radius
    first_word, words = lanes >> 6, ((ends - 1) >> 6) - (lanes >> 6) + 1
    parent = lanes.copy()
    upto = np.cumsum(words)
    begin = 0
    while begin < total:
        before = upto[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(upto, before + WORDS_AT_ONCE, side="right")))
        member = np.repeat(lanes[begin:stop], words[begin:stop])
        word = ragged_take(first_word[begin:stop], words[begin:stop])
        # Lanes after the member, up to the end of its bucket, are compared.
        lowest = np.clip(member + 1 - (word << 6), 0, 64)
        highest = np.clip(ends[member] - (word << 6), 0, 64)
        beyond = ~(_lanes_below(highest) & ~_lanes_below(lowest))
        count = [np.full(len(word), full if head_start >> k & 1 else np.uint64(0)) for k in range(counters)]
        for b in range(BITS):
            if b % 8 == 0:
                near = beyond != full
                if not near.all():
                    member, word, beyond = member[near], word[near], beyond[near]
                    count = [c[near] for c in count]
                if not len(word):
                    break
            carry = planes[b][word] ^ (np.uint64(0) - ((prints[member] >> np.uint64(b)) & one))
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            beyond = beyond | carry
        if len(word):
            hits = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(hits)
            parent = roots((member[row], (word[row] << 6) + lane), parent)
        begin = stop
    return parent


def _lanes_below(n: np.ndarray) -> np.ndarray:
    """Words with the lowest ``n`` bits set, n from 0 to 64."""
    shifted = (np.uint64(1) << np.minimum(n, 63).astype(np.uint64)) - np.uint64(1)
    return np.where(n >= 64, ~np.uint64(0), shifted)


def _stars(radius: int):
    @F.arrow_udf("array<bigint>")
    def first_of_group(buckets: pa.Array) -> pa.Array:
        flat = buckets.flatten()
        prints = np.asarray(flat).astype(np.int64).view(np.uint64)
        sizes = pc.list_value_length(buckets).to_numpy(zero_copy_only=False).astype(np.int64)
        first = prints[bucket_groups(prints, sizes, radius)] if len(prints) else prints
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), first.view(np.int64))

    return first_of_group.asNondeterministic()


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` of each other.

    ``prints`` holds distinct values in its column ``fingerprint``.  Links are
    stars within each bucket: enough to connect every group, at most one for
    each fingerprint and bucket.
    """
    masks = agreeing_masks(prints.count(), radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    keyed = prints.select("fingerprint", F.posexplode(tables).alias("_table", "_key"))
    large = keyed.groupBy("_table", "_key").agg(F.ceil(F.count(F.lit(1)) / bucket_rows).cast("int").alias("_parts"))
    large = large.where(F.col("_parts") > 1).checkpoint()
    if large.isEmpty():
        parted = keyed.withColumn("_pair", F.lit(0))
    else:
        # Part i of n meets every part j in the pair task (min, max).
        parts, own = F.coalesce("_parts", F.lit(1)), F.col("_part")
        others = F.when(parts == 1, F.array(F.lit(0))).otherwise(
            F.transform(
                F.filter(F.sequence(F.lit(0), parts - 1), lambda j: j != own),
                lambda j: F.least(own, j) * parts + F.greatest(own, j),
            )
        )
        parted = (
            keyed.join(large, ["_table", "_key"], "left")
            .withColumn("_part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
            .select("fingerprint", "_table", "_key", F.explode(others).alias("_pair"))
        )
    buckets = parted.groupBy("_table", "_key", "_pair").agg(F.collect_list("fingerprint").alias("_members"))
    joined = buckets.where(F.size("_members") > 1).select(
        F.explode(F.arrays_zip("_members", _stars(radius)("_members").alias("_first"))).alias("_link")
    )
    return joined.select(F.col("_link._members").alias("a"), F.col("_link._first").alias("b")).where("a != b")


def near_duplicate_groups(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents belong together when a chain of fingerprints, each within
    ``radius`` bits of the next, joins them; ``component_id`` is the least
    doc_id of the group.  Texts without words (also NULL) share the fingerprint
    zero and are compared like any other.  Repeated rows stay repeated, and an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    folded = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_least")).checkpoint()
    groups = connected_components(near_links(folded, radius))
    labelled = folded.join(groups, folded["fingerprint"] == groups["node"], "left").select(
        F.col("fingerprint").alias("_of"), F.coalesce("component", "fingerprint").alias("_group"), "_least"
    )
    least = labelled.groupBy("_group").agg(F.min("_least").alias("component_id"))
    named = labelled.join(least, "_group").select("_of", "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("_of")).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with exactly one row of each group: one with the least doc_id.

    All columns are kept.  Rows are told apart by a stored key, so rows that
    share a doc_id, or have none, are judged by their own texts.
    """
    path = scratch_path(docs.sparkSession, "rows")
    row = unused_name(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("_row"))
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "text"), radius, shingle_words)
    dropped = groups.where("doc_id._row != component_id._row").select(F.col("doc_id._row").alias(row))
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal digits and its group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
