"""Near-duplicate embeddings, found with a neighbour graph built in overlapping shards.

1. Unusable vectors are set aside, and equal vectors of a label are folded into
   one row with a count, so copies cost nothing however many there are.
2. Each label's vectors are dealt to shards by their nearest centroids, every
   vector to two of them, so nearly all close vectors meet although a border
   runs between them.  Shards that are still too large are split again, and a
   vector keeps the two nearest of the parts it could go to.  A tight cluster
   too large for one shard is cut into parts, with a shard for every pair of parts.
3. Each shard builds a robust-pruned graph; a vector's neighbour lists from its
   shards are united.
4. Each shard is searched with the united lists, from its medoid, and the
   search widened where an audit by brute force finds too few links.  Links are
   verified by their cosine in double precision.  A shard returns no pairs: only how many links each
   vector has, counted in the first shard that both ends share, and the least
   vector that it reaches.
5. A sample of vectors is compared with all of their label.  Where that finds a
   link whose ends share no shard, the two shards at that border are searched
   together.  If the sample's recall is below ``LEAST_RECALL``, all vectors are
   also dealt to shards around other centroids.
6. What the shards reached is followed to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from ingot.llm.vector_graph import ROUNDING, audited_links, padded, robust_pruned, with_reverse
from ingot.operators.graph import connected_components
from ingot.session import checkpoint_root
from ingot.sources.tables import read_table

LEAST_COSINE = 0.98
# Vectors in a shard, at most: its graph is built in one task.
SHARD_ROWS = 1_500
# Centroids that a too large shard is split by, drawn from so many of its vectors.
CENTROIDS = 16
DRAWN = 64
# Centroids are further apart than this cosine, so no border runs through a tight cluster.
CENTROID_COSINE = 0.9
# How many of its nearest centroids each vector goes to.
OVERLAP = 2
# Splits by centroids before a shard counts as one tight cluster.
SPLITS = 8
# Vectors compared with all of their label, to see whether the shards missed links.
AUDITED = 2_000
# Share of the sample's links that one dealing to shards must find.
LEAST_RECALL = 0.99


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: present, finite in all components, and not zero."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, broken) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@F.arrow_udf(ArrayType(ArrayType(DoubleType())))
def _spread(drawn: pa.Array) -> pa.Array:
    """Of each list of vectors, the first ``CENTROIDS`` that are far enough from all before them."""
    result = []
    for vectors in drawn.to_pylist():
        unit, kept = unit_rows(pd.Series(vectors)), []
        for i in range(len(unit)):
            if len(kept) < CENTROIDS and (not kept or (unit[kept] @ unit[i]).max() < CENTROID_COSINE):
                kept.append(i)
        result.append(list(unit[kept]))
    return pa.array(result, pa.list_(pa.list_(pa.float64())))


@F.arrow_udf(ArrayType(StructType().add("part", IntegerType()).add("closeness", DoubleType())))
def _nearest(shards: pa.Array, vectors: pa.Array, centroids: pa.Array) -> pa.Array:
    """The ``OVERLAP`` centroids of its shard that are nearest to each vector, with their cosines."""
    coded = shards.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    parts, closeness = np.zeros((len(codes), OVERLAP), np.int32), np.zeros((len(codes), OVERLAP))
    for code in range(len(coded.dictionary)):
        own = np.flatnonzero(codes == code)
        centres = np.array(centroids[int(own[0])].as_py())
        rows = vectors.take(pa.array(own))
        alike = unit_rows(pd.Series(list(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)))) @ centres.T
        parts[own] = np.argsort(-alike, 1, kind="stable")[:, :OVERLAP]
        closeness[own] = np.take_along_axis(alike, parts[own], 1)
    cells = pa.StructArray.from_arrays([pa.array(parts.ravel()), pa.array(closeness.ravel())], ["part", "closeness"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * OVERLAP, pa.int32()), cells)


def comparable() -> Column:
    """A name for the vectors of equal label and length."""
    return F.concat_ws(".", "label", F.size("embedding"))


def shards_of(folded: DataFrame, shard_rows: int = SHARD_ROWS, attempt: int = 0) -> DataFrame:
    """``(vec_id, shard)``: ``OVERLAP`` shards for each vector, so that nearly all close vectors share one.

    Shards start as the groups of equal label and length, and are split until
    none has more than about ``shard_rows`` vectors.  Each ``attempt`` draws
    other centroids, so vectors that one parts meet in another.
    """
    rows = folded.select("vec_id", "embedding", comparable().alias("shard"), F.lit(1.0).alias("closeness"))
    finished = None
    for level in range(SPLITS + 1):
        sizes = rows.groupBy(F.col("shard").alias("_large")).agg(F.count(F.lit(1)).alias("_size"))
        sizes = sizes.where(F.col("_size") > shard_rows).checkpoint()
        if sizes.isEmpty():
            break
        large = F.col("shard") == F.col("_large")
        draw = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("shard", "vec_id", F.lit(attempt)), "vec_id"))
        centroids = (
            rows.join(sizes, large)
            .select("_large", "_size", "embedding", draw.alias("_draw"))
            .where(F.col("_draw") <= DRAWN)
            .groupBy("_large", "_size")
            .agg(F.collect_list("embedding").alias("_drawn"))
            .withColumn("_centroids", _spread("_drawn"))
            .drop("_drawn")
            .checkpoint()
        )
        loose = (F.size("_centroids") >= 2 * OVERLAP) & F.lit(level < SPLITS)
        tight = rows.join(centroids.where(~loose).drop("_centroids"), large)
        parts, own = F.ceil(2 * F.col("_size") / shard_rows).cast("int"), F.col("_own")
        pairs = F.transform(
            F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda j: j != own),
            lambda j: F.concat_ws("-", F.least(own, j), F.greatest(own, j)),
        )
        paired = (
            tight.withColumn("_parts", parts)
            .withColumn("_own", F.pmod(F.xxhash64("vec_id"), F.col("_parts")).cast("int"))
            .select("vec_id", F.col("shard").alias("_of"), F.explode(pairs).alias("_pair"))
            .select("vec_id", F.concat_ws(".", "_of", "_pair").alias("shard"))
        )
        finished = paired if finished is None else finished.unionByName(paired)
        split = (
            rows.join(centroids.where(loose), large)
            .select("vec_id", "embedding", "shard", F.explode(_nearest("shard", "embedding", "_centroids")).alias("_cell"))
            .select("vec_id", "embedding", F.concat_ws(".", "shard", "_cell.part").alias("shard"), "_cell.closeness")
        )
        rows = rows.join(sizes, large, "left_anti").unionByName(split)
        if level:
            nearest = Window.partitionBy("vec_id").orderBy(F.desc("closeness"), "shard")
            rows = rows.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= OVERLAP).drop("_rank")
        rows = rows.checkpoint()
    rows = rows.select("vec_id", "shard")
    return rows if finished is None else rows.unionByName(finished)


def _built(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("vec_id")
    ids = shard["vec_id"].to_numpy()
    lists = with_reverse(robust_pruned(unit_rows(shard["embedding"])))
    return pd.DataFrame({"node": ids, "neighbours": [ids[own[own >= 0]] for own in lists]})


def least_reached(size: int, links: np.ndarray) -> np.ndarray:
    """Per row, the least row that it reaches by links."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, links[:, 0], least[links[:, 1]])
        np.minimum.at(least, links[:, 1], least[links[:, 0]])
        least = least[least]
        if (least == before).all():
            return least


def counted_here(shard: str, shards: pd.Series, links: np.ndarray) -> np.ndarray:
    """Whether ``shard`` is the first one that both ends of each link share."""
    codes, lists = pd.factorize(shards.map(tuple))
    earlier = [{s for s in own if s < shard} for own in lists]
    kinds, kind = np.unique(codes[links[:, 0]] * len(lists) + codes[links[:, 1]], return_inverse=True)
    return np.array([earlier[k // len(lists)].isdisjoint(earlier[k % len(lists)]) for k in kinds.tolist()], bool)[kind]


def _searched(least: float):
    def search(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        ids, copies = shard["vec_id"].to_numpy(), shard["copies"].to_numpy()
        near = [np.asarray(n, np.int64) for n in shard["neighbours"]]
        source = np.repeat(np.arange(len(ids)), [len(n) for n in near])
        target = np.concatenate(near)
        place = np.minimum(np.searchsorted(ids, target), len(ids) - 1)
        here = ids[place] == target
        vectors = unit_rows(shard["embedding"])
        links = audited_links(vectors, padded(len(ids), source[here], place[here]), least)
        reached = ids[least_reached(len(ids), links)]
        new = links[counted_here(key[0], shard["shards"], links)] if len(links) else links
        others = np.zeros(len(ids), np.int64)
        np.add.at(others, new[:, 0], copies[new[:, 1]])
        np.add.at(others, new[:, 1], copies[new[:, 0]])
        linked = np.zeros(len(ids), bool)
        linked[links.ravel()] = True
        return pd.DataFrame({"vec_id": ids, "others": others, "reached": reached})[linked]

    return search


def links_in_shards(known: DataFrame, new: str, least: float) -> DataFrame:
    """``(vec_id, others, reached)`` from the shards whose names begin with ``new``.

    ``known`` has the vectors with all ``shards`` they were ever dealt to.
    """
    own = F.filter("shards", lambda s: s.startswith(new))
    rows = known.withColumn("shard", F.explode(own))
    lists = rows.select("shard", "vec_id", "embedding").groupBy("shard").applyInPandas(_built, "node bigint, neighbours array<bigint>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    ready = rows.join(united, F.col("vec_id") == F.col("node")).select("shard", "vec_id", "embedding", "copies", "shards", "neighbours")
    return ready.groupBy("shard").applyInPandas(_searched(least), "vec_id bigint, others bigint, reached bigint")


def borders_of_sample(known: DataFrame, least: float, attempt: int) -> tuple[float, list[tuple[str, str]]]:
    """The share of a sample's links whose ends share a shard, and the pairs of shards between which others run.

    ``AUDITED`` vectors are compared with all of their label.
    """
    rows = known.select("vec_id", "embedding", "shards", comparable().alias("_group"))
    drawn = rows.orderBy(F.xxhash64("vec_id", F.lit(attempt)), "vec_id").limit(AUDITED).toPandas()
    queries = {k: (q["vec_id"].to_numpy(), unit_rows(q["embedding"]), [set(s) for s in q["shards"]]) for k, q in drawn.groupby("_group")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, part in batch.groupby("_group"):
                if group not in queries:
                    continue
                own, vectors, homes = queries[group]
                query, row = np.nonzero(vectors @ unit_rows(part["embedding"]).T >= least + ROUNDING)
                ids, shards = part["vec_id"].to_numpy(), part["shards"].to_list()
                links = [(homes[q], shards[r]) for q, r in zip(query.tolist(), row.tolist()) if own[q] != ids[r]]
                parted = [(min(home), min(other)) for home, other in links if home.isdisjoint(other)]
                yield pd.DataFrame({"a": [None, *(min(p) for p in parted)], "b": [None, *(max(p) for p in parted)], "n": [len(links) - len(parted), *[1] * len(parted)]})

    found = rows.mapInPandas(compare, "a string, b string, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    borders = [(r.a, r.b) for r in found if r.a is not None]
    total = sum(r.n for r in found)
    return (sum(r.n for r in found if r.a is None) / total if total else 1.0), borders


def all_links(folded: DataFrame, least: float, shard_rows: int) -> tuple[DataFrame, float]:
    """``(vec_id, others, reached)`` from all shards, and the recall that a sample showed before its borders were mended."""
    spark = folded.sparkSession
    dealt, found, attempt = None, None, 0

    def searched(new: DataFrame, name: str) -> DataFrame:
        nonlocal dealt, found
        # Names ascend with the order in which shards are made.
        new = new.select("vec_id", F.concat(F.lit(name), "shard").alias("shard"))
        dealt = (new if dealt is None else dealt.unionByName(new)).checkpoint()
        shards = dealt.groupBy(F.col("vec_id").alias("_dealt")).agg(F.array_sort(F.collect_set("shard")).alias("shards"))
        known = folded.join(shards, F.col("vec_id") == F.col("_dealt")).drop("_dealt").checkpoint()
        links = links_in_shards(known, name, least)
        found = (links if found is None else found.unionByName(links)).checkpoint()
        return known

    while True:
        known = searched(shards_of(folded, shard_rows, attempt), f"{2 * attempt:04d}:")
        recall, borders = borders_of_sample(known, least, attempt)
        if borders:
            pairs = spark.createDataFrame(borders, "a string, b string")
            both = F.array_contains(F.array("a", "b"), F.col("shard"))
            # A few shards: at most as many as the sample has links.
            border = dealt.join(F.broadcast(pairs), both).select("vec_id", F.concat_ws("+", "a", "b").alias("shard")).distinct()
            searched(border, f"{2 * attempt + 1:04d}:")
        if recall >= LEAST_RECALL:
            return found, recall
        attempt += 1


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept, recall)`` for every row of ``vectors``.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``least_cosine``; ``component_id`` is the least vec_id reached by
    links, and ``kept`` marks that row.  ``recall`` is the share of all links
    that a comparison of a sample with all vectors showed to be found.  Rows without a label, and vectors that
    are NULL, zero or not finite, are linked with nothing.  Other columns are
    ignored, repeated rows count as copies, an empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    linkable = F.col("label").isNotNull() & usable(F.col("embedding"))
    rows = rows.withColumn("_linkable", linkable)
    found = rows.where("_linkable").drop("_linkable")
    folded = found.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    links, recall = all_links(folded, least_cosine, shard_rows)
    others = links.groupBy(F.col("vec_id").alias("a")).agg(F.sum("others").alias("_others"))
    reached = links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b"))
    named = (
        folded.join(others, F.col("vec_id") == F.col("a"), "left")
        .join(connected_components(reached), F.col("vec_id") == F.col("node"), "left")
        .select(
            F.col("label").alias("_label"),
            F.col("embedding").alias("_embedding"),
            (F.coalesce("_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    linked = found.join(named, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT _linkable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"), F.lit(recall).alias("recall"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and verdict of every stored embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
