"""Connected components of an undirected graph held as an edge DataFrame.

Every round contracts the graph towards the least node of each component, in
two steps of one aggregation and one join each: first every node hands its
greater neighbours its least neighbour, then its smaller ones.  Paths shrink by
a constant factor a round, so the number of rounds grows with the logarithm of
the longest path, and the edges of a finished graph are stars around the least
nodes.

Each round is checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor only repeats the current round.  A hub with a huge
neighbourhood is handled by the map-side partial ``min`` and by adaptive
skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.session import checkpoint_root


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round over distinct edges with ``a > b``; the result has the same form."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).select("_node", F.least("_node", "_least").alias("_least"))
    greater = (
        both.where("b > a")
        .join(least, F.col("a") == F.col("_node"))
        .select(F.col("b").alias("a"), F.col("_least").alias("b"))
        .distinct()
    )
    handed = greater.join(_least_neighbour(greater), F.col("a") == F.col("_node"))
    return (
        handed.select(F.when(F.col("b") == F.col("_least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("_least").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its least node.

    Edges with a NULL end are ignored.  A node linked only to itself is a
    component of its own.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    known = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    mark = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a")))
    links, before = known.where("a > b"), None
    while True:
        now = links.agg(*mark).first()
        if now == before or not now[0]:
            break
        links, before = _contract(links).checkpoint(), now
    stars = links.select(F.col("a").alias("_node"), F.col("b").alias("_least"))
    return nodes.join(stars, F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("_least", "node").alias("component")
    )
