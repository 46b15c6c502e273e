"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction: every round replaces each vertex's edges by edges
to the smallest vertex it can see, first for its larger neighbours, then for its
smaller ones. Components end as stars around their smallest vertex, and the
number of rounds grows with the logarithm of the graph, not with its longest
chain. Edges are checkpointed to the shared checkpoint folder every round, which
cuts the growing lineage and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.session import checkpoint_root


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with the smallest vertex seen from a, itself included, as m."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    return pairs.join(smallest, F.col("a") == F.col("k")).select("a", "b", "m")


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b; returns edges of the same form."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    stars = _to_smallest(larger)
    return stars.select("a", F.col("m").alias("b")).unionByName(
        stars.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each vertex that has an edge with the smallest vertex id of its component.

    Returns vertex and component. Edges with a null end, and edges from a vertex
    to itself, join nothing and are left out.
    """
    checkpoint_root(edges.sparkSession)

    def settled(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")) \
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("a") != F.col("b"))).distinct().checkpoint()
    before = settled(current)
    while before[0]:
        current = _contract(current).checkpoint()
        after = settled(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
