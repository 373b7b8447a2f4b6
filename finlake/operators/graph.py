"""Connected components of an undirected graph, for grouping records that
are copies of each other through chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.session import shared_base


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of ``edges`` with the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in Map Reduce and Beyond" (SoCC 2014): each round is
    a few aggregates and joins, chains of any length converge in a number of
    rounds logarithmic in their size, and no component is ever gathered into
    one task. Each round's edges are checkpointed to the shared checkpoint
    folder so lineage stays short and lost executors recompute one round.

    Output: ``node``, ``component``.
    """
    spark = edges.sparkSession
    shared_base(spark)
    current = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    # Every node now points at its component's smallest node.
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return labels.unionByName(roots).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has one edge and it leads to a node with none,
    so each component is a star around its smallest node."""
    fanned = edges.groupBy("u").count().where(F.col("count") > 1)
    if not fanned.isEmpty():
        return False
    parents = edges.select(F.col("u").alias("v")).distinct()
    return edges.join(parents, "v").isEmpty()


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour
    (or the node itself)."""
    both = _neighbours(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(smallest, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()
