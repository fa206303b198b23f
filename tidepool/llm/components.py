"""Connected components of an undirected graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node among its neighbours and itself."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    return (
        both.join(least, "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", "least")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: rows (u, v), v < u.

    ``edges`` has two columns of long node ids. Nodes that are the least of their
    component, or have no link, get no row. Large-star and small-star steps
    alternate until the edges form stars; each round is written to the shared work
    folder. Every step pre-aggregates a node's links before it joins them back, so a
    node with very many links is no task of its own.
    """
    a, b = edges.columns
    edges = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state or not found[0]:
            return edges
        state = found
        edges = stored(_small_star(_large_star(edges)), "links")
