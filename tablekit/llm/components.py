"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import ensure_checkpoint_dir


def _neighbours_with_smallest(both: DataFrame) -> DataFrame:
    """Each (u, v) of an edge list with the smallest node among u and its neighbours."""
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)``; the component is its smallest node.

    A large-star step links every larger neighbour of a node to the smallest node around
    it, a small-star step does so for smaller neighbours.  Both only aggregate and join on
    nodes, so no component is ever gathered in one place.  The edge list is checkpointed
    after each pair of steps and the loop ends when it no longer changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .where("u <> v").distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_neighbours_with_smallest(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        small = _neighbours_with_smallest(large)
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v")))
                 .where("u <> v").distinct().checkpoint())
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(u % 1000003 + v % 1000003)")).first()
        if seen == state:
            break
        state = seen
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
