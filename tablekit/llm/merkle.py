"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every row is a leaf.  The leaves of a section (such as a source) form a tree in which up to
16 neighbours share a parent, and the section roots form another one.  A row's proof is the
list of its neighbours on each level, so a holder of the root can check one row alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ordering import group_index
from tablekit.session import new_output_path

FANOUT = 16  # children of a node: one hexadecimal digit of their place
BLOCK = FANOUT * FANOUT  # nodes nested into one row

PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of one row: each value as its UTF-8 byte count, a colon and the value; NULL as ``-``."""
    def spelt(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*[spelt(c) for c in columns])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; equal to the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all neighbours in a proof, from the leaf up to the root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _nest(nodes: DataFrame) -> DataFrame:
    """Group away the last two digits of each node's place: one row per block, its nodes nested by digit.

    ``nodes`` has ``section``, ``total`` (nodes of the section), ``place``, ``node`` and ``below``.
    """
    place = F.col("place")
    level = nodes.select("section", "total", F.shiftright(place, 8).alias("block"),
                         F.shiftright(place, 4).bitwiseAND(F.lit(15)).alias("high"),
                         place.bitwiseAND(F.lit(15)).alias("low"), "node", "below").repartition("section", "block")
    for digit, keys, covered in (("low", ["high"], 1), ("high", [], FANOUT)):
        level = level.groupBy("section", "total", "block", *keys).agg(
            F.array_sort(F.collect_list(F.struct(digit, "node", "below"))).alias("below"))
        children = F.col("below.node")
        level = level.withColumn("node", F.when(F.col("total") > covered, F.sha2(F.array_join(children, ""), 256))
                                 .otherwise(children[0]))
    return level


def _unnest(blocks: DataFrame) -> DataFrame:
    """One row per node of each block; ``proof`` gains the node's neighbours on the block's levels."""
    def child(c: Column, i: Column, covered: int) -> Column:
        near = F.col("below.node")
        level = F.struct(F.array_join(F.slice(near, 1, i), "").alias("before"),
                         F.array_join(F.slice(near, i + 2, FANOUT), "").alias("after"))
        proof = F.when(F.col("total") > covered, F.concat(F.array(level), F.col("proof"))).otherwise(F.col("proof"))
        return F.struct(c["below"].alias("below"), proof.alias("proof"))

    high = blocks.select("section", "total", "block", "above",
                         F.posexplode(F.transform("below", lambda c, i: child(c, i, FANOUT))).alias("high", "_c"))
    low = high.select("section", "total", "block", "above", "high", "_c.*").select(
        "section", "block", "high", "above", F.posexplode(F.transform("below", lambda c, i: child(c, i, 1))).alias("low", "_c"))
    return low.select("section", (F.col("block") * BLOCK + F.col("high") * FANOUT + F.col("low")).alias("place"),
                      "above", "_c.*")


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of each height, the last with one block per section; each height is a written table."""
    spark = nodes.sparkSession
    heights = []
    while True:
        path = new_output_path(spark, "manifest")
        _nest(nodes).write.parquet(path)
        heights.append(spark.read.parquet(path))
        if heights[-1].where("block > 0").isEmpty():
            return heights
        nodes = heights[-1].select("section", F.ceil(F.col("total") / BLOCK).alias("total"),
                                   F.col("block").alias("place"), "node", F.lit(None).cast("string").alias("below"))


def _proofs(heights: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand proofs down from the section roots (``tops``: section, place 0, above, proof) to the leaves.

    A block and what lies above it are brought together by grouping, one row each, so a missing
    section is a key like any other.
    """
    for blocks in reversed(heights):
        both = blocks.select("section", F.col("block").alias("place"), F.struct("total", "below").alias("_b"),
                             F.lit(None).cast(tops.schema["above"].dataType).alias("above"),
                             F.lit(None).cast(PROOF).alias("proof")).unionByName(
            tops.select("section", "place", F.lit(None).alias("_b"), "above", "proof"))
        met = both.groupBy("section", F.col("place").alias("block")).agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in ("_b", "above", "proof")])
        tops = _unnest(met.select("section", "block", "_b.*", "above", "proof"))
    return tops


def manifest(leaves: DataFrame, section_col: str, order: Sequence[str], leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their leaf digest in ``leaf_col``.

    Leaves are numbered per section by ``order``, then by leaf.  While a section has several
    nodes, every 16 consecutive ones (the last run may be shorter, down to one) become the
    digest of their concatenated digests; what remains is its ``subroot``.  Section roots,
    sorted by section with NULL first, become the ``root`` in the same way.  ``proof`` lists, from
    the leaf up, the joined digests ``before`` and ``after`` the node in its run.

    Places are found by range partitioning, and their last two digits are grouped away block by
    block, so a row holds at most 256 nested leaves and no section meets in one task.  Equal rows
    each get a proof; columns of other names come back unchanged; an empty table gives no rows.
    """
    spark = leaves.sparkSession
    rows = leaves.select(F.col(section_col).alias("section"), F.col(leaf_col).alias("node"),
                         *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct("*").alias("below"))
    path = new_output_path(spark, "leaves")
    rows.write.parquet(path)
    keys = [*[f"_o{i}" for i in range(len(order))], "node"]
    heights = _tree(group_index(spark.read.parquet(path), ["section"], keys, "place", "total"))

    subroots = heights[-1].select(F.lit(0).alias("section"), F.col("section").alias("_name"), "node",
                                  F.struct("section", F.col("node").alias("subroot")).alias("below"))
    top_heights = _tree(group_index(subroots, ["section"], ["_name"], "place", "total"))
    root = top_heights[-1].select("section", F.lit(0).cast("long").alias("place"), F.struct(F.col("node").alias("root")).alias("above"),
                                  F.array().cast(PROOF).alias("proof"))
    tops = _proofs(top_heights, root).select(
        "below.section", F.lit(0).cast("long").alias("place"), F.struct("above.root", "below.subroot").alias("above"), "proof")
    return _proofs(heights, tops).select("below.*", "above.subroot", "above.root", "proof")
