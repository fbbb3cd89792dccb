"""The manifest equals a tree built node by node, and only unchanged rows fold to its root."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tablekit.llm.merkle import fold_proof, leaf_digest, manifest, proof_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """Root, and per leaf the joined neighbours before and after it on each level."""
    proofs, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in held[k]:
                    proofs[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        held = [[leaf for k in run for leaf in held[k]] for run in runs]
        nodes = [_hash(*nodes[run[0]:run[-1] + 1]) for run in runs]
    return nodes[0], proofs


def _check(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, place string, root string")
    leaf = leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    made = manifest(table.drop("root").withColumn("leaf", leaf), "source", ["doc_id"])
    assert made.columns == ["doc_id", "source", "text", "place", "leaf", "subroot", "root", "proof"]
    got = sorted(made.select("doc_id", "source", "text", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                             fold_proof(F.col("leaf"), F.col("proof"))).collect(), key=str)
    sections = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:3]))):
        sections.setdefault(row[1], []).append(row[:3])
    names = sorted(sections, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(*r) for r in sections[n]]) for n in names]
    root, tops = _tree([t[0] for t in trees]) if trees else (None, [])
    want = [(*row, _leaf(*row), subroot, root, _hash(*[a + b for a, b in proof + top]), root)
            for name, (subroot, proofs), top in zip(names, trees, tops) for row, proof in zip(sections[name], proofs)]
    assert [tuple(r) for r in got] == sorted(want, key=str)


def test_matches_plain_tree(spark):
    sizes = {None: 17, "": 1, "a": 16, "é": 257, "z" * 40: 300, "b": 2}
    rows = [(i * 7 % 1000 + 2**33, name, None if i % 9 == 0 else f"text {i} é" * (i % 4), "x", "y")
            for name, n in sizes.items() for i in range(n)]
    _check(spark, rows)
    _check(spark, [(i, f"section {i}", "", None, None) for i in range(20)])


def test_odd_rows(spark):
    _check(spark, [])
    _check(spark, [(None, None, None, None, None)])
    _check(spark, [(5, "a", "same", None, None)] * 20 + [(5, "a", "other", None, None), (None, "a", "w " * 60000, None, None)])


def test_changed_rows_do_not_fold_to_the_root(spark):
    # Made-up texts; one is altered after the manifest was made.
    rows = spark.range(40).select("id", F.lit("s").alias("source"), F.concat(F.lit("Text "), "id").alias("text"))
    found = F.when(F.col("id") == 7, F.lower("text")).otherwise(F.col("text"))
    made = manifest(rows.select("id", "source", leaf_digest(F.col("id"), F.col("text")).alias("leaf"),
                                leaf_digest(F.col("id"), found).alias("found")), "source", ["id"])
    bad = made.where(fold_proof(F.col("found"), F.col("proof")) != F.col("root")).collect()
    assert [r.id for r in bad] == [7]
