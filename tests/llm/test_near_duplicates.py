"""Near-duplicate groups against all pairs compared on Python sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tablekit.llm.near_duplicates import _across_groups, near_duplicate_groups


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _expected(rows, width):
    sets = {i: _set(t, width) for i, t in rows}
    root = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_groups_match_all_pairs(spark, documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 90, 400]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 2**33, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two\nWORDS "), (6, "É b c d"), (7, "é b c d"),
             (8, "long " * 30000), (9, "LONG " * 900)]
    got = near_duplicate_groups(documents(rows), width=4).collect()
    assert {tuple(r) for r in got} == _expected(rows, 4)
    assert len(got) == len(rows)


def test_repeated_rows_missing_ids_and_empty_table(spark, documents):
    rows = [(2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, "only here once"), (5, None)]
    got = sorted(map(tuple, near_duplicate_groups(documents(rows), width=4).collect()), key=str)
    assert got == sorted([(2, 2, 2, True), (2, 2, 2, True), (None, 2, 2, False), (None, 1, None, True),
                          (5, 0, 5, True)], key=str)
    assert near_duplicate_groups(documents([])).count() == 0


def test_chains_of_copies_just_under_and_over_the_limit(spark, documents):
    """Copies of one text with a few words changed each: many pairs lie close to the limit on both sides."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.choice([2, 3, 4, 5])):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    got = {tuple(r) for r in near_duplicate_groups(documents(rows), width=4).collect()}
    assert got == _expected(rows, 4)
    assert 1 < len({r[2] for r in got}) < 150


def test_blocks_join_the_same_components(spark, documents):
    """Comparing one bucket in many small blocks links what a full comparison links."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(f"y{rng.randrange(10**6)}" if rng.random() < 0.035 else w for w in base)) for i in range(60)]
    shared = spark.createDataFrame([(7, i, 57) for i, _ in rows], "bucket long, node long, size long")
    alone = spark.createDataFrame([], "node long, component long")
    texts = documents(rows).select(F.col("doc_id").alias("id"), "text")
    want = {r[0]: r[2] for r in _expected(rows, 4)}
    for block in (7, 100):
        links = _across_groups(shared, alone, texts, 4, 80, block_nodes=block).collect()
        root = {i: i for i, _ in rows}
        for _ in rows:
            for r in links:
                root[r.u] = root[r.v] = min(root[r.u], root[r.v])
        assert root == want
        assert block < 100 or len(links) == 60 - len(set(want.values()))
