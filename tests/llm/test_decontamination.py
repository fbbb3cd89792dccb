"""Item matches against a word-level edit distance of every run of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablekit.llm.decontamination import WindowIndex, benchmark_matches

ITEM = "item_id long, text string"


def _distance(a, b):
    """Edits between ``a`` and the closest beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return min(row)


def test_matches_reach_recall_and_are_exact(spark, documents):
    rng = random.Random(9)
    vocabulary = [f"v{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([12, 20, 33])))) for i in range(12)]
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, k=30)
        copy = items[i % 12][1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 5, 9])):
            copy[rng.randrange(len(copy)):][:1] = []
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 1])] = [rng.choice(vocabulary + ["new"])]
        rows.append((i, " ".join(words[:15] + copy + words[15:])))
    want = {}
    for d, text in rows:
        words = text.split()
        for i, item in items:
            item = item.split()
            best = min((_distance(item, words[s:s + 2 * len(item)]), s) for s in range(len(words)))
            if best[0] <= len(item) * 20 // 100:
                want[d, i] = best[0]
    got = {(r.doc_id, r.item_id): r.edits
           for r in benchmark_matches(documents(rows), spark.createDataFrame(items, ITEM)).collect()}
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want) > 50
    assert all(got[k] >= want[k] for k in got)


@pytest.mark.parametrize("width, edits", [(5, 1), (15, 3), (30, 6), (59, 11)])
def test_copies_with_replaced_words_are_looked_up_at_the_wanted_rate(width, edits):
    rng = np.random.default_rng(width)
    items = rng.integers(1, 2**63, (4, width), np.uint64)
    index = WindowIndex(items, edits, 0.98)
    copies = np.repeat(items, 500, axis=0)
    for copy in copies:
        copy[rng.choice(width, edits, replace=False)] = rng.integers(1, 2**63, edits, np.uint64)
    window, item, _ = index.find(copies)
    assert len(window) >= 0.97 * len(copies)
    assert (item == window // 500).all()


def test_a_rate_out_of_reach_is_an_error():
    items = np.random.default_rng(2).integers(1, 2**63, (4, 40), np.uint64)
    with pytest.raises(ValueError, match="of the edited copies"):
        WindowIndex(items, 8, 0.98, most_tables=8)


def test_dropped_and_added_words_count_once(spark, documents):
    words = [f"w{i}" for i in range(15)]
    bench = spark.createDataFrame([(1, " ".join(words)), (2, "five words make this item")], ITEM)
    around = "other words stand before {} and some more follow after it"
    rows = [(1, around.format(" ".join(words[:4] + words[5:9] + words[10:]))),
            (2, around.format(" ".join(words[:4] + ["x", "y"] + words[4:9] + ["z"] + words[9:]))),
            (3, around.format("five words this item")), (4, around.format("five words make up this item")),
            (5, "five words make this"), (6, around.format("five make item"))]
    got = {(r.doc_id, r.item_id, r.first_word, r.edits) for r in benchmark_matches(documents(rows), bench).collect()}
    assert got == {(1, 1, 4, 2), (2, 1, 4, 3), (3, 2, 4, 1), (4, 2, 4, 1), (5, 2, 0, 1)}


def test_a_copy_belongs_to_its_own_document_only(spark, documents):
    items = [(i, " ".join(f"w{i}_{k}" for k in range(20 + i % 10))) for i in range(200)]
    rows = [row for i, text in items for row in ((2 * i, "nothing of the kind"), (2 * i + 1, text))]
    got = benchmark_matches(documents(rows).coalesce(1), spark.createDataFrame(items, ITEM)).collect()
    assert sorted(map(tuple, got)) == [(2 * i + 1, i, 0, 0) for i, _ in items]


def test_short_items_match_whole_lines(spark, documents):
    bench = spark.createDataFrame([(1, "Two plus two?"), (2, "Why"), (3, "two plus two"), (4, " "),
                                   (5, "six words are in this item")], ITEM)
    rows = [(1, "two plus two"), (2, "first line\n \n Two plus  two!\nlast line"), (3, "so two plus two"), (4, "two plus two is"),
            (5, "why"), (6, "why not"), (7, "two plus"), (8, "two"), (9, None), (10, "a line\nwhy?")]
    for some in (bench, bench.where("item_id < 5")):
        got = sorted(map(tuple, benchmark_matches(documents(rows).coalesce(1), some).collect()))
        assert got == [(1, 1, 0, 0), (1, 3, 0, 0), (2, 1, 2, 0), (2, 3, 2, 0), (5, 2, 0, 0), (10, 2, 2, 0)]


def test_odd_rows(spark, documents):
    item = "Which of these rivers, if any, flows north into the sea?"
    bench = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "too short"), (7, item)], ITEM)
    rows = [(1, None), (2, ""), (3, "x " * 50000 + item.upper() + " y"), (4, item[:-1]), (4, item[:-1]),
            (5, "nothing of the kind stands here at all today")]
    got = sorted(map(tuple, benchmark_matches(documents(rows), bench).collect()))
    assert got == [(3, 7, 50000, 0), (4, 7, 0, 0), (4, 7, 0, 0)]
    assert benchmark_matches(documents([]), bench).count() == 0
    assert benchmark_matches(documents(rows), bench.where("item_id = 9")).count() == 0
