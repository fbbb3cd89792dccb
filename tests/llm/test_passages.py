"""Kept words against a plain search for earlier windows."""

from __future__ import annotations

import random
import re

from tablekit.llm.passages import without_repeated_passages


def _expected(rows, width=20):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_matches_plain_search(spark, documents):
    rng = random.Random(21)
    vocabulary = [f"v{i}" for i in range(50)] + ["the"] * 20
    passages = [rng.choices(vocabulary, k=rng.choice([19, 20, 21, 35, 80])) for _ in range(15)]
    passages += [["a"] * 45, ["a", "b"] * 25, list("abcdefg") * 9]
    rows = [(0, None), (1, ""), (2, "x y"), (3, "long " * 30000), (4, " ".join(map(str, range(40)))), (5, " ".join(map(str, range(40))))]
    for i in range(120):
        words = []
        for _ in range(rng.randrange(1, 4)):
            words += rng.choices(vocabulary, k=rng.randrange(30)) + rng.choice(passages)[rng.choice([0, 0, 3]):]
        rows.append((i + 10, "\n".join(words)))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(documents(rows)).collect()}
    want = _expected(rows)
    assert {k for k in want if got[k] != want[k]} == set()
    assert len(got) == len(want)


def test_repeated_rows_missing_ids_and_empty_table(spark, documents):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(7, text), (7, text), (None, text), (None, None)]
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in without_repeated_passages(documents(rows)).collect())
    assert got == [("7", 25, 0), ("7", 25, 0), ("None", 0, 0), ("None", 25, 25)]
    assert without_repeated_passages(documents([])).count() == 0
