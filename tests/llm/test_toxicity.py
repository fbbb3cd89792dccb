"""Nearest examples against a full comparison, and held-out accuracy on made-up insults."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from tablekit.llm.toxicity import BlockMaxIndex, toxicity_scores

LABELS = "doc_id long, toxic int, text string"


def test_index_finds_the_nearest():
    rng = np.random.default_rng(2)
    dense = rng.integers(0, 4, (300, 12)) * (rng.random((300, 12)) < 0.3)
    dense = dense[dense.any(axis=1)]
    example, feature = np.nonzero(dense)
    idf = rng.random(12) + 0.5
    index = BlockMaxIndex(np.arange(12, dtype=np.uint64), idf, example, feature, dense[example, feature],
                          np.zeros(len(dense)), np.arange(len(dense)), block=16)
    vectors = np.where(dense > 0, 1 + np.log(np.maximum(dense, 1)), 0) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(40):
        used = np.flatnonzero(dense[i])
        cosine, found = index.nearest(used, dense[i][used], 7)
        want = np.sort(vectors @ vectors[i])[::-1][:7]
        assert np.allclose(cosine, want[want > 0][:len(cosine)]) and len(cosine) == min(7, (want > 0).sum())
        assert np.allclose(vectors[found] @ vectors[i], cosine)


def test_held_out_accuracy_and_odd_rows(spark, documents):
    rng = random.Random(6)
    common, insults = [f"plain{chr(97 + i)}word" for i in range(26)], ["dolt", "nitwit", "oaf"]
    rows = []
    for i in range(600):
        words = rng.choices(common, k=rng.randrange(20, 80))
        if i % 5 == 0:
            words[rng.randrange(20)] = rng.choice(insults) + rng.choice(["", "!", ","])
        rows.append((i, " ".join(words)))
    rows += [(1001, None), (1002, ""), (1003, "plainaword " * 30000 + "OAF"), (None, "you dolt"), (7, rows[7][1])]
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(300)] + [(None, 1, "x"), (4, None, "x")], LABELS)
    got = toxicity_scores(documents(rows), labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in held) >= 0.98 * len(held)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[1001] < 0.3 and by_id[1002] < 0.3 and by_id[1003] >= 0.3 and by_id[None] >= 0.3
    assert toxicity_scores(documents([]), labels).count() == 0
    assert {r.score for r in toxicity_scores(documents(rows[:3]), labels.where("false")).collect()} == {0.0}


def _expected_scores(rows, toxic, k=15, doubt=2.0):
    """Scores from a comparison of every text with every example."""
    features = {i: Counter([("word", w) for w in text.split()] + [("stem", w[:5]) for w in text.split() if len(w) > 5])
                for i, text in rows}
    n, bad = len(toxic), sum(toxic.values())
    weight = {}
    for f in set().union(*(features[i] for i in toxic)):
        held = [toxic[i] for i in toxic if f in features[i]]
        x, y = sum(held) + 0.5, len(held) - sum(held) + 0.5
        odds = math.log(x / (bad + 1)) - math.log(y / (n - bad + 1)) - doubt * math.sqrt(1 / x + 1 / y)
        if odds > 0:
            weight[f] = math.log(1 + n / len(held)) * odds
    vectors = {}
    for i, counts in features.items():
        v = {f: (1 + math.log(c)) * weight[f] for f, c in counts.items() if f in weight}
        vectors[i] = {f: x / math.sqrt(sum(y * y for y in v.values())) for f, x in v.items()}
    rest = [toxic[i] for i in toxic if not vectors[i]]
    prior = sum(rest) / max(len(rest), 1)
    out = {}
    for i, v in vectors.items():
        near = sorted((-sum(x * vectors[j].get(f, 0) for f, x in v.items()), j) for j in toxic)[:k]
        total = -sum(c for c, _ in near)
        out[i] = (0.5 * prior - sum(c * toxic[j] for c, j in near)) / (total + 0.5)
    return out


def test_scores_match_a_full_comparison_on_a_small_table(spark, documents):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices([f"plain{c}" for c in "abcdefghijklmnop"], k=12) + rng.choices(["dolt", "oaf", "twit"], k=2) * (i % 6 == 0)))
            for i in range(90)]
    toxic = {i: int(i % 6 == 0) for i in range(60)}
    labels = spark.createDataFrame([(i, t, "x") for i, t in toxic.items()], LABELS)
    got = {r.doc_id: r.score for r in toxicity_scores(documents(rows), labels).collect()}
    want = _expected_scores(rows, toxic)
    assert len({round(x, 6) for x in want.values()}) > 2
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-6 for i in want)
