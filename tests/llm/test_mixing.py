"""Rates meet the targets, and posteriors find held-out domains of texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablekit.llm.mixing import document_rates, domain_posteriors, repeat_by_rate


def test_token_totals_meet_targets(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        a = rng.choice([0.98, 0.9, 0.1, 0.5])
        b = round((1 - a) * rng.random(), 2)
        rows.append((i, rng.randrange(0, 900), [a, b, round(1 - a - b, 2)]))
    scored = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    targets = {"x": 0.5, "y": 0.3, "z": 0.2}
    got = document_rates(scored, targets).collect()
    total = sum(n for _, n, _ in rows)
    assert min(r.rate for r in got) >= 0
    for k, want in enumerate(targets.values()):
        assert sum(r.rate * r.n_tokens * r.posterior[k] for r in got) / total == pytest.approx(want, abs=0.02)


def test_posteriors_on_held_out_documents(spark, documents):
    rng = random.Random(8)
    words = {"sea": ["harbour", "sail", "tide", "anchor"], "farm": ["plough", "barn", "harvest", "tractor"]}
    both = ["the", "and", "of", "day", "man"]
    rows = [(i, " ".join(rng.choices(both + words[("sea", "farm")[i % 2]], k=30))) for i in range(300)]
    rows += [(900, None), (901, ""), (None, "tide"), (902, "sail " * 40000)]
    labelled = spark.createDataFrame([(i, ("sea", "farm")[i % 2]) for i in range(150)] + [(None, "sea"), (3, None)],
                                     "doc_id long, domain string")
    scored = domain_posteriors(documents(rows), labelled, ["sea", "farm"])
    got = scored.where("doc_id between 150 and 299").collect()
    assert sum((r.posterior[r.doc_id % 2] > 0.5) for r in got) >= 0.95 * len(got)
    assert scored.count() == len(rows)
    assert {r.doc_id: r.n_tokens for r in scored.where("doc_id >= 900").collect()} == {900: 0, 901: 0, 902: 40000}
    empty = domain_posteriors(documents([]), labelled, ["sea", "farm"])
    assert document_rates(empty, {"sea": 1.0, "farm": 1.0}).count() == 0


def test_copies_follow_rates(spark):
    rated = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 * 0.75).alias("rate"))
    got = dict(repeat_by_rate(rated).groupBy("rate").count().collect())
    assert 0.0 not in got and got[0.75] == pytest.approx(750, abs=60) and got[1.5] == pytest.approx(1500, abs=60)
