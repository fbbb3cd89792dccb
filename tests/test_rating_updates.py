"""The table of current ratings under repeated, reordered and interrupted merges."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablekit.plans.ratings import current_folders, merge_latest, read_latest

SCHEMA = "user_id long, movie_id long, rating double, ts long"


@pytest.fixture
def events():
    rng = random.Random(4)
    return list({(rng.randrange(9), rng.randrange(5), rng.choice([0.5, 3.0, 5.0]), rng.randrange(20)) for _ in range(300)})


def _latest(events):
    seen = defaultdict(set)
    for user, movie, rating, ts in events:
        seen[user, movie].add((ts, rating))
    return sorted((*pair, max(e)[1], max(e)[0], len(e)) for pair, e in seen.items())


def _read(spark, table):
    return sorted(tuple(r) for r in read_latest(spark, table).collect())


def test_batches_in_any_order_and_twice(spark, tmp_path, events):
    table = str(tmp_path / "table")
    assert _read(spark, table) == []
    merged = []
    for batch in (events[200:], events[:120], events[100:210], events[:120], []):
        merge_latest(spark, table, spark.createDataFrame(batch, SCHEMA), buckets=4)
        merged += batch
        assert _read(spark, table) == _latest(merged)


def test_only_touched_buckets_are_written(spark, tmp_path, events):
    table = str(tmp_path / "table")
    merge_latest(spark, table, spark.createDataFrame(events, SCHEMA), buckets=4)
    before = current_folders(spark, table)[1]
    merge_latest(spark, table, spark.createDataFrame([(3, 3, 5.0, 99)], SCHEMA), buckets=4)
    after = current_folders(spark, table)[1]
    assert sum(before[b] != after[b] for b in before) == 1


def test_a_stop_before_the_record_changes_nothing(spark, tmp_path, events):
    table = str(tmp_path / "table")
    first, second = [spark.createDataFrame(e, SCHEMA) for e in (events[:150], events[150:])]
    merge_latest(spark, table, first, buckets=2)
    # Files of a merge that ended before its record was written.
    second.write.parquet(f"{table}/data-unfinished")
    assert _read(spark, table) == _latest(events[:150])
    merge_latest(spark, table, second, buckets=2)
    assert _read(spark, table) == _latest(events)
