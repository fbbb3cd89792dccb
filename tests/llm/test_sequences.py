"""Pieces give back every document's ids and lie in their sequences without gaps or overlaps."""

from __future__ import annotations

import os
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm.bin_completion import best_fit, complete_bins, fillings, least_bins
from tablekit.llm.sequences import document_pieces, pack_pieces, packed_pieces


def _check_places(rows, size):
    ordered = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    ids = []
    for sequence, pieces in groupby(ordered, key=lambda r: r.sequence_id):
        end = 0
        for r in pieces:
            assert r.offset == end
            end += r.length
        assert end <= size
        ids.append(sequence)
    assert ids == list(range(len(ids)))
    return len(ids)


def test_round_trip(spark, documents):
    texts = [None, "", "one two", "é ü \n\n x  <|endoftext|>", "long text " * 3000, "a" * 5000, "\U0001f600 tab\t"]
    rows = [(i + 2**33, t) for i, t in enumerate(texts)] + [(5, f"text number {i} " * (i % 30)) for i in range(100)]
    packed = pack_pieces(document_pieces(documents(rows), size=64), size=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc, text in rows[:len(texts)]:
        pieces = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert all(r.length == 64 for r in pieces[1:])
        ids = [int(i) for r in pieces for i in np.frombuffer(r.ids, "<u4")]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert sum(r.doc_id == 5 and r.piece == 0 for r in packed) == 100
    _check_places(packed, 64)
    assert pack_pieces(document_pieces(documents([]))).count() == 0


def test_whole_table(spark, small_dir):
    rows = packed_pieces(spark, small_dir).collect()
    used = _check_places(rows, 1024)
    assert used <= 1.01 * sum(r.length for r in rows) / 1024 + 1
    assert {r.doc_id for r in rows} == {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_one_common_length(spark):
    """Most pieces share a length; carried columns come back unchanged."""
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).alias("start"),
                                      F.when(F.col("id") % 10 == 0, 9).otherwise(1).alias("length"), F.col("id").alias("_place2"))
    rows = pack_pieces(pieces, size=10).collect()
    assert _check_places(rows, 10) == 540 and all(r._place2 == r.doc_id for r in rows)


def _fewest(lengths, size):
    """Fewest bins by trying every place for every piece."""
    def fits(i, bins):
        if i == len(lengths):
            return True
        for k in range(len(bins)):
            if bins[k] >= lengths[i] and bins[k] not in bins[:k]:
                bins[k] -= lengths[i]
                if fits(i + 1, bins):
                    return True
                bins[k] += lengths[i]
        return False
    return next(n for n in range(len(lengths) + 1) if fits(0, [size] * n))


@pytest.mark.parametrize("seed", range(40))
def test_fewest_bins(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(8, 40))
    lengths = sorted(rng.integers(2, size // 2 + 3, int(rng.integers(0, 11))).tolist(), reverse=True)
    counts = np.bincount(lengths, minlength=size + 1).tolist()
    found = complete_bins(counts, size)
    used = [0] * (size + 1)
    for filling, bins in found.items():
        assert sum(filling) <= size
        for length in filling:
            used[length] += bins
    assert used == counts
    assert least_bins(counts, size) <= found.total() <= best_fit(counts, size).total()
    assert found.total() == _fewest(lengths, size)


def test_search_beats_best_fit():
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6]
    counts = np.bincount(lengths, minlength=61).tolist()
    assert (best_fit(counts, 60).total(), complete_bins(counts, 60).total()) == (4, 3)


def test_fillings_leave_out_dominated_sets():
    """A single 6 uses the space as well as 3 and 3 and keeps the smaller pieces."""
    assert next(fillings([0, 0, 0, 2, 2, 0, 1], 6, 6)) == (6,)
    assert (3, 3) not in fillings([0, 0, 0, 2, 2, 0, 1], 6, 6)
