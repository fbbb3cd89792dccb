"""Packed rows give back every document's tokens, and rows are filled as a plain search would."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import tiktoken

from tablekit.llm.packing import PATTERN, best_fit_decreasing, pack_documents, packed_documents, write_binary


def _encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_round_trip(spark, documents, tmp_path):
    texts = [None, "", "one two", "é ü \n\n x  <|endoftext|>", "long text " * 3000, "a" * 5000, "\U0001f600 tab\t"]
    rows = [(i + 2**33, t) for i, t in enumerate(texts)] + [(5, f"text number {i} " * (i % 90)) for i in range(200)]
    packed = pack_documents(documents(rows), size=128)
    pieces = defaultdict(list)
    for r in packed.collect():
        assert r.segment_ends[-1] == len(r.token_ids) == len(r.position_ids) <= 128
        for k, (doc, offset) in enumerate(zip(r.doc_ids, r.doc_offsets)):
            a, b = r.segment_ends[k:k + 2]
            assert r.position_ids[a:b] == list(range(b - a))
            pieces[doc].append((offset, r.token_ids[a:b]))
    encoding = _encoding()
    for doc, text in rows[:len(texts)]:
        tokens = [t for _, piece in sorted(pieces[doc]) for t in piece]
        assert tokens[-1] == 50256 and encoding.decode(tokens[:-1]) == (text or "")
    assert sum(offset == 0 for offset, _ in pieces[5]) == 200
    write_binary(packed, str(tmp_path / "ids"), size=128)
    written = spark.read.parquet(str(tmp_path / "ids")).collect()
    matrix = [np.frombuffer(r.ids, "<i4") for r in written]
    assert {len(x) for x in matrix} == {128}
    assert all((x[r.segment_ends[-1]:] == 50256).all() for x, r in zip(matrix, written))
    assert (sorted(x[:r.segment_ends[-1]].tolist() for x, r in zip(matrix, written))
            == sorted(r.token_ids for r in packed.collect()))
    assert pack_documents(documents([])).count() == 0


def test_documents_end_in_a_written_id_matrix(spark, small_dir):
    rows = packed_documents(spark, small_dir)
    assert rows.inputFiles()[0].endswith(".parquet") and "documents.parquet" not in rows.inputFiles()[0]
    assert {len(r.ids) for r in rows.collect()} == {4 * 2048}
    ids = {i for r in rows.collect() for i in r.doc_ids}
    assert ids == {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_best_fit_matches_plain_search():
    lengths = np.random.default_rng(1).integers(1, 65, 400)
    spaces, want = [], []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [s for s in spaces if s >= lengths[i]]
        spaces.append(64)
        if fits:
            spaces.pop()
            spaces.remove(min(fits))
        spaces.append((min(fits) if fits else 64) - lengths[i])
        if not fits:
            spaces.remove(64)
        want.append(i)
    rows = best_fit_decreasing(lengths, 64)
    assert sorted(i for row in rows for i in row) == sorted(want)
    assert sorted(64 - sum(lengths[row]) for row in rows) == sorted(spaces)
