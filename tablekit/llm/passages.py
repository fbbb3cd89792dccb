"""Passages that documents repeat word for word, found through consistently named word groups."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.words import Words, mix, split_words, text_column, text_slices, window_hashes
from tablekit.session import ensure_checkpoint_dir, new_output_path

_ONE, _C, _D = np.uint64(1), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# A group's name depends on the four words on either side of its middle boundary.
_REACH = 4


def group_names(words: Words) -> np.ndarray:
    """Names of the word groups around some word boundaries, 0 at the others.

    Two rounds of pair naming: every symbol is a left or a right one by a bit of its name, and
    a left one followed by a right one becomes a new symbol.  Names are hashes of what they
    stand for, so equal passages get equal symbols in every document without a shared table,
    except near their edges.  Each remaining boundary is then named by the two symbols at it;
    the number of words they cover is in the top bits, so that longer groups compare as larger.
    Boundaries are never more than four words apart.
    """
    symbol, start = words.hashes, np.arange(len(words.hashes))
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    for step in (1, 2):
        right = mix(symbol + np.uint64(step)) & _ONE == 1
        merged = np.flatnonzero(~right[:-1] & right[1:] & (text[:-1] == text[1:]))
        symbol = symbol.copy()
        symbol[merged] = mix(symbol[merged] * _C + symbol[merged + 1] * _D + np.uint64(step))
        keep = np.ones(len(symbol), bool)
        keep[merged + 1] = False
        symbol, start, text = symbol[keep], start[keep], text[keep]
    names = np.zeros(len(words.hashes), np.uint64)
    if len(symbol) > 1:
        span = np.diff(np.append(start, len(words.hashes)))
        covered = np.minimum(span[:-1] + span[1:], 15).astype(np.uint64)
        pair = mix(symbol[:-1] * _C + symbol[1:] * _D) >> np.uint64(4) | covered << np.uint64(60)
        inner = text[:-1] == text[1:]
        names[start[1:][inner]] = pair[inner]
    return names


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """For the window at every word, the largest name that its own words determine."""
    reach = width - 2 * _REACH + 1
    best, have = names[_REACH:], 1
    while have < reach:
        step = min(have, reach - have)
        best, have = np.maximum(best[:-step], best[step:]), have + step
    return best


def _windows(words: Words, width: int) -> np.ndarray:
    """Starts of all windows that lie within one text."""
    inside = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(inside)) + width <= inside)


def _ragged(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(v) for v in values]), pa.int32()),
                                    pa.array(np.concatenate(values) if values else [], kind))


def _reader(width: int):
    """Per text: a key of its words and the names that its windows go by, those it holds twice apart."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for a, b in text_slices(texts):
                words = split_words(texts[a:b])
                names, at = group_names(words), _windows(words, width)
                best = window_names(names, width)[at] if len(at) else names[:0]
                cut = np.searchsorted(at, words.first)
                once, twice = [], []
                for i in range(b - a):
                    used = np.unique(best[cut[i]:cut[i + 1]])
                    found = np.sort(names[words.first[i]:words.first[i + 1]])
                    again = np.isin(used, found[1:][found[1:] == found[:-1]])
                    once.append(used[~again].view(np.int64))
                    twice.append(used[again].view(np.int64))
                keys = [int.from_bytes(hashlib.blake2b(words.hashes[x:y].tobytes(), digest_size=8).digest(), "little", signed=True)
                        for x, y in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("id")[a:b], batch.column("digest")[a:b], pa.array(keys, pa.int64()),
                                                  _ragged(once, pa.int64()), _ragged(twice, pa.int64())],
                                                 ["id", "digest", "key", "once", "twice"])
    return read


def _candidates(words: Words, i: int, width: int, best: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Windows of text ``i``, as word numbers within it, whose name occurs elsewhere too."""
    count = int(words.counts[i]) - width + 1
    here = best[words.first[i]:words.first[i] + max(count, 0)]
    return np.flatnonzero(np.isin(here, shared))


def _lister(width: int):
    """The windows that may be repeats, by 128 bits of their content."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, shared = text_column(batch, "text"), batch.column("shared")
            for a, b in text_slices(texts):
                words = split_words(texts[a:b])
                best = window_names(group_names(words), width)
                hashes = [window_hashes(words.hashes, width, seed) for seed in (1, 2)]
                found = [_candidates(words, i, width, best, np.asarray(shared[a + i].values).view(np.uint64)) for i in range(b - a)]
                rows = pa.array(np.repeat(np.arange(a, b), [len(f) for f in found]))
                place = np.concatenate([f + words.first[i] for i, f in enumerate(found)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[place].view(np.int64)) for h in hashes]
                    + [batch.column("id").take(rows), batch.column("digest").take(rows), pa.array(np.concatenate(found), pa.int32())],
                    ["h1", "h2", "id", "digest", "at"])
    return windows


def _remover(width: int):
    """Word counts and the text that is left of every document."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            shared, first, copy = batch.column("shared"), batch.column("first"), batch.column("copy").to_pylist()
            for a, b in text_slices(texts):
                words = split_words(texts[a:b])
                best = window_names(group_names(words), width)
                removed, kept = [], []
                for i in range(b - a):
                    x, n = int(words.first[i]), int(words.counts[i])
                    change = np.zeros(n + 1, np.int64)
                    if copy[a + i] and n >= width:
                        change[0] = 1
                    elif shared[a + i].is_valid:
                        at = _candidates(words, i, width, best, np.asarray(shared[a + i].values).view(np.uint64))
                        if first[a + i].is_valid:
                            at = np.setdiff1d(at, np.asarray(first[a + i].values), assume_unique=True)
                        change[at] += 1
                        change[at + width] -= 1
                    stay = np.flatnonzero(np.cumsum(change)[:n] == 0)
                    removed.append(n - len(stay))
                    spans = zip(words.starts[x + stay].tolist(), words.ends[x + stay].tolist())
                    data = words.data.tobytes() if i == 0 else data
                    kept.append(b" ".join([data[s:e] for s, e in spans]))
                yield pa.RecordBatch.from_arrays([batch.column("id")[a:b], pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])
    return remove


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Remove every word inside a passage of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one; passages are
    judged on the input.  Returns ``<id_col>, n_words, n_removed, kept`` with one row per input row;
    ``kept`` has the remaining words joined by single spaces.  Null and empty texts have no words.
    Rows without an id come last; equal rows are one document and fare alike, and
    of different texts with one id the one with the smaller checksum counts as earlier.

    1. Texts with the same words are one document and its copies, which go whole.
    2. Every passage goes by a group of words inside it, named alike in all documents.  Only
       passages whose group occurs twice or more are looked at further.
    3. Those are compared by 128 bits of their full content, and the earliest of equals stays.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    last = 2**63 - 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("digest", F.coalesce(F.xxhash64("text"), F.lit(0)))
    path = new_output_path(spark, "passages")
    texts.mapInArrow(_reader(width), "id long, digest long, key long, once array<long>, twice array<long>").write.parquet(f"{path}/names")
    read = spark.read.parquet(f"{path}/names")
    originals = read.groupBy("key").agg(F.min("id").alias("original"))
    alone = read.join(originals, "key").where("id = original").dropDuplicates(["id", "digest"])
    names = (alone.select("id", "digest", F.explode("once").alias("name"), F.lit(1).alias("n"))
             .union(alone.select("id", "digest", F.explode("twice"), F.lit(2))))
    repeated = names.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name")
    (names.join(repeated, "name").groupBy("id", "digest").agg(F.collect_list("name").alias("shared"))
     .write.parquet(f"{path}/shared"))
    shared = spark.read.parquet(f"{path}/shared")
    listed = (texts.join(shared, ["id", "digest"]).dropDuplicates(["id", "digest"])
              .mapInArrow(_lister(width), "h1 long, h2 long, id long, digest long, at int"))
    first = (listed.groupBy("h1", "h2").agg(F.min(F.struct("id", "digest", "at")).alias("w")).select("w.*")
             .groupBy("id", "digest").agg(F.collect_list("at").alias("first")))
    known = (read.select("id", "digest", "key").distinct().join(originals, "key")
             .withColumn("copy", F.col("id") > F.col("original"))
             .join(shared, ["id", "digest"], "left").join(first, ["id", "digest"], "left"))
    return (texts.join(known, ["id", "digest"]).select("id", "text", "copy", "shared", "first")
            .mapInArrow(_remover(width), "id long, n_words long, n_removed long, kept string")
            .select(F.when(F.col("id") < last, F.col("id")).alias(id_col), "n_words", "n_removed", "kept"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of ``documents`` and a checksum of what is left without repeated passages."""
    kept = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
