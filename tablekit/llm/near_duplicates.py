"""Near-duplicate documents: MinHash banding, exact verification, connected components."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.words import Words, mix, split_words, text_column, text_slices, window_hashes
from tablekit.session import ensure_checkpoint_dir, new_output_path


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted, and where each text's set begins.

    A text with fewer than ``width`` words has its whole word sequence as one shingle; a
    text without words has none.
    """
    grams = window_hashes(words.hashes, width)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            found = np.sort(grams[a:b - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(window_hashes(words.hashes[a:b], b - a, seed=b - a) if b > a else grams[:0])
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(sets) if sets else grams[:0]), first


def _signer(width: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: size and key of its shingle set and one bucket per band of its signature."""
    rng = np.random.default_rng(20011)
    factors = rng.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, bands * rows, np.uint32)

    def buckets(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
        narrow = (shingles >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(first), bands), np.uint64)
        for band in range(bands):
            joined = np.full(len(first), band + 1, np.uint64)
            for k in range(band * rows, (band + 1) * rows):
                joined = mix(joined + np.minimum.reduceat(narrow * factors[k] + shifts[k], first))
            out[:, band] = joined
        return out

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for a, b in text_slices(texts):
                shingles, first = shingle_sets(split_words(texts[a:b], lower=True), width)
                sizes = np.diff(first)
                some = sizes > 0
                keys = [hashlib.blake2b(shingles[x:y].tobytes(), digest_size=16).digest() if y > x else None
                        for x, y in zip(first[:-1].tolist(), first[1:].tolist())]
                values = buckets(shingles, first[:-1][some]) if some.any() else np.zeros((0, bands), np.uint64)
                ends = np.concatenate([[0], np.cumsum(some) * bands]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64)))],
                    ["id", "n_shingles", "set_key", "buckets"])

    return sign


def _verifier(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the pairs whose full shingle sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = text_column(batch, "text"), text_column(batch, "other_text")
            keep = np.zeros(len(left), bool)
            for a, b in text_slices(left, 1 << 19):
                sets, first = shingle_sets(split_words(left[a:b], lower=True), width)
                others, start = shingle_sets(split_words(right[a:b], lower=True), width)
                for i in range(b - a):
                    x, y = sets[first[i]:first[i + 1]], others[start[i]:start[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[a + i] = both and 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["u", "v"]).filter(pa.array(keep))

    return verify


def _shingler(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingle set of every text as one binary value."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for a, b in text_slices(texts):
                found, first = shingle_sets(split_words(texts[a:b], lower=True), width)
                sets = pa.Array.from_buffers(pa.binary(), b - a, [
                    None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([batch.column("id")[a:b], sets], ["member", "shingles"])

    return shingle


def _linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join the components of one block of nodes, no more of them than it has nodes."""
    def link(block: pa.Table) -> pa.Table:
        nodes, groups = block["node"].to_numpy(), block["component"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
        owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(sets), len(sets)))
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[owner[a:b], column[a:b] - start] = 1
            both += holds @ holds.T
        linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
        linked |= groups[:, None] == groups
        left, links = np.ones(len(sets), bool), [(nodes[:0], nodes[:0])]
        while left.any():
            edge = np.array([left.argmax()])
            while len(edge):
                left[edge] = False
                reached = linked[edge] & left
                found = np.flatnonzero(reached.any(axis=0))
                source = edge[reached[:, found].argmax(axis=0)]
                new = groups[source] != groups[found]
                links.append((nodes[source[new]], nodes[found[new]]))
                edge = found
        return pa.table([np.concatenate(x) for x in zip(*links)], ["u", "v"])

    return link


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                          percent: int = 80, bands: int = 36, rows: int = 6) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are taken after folding A-Z; a shingle is ``width`` consecutive words.  Returns
    ``<id_col>, n_shingles, component_id, kept`` with one row per input row: the component is
    the smallest id reachable over links, and only the row carrying that id is kept.

    1. Texts with equal shingle sets are one node from here on, named by their smallest id.
    2. ``bands * rows`` universal hash minima per set make ``bands`` buckets; at the default
       sizes a pair of similarity 0.8 misses every common bucket once in 50,000 times.
    3. Each node is compared with the first node it shares a bucket with, so a large group of
       copies costs one comparison each.
    4. Buckets that still hold different components are compared in blocks of a bounded size: a
       task counts the shingles that all pairs of a block share in one matrix product and hands
       on only links that join components.  This work alone grows with the square of a bucket,
       spread over as many tasks as there are pairs of blocks.
    5. Every comparison uses the full sets of the whole texts.

    Null and empty texts have no shingles, link with nothing and are kept.  Rows that share an
    id are one document.  A row without an id takes the component of its equals, null when
    none has an id.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    path = new_output_path(spark, "near_duplicates")
    (texts.mapInArrow(_signer(width, bands, rows), "id long, n_shingles long, set_key binary, buckets array<long>")
     .write.parquet(f"{path}/signed"))
    signed = spark.read.parquet(f"{path}/signed")

    nodes = (signed.where("set_key is not null and id is not null").groupBy("set_key")
             .agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"), F.first("buckets").alias("buckets")))
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members.join(shared.select("bucket", "leader"), "bucket").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    (texts.join(shared.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
     .write.parquet(f"{path}/texts"))
    candidates = spark.read.parquet(f"{path}/texts")

    first = shared.where("node > leader").groupBy("node").agg(F.min("leader").alias("leader"))
    links = _confirmed(candidates, first.select(F.col("leader").alias("u"), F.col("node").alias("v")), width, percent)
    groups = connected_components(links).checkpoint()
    more = _across_groups(shared, groups, candidates, width, percent).checkpoint()
    if not more.isEmpty():
        groups = connected_components(
            more.union(groups.select(F.col("component").alias("u"), F.col("node").alias("v")))).checkpoint()

    of_set = (nodes.select("set_key", "node").join(groups, "node", "left")
              .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (signed.join(of_set, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _across_groups(shared: DataFrame, groups: DataFrame, texts: DataFrame, width: int, percent: int,
                   block_nodes: int = 512, block_shingles: int = 2_000_000) -> DataFrame:
    """Links between nodes that share a bucket but no component, enough of them to join these components."""
    placed = (shared.select("bucket", "node", "size").join(groups, "node", "left")
              .select("bucket", "node", "size", F.coalesce("component", "node").alias("component")))
    key = F.xxhash64("node")
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.count("node").alias("nodes"),
        F.sum("size").alias("shingles"), F.bit_xor(key).alias("x"),
        F.sum(key.cast("decimal(20,0)")).alias("y")).where("a < b")
    # Bands often put the same nodes together again; one bucket of each such set is enough.
    once = mixed.groupBy("nodes", "shingles", "x", "y").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.greatest(F.col("nodes") / block_nodes, F.col("shingles") / block_shingles)).cast("int").alias("blocks"))
    own, other = F.pmod(key, F.col("blocks")).cast("int"), F.col("other")
    blocks = (placed.join(once, "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", "node", "component", F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    sets = (texts.join(blocks.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
            .mapInArrow(_shingler(width), "member long, shingles binary"))
    return (blocks.join(sets, F.col("node") == F.col("member"))
            .select("bucket", "low", "high", "node", "component", "shingles")
            .groupBy("bucket", "low", "high").applyInArrow(_linker(percent), "u long, v long"))


def _confirmed(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    both = (pairs.join(texts.toDF("v", "text"), "v")
            .join(texts.toDF("u", "other_text"), "u").select("u", "v", "text", "other_text"))
    return both.mapInArrow(_verifier(width, percent), "u long, v long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents`` on four-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
