"""Documents as token pieces laid into as few fixed-size sequences as the search finds."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bin_completion import complete_bins
from tablekit.llm.packing import PATTERN
from tablekit.llm.words import text_column, text_slices
from tablekit.operators.ordering import group_index
from tablekit.session import new_output_path

SLOTS = "length int, slots array<struct<first:long, copies:long, sequence:long, offset:long>>"


def document_pieces(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of whole texts, each ended by ``end_id``, in pieces of at most ``size`` tokens.

    Only longer documents are cut: the first piece takes the remainder and all others are full.
    Null and empty texts are the end id alone; names of special tokens in a text are plain text.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids`` (little-endian 32-bit ids).  Documents that share an id or have none
    each keep their own pieces; further columns of ``docs`` play no part.

    ``vocabulary`` is a file of base64 tokens and ranks, by default byte_bpe_50k.tiktoken in the
    folder named by TOKENIZER_DIR.  It is read once, where the job starts.  The ids are those of the
    tokenizer file byte_bpe_50k.json beside it, found in about an eighth of the time.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        for batch in batches:
            texts = text_column(batch, "text")
            for a, b in text_slices(texts):
                tokens = [np.append(encoding.encode_to_numpy(t, disallowed_special=()), np.uint32(end_id)).astype("<u4")
                          for t in texts[a:b].to_pylist()]
                lengths = np.array([len(t) for t in tokens])
                pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = lengths[doc] - (pieces[doc] - 1 - piece) * size
                start = np.maximum(stop - size, 0)
                edges = np.append(0, np.cumsum(stop - start)) * 4
                ids = pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.concatenate(tokens))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(stop - start), ids], ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _slots(spark: SparkSession, counts: dict[int, int], size: int) -> DataFrame:
    """Per length, the places for its pieces in the order in which these are numbered."""
    used: dict[int, int] = defaultdict(int)
    slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    sequence = 0
    for filling, bins in complete_bins([counts.get(n, 0) for n in range(size + 1)], size).items():
        offset = 0
        for length in sorted(set(filling), reverse=True):
            copies = filling.count(length)
            slots[length].append((used[length], copies, sequence, offset))
            used[length] += copies * bins
            offset += copies * length
        sequence += bins
    return spark.createDataFrame([*slots.items()], SLOTS)


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Lay pieces of ``length`` 1 to ``size`` into few sequences; adds ``sequence_id`` and ``offset``.

    Only the number of pieces of each length, ``size`` rows at most, goes to the search for
    fillings (see :func:`complete_bins`), so one packing covers all pieces of the table at any
    scale.  Pieces are then numbered within their length and take the places of that number.
    Sequences are numbered from 0 and have no gaps.

    ``pieces`` needs ``doc_id``, ``piece``, ``start`` and ``length``; other columns, such as
    ``ids``, are carried along.  The pieces are written once to the shared folder.
    """
    spark = pieces.sparkSession
    path = new_output_path(spark, "pieces")
    pieces.write.parquet(path)
    stored = spark.read.schema(pieces.schema).parquet(path)
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    numbered = group_index(stored, ["length"], ["doc_id", "piece"], "_place", "_all")
    slot = F.element_at(F.filter("slots", lambda s: s["first"] <= F.col("_place")), -1)
    place = F.col("_place") - F.col("_slot.first")
    return (numbered.join(F.broadcast(_slots(spark, counts, size)), "length")
            .withColumn("_slot", slot)
            .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")],
                    (F.col("_slot.sequence") + F.floor(place / F.col("_slot.copies"))).alias("sequence_id"),
                    (F.col("_slot.offset") + place % F.col("_slot.copies") * F.col("length")).alias("offset")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all ``documents`` with a checksum of their ids and their place in sequences of 1024 tokens."""
    pieces = document_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
