"""Token ids of documents packed into rows of one length."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.words import text_column, text_slices
from tablekit.session import new_output_path

# Pieces in which the byte-level vocabularies split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BestFit:
    """Open rows by free space: a segment tree over capacities finds the tightest that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, space: int, change: int) -> None:
        node = self.leaves + space
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, row: int, space: int) -> None:
        self.open[space].append(row)
        self._add(space, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, space) with the least space of ``need`` or more."""
        node = self.leaves + need
        if not self.tree[node]:
            while node & 1 or not self.tree[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.tree[2 * node])
        space = node - self.leaves
        self._add(space, -1)
        return self.open[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Rows of indexes into ``lengths`` (each at most ``size``), longest placed first."""
    fit, rows = BestFit(size), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        row, space = fit.take(need) or (len(rows), size)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        fit.put(row, space - need)
    return rows


def _packer(ranks: bytes, size: int, end_id: int,
            buffer_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encodes the texts of one partition and packs them, some millions of tokens at a time."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            texts = text_column(batch, "text")
            for a, b in text_slices(texts):
                for doc, text in zip(batch.column("id")[a:b].to_pylist(), texts[a:b].to_pylist()):
                    ids.append(doc)
                    tokens.append(np.append(encoding.encode_to_numpy(text), end_id).astype(np.int32))
                    held += len(tokens[-1])
                if held >= buffer_tokens:
                    yield from rows(ids, tokens)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from rows(ids, tokens)

    def rows(ids: list[int | None], tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pieces = [(i, at, tokens[i][at:at + size]) for i in range(len(ids)) for at in range(0, len(tokens[i]), size)]
        packed = best_fit_decreasing(np.array([len(x) for _, _, x in pieces]), size)
        for k in range(0, len(packed), 500):
            some = packed[k:k + 500]
            order = [p for row in some for p in row]
            ends = pa.array(np.cumsum([0] + [len(row) for row in some]), pa.int32())
            lengths = np.array([len(pieces[p][2]) for p in order])
            used = np.array([sum(len(pieces[p][2]) for p in row) for row in some])
            offsets = pa.array(np.cumsum(np.append(0, used)), pa.int32())
            bounds = [np.cumsum([0] + [len(pieces[p][2]) for p in row]) for row in some]
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([pieces[p][2] for p in order]))),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(x) for x in bounds]), pa.int32()),
                                         pa.array(np.concatenate(bounds), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array([ids[pieces[p][0]] for p in order], pa.int64())),
                pa.ListArray.from_arrays(ends, pa.array([pieces[p][1] for p in order], pa.int64()))],
                ["token_ids", "position_ids", "segment_ends", "doc_ids", "doc_offsets"])

    return pack


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 2048, end_id: int = 50256, buffer_tokens: int = 4_000_000,
                   binary: bool = False) -> DataFrame:
    """Encode whole texts and pack them into rows of at most ``size`` tokens.

    Each document ends in ``end_id``; null and empty texts are that token alone.  A longer
    document is cut every ``size`` tokens.  Pieces are placed longest first into the row with
    the least space that still takes them.  Per row:

    * ``token_ids`` and ``position_ids``, the positions starting at 0 with each piece;
    * ``segment_ends``: 0 and the running total of piece lengths;
    * ``doc_ids`` and ``doc_offsets``: the document of each piece and its first token there.

    Sorting pieces by document and offset gives back every document's tokens; rows that share
    an id keep their own pieces.  Each task packs its own documents, ``buffer_tokens`` at a time,
    so nothing is shuffled and one row per buffer and task may stay part empty.

    With ``binary``, ``ids`` as in ``write_binary`` takes the place of ``token_ids``, padded with ``end_id``.

    ``vocabulary`` is a file of base64 tokens and ranks, by default the multilingual one in the
    folder named by TOKENIZER_DIR.  It is read once, where the job starts.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pack, to_binary = _packer(ranks, size, end_id, buffer_tokens), _to_binary(size, end_id)
    return texts.mapInArrow((lambda batches: to_binary(pack(batches))) if binary else pack,
                            ("ids binary, " if binary else "token_ids array<int>, ")
                            + "position_ids array<int>, segment_ends array<int>, doc_ids array<long>, doc_offsets array<long>")


def _to_binary(size: int, pad_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces ``token_ids``, the first column, by ``ids``: 32-bit id rows of equal length."""
    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(0)
            matrix = np.full((len(tokens), size), pad_id, "<i4")
            matrix[np.arange(size) < tokens.value_lengths().to_numpy()[:, None]] = tokens.flatten().to_numpy()
            ends = np.arange(len(tokens) + 1, dtype=np.int32) * (4 * size)
            ids = pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends), pa.py_buffer(matrix)])
            yield pa.RecordBatch.from_arrays([ids, *batch.columns[1:]], ["ids", *batch.schema.names[1:]])

    return to_bytes


def write_binary(packed: DataFrame, path: str, size: int = 2048, pad_id: int = 50256) -> None:
    """Write packed rows as a Parquet table of little-endian 32-bit id rows of equal length.

    Column ``ids`` holds ``4 * size`` bytes per row, padded with ``pad_id``: the column read in
    order is an id matrix.  The other columns of ``packed`` are kept beside it.
    """
    others = [f for f in packed.schema.fields if f.name != "token_ids"]
    schema = ", ".join(["ids binary", *[f"`{f.name}` {f.dataType.simpleString()}" for f in others]])
    (packed.select("token_ids", *[f.name for f in others]).mapInArrow(_to_binary(size, pad_id), schema)
     .write.parquet(path))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` as binary rows of 2048 tokens, written to a new shared folder."""
    path = new_output_path(spark, "packed")
    pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), binary=True).write.parquet(path)
    return spark.read.parquet(path)
