"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.decontamination import word_edges
from tablekit.llm.words import hash_spans, split_words, text_column, text_slices

_STEM_BYTES = 5


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of every text, and the text each belongs to: words and their stems."""
    words = split_words(column, lower=True)
    starts, lengths = word_edges(words)
    text = np.repeat(np.arange(len(column)), words.counts)
    long = np.flatnonzero(lengths > _STEM_BYTES)
    stems = hash_spans(words.data, starts[long], np.full(len(long), _STEM_BYTES)) ^ np.uint64(1)
    return np.concatenate([hash_spans(words.data, starts, lengths), stems]), np.concatenate([text, text[long]])


def _emit_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of every labelled text with their counts."""
    for batch in batches:
        texts = text_column(batch, "text")
        for a, b in text_slices(texts):
            features, text = _features(texts[a:b])
            order = np.lexsort([features, text])
            features, text = features[order], text[order]
            first = np.flatnonzero(np.concatenate([[True], (features[1:] != features[:-1]) | (text[1:] != text[:-1])])
                                   if len(text) else [])
            rows = pa.array(a + text[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("toxic").take(rows),
                 pa.array(features[first].view(np.int64)), pa.array(np.diff(np.append(first, len(text))))],
                ["id", "toxic", "feature", "times"])


class BlockMaxIndex:
    """Inverted index of unit vectors; blocks of examples carry the largest weight per feature.

    A query reads blocks in the order of the best cosine they could hold and stops when the
    next block cannot match the examples found, so the nearest ones are exact.
    """

    def __init__(self, features: np.ndarray, idf: np.ndarray, examples: np.ndarray, feature: np.ndarray,
                 times: np.ndarray, labels: np.ndarray, ids: np.ndarray, block: int = 4096):
        self.features, self.idf, self.labels, self.ids, self.block = features, idf, labels, ids, block
        weight = (1 + np.log(times)) * idf[feature]
        weight /= np.sqrt(np.bincount(examples, weight**2, len(labels)))[examples]
        order = np.lexsort([examples, feature])
        self.examples, self.weight, feature = examples[order], weight[order], feature[order]
        blocks = -(-len(labels) // block)
        cell = feature * blocks + self.examples // block
        self.first = np.searchsorted(cell, np.arange(len(features) * blocks + 1))
        self.most = np.zeros(len(features) * blocks)
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(len(features), blocks)
        self.examples %= block

    def nearest(self, feature: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and examples of the ``k`` nearest, best first."""
        query = (1 + np.log(times)) * self.idf[feature]
        query /= np.sqrt((query**2).sum())
        bound = query @ self.most[feature]
        best, found = np.zeros(0), np.zeros(0, np.int64)
        for b in np.argsort(-bound, kind="stable"):
            # A block that could hold an equally near example with a smaller id is read too.
            if bound[b] <= 0 or len(best) == k and bound[b] < best[-1] * (1 - 1e-9):
                break
            cell = feature * self.most.shape[1] + b
            begin, end = self.first[cell], self.first[cell + 1]
            # The entries of a feature stand together, so they are copied in one piece.
            pieces = [slice(x, y) for x, y in zip(begin.tolist(), end.tolist())]
            weight = np.concatenate([self.weight[piece] for piece in pieces])
            weight *= np.repeat(query, end - begin)
            scores = np.bincount(np.concatenate([self.examples[piece] for piece in pieces]), weight, self.block)
            some = np.flatnonzero(scores)
            best, found = np.concatenate([best, scores[some]]), np.concatenate([found, some + b * self.block])
            if len(best) > k:
                near = best >= np.partition(best, -k)[-k]
                best, found = best[near], found[near]
            keep = np.lexsort([found, -best])[:k]
            best, found = best[keep], found[keep]
        return best, found


def _scorer(index: BlockMaxIndex | None, prior: float, k: int,
            doubt: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores texts by the labels of their nearest examples, weighted by cosine."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[float, list[int]]] = {}
        for batch in batches:
            texts = text_column(batch, "text")
            for a, b in text_slices(texts):
                scores, evidence = np.full(b - a, prior), [[]] * (b - a)
                if index is not None:
                    features, text = _features(texts[a:b])
                    place = np.minimum(np.searchsorted(index.features, features), len(index.features) - 1)
                    hit = np.flatnonzero(index.features[place] == features)
                    pairs, times = np.unique(text[hit] * len(index.features) + place[hit], return_counts=True)
                    of, feature = pairs // len(index.features), pairs % len(index.features)
                    start = np.flatnonzero(np.diff(of, prepend=-1))
                    for i, x, y in zip(of[start].tolist(), start.tolist(), [*start[1:].tolist(), len(of)]):
                        key = feature[x:y].tobytes() + times[x:y].tobytes()
                        if key not in known:
                            if len(known) >= 100_000:
                                known.clear()
                            cosine, found = index.nearest(feature[x:y], times[x:y], k)
                            share = ((cosine @ index.labels[found]) + doubt * prior) / (cosine.sum() + doubt)
                            known[key] = share, index.ids[found].tolist()
                        scores[i], evidence[i] = known[key]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                    ["id", "score", "neighbours"])

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    examples: int = 20_000, k: int = 15, doubt: float = 2.0) -> DataFrame:
    """Score every text between 0 and 1 by its nearest labelled examples.

    ``labels`` has ``<id_col>, toxic``; about ``examples`` of its rows at most, drawn at random, are joined
    to their texts.  Texts are vectors of all words and word stems, weighted by TF-IDF and by how
    much likelier a feature is in toxic examples: the log of that ratio less ``doubt`` standard
    errors, so a feature counts for more the better it is known, in small tables and large ones.
    Features for which nothing is left weigh nothing; without this weight a long text would be
    nearest to whatever shares its topic.
    The score is the cosine-weighted share of toxic labels among the ``k`` nearest examples,
    drawn slightly towards the share among examples without any such feature, which is also the
    score of null, empty and other texts without one.  Equally near examples count in the order
    of their ids.

    Returns ``<id_col>, score, neighbours`` (ids of the examples), one row per input row.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull())
    drawn = known.sample(min(1.0, examples / max(known.count(), 1)), seed=5)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(drawn.select(F.col(id_col).alias("id"), F.col("toxic").cast("long"))), "id").persist()
    n, toxic = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = chosen.mapInArrow(_emit_features, "id long, toxic long, feature long, times long")
    index, prior = None, toxic / n if n else 0.0
    if 0 < toxic < n:
        with_f, both = F.col("n") - F.col("toxic") + 0.5, F.col("toxic") + 0.5
        odds = F.log(both / (toxic + 1)) - F.log(with_f / (n - toxic + 1)) - doubt * F.sqrt(1 / both + 1 / with_f)
        telling = (seen.groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
                   .withColumn("odds", odds).where("odds > 0").persist())
        table = telling.toArrow().to_pandas()
        table["feature"] = table["feature"].to_numpy().view(np.uint64)
        table = table.sort_values("feature")
        if len(table):
            names = table["feature"].to_numpy()
            held = seen.join(telling.select("feature"), "feature").toArrow().to_pandas()
            telling.unpersist()
            ids, example = np.unique(held["id"], return_inverse=True)
            label = np.zeros(len(ids))
            label[example] = held["toxic"]
            index = BlockMaxIndex(names, np.log(1 + n / table["n"].to_numpy()) * table["odds"].to_numpy(), example,
                                  np.searchsorted(names, held["feature"].to_numpy().view(np.uint64)),
                                  held["times"].to_numpy(), label, ids)
            prior = (toxic - label.sum()) / max(n - len(ids), 1)
    chosen.unpersist()
    return (texts.mapInArrow(_scorer(index, float(np.clip(prior, 0, 1)), k, 0.5), "id long, score double, neighbours array<long>")
            .withColumnRenamed("id", id_col))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of ``documents``; every fourth document by checksum is held out of the examples."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return (toxicity_scores(docs, labels)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted"), "neighbours"))
