"""Benchmark items inside documents: random-walk embedding, bit sampling, exact edit distance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.words import Words, hash_spans, mix, split_words, text_column, text_slices, window_hashes

_MARK = np.zeros(256, bool)
_MARK[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_FLAGS = 1 << 16


def word_edges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of words without up to three ASCII marks at either edge."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        ends -= (ends - starts > 1) & _MARK[words.data[ends - 1]]
        starts += (ends - starts > 1) & _MARK[words.data[starts]]
    return starts, ends - starts


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text after folding A-Z and trimming marks at word edges."""
    words = split_words(column, lower=True)
    return hash_spans(words.data, *word_edges(words)), words.first


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Levenshtein distance of each row of ``a`` to the closest beginning of the same row of ``b``."""
    steps = np.arange(b.shape[1] + 1, dtype=np.int32)
    row = np.tile(steps, (len(a), 1))
    for i in range(a.shape[1]):
        best = row + 1
        np.minimum(best[:, 1:], row[:, :-1] + (a[:, i:i + 1] != b), out=best[:, 1:])
        row = np.minimum.accumulate(best - steps, axis=1) + steps
    return row.min(axis=1)


def equal_pairs(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``wanted``, place in ``keys``) of all equal entries; ``keys`` is sorted."""
    low = np.searchsorted(keys, wanted, "left")
    hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == wanted)
    low = low[hit]
    many = np.searchsorted(keys, wanted[hit], "right") - low
    return np.repeat(hit, many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())


class WindowIndex:
    """Items of one length, hashed so that windows a few edits away share a bucket.

    A random walk reads a sequence and, at every step, either stays or moves on as the word
    at hand decides.  Two sequences a few edits apart fall into step again after each edit, so
    their walks agree at most steps, and a bucket is made of the words at a few sampled steps.
    Two walks may also stay out of step, whatever steps are sampled, so the tables are dealt over
    several independent walks.  Tables are added until edited copies of the items meet in one at
    the wanted rate; a rate out of reach is an error.
    """

    def __init__(self, items: np.ndarray, edits: int, recall: float, samples: int = 3, walks: int = 8, most_tables: int = 240):
        self.items, self.edits, self.width = items, edits, items.shape[1]
        self.tables = walks
        self.fewest = min(len(set(item.tolist())) for item in items)
        # Bit i of an entry: the i-th item (of 64) has a word that falls there.
        self.words = np.zeros(4096, np.uint64)
        for i, item in enumerate(items):
            self.words[(item % np.uint64(4096)).astype(np.int64)] |= np.uint64(1 << i % 64)
        rng = np.random.default_rng(self.width)
        self.coins = rng.integers(0, 2**63, (walks, 2 * self.width), np.uint64) * np.uint64(2) + np.uint64(1)
        self.steps = rng.integers(0, 2 * self.width, (most_tables, samples))
        trial = np.repeat(items, max(1, 400 // len(items)), axis=0)
        copies = np.stack([self._edited(x, rng) for x in trial])
        met = self._buckets(trial, most_tables) == self._buckets(copies, most_tables)
        while (reached := met[:, :self.tables].any(axis=1).mean()) < recall:
            if self.tables >= most_tables:
                raise ValueError(f"{self.tables} tables find {reached:.3f} of the edited copies of items of "
                                 f"{self.width} words, not {recall}")
            self.tables += walks
        keys = self._buckets(items, self.tables).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], order // self.tables

    def _edited(self, item: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        words = list(item)
        for _ in range(self.edits):
            at, kind = rng.integers(len(words)), rng.integers(3)
            words[at:at + (kind != 1)] = [] if kind == 2 and len(words) > 1 else [rng.integers(0, 2**63, dtype=np.uint64)]
        words += list(rng.integers(0, 2**63, self.width, np.uint64))
        return np.array(words[:self.width], np.uint64)

    def _buckets(self, windows: np.ndarray, tables: int) -> np.ndarray:
        padded = np.concatenate([windows, np.zeros((len(windows), 1), np.uint64)], axis=1)
        rows, walk = np.arange(len(windows)), np.empty((2 * self.width, len(windows)), np.uint64)
        out = np.empty((tables, len(windows)), np.uint64)
        for w, coins in enumerate(self.coins):
            at = np.zeros(len(windows), np.int64)
            for j, coin in enumerate(coins):
                walk[j] = padded[rows, at]
                at = np.minimum(at + (walk[j] * coin >> np.uint64(63)).astype(np.int64), self.width)
            keys = np.arange(w + 1, tables + 1, len(self.coins), dtype=np.uint64)[:, None]
            for steps in self.steps[w:tables:len(self.coins)].T:
                keys = mix(keys + walk[steps])
            out[w::len(self.coins)] = keys
        return out.T

    def likely(self, windows: np.ndarray) -> np.ndarray:
        """False for windows whose words alone rule out that the edits suffice for some item."""
        varied = (np.diff(np.sort(windows, axis=1), axis=1) != 0).sum(axis=1) + 1 >= self.fewest - self.edits
        bits = self.words[(windows % np.uint64(4096)).astype(np.int64)]
        one = np.uint64(1)
        return varied & np.any([(bits >> np.uint64(i) & one).sum(axis=1) >= self.width - self.edits
                       for i in range(min(64, len(self.items)))], axis=0)

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, item, edits) of all pairs that share a bucket and lie within the edits.

        Windows are longer than the items by the allowed edits, so that a copy with added words
        is whole; a copy may end anywhere in its window.
        """
        keys = self._buckets(windows[:, :self.width], self.tables).ravel()
        entry, place = equal_pairs(self.keys, keys)
        found = np.unique(entry // self.tables * len(self.items) + self.owners[place])
        window, item = found // len(self.items), found % len(self.items)
        edits = np.concatenate([edit_distances(self.items[item[i:i + 5000]], windows[window[i:i + 5000]])
                                for i in range(0, len(found), 5000)] or [np.zeros(0, np.int32)])
        near = edits <= self.edits
        return window[near], item[near], edits[near]


def _line_edges(words: Words, place: np.ndarray, laid: np.ndarray) -> np.ndarray:
    """True where a line starts or a text is over, for words laid out at ``place``."""
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
    opens = np.diff(line, prepend=-1) != 0
    opens[words.first[:-1][words.counts > 0]] = True
    edges = laid == 0
    edges[place[opens]] = True
    return edges


def _matcher(ids: list[int], items: list[np.ndarray], percent: int, recall: float,
             min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    by_width: dict[int, list[int]] = {}
    for i, item in enumerate(items):
        by_width.setdefault(len(item), []).append(i)
    indexes = [(np.array(rows), WindowIndex(np.stack([items[i] for i in rows]), width * percent // 100, recall))
               for width, rows in sorted(by_width.items()) if width >= min_words]
    lines = []
    for width, rows in by_width.items():
        if width < min_words:
            keys = np.concatenate([window_hashes(items[i], width) for i in rows])
            order = np.argsort(keys)
            lines.append((width, keys[order], np.array(rows)[order]))
    # Bit g of an entry: some item of the g-th length (of 64) has a word that falls there.
    known = np.zeros(_FLAGS, np.uint64)
    for g, (rows, _) in enumerate(indexes):
        for i in rows:
            known[(items[i] % np.uint64(_FLAGS)).astype(np.int64)] |= np.uint64(1 << g % 64)
    ids, gap = np.array(ids, np.int64), max(width + width * percent // 100 for width in by_width)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for a, b in text_slices(texts, 1 << 22):
                words = split_words(texts[a:b], lower=True)
                hashes, first = hash_spans(words.data, *word_edges(words)), words.first
                # Each text is followed by as many blanks as the longest window has words.
                place = np.arange(len(hashes)) + gap * np.repeat(np.arange(b - a), words.counts)
                laid = np.zeros(len(hashes) + gap * (b - a), np.uint64)
                laid[place] = hashes
                flags = known[(laid % np.uint64(_FLAGS)).astype(np.int64)] * (laid != 0)
                origin = first[:-1] + gap * np.arange(b - a)
                found = []
                for g, (rows, index) in enumerate(indexes):
                    seen = np.concatenate([[0], np.cumsum((flags >> np.uint64(g % 64)).astype(np.uint8) & 1, dtype=np.int32)])
                    at = np.flatnonzero(seen[index.width:] - seen[:-index.width] >= index.width - index.edits)
                    # A window that starts in the blanks would give a copy to the text before it.
                    at = at[laid[at] != 0]
                    for i in range(0, len(at), 5000):
                        some = at[i:i + 5000]
                        windows = laid[some[:, None] + np.arange(index.width + index.edits)]
                        likely = index.likely(windows[:, :index.width])
                        if not likely.any():
                            continue
                        some = some[likely]
                        window, item, edits = index.find(windows[likely])
                        start = some[window]
                        of = np.searchsorted(origin, start, "right") - 1
                        found.append(np.stack([of, rows[item], edits, start - origin[of]], axis=1))
                edges = _line_edges(words, place, laid) if lines else None
                for width, keys, rows in lines:
                    start = np.flatnonzero(edges[:-width] & edges[width:] & (laid[:-width] != 0))
                    line, item = equal_pairs(keys, window_hashes(laid, width)[start])
                    start = start[line]
                    of = np.searchsorted(origin, start, "right") - 1
                    found.append(np.stack([of, rows[item], np.zeros_like(of), start - origin[of]], axis=1))
                hits = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
                hits = hits[np.lexsort(hits.T[::-1])]
                best = hits[np.flatnonzero(np.diff(hits[:, 0] * len(ids) + hits[:, 1], prepend=-1))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b].take(pa.array(best[:, 0])), pa.array(ids[best[:, 1]]),
                     pa.array(best[:, 3]), pa.array(best[:, 2])], ["doc_id", "item_id", "first_word", "edits"])

    return match


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 20, recall: float = 0.98, min_words: int = 5,
                      block_items: int = 5000) -> DataFrame:
    """Benchmark items that documents hold, allowing edits to ``percent`` percent of the words.

    Returns ``doc_id, item_id, first_word, edits``: for each document and item the closest
    run of words, of any length (the earliest of equals), if its edit distance in words is small
    enough; a replaced, dropped or added word counts once.  Letters A-Z are folded and marks at word edges trimmed.  Windows
    with too many words unknown to the items of their length cannot match and are skipped; the others are
    looked up in hashed buckets that find edited copies at the rate ``recall``, then verified.
    Items of fewer than ``min_words`` words are common phrases in running text, so they match
    whole lines only, without edits.

    ``benchmark`` has ``item_id, text``.  Items are sent to the tasks in blocks of at most
    ``block_items``, each a pass over the documents.  Null or empty documents match nothing;
    items with a null id or without a word are skipped.  Repeated rows each match.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, edits long"
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks, found = -(-items.count() // block_items), []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        hashes, first = plain_words(rows.column("text").combine_chunks().cast(pa.string()))
        filled = np.flatnonzero(np.diff(first)).tolist()
        if filled:
            ids = rows.column("item_id").to_pylist()
            found.append(texts.mapInArrow(_matcher([ids[i] for i in filled],
                                                   [hashes[first[i]:first[i + 1]] for i in filled],
                                                   percent, recall, min_words), schema))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` held by ``documents``."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
