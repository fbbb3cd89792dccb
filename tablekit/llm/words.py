"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Text stays in the Arrow buffer it arrived in: words are found by comparing bytes and
hashed eight bytes at a time, so no Python string is made per word.  A word is a maximal
run of bytes other than space and the five control characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    out = mix(eight[starts] & _KEEP[np.minimum(lengths, 8)] ^ lengths.astype(np.uint64) * _ODD)
    longer, done = np.flatnonzero(lengths > 8), 8
    while len(longer):
        rest = lengths[longer] - done
        chunk = eight[starts[longer] + done] & _KEEP[np.minimum(rest, 8)]
        out[longer] = mix(out[longer] * _ODD + chunk)
        longer, done = longer[rest > 8], done + 8
    return out


def text_slices(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``max_bytes`` of text each; a longer text is a range of its own."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + max_bytes, "right")) - 1)
        yield a, min(b, len(column))
        a = b


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of a batch as plain strings, null as empty text."""
    return batch.column(name).cast(pa.string()).fill_null("")


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text of a string column without nulls; ``lower`` folds A-Z."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]] if raw is not None else np.zeros(0, np.uint8)
    edges = (ends - ends[0]).astype(np.int64)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = edges[:-1] < edges[1:]
    opens[edges[:-1][filled]] = inside[edges[:-1][filled]]
    closes[edges[1:][filled] - 1] = inside[edges[1:][filled] - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, stops, np.searchsorted(starts, edges), hash_spans(data, starts, stops - starts))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``width`` consecutive entries (``len(hashes) - width + 1`` of them)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = np.random.default_rng(7919 + seed).integers(0, 2**63, width, np.uint64) * np.uint64(2) + np.uint64(1)
    total = hashes[:n] * factors[0]
    for k in range(1, width):
        total += hashes[k:n + k] * factors[k]
    return mix(total)
