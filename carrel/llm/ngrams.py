"""Counted windows of text, the raw material of the n-gram language models.

A window is a character with those before it.  It is kept as one integer with the
newest character in the highest place, so the windows that share a newest
character and a recent past are neighbours in sorted order, and cutting places off
the low end gives the window of a shorter past.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.bytesets import IN_WORD, LOWER, text_chunks

END = 10  # line feed ends a text and fills the past of its first characters
SPACE = 32
_PLAIN = np.where(IN_WORD, LOWER, SPACE).astype(np.uint8)


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case the texts (A-Z), put one space between words and ``END`` after
    the last.  Returns the new bytes, the offsets of the texts in them, and the
    number of words of each text."""
    n = len(offsets) - 1
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.int64)
    ended = np.full(len(data) + n, END, np.uint8)
    for i, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        ended[low + i:high + i] = data[low:high]
    bounds = offsets[:-1] + np.arange(n)
    inside = IN_WORD[ended]
    after = np.zeros(len(ended), bool)
    after[1:] = inside[:-1] & ~inside[1:]
    counts = np.add.reduceat(after, bounds, dtype=np.int64)
    kept = inside | after
    kept[(offsets[1:] + np.arange(n))[counts == 0]] = True
    new_offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(kept, bounds, dtype=np.int64))])
    out = _PLAIN[ended[kept]]
    out[new_offsets[1:] - 1] = END
    return out, new_offsets, counts


def window_keys(signs: np.ndarray, offsets: np.ndarray, size: int, bits: int, fill: int) -> np.ndarray:
    """For every position the window of ``size`` signs that ends there, ``bits``
    bits a sign; what lies before a text's beginning reads as ``fill``."""
    keys, have = signs.astype(np.int64) << (bits * (size - 1)), 1
    while have < size:  # each step joins windows to those that end where they begin
        older = keys[:-have] >> (bits * have)
        keys[have:] |= older
        have *= 2
    filled = sum(fill << (bits * i) for i in range(size))
    for place in range(size - 1):
        at = offsets[:-1][np.diff(offsets) > place] + place
        low = (1 << (bits * (size - 1 - place))) - 1
        keys[at] = (keys[at] & ~low) | (filled & low)
    return keys


def count_windows(texts: DataFrame, keys_of) -> DataFrame:
    """Count the windows of all texts, the first column.

    ``keys_of(bytes, offsets, ...)`` gives the windows of a chunk; it also gets the chunk's values of
    any further columns.  A task adds up its
    own counts in sorted arrays first and sends one row for each window of a few
    megabytes of text, then Spark adds up the rows.  Returns ``key``, ``n``."""

    def count(batches):
        keys, counts, pending = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def merged():
            every = np.concatenate([keys, *[k for k, _ in pending]])
            weight = np.concatenate([counts, *[c for _, c in pending]])
            distinct, where = np.unique(every, return_inverse=True)
            return distinct, np.bincount(where, weights=weight, minlength=len(distinct)).astype(np.int64)

        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(0)):
                others = [column.slice(low, high - low) for column in batch.columns[1:]]
                pending.append(np.unique(keys_of(data, offsets, *others), return_counts=True))
                if sum(len(k) for k, _ in pending) > max(500_000, len(keys)):
                    keys, counts = merged()
                    pending.clear()
                    if len(keys) > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
                        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if pending or len(keys):
            keys, counts = merged()
            for low in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[low:low + 100_000]), pa.array(counts[low:low + 100_000])], ["key", "n"])

    return texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


class WindowValues:
    """Values of windows: those of frequent windows stand ready in a table with one
    place per hash; others are worked out by ``value_of``, each distinct one once."""

    def __init__(self, value_of, frequent: np.ndarray, table_bits: int = 21):
        self.value_of, self.shift = value_of, np.uint64(64 - table_bits)
        self.keys = np.full(1 << table_bits, -1, np.int64)
        self.values = np.zeros(1 << table_bits)
        self.keys[self._place(frequent)] = frequent
        taken = self.keys >= 0
        self.values[taken] = value_of(self.keys[taken])

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = self._place(keys)
        values = self.values[place]
        missing = np.flatnonzero(self.keys[place] != keys)
        distinct, where = np.unique(keys[missing], return_inverse=True)
        values[missing] = self.value_of(distinct)[where]
        return values


def score_windows(keys: np.ndarray, offsets: np.ndarray, value_of) -> np.ndarray:
    """Add up the values of each text's windows."""
    values = value_of(keys)
    totals = np.concatenate([[0.0], np.cumsum(values)])
    return totals[offsets[1:]] - totals[offsets[:-1]]
