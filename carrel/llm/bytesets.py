"""Array helpers for operators that read whole texts inside Spark tasks.

Texts arrive as Arrow string columns.  Their UTF-8 bytes already lie side by
side in one buffer, so words, windows and hashes of many documents are computed
by a few array operations.  Arrow batches are cut into chunks of a few hundred
thousand bytes first, which bounds memory whatever the length of the texts in a
batch; a single text is never cut.

Hashes are 64 bits: a polynomial over the bytes (arithmetic modulo 2**64)
followed by a bit mixer.  They do not depend on where a string stands, nor on
the batch or machine that computes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that belong to words: all but space, tab, line feed, vertical tab, form feed, return.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
#: A-Z to a-z; every other byte, those of other letters included, stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        grown = np.full(max(size, CHUNK_BYTES), _BASE if kind == "up" else _INVERSE, np.uint64)
        grown[0] = 1
        table = np.multiply.accumulate(grown)
        if size <= 8 * CHUNK_BYTES:  # tables for a giant text are not kept
            _powers[kind] = table
    return table[:size]


class SpanHasher:
    """Hashes of any spans of a byte array, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        self._add_up(_BYTE_VALUES[data])

    @classmethod
    def of_values(cls, values: np.ndarray) -> SpanHasher:
        """For sequences of 64-bit values, such as the hashes of words, in place of bytes."""
        hasher = cls.__new__(cls)
        hasher._add_up(values)
        return hasher

    def _add_up(self, values: np.ndarray) -> None:
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table("up", len(values)), out=self.prefix[1:])
        self.shift = _power_table("down", len(values) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.shift[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has them."""
        n = len(self.prefix) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[width:] - self.prefix[:n]) * self.shift[:n])

    def passages(self, width: int, start: int, end: int) -> np.ndarray:
        """The ``width`` bytes from every position between two that has them: 32 bits of hash,
        then 32 of the position."""
        last = end - width + 1
        hashes = (self.prefix[start + width:end + 1] - self.prefix[start:last]) * self.shift[start:last]
        hashes &= np.uint64(0xFFFFFFFF00000000)
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        return hashes


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets of the texts in the
    bytes, one more than texts).  Null texts have no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; a word never crosses texts."""
    inside = IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(words: np.ndarray, text: np.ndarray, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, repeats included, and the
    text each comes from.  A text with fewer words gives one run of all of them; a
    text without words gives none."""
    counts = np.bincount(text, minlength=n_texts)
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * np.uint64(2 * i + 3) if len(total) else total
        total = mix(total) if len(total) else total
    whole = text[:len(total)] == text[width - 1:] if len(total) else np.zeros(0, bool)
    hashes, owner = total[whole], text[:len(total)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        firsts = np.concatenate([[0], np.cumsum(counts)])
        extra = []
        for t in short:
            value = np.full(1, counts[t], np.uint64)
            for w in words[firsts[t]:firsts[t + 1]]:
                value = mix(value * np.uint64(31) + w)
            extra.append(value[0])
        hashes = np.concatenate([hashes, np.array(extra, np.uint64)])
        owner = np.concatenate([owner, short])
    return hashes, owner


def sum_by(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, weights=values, minlength=n)
