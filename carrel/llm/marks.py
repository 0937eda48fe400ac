"""Which hashes occur often, for corpora of any size.

Tasks send the hashes of their rows, packed to a few bytes each, to hash partitions.  A partition
keeps counters as Misra and Gries do: whenever there are more than its capacity, all are
lowered by the same amount and empty ones are dropped.  The capacity is ``ROOM`` times the
hashes merged so far divided by ``min_count``.  What is taken off a counter in all stays below
``min_count``, so each frequent hash survives.  Survivors are marked in a bitmap of
fixed size, which any task can hold.

Only the leading bits of a hash are kept, so rare hashes may share the place of a
frequent one.  A mark is a reason to look closer, never a result; an unmarked hash is rare
for certain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FLUSH = 2_000_000  # hashes a task holds before it sends them
ROOM = 10


def _pack(numbers: np.ndarray) -> bytes:
    """Small 32-bit numbers in few bytes: highest bytes first, which are mostly zero."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(packed, decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, n).T).view("<u4").ravel()


def add_counters(keys: np.ndarray, counts: np.ndarray, more: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sets of counters, adding up those of equal keys.  Keys have 32 bits; a count stops
    at the largest number of 32 bits.  Key and count are sorted as one number."""
    low = np.uint64(0xFFFFFFFF)
    both = np.concatenate([keys, more]).astype(np.uint64) << np.uint64(32) | np.minimum(np.concatenate([counts, n]).astype(np.uint64), low)
    both.sort()
    if not len(both):
        return keys, counts
    merged = both >> np.uint64(32)
    first = np.concatenate([[0], np.flatnonzero(merged[1:] != merged[:-1]) + 1])
    return merged[first], np.add.reduceat(both & low, first).astype(np.int64)


def lower_counters(keys: np.ndarray, counts: np.ndarray, capacity: int, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Lower all counters by the same amount, ``most`` or less, until at most ``capacity`` are
    left above zero.  Returns them and the amount, which is at most what all add up to
    divided by ``capacity`` + 1."""
    if len(keys) <= capacity:
        return keys, counts, 0
    taken = min(int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]), most)
    left = counts > taken
    return keys[left], counts[left] - taken, taken


class Marks:
    """The bitmap: one place for each beginning, of ``bits`` bits, of a hash."""

    def __init__(self, places: np.ndarray, bits: int):
        self.places, self.bits = places, bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be frequent."""
        place = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.places[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def mark_frequent(rows: DataFrame, hashes_of, min_count: int, bits: int = 27) -> Marks:
    """Mark all hashes that ``rows`` have ``min_count`` times or more; ``hashes_of(batch)`` yields
    arrays of the hashes of an Arrow batch."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_bits = min(max((parts - 1).bit_length(), 1), bits - 3)

    def summaries(batches):
        def packed():
            hashes, counts = np.unique(np.concatenate(pending) >> np.uint64(32 - part_bits), return_counts=True)
            part, place = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
            bounds = np.searchsorted(part, np.arange((1 << part_bits) + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(bounds))
            slices = [slice(bounds[p], bounds[p + 1]) for p in filled]
            return pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([s.stop - s.start for s in slices], pa.int64()),
                 pa.array([_pack(np.diff(place[s], prepend=np.uint64(0))) for s in slices]), pa.array([_pack(counts[s] - 1) for s in slices])],
                ["part", "n", "places", "more"])

        pending, held = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                pending.append(hashes)
                held += len(hashes)
                if held > FLUSH:
                    yield packed()
                    pending, held = [], 0
        if held:
            yield packed()

    def merge(batches):
        def survivors():
            found = keys[counts + lost >= min_count] >> np.uint64(32 - (bits - part_bits))
            places = np.zeros(1 << (bits - part_bits), bool)
            places[found.astype(np.int64)] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pa.compress(np.packbits(places).tobytes(), codec="zstd", asbytes=True)])], ["part", "marks"])

        def merged():
            more, n = (np.concatenate(column) for column in zip(*pending))
            found = lower_counters(*add_counters(keys, counts, more, n), ROOM * mass // min_count + 1, min_count - 1 - lost)
            return found[0], found[1], lost + found[2]

        part, pending = None, []
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                own, size, places, more = (value.as_py() for value in row)
                if own != part:
                    if part is not None:
                        keys, counts, lost = merged()
                        yield survivors()
                    part, keys, counts, mass, lost, pending, held = own, np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0, [], 0
                if held > max(FLUSH, len(keys)):  # a merge costs as much as there is, so it waits for as much again
                    keys, counts, lost = merged()
                    pending, held = [], 0
                pending.append((np.cumsum(_unpack(places, size), dtype=np.uint64), _unpack(more, size).astype(np.int64) + 1))
                held += size
                mass += int(pending[-1][1].sum())
        if part is not None:
            keys, counts, lost = merged()
            yield survivors()

    sent = rows.mapInArrow(summaries, "part int, n long, places binary, more binary")
    marked = sent.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, marks binary")
    bitmap = np.zeros((1 << part_bits, 1 << (bits - part_bits - 3)), np.uint8)
    for row in marked.toArrow().to_pylist():  # as large as the bitmap at most
        bitmap[row["part"]] = np.frombuffer(pa.decompress(row["marks"], decompressed_size=bitmap.shape[1], codec="zstd", asbytes=True), np.uint8)
    return Marks(bitmap.ravel(), bits)
