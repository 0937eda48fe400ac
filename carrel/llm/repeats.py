"""Removal of long passages that occur anywhere else, by bucket-pointer refinement.

A byte goes when it lies in a string of ``length`` bytes that also starts at another
place, in the same text or another.  Sorting the suffixes of a whole corpus costs many
times its size, so buckets are refined only where they can still hold repeats:

1. Every string of ``length`` bytes points to its anchor, the q-gram inside it that
   has the smallest hash.  Equal strings have equal anchors at the same distance, so
   only strings whose anchors share a q-gram bucket can be equal.  Neighbouring
   strings mostly share their anchor and are handled as one block.
2. A bucket with one member is done: nothing repeats.  Members whose blocks are the
   same throughout repeat in full; one of them stands for all from here on.
3. What differs is split into smaller blocks, which get new, longer bucket
   identifiers from later offsets, and step 2 is applied again, down to single strings.

Texts are taken as UTF-8 bytes.  Null texts are empty.  Repeated rows, and texts equal
to others, go entirely if they have ``length`` bytes or more.  Shorter texts never lose
anything.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.bytesets import SpanHasher, mix, text_chunks
from carrel.llm.staging import stage
from carrel.sources.tables import load_table

BLOCKS = "anchor array<bigint>, low array<bigint>, high array<bigint>, core array<bigint>, hull array<bigint>"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(hasher: SpanHasher, offsets: np.ndarray, length: int, gram: int):
    """Runs of strings with one anchor: anchor, first and last start, text number."""
    none = np.zeros(0, np.int64)
    total = int(offsets[-1])
    if total < length:
        return none, none, none, none
    # the upper half of the hash decides, then the place: the leftmost of equal ones
    order = (hasher.windows(gram) >> np.uint64(32) << np.uint64(32)) | np.arange(total - gram + 1, dtype=np.uint64)
    anchor = (sliding_minimum(order, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.zeros(total + 1, np.int64)  # a string may start where its text has enough left
    fits = np.diff(offsets) >= length
    np.add.at(room, offsets[:-1][fits], 1)
    np.add.at(room, offsets[1:][fits] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(room[:-1]) > 0)
    if not len(starts):
        return none, none, none, none
    anchor = anchor[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return anchor[first], starts[first], starts[last], np.searchsorted(offsets, starts[first], side="right") - 1


def split_blocks(hasher: SpanHasher, anchor, low, high, length: int, block: int):
    """Cut runs of string starts into blocks of ``block`` places, counted back from the anchor.

    Returns the number of each block's run, its first and last start, the hash of the
    part that all strings of such a block share, and the hash of all they cover."""
    nearest = (anchor - high) // block
    parts = (anchor - low) // block - nearest + 1
    run = np.repeat(np.arange(len(anchor)), parts)
    back = nearest[run] + np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)
    a = anchor[run]
    from_, to = np.maximum(low[run], a - block * (back + 1) + 1), np.minimum(high[run], a - block * back)
    core = hasher.spans(a - block * back, a - block * (back + 1) + 1 + length)
    hull = hasher.spans(from_, to + length)
    where = ((a - from_) * (2 * length) + (a - to)).astype(np.uint64)
    return run, from_, to, mix(core + back.astype(np.uint64)), mix(hull + mix(where))


def _lists(values: list[np.ndarray], owner: np.ndarray, n: int) -> list[pa.Array]:
    bounds = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]), pa.int32())
    return [pa.ListArray.from_arrays(bounds, pa.array(v.view(np.int64))) for v in values]


def _joined_texts(batch: pa.RecordBatch, limit: int = 1 << 20):
    """Yield (part of the batch, bytes, offsets) for runs of rows with ``packed`` texts of ``size`` bytes."""
    sizes = batch.column("size").to_numpy()
    packed = batch.column("packed")
    low = 0
    while low < len(sizes):
        high = low + max(1, int(np.searchsorted(np.cumsum(sizes[low:]), limit)))
        texts = [pa.decompress(packed[i].as_py(), int(sizes[i]), "zstd", asbytes=True) for i in range(low, min(high, len(sizes)))]
        data = np.frombuffer(b"".join(texts), np.uint8)
        yield batch.slice(low, len(texts)), data, np.concatenate([[0], np.cumsum(sizes[low:low + len(texts)])])
        low += len(texts)


def _list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row each belongs to."""
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())


def _repeated(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks that repeat in full, and those (one of each kind) that must be split."""
    blocks = (blocks.select("row", F.inline(F.arrays_zip("anchor", "low", "high", "core", "hull"))))
    buckets = (blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("hull").alias("one"), F.max("hull").alias("other"))
               .where("n > 1").select("core", (F.col("one") != F.col("other")).alias("mixed")))
    shared = stage(blocks.join(stage(buckets, "counts"), "core").withColumn("at", F.xxhash64("row", "low")), "buckets")
    kinds = shared.where("mixed").groupBy("core", "hull").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    mixed = stage(shared.where("mixed").join(stage(kinds, "kinds"), ["core", "hull"]).select("row", "anchor", "low", "high", "n", (F.col("at") == F.col("first")).alias("open")), "mixed")
    full = shared.where("not mixed").select("row", "low", "high").unionByName(mixed.where("n > 1").select("row", "low", "high"))
    return full, mixed.where("open").select("row", "anchor", "low", "high")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400,
                      gram: int = 128, blocks: tuple[int, ...] = (16, 1)) -> DataFrame:
    """One row per text: the id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` (of the
    remaining bytes), and ``starts`` and ``ends`` of the removed runs of bytes.

    ``gram`` is the length of the first buckets' strings; ``blocks`` are the sizes of
    later blocks and end with 1."""
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    widest = length - gram + 1

    def scan(batches):
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                hasher, n = SpanHasher(data), last - first
                anchor, low, high, owner = anchored_runs(hasher, offsets, length, gram)
                _, _, _, core, hull = split_blocks(hasher, anchor, low, high, length, widest)
                base = offsets[owner]
                texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(offsets)),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                     pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary()),
                     *_lists([anchor - base, low - base, high - base, core, hull], owner, n)],
                    ["id", "size", "whole", "packed", "anchor", "low", "high", "core", "hull"])

    texts = stage(source.mapInArrow(scan, f"id {id_type}, size bigint, whole string, packed binary, {BLOCKS}")
                  .withColumn("row", F.monotonically_increasing_id()), "texts")
    full, open_ = _repeated(texts)
    found = full
    touched = full.select("row").unionByName(open_.select("row")).distinct()
    bodies = stage(texts.select("row", "size", "packed").join(touched, "row"), "bodies")

    for block in blocks:

        def split(batches, block=block):
            for batch in batches:
                for part, data, offsets in _joined_texts(batch):
                    own = [_list_values(part.column(name)) for name in ("anchor", "low", "high")]
                    owner = own[0][1]
                    base = offsets[owner]
                    anchor, low, high = (values + base for values, _ in own)
                    run, low, high, core, hull = split_blocks(SpanHasher(data), anchor, low, high, length, block)
                    base = base[run]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), *_lists([anchor[run] - base, low - base, high - base, core, hull], owner[run], part.num_rows)],
                        ["row", "anchor", "low", "high", "core", "hull"])

        runs = open_.groupBy("row").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs"))
        opened = bodies.join(runs, "row").select("row", "size", "packed", *[F.col(f"runs.{c}").alias(c) for c in ("anchor", "low", "high")])
        full, open_ = _repeated(stage(opened.mapInArrow(split, f"row bigint, {BLOCKS}"), "blocks"))
        found = found.unionByName(full)

    def cut(batches):
        for batch in batches:
            for part, data, offsets in _joined_texts(batch):
                (low, owner), (high, _) = _list_values(part.column("low")), _list_values(part.column("high"))
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, low + offsets[owner], 1)
                np.add.at(depth, high + offsets[owner] + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                columns = [[], [], [], [], []]
                for a, b in zip(offsets[:-1], offsets[1:]):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                    starts, ends = edges[::2], edges[1::2]
                    kept = hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest()
                    for column, value in zip(columns, (int((ends - starts).sum()), len(starts), kept, starts, ends)):
                        column.append(value)
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                                 ["row", "n_removed", "n_spans", "kept", "starts", "ends"])

    strings = found.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    removed = (bodies.join(strings, "row").select("row", "size", "packed", F.col("runs.low").alias("low"), F.col("runs.high").alias("high"))
               .mapInArrow(cut, "row bigint, n_removed bigint, n_spans bigint, kept string, starts array<bigint>, ends array<bigint>"))
    none = F.array().cast("array<bigint>")
    return texts.select("row", "id", "size", "whole").join(removed, "row", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_bytes"), F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256"),
        F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))


def query_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes or more."""
    return repeated_passages(load_table(spark, folder, "documents")).drop("starts", "ends")
