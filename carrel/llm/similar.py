"""Groups of documents with nearly the same text: an exact Jaccard join on shingles.

A document's set holds its distinct runs of five words.  Two documents are linked
when the sets share at least ``percent`` percent of their union; the result names each
document's component.  No link is missed, and none is guessed:

1. Documents with equal sets are one from here on.
2. All sets are read in one global order, rare shingles first.  Sets as similar as
   asked share a shingle among the first fifth of each (the prefix), so only
   shingles that two prefixes could share matter.  The order rests on counts for
   shingles whose hash lies in the lowest part of the range, which is all that a
   prefix usually takes; others follow by hash.
3. Documents with equal prefixes and sizes form one group.  Groups that share a prefix
   shingle are compared through the first group of that shingle, and members through
   their group, so work grows with the documents, not with pairs.
4. What these links leave apart although a prefix shingle is shared is compared
   pair by pair, members of groups included.

Pairs pass cheap exact bounds (sizes, and a parity bitmap of the sets) before their
whole sets are compared.

Documents without words have an empty set and link to nothing.  With fewer than five
words, the whole sequence is the one shingle.  Repeated rows have equal sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.bytesets import LOWER, SpanHasher, shingle_hashes, text_chunks, word_spans
from carrel.llm.components import connected_components
from carrel.llm.staging import settled, stage
from carrel.sources.tables import load_table

#: Part of the hash range whose shingles are counted; a little more than a prefix.
COUNTED = 0.22
PARITY_WORDS = 8


def shingle_sets(column: pa.Array, width: int):
    """Yield (first row, row after the last, sorted distinct shingles, offsets) for runs of texts."""
    for low, high, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, text = word_spans(data, offsets)
        hashes, owner = shingle_hashes(SpanHasher(data).spans(starts, ends), text, high - low, width)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=high - low))])
        yield low, high, hashes[new], bounds


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _prefix_length(n, percent: int):
    """How many of ``n`` shingles must be looked at: one more than may be missing."""
    return n - (n * percent + 99) // 100 + 1


def _summaries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: size ``n``, two set signatures, ``parity`` bitmap, number of shingles in the
    counted range, and the ``tokens`` a prefix may need."""
    limit = np.uint64(int(COUNTED * 2**64))

    def summarize(batches):
        for batch in batches:
            for low, high, hashes, bounds in shingle_sets(batch.column(2), width):
                n = np.diff(bounds)
                owner = np.repeat(np.arange(high - low), n)
                running = np.concatenate([[0], np.cumsum(hashes)]).astype(np.uint64)
                mixed = np.concatenate([[0], np.cumsum((hashes >> np.uint64(7)) * (hashes | np.uint64(1)))]).astype(np.uint64)
                counted = np.bincount(owner[hashes < limit], minlength=high - low)
                take = np.where(n > 0, np.maximum(counted, _prefix_length(n, percent)), 0)
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], n)
                bit = (hashes & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64)
                parity = np.bincount(owner * 64 * PARITY_WORDS + bit, minlength=(high - low) * 64 * PARITY_WORDS) & 1
                parity = np.packbits(parity.astype(bool), bitorder="little").view(np.int64)
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n), pa.array(np.diff(running[bounds]).view(np.int64)),
                     pa.array(np.diff(mixed[bounds]).view(np.int64)),
                     _lists(parity, np.arange(high - low + 1) * PARITY_WORDS), pa.array(counted),
                     _lists(hashes[place < np.repeat(take, n)].view(np.int64), np.concatenate([[0], np.cumsum(take)]))],
                    ["id", "text_key", "n", "sum", "mixed", "parity", "counted", "tokens"])

    return docs.mapInArrow(summarize, f"id {docs.schema['id'].dataType.simpleString()}, text_key bigint, n bigint, sum bigint, "
                           "mixed bigint, parity array<bigint>, counted bigint, tokens array<bigint>")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each row's prefix that some other row has among its tokens."""
    tokens = sets.select("row", F.explode("tokens").alias("h"))
    found = stage(tokens.groupBy("h").count().where("count > 1"), "frequencies")
    # signed longs: the counted range is the lowest part of the unsigned one
    in_range = (F.col("h") >= 0) & (F.col("h") < int(COUNTED * 2**64))
    shared = (tokens.join(found, "h").groupBy("row")
              .agg(F.sort_array(F.collect_list(F.when(in_range, F.struct("count", "h")))).alias("counted_shared"),
                   F.collect_list(F.when(~in_range, F.col("h"))).alias("others")))
    unique = F.col("counted") - F.size("counted_shared")
    left = F.greatest(_prefix_floor(F.col("n"), percent) - unique, F.lit(0)).cast("int")
    return (sets.select("row", "n", "counted").join(shared, "row")
            .select("row", "n", F.concat(F.slice(F.col("counted_shared.h"), F.lit(1), left), "others").alias("prefix"))
            .where(F.size("prefix") > 0))


def _prefix_floor(n: Column, percent: int) -> Column:
    return n - F.ceil(n * percent / 100) + 1


def _possible(percent: int) -> Column:
    """Bounds on rows joined as ``a`` and ``b``: enough shingles in the smaller set, and
    bitmaps that differ in no more places than the sets may."""
    small, large = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    differ = sum((F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    # share s of the union: the difference is at most (1 - s) / (1 + s) of both sizes together
    return (100 * small >= percent * large) & (differ * (100 + percent) <= (100 - percent) * (F.col("a.n") + F.col("b.n")))


@settled("similar")
def similarity_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to."""
    text = docs[text_column]
    source = docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sets = stage(_summaries(source, width, percent).withColumn("row", F.monotonically_increasing_id()), "sets")
    same = ["sum", "mixed", "n"]
    firsts = sets.where("n > 0").groupBy(*same).agg(F.min("row").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stage(sets.select("row", *same).join(stage(firsts, "firsts"), same).where("row != first").select("row", "first"), "copies")
    distinct = sets.where("n > 0").join(copies, "row", "left_anti")
    prefixes = stage(_prefixes(distinct, percent), "prefixes")

    key = [F.xxhash64("prefix", "n").alias("k1"), F.xxhash64(F.lit(1), "n", "prefix").alias("k2")]
    groups = prefixes.groupBy(*key).agg(F.min("row").alias("group"))
    grouped = stage(prefixes.select("row", "prefix", *key).join(groups, ["k1", "k2"]).select("row", "group", "prefix"), "groups")
    index = grouped.where("row = group").select("group", F.explode("prefix").alias("h"))
    lead = index.groupBy("h").agg(F.min("group").alias("lead"))
    through_first = index.join(lead, "h").select(F.col("group").alias("a"), F.col("lead").alias("b"))
    pairs = through_first.unionByName(grouped.select(F.col("row").alias("a"), F.col("group").alias("b"))).where("a != b").distinct()

    short = sets.select("row", "n", "parity")
    wanted = sets.select("row", "id", "text_key").join(prefixes.select("row"), "row", "left_semi")
    whole = stage(_whole_sets(source, wanted, width), "whole")
    check = lambda found: _verified(found.alias("p").join(short.alias("a"), F.col("p.a") == F.col("a.row"))
                                    .join(short.alias("b"), F.col("p.b") == F.col("b.row"))
                                    .where(_possible(percent)).select("p.a", "p.b"), whole, percent)
    links = stage(check(pairs), "verified")
    known = connected_components(links)

    apart = (grouped.select("row", F.explode("prefix").alias("h"))
             .join(known.withColumnRenamed("node", "row"), "row", "left")
             .withColumn("component", F.coalesce("component", "row")))
    mixed = apart.groupBy("h").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("h")
    apart = stage(apart.join(mixed, "h").join(short, "row"), "apart")
    rest = (apart.alias("a").join(apart.alias("b"), (F.col("a.h") == F.col("b.h")) & (F.col("a.component") < F.col("b.component"))
                                  & _possible(percent))
            .select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).distinct())
    links = links.unionByName(_verified(rest, whole, percent)).unionByName(copies.select(F.col("row").alias("a"), F.col("first").alias("b")))
    members = sets.select("row", "id", "n").join(connected_components(links).withColumnRenamed("node", "row"), "row", "left")
    members = stage(members.withColumn("component", F.coalesce("component", "row")), "members")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "component").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def _whole_sets(source: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The whole sets of the wanted rows, six bytes a shingle.  Texts are compressed
    before they move to the rows that ask for them."""
    id_type = source.schema["id"].dataType.simpleString()

    def pack(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = [(t or "").encode() for t in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary()),
                     pa.array([len(t) for t in texts], pa.int64())], ["id", "text_key", "packed", "size"])

    def unpack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [pa.decompress(p, s, "zstd", asbytes=True).decode() if s else "" for p, s in
                         zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                for low, high, hashes, bounds in shingle_sets(pa.array(texts, pa.string()), width):
                    short = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, 2:])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).slice(low, high - low),
                         pa.array([short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["row", "set"])

    packed = source.mapInArrow(pack, f"id {id_type}, text_key bigint, packed binary, size bigint")
    asked = wanted.select("row", F.col("id").alias("wanted_id"), "text_key")
    return (packed.join(asked, "text_key").where(F.col("id").eqNullSafe(F.col("wanted_id")))
            .select("row", "packed", "size").mapInArrow(unpack, "row bigint, set binary").dropDuplicates(["row"]))


def _verified(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""

    def compare(batches):
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(s.as_buffer(), "V6") for s in (left, right))
                wide = np.zeros((len(one) + len(two), 8), np.uint8)
                wide[:, :6] = np.concatenate([one, two]).view(np.uint8).reshape(-1, 6)
                union = len(np.unique(wide.view(np.uint64)))
                kept.append(100 * (len(wide) - union) >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = whole.select(F.col("row").alias("a"), F.col("set").alias("left"))
    second = whole.select(F.col("row").alias("b"), F.col("set").alias("right"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right")
            .mapInArrow(compare, "a bigint, b bigint"))


def query_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similarity_components(load_table(spark, folder, "documents"))
