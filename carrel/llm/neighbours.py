"""Nearest neighbours by cosine, found on shifted space-filling curves.

Each curve projects the vectors onto a few random directions, shifts them, and
orders them along a Hilbert curve, on which near vectors tend to stand close
together.  Every curve is cut into key ranges of equal size.  A query looks through
its own range and those ``reach`` to either side, on every curve; what it finds is
merged and ranked by the exact cosine of the original vectors.

Recall depends on the data: vectors with few effective directions need short
ranges; vectors spread evenly over many directions have no short windows that hold
their neighbours, and only a large share of all rows does.  The defaults are set for
the latter, so the work grows with queries times rows; raise ``ranges`` where the
data allows it.

Equal vectors stand for each other: the ``k`` + 1 smallest ids of a group are kept
as candidates, which are all that can appear in a result, so a group of any size
costs no more than a few rows.  Vectors that are null, zero, hold a null or
non-finite component, or differ in length from most others take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.llm.staging import stage
from carrel.sources.tables import load_table


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with integer coordinates below
    ``2**bits``.  Gray-code rotations are undone from the highest bit down, then the
    coordinates' bits are interleaved."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flip) >> bit) & 1)
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", curves: int = 6, ranges: int = 16, reach: int = 2,
                       directions: int = 6, bits: int = 8, range_rows: int = 512, block_rows: int = 4096,
                       seed: int = 11) -> DataFrame:
    """The ``k`` nearest other rows of each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``.  A range
    holds ``range_rows`` rows or more, so small tables are searched in full.  Ranges
    over ``block_rows`` rows are searched in blocks by separate tasks."""
    vector = F.col("v")
    usable = (vectors.select(vectors[id_column].alias("id"), vectors[vector_column].cast("array<double>").alias("v"),
                             is_query.alias("asks"))
              .where(F.col("id").isNotNull() & (F.size("v") > 0)
                     & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                     & F.exists("v", lambda x: x != 0)))
    length = usable.agg(F.mode(F.size("v"))).first()[0] or 1
    usable = usable.where(F.size("v") == length)
    alike = Window.partitionBy(F.xxhash64(vector), vector).orderBy("id")
    candidates = (usable.select("id", "v").withColumn("nth", F.row_number().over(alike))
                  .where(F.col("nth") <= k + 1).drop("nth").withColumn("asks", F.lit(False)))
    queries = usable.where("asks")

    def place(batches):
        random = np.random.default_rng(seed)
        turns = [np.linalg.qr(random.normal(size=(length, length)))[0][:, :directions] for _ in range(curves)]
        shifts = random.random((curves, min(directions, length))) / 2
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column(1)))
            for curve in range(curves):
                # projections of unit vectors have a spread of 1/sqrt(length)
                spot = np.clip(unit @ turns[curve] * np.sqrt(length) / 6 + 0.5, 0, 1) / 2 + shifts[curve]
                keys = hilbert_keys(np.minimum(spot * (1 << bits), (1 << bits) - 1), bits)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys)],
                    ["id", "v", "asks", "curve", "key"])

    id_type = usable.schema["id"].dataType.simpleString()
    placed = stage(candidates.unionByName(queries).mapInArrow(
        place, f"id {id_type}, v array<double>, asks boolean, curve int, key bigint"), "curves")
    n, n_queries = placed.where("curve = 0").agg(F.count_if(~F.col("asks")), F.count_if("asks")).first()
    ranges = max(1, min(ranges, n // range_rows))
    edges = (placed.where("not asks").groupBy("curve")
             .agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [1.0], 20_000).alias("edges")))
    placed = placed.join(edges, "curve").withColumn(
        "range", F.size(F.filter("edges", lambda e: e < F.col("key"))) if ranges > 1 else F.lit(0)).drop("edges", "key")
    blocks = -(-n // (ranges * block_rows)) or 1
    query_blocks = -(-n_queries * (2 * reach + 1) // (ranges * block_rows)) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    spread = lambda count, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")
    # a block of candidates meets every block of queries that looks into its range
    there = (placed.where("not asks").withColumn("block", spread(blocks, 1)).withColumn("asked", every(query_blocks)))
    looks = F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)),
                                 F.least(F.col("range") + reach, F.lit(ranges - 1))))
    asking = (placed.where("asks").withColumn("range", looks).withColumn("asked", spread(query_blocks, 2))
              .withColumn("block", every(blocks)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if left.num_rows and right.num_rows:
            own, other = _unit(_matrix(left["v"])), _unit(_matrix(right["v"]))
            own_ids, other_ids = left["id"].to_numpy(), right["id"].to_numpy()
            for low in range(0, len(own), 256):
                near = own[low:low + 256] @ other.T
                near[own_ids[low:low + 256, None] == other_ids[None, :]] = -np.inf
                last = np.partition(near, -min(k, near.shape[1]), axis=1)[:, -min(k, near.shape[1])]
                who, what = np.nonzero((near >= last[:, None] - 1e-9) & np.isfinite(near))
                # summed the same way for every pair, so equal vectors tie exactly
                found[0].append(own_ids[low + who])
                found[1].append(other_ids[what])
                found[2].append((own[low + who] * other[what]).sum(axis=1))
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.table({"query_id": join(found[0], left["id"].type), "id": join(found[1], left["id"].type),
                         "score": join(found[2], pa.float64())})

    keys = ["curve", "range", "block", "asked"]
    asking, there = asking.toDF(*asking.columns), there.toDF(*there.columns)  # two names for one scan
    pairs = (asking.groupBy(*keys).cogroup(there.groupBy(*keys))
             .applyInArrow(search, f"query_id {id_type}, id {id_type}, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def query_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector id."""
    vectors = load_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors["vec_id"] % 50 == 0)
