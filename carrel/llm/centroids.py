"""Centroid clustering (k-means) with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first.  A vector walks along the list of
the best centroid found so far and measures the centroids there that it has not
visited yet.  On finding a closer one it goes on with that one's list, from the start.
It stops at the first centroid that lies strictly beyond twice its current
distance: by the triangle inequality, nothing from there on can be closer, or as close.

Vectors are taken as integers, ``floor(scale * x)``, so distances, sums and means are exact
and do not depend on how the table is partitioned.  The first centroids are the vectors with
the smallest hashes of their ids.  Each round, tasks add up their vectors by cluster, so
``k`` times ``dimensions`` sums leave a task, whatever the sizes of the clusters.

Vectors that are null, have another number of components, or hold a null or non-finite
one take no part and have no row.  Repeated rows each count; a null id can't start a
cluster.  With fewer vectors than ``k`` there are fewer clusters; without any, the result
is empty.  Squared distances must fit into 63 bits.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.staging import stage
from carrel.sources.tables import load_table

BLOCK = 4096


class Orchard:
    """The centroids with their lists of neighbours."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.between = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        lists = np.argsort(self.between, axis=1, kind="stable")
        self.lists = np.array([order[order != own] for own, order in enumerate(lists)], np.int64).reshape(len(centroids), -1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest of equals, and the
        squared distance.  All vectors of a block walk their lists together."""
        n, others = len(vectors), self.lists.shape[1]
        best = np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, len(self.centroids)), bool)
        visited[:, 0] = True
        place = np.zeros(n, np.int64)
        walking = np.arange(n if others else 0)
        while len(walking):
            own = best[walking]
            met = self.lists[own, place[walking]]
            within = self.between[own, met] <= 4 * distance[walking]  # squares: twice the distance is four times
            walking, met = walking[within], met[within]
            place[walking] += 1
            new = ~visited[walking, met]
            fresh, found = walking[new], met[new]
            visited[fresh, found] = True
            to_found = ((vectors[fresh] - self.centroids[found]) ** 2).sum(axis=1)
            closer = (to_found < distance[fresh]) | ((to_found == distance[fresh]) & (found < best[fresh]))
            moved = fresh[closer]
            best[moved], distance[moved], place[moved] = found[closer], to_found[closer], 0
            walking = walking[place[walking] < others]
        return best, distance


def _blocks(column: pa.Array, dimensions: int):
    """Integer vectors of a batch's list column, a block of rows at a time."""
    for low in range(0, len(column), BLOCK):
        part = column.slice(low, BLOCK)
        yield low, part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), dimensions)


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 16,
                    dimensions: int = 64, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: the id, ``cluster``, ``distance`` (squared, to its centroid), the
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``, the digest of the centroid's components joined by commas."""
    spark = vectors.sparkSession
    value = vectors[vector_column].cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where((F.size(value) == dimensions) & sound)
            .select(vectors[id_column].alias("id"), F.transform(value, lambda x: F.floor(x * scale)).alias("vector")))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").withColumn("place", place).orderBy("place", "vector").limit(k).collect()
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"{id_column} {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([r["vector"] for r in first], np.int64)

    def add_up(search):
        def run(batches):
            sums, counts = np.zeros((len(search.centroids), dimensions), np.int64), np.zeros(len(search.centroids), np.int64)
            for batch in batches:
                for _, block in _blocks(batch.column(0), dimensions):
                    cluster, _ = search.nearest(block)
                    order = np.argsort(cluster, kind="stable")
                    own, starts = np.unique(cluster[order], return_index=True)
                    sums[own] += np.add.reduceat(block[order], starts, axis=0)
                    counts += np.bincount(cluster, minlength=len(counts))
            for own in np.flatnonzero(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(dimensions, own)), pa.array(np.arange(dimensions)), pa.array(sums[own]),
                     pa.array(np.full(dimensions, counts[own]))], ["cluster", "component", "total", "n"])
        return run

    for _ in range(rounds):
        exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
        sums = (rows.select("vector").mapInArrow(add_up(Orchard(centroids)), "cluster long, component long, total long, n long")
                .groupBy("cluster", "component").agg(exact("total"), exact("n")).collect())
        centroids = centroids.copy()
        for s in sums:
            centroids[s["cluster"], s["component"]] = int(s["total"]) // int(s["n"])

    search = Orchard(centroids)

    def assign(batches):
        for batch in batches:
            for low, block in _blocks(batch.column(1), dimensions):
                cluster, distance = search.nearest(block)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(block)), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    placed = stage(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in
               placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame([(c, total, sum(inertia.values()), digest(centroids[c])) for c, total in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(F.broadcast(clusters), "cluster")  # one row per cluster
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def query_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Divide all embeddings into 16 clusters of similar vectors."""
    return cluster_vectors(load_table(spark, folder, "embeddings"))
