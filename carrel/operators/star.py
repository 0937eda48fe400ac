"""Star join of a fact table to several dimensions, optionally on a grid.

The plain form is a chain of equi-joins; Spark broadcasts each dimension whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to sort-merge joins for larger ones.

The grid form ("shares") sends every fact row once to one cell of a grid with
one axis per dimension key: the row's coordinate on an axis is the hash of its
key modulo the axis size.  A dimension row, whose coordinate is known only on
its own axis, is copied to every cell along the other axes.  All joins then
happen inside the cells, so the fact table is shuffled exactly once however
many dimensions there are.  A further ``spread`` axis, from a hash of the whole
fact row, keeps enough cells for the cluster (dimension copies grow with it,
so the grid suits small dimensions and a large fact).  With
``spark.sql.requireAllClusterKeysForCoPartition=false`` Spark recognises the
sides as co-partitioned on the cell and adds no further exchange.

The grid never changes the rows: only the placement of the work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = "_cell"


def _coord(col: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(size))


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str]], shares: dict[str, int] | None = None,
              spread: int = 1) -> DataFrame:
    """Inner-join ``fact`` to each ``(dimension, key)``; each dimension must
    hold one row per key.  ``shares`` maps keys to grid axis sizes; keys
    without a share are joined plainly after the grid."""
    if not shares:
        out = fact
        for dim, key in dims:
            out = out.join(dim, key, "inner")
        return out

    grid = [(dim, key, int(shares[key])) for dim, key in dims if key in shares]
    rest = [(dim, key) for dim, key in dims if key not in shares]
    sizes = [s for _, _, s in grid] + [max(int(spread), 1)]
    strides = [math.prod(sizes[i + 1:]) for i in range(len(sizes))]
    n_cells = math.prod(sizes)

    salt = _coord(F.struct(*[F.col(c) for c in fact.columns]), sizes[-1])
    cell = salt * strides[-1]
    for i, (_, key, size) in enumerate(grid):
        cell = cell + _coord(F.col(key), size) * strides[i]
    out = fact.withColumn(CELL, cell).repartition(n_cells, CELL)

    for i, (dim, key, size) in enumerate(grid):
        dcell = _coord(F.col(key), size) * strides[i]
        for j, other in enumerate(sizes):
            if j == i:
                continue
            axis = f"_axis{j}"
            dim = dim.withColumn(axis, F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
            dcell = dcell + F.col(axis) * strides[j]
        axes = [f"_axis{j}" for j in range(len(sizes)) if j != i]
        copies = dim.withColumn(CELL, dcell).drop(*axes).repartition(n_cells, CELL)
        out = out.join(copies, [CELL, key], "inner")

    out = out.drop(CELL)
    for dim, key in rest:
        out = out.join(dim, key, "inner")
    return out
