"""Running totals over groups of any size, without a group ever being one task's work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], bucket: Column, order: list[str], name: str,
                  weight: Column | None = None) -> DataFrame:
    """Add column ``name``: the sum of ``weight`` (1 by default, which numbers the rows
    from 0) over the rows of the same ``keys`` that come before.

    Rows come in the order of ``bucket``, then ``order``.  Buckets are summed first,
    so only the rows of one bucket are sorted together; choose buckets whose size does
    not depend on how rows spread over the keys."""
    rows = rows.withColumns({"_bucket": bucket, "_weight": (F.lit(1) if weight is None else weight).cast("long")})
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_bucket").agg(F.sum("_weight").alias("_sum"))
    along = before.partitionBy(*keys).orderBy("_bucket") if keys else before.orderBy("_bucket")
    starts = sums.withColumn("_start", F.coalesce(F.sum("_sum").over(along), F.lit(0))).drop("_sum")
    inside = before.partitionBy(*keys, "_bucket").orderBy(*order)
    return (rows.join(starts, [*keys, "_bucket"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
            .drop("_bucket", "_weight", "_start"))


def hash_bucket(*columns: str, buckets: int = 4096) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))
