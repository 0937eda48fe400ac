"""Relational building blocks shared by the reports.

``dimension_rollup`` is the shape of every warehouse report: aggregate the fact
per dimension key, attach the key's label, and regroup by label.  The first
aggregate runs before the join, so Spark combines rows map-side and a hot key
(one account holding a tenth of the rows, say) is reduced to one partial row per
task before anything is shuffled or joined.  The label join then sees one row
per key, whatever the dimension's size; Spark broadcasts it when its estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges it
otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sum:
    """Exact sum of a column; nulls add nothing and an all-null group is null."""
    column: str
    name: str
    cast: str | None = None

    def partial(self) -> Column:
        return F.sum(self.column).alias(self.name)

    def merge(self) -> Column:
        return F.sum(self.name).alias(self.name)

    def final(self) -> Column:
        c = F.col(self.name)
        return (c.cast(self.cast) if self.cast else c).alias(self.name)


@dataclass(frozen=True)
class Count:
    """Number of rows."""
    name: str

    def partial(self) -> Column:
        return F.count(F.lit(1)).alias(self.name)

    def merge(self) -> Column:
        return F.sum(self.name).alias(self.name)

    def final(self) -> Column:
        return F.col(self.name).cast("bigint").alias(self.name)


def dimension_rollup(fact: DataFrame, labels: DataFrame, key: str | list[str], label: str,
                     measures: list, grain: str = "label") -> DataFrame:
    """Aggregate ``fact`` per ``key``, attach ``label`` from ``labels`` (one row
    per key) and, for ``grain="label"``, regroup per label.

    ``grain="key"`` returns one row per key with its label, the grain of the
    original per-id reports.  Only additive measures (``Sum``, ``Count``) are
    accepted: distinct counts do not add up across keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    per_key = (fact.where(not_null)
                   .groupBy(*keys)
                   .agg(*[m.partial() for m in measures]))
    labelled = per_key.join(labels, keys, "inner")
    if grain == "key":
        return labelled.select(*keys, label, *[m.final() for m in measures])
    if grain != "label":
        raise ValueError(f"grain must be 'label' or 'key', not {grain!r}")
    return (labelled.groupBy(label)
                    .agg(*[m.merge() for m in measures])
                    .select(label, *[m.final() for m in measures]))


def parse_measure(df: DataFrame, column: str, type_: str = "decimal(18,2)",
                  reason: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose text ``column`` reads as a plain number of
    ``type_`` (the column replaced by the typed value) and the other rows, with
    a ``reason``.  Both come from the same plan; together they are the input."""
    from carrel.functions.delimited import decimal_field, integer_field
    if type_.startswith("decimal"):
        precision, scale = (int(x) for x in type_[type_.index("(") + 1:-1].split(","))
        typed = decimal_field(column, precision, scale)
    else:
        typed = integer_field(column).try_cast(type_)
    marked = df.withColumn("_typed", typed)
    good = marked.where(F.col("_typed").isNotNull()).drop(column).withColumnRenamed("_typed", column)
    bad = (marked.where(F.col("_typed").isNull()).drop("_typed")
                 .withColumn("reason", F.lit(reason or f"{column} is not a {type_} number")))
    return good.select(*df.columns), bad


def having_nonzero(df: DataFrame, measure: str) -> DataFrame:
    """Drop groups whose total is exactly zero or null (no non-null amount)."""
    return df.where(F.col(measure) != 0)


def having_min_count(df: DataFrame, n: int, measure: str = "n") -> DataFrame:
    """Keep groups counted at least ``n`` times."""
    return df.where(F.col(measure) >= n)


def sort_by_measure(df: DataFrame, measure: str, *ties: str) -> DataFrame:
    """Total order: ``measure`` descending, then ``ties`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in ties])


def sort_by_key(df: DataFrame, keys: list[str], descending: bool = False) -> DataFrame:
    """Binary (byte) order on text keys, ascending or reversed."""
    order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    return df.orderBy(*order)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as ``TakeOrderedAndProject``,
    which keeps k rows per task and merges them, never a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group with their 1-based rank.  Spark plans
    the rank filter as a per-task group limit before the shuffle."""
    from pyspark.sql import Window
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def project_fields(df: DataFrame, line: str, sep: str, fields: dict[str, int]) -> DataFrame:
    """Pick zero-based fields of a delimited line; a missing field is null."""
    parts = F.split(F.col(line), _regex_quote(sep), -1)
    return df.select(*[F.get(parts, pos).alias(name) for name, pos in fields.items()])


def filter_field_count(df: DataFrame, line: str, sep: str, lo: int, hi: int | None = None) -> DataFrame:
    """Keep lines whose number of ``sep``-separated fields lies in ``[lo, hi]``
    (trailing empty fields count)."""
    n = F.size(F.split(F.col(line), _regex_quote(sep), -1))
    return df.where(n >= lo if hi is None else n.between(lo, hi))


def format_report(cols: list[str | Column], sep: str) -> Column:
    """Fields joined into one display string, nulls skipped."""
    return F.concat_ws(sep, *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def _regex_quote(sep: str) -> str:
    import re
    return re.escape(sep)
