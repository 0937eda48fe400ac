"""The difference between two deliveries of one table, and how to apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _copies(rows: DataFrame, key: str, side: str) -> DataFrame:
    """One row per key with its values and number of copies."""
    values = F.struct(*[c for c in rows.columns if c != key])
    return rows.select(key, values.alias(side)).groupBy(key).agg(F.first(side).alias(side), F.count("*").alias(f"{side}_copies"))


def delivery_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose rows differ between two deliveries with the same columns.

    Rows with the same key are copies of each other.  Columns: the key, ``change`` ('added',
    'removed' or 'changed'), ``old_copies``, ``new_copies``, ``changed_columns`` (those whose
    values differ, joined by commas; empty if only the number of copies does) and the new
    delivery's values.  Nulls are equal, and a null key is a key like any other."""
    columns = [c for c in old.columns if c != key]
    one, two = _copies(old, key, "old"), _copies(new.select(*old.columns), key, "new").withColumnRenamed(key, "_key")
    both = one.join(two, F.col(key).eqNullSafe(F.col("_key")), "full")
    differing = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    added, removed = F.col("old_copies").isNull(), F.col("new_copies").isNull()
    return (both.select(F.when(added, F.col("_key")).otherwise(F.col(key)).alias(key),
                        F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
                        F.coalesce("old_copies", F.lit(0)).alias("old_copies"), F.coalesce("new_copies", F.lit(0)).alias("new_copies"),
                        F.when(added | removed, "").otherwise(differing).alias("changed_columns"), "new")
            .where("change != 'changed' or changed_columns != '' or old_copies != new_copies")
            .select(key, "change", "old_copies", "new_copies", "changed_columns", *[F.col(f"new.{c}").alias(c) for c in columns]))


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new delivery, from the old one and the changes between them."""
    touched = changes.select(F.col(key).alias("_key"))
    kept = old.join(touched, old[key].eqNullSafe(F.col("_key")), "left_anti")
    replaced = changes.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("new_copies").cast("int"))))
    return kept.unionByName(replaced.select(*old.columns))
