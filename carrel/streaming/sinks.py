"""A restartable result table for streaming aggregates.

A streaming aggregate runs in ``update`` mode: each micro-batch emits the keys
whose totals changed, with their new running totals, and Spark keeps the totals
in the state store of the query's checkpoint.  ``EpochTable`` appends every
emitted batch to a Parquet table under ``epoch=<batch id>``; the current
result is, per key, the row of the latest epoch.

Restarts: Spark replays an interrupted batch from its checkpoint with the same
input and the same state, so a replay emits the same rows.  Each write goes to
its own attempt folder, and readers keep one row per key from the highest
epoch, so a replayed batch never double-counts and a batch that failed before
its job committed leaves no visible files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.session import join_path


class EpochTable:
    """Result table of a streaming aggregate keyed by ``keys``."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: append the batch's updated rows."""
        target = join_path(self.path, f"epoch={batch_id}", f"attempt={uuid.uuid4().hex}")
        batch.write.mode("errorifexists").parquet(target)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The current result: for every key, its values at the latest epoch.
        ``schema`` (keys and values) gives the empty result before any batch."""
        from pyspark.errors import AnalysisException
        try:
            rows = spark.read.parquet(self.path)
        except AnalysisException as fault:
            # no folder yet, or one without a finished batch; anything else is a real fault
            if schema is None or fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return spark.createDataFrame([], schema)
        values = [c for c in rows.columns if c not in self.keys and c not in ("epoch", "attempt")]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])


    def snapshot(self, spark: SparkSession, path: str, schema=None) -> str:
        """Write the current result as a plain table at ``path`` (which must
        not exist), for readers that want one row per key without epochs."""
        self.read(spark, schema).write.mode("errorifexists").parquet(path)
        return path


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None):
    """A streaming scan of table ``name`` of ``folder``.

    A table stored as a directory is streamed as new files arrive in it; a
    table stored as a single ``<name>.parquet`` file is picked out of its folder
    with a file-name filter."""
    import os
    path = join_path(folder, f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
