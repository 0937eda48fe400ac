"""A log of finished steps, for tables that grow or change step by step.

A step writes its files into a new folder and then adds one entry to the log.  Readers only
read folders that the log names, so a step that failed half-way leaves nothing they see,
and a step that is done again replaces its earlier attempt.  Nothing is overwritten
or deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.session import join_path, new_run_id


class RunLog:
    """Entries ``(step, attempt, note)`` under ``folder``, one small file per step."""

    SCHEMA = "step string, attempt string, note string"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def entries(self) -> dict[str, tuple[str, str]]:
        """The latest ``(attempt, note)`` of every step, in order of the steps."""
        try:
            rows = self.spark.read.schema(self.SCHEMA).parquet(join_path(self.folder, "log"))
            latest = rows.groupBy("step").agg(F.max(F.struct("attempt", "note")).alias("last")).collect()
        except AnalysisException as fault:
            if fault.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["step"]: tuple(r["last"]) for r in sorted(latest, key=lambda r: r["step"])}

    def write(self, rows: DataFrame, table: str, attempt: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write one table of a step's attempt.  Rows of a partition come together in few files."""
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(self.path(table, attempt))

    def path(self, table: str, attempt: str) -> str:
        return join_path(self.folder, table, f"attempt={attempt}")

    def add(self, step: str, attempt: str, note: str = "") -> None:
        """Record a step as done, after all its files are written."""
        (self.spark.range(1).select(F.lit(step).alias("step"), F.lit(attempt).alias("attempt"), F.lit(note).alias("note")).coalesce(1)
         .write.mode("append").parquet(join_path(self.folder, "log")))

    @staticmethod
    def new_attempt() -> str:
        return new_run_id()
