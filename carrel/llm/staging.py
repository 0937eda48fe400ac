"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame

from carrel.session import checkpoint_root, join_path, new_run_id

#: Ends the life of a write's shuffle files with the write: its table replaces them.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a scan of it.

    The work before it runs once, however often the result is read, and a lost
    executor costs a new scan, not that work.  Counts by key are staged before they are
    joined to the rows counted: Spark splits a frequent key over several tasks only
    where both sides of a join come straight from a shuffle."""
    spark = df.sparkSession
    path = join_path(checkpoint_root(spark), "carrel-staged", f"{label}-{new_run_id()}")
    if _passing.get() is not None:
        _passing.get().append(path)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def settled(label: str):
    """Stage what a function returns, then remove the tables it staged on the way.

    Of nested calls, each removes its own tables, and the results of the inner ones go
    with the outer one, so a job leaves one table behind: its result."""

    def around(build):
        @wraps(build)
        def run(*args, **kwargs) -> DataFrame:
            made: list[str] = []
            outer = _passing.set(made)
            try:
                found = build(*args, **kwargs)
            finally:
                _passing.reset(outer)
            found = stage(found, label)
            _remove(found, made)
            return found

        return run

    return around


def _remove(df: DataFrame, paths: list[str]) -> None:
    spark = df.sparkSession
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
