"""Writers.  Every job writes into a new run folder and never overwrites.

A run folder is ``<root>/<job>/run-<start time>-<random>``; writes use
``errorifexists``, so a second writer of the same folder fails instead of
mixing outputs.  Reports that are small by construction (one row per label)
can be delivered as a single file in row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from carrel.session import join_path, new_run_id

#: How tab-separated outputs write a null, so that it differs from an empty string.
NULL_MARK = "\\N"


def new_run_folder(root: str, job: str) -> str:
    """A fresh folder name for one run of ``job`` under ``root``."""
    return join_path(root, job, f"run-{new_run_id()}")


def in_one_file(df: DataFrame, order: list) -> DataFrame:
    """``df`` in one partition, sorted by ``order`` there; for results that are small by construction."""
    return df.repartition(1).sortWithinPartitions(*order)


def write_tsv(df: DataFrame, path: str, single_file: bool = False, header: bool = True) -> str:
    """Write tab-separated text with a header line; text keeps its spaces, an
    empty string is written as ``""`` and a null as ``\\N``.  ``single_file`` gathers the rows in
    one file; where their order matters, pass what ``in_one_file`` returns."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists")
        .option("sep", "\t").option("header", header)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARK)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path))
    return path


def read_tsv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read text written by ``write_tsv`` with its declared ``schema``.  Returns the typed rows,
    and those that have another number of fields or an unreadable value, with their ``line``.
    Store the latter before using ``line`` alone; Spark can't read it without the rest."""
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = (spark.read.schema(StructType([*declared.fields, StructField("_line", StringType())]))
                 .option("sep", "\t").option("header", header)
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                 .option("nullValue", NULL_MARK)
                 .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                 .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line")
                 .option("columnPruning", False)  # a line is judged whole, whichever columns are used
                 .csv(path))
    return rows.where("_line is null").drop("_line"), rows.where("_line is not null").withColumnRenamed("_line", "line")


def write_run(df: DataFrame, prefix: str, job: str, single_file: bool = False) -> str:
    """Write ``df`` as tab-separated text into a new run folder of ``job``."""
    folder = new_run_folder(prefix, job)
    write_tsv(df, join_path(folder, "result"), single_file=single_file)
    return folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a typed Parquet table (fails if the path exists)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
