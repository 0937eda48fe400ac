"""Readers for text, comma-separated and pipe-delimited files.

All readers take explicit schemas (no inference pass over the data) and return
lazy scans.  Provenance comes from the file source's hidden ``_metadata``
column, so routing rows to tables by file name costs no extra pass.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_lines(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """One row per line of every file: ``value`` and ``file_name``."""
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(paths if isinstance(paths, str) else list(paths))
    return df.select("value", F.col("_metadata.file_name").alias("file_name"))


def read_numbered_lines(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of every file, with 1-based
    line numbers, for files of any size.

    The text source splits large files; each split's lines arrive in order, so
    a line's number is its position in its split plus the line counts of the
    earlier splits of the same file.  The position is ranked inside a window
    per split (bounded by the scan split size), the counts per split are a small
    aggregate of the same rows, and no file is ever read whole by one task."""
    from pyspark.sql import Window
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(paths if isinstance(paths, str) else list(paths))
    rows = df.select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq"),
                     F.col("value").alias("line"))
    in_split = Window.partitionBy("_path", "_block").orderBy("_seq")
    ranked = rows.withColumn("_pos", F.row_number().over(in_split))
    earlier = (Window.partitionBy("_path").orderBy("_block")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranked.groupBy("_path", "_block").agg(F.max("_pos").alias("_n"))
                     .select("_path", "_block",
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    return (ranked.join(offsets, ["_path", "_block"], "inner")
                  .select("file_name", (F.col("_offset") + F.col("_pos")).cast("bigint").alias("line_no"),
                          "line"))


def read_csv(spark: SparkSession, paths, schema: StructType | str, header: bool = True,
             sep: str = ",") -> DataFrame:
    """Quote-aware CSV with a declared schema.  ``header`` skips each file's
    first line; it must be False for files without one."""
    return (spark.read.schema(schema)
                 .option("header", header).option("sep", sep)
                 .option("quote", '"').option("escape", '"')
                 .csv(paths))


def read_tbl(spark: SparkSession, paths, schema: StructType) -> DataFrame:
    """Pipe-delimited files without header whose lines end with a pipe: the
    empty field after the last pipe is read into a spare column and dropped."""
    spare = StructType(list(schema.fields) + [StructField("_trailing", StringType(), True)])
    df = (spark.read.schema(spare).option("header", False).option("sep", "|")
               .option("quote", "\u0000").csv(paths))
    return df.drop("_trailing")


def glob_match(col: str | Column, pattern: str) -> Column:
    """True when the file name matches a shell pattern such as ``orders_*.tbl``.

    The literal prefix is tested with ``startswith``, which Spark pushes into
    the Parquet scan, before the full pattern."""
    c = F.col(col) if isinstance(col, str) else col
    prefix = ""
    for ch in pattern:
        if ch in "*?[":
            break
        prefix += ch
    cond = c.startswith(prefix) if prefix else F.lit(True)
    if prefix != pattern:
        cond = cond & c.rlike("^" + fnmatch.translate(pattern))
    return cond


def read_by_filename(spark: SparkSession, paths, routes: dict[str, str], reader=read_lines,
                     **kwargs) -> dict[str, DataFrame]:
    """Read several tables from one set of paths, each from the files whose
    names match its pattern.  Files matching no route are not read."""
    return {table: reader(spark, paths, glob=pattern, **kwargs) for table, pattern in routes.items()}
