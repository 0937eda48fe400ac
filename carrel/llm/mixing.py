"""Mixing sources to target weights with a low-discrepancy schedule.

Targets: the sources, sorted by name with null last, weigh ``weights`` in turn and
share ``share`` times the words there are.  No source gives more than ``limit`` times
its own words; what that leaves over is shared by weight among the others.

Schedule: slot t looks at the point t * golden ratio (mod 1) on a line where every
source has a stretch as long as its part of the mix.  These points never bunch, so
any run of slots holds the sources in nearly the right proportions.  A source's
documents are shuffled, laid end to end, repeated as needed and cut into blocks of
equal word counts, one for each of its slots.  Each source also has one slot after the
schedule, so that a tiny one is not left out.

The shuffle goes by a hash of the row, so reruns agree.  Null texts and texts without
words have size 0 and are never taken.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.llm.numbering import hash_bucket, running_total
from carrel.llm.staging import stage
from carrel.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, limit: float) -> DataFrame:
    """One row per source: ``nth`` (from 0), ``source_size``, ``target`` and ``words``, the
    target in whole words.  Works on one row per source, whatever their documents."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    sources = (sources.withColumn("nth", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", weight.cast("double")).withColumn("most", limit * F.col("source_size"))
               .withColumn("budget", share * F.sum("source_size").over(everything)))
    # Full sources are those with the least room for their weight.  The level (words per
    # unit of weight) rises with each that is rightly counted as full and falls after.
    by_room = everything.orderBy(F.col("most") / F.col("weight"), "nth")
    full_before = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", (F.col("budget") - full_before) / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .withColumn("words", F.least(F.round("target"), F.floor("most")).cast("long"))
            .select("source", "nth", "source_size", "target", "words"))


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """The source of every slot: ``nth`` of the source, ``slot``, and ``block``, the number
    of the source's slots before it."""
    spark = sources.sparkSession
    along = Window.partitionBy(F.lit(0)).orderBy("nth")
    everything = Window.partitionBy(F.lit(0))
    stretches = (sources.where("words > 0").select("nth", "words")
                 .withColumn("high", F.sum("words").over(along) / F.sum("words").over(everything))
                 .withColumn("low", F.coalesce(F.lag("high").over(along), F.lit(0.0)))
                 .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id + 1) * {GOLDEN}D % 1.0D").alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    taken = (points.join(stretches, "cell").where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select("nth", "slot"))
    last = sources.where("words > 0").select("nth", (F.lit(slots) + F.col("nth")).alias("slot"))
    return running_total(taken.unionByName(last), ["nth"], F.floor(F.col("slot") / 4096), ["slot"], "block")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                block_words: int = 2048) -> tuple[DataFrame, DataFrame]:
    """Returns the rows and the mix.

    Rows: the id, ``row`` (a number for each), ``source``, ``size`` in words,
    ``source_size``, ``target``.  Mix: ``slot``, ``row``, ``turn`` (how often the source was used up
    before), ``first_word`` and ``n_words``: read by slot, it is the training order."""
    sized = stage(docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"),
                              word_count(docs[text_column]).alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = stage(source_targets(sized, weights, share, limit), "sources")
    words = sources.agg(F.sum("words")).first()[0] or 0
    schedule = stage(slot_schedule(sources, -(-words // block_words)), "schedule")
    blocks = schedule.groupBy("nth").agg(F.count("*").alias("blocks"))
    known = sources.join(blocks, "nth", "left").withColumnRenamed("source", "of")
    rows = stage(sized.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "rows")

    laid = running_total(rows.where("size > 0 and words > 0"), ["nth"], hash_bucket("id", "row"), ["row"], "start", F.col("size"))
    turns = F.sequence(F.lit(0), F.ceil(F.col("words") / F.col("source_size")).cast("int") - 1)
    piece = (laid.withColumn("turn", F.explode(turns))
             .withColumn("low", F.col("start") + F.col("turn") * F.col("source_size"))
             .withColumn("high", F.least(F.col("low") + F.col("size"), F.col("words"))).where("low < high")
             .withColumn("length", F.ceil(F.col("words") / F.col("blocks")))
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("low") / F.col("length")),
                                                       F.floor((F.col("high") - 1) / F.col("length")))))
             .withColumn("from", F.greatest("low", F.col("block") * F.col("length")))
             .withColumn("to", F.least("high", (F.col("block") + 1) * F.col("length"))))
    mix = piece.join(schedule, ["nth", "block"]).select(
        "slot", "row", "turn", (F.col("from") - F.col("low")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    return rows.select(F.col("id").alias(id_column), "row", "source", "size", "source_size", "target"), mix


def query_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    rows, mix = mix_sources(load_table(spark, folder, "documents"))
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
