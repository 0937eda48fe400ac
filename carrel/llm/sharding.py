"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start on the shard their id hashes to.  In
each round, every group of linked documents names the shard that holds most of it,
and its other members ask to move there.  A shard takes them while it has room,
those of small groups first, so a group cut at the limit is a large one.  A full
shard is out of the running; what is left of a group then gathers on another.
Documents without links fill the remaining places, after which the counts of any two
shards differ by one at most.

Links are given as membership of groups; here, documents with equal texts.  Null
texts count as empty ones and are equal to each other.  Rows with equal or null ids
are placed one by one.  With no rows there is nothing to place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.numbering import hash_bucket, running_total
from carrel.llm.staging import stage
from carrel.sources.tables import load_table


def propagate_labels(linked: DataFrame, capacity: list[int], rounds: int) -> DataFrame:
    """Move rows (``row``, ``group``, ``members``, ``shard``) towards the shard that holds
    most of their group, never over a shard's capacity."""
    for _ in range(rounds):
        held = dict(linked.groupBy("shard").count().collect())
        room = [max(c - held.get(shard, 0), 0) for shard, c in enumerate(capacity)]
        open_shards = [shard for shard, places in enumerate(room) if places]
        if not open_shards:
            break
        free = linked.where(F.col("shard").isin(open_shards))
        # equal counts go to a shard that differs from group to group
        turn = F.pmod(F.xxhash64("group") + F.col("shard"), F.lit(len(capacity)))
        wanted = (free.groupBy("group", "shard").count()
                  .groupBy("group").agg(F.max_by("shard", F.struct("count", turn)).alias("wanted")))
        moving = free.join(wanted, "group").where(F.col("shard") != F.col("wanted"))
        by_size = F.floor(F.log2("members")) * 1024 + hash_bucket("group", "row", buckets=1024)
        numbered = running_total(moving.select("row", "group", "members", "wanted"), ["wanted"], by_size, ["row"], "place")
        accepted = numbered.where(F.col("place") < F.element_at(F.array(*map(F.lit, room)), F.col("wanted") + 1))
        moved = stage(linked.join(accepted.select("row", "wanted"), "row", "left")
                      .select("row", "group", "members", F.coalesce("wanted", "shard").alias("shard"),
                              F.col("wanted").isNotNull().alias("moved")), "labels")
        linked = moved.drop("moved")
        if not moved.where("moved").take(1):
            break
    return linked


def balanced_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text",
                    rounds: int = 12) -> DataFrame:
    """Assign every row to a shard.

    Returns the id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law`` (``rows``: counts
    differ by one at most), ``shard``, ``slot`` (place in the shard, from 0 without gaps)
    and ``grown_shard`` (null: rows move if the number of shards changes)."""
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = stage(docs.select(
        docs[id_column].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("shard", F.pmod(F.xxhash64("id", "row"), F.lit(shards)).cast("int")), "rows")
    n = rows.count()
    capacity = [n // shards + (shard < n % shards) for shard in range(shards)]
    groups = rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    linked = stage(rows.join(stage(groups, "groups"), "group").select("row", "group", "members", "shard"), "linked")
    linked = propagate_labels(linked, capacity, rounds)

    placed = (rows.join(linked.select("row", F.col("shard").alias("label")), "row", "left")
              .withColumn("shard", F.coalesce("label", "shard")))
    linked_first = F.col("label").isNull().cast("int") * 4096 + hash_bucket("row")
    placed = stage(running_total(placed, ["shard"], linked_first, ["row"], "slot").drop("label", "group"), "placed")
    held = dict(placed.groupBy("shard").count().collect())
    # the k-th row over a limit takes the k-th free place
    first, gaps = 0, []
    for shard, places in enumerate(capacity):
        kept = min(held.get(shard, 0), places)
        gaps.append((shard, first, first + places - kept, kept))
        first += places - kept
    limit = F.element_at(F.array(*map(F.lit, capacity)), F.col("shard") + 1)
    kept = placed.where(F.col("slot") < limit)
    extra = running_total(placed.where(F.col("slot") >= limit).drop("slot"), [], hash_bucket("row"), ["row"], "nth")
    place = F.lit(None).cast("struct<shard:int,slot:bigint>")
    for shard, low, high, start in gaps:
        there = F.struct(F.lit(shard).alias("shard"), (F.col("nth") - low + start).alias("slot"))
        place = F.when((F.col("nth") >= low) & (F.col("nth") < high), there).otherwise(place)
    extra = extra.withColumn("place", place).withColumn("shard", F.col("place.shard")).withColumn("slot", F.col("place.slot"))
    return kept.unionByName(extra.select(*kept.columns)).select(
        F.col("id").alias(id_column), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def query_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards, equal texts together where they fit."""
    return balanced_shards(load_table(spark, folder, "documents"))
