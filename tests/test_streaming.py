import glob
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from carrel.plans import text as T
from carrel.plans import warehouse as W
from carrel.sources.tables import load_table
from carrel.streaming import queries as S
from carrel.streaming.sinks import EpochTable, stream_table


def _split_table(spark, src_folder, name, order_col, dest_folder, parts):
    """Write table ``name`` as a directory of ``parts`` files ordered by ``order_col``."""
    df = load_table(spark, src_folder, name)
    ranked = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for b in range(1, parts + 1):
        path = os.path.join(dest_folder, f"{name}.parquet", f"part-{b:03d}")
        ranked.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(path + ".tmp")
        paths.append(path)
    return paths


def _arrive(tmp_path, final_path):
    """Make a staged part visible to the stream source: move its parquet file in."""
    for i, f in enumerate(sorted(glob.glob(os.path.join(tmp_path, "*.parquet")))):
        shutil.move(f, f"{final_path}-{i}.parquet")


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[:key]))


def test_revenue_stream_resumes_without_loss_or_double_count(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    parts = _split_table(spark, sf001, "billing", "recu_le", src, 4)
    load_table(spark, sf001, "services").write.parquet(os.path.join(src, "services.parquet"))
    base = os.path.join(scratch, "job")
    for p in parts[:2]:
        _arrive(p + ".tmp", p)
    first = S.run_revenue_by_service_stream(spark, src, base=base, max_files_per_trigger=1)
    first.query.awaitTermination()
    assert first.query.lastProgress is not None
    for p in parts[2:]:
        _arrive(p + ".tmp", p)
    second = S.run_revenue_by_service_stream(spark, src, base=base, max_files_per_trigger=1)
    second.query.awaitTermination()
    got = {r.nom_service: (r.revenue, r.n_lines) for r in second.result(spark).collect()}
    billing = load_table(spark, sf001, "billing")
    services = load_table(spark, sf001, "services")
    revenue = {r.nom_service: r.revenue for r in
               W.dimension_rollup(billing, W.service_labels(services), "id_service", "nom_service",
                                  [W.Sum("total_brut", "revenue", "decimal(28,2)")]).collect()}
    lines = {r.nom_service: r.n_lines for r in W.billing_lines_by_service(billing, services).collect()}
    assert got == {k: (revenue[k], lines[k]) for k in lines}


def test_word_count_stream_equals_batch_count(spark, sf001, scratch):
    got = _rows(S.query_word_count_stream(spark, sf001), 1)
    want = _rows(T.query_word_count(spark, sf001), 1)
    assert got == want


def test_trips_stream_equals_batch_count(spark, sf001, scratch):
    got = _rows(S.query_trips_by_hour_stream(spark, sf001), 2)
    trips = load_table(spark, sf001, "taxi_trips")
    want = _rows(trips.groupBy(F.to_date("pickup_ts").alias("day"), F.hour("pickup_ts").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").cast("decimal(20,2)")), 2)
    assert got == want


def test_replayed_batch_is_not_double_counted(spark, scratch):
    table = EpochTable(os.path.join(scratch, "t"), ["word"])
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n bigint")
    b1 = spark.createDataFrame([("a", 5)], "word string, n bigint")
    table.write_batch(b0, 0)
    table.write_batch(b1, 1)
    table.write_batch(b1, 1)  # the same batch written again after a restart
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 5), ("b", 2)]
    empty = EpochTable(os.path.join(scratch, "none"), ["word"])
    assert empty.read(spark, "word string, n bigint").count() == 0
    snap = table.snapshot(spark, os.path.join(scratch, "snapshot"))
    assert sorted(tuple(r) for r in spark.read.parquet(snap).collect()) == [("a", 5), ("b", 2)]


class _FailOnce(EpochTable):
    """Writes a batch, then fails once on the chosen epoch, as a lost driver would."""

    def __init__(self, path, keys, fail_epoch):
        super().__init__(path, keys)
        self.fail_epoch = fail_epoch
        self.failed = False

    def write_batch(self, batch, batch_id):
        super().write_batch(batch, batch_id)
        if batch_id == self.fail_epoch and not self.failed:
            self.failed = True
            raise RuntimeError("simulated failure after the write")


def test_stream_replays_a_failed_batch_without_double_counting(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    parts = _split_table(spark, sf001, "text_lines", "line_no", src, 3)
    for p in parts:
        _arrive(p + ".tmp", p)
    base = os.path.join(scratch, "job")
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    schema = load_table(spark, sf001, "text_lines").schema
    lines = stream_table(spark, src, "text_lines", schema, max_files_per_trigger=1)
    failing = _FailOnce(table, ["word"], fail_epoch=1)
    query = (S.word_counts_stream(lines).writeStream.outputMode("update")
             .foreachBatch(failing.write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    lines = stream_table(spark, src, "text_lines", schema, max_files_per_trigger=1)
    job = S.start(S.word_counts_stream(lines), ["word"], table, checkpoint, S.WORD_COUNT_SCHEMA)
    job.query.awaitTermination()
    attempts = glob.glob(os.path.join(table, "epoch=1", "attempt=*"))
    assert len(attempts) == 2  # the failed batch was written twice
    got = _rows(job.result(spark), 1)
    assert got == _rows(T.query_word_count(spark, sf001), 1)
