"""Streaming versions of the corpus word count, the service revenue and the
hourly taxi counts.

Each job reads its table as a stream, keeps running totals in Spark's state
store under a checkpoint folder, and writes every micro-batch's changed totals
to an ``EpochTable``.  Stopping and restarting a job with the same checkpoint
and table resumes where it stopped, without losing or double-counting rows;
after the whole input has arrived the table equals the batch aggregate.

No watermark is set: late rows (a billing line received a year after its day,
a trip far outside the month) must still count, and the state holds one row
per key (word, service label, pickup hour), which the key space bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrel.functions.labels import service_labels
from carrel.functions.text import raw_tokens
from carrel.session import checkpoint_root, join_path, new_run_id, sibling_session
from carrel.sources.tables import load_table
from carrel.streaming.sinks import EpochTable, stream_table

WORD_COUNT_SCHEMA = "word string, n bigint"
REVENUE_SCHEMA = "nom_service string, revenue decimal(28,2), n_lines bigint"
TRIPS_SCHEMA = "day date, hour int, n_trips bigint, fares decimal(20,2)"


@dataclass
class StreamJob:
    """A running (or finished) streaming job and where it keeps its state."""
    query: StreamingQuery
    table: EpochTable
    checkpoint: str
    schema: str

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.schema)


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running raw-token counts of a stream of lines."""
    words = lines.select(F.explode(raw_tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def revenue_by_service_stream(billing: DataFrame, services: DataFrame) -> DataFrame:
    """Running revenue and line count per service label of a billing stream
    (joined to the static, one-label-per-id service dimension)."""
    labelled = billing.select("id_service", "total_brut").join(service_labels(services), "id_service", "inner")
    return (labelled.groupBy("nom_service")
                    .agg(F.sum("total_brut").cast("decimal(28,2)").alias("revenue"),
                         F.count(F.lit(1)).cast("bigint").alias("n_lines")))


def trips_by_hour_stream(trips: DataFrame) -> DataFrame:
    """Running trip count and exact fare total per pickup day and hour."""
    return (trips.groupBy(F.to_date("pickup_ts").alias("day"), F.hour("pickup_ts").alias("hour"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"),
                      F.sum("fare_amount").cast("decimal(20,2)").alias("fares")))


def start(aggregate: DataFrame, keys: list[str], table_path: str, checkpoint: str, schema: str,
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamJob:
    """Start a streaming aggregate writing its changed totals to ``table_path``.

    ``available_now`` processes everything present and stops (in as many
    micro-batches as the source's rate limit makes); otherwise the job runs on
    a ``processing_time`` trigger until stopped."""
    table = EpochTable(table_path, keys)
    writer = (aggregate.writeStream.outputMode("update")
                       .foreachBatch(table.write_batch)
                       .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return StreamJob(writer.start(), table, checkpoint, schema)


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session to build a stream in.  With ``state_partitions``, a sibling
    session carrying the caller's SQL settings and that many shuffle partitions,
    which a stateful stream fixes as its number of state partitions when its
    checkpoint is created (a restart keeps the checkpointed number)."""
    if not state_partitions:
        return spark
    return sibling_session(spark, {"spark.sql.shuffle.partitions": str(int(state_partitions))})


def _locations(spark: SparkSession, job: str, base: str | None) -> tuple[str, str]:
    root = base or join_path(checkpoint_root(spark), "carrel-streams", job, f"run-{new_run_id()}")
    return join_path(root, "table"), join_path(root, "checkpoint")


def run_word_count_stream(spark: SparkSession, folder: str, base: str | None = None,
                          max_files_per_trigger: int | None = None,
                          state_partitions: int | None = None, **kw) -> StreamJob:
    spark = stream_session(spark, state_partitions)
    schema = load_table(spark, folder, "text_lines").schema
    lines = stream_table(spark, folder, "text_lines", schema, max_files_per_trigger)
    table, checkpoint = _locations(spark, "word_count_stream", base)
    return start(word_counts_stream(lines), ["word"], table, checkpoint, WORD_COUNT_SCHEMA, **kw)


def run_revenue_by_service_stream(spark: SparkSession, folder: str, base: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  state_partitions: int | None = None, **kw) -> StreamJob:
    spark = stream_session(spark, state_partitions)
    schema = load_table(spark, folder, "billing").schema
    billing = stream_table(spark, folder, "billing", schema, max_files_per_trigger)
    services = load_table(spark, folder, "services")
    table, checkpoint = _locations(spark, "revenue_by_service_stream", base)
    return start(revenue_by_service_stream(billing, services), ["nom_service"], table, checkpoint,
                 REVENUE_SCHEMA, **kw)


def run_trips_by_hour_stream(spark: SparkSession, folder: str, base: str | None = None,
                             max_files_per_trigger: int | None = None,
                             state_partitions: int | None = None, **kw) -> StreamJob:
    spark = stream_session(spark, state_partitions)
    schema = load_table(spark, folder, "taxi_trips").schema
    trips = stream_table(spark, folder, "taxi_trips", schema, max_files_per_trigger)
    table, checkpoint = _locations(spark, "trips_by_hour_stream", base)
    return start(trips_by_hour_stream(trips), ["day", "hour"], table, checkpoint, TRIPS_SCHEMA, **kw)


def _run_to_end(job: StreamJob, spark: SparkSession) -> DataFrame:
    job.query.awaitTermination()
    return job.result(spark)


def _parallelism(spark: SparkSession) -> int:
    """State partitions for a fresh stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def query_word_count_stream(spark, folder):
    return _run_to_end(run_word_count_stream(spark, folder, state_partitions=_parallelism(spark)), spark)


def query_revenue_by_service_stream(spark, folder):
    return _run_to_end(run_revenue_by_service_stream(spark, folder, state_partitions=_parallelism(spark)),
                       spark)


def query_trips_by_hour_stream(spark, folder):
    return _run_to_end(run_trips_by_hour_stream(spark, folder, state_partitions=_parallelism(spark)), spark)


# --------------------------------------------------------------------------- reference SQL

REVENUE_BY_SERVICE_STREAM_SQL = """
WITH service_labels AS (
  SELECT id_service, max(rtrim(nom_service)) AS nom_service FROM services
  WHERE id_service IS NOT NULL AND rtrim(nom_service) <> '' GROUP BY id_service)
SELECT l.nom_service, CAST(sum(b.total_brut) AS DECIMAL(28,2)) AS revenue, CAST(count(*) AS BIGINT) AS n_lines
FROM billing b JOIN service_labels l ON b.id_service = l.id_service
GROUP BY l.nom_service
"""

TRIPS_BY_HOUR_STREAM_SQL = """
SELECT CAST(pickup_ts AS DATE) AS day, CAST(hour(pickup_ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_trips, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fares
FROM taxi_trips GROUP BY 1, 2
"""
