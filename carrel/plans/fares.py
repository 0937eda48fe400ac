"""Taxi fares learned from earlier trips."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.plans.exports import JobRun, stored_table
from carrel.session import join_path, output_root
from carrel.sources.sinks import new_run_folder
from carrel.sources.tables import load_table

LONGEST_MILES, LONGEST_MINUTES = 200, 240


def fare_features(trips: DataFrame) -> DataFrame:
    """What a fare may depend on: distance, duration, and the tariff with its own price per
    mile.  Impossible durations read as 0, and very long trips as the longest plausible one,
    so that a faulty meter doesn't bend the model.  A missing tariff is a tariff of its own."""
    minutes = F.expr("CAST(CAST(CAST(dropoff_ts AS TIMESTAMP_NTZ) - CAST(pickup_ts AS TIMESTAMP_NTZ) AS INTERVAL SECOND) AS BIGINT)") / 60
    return trips.withColumns({
        "miles": F.least("trip_distance", F.lit(float(LONGEST_MILES))),
        "minutes": F.when(minutes.between(0, LONGEST_MINUTES), minutes).otherwise(0.0),
        "tariff": F.coalesce(F.col("ratecode_id").cast("string"), F.lit("none"))})


def learn_fares(trips: DataFrame) -> PipelineModel:
    """A linear model of ``fare_amount``, fitted in one pass over the trips."""
    formula = RFormula(formula="fare ~ miles + minutes + tariff + tariff:miles", handleInvalid="keep")
    line = LinearRegression(regParam=1e-3, elasticNetParam=0.0, solver="normal", predictionCol="estimate")
    return Pipeline(stages=[formula, line]).fit(fare_features(trips).withColumn("fare", F.col("fare_amount").cast("double")))


def run_fare_estimates(taxi_trips: DataFrame, root: str | None = None, cutoff: dt.datetime = dt.datetime(2025, 1, 25)) -> JobRun:
    """Learn from the trips before ``cutoff`` and estimate the fares of the others.

    The model is saved as ``model/`` and the estimates come from the saved one.  ``error/`` holds the
    mean absolute error on the later trips, and that of always answering the mean fare."""
    folder = new_run_folder(root or output_root(taxi_trips.sparkSession), "fare_estimates")
    trips = taxi_trips.where("trip_distance > 0 and fare_amount > 0").dropDuplicates(["trip_id"])
    earlier = F.col("pickup_ts") < F.lit(str(cutoff)).cast("timestamp_ntz")
    learn_fares(trips.where(earlier)).write().save(join_path(folder, "model"))
    model = PipelineModel.load(join_path(folder, "model"))
    estimates = stored_table(model.transform(fare_features(trips.where(~earlier))).select("trip_id", "fare_amount", "estimate"), folder, "result")
    mean_fare = trips.where(earlier).agg(F.avg(F.col("fare_amount").cast("double"))).first()[0]
    miss = lambda guess: F.avg(F.abs(guess - F.col("fare_amount").cast("double")))
    stored_table(estimates.agg(miss(F.col("estimate")).alias("error"), miss(F.lit(mean_fare)).alias("error_of_mean")), folder, "error")
    return JobRun(folder, estimates)


def query_fare_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return run_fare_estimates(load_table(spark, folder, "taxi_trips")).result
