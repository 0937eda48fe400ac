"""Active accounts of any period, from stored daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.plans.exports import JobRun, stored_table
from carrel.session import output_root
from carrel.sources.sinks import new_run_folder
from carrel.sources.tables import load_table


def daily_account_summaries(billing: DataFrame, calendar: DataFrame, precision: int = 14) -> DataFrame:
    """``(day, accounts)``: a HyperLogLog sketch of the accounts with a billing line on each day.

    A sketch has at most 2 ** ``precision`` bytes and errs by about 0.8 percent (standard
    deviation), however many accounts there are."""
    days = calendar.where(F.col("date_complete").isNotNull()).select("id_date", F.to_date("date_complete").alias("day"))
    return (billing.where(F.col("id_utilisateur").isNotNull()).select("id_utilisateur", "id_date").join(days, "id_date")
            .groupBy("day").agg(F.hll_sketch_agg("id_utilisateur", precision).alias("accounts")))


def active_accounts(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated number of distinct accounts active from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts")), F.lit(0))).first()[0]


def active_accounts_by_period(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with an active account, the accounts active in the ``periods`` of days that
    end with it.  There is one summary a day, so one task orders them all."""
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    ending = lambda n: Window.orderBy("_number").rangeBetween(1 - n, 0)
    return summaries.withColumn("_number", number).select(
        "day", *[F.hll_sketch_estimate(F.hll_union_agg("accounts").over(ending(n))).alias(f"active_{n}") for n in periods])


def run_active_accounts_by_period(billing: DataFrame, calendar: DataFrame, root: str | None = None) -> JobRun:
    """Store the daily summaries as ``summaries/`` and answer from them."""
    folder = new_run_folder(root or output_root(billing.sparkSession), "active_accounts_by_period")
    summaries = stored_table(daily_account_summaries(billing, calendar), folder, "summaries")
    return JobRun(folder, stored_table(active_accounts_by_period(summaries), folder, "result"))


def query_active_accounts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return run_active_accounts_by_period(load_table(spark, folder, "billing"), load_table(spark, folder, "calendar")).result
