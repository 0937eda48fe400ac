"""Delivery comparison, account sketches, last readings, file loads and fare estimates.  All rows
written here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carrel.operators.changes import apply_changes, delivery_changes
from carrel.plans import accounts, curated, exports, fares
from carrel.sources.tables import load_table
from tests.oracle import assert_same, sql_rows


def test_changes_between_deliveries(spark):
    schema = "name string, id long, size double"
    old = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 1.0), ("b", 2, None), ("c", 3, 1.0), ("d", 4, 1.0), (None, None, 1.0)], schema)
    new = spark.createDataFrame([("a", 1, 1.0), ("b", 2, None), ("C", 3, None), ("e", 5, 1.0), ("e", 5, 1.0), ("n", None, 1.0)], schema)
    changes = delivery_changes(old, new.select("size", "id", "name"), "id")
    got = {r.id: tuple(r)[1:] for r in changes.collect()}
    assert got == {1: ("changed", 2, 1, "", "a", 1.0), 3: ("changed", 1, 1, "name,size", "C", None), 4: ("removed", 1, 0, "", None, None),
                   5: ("added", 0, 2, "", "e", 1.0), None: ("changed", 1, 1, "name", "n", 1.0)}
    again = apply_changes(old, changes, "id")
    assert again.exceptAll(new).isEmpty() and new.exceptAll(again).isEmpty()


def test_order_changes_are_checked(spark, sf0001, scratch):
    orders = load_table(spark, sf0001, "store_orders")
    run = curated.run_order_delivery_changes(orders.where("row_id % 3 != 0"), orders.where("row_id % 4 != 0"), scratch)
    assert {r.change for r in run.result.select("change").distinct().collect()} == {"added", "removed"}


def test_estimated_accounts_of_any_period(spark, sf001, scratch):
    run = accounts.run_active_accounts_by_period(load_table(spark, sf001, "billing"), load_table(spark, sf001, "calendar"), scratch)
    active = """WITH active AS (SELECT DISTINCT CAST(c.date_complete AS DATE) AS day, id_utilisateur AS account
                                FROM billing b JOIN calendar c ON b.id_date = c.id_date WHERE id_utilisateur IS NOT NULL)"""
    exact = {r[0]: r[1:] for r in sql_rows(sf001, active + """
        SELECT d.day, count(DISTINCT CASE WHEN a.day = d.day THEN account END), count(DISTINCT CASE WHEN a.day > d.day - 7 THEN account END), count(DISTINCT account)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day GROUP BY d.day""")}
    found = {r.day: tuple(r)[1:] for r in run.result.collect()}
    assert found.keys() == exact.keys()
    assert all(abs(f - e) <= max(2, 0.05 * e) for day in exact for f, e in zip(found[day], exact[day]))
    summaries = spark.read.parquet(os.path.join(run.folder, "summaries"))
    for first, last in [(dt.date(2024, 3, 5), dt.date(2025, 1, 2)), (dt.date(2020, 1, 1), dt.date(2030, 1, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]:
        n = sql_rows(sf001, f"{active} SELECT count(DISTINCT account) FROM active WHERE day BETWEEN '{first}' AND '{last}'")[0][0]
        assert abs(accounts.active_accounts(summaries, first, last) - n) <= max(2, 0.05 * n)


def test_customer_and_order_files(spark, scratch):
    customers = ["1|Ann \"A\"|x|3|555|-1.005|seg||", "1|Ann|x|3|555|1|seg|c|", "2|Bo|x|3|555|1|seg|c", "x|Bo|x|3|555|1|seg|c|", "3|Cy|x|3|555|1|seg|c|d|"]
    orders = ["10|1|O|2.345|2024-02-29|1-URGENT|clerk|0| hi |", "10|1|O|2.345|2024-02-29|1-URGENT|clerk|0||", "11|2|O|1|2024-01-01|p|c|0|z|",
              "12|1|O|1|2023-02-29|p|c|0|z|", "13|1|O|1|2023-02-28|p|c|9999999999|z|", "14|1|O||2023-02-28|p|c|1|z|", ""]
    rows = [("customers_1.tbl", i, line) for i, line in enumerate(customers, 1)] + [("orders_1.tbl", i, line) for i, line in enumerate(orders, 1)]
    lines = spark.createDataFrame(rows + [("orders_1.csv", 1, orders[0]), ("readme.txt", 1, "a|b|")], "file_name string, line_no bigint, line string")
    run = exports.run_load_customer_order_files(lines, scratch)
    assert [(r.line_no, str(r.o_totalprice), r.o_comment) for r in run.result.orderBy("line_no").collect()] == [(1, "2.35", " hi "), (2, "2.35", "")]
    accepted = spark.read.parquet(os.path.join(run.folder, "customers")).where("reason is null")
    assert sorted((r.c_name, str(r.c_acctbal)) for r in accepted.collect()) == [("Ann", "1.00"), ('Ann "A"', "-1.01")]
    assert accepted.count() + run.result.count() + run.rejected.count() == len(rows)
    assert {(r.file_name[:5], r.line_no): r.reason for r in run.rejected.collect()}[("order", 3)] == "o_custkey is no accepted customer"


@pytest.fixture(scope="module")
def fare_run(spark, data_root, tmp_path_factory):
    trips = load_table(spark, os.path.join(data_root, "sf0.01"), "taxi_trips")
    return trips, fares.run_fare_estimates(trips, str(tmp_path_factory.mktemp("fares")))


def test_fares_are_twice_as_close_as_the_mean(spark, fare_run):
    trips, run = fare_run
    error = spark.read.parquet(os.path.join(run.folder, "error")).first()
    assert 0 < error.error <= error.error_of_mean / 2
    expected = trips.where("pickup_ts >= '2025-01-25' and trip_distance > 0 and fare_amount > 0").select("trip_id").distinct()
    assert run.result.count() == expected.count() and run.result.where("estimate is null or isnan(estimate)").isEmpty()


def test_later_amounts_change_no_estimate(spark, fare_run, scratch):
    trips, run = fare_run
    later = F.col("pickup_ts") >= "2025-01-25"
    dearer = trips.withColumn("fare_amount", F.when(later & (F.col("fare_amount") > 0), F.lit(999)).otherwise(F.col("fare_amount")).cast("decimal(10,2)"))
    again = fares.run_fare_estimates(dearer, scratch).result.select("trip_id", F.col("estimate").alias("other"))
    assert run.result.join(again, "trip_id").where("abs(estimate - other) > 1e-6").isEmpty()
