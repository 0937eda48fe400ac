"""Incident, monitoring and curated-table jobs against SQL and small rows made up for the test."""

import datetime as dt
import math

import pytest

from carrel.plans import curated, warehouse
from tests.oracle import assert_same


def test_repairing_a_history_twice_changes_nothing(spark, scratch):
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [(1, "s", None, "0", " fr ", day(1), None, "Y"), (1, "s", None, "0", "FR", day(5), None, "N"),
            (1, "s", None, "0", "FR", day(5), None, "N"), (2, "s", None, "0", "DE", day(9), day(3), "N"),
            (3, "s", None, "0", "", day(1), day(2), "N"), (3, "s", None, "0", "IT", day(4), day(6), "Y")]
    schema = ("id_utilisateur bigint, secteur_activite string, email string, telephone string, pays_utilisateur string, "
              "date_debut timestamp_ntz, date_fin timestamp_ntz, est_actif string")
    first = curated.run_rebuild_account_history(spark.createDataFrame(rows, schema), scratch)
    assert [r.id_utilisateur for r in first.rejected.collect()] == [2]
    got = {(r.id_utilisateur, r.version): (r.pays_utilisateur, r.date_fin, r.est_actif, r.corrected) for r in first.result.collect()}
    assert got == {(1, 1): ("FR", day(5), "N", True), (1, 2): ("FR", None, "Y", True),
                   (3, 1): (None, day(2), "N", True), (3, 2): ("IT", day(6), "N", True)}
    again = curated.run_rebuild_account_history(first.result.drop("version", "corrected"), scratch).result
    assert not again.where("corrected").count() and again.drop("corrected").exceptAll(first.result.drop("corrected")).isEmpty()


def test_billed_and_set_aside_lines_are_all_distinct_lines(spark, sf001, scratch):
    billing, calendar = (warehouse.load_table(spark, sf001, name) for name in ("billing", "calendar"))
    run = curated.run_monthly_account_invoices(billing, calendar, scratch)
    billed = run.result.agg({"n_lines": "sum"}).first()[0]
    assert billed + run.rejected.count() == billing.distinct().count()


def test_taxi_trips_are_kept_or_set_aside_once(spark, sf001, scratch):
    trips = warehouse.load_table(spark, sf001, "taxi_trips")
    run = curated.run_clean_taxi_month(trips, root=scratch)
    assert run.result.count() + run.rejected.count() == trips.select("trip_id").distinct().count()
    assert run.rejected.where("size(reasons) = 0").isEmpty()


def test_search_index_places_and_weights(spark, scratch):
    rows = [("a", 1, "Data, data e-mail"), ("a", 3, "data"), ("b", 1, "Mail \u0130"), ("c", 1, None)]
    index = curated.run_text_search_index(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"), scratch).result
    got = {(r.word, r.file_name): (r.n, r.line_nos, round(r.weight, 9)) for r in index.collect()}
    once, twice = round(math.log(3), 9), round(math.log(1.5), 9)
    assert got == {("data", "a"): (3, [1, 3], round(3 * math.log(3), 9)), ("e", "a"): (1, [1], once), ("mail", "a"): (1, [1], twice),
                   ("mail", "b"): (1, [1], twice), ("i\u0307", "b"): (1, [1], once)}
