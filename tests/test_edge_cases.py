"""Hand-made inputs for the decisions the reports take on odd rows; every row
is made up for the tests."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from carrel.plans import retail as R
from carrel.plans import text as T
from carrel.plans import warehouse as W

D = decimal.Decimal


def _sales(spark, rows):
    schema = ("row_id long, order_id string, order_date date, ship_date date, customer_id string, "
              "customer_name string, state string, category string, product_id string, "
              "sales string, quantity int, profit string")
    df = spark.createDataFrame(rows, schema)
    return (df.withColumn("sales", F.col("sales").cast("decimal(18,4)"))
              .withColumn("profit", F.col("profit").cast("decimal(18,4)")))


def test_lines_against_distinct_products(spark):
    day = dt.date(2024, 1, 2)
    sales = _sales(spark, [
        (1, "A", day, day, "C1", "Ann", "S", "X", "P1", "1.0", 2, "1.0"),
        (2, "A", day, day, "C1", "Ann", "S", "X", "P1", "1.0", 3, "1.0"),   # same product again
        (3, "A", day, day, "C1", "Ann", "S", "X", "P2", "1.0", None, "1.0"),  # unreadable quantity
        (4, "B", day, None, "C2", "Bob", "S", "X", "P1", "1.0", None, None),
    ])
    lines = {r.order_id: (r.n_lines, r.quantity) for r in R.order_quantities(sales).collect()}
    assert lines == {"A": (2, 5)}
    products = {r.order_id: (r.n_products, r.quantity) for r in R.order_distinct_products(sales).collect()}
    assert products == {"A": (2, 5), "B": (1, None)}


def test_profit_ties_and_two_names(spark):
    day = dt.date(2024, 1, 2)
    sales = _sales(spark, [
        (1, "A", day, day, "C2", "bob", "S", "X", "P1", "1", 1, "5.0"),
        (2, "B", day, day, "C2", "Bob", "S", "X", "P1", "1", 1, "5.0"),     # one id, two spellings
        (3, "C", day, day, "C1", "Ann", "S", "X", "P1", "1", 1, "10.0"),   # ties with C2 on profit
        (4, "D", day, day, "C3", "Cy", "S", "X", "P1", "1", 1, "3.0"),
        (5, "E", day, day, "C4", "Di", "S", "X", "P1", "1", 1, None),      # no profit at all
    ])
    full = [(r.customer_id, r.customer_name, r.profit) for r in R.customers_by_profit(sales).collect()]
    assert full == [("C1", "Ann", D("10.0000")), ("C2", "Bob", D("10.0000")), ("C3", "Cy", D("3.0000"))]
    assert [r.customer_id for r in R.top_k_customers_by_profit(sales, 1).collect()] == ["C1"]
    assert {r.customer_id: r.customer_name for r in R.distinct_customers(sales).collect()}["C2"] == "Bob"
    assert {r.customer_id: r.profit for r in R.profit_by_customer(sales).collect()}["C4"] is None


def test_word_thresholds(spark):
    rows = [("alpha beta",)] * 11 + [("gamma delta",)] * 10 + [("four",)] * 20
    df = spark.createDataFrame(rows, "value string")
    got = {r.word: r.n for r in T.frequent_words(df).collect()}
    assert got == {"alpha": 11}  # "beta" and "four" are too short, "gamma" seen only ten times


def test_amounts_cancelling_per_label_are_dropped(spark):
    billing = spark.createDataFrame([(1, 10, "7.00"), (2, 11, "-7.00"), (3, 12, "1.00")],
                                    "id_utilisateur long, id_service long, total_brut string"
                                    ).withColumn("total_brut", F.col("total_brut").cast("decimal(18,2)"))
    services = spark.createDataFrame([(10, "Same"), (11, "Same "), (12, "Other")], "id_service long, nom_service string")
    assert [(r.nom_service, r.revenue) for r in W.revenue_by_service(billing, services).collect()] == \
        [("Other", D("1.00"))]
    per_id = [(r.id_service, r.revenue) for r in W.revenue_by_service_id(billing, services).collect()]
    assert per_id == [(10, D("7.00")), (12, D("1.00")), (11, D("-7.00"))]
    lines = [(r.nom_service, r.n_lines) for r in W.billing_lines_by_service(billing, services).collect()]
    assert lines == [("Same", 2), ("Other", 1)]


def test_current_user_with_stale_and_lowercase_flags(spark):
    d = dt.datetime
    versions = spark.createDataFrame(
        [(5, "UK", d(2020, 1, 1), d(2022, 1, 1), "Y"),     # stale flag on a closed version
         (5, " FRANCE", d(2022, 1, 1), None, "Y"),
         (5, " FRANCE", d(2022, 1, 1), None, "Y"),        # exact copy
         (6, "DE", d(2021, 1, 1), None, "y")],
        "id_utilisateur long, pays_utilisateur string, date_debut timestamp_ntz, date_fin timestamp_ntz, "
        "est_actif string").withColumn("secteur_activite", F.lit("Retail"))
    rows = [tuple(r) for r in W.current_users(versions).collect()]
    assert rows == [(5, "FRANCE", "Retail", d(2022, 1, 1), 2)]
