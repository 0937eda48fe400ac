import os

import pytest
from pyspark.sql import functions as F

from carrel.plans import warehouse as W
from tests.oracle import assert_same

CASES = [
    (W.query_revenue_by_service, W.REVENUE_BY_SERVICE_SQL, True),
    (W.query_revenue_by_service_id, W.REVENUE_BY_SERVICE_ID_SQL, True),
    (W.query_billing_lines_by_service, W.BILLING_LINES_BY_SERVICE_SQL, True),
    (W.query_users_by_service, W.USERS_BY_SERVICE_SQL, True),
    (W.query_billing_lines_by_service_month, W.BILLING_LINES_BY_SERVICE_MONTH_SQL, True),
    (W.query_revenue_by_country, W.REVENUE_BY_COUNTRY_SQL, True),
    (W.query_revenue_by_country_as_of, W.REVENUE_BY_COUNTRY_AS_OF_SQL, True),
    (W.query_current_users, W.CURRENT_USERS_SQL, False),
    (W.query_cost_by_zone, W.COST_BY_ZONE_SQL, True),
    (W.query_cost_by_month, W.COST_BY_MONTH_SQL, True),
    (W.query_orphan_billing_lines, W.ORPHAN_BILLING_LINES_SQL, False),
    (W.query_billing_repeated_lines, W.BILLING_REPEATED_LINES_SQL, False),
    (W.query_calendar_inconsistent_days, W.CALENDAR_INCONSISTENT_DAYS_SQL, False),
    (W.query_cost_by_service, W.COST_BY_SERVICE_SQL, True),
    (W.query_revenue_by_zone, W.REVENUE_BY_ZONE_SQL, True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, query, sql, ordered):
    folder = os.path.join(data_root, folder_name)
    assert_same(query(spark, folder), folder, sql, ordered=ordered)


def test_label_reduction_and_grains(spark):
    billing = spark.createDataFrame(
        [(1, 5, "10.50"), (2, 5, "1.00"), (1, 12, "3.00"), (3, 13, "2.00"), (4, 14, "-2.00"),
         (4, 14, "2.00"), (5, 99, "7.00"), (None, 5, None)],
        "id_utilisateur long, id_service long, total_brut string"
    ).withColumn("total_brut", F.col("total_brut").cast("decimal(18,2)"))
    services = spark.createDataFrame(
        [(5, "Load Balancer"), (5, "Load Balancer v2"), (12, "Queue  "), (13, "Queue"),
         (14, "Zero"), (15, ""), (16, None)],
        "id_service long, nom_service string")
    by_label = [tuple(r) for r in W.revenue_by_service(billing, services).collect()]
    # ids 12 and 13 share a padded label, id 5 takes its greatest label, 14 cancels to zero
    assert [(n, float(v)) for n, v in by_label] == [("Load Balancer v2", 11.5), ("Queue", 5.0)]
    by_id = [(i, n, float(v)) for i, n, v in W.revenue_by_service_id(billing, services).collect()]
    assert by_id == [(5, "Load Balancer v2", 11.5), (12, "Queue", 3.0), (13, "Queue", 2.0)]
    lines = [tuple(r) for r in W.billing_lines_by_service(billing, services).collect()]
    assert lines == [("Load Balancer v2", 3), ("Queue", 2), ("Zero", 2)]
    users = [tuple(r) for r in W.users_by_service(billing, services).collect()]
    assert users == [("Load Balancer v2", 2), ("Queue", 2), ("Zero", 1)]


def test_current_country_and_as_of(spark):
    import datetime as dt
    d = dt.datetime
    versions = spark.createDataFrame(
        [(7, " FR ", d(2020, 1, 1), d(2024, 6, 1), "N"), (7, "UK", d(2024, 6, 1), None, "Y"),
         (8, "DE", d(2020, 1, 1), None, "y"), (9, None, d(2020, 1, 1), None, "Y")],
        "id_utilisateur long, pays_utilisateur string, date_debut timestamp_ntz, "
        "date_fin timestamp_ntz, est_actif string")
    calendar = spark.createDataFrame([(1, d(2024, 1, 5)), (2, d(2024, 6, 1))],
                                     "id_date long, date_complete timestamp_ntz")
    billing = spark.createDataFrame([(7, 1, "10.00"), (7, 2, "5.00"), (8, 1, "4.00"), (9, 1, "1.00")],
                                    "id_utilisateur long, id_date long, total_brut string"
                                    ).withColumn("total_brut", F.col("total_brut").cast("decimal(18,2)"))
    current = [(c, float(v)) for c, v in W.revenue_by_country(billing, versions).collect()]
    assert current == [("UK", 15.0)]  # account 8 is flagged 'y', account 9 has no country
    as_of = [(c, float(v)) for c, v in W.revenue_by_country_as_of(billing, versions, calendar).collect()]
    assert as_of == [("FR", 10.0), ("UK", 5.0), ("DE", 4.0)]


def test_plans_prune_columns_and_avoid_python(spark, sf001):
    df = W.query_revenue_by_service(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "ReadSchema: struct<id_service:bigint,total_brut:decimal(18,2)>" in plan


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_star_join_grid_equals_plain_join_and_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    tables = [W.load_table(spark, folder, n) for n in ("billing", "services", "zones", "calendar")]
    grid = W.query_billing_star_join(spark, folder)
    assert_same(grid, folder, W.BILLING_STAR_JOIN_SQL)
    plain = sorted(map(tuple, W.billing_star_join(*tables).collect()), key=str)
    assert sorted(map(tuple, grid.collect()), key=str) == plain
    other = W.billing_star_join(*tables, shares={"id_service": 2, "id_localisation": 7}, spread=3)
    assert sorted(map(tuple, other.collect()), key=str) == plain


def test_sql_views_run_the_reports(spark, sf001):
    from carrel.plans import views as V
    out = V.query_warehouse_sql_views(spark, sf001)
    got = {(r.report, r.label): r.value for r in out.collect()}
    service = {r.nom_service: r.revenue for r in W.query_revenue_by_service(spark, sf001).collect()}
    for label, value in service.items():
        assert got[("revenue_by_service", label)] == value
    users = {r.nom_service: r.n_users for r in W.query_users_by_service(spark, sf001).collect()}
    for label, value in users.items():
        assert got[("users_by_service", label)] == value
    zones = {r.nom_az: r.cost for r in W.query_cost_by_zone(spark, sf001).collect()}
    for label, value in zones.items():
        assert got[("cost_by_zone", label)] == value
    for name in ("vue_utilisateurs_dynamique", "vue_localisation", "facturation", "actifs"):
        assert spark.catalog.tableExists(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", [
    (W.query_late_billing_lines, W.LATE_BILLING_LINES_SQL, True),
    (W.query_asset_cost_anomalies, W.ASSET_COST_ANOMALIES_SQL, False),
], ids=["late_billing_lines", "asset_cost_anomalies"])
def test_added_quality_reports(spark, data_root, folder_name, query, sql, ordered):
    folder = os.path.join(data_root, folder_name)
    df = query(spark, folder)
    assert df.count() > 0
    assert_same(df, folder, sql, ordered=ordered)


def test_job_sql_over_views_equals_dataframe_jobs(spark, sf001):
    from carrel.plans import exports as E
    from carrel.plans import retail as R
    from carrel.plans import views as V
    from carrel.sources import exports as X
    tables = {n: W.load_table(spark, sf001, n) for n in V.TABLES + ("raw_lines",)}
    V.register_views(spark, tables)
    customers, orders = (parse(tables["raw_lines"]).where("reason IS NULL") for parse in (X.parse_customers, X.parse_orders))
    pairs = [("customer_order_comments", E.customer_order_comments(customers, orders)),
             ("customer_order_totals", E.customer_order_totals(customers, orders)),
             ("sales_by_customer_name", R.sales_by_customer_name(tables["store_orders"])),
             ("distinct_customers", R.distinct_customers(tables["store_orders"]))]
    for name, df in pairs:
        got = sorted(map(tuple, spark.sql(V.JOB_SQL[name]).collect()), key=str)
        assert got == sorted(map(tuple, df.collect()), key=str), name


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_approximate_users_within_error(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    exact = {r.nom_service: r.n_users for r in W.query_users_by_service(spark, folder).collect()}
    approx = {r.nom_service: r.n_users for r in W.query_users_by_service_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for label, n in exact.items():
        assert abs(approx[label] - n) <= max(0.05 * n, 2), label
