"""Plan and partitioning properties that matter on large inputs."""

import pytest
from pyspark.sql import functions as F

from carrel.plans import mobility as M
from carrel.plans import retail as R
from carrel.plans import text as T
from carrel.plans import warehouse as W
from carrel.sources.tables import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _skewed_billing(spark, folder):
    """Billing where one account holds a third of all rows (copies of real rows
    re-assigned to account 999)."""
    billing = load_table(spark, folder, "billing")
    hot = billing.withColumn("id_utilisateur", F.lit(999).cast("bigint"))
    return billing.unionByName(hot.limit(int(billing.count() / 2)))


def test_hot_account_is_combined_before_the_shuffle(spark, sf001):
    billing = _skewed_billing(spark, sf001)
    versions = load_table(spark, sf001, "user_versions")
    out = W.revenue_by_country(billing, versions)
    plan = _plan(out)
    assert "partial_sum" in plan
    hot_share = billing.where("id_utilisateur = 999").count() / billing.count()
    assert hot_share > 0.33
    got = {r.pays_utilisateur: r.revenue for r in out.collect()}
    countries = {r.id_utilisateur: r.pays_utilisateur for r in
                 W.current_countries(versions).collect()}
    want = {}
    for r in billing.select("id_utilisateur", "total_brut").collect():
        c = countries.get(r.id_utilisateur)
        if c is not None and r.total_brut is not None:
            want[c] = want.get(c, 0) + r.total_brut
    assert got == {c: v for c, v in want.items() if v != 0}


@pytest.mark.parametrize("query", [W.query_revenue_by_service, W.query_users_by_service,
                                   W.query_revenue_by_country_as_of, W.query_current_users,
                                   R.query_customers_by_profit, M.query_top_zones,
                                   M.query_fare_mean_median, T.query_corpus_stats],
                         ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "8", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in query(spark, sf001).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = query not in (W.query_current_users, M.query_top_zones)
    if not ordered:
        results = [sorted(r, key=str) for r in results]
    assert results[0] == results[1] == results[2]


def test_top_k_plans_keep_k_rows_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(R.query_top_k_customers_by_profit(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(T.query_top_k_words(spark, sf001))
    assert "WindowGroupLimit" in _plan(M.query_top_zones(spark, sf001))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(W.query_revenue_by_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(est_actif), EqualTo(est_actif,Y)" in plan
    plan = _plan(M.query_top_stations_bus(spark, sf001))
    assert "ReadSchema: struct<station:string,mode:string>" in plan


def test_no_python_or_cartesian_steps(spark, sf001):
    for module in (W, R, M, T):
        for name in dir(module):
            if not name.startswith("query_"):
                continue
            plan = _plan(getattr(module, name)(spark, sf001))
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
            assert "EvalPython" not in plan and "MapInPandas" not in plan, name
