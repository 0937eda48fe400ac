"""SQL access to the warehouse and retail tables.

``register_views`` exposes every table under its own name and under the name
the source system uses, plus the two cleaned views the source system's report
queries join against, so those queries run unchanged through ``spark.sql``:

* ``vue_utilisateurs_dynamique`` - one row per account with a current version
  (``est_actif`` exactly 'Y'), its trimmed country and ``est_actif = 'Y'``;
* ``vue_localisation`` - one row per zone id with its right-trimmed ``nom_az``.

The source-named dimension views ``service`` and ``date_aws`` are likewise
cleaned to one label per key, so a join never fans a fact row out.  Given the
raw export lines, ``customers`` (one row per customer key) and ``orders`` (the
order lines with a readable customer key) are registered too, so the join and
rollup jobs over those files can also be written in SQL (``JOB_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions.labels import current_countries, month_labels, service_labels, zone_labels
from carrel.sources import exports as X
from carrel.sources.tables import load_table

TABLES = ("billing", "asset_costs", "services", "zones", "calendar", "user_versions", "store_orders")

#: Source-system names of the tables (the names the report SQL uses).
SOURCE_NAMES = {"facturation": "billing", "actifs": "asset_costs", "localisation": "zones",
                "utilisateurs_dynamique": "user_versions", "superstore": "store_orders"}

#: Report -> statement over the registered views, giving ``label`` and ``value``.  Facts are
#: added up by key first; labels are looked up for one row per key.
REPORT_SQL = {
    "revenue_by_service": """
        WITH per_key AS (SELECT id_service, SUM(total_brut) AS part FROM billing GROUP BY id_service)
        SELECT nom_service AS label, SUM(part) AS value
        FROM per_key INNER JOIN service USING (id_service) GROUP BY ALL""",
    "revenue_by_country": """
        WITH per_key AS (SELECT id_utilisateur, SUM(total_brut) AS part FROM billing GROUP BY id_utilisateur)
        SELECT pays_utilisateur AS label, SUM(part) AS value
        FROM per_key INNER JOIN vue_utilisateurs_dynamique USING (id_utilisateur) GROUP BY ALL""",
    "users_by_service": """
        WITH pairs AS (SELECT DISTINCT id_service, id_utilisateur FROM billing WHERE id_utilisateur IS NOT NULL)
        SELECT nom_service AS label, COUNT(DISTINCT id_utilisateur) AS value
        FROM pairs INNER JOIN service USING (id_service) GROUP BY ALL""",
    "cost_by_zone": """
        WITH per_key AS (SELECT id_localisation, SUM(cout_total) AS part FROM asset_costs GROUP BY id_localisation)
        SELECT nom_az AS label, SUM(part) AS value
        FROM per_key INNER JOIN vue_localisation USING (id_localisation) GROUP BY ALL""",
    "cost_by_month": """
        WITH per_key AS (SELECT id_date, SUM(cout_total) AS part FROM asset_costs GROUP BY id_date)
        SELECT mois AS label, SUM(part) AS value
        FROM per_key INNER JOIN date_aws USING (id_date) GROUP BY ALL""",
}


#: The customer/order and retail jobs as SQL over the registered views.
JOB_SQL = {
    "customer_order_comments": """
        SELECT c.c_custkey, c.c_name, o.o_comment
        FROM orders o JOIN customers c ON o.o_custkey = c.c_custkey""",
    "customer_order_totals": """
        SELECT c.c_custkey, c.c_name, CAST(SUM(o.o_totalprice) AS DECIMAL(28,2)) AS total
        FROM orders o JOIN customers c ON o.o_custkey = c.c_custkey
        WHERE o.o_totalprice IS NOT NULL
        GROUP BY c.c_custkey, c.c_name
        HAVING SUM(o.o_totalprice) <> 0""",
    "sales_by_customer_name": """
        SELECT customer_name, CAST(SUM(sales) AS DECIMAL(28,4)) AS sales
        FROM superstore GROUP BY customer_name""",
    "distinct_customers": """
        SELECT customer_id, MIN(customer_name) AS customer_name
        FROM superstore GROUP BY customer_id""",
}


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the tables and derived views as temporary views; returns their names."""
    names = []

    def put(name: str, df: DataFrame):
        df.createOrReplaceTempView(name)
        names.append(name)

    for name, df in tables.items():
        put(name, df)
    for source, name in SOURCE_NAMES.items():
        if name in tables:
            put(source, tables[name])
    if "services" in tables:
        put("service", service_labels(tables["services"]))
    if "calendar" in tables:
        cal = tables["calendar"]
        put("date_aws", cal.drop("mois").join(month_labels(cal), "id_date", "inner"))
    if "zones" in tables:
        put("vue_localisation", zone_labels(tables["zones"]))
    if "user_versions" in tables:
        put("vue_utilisateurs_dynamique",
            current_countries(tables["user_versions"]).withColumn("est_actif", F.lit("Y")))
    if "raw_lines" in tables:
        lines = tables["raw_lines"]
        put("customers", X.one_customer_per_key(X.parse_customers(lines).where("reason IS NULL")))
        put("orders", X.parse_orders(lines).where(F.col("reason").isNull())
                       .select("o_custkey", "o_totalprice", "o_comment"))
    return names


def warehouse_sql_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register the views and run five reports
    through Spark SQL: ``(report, label, value)``, largest value first per report."""
    register_views(spark, tables)
    parts = [spark.sql(sql).select(F.lit(name).alias("report"), "label",
                                   F.col("value").cast("decimal(38,2)").alias("value"))
             for name, sql in REPORT_SQL.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("report", F.col("value").desc(), "label")


def query_warehouse_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_sql_views(spark, {n: load_table(spark, folder, n) for n in TABLES})
