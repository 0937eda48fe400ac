"""Cloud-billing warehouse reports.

Facts: ``billing`` (one row per billed usage line) and ``asset_costs`` (one row
per resource cost record).  Dimensions: ``services``, ``zones``, ``calendar``
and the type-2 account history ``user_versions``.

Every report follows one shape (see ``carrel.operators.relational``): reduce the
dimension to one clean label per key, pre-aggregate the fact per key, join,
regroup per label and sort.  Money is summed as decimals, so the totals are
exact and do not depend on partitioning.

Each report has a DataFrame-level function and a ``query_*`` entry point that
loads the tables of a data folder.  ``*_SQL`` constants state the same result in
plain SQL over tables registered under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions.labels import (current_countries, month_labels, present, service_labels,
                                     trim_label, zone_labels)
from carrel.operators.relational import (Count, Sum, dimension_rollup, having_nonzero,
                                         sort_by_measure)
from carrel.operators.star import star_join
from carrel.session import sibling_session
from carrel.sources.tables import load_table

MONEY_TOTAL = "decimal(28,2)"


# --------------------------------------------------------------------------- revenue per service

def revenue_by_service(billing: DataFrame, services: DataFrame) -> DataFrame:
    """Gross revenue (exact sum of ``total_brut``) per service label, largest first.
    Ids sharing a label form one row; zero and all-null totals are dropped."""
    out = dimension_rollup(billing, service_labels(services), "id_service", "nom_service",
                           [Sum("total_brut", "revenue", MONEY_TOTAL)])
    return sort_by_measure(having_nonzero(out, "revenue"), "revenue", "nom_service")


def revenue_by_service_id(billing: DataFrame, services: DataFrame) -> DataFrame:
    """Gross revenue per service id with its label; ids sharing a label stay apart."""
    out = dimension_rollup(billing, service_labels(services), "id_service", "nom_service",
                           [Sum("total_brut", "revenue", MONEY_TOTAL)], grain="key")
    return sort_by_measure(having_nonzero(out, "revenue"), "revenue", "id_service")


def billing_lines_by_service(billing: DataFrame, services: DataFrame) -> DataFrame:
    """Number of billing rows per service label, most first (every row counts)."""
    out = dimension_rollup(billing, service_labels(services), "id_service", "nom_service",
                           [Count("n_lines")])
    return sort_by_measure(out, "n_lines", "nom_service")


def users_by_service(billing: DataFrame, services: DataFrame, approximate: bool = False,
                     rsd: float = 0.015) -> DataFrame:
    """Distinct accounts billed per service label, most first.

    Distinct counts do not add up across ids, so the label is attached before
    counting.  The exact count de-duplicates ``(label, account)`` map-side
    first, which also absorbs a hot account.  ``approximate=True`` uses a
    HyperLogLog++ sketch per label instead (relative standard deviation ``rsd``),
    whose state is a few kilobytes per label however many accounts there are.
    """
    pairs = (billing.where(F.col("id_utilisateur").isNotNull())
                    .select("id_service", "id_utilisateur")
                    .join(service_labels(services), "id_service", "inner"))
    if approximate:
        n = F.approx_count_distinct("id_utilisateur", rsd)
    else:
        n = F.count_distinct("id_utilisateur")
    out = pairs.groupBy("nom_service").agg(n.cast("bigint").alias("n_users"))
    return sort_by_measure(out, "n_users", "nom_service")


def billing_lines_by_service_month(billing: DataFrame, services: DataFrame,
                                   calendar: DataFrame) -> DataFrame:
    """Revenue and line count per service label and calendar month ('YYYY-MM' of
    the day itself, not the stored year).  Zero totals are kept."""
    months = calendar.select("id_date", F.date_format("date_complete", "yyyy-MM").alias("month"))
    per_key = (billing.where(F.col("id_service").isNotNull())
                      .groupBy("id_service", "id_date")
                      .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("total_brut").alias("revenue")))
    out = (per_key.join(months, "id_date", "inner")
                  .join(service_labels(services), "id_service", "inner")
                  .groupBy("nom_service", "month")
                  .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                       F.sum("revenue").cast(MONEY_TOTAL).alias("revenue")))
    return out.orderBy("nom_service", "month")


# --------------------------------------------------------------------------- revenue per country

def revenue_by_country(billing: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Gross revenue per current country of active accounts; an account's whole
    history is credited to its current country."""
    out = dimension_rollup(billing, current_countries(user_versions), "id_utilisateur",
                           "pays_utilisateur", [Sum("total_brut", "revenue", MONEY_TOTAL)])
    return sort_by_measure(having_nonzero(out, "revenue"), "revenue", "pays_utilisateur")


def revenue_by_country_as_of(billing: DataFrame, user_versions: DataFrame,
                             calendar: DataFrame) -> DataFrame:
    """Gross revenue per country in which each account was located on the
    billing day (an as-of join against the type-2 history).

    Billing is first reduced to one row per (account, day), which bounds the
    join input by accounts x days and removes the skew of a hot account.  The
    validity interval is then matched with a range condition on the equi-joined
    account key; an account has a handful of versions, so the join is linear.
    """
    per_day = (billing.where(F.col("id_utilisateur").isNotNull())
                      .groupBy("id_utilisateur", "id_date")
                      .agg(F.sum("total_brut").alias("revenue")))
    days = calendar.select("id_date", F.col("date_complete").alias("day"))
    versions = (user_versions
                .select(F.col("id_utilisateur").alias("v_id"),
                        trim_label("pays_utilisateur").alias("pays_utilisateur"),
                        "date_debut", "date_fin")
                .where(present("pays_utilisateur"))
                .dropDuplicates())
    b = per_day.join(days, "id_date", "inner")
    matched = b.join(versions,
                     (b.id_utilisateur == versions.v_id)
                     & (versions.date_debut <= b.day)
                     & (versions.date_fin.isNull() | (b.day < versions.date_fin)),
                     "inner")
    located = (matched.groupBy("id_utilisateur", "id_date")
                      .agg(F.max("pays_utilisateur").alias("pays_utilisateur"),
                           F.any_value("revenue").alias("revenue")))
    out = (located.groupBy("pays_utilisateur")
                  .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue")))
    return sort_by_measure(having_nonzero(out, "revenue"), "revenue", "pays_utilisateur")


def revenue_by_zone_month_as_of(billing: DataFrame, zones: DataFrame, calendar: DataFrame,
                                user_versions: DataFrame) -> DataFrame:
    """Gross revenue per availability zone and month, split by the country in which each
    account lived on the billing day, to compare where services run with who pays.

    Billing is reduced to one row per (account, day, zone) before it meets the history."""
    keys = ["id_utilisateur", "id_date", "id_localisation"]
    per_day = (billing.where(F.col("id_utilisateur").isNotNull() & F.col("total_brut").isNotNull())
                      .groupBy(*keys).agg(F.sum("total_brut").alias("revenue")))
    days = calendar.select("id_date", F.col("date_complete").alias("day"))
    versions = (user_versions.select("id_utilisateur", trim_label("pays_utilisateur").alias("pays_utilisateur"),
                                     "date_debut", "date_fin")
                             .where(present("pays_utilisateur")))
    located = (per_day.join(days, "id_date").join(versions, "id_utilisateur")
                      .where((F.col("date_debut") <= F.col("day"))
                             & (F.col("date_fin").isNull() | (F.col("day") < F.col("date_fin"))))
                      .groupBy(*keys).agg(F.max("pays_utilisateur").alias("pays_utilisateur"),
                                          F.any_value("revenue").alias("revenue"), F.any_value("day").alias("day")))
    places = zone_labels(zones).join(zones.select("id_localisation", "pays"), "id_localisation")
    out = (located.join(places, "id_localisation")
                  .groupBy("nom_az", "pays", F.date_format("day", "yyyy-MM").alias("month"), "pays_utilisateur")
                  .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue")))
    return having_nonzero(out, "revenue")


def current_users(user_versions: DataFrame) -> DataFrame:
    """The current version of every account (``est_actif`` exactly 'Y').

    Exact repeated rows are one version; the latest ``date_debut`` wins, then the
    greatest country.  ``n_current`` above 1 flags a stale current flag."""
    versions = (user_versions.where(F.col("est_actif") == "Y")
                             .dropDuplicates()
                             .select("id_utilisateur", "date_debut", "secteur_activite",
                                     trim_label("pays_utilisateur").alias("pays_utilisateur")))
    best = F.max(F.struct("date_debut", "pays_utilisateur", "secteur_activite"))
    out = (versions.groupBy("id_utilisateur")
                   .agg(best.alias("v"), F.count(F.lit(1)).alias("n_current")))
    return out.select("id_utilisateur", F.col("v.pays_utilisateur").alias("pays_utilisateur"),
                      F.col("v.secteur_activite").alias("secteur_activite"),
                      F.col("v.date_debut").alias("date_debut"),
                      F.col("n_current").cast("bigint").alias("n_current"))


# --------------------------------------------------------------------------- asset costs

def cost_by_zone(asset_costs: DataFrame, zones: DataFrame) -> DataFrame:
    """Total asset cost per availability-zone label, largest first."""
    out = dimension_rollup(asset_costs, zone_labels(zones), "id_localisation", "nom_az",
                           [Sum("cout_total", "cost", MONEY_TOTAL)])
    return sort_by_measure(having_nonzero(out, "cost"), "cost", "nom_az")


def cost_by_service(asset_costs: DataFrame, services: DataFrame) -> DataFrame:
    """Total asset cost per service label, largest first: what each service
    costs to run, to set beside its revenue."""
    out = dimension_rollup(asset_costs, service_labels(services), "id_service", "nom_service",
                           [Sum("cout_total", "cost", MONEY_TOTAL)])
    return sort_by_measure(having_nonzero(out, "cost"), "cost", "nom_service")


def revenue_by_zone(billing: DataFrame, zones: DataFrame) -> DataFrame:
    """Gross revenue per availability-zone label, largest first."""
    out = dimension_rollup(billing, zone_labels(zones), "id_localisation", "nom_az",
                           [Sum("total_brut", "revenue", MONEY_TOTAL)])
    return sort_by_measure(having_nonzero(out, "revenue"), "revenue", "nom_az")


def cost_by_month(asset_costs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total asset cost per month name, years merged, largest first."""
    out = dimension_rollup(asset_costs, month_labels(calendar), "id_date", "mois",
                           [Sum("cout_total", "cost", MONEY_TOTAL)])
    return sort_by_measure(having_nonzero(out, "cost"), "cost", "mois")


# --------------------------------------------------------------------------- data quality

def orphan_billing_lines(billing: DataFrame, services: DataFrame, zones: DataFrame,
                         calendar: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Billing rows whose non-null dimension id matches no dimension row: one row
    per check, ``(dimension, n_rows, n_ids)``, always four rows.

    Each check counts billing rows per id first (one column scanned, combined
    map-side), then anti-joins the distinct ids against the dimension keys."""
    checks = [("services", "id_service", services, "id_service"),
              ("zones", "id_localisation", zones, "id_localisation"),
              ("calendar", "id_date", calendar, "id_date"),
              ("user_versions", "id_utilisateur", user_versions, "id_utilisateur")]
    parts = []
    for name, fact_key, dim, dim_key in checks:
        per_id = (billing.where(F.col(fact_key).isNotNull())
                         .groupBy(fact_key).agg(F.count(F.lit(1)).alias("n")))
        keys = dim.select(F.col(dim_key).alias(fact_key)).where(F.col(fact_key).isNotNull())
        orphans = per_id.join(keys, fact_key, "left_anti")
        parts.append(orphans.agg(F.lit(name).alias("dimension"),
                                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                                 F.count(F.lit(1)).cast("bigint").alias("n_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def billing_repeated_lines(billing: DataFrame) -> DataFrame:
    """Billing rows occurring more than once (all columns equal, nulls equal to
    nulls), with their number of copies.  Exact copies are combined map-side."""
    cols = billing.columns
    counted = billing.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (counted.where(F.col("copies") >= 2)
                   .select("id_utilisateur", "id_service", "id_date", "total_brut", "recu_le",
                           F.col("copies").cast("bigint").alias("copies")))


def calendar_inconsistent_days(calendar: DataFrame) -> DataFrame:
    """Calendar rows whose stored year, quarter or month contradicts the date."""
    d = F.col("date_complete")
    out = calendar.select("id_date", "date_complete", "annee", "trimestre", "numero_mois",
                          F.year(d).alias("true_year"), F.quarter(d).alias("true_quarter"),
                          F.month(d).alias("true_month"))
    differs = (~F.col("annee").eqNullSafe(F.col("true_year"))
               | ~F.col("trimestre").eqNullSafe(F.col("true_quarter"))
               | ~F.col("numero_mois").eqNullSafe(F.col("true_month")))
    return out.where(differs)


def late_billing_lines(billing: DataFrame, services: DataFrame, calendar: DataFrame,
                       min_days: int = 30) -> DataFrame:
    """Billing lines received more than ``min_days`` days after their billing
    day, per service label and month of arrival: how many, their gross amount
    and the longest delay in days.  Billing is first reduced per (service, day,
    arrival day), so the join sees at most one row per such triple."""
    per_key = (billing.where(F.col("id_service").isNotNull())
                      .groupBy("id_service", "id_date", F.to_date("recu_le").alias("arrival"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("total_brut").alias("amount")))
    days = calendar.select("id_date", F.to_date("date_complete").alias("day"))
    late = (per_key.join(days, "id_date", "inner")
                   .withColumn("delay", F.datediff("arrival", "day"))
                   .where(F.col("delay") > min_days)
                   .join(service_labels(services), "id_service", "inner"))
    out = (late.groupBy("nom_service", F.date_format("arrival", "yyyy-MM").alias("arrival_month"))
               .agg(F.sum("n").cast("bigint").alias("n_late"),
                    F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
                    F.max("delay").cast("int").alias("max_delay_days")))
    return out.orderBy("nom_service", "arrival_month")


def asset_cost_anomalies(asset_costs: DataFrame, services: DataFrame, zones: DataFrame) -> DataFrame:
    """Asset cost rows per service and zone label, with how many have a total
    that differs from the sum of its four components (all present), a total
    above the theoretical maximum, or a negative total."""
    parts = ["cout_electricite", "cout_maintenance", "cout_materiel", "cout_personnel"]
    total = F.col("cout_total")
    components = F.col("cout_electricite")
    for c in parts[1:]:
        components = components + F.col(c)
    per_key = (asset_costs.where(F.col("id_service").isNotNull() & F.col("id_localisation").isNotNull())
               .groupBy("id_service", "id_localisation")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(total != components).alias("n_component_mismatch"),
                    F.count_if(total > F.col("cout_theorique_max")).alias("n_above_max"),
                    F.count_if(total < 0).alias("n_negative")))
    measures = ["n_rows", "n_component_mismatch", "n_above_max", "n_negative"]
    labelled = (per_key.join(service_labels(services), "id_service", "inner")
                       .join(zone_labels(zones), "id_localisation", "inner"))
    return (labelled.groupBy("nom_service", "nom_az")
                    .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))


# --------------------------------------------------------------------------- star join

DEFAULT_SHARES = {"id_service": 5, "id_localisation": 3}


def billing_star_join(billing: DataFrame, services: DataFrame, zones: DataFrame, calendar: DataFrame,
                      shares: dict[str, int] | None = None, spread: int = 1) -> DataFrame:
    """Billing rows joined to their service label, zone label and calendar day.

    Repeated billing rows stay repeated; rows whose ids match no labelled
    dimension row, and null ids, drop out.  ``shares`` spreads the service and
    zone joins over a grid of cells (see ``carrel.operators.star``); it changes
    where the work runs, never the rows."""
    facts = billing.select("id_utilisateur", "id_service", "id_localisation", "id_date", "total_brut")
    days = calendar.select("id_date", "date_complete").dropDuplicates(["id_date"])
    out = star_join(facts, [(service_labels(services), "id_service"), (zone_labels(zones), "id_localisation"),
                            (days, "id_date")], shares=shares, spread=spread)
    return out.select("id_utilisateur", "id_service", "id_localisation", "id_date", "total_brut",
                      "nom_service", "nom_az", "date_complete")


# --------------------------------------------------------------------------- entry points

def _t(spark, folder, *names):
    return [load_table(spark, folder, n) for n in names]


def query_revenue_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_service(*_t(spark, folder, "billing", "services"))


def query_revenue_by_service_id(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_service_id(*_t(spark, folder, "billing", "services"))


def query_billing_lines_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return billing_lines_by_service(*_t(spark, folder, "billing", "services"))


def query_users_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return users_by_service(*_t(spark, folder, "billing", "services"))


def query_users_by_service_approx(spark: SparkSession, folder: str) -> DataFrame:
    return users_by_service(*_t(spark, folder, "billing", "services"), approximate=True)


def query_billing_lines_by_service_month(spark: SparkSession, folder: str) -> DataFrame:
    return billing_lines_by_service_month(*_t(spark, folder, "billing", "services", "calendar"))


def query_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_country(*_t(spark, folder, "billing", "user_versions"))


def query_revenue_by_country_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_country_as_of(*_t(spark, folder, "billing", "user_versions", "calendar"))


def query_revenue_by_zone_month_as_of(spark, folder):
    return revenue_by_zone_month_as_of(*[load_table(spark, folder, name) for name in ("billing", "zones", "calendar", "user_versions")])


def query_current_users(spark: SparkSession, folder: str) -> DataFrame:
    return current_users(load_table(spark, folder, "user_versions"))


def query_cost_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return cost_by_zone(*_t(spark, folder, "asset_costs", "zones"))


def query_cost_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return cost_by_service(*_t(spark, folder, "asset_costs", "services"))


def query_revenue_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_zone(*_t(spark, folder, "billing", "zones"))


def query_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return cost_by_month(*_t(spark, folder, "asset_costs", "calendar"))


def query_orphan_billing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_billing_lines(*_t(spark, folder, "billing", "services", "zones", "calendar",
                                    "user_versions"))


def query_billing_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return billing_repeated_lines(load_table(spark, folder, "billing"))


def query_calendar_inconsistent_days(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_inconsistent_days(load_table(spark, folder, "calendar"))


def query_late_billing_lines(spark: SparkSession, folder: str, min_days: int = 30) -> DataFrame:
    return late_billing_lines(*_t(spark, folder, "billing", "services", "calendar"), min_days=min_days)


def query_asset_cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return asset_cost_anomalies(*_t(spark, folder, "asset_costs", "services", "zones"))


def query_billing_star_join(spark: SparkSession, folder: str, shares: dict[str, int] | None = None) -> DataFrame:
    """The star join on the default 5 x 3 grid, spread so that the grid has at
    least as many cells as the session's shuffle partitions."""
    # the setting lets all joins in a cell use the one shuffle of the fact table
    spark = sibling_session(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})
    shares = dict(DEFAULT_SHARES if shares is None else shares)
    cells = 1
    for v in shares.values():
        cells *= v
    target = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = max(1, -(-target // cells))
    return billing_star_join(*_t(spark, folder, "billing", "services", "zones", "calendar"),
                             shares=shares, spread=spread)


# --------------------------------------------------------------------------- reference SQL

_SERVICE_LABELS = """
service_labels AS (
  SELECT id_service, max(rtrim(nom_service)) AS nom_service
  FROM services
  WHERE id_service IS NOT NULL AND rtrim(nom_service) <> ''
  GROUP BY id_service)"""

REVENUE_BY_SERVICE_SQL = f"""
WITH {_SERVICE_LABELS}
SELECT l.nom_service, CAST(sum(b.total_brut) AS DECIMAL(28,2)) AS revenue
FROM billing b JOIN service_labels l ON b.id_service = l.id_service
GROUP BY l.nom_service
HAVING sum(b.total_brut) <> 0
ORDER BY revenue DESC, nom_service
"""

REVENUE_BY_SERVICE_ID_SQL = f"""
WITH {_SERVICE_LABELS}
SELECT b.id_service, l.nom_service, CAST(sum(b.total_brut) AS DECIMAL(28,2)) AS revenue
FROM billing b JOIN service_labels l ON b.id_service = l.id_service
GROUP BY b.id_service, l.nom_service
HAVING sum(b.total_brut) <> 0
ORDER BY revenue DESC, id_service
"""

BILLING_LINES_BY_SERVICE_SQL = f"""
WITH {_SERVICE_LABELS}
SELECT l.nom_service, CAST(count(*) AS BIGINT) AS n_lines
FROM billing b JOIN service_labels l ON b.id_service = l.id_service
GROUP BY l.nom_service
ORDER BY n_lines DESC, nom_service
"""

USERS_BY_SERVICE_SQL = f"""
WITH {_SERVICE_LABELS}
SELECT l.nom_service, CAST(count(DISTINCT b.id_utilisateur) AS BIGINT) AS n_users
FROM billing b JOIN service_labels l ON b.id_service = l.id_service
WHERE b.id_utilisateur IS NOT NULL
GROUP BY l.nom_service
ORDER BY n_users DESC, nom_service
"""

BILLING_LINES_BY_SERVICE_MONTH_SQL = f"""
WITH {_SERVICE_LABELS}
SELECT l.nom_service, strftime(c.date_complete, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(b.total_brut) AS DECIMAL(28,2)) AS revenue
FROM billing b
JOIN service_labels l ON b.id_service = l.id_service
JOIN calendar c ON b.id_date = c.id_date
GROUP BY l.nom_service, month
ORDER BY nom_service, month
"""

_CURRENT_COUNTRIES = """
countries AS (
  SELECT id_utilisateur, max(trim(pays_utilisateur)) AS pays_utilisateur
  FROM user_versions
  WHERE est_actif = 'Y' AND id_utilisateur IS NOT NULL AND trim(pays_utilisateur) <> ''
  GROUP BY id_utilisateur)"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH {_CURRENT_COUNTRIES}
SELECT u.pays_utilisateur, CAST(sum(b.total_brut) AS DECIMAL(28,2)) AS revenue
FROM billing b JOIN countries u ON b.id_utilisateur = u.id_utilisateur
GROUP BY u.pays_utilisateur
HAVING sum(b.total_brut) <> 0
ORDER BY revenue DESC, pays_utilisateur
"""

REVENUE_BY_COUNTRY_AS_OF_SQL = """
WITH v AS (
  SELECT DISTINCT id_utilisateur, trim(pays_utilisateur) AS pays, date_debut, date_fin
  FROM user_versions WHERE trim(pays_utilisateur) <> ''),
located AS (
  SELECT b.rowid_ AS rid, any_value(b.total_brut) AS total_brut, max(v.pays) AS pays
  FROM (SELECT row_number() OVER () AS rowid_, * FROM billing) b
  JOIN calendar c ON b.id_date = c.id_date
  JOIN v ON v.id_utilisateur = b.id_utilisateur
        AND v.date_debut <= c.date_complete
        AND (v.date_fin IS NULL OR c.date_complete < v.date_fin)
  GROUP BY b.rowid_)
SELECT pays AS pays_utilisateur, CAST(sum(total_brut) AS DECIMAL(28,2)) AS revenue
FROM located
GROUP BY pays
HAVING sum(total_brut) <> 0
ORDER BY revenue DESC, pays_utilisateur
"""

CURRENT_USERS_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_versions WHERE est_actif = 'Y'),
ranked AS (
  SELECT id_utilisateur, trim(pays_utilisateur) AS pays_utilisateur, secteur_activite, date_debut,
         count(*) OVER (PARTITION BY id_utilisateur) AS n_current,
         row_number() OVER (PARTITION BY id_utilisateur
                            ORDER BY date_debut DESC, trim(pays_utilisateur) DESC NULLS LAST,
                                     secteur_activite DESC NULLS LAST) AS rn
  FROM v)
SELECT id_utilisateur, pays_utilisateur, secteur_activite, date_debut, CAST(n_current AS BIGINT) AS n_current
FROM ranked WHERE rn = 1
"""

COST_BY_ZONE_SQL = """
WITH z AS (
  SELECT id_localisation, max(rtrim(nom_az)) AS nom_az FROM zones
  WHERE id_localisation IS NOT NULL AND rtrim(nom_az) <> '' GROUP BY id_localisation)
SELECT z.nom_az, CAST(sum(a.cout_total) AS DECIMAL(28,2)) AS cost
FROM asset_costs a JOIN z ON a.id_localisation = z.id_localisation
GROUP BY z.nom_az
HAVING sum(a.cout_total) <> 0
ORDER BY cost DESC, nom_az
"""

COST_BY_SERVICE_SQL = f"""
WITH {_SERVICE_LABELS}
SELECT l.nom_service, CAST(sum(a.cout_total) AS DECIMAL(28,2)) AS cost
FROM asset_costs a JOIN service_labels l ON a.id_service = l.id_service
GROUP BY l.nom_service
HAVING sum(a.cout_total) <> 0
ORDER BY cost DESC, nom_service
"""

REVENUE_BY_ZONE_SQL = """
WITH z AS (
  SELECT id_localisation, max(rtrim(nom_az)) AS nom_az FROM zones
  WHERE id_localisation IS NOT NULL AND rtrim(nom_az) <> '' GROUP BY id_localisation)
SELECT z.nom_az, CAST(sum(b.total_brut) AS DECIMAL(28,2)) AS revenue
FROM billing b JOIN z ON b.id_localisation = z.id_localisation
GROUP BY z.nom_az
HAVING sum(b.total_brut) <> 0
ORDER BY revenue DESC, nom_az
"""

COST_BY_MONTH_SQL = """
WITH m AS (
  SELECT id_date, max(rtrim(mois)) AS mois FROM calendar
  WHERE id_date IS NOT NULL AND rtrim(mois) <> '' GROUP BY id_date)
SELECT m.mois, CAST(sum(a.cout_total) AS DECIMAL(28,2)) AS cost
FROM asset_costs a JOIN m ON a.id_date = m.id_date
GROUP BY m.mois
HAVING sum(a.cout_total) <> 0
ORDER BY cost DESC, mois
"""

ORPHAN_BILLING_LINES_SQL = """
SELECT 'services' AS dimension, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT id_service) AS BIGINT) AS n_ids
FROM billing WHERE id_service IS NOT NULL AND id_service NOT IN (SELECT id_service FROM services WHERE id_service IS NOT NULL)
UNION ALL
SELECT 'zones', count(*), count(DISTINCT id_localisation)
FROM billing WHERE id_localisation IS NOT NULL AND id_localisation NOT IN (SELECT id_localisation FROM zones WHERE id_localisation IS NOT NULL)
UNION ALL
SELECT 'calendar', count(*), count(DISTINCT id_date)
FROM billing WHERE id_date IS NOT NULL AND id_date NOT IN (SELECT id_date FROM calendar WHERE id_date IS NOT NULL)
UNION ALL
SELECT 'user_versions', count(*), count(DISTINCT id_utilisateur)
FROM billing WHERE id_utilisateur IS NOT NULL AND id_utilisateur NOT IN (SELECT id_utilisateur FROM user_versions WHERE id_utilisateur IS NOT NULL)
"""

BILLING_REPEATED_LINES_SQL = """
SELECT id_utilisateur, id_service, id_date, total_brut, recu_le, CAST(count(*) AS BIGINT) AS copies
FROM billing
GROUP BY id_utilisateur, id_service, id_localisation, id_date, id_mode_facturation, total_brut,
         total_taxe, remise, total_net, quantite_consommee, prix_unitaire, recu_le
HAVING count(*) >= 2
"""

CALENDAR_INCONSISTENT_DAYS_SQL = """
SELECT id_date, date_complete, annee, trimestre, numero_mois,
       CAST(year(date_complete) AS INTEGER) AS true_year,
       CAST(quarter(date_complete) AS INTEGER) AS true_quarter,
       CAST(month(date_complete) AS INTEGER) AS true_month
FROM calendar
WHERE annee IS DISTINCT FROM year(date_complete)
   OR trimestre IS DISTINCT FROM quarter(date_complete)
   OR numero_mois IS DISTINCT FROM month(date_complete)
"""

BILLING_STAR_JOIN_SQL = f"""
WITH {_SERVICE_LABELS},
zone_labels AS (
  SELECT id_localisation, max(rtrim(nom_az)) AS nom_az FROM zones
  WHERE id_localisation IS NOT NULL AND rtrim(nom_az) <> '' GROUP BY id_localisation)
SELECT b.id_utilisateur, b.id_service, b.id_localisation, b.id_date, b.total_brut,
       s.nom_service, z.nom_az, c.date_complete
FROM billing b
JOIN service_labels s ON b.id_service = s.id_service
JOIN zone_labels z ON b.id_localisation = z.id_localisation
JOIN calendar c ON b.id_date = c.id_date
"""

LATE_BILLING_LINES_SQL = f"""
WITH {_SERVICE_LABELS}
SELECT l.nom_service, strftime(CAST(b.recu_le AS DATE), '%Y-%m') AS arrival_month,
       CAST(count(*) AS BIGINT) AS n_late, CAST(sum(b.total_brut) AS DECIMAL(28,2)) AS revenue,
       CAST(max(date_diff('day', CAST(c.date_complete AS DATE), CAST(b.recu_le AS DATE))) AS INTEGER) AS max_delay_days
FROM billing b
JOIN calendar c ON b.id_date = c.id_date
JOIN service_labels l ON b.id_service = l.id_service
WHERE date_diff('day', CAST(c.date_complete AS DATE), CAST(b.recu_le AS DATE)) > 30
GROUP BY 1, 2
ORDER BY 1, 2
"""

ASSET_COST_ANOMALIES_SQL = f"""
WITH {_SERVICE_LABELS},
zone_labels AS (
  SELECT id_localisation, max(rtrim(nom_az)) AS nom_az FROM zones
  WHERE id_localisation IS NOT NULL AND rtrim(nom_az) <> '' GROUP BY id_localisation)
SELECT s.nom_service, z.nom_az, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE a.cout_total <> a.cout_electricite + a.cout_maintenance
                                               + a.cout_materiel + a.cout_personnel) AS BIGINT) AS n_component_mismatch,
       CAST(count(*) FILTER (WHERE a.cout_total > a.cout_theorique_max) AS BIGINT) AS n_above_max,
       CAST(count(*) FILTER (WHERE a.cout_total < 0) AS BIGINT) AS n_negative
FROM asset_costs a
JOIN service_labels s ON a.id_service = s.id_service
JOIN zone_labels z ON a.id_localisation = z.id_localisation
GROUP BY 1, 2
"""

REVENUE_BY_ZONE_MONTH_AS_OF_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS line FROM billing WHERE total_brut IS NOT NULL),
     located AS (SELECT b.line, b.id_localisation, c.date_complete AS day, b.total_brut, max(trim(v.pays_utilisateur, ' ')) AS pays_utilisateur
                 FROM numbered b JOIN calendar c USING (id_date)
                 JOIN user_versions v ON v.id_utilisateur = b.id_utilisateur AND v.date_debut <= c.date_complete
                      AND (v.date_fin IS NULL OR c.date_complete < v.date_fin)
                 WHERE trim(v.pays_utilisateur, ' ') <> '' GROUP BY ALL)
SELECT rtrim(z.nom_az, ' ') AS nom_az, z.pays, strftime(day, '%Y-%m') AS month, pays_utilisateur,
       CAST(sum(total_brut) AS DECIMAL(28,2)) AS revenue
FROM located JOIN zones z USING (id_localisation) WHERE rtrim(z.nom_az, ' ') <> ''
GROUP BY 1, 2, 3, 4 HAVING sum(total_brut) <> 0
"""
