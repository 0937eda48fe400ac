"""Jobs that prepare clean tables from the warehouse, the taxi trips and the corpus.

Each writes its tables into a new run folder: ``result/``, and where rows can be
unusable, ``set_aside/`` with those rows and the reason.  Rows are checked before copies
are removed, so each of the two tables moves only its own rows.

``run_*`` functions take DataFrames and an output root and return a ``JobRun``;
``query_*`` functions take a data folder, write under the session's output root and
return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.functions.labels import service_labels, zone_labels
from carrel.functions.text import normalized_tokens
from carrel.operators.changes import apply_changes, delivery_changes
from carrel.plans.exports import JobRun, stored_table
from carrel.plans.operations import MONEY, money_sum, month_of_day
from carrel.session import output_root
from carrel.sources.sinks import new_run_folder
from carrel.sources.tables import load_table


def _folder(rows: DataFrame, root: str | None, job: str) -> str:
    return new_run_folder(root or output_root(rows.sparkSession), job)


# --------------------------------------------------------------------------- order lines

def run_order_delivery_changes(old: DataFrame, new: DataFrame, root: str | None = None) -> JobRun:
    """What changed between two deliveries of the retail order lines, by ``row_id``.  The written
    changes are applied to the old delivery; the job fails if that doesn't give the new one."""
    folder = _folder(new, root, "order_delivery_changes")
    changes = stored_table(delivery_changes(old, new, "row_id"), folder, "result")
    if not delivery_changes(apply_changes(old, changes, "row_id"), new, "row_id").isEmpty():
        raise ValueError(f"the changes in {folder} don't lead from the old delivery to the new one")
    return JobRun(folder, changes)


# --------------------------------------------------------------------------- accounts

def run_monthly_account_invoices(billing: DataFrame, calendar: DataFrame, root: str | None = None) -> JobRun:
    """What every account owes per month, with a running balance.

    Rows equal in all columns are billed once.  Lines without an account, or with a date
    that the calendar lacks, are set aside."""
    columns = billing.columns
    dated = billing.join(month_of_day(calendar), "id_date", "left")
    reason = (F.when(F.col("id_utilisateur").isNull(), "no account").when(F.col("month").isNull(), "unknown date"))
    dated = dated.withColumn("reason", reason)
    sums = {"gross": "total_brut", "discount": "remise", "tax": "total_taxe", "net": "total_net"}
    so_far = Window.partitionBy("id_utilisateur").orderBy("month")
    invoices = (dated.where(F.col("reason").isNull()).select(*columns, "month").distinct()
                .groupBy("id_utilisateur", "month")
                .agg(F.count("*").alias("n_lines"), *[money_sum(column).alias(name) for name, column in sums.items()])
                .withColumn("balance", F.sum("net").over(so_far).cast(MONEY)))
    folder = _folder(billing, root, "monthly_account_invoices")
    set_aside = stored_table(dated.where(F.col("reason").isNotNull()).select(*columns, "reason").distinct(), folder, "set_aside")
    return JobRun(folder, stored_table(invoices, folder, "result"), set_aside)


def overlapping_accounts(history: DataFrame) -> DataFrame:
    """Accounts of which two versions overlap, or two are current."""
    following = F.lead("date_debut").over(Window.partitionBy("id_utilisateur").orderBy("date_debut"))
    return (history.withColumn("next", following)
            .where(F.col("next").isNotNull() & (F.col("date_fin").isNull() | (F.col("date_fin") > F.col("next"))))
            .select("id_utilisateur").distinct())


def run_rebuild_account_history(user_versions: DataFrame, root: str | None = None) -> JobRun:
    """The account history with every version ending where the next one starts, at the
    latest, and only an open last version marked as current.  Versions that end before
    they start are set aside.  Fails if the written history still has an overlap."""
    backwards = F.coalesce(F.col("date_fin") <= F.col("date_debut"), F.lit(False))
    key = ["id_utilisateur", "date_debut"]
    by_start = Window.partitionBy("id_utilisateur").orderBy("date_debut")
    country = F.upper(F.trim("pays_utilisateur"))
    new = {"pays_utilisateur": F.when(country != "", country),
           "date_fin": F.least("date_fin", F.lead("date_debut").over(by_start))}
    new["est_actif"] = F.when(new["date_fin"].isNull(), "Y").otherwise("N")
    same = F.lit(True)
    for name, value in new.items():
        same = same & value.eqNullSafe(F.col(name))
    history = user_versions.where(~backwards).dropDuplicates(key).select(
        "id_utilisateur", F.row_number().over(by_start).alias("version"), "secteur_activite", "email", "telephone",
        new["pays_utilisateur"].alias("pays_utilisateur"), "date_debut", new["date_fin"].alias("date_fin"),
        new["est_actif"].alias("est_actif"), (~same).alias("corrected"))
    folder = _folder(user_versions, root, "rebuild_account_history")
    set_aside = stored_table(user_versions.where(backwards).dropDuplicates(key)
                             .withColumn("reason", F.lit("ends before it starts")), folder, "set_aside")
    result = stored_table(history, folder, "result")
    if faulty := overlapping_accounts(result).take(1):
        raise ValueError(f"versions of account {faulty[0][0]} overlap in {folder}")
    return JobRun(folder, result, set_aside)


# --------------------------------------------------------------------------- warehouse

def run_warehouse_margin_cube(billing: DataFrame, asset_costs: DataFrame, services: DataFrame, zones: DataFrame,
                              calendar: DataFrame, root: str | None = None) -> JobRun:
    """Revenue, cost and margin per service, availability zone and month with all totals,
    where null stands for 'all'.  Both fact tables are summed per key first; the totals
    are built from labelled sums."""
    keys = ["id_service", "id_localisation", "id_date"]
    revenue = billing.groupBy(*keys).agg(F.sum("total_brut").alias("revenue"))
    cost = asset_costs.groupBy(*keys).agg(F.sum("cout_total").alias("cost"))
    labels = ["nom_service", "nom_az", "month"]
    detail = (revenue.unionByName(cost, allowMissingColumns=True)
              .join(month_of_day(calendar), "id_date").join(service_labels(services), "id_service")
              .join(zone_labels(zones), "id_localisation").groupBy(*labels)
              .agg(money_sum("revenue").alias("revenue"), money_sum("cost").alias("cost")))
    cube = (detail.cube(*labels).agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("cost").cast(MONEY).alias("cost"))
            .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY)))
    folder = _folder(billing, root, "warehouse_margin_cube")
    return JobRun(folder, stored_table(cube, folder, "result"))


# --------------------------------------------------------------------------- taxi trips

def run_clean_taxi_month(trips: DataFrame, month: str = "2025-01", root: str | None = None) -> JobRun:
    """The possible trips of one month, each once, with their duration in minutes.  Others
    are set aside with every rule that they break."""
    rules = {"picked up in another month": F.date_format("pickup_ts", "yyyy-MM") == month,
             "ends before it starts": F.col("dropoff_ts") > F.col("pickup_ts"),
             "no distance": F.col("trip_distance") > 0,
             "no fare": F.col("fare_amount") > 0}
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(holds, F.lit(False)), text) for text, holds in rules.items()]))
    checked = trips.withColumn("reasons", broken)
    seconds = (F.col("dropoff_ts") - F.col("pickup_ts")).cast("interval second").cast("decimal(18,6)").cast("double")
    kept = checked.where(F.size("reasons") == 0).select(
        "trip_id", "pickup_ts", "dropoff_ts", (seconds / 60).alias("duration_min"), "passenger_count", "trip_distance",
        "pu_location_id", "do_location_id", "payment_type", "fare_amount", "tip_amount", "total_amount").dropDuplicates(["trip_id"])
    folder = _folder(trips, root, "clean_taxi_month")
    set_aside = stored_table(checked.where(F.size("reasons") > 0).select("trip_id", "reasons").dropDuplicates(["trip_id"]),
                             folder, "set_aside")
    return JobRun(folder, stored_table(kept, folder, "result"), set_aside)


# --------------------------------------------------------------------------- text corpus

def run_text_search_index(lines: DataFrame, root: str | None = None) -> JobRun:
    """Where each normalized word occurs: its count and line numbers per file, and a weight
    that falls with the share of files that have it (0 for a word found in all).

    The table is sorted by word, so a look-up reads only the parts that can hold it."""
    n_files = lines.agg(F.count_distinct("file_name")).first()[0]
    words = lines.select("file_name", "line_no", F.explode(normalized_tokens("value")).alias("word"))
    places = (words.groupBy("word", "file_name", "line_no").agg(F.count("*").alias("n"))
              .groupBy("word", "file_name").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos")))
    folder = _folder(lines, root, "text_search_index")
    places = stored_table(places, folder, "places")
    spread = places.groupBy("word").agg(F.count("*").alias("files"))
    index = (places.join(spread, "word")
             .select("word", "file_name", "n", "line_nos", (F.col("n") * F.log(F.lit(n_files) / F.col("files"))).alias("weight"))
             .repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name"))
    return JobRun(folder, stored_table(index, folder, "result"))


# --------------------------------------------------------------------------- entry points

def query_monthly_account_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return run_monthly_account_invoices(load_table(spark, folder, "billing"), load_table(spark, folder, "calendar")).result


def query_rebuild_account_history(spark: SparkSession, folder: str) -> DataFrame:
    return run_rebuild_account_history(load_table(spark, folder, "user_versions")).result


def query_warehouse_margin_cube(spark: SparkSession, folder: str) -> DataFrame:
    names = ("billing", "asset_costs", "services", "zones", "calendar")
    return run_warehouse_margin_cube(*[load_table(spark, folder, name) for name in names]).result


def query_clean_taxi_month(spark: SparkSession, folder: str) -> DataFrame:
    return run_clean_taxi_month(load_table(spark, folder, "taxi_trips")).result


def query_text_search_index(spark: SparkSession, folder: str) -> DataFrame:
    return run_text_search_index(load_table(spark, folder, "text_lines")).result


# --------------------------------------------------------------------------- reference SQL

MONTHLY_ACCOUNT_INVOICES_SQL = """
WITH months AS (SELECT id_date, strftime(date_complete, '%Y-%m') AS month FROM calendar),
     sums AS (SELECT id_utilisateur, month, count(*) AS n_lines, coalesce(sum(total_brut), 0) AS gross,
                     coalesce(sum(remise), 0) AS discount, coalesce(sum(total_taxe), 0) AS tax, coalesce(sum(total_net), 0) AS net
              FROM (SELECT DISTINCT * FROM billing) b JOIN months USING (id_date)
              WHERE id_utilisateur IS NOT NULL GROUP BY 1, 2)
SELECT id_utilisateur, month, n_lines, CAST(gross AS DECIMAL(28,2)) AS gross, CAST(discount AS DECIMAL(28,2)) AS discount,
       CAST(tax AS DECIMAL(28,2)) AS tax, CAST(net AS DECIMAL(28,2)) AS net,
       CAST(sum(net) OVER (PARTITION BY id_utilisateur ORDER BY month) AS DECIMAL(28,2)) AS balance
FROM sums
"""

REBUILD_ACCOUNT_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM user_versions WHERE date_fin IS NULL OR date_fin > date_debut),
     ends AS (SELECT *, row_number() OVER w AS version, least(date_fin, lead(date_debut) OVER w) AS new_end,
                     nullif(upper(trim(pays_utilisateur, ' ')), '') AS country
              FROM versions WINDOW w AS (PARTITION BY id_utilisateur ORDER BY date_debut))
SELECT id_utilisateur, CAST(version AS INTEGER) AS version, secteur_activite, email, telephone, country AS pays_utilisateur,
       date_debut, new_end AS date_fin, CASE WHEN new_end IS NULL THEN 'Y' ELSE 'N' END AS est_actif,
       country IS DISTINCT FROM pays_utilisateur OR new_end IS DISTINCT FROM date_fin
       OR CASE WHEN new_end IS NULL THEN 'Y' ELSE 'N' END IS DISTINCT FROM est_actif AS corrected
FROM ends
"""

WAREHOUSE_MARGIN_CUBE_SQL = """
WITH months AS (SELECT id_date, strftime(date_complete, '%Y-%m') AS month FROM calendar),
     service AS (SELECT id_service, max(rtrim(nom_service, ' ')) AS nom_service FROM services WHERE rtrim(nom_service, ' ') <> '' GROUP BY 1),
     zone AS (SELECT id_localisation, max(rtrim(nom_az, ' ')) AS nom_az FROM zones WHERE rtrim(nom_az, ' ') <> '' GROUP BY 1),
     facts AS (SELECT id_service, id_localisation, id_date, total_brut AS revenue, NULL AS cost FROM billing
               UNION ALL SELECT id_service, id_localisation, id_date, NULL, cout_total FROM asset_costs)
SELECT nom_service, nom_az, month, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS cost,
       CAST(coalesce(sum(revenue), 0) - coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS margin
FROM facts JOIN months USING (id_date) JOIN service USING (id_service) JOIN zone USING (id_localisation)
GROUP BY CUBE (nom_service, nom_az, month)
"""

CLEAN_TAXI_MONTH_SQL = """
SELECT DISTINCT trip_id, pickup_ts, dropoff_ts, date_diff('microsecond', pickup_ts, dropoff_ts) / 60000000 AS duration_min,
       passenger_count, trip_distance, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, total_amount
FROM taxi_trips
WHERE strftime(pickup_ts, '%Y-%m') = '2025-01' AND dropoff_ts > pickup_ts AND trip_distance > 0 AND fare_amount > 0
"""
