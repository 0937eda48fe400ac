"""Jobs over the raw exported files: typed loads and the reports built on them.

Every job writes into a new run folder (``carrel.sources.sinks``):

* ``lines/``  - the columns that the job uses of every parsed line; where ``reason`` is
  set, the line was rejected and is kept with its file name and number,
* ``result/`` - the result as a typed table,
* ``report/`` - the same as tab-separated text; small reports are one file in row order.

Each step runs once: the report is computed from the staged lines, and both its text
and what callers get come from the result table.

``run_*`` functions take a lines DataFrame and an output root and return a
``JobRun``.  ``query_*`` functions take a data folder, run the job under the
session's output root (``carrel.session.output_root``) and return the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions.delimited import decimal_field, integer_field
from carrel.functions.labels import service_labels
from carrel.operators.relational import Sum, dimension_rollup, having_nonzero, sort_by_measure
from carrel.plans import warehouse
from carrel.session import join_path, output_root
from carrel.sources import exports as X
from carrel.sources.sinks import in_one_file, new_run_folder, write_table, write_tsv
from carrel.sources.tables import load_table


@dataclass
class JobRun:
    """Outcome of one job run: its folder, the result, and the rejected lines."""
    folder: str
    result: DataFrame
    rejected: DataFrame | None = None


def stored_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = join_path(folder, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_lines(parsed: DataFrame, folder: str, columns: tuple[str, ...] = (),
                name: str = "lines") -> tuple[DataFrame, DataFrame]:
    """Write parsed lines once, with only ``columns`` of their values (all by default), and
    return ``(accepted typed rows, rejected lines)`` read back from the folder.
    The raw line is kept only for rejected lines."""
    where = ["file_name", "line_no", "line", "reason"]
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    values = columns or [c for c in parsed.columns if c not in where]
    back = stored_table(parsed.select("file_name", "line_no", *values, line, "reason"), folder, name)
    good = back.where(F.col("reason").isNull()).drop("line", "reason", *(() if not columns else ("file_name", "line_no")))
    return good, back.where(F.col("reason").isNotNull()).select(*where)


def store_report(folder: str, result: DataFrame, order: list | None = None) -> DataFrame:
    """Store the result, write its text, and return the stored rows."""
    stored = stored_table(in_one_file(result, order) if order else result, folder, "result")
    write_tsv(stored, join_path(folder, "report"), single_file=bool(order))
    return stored


def _root(spark: SparkSession, root: str | None) -> str:
    return root or output_root(spark)


# --------------------------------------------------------------------------- typed loads

def run_load_billing_export(lines: DataFrame, root: str | None = None) -> JobRun:
    """Typed billing rows from the decimal-comma export, with quarantine."""
    folder = new_run_folder(_root(lines.sparkSession, root), "load_billing_export")
    good, bad = stage_lines(X.parse_decimal_comma(lines, X.BILLING_EXPORT), folder)
    return JobRun(folder, good, bad)


def run_load_asset_export(lines: DataFrame, root: str | None = None) -> JobRun:
    """Typed asset-cost rows from the decimal-comma export, with quarantine."""
    folder = new_run_folder(_root(lines.sparkSession, root), "load_asset_export")
    good, bad = stage_lines(X.parse_decimal_comma(lines, X.ASSET_EXPORT), folder)
    return JobRun(folder, good, bad)


def run_load_retail_export(lines: DataFrame, root: str | None = None) -> JobRun:
    """Typed retail order lines from the quoted CSV export, with quarantine."""
    folder = new_run_folder(_root(lines.sparkSession, root), "load_retail_export")
    good, bad = stage_lines(X.parse_retail(lines), folder)
    return JobRun(folder, good, bad)


# --------------------------------------------------------------------------- warehouse reports

def _warehouse_report(name: str, spec, lines: DataFrame, columns: tuple[str, ...], build, root: str | None) -> JobRun:
    """Stage the ``columns`` of the accepted lines and report on them, largest value first."""
    folder = new_run_folder(_root(lines.sparkSession, root), name)
    good, bad = stage_lines(X.parse_decimal_comma(lines, spec), folder, columns)
    result = build(good)
    label, value = result.columns
    return JobRun(folder, store_report(folder, result, [F.col(value).desc(), F.col(label)]), bad)


def run_revenue_by_service_report(lines: DataFrame, services: DataFrame, root: str | None = None) -> JobRun:
    """Revenue per service label from the billing export, largest first."""
    return _warehouse_report("revenue_by_service_report", X.BILLING_EXPORT, lines,
                             ("id_service", "total_brut"), lambda b: warehouse.revenue_by_service(b, services), root)


def run_revenue_by_country_report(lines: DataFrame, user_versions: DataFrame,
                                  root: str | None = None) -> JobRun:
    """Revenue per current country of active accounts from the billing export."""
    return _warehouse_report("revenue_by_country_report", X.BILLING_EXPORT, lines,
                             ("id_utilisateur", "total_brut"), lambda b: warehouse.revenue_by_country(b, user_versions), root)


def run_billing_lines_by_service_report(lines: DataFrame, services: DataFrame,
                                        root: str | None = None) -> JobRun:
    """Accepted billing lines per service label from the billing export."""
    return _warehouse_report("billing_lines_by_service_report", X.BILLING_EXPORT, lines,
                             ("id_service",), lambda b: warehouse.billing_lines_by_service(b, services), root)


def run_cost_by_zone_report(lines: DataFrame, zones: DataFrame, root: str | None = None) -> JobRun:
    """Asset cost per availability-zone label from the asset export."""
    return _warehouse_report("cost_by_zone_report", X.ASSET_EXPORT, lines,
                             ("id_localisation", "cout_total"), lambda a: warehouse.cost_by_zone(a, zones), root)


def run_cost_by_month_report(lines: DataFrame, calendar: DataFrame, root: str | None = None) -> JobRun:
    """Asset cost per month name (years merged) from the asset export."""
    return _warehouse_report("cost_by_month_report", X.ASSET_EXPORT, lines,
                             ("id_date", "cout_total"), lambda a: warehouse.cost_by_month(a, calendar), root)


def revenue_by_service_truncated(lines: DataFrame, services: DataFrame) -> DataFrame:
    """Revenue per service label as a plain comma split computes it: field 1 is
    the service id, field 5 the amount cut to its integer part (empty or a lone
    '-' is 0).  Lines with fewer than 8 fields or unreadable fields are skipped."""
    data = X.export_lines(lines, X.BILLING_EXPORT.pattern, skip_header=True)
    f = F.split(F.col("line"), ",", -1)
    amount_text = F.get(f, 5)
    amount = F.when(amount_text.rlike(r"^-?$"), F.lit(0).cast("bigint")).otherwise(
        F.when(amount_text.rlike(r"^-?[0-9]+$"), amount_text.try_cast("bigint")))
    service = F.when(F.get(f, 1).rlike(r"^-?[0-9]+$"), F.get(f, 1).try_cast("bigint"))
    rows = (data.select(F.size(f).alias("n"), service.alias("id_service"), amount.alias("amount"))
                .where((F.col("n") >= 8) & F.col("id_service").isNotNull() & F.col("amount").isNotNull()))
    out = dimension_rollup(rows, service_labels(services), "id_service", "nom_service",
                           [Sum("amount", "revenue", "bigint")])
    return sort_by_measure(having_nonzero(out, "revenue"), "revenue", "nom_service")


# --------------------------------------------------------------------------- retail jobs

def _retail_job(name: str, lines: DataFrame, columns: tuple[str, ...], extra_checks, build, root: str | None) -> JobRun:
    """Parse the retail export with the job's own acceptance checks, stage the
    lines, and write ``build`` of the accepted lines as the report."""
    fields = X.retail_fields(lines)
    checks = X.retail_shape_checks() + extra_checks
    parsed = fields.select("*", X.first_failure(checks).alias("reason")).drop("n_fields", "well_formed")
    folder = new_run_folder(_root(lines.sparkSession, root), name)
    good, bad = stage_lines(parsed, folder, columns)
    return JobRun(folder, store_report(folder, build(good)), bad)


def run_order_quantities_job(lines: DataFrame, root: str | None = None) -> JobRun:
    """Line count and total quantity per order id from the retail export."""
    qty = integer_field("quantity")

    def build(good):
        return (good.groupBy("order_id")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                         F.sum(integer_field("quantity")).cast("bigint").alias("quantity")))
    return _retail_job("order_quantities_job", lines, ("order_id", "quantity"), [(qty.isNotNull(), "Quantity is not an integer")],
                       build, root)


def run_distinct_customers_job(lines: DataFrame, root: str | None = None) -> JobRun:
    """One row per customer id with the least of its names, from the retail export."""
    def build(good):
        return good.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))
    return _retail_job("distinct_customers_job", lines, ("customer_id", "customer_name"), [], build, root)


def run_sales_by_customer_name_job(lines: DataFrame, root: str | None = None) -> JobRun:
    """Total sales per exact customer name from the retail export."""
    sales = decimal_field("sales", 18, 4)

    def build(good):
        return (good.groupBy("customer_name")
                    .agg(F.sum(decimal_field("sales", 18, 4)).cast("decimal(28,4)").alias("sales")))
    return _retail_job("sales_by_customer_name_job", lines, ("customer_name", "sales"),
                       [(sales.isNotNull(), "Sales is not a decimal number")], build, root)


# --------------------------------------------------------------------------- customer and order files

def customer_order_comments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order line's comment beside its customer's name (orders of unknown
    customers left out; repeated order lines stay repeated)."""
    return (orders.select(F.col("o_custkey").alias("c_custkey"), "o_comment")
            .join(X.one_customer_per_key(customers), "c_custkey").select("c_custkey", "c_name", "o_comment"))


def customer_order_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact order total per customer key with its name, zero totals dropped.  Orders are
    summed per key before the join, so a customer with many orders is one row there."""
    totals = (orders.where(F.col("o_totalprice").isNotNull())
              .groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.sum("o_totalprice").alias("total")))
    return (totals.join(X.one_customer_per_key(customers), "c_custkey")
            .select("c_custkey", "c_name", F.col("total").cast("decimal(28,2)").alias("total")).where(F.col("total") != 0))


def _pipe_job(name: str, lines: DataFrame, used: str, build, root: str | None) -> JobRun:
    """Stage the readable customer and order lines (of these, the key and the ``used``
    column), and report on them.  A job that sums prices rejects unreadable ones."""
    folder = new_run_folder(_root(lines.sparkSession, root), name)
    orders = X.parse_orders(lines)
    if used == "o_totalprice":
        unreadable = F.when(F.col(used).isNull(), F.lit("o_totalprice is not a decimal number"))
        orders = orders.withColumn("reason", F.coalesce("reason", unreadable))
    customers, bad_customers = stage_lines(X.parse_customers(lines), folder, ("c_custkey", "c_name"), "customers")
    orders, bad_orders = stage_lines(orders, folder, ("o_custkey", used), "orders")
    return JobRun(folder, store_report(folder, build(customers, orders)), bad_customers.unionByName(bad_orders))


def run_customer_order_comments_job(lines: DataFrame, root: str | None = None) -> JobRun:
    """Route the lines of the pipe-delimited customer and order files by file
    name (other files are not read), join them, and write the comments beside
    the customer names as tab-separated text into a new run folder; lines with
    an unreadable key are set aside."""
    return _pipe_job("customer_order_comments_job", lines, "o_comment", customer_order_comments, root)


def run_customer_order_totals_job(lines: DataFrame, root: str | None = None) -> JobRun:
    """Route the customer and order files by name, total each customer's
    orders and write the named totals as tab-separated text into a new run
    folder; unreadable keys and prices are set aside."""
    return _pipe_job("customer_order_totals_job", lines, "o_totalprice", customer_order_totals, root)


def run_load_customer_order_files(lines: DataFrame, root: str | None = None) -> JobRun:
    """Typed customer and order tables from the pipe-delimited files, told apart by file name.

    Unreadable lines are set aside, and so are orders whose customer is on no accepted
    customer line.  Accepted and rejected lines of both kinds add up to all lines."""
    folder = new_run_folder(_root(lines.sparkSession, root), "load_customer_order_files")
    customers, bad_customers = stage_lines(X.parse_pipe_file(lines, X.CUSTOMERS_PATTERN, X.CUSTOMER_FIELDS), folder, name="customers")
    known = customers.select(F.col("c_custkey").alias("_known")).distinct()
    orders = X.parse_pipe_file(lines, X.ORDERS_PATTERN, X.ORDER_FIELDS)
    unknown = F.when(F.col("_known").isNull(), F.lit("o_custkey is no accepted customer"))
    orders = orders.join(known, F.col("o_custkey") == F.col("_known"), "left").withColumn("reason", F.coalesce("reason", unknown)).drop("_known")
    orders, bad_orders = stage_lines(orders, folder, name="orders")
    return JobRun(folder, orders, bad_customers.unionByName(bad_orders))


# --------------------------------------------------------------------------- entry points

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "raw_lines")


def query_load_customer_order_files(spark, folder):
    return run_load_customer_order_files(_raw(spark, folder)).result


def query_load_billing_export(spark, folder):
    return run_load_billing_export(_raw(spark, folder)).result


def query_load_asset_export(spark, folder):
    return run_load_asset_export(_raw(spark, folder)).result


def query_load_retail_export(spark, folder):
    return run_load_retail_export(_raw(spark, folder)).result


def query_revenue_by_service_report(spark, folder):
    return run_revenue_by_service_report(_raw(spark, folder), load_table(spark, folder, "services")).result


def query_revenue_by_country_report(spark, folder):
    return run_revenue_by_country_report(_raw(spark, folder), load_table(spark, folder, "user_versions")).result


def query_billing_lines_by_service_report(spark, folder):
    return run_billing_lines_by_service_report(_raw(spark, folder), load_table(spark, folder, "services")).result


def query_cost_by_zone_report(spark, folder):
    return run_cost_by_zone_report(_raw(spark, folder), load_table(spark, folder, "zones")).result


def query_cost_by_month_report(spark, folder):
    return run_cost_by_month_report(_raw(spark, folder), load_table(spark, folder, "calendar")).result


def query_revenue_by_service_truncated(spark, folder):
    return revenue_by_service_truncated(_raw(spark, folder), load_table(spark, folder, "services"))


def query_order_quantities_job(spark, folder):
    return run_order_quantities_job(_raw(spark, folder)).result


def query_distinct_customers_job(spark, folder):
    return run_distinct_customers_job(_raw(spark, folder)).result


def query_sales_by_customer_name_job(spark, folder):
    return run_sales_by_customer_name_job(_raw(spark, folder)).result


def query_customer_order_comments_job(spark, folder):
    return run_customer_order_comments_job(_raw(spark, folder)).result


def query_customer_order_totals_job(spark, folder):
    return run_customer_order_totals_job(_raw(spark, folder)).result


# --------------------------------------------------------------------------- reference SQL

def _decimal_comma_accepted_sql(spec: X.DecimalCommaExport) -> str:
    """SQL for the accepted lines of a decimal-comma export, as typed columns."""
    prefix = spec.pattern.split("*")[0]
    suffix = spec.pattern.split("*")[1]
    cols, checks = [], []
    for i, name in enumerate(spec.ids):
        cols.append(f"CAST(f[{i + 1}] AS BIGINT) AS {name}")
        checks.append(f"regexp_full_match(f[{i + 1}], '[+-]?[0-9]+')")
    for j, (name, scale) in enumerate(spec.amounts):
        a, b = len(spec.ids) + 2 * j + 1, len(spec.ids) + 2 * j + 2
        cols.append(f"CAST((CASE WHEN f[{a}] LIKE '-%' THEN '-' ELSE '' END) || "
                    f"coalesce(nullif(replace(f[{a}], '-', ''), ''), '0') || '.' || f[{b}] "
                    f"AS DECIMAL(18,{scale})) AS {name}")
        checks.append(f"regexp_full_match(f[{a}], '-?[0-9]*') AND regexp_full_match(f[{b}], '[0-9]+') "
                      f"AND length(f[{b}]) <= {scale}")
    return f"""accepted AS (
  SELECT file_name, line_no, {", ".join(cols)}
  FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM raw_lines
        WHERE starts_with(file_name, '{prefix}') AND ends_with(file_name, '{suffix}') AND line_no > 1)
  WHERE len(f) = {spec.width} AND {" AND ".join(checks)})"""


_BILLING_ACCEPTED = _decimal_comma_accepted_sql(X.BILLING_EXPORT)
_ASSET_ACCEPTED = _decimal_comma_accepted_sql(X.ASSET_EXPORT)

LOAD_BILLING_EXPORT_SQL = f"WITH {_BILLING_ACCEPTED}\nSELECT * FROM accepted\n"
LOAD_ASSET_EXPORT_SQL = f"WITH {_ASSET_ACCEPTED}\nSELECT * FROM accepted\n"


def _on_accepted(accepted: str, table: str, sql: str) -> str:
    """A warehouse report's SQL with its fact table replaced by the accepted export lines."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
        return f"WITH {accepted},\n{body.replace(f'FROM {table} ', 'FROM accepted ')}\n"
    return f"WITH {accepted}\n{body.replace(f'FROM {table} ', 'FROM accepted ')}\n"


REVENUE_BY_SERVICE_REPORT_SQL = _on_accepted(_BILLING_ACCEPTED, "billing", warehouse.REVENUE_BY_SERVICE_SQL)
REVENUE_BY_COUNTRY_REPORT_SQL = _on_accepted(_BILLING_ACCEPTED, "billing", warehouse.REVENUE_BY_COUNTRY_SQL)
BILLING_LINES_BY_SERVICE_REPORT_SQL = _on_accepted(_BILLING_ACCEPTED, "billing",
                                                   warehouse.BILLING_LINES_BY_SERVICE_SQL)
COST_BY_ZONE_REPORT_SQL = _on_accepted(_ASSET_ACCEPTED, "asset_costs", warehouse.COST_BY_ZONE_SQL)
COST_BY_MONTH_REPORT_SQL = _on_accepted(_ASSET_ACCEPTED, "asset_costs", warehouse.COST_BY_MONTH_SQL)

REVENUE_BY_SERVICE_TRUNCATED_SQL = """
WITH l AS (
  SELECT string_split(line, ',') AS f FROM raw_lines
  WHERE starts_with(file_name, 'facturation_') AND ends_with(file_name, '.csv') AND line_no > 1),
r AS (
  SELECT CAST(f[2] AS BIGINT) AS id_service,
         CASE WHEN regexp_full_match(f[6], '-?') THEN 0 ELSE CAST(f[6] AS BIGINT) END AS amount
  FROM l
  WHERE len(f) >= 8 AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[6], '-?[0-9]*')),
service_labels AS (
  SELECT id_service, max(rtrim(nom_service)) AS nom_service FROM services
  WHERE id_service IS NOT NULL AND rtrim(nom_service) <> '' GROUP BY id_service)
SELECT s.nom_service, CAST(sum(r.amount) AS BIGINT) AS revenue
FROM r JOIN service_labels s ON r.id_service = s.id_service
GROUP BY s.nom_service HAVING sum(r.amount) <> 0
ORDER BY revenue DESC, nom_service
"""

_TBL = """
c AS (
  SELECT CAST(f[1] AS BIGINT) AS c_custkey, max(f[2]) AS c_name
  FROM (SELECT string_split(line, '|') AS f FROM raw_lines
        WHERE starts_with(file_name, 'customers_') AND ends_with(file_name, '.tbl'))
  WHERE regexp_full_match(f[1], '[+-]?[0-9]+') GROUP BY 1),
o AS (
  SELECT CAST(f[2] AS BIGINT) AS o_custkey, f[4] AS price_text, f[9] AS o_comment
  FROM (SELECT string_split(line, '|') AS f FROM raw_lines
        WHERE starts_with(file_name, 'orders_') AND ends_with(file_name, '.tbl'))
  WHERE regexp_full_match(f[2], '[+-]?[0-9]+'))"""

CUSTOMER_ORDER_COMMENTS_JOB_SQL = f"""
WITH {_TBL}
SELECT c.c_custkey, c.c_name, o.o_comment FROM o JOIN c ON o.o_custkey = c.c_custkey
"""

CUSTOMER_ORDER_TOTALS_JOB_SQL = f"""
WITH {_TBL}
SELECT c.c_custkey, c.c_name, CAST(sum(CAST(o.price_text AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total
FROM o JOIN c ON o.o_custkey = c.c_custkey
WHERE regexp_full_match(o.price_text, '[+-]?([0-9]+([.][0-9]{{0,2}})?|[.][0-9]{{1,2}})')
GROUP BY c.c_custkey, c.c_name
HAVING sum(CAST(o.price_text AS DECIMAL(18,2))) <> 0
"""
