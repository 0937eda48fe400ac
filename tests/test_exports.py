import csv
import decimal
import glob
import os
import re

import pytest

from carrel.plans import exports as E
from carrel.sources import exports as X
from carrel.sources.tables import load_table
from tests.oracle import assert_same, norm_rows, sql_rows

SQL_CASES = [
    (E.run_load_billing_export, None, E.LOAD_BILLING_EXPORT_SQL, False),
    (E.run_load_asset_export, None, E.LOAD_ASSET_EXPORT_SQL, False),
    (E.run_revenue_by_service_report, "services", E.REVENUE_BY_SERVICE_REPORT_SQL, True),
    (E.run_revenue_by_country_report, "user_versions", E.REVENUE_BY_COUNTRY_REPORT_SQL, True),
    (E.run_billing_lines_by_service_report, "services", E.BILLING_LINES_BY_SERVICE_REPORT_SQL, True),
    (E.run_cost_by_zone_report, "zones", E.COST_BY_ZONE_REPORT_SQL, True),
    (E.run_cost_by_month_report, "calendar", E.COST_BY_MONTH_REPORT_SQL, True),
    (E.run_customer_order_comments_job, None, E.CUSTOMER_ORDER_COMMENTS_JOB_SQL, False),
    (E.run_customer_order_totals_job, None, E.CUSTOMER_ORDER_TOTALS_JOB_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,dim,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_jobs_match_sql(spark, data_root, scratch, folder_name, job, dim, sql, ordered):
    folder = os.path.join(data_root, folder_name)
    lines = load_table(spark, folder, "raw_lines")
    args = [lines] + ([load_table(spark, folder, dim)] if dim else [])
    run = job(*args, root=scratch)
    assert_same(run.result, folder, sql, ordered=ordered)
    assert run.folder.startswith(scratch)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_truncated_revenue_matches_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    df = E.revenue_by_service_truncated(load_table(spark, folder, "raw_lines"),
                                        load_table(spark, folder, "services"))
    assert_same(df, folder, E.REVENUE_BY_SERVICE_TRUNCATED_SQL, ordered=True)


def test_accepted_plus_rejected_equal_data_lines(spark, sf001, scratch):
    lines = load_table(spark, sf001, "raw_lines")
    for job, prefix in ((E.run_load_billing_export, "facturation_"), (E.run_load_asset_export, "actifs_"),
                        (E.run_load_retail_export, "superstore_")):
        run = job(lines, root=scratch)
        n_data = sql_rows(sf001, f"SELECT count(*) FROM raw_lines WHERE starts_with(file_name, '{prefix}') "
                                 "AND line_no > 1")[0][0]
        good, bad = run.result.count(), run.rejected.count()
        assert good + bad == n_data and bad > 0
        assert run.rejected.where("reason IS NULL OR line IS NULL").count() == 0
        assert set(run.rejected.columns) == {"file_name", "line_no", "line", "reason"}


def test_decimal_comma_edge_cases(spark):
    # made-up export lines: a regular row, amounts below one, a negative fraction-only
    # amount, a whole amount without fraction field, a non-numeric amount and a blank line
    rows = [("facturation_001.csv", 1, "ID_UTILISATEUR,ID_SERVICE"),
            ("facturation_001.csv", 2, "7,3,1,10,2,1870,41,,79,-,83,12,00,1,500,0,0173"),
            ("facturation_001.csv", 3, "7,3,1,10,2,1870,,79,-,83,12,00,1,500,0,0173"),
            ("facturation_001.csv", 4, "7,3,1,10,2,n/a,41,,79,-,83,12,00,1,500,0,0173"),
            ("facturation_001.csv", 5, ""),
            ("readme_001.txt", 2, "7,3,1,10,2,1870,41,,79,-,83,12,00,1,500,0,0173")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = X.parse_decimal_comma(lines, X.BILLING_EXPORT).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [2, 3, 4, 5]
    good = parsed[0]
    assert good.reason is None
    assert (good.total_brut, good.total_taxe, good.remise, good.total_net) == (
        decimal.Decimal("1870.41"), decimal.Decimal("0.79"), decimal.Decimal("-0.83"), decimal.Decimal("12.00"))
    assert good.quantite_consommee == decimal.Decimal("1.500") and good.prix_unitaire == decimal.Decimal("0.0173")
    assert parsed[1].reason.startswith("expected 17")
    assert parsed[2].reason.startswith("amount")
    assert parsed[3].reason == "blank line"


def test_quoted_csv_fields(spark):
    # made-up retail line with a quoted comma and doubled quotes
    header = ",".join(X.RETAIL_FIELDS)
    line = ('1,SO-1,01/24/2024,01/28/2024,Second Class,KT-1,"Torhal, Kadel",Home Office,Utopia,X,S,1,South,'
            'P-1,Furniture,Bookcases,"Bookcase, 12"" x 18""",9.2362,1,0.80,-3.9782')
    short = "2,SO-1,01/24/2024"
    bad_date = line.replace("01/28/2024", "02/30/2024").replace("1,SO-1", "3,SO-1", 1)
    lines = spark.createDataFrame([("superstore_1.csv", 1, header), ("superstore_1.csv", 2, line),
                                   ("superstore_1.csv", 3, short), ("superstore_1.csv", 4, bad_date)],
                                  "file_name string, line_no long, line string")
    out = X.parse_retail(lines).orderBy("line_no").collect()
    assert out[0].reason is None
    assert out[0].customer_name == "Torhal, Kadel" and out[0].product_name == 'Bookcase, 12" x 18"'
    assert out[0].sales == decimal.Decimal("9.2362") and out[0].discount == decimal.Decimal("0.80")
    assert out[1].reason.startswith("expected 21")
    assert "Ship Date" in out[2].reason


def _python_retail(folder):
    """Brute-force parse of the retail export with Python's csv module."""
    rows = sql_rows(folder, "SELECT file_name, line_no, line FROM raw_lines WHERE "
                            "starts_with(file_name, 'superstore_') AND ends_with(file_name, '.csv') "
                            "AND line_no > 1")
    out = []
    for _, _, line in rows:
        fields = next(csv.reader([line]))
        if len(fields) == 21:
            out.append(fields)
    return out


def _is_int(s):
    return re.fullmatch(r"[+-]?[0-9]+", s) is not None


def _is_dec(s):
    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) is not None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_retail_jobs_match_brute_force(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = load_table(spark, folder, "raw_lines")
    fields = _python_retail(folder)

    want = {}
    for f in fields:
        if _is_int(f[18]):
            n, q = want.get(f[1], (0, 0))
            want[f[1]] = (n + 1, q + int(f[18]))
    got = {r.order_id: (r.n_lines, r.quantity) for r in E.run_order_quantities_job(lines, scratch).result.collect()}
    assert got == want

    names = {}
    for f in fields:
        names[f[5]] = min(names.get(f[5], f[6]), f[6])
    got = {r.customer_id: r.customer_name for r in E.run_distinct_customers_job(lines, scratch).result.collect()}
    assert got == names

    sales = {}
    for f in fields:
        if _is_dec(f[17]):
            sales[f[6]] = sales.get(f[6], decimal.Decimal(0)) + decimal.Decimal(f[17])
    got = {r.customer_name: r.sales for r in E.run_sales_by_customer_name_job(lines, scratch).result.collect()}
    assert got == sales


def test_report_is_one_ordered_tsv_file_in_a_new_run_folder(spark, sf001, scratch):
    lines = load_table(spark, sf001, "raw_lines")
    services = load_table(spark, sf001, "services")
    first = E.run_revenue_by_service_report(lines, services, root=scratch)
    second = E.run_revenue_by_service_report(lines, services, root=scratch)
    assert first.folder != second.folder
    files = glob.glob(os.path.join(first.folder, "report", "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        rows = [line.rstrip("\n").split("\t") for line in fh][1:]
    want = norm_rows(sql_rows(sf001, E.REVENUE_BY_SERVICE_REPORT_SQL))
    assert [(n, decimal.Decimal(v)) for n, v in rows] == want
    assert first.result.collect() == second.result.collect() and first.rejected.count() > 0


def test_header_only_export_gives_an_empty_report(spark, sf001, scratch):
    lines = spark.createDataFrame([("facturation_001.csv", 1, "ID_UTILISATEUR,ID_SERVICE")],
                                  "file_name string, line_no long, line string")
    assert E.run_load_billing_export(lines, root=scratch).result.count() == 0
    assert E.run_revenue_by_service_report(lines, load_table(spark, sf001, "services"), root=scratch).result.count() == 0


def test_numbers_with_more_digits_are_rounded(spark):
    from pyspark.sql import functions as F
    from carrel.functions.delimited import decimal_comma_amount, decimal_field
    row = spark.range(1).select(decimal_field(F.lit("0.12345"), 18, 4), decimal_comma_amount(F.lit("-"), F.lit("836"), 2)).first()
    assert tuple(row) == (decimal.Decimal("0.1235"), decimal.Decimal("-0.84"))


def test_reports_from_real_export_files_equal_the_table_path(spark, sf001, scratch):
    from carrel.sources.files import read_numbered_lines
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    rows = sql_rows(sf001, "SELECT file_name, line FROM raw_lines ORDER BY file_name, line_no")
    files = {}
    for name, line in rows:
        files.setdefault(name, []).append(line)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    lines = read_numbered_lines(spark, folder)
    services = load_table(spark, sf001, "services")
    from_files = E.run_revenue_by_service_report(lines, services, root=scratch)
    from_table = E.run_revenue_by_service_report(load_table(spark, sf001, "raw_lines"), services, root=scratch)
    assert from_files.result.collect() == from_table.result.collect()
    key = lambda r: (r.file_name, r.line_no)
    assert sorted(from_files.rejected.collect(), key=key) == sorted(from_table.rejected.collect(), key=key)


def test_pipe_jobs_set_aside_unreadable_lines(spark, scratch):
    # made-up customer and order lines, two of them unreadable
    rows = [("customers_001.tbl", 1, "1|Ann|x|"), ("customers_001.tbl", 2, "one|Bad|x|"),
            ("orders_001.tbl", 1, "10|1|O|12.50|2024-01-01|1-URGENT|c|0|first|"),
            ("orders_001.tbl", 2, "11|1|O|abc|2024-01-01|1-URGENT|c|0|second|"),
            ("readme_001.txt", 1, "1|Ann|x|")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    comments = E.run_customer_order_comments_job(lines, root=scratch)
    assert sorted(tuple(r) for r in comments.result.collect()) == [(1, "Ann", "first"), (1, "Ann", "second")]
    assert [(r.file_name, r.line_no) for r in comments.rejected.collect()] == [("customers_001.tbl", 2)]
    totals = E.run_customer_order_totals_job(lines, root=scratch)
    assert [(r.c_custkey, r.total) for r in totals.result.collect()] == [(1, decimal.Decimal("12.50"))]
    assert sorted((r.file_name, r.line_no) for r in totals.rejected.collect()) == \
        [("customers_001.tbl", 2), ("orders_001.tbl", 2)]
