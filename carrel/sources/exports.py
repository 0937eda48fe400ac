"""Parsing of the raw exported files into typed rows and rejected lines.

The input is a lines DataFrame ``(file_name, line_no, line)``: the ``raw_lines``
table, or ``carrel.sources.files.read_numbered_lines`` over real files.  Lines
are routed to an export by file-name pattern; files of other exports are never
parsed.

Each parser returns one DataFrame holding every data line with its typed
columns and a ``reason``: null for accepted lines, a short text for rejected
ones.  Accepted and rejected lines therefore always add up to the data lines,
and a job can write both in a single pass over the input (see
``carrel.plans.exports``).

Decimal-comma exports
    The billing (``facturation_*.csv``) and asset-cost (``actifs_*.csv``)
    exports write money with an unquoted decimal comma, so ``1870,41`` is two
    fields and ``,79`` is 0.79.  A line can only be paired safely when its
    width is the number of ids plus two fields per amount; other widths (an
    amount written without a fraction, a truncated line) are rejected.

Quoted CSV
    The retail export (``superstore_*.csv``) quotes text containing commas and
    doubles quotes inside quotes.  Fields are counted on the line with its
    quoted fields removed and read by Spark's CSV parser.

Pipe-delimited
    Customer and order files (``customers_*.tbl``, ``orders_*.tbl``) have no
    header and end every line with a pipe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.delimited import (csv_field_count, csv_field_values, csv_record,
                                        csv_well_formed, date_field, decimal_comma_amount,
                                        decimal_field, integer_field, split_fields)
from carrel.sources.files import glob_match


@dataclass(frozen=True)
class DecimalCommaExport:
    """Layout of a decimal-comma export: integer ids, then amounts as
    ``(name, scale)`` each written as an integer part and a fraction."""
    pattern: str
    ids: tuple[str, ...]
    amounts: tuple[tuple[str, int], ...]

    @property
    def width(self) -> int:
        return len(self.ids) + 2 * len(self.amounts)


BILLING_EXPORT = DecimalCommaExport(
    pattern="facturation_*.csv",
    ids=("id_utilisateur", "id_service", "id_localisation", "id_date", "id_mode_facturation"),
    amounts=(("total_brut", 2), ("total_taxe", 2), ("remise", 2), ("total_net", 2),
             ("quantite_consommee", 3), ("prix_unitaire", 4)))

ASSET_EXPORT = DecimalCommaExport(
    pattern="actifs_*.csv",
    ids=("id_service", "id_localisation", "id_ressource", "id_date"),
    amounts=(("cout_total", 2), ("cout_electricite", 2), ("cout_maintenance", 2),
             ("cout_materiel", 2), ("cout_personnel", 2), ("cout_theorique_max", 2)))

RETAIL_EXPORT_PATTERN = "superstore_*.csv"
CUSTOMERS_PATTERN = "customers_*.tbl"
ORDERS_PATTERN = "orders_*.tbl"

#: Column names of the 21 retail export fields, in file order.
RETAIL_FIELDS = ("row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                 "customer_name", "segment", "country", "city", "state", "postal_code", "region",
                 "product_id", "category", "sub_category", "product_name", "sales", "quantity",
                 "discount", "profit")


def export_lines(lines: DataFrame, pattern: str, skip_header: bool) -> DataFrame:
    """Lines of the files matching ``pattern``, without each file's line 1 when
    ``skip_header``."""
    out = lines.where(glob_match("file_name", pattern))
    if skip_header:
        out = out.where(F.col("line_no") > 1)
    return out


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failed check, or null when all pass."""
    expr = None
    for ok, message in checks:
        bad = F.coalesce(~ok, F.lit(True))
        expr = F.when(bad, F.lit(message)) if expr is None else expr.when(bad, F.lit(message))
    return expr


def parse_decimal_comma(lines: DataFrame, spec: DecimalCommaExport) -> DataFrame:
    """Typed rows of a decimal-comma export with a ``reason`` for rejects.

    Columns: file_name, line_no, the ids (bigint), the amounts
    (decimal(18, scale)), line and reason.  Values are computed once in one
    projection and the reason is derived from them in the next."""
    data = export_lines(lines, spec.pattern, skip_header=True)
    fields = split_fields("line", ",")
    parsed = data.select("file_name", "line_no", "line", fields.alias("_f"))
    f = F.col("_f")
    ids = [integer_field(F.get(f, i)).alias(name) for i, name in enumerate(spec.ids)]
    amounts = []
    for j, (name, scale) in enumerate(spec.amounts):
        pos = len(spec.ids) + 2 * j
        amounts.append(decimal_comma_amount(F.get(f, pos), F.get(f, pos + 1), scale).alias(name))
    typed = parsed.select("file_name", "line_no", "line", F.size(f).alias("_width"), *ids, *amounts)
    ids_ok = _all_present(spec.ids)
    amounts_ok = _all_present([name for name, _ in spec.amounts])
    reason = first_failure([
        (F.trim("line") != "", "blank line"),
        (F.col("_width") == spec.width, f"expected {spec.width} comma-separated fields"),
        (ids_ok, "id is not an integer"),
        (amounts_ok, "amount is not a decimal-comma number"),
    ])
    return typed.select("file_name", "line_no", *spec.ids, *[n for n, _ in spec.amounts],
                        "line", reason.alias("reason"))


def _all_present(names) -> Column:
    cond = None
    for n in names:
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def read_decimal_comma(spark, paths, spec: DecimalCommaExport) -> tuple[DataFrame, DataFrame]:
    """Read decimal-comma export files: ``(accepted typed rows, rejected lines)``.

    Both outputs derive from one parse; a job that needs both should write them
    in one pass (``carrel.plans.exports.stage_lines``)."""
    from carrel.sources.files import read_numbered_lines
    parsed = parse_decimal_comma(read_numbered_lines(spark, paths), spec)
    accepted = parsed.where(F.col("reason").isNull()).drop("line", "reason")
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


def retail_fields(lines: DataFrame) -> DataFrame:
    """The retail export split into its 21 text fields (unquoted, kept exactly
    as written), with ``n_fields`` and ``well_formed``."""
    data = export_lines(lines, RETAIL_EXPORT_PATTERN, skip_header=True)
    parsed = data.select("file_name", "line_no", "line",
                         csv_field_count("line").alias("n_fields"),
                         csv_well_formed("line").alias("well_formed"),
                         csv_record("line", RETAIL_FIELDS).alias("_record"))
    return parsed.select("file_name", "line_no", "line", "n_fields", "well_formed",
                         *csv_field_values("_record", "n_fields", RETAIL_FIELDS))


def retail_shape_checks() -> list[tuple[Column, str]]:
    """Checks every retail line must pass: 21 fields and well-formed quoting."""
    return [(F.col("n_fields") == len(RETAIL_FIELDS), f"expected {len(RETAIL_FIELDS)} fields"),
            (F.col("well_formed"), "malformed quoting")]


def parse_retail(lines: DataFrame) -> DataFrame:
    """Typed retail order lines with a ``reason`` for rejects: 21 fields, integer
    row id and quantity, decimal sales, discount and profit, MM/DD/YYYY dates.
    Values are typed in one projection and checked in the next."""
    f = retail_fields(lines)
    typed = {
        "row_id": integer_field("row_id"),
        "order_date": date_field("order_date"),
        "ship_date": date_field("ship_date"),
        "sales": decimal_field("sales", 18, 4),
        "quantity": integer_field("quantity").try_cast("int"),
        "discount": decimal_field("discount", 4, 2),
        "profit": decimal_field("profit", 18, 4),
    }
    out_cols = ["row_id", "order_id", "order_date", "ship_date", "customer_id", "customer_name",
                "state", "product_id", "category", "product_name", "sales", "quantity", "discount",
                "profit"]
    values = f.select("file_name", "line_no", "line", "n_fields", "well_formed",
                      *[(typed[c] if c in typed else F.col(c)).alias(c) for c in out_cols])
    def present(c: str) -> Column:
        return F.col(c).isNotNull()

    checks = retail_shape_checks() + [
        (present("row_id"), "Row ID is not an integer"),
        (present("quantity"), "Quantity is not an integer"),
        (present("sales"), "Sales is not a decimal number"),
        (present("discount"), "Discount is not a decimal number"),
        (present("profit"), "Profit is not a decimal number"),
        (present("order_date"), "Order Date is not a MM/DD/YYYY date"),
        (present("ship_date"), "Ship Date is not a MM/DD/YYYY date"),
    ]
    return values.select("file_name", "line_no", *out_cols, "line", first_failure(checks).alias("reason"))


def parse_customers(lines: DataFrame) -> DataFrame:
    """``(c_custkey, c_name, line, reason)`` of the customer files."""
    data = export_lines(lines, CUSTOMERS_PATTERN, skip_header=False)
    f = split_fields("line", "|")
    key = integer_field(F.get(f, 0))
    return data.select("file_name", "line_no", key.alias("c_custkey"), F.get(f, 1).alias("c_name"),
                       "line", first_failure([(key.isNotNull(), "c_custkey is not an integer")]).alias("reason"))


def parse_orders(lines: DataFrame) -> DataFrame:
    """``(o_custkey, o_totalprice, o_comment, line, reason)`` of the order files;
    the reason covers the key only (the price is checked by jobs that sum it)."""
    data = export_lines(lines, ORDERS_PATTERN, skip_header=False)
    f = split_fields("line", "|")
    key = integer_field(F.get(f, 1))
    return data.select("file_name", "line_no", key.alias("o_custkey"),
                       decimal_field(F.get(f, 3), 18, 2).alias("o_totalprice"),
                       F.get(f, 8).alias("o_comment"),
                       "line", first_failure([(key.isNotNull(), "o_custkey is not an integer")]).alias("reason"))


def one_customer_per_key(customers: DataFrame) -> DataFrame:
    """Customer lines reduced to one row per key with the greatest name."""
    return customers.groupBy("c_custkey").agg(F.max("c_name").alias("c_name"))


#: Types of the fields of the customer and order files, in file order.
CUSTOMER_FIELDS = {"c_custkey": "bigint", "c_name": "string", "c_address": "string", "c_nationkey": "bigint", "c_phone": "string",
                   "c_acctbal": "decimal(18,2)", "c_mktsegment": "string", "c_comment": "string"}
ORDER_FIELDS = {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderstatus": "string", "o_totalprice": "decimal(18,2)", "o_orderdate": "date",
                "o_orderpriority": "string", "o_clerk": "string", "o_shippriority": "int", "o_comment": "string"}


def parse_pipe_file(lines: DataFrame, pattern: str, fields: dict[str, str]) -> DataFrame:
    """All fields of the pipe-delimited files matching ``pattern``, typed, with a ``reason`` for
    rejects: every field ends with a pipe, and every number and date must be readable."""
    readers = {"bigint": integer_field, "int": lambda f: integer_field(f).try_cast("int"), "string": lambda f: f,
               "decimal(18,2)": lambda f: decimal_field(f, 18, 2),
               "date": lambda f: date_field(f, "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")}
    split = export_lines(lines, pattern, skip_header=False).select("file_name", "line_no", "line", split_fields("line", "|").alias("_f"))
    typed = split.select("file_name", "line_no", "line", "_f", *[readers[t](F.get("_f", i)).alias(name) for i, (name, t) in enumerate(fields.items())])
    whole = (F.size("_f") == len(fields) + 1) & (F.get("_f", len(fields)) == "")
    checks = [(whole, f"expected {len(fields)} fields, each ended by a pipe")]
    checks += [(F.col(name).isNotNull(), f"{name} is not a valid {t}") for name, t in fields.items() if t != "string"]
    return typed.select("file_name", "line_no", *fields, "line", first_failure(checks).alias("reason"))
