import decimal
import glob
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from carrel.operators.relational import filter_field_count, format_report, project_fields
from carrel.sources import files
from carrel.sources.sinks import new_run_folder, read_tsv, write_run, write_tsv
from carrel.sources.tables import load_table


def test_read_lines_and_numbered_lines(scratch, spark):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a_1.txt"), "w", encoding="utf-8") as fh:
        fh.write("first line\n\n  indented\r\nlast")
    with open(os.path.join(folder, "b_1.log"), "w", encoding="utf-8") as fh:
        fh.write("other\n")
    lines = files.read_lines(spark, folder, glob="*.txt")
    assert sorted(r.value for r in lines.collect()) == ["", "  indented", "first line", "last"]
    assert {r.file_name for r in lines.collect()} == {"a_1.txt"}
    numbered = files.read_numbered_lines(spark, folder, glob="a_*.txt").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in numbered] == [(1, "first line"), (2, ""), (3, "  indented"), (4, "last")]


def test_read_by_filename_routes_and_ignores_other_files(scratch, spark):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    for name, body in (("customers_000.tbl", "1|Ann|\n2|Bob|\n"), ("orders_000.tbl", "10|1|x|\n"),
                       ("readme_000.txt", "not data\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    routed = files.read_by_filename(spark, folder, {"customers": "customers_*.tbl", "orders": "orders_*.tbl"})
    assert sorted(r.value for r in routed["customers"].collect()) == ["1|Ann|", "2|Bob|"]
    assert [r.value for r in routed["orders"].collect()] == ["10|1|x|"]


def test_tbl_reader_keeps_first_line_and_drops_trailing_field(scratch, spark):
    path = os.path.join(scratch, "customers_1.tbl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('1|Customer "One"|12.50|\n2|Two|-3.00|\n')
    schema = StructType([StructField("c_custkey", LongType()), StructField("c_name", StringType()),
                         StructField("c_acctbal", DecimalType(18, 2))])
    rows = files.read_tbl(spark, path, schema).orderBy("c_custkey").collect()
    assert [tuple(r) for r in rows] == [(1, 'Customer "One"', decimal.Decimal("12.50")),
                                        (2, "Two", decimal.Decimal("-3.00"))]


def test_csv_reader_is_quote_aware(scratch, spark):
    path = os.path.join(scratch, "superstore_1.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,name,sales\n1,"Bookcase, 12"" x 18""",9.50\n2,Chair,1.25\n')
    df = files.read_csv(spark, path, "id long, name string, sales decimal(18,4)")
    assert [r.name for r in df.orderBy("id").collect()] == ['Bookcase, 12" x 18"', "Chair"]


def test_tsv_round_trip_in_new_run_folders(spark, sf001, scratch):
    df = load_table(spark, sf001, "services").select("id_service", "nom_service", "statut_service")
    first = write_run(df, scratch, "services_dump")
    second = write_run(df, scratch, "services_dump")
    assert first != second and os.path.dirname(first) == os.path.dirname(second)
    back, _ = read_tsv(spark, os.path.join(first, "result"), df.schema)
    key = lambda r: (r[0], r[1] or "", r[2])
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, df.collect()), key=key)
    ordered = df.orderBy(F.col("id_service").desc(), "nom_service")
    path = write_tsv(ordered, os.path.join(new_run_folder(scratch, "ordered"), "report"), single_file=True)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        ids = [int(line.split("\t")[0]) for line in list(fh)[1:]]
    assert ids == sorted(ids, reverse=True)


def test_field_helpers(spark):
    df = spark.createDataFrame([("a,b,,",), ("x",)], "line string")
    assert [tuple(r) for r in project_fields(df, "line", ",", {"f0": 0, "f1": 1, "f3": 3}).collect()] == \
        [("a", "b", ""), ("x", None, None)]
    assert [r.line for r in filter_field_count(df, "line", ",", 4, 4).collect()] == ["a,b,,"]
    shown = df.select(format_report([F.lit("k"), F.lit(3)], "-").alias("s")).first().s
    assert shown == "k-3"


def test_read_decimal_comma_files(scratch, spark):
    from carrel.sources.exports import ASSET_EXPORT, read_decimal_comma
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    # made-up asset export: one regular row, one row with a whole amount, one blank line
    with open(os.path.join(folder, "actifs_001.csv"), "w", encoding="utf-8") as fh:
        fh.write("ID_SERVICE,ID_LOCALISATION,ID_RESSOURCE,ID_DATE,COUT_TOTAL\n"
                 "1,2,3,4,10,50,1,00,2,00,3,00,4,00,20,00\n"
                 "1,2,3,4,10,1,00,2,00,3,00,4,00,20,00\n\n")
    with open(os.path.join(folder, "readme_001.txt"), "w", encoding="utf-8") as fh:
        fh.write("1,2,3,4,10,50,1,00,2,00,3,00,4,00,20,00\n")
    good, bad = read_decimal_comma(spark, os.path.join(folder, "actifs_*.csv"), ASSET_EXPORT)
    rows = good.collect()
    assert len(rows) == 1 and str(rows[0].cout_total) == "10.50" and rows[0].line_no == 2
    assert sorted(r.line_no for r in bad.collect()) == [3, 4]


def test_parse_measure_splits_rows(spark):
    from carrel.operators.relational import parse_measure
    df = spark.createDataFrame([("a", "1.50"), ("b", "n/a"), ("c", "-2"), ("d", None)], "k string, v string")
    good, bad = parse_measure(df, "v", "decimal(18,2)")
    assert sorted((r.k, str(r.v)) for r in good.collect()) == [("a", "1.50"), ("c", "-2.00")]
    assert sorted(r.k for r in bad.collect()) == ["b", "d"]
    assert good.count() + bad.count() == df.count()


def test_line_numbers_survive_split_files(scratch, spark):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    with open(os.path.join(folder, "x_1.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"line {i:05d}\n" for i in range(1, 2001)))
    with open(os.path.join(folder, "y_1.txt"), "w", encoding="utf-8") as fh:
        fh.write("only\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = files.read_numbered_lines(spark, folder)
        assert lines.rdd.getNumPartitions() >= 1
        got = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    x = sorted((n, line) for f, n, line in got if f == "x_1.txt")
    assert x == [(i, f"line {i:05d}") for i in range(1, 2001)]
    assert [(n, line) for f, n, line in got if f == "y_1.txt"] == [(1, "only")]
