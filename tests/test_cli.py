import glob
import os

from carrel.__main__ import main


def test_command_line_writes_one_ordered_file(spark, sf001, scratch):
    out = os.path.join(scratch, "top_customers")
    main(["carrel.plans.retail.query_top_k_customers_by_profit", sf001, "--param", "k=3",
          "--out", out, "--single-file"])
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        rows = [line.rstrip("\n").split("\t") for line in fh]
    assert rows[0] == ["customer_id", "customer_name", "profit"] and len(rows) == 4
    profits = [float(r[2]) for r in rows[1:]]
    assert profits == sorted(profits, reverse=True)
