"""Run one query from the command line.

    python -m carrel carrel.plans.warehouse.query_revenue_by_service /data/warehouse --show 20
    python -m carrel carrel.plans.retail.query_top_k_customers_by_profit /data/retail \\
        --param k=25 --out /reports/top_customers --format tsv

The first argument is the dotted path of a ``query_*`` function taking
``(spark, folder, **params)``; ``--param name=value`` passes integer, boolean
or text parameters.  Output goes to a new folder (tab-separated text or
Parquet) or is shown on the console.
"""

from __future__ import annotations

import argparse
import importlib

from carrel.session import build_session
from carrel.sources.sinks import write_table, write_tsv


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="carrel", description="Run one carrel query.")
    parser.add_argument("query", help="dotted path of the query function")
    parser.add_argument("folder", help="data folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], help="name=value parameter")
    parser.add_argument("--out", help="output folder (must not exist)")
    parser.add_argument("--format", choices=("tsv", "parquet"), default="tsv")
    parser.add_argument("--single-file", action="store_true", help="write one file in row order")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(module_name), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, app_name=f"carrel {func_name}")
    df = query(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        if args.format == "tsv":
            write_tsv(df, args.out, single_file=args.single_file)
        else:
            write_table(df.coalesce(1) if args.single_file else df, args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
