"""Comparison of a Spark result with the same result stated in SQL and run by
DuckDB over the Parquet tables of a data folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("billing", "asset_costs", "services", "zones", "calendar", "user_versions",
          "store_orders", "raw_lines", "text_lines", "departures", "taxi_trips", "incidents", "interventions",
          "monitoring", "resources", "agents")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(r) for r in duck(folder).execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    """The Spark DataFrame and the SQL give the same rows (as a multiset, or in
    order when ``ordered``)."""
    got = norm_rows(spark_rows(df))
    want = norm_rows(sql_rows(folder, sql))
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
