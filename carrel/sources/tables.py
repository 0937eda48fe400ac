"""Loading the named Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Loading is lazy: the
returned DataFrame is a scan that Catalyst prunes to the columns a query uses
and into which it pushes the query's filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrel.session import join_path

#: Tables of the cloud-billing star schema.
WAREHOUSE_TABLES = ("billing", "asset_costs", "services", "zones", "calendar", "user_versions")
#: Retail, raw-export, text and mobility tables.
OTHER_TABLES = ("store_orders", "raw_lines", "text_lines", "departures", "taxi_trips")


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: load_table(spark, folder, name) for name in names}
