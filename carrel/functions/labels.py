"""Dimension labels: cleaning and reduction to one label per key.

Dimension tables of the warehouse carry padded, empty and null labels, and some
keys appear twice with different labels.  A report must never fan a fact row
out over two dimension rows, so every dimension is first reduced to one row per
key, keeping the greatest cleaned label in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rtrim_label(col: str | Column) -> Column:
    """The label without trailing spaces."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def trim_label(col: str | Column) -> Column:
    """The label without leading or trailing spaces."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def present(col: str | Column) -> Column:
    """True when the (already cleaned) label is neither null nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")


def one_label_per_key(dim: DataFrame, key: str, label: str, clean=rtrim_label,
                      alias: str | None = None) -> DataFrame:
    """``(key, label)`` with one row per non-null key: the greatest non-empty
    cleaned label.  Keys whose labels are all null or empty disappear."""
    out = alias or label
    return (dim.select(F.col(key), clean(label).alias(out))
               .where(F.col(key).isNotNull() & present(out))
               .groupBy(key)
               .agg(F.max(out).alias(out)))


def service_labels(services: DataFrame) -> DataFrame:
    """``(id_service, nom_service)``: one right-trimmed label per service id."""
    return one_label_per_key(services, "id_service", "nom_service")


def zone_labels(zones: DataFrame) -> DataFrame:
    """``(id_localisation, nom_az)``: one right-trimmed availability-zone label per zone id."""
    return one_label_per_key(zones, "id_localisation", "nom_az")


def month_labels(calendar: DataFrame) -> DataFrame:
    """``(id_date, mois)``: the right-trimmed month name of each calendar day."""
    return one_label_per_key(calendar, "id_date", "mois")


def current_rows(dim: DataFrame, flag: str = "est_actif", value: str = "Y") -> DataFrame:
    """Rows of a slowly changing dimension whose flag is exactly ``value``
    (case matters: 'y' is not 'Y')."""
    return dim.where(F.col(flag) == value)


def current_countries(user_versions: DataFrame) -> DataFrame:
    """``(id_utilisateur, pays_utilisateur)`` of accounts with a current version.

    A version is current when ``est_actif`` is exactly ``'Y'``.  The country is
    trimmed of outer spaces with its case kept; several current countries give
    the greatest."""
    current = current_rows(user_versions)
    return one_label_per_key(current, "id_utilisateur", "pays_utilisateur", clean=trim_label)
