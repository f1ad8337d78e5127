"""Row filters over raw listing versions and events.

Each is a plain predicate, so Catalyst pushes it into the Parquet scan when the input is a table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import LOCATION_COLUMNS
from vitrine.functions import strict_date

EXCLUDED_STATUSES = ("DRAFT", "BLOCKED")
ACTIVE = "ACTIVE"


def exclude_status(df: DataFrame, column: str = "status", excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Drop rows whose status is NULL or exactly one of ``excluded`` (case and spaces count)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*excluded))


def keep_active(df: DataFrame, column: str = "status") -> DataFrame:
    """Keep rows whose status is exactly ``'ACTIVE'``: case-sensitive and untrimmed."""
    return df.where(F.col(column) == ACTIVE)


def require_columns(df: DataFrame, columns=LOCATION_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``; empty or blank strings stay."""
    return df.dropna(subset=list(columns))


def date_range(
    df: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    column: str = "dt",
) -> DataFrame:
    """Keep rows whose ``yyyy-MM-dd`` text or date column lies in ``[start, end]``.

    Rows whose value is not a date are excluded. For ``yyyy-MM-dd`` text the date order is the
    text order, so plain string bounds come first: Spark pushes them into the Parquet scan (and
    prunes partitions of a day-partitioned table); the exact date check then runs on what is left.
    """
    value: Column = F.col(column)
    if dict(df.dtypes).get(column) == "string":
        bounds = (value >= F.lit(str(start))) & (value <= F.lit(str(end)))
        return df.where(bounds & strict_date(value).isNotNull())
    return df.where(value.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def key_lookup(df: DataFrame, value, column: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly.

    ``value`` is a literal, or a one-column DataFrame of wanted keys (joined as a semi join, so a
    key table of any size works and no value goes through the driver).
    """
    if isinstance(value, DataFrame):
        wanted = value.select(F.col(value.columns[0]).alias(column)).distinct()
        return df.join(wanted, column, "left_semi")
    return df.where(F.col(column) == F.lit(value))


def most_frequent_key(df: DataFrame, column: str) -> DataFrame:
    """One-row table with the value of ``column`` that occurs on most rows (ties: smallest)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(F.desc("count"), F.asc(column)).limit(1).select(column)
