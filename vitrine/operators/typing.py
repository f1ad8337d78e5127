"""Table jobs that type the string columns of raw exports.

Each job rewrites only the columns it names that exist, and passes every other column through,
so exports with more or fewer columns keep working.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import AMOUNT_COLUMNS, ANONYMOUS_ID, COLLECTOR_TS, COUNT_COLUMNS, LISTING_ID, LOCATION_COLUMNS, USER_ID
from vitrine.functions import (
    blank_to_null,
    epoch_ms_to_ts,
    event_time,
    iso_timestamp,
    leading_date,
    lenient_int,
    multi_format_timestamp,
    normalize_text,
    postal_digits,
    strip_to_double,
)


def _present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    return [c for c in columns if c in df.columns]


def type_amounts(df: DataFrame, columns: Iterable[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Price, area and height text to double by keeping digits and dots (see ``strip_to_double``)."""
    return df.withColumns({c: strip_to_double(c) for c in _present(df, columns)})


def type_counts(df: DataFrame, columns: Iterable[str] = COUNT_COLUMNS) -> DataFrame:
    """Room, parking and floor counts to int, truncating fractions (see ``lenient_int``)."""
    return df.withColumns({c: lenient_int(c) for c in _present(df, columns)})


def type_times(df: DataFrame) -> DataFrame:
    """Snapshot ``dt`` to date; ``created_at`` and ``updated_at`` to timestamps (ISO text, UTC default)."""
    changes = {}
    if "dt" in df.columns:
        changes["dt"] = leading_date("dt")
    for c in _present(df, ["created_at", "updated_at"]):
        changes[c] = iso_timestamp(c)
    return df.withColumns(changes)


def clean_listings(df: DataFrame) -> DataFrame:
    """All listing typing steps: amounts, counts and times."""
    return type_times(type_counts(type_amounts(df)))


def parse_timestamp_columns(df: DataFrame, columns: Iterable[str], extended: bool = False) -> DataFrame:
    """Parse each listed column that exists with ``multi_format_timestamp``; absent ones are skipped."""
    return df.withColumns({c: multi_format_timestamp(c, extended) for c in _present(df, columns)})


def normalize_places(df: DataFrame, columns: Iterable[str] = LOCATION_COLUMNS) -> DataFrame:
    """Lower-case place text and collapse whitespace (see ``normalize_text``)."""
    return df.withColumns({c: normalize_text(c) for c in _present(df, columns)})


def add_postal_code(df: DataFrame, source: str = "zip_code", target: str = "cep") -> DataFrame:
    """Add ``cep``: the digits of the typed zip code, or NULL on every row if the column is absent."""
    value = postal_digits(source) if source in df.columns else F.lit(None).cast("string")
    return df.withColumn(target, value)


def clean_event_ids(df: DataFrame, columns: Iterable[str] = (USER_ID, ANONYMOUS_ID, LISTING_ID)) -> DataFrame:
    """Trim user, visitor and listing ids and turn blank ones into NULL; session ids are untouched."""
    return df.withColumns({c: blank_to_null(c) for c in _present(df, columns)})


def add_event_ts(df: DataFrame, fallback_day: str | None = None, source: str = COLLECTOR_TS) -> DataFrame:
    """Add ``event_ts`` from collector epoch milliseconds, optionally falling back to a day column."""
    if source not in df.columns:
        ts = F.lit(None).cast("timestamp")
        if fallback_day is not None:
            ts = event_time(F.lit(None).cast("string"), fallback_day)
        return df.withColumn("event_ts", ts)
    ts = epoch_ms_to_ts(source) if fallback_day is None else event_time(source, fallback_day)
    return df.withColumn("event_ts", ts)
