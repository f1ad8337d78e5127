"""Column expressions built from Spark's own functions."""
from vitrine.functions.numbers import (
    fill_zero,
    lenient_int,
    number_or_zero,
    strip_to_double,
    to_numeric_tolerant,
    tolerant_bigint,
    tolerant_bool,
    tolerant_int,
)
from vitrine.functions.temporal import (
    epoch_ms_integer,
    epoch_ms_to_ts,
    event_time,
    iso_timestamp,
    leading_date,
    multi_format_timestamp,
    strict_date,
    utc_date,
    utc_midnight,
)
from vitrine.functions.text import blank_to_null, clean_number_text, normalize_text, pack_id, postal_digits, unpack_id

__all__ = [
    "blank_to_null",
    "clean_number_text",
    "epoch_ms_integer",
    "epoch_ms_to_ts",
    "event_time",
    "fill_zero",
    "iso_timestamp",
    "leading_date",
    "lenient_int",
    "multi_format_timestamp",
    "normalize_text",
    "number_or_zero",
    "pack_id",
    "postal_digits",
    "strict_date",
    "strip_to_double",
    "to_numeric_tolerant",
    "tolerant_bigint",
    "tolerant_bool",
    "tolerant_int",
    "unpack_id",
    "utc_date",
    "utc_midnight",
]
