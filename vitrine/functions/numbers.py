"""Number parsing expressions for dirty export text.

All parsers use ``try_cast`` and explicit patterns, so results do not depend on the session's
strict-cast (ANSI) setting: invalid text is NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions._col import as_col
from vitrine.functions.text import clean_number_text

INT_MIN = -2147483648
INT_MAX = 2147483647


def strip_to_double(c: str | Column) -> Column:
    """Keep only ASCII digits and dots, then read the rest as a double.

    NULL when nothing valid remains (empty, ``'.'``, two or more dots). Separators and signs are
    simply removed, which mangles some values on purpose: ``'R$ 350.000,00'`` is 350.0,
    ``'75,5'`` is 755.0, ``'80 m2'`` is 802.0 and ``'-5'`` is 5.0.
    """
    kept = F.regexp_replace(as_col(c), "[^0-9.]", "")
    valid = kept.rlike(r"^[0-9]*\.?[0-9]*\z") & kept.rlike("[0-9]")
    return F.when(valid, kept.try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Integer part of trimmed text made of an optional sign, digits and an optional fraction.

    Truncates toward zero (``'2.7'`` is 2, ``'-2.7'`` is -2, ``'.5'`` and ``'.'`` are 0, ``'5.'``
    is 5). Anything else, or a value outside the 32-bit range, is NULL.
    """
    s = F.trim(as_col(c))
    pattern = r"^([+-]?)([0-9]*)(\.[0-9]*)?\z"
    valid = s.rlike(pattern) & s.rlike(r"[0-9.]")
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.regexp_extract(s, pattern, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(valid, whole.try_cast("int"))


def tolerant_int(c: str | Column) -> Column:
    """Clean number text, then round half away from zero to a saturating 32-bit int.

    The cleaned text must match ``^[+-]?\\d*\\.?\\d+$``; ``' 1 2,5 '`` is 13, ``'-2.5'`` is -3,
    ``'3000000000'`` is 2147483647, and ``'5.'`` or ``'1e3'`` are NULL.
    """
    cleaned = clean_number_text(c)
    rounded = F.round(cleaned.try_cast("double"))
    return (
        F.when(~cleaned.rlike(r"^[+-]?\d*\.?\d+\z"), F.lit(None).cast("int"))
        .when(rounded > INT_MAX, F.lit(INT_MAX))
        .when(rounded < INT_MIN, F.lit(INT_MIN))
        .otherwise(rounded.try_cast("int"))
    )


def tolerant_bigint(c: str | Column) -> Column:
    """Clean number text, then read a signed whole number that fits in 64 bits, else NULL."""
    cleaned = clean_number_text(c)
    return F.when(cleaned.rlike(r"^[+-]?\d+\z"), cleaned.try_cast("bigint"))


def to_numeric_tolerant(c: str | Column, target_type: str = "int") -> Column:
    """Tolerant integer parse to ``'int'`` or ``'bigint'``; any other target is an error."""
    if target_type == "int":
        return tolerant_int(c)
    if target_type == "bigint":
        return tolerant_bigint(c)
    raise ValueError(f"unsupported target type {target_type!r}: use 'int' or 'bigint'")


def tolerant_bool(c: str | Column) -> Column:
    """``'true'``/``'1'`` is true and ``'false'``/``'0'`` false after trim and lower-case; else NULL."""
    s = F.lower(F.trim(as_col(c).cast("string")))
    return F.when(s.isin("true", "1"), F.lit(True)).when(s.isin("false", "0"), F.lit(False))


def number_or_zero(c: str | Column) -> Column:
    """Read a plain decimal number (spaces, sign, fraction and exponent allowed); otherwise 0.0.

    Text that is not such a number, ``'NaN'``, empty and NULL all give 0.0.
    """
    s = F.regexp_replace(as_col(c).cast("string"), r"^\s+|\s+$", "")
    valid = s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    return F.coalesce(F.when(valid, s.try_cast("double")), F.lit(0.0))


def fill_zero(c: str | Column) -> Column:
    """A numeric column as double with NULL and NaN replaced by 0.0."""
    d = as_col(c).cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))
