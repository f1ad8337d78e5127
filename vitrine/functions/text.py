"""Text cleaning expressions for ids, place names, postal codes and number text.

Every function returns a built-in Spark ``Column``; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions._col import as_col


def blank_to_null(c: str | Column) -> Column:
    """Trim space characters at both ends; a value that becomes empty is NULL.

    Only the space character is trimmed: tabs and other whitespace stay, and case is kept.
    """
    trimmed = F.trim(as_col(c))
    return F.when(trimmed != "", trimmed)


def normalize_text(c: str | Column) -> Column:
    """Lower-case, trim spaces at both ends, then collapse every whitespace run to one space.

    Lower-casing is Unicode-aware. Trimming removes spaces only, so a leading tab survives
    as one leading space (``'\\tSerra'`` becomes ``' serra'``). NULL stays NULL.
    """
    return F.regexp_replace(F.trim(F.lower(as_col(c))), r"\s+", " ")


def postal_digits(c: str | Column) -> Column:
    """Keep only the ASCII digits of a typed postal code, with no padding or length check."""
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def clean_number_text(c: str | Column) -> Column:
    """Remove every whitespace character and turn commas into dots; empty becomes NULL."""
    no_space = F.regexp_replace(as_col(c).cast("string"), r"\s", "")
    return F.when(no_space != "", F.regexp_replace(no_space, ",", "."))


def pack_id(c: str | Column) -> Column:
    """An id's text as binary. Ids written in upper-case hexadecimal digits take half their length; others
    take one byte more. Different texts never share a packed form, and :func:`unpack_id` restores them."""
    text = as_col(c)
    digits = F.unhex(text)
    return F.when(F.hex(digits) == text, F.concat(F.lit(b"\x01"), digits)).otherwise(F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpack_id(c: str | Column) -> Column:
    """The text that :func:`pack_id` packed."""
    packed = as_col(c)
    rest = F.substr(packed, F.lit(2))
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.hex(rest)).otherwise(rest.cast("string"))
