"""Date and time expressions that read export text as instants, independent of the session zone.

Parsed date-times carry an explicit zone before they are cast, so the resulting instant is the
same whatever ``spark.sql.session.timeZone`` is; text without a zone is read as UTC. Casts use
``try_cast``, so invalid text gives NULL under strict (ANSI) casting as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions._col import as_col

# Epoch milliseconds of the first and last instants a Spark timestamp can hold
# (0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z).
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

_PLAIN_DECIMAL = r"^([+-]?)([0-9]*)(\.[0-9]*)?\z"
_ISO_DATE_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z| UTC|[+-]\d{2}:\d{2})?\z"
)
_ISO_FLEXIBLE = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2})?)(\.\d+)?(Z| UTC|[+-]\d{2}:\d{2})?)?\z"
)


def epoch_ms_integer(c: str | Column) -> Column:
    """Integer part (truncated) of trimmed plain-decimal text, as a bigint; else NULL.

    Scientific notation, ``'NaN'``, empty text and NULL give NULL.
    """
    s = F.trim(as_col(c))
    valid = s.rlike(_PLAIN_DECIMAL) & s.rlike("[0-9]")
    sign = F.regexp_extract(s, _PLAIN_DECIMAL, 1)
    digits = F.regexp_extract(s, _PLAIN_DECIMAL, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(valid, whole.try_cast("bigint"))


def epoch_ms_to_ts(c: str | Column) -> Column:
    """Instant of epoch-millisecond text, exact to the millisecond; NULL when unreadable or out of range."""
    ms = epoch_ms_integer(c)
    in_range = ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    return F.when(in_range, F.timestamp_millis(ms))


def strict_date(c: str | Column) -> Column:
    """Date of text that is exactly ``yyyy-MM-dd``; impossible dates are NULL."""
    s = as_col(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), s.try_cast("date"))


def leading_date(c: str | Column) -> Column:
    """Date of a leading ``yyyy-MM-dd`` followed by nothing, or by a space or ``T`` and anything."""
    s = as_col(c)
    pattern = r"(?s)^(\d{4}-\d{2}-\d{2})([ T].*)?\z"
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1).try_cast("date"))


def utc_midnight(d: str | Column) -> Column:
    """The instant of midnight UTC that starts a date."""
    days = F.unix_date(as_col(d)).cast("bigint")
    return F.timestamp_seconds(days * F.lit(86400))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86400000000)).cast("int"))


def _with_zone(date: Column, time: Column, fraction: Column, zone: Column) -> Column:
    offset = F.when((zone == "") | (zone == "Z") | (zone == " UTC"), F.lit("Z")).otherwise(zone)
    return F.concat(date, F.lit("T"), time, fraction, offset).try_cast("timestamp")


def iso_timestamp(c: str | Column) -> Column:
    """Instant of an ISO date-time: ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss``, an optional
    fraction and an optional zone (``Z``, an offset like ``-03:00``, or ``' UTC'``).

    No zone means UTC. Anything else, such as ``dd/MM/yyyy`` or bare epoch digits, gives NULL.
    """
    s = as_col(c)
    parts = [F.regexp_extract(s, _ISO_DATE_TIME, i) for i in (1, 2, 3, 4)]
    return F.when(s.rlike(_ISO_DATE_TIME), _with_zone(*parts))


_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}:\d{2}(?::\d{2})?))?\z"


def multi_format_timestamp(c: str | Column, extended: bool = False) -> Column:
    """Instant of text that starts with ``yyyy-MM-dd``: an ISO date (midnight UTC) or date-time.

    Date-times take a space or ``T``, ``HH:mm`` with optional seconds and fraction, and an
    optional zone as in :func:`iso_timestamp`. Day-first dates, epoch digits and impossible dates
    are NULL, unless ``extended`` is set: then ``dd/MM/yyyy`` with an optional ``HH:mm[:ss]`` is read
    as UTC, and bare 10- or 13-digit numbers as epoch seconds or milliseconds.
    """
    s = as_col(c)
    date, time, fraction, zone = (F.regexp_extract(s, _ISO_FLEXIBLE, i) for i in (1, 2, 3, 4))
    time = F.when(time == "", F.lit("00:00:00")).when(F.length(time) == 5, F.concat(time, F.lit(":00"))).otherwise(time)
    iso = F.when(s.rlike(_ISO_FLEXIBLE), _with_zone(date, time, fraction, zone))
    if not extended:
        return iso
    day, month, year, hm = (F.regexp_extract(s, _DAY_FIRST, i) for i in (1, 2, 3, 4))
    day_first_date = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"))
    hm = F.when(hm == "", F.lit("00:00:00")).when(F.length(hm) == 5, F.concat(hm, F.lit(":00"))).otherwise(hm)
    day_first = F.when(s.rlike(_DAY_FIRST), _with_zone(day_first_date, hm, F.lit(""), F.lit("")))
    seconds = F.when(s.rlike(r"^\d{10}\z"), F.timestamp_seconds(s.try_cast("bigint")))
    millis = F.when(s.rlike(r"^\d{13}\z"), F.timestamp_millis(s.try_cast("bigint")))
    return F.coalesce(iso, day_first, seconds, millis)


def event_time(epoch_ms: str | Column, fallback_day: str | Column) -> Column:
    """Collector time from epoch milliseconds, else midnight UTC of a ``yyyy-MM-dd`` day, else NULL."""
    return F.coalesce(epoch_ms_to_ts(epoch_ms), utc_midnight(strict_date(fallback_day)))
