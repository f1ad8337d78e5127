"""Hand-written edge cases for every parser, under strict (ANSI) casting on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine import functions as V


def evaluate(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def ts(*parts):
    return dt.datetime(*parts)


CASES = [
    (V.blank_to_null, [" a ", "  ", "\ta\t", None], ["a", None, "\ta\t", None]),
    (V.normalize_text, ["  Vila   VELHA ", "\tSerra", "SÃO  Paulo", "", None], ["vila velha", " serra", "são paulo", "", None]),
    (V.postal_digits, ["29.000-123", "29000 123", "n/a", "2900012", None], ["29000123", "29000123", "", "2900012", None]),
    (V.clean_number_text, [" 1 2,5 ", "  ", "R$ 350.000,00", None], ["12.5", None, "R$350.000.00", None]),
    (
        V.strip_to_double,
        ["R$ 1500.50", "R$ 350.000,00", "75,5", "80 m2", "80 m²", "-5", "1.250.000", "n/a", "350.000", ".", "", None],
        [1500.5, 350.0, 755.0, 802.0, 80.0, 5.0, None, None, 350.0, None, None, None],
    ),
    (
        V.lenient_int,
        ["2.0", "2.7", "-2.7", " 3 ", ".5", ".", "5.", "1e2", "x", "3000000000", "", "-", None],
        [2, 2, -2, 3, 0, 0, 5, None, None, None, None, None, None],
    ),
    (
        V.tolerant_int,
        [" 1 2,5 ", "-2.5", "1,234", ".5", "3000000000", "-3000000000", "5.", "1.234,56", "1e3", "x", None],
        [13, -3, 1, 1, 2147483647, -2147483648, None, None, None, None, None],
    ),
    (V.tolerant_bigint, ["+7", "1 000", "1.0", "NaN", "1.7e12", "99999999999999999999", None], [7, 1000, None, None, None, None, None]),
    (V.tolerant_bool, [" TRUE ", "1", "0", "False", "yes", "t", "", None], [True, True, False, False, None, None, None, None]),
    (V.number_or_zero, ["x", "NaN", None, "R$ 350", "80 m2", "350000.00", " 2.0 ", "1e3", "-4"], [0.0, 0.0, 0.0, 0.0, 0.0, 350000.0, 2.0, 1000.0, -4.0]),
    (
        V.epoch_ms_to_ts,
        ["1709287200123", " 1709287200123 ", "1709287200123.9", "x", "NaN", "1.704105e+12", "", None, "99999999999999999"],
        [ts(2024, 3, 1, 10, 0, 0, 123000), ts(2024, 3, 1, 10, 0, 0, 123000), ts(2024, 3, 1, 10, 0, 0, 123000), None, None, None, None, None, None],
    ),
    (V.leading_date, ["2024-03-01 junk", "2024-03-01", "2024-03-01T10:00", "2024-03-01junk", "01/03/2024", "2024-13-01", None],
     [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None]),
    (
        V.iso_timestamp,
        ["2024-03-01 10:00:00 UTC", "2024-03-01T10:00:00-03:00", "2024-01-05T12:00:00Z", "2024-03-01 10:00:00.123",
         "2024", "2024-13-01 00:00:00", "01/03/2024 10:00", "1709287200", "2024-03-01", None],
        [ts(2024, 3, 1, 10), ts(2024, 3, 1, 13), ts(2024, 1, 5, 12), ts(2024, 3, 1, 10, 0, 0, 123000), None, None, None, None, None, None],
    ),
    (
        V.multi_format_timestamp,
        ["2024-03-01", "2024-03-01 10:00:00 UTC", "2024-03-01T10:00:00-03:00", "05/01/2024 10:00", "1709287200", "2024-13-01"],
        [ts(2024, 3, 1), ts(2024, 3, 1, 10), ts(2024, 3, 1, 13), None, None, None],
    ),
]


@pytest.mark.parametrize("fn, values, expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_parsers(spark, ansi, fn, values, expected):
    assert evaluate(spark, fn, values) == expected


def test_event_time_falls_back_to_day(spark, ansi):
    df = spark.createDataFrame([("1709287200123", "2024-03-05"), ("NaN", "2024-03-05"), (None, "junk")], "c string, d string")
    got = [r[0] for r in df.select(V.event_time("c", "d")).collect()]
    assert got == [ts(2024, 3, 1, 10, 0, 0, 123000), ts(2024, 3, 5), None]


def test_numeric_target_types():
    V.to_numeric_tolerant(F.col("x"), "int")
    V.to_numeric_tolerant(F.col("x"), "bigint")
    with pytest.raises(ValueError):
        V.to_numeric_tolerant(F.col("x"), "double")


def test_results_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2024-01-05T12:00:00-03:00", "1709287200123")], "a string, b string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = df.select(F.unix_micros(V.iso_timestamp("a")), F.unix_micros(V.epoch_ms_to_ts("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == (1704466800000000, 1709287200123000)


def test_extended_formats_are_opt_in(spark, ansi):
    values = ["05/01/2024 10:30", "5/1/2024", "1709287200", "1709287200123", "2024-03-01", "31/02/2024"]
    assert evaluate(spark, V.multi_format_timestamp, values) == [None, None, None, None, ts(2024, 3, 1), None]
    extended = evaluate(spark, lambda c: V.multi_format_timestamp(c, extended=True), values)
    assert extended == [ts(2024, 1, 5, 10, 30), ts(2024, 1, 5), ts(2024, 3, 1, 10), ts(2024, 3, 1, 10, 0, 0, 123000), ts(2024, 3, 1), None]


def test_packed_ids_are_shorter_and_come_back(spark):
    texts = ["0AFF", "0aFF", "ABC", "", " 0A", "xé", None, "\x01", "A1" * 32]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", V.pack_id("t").alias("p"), V.unpack_id(V.pack_id("t")).alias("u")).collect()
    assert [r.u for r in rows] == texts
    assert len({r.p and bytes(r.p) for r in rows}) == len(texts)
    assert len(rows[-1].p) == 33
