"""Parsers against plain-Python versions of the same rules, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine import functions as V
from vitrine.operators.keys import dense_keys

ALPHABET = "0123456789.,+- \t\nexR$²"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=60)


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def py_strip_to_double(s):
    if s is None:
        return None
    k = re.sub(r"[^0-9.]", "", s)
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", k) or not re.search("[0-9]", k):
        return None
    return float(k)


def py_lenient_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or not re.search(r"[0-9.]", t):
        return None
    v = int(m.group(1) + (m.group(2) or "0"))
    return v if -(2**31) <= v < 2**31 else None


def py_clean(s):
    if s is None:
        return None
    t = re.sub(r"[ \t\n\x0b\f\r]", "", s)
    return t.replace(",", ".") if t else None


def py_tolerant_int(s):
    c = py_clean(s)
    if c is None or not re.fullmatch(r"[+-]?\d*\.?\d+", c):
        return None
    x = float(c)
    r = int(abs(x) + 0.5) * (1 if x >= 0 else -1)
    return max(min(r, 2**31 - 1), -(2**31))


def py_tolerant_bigint(s):
    c = py_clean(s)
    if c is None or not re.fullmatch(r"[+-]?\d+", c):
        return None
    v = int(c)
    return v if -(2**63) <= v < 2**63 else None


def py_epoch_ts(s):
    if s is None:
        return None
    t = s.strip(" ")
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or not re.search("[0-9]", t):
        return None
    ms = int(m.group(1) + (m.group(2) or "0"))
    if not -62135596800000 <= ms <= 253402300799999:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_strip_to_double(spark, values):
    assert run(spark, V.strip_to_double, values) == [py_strip_to_double(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_lenient_int(spark, values):
    assert run(spark, V.lenient_int, values) == [py_lenient_int(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_clean_number_text(spark, values):
    assert run(spark, V.clean_number_text, values) == [py_clean(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_tolerant_int(spark, values):
    assert run(spark, V.tolerant_int, values) == [py_tolerant_int(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_tolerant_bigint(spark, values):
    assert run(spark, V.tolerant_bigint, values) == [py_tolerant_bigint(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789. +-e", max_size=18)), min_size=1, max_size=60))
def test_epoch_ms(spark, values):
    assert run(spark, V.epoch_ms_to_ts, values) == [py_epoch_ts(v) for v in values]


items = st.text(alphabet="ABC_ab ,", max_size=5)


@settings(max_examples=10, deadline=None)
@given(st.sets(st.text(alphabet="abcXYZ019", min_size=0, max_size=6), max_size=300), st.integers(1, 9), st.integers(1, 64))
def test_dense_keys_number_any_set_one_to_one(spark, values, partitions, buckets):
    rows = [(v,) for v in sorted(values)] * 2 + [(None,)]
    df = spark.createDataFrame(rows, "v string").repartition(partitions)
    keys = dict(dense_keys(df, "v", "k", buckets=buckets).collect())
    assert set(keys) == set(values)
    assert sorted(keys.values()) == list(range(1, len(values) + 1))
    again = dict(dense_keys(df.repartition(partitions + 1), "v", "k", buckets=buckets).collect())
    assert again == keys
