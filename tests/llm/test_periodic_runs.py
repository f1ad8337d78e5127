"""Periodic runs against a search of every period, on made-up words."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm.periodic_runs import collapsed, runs_of, strongest, with_runs
from vitrine.llm.words import AS_WRITTEN, slices


def every_run(words, least=6, times=4):
    found = {}
    for q in range(1, len(words)):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(least, times * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    return found


@pytest.mark.parametrize("letters", ["a", "ab", "abc"])
def test_runs_equal_a_search_of_every_period(letters):
    rng = random.Random(letters)
    for turn in range(400):
        texts = [[rng.choice(letters) for _ in range(rng.randint(0, 40))] for _ in range(3)]
        if turn % 2:
            texts = [t[: rng.randint(1, 7)] * 9 + t[:3] for t in texts]
        (_, _, words), = slices(pa.array([" ".join(t) for t in texts]), AS_WRITTEN)
        expected = {(a + words.first[k], b + words.first[k]): q for k, t in enumerate(texts) for (a, b), q in every_run(t).items()}
        assert runs_of(words) == expected, texts


def test_a_phrase_repeated_thousands_of_times():
    (_, _, words), = slices(pa.array(["x " + "a b c " * 30_000 + "y", " ".join(f"w{i} p q r s t u" for i in range(5_000))]), AS_WRITTEN)
    assert runs_of(words) == {(1, 90_001): 3}


def test_documents_with_odd_rows(spark):
    # Made-up texts; `runs` clashes with an added column.
    rows = [(1, "a b " * 4, "x"), (1, "a b " * 4, "x"), (2, None, "y"), (None, " \n", "z"), (3, "é é é é é é fin", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in with_runs(docs).collect()), key=str)
    assert found == [(0, 0, [], ""), (1, 8, [(0, 8, 2)], "a b"), (1, 8, [(0, 8, 2)], "a b"), (2, 0, [], ""), (3, 7, [(0, 6, 1)], "é fin")]
    assert with_runs(docs.limit(0)).count() == 0


def test_strongest_run_and_overlapping_cuts(spark):
    rows = spark.createDataFrame([([(0, 18, 4), (5, 9, 2), (7, 8, 2)],), ([],)], "runs array<struct<start long, length long, period long>>")
    assert [r[0] and tuple(r[0]) for r in rows.select(strongest(F.col("runs"))).collect()] == [(0, 18, 4), None]
    assert collapsed("a a b a a b a", [{"start": 0, "length": 7, "period": 3}]) == "a a b"
