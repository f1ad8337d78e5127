"""Vector search against a comparison with all rows, on random vectors."""

import numpy as np
import pytest

from vitrine.llm.vector_search import nearest


def table(spark, ids, vectors):
    return spark.createDataFrame(list(zip(map(int, ids), vectors.tolist(), strict=True)), "vec_id long, embedding array<double>")


def brute(ids, vectors, asks, k):
    found = {}
    for i in asks:
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [int(ids[j]) for j in order]
    return found


def found_by(result):
    got = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    return got


@pytest.mark.parametrize("cell", [4096, 60, 4])
def test_recall_with_one_cell_several_and_several_rotations(spark, cell):
    rng = np.random.default_rng(cell)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 1500)] + 0.4 * rng.normal(size=(1500, 16))
    # A third of the rows crowd around one point.
    vectors[:500] = centres[0] + 0.01 * rng.normal(size=(500, 16))
    ids = rng.permutation(1500)
    rows = table(spark, ids, vectors)
    expected = brute(ids, vectors, np.flatnonzero(ids % 10 == 0), 10)
    got = found_by(nearest(rows, rows.where("vec_id % 10 = 0"), 10, cell=cell))
    assert set(got) == set(expected) and all(len(g) == 10 for g in got.values())
    hits = sum(len(set(got[q]) & set(e)) for q, e in expected.items()) / (10 * len(expected))
    assert hits == 1 if cell == 4096 else hits >= 0.9


def test_ties_odd_vectors_and_few_candidates(spark):
    one, two = [1.0, 0.0, 2.0], [0.5, 0.5, 0.0]
    rows = [(0, one), (1, two), (2, one), (3, one), (3, one), (4, None), (5, [0.0] * 3), (6, [1.0, None, 0.0]), (7, [float("nan"), 0.0, 1.0]),
            (8, [float("inf"), 0.0, 0.0]), (9, [1.0]), (None, one), (10, [])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    result = nearest(vectors, vectors, 2)
    assert found_by(result) == {0: [2, 3], 1: [0, 2], 2: [0, 3], 3: [0, 2]}
    assert {r.score for r in result.where("query_id = 0").collect()} == {5.0}
    assert found_by(nearest(vectors, vectors, 20))[1] == [0, 2, 3]
    assert nearest(vectors.limit(0), vectors).count() == 0 and nearest(vectors, vectors.limit(0)).count() == 0
