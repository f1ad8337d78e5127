import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import toxicity


def test_kernel_counts_shared_subsequences():
    def parts(word):
        for places in combinations(range(len(word)), 3):
            yield bytes(word[p] for p in places), toxicity.DECAY ** (places[-1] - places[0] + 1)

    for a, b in [(b"idiot", b"idxiot"), (b"aabab", b"babba"), (b"ab", b"abc"), (b"clown", b"moron")]:
        want = sum(x * y for s, x in parts(a) for t, y in parts(b) if s == t)
        assert toxicity._kernel(a, b) == pytest.approx(want)


def test_insults_are_found_in_held_out_texts(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["th", "er", "on", "an", "re", "ti", "in"]) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randrange(5, 200))]
        if i % 8 == 0:
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(["Idiot", "moron,", "clown", "stupid."])
        rows.append((i, " ".join(words), int(i % 8 == 0), 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.trained(docs.where("doc_id < 400"))
    got = {r.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    assert [i for i, _, toxic, _ in rows if i >= 400 and (got[i] >= 0.5) != toxic] == []
    # Made-up disguises of the same words.
    hidden = ["an idxiot here", "you i.d.i.o.t", "such a c l o w n he is", "m0ron moroon", "stupiid"]
    odd = [None, "", " . ", "ti on er", "x" * 100_000]
    tried = spark.createDataFrame([(t,) for t in hidden + odd], "text string")
    got = {r.text: r.score for r in toxicity.scored(tried, model).collect()}
    assert all(got[t] >= 0.5 for t in hidden) and all(got[t] < 0.5 for t in odd), got


def test_without_two_classes_the_score_is_the_rate(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0)], "doc_id long, text string, toxic int")
    assert [r.score for r in toxicity.scored(docs, toxicity.trained(docs)).collect()] == pytest.approx([0.25, 0.25])
    assert toxicity.scored(docs.limit(0), toxicity.trained(docs.limit(0))).count() == 0


def test_training_takes_each_labelled_text_once_per_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 0), (4, 1), (None, 1)], "doc_id long, toxic int")
    got = sorted((r.doc_id, r.text or "", r.toxic) for r in toxicity.drawn(docs, labels).collect())
    assert got == [(1, "a", 1), (1, "b", 1), (3, "", 0)]


def test_words_are_compared_by_all_their_beginnings():
    landmarks = [b"idiot", b"moron", b"loser"]
    likeness = toxicity.Likeness(landmarks)
    # Made-up disguises and inflections, and words without a likeness.
    words = [b"iiddiioott", b"moooron", b"looosser", b"lser", b"idiotically", b"table", b"ab", b"", b"moron" * 8]
    for word, got in zip(words, likeness.found(words, np.ones((len(words), 3), bool)), strict=True):
        alike = [[toxicity.alike(word[:n], b) for n in range(3, len(word) + 1)] or [0.0] for b in landmarks]
        want = np.array([[max(x) for x in alike], [x[-1] for x in alike]])
        assert got == pytest.approx(np.clip((want - toxicity.LEAST) / (toxicity.SAME - toxicity.LEAST), 0, 1))
    found = toxicity.described(pa.array(["iiddiioott", "moooron", "looosser", "lser", "table"]), landmarks)
    assert (found[:, :3].max(1) > 0).tolist() == [True, True, True, True, False]


def test_a_text_with_many_alike_words_differs_from_one_with_a_single_one():
    once, often = toxicity.described(pa.array(["a moron here", "moron morons moron"]), [b"moron"])
    assert once[:2].tolist() == often[:2].tolist() and often[2] > once[2]
