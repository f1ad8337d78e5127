import math
import random
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import language_model as lm

NOUNS, VERBS = [f"noun{i}" for i in range(20)], [f"verb{i}" for i in range(20)]


def sentences(seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choice(NOUNS if k % 2 else VERBS) for k in range(rng.randrange(1, 40))) for _ in range(n)]


def tokens(text):
    return [*(text or "").lower().split(), None]


@pytest.mark.parametrize("sent", [lm.SENT, 12])
def test_base_scores_match_plain_counts(spark, sent):
    train = [*sentences(1, 80), "Rare words ONCE", None, ""]
    tried = [*sentences(2, 20), "rare unknown once", None, "", "noun1 " * 5000]
    counts = Counter(t for text in train for t in tokens(text))
    total = sum(counts.values())
    model = lm.trained(spark.createDataFrame([(t,) for t in train], "text string"), clustered=8, classes=3, sent=sent)
    rows = [(i, t, 0) for i, t in enumerate(tried)] * 2
    got = lm.scored(spark.createDataFrame(rows, "doc_id long, text string, n_known int"), model).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens(r.text)
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(want)


def test_classes_predict_held_out_texts_better(spark):
    model = lm.trained(spark.createDataFrame([(t,) for t in sentences(3, 300)], "text string"), classes=4)
    got = lm.scored(spark.createDataFrame([(t,) for t in sentences(4, 60)], "text string"), model).collect()
    assert sum(r.score for r in got) > sum(r.base_score for r in got) + 0.2 * sum(r.n_tokens for r in got)


def test_probabilities_of_the_next_token_sum_to_one(spark):
    texts = [*sentences(5, 50), "a b c d e"]
    model = lm.trained(spark.createDataFrame([(t,) for t in texts], "text string"), clustered=10, classes=3)
    vocabulary = sorted({t for text in texts for t in text.split()})
    tried = [f"verb1 {w}" for w in vocabulary] + ["verb1 unseen", "verb1", ""]
    score = {r.text: r.score for r in lm.scored(spark.createDataFrame([(t,) for t in tried], "text string"), model).collect()}
    end = lambda text: model.follows[model.of[lm.placed(np.array([_hash(text)], np.uint64), model.clustered)[0]], model.of[-2]]
    start = score["verb1"] - end("verb1")
    following = sum(10 ** (score[f"verb1 {w}"] - start - end(w)) for w in [*vocabulary, "unseen"])
    assert following + 10 ** end("verb1") == pytest.approx(1)


def _hash(word):
    import pyarrow as pa

    return next(lm._tokens(pa.array([word])))[2][0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    model = lm.trained(none)
    assert lm.scored(none, model).count() == 0
    assert [r.n_known for r in lm.scored(spark.createDataFrame([("a",)], "text string"), model).collect()] == [0]
