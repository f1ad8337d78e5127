import random

import pyarrow as pa

from vitrine.llm import repeated_passages as passages
from vitrine.llm.words import AS_WRITTEN, slices


def brute(rows):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - 49):
            w = tuple(words[k : k + 50])
            if i is not None:
                first[w] = min(i, first.get(w, i))
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - 49) if i is not None and first[tuple(words[k : k + 50])] < i for j in range(50)}
        out.append((str(i), len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


def test_cuts_what_a_search_for_every_window_cuts(spark):
    rng = random.Random(2)
    passage = lambda n: " ".join(rng.choice(["é", "b", "cc", "Dd", "e,"]) + rng.choice("123 \n") for _ in range(n))
    shared = [passage(n) for n in (30, 49, 50, 51, 80, 300)]
    texts = [None, "", " \n", "a", shared[2], shared[2]]
    for _ in range(120):
        texts.append("\n".join(rng.choice([rng.choice(shared), rng.choice(shared)[3:], passage(rng.randrange(60))]) for _ in range(rng.randrange(6))))
    texts += ["a " * 400, "a " * 90, " ".join(texts) if None not in texts else " ".join(t or "" for t in texts[:50]) * 9]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [*zip(order, texts, strict=True), (order[5], texts[5]), (3, shared[5]), (None, shared[5]), (None, None)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    got = passages.without_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()).decode()) for r in got) == brute(rows)
    assert sum(r.text is None for r in got) == 2
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_a_run_may_span_batches(spark):
    text = " ".join(f"w{i}" for i in range(90))
    docs = spark.createDataFrame([(i, f"x{i} {text} y{i}") for i in range(300)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    got = {r.doc_id: (r.n_removed, r.text) for r in passages.without_repeats(docs).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {i: (90, f"x{i} y{i}") if i else (0, f"x0 {text} y0") for i in range(300)}


def test_windows_whose_hashes_partly_agree_stay(spark):
    # Searched for: the two windows differ in their last word only, and the lowest 40 bits of their hashes agree.
    same = " ".join(f"w{i}" for i in range(49))
    docs = spark.createDataFrame([(1, f"{same} x233683"), (2, f"{same} x618067"), (3, f"{same} x618067")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.without_repeats(docs).collect()} == {1: 0, 2: 0, 3: 50}


def test_letters_tell_windows_apart_on_their_own():
    texts = ["a bc  d a bc d", "ab c d", "a b cd", "a bc e"]
    found = [w.spelled(3).tolist() for _, _, w in slices(pa.array(texts), AS_WRITTEN, size=1)]
    assert found[0][0] == found[0][3]
    assert len({found[0][0], *(f[0] for f in found[1:])}) == 4


def test_a_very_common_run_is_spread_by_its_windows(spark, monkeypatch):
    rng = random.Random(5)
    tried = [" ".join(rng.choice("abcdefgh") for _ in range(14)) for _ in range(3000)]
    # The run with the smallest hash owns all windows around it.
    run = min(tried, key=lambda t: next(slices(pa.array([t]), AS_WRITTEN))[2].runs(14)[0][0])
    around = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(40))
    rows = [(i, f"{around()} {run} {around()}") for i in range(200)]
    rows += [(200 + i, f"{i} {rows[i][1]}") for i in range(0, 200, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(passages._shared_runs, "__defaults__", (100,))
    got = passages.without_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(r.text.split())) for r in got) == brute(rows)


def test_hot_windows_are_cut_where_they_stand(spark, monkeypatch):
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(9))
    passage = " ".join(word() for _ in range(70))
    rows = [(i, " ".join([*(word() for _ in range(rng.randrange(60))), passage, *(word() for _ in range(30))])) for i in range(60)]
    rows += [(None, passage), (7, rows[30][1]), (61, f"{passage}\n{passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(passages._shared_runs, "__defaults__", (20,))
    scanned = docs.where("doc_id is not null").selectExpr("doc_id", "text")
    hot = passages._hot_windows(scanned, passages._shared_runs(scanned)[1])
    assert len(hot[0]) >= 21 and hot[1].min() == 0
    got = passages.without_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(r.text.split())) for r in got) == brute(rows)
