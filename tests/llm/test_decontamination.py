import random
import re

from vitrine.llm import decontamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {str(item_id)} - {"None"}
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def cases():
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd é1 Ef gh3 über ij kl mn op".split())
    passage = lambda n: " ".join(word() for _ in range(n))
    items = [(i, passage(rng.choice([2, 3, 5, 12, 13, 14, 30, 60]))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "?!"), (3, items[3][1]), (None, passage(15)), (40, items[7][1].upper())]
    texts = [None, "", " . ", "ab", items[7][1], "a" * 50_000]
    for _ in range(80):
        item = words(rng.choice(items)[1])
        cut = rng.randrange(len(item) + 1)
        texts.append(f"{passage(rng.randrange(40))}--{' - '.join(item[cut:] if rng.random() < 0.3 else item)}\n{passage(rng.randrange(300))}")
    texts.append(" ".join(texts[6:20]) * 20)
    return items, texts


def test_matches_a_search_for_every_window(spark):
    items, texts = cases()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(1, "", 0)], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.marked(docs, bench, keep=["doc_id"]).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == brute(texts[row.doc_id], items), row.doc_id


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in decontamination.marked(docs, none).collect()] == [False]
    assert decontamination.marked(docs.limit(0), none).count() == 0
