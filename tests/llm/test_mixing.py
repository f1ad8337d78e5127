import pytest

from vitrine.llm.mixing import mix, targets


def test_targets_share_the_excess():
    got = targets({"b": 10, "a": 1000, None: 500, "c": 0})
    assert got["b"] == 30 and got["c"] == 0
    assert got["a"] + got[None] == pytest.approx(1480) and got["a"] == pytest.approx(got[None])
    assert targets({}) == {} and targets({"a": 0}) == {"a": 0}


def test_sources_meet_their_targets_and_reruns_agree(spark):
    rows = [(i, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}", i * i % 97, "t") for i in range(3000)]
    rows += [(5, "s0", 25, "t")] * 3 + [(None, None, 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    got = mix(docs, "size").collect()
    assert len(got) == len(rows)
    totals = {}
    for r in got:
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        assert abs(r.copies - r.target / r.source_size) < 1 or r["size"] == 0
        totals.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert all(abs(target - taken) < 97 for target, taken in totals.values())
    again = mix(docs.repartition(7), "size").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mix(docs.limit(0), "size").count() == 0


def test_each_document_keeps_its_expected_share(spark):
    docs = spark.createDataFrame([(i, f"s{i // 4}", 1 + i % 4) for i in range(8000)], "doc_id long, source string, size long")
    got = mix(docs, "size", weights=(1,), groups=1).collect()
    for k in range(1, 5):
        mine = [r for r in got if r["size"] == k]
        assert sum(r.copies for r in mine) / len(mine) == pytest.approx(1, abs=0.001)
    got = mix(docs.where("doc_id < 4000"), "size", weights=(1, 2), groups=64).collect()
    for k in range(1, 5):
        mine = [r for r in got if r["size"] == k]
        assert sum(r.copies for r in mine) / len(mine) == pytest.approx(1, abs=0.08)


def test_documents_that_settle_each_other_stay(spark):
    rows = [(4 * k + i, f"{k}-{s}" if k else s, size) for k in range(20) for i, (s, size) in enumerate([("a", 33), ("a", 44), ("b", 60), ("c", 61)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    assert mix(docs.where("doc_id < 4"), "size").count() == 4
    assert mix(docs, "size").count() == len(rows)


def test_every_pair_of_sizes_whose_shares_tie(spark):
    # Each source aims at the size of its first document, so one of the two is taken and the other left.
    pairs = [(a, b) for a in range(1, 61) for b in range(1, 61)]
    rest = sum(b for _, b in pairs)
    rows = [(2 * k + i, f"s{k:04}", size) for k, pair in enumerate(pairs) for i, size in enumerate(pair)] + [(-1, "t", rest)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix(docs, "size", weights=(*(a for a, _ in pairs), 2 * rest), groups=1).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert all(r.copies in (0, 1) or r.doc_id == -1 for r in got)
