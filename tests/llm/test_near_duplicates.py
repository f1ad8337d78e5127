import random

import xxhash

from vitrine.llm import near_duplicates as near
from vitrine.llm.components import components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, linked):
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(60)}" for _ in range(400)]
    texts = [None, "", " \n", "one", "One two", "one two", "é Three three", " ".join(base), " ".join(base).upper()]
    for _ in range(40):
        changed = list(base)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(len(base))] = f"x{rng.randrange(9)}"
        texts.append(" ".join(changed))
    texts += [f"other {i} text {i * i}" for i in range(20)]
    rows = [(None if i == 7 else i, t, "x") for i, t in enumerate(texts)] + [(3, "one", "x"), (3, "another text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string")
    got = near.grouped(docs, keep=["doc_id"]).collect()
    assert len(got) == len(rows)
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    root = roots(sorted({p for _, p in prints}), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for i, p in prints:
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in got) == sorted((str(i), p, least.get(root[p])) for i, p in prints)
    kept = near.deduplicated(docs).collect()
    assert len(kept) == len(set(root.values()))
    assert {r.doc_id for r in kept} == set(least.values())
    assert near.deduplicated(docs.limit(0)).count() == 0


def test_dense_and_random_fingerprints_are_linked_alike(spark):
    rng = random.Random(1)
    values = {0xDEADBEEF12345678 ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(60)}
    values |= {rng.getrandbits(64) for _ in range(30)}
    values |= {v ^ 1 << rng.randrange(64) for v in list(values)[:30]}
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "f long")
    found = {r.node: r.root for r in components(near.linked(df)).collect()}
    want = roots(sorted(values, key=signed.get), lambda a, b: (a ^ b).bit_count() <= 3)
    groups = lambda of: sorted(sorted(v for v in values if of(v) == g) for g in {of(v) for v in values})
    assert groups(lambda v: found.get(signed[v], signed[v])) == groups(want.get)


def test_long_chains_get_one_root(spark):
    pairs = [(i, i + 1) for i in range(0, 300)] + [(500, 501), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {501: 500}
