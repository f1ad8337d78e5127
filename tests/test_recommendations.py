"""Similar listings, the recommender comparison and held-out hit rates against plain comparisons of everything."""

from collections import Counter
from vitrine.operators.recommender import evaluated


def test_hit_rates_equal_a_plain_ranking(spark):
    steps = [(s, (s * s + p) % 23, (s * (p + 2) + p) % 23, p) for s in range(120) for p in range(1, 2 + s % 4)]
    steps = [x for x in steps if x[1] != x[2]]
    steps = [(s, f"L{a:02}", f"L{b:02}", p) for s, a, b, p in steps]
    train, test = [(a, b) for _, a, b, p in steps if p > 1], [(a, b) for _, a, b, p in steps if p == 1]
    both, into, after = Counter(train), Counter(b for _, b in train), Counter(a for a, _ in set(train))
    hits = {"transition": 0, "popularity": 0}
    for a, b in test:
        value = {"transition": lambda x: len(train) * both[a, x] + max(1, after[a]) * into[x], "popularity": lambda x: into[x]}
        for name, of in value.items():
            hits[name] += b in sorted((x for x in into if x != a), key=lambda x: (-of(x), x))[:4]
    table = spark.createDataFrame(steps, "session_id long, listing_id string, next_listing_id string, from_end int")
    assert {r.recommender: (r.steps, r.hits) for r in evaluated(table, k=4).collect()} == {n: (len(test), h) for n, h in hits.items()}
    assert [tuple(r)[1:] for r in evaluated(table.limit(0)).collect()] == [(0, 0, None)] * 2
