import random

from vitrine.llm import url_filter


def test_rules_and_parts(spark):
    urls = [
        ("http://A.Net/x?y#z", "a.net", "/x", "net/", "block"), ("https://m.example.net/en/1", "m.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"), ("x://example.com/de/?q=://b.net/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"), ("http://b.net", "b.net", "", None, "allow"), ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    got = url_filter.judged(spark.createDataFrame([(u[0], 1) for u in urls], "url string, score int")).collect()
    assert sorted(map(str, urls)) == sorted(str((r.url, r.host, r.path, r.rule, r.verdict)) for r in got)
    assert url_filter.judged(spark.createDataFrame([], "url string")).count() == 0


def test_unwanted_spellings_are_blocked_and_others_kept(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["th", "er", "on", "an", "re"]) for _ in range(3))
    clean = [f"http://{word()}.site.com/{i}" for i in range(400)]
    bad = [f"http://{rng.choice(['casino', 'poker', 'slots'])}-{rng.choice(['win', 'royal', 'jackpot'])}{i}.site.com/" for i in range(60)]
    got = url_filter.judged(spark.createDataFrame([(u,) for u in clean + bad], "url string")).collect()
    verdict = {r.url: r.verdict for r in got}
    assert [u for u in bad if verdict[u] != "block"] == []
    assert sum(verdict[u] == "block" for u in clean) <= 4


def test_the_path_and_given_examples_decide_too(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["th", "er", "on", "an", "re"]) for _ in range(3))
    urls = [(f"http://{word()}.com/{word()}/{i}", False) for i in range(400)] + [(f"http://{word()}.com/jackpot-xxl/{i}", True) for i in range(80)]
    # The columns clash with names that the filter might use itself.
    pages = spark.createDataFrame([(u, "s", bad) for u, bad in urls], "url string, spelling string, rejected boolean")
    got = url_filter.judged(pages, examples=pages.select("url", "rejected")).collect()
    assert sum(r.rejected != (r.verdict == "block") for r in got) <= 4 and {r.spelling for r in got} == {"s"}
