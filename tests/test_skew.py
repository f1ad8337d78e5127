"""Skew-safe joins give the same rows whether keys take the broadcast or the shuffle path."""

import datetime as dt

from tests import support as S
from vitrine.operators import skew
from vitrine.operators.identity import unify_users, visitor_profiles, visitor_user_pairs
from vitrine.operators.skew import hot_keys, salted_join, skew_safe_join
from vitrine.plans.common import identity_events, read_table


def test_hot_and_cold_paths_agree_on_identity(spark):
    folder = S.data_dir("odd")
    events = identity_events(read_table(spark, folder, "interactions"), read_table(spark, folder, "listing_versions"))
    profiles = visitor_profiles(visitor_user_pairs(events, "anonymized_anonymous_id", "anonymized_user_id"))
    cold = unify_users(events, profiles, "anonymized_anonymous_id", "anonymized_user_id", hot_share=1)
    hot = unify_users(events, profiles, "anonymized_anonymous_id", "anonymized_user_id", hot_share=50)
    every = unify_users(events, profiles, "anonymized_anonymous_id", "anonymized_user_id", hot_share=10**9)
    expected = S.normalize(cold.collect())
    assert S.normalize(hot.collect()) == expected
    assert S.normalize(every.collect()) == expected


def test_hot_keys_hold_a_share_of_all_rows(spark):
    weights = spark.createDataFrame([("a", 10), ("b", 50), (None, 70), ("c", 5)], "k string, n long")
    assert {r[0] for r in hot_keys(weights, "k", "n", share=3).collect()} == {None, "b"}
    assert hot_keys(weights.limit(0), "k", "n").count() == 0


def test_hot_keys_are_counted_once(spark):
    """A join reads them twice; stored keys need no second count."""
    rows = spark.createDataFrame([("a",)] * 2 + [("b",)] * 5 + [(None,)] * 7 + [("c",)], "k string")
    hot = skew.heaviest(rows, "k", share=3)
    assert {r[0] for r in hot.collect()} == {None, "b"}
    assert hot.inputFiles()
    assert skew.heaviest(rows.limit(0), "k").count() == 0


def test_inner_and_null_keys(spark):
    big = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "w"), (3, "v")], "k long, v string")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (None, "none")], "k long, name string")
    hot = spark.createDataFrame([(1,)], "k long")
    inner = skew_safe_join(big, dim, "k", "k", hot, "inner")
    assert sorted(map(tuple, inner.collect())) == [(1, "x", "one"), (1, "y", "one"), (2, "z", "two")]
    left = skew_safe_join(big, dim, "k", "k", hot, "left")
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(1, "x", "one"), (1, "y", "one"), (2, "z", "two"), (None, "w", None), (3, "v", None)], key=str
    )
    safe = skew_safe_join(big, dim, "k", "k", spark.createDataFrame([(None,)], "k long"), "left", null_safe=True)
    assert (None, "w", "none") in [tuple(r) for r in safe.collect()]


def test_ids_move_packed(spark):
    """Ids are most of an event, so a join moves them in half their length."""
    ids = ["0A" * 32, "0a" * 32, "x", None]
    big = spark.createDataFrame([(i, i, n) for n, i in enumerate(ids)], "anonymized_listing_id string, anonymized_session_id string, n int")
    dim = spark.createDataFrame([(i, f"of {i}") for i in ids if i], "anonymized_listing_id string, name string")
    key, hot = "anonymized_listing_id", big.select("anonymized_listing_id").limit(0)
    for joined in (salted_join(big, dim, key, ["n"]), skew_safe_join(big, dim, key, key, hot, "inner")):
        assert sorted((r.n, r[key], r.anonymized_session_id, r.name) for r in joined.collect()) == [(n, i, i, f"of {i}") for n, i in enumerate(ids) if i]
        assert "unhex(anonymized_session_id" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_no_hot_key_matches_a_hot_key(spark):
    big = spark.createDataFrame([(1, "x"), (None, "w"), (3, "v")], "k long, v string")
    dim = spark.createDataFrame([(1, "one"), (None, "none")], "k long, name string")
    hot = spark.createDataFrame([(1,)], "k long")
    for how in ("left", "inner"):
        for null_safe in (False, True):
            plain = skew_safe_join(big, dim, "k", "k", hot.limit(0), how, null_safe=null_safe, spread_by=["v"])
            skewed = skew_safe_join(big, dim, "k", "k", hot, how, null_safe=null_safe)
            assert plain.columns == skewed.columns
            assert S.normalize(plain.collect()) == S.normalize(skewed.collect())
