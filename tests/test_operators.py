"""Operators on small hand-built tables with odd rows: NULLs, repeats, ties and shared keys."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.columns import LISTING_COLUMNS
from vitrine.operators import identity
from vitrine.operators.keys import dense_keys, extend_key_map
from vitrine.plans.common import latest_active, located_listing_ids


def versions_frame(spark, rows):
    """Listing versions from dicts; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in LISTING_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in LISTING_COLUMNS))


def place(**kw):
    base = {"state": "ES", "city": "Vitória", "neighborhood": "Centro"}
    base.update(kw)
    return base


def test_latest_active_version(spark):
    rows = [
        place(anonymized_listing_id="L1", status="ACTIVE", updated_at="2024-01-01 00:00:00"),
        place(anonymized_listing_id="L1", status="ACTIVE", updated_at="2024-01-05 00:00:00"),
        place(anonymized_listing_id="L1", status="BLOCKED", updated_at="2024-01-09 00:00:00"),
        place(anonymized_listing_id="L2", status="DRAFT", updated_at="2024-01-01 00:00:00"),
        place(anonymized_listing_id="L2", status=None, updated_at="2024-01-02 00:00:00"),
        place(anonymized_listing_id="L3", status="ACTIVE", updated_at=None),
        place(anonymized_listing_id="L3", status="ACTIVE", updated_at="2024-01-02 00:00:00"),
        place(anonymized_listing_id="L4", status="ACTIVE", updated_at="2024-01-01 00:00:00", neighborhood=None),
        place(anonymized_listing_id="L5", status=" ACTIVE", updated_at="2024-01-01 00:00:00"),
    ]
    latest = {r["anonymized_listing_id"]: r["updated_at"] for r in latest_active(versions_frame(spark, rows)).collect()}
    assert latest == {"L1": dt.datetime(2024, 1, 5), "L3": dt.datetime(2024, 1, 2), "L4": dt.datetime(2024, 1, 1)}
    located = {r[0] for r in located_listing_ids(versions_frame(spark, rows)).collect()}
    assert located == {"L1", "L3"}


def test_latest_active_tie_is_repeatable(spark):
    rows = [
        place(anonymized_listing_id="L1", status="ACTIVE", updated_at="2024-01-05 00:00:00", price="200"),
        place(anonymized_listing_id="L1", status="ACTIVE", updated_at="2024-01-05T00:00:00Z", price="100"),
    ]
    df = versions_frame(spark, rows)
    picks = {latest_active(df.repartition(n)).first()["price"] for n in (1, 3, 7)}
    assert len(picks) == 1


def identity_events(spark):
    # Made-up visitor and user ids for the test.
    rows = []
    t = 0

    def add(anon, user):
        nonlocal t
        t += 1
        rows.append((anon, user, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=t)))

    for u in ["u2", "u2", "u2", "u1", None]:
        add("a1", u)
    add("a2", None)
    for u in ["u7", "u6", "u5", "u4", "u3", "u2", "u1", None]:
        add("a7", u)
    for u in ["u8", "u7", "u6", "u5", "u4", "u3", "u2", "u1", None]:
        add("a8", u)
    add(None, "u9")
    add(None, None)
    return spark.createDataFrame(rows, "anonymous string, user string, event_ts timestamp")


def test_identity_resolution(spark):
    events = identity_events(spark)
    pairs = identity.visitor_user_pairs(events, "anonymous", "user")
    profiles = identity.visitor_profiles(pairs)
    by_min = {r[0]: r[1] for r in identity.identity_map(profiles, "min_id").collect()}
    assert by_min == {"a1": "u1", "a2": None, "a7": "u1", None: "u9"}
    by_freq = {r[0]: r[1] for r in identity.identity_map(profiles, "most_frequent").collect()}
    assert by_freq["a1"] == "u2" and by_freq["a7"] == "u1"

    def logged_out(fill):
        unified = identity.unify_users(events, profiles, "anonymous", "user", fill=fill)
        return {r["anonymous"]: r["unified_user_id"] for r in unified.where(F.col("user").isNull()).collect()}

    assert logged_out(True) == {"a1": "u1", "a2": "a2", "a7": "u1", "a8": "u8", None: "u9"}
    assert logged_out(False) == {"a1": "u1", "a2": "a2", "a7": "u1", "a8": "a8", None: None}

    counts = {r[0]: (dict(r[1]), r[2]) for r in identity.visitor_user_counts(pairs).collect()}
    assert counts["a1"] == ({"u2": 3, "u1": 1}, 2)
    assert counts["a2"] == ({}, 0)


def lookup_frame(spark):
    cols = ["cep", "state", "city", "neighborhood", "street", "service", "location_type", "longitude", "latitude", "raw_data_json"]
    rows = [
        ("29000000", "ES", "Vitória", "Centro", "Rua 1", "s", "Point", "-40.1", "-20.1", "{}"),
        ("29001000", "", "", "", "", "", "", "", "", ""),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_dense_keys_are_one_to_one_and_stable(spark):
    values = spark.createDataFrame([(f"id{i % 997}",) for i in range(5000)] + [(None,)], "v string")
    maps = [dict(dense_keys(values.repartition(n), "v", "k", buckets=b).collect()) for n, b in ((1, 16), (9, 16), (4, 16))]
    assert maps[0] == maps[1] == maps[2]
    assert sorted(maps[0].values()) == list(range(1, 998))
    assert None not in maps[0]
    small_buckets = dict(dense_keys(values, "v", "k", buckets=3).collect())
    assert sorted(small_buckets.values()) == list(range(1, 998))


def test_extend_key_map_keeps_old_numbers(spark):
    previous = spark.createDataFrame([("a", 1), ("b", 2)], "id string, k bigint")
    current = spark.createDataFrame([("b",), ("c",), ("d",), ("c",)], "id string")
    extended = {r[0]: (r[1], r[2]) for r in extend_key_map(previous, current, "id", "k").collect()}
    assert extended["a"] == (1, False) and extended["b"] == (2, False)
    assert sorted(v[0] for k, v in extended.items() if v[1]) == [3, 4]
    again = extend_key_map(spark.createDataFrame([(k, v[0]) for k, v in extended.items()], "id string, k bigint"), current, "id", "k")
    assert all(not r[2] for r in again.collect())
