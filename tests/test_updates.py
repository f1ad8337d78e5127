"""Updates of keyed events on a few made-up events: what a later day changes in earlier ones, and what stays."""

import glob
import os

import pytest

from vitrine.columns import INTERACTION_COLUMNS, LISTING_ID
from vitrine.plans import updates
from vitrine.plans.common import unified_events
from vitrine.session import run_folder
from vitrine.sources.parquet import overwrite_days

# listing, user, visitor, session, day
FIRST = [("a", None, "v1", "s1", 1), ("a", None, "v1", "s1", 1), (" a", None, "v1", "s1", 1), ("b", "u9", "v2", "s2", 2), ("x", None, "v1", "s2", 2),
         ("b", None, None, "s3", 3), ("c", "u5", "v3", "s3", 3), ("a", "u9", "v2", None, 4)]
LATER = [("a", "u2", "v1", "s9", 5), ("b", "u1", "v4", "s1", 5)]
LISTINGS = [("a", 1, True, 10.0), ("b", 2, True, 20.0), ("c", 3, False, 30.0)]


def interactions(spark, rows, extra=False):
    full = [(li, u, v, s, str(1_700_000_000_000 + d), "VIEW", None, None, "web", None, "2024-01", f"2024-01-0{d}") for li, u, v, s, d in rows]
    events = spark.createDataFrame(full, ", ".join(f"{c} string" for c in INTERACTION_COLUMNS))
    return events.withColumn("client_name", events.browser_family) if extra else events


def listings(spark, rows=LISTINGS):
    return spark.createDataFrame(rows, f"{LISTING_ID} string, listing_id long, located boolean, price double")


def texts(spark, out):
    return sorted((r[LISTING_ID], r.unified_user_id, r.anonymized_session_id, r.dt.day, r.price) for r in updates.read_updated(spark, out).collect())


def files(out):
    found = {}
    for f in glob.glob(f"{out.path('events')}/dt=*/*.parquet"):
        found.setdefault(int(f.split("/")[-2][-2:]), set()).add((os.path.basename(f), os.stat(f).st_mtime_ns))
    return found


@pytest.fixture
def first(spark):
    out = updates.Updated(run_folder(spark, "updates"))
    updates.update_events(spark, interactions(spark, FIRST), listings(spark), out)
    return out


def test_a_later_login_corrects_earlier_days_only_where_it_matters(spark, first):
    assert texts(spark, first) == [("a", "v1", "s1", 1, 10.0)] * 2 + [("b", "u9", "s2", 2, 20.0)]
    before, numbers = files(first), {r.unified_user_id: r.user_id for r in updates.read_updated(spark, first).collect()}
    days = updates.update_events(spark, interactions(spark, LATER, extra=True), listings(spark), first)
    assert [d.day for d in days] == [1, 5]
    assert texts(spark, first) == [("a", "u2", "s1", 1, 10.0)] * 2 + [("a", "u2", "s9", 5, 10.0), ("b", "u1", "s1", 5, 20.0), ("b", "u9", "s2", 2, 20.0)]
    after, rows = files(first), updates.read_updated(spark, first).collect()
    assert after[2] == before[2] and after[1] != before[1]
    now = {r.unified_user_id: r.user_id for r in rows}
    assert now["u9"] == numbers["u9"] and {now["u1"], now["u2"]} == {3, 4}
    assert {(r.dt.day, r.client_name) for r in rows} == {(1, None), (2, None), (5, "web")}
    # The same days again change no file.
    assert updates.update_events(spark, interactions(spark, LATER, extra=True), listings(spark), first) == []
    assert files(first) == after


def test_equals_a_full_rebuild_and_survives_a_stop(spark, first, monkeypatch):
    def stopped(df, path, *args, **kwargs):
        if path.endswith("/events"):
            raise RuntimeError("stopped")
        overwrite_days(df, path, *args, **kwargs)

    monkeypatch.setattr(updates, "overwrite_days", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        updates.update_events(spark, interactions(spark, LATER), listings(spark), first)
    monkeypatch.undo()
    updates.update_events(spark, interactions(spark, LATER), listings(spark), first)
    versions = spark.createDataFrame([(li, "ACTIVE") for li, *_ in LISTINGS], f"{LISTING_ID} string, status string")
    whole = unified_events(interactions(spark, FIRST + LATER), versions).where(f"{LISTING_ID} in ('a', 'b') and anonymized_session_id is not null and unified_user_id is not null")
    rebuilt = sorted((r[LISTING_ID], r.unified_user_id, r.anonymized_session_id, int(r.dt[-2:])) for r in whole.collect())
    assert [t[:4] for t in texts(spark, first)] == rebuilt


def test_changed_listings_reach_their_events(spark, first):
    # One listing loses its place, one gains it, one has another price.
    now = [("a", 1, True, 11.0), ("b", 2, False, 20.0), ("c", 3, True, 30.0)]
    days = updates.update_events(spark, interactions(spark, []), listings(spark, now), first)
    assert [d.day for d in days] == [1, 2, 3]
    assert texts(spark, first) == [("a", "v1", "s1", 1, 11.0)] * 2 + [("c", "u5", "s3", 3, 30.0)]


def test_days_are_written_with_strong_compression(first):
    """Events carry long text keys, which Snappy leaves at nearly their full size."""
    written = [f for table in ("arrived", "visitor_users", "events") for f in glob.glob(f"{first.path(table)}/dt=*/*.parquet")]
    assert written and all(f.endswith(".zstd.parquet") for f in written)
