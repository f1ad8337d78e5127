"""Daily updates of keyed events: new arrival days and changed listings, without a full rebuild.

A new event can tell who a visitor is, and so change the unified user of events that arrived long before.
An update finds the visitors and listings that changed, and writes anew only the days on which one of
their events changes. It ends with the rows a full rebuild would give, under the old numbers.

Outputs, under one root folder::

    arrived/dt=.../        arrived events, typed, columns unknown to the job included
    visitor_users/dt=.../  per day, the users each visitor was seen with
    events/dt=.../         keyed events with their listing's attributes
    state/vNNNNNN/         what the update with that number left: visitors, listings, days, new keys

A version of the state counts once its last file is written, after the events. An update that stopped
leaves none, so running it again finds the same changes and completes them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ANONYMOUS_ID, INTERACTION_COLUMNS, LISTING_ID, SESSION_ID, USER_ID
from vitrine.functions import blank_to_null, strict_date
from vitrine.operators.identity import COLLISION_LIMIT, visitor_profiles, visitor_user_pairs
from vitrine.operators.skew import heaviest, hot_keys, skew_safe_join
from vitrine.operators.typing import add_event_ts, clean_event_ids
from vitrine.plans.keymaps import numbered_in_order
from vitrine.session import stored
from vitrine.sources import fs
from vitrine.sources.parquet import overwrite_days, read_merged
from vitrine.sources.versions import next_version, versions

KEYS = {"user_keys": ("unified_user_id", "user_id"), "session_keys": (SESSION_ID, "session_id")}
EVENT_COLUMNS = [LISTING_ID, "unified_user_id", SESSION_ID, "listing_id", "user_id", "session_id", "event_type", "dt", "collector_timestamp", "event_ts"]


@dataclass(frozen=True)
class Updated:
    """Folders of one incrementally updated event table."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


class _State:
    """The tables that finished updates left."""

    def __init__(self, spark: SparkSession, out: Updated) -> None:
        self.spark, self.root = spark, out.path("state")
        self.finished = [f"{self.root}/{v}" for v in versions(spark, self.root)]

    def latest(self, name: str, schema: str) -> DataFrame:
        """A table that every update writes whole."""
        if not self.finished:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.finished[-1]}/{name}")

    def all(self, name: str, schema: str) -> DataFrame:
        """A table to which every update adds rows."""
        if not self.finished:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*[f"{v}/{name}" for v in self.finished])


def _days(df: DataFrame) -> list[_dt.date | None]:
    """The distinct days of ``df``: as many as there are calendar days, however many events they hold."""
    return [r[0] for r in df.select("dt").distinct().collect()]


def _on(days: list[_dt.date | None]):
    """Whether ``dt`` is one of ``days``; Spark reads only their folders."""
    return F.col("dt").isin([d for d in days if d is not None]) | (F.col("dt").isNull() if None in days else F.lit(False))


def _differing(now: DataFrame, before: DataFrame, key: str, value: str) -> DataFrame:
    """Keys whose value is new, gone or another than before; NULL is a key and a value like any other."""
    old = before.select(F.col(key).alias("_key"), F.col(value).alias("_value"), F.lit(True).alias("_old"))
    new = now.select(key, value, F.lit(True).alias("_new"))
    both = new.join(old, F.col(key).eqNullSafe(F.col("_key")), "full")
    same = F.col("_new") & F.col("_old") & F.col(value).eqNullSafe(F.col("_value"))
    return both.where(~F.coalesce(same, F.lit(False))).select(F.coalesce(key, "_key").alias(key))


def _users_by_day(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """Per day, visitor and user: events, the earliest time, and how many events depend on who the visitor is."""
    events = arrived.join(known.select(LISTING_ID, "located"), LISTING_ID)
    depends = F.col(USER_ID).isNull() & F.col("located") & F.col(SESSION_ID).isNotNull()
    return events.groupBy("dt", F.col(ANONYMOUS_ID).alias("anonymous_id"), F.col(USER_ID).alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_events"), F.min("event_ts").alias("first_ts"), F.count_if(depends).alias("open_events")
    )


def _visitors(users_by_day: DataFrame) -> DataFrame:
    """Per visitor, the user its logged-out events belong to (see ``vitrine.operators.identity``) and its number of events."""
    pairs = users_by_day.groupBy("anonymous_id", "user_id").agg(F.sum("n_events").alias("n_events"), F.min("first_ts").alias("first_ts"))
    resolved = F.when(F.col("anonymous_id").isNotNull() & F.col("n_users").between(1, COLLISION_LIMIT), F.col("min_user"))
    return visitor_profiles(pairs).select("anonymous_id", F.coalesce(resolved, "fill_user", "anonymous_id").alias("stands_for"), "n_rows")


def update_events(spark: SparkSession, incoming: DataFrame, listings: DataFrame, out: Updated) -> list[_dt.date | None]:
    """Add the days in ``incoming`` (raw interactions, whole arrival days) and return the days written.

    ``listings`` has every listing with an active version, as it is now: its exact raw
    ``anonymized_listing_id``, its number ``listing_id``, whether it is ``located``, and any attributes that
    its events shall carry. A day that arrives again replaces what it held; if nothing about it changed, its
    files stay. Numbers of users and sessions never change and are never used again. Columns of
    ``incoming`` that are not in the raw export's known ones pass through and are NULL on earlier days.
    """
    state = _State(spark, out)
    version = next_version(spark, state.root)
    extra = [c for c in incoming.columns if c not in INTERACTION_COLUMNS]
    typed = add_event_ts(clean_event_ids(incoming, [USER_ID, ANONYMOUS_ID])).withColumn("dt", strict_date("dt"))
    typed = stored(typed.select(LISTING_ID, USER_ID, ANONYMOUS_ID, SESSION_ID, "event_type", "dt", "collector_timestamp", "event_ts", *extra), "arrived-events", "zstd")

    # The sum counts repeated rows, which an exclusive or would cancel out.
    row = F.xxhash64(*[c for c in typed.columns if c != "dt"]).cast("decimal(20,0)")
    days = typed.groupBy("dt").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("content"))
    days_before = state.latest("days", "dt date, content string")
    arrived_before = days_before.join(days.select(F.col("dt").alias("_dt")), F.col("dt").eqNullSafe(F.col("_dt")), "left_semi")
    new_days = _days(_differing(days, arrived_before, "dt", "content"))
    overwrite_days(typed.where(_on(new_days)), out.path("arrived"), new_days)

    attributes = [c for c in listings.columns if c not in (LISTING_ID, "listing_id", "located")]
    content = F.xxhash64(*sorted(c for c in listings.columns if c != LISTING_ID))
    listings = stored(listings.withColumn("content", content), "listings")
    changed = _differing(listings, state.latest("listings", f"{LISTING_ID} string, content long"), LISTING_ID, "content")
    touched = set(new_days)
    arrived = read_merged(spark, out.path("arrived")).withColumn("dt", F.col("dt").cast("date"))
    if state.finished:
        # One row for each day and listing, so a popular listing weighs no more than others.
        seen = arrived.where(F.col(SESSION_ID).isNotNull()).select("dt", LISTING_ID).distinct()
        touched |= set(_days(seen.join(changed, LISTING_ID, "left_semi")))
    if not touched:
        return []

    listings.write.mode("overwrite").parquet(f"{version}/listings")
    users = out.path("visitor_users")
    overwrite_days(_users_by_day(arrived.where(_on(list(touched))), listings), users, list(touched))
    users_by_day = read_merged(spark, users).withColumn("dt", F.col("dt").cast("date"))
    _visitors(users_by_day).write.mode("overwrite").parquet(f"{version}/visitors")
    visitors = spark.read.parquet(f"{version}/visitors")
    if state.finished:
        changed = _differing(visitors, state.latest("visitors", ""), "anonymous_id", "stands_for").withColumnRenamed("anonymous_id", "_changed")
        open_days = users_by_day.where("open_events > 0").join(changed, F.col("anonymous_id").eqNullSafe(F.col("_changed")), "left_semi")
        touched |= set(_days(open_days))

    rows = arrived.where(_on(list(touched)) & F.col(SESSION_ID).isNotNull())
    located = listings.where("located").drop("located", "content")
    rows = skew_safe_join(rows, located, LISTING_ID, LISTING_ID, heaviest(rows, LISTING_ID), "inner", spread_by=[SESSION_ID])
    hot = hot_keys(visitors, "anonymous_id", "n_rows")
    rows = skew_safe_join(rows, visitors.drop("n_rows"), ANONYMOUS_ID, "anonymous_id", hot, "left", null_safe=True, spread_by=[SESSION_ID])
    rows = rows.withColumns({"unified_user_id": F.coalesce(USER_ID, "stands_for"), LISTING_ID: blank_to_null(LISTING_ID)})
    rows = stored(rows.where("unified_user_id is not null").drop(USER_ID, ANONYMOUS_ID, "stands_for"), "unified-events", "zstd")
    keyed = rows
    for name, (text, number) in KEYS.items():
        known = state.all(name, f"{text} string, {number} long")
        new = rows.select(text).distinct().join(known, text, "left_anti")
        numbered_in_order(new, text, number, after=known).write.mode("overwrite").parquet(f"{version}/{name}")
        keys = known.unionByName(spark.read.parquet(f"{version}/{name}"))
        keyed = skew_safe_join(keyed, keys, text, text, heaviest(rows, text), "inner", spread_by=["collector_timestamp"])
    columns = [*EVENT_COLUMNS, *attributes]
    overwrite_days(keyed.select(*columns, *[c for c in keyed.columns if c not in columns]), out.path("events"), list(touched), like=rows)

    kept = days_before.join(arrived_before.select(F.col("dt").alias("_dt")), F.col("dt").eqNullSafe(F.col("_dt")), "left_anti")
    kept.unionByName(days).write.mode("overwrite").parquet(f"{version}/days")
    fs.write_text(spark, f"{version}/_SUCCESS", "")
    return sorted(touched, key=str)


def read_updated(spark: SparkSession, out: Updated) -> DataFrame:
    """The keyed events, columns in publication order, then listing attributes and passed-through columns."""
    events = read_merged(spark, out.path("events")).withColumn("dt", F.col("dt").cast("date"))
    return events.select(*EVENT_COLUMNS, *[c for c in events.columns if c not in EVENT_COLUMNS])
