"""Tables and derived frames shared by the listing, event and identity jobs.

Each function but :func:`located_unified_events` is lazy: it declares a plan over the given frames and
leaves execution to Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ANONYMOUS_ID, COLLECTOR_TS, LISTING_ID, LOCATION_COLUMNS, USER_ID
from vitrine.functions import blank_to_null, iso_timestamp
from vitrine.operators.dedup import latest_per_key
from vitrine.operators.filters import keep_active
from vitrine.operators.identity import unify_users, visitor_profiles, visitor_user_pairs
from vitrine.operators.keys import dense_keys
from vitrine.operators.skew import salted_join
from vitrine.operators.typing import add_event_ts, clean_event_ids
from vitrine.session import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def active_listing_ids(versions: DataFrame) -> DataFrame:
    """Distinct ids of listings with at least one version whose status is exactly ``'ACTIVE'``."""
    return keep_active(versions).select(LISTING_ID).distinct()


def listing_key_map(versions: DataFrame) -> DataFrame:
    """``(anonymized_listing_id, listing_id_numeric)`` numbering listings with an active version."""
    return dense_keys(keep_active(versions), LISTING_ID, "listing_id_numeric")


def latest_active(versions: DataFrame, typed: bool = True) -> DataFrame:
    """Each listing's newest active version by parsed ``updated_at`` (NULLs last).

    Of versions that tie on the parsed time, one with a place wins, then the first by the raw columns
    in table order (NULLs first), so the same rows always win. ``updated_at`` is returned as a
    timestamp when ``typed``, and raw otherwise; every other column stays raw.
    """
    active = keep_active(versions)
    tiebreak = [has_place().desc(), *[F.col(c).asc_nulls_first() for c in active.columns]]
    ranked = active.withColumn("_ts", iso_timestamp("updated_at"))
    latest = latest_per_key(ranked, LISTING_ID, "_ts", tiebreak)
    if typed:
        latest = latest.withColumn("updated_at", F.col("_ts"))
    return latest.drop("_ts")


def has_place() -> Column:
    """Whether a version has a raw state, city and neighborhood."""
    return F.concat(*LOCATION_COLUMNS).isNotNull()


def located_listing_ids(versions: DataFrame) -> DataFrame:
    """Ids of the listings whose row in :func:`latest_active` has a place.

    One aggregate over the time and the place columns tells, so no other column is read.
    """
    newest = F.max(F.struct(iso_timestamp("updated_at").alias("at"), has_place().alias("located")))
    return keep_active(versions).groupBy(LISTING_ID).agg(newest.alias("newest")).where("newest.located").select(LISTING_ID)


def known_listings(versions: DataFrame, located: DataFrame | None = None) -> DataFrame:
    """Ids of listings with an active version, as written, and whether the trimmed id is a ``located`` listing.

    Further columns of ``located``, by default :func:`located_listing_ids`, are added, NULL for other listings.
    """
    places = (located_listing_ids(versions) if located is None else located).withColumnRenamed(LISTING_ID, "_id")
    ids = active_listing_ids(versions).join(places, blank_to_null(LISTING_ID) == F.col("_id"), "left")
    return ids.withColumn("located", F.col("_id").isNotNull()).drop("_id")


def identity_events(interactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Events of listings with an active version (exact raw id match), ids trimmed, ``event_ts`` added."""
    known = salted_join(interactions, active_listing_ids(versions), LISTING_ID, [ANONYMOUS_ID, COLLECTOR_TS]).select(*interactions.columns)
    return add_event_ts(clean_event_ids(known))


def visitor_table(events: DataFrame) -> DataFrame:
    """Per-visitor profile (users, smallest, most frequent and fill user) of identity events."""
    return visitor_profiles(visitor_user_pairs(events, ANONYMOUS_ID, USER_ID))


def unified_events(interactions: DataFrame, versions: DataFrame, strategy: str = "min_id", fill: bool = True) -> DataFrame:
    """Identity events with ``unified_user_id`` (own, resolved, fill, then visitor id)."""
    events = identity_events(interactions, versions)
    return unify_users(events, visitor_table(events), ANONYMOUS_ID, USER_ID, strategy=strategy, fill=fill, spread_by=[USER_ID, "event_ts"])


def known_events(interactions: DataFrame, versions: DataFrame, located: DataFrame | None = None) -> DataFrame:
    """Identity events with the columns of :func:`known_listings`."""
    known = known_listings(versions, located)
    return add_event_ts(clean_event_ids(salted_join(interactions, known, LISTING_ID, [ANONYMOUS_ID, COLLECTOR_TS])))


def located_unified_events(
    interactions: DataFrame, versions: DataFrame, columns: Sequence[str], located: DataFrame | None = None
) -> DataFrame:
    """``columns`` of the unified events whose (trimmed) listing id is a located listing, and ``unified_user_id``.

    Events meet their listings once; what is left of them is stored, since visitors are told from all
    of them before any event gets its user. ``columns`` can name those that ``located`` adds to the listings.
    """
    needed = dict.fromkeys([ANONYMOUS_ID, USER_ID, "event_ts", "located", *columns])
    events = stored(known_events(interactions, versions, located).select(*needed), "known-events", "zstd")
    visitors = stored(visitor_table(events), "visitors")
    placed = events.where("located").drop("located")
    return unify_users(placed, visitors, ANONYMOUS_ID, USER_ID, spread_by=["event_ts"]).select(*columns, "unified_user_id")


def listing_states(versions: DataFrame) -> DataFrame:
    """Every listing with an active version: its id, its number ``listing_id``, and whether it is ``located``."""
    numbers = listing_key_map(versions).withColumnRenamed("listing_id_numeric", "listing_id")
    located = located_listing_ids(versions).withColumn("located", F.lit(True))
    return numbers.join(located, LISTING_ID, "left").withColumn("located", F.coalesce("located", F.lit(False)))
