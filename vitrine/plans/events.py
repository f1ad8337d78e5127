"""Jobs over raw interactions: id and time cleaning, listing keys, volumes and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ANONYMOUS_ID, COLLECTOR_TS, LISTING_ID, SESSION_ID, USER_ID
from vitrine.functions import blank_to_null, tolerant_bigint, tolerant_bool
from vitrine.operators.filters import date_range
from vitrine.operators.keys import distinct_values
from vitrine.operators.skew import salted_join
from vitrine.operators.profile import approx_daily_distinct, daily_counts, sorted_preview, table_profile as profile_of
from vitrine.operators.sessions import approx_session_stats as approx_stats_of
from vitrine.operators.sessions import session_stats as stats_of
from vitrine.operators.sessions import sessions_per_user as per_user_of
from vitrine.operators.typing import add_event_ts, add_postal_code, clean_event_ids
from vitrine.plans.common import active_listing_ids, listing_key_map, located_listing_ids, read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interactions")


def event_id_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events with user, visitor and listing ids trimmed, blank ids NULL."""
    return clean_event_ids(_events(spark, folder))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The event timestamp from collector epoch milliseconds."""
    return add_event_ts(_events(spark, folder)).select(SESSION_ID, COLLECTOR_TS, "dt", "event_ts")


def event_time_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The event timestamp from collector time, falling back to midnight UTC of the arrival day."""
    return add_event_ts(_events(spark, folder), fallback_day="dt").select(SESSION_ID, COLLECTOR_TS, "dt", "event_ts")


def events_with_listing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events of known listings (exact raw id) with the integer listing key."""
    key_map = listing_key_map(read_table(spark, folder, "listing_versions"))
    return salted_join(_events(spark, folder), key_map, LISTING_ID, [SESSION_ID, COLLECTOR_TS])


def known_listing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events whose trimmed listing id is a processed (located) listing."""
    located = located_listing_ids(read_table(spark, folder, "listing_versions")).withColumnRenamed(LISTING_ID, "_id")
    events = _events(spark, folder)
    known = salted_join(events.withColumn("_id", blank_to_null(LISTING_ID)), located, "_id", [SESSION_ID, COLLECTOR_TS])
    return known.select(*events.columns)


def valid_listing_daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, events that hit a located listing."""
    return daily_counts(known_listing_events(spark, folder))


def tolerant_bigint_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Collector timestamp text parsed tolerantly as a whole 64-bit number."""
    return _events(spark, folder).select(SESSION_ID, COLLECTOR_TS, tolerant_bigint(COLLECTOR_TS).alias("collector_ms"))


def tolerant_bool_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The bot flag text parsed tolerantly as a boolean."""
    return _events(spark, folder).select(SESSION_ID, "is_bot", tolerant_bool("is_bot").alias("is_bot_flag"))


def date_range_events(spark: SparkSession, folder: str, start: str = "2024-02-01", end: str = "2024-03-01") -> DataFrame:
    """Raw events whose arrival day lies in ``[start, end]``."""
    return date_range(_events(spark, folder), start, end)


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events per arrival day."""
    return daily_counts(_events(spark, folder))


def sorted_daily_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` days of the per-day counts, in date order, ranked."""
    return sorted_preview(daily_counts(_events(spark, folder)), n)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, logged-out rows, visitors, users, sessions and key-map sizes of the raw events."""
    return profile_of(_events(spark, folder), USER_ID, ANONYMOUS_ID, SESSION_ID)


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sessions, distinct users and sessions per user over all events."""
    events = _events(spark, folder).withColumn(USER_ID, blank_to_null(USER_ID))
    return stats_of(events, SESSION_ID, USER_ID)


def approx_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions, users and sessions per user."""
    events = _events(spark, folder).withColumn(USER_ID, blank_to_null(USER_ID))
    return approx_stats_of(events, SESSION_ID, USER_ID)


def approx_daily_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users, visitors and sessions per arrival day."""
    return approx_daily_distinct(_events(spark, folder), "dt", USER_ID, ANONYMOUS_ID, SESSION_ID)


def sessions_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sessions, events and first and last day per logged-in user."""
    events = _events(spark, folder).withColumn(USER_ID, blank_to_null(USER_ID))
    return per_user_of(events, USER_ID, SESSION_ID)


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listing, user, session and postal-code keys as ``(kind, value)``."""
    versions = read_table(spark, folder, "listing_versions")
    events = _events(spark, folder)
    listings = distinct_values(active_listing_ids(versions), LISTING_ID, "listing")
    users = distinct_values(events.select(blank_to_null(USER_ID).alias("u")), "u", "user")
    sessions = distinct_values(events, SESSION_ID, "session")
    ceps = distinct_values(add_postal_code(versions).where(F.col("cep") != ""), "cep", "cep", keep_null=False)
    return listings.unionByName(users).unionByName(sessions).unionByName(ceps)
