"""Session-level summaries: interaction sequences and user and session counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_sequences(
    events: DataFrame,
    session: str = "session_id",
    user: str = "user_id",
    ts: str = "event_ts",
    item: str = "listing_id",
    kind: str = "event_type",
) -> DataFrame:
    """One row per session: its user (smallest if several), event count, first and last event
    time, and the events as ``(event_ts, listing_id, event_type)`` ordered by time (NULLs last),
    then listing, then type. Repeated events stay repeated.
    """
    entry = F.struct(F.col(ts).isNull().alias("_late"), F.col(ts).alias("event_ts"), F.col(item).alias("listing_id"), F.col(kind).alias("event_type"))
    ordered = F.array_sort(F.collect_list(entry))
    return events.groupBy(F.col(session).alias("session_id")).agg(
        F.min(user).alias("user_id"),
        F.count(F.lit(1)).alias("n_events"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.transform(ordered, lambda e: F.struct(e["event_ts"].alias("event_ts"), e["listing_id"].alias("listing_id"), e["event_type"].alias("event_type"))).alias("events"),
    )


def session_stats(events: DataFrame, session: str, user: str) -> DataFrame:
    """Distinct non-NULL sessions, distinct non-NULL users and their ratio (NULL for no users)."""
    stats = events.agg(
        F.count_distinct(F.col(session)).alias("sessions"),
        F.count_distinct(F.col(user)).alias("users"),
    )
    return stats.withColumn("sessions_per_user", F.try_divide(F.col("sessions").cast("double"), F.col("users")))


def approx_session_stats(events: DataFrame, session: str, user: str, rsd: float = 0.01) -> DataFrame:
    """Like ``session_stats`` with HyperLogLog++ estimates (relative standard deviation ``rsd``)."""
    stats = events.agg(
        F.approx_count_distinct(F.col(session), rsd).alias("sessions"),
        F.approx_count_distinct(F.col(user), rsd).alias("users"),
    )
    return stats.withColumn("sessions_per_user", F.try_divide(F.col("sessions").cast("double"), F.col("users")))


def sessions_per_user(events: DataFrame, user: str, session: str, day: str = "dt") -> DataFrame:
    """Per non-NULL user: distinct sessions, events, and the first and last day text."""
    return (
        events.where(F.col(user).isNotNull())
        .groupBy(F.col(user).alias("user_id"))
        .agg(
            F.count_distinct(session).alias("sessions"),
            F.count(F.lit(1)).alias("events"),
            F.min(day).alias("first_dt"),
            F.max(day).alias("last_dt"),
        )
    )
