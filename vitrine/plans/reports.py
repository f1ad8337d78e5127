"""Analyst reports over the stored tables: listing engagement, price history and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.columns import COLLECTOR_TS, LISTING_ID, SESSION_ID
from vitrine.functions import epoch_ms_to_ts, pack_id, strict_date, unpack_id, utc_date
from vitrine.plans.common import located_unified_events, read_table
from vitrine.plans.temporal import daily_snapshots

# Event types of the web collector, counted in their own columns (compared upper-cased).
EVENT_TYPES = ["VIEW", "VISIT", "LEAD", "FAVORITE", "SHARE", "PHONE_REVEAL", "GALLERY_OPEN"]


def listing_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per processed listing: events kept by the keying job, split by event type, with distinct
    users and sessions and the lead rate (leads per view, NULL without views).

    Kept events are those of located listings with a unified user and a session, as in the
    processed event table; event types are compared upper-cased.
    """
    tables = [read_table(spark, folder, name) for name in ("interactions", "listing_versions")]
    events = located_unified_events(*tables, [LISTING_ID, SESSION_ID, "event_type"])
    kept = events.where(F.col("unified_user_id").isNotNull() & F.col(SESSION_ID).isNotNull())
    kind = F.upper(F.col("event_type"))
    counts = [F.count_if(kind == t).alias(t.lower()) for t in EVENT_TYPES]
    # Packed ids, since every distinct one moves to its listing.
    report = kept.groupBy(pack_id(LISTING_ID).alias(LISTING_ID)).agg(
        F.count(F.lit(1)).alias("events"),
        *counts,
        F.count_distinct(pack_id("unified_user_id")).alias("users"),
        F.count_distinct(pack_id(SESSION_ID)).alias("sessions"),
    )
    report = report.withColumn(LISTING_ID, unpack_id(LISTING_ID))
    return report.withColumn("lead_rate", F.try_divide(F.col("lead").cast("double"), F.col("view")))


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes across each listing's dated snapshots (one per listing and day).

    One row per snapshot whose parsed price differs from the listing's previous snapshot that had
    a price: the day, the previous and new price, and the relative change.
    """
    snaps = daily_snapshots(read_table(spark, folder, "listing_versions")).where(F.col("price").isNotNull())
    by_listing = Window.partitionBy(LISTING_ID).orderBy("snapshot_dt")
    history = snaps.select(
        LISTING_ID,
        "snapshot_dt",
        F.lag("price").over(by_listing).alias("previous_price"),
        "price",
    )
    changed = history.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    return changed.withColumn("change", F.try_divide(F.col("price") - F.col("previous_price"), F.col("previous_price")))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: events, events with a collector time, and those that arrived 1, 2 or 3+
    days after the UTC day of their collector time."""
    events = read_table(spark, folder, "interactions").select(
        F.col("dt"),
        strict_date("dt").alias("_arrival"),
        utc_date(epoch_ms_to_ts(COLLECTOR_TS)).alias("_event_day"),
    )
    lag_days = F.datediff("_arrival", "_event_day")
    return events.groupBy("dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_event_day").alias("timed"),
        F.count_if(lag_days == 1).alias("late_1d"),
        F.count_if(lag_days == 2).alias("late_2d"),
        F.count_if(lag_days >= 3).alias("late_3d_plus"),
    )
