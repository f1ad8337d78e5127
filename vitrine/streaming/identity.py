"""Streaming identity map: anonymous visitor id to its smallest user, maintained as events arrive.

The stream keeps each pair of visitor and user once: Spark's own deduplication remembers the pairs
seen and appends new ones to a Parquet table. The map is an aggregate over that table, which is far
smaller than the events. State and work are dealt by pair, so a device id shared by very many
users or events never fills one task, and no Python runs per visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.columns import ANONYMOUS_ID, LISTING_ID, USER_ID
from vitrine.operators.identity import COLLISION_LIMIT, identity_map
from vitrine.operators.typing import clean_event_ids
from vitrine.streaming.events import _run, read_event_stream

PAIR_SCHEMA = "anonymous_id string, user_id string"


def distinct_pairs(stream: DataFrame, listing_ids: DataFrame) -> DataFrame:
    """Each ``(anonymous_id, user_id)`` of rows whose raw listing id is in ``listing_ids``, once."""
    known = clean_event_ids(stream.join(listing_ids.select(LISTING_ID), LISTING_ID, "left_semi"))
    pairs = known.select(F.col(ANONYMOUS_ID).alias("anonymous_id"), F.col(USER_ID).alias("user_id"))
    return pairs.dropDuplicates(["anonymous_id", "user_id"])


def identity_map_stream(
    spark: SparkSession,
    source: str,
    listing_ids: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    null_value: str | None = None,
) -> StreamingQuery:
    """Append the visitor and user pairs that arriving files show for the first time to ``sink``.

    User and visitor ids are trimmed (blank to NULL); a NULL visitor id is one visitor of its own.
    The file sink records committed batches and compacts that record, so a restart adds nothing twice.
    """
    stream = read_event_stream(spark, source, max_files_per_trigger, null_value=null_value)
    writer = (
        distinct_pairs(stream, listing_ids)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_identity_map(spark: SparkSession, sink: str, limit: int = COLLISION_LIMIT) -> DataFrame:
    """The current map ``(anonymous_id, id)`` from the sink of :func:`identity_map_stream`.

    A visitor seen with more than ``limit`` users is a shared device and is not in the map.
    """
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(sink)
    users = pairs.groupBy("anonymous_id").agg(F.count("user_id").alias("n_users"), F.min("user_id").alias("min_user"))
    return identity_map(users, limit=limit)
