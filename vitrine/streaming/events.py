"""Structured Streaming jobs over raw interaction files as they arrive.

Raw files arrive as header CSV, one folder per arrival day (``dt=yyyy-MM-dd``), and are read with a
declared all-string schema, never inferred. Every job keeps a checkpoint, so a stopped job that is
started again with the same checkpoint resumes where it stopped: file sinks record committed
batches in their own log, and aggregate sinks write each micro-batch to a folder named by its batch
id, so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.columns import INTERACTION_COLUMNS, LISTING_ID
from vitrine.functions import epoch_ms_to_ts, strict_date, utc_date
from vitrine.operators.dedup import latest_per_key
from vitrine.operators.typing import add_event_ts, clean_event_ids

INTERACTION_SCHEMA = StructType([StructField(c, StringType()) for c in INTERACTION_COLUMNS])
ALLOWED_LATENESS_DAYS = 3


def read_event_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = INTERACTION_SCHEMA,
    null_value: str | None = None,
) -> DataFrame:
    """Stream raw interaction CSV files from ``source`` (day folders) with a declared schema.

    ``null_value`` optionally names the marker the files use for NULL, so empty text stays empty.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(source)


def typed_events(stream: DataFrame) -> DataFrame:
    """Ids trimmed (blank to NULL), ``event_ts`` from collector time else midnight UTC of dt, dt as date."""
    typed = add_event_ts(clean_event_ids(stream), fallback_day="dt")
    others = [c for c in INTERACTION_COLUMNS if c != "dt"]
    return typed.select(*others, "event_ts", strict_date("dt").alias("dt"))


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_events(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    null_value: str | None = None,
) -> StreamingQuery:
    """Append typed events to a Parquet table partitioned by dt; each row is written once."""
    typed = typed_events(read_event_stream(spark, source, max_files_per_trigger, null_value=null_value))
    writer = (
        typed.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("dt")
        .outputMode("append")
    )
    return _run(writer, available_now)


def batch_log_writer(path: str):
    """A ``foreachBatch`` function that writes each micro-batch to ``path/batch_id=N``.

    A batch replayed after a restart overwrites its own folder, so the log holds each batch once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batch_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key of an update-mode aggregate written by ``batch_log_writer``."""
    log = spark.read.parquet(path)
    return latest_per_key(log, list(keys), "batch_id").drop("batch_id")


def daily_counts_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    null_value: str | None = None,
) -> StreamingQuery:
    """Running count of arriving rows per arrival day, updated batch by batch."""
    stream = read_event_stream(spark, source, max_files_per_trigger, null_value=null_value)
    counts = stream.groupBy(strict_date("dt").alias("dt")).agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_log_writer(sink))
    )
    return _run(writer, available_now)


def event_day_counts_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    null_value: str | None = None,
) -> StreamingQuery:
    """Rows per event-time day (UTC date of the collector time), with late arrivals bounded.

    A row counts only when its arrival day is at most ``lateness_days`` after its event day; ``late``
    counts the counted rows that arrived after their event day. Rows without a collector time are
    ignored. The state is one row per day, and no watermark drops rows: files of one arrival day may
    come in any order, and a single wrong clock doesn't close the days before it.
    """
    stream = read_event_stream(spark, source, max_files_per_trigger, null_value=null_value)
    event_day = utc_date(epoch_ms_to_ts("collector_timestamp"))
    arrival = strict_date("dt")
    rows = (
        stream.select(event_day.alias("event_day"), arrival.alias("arrival_day"))
        .where(F.col("event_day").isNotNull())
        .where(F.datediff("arrival_day", "event_day") <= lateness_days)
    )
    counts = rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("arrival_day") > F.col("event_day")).alias("late"),
    )
    writer = (
        counts.select("event_day", "events", "late")
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_log_writer(sink))
    )
    return _run(writer, available_now)


def known_listing_stream(
    spark: SparkSession,
    source: str,
    key_map: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    null_value: str | None = None,
) -> StreamingQuery:
    """Arriving rows whose raw listing id is in a fixed key map, with the integer key attached.

    ``key_map`` is a static table; the stream-static inner join needs no streaming state.
    """
    stream = read_event_stream(spark, source, max_files_per_trigger, null_value=null_value)
    keyed = stream.join(key_map, LISTING_ID, "inner")
    writer = (
        keyed.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)
