"""Reports on active users from small stored summaries, extended by new days only.

``active_weeks`` keeps which users were active in which week, and ``daily_visitors`` one sketch per arrival
day. Both are Parquet partitioned by time; an update replaces the weeks or days it names and leaves
the other files alone, and every report reads the summaries instead of the events.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.columns import ANONYMOUS_ID, USER_ID
from vitrine.functions import blank_to_null, strict_date
from vitrine.plans.common import read_table
from vitrine.plans.pipeline import Outputs, run_on_tables
from vitrine.session import run_folder
from vitrine.sources.parquet import overwrite_days, read_merged

#: Sketches of 2^17 registers estimate within 0.3 % as a rule, and within 2 % practically always.
SKETCH_BITS = 17


def _in(column: str, days: Sequence[_dt.date] | None) -> Column:
    return F.lit(True) if days is None else F.col(column).isin(list(days))


def monday(day: str) -> Column:
    """The Monday of a date's week."""
    return F.date_trunc("week", day).cast("date")


def update_active_weeks(events: DataFrame, path: str, days: Sequence[_dt.date] | None = None) -> None:
    """Store the distinct ``user_id`` of each week (named by its Monday) of keyed or enriched ``events``.

    With ``days`` only their weeks are read and replaced, for example the days an update of the events wrote.
    """
    weeks = None if days is None else sorted({d - _dt.timedelta(d.weekday()) for d in days if d is not None})
    if weeks is not None:
        events = events.where(_in("dt", [w + _dt.timedelta(i) for w in weeks for i in range(7)]))
    active = events.where(F.col("dt").isNotNull()).select(monday("dt").alias("week"), "user_id").distinct()
    if weeks is None:
        weeks = [r[0] for r in active.select("week").distinct().collect()]
    overwrite_days(active, path, weeks, "week")


def retention(active: DataFrame) -> DataFrame:
    """How many users of each starting week are active in later weeks, from ``(week, user_id)`` rows without repeats."""
    users = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    counts = users.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    # One row for each pair of weeks reaches this window. All users of a cohort are active in its first week.
    cohort = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("users") / cohort)


def stored_retention(spark: SparkSession, out: Outputs) -> DataFrame:
    """Retention from the enriched events of a finished run; of their columns only day and user are read."""
    path = f"{out.root}/active_weeks"
    events = read_merged(spark, out.enriched_events).select(F.col("dt").cast("date").alias("dt"), "user_id")
    update_active_weeks(events, path)
    return retention(spark.read.parquet(path).select(F.col("week").cast("date").alias("week"), "user_id"))


def weekly_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline, then report from its enriched events how many users return in later weeks."""
    return stored_retention(spark, run_on_tables(spark, folder, "weekly_user_retention"))


def update_daily_visitors(events: DataFrame, path: str, days: Sequence[_dt.date] | None = None) -> None:
    """Store one sketch of the users and one of the visitors of each arrival day of raw ``events``, or of ``days`` only."""
    dated = events.withColumn("dt", strict_date("dt")).where(F.col("dt").isNotNull() & _in("dt", days))
    sketch = lambda c: F.hll_sketch_agg(blank_to_null(c), F.lit(SKETCH_BITS))
    summaries = dated.groupBy("dt").agg(sketch(USER_ID).alias("users"), sketch(ANONYMOUS_ID).alias("visitors"))
    present = list(days) if days is not None else [r[0] for r in dated.select("dt").distinct().collect()]
    overwrite_days(summaries, path, present, like=dated)


def distinct_in_range(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """One row: estimated distinct users and visitors from ``start`` to ``end``, both included."""
    days = summaries.where(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return days.agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("users", "visitors")])


def trailing(summaries: DataFrame) -> DataFrame:
    """For every stored day, estimated distinct users of the last 7 and 30 days and visitors of the last 30, that day included."""
    # A day's sketches go to the 30 days whose windows hold it.
    reached = summaries.select("users", "visitors", F.posexplode(F.sequence("dt", F.date_add("dt", 29))).alias("age", "dt"))
    merged = reached.join(summaries.select("dt"), "dt", "left_semi").groupBy("dt").agg(
        F.hll_union_agg(F.when(F.col("age") < 7, F.col("users"))).alias("users_7d"),
        F.hll_union_agg("users").alias("users_30d"),
        F.hll_union_agg("visitors").alias("visitors_30d"),
    )
    return merged.select("dt", *[F.hll_sketch_estimate(c).alias(c) for c in ("users_7d", "users_30d", "visitors_30d")])


def trailing_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly active users for every arrival day, from stored daily sketches."""
    path = run_folder(spark, "daily_visitors")
    update_daily_visitors(read_table(spark, folder, "interactions"), path)
    return trailing(spark.read.parquet(path).withColumn("dt", F.col("dt").cast("date")))
