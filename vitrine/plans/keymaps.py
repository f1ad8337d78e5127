"""Incremental listing key map kept as versions: old numbers never change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.columns import LISTING_ID
from vitrine.operators.keys import extend_key_map
from vitrine.plans.common import active_listing_ids
from vitrine.session import stored
from vitrine.sources.parquet import write_table
from vitrine.sources.versions import latest_version, next_version

KEY = "listing_id_numeric"


def extend_listing_key_map(spark: SparkSession, versions: DataFrame, store: str) -> DataFrame:
    """Extend the newest key-map version under ``store`` with listings that now have an active
    version, write the result as a new version and return it.

    Old listings keep their numbers even when no longer active; new ones get the numbers after the
    previous maximum. The previous version stays readable.
    """
    previous_path = latest_version(spark, store)
    if previous_path is None:
        previous = spark.createDataFrame([], f"{LISTING_ID} string, {KEY} bigint")
    else:
        previous = spark.read.parquet(previous_path).select(LISTING_ID, KEY)
    extended = extend_key_map(previous, active_listing_ids(versions), LISTING_ID, KEY)
    path = next_version(spark, store)
    write_table(extended, path)
    return spark.read.parquet(path)


def numbered_in_order(df: DataFrame, column: str, key: str, after: DataFrame | None = None) -> DataFrame:
    """Number the distinct non-NULL values of ``column`` in ascending order, from 1 or from the greatest
    ``key`` of ``after`` plus 1.

    The values are sorted by ranges and stored; each part's rows then count on from the parts before it.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    values = stored(values.withColumn("_at", F.monotonically_increasing_id()), "sorted-keys")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row for each part of the sort.
    starts = F.broadcast(sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    first = 1 if after is None else 1 + after.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return values.join(starts, part == F.col("_part")).select(column, (F.col("_start") + place + first).cast("long").alias(key))
