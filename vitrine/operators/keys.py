"""Dense integer keys for string ids.

``dense_keys`` numbers the distinct values of a column 1..N without a global sort or a
single-partition window. Values are spread over a fixed number of hash buckets; each bucket is
numbered by a window partitioned by the bucket, and a per-bucket offset (one row per bucket, so
its size is bounded by ``buckets``) is broadcast and added. The numbering depends only on the
set of values, never on how the input is partitioned, so re-running the job on the same data
gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def dense_keys(
    df: DataFrame,
    column: str,
    key_column: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Map each distinct non-NULL value of ``column`` one-to-one onto ``1..N`` as ``key_column``.

    Returns ``(column, key_column bigint)``. ``buckets`` bounds the offset table that is broadcast;
    each bucket holds about ``N / buckets`` values.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    # Non-nullable, so both uses of `bucketed` stay identical plans and share one shuffle.
    bucket = F.coalesce(F.pmod(F.xxhash64(column), F.lit(buckets)), F.lit(0).cast("bigint"))
    bucketed = distinct.withColumn("_bucket", bucket)
    ranked = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(column))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most `buckets` rows: a running sum over them is cheap on one partition.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        column, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(key_column)
    )


def extend_key_map(
    previous: DataFrame,
    current: DataFrame,
    column: str,
    key_column: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add the values of ``current[column]`` missing from ``previous`` with keys after its maximum.

    Old values keep their old key even when they are no longer current. Returns
    ``(column, key_column, is_new)``; applying it again to its own output changes nothing.
    """
    old = previous.select(column, F.col(key_column).cast("bigint").alias(key_column))
    fresh = current.select(column).where(F.col(column).isNotNull()).distinct().join(old, column, "left_anti")
    top = old.agg(F.coalesce(F.max(key_column), F.lit(0)).cast("bigint")).scalar()
    numbered = dense_keys(fresh, column, key_column, buckets).select(
        column, (F.col(key_column) + top).alias(key_column), F.lit(True).alias("is_new")
    )
    return old.withColumn("is_new", F.lit(False)).unionByName(numbered)


def distinct_values(df: DataFrame, column: str, kind: str, keep_null: bool = True) -> DataFrame:
    """Distinct values of ``column`` as ``(kind, value)`` rows; NULL is one value when kept."""
    values = df.select(F.col(column).cast("string").alias("value"))
    if not keep_null:
        values = values.where(F.col("value").isNotNull())
    return values.distinct().select(F.lit(kind).alias("kind"), "value")
