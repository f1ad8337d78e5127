"""Parquet datasets: merged-schema reads, day-partitioned reads and writes, and the listing snapshot."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import fs


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset whose files may have different columns, merging their schemas.

    Columns missing from a file are NULL for its rows.
    """
    return spark.read.option("mergeSchema", True).parquet(path)


def read_day(spark: SparkSession, root: str, day: str | _dt.date, column: str = "dt") -> DataFrame:
    """Read one day of a dataset partitioned by ``column``.

    Reads the dataset root with a filter on the partition column, so only that day's folder is
    listed and scanned and the column stays in the result.
    """
    return spark.read.parquet(root).where(F.col(column) == F.lit(str(day)).cast("date"))


def write_by_day(
    df: DataFrame,
    path: str,
    column: str = "dt",
    max_records_per_file: int | None = None,
    grouped: tuple[str, str] | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``column``: one folder per day value.

    The whole dataset is replaced, earlier days included. A rebalance by the day column lets
    adaptive execution split a large day over several writer tasks and pack small days together,
    instead of funnelling each day through one task. ``grouped`` names two columns of a
    ``df`` whose rows each hold several: a period of days to move them by, and an array of structs with the
    day. Each struct becomes a row of its own after the move, so the columns beside it move once.
    """
    dealt = df.hint("rebalance", grouped[0] if grouped else column)
    if grouped:
        dealt = dealt.select(*[c for c in df.columns if c not in grouped], F.inline(grouped[1]))
    writer = (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "zstd")
        .partitionBy(column)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def overwrite_days(df: DataFrame, path: str, days: list[_dt.date | None], column: str = "dt", like: DataFrame | None = None) -> None:
    """Replace the given days of a dataset partitioned by ``column``; the files of all others stay.

    ``df`` has rows of these days only. A day without rows becomes an empty one if it held any. To tell
    which days have rows, ``like`` can name a table that has them on the same days and is cheaper to read.
    """
    spark = df.sparkSession
    if not days:
        return
    writer = df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("compression", "zstd").partitionBy(column).parquet(path)
    # Spark replaces only days that have rows.
    written = {r[0] for r in (df if like is None else like).select(column).distinct().collect()}
    for day in [d for d in days if d not in written]:
        folder = f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        if fs.exists(spark, folder):
            df.drop(column).limit(0).write.mode("overwrite").parquet(folder)


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
