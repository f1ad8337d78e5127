"""Newest row per key.

Both operators are a window partitioned by the key and ordered by the version time. The rank-1
filter lets Spark insert a partial group limit before the shuffle (``WindowGroupLimit``), so each
listing's versions are cut down map-side and only candidates cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_col: str | Column,
    tiebreak: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per ``key`` (one column or several), NULLs last.

    Ties go to the row that sorts first on ``tiebreak`` (a descending hash of the whole row by
    default), so the same input always yields the same rows and a tied row is kept whole.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    spec = [order.desc_nulls_last()]
    if tiebreak is None:
        spec.append(_row_hash(df).desc())
    else:
        spec.extend(F.col(t) if isinstance(t, str) else t for t in tiebreak)
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*spec)
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def unique_latest_per_key(df: DataFrame, key: str, order_col: str | Column) -> DataFrame:
    """Keep a key's row with the greatest ``order_col`` (NULLs last) only if no different row ties it.

    Exact repeats of the winning row do not count as a tie. A key whose greatest value is shared by
    two different rows yields nothing.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    by_key = Window.partitionBy(key)
    ranked = df.withColumn("_rk", F.rank().over(by_key.orderBy(order.desc_nulls_last())))
    top = ranked.where(F.col("_rk") == 1).drop("_rk").withColumn("_h", _row_hash(df))
    flagged = top.withColumn("_unique", F.min("_h").over(by_key) == F.max("_h").over(by_key))
    unique = flagged.where(F.col("_unique")).drop("_h", "_unique")
    return latest_per_key(unique, key, order_col)
