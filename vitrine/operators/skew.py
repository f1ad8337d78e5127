"""Joins that stay balanced when a few keys carry a large share of the rows.

A key such as a shared device id or a popular listing can hold a third of all events. In a plain
shuffle join every row of that key lands in one task. Here a key is hot when it holds at least one
row in ``HOT_SHARE``, so there are never more than that many hot keys, and the dimension
rows of those keys are broadcast: big-side rows with a hot key are joined in place, without a
shuffle. The other rows go through an ordinary shuffle join in which hot and NULL keys are
replaced by dummy keys spread over ``spread`` values that match nothing, so no partition receives a
hot key's rows. Each big-side row is read once. Ids move in packed form (see ``pack_id``), since they are
most of what an event weighs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import ANONYMOUS_ID, LISTING_ID, SESSION_ID, USER_ID
from vitrine.functions import pack_id, unpack_id
from vitrine.session import stored

HOT_SHARE = 1000
SPREAD = 1024
SALTS = 8
# Columns with long ids, packed on their way through a join.
IDS = (LISTING_ID, USER_ID, ANONYMOUS_ID, SESSION_ID, "unified_user_id")


def _texts(df: DataFrame, *names: str) -> list[str]:
    """The text columns of ``df`` that are named."""
    return [c for c, t in df.dtypes if t == "string" and c in names]


def hot_keys(weights: DataFrame, key: str, weight: str, share: int = HOT_SHARE) -> DataFrame:
    """The keys that hold at least one row in ``share``; there are at most ``share`` of them.

    ``weights`` has one row per key with its row count in ``weight``.
    """
    total = weights.agg(F.sum(weight)).scalar()
    return weights.where(F.col(weight) * F.lit(share) >= total).select(key)


def heaviest(df: DataFrame, key: str, share: int = HOT_SHARE) -> DataFrame:
    """The hot keys of ``df``, counted from its rows.

    They are stored, since a join reads them twice and would otherwise move all keys for each reading.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return stored(counts.where(F.col("_rows") * F.lit(share) >= total).select(key), "hot-keys")


def skew_safe_join(
    big: DataFrame,
    dim: DataFrame,
    big_key: str,
    dim_key: str,
    hot: DataFrame,
    how: str = "left",
    null_safe: bool = False,
    spread_by: Sequence[str] | None = None,
    spread: int = SPREAD,
) -> DataFrame:
    """Join ``dim`` (one row per key) to ``big`` on ``big_key == dim_key``, ``how`` being
    ``'left'`` or ``'inner'``; ``null_safe`` makes NULL match NULL.

    ``hot`` is a one-column table of a bounded number of keys (see :func:`hot_keys`). The rows of
    hot keys are spread by a hash of ``spread_by``, all columns unless given; naming a few that the
    job reads anyway keeps the others out of the scan. Returns the columns of ``big`` followed by
    the other columns of ``dim``.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    attrs = [c for c in dim.columns if c != dim_key]
    key_type = dict(dim.dtypes)[dim_key]
    hot_keys_only = hot.select(F.col(hot.columns[0]).cast(key_type).alias(dim_key))
    hot_dim = dim.join(F.broadcast(hot_keys_only), dim[dim_key].eqNullSafe(hot_keys_only[dim_key]), "left_semi")
    hot_dim = hot_dim.select(F.col(dim_key).alias("_d_key"), F.lit(True).alias("_h_hit"), *[F.col(a).alias(f"_h_{a}") for a in attrs])
    # A hot key that ``dim`` lacks is hot all the same: its rows must not meet in one task to find nothing.
    named = hot_keys_only.select(F.col(dim_key).alias("_h_key"), F.lit(True).alias("_h_hot"))
    hot_side = named.join(hot_dim, F.col("_h_key").eqNullSafe(F.col("_d_key")), "left").drop("_d_key")
    # `hot_side` has at most as many rows as `hot`.
    probe = big[big_key].eqNullSafe(hot_side["_h_key"]) if null_safe else big[big_key] == hot_side["_h_key"]
    tagged = big.join(F.broadcast(hot_side), probe, "left")

    is_hot = F.col("_h_hot").isNotNull()
    raw_key = pack_id(F.col(big_key).cast("string"))
    hashable = [F.col(c) for c, t in big.dtypes if "map<" not in t and (spread_by is None or c in spread_by)]
    # No packed id begins with this byte.
    spread_key = F.concat(F.lit(b"\x02"), F.pmod(F.xxhash64(*hashable), F.lit(spread)).cast("string").cast("binary"))
    if null_safe:
        shuffle_key = F.when(is_hot, spread_key).otherwise(F.coalesce(raw_key, F.lit(b"")))
        shuffle_null = F.when(is_hot, F.lit(False)).otherwise(F.col(big_key).isNull())
    else:
        shuffle_key = F.when(is_hot | F.col(big_key).isNull(), spread_key).otherwise(raw_key)
        shuffle_null = F.lit(False)
    ids = _texts(big, big_key, *IDS)
    tagged = tagged.withColumns({"_s_key": shuffle_key, "_s_null": shuffle_null}).withColumns({c: pack_id(c) for c in ids})

    cold_side = dim.select(
        F.coalesce(pack_id(F.col(dim_key).cast("string")), F.lit(b"")).alias("_c_key"),
        (F.col(dim_key).isNull() if null_safe else F.lit(False)).alias("_c_null"),
        F.lit(True).alias("_c_hit"),
        *[F.col(a).alias(f"_c_{a}") for a in attrs],
    )
    if not null_safe:
        cold_side = cold_side.where(F.col(dim_key).isNotNull())
    joined = tagged.join(
        cold_side, (tagged["_s_key"] == cold_side["_c_key"]) & (tagged["_s_null"] == cold_side["_c_null"]), "left"
    )
    if how == "inner":
        joined = joined.where(F.col("_h_hit").isNotNull() | F.col("_c_hit").isNotNull())
    merged = [F.when(is_hot, F.col(f"_h_{a}")).otherwise(F.col(f"_c_{a}")).alias(a) for a in attrs]
    return joined.select(*[unpack_id(c).alias(c) if c in ids else F.col(c) for c in big.columns], *merged)


def salted_join(big: DataFrame, dim: DataFrame, key: str, spread_by: Sequence[str], salts: int = SALTS, how: str = "inner") -> DataFrame:
    """Join ``dim`` (one narrow row per key) to ``big`` on ``key``, each key dealt to ``salts`` tasks.

    Unlike :func:`skew_safe_join` it needs no count of the keys first, so ``big`` can be a raw export that
    is costly to read; ``dim`` is repeated ``salts`` times instead. ``spread_by`` names columns of ``big``
    that tell a key's rows apart.
    """
    ids = _texts(big, key, *IDS)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts))).withColumns({c: pack_id(c) for c in ids})
    keyed = dim.withColumn(key, pack_id(key)) if key in ids else dim
    repeated = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt").withColumns({c: unpack_id(c) for c in ids})
