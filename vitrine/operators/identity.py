"""Resolve anonymous visitor ids to logged-in users.

Everything here derives from one aggregate: events reduced to ``(visitor, user)`` pairs with an
event count and the earliest event time. That reduction combines map-side, so a shared device id
that carries a large share of all events is pre-aggregated before any shuffle. Every per-visitor
answer (user histogram, collision filter, smallest or most frequent user, earliest-user fill) is
a second aggregate over the pairs, and the unified user is one left join back to the events.

A NULL visitor id is a group of its own, as in Spark's ``groupBy``. It never resolves to a user,
but it does get a fill user, which is joined back with a null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.skew import HOT_SHARE, hot_keys, skew_safe_join

COLLISION_LIMIT = 7
STRATEGIES = ("min_id", "most_frequent")


def visitor_user_pairs(events: DataFrame, anonymous: str, user: str, ts: str = "event_ts", also: Sequence[Column] = ()) -> DataFrame:
    """One row per ``(visitor, user)`` seen together, user NULL included.

    Columns: ``anonymous_id, user_id, n_events, first_ts`` (earliest non-NULL event time), then the
    aggregates in ``also``.
    """
    return events.groupBy(F.col(anonymous).alias("anonymous_id"), F.col(user).alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(ts).alias("first_ts"),
        *also,
    )


def visitor_profiles(pairs: DataFrame) -> DataFrame:
    """Per visitor: events, distinct users, the smallest and the most frequent user, and the fill user.

    ``fill_user`` is the user of the visitor's earliest event that has a user, ordered by event time
    (NULL last) and then by user id. ``top_user`` has the most events, ties to the smallest id.
    """
    u = F.col("user_id")
    no_user = u.isNull()
    return pairs.groupBy("anonymous_id").agg(
        F.sum("n_events").alias("n_rows"),
        F.count(u).cast("int").alias("n_users"),
        F.min(u).alias("min_user"),
        F.min_by(u, F.struct(no_user, -F.col("n_events"), u)).alias("top_user"),
        F.min_by(u, F.struct(no_user, F.col("first_ts").isNull(), F.col("first_ts"), u)).alias("fill_user"),
    )


def visitor_user_counts(pairs: DataFrame) -> DataFrame:
    """Per visitor: a map from each non-NULL user to its event count, and the map's size.

    The map is the answer itself, so a visitor seen with many users produces one wide row.
    """
    entry = F.when(F.col("user_id").isNotNull(), F.struct("user_id", "n_events"))
    return pairs.groupBy("anonymous_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("user_counts"),
        F.count("user_id").cast("int").alias("n_users"),
    )


def collision_filter(profiles: DataFrame, limit: int = COLLISION_LIMIT) -> DataFrame:
    """Visitors seen with at most ``limit`` distinct users, zero included."""
    return profiles.where(F.col("n_users") <= limit)


def identity_map(profiles: DataFrame, strategy: str = "min_id", limit: int = COLLISION_LIMIT) -> DataFrame:
    """``(anonymous_id, id)`` for visitors within the collision limit.

    ``strategy='min_id'`` picks the smallest user id string; ``'most_frequent'`` the user with the
    most events, ties to the smallest id. Visitors with no user get NULL.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    chosen = F.col("min_user") if strategy == "min_id" else F.col("top_user")
    return collision_filter(profiles, limit).select("anonymous_id", chosen.alias("id"))


def unify_users(
    events: DataFrame,
    profiles: DataFrame,
    anonymous: str,
    user: str,
    strategy: str = "min_id",
    fill: bool = True,
    limit: int = COLLISION_LIMIT,
    out: str = "unified_user_id",
    hot_share: int = HOT_SHARE,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out`` = own user, else the resolved user, else the fill user, else the visitor id.

    A visitor resolves when its id is non-NULL and it has 1 to ``limit`` users. The fill applies
    to every visitor, whatever its number of users, NULL ids included; ``fill=False`` skips it.
    Visitors with at least one event in ``hot_share`` are joined by broadcast, so a shared device
    id does not load one task with its events; ``spread_by`` names columns that tell them apart.
    Only events without an own user are moved to their visitor, so ``events`` are read twice: pass
    stored rows where they are costly to make.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    chosen = F.col("min_user") if strategy == "min_id" else F.col("top_user")
    resolvable = F.col("anonymous_id").isNotNull() & F.col("n_users").between(1, limit)
    per_visitor = profiles.select(
        F.col("anonymous_id").alias("_anon"),
        F.when(resolvable, chosen).alias("_resolved"),
        (F.col("fill_user") if fill else F.lit(None).cast("string")).alias("_fill"),
    )
    hot = hot_keys(profiles, "anonymous_id", "n_rows", hot_share)
    logged_in = events.where(F.col(user).isNotNull()).withColumn(out, F.col(user))
    others = events.where(F.col(user).isNull())
    joined = skew_safe_join(others, per_visitor, anonymous, "_anon", hot, "left", null_safe=True, spread_by=spread_by)
    unified = F.coalesce(F.col("_resolved"), F.col("_fill"), F.col(anonymous))
    return joined.withColumn(out, unified).drop("_resolved", "_fill").unionByName(logged_in)
