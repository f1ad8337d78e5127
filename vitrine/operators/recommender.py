"""A sequential next-listing recommender trained on session sequences.

The model is first-order: for each listing, the listings that sessions visited next, ranked by how
often that transition occurred. Training is a window ``lead`` within each session (events ordered
by time, NULLs last, then listing and type), a grouped count per ``(listing, next listing)`` with
map-side combining, and a top-k window per listing. Evaluation holds out each session's last
transition and measures how often the held-out next listing is among the model's top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How strongly popularity pulls, for each distinct next listing seen after a listing.
SMOOTHING = 8.0


def session_transitions(
    events: DataFrame,
    session: str = "session_id",
    item: str = "listing_id",
    ts: str = "event_ts",
    kind: str = "event_type",
) -> DataFrame:
    """Consecutive ``(listing_id, next_listing_id)`` steps of each session, with the step position
    counted from the session's end (``from_end = 1`` is the last step). Repeated views of the same
    listing are not steps."""
    order = [F.col(ts).asc_nulls_last(), F.col(item), F.col(kind)]
    w = Window.partitionBy(session).orderBy(*order)
    steps = events.select(
        F.col(session).alias("session_id"),
        F.col(item).alias("listing_id"),
        F.lead(item).over(w).alias("next_listing_id"),
        F.row_number().over(w).alias("_pos"),
    ).where(F.col("next_listing_id").isNotNull() & (F.col("next_listing_id") != F.col("listing_id")))
    back = Window.partitionBy("session_id").orderBy(F.desc("_pos"))
    return steps.withColumn("from_end", F.row_number().over(back)).drop("_pos")


def holdout_split(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training steps and held-out steps (each session's last step, for sessions with two or more)."""
    sizes = transitions.groupBy("session_id").agg(F.count(F.lit(1)).alias("_steps"))
    marked = transitions.join(sizes, "session_id")
    test = marked.where((F.col("from_end") == 1) & (F.col("_steps") >= 2)).drop("_steps")
    train = marked.where(~((F.col("from_end") == 1) & (F.col("_steps") >= 2))).drop("_steps")
    return train, test


def popularity(transitions: DataFrame) -> DataFrame:
    """``(next_listing_id, popularity)``: each next listing's share of all steps."""
    counts = transitions.groupBy("next_listing_id").agg(F.count(F.lit(1)).alias("_n"))
    total = transitions.agg(F.count(F.lit(1))).scalar()
    return counts.select("next_listing_id", (F.col("_n") / total).alias("popularity"))


def popularity_baseline(transitions: DataFrame, k: int = 10) -> DataFrame:
    """For every listing the ``k`` most popular next listings other than itself."""
    top = popularity(transitions).orderBy(F.desc("popularity"), "next_listing_id").limit(k + 1)
    # One more than k popular listings, so that k are left without the listing itself.
    offered = transitions.select("listing_id").distinct().crossJoin(F.broadcast(top)).where("next_listing_id != listing_id")
    order = Window.partitionBy("listing_id").orderBy(F.desc("popularity"), "next_listing_id")
    return offered.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def train_next_listing(transitions: DataFrame, k: int = 10, smoothing: float = SMOOTHING) -> DataFrame:
    """Top ``k`` next listings per listing: ``(listing_id, next_listing_id, transitions,
    probability, rank)``.

    Candidates are the listing's observed next listings and the ``k`` most popular others.
    ``probability`` is ``(transitions + s * popularity) / (outgoing steps + s)``, where ``s`` is
    ``smoothing`` times the listing's number of distinct next listings: a listing that is nearly
    always followed by the same few keeps to them, and one whose next listing has been new each
    time leans on popularity. ``rank`` orders by it.
    """
    counts = transitions.groupBy("listing_id", "next_listing_id").agg(F.count(F.lit(1)).alias("transitions"))
    fills = popularity_baseline(transitions, k).select("listing_id", "next_listing_id", F.lit(0).cast("bigint").alias("transitions"))
    merged = counts.unionByName(fills).groupBy("listing_id", "next_listing_id").agg(F.sum("transitions").alias("transitions"))
    merged = merged.join(popularity(transitions), "next_listing_id")
    by_listing = Window.partitionBy("listing_id")
    outgoing = F.sum("transitions").over(by_listing)
    pull = F.lit(smoothing) * F.count_if(F.col("transitions") > 0).over(by_listing)
    probability = (F.col("transitions") + pull * F.col("popularity")) / (outgoing + pull)
    scored = merged.select("listing_id", "next_listing_id", "transitions", probability.alias("probability"))
    order = by_listing.orderBy(F.desc("probability"), F.col("next_listing_id"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def hit_rate(model: DataFrame, test: DataFrame) -> DataFrame:
    """One row: held-out steps, hits (next listing among the model's top k) and the hit rate."""
    hits = test.join(
        model.select("listing_id", "next_listing_id", F.lit(1).alias("_hit")), ["listing_id", "next_listing_id"], "left"
    )
    return hits.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count("_hit").alias("hits"),
        F.try_divide(F.count("_hit").cast("double"), F.count(F.lit(1))).alias("hit_rate"),
    )


def evaluated(steps: DataFrame, k: int = 10) -> DataFrame:
    """Hit rates of two next-listing recommenders on each session's last step, trained on all others.

    ``steps`` is as :func:`session_transitions` gives it. After listing ``a``, ``transition`` orders listings
    ``b`` by ``N * n(a,b) + d(a) * n(b)`` and ``popularity`` by ``n(b)``, where ``n`` counts the ``N``
    training steps and ``d(a)`` the distinct listings after ``a``, at least 1. Ties go to the smaller id.
    """
    test, train = steps.where("from_end = 1"), steps.where("from_end > 1")
    pairs = train.groupBy("listing_id", "next_listing_id").agg(F.count(F.lit(1)).alias("_both"))
    into = pairs.groupBy("next_listing_id").agg(F.sum("_both").alias("_into"))
    after = pairs.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_after"))
    total = pairs.agg(F.sum("_both")).scalar()
    # A listing that never followed `a` is behind every more popular one, so k + 1 of them are enough.
    popular = into.orderBy(F.desc("_into"), "next_listing_id").limit(k + 1)
    asked = test.select("listing_id").distinct()
    offered = asked.crossJoin(F.broadcast(popular)).where("listing_id != next_listing_id")
    seen = pairs.join(asked, "listing_id", "left_semi").join(into, "next_listing_id")
    both = offered.withColumn("_both", F.lit(0).cast("long")).unionByName(seen.select("listing_id", "next_listing_id", "_into", "_both"))
    both = both.groupBy("listing_id", "next_listing_id").agg(F.max("_into").alias("_into"), F.max("_both").alias("_both")).join(after, "listing_id", "left")
    values = {
        "transition": (both, total * F.col("_both") + F.coalesce("_after", F.lit(1)) * F.col("_into")),
        "popularity": (offered, F.col("_into")),
    }
    rows = []
    for name, (candidates, value) in values.items():
        best = Window.partitionBy("listing_id").orderBy(value.desc(), "next_listing_id")
        model = candidates.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
        rows.append(hit_rate(model, test).select(F.lit(name).alias("recommender"), F.col("held_out").alias("steps"), "hits", "hit_rate"))
    return rows[0].unionByName(rows[1])
