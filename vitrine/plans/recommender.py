"""Training the next-listing recommender on the pipeline's processed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import LISTING_ID, SESSION_ID
from vitrine.operators.recommender import evaluated, hit_rate, holdout_split, popularity_baseline, session_transitions, train_next_listing
from vitrine.plans.common import located_listing_ids, located_unified_events, read_table
from vitrine.plans.keymaps import numbered_in_order
from vitrine.plans.pipeline import read_events, run_on_tables
from vitrine.session import stored
from vitrine.sources.parquet import write_table


def sequential_recommender_training(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Train the next-listing model on processed events' session sequences and write it.

    Each session's last step is held out; the model is trained on the other steps and written to
    ``next_listing_model``, with its held-out hit rate and that of plain popularity in
    ``next_listing_evaluation``.
    """
    out = run_on_tables(spark, folder, "sequential_recommender_training")
    steps_path = f"{out.root}/session_steps"
    write_table(session_transitions(read_events(spark, out)), steps_path)
    train, test = holdout_split(spark.read.parquet(steps_path))
    model_path = f"{out.root}/next_listing_model"
    write_table(train_next_listing(train, k), model_path)
    model = spark.read.parquet(model_path)
    popular = hit_rate(popularity_baseline(train, k), test).select(F.col("hit_rate").alias("popularity_hit_rate"))
    write_table(hit_rate(model, test).crossJoin(popular), f"{out.root}/next_listing_evaluation")
    return model


def located_steps(interactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Steps between located listings within the sessions of events that have a user and a time.

    Listings are numbered in the order of their ids, so ties fall as they would by id, and events and
    steps move with a short number in place of the long id.
    """
    numbers = numbered_in_order(located_listing_ids(versions), LISTING_ID, "listing")
    events = located_unified_events(interactions, versions, ["listing", SESSION_ID, "event_type", "event_ts"], numbers)
    kept = events.where(F.col("unified_user_id").isNotNull() & F.col(SESSION_ID).isNotNull() & F.col("event_ts").isNotNull())
    return session_transitions(kept, SESSION_ID, "listing").drop("session_id")


def next_listing_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out hit rates of the transition and the popularity recommender over sessions of located listings."""
    tables = [read_table(spark, folder, name) for name in ("interactions", "listing_versions")]
    return evaluated(stored(located_steps(*tables), "session-steps", "zstd"))
