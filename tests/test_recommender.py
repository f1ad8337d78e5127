"""The next-listing model: well-formed output and held-out accuracy against simpler models."""

import pytest
from pyspark.sql import functions as F

from tests import support as S
from vitrine.columns import LISTING_ID
from vitrine.operators.recommender import  session_transitions, train_next_listing
from vitrine.plans.common import read_table
from vitrine.plans.recommender import located_steps


def test_transitions_on_a_small_session(spark):
    events = spark.createDataFrame(
        [(1, 10, "2024-01-01 00:00:01", "VIEW"), (1, 10, "2024-01-01 00:00:02", "VIEW"), (1, 11, "2024-01-01 00:00:03", "VIEW"),
         (1, 12, None, "LEAD"), (2, 10, "2024-01-01 00:00:01", "VIEW")],
        "session_id long, listing_id long, event_ts string, event_type string",
    ).withColumn("event_ts", F.col("event_ts").cast("timestamp"))
    got = sorted((r["listing_id"], r["next_listing_id"], r["from_end"]) for r in session_transitions(events).collect())
    assert got == [(10, 11, 2), (11, 12, 1)]


def test_a_listing_keeps_to_its_own_next_listing(spark):
    # Listing 1 is nearly always followed by 2, which no other listing is; a third of the rest go on to 9.
    steps = [(1, 2)] * 9 + [(1, 9)] + [(s, 9) for s in range(20, 60)] + [(s, s + 1) for s in range(60, 140)]
    transitions = spark.createDataFrame(steps, "listing_id long, next_listing_id long")
    model = train_next_listing(transitions, k=3).collect()
    assert {(r["listing_id"], r["next_listing_id"]) for r in model if r["rank"] == 1} >= {(1, 2), (20, 9)}
    assert all(r["listing_id"] != r["next_listing_id"] for r in model)


def test_steps_carry_numbers_in_the_order_of_listing_ids(spark):
    """Ids are long texts: steps that carried them would move several times as much."""
    tables = [read_table(spark, S.data_dir("sf0.001"), name) for name in ("interactions", "listing_versions")]
    assert dict(located_steps(*tables).dtypes) == {"listing_id": "bigint", "next_listing_id": "bigint", "from_end": "int"}
    # Made-up events at one time: their order is that of the ids, not that in which they came.
    events = [(li, "u", "v", "s", "1700000000000", "VIEW", None, None, None, None, None, "2024-01-01") for li in ("b", " c", "a", "x")]
    events = spark.createDataFrame(events, ", ".join(f"{c} string" for c in tables[0].columns))
    versions = tables[1].limit(0).unionByName(
        spark.createDataFrame([(li, "ACTIVE", "s", "c", "n") for li in ("c", " c", "b", "a")], f"{LISTING_ID} string, status string, state string, city string, neighborhood string"),
        allowMissingColumns=True,
    )
    got = located_steps(events, versions).orderBy("from_end").collect()
    assert [(r["listing_id"], r["next_listing_id"], r["from_end"]) for r in got] == [(3, 4, 1), (2, 3, 2)]
