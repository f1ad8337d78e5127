"""Streaming jobs on small hand-written day folders: lateness, identity state, restarts."""

import csv
import datetime as dt
import os

from vitrine.columns import INTERACTION_COLUMNS
from vitrine.streaming import events as streams
from vitrine.streaming.identity import identity_map_stream, read_identity_map


def epoch_ms(day: str, hour: int = 12) -> str:
    moment = dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)
    return str(int(moment.timestamp() * 1000))


def write_day(source, day, rows, name="part.csv"):
    """One arriving CSV file of made-up interaction rows for arrival day ``day``."""
    folder = os.path.join(source, f"day-{day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(INTERACTION_COLUMNS)
        for r in rows:
            full = {c: "" for c in INTERACTION_COLUMNS}
            full.update(r)
            full["dt"] = day
            writer.writerow([full[c] for c in INTERACTION_COLUMNS])


def test_event_day_counts_accept_three_days_of_lateness(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_day(source, "2024-01-10", [{"collector_timestamp": epoch_ms("2024-01-10"), "event_type": "VIEW"}] * 2)
    streams.event_day_counts_stream(spark, f"{source}/*", sink, ckpt).awaitTermination()
    write_day(source, "2024-01-13", [
        {"collector_timestamp": epoch_ms("2024-01-10"), "event_type": "VIEW"},
        {"collector_timestamp": epoch_ms("2024-01-09"), "event_type": "VIEW"},
        {"collector_timestamp": epoch_ms("2024-01-13"), "event_type": "LEAD"},
        {"collector_timestamp": "NaN", "event_type": "VIEW"},
    ])
    streams.event_day_counts_stream(spark, f"{source}/*", sink, ckpt).awaitTermination()
    got = {r["event_day"]: (r["events"], r["late"]) for r in streams.read_batch_log(spark, sink, ["event_day"]).collect()}
    assert got == {dt.date(2024, 1, 10): (3, 1), dt.date(2024, 1, 13): (1, 0)}


def test_event_day_counts_keep_late_files_and_survive_a_wrong_clock(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    row = lambda day: {"collector_timestamp": epoch_ms(day), "event_type": "VIEW"}
    waves = [("2024-01-10", [row("2024-01-10")] * 5 + [row("2030-01-01")]), ("2024-01-13", [row("2024-01-13")]), ("2024-01-13", [row("2024-01-10")] * 2)]
    for k, (day, rows) in enumerate(waves):
        write_day(source, day, rows, f"part{k}.csv")
        streams.event_day_counts_stream(spark, f"{source}/*", sink, ckpt).awaitTermination()
    got = {r["event_day"]: (r["events"], r["late"]) for r in streams.read_batch_log(spark, sink, ["event_day"]).collect()}
    assert got == {dt.date(2024, 1, 10): (7, 2), dt.date(2024, 1, 13): (1, 0), dt.date(2030, 1, 1): (1, 0)}


def test_identity_map_drops_visitors_past_the_limit(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up listing, visitor and user ids for the test.
    listing = spark.createDataFrame([("L1",)], "anonymized_listing_id string")
    first = [{"anonymized_listing_id": "L1", "anonymized_anonymous_id": "shared", "anonymized_user_id": f"u{i}"} for i in range(5)]
    first += [{"anonymized_listing_id": "L1", "anonymized_anonymous_id": " a1 ", "anonymized_user_id": "u9"},
              {"anonymized_listing_id": "L1", "anonymized_anonymous_id": "a2", "anonymized_user_id": ""},
              {"anonymized_listing_id": "L2", "anonymized_anonymous_id": "a3", "anonymized_user_id": "u1"}]
    write_day(source, "2024-01-01", first)
    identity_map_stream(spark, f"{source}/*", listing, sink, ckpt).awaitTermination()
    assert {r[0]: r[1] for r in read_identity_map(spark, sink).collect()} == {"shared": "u0", "a1": "u9", "a2": None}

    write_day(source, "2024-01-02", [{"anonymized_listing_id": "L1", "anonymized_anonymous_id": "shared", "anonymized_user_id": f"v{i}"} for i in range(3)]
              + [{"anonymized_listing_id": "L1", "anonymized_anonymous_id": "a1", "anonymized_user_id": "u0"}])
    identity_map_stream(spark, f"{source}/*", listing, sink, ckpt).awaitTermination()
    assert {r[0]: r[1] for r in read_identity_map(spark, sink).collect()} == {"a1": "u0", "a2": None}


def test_identity_stream_stores_each_pair_once(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up ids for the test; the visitor without an id is one visitor.
    listing = spark.createDataFrame([("L1",)], "anonymized_listing_id string")
    event = lambda visitor, user: {"anonymized_listing_id": "L1", "anonymized_anonymous_id": visitor, "anonymized_user_id": user}
    for day in ("2024-01-01", "2024-01-02"):
        write_day(source, day, [event("a", "u2"), event("a", ""), event(" ", "u1"), event("", "u1")] * 3)
        identity_map_stream(spark, f"{source}/*", listing, sink, ckpt).awaitTermination()
    assert sorted(map(str, (tuple(r) for r in spark.read.parquet(sink).collect()))) == ["('a', 'u2')", "('a', None)", "(None, 'u1')"]
    assert {r[0]: r[1] for r in read_identity_map(spark, sink).collect()} == {"a": "u2", None: "u1"}


def test_ingest_keeps_repeated_rows_and_late_files(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    row = {"anonymized_listing_id": " L1 ", "collector_timestamp": "", "event_type": "VIEW"}
    write_day(source, "2024-01-01", [row, row])
    streams.ingest_events(spark, f"{source}/*", sink, ckpt).awaitTermination()
    write_day(source, "2024-01-02", [row])
    write_day(source, "2024-01-01", [row], name="late.csv")
    streams.ingest_events(spark, f"{source}/*", sink, ckpt).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert sorted(str(r["dt"]) for r in rows) == ["2024-01-01", "2024-01-01", "2024-01-01", "2024-01-02"]
    assert {r["anonymized_listing_id"] for r in rows} == {"L1"}
    assert {r["event_ts"] for r in rows} == {dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)}


def test_replayed_batch_overwrites_its_own_output(spark, tmp_path):
    sink = str(tmp_path / "log")
    write = streams.batch_log_writer(sink)
    first = spark.createDataFrame([("2024-01-01", 2)], "dt string, count long")
    write(first, 0)
    write(spark.createDataFrame([("2024-01-01", 5), ("2024-01-02", 1)], "dt string, count long"), 1)
    write(spark.createDataFrame([("2024-01-01", 5), ("2024-01-02", 1)], "dt string, count long"), 1)
    got = sorted(tuple(r) for r in streams.read_batch_log(spark, sink, ["dt"]).collect())
    assert got == [("2024-01-01", 5), ("2024-01-02", 1)]
    assert spark.read.parquet(sink).count() == 3
