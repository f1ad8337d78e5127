"""Readers and writers: exact CSV round trips, schema files, overwrite by day, partition pruning,
and the lookup file with its versions."""

import datetime as dt
import gzip
import json
import os
from vitrine.sources import parquet


def sample(spark):
    # Made-up export rows: a padded id, a quoted comma, a line break, empty text and NULL.
    rows = [(" L1", 'big, "bright"', "line one\nline two", ""), ("L2", None, "x\r\ny", "v")]
    return spark.createDataFrame(rows, "id string, title string, description string, note string")


def test_overwrite_by_day_replaces_earlier_days(spark, tmp_path):
    target = str(tmp_path / "events")
    old = spark.createDataFrame([("a", "2023-12-31")], "v string, dt string")
    new = spark.createDataFrame([("b", "2024-01-01"), ("c", "2024-01-02"), ("d", "2024-01-02")], "v string, dt string")
    parquet.write_by_day(old, target)
    parquet.write_by_day(new, target)
    assert sorted(d for d in os.listdir(target) if d.startswith("dt=")) == ["dt=2024-01-01", "dt=2024-01-02"]
    day = parquet.read_day(spark, target, "2024-01-02")
    assert sorted(r["v"] for r in day.collect()) == ["c", "d"]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_merged_schema_read(spark, tmp_path):
    target = str(tmp_path / "merged")
    spark.createDataFrame([("a",)], "x string").write.parquet(target)
    spark.createDataFrame([("b", "y")], "x string, extra string").write.mode("append").parquet(target)
    rows = sorted(map(tuple, parquet.read_merged(spark, target).select("x", "extra").collect()), key=str)
    assert rows == [("a", None), ("b", "y")]


def test_read_day_of_text_days(spark, tmp_path):
    target = str(tmp_path / "days")
    parquet.write_by_day(spark.createDataFrame([("a", dt.date(2024, 3, 1))], "v string, dt date"), target)
    assert parquet.read_day(spark, target, dt.date(2024, 3, 1)).count() == 1
