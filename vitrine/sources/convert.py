"""Convert raw CSV exports to Parquet once, with the schema stored beside the data.

Gzip CSV cannot be split, so every later job that reads it is limited to one task per file.
Converting once gives splittable, columnar Snappy Parquet with predicate pushdown and column
pruning. The schema is written next to the data as DDL text (``_schema.ddl``) and as JSON
(``_schema.json``); readers use a ``*.parquet`` pattern so those files are never read as data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources import fs
from vitrine.sources.csv import read_raw_csv

SCHEMA_DDL = "_schema.ddl"
SCHEMA_JSON = "_schema.json"


def convert(spark: SparkSession, source: str | list[str], target: str, multiline: bool = True) -> DataFrame:
    """Read CSV exports as strings, write Snappy Parquet to ``target`` with its schema files, and
    return the data read back from the Parquet files only."""
    raw = read_raw_csv(spark, source, multiline=multiline)
    raw.write.mode("overwrite").option("compression", "snappy").parquet(target)
    fs.write_text(spark, f"{target}/{SCHEMA_DDL}", raw.schema.toDDL() + "\n")
    fs.write_text(spark, f"{target}/{SCHEMA_JSON}", json.dumps(raw.schema.jsonValue(), indent=2) + "\n")
    return read_converted(spark, target)


def read_converted(spark: SparkSession, target: str) -> DataFrame:
    """Read a converted table through a pattern that matches only its Parquet files."""
    return spark.read.parquet(f"{target}/*.parquet")
