"""Where jobs keep their outputs and intermediate tables.

Jobs write under the shared folder the session names in ``spark.checkpoint.dir``, which must be
storage that every executor can reach. A session without one is an error: a machine-local folder
would not survive the loss of that machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder when building the session; jobs write there")
    return str(configured).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/vitrine/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    What follows starts from stored rows, so a lost executor never repeats the work before.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
