"""Small file-system helpers through Hadoop's ``FileSystem``, so paths on any cluster store work.

A session without a JVM gateway (a Spark Connect client) falls back to the local file system,
which only serves local paths.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return None
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def _local(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise RuntimeError(f"no JVM file system available for {path}")
    return parsed.path if parsed.scheme else path


def exists(spark: SparkSession, path: str) -> bool:
    handle = _hadoop(spark, path)
    if handle is None:
        return os.path.exists(_local(path))
    fs, p = handle
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    handle = _hadoop(spark, path)
    if handle is None:
        local = _local(path)
        if not os.path.isdir(local):
            return []
        return sorted(d for d in os.listdir(local) if os.path.isdir(os.path.join(local, d)))
    fs, p = handle
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, replacing any file at ``path``."""
    handle = _hadoop(spark, path)
    if handle is None:
        with open(_local(path), "w", encoding="utf-8") as fh:
            fh.write(text)
        return
    fs, p = handle
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    handle = _hadoop(spark, path)
    if handle is None:
        with open(_local(path), encoding="utf-8") as fh:
            return fh.read()
    fs, p = handle
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")
