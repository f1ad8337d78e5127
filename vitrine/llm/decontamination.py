"""Find benchmark passages in training text by winnowing.

The fingerprint of a 13-word window is the smallest hash among its 5-word runs, so two texts that
share 13 words always share a fingerprint. The fingerprints of documents and benchmark are joined
as tables, each with its whole window, which extends the hit to all 13 words. An item of fewer
than 13 words is one window and its own fingerprint.

A bit array of fixed size tells which windows the benchmark may hold, so few others leave the
documents. A wrong bit costs some traffic, never a result, and no text of either table reaches
the calling program.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vitrine.llm import arrow
from vitrine.llm.marks import marks_of, may_hold
from vitrine.llm.words import ALPHANUMERIC, Words, slices, sliding
from vitrine.operators.skew import salted_join
from vitrine.session import stored

WINDOW = 13
GRAM = 5
#: A document is contaminated when at least one word in so many is part of a benchmark window.
MOST_PER_HIT = 20
_DOCUMENT = ["_row_key", "_row_check"]


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and hash of the ``length`` words that start at each word, and whether they lie in one text."""
    hashes, valid = words.runs(length)
    if length < WINDOW or not len(hashes):
        return hashes, hashes, valid
    return sliding(words.runs(GRAM)[0], WINDOW - GRAM + 1, np.minimum), hashes, valid


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the benchmark with its item and its length in words."""
    for batch in batches:
        ids = batch.column("item_id")
        for at, _, words in slices(batch.column("text"), ALPHANUMERIC):
            owner = words.owner()
            for length in range(1, WINDOW + 1):
                prints, hashes, valid = windows(words, length)
                whole = valid if length == WINDOW else valid & (words.counts[owner[: len(hashes)]] == length)
                item = ids.take(pa.array(at + owner[: len(hashes)][whole]))
                columns = [pa.array(prints[whole].view(np.int64)), pa.array(hashes[whole].view(np.int64)), pa.array(np.full(whole.sum(), length)), item]
                yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", "window", "length", "item_id"])


def _candidates(benchmark, lengths: list[int], text: str, keep: list[str]):
    """Add to each document its number of words, and its windows that the benchmark may hold."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = benchmark.value
        for batch in batches:
            for at, to, words in slices(batch.column(text), ALPHANUMERIC):
                found = [np.zeros((0, 4), np.int64)]
                for length in lengths:
                    prints, hashes, valid = windows(words, length)
                    start = np.flatnonzero(may_hold(known, hashes) & valid)
                    found.append(np.column_stack([start, np.full(len(start), length), prints[start].view(np.int64), hashes[start].view(np.int64)]))
                rows = np.concatenate(found)
                rows = rows[np.argsort(rows[:, 0], kind="stable")]
                first = np.searchsorted(rows[:, 0], words.first)
                rows[:, 0] -= np.repeat(words.first[:-1], np.diff(first))
                fields = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(4)], ["start", "length", "fingerprint", "window"])
                maybe = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), fields)
                yield arrow.with_columns(batch.slice(at, to - at), keep, {"n_words": words.counts, "_maybe": maybe})

    return candidates


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the windows of each document that touch or overlap: first word and end of each stretch."""
    for batch in batches:
        spans = []
        for found in batch.column("found"):
            start, length = (found.values.field(k).to_numpy() for k in range(2))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate((start + length)[order])
            new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
            spans.append(np.column_stack([start[new], end[np.append(new[1:], len(end)) - 1]]).ravel())
        yield arrow.with_columns(batch, [*_DOCUMENT, "item_ids"], {"hit_spans": pa.array(spans, pa.list_(pa.int64()))})


def _hits(maybe: DataFrame, items: DataFrame) -> DataFrame:
    """The stretches and items of every document that holds a benchmark window."""
    key = F.struct("fingerprint", "window", "length").alias("key")
    maybe = maybe.select(*_DOCUMENT, F.explode("_maybe").alias("at")).select(*_DOCUMENT, "at.*").select(*_DOCUMENT, "start", key)
    # Only items met somewhere are repeated for the join, which deals a window that many documents hold to many tasks.
    met = items.select(key, "item_id").distinct().join(maybe.select("key").distinct(), "key", "left_semi")
    hits = salted_join(maybe, met, "key", _DOCUMENT, salts=32).groupBy(*_DOCUMENT)
    hits = hits.agg(F.collect_set(F.struct("start", "key.length")).alias("found"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return hits.mapInArrow(_merged, "_row_key long, _row_check long, item_ids array<string>, hit_spans array<long>")


def marked(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add to every document (``doc_id``, ``text``) what it shares with the benchmark (``item_id``, ``text``).

    Returns the ``keep`` columns (all unless given), then ``n_words``; ``hit_spans``, first word and
    end of each stretch inside benchmark windows, one after the other; ``item_ids``, the items
    found, sorted; ``n_hit``, words inside the stretches; ``contaminated``, whether those are at
    least a twentieth of the words. Columns of ``docs`` with these names are replaced. A null or
    empty text has no words and is clean, repeated rows are judged alike, items without an id are
    found but not listed, and an empty benchmark finds nothing.
    """
    own = [c for c in docs.columns if c not in {"n_words", "hit_spans", "item_ids", "n_hit", "contaminated"}]
    keep = [c for c in own if keep is None or c in keep]
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items = stored(items.mapInArrow(_item_windows, "fingerprint long, window long, length long, item_id string"), "benchmark-windows")
    # At most 13 lengths.
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    known = docs.sparkSession.sparkContext.broadcast(marks_of(items, "window"))

    # Two hashes name a row; equal rows have equal results.
    names = {"_row_key": F.xxhash64("doc_id", text), "_row_check": F.xxhash64(text, F.lit(1), "doc_id")}
    rows = docs.select(*own, *[c.alias(name) for name, c in names.items()])
    fields = ["start", "length", "fingerprint", "window"]
    added = {"n_words": LongType(), "_maybe": ArrayType(StructType([StructField(c, LongType()) for c in fields]))}
    carried = [*keep, *_DOCUMENT]
    rows = stored(rows.mapInArrow(_candidates(known, lengths, text, carried), arrow.extended(rows.schema, carried, added)), "benchmark-candidates")
    found = rows.drop("_maybe").join(_hits(rows.select(*_DOCUMENT, "_maybe"), items), _DOCUMENT, "left")
    spans, ids = (F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c) for c, kind in (("hit_spans", "long"), ("item_ids", "string")))
    found = found.select(*keep, "n_words", spans, ids)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, at: at - total)
    found = found.withColumn("n_hit", n_hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (MOST_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found in it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = marked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
