"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and two documents are linked when theirs differ in at most 3. Those bits
touch at most 3 of the 8 bytes, so linked fingerprints share at least 5 bytes in place, and at least
4 of the first 7. An inverted index lists the fingerprints by every choice of 4 such bytes; within a
list the bytes that two fingerprints share are counted, and pairs with 5 or more are verified.

Copies share a fingerprint and enter the index once. A list yields a spanning tree of its links
rather than all pairs, so a large group of near copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vitrine.llm import arrow
from vitrine.llm.components import components
from vitrine.session import stored

SHINGLE = 3
SEED = 42
MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS
#: For each list of the index, which bytes of a fingerprint it is keyed by.
KEY_BYTES = list(combinations(range(7), 7 - MAX_BITS))
_PART = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash over the XXH64 of the text's 3-word shingles, A-Z as a-z; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    shingles = zip(starts, ends[SHINGLE - 1 :] or ends[-1:], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _PART):
        ones += np.unpackbits(hashes[at : at + _PART].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(text: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column(text)], np.uint64).view(np.int64)
            yield arrow.with_columns(batch, keep, {"fingerprint": found})

    return run


def tree(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all sorted, distinct fingerprints which links connect at all."""
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            differ = rest ^ one
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = (shared >= SHARED_BYTES) & (np.bitwise_count(differ) <= MAX_BITS)
            if near.any():
                found = rest[near]
                queue.extend(found)
                rest = rest[~near]
                yield from ((int(one), int(other)) for other in found)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each list of the index; the rows come sorted by list."""
    held = [np.zeros(0, np.int64)] * 3
    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate([h, np.asarray(c)]) for h, c in zip(held, batch.columns, strict=True)]
        place, key, value = held
        if not len(place):
            continue
        first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (key[1:] != key[:-1])]))
        # The last list may go on in the next batch.
        whole = len(first) if batch is None else len(first) - 1
        sizes = np.diff(np.concatenate([first, [len(place)]]))[:whole]
        links = [p for k in np.flatnonzero(sizes > 1) for p in tree(value[first[k] : first[k] + sizes[k]].view(np.uint64))]
        held = [h[first[whole] :] if whole < len(first) else h[:0] for h in held]
        found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def linked(fingerprints: DataFrame) -> DataFrame:
    """``(a, b)`` pairs that connect the distinct values of the one long column wherever links do."""
    (name,) = fingerprints.columns
    masks = [sum(0xFF << 8 * p for p in places) for places in KEY_BYTES]
    keys = F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])
    index = fingerprints.distinct().select(F.posexplode(keys).alias("place", "key"), F.col(name).alias("value"))
    index = index.select(F.col("place").cast("long"), "key", "value")
    return index.repartition("place", "key").sortWithinPartitions("place", "key", "value").mapInArrow(_links, "a long, b long").distinct()


def grouped(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates.

    Returns the ``keep`` columns (all but the text unless given), ``fingerprint`` (long),
    ``text_hash``, ``component_id`` (the smallest ``doc_id`` that links reach, the own included) and
    ``group`` (a number for the group, also where all its ids are null). Texts without words share
    fingerprint 0 and are linked like any other; repeated rows and ids stay separate rows.
    """
    own = [c for c in docs.columns if c not in {"fingerprint", "text_hash", "component_id", "group"}]
    keep = [c for c in own if c != text and (keep is None or c in keep)]
    rows = docs.select(*own, F.xxhash64(text).alias("text_hash"))
    schema = arrow.extended(rows.schema, [*keep, "text_hash"], {"fingerprint": LongType()})
    rows = stored(rows.mapInArrow(_fingerprints(text, [*keep, "text_hash"]), schema), "fingerprints")
    roots = components(linked(rows.select("fingerprint"))).select(F.col("node").alias("fingerprint"), "root")
    # One row for each distinct fingerprint from here to the last join.
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(roots, "fingerprint", "left")
    first = first.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("group"))
    least = first.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(first.join(least, "group").select("fingerprint", "component_id", "group"), "fingerprint")


def deduplicated(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest ``doc_id``, nulls last."""
    identity = ["_none", "_id", "_text"]
    named = lambda text_hash: [F.col("doc_id").isNull().alias("_none"), F.coalesce("doc_id", F.lit(0)).alias("_id"), text_hash.alias("_text")]
    first = grouped(docs, text, keep=["doc_id"]).select("group", *named(F.col("text_hash")))
    first = first.groupBy("group").agg(F.min(F.struct(*identity)).alias("first")).select("first.*").distinct()
    rows = docs.select("*", *named(F.xxhash64(text))).join(first, identity, "left_semi")
    # Rows with the same id and text can't be told apart; one of them stays.
    number = F.row_number().over(Window.partitionBy(*identity).orderBy("_id"))
    return rows.withColumn("_number", number).where("_number = 1").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = grouped(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
