"""Judge URLs by rules, and the rest by two character models.

One Markov model learns how accepted URLs are spelled and one how rejected ones are. Each predicts
a character from up to 4 before it, leaning on shorter contexts where a longer one is rare. A URL is
blocked when the rejected model explains it better by more than a calibrated margin for each
character. Both learn and judge the host and the path. Examples are a table of judged URLs or, without
one, the URLs themselves: a host with a telling word is a rejected one.

Counts are kept in hashed cells, so a model's size is fixed however many URLs it learns from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vitrine.llm import arrow
from vitrine.llm.words import mixed, texts

#: (what to do, host and its subdomains, start of the path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words that mark a host as unwanted when they stand between dots or dashes.
TELLING = ("adult", "ads", "bet", "bets", "casino", "cheap", "gambling", "pills", "poker", "porn", "sex", "slots", "spam", "track", "viagra", "xxx")
ORDER = 4
CELLS = 1 << 20
BACK_OFF = 2.0
#: One example in so many is kept from the models and sets the margin.
CALIBRATION = 5


def parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def ruled(urls: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``rule``, the longest rule that fits ``host`` and ``path``, and its ``verdict``; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})


def _cells(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length, every character's cell with its context and the context's own cell."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    context = np.zeros(len(data), np.uint64)
    for length in range(ORDER + 1):
        if length:
            before = np.zeros(len(data), np.uint64)
            before[length:] = data[:-length]
            # A text's first characters have the start as their context.
            context = context * np.uint64(257) + np.where(place >= length, before + np.uint64(1), np.uint64(0))
        own = mixed(context * np.uint64(8) + np.uint64(length))
        yield (mixed(own + data) % np.uint64(CELLS)).astype(np.int64), (own % np.uint64(CELLS)).astype(np.int64) + CELLS


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2 * CELLS), np.int32)
    for batch in batches:
        rejected = batch.column("_rejected").to_numpy(zero_copy_only=False).astype(bool)
        for model in (0, 1):
            for pair in _cells(*texts(batch.column("_spelling").filter(pa.array(rejected == bool(model))))):
                for cells in pair:
                    counts[model] += np.bincount(cells, minlength=2 * CELLS).astype(np.int32)
    cell = np.flatnonzero(counts.ravel())
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts.ravel()[cell].astype(np.int64))], names=["cell", "n"])


def surprise(column: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Mean over a text's characters of the log of how much better the rejected model predicts them."""
    data, offsets = texts(column)
    chance = np.full((2, len(data)), 1 / 256)
    for cells, contexts in _cells(data, offsets):
        for model in (0, 1):
            chance[model] = (counts[model][cells] + BACK_OFF * chance[model]) / (counts[model][contexts] + BACK_OFF)
    total = np.concatenate([[0.0], np.cumsum(np.log(chance[1] / chance[0]))])
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def _margin(found: list) -> float:
    """The score, 0 at least, that splits the examples with the fewest errors, counting each class in full."""
    total = {k: sum(r.n for r in found if r.rejected == k) or 1 for k in (False, True)}
    best, missed, wrong, before = (2.0, 0.0), 0.0, 1.0, None
    for row in sorted(found, key=lambda r: r.score):
        if missed + wrong < best[0]:
            # Halfway between the scores on either side.
            best = (missed + wrong, row.score if before is None else (row.score + before) / 2)
        missed, wrong = (missed + row.n / total[True], wrong) if row.rejected else (missed, wrong - row.n / total[False])
        before = row.score
    return max(best[1], 0.0)


def _spelled(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and how both are spelled; the scheme, the query and the fragment are left out."""
    host, path = parts()
    rows = urls.withColumns({"host": host, "path": path})
    # Digits carry no spelling.
    return rows.withColumn("_spelling", F.regexp_replace(F.concat("host", "path"), r"[0-9]+", "0"))


def judged(
    pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, telling: tuple[str, ...] = TELLING, examples: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every row by its ``url``.

    ``examples`` has judged URLs (``url``, boolean ``rejected``); without it the ``telling`` words in the
    hosts of ``pages`` name the rejected ones. A null or malformed URL has an empty host and path and is
    allowed, repeated rows are judged alike, an empty table gives an empty one, and columns named like
    the added ones are replaced. With no rejected examples everything that no rule fits is allowed.
    """
    own = [c for c in pages.columns if c not in {"host", "path", "rule", "score", "verdict"}]
    rows = ruled(_spelled(pages.select(*own)), rules)
    if examples is None:
        told = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, telling)))
        examples = rows.select("host", "_spelling", told.alias("_rejected"))
    else:
        examples = _spelled(examples.select("url", F.col("rejected").alias("_rejected"))).where("_rejected is not null")
    examples = examples.where("host != ''")
    # All URLs of one host, numbered ones included, are either learned from or held back.
    fold = F.pmod(F.xxhash64(F.regexp_replace("host", r"[0-9]+", "0")), F.lit(CALIBRATION)) == 0
    learned = examples.where(~fold).select("_spelling", "_rejected").mapInArrow(_counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    # No more rows than cells.
    table = learned.toArrow()
    counts = np.zeros(4 * CELLS, np.float32)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    counts = pages.sparkSession.sparkContext.broadcast(counts.reshape(2, -1))
    some = bool(counts.value[1].any())

    def score(keep: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield arrow.with_columns(batch, keep, {"score": surprise(batch.column("_spelling"), counts.value)})

        return run

    scored = lambda df, keep: df.mapInArrow(score(keep), arrow.extended(df.schema, keep, {"score": DoubleType()}))
    held = scored(examples.where(fold), ["_rejected"]).groupBy(F.col("_rejected").alias("rejected"), F.round("score", 2).alias("score")).agg(F.count("*").alias("n"))
    margin = _margin(held.collect()) if some else float("inf")
    result = scored(rows, [*own, "host", "path", "rule", "verdict"])
    verdict = F.coalesce("verdict", F.when(F.col("score") > margin, "block").otherwise("allow"))
    return result.select(*own, "host", "path", "rule", "score", verdict.alias("verdict"))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict", "score")
