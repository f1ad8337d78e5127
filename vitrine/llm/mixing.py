"""Mix sources to target weights by dependent rounding.

Each document should be taken a fractional number of times, its source's target over its size. The
whole part is taken at once; the fractions left are settled in pairs. A pair passes words from one
document to the other, in a direction drawn so that each keeps its expected share, until one of
them is taken or left for good; the other meets the next document. Words only move within a source,
so its total stays at the target but for the one document that is left at the end.

Documents are dealt to a fixed number of groups by hash and settled there one after the other. The
document left over in each group goes on to the next level, where fewer groups meet, until one is left
for each source. All draws are hashes of the documents, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from vitrine.llm import arrow
from vitrine.llm.quality import word_array
from vitrine.llm.words import mixed as scrambled
from vitrine.session import stored

WEIGHTS = (1, 2, 3)
MOST_TIMES = 3
GROUPS = 1024
FAN_IN = 32
SEED = 7


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_TIMES) -> dict[str | None, float]:
    """Share the total size over the sources by weight, none above ``most`` times its own size.

    Sources take the weights in turn in code-point order, null last. What a source can't take is
    shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, share, given = float(sum(sizes.values())), {}, set(order)
    while given:
        unit = left / sum(weight[s] for s in given)
        full = {s for s in given if unit * weight[s] > most * sizes[s]}
        if not full:
            return share | {s: unit * weight[s] for s in given}
        share |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        given -= full
    return share


def whole(share: float) -> float:
    """A share that rounding left just beside 0 or 1 is exactly that, so both documents of a pair can be settled at once."""
    return float(round(share)) if abs(share - round(share)) < 1e-9 else share


def _settle(level: int, last: bool, names: list[str]):
    """Settle the shares of each group's documents in turn; at most one of a group stays open."""

    def rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the open document: its row, group, size and share

        def out(rows: pa.RecordBatch, share: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
            return arrow.with_columns(rows, names, {"_share": share, "_settled": settled})

        def finish(one) -> pa.RecordBatch:
            row, _, _, share, draw = one
            share = float(draw < share) if last else share
            return out(row, np.array([share]), np.array([last]))

        for batch in batches:
            source = batch.column("_source_hash").to_numpy()
            group, size = batch.column("_group").to_numpy(), batch.column("_size").to_numpy()
            share = batch.column("_share").to_numpy().copy()
            draws = scrambled(batch.column("_draw").to_numpy().view(np.uint64) + np.uint64(level)) / 2.0**64
            open_rows, before = np.flatnonzero((share > 0) & (share < 1) & (size > 0)), None
            share[size == 0] = 0
            for i in open_rows:
                here = (group[i], source[i])
                if held and held[1] != here:
                    if before is None:
                        yield finish(held)
                    else:
                        share[before] = float(held[4] < held[3]) if last else held[3]
                    held = None
                if held is None:
                    held, before = (batch.slice(i, 1), here, size[i], share[i], draws[i]), i
                    continue
                row, _, a, p, draw = held
                b, q = size[i], share[i]
                gain, loss = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
                if draws[i] * (gain + loss) < loss:
                    p, q = (1.0, whole(q - gain / b)) if a * (1 - p) <= b * q else (whole(p + gain / a), 0.0)
                else:
                    p, q = (0.0, whole(q + loss / b)) if a * p <= b * (1 - q) else (whole(p - loss / a), 1.0)
                if 0 < p < 1:
                    share[i], held = q, (row, here, a, p, draw)
                else:
                    if before is None:
                        yield out(row, np.array([p]), np.array([True]))
                    else:
                        share[before] = p
                    held, before = ((batch.slice(i, 1), here, b, q, draws[i]), i) if 0 < q < 1 else (None, None)
                    if held is None:
                        share[i] = q
            stay = np.ones(len(share), bool)
            if held and before is not None:
                stay[before] = False
            rows = batch.filter(pa.array(stay))
            share = share[stay]
            yield out(rows, share, (share == 0) | (share == 1))
        if held:
            yield finish(held)

    return rounds


def mix(docs: DataFrame, size: str, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_TIMES, groups: int = GROUPS) -> DataFrame:
    """Add to every document how often the mix takes it.

    ``size`` names the long column with a document's size in words. Returns the columns of ``docs``,
    then ``source_size``, ``target`` (both of the row's source), ``copies`` and ``taken`` (size
    times copies). A source's taken words miss its target by less than one document. A null source
    is a source of its own, a document without words is taken 0 times or the whole part of its
    share, and repeated rows count one by one. One row for each source reaches the calling program.
    """
    own = [c for c in docs.columns if c not in {"source_size", "target", "copies", "taken"}]
    sizes = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(size)).collect()}
    goal = targets(sizes, weights, most)
    rows = [(s, sizes[s], goal[s], float(min(most, goal[s] / sizes[s])) if sizes[s] else 0.0) for s in sizes]
    plan = docs.sparkSession.createDataFrame(rows, "_source string, source_size long, target double, _times double")
    draw = F.xxhash64(F.lit(SEED), *[F.col(c) for c in ("doc_id", "source", size) if c in own])
    open_rows = docs.select(*own, F.xxhash64("source").alias("_source_hash"), draw.alias("_draw"), F.col(size).alias("_size"))
    # One row for each source, as in the weights.
    open_rows = open_rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    open_rows = open_rows.withColumns({"_whole": F.floor("_times"), "_share": F.col("_times") - F.floor("_times"), "_group": F.pmod("_draw", F.lit(groups))})
    names, done, level = [c for c in open_rows.columns if c != "_share"], [], 0
    schema = arrow.extended(open_rows.schema, names, {"_share": DoubleType(), "_settled": BooleanType()})
    while True:
        last = groups == 1
        dealt = open_rows.repartition("_group", "_source_hash").sortWithinPartitions("_group", "_source_hash", "_draw")
        settled = stored(dealt.mapInArrow(_settle(level, last, names), schema), "mixing")
        done.append(settled.where("_settled"))
        if last:
            break
        groups, level = -(-groups // FAN_IN), level + 1
        open_rows = settled.where("not _settled").drop("_settled").withColumn("_group", F.pmod("_group", F.lit(groups)))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    copies = F.col("_whole") + F.col("_share").cast("long")
    return result.select(*own, "source_size", "target", copies.alias("copies"), (F.col("_size") * copies).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.select("doc_id", "source", sized(F.col("text")).alias("size"))
    return mix(stored(rows, "sizes"), "size").select("doc_id", "size", "source_size", "target", "taken")


def sized(text):
    """Number of words of a text, 0 for null."""
    return F.size(word_array(F.coalesce(text, F.lit("")))).cast("long")
