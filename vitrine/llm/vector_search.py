"""Nearest vectors by inner product, through cross-polytope hashing.

Every table turns all vectors by its own pseudo-random rotation: three rounds of random signs and a fast
Hadamard transform. A vector then belongs to the signed axis it lies nearest to, which makes the
table's cells; where more cells are needed, further rotations split each of them. A query looks
into every cell whose axes lie near enough to it, in each table, and what it finds there is
compared exactly, in double precision, on the original vectors.

How near is near enough is measured: a sample of queries is compared with all rows, and the limit is set
so that the wanted share of their true neighbours lies in the cells they visit. On small tables, or
where vectors have no structure, that means most cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import stored

NEAREST = 20
TABLES = 2
#: Vectors a cell holds on average. Cells with several times as many are searched in parts.
CELL = 4096
#: At most so many queries, the first by a hash of their ids, measure the limit.
SAMPLE = 256
#: Share of the sample's true neighbours that must lie in visited cells.
RECALL = 0.95
_SEED = 20
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Hashing:
    """Rotations of ``dims`` components into cells. ``axes`` lists, for each rotation that a table applies, how
    many axes it tells apart; a table has twice their number of cells, multiplied up."""

    dims: int
    tables: int
    axes: tuple[int, ...]

    @classmethod
    def for_rows(cls, rows: int, dims: int, tables: int = TABLES, cell: int = CELL) -> Hashing:
        """As many cells as give each about ``cell`` of the rows, to the next power of two."""
        bits, most = max(0, math.ceil(math.log2(max(rows, 1) / cell))), 1 + math.ceil(math.log2(dims))
        return cls(dims, tables, tuple(1 << (min(most, bits - at) - 1) for at in range(0, bits, most)))

    def turned(self, vectors: np.ndarray, table: int, step: int) -> np.ndarray:
        """How near each vector, brought to unit length, is to each signed axis of one rotation."""
        size = 1 << math.ceil(math.log2(self.dims))
        x = np.zeros((len(vectors), size))
        x[:, : self.dims] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        signs = np.random.default_rng([_SEED, table, step]).choice([-1.0, 1.0], (3, size))
        for sign in signs:
            x, half = x * sign, 1
            while half < size:
                pairs = x.reshape(len(x), -1, 2, half)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
                half *= 2
            x /= math.sqrt(size)
        x = x[:, : self.axes[step]]
        return np.concatenate([x, -x], 1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        found = np.zeros((len(vectors), self.tables), np.int64)
        for table in range(self.tables):
            for step, axes in enumerate(self.axes):
                found[:, table] = found[:, table] * 2 * axes + self.turned(vectors, table, step).argmax(1)
        return found

    def nearness(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """For each query and vector, how near the query is to the vector's cell in the table where it is nearest."""
        best = np.full((len(queries), len(cells)), -np.inf)
        for table in range(self.tables):
            total, rest = np.zeros((len(queries), len(cells))), cells[:, table].copy()
            for step in range(len(self.axes) - 1, -1, -1):
                total += self.turned(queries, table, step)[:, rest % (2 * self.axes[step])]
                rest //= 2 * self.axes[step]
            np.maximum(best, total, out=best)
        return best

    def visited(self, queries: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All cells at least as near as ``limit`` to each query: the query's row, the table and the cell."""
        found = []
        for table in range(self.tables):
            near = [self.turned(queries, table, step) for step in range(len(self.axes))]
            row, cell, total = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.zeros(len(queries))
            for step, values in enumerate(near):
                # What the other rotations can still add at most.
                rest = sum((v.max(1) for v in near[step + 1 :]), np.zeros(len(queries)))
                reach = total[:, None] + values[row]
                kept, axis = np.nonzero(reach + rest[row][:, None] >= limit)
                row, cell, total = row[kept], cell[kept] * values.shape[1] + axis, reach[kept, axis]
            kept = total >= limit
            found.append((row[kept], np.full(int(kept.sum()), table), cell[kept]))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _scored(queries: np.ndarray, vectors: np.ndarray, asks: np.ndarray, has: np.ndarray) -> np.ndarray:
    """Inner products, added up in the order of the components, so that equal vectors score the same anywhere."""
    total = np.zeros(len(asks))
    for d in range(queries.shape[1]):
        total += queries[asks, d] * vectors[has, d]
    return total


def best_of(ids: np.ndarray, queries: np.ndarray, known: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best of the vectors for each query but its own, ties to the smaller id: rows of both, scores."""
    for at in range(0, len(ids), 256):
        part = slice(at, at + 256)
        rough = queries[part] @ vectors.T
        rough[ids[part, None] == known[None, :]] = -np.inf
        # Matrix products may round differently from place to place; nothing this close is decided by them.
        if len(known) > k:
            least = np.partition(rough, len(known) - k, axis=1)[:, [len(known) - k]]
            least -= 1e-9 * (1 + np.abs(least))
        else:
            least = np.full((len(rough), 1), -np.finfo(float).max)
        asks, has = np.nonzero((rough >= least) & (rough > -np.inf))
        score = np.concatenate([_scored(queries[part], vectors, asks[i : i + 65536], has[i : i + 65536]) for i in range(0, len(asks), 65536)] or [np.zeros(0)])
        order = np.lexsort((known[has], -score, asks))
        asks, has, score = asks[order], has[order], score[order]
        place = np.arange(len(asks)) - np.searchsorted(asks, asks)
        yield at + asks[place < k], has[place < k], score[place < k]


def _distinct(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Without copies of one vector that could never be among the ``k`` best, as smaller ids come first."""
    order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)))
    same = np.zeros(len(ids), bool)
    same[k + 1 :] = (vectors[order[k + 1 :]] == vectors[order[: -k - 1]]).all(1)
    return ids[order[~same]], vectors[order[~same]]


def _measure(hashing: Hashing, asked: np.ndarray, queries: np.ndarray, k: int):
    """Each partition's best for the sample, and how near the query is to their cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]
        for batch in batches:
            known, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            near = hashing.nearness(queries, hashing.cells(vectors))
            for asks, has, score in best_of(asked, queries, known, vectors, k):
                best = [np.concatenate(b) for b in zip(best, (asks, known[has], score, near[asks, has]), strict=True)]
            order = np.lexsort((best[1], -best[2], best[0]))
            place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
            best = [b[order[place < k]] for b in best]
        yield pa.RecordBatch.from_arrays([pa.array(b) for b in best], names=["query", "vec_id", "score", "near"])

    return run


def _tabled(hashing: Hashing):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = hashing.cells(_matrix(batch.column(1))).reshape(-1)
            row, table = np.divmod(np.arange(len(cells)), hashing.tables)
            rows = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(table), pa.array(cells)], names=["id", "vector", "lookup", "cell"])

    return run


def _visits(hashing: Hashing, limit: float, size: int = 512):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                row, table, cell = hashing.visited(_matrix(part.column(1)), limit)
                rows = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(table), pa.array(cell)], names=["id", "vector", "lookup", "cell"])

    return run


def _search(k: int):
    """Compare each part of a cell with its queries. Rows come sorted by part, its vectors before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("lookup", "cell", "part", "asks")], 1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for at, to in zip([0, *edges], [*edges, len(batch)], strict=True):
                if at == to:
                    continue
                rows, key = batch.slice(at, to - at), tuple(keys[at])
                ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"))
                if key[:3] != here:
                    here, parts, index = key[:3], [], None
                if not key[3]:
                    parts.append((ids, vectors))
                elif parts:
                    if index is None:
                        index = _distinct(*(np.concatenate(p) for p in zip(*parts, strict=True)), k)
                    for asks, has, score in best_of(ids, vectors, *index, k):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[asks]), pa.array(index[0][has]), pa.array(score)], names=["query_id", "vec_id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best, a vector found in several cells once."""
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
    return ranked.groupBy("query_id", "rank").agg(F.first("vec_id").alias("vec_id"), F.first("score").alias("score"))


def usable(vectors: DataFrame, ids: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: neither null, every component finite, not all zero."""
    finite = lambda v: v.isNotNull() & (F.abs(v) < float("inf"))
    rows = vectors.select(F.col(ids).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and size(vector) > 0")
    return rows.where(F.forall("vector", finite) & F.exists("vector", lambda v: v != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = NEAREST, ids: str = "vec_id", vector: str = "embedding",
    tables: int = TABLES, cell: int = CELL, recall: float = RECALL, sample: int = SAMPLE,
) -> DataFrame:
    """The ``k`` vectors of greatest inner product with each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``queries`` has the same two columns as ``vectors``; a row is never found by a query of its own id. Ties
    go to the smaller id, and a query finds all there are if fewer than ``k``. Vectors that are null or
    zero, or hold a null or non-finite component, take no part, nor do null ids and vectors of
    another length than the most common one. Rows repeated exactly count once; an id with several
    vectors asks with the smallest of them. No usable vectors or queries give no rows. Other columns are
    left out. ``recall`` is the share of true neighbours to reach, measured on at most ``sample`` queries.
    """
    spark = vectors.sparkSession
    index = usable(vectors, ids, vector)
    lengths = index.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, rows = lengths
    index = index.where(F.size("vector") == dims)
    asking = usable(queries, ids, vector).where(F.size("vector") == dims).groupBy("id").agg(F.min("vector").alias("vector"))
    hashing = Hashing.for_rows(rows, dims, tables, cell)

    limit = -math.inf
    chosen = asking.orderBy(F.xxhash64("id"), "id").limit(sample).collect() if hashing.axes else []
    if chosen:
        measure = _measure(hashing, np.array([r.id for r in chosen]), np.array([r.vector for r in chosen], float), k)
        near = index.mapInArrow(measure, "query_id long, vec_id long, score double, near double")
        best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
        found = near.agg(F.percentile("near", F.lit(1 - recall))).first()[0]
        limit = -math.inf if found is None else found - 1e-9

    kind = vectors.schema[vector].dataType.simpleString()
    placed = f"id long, vector {kind}, lookup long, cell long"
    points, visits = index.mapInArrow(_tabled(hashing), placed), asking.mapInArrow(_visits(hashing, limit), placed)
    # Only crowded cells are listed; the list is stored, so Spark knows its size and joins it accordingly.
    crowded = points.groupBy("lookup", "cell").count().where(F.col("count") > 4 * cell)
    crowded = stored(crowded.select("lookup", "cell", F.ceil(F.col("count") / cell).alias("parts")), "crowded-cells")
    parts = F.coalesce("parts", F.lit(1))
    points = points.join(crowded, ["lookup", "cell"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts))
    visits = visits.join(crowded, ["lookup", "cell"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    columns = ["lookup", "cell", "part", "asks", "id", "vector"]
    both = points.withColumn("asks", F.lit(0)).select(*columns).union(visits.withColumn("asks", F.lit(1)).select(*columns))
    dealt = both.repartition("lookup", "cell", "part").sortWithinPartitions("lookup", "cell", "part", "asks")
    ranked = _ranked(dealt.mapInArrow(_search(k), _FOUND), k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
