"""Cut passages of 50 or more words that an earlier document holds too, by relative parsing.

The collection is its own reference, spread over blocks. Every 50-word window belongs to the
smallest hash among its 14-word runs, and that hash names the window's block, so equal windows meet
in one block wherever they come from. A block indexes the windows it holds by the smallest document
they start in, and each document is parsed against every block that holds any of its windows: its
factors are the longest stretches whose windows an earlier document holds. Where one factor ends
and another begins, the windows that cross the boundary were looked up as well, so none is missed.

Runs that only one document holds repeat nothing, so a first pass finds the others and only their
windows travel. Two independent hashes, 95 bits in all, tell windows apart. Neighbouring windows
mostly belong to the same run and travel together. Where a run is very common, each of its windows
gets a block of its own, named by the window's hash. The few windows that hold a large share of
those don't travel at all: their earliest documents are a grouped minimum, which every task knows.
So neither many different windows around one run nor many copies of one window fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vitrine.llm import arrow
from vitrine.llm.marks import marks_of, may_hold
from vitrine.llm.quality import word_array
from vitrine.llm.words import AS_WRITTEN, Words, slices, sliding
from vitrine.session import stored

WINDOW = 50
RUN = 14
NEIGHBOURS = WINDOW - RUN + 1
_WINDOW_HASH = np.dtype([("words", "<u8"), ("letters", "<u4")])
_PLACE_BITS = np.uint64(20)
#: A run with more stretches than this is split into its windows.
MOST_TOGETHER = 5_000
#: A window is hot when it holds at least one in so many windows of common runs.
HOT_SHARE = 1_000
_NEVER = np.iinfo(np.int64).max


class Stretches(NamedTuple):
    """Stretches of neighbouring windows that belong to the same run, for some rows of a batch."""

    run: np.ndarray
    row: np.ndarray
    start: np.ndarray  # the first window's word in its text
    first: np.ndarray  # the first window's place in ``window``, then the number of all
    window: np.ndarray  # each window's place among the words
    words: Words


def _stretches(column: pa.Array) -> Iterator[Stretches]:
    for at, _, words in slices(column, AS_WRITTEN):
        windows, valid = words.runs(WINDOW)
        if not valid.any():
            continue
        runs, _ = words.runs(RUN)
        # The lowest bits hold the place, so the smallest value also tells where it stands.
        low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
        placed = (runs & ~low) | (np.arange(len(runs), dtype=np.uint64) & low)
        here = np.arange(len(windows))
        owner = here + (sliding(placed, NEIGHBOURS, np.minimum) - here.astype(np.uint64) & low).astype(np.int64)
        owner, here = owner[valid], here[valid]
        first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (here[1:] != here[:-1] + 1)]))
        row = np.searchsorted(words.first, here[first], "right") - 1
        yield Stretches(runs[owner[first]], at + row, here[first] - words.first[row], np.append(first, len(here)), here, words)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The run of each stretch and its document."""
    for batch in batches:
        doc = np.asarray(batch.column("doc_id"))
        for s in _stretches(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(s.run.view(np.int64)), pa.array(doc[s.row])], names=["run", "doc_id"])


def _common_windows(common):
    """The windows of the common runs by their hashes: earliest document and number of copies, for each slice of texts."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = np.asarray(batch.column("doc_id"))
            for s in _stretches(batch.column("text")):
                kept = np.repeat(may_hold(common.value, s.run), np.diff(s.first))
                if kept.any():
                    place, row = s.window[kept], np.repeat(s.row, np.diff(s.first))[kept]
                    words, letters = s.words.runs(WINDOW)[0][place].view(np.int64), s.words.spelled(WINDOW)[place].astype(np.int64)
                    order = np.lexsort((doc[row], letters, words))
                    words, letters, first = words[order], letters[order], doc[row][order]
                    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (letters[1:] != letters[:-1])]))
                    columns = [words[new], letters[new], first[new], np.diff(np.append(new, len(words)))]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["words", "letters", "doc_id", "n"])

    return windows


def _hot_windows(scanned: DataFrame, common, share: int = HOT_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """The windows that hold at least one in ``share`` of all windows of common runs, and the earliest document of each.

    There are never more than ``share`` of them. Copies are combined before they are shuffled.
    """
    found = scanned.mapInArrow(_common_windows(common), "words long, letters long, doc_id long, n long").groupBy("words", "letters")
    found = stored(found.agg(F.min("doc_id").alias("first"), F.sum("n").alias("n")), "common-windows")
    total = found.agg(F.sum("n")).first()[0] or 0
    table = found.where(F.col("n") * share >= total).toArrow()
    hashes = np.empty(len(table), _WINDOW_HASH)
    hashes["words"], hashes["letters"] = table["words"].to_numpy().view(np.uint64), table["letters"].to_numpy()
    order = np.argsort(hashes["words"], kind="stable")
    return hashes[order], table["first"].to_numpy()[order]


def _earliest(hot: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The earliest document of each window that is hot, or ``_NEVER``."""
    known, first = hot
    found = np.full(len(hashes), _NEVER)
    left, right = (np.searchsorted(known["words"], hashes["words"], side) for side in ("left", "right"))
    near = np.flatnonzero(right > left)
    owner, at = arrow.positions(left[near], (right - left)[near])
    same = known["letters"][at] == hashes["letters"][near[owner]]
    found[near[owner[same]]] = first[at[same]]
    return found


def _windows(shared, common, hot):
    """The windows of shared runs but for hot ones: block, document, the first window's word, and the windows' hashes."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row_key = (np.asarray(batch.column(c)) for c in ("doc_id", "row_key"))
            for s in _stretches(batch.column("text")):
                kept = may_hold(shared.value, s.run)
                if not kept.any():
                    continue
                length = np.diff(s.first)
                place = s.window[np.repeat(kept, length)]
                run, row, start, length = s.run[kept], s.row[kept], s.start[kept], length[kept]
                hashes = np.empty(len(place), _WINDOW_HASH)
                hashes["words"], hashes["letters"] = s.words.runs(WINDOW)[0][place], s.words.spelled(WINDOW)[place]
                # Equal windows belong to equal runs, so either all of them stand alone or none.
                alone = may_hold(common.value, run)
                rows = np.where(alone, length, 1)
                first = np.repeat(np.cumsum(length) - length, rows)
                past = np.arange(len(first)) - np.repeat(np.cumsum(rows) - rows, rows)
                alone, run, row, start = (np.repeat(x, rows) for x in (alone, run, row, start))
                first, start = first + past, start + past
                # A hot window always stands alone.
                cold = ~alone | (_earliest(hot.value, hashes[first]) == _NEVER)
                size = np.where(alone, 1, np.repeat(length, rows))[cold]
                alone, run, row, start, first = (x[cold] for x in (alone, run, row, start, first))
                if not len(first):
                    continue
                block = np.where(alone, hashes["words"][first], run)
                hashes = hashes[arrow.positions(first, size)[1]]
                ends = (np.concatenate([[0], np.cumsum(size)]) * _WINDOW_HASH.itemsize).astype(np.int32)
                blob = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(hashes.tobytes())])
                columns = [block.view(np.int64), doc[row], row_key[row], start]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), blob], names=["block", "doc_id", "row_key", "start", "windows"])

    return windows


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches whose windows an earlier document holds; the rows come sorted by block and document.

    Only the windows of the block that the last batch ended in are carried on to the next one.
    """
    open_block, seen, seen_doc = None, np.zeros(0, _WINDOW_HASH), np.zeros(0, np.int64)
    for batch in batches:
        block, doc, row_key, start = (np.asarray(batch.column(k)) for k in range(4))
        if not len(block):
            continue
        if block[0] != open_block:
            seen, seen_doc = seen[:0], seen_doc[:0]
        blobs = batch.column(4)
        ends = np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset : blobs.offset + len(blobs) + 1]
        value = np.frombuffer(blobs.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(_WINDOW_HASH)
        ends = (ends - ends[0]) // _WINDOW_HASH.itemsize
        owner = np.repeat(np.arange(len(block)), np.diff(ends))

        blocks = np.concatenate([np.full(len(seen), block[0]), block[owner]])
        values, docs = np.concatenate([seen, value]), np.concatenate([seen_doc, doc[owner]])
        order = np.lexsort((docs, values["letters"], values["words"]))
        values, docs = values[order], docs[order]
        new = np.concatenate([[True], (values["words"][1:] != values["words"][:-1]) | (values["letters"][1:] != values["letters"][:-1])])
        earliest = np.empty(len(order), np.int64)
        earliest[order] = docs[new][np.cumsum(new) - 1]
        again = earliest[len(seen) :] < doc[owner]
        open_block = block[-1]
        kept = new & (blocks[order] == open_block)
        seen, seen_doc = values[kept], docs[kept]

        place = start[owner] + np.arange(len(owner)) - ends[owner]
        owner, place = owner[again], place[again]
        if len(owner):
            edge = np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)])
            begin, end = place[edge], place[np.concatenate([edge[1:], [True]])] + WINDOW
            owner = owner[edge]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[owner], row_key[owner], begin, end)], names=["doc_id", "row_key", "begin", "end"])


def _shared_runs(scanned: DataFrame, most: int = MOST_TOGETHER):
    """Marks for the runs that several documents hold, and for those with more than ``most`` stretches."""
    runs = scanned.mapInArrow(_runs, "run long, doc_id long").groupBy("run")
    runs = runs.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("least < last")
    runs = stored(runs.select("run", "n"), "shared-runs")
    return tuple(scanned.sparkSession.sparkContext.broadcast(marks_of(found, "run")) for found in (runs, runs.where(F.col("n") > most)))


def _hot_places(words: Words, hot: tuple[np.ndarray, np.ndarray], doc: np.ndarray) -> np.ndarray:
    """The words at which a hot window starts that an earlier document holds; ``doc`` names the texts' documents."""
    hashes, valid = words.runs(WINDOW)
    near = np.flatnonzero(valid & np.isin(hashes, hot[0]["words"])) if len(hot[0]) else np.zeros(0, np.int64)
    if not len(near):
        return near
    found = np.empty(len(near), _WINDOW_HASH)
    found["words"], found["letters"] = hashes[near], words.spelled(WINDOW)[near]
    return near[_earliest(hot, found) < doc[words.owner()[near]]]


def _cut(text: str, keep: list[str], hot):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = batch.column("_factors").to_pylist()
            column = batch.column(text).to_pylist()
            n_words, removed = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
            # Nothing is earlier than a row without an id.
            doc = batch.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
            for at, to, words in slices(batch.column(text), AS_WRITTEN):
                n_words[at:to] = words.counts
                places = _hot_places(words, hot.value, doc[at:to])
                edges = np.searchsorted(places, words.first)
                for r in range(at, to):
                    own = places[edges[r - at] : edges[r - at + 1]] - words.first[r - at]
                    if not factors[r] and not len(own):
                        continue
                    gone = np.zeros(n_words[r] + 1, np.int64)
                    gone[own] += 1
                    np.subtract.at(gone, own + WINDOW, 1)
                    for f in factors[r] or []:
                        gone[f["begin"]] += 1
                        gone[f["end"]] -= 1
                    gone = np.cumsum(gone)[:-1] > 0
                    removed[r] = gone.sum()
                    # Each word goes with the white space after it, so the lines of the rest stay.
                    first = words.first[r - at]
                    own = words.starts[first : first + n_words[r]]
                    origin = words.origin[r - at]
                    raw = column[r].encode()
                    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                    ends = np.append(own - origin, len(raw))
                    column[r] = b"".join(raw[ends[a] : ends[b]] for a, b in zip(turns[::2], turns[1::2], strict=True)).decode()
            new = pa.array(column, pa.string())
            names = [c for c in keep if c != text]
            done = arrow.with_columns(batch, names, {text: new, "n_words": n_words, "n_removed": removed})
            yield done.select([*keep, "n_words", "n_removed"])

    return cut


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Remove from each text the words inside a 50-word window that starts in a document with a smaller ``doc_id`` too.

    Returns the columns of ``docs`` with the shortened text, then ``n_words`` (before) and
    ``n_removed``. All windows are judged on the texts as given. A null text stays null, texts of
    fewer than 50 words and rows without a ``doc_id`` stay whole and shorten no other, and repeated
    rows and ids are shortened alike, by smaller ids only.
    """
    own = [c for c in docs.columns if c not in {"n_words", "n_removed"}]
    key = F.xxhash64("doc_id", text)
    scanned = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("row_key"), F.col(text).alias("text"))
    shared, common = _shared_runs(scanned)
    hot = docs.sparkSession.sparkContext.broadcast(_hot_windows(scanned, common))
    blocks = scanned.mapInArrow(_windows(shared, common, hot), "block long, doc_id long, row_key long, start long, windows binary")
    blocks = blocks.repartition("block").sortWithinPartitions("block", "doc_id")
    factors = blocks.mapInArrow(_parsed, "doc_id long, row_key long, begin long, end long")
    # A document's factors are no more than its words.
    factors = factors.groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
    factors = factors.agg(F.collect_set(F.struct("begin", "end")).alias("_factors"))
    joined = docs.select(*own, key.alias("_row")).join(factors, (F.col("doc_id") == F.col("_id")) & (F.col("_row") == F.col("_key")), "left")
    schema = arrow.extended(docs.schema, own, {"n_words": LongType(), "n_removed": LongType()})
    return joined.select(*own, "_factors").mapInArrow(_cut(text, own, hot), schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the words left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = F.array_join(word_array(F.coalesce("text", F.lit(""))), " ")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
