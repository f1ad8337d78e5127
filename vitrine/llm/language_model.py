"""Score texts with a class-based bigram model.

The most frequent words are sorted into classes by exchange: each word moves to the class where the
class bigrams of the whole collection become likeliest, until few words move. Every other word that occurs
more than once then moves to the class that is likeliest given its neighbours' classes, in sweeps that
Spark spreads over the texts. A text's probability is the product over its words of the chance that one
class follows another and of the word within its class. Words seen once form a class of their own, with
room for words never seen, which they resemble.

Counts cover all training texts. Frequent words' counts go to every executor, at most a fixed number
of them; the others stay in a table that the rare words of each text are joined with.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from vitrine.llm import arrow
from vitrine.llm.words import LOWER_CASED, slices
from vitrine.session import stored

#: Stands for the end of a text, which counts as a word.
END = np.uint64(1)
#: So many words, the most frequent, are exchanged one after the other; the sweeps place all others.
CLUSTERED = 1000
#: How often the other words are placed anew; from the second time on, with all neighbours' classes.
PLACINGS = 2
CLASSES = 32
SWEEPS = 8
SENT = 1 << 20
BACK_OFF = 10.0
#: So many keys are counted in a task before they are passed on, and half as many wait to be counted.
_HELD = 1 << 19


class Known(NamedTuple):
    """Words by hash, sorted, with their counts."""

    words: np.ndarray
    counts: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place, and whether it is known."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts as tokens, an end after each text, and where each text's tokens start."""
    for at, to, words in slices(column, LOWER_CASED):
        yield at, to, np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, n = np.concatenate(keys), np.concatenate(counts)
    if not len(every):
        return every, n
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    return every[first], np.add.reduceat(n[order], first)


def _counter(keyed):
    """Count what ``keyed`` makes of each slice's tokens, holding a bounded number of keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        out = lambda: pa.RecordBatch.from_arrays([pa.array(keys[0].view(np.int64)), pa.array(counts[0])], names=["key", "n"])
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch.column("text")):
                distinct, n = np.unique(keyed(tokens), return_counts=True)
                keys.append(distinct)
                counts.append(n)
                if sum(map(len, keys[1:])) > _HELD // 2:
                    keys, counts = ([x] for x in _summed(keys, counts))
                    if len(keys[0]) > _HELD:
                        yield out()
                        keys, counts = [keys[0][:0]], [counts[0][:0]]
        keys, counts = ([x] for x in _summed(keys, counts))
        yield out()

    return count


def _counts(texts: DataFrame, keyed) -> DataFrame:
    return texts.mapInArrow(_counter(keyed), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchanged(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Sort words into classes so that the class bigrams of ``pairs`` (counts by word and next word) are likeliest.

    The last two words, which stand for the end of a text and for all other words, keep classes of their own.
    """
    n = len(pairs) - 2
    of = np.concatenate([np.arange(n) % classes, [classes, classes + 1]])
    member = np.eye(classes + 2)[of]
    after, before = pairs @ member, pairs.T @ member  # by word and the class of its neighbour
    both = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            old, right, left, own = of[w], after[w].copy(), before[w].copy(), pairs[w, w]
            right[old] -= own
            left[old] -= own
            both[old] -= right
            both[:, old] -= left
            both[old, old] -= own
            rows = (_gain(both + right) - _gain(both)).sum(1)
            columns = (_gain(both.T + left) - _gain(both.T)).sum(1)
            diagonal = np.diag(both)
            rows += _gain(diagonal + right + left + own) - _gain(diagonal + right) - _gain(diagonal + left) + _gain(diagonal)
            starts, ends = both.sum(1), both.sum(0)
            rest = _gain(starts + right.sum() + own) - _gain(starts) + _gain(ends + left.sum() + own) - _gain(ends)
            new = int(np.argmax((rows + columns - rest)[:classes]))
            both[new] += right
            both[:, new] += left
            both[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if moved <= n // 100:
            break
    return of


class Model(NamedTuple):
    """What scoring needs at hand; ``counts`` has the training table with every word's count."""

    frequent: Known
    clustered: Known  # with places in ``of`` for counts
    of: np.ndarray
    within: np.ndarray  # log10 probability of each clustered word in its class
    follows: np.ndarray  # log10 probability of a class after another
    tokens: int
    distinct: int
    other_tokens: int
    other_distinct: int
    counts: DataFrame | None


def _most_frequent(counts: DataFrame, most: int) -> Known:
    """The most frequent words, at most ``most``: all those above a count."""
    sizes = sorted(((r.n, r.words) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    least, total = float("inf"), 0
    for n, words in sizes:
        total += words
        if total > most:
            break
        least = n
    table = counts.where(F.col("n") >= F.lit(least)).toArrow()
    words, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(words)
    return Known(words[order], n[order])


def _chances(both: np.ndarray) -> np.ndarray:
    """log10 probability of each class after another, given how often they follow each other."""
    share = (both.sum(0) + 1) / (both.sum() + len(both))
    return np.log10((both + BACK_OFF * share) / (both.sum(1, keepdims=True) + BACK_OFF))


def _class_pairs(counts: DataFrame, size: int) -> np.ndarray:
    """How often one class follows another, from counts by the first class times ``size`` plus the second."""
    # No more rows than pairs of classes.
    table, both = counts.where(F.col("key") < size * size).toArrow(), np.zeros(size * size)
    both[table["key"].to_numpy()] = table["n"].to_numpy()
    return both.reshape(size, size)


def _best_class(weights: np.ndarray):
    """The likeliest class of each word, given how often it stands beside each class."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("beside")
            beside, n = (lists.flatten().field(k).to_numpy() for k in (0, 1))
            table = np.zeros((len(batch), len(weights)))
            np.add.at(table, (np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()), beside), n)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array((table @ weights).argmax(1))], names=["word", "class"])

    return best


def _grouped(chosen: Known, of: np.ndarray, free: np.ndarray, classes: int):
    """Keys of each token's class after the one before it, the beginning of a text counting as an end; then
    of each ``free`` word with the class on either side."""
    size = classes + 2

    def keyed(tokens: np.ndarray) -> np.ndarray:
        at = placed(tokens, chosen)
        group, mine = of[at], free[at]
        before = np.concatenate([[classes], group[:-1]])
        pairs = before * size + group
        if not free.any():
            return pairs.astype(np.uint64)
        # Classes of words not placed yet say nothing.
        right = np.flatnonzero(mine[:-1] & (group[1:] <= classes))
        left = np.flatnonzero(mine & (before <= classes))
        beside = [at[right] * 2 * size + group[right + 1], at[left] * 2 * size + size + before[left]]
        return np.concatenate([pairs, size * size + np.concatenate(beside)]).astype(np.uint64)

    return keyed


def _placed_anew(texts: DataFrame, chosen: Known, of: np.ndarray, fixed: np.ndarray, classes: int) -> np.ndarray:
    """Move each word of ``chosen`` that isn't ``fixed`` to its likeliest class; words without any placed neighbour stay."""
    size = classes + 2
    counts = stored(_counts(texts, _grouped(chosen, of, np.append(~fixed, [False, False]), classes)), "neighbours")
    both = _class_pairs(counts, size)
    follows, total = _chances(both), np.log10(np.maximum(both.sum(0), 1))
    # After the word comes class d, or before it: then the word's share of its class counts as well.
    weights = np.concatenate([follows.T, follows - total])[:, :classes]
    beside = counts.where(F.col("key") >= size * size).withColumn("key", F.col("key") - size * size)
    beside = beside.select(F.expr(f"key div {2 * size}").alias("word"), F.struct((F.col("key") % (2 * size)).alias("at"), "n").alias("pair"))
    # At most two entries for each class.
    lists = beside.groupBy("word").agg(F.collect_list("pair").alias("beside"))
    # No more rows than words sent.
    table, of = lists.mapInArrow(_best_class(weights), "word long, class long").toArrow(), of.copy()
    of[table["word"].to_numpy()] = table["class"].to_numpy()
    return of


def trained(texts: DataFrame, clustered: int = CLUSTERED, classes: int = CLASSES, sent: int = SENT) -> Model:
    """Learn from the whole ``text`` of every row; null counts as empty.

    ``clustered`` words enter the exchange and at most ``sent`` counts go to the executors. Of the words
    sent, all that occur more than once get a class.
    """
    texts = texts.select("text")
    counts = stored(_counts(texts, lambda tokens: tokens), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = _most_frequent(counts, sent)
    mine = frequent.words != END
    top = np.sort(np.flatnonzero(mine)[np.argsort(-frequent.counts[mine], kind="stable")[:clustered]])
    chosen = Known(frequent.words[top], np.arange(len(top)))
    n = len(top) + 2

    def pairs(tokens: np.ndarray) -> np.ndarray:
        at = placed(tokens, chosen)
        return np.concatenate([[n - 2], at[:-1]]).astype(np.uint64) * np.uint64(n) + at.astype(np.uint64)

    # No more rows than pairs of clustered words.
    table = _counts(texts, pairs).toArrow()
    matrix = np.zeros(n * n)
    matrix[table["key"].to_numpy()] = table["n"].to_numpy()
    matrix = matrix.reshape(n, n)
    of = exchanged(matrix, classes)

    # From here on every word that occurs again has a place; those without a class yet count as rare ones.
    again = np.flatnonzero(mine & (frequent.counts > 1))
    again = np.union1d(again, top)
    fixed = np.isin(again, top)
    chosen = Known(frequent.words[again], np.arange(len(again)))
    every = np.append(np.full(len(again), classes + 1), [classes, classes + 1])
    every[np.flatnonzero(fixed)] = of[:-2]
    for _ in range(PLACINGS if not fixed.all() else 0):
        every = _placed_anew(texts, chosen, every, fixed, classes)
    both = _class_pairs(_counts(texts, _grouped(chosen, every, np.zeros(len(every), bool), classes)), classes + 2)
    counted = np.append(frequent.counts[again], [1, 1])
    within = np.log10(counted / np.maximum(both.sum(0)[every], 1))
    within[-2:] = 0
    grouped = int((every[:-2] <= classes).sum())
    # A word without a class is scored like a rare one.
    kept = np.append(every[:-2] <= classes, [True, True])
    chosen = Known(chosen.words[kept[:-2]], np.arange(grouped))
    other = int(both.sum(0)[-1])
    return Model(frequent, chosen, every[kept], within[kept], _chances(both), total[0], total[1], other, total[1] - grouped - (total[0] > 0), counts)


def placed(tokens: np.ndarray, chosen: Known) -> np.ndarray:
    """Each token's place among the clustered words, then the end, then all others."""
    at, known = chosen.find(tokens)
    return np.where(known, at, np.where(tokens == END, len(chosen.words), len(chosen.words) + 1))


def _scorer(shared, keep: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        log_all, log_other = np.log10(m.tokens + m.distinct + 1), np.log10(m.other_tokens + m.other_distinct + 1)
        for batch in batches:
            n, known = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            base, own = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            rare, rare_counts = [np.zeros(0, np.uint64)], np.zeros(batch.num_rows, np.int64)
            for at, to, tokens, first in _tokens(batch.column("text")):
                sums = lambda x, first=first: np.add.reduceat(x, first[:-1])
                found, is_known = m.frequent.find(tokens)
                gain = np.where(is_known, np.log10(np.where(is_known, m.frequent.counts[found] if len(m.frequent.counts) else 0, 0) + 1.0), 0.0)
                place = placed(tokens, m.clustered)
                other = place == len(m.clustered.words) + 1
                group = m.of[place]
                before = np.concatenate([[m.of[-2]], group[:-1]])
                n[at:to] = np.diff(first)
                known[at:to] = sums(is_known.astype(np.int64))
                base[at:to] = sums(gain - log_all)
                own[at:to] = sums(m.follows[before, group] + np.where(other, gain - log_other, m.within[place]))
                rare.append(tokens[~is_known])
                rare_counts[at:to] = sums((~is_known).astype(np.int64))
            lists = arrow.long_lists(np.concatenate(rare).view(np.int64), rare_counts)
            yield arrow.with_columns(batch, keep, {"n_tokens": n, "n_known": known, "base_score": base, "score": own, "_rare": lists})

    return score


def scored(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add token counts and log10 probabilities of each whole ``text`` to the ``keep`` columns (all unless given).

    ``n_tokens`` counts words and the end; ``n_known`` those seen in training; ``train_tokens`` is
    the size of the training texts; ``base_score`` is the probability under word counts alone, one
    added to each, and ``score`` that of the class model. Columns with these names are replaced. Null is an
    empty text, which has an end only; repeated rows score alike.
    """
    added = {"n_tokens": LongType(), "n_known": LongType(), "base_score": DoubleType(), "score": DoubleType(), "_rare": ArrayType(LongType())}
    own = [c for c in docs.columns if c not in {*added, "train_tokens"} and (keep is None or c in keep)]
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(counts=None))
    rows = docs.mapInArrow(_scorer(shared, own), arrow.extended(docs.schema, own, added))
    # Stored rows keep their number.
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = rows.select("_row", F.explode("_rare").alias("key")).join(model.counts, "key")
    rare = rare.groupBy("_row").agg(F.count("*").alias("_n"), F.sum(F.log10(F.col("n") + 1)).alias("_gain"))
    rows = rows.join(rare, "_row", "left").withColumns({"_n": F.coalesce("_n", F.lit(0)), "_gain": F.coalesce("_gain", F.lit(0.0))})
    both = [(F.col(c) + F.col("_gain")).alias(c) for c in ("base_score", "score")]
    return rows.select(*own, "n_tokens", (F.col("n_known") + F.col("_n")).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"), *both)


def held_out(parts: int = 7, part: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its id; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under models learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scored(docs, trained(docs.where(~held_out())), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
