"""Score texts for toxicity with a subsequence string kernel and a support vector machine.

Two words are alike when they share subsequences of 3 letters, less so the wider these are spread,
so an insult with letters put in or left out still resembles itself. Landmarks are the beginnings of
words, and a word is compared as a whole and by all its beginnings, so inflected insults count as well.
A text is described by its words' likeness to each of a few landmark words, which the labelled texts
point out: the best of a beginning, the best of a whole word, and what share of words is alike. The
landmarks' own likenesses whiten that description (Nyström), and a linear support vector machine is
trained on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vitrine.llm import arrow
from vitrine.llm.words import LOWER_CASED, slices, texts
from vitrine.session import stored

LETTERS = 3
DECAY = 0.9
#: Words less alike than the first count as unrelated, from the second on as the same.
LEAST, SAME = 0.55, 0.65
LANDMARKS = 24
#: A landmark is worth its place if it adds at least this share of the toxic texts.
FEWEST = 0.01
#: What a text is described by for each landmark.
ASPECTS = 3
#: Words up to these lengths are compared together, longer ones one by one.
TOGETHER = (6, 8, 10, 13, 18, 32)
#: Training takes at most so many labelled texts, those with the smallest hash of their id.
MOST_TRAINING = 5_000
_BIT = np.zeros(256, np.uint32)
_BIT[97:123] = _BIT[65:91] = np.uint32(1) << np.arange(26, dtype=np.uint32)


def _kernel(a: bytes, b: bytes) -> float:
    """Sum over the 3-letter subsequences that two words share, each weighed by its spread in both."""
    ways = [[1.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for k in range(LETTERS):
        new, total = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)], 0.0
        for i in range(1, len(a) + 1):
            run = 0.0
            for j in range(1, len(b) + 1):
                run *= DECAY
                if a[i - 1] == b[j - 1]:
                    found = DECAY * DECAY * ways[i - 1][j - 1]
                    total += found
                    run += found
                new[i][j] = DECAY * new[i - 1][j] + run
        ways = new
    return total


@lru_cache(200_000)
def alike(a: bytes, b: bytes) -> float:
    """Likeness of two words from 0 to 1."""
    if a == b:
        return 1.0
    both = _kernel(a, b)
    return both / (_own(a) * _own(b)) ** 0.5 if both else 0.0


@lru_cache(200_000)
def _own(word: bytes) -> float:
    return _kernel(word, word)


def _letters(word: bytes) -> bytes:
    return bytes(c for c in word.lower() if 97 <= c <= 122)


def _by_beginning(a: np.ndarray, b: np.ndarray, both: bool = False) -> np.ndarray:
    """The kernel of each row's word in ``b`` with every beginning of that in ``a``; zeros fill the rows up.

    With ``both``, the words are the same and each beginning meets itself.
    """
    none, total = np.zeros(a.shape[1]), np.zeros(a.shape)
    same = {(i, j): x for i in range(len(a)) for j in range(len(b)) if (x := (a[i] == b[j]) & (a[i] > 0)).any()}
    ways = None
    for k in range(LETTERS):
        new = {}
        for i in range(len(a)):
            run = none
            for j in range(len(b)):
                run = run * DECAY
                if (i, j) in same:
                    found = same[i, j] * DECAY**2 * (1.0 if k == 0 else ways.get((i - 1, j - 1), none))
                    run = run + found
                    if k == LETTERS - 1:
                        total[max(i, j) if both else i] += found
                new[i, j] = DECAY * new.get((i - 1, j), none) + run
        ways = new
    return np.cumsum(total, 0)


class Likeness:
    """Compares words with all landmarks at once, by the subsequences of each."""

    def __init__(self, landmarks: list[bytes]) -> None:
        self.landmarks = landmarks
        parts = np.zeros((len(landmarks), 26, 26, 26))
        for k, landmark in enumerate(landmarks):
            for places in combinations(range(len(landmark)), LETTERS):
                parts[(k, *(landmark[p] - 97 for p in places))] += DECAY ** (places[-1] - places[0] + 1)
        squares = parts**2
        self.size = np.sqrt(squares.sum((1, 2, 3)))
        self.by_last = np.ascontiguousarray(parts.transpose(3, 0, 1, 2)).reshape(26, len(landmarks), 676)
        self.reach = []
        for k, landmark in enumerate(landmarks):
            letters = np.unique(np.frombuffer(landmark, np.uint8)) - 97
            has = (np.arange(1 << len(letters))[:, None] >> np.arange(len(letters)) & 1).astype(float)
            shared = np.einsum("sx,sy,sz,xyz->s", has, has, has, squares[k][np.ix_(letters, letters, letters)], optimize=True)
            self.reach.append((letters.astype(np.uint32), np.sqrt(shared) > LEAST * self.size[k]))

    def possible(self, bits: np.ndarray) -> np.ndarray:
        """Which landmarks words with these letters can be alike to.

        No likeness exceeds the share that the landmark's subsequences of these letters have in its size.
        """
        out = np.zeros((len(bits), len(self.reach)), bool)
        for at, (letters, enough) in enumerate(self.reach):
            subset = np.zeros(len(bits), np.uint32)
            for k, letter in enumerate(letters):
                subset |= (bits >> letter & np.uint32(1)) << np.uint32(k)
            out[:, at] = enough[subset]
        return out

    def of(self, word: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The best likeness of the word's beginnings to each landmark, and that of the whole word."""
        ones, twos, parts = np.zeros(26), np.zeros((26, 26)), {}
        shared, own = np.zeros(len(self.landmarks)), 0.0
        best, whole = np.zeros(len(self.landmarks)), np.zeros(len(self.landmarks))
        for at, letter in enumerate(word):
            c = letter - 97
            if at >= LETTERS - 1:
                # Subsequences that end in this letter.
                new = DECAY * twos.ravel()
                old = parts.get(c)
                own += new @ new + (2 * (old @ new) if old is not None else 0.0)
                parts[c] = new if old is None else old + new
                shared += self.by_last[c] @ new
                whole = shared / (self.size * own**0.5)
                np.maximum(best, whole, out=best)
            twos *= DECAY
            twos[:, c] += DECAY * ones
            ones *= DECAY
            ones[c] += DECAY
        return best, whole

    def found(self, words: list[bytes], possible: np.ndarray) -> np.ndarray:
        """Both likenesses of each word to each landmark, from 0 (unrelated) to 1."""
        out = np.zeros((len(words), 2, len(self.landmarks)))
        lengths = np.array([len(w) for w in words], np.int64)
        for w in np.flatnonzero(lengths > TOGETHER[-1]):
            out[w] = self.of(words[w])
        for shorter, longest in zip((LETTERS - 1, *TOGETHER), TOGETHER, strict=False):
            rows = np.flatnonzero((lengths > shorter) & (lengths <= longest))
            if not len(rows):
                continue
            a = np.frombuffer(b"".join(words[w].ljust(longest, b"\0") for w in rows), np.uint8).reshape(-1, longest).T
            own = np.sqrt(np.maximum(_by_beginning(a, a, both=True), 1e-300))
            for k, landmark in enumerate(self.landmarks):
                near = np.flatnonzero(possible[rows, k])
                if len(near):
                    b = np.repeat(np.frombuffer(landmark, np.uint8)[:, None], len(near), 1)
                    value = _by_beginning(a[:, near], b) / (own[:, near] * self.size[k])
                    out[rows[near], 0, k], out[rows[near], 1, k] = value.max(0), value[-1]
        return np.clip((out - LEAST) / (SAME - LEAST), 0, 1)


@lru_cache(4)
def _likeness(landmarks: tuple[bytes, ...]) -> Likeness:
    return Likeness(list(landmarks))


def described(column: pa.Array, landmarks: list[bytes]) -> np.ndarray:
    """For each text and landmark: its words' best likeness by a beginning and as a whole, from 0
    (unrelated) to 1, and the logarithm of how many words in a hundred are alike."""
    data, offsets = texts(column)
    out, n_words = np.zeros((len(offsets) - 1, ASPECTS, len(landmarks))), np.ones(len(offsets) - 1)
    likeness = _likeness(tuple(landmarks))

    def add(rows: np.ndarray, value: np.ndarray) -> None:
        np.maximum.at(out[:, :2], rows, value)
        np.add.at(out[:, 2], rows, value[:, 0])

    for at, to, words in slices(column, LOWER_CASED):
        if not len(words.starts) or not landmarks:
            continue
        base = offsets[at]
        owner = words.owner()
        np.maximum(words.counts, 1, out=n_words[at:to])
        read = lambda a, b, base=base, words=words: _letters(bytes(data[base + words.starts[a] : base + words.ends[b - 1]]))
        bits = np.bitwise_or.reduceat(_BIT[data[base : base + words.origin[-1]]], words.starts)
        _, first, same = np.unique(words.hashes, return_index=True, return_inverse=True)
        possible = likeness.possible(bits[first])
        near = np.flatnonzero(possible.any(1))
        value = likeness.found([read(k, k + 1) for k in first[near]], possible[near])
        related = value.any((1, 2))
        place = np.full(len(first), -1)
        place[near[related]] = np.flatnonzero(related)
        hit = np.flatnonzero(place[same] >= 0)
        add(at + owner[hit], value[place[same[hit]]])
        # Letters set apart by blanks are read as one word as well.
        one = words.ends - words.starts == 1
        edge = np.flatnonzero(np.diff(np.concatenate([[False], one, [False]]).astype(np.int8)))
        apart = [(a, b) for a, b in zip(edge[::2], edge[1::2], strict=True) if b - a > LETTERS]
        if apart:
            possible = likeness.possible(np.array([np.bitwise_or.reduce(bits[a:b]) for a, b in apart], np.uint32))
            add(at + owner[[a for a, _ in apart]], likeness.found([read(a, b) for a, b in apart], possible))
    # A word that stands once in a long text by chance says little.
    out[:, 2] = np.log1p(100 * out[:, 2] / n_words[:, None])
    return out.reshape(len(out), -1)


class Model(NamedTuple):
    """Landmark words and a linear decision on the likeness to them, with its scale as a probability."""

    landmarks: list[bytes]
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (features @ self.weights + self.bias) + self.shift, -30, 30)))


def fitted(landmarks: list[bytes], features: np.ndarray, toxic: np.ndarray) -> Model:
    """Train the machine on texts described by their likeness to the landmarks; both classes weigh the same."""
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    if not landmarks or toxic.all() or not toxic.any():
        return Model(landmarks, np.zeros(features.shape[1]), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    own = np.array([[alike(a, b) for b in landmarks] for a in landmarks])
    values, vectors = np.linalg.eigh(own)
    white = np.kron(np.eye(ASPECTS), vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T)
    x = np.column_stack([features @ white, np.ones(len(features))])
    y = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    penalty = np.diag([1e-6] * features.shape[1] + [1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        # Newton steps on the squared hinge loss.
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost[inside]
        w = np.linalg.solve(penalty + (xi * ci[:, None]).T @ xi, (xi * ci[:, None]).T @ y[inside])
    return Model(landmarks, white @ w[:-1], float(w[-1]), 4.0, 0.0)


def _pointed_out(training: DataFrame) -> list[bytes]:
    """Beginnings of words that mark toxic texts, each chosen for the toxic texts that the ones before it leave out.

    So insults of a language with few texts get their landmarks too.
    """
    words = F.array_distinct(F.split(F.lower(F.regexp_replace("text", r"[^A-Za-z\s]", "")), r"\s+"))
    long_words = F.filter(words, lambda w: F.length(w) > LETTERS)
    beginnings = F.flatten(F.transform(long_words, lambda w: F.array(*[F.substring(w, 1, n) for n in range(LETTERS + 1, 11)])))
    starts = training.select("toxic", F.monotonically_increasing_id().alias("at"), F.explode(F.array_distinct(beginnings)).alias("start"))
    n = {r.toxic: r["count"] for r in training.groupBy("toxic").count().collect()}
    # A toxic text counts 1, and a clean one as much more as there are fewer toxic ones, three times over.
    price = 3 * n.get(1, 0) / max(n.get(0, 0), 1)
    found = starts.groupBy("start").agg(F.collect_list(F.when(F.col("toxic") == 1, F.col("at"))).alias("toxic"), (F.count_if(F.col("toxic") == 0) * price).alias("cost"))
    # Training texts are bounded in number, and so are the beginnings that several toxic ones share.
    found = found.where((F.size("toxic") > 1) & (F.size("toxic") - F.col("cost") > 1))
    left = {r.start: (set(r.toxic), r.cost) for r in found.collect()}
    chosen: list[str] = []
    while left and len(chosen) < LANDMARKS:
        # Longer beginnings first among equals.
        gain, _, best = max((len(texts) - cost, len(start), start) for start, (texts, cost) in left.items())
        if gain <= max(1, FEWEST * n.get(1, 0)):
            break
        chosen.append(best)
        covered = left[best][0]
        # Of one word's beginnings the best stands for all.
        left = {s: (texts - covered, cost) for s, (texts, cost) in left.items() if not (s.startswith(best) or best.startswith(s))}
    return [c.encode() for c in chosen]


def _describe(landmarks: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(described(batch.column("text"), landmarks)), pa.list_(pa.float64()))
            yield arrow.with_columns(batch, ["toxic"], {"features": rows})

    return run


def drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled texts that training takes, chosen by id before any text is moved."""
    ids = docs.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MOST_TRAINING)
    # No more rows than training takes.
    return docs.join(F.broadcast(chosen), "doc_id")


def trained(labelled: DataFrame) -> Model:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1; rows with another label are left out).

    At most 5,000 texts take part. Without toxic or without other texts every score is the rate.
    """
    rows = labelled.where("toxic in (0, 1)").select(F.xxhash64("doc_id").alias("_draw"), F.col("toxic").cast("int").alias("toxic"), "text")
    training = stored(rows.orderBy("_draw").limit(MOST_TRAINING).drop("_draw"), "toxicity-training")
    landmarks = _pointed_out(training)
    schema = arrow.extended(training.schema, ["toxic"], {"features": ArrayType(DoubleType())})
    found = training.mapInArrow(_describe(landmarks), schema).collect()
    features = np.array([r.features for r in found], float).reshape(len(found), ASPECTS * len(landmarks))
    return fitted(landmarks, features, np.array([r.toxic == 1 for r in found], bool))


def scored(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to the ``keep`` columns (all unless given).

    A null or empty text has no words and scores as one without insults; repeated rows score alike.
    """
    own = [c for c in docs.columns if c != "score" and (keep is None or c in keep)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield arrow.with_columns(batch, own, {"score": shared.value.scores(described(batch.column(text), shared.value.landmarks))})

    return docs.mapInArrow(run, arrow.extended(docs.schema, own, {"score": DoubleType()}))


def held_out(parts: int = 5) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(True))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = trained(drawn(docs, labels.where(~held_out())))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", predicted)
