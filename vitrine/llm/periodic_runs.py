"""Periodic runs of words: stretches that repeat one phrase several times over.

A run with period ``q`` is a stretch of words that equals itself ``q`` words further on, cannot be
extended on either side, and has no smaller period. Seen from its first word it is a maximal pair: the
words from ``start`` and from ``start + q`` agree for ``length - q`` words, and the words before and
after both parts differ. So runs are found by listing maximal pairs, without extending anything.

The suffixes of each text are sorted by doubling prefixes, and the intervals of suffixes that share a
prefix are visited from the longest prefix up. An interval keeps the positions of its suffixes in text
order, each with its class, the word to its left. Two positions of different parts and classes
are a maximal pair. Only neighbours need comparing: between the first word of a run and its first
repeat the shared phrase starts nowhere else, as the run would have a smaller period then.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from vitrine.llm import arrow
from vitrine.llm.words import AS_WRITTEN, Words, slices

LEAST_WORDS = 6
LEAST_TIMES = 4
RUN = StructType([StructField(c, LongType(), False) for c in ("start", "length", "period")])
_RUN_ARROW = pa.list_(pa.struct([pa.field(c, pa.int64(), False) for c in ("start", "length", "period")]))


def _prefix_ranks(words: Words) -> list[np.ndarray]:
    """For each power of two, ranks of the words' suffixes by so many first words.

    Two suffixes have one rank exactly if they belong to one text and both begin with the same words,
    that many. Later ranks refine earlier ones, so the last ones sort the suffixes.
    """
    n = len(words.hashes)
    owner = words.owner()
    end = np.repeat(words.first[1:], words.counts)
    order = np.lexsort((words.hashes, owner))
    levels, rank, width = [], np.zeros(n, np.int64), 1
    first, second = owner[order], words.hashes[order]
    while True:
        # Each group of equal suffixes is named by the place of its first one in the order.
        fresh = np.ones(len(order), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        at = np.flatnonzero(fresh)
        group = np.repeat(at, np.diff(np.append(at, len(order))))
        if levels:
            rank = rank.copy()
            # Within its old group, which keeps its place, a suffix moves by what stands before it.
            opened = np.ones(len(order), bool)
            opened[1:] = first[1:] != first[:-1]
            old = np.flatnonzero(opened)
            rank[order] = first + group - np.repeat(old, np.diff(np.append(old, len(order))))
        else:
            rank[order] = group
        levels.append(rank)
        sizes = np.diff(np.append(at, len(order)))
        order = order[np.repeat(sizes > 1, sizes)]
        if not len(order):
            return levels
        following = order + width
        inside = following < end[order]
        second = np.where(inside, rank[np.minimum(following, n - 1)], -1)
        first = rank[order]
        sort = np.lexsort((second, first))
        order, first, second = order[sort], first[sort], second[sort]
        width *= 2


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common at their beginning."""
    found, n = np.zeros(len(a), np.int64), len(levels[0])
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + found, b + found
        same = (x < n) & (y < n)
        same[same] = levels[k][x[same]] == levels[k][y[same]]
        found[same] += 1 << k
    return found


def runs_of(words: Words, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> dict[tuple[int, int], int]:
    """The runs of some texts: ``(first word, last word + 1)`` among all words, and the period."""
    found: dict[tuple[int, int], int] = {}
    if len(words.hashes) < least:
        return found
    levels = _prefix_ranks(words)
    # A pair at distance d shares length - d words: at least (times - 1) * d of them, and least - d.
    shortest = min(max(least, times * d) - d for d in range(1, least + 1))
    level = levels[min(len(levels) - 1, shortest.bit_length() - 1)]
    repeated = np.flatnonzero(np.bincount(level, minlength=len(level))[level] > 1)
    if not len(repeated):
        return found
    suffixes = repeated[np.argsort(levels[-1][repeated])]
    shared = np.append(_shared(levels, suffixes[:-1], suffixes[1:]), 0)
    is_first = np.zeros(len(words.hashes), bool)
    is_first[words.first[:-1][words.counts > 0]] = True
    # The first word of a text has no left word and is a class of its own.
    left = np.where(is_first, -1 - np.arange(len(is_first)), np.roll(levels[0], 1)).tolist()

    def merge(one: list[int], other: list[int], length: int) -> list[int]:
        """Join the positions of two parts that share ``length`` words, noting the pairs that are runs."""
        if len(one) < len(other):
            one, other = other, one
        places = [bisect_left(one, p) for p in other]
        for p, at in zip(other, places, strict=True):
            for q in one[max(at - 1, 0) : at + 1]:
                apart = abs(p - q)
                if length >= (times - 1) * apart and length + apart >= least and left[p] != left[q]:
                    run = (min(p, q), max(p, q) + length)
                    found[run] = min(apart, found.get(run, apart))
        if len(other) == 1:
            one.insert(places[0], other[0])
            return one
        return sorted(one + other)

    # Open intervals: the words their suffixes share, and the suffixes' positions.
    stack: list[tuple[int, list[int]]] = []
    for position, after in zip(suffixes.tolist(), shared.tolist(), strict=True):
        held = [position]
        while stack and stack[-1][0] > after:
            length, earlier = stack.pop()
            held = merge(earlier, held, length)
        if after < shortest:
            stack = []
        elif stack and stack[-1][0] == after:
            stack[-1] = (after, merge(stack[-1][1], held, after))
        else:
            stack.append((after, held))
    return found


def collapsed(text: str | None, runs: list[dict]) -> str:
    """The text with each run cut to its first period, words joined by one space."""
    words = (text or "").encode().split()
    keep = bytearray(b"\1") * len(words)
    for r in runs:
        repeats = r["length"] - r["period"]
        keep[r["start"] + r["period"] : r["start"] + r["length"]] = bytes(repeats)
    return b" ".join(compress(words, keep) if runs else words).decode()


def _finder(text: str, keep: list[str], least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for at, to, words in slices(column, AS_WRITTEN):
                found: list[list[dict]] = [[] for _ in range(to - at)]
                for (start, end), period in sorted(runs_of(words, least, times).items(), key=lambda r: (r[0][0], r[1])):
                    k = int(np.searchsorted(words.first, start, "right")) - 1
                    found[k].append({"start": start - int(words.first[k]), "length": end - start, "period": period})
                part = batch.slice(at, to - at)
                short = [collapsed(t.as_py(), r) for t, r in zip(column.slice(at, to - at), found, strict=True)]
                added = {"n_words": words.counts.astype(np.int64), "runs": pa.array(found, _RUN_ARROW), "collapsed": pa.array(short, pa.string())}
                yield arrow.with_columns(part, keep, added)

    return run


def with_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every document.

    ``runs`` lists ``(start, length, period)`` in words, by start and then period, for each run of
    at least ``least`` words and ``times`` periods. ``collapsed`` is the text with every run cut to its
    first period, its words joined by one space. Words are what blanks separate, numbered from 0.
    Null and empty texts have 0 words, no runs and an empty ``collapsed``, an empty table gives an
    empty one, repeated rows stay separate, and columns of ``docs`` named like the added ones are
    replaced. Texts are worked on where they lie, without a shuffle, one at a time where they are long.
    """
    added = {"n_words": LongType(), "runs": ArrayType(RUN, False), "collapsed": StringType()}
    keep = [c for c in docs.columns if c not in added]
    return docs.mapInArrow(_finder(text, keep, least, times), arrow.extended(docs.schema, keep, added))


def strongest(runs: Column) -> Column:
    """Of ``runs`` as :func:`with_runs` lists them, the one with most repeats of its period, the first if several; null if none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, r: F.when(best.isNull() | more(r, best), r).otherwise(best))
