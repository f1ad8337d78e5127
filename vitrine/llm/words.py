"""Words of a batch of texts as numpy arrays, with 64-bit hashes of words and of word runs.

A batch is worked on in slices of about a megabyte, so memory does not depend on how many texts a
partition holds. Words are found on the UTF-8 bytes: every separator is ASCII, so no character is
cut. A hash depends only on the word's bytes, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_PRIME, _LETTER_STEP = (1 << 31) - 1, 1_220_703_125
_prime_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64 (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _steps(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``step`` and of its inverse, modulo 2**64."""
    if step not in _powers or len(_powers[step][0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        both = []
        for base in (step, pow(step, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.cumprod(factors, dtype=np.uint64))
        _powers[step] = (both[0], both[1])
    up, down = _powers[step]
    return up[:n], down[:n]


def _prime_steps(step: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``step`` modulo a prime."""
    known = _prime_powers.get(step, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(step, len(known), _PRIME)) % np.uint64(_PRIME)])
    _prime_powers[step] = known
    return known[:n]


def _running(values: np.ndarray, step: int) -> np.ndarray:
    """Prefix sums of ``values[i] * step**i``, from which the hash of any run follows."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _steps(step, len(values))[0], out=total[1:], dtype=np.uint64)
    return total


class Splitter:
    """How text is cut into words: which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, lower: bool) -> None:
        code = np.arange(256, dtype=np.uint64)
        if lower:
            code[65:91] += np.uint64(32)
        self.in_word = ~np.isin(code, np.frombuffer(separators, np.uint8))
        self.code = code
        self.value = mixed(code + np.uint64(1))


BLANKS = bytes([32, *range(9, 14)])
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
AS_WRITTEN = Splitter(BLANKS, lower=False)
LOWER_CASED = Splitter(BLANKS, lower=True)
ALPHANUMERIC = Splitter(PUNCTUATION, lower=True)


class Words:
    """The words of some texts: ``starts`` and ``ends`` in the bytes, ``hashes``, ``origin``, where
    each text starts, and ``first``, the index of each text's first word; the last two end with the
    number of all bytes and words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, splitter: Splitter) -> None:
        self.origin = offsets
        self._data, self._splitter = data, splitter
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = splitter.in_word[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (edge | ~before))
        self.ends = np.flatnonzero(before & (edge | ~inside))
        total = _running(splitter.value[data], _BYTE_STEP)
        back = _steps(_BYTE_STEP, len(data) + 1)[1]
        self.hashes = mixed((total[self.ends] - total[self.starts]) * back[self.starts])
        self.first = np.searchsorted(self.starts, offsets)
        self._total: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words that start at each word, and whether they lie in one text."""
        n = max(0, len(self.hashes) - length + 1)
        if self._total is None:
            self._total = _running(self.hashes, _WORD_STEP)
        back = _steps(_WORD_STEP, n)[1]
        hashes = mixed((self._total[length : length + n] - self._total[:n]) * back)
        last = np.repeat(self.first[1:], self.counts)[:n]
        return hashes, np.arange(length, length + n) <= last

    def spelled(self, length: int) -> np.ndarray:
        """A 31-bit hash of the letters of each run that :meth:`runs` gives, with one gap between words.

        It uses neither the words' hashes nor their modulus, so runs that agree in one hash by
        accident still differ in the other.
        """
        n, prime = max(0, len(self.starts) - length + 1), np.uint64(_PRIME)
        step = self._splitter.in_word[self._data].astype(np.int64)
        letter = np.where(step > 0, self._splitter.code[self._data] + np.uint64(1), np.uint64(0))
        step[self.starts] += 1
        place = np.cumsum(step)
        total = np.zeros(len(place) + 1, np.uint64)
        size = int(place[-1]) + 1 if len(place) else 1
        np.cumsum(letter * _prime_steps(_LETTER_STEP, size)[place] % prime, out=total[1:])
        found = (total[self.ends[length - 1 : length - 1 + n]] - total[self.starts[:n]]) % prime
        back = _prime_steps(pow(_LETTER_STEP, -1, _PRIME), size)
        return (found * back[place[self.starts[:n]]] % prime).astype(np.uint32)


def texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(column: pa.Array, splitter: Splitter, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Cut a column into runs of rows of about ``size`` bytes: first row, last row + 1, their words."""
    data, offsets = texts(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        part = offsets[at : to + 1]
        yield at, to, Words(data[part[0] : part[-1]], part - part[0], splitter)
        at = to


def sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` neighbours, by doubling; ``x`` has at least as many."""
    done = 1
    while 2 * done <= width:
        x = best(x[:-done], x[done:])
        done *= 2
    return best(x[: len(x) - (width - done)], x[width - done :]) if width > done else x


def winnowed(hashes: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``width`` neighbouring runs of one text.

    ``hashes`` and ``valid`` are as :meth:`Words.runs` gives them. Two texts that share ``width``
    neighbouring runs keep the same one of them, wherever it stands.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    # A text's valid runs are neighbours, and at least one invalid run follows them.
    least[~(valid[width - 1 :] & (sliding(valid.astype(np.uint8), width, np.minimum) > 0))] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero((sliding(padded, width, np.maximum) == hashes) & valid)
