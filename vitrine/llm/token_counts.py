"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and one pass over the word keeps,
for each place, the best total score and the number of pieces that reach it. Ties and unknown
characters are settled as the tokenizer settles them, so counts agree with its own output. Words
repeat, so each worker remembers the counts of those it has seen, up to a fixed number.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from vitrine.llm import arrow

SPACE = "\u2581"
UNKNOWN_PENALTY = 10
REMEMBERED = 400_000
#: No piece reaches over the start of a word or over a line break.
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
DEFAULT_MODEL = "piece_bpe_32k.model"


class Counting:
    """Token counts by the pieces and scores of a sentencepiece model."""

    def __init__(self, model: bytes) -> None:
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        t = self.tokenizer
        ids = [i for i in range(t.get_piece_size()) if not (t.is_control(i) or t.is_byte(i) or t.is_unknown(i) or t.is_unused(i))]
        self.bytes = any(t.is_byte(i) for i in range(t.get_piece_size()))
        self.unknown = min(t.get_score(i) for i in ids) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for i in ids:
            piece = t.id_to_piece(i)
            if len(_WORD.findall(piece)) > 1:
                raise ValueError(f"piece {piece!r} reaches over a word's start")
            self.pieces.add_word(piece, (len(piece), t.get_score(i)))
        self.pieces.make_automaton()
        self.seen: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces in the best segmentation; of equal ones, that whose last piece is longest."""
        n = len(word)
        score, count, lost = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        found = self.pieces.iter(word)
        end, match = next(found, (n, None))
        for at in range(n):
            single = False
            best = None
            while end == at:
                length, gain = match
                single = single or length == 1
                total = score[at + 1 - length] + gain
                if best is None or total > best or (total == best and length > longest):
                    best, longest = total, length
                end, match = next(found, (n, None))
            if best is not None:
                score[at + 1], count[at + 1] = best, count[at + 1 - longest] + 1
            if not single and (best is None or score[at] + self.unknown > best):
                score[at + 1], lost[at + 1] = score[at] + self.unknown, True
                # An unknown character is spelled in bytes, or is one token with unknown neighbours.
                count[at + 1] = count[at] + (len(word[at].encode()) if self.bytes else not lost[at])
        return count[n]

    def text(self, text: str | None) -> int:
        """Tokens of a whole text, 0 for null."""
        total = 0
        for word, times in Counter(_WORD.findall(self.tokenizer.normalize(text or ""))).items():
            n = self.seen.get(word)
            if n is None:
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                n = self.seen[word] = self.word(word)
            total += n * times
        return total


def counted(docs: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` (replaced where it exists) to the ``keep`` columns, all unless given.

    Null and empty texts have 0 tokens, repeated rows are counted one by one.
    """
    own = [c for c in docs.columns if c != "n_tokens" and (keep is None or c in keep)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counting = Counting(shared.value)
        for batch in batches:
            tokens = np.array([counting.text(t.as_py()) for t in batch.column(text)], np.int64)
            yield arrow.with_columns(batch, own, {"n_tokens": tokens})

    return docs.mapInArrow(run, arrow.extended(docs.schema, own, {"n_tokens": LongType()}))


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens of every document under the vocabulary of the sentencepiece file ``model``.

    Without a path, the file is taken from the folder in the environment variable TOKENIZER_DIR.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as f:
        data = f.read()
    return counted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), data, keep=["doc_id"])
