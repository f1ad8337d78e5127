"""Quality rules for text: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression over the whole text, so the rules run inside the scan
without a shuffle and without Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this", "by", "from", "or", "a", "an", "at", "not",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "en", "pour", "par", "sur", "au", "il", "elle",
    "der", "die", "das", "und", "zu", "den", "dem", "von", "mit", "ist", "nicht", "ein", "eine", "im", "für", "auf", "des", "sich",
    "el", "los", "las", "y", "del", "se", "con", "para", "su", "al", "lo", "una", "es",
)


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; an open end is None."""

    measure: str
    low: float | None
    high: float | None


#: The measures are defined in :func:`ratios`.
RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_ratio", 0.04, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def word_array(text: Column) -> Column:
    """The words of a text: its longest runs without ASCII white space."""
    return F.array_remove(F.split(text, BLANKS), "")


def counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules are made of, all of type long; a null text counts as empty.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters that are one of
    ``#*$%&|<>``; ``n_stop_words``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to
    an earlier line; ``n_repeat_words``, words inside a 3-word window that the text holds more than
    once. Columns of ``docs`` with one of these names are replaced.
    """
    names = [c for c in docs.columns if c not in COUNTS]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.regexp_count(whole, F.lit(r"[#*$%&|<>]"))
    split = docs.select(*names, word_array(whole).alias("_words"), lines.alias("_lines"), symbols.alias("_symbols"))
    n = F.size("_words")
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    runs = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window)).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select("*", runs.alias("_runs"))
    # Only a text that repeats a window pays for sorting its windows.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.select("*", F.when(repeats, placed).alias("_placed"))
    same = lambda x, i: F.coalesce(x["h"] == F.get("_placed", i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("_placed", i + 1)["h"], F.lit(False))
    again = sorted_.select("*", F.sort_array(F.transform(F.filter("_placed", same), lambda x: x["i"])).alias("_again"))
    # A repeated window covers its words up to the next repeated window.
    covered = F.transform("_again", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", k + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    stop = F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_stop_words": F.size(stop),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(total, F.lit(0)),
    }
    # A later filter on a count can't move below `inline`, where it would recompute the arrays above for each word.
    return again.select(*names, F.inline(F.array(F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]))))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def ratios() -> dict[str, Column]:
    """The measures that rules may name, from the counts; null (which passes) for a text without words."""
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_ratio": per_word("n_stop_words"),
        "duplicate_line_ratio": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
    }


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that is true when every rule holds."""
    measures, held = ratios(), F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.low is not None:
            held = held & F.coalesce(value >= rule.low, F.lit(True))
        if rule.high is not None:
            held = held & F.coalesce(value <= rule.high, F.lit(True))
    return held


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: fewer than 50 words, or more than half of the words are in repeated windows.
    ``kept``: not ``base_failed``, and every rule holds. Empty and null texts have no words and
    fail; repeated rows are judged alike; an empty table gives an empty table.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted(docs, text).withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & passes(rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged(docs).select(*columns)
