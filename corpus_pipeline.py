"""From raw documents to a training mix: filter, deduplicate, clean and weigh.

Each stage takes the documents the one before it kept, and its result is written as Parquet before
the next one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import marked
from vitrine.llm.mixing import mix, sized
from vitrine.llm.near_duplicates import deduplicated
from vitrine.llm.quality import judged
from vitrine.llm.repeated_passages import without_repeats
from vitrine.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judged(docs).where("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return deduplicated(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that an earlier document holds too; the document stays with the rest of its text."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return marked(docs, benchmark).where("not contaminated").select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents the mix takes, with the number of copies of each and what its source aims at."""
    return mix(docs.withColumn("_words", sized(F.col("text"))), "_words").where("taken > 0").drop("_words")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark decontamination", clean_documents),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
