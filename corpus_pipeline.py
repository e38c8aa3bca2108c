"""Clean a corpus and pack it into training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result
is written as Parquet and read back as the next stage's documents. ``folder``
holds the tables that stages look things up in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import saved, table
from marquee.llm.near_copies import near_copies
from marquee.llm.packing import packed_sequences
from marquee.llm.quality import fit_ratios, judge, trusted_labels
from marquee.llm.repeats import repeat_free_texts

# Bytes that have to repeat before a passage goes: some thirty to forty words, beyond stock phrases.
PASSAGE_BYTES = 200
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = judge(docs, fit_ratios(docs, trusted_labels(spark, folder)), also=("text", "lang", "source", "n_chars"))
    return verdicts.filter("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return docs.join(near_copies(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; documents left empty stay, with an empty text."""
    texts = repeat_free_texts(docs, PASSAGE_BYTES)
    kept = docs.select("doc_id", "lang", "source").join(texts, "doc_id")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return packed_sequences(spark, docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
