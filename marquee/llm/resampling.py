"""Draw documents that resemble a target collection, by importance resampling.

Words come from a tokenizer's regex split, which needs no training. Single
words and pairs of neighbours are hashed into a fixed number of buckets. A
bucket's gain says how much more often the target collection uses it than
the corpus does, and a document's weight is the mean gain over its features.
Weights get Gumbel noise that depends on the document's id alone, so taking
the highest sums draws without replacement and every run draws the same.

A document without text has no features and weight 0. Equal texts have equal
weights and differ by their noise; equal scores go to the smaller id. An
empty corpus gives no rows; without target texts, all features count as
equally new. Other columns of the inputs are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import LOWER_CASE, saved, table
from marquee.operators.ranking import rank_within
from marquee.session import ship_package

# What stands between words: ASCII characters other than letters and digits (after lower-casing).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

HASHED = "doc_id long, n_words long, buckets binary"


def splitter():
    """``split(text)``: byte offsets (start, end) of the words of a lower-cased text."""
    from tokenizers import PreTokenizedString, Regex
    from tokenizers.pre_tokenizers import Split

    separators = Split(Regex(SEPARATORS), behavior="removed")

    def split(text: str) -> list[tuple[int, int]]:
        pieces = PreTokenizedString(text)
        separators.pre_tokenize(pieces)
        return [span for _, span, _ in pieces.get_splits("original", "byte")]

    return split


def feature_hashes(text: bytes, spans: list[tuple[int, int]]) -> list[int]:
    """CRC-32 of each word and of each pair of neighbours joined by one space.

    A pair's checksum goes on from that of its first word.
    """
    words = [text[start:end] for start, end in spans]
    single = list(map(zlib.crc32, words))
    return single + [zlib.crc32(b" " + word, before) for word, before in zip(words[1:], single)]


def _hash_features(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        for batch in batches:
            counts, hashed = [], []
            for text in batch.column("text"):
                lowered = (text.as_py() or "").encode().translate(LOWER_CASE)
                spans = split(lowered.decode()) if lowered else []
                counts.append(len(spans))
                hashed.append((np.array(feature_hashes(lowered, spans), np.uint32) % buckets).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashed, pa.binary())],
                ["doc_id", "n_words", "buckets"],
            )

    return run


def hashed_features(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and the buckets of all features (unsigned 32-bit) of each text."""
    return texts.select("doc_id", "text").mapInArrow(_hash_features(buckets), HASHED)


def histogram(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column("buckets"):
                total += np.bincount(np.frombuffer(own.as_py(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    parts = hashed.select("buckets").mapInArrow(count, "bucket long, features long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row.bucket] = row.features
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed shares in target and corpus, rounded down."""
    size, aim = float(corpus.sum()) + len(corpus), float(target.sum()) + len(target)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * aim))) for s, t in zip(corpus, target)], np.int64
    )


def weighted(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the features, rounded down."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(own.as_py(), "<u4") for own in batch.column("buckets")]
            weights = [int(gains[own].sum()) // len(own) if len(own) else 0 for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(own) for own in found], pa.int64()),
                 pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def drawn(weights: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """All documents with ``score`` and, for the ``percent`` of the long enough ones that are drawn, ``rank``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = saved(weights.withColumn("score", (F.col("weight") + noise).cast("long")), "scores")
    eligible = scored.filter(F.col("n_words") >= min_words)
    take = eligible.count() * percent // 100
    ranked = rank_within(eligible.select("doc_id", "score"), [], [F.col("score").desc(), "doc_id"])
    chosen = ranked.filter(F.col("rank") <= take).select("doc_id", "rank")
    return scored.join(chosen, "doc_id", "left").select("doc_id", "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document's weight towards the texts of ``target``, its score, and its rank if drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.
    """
    ship_package(docs.sparkSession)
    hashed = saved(hashed_features(docs), "features")
    aims = hashed_features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    return drawn(weighted(hashed, bucket_gains(histogram(hashed), histogram(aims))))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of ``documents``, drawn by likeness to the texts of ``benchmark``; one row for every document."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
