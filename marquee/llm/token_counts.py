"""Token totals for every context limit, from one exact histogram of encoded lengths.

Documents are encoded once. What remains is a count per length, small
enough to answer any question about totals, quantiles and truncation by
adding up its tail.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import table, tokenizer_file
from marquee.session import ship_package

# Split pattern published with the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern sees it; longer runs than LONG_RUN are encoded by themselves.
WHITE_RUN = re.compile(r"[^\S\x1c-\x1f]+")
LONG_RUN = 50_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def token_count(encoding, text: str) -> int:
    """Tokens of a text, also where white space runs on beyond what the split pattern can take in one go.

    The pattern makes one piece of a run but for its last character, which
    may belong to the next word, so a long run's piece is encoded by itself.
    """
    if len(text) < LONG_RUN:
        return len(encoding.encode_ordinary(text))
    count, start = 0, 0
    for run in WHITE_RUN.finditer(text):
        if run.end() - run.start() >= LONG_RUN:
            end = run.end() - (run.end() < len(text))
            count += len(encoding.encode_ordinary(text[start:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
            start = end
    return count + len(encoding.encode_ordinary(text[start:]))


def encoded_lengths(docs: DataFrame, ranks: bytes, text: str = "text", by: str = "source") -> DataFrame:
    """Columns ``by`` and ``length``: tokens of each document's whole text; a null text has none."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(sent.value)
        for batch in batches:
            sizes = [token_count(encoding, t) if t else 0 for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64())], names=["by", "length"])

    rows = docs.select(F.col(by).cast("string").alias("by"), F.col(text).alias("text"))
    return rows.mapInArrow(lengths, "by string, length long").withColumnRenamed("by", by)


def length_histogram(lengths: DataFrame, by: str = "source") -> DataFrame:
    """Documents per ``by`` and length, summed in each task before the shuffle."""
    return lengths.groupBy(by, "length").agg(F.count(F.lit(1)).alias("documents"))


def limit_table(histogram: DataFrame, by: str = "source") -> DataFrame:
    """Per ``by`` and length L, what a context limit of L tokens means.

    ``documents_at_least`` and ``tokens_at_least`` are sums over the tail
    from L on; ``truncated_tokens`` is what remains if every document is cut
    to L tokens; ``quantile`` is the share of documents of at most L tokens.
    A window holds one row per distinct length, however many documents there are.
    """
    tail = Window.partitionBy(by).orderBy(F.desc("length"))
    group = Window.partitionBy(by)
    tokens = F.col("documents") * F.col("length")
    longer = F.sum("documents").over(tail)
    longer_tokens = F.sum(tokens).over(tail)
    documents, total = F.sum("documents").over(group), F.sum(tokens).over(group)
    return histogram.select(
        by, "length", "documents", tokens.alias("tokens"),
        longer.alias("documents_at_least"), longer_tokens.alias("tokens_at_least"),
        (total - longer_tokens + longer * F.col("length")).alias("truncated_tokens"),
        ((documents - longer + F.col("documents")) / documents).alias("quantile"),
    )


def truncated_total(limit: int) -> Column:
    """Aggregate over a histogram: tokens left when documents are cut to ``limit``, also between its lengths."""
    return F.sum(F.col("documents") * F.least(F.col("length"), F.lit(limit)))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token totals of ``documents`` per source for every length that occurs.

    Null and empty texts count as documents of length 0; a null source is a
    group of its own; an empty table gives no rows.
    """
    lengths = encoded_lengths(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return limit_table(length_histogram(lengths))
