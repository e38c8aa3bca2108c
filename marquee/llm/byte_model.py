"""Score texts with a byte-level language model: context-tree weighting.

The model predicts a text byte by byte, and each byte bit by bit, from the
bytes before it. For every context of up to ``DEPTH`` bytes and every
beginning of the next byte it holds a Krichevsky-Trofimov estimate of the
next bit. Context-tree weighting mixes the estimates of all depths: a
context's share in the mix follows from how well its own counts explain the
training texts, compared with the longer contexts below it. A context that
the training texts never hold predicts as the next shorter one does.

All of this depends on counts alone. Training therefore counts the windows
of ``DEPTH`` + 1 bytes, and the tree is folded from the longest contexts
down to the empty one. Texts are scored in blocks: each block fetches the
probabilities of its own distinct windows, so no task ever holds the model.

A text is scored as its UTF-8 bytes, with A to Z in lower case, up to and
including its end. A null text counts as an empty one, which is just an end.
Equal texts have equal scores. Without training texts every bit has an even
chance. An empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import LOWER_CASE, saved, table
from marquee.session import ship_package

# Bytes of context. A window, context and next byte, takes 48 bits of a key.
DEPTH = 5
WINDOW_BITS = 8 * (DEPTH + 1)
# Stands for what comes before a text and for its end; no UTF-8 text holds it.
EDGE = 0xFF
# Context bytes that decide which tree branches are folded together, and branches' windows in one group.
STEM = 2
GROUP_WINDOWS = 200_000
# Bytes of text that share a block's look-ups, and that are sorted at once to count or to score them.
BLOCK_BYTES = 24_000_000
CHUNK_BYTES = 4_000_000
SCORED_BYTES = 1_000_000
# Keys of words have the highest bit set, keys of windows don't.
WORD = -(2**63)
END = b""
HELD_OUT = (7, 2)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in seven, by a checksum of its id."""
    parts, part = HELD_OUT
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def word_key(word: bytes) -> int:
    return (xxhash.xxh3_64_intdigest(word) >> 1) + WORD


def lowered(text: str | None) -> bytes:
    return (text or "").encode().translate(LOWER_CASE)


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every window of the texts as a number, and the position of its text in the list.

    The oldest byte of the context has the highest place, the next byte the lowest.
    """
    edge = bytes([EDGE])
    joined = np.frombuffer(b"".join(edge * DEPTH + text + edge for text in texts), np.uint8)
    sizes = np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    # A text's windows start where its run of edges does; the last DEPTH starts before the next text are none.
    starts = np.arange(len(owner)) + owner.astype(np.int64) * DEPTH
    out = np.zeros(len(owner), np.uint64)
    for _ in range(DEPTH + 1):
        out <<= np.uint64(8)
        out |= joined[starts]
        starts += 1
    return out, owner


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in a sorted array."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, np.int64)


def chunks(texts: Iterable[bytes], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in lists of about ``size`` bytes and never more than 60,000 texts."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text)
        held += len(text) + DEPTH + 1
        if held >= size or len(chunk) >= 60_000:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def counted(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct windows and words of the texts, and how often each occurs."""
    ordered = np.sort(windows(texts)[0])
    starts = runs(ordered)
    words: Counter[bytes] = Counter()
    for text in texts:
        words.update(text.split())
    words[END] = len(texts)
    keys = np.concatenate((ordered[starts].astype(np.int64), np.fromiter(map(word_key, words), np.int64, len(words))))
    counts = np.diff(np.append(starts, len(ordered)))
    return keys, np.concatenate((counts, np.fromiter(words.values(), np.int64, len(words))))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``count``: windows and words of all texts, with their number in the training texts.

    What only held-out texts hold has a count of 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()))
            for weight in (0, 1):
                for chunk in chunks(lowered(text) for text, out in rows if out != bool(weight)):
                    keys, counts = counted(chunk)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts * weight)], ["key", "count"])

    parts = docs.select("text", "held_out").mapInArrow(count, "key long, count long")
    return parts.groupBy("key").agg(F.sum("count").alias("count"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0: Stirling's series at x + 8, carried back."""
    y = x + 8.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + k) for k in range(8))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


class Mix(NamedTuple):
    """Estimates of each node's next bit, mixed from the empty context down to one level.

    ``total`` is the weighted chance of a one so far, ``rest`` the weight
    left for longer contexts, and ``chance`` the last level's own estimate.
    """

    total: np.ndarray
    rest: np.ndarray
    chance: np.ndarray

    def at(self, nodes: np.ndarray) -> Mix:
        return Mix(*(values[nodes] for values in self))


class Level:
    """The tree's nodes at one depth: a context of ``depth`` bytes and the first bits of the next byte each."""

    def __init__(self, depth: int, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None):
        self.depth, self.keys, self.zeros, self.ones = depth, keys, zeros, ones
        own = estimate(zeros, ones)
        # Log probability of all the node's bits: its own estimate, mixed evenly with what the longer contexts give.
        self.mixed = own if below is None else np.logaddexp(own, below) - math.log(2)
        self.share = np.ones(len(keys)) if below is None else np.exp(own - math.log(2) - self.mixed)

    def folded(self) -> Level:
        """The level above: contexts without their oldest byte."""
        keys, self.parent = np.unique(self.keys & ((1 << 8 * self.depth) - 1), return_inverse=True)
        zeros, ones, below = (np.bincount(self.parent, v, len(keys)) for v in (self.zeros, self.ones, self.mixed))
        return Level(self.depth - 1, keys, zeros, ones, below)

    def mix(self, parents: Mix) -> Mix:
        """The mix down to this level, from that of each node's parent."""
        seen = self.zeros + self.ones
        chance = np.where(seen > 0, (self.ones + 0.5) / (seen + 1), parents.chance)
        return Mix(parents.total + parents.rest * self.share * chance, parents.rest * (1 - self.share), chance)


def leaves(keys: np.ndarray, counts: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """The deepest level of the given windows; per bit and window its node, and the bit."""
    context, byte = keys >> 8 << 8, keys & 255
    nodes = np.concatenate([context | 1 << bit | byte >> (8 - bit) for bit in range(8)])
    bits = np.concatenate([byte >> (7 - bit) & 1 for bit in range(8)])
    found, at = np.unique(nodes, return_inverse=True)
    ones = np.bincount(at, np.tile(counts, 8) * bits, len(found))
    total = np.bincount(at, np.tile(counts, 8), len(found))
    return Level(DEPTH, found, total - ones, ones), at.reshape(8, -1), bits.reshape(8, -1)


def _arrays(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows.column(name).to_numpy() for name in names]


def _stems(rows: pa.Table) -> pa.Table:
    """Nodes with contexts of ``STEM`` bytes, folded from the windows of a group."""
    level, _, _ = leaves(*_arrays(rows, "key", "count"))
    while level.depth > STEM:
        level = level.folded()
    return pa.table({"node": level.keys, "zeros": level.zeros, "ones": level.ones, "mixed": level.mixed})


def _crown(rows: pa.Table) -> pa.Table:
    """For each node of ``STEM`` bytes, the mix of the levels above it.

    There are at most 256 x 256 x 255 such nodes, whatever the corpus.
    """
    keys, zeros, ones, mixed = _arrays(rows, "node", "zeros", "ones", "mixed")
    level = Level(STEM, keys, zeros, ones)
    level.mixed = mixed
    levels = [level]
    while levels[-1].depth:
        levels.append(levels[-1].folded())
    size = len(levels[-1].keys)
    mix = Mix(np.zeros(size), np.ones(size), np.full(size, 0.5))
    for lower, level in zip(levels[-2::-1], levels[:0:-1]):
        mix = level.mix(mix).at(lower.parent)
    return pa.table({"node": keys, **mix._asdict()})


def _window_scores(rows: pa.Table, crown: pa.Table) -> pa.Table:
    """Log10 probability of each window's last byte after the others."""
    keys, counts = _arrays(rows, "key", "count")
    level, at, bits = leaves(keys, counts)
    levels = [level]
    while levels[-1].depth > STEM:
        levels.append(levels[-1].folded())
    nodes, *mixed = _arrays(crown, "node", *Mix._fields)
    order = np.argsort(nodes)
    mix = levels[-1].mix(Mix(*mixed).at(order[np.searchsorted(nodes, levels[-1].keys, sorter=order)]))
    for level in levels[-2::-1]:
        mix = level.mix(mix.at(level.parent))
    ones = mix.total[at]
    chance = np.where(bits == 1, ones, 1 - ones)
    return pa.table({"key": keys, "value": np.log10(chance).sum(0)})


def window_scores(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``: log10 probability of the last byte of every window in ``counts``."""
    found = counts.filter("key >= 0")
    groups = max(1, found.count() // GROUP_WINDOWS)
    nearest = (1 << 8 * STEM) - 1

    def grouped(rows: DataFrame, key: str):
        stem = F.shiftright(key, 8).bitwiseAND(F.lit(nearest))
        return rows.withColumn("stems", F.pmod(F.xxhash64(stem), F.lit(groups))).groupBy("stems")

    stems = grouped(found, "key").applyInArrow(_stems, "node long, zeros double, ones double, mixed double")
    crown = saved(stems.groupBy().applyInArrow(_crown, "node long, total double, rest double, chance double"), "crown")
    return grouped(found, "key").cogroup(grouped(crown, "node")).applyInArrow(_window_scores, "key long, value double")


def _needed(rows: pa.Table) -> pa.Table:
    """The distinct keys of a block."""
    keys = np.zeros(0, np.int64)
    for chunk in chunks((lowered(text.as_py()) for text in rows.column("text"))):
        keys = np.sort(np.concatenate((keys, counted(chunk)[0])))
        keys = keys[runs(keys)]
    return pa.table({"block": np.full(len(keys), rows.column("block")[0].as_py()), "key": keys})


class WordCounts(dict):
    """Training counts by word, looked up by ``word_key`` at a word's first use."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        super().__init__()
        self.keys_in_order, self.counts = keys, counts

    def __missing__(self, word: bytes) -> float:
        self[word] = float(self.counts[np.searchsorted(self.keys_in_order, word_key(word))])
        return self[word]


SCORED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "n_bytes long"
)


def _scored(total: int, distinct: int):
    """Scores of a block's texts; ``total`` and ``distinct`` are the training tokens."""
    def run(rows: pa.Table, values: pa.Table) -> pa.Table:
        keys, found = _arrays(values, "key", "value")
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        split = np.searchsorted(keys, 0)
        counts = WordCounts(keys[:split], found[:split])
        keys, found = keys[split:], found[split:]
        n_tokens, n_known, base, score, sizes = [], [], [], [], []
        for chunk in chunks((lowered(text.as_py()) for text in rows.column("text")), SCORED_BYTES):
            window, owner = windows(chunk)
            # Sorted with their texts in the low bits, equal windows lie together and need one look-up.
            packed = np.sort(window << np.uint64(64 - WINDOW_BITS) | owner)
            window = (packed >> np.uint64(64 - WINDOW_BITS)).astype(np.int64)
            starts = runs(window)
            each = np.repeat(found[np.searchsorted(keys, window[starts])], np.diff(np.append(starts, len(window))))
            texts = (packed & np.uint64(2 ** (64 - WINDOW_BITS) - 1)).astype(np.int64)
            score.append(np.bincount(texts, each, len(chunk)))
            for text in chunk:
                words = [*text.split(), END]
                seen = np.fromiter(map(counts.__getitem__, words), np.float64, len(words))
                n_tokens.append(len(words))
                n_known.append(int(np.count_nonzero(seen)))
                base.append(float(np.log10((seen + 1) / (total + distinct + 1)).sum()))
                sizes.append(len(text))
        return pa.table({
            "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"), "n_tokens": n_tokens, "n_known": n_known,
            "train_tokens": np.full(len(sizes), total), "base_score": base,
            "score": np.concatenate(score) if score else np.zeros(0), "n_bytes": sizes,
        })

    return run


def text_scores(docs: DataFrame) -> DataFrame:
    """Each text's log10 probability by the model, beside that of a smoothed word-frequency model.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; texts that are held
    out are scored but not learnt from. ``n_bytes`` are the text's bytes, so
    ``-score * log2(10) / n_bytes`` is its code length in bits a byte.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", "held_out")
    counts = saved(corpus_counts(docs), "counts")
    words = counts.filter("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    values = saved(window_scores(counts).union(words.select("key", F.col("count").cast("double"))), "values")
    size = docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1), F.lit(0))).first()[0]
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)))
    needed = blocks.groupBy("block").applyInArrow(_needed, "block long, key long")
    return blocks.groupBy("block").cogroup(needed.join(values, "key").groupBy("block")).applyInArrow(
        _scored(total, distinct), SCORED
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``, learnt from six in seven of them."""
    return text_scores(table(spark, folder, "documents").withColumn("held_out", held_out()))
