"""Packing of documents into training sequences by multiway differencing.

Pieces are dealt into groups of about ``GROUP_WINDOWS`` sequences. Within a
group, the Karmarkar-Karp method repeatedly merges the two partial
partitions that are least even, laying the fullest windows of one on the
emptiest of the other, so that windows end up almost equally full.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import saved, table, tokenizer_file
from marquee.session import ship_package

CAPACITY = 4096
GROUP_WINDOWS = 128
SEPARATOR = 2
# Entries in each half of a worker's cache of encoded words.
CACHED_WORDS = 600_000
# Marks that the vocabulary splits from the word before them.
MARKS = ".,!?;:"
# Letters whose lower case may depend on their neighbours or on the library: those beyond Latin, and the dotted capital I.
OTHER_CASE = re.compile("[^\x00-\u012f\u0131-\u024f]")
# The vocabulary's white space is Unicode's; Python's split() also takes these control characters.
CONTROL = re.compile("[\x1c-\x1f]")
SPACE = re.compile(r"[^\S\x1c-\x1f]+")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=1)
def _word_ids(model: bytes):
    """Function from texts to their ids as little-endian 32-bit bytes.

    The vocabulary lowers case and splits at white space before anything
    else, so a text's ids are those of its words in a row and each distinct
    word is encoded once. A mark that ends a word is split off too: words
    with and without it share an entry.
    """
    # Spark runs a task on every core; threads of the library's own would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())

    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(words: list[str]) -> Iterator[bytes]:
        """Ids of each word. Words of letters alone go in one text, where each ends with the first id that ends a word."""
        letters = [word for word in words if word.isalpha()]
        ids = np.array(tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(last[ids]) + 1
        if len(ends) != len(letters):
            letters, ends = [], ends[:0]
        text, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        found = {word: text[start:end] for word, start, end in zip(letters, cuts, cuts[1:])}
        rest = [word for word in words if word not in found]
        encoded = tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        found.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(rest, encoded, strict=True))
        return map(found.__getitem__, words)

    marks = dict(zip(MARKS, ids_of(list(MARKS)), strict=True))
    # Words in use lately, and those of the time before; the older half goes when the newer is full.
    recent: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def stem(word: str) -> str:
        return word[:-1] if word[-1:] in marks and word[-2:-1].isalpha() else word

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal recent, older
        lowered = [t if OTHER_CASE.search(t) else t.lower() for t in texts]
        split = [SPACE.split(t) if CONTROL.search(t) else t.split() for t in lowered]
        here: dict[str, bytes] = {}
        new = set().union(*split).difference(recent)
        for word in new:
            if word in older:
                here[word] = older[word]
        stems = list({s for s in map(stem, new.difference(here)) if s not in recent and s not in here and s not in older})
        here.update(zip(stems, ids_of(stems), strict=True))
        for word in new:
            if word not in here:
                base = stem(word)
                ids = here.get(base) or recent.get(base) or older.get(base, b"")
                here[word] = ids + marks[word[-1]] if base != word else ids
        if len(recent) + len(here) > CACHED_WORDS:
            recent, older = {w: recent[w] for w in set().union(*split).intersection(recent)}, recent
        recent.update(here)
        return [b"".join(map(recent.__getitem__, words)) for words in split]

    return encode


def token_pieces(docs: DataFrame, model: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Documents encoded, closed with the separator id and cut into pieces of at most ``capacity`` ids."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encode(texts), strict=True):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        rows.append((doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each size after multiway Karmarkar-Karp differencing into ``windows`` windows."""
    order = count()
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-int(size), next(order), sums, item))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, left = heapq.heappop(heap)
        _, _, b, right = heapq.heappop(heap)
        sums = a + b[::-1]  # the fullest windows of one meet the emptiest of the other
        rank = np.argsort(-sums, kind="stable")
        sums = sums[rank]
        sums -= sums[-1]
        heapq.heappush(heap, (-int(sums[0]), next(order), sums, (left, right, rank)))
    chosen = np.zeros(len(sizes), np.int64)
    todo = [(heap[0][3], np.arange(windows))] if heap else []
    while todo:
        node, names = todo.pop()
        if isinstance(node, tuple):
            left, right, rank = node
            before = np.empty(windows, np.int64)
            before[rank] = names
            todo += [(left, before), (right, before[::-1])]
        else:
            chosen[node] = names[0]
    return chosen


def pack_group(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Window of each piece, none over ``capacity``; the number of windows rises until all fit.

    Full pieces take a window each. The rest start from the fewest windows
    that could hold them.
    """
    chosen = np.zeros(len(sizes), np.int64)
    full = sizes >= capacity
    chosen[full] = np.arange(full.sum())
    rest = sizes[~full]
    windows = -(-int(rest.sum()) // capacity)
    while len(rest):
        dealt = difference(rest, windows)
        fullest = np.bincount(dealt, rest, windows).max()
        if fullest <= capacity:
            chosen[~full] = dealt + full.sum()
            break
        windows += max(1, int(windows * (fullest - capacity) / capacity / 4))
    return chosen


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """``pieces`` (with ``length``) with ``sequence_id`` and ``offset``, the ids before the piece there.

    Groups are dealt by a hash of document and start, so their number grows
    with the corpus and their size does not.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * group_windows)))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], ignore_index=True)
        group["sequence_id"] = group["part"] * 2**32 + pack_group(group["length"].to_numpy(), capacity)
        before = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.assign(offset=before).drop(columns="part")

    return dealt.groupBy("part").applyInPandas(packed, f"{PIECES}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every piece of ``docs`` with its place in a sequence of at most 4,096 tokens.

    A null or empty text is the separator alone; an empty table gives no rows.
    """
    pieces = saved(token_pieces(docs, tokenizer_file("word_bpe_49k.json")), "pieces")
    return pack(pieces)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences; see ``packed_sequences``."""
    return packed_sequences(spark, table(spark, folder, "documents"))
