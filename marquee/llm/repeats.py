"""Exact removal of passages that an earlier document already holds.

Every byte position starts a suffix. Suffixes are ordered only through
their first ``length`` bytes, by radix passes from the most significant
digit, and groups that are still equal after the last pass are exactly the
repeated windows. Three things keep the passes small:

- The leading digit of a window is its smallest gram (by hash), which
  neighbouring windows share, so one entry stands for about eighteen of them.
- Windows whose digit occurs in one document leave after the first pass.
- Documents are dealt into blocks of fixed size. A block sends each digit
  and each passage once, however many of its documents repeat it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import table
from marquee.session import ship_package

LENGTH = 50
BLOCK_BYTES = 8 << 20
# Grams per window; the gram is what the window leaves.
SPREAD = 35
SLICE = 1 << 20
SENT = "bucket long, block long, digits binary"
ENTRIES = "bucket long, block long, rows binary, docs binary, low binary, high binary, texts binary"
MATCHES = "block long, rows binary, bits binary"

_ODD = np.random.default_rng(7).integers(0, 2**62, 40, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.random.default_rng(8).integers(0, 2**63, 256, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD[-1]
    return values ^ (values >> np.uint64(29))


def grams(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position, joined from runs of doubling length."""
    run, width, level, found, done = _BYTES[text], 1, 0, None, 0
    while True:
        if size & width:
            if found is None:
                found = run
            else:
                n = len(run) - done
                found = found[:n] * _ODD[level + 20] + run[done:]
            done += width
        if done == size:
            return _mixed(found)
        run = run[:-width] * _ODD[level] + run[width:]
        width, level = 2 * width, level + 1


def grams_at(rows: np.ndarray, start: int, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from column ``start`` of every row."""
    found = np.zeros(len(rows), np.uint64)
    for column in range(start, start + size):
        found = found * _ODD[0] + _BYTES[rows[:, column]]
    return _mixed(found)


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    found = np.zeros(len(order), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def equal_rows(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that equal another row in every column, in group order, and where each group starts.

    One radix pass per column; rows alone in their group leave after each.
    """
    rows, group = np.arange(len(digits)), np.zeros(len(digits), np.int64)
    starts = np.zeros(1 if len(rows) else 0, np.int64)
    for column in range(digits.shape[1]):
        value = digits[rows, column]
        order = np.argsort(value, kind="stable")
        if column:
            order = order[np.argsort(group[order], kind="stable")]
        rows, value, group = rows[order], value[order], group[order]
        new = np.r_[True, (value[1:] != value[:-1]) | (group[1:] != group[:-1])] if len(rows) else np.zeros(0, bool)
        alone = new & np.r_[new[1:], True] if len(rows) else new
        rows, new = rows[~alone], new[~alone]
        group, starts = np.cumsum(new), np.flatnonzero(new)
        if not len(rows):
            break
    return rows, starts


class Block:
    """The documents of one block as one row of bytes, with the entries its windows fall into."""

    def __init__(self, docs: pa.Table, length: int):
        rows = sorted(zip(docs["doc_id"].to_pylist(), (t or "" for t in docs["text"].to_pylist()), strict=True))
        texts = [t.encode() for _, t in rows]
        self.length, self.gram = length, length - SPREAD + 1
        self.docs = np.array([d for d, _ in rows], np.int64)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        parts = [self._entries(at) for at in range(0, max(0, len(self.text) - length + 1), SLICE)]
        empty = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]
        self.at, self.low, self.high, self.digit = (np.concatenate(x) for x in zip(*(parts or [empty]), strict=True))
        self.owner = self.docs[np.searchsorted(self.starts, self.at, "right") - 1] if len(self.at) else self.at

    def _entries(self, begin: int) -> tuple[np.ndarray, ...]:
        """Entries of the windows that start in one slice: gram position, least and greatest place in a window, hash."""
        text = self.text[begin:begin + SLICE + self.length - 1]
        hashed = grams(text, self.gram)
        bits = np.uint64(SLICE.bit_length() + 1)
        least = (hashed >> bits << bits) | np.arange(len(hashed), dtype=np.uint64)
        width = 1
        while width < SPREAD:  # the leftmost of the smallest grams of every window
            step = min(width, SPREAD - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        inside = np.ones(len(least), bool)
        ends = self.ends[(self.ends > begin) & (self.ends < begin + len(text))] - begin
        for back in range(1, self.length):
            crossing = ends - back
            inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
        gram = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.r_[True, (gram[1:] != gram[:-1]) | (inside[1:] != inside[:-1])]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(gram)] - 1
        first, last = first[inside[first]], last[inside[first]]
        gram = gram[first]
        return gram + begin, gram - last, gram - first, hashed[gram]

    def passages(self, rows: np.ndarray) -> np.ndarray:
        """Bytes around each entry's gram, zero where none of its windows reaches, so that equal columns align."""
        columns = np.arange(SPREAD - 1 + self.length)
        found = np.zeros((len(rows), -(-len(columns) // 8) * 8), np.uint8)
        for at in range(0, len(rows), 20_000):
            part = rows[at:at + 20_000]
            places = self.at[part][:, None] + columns - (SPREAD - 1)
            reached = (columns >= SPREAD - 1 - self.high[part][:, None]) & (
                columns < SPREAD - 1 + self.length - self.low[part][:, None]
            )
            found[at:at + 20_000, :len(columns)] = np.where(reached, self.text.take(places, mode="clip"), 0)
        return found

    def stand_ins(self) -> np.ndarray:
        """For each entry the first one of the block with the same passage; entries follow document order."""
        first = np.arange(len(self.at))
        rows = np.flatnonzero(repeated(self.digit))
        if len(rows):
            extent = (self.low[rows] * SPREAD + self.high[rows]).astype(np.uint64)
            same, starts = equal_rows(np.column_stack([self.digit[rows], extent, self.passages(rows).view(np.uint64)]))
            if len(same):
                least = np.minimum.reduceat(same, starts)
                first[rows[same]] = rows[np.repeat(least, np.diff(np.r_[starts, len(same)]))]
        return first


def _by_bucket(digit: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the digits of each bucket."""
    bucket = (digit % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(bucket[part[0]]), part


def _short(digit: np.ndarray, buckets: int) -> np.ndarray:
    """32 bits of a digit; with its bucket, enough to tell digits apart but for rare chance."""
    return (digit // np.uint64(buckets)).astype(np.uint32)


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    """A table from rows of integers and arrays."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    packed = ([v.tobytes() if isinstance(v, np.ndarray) else v for v in c] for c in columns)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, packed, strict=True)})


def _send_digits(length: int, buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def send(key: tuple, docs: pa.Table) -> pa.Table:
        digit = np.unique(Block(docs, length).digit)
        block = key[0].as_py()
        return _rows(SENT, [(b, block, _short(digit[part], buckets)) for b, part in _by_bucket(digit, buckets)])

    return send


def _shared_digits(key: tuple, sent: pa.Table) -> pa.Table:
    """First pass: digits of a bucket that more than one block holds, told to those blocks."""
    digits = [np.frombuffer(d, np.uint32) for d in sent["digits"].to_pylist()]
    every = np.concatenate(digits)
    shared = np.split(repeated(every), np.cumsum([len(d) for d in digits])[:-1])
    told = [d[s] for d, s in zip(digits, shared, strict=True)]
    return _rows(SENT, [(key[0].as_py(), b, d) for b, d in zip(sent["block"].to_pylist(), told, strict=True) if len(d)])


def _send_passages(length: int, buckets: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def send(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _rows(ENTRIES, [])
        block = Block(docs, length)
        alive = repeated(block.digit)
        told = dict(zip(shared["bucket"].to_pylist(), shared["digits"].to_pylist(), strict=True))
        for bucket, part in _by_bucket(block.digit, buckets):
            if bucket in told:
                alive[part] |= np.isin(_short(block.digit[part], buckets), np.frombuffer(told[bucket], np.uint32))
        first = block.stand_ins()
        rows = np.flatnonzero(alive & (first == np.arange(len(first))))
        sent = []
        for bucket, part in _by_bucket(block.digit[rows], buckets):
            own = rows[part]
            sent.append((
                bucket, key[0].as_py(), own.astype(np.int32), block.owner[own], block.low[own].astype(np.uint8),
                block.high[own].astype(np.uint8), block.passages(own),
            ))
        return _rows(ENTRIES, sent)

    return send


def _match_passages(length: int) -> Callable[[pa.Table], pa.Table]:
    def match(entries: pa.Table) -> pa.Table:
        """Later passes: order a bucket's windows by all their bytes; mark those that a smaller document holds.

        Inside a long repeat whole passages are equal. Those are settled
        first, and only one of them goes on to the passes over windows, if
        its gram still occurs elsewhere.
        """
        joined = {
            name: np.frombuffer(b"".join(entries[name].to_pylist()), kind)
            for name, kind in (("rows", np.int32), ("docs", np.int64), ("low", np.uint8), ("high", np.uint8), ("texts", np.uint8))
        }
        sizes = [len(r) // 4 for r in entries["rows"].to_pylist()]
        docs, texts = joined["docs"], joined["texts"].reshape(len(joined["docs"]), -1)
        bits = np.zeros(len(docs), np.uint64)
        extent = (joined["low"].astype(np.uint64) * np.uint64(SPREAD) + joined["high"])[:, None]
        same, starts = equal_rows(np.hstack([extent, texts.view(np.uint64)]))
        open_ = np.ones(len(docs), bool)
        if len(same):
            later = same[docs[same] > np.repeat(np.minimum.reduceat(docs[same], starts), np.diff(np.r_[starts, len(same)]))]
            bits[later], open_[later] = np.uint64(2**64 - 1), False
        left = np.flatnonzero(open_)
        left = left[repeated(grams_at(texts[left], SPREAD - 1, length - SPREAD + 1))]
        for place in range(SPREAD):
            own = left[(joined["low"][left] <= place) & (place <= joined["high"][left])]
            windows = np.zeros((len(own), -(-length // 8) * 8), np.uint8)
            windows[:, :length] = texts[own, SPREAD - 1 - place:SPREAD - 1 - place + length]
            same, starts = equal_rows(windows.view(np.uint64))
            if len(same):
                holders = docs[own[same]]
                least = np.repeat(np.minimum.reduceat(holders, starts), np.diff(np.r_[starts, len(same)]))
                bits[own[same[holders > least]]] |= np.uint64(1 << place)
        ends = np.cumsum(sizes)
        found = []
        for block, end, size in zip(entries["block"].to_pylist(), ends, sizes, strict=True):
            part = slice(end - size, end)
            hit = bits[part] > 0
            if hit.any():
                found.append((block, joined["rows"][part][hit], bits[part][hit]))
        return _rows(MATCHES, found)

    return match


def _cut(length: int, result: Callable[[int, np.ndarray, np.ndarray], tuple], schema: pa.Schema):
    def cut(docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove the marked windows; ``result`` makes a row from a document, its bytes and which go."""
        if not docs.num_rows:
            return schema.empty_table()
        block = Block(docs, length)
        bits = np.zeros(len(block.at), np.uint64)
        for rows, found in zip(matches["rows"].to_pylist(), matches["bits"].to_pylist(), strict=True):
            bits[np.frombuffer(rows, np.int32)] = np.frombuffer(found, np.uint64)
        first = block.stand_ins()
        bits = np.where(block.owner > block.owner[first], np.uint64(2**64 - 1), bits[first])
        begins = np.zeros(len(block.text) + 1, np.int32)
        for place in range(SPREAD):
            hit = (bits >> np.uint64(place) & np.uint64(1) > 0) & (block.low <= place) & (place <= block.high)
            begins[block.at[hit] - place] = 1
        total = np.cumsum(begins)[:-1]
        gone = total.copy()
        gone[length:] -= total[:-length]
        gone = gone > 0
        rows = [
            result(int(d), block.text[s:e], gone[s:e])
            for d, s, e in zip(block.docs, block.starts, block.ends, strict=True)
        ]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return cut


def without_repeats(docs: DataFrame, result: Callable, fields: dict[str, pa.DataType], length: int = LENGTH) -> DataFrame:
    """One row per document from ``result(doc_id, bytes, gone)``, with the columns ``fields``.

    ``gone`` marks each byte covered by a window of ``length`` bytes that
    also starts in a document with a smaller id. Null texts are empty;
    shorter texts lose nothing; rows that share an id do not shorten each other.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    sent = dealt.groupBy("block").applyInArrow(_send_digits(length, blocks), SENT)
    shared = sent.groupBy("bucket").applyInArrow(_shared_digits, SENT)
    entries = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_passages(length, blocks), ENTRIES)
    matches = entries.groupBy("bucket").applyInArrow(_match_passages(length), MATCHES)
    schema = pa.schema(fields)
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    names = ", ".join(f"{name} {kinds[kind]}" for name, kind in fields.items())
    return dealt.groupBy("block").cogroup(matches.groupBy("block")).applyInArrow(_cut(length, result, schema), names)


def _digest(doc: int, text: np.ndarray, gone: np.ndarray) -> tuple:
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
    return doc, len(text), int(np.count_nonzero(gone)), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()


def _kept_text(doc: int, text: np.ndarray, gone: np.ndarray) -> tuple:
    return doc, text[~gone].tobytes().decode("utf-8", "ignore")


def repeat_free_texts(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``text`` without repeated passages; a character cut in two goes as a whole."""
    return without_repeats(docs, _kept_text, {"doc_id": pa.int64(), "text": pa.string()}, length)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document of ``documents`` loses to earlier ones: bytes, spans and a digest of the rest."""
    fields = {
        "doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()
    }
    return without_repeats(table(spark, folder, "documents"), _digest, fields)
