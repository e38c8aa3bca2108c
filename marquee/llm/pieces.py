"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is a row of symbols. All adjacent pairs that form a vocabulary piece
stand on an agenda ordered by score, ties from the left; the best pair is
merged and its new neighbours join the agenda until none is left. Symbols
outside the vocabulary fall back to bytes.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.common import table, tokenizer_file
from marquee.session import ship_package

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Entries of a worker's cache of encoded chunks; frequent chunks come early and stay.
CACHED_CHUNKS = 600_000


class PieceCodec:
    """Encoder and decoder over the pieces and scores of one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in ids]
        names = [self.library.id_to_piece(i) for i in ids]
        self.byte_ids = {int(names[i][3:-1], 16): i for i in ids if self.library.is_byte(i)}
        self.pieces = {names[i]: i for i in ids if not special[i] and not self.library.is_byte(i)}
        self.scores = {p: self.library.get_score(i) for p, i in self.pieces.items()}
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        values = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.bytes = [b"" if special[i] else values.get(i, names[i].replace(SPACE, " ").encode()) for i in ids]
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("a piece runs across a space, so words can't be encoded apart")
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: str) -> list[int]:
        """Ids of one chunk by the agenda."""
        parts: list[str | None] = list(symbols)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        scores, agenda = self.scores, []
        for i in range(len(parts) - 1):
            pair = symbols[i:i + 2]
            if pair in scores:
                agenda.append((-scores[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            left = parts[i]
            if left is None or after[i] >= len(parts) or len(left) >= len(pair) or left + parts[after[i]] != pair:
                continue  # one side has been merged since
            gone = after[i]
            parts[i], parts[gone] = pair, None
            after[i] = following = after[gone]
            if following < len(parts):
                before[following] = i
                if (grown := pair + parts[following]) in scores:
                    heapq.heappush(agenda, (-scores[grown], i, grown))
            if (previous := before[i]) >= 0 and (grown := parts[previous] + pair) in scores:
                heapq.heappush(agenda, (-scores[grown], previous, grown))
        ids = []
        for part in parts:
            if part is not None:
                known = self.pieces.get(part)
                ids += [known] if known is not None else [self.byte_ids[b] for b in part.encode()]
        return ids

    def chunk(self, chunk: str) -> bytes:
        """A chunk's ids as little-endian 32-bit integers, checked against the library when first met."""
        ids = self.merge(chunk)
        plain = chunk.replace(SPACE, " ")
        if chunk[0] == SPACE and plain[1:] and ids != self.library.encode(plain[1:]):
            raise ValueError(f"the library encodes {plain!r} in another way")
        found = array("I", ids).tobytes()
        if len(self.known) < CACHED_CHUNKS:
            self.known[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end ids."""
        known, chunk = self.known, self.chunk
        if text:
            # The model writes spaces as a symbol and puts one before the text.
            chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE))
            body = b"".join([known.get(c) or chunk(c) for c in chunks])
        else:
            body = b""
        return array("I", [self.begin]).tobytes() + body + array("I", [self.end]).tobytes()

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of ids: pieces joined, the space before the text dropped, broken bytes replaced."""
        joined = b"".join(map(self.bytes.__getitem__, array("I", ids)))
        return joined.removeprefix(b" ").decode("utf-8", "replace").encode()


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (little-endian 32-bit integers) and the ``decoded`` text in UTF-8."""
    return _encoded(docs, model, "doc_id long, ids binary, decoded binary", lambda ids, decoded: (ids, decoded))


def _digests(ids: bytes, decoded: bytes) -> tuple[int, str, str]:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _encoded(docs: DataFrame, model: bytes, schema: str, result) -> DataFrame:
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [pieces.encode(t or "") for t in part.column(1).to_pylist()]
                columns = zip(*(result(i, pieces.decode(i)) for i in ids), strict=True)
                yield pa.record_batch([part.column(0), *map(pa.array, columns)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to.

    A null or empty text has the begin and end ids alone and decodes to
    nothing. An empty table gives no rows.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _encoded(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), schema, _digests)
