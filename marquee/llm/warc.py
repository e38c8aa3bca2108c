"""Web archives as seekable Zstandard bundles.

Records are written in WARC 1.1 and grouped into independent Zstandard
frames. A seek table in a skippable frame at the end of each file lists
every frame's sizes, and an index row per record gives its frame and the
offset inside it, so one record can be read without unpacking the file.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import saved, shared_folder, table
from marquee.session import ship_package

# Unpacked bytes per frame, and unpacked bytes per file; both are exceeded by a last record only.
FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 100
# Constants of the seekable format: skippable frame, seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id long, file string, frame_start long, frame_size long, offset long, size long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header with the full length and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int, int, str, str, int | None, bytes | None]:
    """The fields of ``RECORDS`` from one record's bytes."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b": ")[2])
    page = int(fields["WARC-Record-ID"][10:-1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return page, length, digest, "revisit", int(fields["WARC-Refers-To"][10:-1]), None
    if len(payload) != length or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {page} does not hold the payload that its header states")
    return page, length, digest, "response", None, payload


class _Bundle:
    """One archive file being written, frame by frame."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.open: list[tuple[int, int, int]] = []
        self.frame, self.table, self.at, self.unpacked = bytearray(), bytearray(), 0, 0

    def add(self, page: int, record: bytes) -> list[tuple]:
        self.open.append((page, len(self.frame), len(record)))
        self.frame += record
        return self.flush() if len(self.frame) >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """End the open frame; the index rows of its records."""
        if not self.open:
            return []
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        rows = [(page, self.name, self.at, len(packed), offset, size) for page, offset, size in self.open]
        self.table += struct.pack("<II", len(packed), len(self.frame))
        self.at += len(packed)
        self.unpacked += len(self.frame)
        self.frame, self.open = bytearray(), []
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        footer = bytes(self.table) + struct.pack("<IBI", len(self.table) // 8, 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(footer)) + footer)
        self.out.close()
        return rows


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, digest, refers_to) as archives; one index row per record.

    Each task writes files under names of its own and the index names only
    those of the attempts that succeeded, so a lost executor leaves at most
    files that nothing refers to. The index is stored before it is returned.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "file", "frame_start", "frame_size", "offset", "size"]
        bundle = None
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                page, url, payload, digest, refers_to = (column[i].as_py() for column in batch.columns)
                bundle = bundle or _Bundle(folder)
                rows += bundle.add(page, _record(page, url, payload, digest, refers_to, date))
                if bundle.unpacked >= FILE_BYTES:
                    rows += bundle.close()
                    bundle = None
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=names)
        if bundle:
            rows = bundle.close()
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    columns = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return saved(columns.mapInArrow(written, INDEX), "warc-index")


def seek_table(tail: bytes) -> list[tuple[int, int]]:
    """Packed and unpacked size of every frame, from a file's last bytes (the whole table or more)."""
    frames, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    return list(struct.iter_unpack("<II", tail[-9 - 8 * frames:-9]))


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names, each read through its frame; payload digests are verified.

    A frame's records are read together and a frame is unpacked once.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
        at, frame = None, b""
        for batch in batches:
            for (file, start, length), part in batch.groupby(["file", "frame_start", "frame_size"], sort=False):
                if at != (file, start):
                    with store.open_input_file(f"{root}/{file}") as source:
                        frame = zstandard.ZstdDecompressor().decompress(source.read_at(length, start))
                    at = (file, start)
                found = [parse_record(frame[o:o + n]) for o, n in zip(part["offset"], part["size"], strict=True)]
                rows = pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")])
                rows["refers_to"] = rows["refers_to"].astype("Int64")
                yield rows if payloads else rows.assign(payload=None)

    dealt = index.repartition("file", "frame_start").sortWithinPartitions("file", "frame_start", "offset")
    return dealt.mapInPandas(read, RECORDS)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Payload, digest and, for a payload already held by a smaller page id, that page in ``refers_to``.

    Only digests that occur more than once meet the pages again; adaptive
    execution splits the join where one payload fills many pages.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    ready = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (
        pages.select("page_id", payload.alias("payload"))
        .filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy(F.sha2("payload", 256).alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1").drop("copies")
    )
    refers_to = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    return ready.join(first, "digest", "left").withColumn("refers_to", refers_to)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` and return what reading the archives back gives.

    A null html is an empty payload and a null url is written as
    about:blank. Payloads under 100 bytes are never revisits. Rows that
    repeat a page id get a record each. An empty table gives no rows.
    """
    archives = shared_folder(spark, "archives")
    index = write_archives(with_revisits(table(spark, folder, "pages")), archives)
    return read_records(index, archives, payloads=False).drop("payload")
