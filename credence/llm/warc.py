"""Web pages as WARC archives, written and read one record at a time.

Every record is a gzip member of its own, so an archive can be read from any record on. A page whose
payload another page holds already is written as a revisit of that page, without the payload. The
reader goes through a file once, decompresses it piece by piece, takes each record's length from its
header and checks the digests of its block and its payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.steps import broadcast_if_small, written
from credence.session import fresh_folder

FILE_BYTES = 1 << 30
PIECE_BYTES = 1 << 14
BATCH_ROWS, BATCH_BYTES = 1000, 1 << 24

_BREAK = b"\r\n\r\n"
_PAGE = "urn:page:"
_MANIFEST = "file string, n_records bigint"
_READ = """page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint,
           payload_digest string, payload binary"""


def digest_name(sha1: bytes) -> str:
    """A SHA-1 digest as WARC headers give it, without the name of the algorithm."""
    return base64.b32encode(sha1).decode()


def _header_value(value: str) -> str:
    """A URL with white space and control characters percent-encoded, so that it fits into one line."""
    return re.sub(r"[\x00-\x20\x7F]", lambda found: f"%{ord(found[0]):02X}", value)


def _lines(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items())]).encode() + _BREAK


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 captured_at: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which has the response's header only."""
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
              "WARC-Date": captured_at,
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = _header_value(url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{_PAGE}{refers_to}>"}
    fields |= {"WARC-Block-Digest": f"sha1:{digest_name(hashlib.sha1(block).digest())}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_lines("WARC/1.1", fields) + block + _BREAK) + packer.flush()


class Record(NamedTuple):
    """A record's WARC fields, its HTTP fields and its payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


class _Member:
    """The plain bytes of one gzip member, decompressed as they are asked for."""

    def __init__(self, stream: BinaryIO, packed: bytes):
        self.stream, self.packed, self.plain = stream, packed, b""
        self.unpacker = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Decompress another piece; False at the member's end."""
        while not self.unpacker.eof:
            packed = self.packed or self.stream.read(PIECE_BYTES)
            if not packed:
                raise ValueError("the archive ends within a record")
            piece = self.unpacker.decompress(packed)
            self.packed = self.unpacker.unused_data
            if piece:
                self.plain += piece
                return True
        return False

    def head(self) -> tuple[bytes, dict[str, str]]:
        """A header up to its empty line: its bytes and its fields."""
        while (end := self.plain.find(_BREAK)) < 0:
            if not self.more():
                raise ValueError("a record ends within its header")
        head, self.plain = self.plain[:end + len(_BREAK)], self.plain[end + len(_BREAK):]
        lines = head.decode().split("\r\n")
        return head, dict(line.split(": ", 1) for line in lines[1:] if line)

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes."""
        while size > 0:
            if not self.plain and not self.more():
                raise ValueError("a record is shorter than its header says")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece


def _read_record(member: _Member) -> Record:
    _, fields = member.head()
    head, http = member.head()
    block, payload, pieces = hashlib.sha1(head), hashlib.sha1(), []
    for piece in member.pieces(int(fields["Content-Length"]) - len(head)):
        block.update(piece)
        payload.update(piece)
        pieces.append(piece)
    while member.more():
        pass
    if member.plain != _BREAK:
        raise ValueError(f"{fields['WARC-Record-ID']} is longer than its header says")
    checks = [("WARC-Block-Digest", block)] + [("WARC-Payload-Digest", payload)] * (fields["WARC-Type"] == "response")
    for name, found in checks:
        if fields[name] != f"sha1:{digest_name(found.digest())}":
            raise ValueError(f"{fields['WARC-Record-ID']} does not match its {name}")
    return Record(fields, http, b"".join(pieces))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order; raises ValueError at a damaged one."""
    packed = stream.read(PIECE_BYTES)
    while packed:
        member = _Member(stream, packed)
        yield _read_record(member)
        packed = member.packed or stream.read(PIECE_BYTES)


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and plain path of a URI (or local path) that tasks can write to."""
    return pyarrow.fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


def with_first_holder(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add sha1 (hexadecimal, of the payload) and refers_to: the smallest page_id of those with an equal
    payload, or NULL for that page itself and for payloads under ``least_bytes``."""
    pages = pages.withColumn("sha1", F.sha1(F.coalesce("html", F.lit(""))))
    long_enough = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
    groups = long_enough.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = broadcast_if_small(written(groups.where("n > 1").drop("n"), "repeated_payloads"))
    return pages.join(repeated, "sha1", "left").withColumn(
        "refers_to", F.when(~F.col("refers_to").eqNullSafe(F.col("page_id")), F.col("refers_to")))


def write_archives(pages: DataFrame, path: str | None = None, least_bytes: int = 0,
                   captured_at: datetime | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); returns the manifest.

    The manifest has a row (file, n_records) for each archive; a task starts a new one every
    ``FILE_BYTES``. Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    smallest page_id is a response and the others are revisits of it; rows that repeat that page_id are
    responses too. A NULL html is an empty payload, a NULL url is left out, and a NULL page_id is never
    the smallest. Other columns are ignored. A repeated task writes new files, and only the manifest's
    files count. ``path`` must be a folder that all executors can write to.
    """
    path = path or fresh_folder(pages.sparkSession, "archives")
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, name, n_records = None, "", 0
        for batch in batches:
            payloads = batch.column("html").cast(pa.large_string()).cast(pa.large_binary())
            others = (batch.column(field).to_pylist() for field in ("page_id", "url", "sha1", "refers_to"))
            for payload, page_id, url, sha1, refers_to in zip(payloads, *others):
                if stream is None:
                    files, folder = _file_system(path)
                    files.create_dir(folder, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    stream, n_records = files.open_output_stream(f"{folder}/{name}", compression=None), 0
                stream.write(record_bytes(page_id, url, payload.as_py() or b"", digest_name(bytes.fromhex(sha1)),
                                          refers_to, date))
                n_records += 1
                if stream.tell() >= FILE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.record_batch([[f"{path}/{name}"], [n_records]], ["file", "n_records"])
        if stream is not None:
            stream.close()
            yield pa.record_batch([[f"{path}/{name}"], [n_records]], ["file", "n_records"])

    rows = with_first_holder(pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html"), least_bytes)
    return written(rows.select("page_id", "url", "html", "sha1", "refers_to").mapInArrow(write, _MANIFEST),
                   "archive_manifest")


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix(f"<{_PAGE}").removesuffix(">")
    return int(number) if number else None


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of a manifest's files, read sequentially by one task for each file.

    Returns page_id, url, record_type (response or revisit), refers_to, payload_bytes and payload_digest
    (both of the full payload, for revisits too) and payload, which is NULL for revisits and without
    ``with_payload``. A damaged archive raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                                   schema=schema)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = _file_system(path)
                rows, held = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for fields, http, payload in read_records(stream):
                        kept = payload if with_payload and fields["WARC-Type"] == "response" else None
                        rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"),
                                     fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
                                     int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     kept))
                        held += len(kept or b"")
                        if len(rows) == BATCH_ROWS or held >= BATCH_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
                if rows:
                    yield packed(rows)

    n_files = manifest.count()
    return manifest.select("file").repartitionByRange(max(n_files, 1), "file").mapInArrow(read, _READ)
