"""WARC archives written from and read into tables of payload chunks.

A payload is never held as one record: its HTTP body uses chunked transfer
encoding, so an archive is a sequence of short lines ended by CR LF, which Spark's
text writer and reader stream in order. Reading gives one row per record and
chunk number with the length and SHA-1 digest of the payload up to that chunk, so
the last row of a record describes the whole payload.

Archives are compressed as whole files. Spark reads such a file front to back in
one task, and a lost task starts again at its file.
"""

from __future__ import annotations

import hashlib
import re
import sys
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table, stored
from quire.session import new_run_folder

REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(sha1) -> str:
    return b32encode(sha1.digest()).decode()


def _chunks(payload: memoryview, size: int) -> Iterator[memoryview]:
    for start in range(0, len(payload), size):
        yield payload[start : start + size]


def _record(row: dict, date: bytes, chunk_bytes: int) -> Iterator[bytes | memoryview]:
    """The lines of one record, without their line ends."""
    payload = memoryview(row["payload"].as_buffer() if row["payload"].is_valid else b"")
    identity = b"<urn:record:%s>"
    revisit = row["refers_to"] is not None
    if revisit:
        block = [b"HTTP/1.1 200 OK", b"Content-Length: %d" % len(payload), b""]
        length = sum(len(line) + 2 for line in block)
    else:
        block = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Transfer-Encoding: chunked", b""]
        framing = sum(len(b"%x" % len(c)) + 4 for c in _chunks(payload, chunk_bytes))
        length = sum(len(line) + 2 for line in block) + len(payload) + framing + len(b"0\r\n\r\n")
    yield b"WARC/1.1"
    yield b"WARC-Type: " + (b"revisit" if revisit else b"response")
    yield b"WARC-Record-ID: " + identity % str(row["record_id"]).encode()
    yield b"WARC-Date: " + date
    if row["url"] is not None:
        yield b"WARC-Target-URI: " + "".join(row["url"].split()).encode()
    if revisit:
        yield b"WARC-Profile: " + REVISIT_PROFILE
        yield b"WARC-Refers-To: " + identity % str(row["refers_to"]).encode()
    yield b"WARC-Payload-Digest: sha1:" + _digest(hashlib.sha1(payload)).encode()
    yield b"Content-Type: application/http;msgtype=response"
    yield b"Content-Length: %d" % length
    yield b""
    yield from block
    if not revisit:
        for chunk in _chunks(payload, chunk_bytes):
            yield b"%x" % len(chunk)
            yield chunk
        yield from (b"0", b"")
    yield from (b"", b"")


def _lines(batches: Iterator[pa.RecordBatch], date: bytes, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    lines, total = [], 0
    for batch in batches:
        for record_id, url, payload, refers_to in zip(
            *(batch.column(c) for c in ("record_id", "url", "payload", "refers_to")), strict=True
        ):
            row = {"record_id": record_id.as_py(), "url": url.as_py(), "payload": payload, "refers_to": refers_to.as_py()}
            for line in _record(row, date, chunk_bytes):
                lines.append(bytes(line))
                total += len(line) + 32
                if total > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], names=["value"])
                    lines, total = [], 0
    yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], names=["value"])


def write_warc(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = 1 << 16) -> None:
    """Write ``records`` (``record_id`` long, ``url``, ``payload`` binary, ``refers_to`` long) to ``path``.

    A row with ``refers_to`` becomes a revisit record without the payload, any
    other a response. A null payload is empty; white space is cut out of URLs.
    ``path`` must not exist yet; each of its files is one archive.
    """
    lines = records.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to").mapInArrow(
        lambda batches: _lines(batches, date.encode(), chunk_bytes), "value binary"
    )
    lines.select(F.col("value").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


class _Bytes:
    """The bytes of an archive that was cut into lines at CR LF, of which ``left`` may be read."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.piece, self.at, self.left = lines, b"", 0, 0

    def more(self) -> bool:
        """Whether any byte follows."""
        while self.at == len(self.piece):
            line = next(self.lines, None)
            if line is None:
                return False
            self.piece, self.at = line + b"\r\n", 0
        return True

    def some(self, most: int) -> bytes:
        """The next bytes, at most ``most``; none only where nothing is left."""
        most = min(most, self.left)
        if most and not self.more():
            raise ValueError(f"the archive ends {self.left} bytes before its last record does")
        part = self.piece[self.at : self.at + most]
        self.at += len(part)
        self.left -= len(part)
        return part

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or all that are left."""
        parts, size = [], min(size, self.left)
        while size:
            parts.append(self.some(size))
            size -= len(parts[-1])
        return parts[0] if len(parts) == 1 else b"".join(parts)

    def line(self) -> bytes:
        """The next line with its line end, a bare LF or CR LF."""
        return self.some(self.piece.index(b"\n", self.at) + 1 - self.at) if self.left and self.more() else b""

    def headers(self) -> dict[bytes, bytes]:
        found = {}
        while (line := self.line()).strip():
            name, _, value = line.partition(b":")
            found[name.strip().lower()] = value.strip()
        return found


def _payload(block: _Bytes, chunked: bool, most: int) -> Iterator[bytes]:
    """The rest of ``block`` without its transfer encoding, in parts of at most ``most`` bytes."""
    while chunked and block.left:
        line = block.line()
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(;.*)?\r?\n", line)
        if not size:  # some crawlers decode a body and keep the header
            yield line
            break
        size = int(size[1], 16)
        if not size:
            return
        while size:
            part = block.take(min(size, most))
            if not part:
                return
            yield part
            size -= len(part)
        block.line()
    while block.left:
        yield block.take(most)


def _parse(lines: Iterator[bytes], with_data: bool, verify: bool, most: int = 1 << 16) -> Iterator[tuple]:
    source = _Bytes(lines)
    while source.more():
        source.left = sys.maxsize
        first = source.line()
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {first[:40]!r}")
        headers = source.headers()
        source.left = int(headers[b"content-length"])
        http = source.headers() if headers.get(b"content-type", b"").startswith(b"application/http") else {}
        kind = headers[b"warc-type"].decode()
        names = (headers.get(name) for name in (b"warc-record-id", b"warc-refers-to", b"warc-target-uri"))
        record_id, refers_to, url = (None if n is None else n.strip(b"<>").decode(errors="replace") for n in names)
        known = record_id, kind, refers_to, url
        algorithm, _, stated = headers.get(b"warc-payload-digest", b"").decode().partition(":")
        if kind == "revisit":
            length = http.get(b"content-length", b"")
            yield *known, 0, int(length) if length.isdigit() else None, stated or None, True, None
        else:
            sha1, total, number = hashlib.sha1(), 0, 0
            parts = _payload(source, b"chunked" in http.get(b"transfer-encoding", b"").lower(), most)
            part = next(parts, b"")
            while part is not None:
                after = next(parts, None)
                sha1.update(part)
                total += len(part)
                yield *known, number, total, _digest(sha1), after is None, part if with_data else None
                part, number = after, number + 1
            if verify and algorithm.lower() == "sha1" and stated != _digest(sha1):
                raise ValueError(f"payload of record {record_id} does not match its digest")
        while source.left:
            source.some(source.left)


def _read(batches: Iterator[pa.RecordBatch], with_data: bool, verify: bool) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "refers_to", "url", "chunk_no", "payload_bytes", "payload_digest", "is_last", "data"]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]

    def lines() -> Iterator[bytes]:
        for batch in batches:
            for value in batch.column(0):
                yield value.as_py()

    rows, held = [], 0
    for row in _parse(lines(), with_data, verify):
        rows.append(row)
        held += 100 + len(row[-1] or b"")
        if held > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def read_warc(spark: SparkSession, path: str, with_data: bool = True, verify: bool = True) -> DataFrame:
    """The archives below ``path``, of this library or any other, as rows of payload chunks.

    Columns: ``record_id`` (as in the archive, without angle brackets), ``record_type``
    (response, revisit, request, warcinfo and so on), ``refers_to`` (a ``record_id``),
    ``url, chunk_no`` (from 0), ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of
    the payload up to this chunk, ``is_last`` and ``data`` (null unless ``with_data``).

    The payload is the body of an HTTP message, with chunked transfer encoding undone,
    and the whole block of any other record. An empty payload has one empty chunk; a
    revisit has one row that describes the payload it refers to, as far as the archive
    tells. With ``verify``, a payload that does not match its SHA-1 digest in the archive
    is an error; some crawlers digest other bytes than the payload.

    Archives must be compressed with gzip, as one stream or one member per record:
    Spark would cut large plain files into parts that start within a record.
    """
    lines = spark.read.option("lineSep", "\r\n").text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(
        lambda batches: _read(batches, with_data, verify),
        "record_id string, record_type string, refers_to string, url string, chunk_no int, payload_bytes long, "
        "payload_digest string, is_last boolean, data binary",
    )


def record_number(identifier: str) -> Column:
    """The ``record_id`` that ``write_warc`` was given, from the identifier it wrote."""
    return F.substring_index(identifier, ":", -1).try_cast("long")


def with_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``records`` (``record_id, url, payload`` binary) with ``refers_to``.

    Of records with equal payloads of at least ``min_bytes``, the one with the
    largest ``record_id`` has a null there and the others name it. Rows that repeat
    that ``record_id`` are responses too.
    """
    keyed = records.withColumn("sha1", F.sha1(F.coalesce("payload", F.lit(b""))))
    alike = keyed.where(F.coalesce(F.octet_length("payload"), F.lit(0)) >= min_bytes).select("record_id", "sha1")
    last = alike.groupBy("sha1").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the join can split a payload that very many records share.
    revisits = alike.join(stored(last.drop("n"), "repeated-payloads"), "sha1").where("not record_id <=> refers_to").distinct()
    revisits = revisits.withColumnsRenamed({"record_id": "again_id", "sha1": "again_sha1"})
    same = F.col("record_id").eqNullSafe(F.col("again_id")) & (F.col("sha1") == F.col("again_sha1"))
    return keyed.join(revisits, same, "left").drop("again_id", "again_sha1", "sha1")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold of each page, read back from the archives."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")
    )
    path = new_run_folder(spark, "warc")
    write_warc(with_revisits(pages), path)
    return read_warc(spark, path, with_data=False).where("is_last").select(
        record_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        record_number("refers_to").alias("refers_to"),
    )
