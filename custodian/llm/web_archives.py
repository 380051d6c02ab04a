"""Web archives: WARC records in Zstandard frames with a shared dictionary.

An archive begins with a skippable frame that holds a dictionary, and every
record is a frame of its own that is compressed with it.  So records stay
small although each can be read alone.  The dictionary is trained on the
first records of the archive.  A page whose payload another page already has
is written as a ``revisit`` without it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.staging import staged
from custodian.session import new_run_folder

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that .warc.zst files keep their dictionary in
_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20  # of the first records of an archive
ARCHIVE_BYTES = 1 << 30  # after which a task begins another archive
_READ = 1 << 20
_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """A response record with the page as it was sent, or one that refers to a page with the same payload."""
    own = f"{PAGE_URN}{'' if page_id is None else page_id}"
    kind, more = "response", ""
    if refers_to is not None:
        kind, more = "revisit", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>\r\nWARC-Profile: {REVISIT_PROFILE}\r\n"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or own)
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{own}>\r\n"
            f"WARC-Date: {dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: {target}\r\n{more}"
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}\r\n"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return b"".join((head.encode(), block, _END))


class ArchiveWriter:
    """Writes records to one archive; the first ones are held back to train the dictionary."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.uri, self.sink, self.size, self.n_records = uri, system.open_output_stream(path), 0, 0
        self.held: list[bytes] = []
        self.n_held, self.compressor = 0, None

    def add(self, data: bytes) -> None:
        self.n_records += 1
        if self.compressor:
            self._write(self.compressor.compress(data))
            return
        self.held.append(data)
        self.n_held += len(data)
        if self.n_held >= TRAINING_BYTES:
            self._begin()

    def _write(self, data: bytes) -> None:
        self.sink.write(data)
        self.size += len(data)

    def _begin(self) -> None:
        try:
            known = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:_READ] for r in self.held])
            content = known.as_bytes()
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            self.compressor = zstandard.ZstdCompressor(dict_data=known)
        except zstandard.ZstdError:  # too few records to learn from; the archive has no dictionary then
            self.compressor = zstandard.ZstdCompressor()
        held, self.held = self.held, []
        for data in held:
            self._write(self.compressor.compress(data))

    def close(self) -> None:
        if not self.compressor:
            self._begin()
        self.sink.close()


def frames(source) -> Iterator[tuple[int, bytes | None]]:
    """``(offset, content)`` of every frame of an archive; the content of a damaged one is None and the last."""
    data, at, known = source.read(8), 0, None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        content, at, data = source.read(size), 8 + size, b""
        if len(content) < size:
            yield 0, None
            return
        if content.startswith(_FRAME):  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known = zstandard.ZstdCompressionDict(content)
    reader = zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()
    while data := data or source.read(_READ):
        frame, parts, used = reader.decompressobj(), [], 0
        try:
            while True:
                parts.append(frame.decompress(data))
                used += len(data)
                if frame.eof:
                    break
                data = source.read(_READ)
                if not data:
                    raise zstandard.ZstdError("the archive ends within a frame")
        except zstandard.ZstdError:
            yield at, None
            return
        data = frame.unused_data
        yield at, b"".join(parts)
        at += used - len(data)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(data: bytes | None) -> dict:
    """The parts of a record, and as ``problem`` the first thing that is wrong with it, or None."""
    if data is None:
        return {"problem": "damaged frame"}
    head, gap, rest = data.partition(_END)
    first, *lines = head.split(b"\r\n")
    headers = _headers(lines)
    uri = lambda name: headers[name].strip("<>") if name in headers else None
    found = {"record_type": headers.get("warc-type"), "record_id": uri("warc-record-id"),
             "target_uri": uri("warc-target-uri"), "refers_to": uri("warc-refers-to"),
             "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if not gap or not re.fullmatch(rb"WARC/1\.\d", first):
        return found | {"problem": "no WARC header"}
    if missing := [name for name in REQUIRED if name not in headers]:
        return found | {"problem": f"no {missing[0]}"}
    if not headers["content-length"].isdecimal() or len(rest) != int(headers["content-length"]) + len(_END) \
            or not rest.endswith(_END):
        return found | {"problem": "wrong length"}
    payload = rest[:-len(_END)]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
        length = _headers(http.split(b"\r\n")[1:]).get("content-length", "")
        if found["record_type"] == "revisit":  # has the headers of the page, but not the page
            return found | {"payload_bytes": int(length) if length.isdecimal() else None}
        if length.isdecimal() and int(length) != len(payload):
            return found | {"problem": "wrong length of the payload"}
    found |= {"payload_bytes": len(payload), "payload": payload}
    if found["payload_digest"] not in (None, payload_digest(payload)):
        return found | {"problem": "wrong digest"}
    return found


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, html)``; one row ``(uri, n_records)`` for each archive.

    The payload is ``html`` in UTF-8, empty for NULL.  Of pages with equal
    payloads of at least ``revisit_from`` bytes, the one with the largest id
    is a response and the others revisit it; a repeated row of that page is a
    response too.  Only rows returned here name archives that belong to the
    result, so what a lost task left behind is never read.  ``folder`` is
    shared by all machines.  Other columns are ignored.
    """
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    key = F.sha2("payload", 256)
    repeated = staged(payloads.filter(F.octet_length("payload") >= revisit_from).groupBy(key.alias("key"))
                      .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).filter("n > 1").drop("n"),
                      "web-archives")
    referring = (payloads.join(repeated, key == F.col("key"), "left")
                 .select("page_id", "url", "payload",
                         F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                archive = archive or ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                archive.add(record(*row))
                if archive.size >= ARCHIVE_BYTES:
                    archive.close()
                    done, archive = [*done, archive], None
        if archive:
            archive.close()
            done.append(archive)
        yield pa.RecordBatch.from_pydict({"uri": pa.array([a.uri for a in done], pa.string()),
                                          "n_records": pa.array([a.n_records for a in done], pa.int64())})

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return staged(referring.mapInArrow(write, "uri string, n_records long"), "web-archives")


_RECORD = pa.schema([
    ("uri", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``archives(uri)``, frame by frame.

    ``problem`` says what is wrong with a record: a damaged frame, which ends
    the reading of its archive, a missing header, or a length or digest that
    does not fit.  Without ``payloads`` they are checked but not returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                system, path = fs.FileSystem.from_uri(uri)
                with system.open_input_stream(path) as source:
                    rows, size = [], 0
                    for offset, data in frames(source):
                        row = {"uri": uri, "offset": offset, **parse(data)}
                        rows.append(row if payloads else row | {"payload": None})
                        size += len(data or b"") if payloads else 100
                        if size >= 16 * _READ:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    schema = ("uri string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
              "payload_bytes long, payload_digest string, payload binary, problem string")
    return archives.select("uri").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` to archives and report each page as read from them."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_archives(write_archives(pages, new_run_folder(spark, "web-archives")), payloads=False)
    page = lambda column: F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "problem")
