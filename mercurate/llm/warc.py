"""Write web pages to WARC archives, and read archives one record after another.

Archives are ordinary ``.warc.gz`` files: each record is a gzip member of its
own. Payloads that occur before are stored once; later records refer to them.
Tasks open archives through Arrow's file systems, so the folder may lie on
local disk, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import written
from mercurate.session import scratch_path

#: Bytes of an archive after which a task begins the next one.
ARCHIVE_BYTES = 1 << 30
#: Bytes read from an archive at once.
PIECE = 1 << 18
#: Compression level of gzip members.
LEVEL = 4


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow file system and path of an address as Spark writes it (``file:/x`` as well as ``file:///x``)."""
    return fs.FileSystem.from_uri(re.sub(r"^([a-z0-9]+):/(?!/)", r"\1:///", path))


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, address: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Target-URI: {' '.join(address.split())}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", address_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record; returns ``path``, ``records`` and ``bytes`` of the archives.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest id holds the payload, and the others refer to it. Null payloads
    are empty. Repeated rows of the largest id all hold the payload; pages
    without an id get a random one, and hold theirs if no equal page has an id.
    Archives of failed task attempts stay in the folder but are not returned.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    rows = pages.select(F.col(id_col).alias("id"), F.col(address_col).alias("address"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    holders = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null").drop("n")
    rows = rows.join(written(holders, "holders"), "digest", "left").select(
        "id", "address", "payload", F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        out, done = None, []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("id", "address", "payload", "refers_to"))):
                page, address, payload, refers_to = (v.as_py() for v in row)
                if out is None:
                    name, n = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(f"urn:uuid:{uuid.uuid4()}" if page is None else f"urn:page:{page}", address or "", payload.encode(),
                                 None if refers_to is None else f"urn:page:{refers_to}", date))
                n += 1
                if out.tell() >= ARCHIVE_BYTES:
                    done.append((f"{folder}/{name}", n, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((f"{folder}/{name}", n, out.tell()))
            out.close()
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "records", "bytes"), d)) for d in done],
                                         pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return written(rows.mapInArrow(write, "path string, records long, bytes long"), "archives")


class _Member:
    """Reads the members of a gzip stream, each decompressed bit by bit."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.raw = stream, b""

    def open(self) -> bool:
        """Begin the next member; False at the end of the file."""
        self.raw = self.raw or self.stream.read(PIECE)
        self.unpack, self.ready = zlib.decompressobj(31), b""
        return bool(self.raw)

    def more(self) -> bool:
        """Decompress a piece; False at the end of the member."""
        if self.unpack.eof:
            return False
        self.raw = self.raw or self.stream.read(PIECE)
        if not self.raw:
            raise EOFError("the archive ends inside a record")
        self.ready += self.unpack.decompress(self.raw, PIECE)
        self.raw = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if not self.more():
                raise ValueError("a record's header has no end")
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO, keep_payload: bool = True) -> Iterator[dict]:
    """Records of one archive in order, never more than one in memory.

    ``verified`` tells whether the payload has the digest that its header
    states, and is None if there is no payload or no SHA-1 digest.
    """
    member = _Member(stream)
    while member.open():
        head = _fields(member.until(b"\r\n\r\n"))
        block = member.take(int(head["content-length"]))
        http, rest = {}, b""
        if head.get("content-type", "").startswith("application/http"):
            while b"\r\n\r\n" not in rest and (piece := next(block, None)) is not None:
                rest += piece
            raw, _, rest = rest.partition(b"\r\n\r\n")
            http = _fields(raw)
        sha, size, parts = hashlib.sha1(), 0, []
        for piece in (p for source in ((rest,), block) for p in source):
            sha.update(piece)
            size += len(piece)
            if keep_payload:
                parts.append(piece)
        revisit, stated = head["warc-type"] == "revisit", head.get("warc-payload-digest", "")
        found = base64.b32encode(sha.digest()).decode()
        yield {
            "record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"], "address": head.get("warc-target-uri"),
            "payload_bytes": int(http.get("content-length", 0)) if revisit else size,
            "payload_digest": stated.removeprefix("sha1:") if revisit else found,
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "verified": None if revisit or not stated.startswith("sha1:") else stated == f"sha1:{found}",
            "payload": b"".join(parts) if keep_payload and not revisit else None,
        }
        while member.more():
            member.ready = b""


_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("address", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.string()), ("verified", pa.bool_()), ("payload", pa.binary())])


def read_archives(paths: DataFrame, keep_payload: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, each archive read from start to end by one task.

    A damaged archive fails the job; a payload that does not fit its digest is
    returned with ``verified`` false.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, name = _opened(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for row in read_records(stream, keep_payload):
                        rows.append(row)
                        size += 500 + len(row["payload"] or b"")
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return paths.select("path").repartition(max(paths.count(), 1)).mapInArrow(
        read, "record_id string, record_type string, address string, payload_bytes long, payload_digest string, "
              "refers_to string, verified boolean, payload binary")
