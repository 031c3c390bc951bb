"""Write web archives (WARC) and read them, damaged ones too.

Archives are gzip files with one member for each record.  Pages whose payload
another page already has are written as ``revisit`` records that refer to it.

The reader checks each member's checksum, header, length and payload digest.
Where a check fails it looks for the next gzip member or version line that leads to
a valid record, goes on from there, and reports the bytes between as a gap.
It reads a file piece by piece, so only a single record has to fit into memory; a
large gzip member that may hold many is unpacked to a temporary file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import tempfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import map_texts
from reviewlake.sources.store import fresh_folder

REVISIT_BYTES = 1000
_BLOCK = 1 << 20
_IN_MEMORY = 64 << 20  # bytes of an unpacked gzip member; a larger one goes to a temporary file
_BEGIN = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
_DATE = "1970-01-01T00:00:00Z"  # the pages carry no time of capture
_RECORDS = (
    "file string, offset long, bytes long, gap string, type string, record_id string, refers_to string,"
    " uri string, payload binary, payload_bytes long, payload_sha1 string"
)


def record(page_id: str, uri: str | None, payload: bytes | None, size: int, sha1: str, refers_to: str | None) -> bytes:
    """A gzip member that holds a response record, or a revisit record if it refers to another."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", uri or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    else:
        block += payload or b""
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None, revisit_bytes: int = REVISIT_BYTES) -> str:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the folder.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the
    largest id is the response and the others revisit it.  A null ``html`` is
    empty, a null ``url`` too; a null id is written as ``null`` and never referred
    to.  ``folder`` is a new one, by default in the shared working folder.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "sha1": F.sha1("payload")})
    holders = rows.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(holders.select("sha1", "holder"), "sha1", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")))

    def write(piece: pa.RecordBatch) -> tuple[range, list]:
        columns = [piece.column(c).to_pylist() for c in ("page_id", "url", "payload", "size", "sha1", "refers_to")]
        return range(piece.num_rows), [pa.array([_ending_in_zero(record("null" if r[0] is None else r[0], *r[1:])) for r in zip(*columns)], pa.binary())]

    members = map_texts(rows, "member binary", write, [], "payload")
    # Spark's text writer commits whole files to any store.  It ends each row with a
    # separator: here the zero byte that is the last of every member.
    folder = folder or fresh_folder(pages.sparkSession, "archives")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)
    return folder


def _ending_in_zero(member: bytes) -> bytes:
    """``member`` without its last byte, the top byte of a length, which is zero below 16 MB.

    For a longer record an empty member, which readers skip, follows to end in zero.
    """
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def parse(data: bytes) -> dict | None:
    """The fields of the record that ``data`` starts with and its ``bytes``, or None if a check fails."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    fields = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, _, v in (line.partition(b":") for line in lines[1:])}
    size = fields.get(b"content-length", "")
    if not found or not re.fullmatch(rb"WARC/1\.\d", lines[0]) or not size.isdecimal() or rest[int(size) : int(size) + 4] != b"\r\n\r\n":
        return None
    block, kind = rest[: int(size)], fields.get(b"warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get(b"content-type", "").startswith("application/http") else (b"", b"", block)
    sha1, digest = hashlib.sha1(payload).digest(), fields.get(b"warc-payload-digest", "")
    length = len(payload)
    if kind == "revisit":  # its payload is elsewhere; the headers tell of it
        told = re.search(rb"(?im)^content-length: *(\d+)", http)
        payload, length = None, int(told[1]) if told else None
        try:
            sha1 = base64.b32decode(digest.removeprefix("sha1:"))
        except ValueError:
            return None
    elif digest.startswith("sha1:") and digest != "sha1:" + base64.b32encode(sha1).decode():
        return None
    return {
        "bytes": len(head) + 4 + int(size) + 4, "type": kind, "record_id": fields.get(b"warc-record-id"), "refers_to": fields.get(b"warc-refers-to"),
        "uri": fields.get(b"warc-target-uri"), "payload": payload, "payload_bytes": length, "payload_sha1": sha1.hex(),
    }


class _Archive:
    """An archive file that is read where needed."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size

    def blocks(self, at: int) -> Iterator[bytes]:
        while at < self.size and (block := self.file.read_at(min(_BLOCK, self.size - at), at)):
            yield block
            at += len(block)

    def member(self, at: int) -> tuple[_Archive, int] | None:
        """The content and length of the gzip member at ``at``, if it is whole."""
        unpack, content, taken = zlib.decompressobj(wbits=31), tempfile.SpooledTemporaryFile(_IN_MEMORY), 0
        try:
            for block in self.blocks(at):
                data = unpack.decompress(block)
                if not taken and not (b"WARC/1."[: len(data)] == data[:7]):
                    return None  # another file's member, or bytes that only look like one
                content.write(data)
                taken += len(block) - len(unpack.unused_data)
                if unpack.eof:
                    return _Archive(pa.PythonFile(content, "r"), content.tell()), taken
        except zlib.error:
            pass
        return None

    def plain(self, at: int) -> dict | None:
        """The uncompressed record at ``at``."""
        data = b""
        for block in self.blocks(at):
            data += block
            head, found, _ = data.partition(b"\r\n\r\n")
            if found:
                size = re.search(rb"(?im)^content-length: *(\d+)", head)
                length = len(head) + 8 + int(size[1]) if size else self.size
                return parse(self.file.read_at(length, at)) if at + length <= self.size else None
            if len(data) > _BLOCK:
                return None
        return None

    def next_begin(self, at: int) -> int:
        """Where the next member or version line may start, or the end."""
        before = b""
        for block in self.blocks(at):
            data = before + block
            if found := _BEGIN.search(data):
                return at - len(before) + found.start()
            at, before = at + len(block), data[-6:]
        return self.size

    def records(self) -> Iterator[dict]:
        at, gap, why = 0, None, ""
        while at < self.size:
            start, found, problem = self.file.read_at(min(7, self.size - at), at), [], "no record starts here"
            length = 0
            if start.startswith(b"\x1f\x8b\x08"):
                problem = "damaged gzip member"
                if member := self.member(at):
                    content, length = member
                    problem = "damaged record"
                    if not content.size:  # an empty member is no damage
                        at += length
                        continue
                    rows = content.records()
                    first = list(islice(rows, 2))  # a record is among them if there is any
                    found = chain(first, rows) if any("gap" not in r for r in first) else []
            elif start.startswith(b"WARC/1."):
                problem = "damaged record"
                if record := self.plain(at):
                    found, length = [record], record["bytes"]
            if found:
                if gap is not None:
                    yield {"offset": gap, "bytes": at - gap, "gap": why}
                    gap = None
                for row in found:
                    yield row | {"offset": at, "bytes": length}
                at += length
            else:
                if gap is None:
                    gap, why = at, problem
                at = self.next_begin(at + 1)
        if gap is not None:
            yield {"offset": gap, "bytes": self.size - gap, "gap": why}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the archives in ``folder``, and one for each gap between valid records.

    ``file``, ``offset`` and ``bytes`` say where it lies, or the gzip member that it is in; ``gap`` tells what was
    wrong there and is null for a record.  A revisit has no ``payload``, but the size
    and digest of the one it refers to.  An empty file has no rows.
    """
    fields = [x.split() for x in _RECORDS.split(",")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for row in _Archive(file, size).records():
                        rows.append(row | {"file": path})
                        held += len(row.get("payload") or b"")
                        if held > _BLOCK or len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "length").mapInArrow(read, _RECORDS)
