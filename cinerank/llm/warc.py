"""WARC archives: written with revisit records, read back one record at a time.

Every record is a gzip member of its own. The reader inflates an archive as a
stream, frames each record by its Content-Length, checks its digests and never
holds more than one record and one read buffer.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import arrow

RECORD = "urn:record:"
# An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
# Spark takes payloads back from tasks in batches of about this size.
BATCH_BYTES = 8 << 20

_unsafe = re.compile(rb"[\x00-\x20\x7f]")


def sha1_base32(data: bytes) -> str:
    """The digest form that WARC headers use, without its ``sha1:``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def mark_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
                  revisit_from: int = 0) -> DataFrame:
    """``key, url, payload, refers_to`` with the record that each page repeats.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest key is stored; the others refer to it and carry no
    payload. ``refers_to`` is null for stored pages. A null payload is empty;
    repeated rows of the largest key are all stored, and so are null keys.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    last = rows.groupBy("digest").agg(F.max("key").alias("stored")).repartition("digest")
    repeats = (F.octet_length("payload") >= revisit_from) & (F.col("key") < F.col("stored"))
    marked = rows.join(last, "digest").withColumn("refers_to", F.when(repeats, F.col("stored")))
    return marked.select(
        "key", "url", "refers_to", "digest", F.octet_length("payload").cast("long").alias("length"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )


def _record(row: dict, payload: bytes | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['length']}\r\n\r\n".encode()
    block = http + (payload or b"")
    kind = "response" if row["refers_to"] is None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{RECORD}{'' if row['key'] is None else row['key']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(row['digest']).decode()}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        target = _unsafe.sub(lambda m: b"%%%02X" % m[0][0], row["url"].encode()).decode()
        head.append(f"WARC-Target-URI: {target}")
    if kind == "revisit":
        head.append(f"WARC-Refers-To: <{RECORD}{row['refers_to']}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(marked: DataFrame, folder: str, date: str) -> DataFrame:
    """Write the rows of :func:`mark_revisits` below ``folder``; returns ``path`` of each archive.

    ``folder`` must be reachable from every executor. Each try of a task
    writes under names of its own and only finished ones are returned, so a
    lost executor leaves at most files that nothing refers to. ``date`` is
    the time of capture in every record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        files.create_dir(root, recursive=True)
        out, name, written = None, "", 0
        for batch in arrow.pieces(batches):
            payloads = arrow.utf8(batch.column("payload"))
            for row, payload in zip(batch.drop_columns(["payload"]).to_pylist(), payloads):
                if out is None:
                    name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                written += out.write(_record(row, payload, date))
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return marked.mapInArrow(run, "path string").checkpoint()


def members(stream) -> Iterator[bytes]:
    """The inflated members of a gzip file, one after the other."""
    unpacker, parts, data = zlib.decompressobj(wbits=31), [], b""
    while data or (data := stream.read(READ_BYTES)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
    if parts:
        raise EOFError("the archive ends within a record")


def _differs(data: bytes, digest: str) -> bool:
    # Only digests in this library's own form can be compared.
    return digest.startswith("sha1:") and len(digest) == 37 and sha1_base32(data) != digest[5:].upper()


def parse(record: bytes) -> dict:
    """Headers, payload and digests of one record; raises if a length or a given digest is wrong.

    Records of HTTP messages have their body as payload, all others their whole
    block. A digest that a record doesn't give is worked out.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    length = int(fields["content-length"])
    block, end = rest[:length], rest[length:]
    if not version.startswith("WARC/") or len(block) < length or end != b"\r\n\r\n":
        raise ValueError(f"bad framing in record {fields.get('warc-record-id')}")
    kind = fields["warc-type"]
    message = kind == "revisit" or "application/http" in fields.get("content-type", "")
    http, _, payload = block.partition(b"\r\n\r\n") if message else (b"", b"", block)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if _differs(block, fields.get("warc-block-digest", "")):
        raise ValueError(f"block digest of {fields['warc-record-id']} differs")
    if kind != "revisit" and _differs(payload, fields.get("warc-payload-digest", "")):
        raise ValueError(f"payload digest of {fields['warc-record-id']} differs")
    sizes = re.search(rb"(?im)^Content-Length: *(\d+)", http)
    return {
        "record_id": fields["warc-record-id"][1:-1].removeprefix(RECORD) or None,
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"][1:-1].removeprefix(RECORD) if "warc-refers-to" in fields else None,
        "payload_bytes": int(sizes[1]) if kind == "revisit" and sizes else len(payload),
        "payload_digest": stated or (None if kind == "revisit" else sha1_base32(payload)),
        "payload": None if kind == "revisit" else payload,
    }


SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives named in column ``path``.

    Every payload is read and checked; without ``payloads`` only its length
    and digest are returned. A revisit has the length and digest of the
    payload it repeats and no payload. An archive is read by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            files, name = fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")
            rows, held = [], 0
            with files.open_input_stream(name, compression=None) as stream:
                for member in members(stream):
                    row = parse(member)
                    if not payloads:
                        row["payload"] = None
                    held += len(row["payload"] or b"") + 500
                    rows.append(row)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    schema = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return archives.select("path").mapInArrow(run, schema)
