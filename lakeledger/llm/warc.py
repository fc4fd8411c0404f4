"""Write web pages to WARC archives and read them back record by record."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import cut

_CHUNK = 1 << 20
_DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
_READ = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member. A revisit has no payload, but its length and digest."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", "Content-Type: text/html; charset=utf-8", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}", f"X-Payload-Length: {len(payload)}", f"Content-Length: {len(body)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytearray]:
    """The content of each gzip member, decompressed as it is read."""
    unpacker, content, data = zlib.decompressobj(31), bytearray(), b""
    while data or (data := stream.read(_CHUNK)):
        content += unpacker.decompress(data)
        data = unpacker.unused_data
        if unpacker.eof:
            yield content
            unpacker, content = zlib.decompressobj(31), bytearray()
    if content:
        raise ValueError("the archive ends within a record")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record, framed by its length and checked by its digests."""
    for content in members(stream):
        end = content.find(b"\r\n\r\n")
        if not content.startswith(b"WARC/") or end < 0:
            raise ValueError("not a WARC record")
        headers = {}
        for line in content[:end].decode("utf-8").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        body = bytes(content[end + 4 : end + 4 + size])
        if len(body) != size or content[end + 4 + size :] != b"\r\n\r\n":
            raise ValueError(f"{headers.get('warc-record-id')}: wrong length")
        checked = ["warc-block-digest"] + ["warc-payload-digest"] * (headers["warc-type"] == "response")
        if any(headers[name] != f"sha1:{hashlib.sha1(body).hexdigest()}" for name in checked if name in headers):
            raise ValueError(f"{headers.get('warc-record-id')}: wrong digest")
        yield headers, body


def write_archives(pages: DataFrame, folder: str, shortest: int = 1000, archive_bytes: int = 256_000_000) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``) into archives under ``folder``; return their paths.

    Of pages with equal content of at least ``shortest`` bytes, the one with the
    largest ``page_id`` is stored as a response, the others refer to it. Each
    task writes archives of about ``archive_bytes``. A repeated task
    writes files of its own, and only those of the task that counted are
    returned (column ``path``). ``folder`` must be one that all executors share.

    A null html is stored as an empty payload, a null url as an empty one.
    Rows without a ``page_id`` are left out; rows that repeat one are each archived with their own content.
    """
    source = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    source = source.withColumn("digest", F.sha1("html"))
    digests = source.where(F.octet_length("html") >= shortest).select("page_id", "digest")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("kept"), F.min("page_id").alias("low")).where("kept != low")
    refers = digests.join(kept, "digest").where("page_id != kept").select("page_id", "digest", F.col("kept").alias("refers_to")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        paths, out, held = [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or held >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, held = system.open_output_stream(f"{base}/{name}", compression=None), 0
                    paths.append(f"{folder}/{name}")
                payload = row["html"].encode("utf-8")
                data = record(row["page_id"], row["url"], payload, hashlib.sha1(payload).hexdigest(), row["refers_to"])
                out.write(data)
                held += len(data)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return cut(source.join(refers, ["page_id", "digest"], "left").mapInArrow(run, "path string"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records of WARC archives (column ``path``), each archive in sequence.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits, or
    if not wanted). A record with a wrong length or digest is an error.
    """
    count = archives.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for headers, body in read_records(stream):
                        kind, refers = headers["warc-type"], headers.get("warc-refers-to")
                        rows.append({
                            "page_id": _page(headers["warc-record-id"]), "url": headers["warc-target-uri"], "record_type": kind,
                            "refers_to": _page(refers) if refers else None, "payload_bytes": int(headers["x-payload-length"]),
                            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
                            "payload": body if payloads and kind == "response" else None,
                        })
                        held += len(body) * payloads + 500
                        if held > 16 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, count)).mapInArrow(run, _READ)


def _page(record_id: str) -> int:
    return int(record_id.strip("<>").rpartition(":")[2])
