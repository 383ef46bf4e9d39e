"""WARC archives of web pages, written and read as streams of chunks."""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.session import stored

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
CHUNKS_SCHEMA = (
    "page_id long, record_type string, refers_to long, url string, declared_digest string, payload_bytes long, "
    "chunk int, is_last boolean, digest_so_far string, data binary"
)
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def record_plan(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, url, html`` with the payload's digest and, for a repeated payload, the page that keeps it.

    Payloads of fewer than ``min_bytes`` bytes are kept each time.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long_enough = rows.where(F.octet_length("html") >= min_bytes)
    kept = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(kept.select("digest", "first"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, *, min_bytes: int = 100, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into gzip archives (one member a record) under ``folder``; return their paths.

    The first page of equal payloads becomes a response record, the others revisit records that refer to it
    and hold only the HTTP header. Every attempt at a task writes files of its own; only the paths returned,
    those of the attempts that succeeded, belong to the archive. ``folder`` is a path or URI that Arrow opens.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        name, out, records = "", None, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        done.append((name, records))
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(posixpath.join(root, name), compression=None)
                _write_record(out, page_id.as_py(), url.as_py(), html.as_buffer(), digest.as_py(), refers_to.as_py(), date)
                records += 1
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.record_batch([pa.array([f"{folder.rstrip('/')}/{n}" for n, _ in done], pa.string()), pa.array([r for _, r in done], pa.int64())], names=["path", "records"])

    return stored(record_plan(pages, min_bytes).mapInArrow(write, "path string, records long"), "archives")


def _write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: pa.Buffer, digest: str, refers_to: int | None, date: str) -> None:
    head = HTTP_HEAD.format(payload.size).encode()
    revisit = refers_to is not None
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_name(page_id)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(head) + (0 if revisit else payload.size)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        lines += [f"WARC-Refers-To: {_record_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write("\r\n".join(lines).encode() + b"\r\n\r\n" + head)
        for at in range(0, 0 if revisit else payload.size, CHUNK_BYTES):
            member.write(payload.slice(at, min(CHUNK_BYTES, payload.size - at)))
        member.write(b"\r\n\r\n")


def _headers(source: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _chunks(source: BinaryIO, chunk_bytes: int, data: bool) -> Iterator[tuple]:
    """Rows of CHUNKS_SCHEMA: each record's payload in chunks, one empty chunk if it has none."""
    while version := source.readline():
        if not version.strip():
            continue
        head = _headers(source)
        block_end = int(head["content-length"])
        http = source.readline()
        used = len(http)
        payload_bytes = 0
        while (line := source.readline()).strip():
            used += len(line)
            if line.lower().startswith(b"content-length:"):
                payload_bytes = int(line.split(b":")[1])
        left = block_end - used - len(line)
        digest, chunk = hashlib.sha256(), 0
        while True:
            part = source.read(min(left, chunk_bytes))
            if not part and left:
                raise EOFError(f"record {head['warc-record-id']} ends early")
            left -= len(part)
            digest.update(part)
            yield (
                _page_id(head["warc-record-id"]), head["warc-type"], _page_id(head.get("warc-refers-to")), head.get("warc-target-uri"),
                head["warc-payload-digest"].removeprefix("sha256:"), payload_bytes, chunk, not left, digest.hexdigest(), part if data else None,
            )
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, data: bool = True) -> DataFrame:
    """Chunk table of the archives named in column ``path``, one task a file.

    A payload arrives as rows of at most ``chunk_bytes`` with the record's id, the chunk's number and the
    digest of all bytes so far, so that no task holds a whole record. ``data=False`` leaves the bytes out.
    Reading stops with an error where a file ends inside a record.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("declared_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("chunk", pa.int32()), ("is_last", pa.bool_()), ("digest_so_far", pa.string()), ("data", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    rows, size = [], 0
                    for row in _chunks(source, chunk_bytes, data):
                        rows.append(row)
                        size += len(row[-1] or b"")
                        if len(rows) >= 5000 or size >= 4 * chunk_bytes:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS_SCHEMA)


def archived_pages(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Archive ``page_id, url, html`` and report each record as read back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``; both figures are of the full
    payload. A response's digest is taken from the bytes read and must equal the one declared. A null payload
    is empty, a null url is left out, and rows that repeat a page_id become a record each. An empty table
    gives no rows; other columns are ignored.
    """
    ends = read_archives(write_archives(pages, folder, min_bytes=min_bytes), data=False).where("is_last")
    digest = F.when(F.col("record_type") == "revisit", F.col("declared_digest")).when(
        F.col("declared_digest") == F.col("digest_so_far"), F.col("digest_so_far")
    ).otherwise(F.raise_error(F.concat(F.lit("damaged payload of page "), F.col("page_id").cast("string"))))
    return ends.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
