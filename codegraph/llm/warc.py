"""Web archives: pages written as WARC records and read back record by record.

Each record is a gzip member of its own. The reader goes through an archive
once, inflates one member at a time, frames the block by its content length and
checks the payload's digest, so memory holds one record whatever the archive's
size. Payloads that repeat are stored once; the other records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegraph import session
from codegraph.sources.storage import open_filesystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:{}>"
RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary()),
])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """A page as one gzip member: a response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # a header line can't hold control characters
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()


def _headers(lines: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _parse(member: bytes) -> dict:
    head, found, rest = member.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or not found:
        raise ValueError("a gzip member doesn't hold a WARC record")
    header = _headers(head)
    length = int(header["content-length"])
    block = rest[:length]
    if len(block) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {header.get('warc-record-id')} doesn't match its content length")
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, said = header["warc-type"], header.get("warc-payload-digest", "").rpartition(":")[2]
    return {
        "record_id": header["warc-record-id"], "record_type": kind, "refers_to": header.get("warc-refers-to"),
        "url": header.get("warc-target-uri"), "payload_bytes": int(_headers(http)["content-length"]),
        "payload_digest": said, "intact": kind == "revisit" or digest(payload) == said, "payload": payload,
    }


def read_records(stream: BinaryIO, chunk: int = 1 << 20) -> Iterator[dict]:
    """The records of a gzipped archive in order. Truncated or badly framed archives raise ValueError."""
    raw = stream.read(chunk)
    while raw:
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not raw and not (raw := stream.read(chunk)):
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(raw))
            raw = inflate.unused_data
        yield _parse(b"".join(parts))
        raw = raw or stream.read(chunk)


def _write(folder: str, date: str, most_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_filesystem(folder)
        files.create_dir(base, recursive=True)
        out, path, size, done = None, None, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    # A name of its own for each attempt: a task that runs again leaves no half archive in use.
                    path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(path, compression=None)
                size += out.write(
                    record_bytes(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                )
                if size > most_bytes:
                    out.close()
                    done, out = [*done, (path, size)], None
        if out is not None:
            out.close()
            done.append((path, size))
        yield pa.RecordBatch.from_pydict(
            {"archive": pa.array([p for p, _ in done], pa.string()), "bytes": pa.array([n for _, n in done], pa.int64())}
        )

    return run


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, most_bytes: int = 1 << 30, id_col: str = "page_id"
) -> DataFrame:
    """Write ``id_col, url, html`` as archives of about ``most_bytes`` and return their list (``archive, bytes``).

    The payload is the HTML in UTF-8; null is empty. Of records with equal
    payloads of at least ``least_bytes`` the one with the largest id is the
    response and the others revisit it. A page without id is always a response.
    A null URL gives no target header. Repeated rows are each written, other
    columns are ignored, and an empty table gives no archive.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), "url", "html").withColumn("payload_key", F.sha1(html.cast("binary")))
    shared = session.materialize(
        rows.filter((F.octet_length(html) >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("payload_key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"),
        "shared-payloads",
    )
    revisits = session.materialize(
        rows.select("page_id", "payload_key").distinct().join(shared, "payload_key").filter("page_id != refers_to"),
        "revisits",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return session.materialize(
        rows.join(revisits, ["page_id", "payload_key"], "left").select("page_id", "url", "html", "refers_to")
        .mapInArrow(_write(folder, date, most_bytes), "archive string, bytes long"),
        "archive-list",
    )


def _read(folder: str, payloads: bool, rows_at_once: int = 1000, bytes_at_once: int = 32 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = RECORD if payloads else RECORD.remove(RECORD.get_field_index("payload"))
        files, _ = open_filesystem(folder)
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                with files.open_input_stream(archive, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        rows.append(record)
                        size += len(record["payload"])
                        if len(rows) >= rows_at_once or size > bytes_at_once:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed archives below ``folder``, one archive per task.

    ``record_id, record_type, refers_to, url, payload_bytes, payload_digest,
    intact`` and, if asked for, ``payload`` (empty for revisits). ``intact`` tells
    whether a response's payload has the digest that its header states.
    """
    columns = (
        "record_id string, record_type string, refers_to string, url string, payload_bytes long, "
        "payload_digest string, intact boolean" + ", payload binary" * payloads
    )
    # Dealt in turn from one partition of names, so that each task gets one archive.
    n = max(1, archives.count())
    return archives.select("archive").coalesce(1).repartition(n).mapInArrow(_read(folder, payloads), columns)
