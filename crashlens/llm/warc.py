"""Web pages as WARC archives: one gzip member per record, equal payloads stored once."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 8 << 20
CHUNK = 64 << 10
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if it refers to a page.

    A revisit keeps the HTTP header, with the length of the payload that it leaves out.
    """
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind = ["WARC-Type: response"]
    if refers_to is not None:
        kind = ["WARC-Type: revisit", f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    else:
        block += payload
    name = "" if page_id is None else page_id
    target = "".join(c for c in url or "urn:unknown" if c >= " ")
    head = ["WARC/1.1", *kind, f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Target-URI: {target}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + _END + block + _END) + packer.flush()


def write_archives(pages: DataFrame, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """``name`` and ``content`` of .warc.gz archives with one record per row of ``pages``.

    Of pages (page_id, url, html) with equal html of at least ``min_revisit_bytes`` bytes, that
    with the least page_id is a response and the others are revisits of it. Null html is empty;
    rows that repeat the least page_id are all responses. An archive ends with the record that
    takes it over ARCHIVE_BYTES. Other columns are ignored.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", body.alias("html"), F.sha1(body).alias("sha1"))
    shared = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("sha1", "first"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        task = TaskContext.get().partitionId()

        def archive():
            return pa.RecordBatch.from_pydict({"name": [f"pages-{task:06d}-{number:05d}.warc.gz"],
                                               "content": pa.array([b"".join(held)], pa.binary())})
        for batch in batches:
            for page_id, url, html, first in zip(*batch.columns):
                first = first.as_py()
                held.append(record(page_id.as_py(), url.as_py(), html.as_py().encode(),
                                   None if first == page_id.as_py() else first, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    held, size, number = [], 0, number + 1
        if held:
            yield archive()

    return rows.join(shared, "sha1", "left").select("page_id", "url", "html", "first").mapInArrow(
        archives, "name string, content binary")


def members(content: bytes) -> Iterator[bytes]:
    """The gzip members of an archive one after the other, decompressed piece by piece."""
    unpacker, parts, at = zlib.decompressobj(31), [], 0
    while at < len(content):
        chunk = content[at:at + CHUNK]
        at += len(chunk)
        parts.append(unpacker.decompress(chunk))
        if unpacker.eof:
            at -= len(unpacker.unused_data)
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("archive ends within a gzip member")


def fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record; raises ValueError if it is damaged.

    A record that holds no HTTP message has no HTTP fields, and its whole block is the payload. The
    digest is compared where there is a SHA-1 of a payload that was stored as it was sent.
    """
    head, _, rest = member.partition(_END)
    if not head.startswith(b"WARC/"):
        raise ValueError("no WARC record at the start of a gzip member")
    warc = fields(head)
    name, length = warc.get("warc-record-id"), int(warc.get("content-length", -1))
    if len(rest) != length + len(_END) or not rest.endswith(_END):
        raise ValueError(f"{name}: its block isn't {length} bytes long")
    http, payload = {}, rest[:length]
    if warc.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_END)
        http = fields(http_head)
    digest = warc.get("warc-payload-digest", "")
    if (digest.startswith("sha1:") and warc.get("warc-type") != "revisit" and "transfer-encoding" not in http
            and digest != f"sha1:{payload_digest(payload)}"):
        raise ValueError(f"{name}: the payload doesn't match its digest")
    return warc, http, payload


_RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
            "refers_to bigint, payload binary, record_id string, refers_to_id string")


def _page(uri: str | None) -> int | None:
    """The page_id in a record id that ``record`` wrote."""
    number = (uri or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of archives (``content``, as from ``write_archives`` or Spark's binaryFile
    reader), of any type: page_id, url, record_type, payload_bytes and payload_digest (of the full
    payload), refers_to (page_id of a revisit's response), payload (null for revisits), record_id
    and refers_to_id.

    page_id and refers_to are null for archives written elsewhere, as is whatever a record doesn't
    state. Each record's length and digest are verified; a damaged archive fails the job.
    """
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _RECORDS.split(", "))])

    def row(member: bytes) -> tuple:
        warc, http, payload = read_record(member)
        revisit = warc.get("warc-type") == "revisit"
        size = http.get("content-length") if revisit else len(payload)
        own, other = warc.get("warc-record-id"), warc.get("warc-refers-to")
        return (_page(own), warc.get("warc-target-uri"), warc.get("warc-type"), None if size is None else int(size),
                warc["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in warc else None,
                _page(other), payload if with_payload and not revisit else None, own, other)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = map(row, members(content.as_py()))
                while rows := list(islice(found, 1000)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), schema.types)], schema=schema)

    return archives.select("content").mapInArrow(records, _RECORDS)
