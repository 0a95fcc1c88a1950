"""A standard archive, written by hand as other tools write them. Its pages are invented."""

from __future__ import annotations

import gzip

from crashlens.llm import warc

HTTP = "application/http; msgtype=response"


def _record(kind: str, name: str, content_type: str, block: bytes, *more: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", "WARC-Date: 2024-02-03T04:05:06Z",
            *more, f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_records_of_other_tools(spark, tmp_path):
    page, url = b"<p>hello</p>", "WARC-Target-URI: http://a.example/"
    archive = b"".join([
        _record("warcinfo", "0a", "application/warc-fields", b"software: some-crawler/1\r\n"),
        _record("request", "0b", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", url),
        _record("response", "0c", HTTP, b"HTTP/1.1 200 OK\r\n\r\n" + page, url),
        _record("response", "0d", HTTP, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nc\r\n" + page + b"\r\n0\r\n\r\n",
                url, f"WARC-Payload-Digest: sha1:{warc.payload_digest(page)}"),
        _record("revisit", "0e", HTTP, b"HTTP/1.1 200 OK\r\n\r\n", url, "WARC-Refers-To: <urn:uuid:0c>")])
    (tmp_path / "crawl.warc.gz").write_bytes(archive)
    rows = warc.read_archives(spark.read.format("binaryFile").load(str(tmp_path))).collect()
    assert [(r["record_id"], r["record_type"], r["payload_bytes"]) for r in rows] == [
        ("<urn:uuid:0a>", "warcinfo", 26), ("<urn:uuid:0b>", "request", 0), ("<urn:uuid:0c>", "response", 12),
        ("<urn:uuid:0d>", "response", 22), ("<urn:uuid:0e>", "revisit", None)]
    assert bytes(rows[2]["payload"]) == page and rows[0]["url"] is None and rows[4]["refers_to_id"] == "<urn:uuid:0c>"
    assert all(r["page_id"] is None and r["refers_to"] is None for r in rows)
