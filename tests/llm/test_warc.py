"""WARC derivatives of responses as servers send them, and of odd records.  All records are made up."""

from __future__ import annotations

import gzip
import zlib

import pytest

from stubwise.llm import warc

PAGE = "<title>Caf\u00e9</title><p>one</p><p>two \u00fc</p>".encode()
SCHEMA = "headers map<string,string>, block binary, record string"


def chunked(data: bytes, size: int = 7) -> bytes:
    parts = [data[i:i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def raw_deflate(data: bytes) -> bytes:
    stream = zlib.compressobj(wbits=-15)
    return stream.compress(data) + stream.flush()


BODIES = {
    "plain": ("", PAGE),
    "gzip": ("Content-Encoding: gzip\r\n", gzip.compress(PAGE)),
    "two members": ("Content-Encoding: x-gzip\r\n", gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:])),
    "deflate": ("Content-Encoding: deflate\r\n", zlib.compress(PAGE)),
    "raw deflate": ("content-encoding: deflate\r\n", raw_deflate(PAGE)),
    "chunks": ("Transfer-Encoding: chunked\r\n", chunked(PAGE)),
    "gzip in chunks": ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", chunked(gzip.compress(PAGE))),
    "stored unpacked": ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", PAGE),
}


def test_encoded_payloads(spark):
    rows = [({"WARC-Type": "response", "WARC-Record-ID": name},
             b"HTTP/1.1 200 OK\r\nServer: a\r\n b\r\nContent-Type: text/html\r\n" + fields.encode() + b"\r\n" + body, "x")
            for name, (fields, body) in BODIES.items()]
    got = warc.derive(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.refers_to: bytes(r.block).decode() for r in got if r.warc_type == "conversion"} == dict.fromkeys(
        BODIES, "one\ntwo \u00fc")
    for r in got:
        if r.warc_type == "metadata":
            lines = bytes(r.block).decode().split("\r\n")
            assert {"title: Caf\u00e9", "http-header-server: a b", "http-header-content-type: text/html",
                    f"payload-bytes: {len(BODIES[r.refers_to][1])}"} <= set(lines)


@pytest.mark.parametrize("cut", [1, 30])
def test_broken_off_payload_keeps_what_came(cut):
    text = b"".join(b"%d " % (i * i) for i in range(9000))
    assert text.startswith(warc.inflated(gzip.compress(text)[:-cut])[:100])
    assert warc.unchunked(chunked(text)[:-cut]) in text
    assert warc.inflated(gzip.compress(text) + b"rest") == text and warc.inflated(gzip.compress(b"")) == b""


def test_odd_records(spark):
    head = {"WARC-Type": "response", "WARC-Record-ID": "a"}
    rows = [(head, None, "x"), (head, None, "x"), (head | {"WARC-Record-ID": "b"}, b"", None), (None, b"x", "x")]
    records = spark.createDataFrame(rows, SCHEMA)
    got = warc.derive(records).collect()
    assert sorted((r.refers_to, r.warc_type) for r in got) == sorted(
        [("a", "metadata"), ("a", "conversion")] * 2 + [("b", "metadata"), ("b", "conversion")])
    assert all(bytes(r.block) == b"" for r in got if r.warc_type == "conversion")
    assert warc.derive(records.limit(0)).count() == 0
