"""Derived WARC records: metadata and plain text of archived responses.

Each ``response`` record gives a ``metadata`` record (status, type, title,
lengths, HTTP header fields) and a ``conversion`` record with the text of the page,
whatever chunks or compression it was sent in.  Both name the
response in ``WARC-Refers-To`` and repeat its target, date and payload digest;
the metadata record names the conversion in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stubwise.llm.markup import Element, parse, text_blocks
from stubwise.session import ship_package

#: Header fields of the source that both derived records keep.
KEPT = ["WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address", "WARC-Warcinfo-ID"]


def record_id(source: Column, kind: str) -> Column:
    """Identifier of a derived record; the same response gives the same one."""
    h = F.sha2(F.concat(source, F.lit(f" {kind}")), 256)
    # The shape of a name-based UUID (version 8: own hash).
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("8"), F.substring(h, 14, 3)),
             F.concat(F.lit("a"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def header_fields(lines: str) -> list[tuple[str, str]]:
    """Names and values of HTTP header lines; a line that starts with white space continues the last."""
    lines = re.sub(r"\r\n[ \t]+", " ", lines)
    return [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines.split("\r\n"))
            if colon and name.strip()]


def unchunked(body: bytes) -> bytes:
    """The data of a chunked body; one that is no longer in chunks stays as it is, and
    of one that breaks off, what came counts."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        n = int(size[1], 16)
        parts.append(body[size.end():size.end() + n])
        at = size.end() + n + len(b"\r\n")
        if n == 0:
            break
    return b"".join(parts) if at else body


def inflated(body: bytes) -> bytes:
    """The data of a gzip or deflate body, as far as it can be read; archives often
    keep the header of a body that they store unpacked, which stays as it is."""
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, at, stream = [], 0, zlib.decompressobj(window)
        try:
            # In pieces, so that what precedes a fault is kept.
            while at < len(body):
                if stream.eof:
                    stream = zlib.decompressobj(window)
                piece = body[at:at + (1 << 16)]
                parts.append(stream.decompress(piece))
                at += len(piece) - len(stream.unused_data)
        except zlib.error:
            pass
        if parts:
            return b"".join(parts)
    return body


def payload(block: Column) -> Column:
    """UDF: parts of an HTTP response message."""
    ship_package()

    @F.pandas_udf("status string, type string, title string, text string, payload_bytes long, "
                  "fields array<struct<name string, value string>>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def title_of(root: Element) -> str:
            todo = [root]
            while todo:
                node = todo.pop()
                if isinstance(node, Element):
                    if node.tag == "title":
                        return " ".join("".join(c for c in node.children if isinstance(c, str)).split())
                    todo.extend(reversed(node.children))
            return ""

        def one(message: bytes | None) -> tuple:
            head, _, body = (message or b"").partition(b"\r\n\r\n")
            status, _, lines = head.decode("latin-1").partition("\r\n")
            fields = header_fields(lines)
            named = {name.lower(): value for name, value in reversed(fields)}
            data = unchunked(body) if "chunked" in named.get("transfer-encoding", "").lower() else body
            for _ in re.findall("gzip|deflate", named.get("content-encoding", "").lower()):
                data = inflated(data)
            kind = named.get("content-type", "")
            charset = re.search(r"(?i)charset=[\"']?([\w.-]+)", kind)
            try:
                text = data.decode(charset[1] if charset else "utf-8", "replace")
            except LookupError:
                text = data.decode("utf-8", "replace")
            mime = kind.partition(";")[0].strip().lower()
            title = ""
            if "html" in mime or not mime and "<" in text:
                root = parse(text)
                title = title_of(root)
                text = "\n".join(text_blocks(root, lambda e: e.tag in ("script", "style", "head", "title", "template")))
            elif not mime.startswith("text/"):
                text = ""
            return (status.partition(" ")[2], mime, title, text, len(body),
                    [{"name": name, "value": value} for name, value in fields])

        for messages in batches:
            yield pd.DataFrame([one(m) for m in messages],
                               columns=["status", "type", "title", "text", "payload_bytes", "fields"])

    return read(block)


def serialized(headers: Column, block: Column) -> Column:
    """A record as the bytes of a WARC file."""
    lines = F.array_join(F.transform(F.map_entries(headers), lambda e: F.concat(
        e["key"], F.lit(": "), e["value"], F.lit("\r\n"))), "")
    return F.concat(F.encode(F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n")), "UTF-8"), block,
                    F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def derive(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of the responses among ``records``
    (headers map<string,string>, block binary).

    Rows (record_id, warc_type, refers_to, headers, block, record); ``record``
    is the whole record, ready to be appended to a WARC file.  Records of other
    types and responses without a WARC-Record-ID, which nothing could refer to,
    give none; an empty or null block gives empty text; repeated rows repeated records.
    Encodings other than gzip and deflate are not undone.
    """
    source = F.col("headers")["WARC-Record-ID"]
    read = (records.filter((F.lower(F.col("headers")["WARC-Type"]) == "response") & source.isNotNull())
            .select("headers", source.alias("source"), payload(F.col("block")).alias("p")))

    def field(name: str | Column, value: Column) -> Column:
        """A line of application/warc-fields; line ends in a value would start another."""
        name = F.lit(name) if isinstance(name, str) else name
        return F.concat(name, F.lit(": "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))

    about = F.concat(field("http-status", F.col("p.status")), field("content-type", F.col("p.type")),
                     field("title", F.col("p.title")), field("payload-bytes", F.col("p.payload_bytes").cast("string")),
                     field("text-characters", F.length("p.text").cast("string")),
                     F.array_join(F.transform("p.fields", lambda f: field(
                         F.concat(F.lit("http-header-"), F.lower(f["name"])), f["value"])), ""))

    def derived(kind: str, mime: str, text: Column, **more: Column) -> Column:
        return F.struct(F.lit(kind).alias("warc_type"), record_id(F.col("source"), kind).alias("record_id"),
                        F.lit(mime).alias("mime"), F.encode(text, "UTF-8").alias("block"),
                        more.get("beside", F.lit(None).cast("string")).alias("beside"))

    rows = read.select("headers", "source", F.explode(F.array(
        derived("metadata", "application/warc-fields", about, beside=record_id(F.col("source"), "conversion")),
        derived("conversion", "text/plain; charset=utf-8", F.col("p.text")))).alias("r")).select("headers", "source", "r.*")
    pairs = [("WARC-Type", F.col("warc_type")), ("WARC-Record-ID", F.col("record_id")),
             ("WARC-Refers-To", F.col("source")), ("WARC-Concurrent-To", F.col("beside")),
             *[(name, F.col("kept")[name]) for name in KEPT],
             ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
             ("Content-Type", F.col("mime")), ("Content-Length", F.octet_length("block").cast("string"))]
    entries = F.filter(F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in pairs]),
                       lambda e: e["value"].isNotNull())
    return (rows.withColumnRenamed("headers", "kept").withColumn("headers", F.map_from_entries(entries))
            .select("record_id", "warc_type", F.col("source").alias("refers_to"), "headers", "block",
                    serialized(F.col("headers"), F.col("block")).alias("record")))
