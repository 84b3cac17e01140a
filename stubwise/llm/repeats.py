"""Removal of passages that occur earlier in the corpus, by suffix arrays.

Every byte covered by a 100-byte string that also starts earlier goes: in a
document of smaller id, or further up in the same text.

The suffix arrays are sparse.  Of the suffixes starting in a 100-byte window, the
one whose first 32 bytes hash lowest is the window's anchor.  Equal windows have
equal anchors, so one suffix in about 35 bytes finds every match.  Neighbouring
windows with one anchor form a run, which is known by the digest of the text that
it covers; a match of some length makes all runs inside it equal.

Each batch of documents gives a suffix array for every shard of the anchor
hashes, and a shard keeps a logarithmic family of them (:class:`Family`): a new
array is merge-scanned against the levels that exist, what is left of it becomes
a level, and levels of equal size merge.  Of equal runs the earliest stays, the
others are repeats.  At the ends of a match, runs share their anchor but not all
of their text.  Such runs are split into single windows, which go through a
second family of the same kind, so the result is exact.

Arrays sort by digest, not by letters: only equal strings need to be neighbours.
Arrays and texts travel compressed, and a batch sends one entry for all its equal runs, so a
passage that a third of all documents share does not pile up in one shard.  The
number of shards follows the bytes of text.

A null text is empty, and texts under 100 bytes stay as they are.  A null id comes
before all others.  Rows of equal id are taken in order of a hash of their text;
rows equal in both are one document, and each gets its result.  Other columns are
ignored, and an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.texts import table
from stubwise.session import materialize, ship_package

ANCHOR = 32
CHUNK = 1 << 18
PLACE = np.uint64((1 << 19) - 1)

#: Bytes of text whose suffixes one task indexes.
SHARD_BYTES = 32 << 20

#: A run of ``count`` windows, the first at byte ``start`` of its document.
RUN = np.dtype([("digest", "<u8"), ("anchor", "<u8"), ("doc", "<i8"), ("part", "<i8"), ("start", "<u4"),
                ("count", "<u4")])
PACKED = "shard int, repeated boolean, size int, runs binary"
SPANS = "doc long, part long, start long, count long, open boolean"


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes that start at each position."""
    factors = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                      0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * factors[0]
    eight ^= eight >> np.uint64(32)
    n = len(text) - ANCHOR + 1
    mixed = eight[:n] * factors[1]
    for k in (1, 2, 3):
        mixed += eight[8 * k:8 * k + n] * factors[k + 1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= factors[0]
    return mixed ^ (mixed >> np.uint64(32))


def runs(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Runs of windows with one anchor, for all windows of a text, in order."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    for first in range(0, len(text) - width + 1, CHUNK):
        part = text[first:first + CHUNK + width - 1]
        hashes = anchor_hashes(np.frombuffer(part, np.uint8))
        # The least hash of each window, and its place in the low bits.
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        reach, places = 1, width - ANCHOR + 1
        while 2 * reach <= places:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        windows = len(part) - width + 1
        chosen = (np.minimum(least[:windows], least[places - reach:][:windows]) & PLACE).astype(np.int64)
        start = np.append(0, np.flatnonzero(chosen[1:] != chosen[:-1]) + 1)
        found = np.zeros(len(start), RUN)
        found["count"] = np.diff(np.append(start, windows))
        found["start"] = start + first
        found["anchor"] = hashes[chosen[start]]
        end = start + found["count"] + width - 1
        found["digest"] = [digest(part[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        yield found


def windows(text: bytes, width: int, starts: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """A run of its own for each window of the given runs."""
    import xxhash

    digest = xxhash.xxh3_128_digest
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    for i in range(0, len(at), CHUNK):
        places = at[i:i + CHUNK]
        found = np.zeros(len(places), RUN)
        both = np.frombuffer(b"".join([digest(text[a:a + width]) for a in places.tolist()]), "<u8").reshape(-1, 2)
        # 96 bits tell windows apart; the rest would only be more to move.
        found["digest"], found["anchor"] = both[:, 0], both[:, 1] >> np.uint64(32)
        found["start"], found["count"] = places, 1
        yield found


def earlier(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each run of ``a`` starts before that of ``b``."""
    same_doc, same_part = a["doc"] == b["doc"], a["part"] == b["part"]
    return (a["doc"] < b["doc"]) | (same_doc & ((a["part"] < b["part"]) | (same_part & (a["start"] < b["start"]))))


def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a["digest"] == b["digest"]) & (a["anchor"] == b["anchor"])


def suffix_array(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs; of equal ones the first stays in the array, the others are
    returned.  The same place given twice is no repeat."""
    if len(found) > 1 and not earlier(found[:-1], found[1:]).all():
        found = found[np.lexsort((found["start"], found["part"], found["doc"]))]
    found = found[np.argsort(found["digest"], kind="stable")]
    before, after = found[:-1], found[1:]
    same = equal(before, after)
    return (found[np.append(True, ~same)[:len(found)]],
            found[np.append(False, same & earlier(before, after))[:len(found)]])


class Family:
    """Suffix arrays of one shard, each at least twice the size of the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, found: np.ndarray) -> list[np.ndarray]:
        """Take in a new batch; return the runs that are now known to be repeats."""
        new, repeats = suffix_array(found)
        repeats = [repeats]
        for digests, level in self.levels:
            at = np.minimum(np.searchsorted(digests, new["digest"]), len(level) - 1)
            match = equal(new, level[at])
            first = match & earlier(new, level[at])
            repeats += [level[at[first]], new[match & ~first & earlier(level[at], new)]]
            level[at[first]] = new[first]
            new = new[~match]
        if len(new):
            self.levels.append((new["digest"].copy(), new))
        while len(self.levels) > 1 and len(self.levels[-2][1]) < 2 * len(self.levels[-1][1]):
            both = np.concatenate([self.levels.pop()[1], self.levels.pop()[1]])
            both = both[np.argsort(both["digest"], kind="stable")]
            self.levels.append((both["digest"].copy(), both))
        return repeats

    def sharing(self) -> Iterator[np.ndarray]:
        """Different runs that share their anchor."""
        if self.levels:
            every = np.concatenate([level for _, level in self.levels])
            every = every[np.argsort(every["anchor"], kind="stable")]
            same = every["anchor"][1:] == every["anchor"][:-1]
            yield every[np.append(same, False) | np.append(False, same)]


def merged(found: np.ndarray) -> np.ndarray:
    """Join runs that follow each other without a gap."""
    if not len(found):
        return found
    found = found[np.lexsort((found["start"], found["part"], found["doc"]))]
    a, b = found[:-1], found[1:]
    opens = np.flatnonzero(np.append(
        True, (a["doc"] != b["doc"]) | (a["part"] != b["part"]) | (a["start"] + a["count"] != b["start"])))
    out = found[opens]
    out["count"] = np.add.reduceat(found["count"], opens)
    return out


def squeezed(raw: bytes) -> bytes:
    return pa.compress(raw, codec="zstd", asbytes=True)


def restored(raw: bytes, size: int) -> bytes:
    return pa.decompress(raw, decompressed_size=size, codec="zstd", asbytes=True)


def compressed(text: str) -> Column:
    """UTF-8 bytes of a text column, compressed."""
    @F.pandas_udf("binary")
    def small(texts: pd.Series) -> pd.Series:
        return pd.Series([squeezed(t.encode("utf-8", "surrogatepass")) for t in texts], dtype=object)

    return small(text)


def packed(documents: Iterator[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Pack the runs of some documents by shard.  Equal runs are sent once; the
    repeats among them are known already and go along, spread by document."""
    schema = pa.schema([("shard", pa.int32()), ("repeated", pa.bool_()), ("size", pa.int32()), ("runs", pa.binary())])

    def send(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        new, repeats = suffix_array(np.concatenate(found))
        repeats = merged(repeats)
        new = new[np.lexsort((new["start"], new["part"], new["doc"]))]
        for runs_, shard, known in ((new, new["anchor"] % np.uint64(shards), False),
                                    (repeats, repeats["doc"] % shards, True)):
            shard = shard.astype(np.int32)
            order = np.argsort(shard, kind="stable")
            runs_, shard = runs_[order], shard[order]
            starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[:len(shard)])
            groups = np.split(runs_, starts[1:]) if len(starts) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[starts]), pa.array([known] * len(starts), pa.bool_()),
                 pa.array([len(g) for g in groups], pa.int32()),
                 pa.array([squeezed(b"".join(g[c].tobytes() for c in RUN.names)) for g in groups], pa.binary())],
                schema=schema)

    waiting, size = [], 0
    for found in documents:
        waiting.append(found)
        size += len(found)
        if size > 1 << 20:
            yield from send(waiting)
            waiting, size = [], 0
    if size:
        yield from send(waiting)


def indexed(batches: Iterator[pa.RecordBatch], split: bool) -> Iterator[pa.RecordBatch]:
    """Repeats among the packed runs of some shards.  With ``split``, runs that
    share their anchor with another one follow, marked ``open``."""
    def rows(found: np.ndarray, is_open: bool) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(found), 1 << 18):
            part = found[i:i + (1 << 18)]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(part[c].astype(np.int64)) for c in ("doc", "part", "start", "count")],
                 pa.array(np.full(len(part), is_open))], names=["doc", "part", "start", "count", "open"])

    family, waiting, size = Family(), [], 0
    for batch in batches:
        for known, n, raw in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            found, raw, at = np.empty(n, RUN), restored(raw, n * RUN.itemsize), 0
            for name in RUN.names:
                found[name] = np.frombuffer(raw, RUN[name], n, at)
                at += n * RUN[name].itemsize
            if known:
                yield from rows(found, False)
                continue
            waiting.append(found)
            size += len(found)
            if size > 1 << 17:
                for repeats in family.add(np.concatenate(waiting)):
                    yield from rows(repeats, False)
                waiting, size = [], 0
    if size:
        for repeats in family.add(np.concatenate(waiting)):
            yield from rows(repeats, False)
    if split:
        for found in family.sharing():
            yield from rows(found, True)


def repeated_spans(docs: DataFrame, width: int, shards: int, spans: bool = False) -> DataFrame:
    """Repeats among the windows of ``docs`` (doc, part, text), as runs of window
    starts.  With ``spans``, ``docs`` has columns (doc, part, compressed, n_bytes,
    starts, counts), and only the windows named there are compared, one by one."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            rows = zip(*(c.to_pylist() for c in batch.columns[:2]), range(batch.num_rows), strict=True)
            for doc, part, i in sorted(rows):
                text = batch.column(2)[i].as_py()
                if spans:
                    text = restored(text, batch.column(3)[i].as_py())
                    parts = windows(text, width, *(np.array(batch.column(c)[i].as_py(), np.int64) for c in (4, 5)))
                else:
                    parts = runs(text.encode("utf-8", "surrogatepass"), width)
                for part_ in parts:
                    part_["doc"], part_["part"] = doc, part
                    yield part_

        for batch in batches:
            yield from packed(found(batch), shards)

    return (docs.mapInArrow(documents, PACKED).repartition(shards, "shard")
            .mapInArrow(lambda batches: indexed(batches, not spans), SPANS))


def cut(width: int):
    """UDF: a compressed text without the bytes that the given runs of windows cover."""
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def removed(texts: pd.Series, sizes: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, size, start, count in zip(texts, sizes, starts, counts, strict=True):
            raw = restored(text, size)
            if start is None:
                rows.append((0, 0, raw))
                continue
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate((start + count + width - 1)[order])
            opens = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            start, end = start[opens], end[np.append(opens[1:] - 1, len(end) - 1)]
            edges = zip([0, *end.tolist()], [*start.tolist(), len(raw)], strict=True)
            rows.append((int((end - start).sum()), len(start), b"".join([raw[a:b] for a, b in edges])))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return removed


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 100) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (of the UTF-8 text), ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept``, the bytes that stay.  ``width``
    is the length from which a repeat counts, 32 bytes at least."""
    if width < ANCHOR:
        raise ValueError(f"repeats shorter than {ANCHOR} bytes can't be found")
    ship_package()
    value = F.coalesce(F.col(text), F.lit(""))
    size = (df.groupBy(doc_id).agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(value)).alias("bytes"))
            .agg(F.max("n").alias("n"), F.sum("bytes").alias("bytes")).first())
    shards = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size.bytes or 0) // SHARD_BYTES)
    # The part tells rows of equal id apart; where all ids differ it is not needed.
    part = F.xxhash64(value) if (size.n or 0) > 1 else F.lit(0).cast("long")
    docs = df.select(F.col(doc_id), F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                     part.alias("part"), F.octet_length(value).cast("long").alias("n_bytes"), value.alias("text"))
    moved = docs.withColumn("text", compressed("text"))

    def by_document(runs_: DataFrame) -> DataFrame:
        return (runs_.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "count")).alias("r"))
                .select("doc", "part", F.col("r.start").alias("starts"), F.col("r.count").alias("counts")))

    found = materialize(repeated_spans(docs.select("doc", "part", "text"), width, shards))
    ends = moved.join(by_document(found.filter("open")), ["doc", "part"]).select(
        "doc", "part", "text", "n_bytes", "starts", "counts")
    repeats = found.filter("not open").unionByName(repeated_spans(ends, width, shards, spans=True))
    result = cut(width)(F.col("text"), F.col("n_bytes"), F.col("starts"), F.col("counts"))
    return (moved.join(by_document(repeats), ["doc", "part"], "left")
            .select(doc_id, "n_bytes", result.alias("r"))
            .select(doc_id, "n_bytes", "r.n_removed", "r.n_spans", "r.kept"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated, and the digest of what stays."""
    kept = remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
