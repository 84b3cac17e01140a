"""Near duplicates by SimHash, found through the anchors of a covering code.

A fingerprint is 64 bits: bit by bit the majority over the XXH64 hashes of a
text's word shingles.  Anchors are the words of the Hamming code over bits
1 to 63, with bit 0 free: every fingerprint lies within one bit of an anchor.
Two fingerprints at most two bits apart have a point midway, within one bit of
both, and the anchor that covers this point lies within two bits of both.  So
each fingerprint is replicated to every anchor within the covering radius plus
its half of the distance (33 at most), and compared only with those it meets
there.  No link is missed.

Copies share a fingerprint and count once.  At most 2,081 distinct
fingerprints fit around an anchor, whatever the corpus, so no group is
unbounded; inside one, links are reported as a spanning forest, not as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.components import components
from stubwise.llm.texts import table
from stubwise.session import materialize, ship_package

RADIUS = 1
MAX_DISTANCE = 2


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the text's word shingles as a long.

    A-Z are lower-cased.  A text with fewer words than a shingle has one
    shingle of all its words; one without words (or null) has fingerprint 0.
    """
    ship_package()

    @F.pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import xxhash

        digest, block = xxhash.xxh64_intdigest, 1 << 16

        def one(value: str) -> int:
            found = value.encode("utf-8", "surrogatepass").lower().split()
            if not found:
                return 0
            n = max(1, len(found) - shingle + 1)
            # Counted in blocks, so that a very long text needs little memory.
            ones = np.zeros(64, np.int64)
            for i in range(0, n, block):
                hashes = np.fromiter(
                    (digest(b" ".join(found[k:k + shingle]), 42) for k in range(i, min(n, i + block))),
                    dtype="<u8")
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(axis=0, dtype=np.int64)
            return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="int64")

    return bits(F.coalesce(text, F.lit("")))


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within two bits of each fingerprint: (row, anchor).

    The syndrome of a fingerprint is the XOR of the positions of its set bits;
    anchors have syndrome 0.  Bit 0 does not count, so it may differ freely.
    """
    position = np.arange(64, dtype=np.uint64)
    one = np.uint64(1)
    syndrome = np.zeros(len(prints), np.uint64)
    for p in position[1:]:
        syndrome ^= ((prints >> p) & one) * p
    rows, found = [], []

    def add(keep: np.ndarray, flipped: np.ndarray) -> None:
        rows.append(np.flatnonzero(keep))
        found.append((prints ^ flipped)[keep])

    # One flip at the position the syndrome names gives an anchor; for syndrome
    # 0 that is the free bit, and the fingerprint is an anchor itself.
    every = np.ones(len(prints), bool)
    nearest = one << syndrome
    add(every, nearest)
    add(syndrome == 0, np.zeros_like(prints))
    add(syndrome != 0, nearest | one)
    for p in position[1:]:
        other = syndrome ^ p
        # Each pair of positions once, and neither of them the free bit.
        add((other > p) & (syndrome != 0), (one << p) | (one << other))
    return np.concatenate(rows), np.concatenate(found)


def linked(prints: np.ndarray) -> np.ndarray:
    """Smallest fingerprint index reachable through links, for each of a group."""
    root = np.arange(len(prints))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= MAX_DISTANCE) for p in prints]
    changed = True
    while changed:
        before = root.copy()
        for k, others in enumerate(near):
            root[others] = np.minimum(root[others], root[others].min())
            root[k] = root[others].min()
        changed = bool((before != root).any())
    return root


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most two bits
    apart, for a table with the single column ``fingerprint``."""
    ship_package()

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(values), 20_000):
                rows, found = anchors(values[i:i + 20_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(values[i:i + 20_000][rows].view(np.int64))],
                    names=["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column(0):
                values = np.array(group.as_py(), np.int64)
                root = linked(values.view(np.uint64))
                own = root != np.arange(len(root))
                a.append(values[own])
                b.append(values[root[own]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else np.array([], np.int64)) for x in (a, b)],
                names=["a", "b"])

    placed = prints.mapInArrow(replicate, "anchor long, fingerprint long")
    groups = (placed.groupBy("anchor").agg(F.collect_list("fingerprint").alias("members"))
              .filter(F.size("members") > 1).select("members"))
    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most two
    bits.  Null ids are grouped but never name a component unless all are."""
    marked = materialize(df.select(F.col(doc_id).alias("_id"), fingerprint(F.col(text), shingle).alias("_print")))
    distinct = materialize(marked.groupBy("_print").agg(F.min("_id").alias("_first")))
    roots = components(links(distinct.select(F.col("_print").alias("fingerprint"))))
    named = distinct.join(roots, F.col("_print") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "_print"))
    first = named.groupBy("root").agg(F.min("_first").alias("component_id"))
    labels = named.join(first, "root").select(F.col("_print").alias("_key"), "component_id")
    return (marked.join(labels, F.col("_print") == F.col("_key"))
            .select(F.col("_id").alias(doc_id), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
