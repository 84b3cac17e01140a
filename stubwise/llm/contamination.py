"""Benchmark passages inside documents.

A document window is compared with benchmark items of its own length in words:

1. Windows start where a document shares a five-word shingle with an item,
   at the same offset as in the item.  A window without a common shingle has
   similarity 0, so none above the threshold is left out.
2. Window and item get a SimHash over their words, cut into four blocks of 16 bits.
   Every item is filed under all values within three bits of each of its blocks, so
   a join on (length, block, value) finds all fingerprints within 15 bits, while one
   random pair in 25 meets.  Of the pairs 16 to 20 bits apart, most meet too.
   Pairs further apart, and windows that hold the item's parts in another order, are
   found by number: a window that is similar enough has at least that share of the
   item's shingles, and one of the best windows starts with one of them.
3. The pair counts if the shingles, weighted by how often each occurs, have at
   least the wanted similarity: shared weight over joint weight.

All of it is joins and expressions on DataFrames.  Only A-Z are lower-cased.
Texts without words match nothing; items shorter than a shingle match as one
shingle of all their words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.texts import let, lower_ascii, table, words
from stubwise.session import materialize

SHINGLE = 5
#: One changed word of a 15-word item moves about 8 of 64 bits, with a standard
#: deviation under 3; at similarity 0.8 no more than that can differ.
RADIUS = 20
BLOCK_BITS = 16
#: Bits in which a block of two fingerprints may differ for them to meet.
BLOCK_RADIUS = 3
#: Values that document ids are hashed to, to tell which texts may be needed.
ID_HASHES = 1 << 21


def windows_of(ws: Column, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` words, in order; none for fewer words."""
    def at(i: Column) -> Column:
        return F.xxhash64(*[F.get(ws, i + k) for k in range(size)])
    return F.when(F.size(ws) >= size, F.transform(F.sequence(F.lit(0), F.size(ws) - size), at)).otherwise(
        F.array().cast("array<bigint>"))


def runs_of(size: int) -> Callable[[Column], Column]:
    """:func:`windows_of` for one size, as a function of the words alone."""
    return lambda ws: windows_of(ws, size)


def shingles(ws: Column) -> Column:
    """Shingle hashes of a text; fewer words than a shingle count as one."""
    whole = F.lit(None).cast("array<bigint>")
    for n in range(1, SHINGLE):
        whole = F.when(F.size(ws) == n, windows_of(ws, n)).otherwise(whole)
    return F.when(F.size(ws) >= SHINGLE, windows_of(ws)).otherwise(whole)


def fingerprint(ws: Column) -> Column:
    """64-bit SimHash of an array of words."""
    half = F.size(ws) / 2
    return let(F.transform(ws, lambda w: F.xxhash64(w)), lambda hs: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, b: acc.bitwiseOR(F.when(
            F.aggregate(hs, F.lit(0).cast("long"), lambda n, h: n + F.call_function("getbit", h, b)) > half,
            F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))))


def block_keys(print_: Column) -> Column:
    """The blocks of a fingerprint: structs (block, value)."""
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(print_, k * BLOCK_BITS).bitwiseAND(
        F.lit((1 << BLOCK_BITS) - 1)).alias("value")) for k in range(64 // BLOCK_BITS)])


def near_keys(print_: Column) -> Column:
    """The :func:`block_keys` of all fingerprints that this one is to meet."""
    changes = F.lit([m for m in range(1 << BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS])
    return F.flatten(F.transform(block_keys(print_), lambda key: F.transform(changes, lambda m: F.struct(
        key["block"].alias("block"), key["value"].bitwiseXOR(m.cast("long")).alias("value")))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays, each shingle weighted
    by how often it occurs."""
    def times(xs: Column, x: Column) -> Column:
        return F.size(F.filter(xs, lambda y: y == x))

    shared = F.aggregate(F.array_distinct(F.array_intersect(a, b)), F.lit(0), lambda n, x: n + F.least(
        times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def crowded(shared: DataFrame, threshold: float) -> DataFrame:
    """Windows (doc_id, item, n, start) that start with a shingle of the item and hold
    as many of its shingles as ``threshold`` asks for."""
    places = F.col("n") - (SHINGLE - 1)
    # Rounded down a little, so that an inexact product costs no window.
    least = F.ceil(places * threshold - 1e-6).cast("int")
    ats = F.col("ats")
    return (shared.filter(F.col("n") >= SHINGLE).groupBy("doc_id", "item", "n")
            .agg(F.sort_array(F.collect_set("at")).alias("ats")).filter(F.size("ats") >= least)
            .select("doc_id", "item", "n", F.explode(F.filter(ats, lambda at, i: F.get(ats, i + least - 1) < at + places))
                    .alias("start")))


def narrowed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``docs`` whose id hashes like one of ``ids`` (column _id), so that a join
    moves few other texts.  The hashes that are sent to all tasks are bounded,
    however many ids there are."""
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(ID_HASHES))

    places = ids.select(place("_id").alias("_place")).distinct()
    return docs.join(F.broadcast(places), place("doc_id") == F.col("_place"), "left_semi")


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, start, n_words,
    similarity), with the best window of each pair; ``start`` counts words
    from 0.  ``docs`` has doc_id and text, ``items`` item_id and text.  Repeated
    rows give one result."""
    known = (items.select("item_id", words(lower_ascii(F.col("text"))).alias("ws")).filter(F.size("ws") > 0)
             .distinct().withColumn("n", F.size("ws")))
    known = materialize(known.withColumns({"shingles": shingles(F.col("ws")), "print": fingerprint(F.col("ws")),
                                           "item": F.monotonically_increasing_id()}))
    spots = known.select("item", "n", F.posexplode("shingles").alias("offset", "shingle"))
    ws = words(lower_ascii(F.col("text")))
    # Items under five words are looked for by runs of their own length.
    short = known.filter(F.col("n") < SHINGLE).select("n").distinct().collect()
    hits = [docs.select("doc_id", F.posexplode(let(ws, runs_of(n))).alias("at", "shingle"))
            for n in [SHINGLE, *(r["n"] for r in short)]]
    hits = reduce(DataFrame.unionByName, hits)
    shared = materialize(hits.join(spots, "shingle").select("doc_id", "item", "n", "at", "offset"))
    starts = shared.select("doc_id", "n", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct()

    def opened(spans: DataFrame, start: Callable[[Column, Column], Column]) -> DataFrame:
        """The windows (start, n, item) of documents with their words; a document is
        opened once, however many windows it has."""
        wanted = materialize(spans.groupBy(F.col("doc_id").alias("_id"))
                             .agg(F.collect_list(F.struct("start", "n", "item")).alias("spans")))
        return (narrowed(docs.select("doc_id", "text"), wanted).join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
                .select("doc_id", F.explode(let(ws, lambda x: F.transform("spans", lambda s: F.struct(
                    start(x, s).alias("start"), F.slice(x, start(x, s) + 1, s["n"]).alias("ws"), s["n"].alias("n"),
                    s["item"].alias("item"))))).alias("w"))
                .select("doc_id", "w.*"))

    windows = (opened(starts.withColumn("item", F.lit(None).cast("bigint")), lambda x, s: s["start"]).drop("item")
               .withColumn("print", fingerprint(F.col("ws"))))
    prints = known.select("n", F.col("print").alias("item_print")).distinct()
    near = (windows.withColumn("key", F.explode(block_keys(F.col("print"))))
            .join(prints.withColumn("key", F.explode(near_keys(F.col("item_print")))), ["n", "key"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "start", "n", "ws", "item_print").distinct()
            .join(known.select("item", "item_id", "n", F.col("print").alias("item_print"),
                               F.col("shingles").alias("item_shingles")), ["n", "item_print"]))
    columns = ["doc_id", "item", "item_id", "start", "n", "similarity"]

    def alike(pairs: DataFrame) -> DataFrame:
        score = let(shingles(F.col("ws")), lambda a: similarity(a, F.col("item_shingles")))
        return pairs.withColumn("similarity", score).select(*columns).filter(F.col("similarity") >= threshold)

    found = materialize(alike(near))
    # Only pairs that are not found yet are compared window by window.
    met = found.select(F.col("doc_id").alias("_id"), F.col("item").alias("_item")).distinct()
    left = crowded(shared, threshold).join(met, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("item") == F.col("_item")),
                                           "left_anti")
    # The last window of a document is as long as the others.
    rest = (opened(left, lambda x, s: F.least(s["start"], F.greatest(F.size(x) - s["n"], F.lit(0))))
            .join(known.select("item", "item_id", F.col("shingles").alias("item_shingles")), "item"))
    return (found.unionByName(alike(rest)).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("s"), "n")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.s")).alias("start"), F.col("best.n").alias("n_words"),
                    "best.similarity"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
