"""The fingerprint index of the benchmark search: what it finds and what it spares."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from stubwise.llm import contamination

WORDS = [f"w{i}" for i in range(2000)]


def similarity(a: list[str], b: list[str]) -> float:
    x, y = (Counter(tuple(ws[i:i + 5]) for i in range(len(ws) - 4)) for ws in (a, b))
    return (x & y).total() / (x | y).total()


def test_recall_against_comparing_all_windows(spark):
    draw = random.Random(3)
    items = [draw.choices(WORDS, k=draw.randint(13, 70)) for _ in range(600)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        # Changed words at both ends cost the fewest shingles, hence move the most bits.
        copy, k = list(item), draw.randint(0, 7)
        left = draw.randint(0, k)
        copy[:left] = draw.choices(WORDS, k=left)
        copy[len(copy) - (k - left):] = draw.choices(WORDS, k=k - left)
        text = draw.choices(WORDS, k=9) + copy + draw.choices(WORDS, k=9)
        docs.append((i, " ".join(text)))
        if max(similarity(text[s:s + len(item)], item) for s in range(len(text) - len(item) + 1)) >= 0.8:
            expected.add((i, i))
    got = contamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    assert found == expected and len(expected) > 200


def test_parts_in_another_order_and_far_fingerprints(spark, monkeypatch):
    item = WORDS[:70]
    changed = [*item[:66], "a", "b", "c", "d"]
    docs = [(1, WORDS[900:920] + item[35:] + item[:35] + WORDS[930:950]), (2, item[35:] + item[:35]),
            (3, changed), (4, WORDS[900:920] + item[:50] + WORDS[930:950])]
    # No two fingerprints are near enough, so only the number of shared shingles is left.
    monkeypatch.setattr(contamination, "RADIUS", -1)
    got = contamination.contaminated(
        spark.createDataFrame([(i, " ".join(x)) for i, x in docs], "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.start, round(r.similarity, 3)) for r in got.collect()} == {
        (1, 20, 0.886), (2, 0, 0.886), (3, 0, 0.886)}


def test_few_unlike_fingerprints_meet(spark):
    n = 500
    prints = spark.range(n).select("id", F.xxhash64("id").alias("print"))
    others = spark.range(n, 2 * n).select(F.col("id").alias("other"), F.xxhash64("id").alias("print"))
    met = (prints.select("id", F.explode(contamination.block_keys(F.col("print"))).alias("key"))
           .join(others.select("other", F.explode(contamination.near_keys(F.col("print"))).alias("key")), "key")
           .select("id", "other").distinct().count())
    assert 0 < met < 0.1 * n * n


def test_only_texts_that_may_be_needed_are_moved(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("a b").alias("text"))
    ids = spark.createDataFrame([(None,), (7,), (19_999,), (30_000,)], "_id long")
    kept = [r.doc_id for r in contamination.narrowed(docs, ids).collect()]
    assert {None, 7, 19_999} <= set(kept) and len(kept) < 10
