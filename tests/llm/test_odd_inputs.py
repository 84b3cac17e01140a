"""Inputs that once stopped a task, licence files as people write them, and a
pipeline over rows with missing and repeated ids.  All texts are made up."""

from __future__ import annotations

import time

import corpus_pipeline
import pytest

from pyspark.sql import functions as F
from stubwise.llm import licences, main_text, markup

MIB = 1 << 20


@pytest.mark.parametrize("page", [
    "<a " * (MIB // 3), '<a "' * (MIB // 4) + '>"', "<b>" * (MIB // 6) + "</i>" * (MIB // 8), "<p>" * (MIB // 3)])
def test_broken_markup_takes_linear_time(page):
    start = time.process_time()
    markup.text_blocks(markup.parse(page), lambda e: False)
    assert time.process_time() - start < 10


def test_unclosed_quotes_lose_no_text():
    page = '<p class="a>one</p><p>two</p>' + "<p>three</p>"
    assert "three" in markup.text_blocks(markup.parse(page), lambda e: False)


def test_page_header_is_no_main_text():
    def text(page):
        return [b for a in main_text.articles(markup.parse(page)) for b in main_text.main_blocks(a)]

    assert text("<body><header>Site</header><p>Story</p></body>") == ["Story"]
    assert text("<body><article><header>Title</header><p>Story</p></article></body>") == ["Title", "Story"]


def test_licence_files_as_written(spark):
    mit = licences.TEXTS["MIT"]
    line = mit.replace("\n", " ")
    docs = [f"Copyright (c) Facebook, Inc. and its affiliates.\n\n{mit}",
            f"Copyright (c) <year> <copyright holders>\n\n{mit}",
            f"Copyright (c) 2020 J. Doe. All rights reserved. {line}",
            f"Copyright 2020 Some One {line}",
            "Copyright (c) 2021 Some One\nOther terms."]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                   licences.known_licences(spark))
    assert {r.doc_id for r in found.filter("line = 0 and licence = 'MIT'").collect()} == {0, 1, 2, 3}
    start = time.perf_counter()
    blank = spark.range(1).select(F.repeat(F.lit("\n"), MIB).alias("text"))
    assert blank.select(licences.canonical(F.col("text"))).first()[0] == ""
    assert time.perf_counter() - start < 10


def test_pipeline_keeps_rows_of_any_id(spark, tmp_path):
    words = [[f"{p}{i}" for i in range(60)] for p in ("oak", "elm", "ash", "fir", "yew")]
    texts = [" ".join(w) + "." for w in words]
    names = ["predicted", "kept", "n_words", "score", "key", "row", "others", "component_id"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[4]), (2, texts[4]), (3, texts[4])]
    docs = spark.createDataFrame([(i, t, *[f"{n} of {i}" for n in names]) for i, t in rows],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([("i1", " ".join(words[1][5:45]))], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
    assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(kept.collect(), key=str) == sorted(docs.filter("doc_id is null or doc_id < 3").distinct().collect(), key=str)
    kept = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path))
    assert {r.text for r in kept.collect()} == {texts[k] for k in (0, 2, 3, 4)}


def test_owner_notices_are_looked_for_where_their_signs_are(spark):
    # Made-up owners.
    lines = ["COPYRIGHT (C) 2020 Some One", "(c) Some One", "© Some One", "All Rights Reserved", "Some One, 2020"]
    forms = spark.createDataFrame([(t,) for t in lines], "text string").select(
        F.col("text").rlike(licences.NOTICE_SIGN), licences.canonical(F.col("text"))).collect()
    assert [tuple(r) for r in forms] == [(True, "")] * 4 + [(False, "some one 2020")]
