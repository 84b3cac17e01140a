"""The corpus operators on small made-up rows, odd ones included, against
brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F
from stubwise.llm import (bpe, contamination, licences, main_text, markup, perspectives, ppm, quality, simhash,
                          toxicity, warc)

VOCABULARY = [f"w{i}" for i in range(300)]
DOCS = "doc_id long, text string, extra string"


def prose(draw, n):
    return " ".join(draw.choice(VOCABULARY) for _ in range(n))


def odd_documents():
    """Nulls, empty and white texts, repeated rows, and a long text."""
    draw = random.Random(5)
    rows = [(i, prose(draw, draw.randint(1, 80)), "x") for i in range(40)]
    rows += [(40, None, "x"), (41, "", None), (42, " \n\t ", "x"), (None, "no id here", "x")]
    rows += [rows[3], rows[3], (43, prose(draw, 3000), "x"), (44, rows[0][1], "y")]
    return rows


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), DOCS)


def test_quality_measures(spark, odd):
    draw = random.Random(1)
    made = [(i, "\n".join(prose(draw, draw.randint(0, 6)) for _ in range(draw.randint(1, 12))) * draw.randint(1, 2), "")
            for i in range(60)] + [(100, "a b c d e " * 4, ""), (101, "Ä # |b|\nx\nx\n \n ", "")]

    def brute(text):
        ws = (text or "").split()
        windows = [tuple(ws[i:i + 5]) for i in range(len(ws) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(covered))

    got = quality.judge(spark.createDataFrame(made, DOCS).unionByName(odd)).collect()
    assert len(got) == len(made) + len(odd_documents())
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(r.text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality.judge(odd.limit(0)).count() == 0


def test_rule_order_does_not_change_the_verdict(odd):
    measured = quality.measure(odd)
    rules = quality.standard_rules()
    a, b = (measured.select(quality.cascade(r).alias("k")).collect() for r in (rules, rules[::-1]))
    assert a == b


def test_bpe_equals_whole_text_encoding(spark, odd):
    codec = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    # The last has one word longer than any overlap.
    texts = ["it's  a\n\n test\t ", "ß漢字  \n x" * 40, "a" * 700 + " b" * 50, None, "don't \n" * 90]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, DOCS).unionByName(odd)
    encoding = codec.encoding()
    for chunk, overlap in ((50, 20), (65536, 1024)):
        out = bpe.encode(df, codec, chunk=chunk, overlap=overlap).select("doc_id", "code.*").withColumn(
            "again", codec.decode(F.col("ids"))).collect()
        assert all(r.raw == r.again for r in out)
        got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.raw)) for r in out)
        assert got == sorted((str(r.doc_id), encoding.encode_ordinary(r.text or ""), (r.text or "").encode())
                             for r in df.collect())


def test_anchors_cover_every_close_pair():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2**64, 200, dtype=np.uint64)
    for p in prints:
        flips = draw.choice(64, draw.integers(0, 3), replace=False).astype(np.uint64)
        q = p ^ np.bitwise_or.reduce(np.uint64(1) << flips) if len(flips) else p
        rows, found = simhash.anchors(np.array([p, q], np.uint64))
        assert set(found[rows == 0]) & set(found[rows == 1])


def test_near_duplicates_against_all_pairs(spark):
    draw = random.Random(2)
    rows = odd_documents()
    long = [w for w in (prose(draw, 400) for _ in range(6))]
    rows += [(100 + i, re.sub(r"^w\d+", f"v{i}", long[i % 6]), "") for i in range(60)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    prints = [int(r.fingerprint, 16) for r in got]
    root = list(range(len(got)))
    for _ in got:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    for i, r in enumerate(got):
        group = [s.doc_id for j, s in enumerate(got) if root[j] == root[i] and s.doc_id is not None]
        assert r.component_id == (min(group) if group else None)
    assert {r.fingerprint for r in got if r.doc_id in (40, 41, 42)} == {"0" * 16}


def test_toxicity_knows_unseen_spellings(spark):
    draw = random.Random(4)
    endings = ["", "s", "ish", "ly", "ness", "er", "y", "ed"]

    def text(toxic):  # made-up insults
        ws = [draw.choice(VOCABULARY) for _ in range(60)]
        if toxic:
            ws[draw.randrange(60)] = draw.choice(["grumbolt", "snarkel"]) + draw.choice(endings)
        return " ".join(ws)

    rows = [(i, text(i % 4 == 0), "") for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (900, "w1 w2 grumboltest w3 " + prose(draw, 500), ""), (901, None, ""), (902, "", "")], DOCS)
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    held = [r for i, r in got.items() if r.held_out and i < 800]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert got[900].predicted == 1 and got[901].score == got[902].score and 0 <= got[901].score < 0.5
    assert toxicity.score_documents(docs, labels.limit(0)).filter("predicted = 1").count() == 0


def test_trie_probabilities_sum_to_one():
    texts = [b"the cat sat on the mat", b"the dog", b"", b"zebra the"]
    grams, sizes = ppm.packed(texts)
    assert sizes.tolist() == [len(t) + 1 for t in texts]
    levels = [np.unique(ppm.low(grams, k + 1), return_counts=True) for k in range(ppm.DEPTH + 1)]
    trie = ppm.Trie(levels)
    for context in (b"\n\n\n\n", b"the ", b"xxxx", b" cat", b"q\nza"):
        every = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        assert (10 ** trie.score(every)).sum() == pytest.approx(1)


def test_scores_of_odd_texts(odd):
    got = ppm.score_texts(odd, odd.filter("doc_id < 30")).collect()
    assert len(got) == len(odd_documents())
    assert len({r.score for r in got if r.doc_id in (40, 41, 42)}) == 1
    assert all(r.score < 0 and r.base_score < 0 and r.n_tokens >= r.n_known for r in got)
    assert ppm.score_texts(odd, odd.limit(0)).filter("n_known > 0").count() == 0


def test_rare_strings_keep_their_contexts(spark):
    draw = random.Random(8)
    usual = [prose(draw, 20000) for _ in range(50)]  # over 4 million bytes
    rare = ["zyxo qaprivu", "zyxa qaprivo w1", "ñandú qaprivu"]
    grams, _ = ppm.packed([t.encode() for t in usual + rare[:2]])
    trie = ppm.Trie([np.unique(ppm.low(grams, k + 1), return_counts=True) for k in range(ppm.DEPTH + 1)])
    docs = spark.createDataFrame(list(enumerate(rare + usual)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ppm.score_texts(docs, docs.filter("doc_id <> 2")).collect()}
    for i, text in enumerate(rare + usual[:2]):
        assert got[i] == pytest.approx(trie.score(ppm.packed([text.encode()])[0]).sum())


def test_contamination(spark, odd):
    draw = random.Random(6)
    items = [prose(draw, n) for n in (15, 40, 60)] + ["two words", None, ""]
    near = items[2].split()
    near[-1] = "changed"
    docs = [(200, f"{prose(draw, 90)} {items[0].upper()} {prose(draw, 9)}", ""), (201, items[1], ""),
            (202, f"before {' '.join(near)} after", ""), (203, " ".join(items[1].split()[:20]), ""),
            (204, "here are two words only", "")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contamination.contaminated(spark.createDataFrame(docs, DOCS).unionByName(odd), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(200, 0), (201, 1), (202, 2), (204, 3)}
    assert contamination.contaminated(odd, benchmark.limit(0)).count() == 0


def test_licences(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + licences.TEXTS["MIT"].upper().replace("\n", " ")
    docs = spark.createDataFrame([(1, mit, ""), (2, "text\nreleased under the MIT licence.\nmore", ""), (3, "MIT is a school", ""),
                                  (4, None, ""), (5, "", "")], DOCS)
    got = {(r.doc_id, r.licence, r.line == 0) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert {(1, "MIT", True), (2, "MIT", False)} <= got and {g[0] for g in got} == {1, 2}


def test_whole_licence_texts(spark):
    bsd = licences.TEXTS["BSD-3-Clause"]
    docs = [(1, "The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n" + licences.TEXTS["MIT"]), (2, bsd),
            (3, "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\n\n" + bsd), (4, bsd + " and more")]
    # The texts as they are handed out with many systems.
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0",
             "CC0-1.0": "CC0-1.0"}
    files = {n: f"/usr/share/common-licenses/{n}" for n in names if os.path.exists(f"/usr/share/common-licenses/{n}")}
    docs += [(10 + i, open(f, encoding="utf-8").read()) for i, f in enumerate(files.values())]
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string"), licences.known_licences(spark))
    assert {(r.doc_id, r.licence) for r in found.filter("line = 0").collect()} == {
        (1, "MIT"), (2, "BSD-3-Clause"), (3, "BSD-3-Clause"), *((10 + i, names[n]) for i, n in enumerate(files))}


def test_site_template_is_removed(spark):
    # No landmarks here: only recurrence tells the footer line from the text.
    pages = [(i, "http://a.example/x", f"<body><p>Text {i} &amp; more<br>here</p><p>All rights kept</p></body>") for i in range(12)]
    pages += [(20, "http://b.example/", "<p>All rights kept</p><div class='ad'>buy</div>"), (21, None, None),
              (22, "http://[", "<article><h1>T</h1><p><b>a<br><p>b</article><nav>menu</nav>")]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Text {i} & more here" for i in range(12)}, 20: "All rights kept", 21: "", 22: "T\na\nb"}


def test_template_inside_articles_is_removed(spark):
    pages = [(i, "http://a.example/x", f"<article><p>Text {i}</p><p>Write to us</p></article>") for i in range(12)]
    # One article on many pages, each with another menu.
    pages += [(20 + i, "http://b.example/x", f"<ul><li>{i}</ul><article><p>Mirrored<p>text</article>") for i in range(12)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Text {i}" for i in range(12)}, **{20 + i: "Mirrored\ntext" for i in range(12)}}


def test_versions_of_an_article_keep_their_paragraphs(spark):
    # Made-up pages: twelve versions of one story and twelve different stories, all with one sign-up line.
    sign_up = "<p>Get our <b>letter</b></p>"
    story = "<article><div><p>One</p><p>Two</p><p>Version {}</p><p>Three</p></div>" + sign_up + "</article>"
    pages = [(i, "http://a.example/x", story.format(i)) for i in range(12)]
    pages += [(20 + i, "http://a.example/y", f"<article><p>Start {i}</p><p>End {i}</p>{sign_up}</article>") for i in range(12)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"One\nTwo\nVersion {i}\nThree" for i in range(12)},
                   **{20 + i: f"Start {i}\nEnd {i}" for i in range(12)}}


def test_no_pages(spark):
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_wrappers_and_headings_are_no_furniture():
    def text(page):
        return [b for a in main_text.articles(markup.parse(page)) for b in main_text.main_blocks(a)]

    assert text("<body class='sidebar has-sidebar'><p>a</p><div class='sidebar'>b</div></body>") == ["a"]
    assert text("<body><form><div>a</div><nav>b</nav></form></body>") == ["a"]
    assert text("<p>b</p><form class='widget'><article><p>a</article></form>") == ["a"]
    assert text("<article><h2 id='related-work'>a</h2><section id='social-effects'>b</section></article>") == ["a", "b"]
    assert text("<aside><article>b</article></aside><p>a") == ["a"]
    assert text("<article class='ad'>b</article><p>a") == ["a"]


def test_perspectives(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hello"), (1, 2, "bob", None), (1, 3, "ann", "bye"), (2, 0, "system", "x"),
             (3, None, None, "?"), (3, 1, "cy", "ok"), (3, 1, "cy", "ok")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in perspectives.rotate(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (3, "cy")}
    ann = got[1, "ann"]
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["hello<|im_end|>", "bye<|im_end|>"]
    assert "<|im_start|>user name=bob\n" in ann.text and "<|im_start|>system\nrules" in ann.text
    assert perspectives.rotate(df, part_turns=2).filter("conv_id = 1").count() == 4


def test_warc_derivatives(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>A &amp; B</title><p>x</p><p>y"
    head = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2026-01-01T00:00:00Z"}
    rows = [(head, page), (head | {"WARC-Type": "request"}, b""), ({"WARC-Type": "response"}, page)]
    got = {r.warc_type: r for r in warc.derive(spark.createDataFrame(
        rows, "headers map<string,string>, block binary")).collect()}
    assert set(got) == {"metadata", "conversion"}
    assert bytes(got["conversion"].block) == b"x\ny" and b"title: A & B\r\n" in bytes(got["metadata"].block)
    for r in got.values():
        assert r.headers["WARC-Refers-To"] == "<urn:uuid:1>" and r.headers["WARC-Date"] == head["WARC-Date"]
        assert r.headers["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(bytes(r.block)).hexdigest()
        top, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert rest == bytes(r.block) + b"\r\n\r\n" and f"Content-Length: {len(r.block)}".encode() in top
