"""Removal of repeated passages, against brute force over made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stubwise.llm import repeats


def brute(texts, width=100):
    """Result of each text (in order of id), by a set of all windows seen."""
    seen, rows = set(), []
    for text in texts:
        raw = text.encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - width + 1):
            window = raw[i:i + width]
            if window in seen:
                gone[i:i + width] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.append(False, gone).astype(int)) == 1)
        rows.append((len(raw), int(gone.sum()), len(edges), raw[:0] + bytes(np.frombuffer(raw, np.uint8)[~gone[:-1]])))
    return rows


def made_texts(seed):
    """Made-up prose with copies, near copies, shared passages and runs of one letter."""
    draw = random.Random(seed)
    words = ["the", "é", "river", "under", "a", "stone", "ß", "of", "light", "and"] + [f"w{i}" for i in range(40)]
    texts, passages = [], [" ".join(draw.choices(words, k=draw.randint(10, 40))) for _ in range(8)]
    for _ in range(60):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(draw.randint(1, 4))]
        parts.insert(0, draw.choice(passages + [""] * 4))
        parts += draw.choices([*passages, "=" * 250, "ab" * 90, ""], k=2)
        texts.append(" ".join(parts))
    for _ in range(20):
        words_ = draw.choice(texts).split(" ")
        words_[draw.randrange(len(words_))] = "changed"
        texts.append(" ".join(words_))
    return [*texts, texts[3], texts[3], "", "short"]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_equal_brute_force(spark, seed):
    texts = made_texts(seed)
    df = spark.createDataFrame([(i, t or None, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, n_bytes string").repartition(5)
    got = repeats.remove_repeats(df).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute(texts)


def test_repeats_of_odd_rows(spark):
    # Equal rows are one document; a null id comes first; equal ids count one after the other.
    long = " ".join(f"made{i}" for i in range(60))
    rows = [(None, long), (5, long), (5, long), (7, "other words " * 3 + "x" * 120), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(df).collect()}
    assert got == {(None, len(long), 0), (5, len(long), len(long)), (7, 156, 119), (7, 0, 0)}
    assert repeats.remove_repeats(df.filter("doc_id = 5")).agg({"n_removed": "sum"}).first()[0] == 0
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_family_merges_equal_sized_levels():
    draw, family, seen, lost = np.random.default_rng(1), repeats.Family(), {}, 0
    for batch in range(40):
        found = np.zeros(50, repeats.RUN)
        found["digest"] = found["anchor"] = draw.integers(0, 3000, 50)
        found["doc"], found["start"] = draw.permutation(40)[batch % 7], np.arange(50) + 50 * batch
        lost += sum(map(len, family.add(found)))
        for r in found.tolist():
            seen[r[0]] = min(seen.get(r[0], (99, 0)), (r[2], r[4]))
    sizes = [len(level) for _, level in family.levels]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:], strict=False)) and len(sizes) < 12
    kept = {r[0]: (r[2], r[4]) for _, level in family.levels for r in level.tolist()}
    assert kept == seen and lost == 40 * 50 - len(seen)


def test_chunks_of_a_long_text(monkeypatch):
    text = bytes(np.random.default_rng(2).integers(97, 105, 5000, np.uint8))
    whole = {w for r in repeats.runs(text, 100) for w in range(r["start"][0], r["start"][0] + r["count"].sum())}
    monkeypatch.setattr(repeats, "CHUNK", 700)
    parts = [w for r in repeats.runs(text, 100) for s, n in zip(r["start"], r["count"], strict=True)
             for w in range(s, s + n)]
    assert sorted(parts) == sorted(whole) == list(range(4901))
