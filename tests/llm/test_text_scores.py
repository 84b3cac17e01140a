"""Word scores of texts against plain counting, and columns that share a name with the operator's own."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from stubwise.llm import ppm


def tokens(text: str | None) -> list[str | None]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_word_scores_and_clashing_columns(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["The", "the", "\u00c9t\u00e9", "b\u00a0c", "x,", "Y"], k=draw.randint(0, 12)))
             for _ in range(30)]
    texts += [None, "", " \n", texts[0], "unseen words only"]
    names = ["row", "_row", "_base", "base", "key", "n", "copies", "kind", "score"]
    rows = [(i, t, *[f"{name} {i}" for name in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, " + ", ".join(f"{name} string" for name in names))
    training = texts[:25]
    got = ppm.score_texts(docs, docs.filter("id < 25")).collect()

    counts = Counter(t for text in training for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    assert sorted(r.id for r in got) == list(range(len(texts)))
    for r in got:
        found = tokens(texts[r.id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in found))
        assert isinstance(r.score, float) and r.score <= 0
        assert all(r[name] == f"{name} {r.id}" for name in names[:-1])
