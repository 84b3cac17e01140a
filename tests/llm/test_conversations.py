"""Repair of conversations and their prefix trie, against brute force over
small made-up chats."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from stubwise.llm.conversation_trie import prefix_trie
from stubwise.llm.turn_repair import repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows):
    """Try every string of edits with up to two insertions in a row."""
    best = None
    gaps = [[""], ["I"], ["I", "I"]]
    choices = [["D"] if removed else ["D", "K", "R"] for _, _, removed, _ in rows]
    for inserted in itertools.product(gaps, repeat=len(rows) + 1):
        for edits in itertools.product(*choices):
            audit = "".join("".join(a) + b for a, b in zip(inserted, [*edits, ""], strict=True))
            cost = 2 * audit.count("I") + 2 * audit.count("R") + 3 * audit.count("D") + sum(
                cut for (_, _, _, cut), e in zip(rows, edits, strict=True) if e != "D")
            if best is not None and (cost, audit) >= best[0]:
                continue
            for roles in itertools.product(("user", "assistant"), repeat=audit.count("I") + audit.count("R")):
                given, left, turns = iter(roles), iter(rows), []
                for e in audit:
                    if e == "I":
                        turns.append((next(given), ""))
                        continue
                    role, text, _, _ = next(left)
                    if e != "D":
                        turns.append((role if e == "K" else next(given), text))
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
                    best = ((cost, audit), turns)
                    break
    return best


def expected(turns):
    rows, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    for _, role, text in turns:
        kind = ("blank" if not text.split() else "duplicate" if (role, text) in seen
                else "truncated" if text.split()[-1][-1] not in ".!?" else None)
        seen.add((role, text))
        if kind:
            faults[kind] += 1
        rows.append((role, text, kind in ("blank", "duplicate"), kind == "truncated"))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    (cost, audit), kept = cheapest(rows)
    return (gaps, *faults.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


def chats(draw, count, longest):
    """Invented chats with every fault, null fields and repeated rows."""
    made = {}
    for c in range(count):
        n = draw.randint(1, longest)
        rows = [(draw.choice([None, *range(6)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]),
                 draw.choice(["Yes.", "Is it?", "cut off", " ", None, "Fine!\n", "é."])) for _ in range(n)]
        made[c] = rows + rows[:draw.randint(0, 1)] if n < longest else rows
    return made


def test_repair_is_the_cheapest(spark):
    made = chats(random.Random(3), 150, 4)
    df = spark.createDataFrame([(c, *r, "x") for c, rows in made.items() for r in rows], TURNS)
    got = {r.conv_id: tuple(r)[1:] for r in repair(df).collect()}
    assert got == {c: expected(rows) for c, rows in made.items()}
    assert repair(df.limit(0)).count() == 0


def test_repair_of_a_long_conversation(spark):
    # Made up: 40,000 blank turns in the middle, all of them to be deleted.
    rows = [(None, 0, "user", "Hi.", "")] + [(None, i, "user", " ", "") for i in range(1, 40_000)]
    rows += [(None, 40_000, "assistant", "Hello.", "")]
    found = repair(spark.createDataFrame(rows, TURNS)).collect()[0]
    assert (found.conv_id, found.blank, found.cost) == (None, 39_999, 3 * 39_999)
    assert found.audit == "K" + "D" * 39_999 + "K"


def brute_trie(talks):
    """Nodes as sets of members, for conversations given as lists of (role, text)."""
    nodes = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = sorted(c for c in members if len(talks[c]) == len(node))
        rows.append((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [3, 10_000])
def test_trie_equals_brute_force(spark, block):
    draw = random.Random(block)
    talks = {c * 7: [(draw.choice("ua"), draw.choice(["a b", "c", ""])) for _ in range(draw.randint(0, 5))]
             for c in range(160)}
    talks |= {c: [("u", "same words here")] * 4 for c in range(2000, 2050)}  # many copies over several blocks
    rows = [(c, i or None, r or None, x or None, "x") for c, t in talks.items() for i, (r, x) in enumerate(t)]
    df = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in [*talks, 7, 7]], "conv_id long")
    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        got = sorted((tuple(r) for r in prefix_trie(df, ids).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)
    assert got == brute_trie(talks)


def test_trie_of_odd_rows(spark):
    df = spark.createDataFrame([(None, 0, "user", "lost", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", "")], TURNS)
    assert [(r.conv_id, r.depth, r.n_convs) for r in prefix_trie(df).orderBy("depth").collect()] == [
        (1, 0, 1), (1, 1, 1), (1, 2, 1)]
    assert prefix_trie(df.limit(0)).count() == 0
