"""Repair of the turn structure of conversations by generalised LR parsing.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn, or nothing at all.  Every turn may be kept (free),
given the role user or assistant (2) or deleted (3); turns with an empty text
may be inserted anywhere (2).  Blank turns and repeats must go, and a kept turn
that breaks off in the middle of a sentence costs 1 more.

The parser follows all repairs at once over a graph-structured stack: each node
is a parser state on top of the node it grew from, and stacks whose tops are in
the same state are merged, keeping the one of least (cost, audit), where the
audit is the string of edit initials (K, R, D, I).  The grammar needs four
states, so at most four tops live at a time, however long the conversation is.

Rows are sorted by conversation and stream through the tasks: one conversation
is never held as a whole.  A task keeps 16 bytes a turn to know repeats and the
audit, since the digest of the repaired text is carried along by each top.

A null role or text reads as one space, and a null turn number comes first.
Turns of equal number are taken in order of role and text.  Rows with a null id
are one conversation.  An empty table gives an empty table; other columns than
the four named below are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.llm.texts import SPACE
from stubwise.session import ship_package

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

#: Parser states: nothing read, a system turn, a user turn, a finished pair.
START, SYSTEM, USER, PAIR = range(4)
#: State after a turn whose role starts with this letter.
SHIFT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
#: The one role that can be inserted or assigned in each state.
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", PAIR: "user"}
ACCEPTED = (START, PAIR)

LAST_CHARACTER = re.compile(f"[^{SPACE}](?=[{SPACE}]*\\Z)")

COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class Top(NamedTuple):
    """A stack top: its cost, its place among the tops in order of their audits,
    the edits that led to it (linked to those before), and the digest of the
    repaired turns so far (None before the first)."""

    cost: int
    place: int
    edits: tuple | None
    digest: Any


def insertions(state: int) -> Iterator[tuple[int, tuple[str, ...]]]:
    """States reached by inserting no, one or two turns, with their roles.  A
    third insertion leads to no state that fewer do not reach."""
    roles: tuple[str, ...] = ()
    for _ in range(3):
        yield state, roles
        role = EXPECTED[state]
        roles, state = (*roles, role), SHIFT[state][role[0]]


def extended(digest: Any, turns: list[str]) -> Any:
    """The digest with further turns, one per line."""
    for turn in turns:
        if digest is None:
            digest = hashlib.sha256()
        else:
            digest = digest.copy()
            digest.update(b"\n")
        digest.update(turn.encode("utf-8", "surrogatepass"))
    return digest


class Parser:
    """Reads the turns of one conversation and keeps the best repair of each state."""

    def __init__(self) -> None:
        self.tops = {START: Top(0, 0, None, None)}

    def read(self, role: str, text: str, removed: bool, cut_off: bool) -> None:
        """Take one more turn; ``removed`` turns must be deleted."""
        best: dict[int, tuple] = {}

        def offer(state: int, cost: int, top: Top, inserted: tuple[str, ...], edit: str, kept: str | None) -> None:
            # Audits of different tops differ before their ends, so the order of
            # the tops decides, and the new edits only among those of one top.
            key = (cost, top.place, "I" * len(inserted) + edit)
            if state not in best or key < best[state][0]:
                best[state] = (key, top, inserted, kept)

        for below, top in self.tops.items():
            for state, inserted in insertions(below):
                cost = top.cost + INSERT * len(inserted)
                offer(state, cost + DELETE, top, inserted, "D", None)
                if removed:
                    continue
                after = SHIFT[state].get(role[:1])
                if after is not None:
                    offer(after, cost + KEEP + CUT_OFF * cut_off, top, inserted, "K", role)
                given = EXPECTED[state]
                offer(SHIFT[state][given[0]], cost + REROLE + CUT_OFF * cut_off, top, inserted, "R", given)
        places = {key: i for i, key in enumerate(sorted({b[0][1:] for b in best.values()}))}
        self.tops = {
            state: Top(key[0], places[key[1:]], (top.edits, key[2]), extended(
                top.digest, [f"{r}:" for r in inserted] + ([] if kept is None else [f"{kept}:{text}"])))
            for state, (key, top, inserted, kept) in best.items()}

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the best repair of all turns read."""
        cost, _, added, top, inserted = min(
            (top.cost + INSERT * len(inserted), top.place, "I" * len(inserted), top, inserted)
            for below, top in self.tops.items() for state, inserted in insertions(below) if state in ACCEPTED)
        digest = extended(top.digest, [f"{r}:" for r in inserted]) or hashlib.sha256()
        edits, parts = top.edits, [added]
        while edits is not None:
            edits, part = edits
            parts.append(part)
        return cost, "".join(reversed(parts)), digest.hexdigest()


class Conversation:
    """Counts faults turn by turn and passes the turns to the parser."""

    def __init__(self) -> None:
        self.parser = Parser()
        self.seen: set[bytes] = set()
        self.first = self.last = self.initial = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        end = LAST_CHARACTER.search(text.rstrip(SPACE))
        blank, duplicate = end is None, end is not None and key in self.seen
        cut_off = not blank and not duplicate and end.group() not in ".!?"
        self.seen.add(key)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += cut_off
        self.parser.read(role, text, blank or duplicate, cut_off)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.parser.result())


def repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted stream of turns."""
    current, talk = None, None
    for batch in batches:
        rows = []
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if talk is None or conv_id != current:
                if talk is not None:
                    rows.append((current, *talk.row()))
                current, talk = conv_id, Conversation()
            talk.read(turn, role, text)
        yield records(rows, schema)
    if talk is not None:
        yield records([(current, *talk.row())], schema)


def records(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbours whose roles cannot follow each other.  ``cost`` and ``audit``
    describe the cheapest repair, and ``repaired_sha256`` is the digest of its
    turns, written as ``role:text`` and joined by line ends.
    """
    ship_package()
    order = ["conv_id", "turn", "role", "text"]
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id").sortWithinPartitions(*order))
    number, string = pa.int64(), pa.string()
    schema = pa.schema([("conv_id", number), *[(c, number) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", string), ("repaired_sha256", string)])
    return rows.mapInArrow(lambda batches: repaired(batches, schema), f"conv_id long, {COLUMNS}")
