"""Prefix trie of conversations: which openings they share, and what that saves.

A node is a distinct sequence of first turns (role and text); the root is the
empty one.  Conversations are sorted by the digests of their turns, so the
members of a node stand next to each other, those that end there first, and the
length of the common prefix (LCP) of neighbours tells where a node begins and
ends.  Each candidate prefix finds its members by itself: a binary search to the
left and one to the right over a sparse table of range minima of the LCPs.  What
is counted below a node (leaves, repeated words) is a difference of running sums.

The sorted rows are handled in blocks of one Arrow batch.  A node that spans
blocks gives a piece in each, and the pieces are added up, so no task sees more
than a block, whatever part of the conversations share an opening.  A
conversation travels as 24 bytes a turn; its texts do not move.

A null role or text counts as empty, a null turn number comes first, turns of
equal number are taken in a fixed order that depends on their content, and turns
without a conversation id belong to no conversation.  Equal rows are turns of
their own.  Other columns are ignored, and an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.llm.texts import words
from stubwise.operators.ordering import previous_in_order
from stubwise.session import materialize, ship_package

DIGEST = 16

PIECES = ("node binary, parent binary, depth long, members long, conv_id long, leaves long, shared_words long, "
          "words_before long, ends string")


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level k holds the least of each 2^k neighbours."""
    levels, width = [values], 1
    while 2 * width <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
        width *= 2
    return levels


def extents(lcps: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with row ``at``, for many
    candidates at once; ``lcps`` is the sparse table of each row's LCP with the
    row before it."""
    left, right, last = at.copy(), at.copy(), len(lcps[0]) - 1
    for level in range(len(lcps) - 1, -1, -1):
        step, least = 1 << level, lcps[level]
        ahead = np.minimum(right + 1, len(least) - 1)
        right += np.where((right + step <= last) & (least[ahead] >= depth), step, 0)
        behind = np.maximum(left - step + 1, 0)
        left -= np.where((left - step >= 0) & (least[np.minimum(behind, len(least) - 1)] >= depth), step, 0)
    return left, right


def common_turns(a: bytes | None, b: bytes) -> int:
    """Equal first turns of two keys; -1 where nothing comes before."""
    if a is None:
        return -1
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    x, y = (np.frombuffer(k, "<u8", n // 8) for k in (a, b))
    return int(np.argmax(x != y)) * 8 // DIGEST


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes found in each block of the sorted conversations (conv_id, key, words, prior)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, keys, counts, priors = (c.to_pylist() for c in batch.columns)
        n, length = len(ids), np.array([len(k) // DIGEST for k in keys])
        before = np.array([-1 if p is None else len(p) // DIGEST for p in priors])
        lcp = np.array([common_turns(p, k) for p, k in zip(priors, keys, strict=True)])
        sums = [np.concatenate([[0], np.cumsum(np.array(c, np.int64))]).astype(np.int64) for c in counts]
        # Each row's share in what lies below the nodes that it and its neighbour are in.
        fresh = (lcp < length).astype(np.int64) - ((lcp == before) & (length > lcp))
        shared = np.array([s[max(k, 0)] for s, k in zip(sums, lcp, strict=True)], np.int64)
        # A row opens the nodes deeper than its LCP; the first of a block also stands for those it continues.
        start = lcp + 1
        start[0] = 0
        at = np.repeat(np.arange(n), length - start + 1)
        depth = np.concatenate([np.arange(a, b + 1) for a, b in zip(start, length, strict=True)])
        left, right = extents(minima(lcp), at, depth)
        size = right - left + 1
        least, level = minima(np.array(ids, np.int64)), np.frexp(size)[1] - 1
        smallest = np.array([min(least[k][a], least[k][b - (1 << k) + 1])
                             for k, a, b in zip(level, left, right, strict=True)], np.int64)
        continued = depth <= lcp[left]
        leaves, repeats = (np.cumsum(v)[right] - np.cumsum(v)[left] + np.where(continued, v[left], 0)
                           for v in (fresh, shared))
        # Equal conversations follow each other in order of their ids.
        breaks = np.append(np.flatnonzero((lcp != length) | (before != length)), n)
        run_end = breaks[np.searchsorted(breaks, np.arange(n), "right")]
        nodes, parents, ends = [], [], []
        for row in range(n):
            path, above = hashlib.blake2b(digest_size=DIGEST), None
            for d in range(length[row] + 1):
                if d:
                    above = here
                    path.update(keys[row][(d - 1) * DIGEST:d * DIGEST])
                here = path.digest()
                if d >= start[row]:
                    nodes.append(here)
                    parents.append(above)
                    ends.append(",".join(map(str, ids[row:run_end[row]])) if d == length[row] else None)
        words_before = np.array([sums[r][max(d - 1, 0)] for r, d in zip(at, depth, strict=True)], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
             *[pa.array(np.asarray(v, np.int64)) for v in (depth, size, smallest, leaves, repeats, words_before)],
             pa.array(ends, pa.string())],
            names=[c.split()[0] for c in PIECES.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name conversations (conv_id) that have no turns.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the parent
    (null for the root); ``n_convs`` counts members, ``n_children`` the nodes one
    turn longer, ``n_leaves`` the childless nodes at or below the node.
    ``saved_tokens`` is the number of words that need not be read again when
    every node at or below this one is read once instead of once per member.
    ``ends_sha256`` is the digest of the ids of the members that end here,
    ascending and joined by commas.
    """
    ship_package()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(
            F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
            F.size(words(text)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    keys = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.words").alias("words")))
    neighbours = (previous_in_order(keys, [], ["key", "conv_id"], {"key": "prior"})
                  .select("conv_id", "key", "words", "prior")
                  .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))
    found = neighbours.mapInArrow(pieces, PIECES)
    # Pieces of one node that hold ends are in order of their least id.
    ends = F.array_sort(F.collect_list(F.when(F.col("ends").isNotNull(), F.struct(
        F.substring_index("ends", ",", 1).cast("long").alias("first"), "ends"))))
    nodes = materialize(found.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("members").alias("n_convs"), (F.sum("leaves") + 1).alias("n_leaves"),
        (F.sum("shared_words") - (F.sum("members") - 1) * F.min("words_before")).alias("saved_tokens"),
        F.sha2(F.array_join(F.transform(ends, lambda e: e["ends"]), ",").cast("binary"), 256).alias("ends_sha256")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", "ends_sha256"))
