"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts, up to four bytes deep, with the counts of
the bytes that follow.  A byte is predicted from its longest known context; if
it never followed there, an escape probability is paid and the next shorter
context is asked, in which the bytes already ruled out are excluded.  The sum
over a text is its log probability.

Every training text is counted, in Spark, and every node of the trie is kept.
The table of nodes grows with the corpus.  The probabilities of its most
frequent byte strings are sent to every task, which settles most bytes of a
text; the other strings are priced once each, next to their part of the trie,
and joined.

Texts are read as their words, joined by one space and closed by a line feed,
with A-Z in lower case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.texts import fold, share, shared, table
from stubwise.session import materialize, ship_package

DEPTH = 4
SHORT = 3
FREQUENT_STRING = 2.0 ** -21
FREQUENT_WORD = 2.0 ** -20
BLOCK = 1 << 22
END = b"\n"


class Index:
    """Positions of keys in a sorted array; mostly one probe each."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(10, int(len(keys)).bit_length() + 2))
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys), dtype=np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted key, -1 where there is none."""
        if not len(self.keys):
            return np.full(len(wanted), -1, np.int32)
        at = self.slots[self._slot(wanted)]
        lost = np.flatnonzero((at >= 0) & (self.keys[at] != wanted))
        if len(lost):  # the slot went to another key
            place = np.minimum(np.searchsorted(self.keys, wanted[lost]), len(self.keys) - 1)
            at[lost] = np.where(self.keys[place] == wanted[lost], place, -1)
        return at


def low(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    """The last ``n_bytes`` bytes of packed byte strings."""
    return grams & np.uint64((1 << (8 * n_bytes)) - 1)


class Trie:
    """Counts of byte strings of 1 to DEPTH + 1 bytes, ready for scoring.

    ``levels[k]`` is (packed strings, counts): k bytes of context and the byte
    that followed.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.strings, self.log_count = [], []
        self.contexts, self.own, self.below = [], [], []
        for k, (keys, counts) in enumerate(levels):
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(float)
            first = np.flatnonzero(np.append(True, keys[1:] >> np.uint64(8) != keys[:-1] >> np.uint64(8))[:len(keys)])
            context = keys[first] >> np.uint64(8)
            which = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
            total = np.bincount(which, counts, len(first))
            kinds = np.bincount(which, minlength=len(first))
            self.own.append((np.log10(total + kinds), np.log10(kinds)))
            if k:
                # The next shorter context without the bytes that followed here.
                shorter = self.contexts[k - 1].find(low(context, k - 1))
                ruled_out = np.bincount(which, previous[self.strings[k - 1].find(low(keys, k))], len(first))
                rest = np.maximum(totals[shorter] - ruled_out, 0)
                missing = np.maximum(variety[shorter] - kinds, 1)
                self.below.append((np.log10(rest + missing), np.log10(missing)))
            else:
                self.below.append((np.zeros(len(first)), np.zeros(len(first))))
                self.fresh = -np.log10(max(256 - len(keys), 1))
            self.strings.append(Index(keys))
            self.contexts.append(Index(context))
            self.log_count.append(np.log10(counts))
            previous, totals, variety = counts, total, kinds
        top = self.contexts[-1].find(self.strings[-1].keys >> np.uint64(8))
        self.direct = self.log_count[-1] - self.own[-1][0][top]

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after the others."""
        at = self.strings[-1].find(grams)
        out = np.where(at >= 0, self.direct[at] if len(self.direct) else 0.0, 0.0)
        left = np.flatnonzero(at < 0)
        above = np.full(len(left), -1, np.int64)  # longer context that ruled bytes out
        for k in range(len(self.strings) - 1, -1, -1):
            if not len(left):
                return out
            mine = grams[left]
            context = self.contexts[k].find(low(mine >> np.uint64(8), k))
            known = context >= 0
            whole, escape = (np.where(known, x[context], 0.0) if len(x) else np.zeros(len(left)) for x in self.own[k])
            if k + 1 < len(self.strings) and len(self.below[k + 1][0]):
                whole, escape = (np.where(above >= 0, x[above], y) for x, y in
                                 zip(self.below[k + 1], (whole, escape), strict=True))
            at = self.strings[k].find(low(mine, k + 1))
            hit = at >= 0
            out[left[hit]] += self.log_count[k][at[hit]] - whole[hit]
            out[left[~hit]] += np.where(known, escape - whole, 0.0)[~hit]
            left, above = left[~hit], context[~hit].astype(np.int64)
        out[left] += self.fresh
        return out


def packed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the closed texts, the byte with its DEPTH predecessors
    (line feeds before the start), and how many bytes each text has."""
    pad = END * DEPTH
    joined = np.frombuffer(b"".join(pad + t + END for t in texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) + 1 for t in texts])
    grams = np.zeros(len(joined) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        grams = (grams << np.uint64(8)) | joined[k:k + len(grams)]
    starts = np.cumsum(sizes + DEPTH) - (sizes + DEPTH)
    inside = np.ones(len(grams) + DEPTH, bool)
    for k in range(DEPTH):
        inside[starts + k - DEPTH + len(inside) * (starts + k < DEPTH)] = False
    return grams[inside[:len(grams)]], sizes


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Batches of at most about BLOCK characters, with the words of each text."""
    for batch in batches:
        size, start = 0, 0
        values = batch.column(column).to_pylist()
        for i, value in enumerate(values):
            size += len(value or "") + 1
            if size >= BLOCK or i == len(values) - 1:
                yield (batch.slice(start, i + 1 - start),
                       [(v or "").encode("utf-8", "surrogatepass").lower().split() for v in values[start:i + 1]])
                size, start = 0, i + 1


def tally(groups: list[Counter]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and counts of several counters, and the counter of each."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    sizes = [len(g) for g in groups]
    hashes = np.fromiter((digest(w) for g in groups for w in g), np.uint64, sum(sizes))
    counts = np.fromiter((n for g in groups for n in g.values()), np.int64, sum(sizes))
    return hashes, counts, np.repeat(np.arange(len(groups)), sizes)


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts over all texts: rows (kind, key, n), where kind 0 are words (and
    the end of a text) by hash and kind 1 strings of DEPTH + 1 bytes."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in blocks(batches, "text"):
            words: Counter = Counter()
            for w in found:
                words.update(w)
            words[END] += len(found)
            hashes, n, _ = tally([words])
            grams, m = np.unique(packed([b" ".join(w) for w in found])[0], return_counts=True)
            for kind, keys, counts in ((0, hashes, n), (1, grams, m)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                     pa.array(counts.astype(np.int64))], names=["kind", "key", "n"])

    return texts.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"))


def frequent_strings(strings: DataFrame, n_bytes: int) -> tuple[Index, np.ndarray]:
    """The strings (key, n) that end at one in 2^21 of ``n_bytes`` positions or
    more, and the log10 probability of their last byte."""
    context = F.shiftright("key", 8)
    around = strings.groupBy(context.alias("context")).agg((F.sum("n") + F.count(F.lit(1))).alias("whole"))
    found = (strings.filter(F.col("n") >= n_bytes * FREQUENT_STRING).withColumn("context", context)
             .join(around, "context").select("key", "n", "whole").toPandas().sort_values("key"))
    n, whole = (found[c].to_numpy().astype(float) for c in ("n", "whole"))
    return Index(found["key"].to_numpy().astype(np.uint64)), np.log10(n) - np.log10(whole)


def price_strings(asked: DataFrame, strings: DataFrame) -> DataFrame:
    """Rows (key, log) with the log10 probability of the last byte of each
    string in ``asked`` (key), under the trie of all ``strings`` (key, n).

    A string is priced from the nodes that share the last SHORT bytes of its
    context, so these are brought together.  The strings of up to SHORT bytes,
    whose number depends on the alphabet, are sent along.
    """
    short = strings.groupBy(F.col("key").bitwiseAND(F.lit((1 << (8 * SHORT)) - 1)).alias("key")).agg(
        F.sum("n").alias("n")).toPandas()
    handle = share(strings.sparkSession, (short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy().astype(float)))

    def level(keys: np.ndarray, counts: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        found, which = np.unique(low(keys, n_bytes), return_inverse=True)
        return found, np.bincount(which, counts, len(found))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy().astype(np.uint64), b.column("n").to_numpy()) for b in batches]
        if not parts:
            return
        keys, n = (np.concatenate(c) for c in zip(*parts, strict=True))
        wanted, keys, n = keys[n == 0], keys[n > 0], n[n > 0]
        if len(wanted):
            trie = Trie([level(*shared(handle), k + 1) for k in range(SHORT)]
                        + [level(keys, n, k + 1) for k in range(SHORT, DEPTH + 1)])
            yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(trie.score(wanted))],
                                             names=["key", "log"])

    together = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * SHORT)) - 1))
    return (strings.select("key", "n").unionAll(asked.select("key", F.lit(0).cast("long").alias("n")))
            .repartition(together).mapInArrow(price, "key long, log double"))


def score_texts(df: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with these columns added.

    * ``score``: log10 probability of the text under the trie.
    * ``n_tokens``, ``n_known``: tokens (words and one end), and those of them
      that occur in ``training`` (a table with column ``text``).
    * ``train_tokens``: tokens in ``training``.
    * ``base_score``: log10 probability under smoothed word frequencies.

    Frequent words (one in 2^20 tokens or more) and byte strings are looked up
    in each task; the others are joined.  A null text counts as
    empty, repeated rows are scored alike, and with nothing to learn from
    every byte has the same probability.  A column of ``df`` that has one of these
    names gives way; all others stay, whatever their names.
    """
    ship_package()
    counts = materialize(count_corpus(training))
    size = {r["kind"]: r for r in counts.groupBy("kind").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()}
    total, distinct = (size[0]["n"], size[0]["distinct"]) if size else (0, 0)
    strings = counts.filter("kind = 1").select("key", "n")
    usual, log_p = frequent_strings(strings, size[1]["n"] if size else 0)
    words = counts.filter("kind = 0").select("key", F.col("n").alias("c"))
    often = words.filter(F.col("c") >= total * FREQUENT_WORD).toPandas()
    order = np.argsort(often["key"].to_numpy().astype(np.int64).view(np.uint64))
    frequent = Index(often["key"].to_numpy().astype(np.int64).view(np.uint64)[order])
    log_c = np.log10(often["c"].to_numpy().astype(float)[order] + 0.1)
    handle = share(df.sparkSession, (usual, log_p, frequent, log_c))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, log_p, frequent, log_c = shared(handle)
        for rows, found in blocks(batches, "text"):
            grams, sizes = packed([b" ".join(w) for w in found])
            ends = np.cumsum(sizes)
            at = usual.find(grams)
            settled = at >= 0
            logs = np.zeros(len(grams))
            logs[settled] = log_p[at[settled]]
            logs = np.add.reduceat(logs, ends - sizes)
            # Text and string in one number: a block has fewer than 2^24 texts.
            left = np.repeat(np.arange(len(found), dtype=np.uint64), sizes)[~settled] << np.uint64(40) | grams[~settled]
            left, times = np.unique(left, return_counts=True)
            hashes, n, owner = tally([Counter([*w, END]) for w in found])
            at = frequent.find(hashes)
            known = at >= 0
            base = np.bincount(owner[known], n[known] * log_c[at[known]], len(found))
            seen = np.bincount(owner[known], n[known], len(found)).astype(np.int64)
            row = rows.column("row").to_numpy()
            # One row for the text, then one for each of its rarer words and byte strings.
            rare = int((~known).sum())
            rest = np.zeros(rare + len(left), np.int64)
            columns = {
                "row": np.concatenate([row, row[owner[~known]], row[(left >> np.uint64(40)).astype(np.int64)]]),
                "kind": np.repeat(np.array([0, 1], np.int32), [len(found) + rare, len(left)]),
                # The text's own row counts no word, so any key will do; spread them.
                "key": np.concatenate([row ^ np.arange(len(row)), hashes[~known].view(np.int64),
                                       low(left, DEPTH + 1).view(np.int64)]),
                "copies": np.concatenate([np.ones(len(found), np.int64), rest]),
                "n": np.concatenate([np.zeros(len(found), np.int64), n[~known], times]),
                "tokens": np.concatenate([[len(w) + 1 for w in found], rest]).astype(np.int64),
                "known": np.concatenate([seen, rest]),
                "base": np.concatenate([base, rest.astype(float)]),
                "score": np.concatenate([logs, rest.astype(float)]),
            }
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    # Scores depend on the text alone, so its hash names the row and copies
    # are averaged.
    named = F.xxhash64(F.coalesce(df[text], F.lit("")))
    parts = materialize(df.select(named.alias("row"), df[text].alias("text")).mapInArrow(
        score, "row long, kind int, key long, copies long, n long, tokens long, known long, base double, score double"))
    asked = parts.filter("kind = 1").select("key").distinct()
    learned = words.select(F.lit(0).alias("kind"), "key", F.log10(F.col("c") + 0.1).alias("log")).unionAll(
        price_strings(asked, strings).select(F.lit(1).alias("kind"), "key", "log"))
    word = F.col("kind") == 0
    sums = (parts.join(learned, ["kind", "key"], "left").groupBy("row").agg(
        F.sum("copies").alias("copies"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("score") + F.when(word, 0.0).otherwise(F.col("n") * F.col("log"))).alias("score"),
        F.sum(F.col("known") + F.when(word & F.col("log").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(word, F.col("n") * F.coalesce("log", F.log10(F.lit(0.1)))).otherwise(0.0))
        .alias("base"))
        .select("row", *[(F.col(c) / F.col("copies")).alias(c) for c in ("score", "base")],
                *[F.expr(f"{c} div copies").alias(c) for c in ("n_tokens", "n_known")]))
    norm = F.log10(F.lit(total + 0.1 * (distinct + 1)))
    added = {"score": sums["score"], "n_tokens": sums["n_tokens"], "n_known": sums["n_known"],
             "train_tokens": F.lit(total).cast("long"), "base_score": sums["base"] - sums["n_tokens"] * norm}
    return df.join(sums, named == sums["row"]).select(
        *[df[c] for c in df.columns if c != text and c not in added], *[c.alias(name) for name, c in added.items()])


def document_scores(spark: SparkSession, tables_dir: str, folds: int = 10) -> DataFrame:
    """Scores of every document under a model of those outside fold 0."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), folds) == 0
    return score_texts(docs.withColumn("held_out", held_out), docs.filter(~held_out))
