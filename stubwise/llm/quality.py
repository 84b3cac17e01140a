"""Quality rules as a short-circuit cascade.

Each rule is a boolean column that rejects a text.  A bounded sample of the
rows gives every rule's cost (seconds to evaluate it alone) and selectivity
(share of rows it rejects); rules that reject most per second run first, and a
row that one rule rejects is not looked at by the later ones.  The order
changes the work, never the verdict.

Everything is a DataFrame expression: no shuffle, no Python per row, and a
lost executor costs only its own partitions.  A null or empty text has zero
words and fails the base rule; repeated rows are judged alike.
"""

from __future__ import annotations

import string
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.texts import SPACE, let, table, without, words
from stubwise.session import materialize

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named boolean column over a text column; true rejects the row."""

    name: str
    rejects: Column


def repeated_words(ws: Column) -> Column:
    """Number of words that lie in five-word windows found twice or more.

    Windows are compared by 64-bit hash.  Only texts with a repeated window
    sort their hashes; sorted neighbours that agree are repeats, and the gaps
    between the start positions of repeats give the words they cover.
    """
    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def starts(ordered: Column) -> Column:
        hits = F.filter(ordered, lambda e, i: F.coalesce(
            e["h"] == F.get(ordered, i - 1)["h"], F.lit(False)) | F.coalesce(
            e["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        return F.array_sort(F.transform(hits, lambda e: e["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(pairs), lambda s: let(starts(s), covered)))

    windows = F.transform(F.sequence(F.lit(0), F.size(ws) - WINDOW), lambda i: F.xxhash64(
        *[F.get(ws, i + k) for k in range(WINDOW)]))
    return F.when(F.size(ws) <= WINDOW, 0).otherwise(let(windows, count))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the base measures of a text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines``,
    ``n_repeat_words`` (long) and ``base_failed`` (under ten words, or over a
    fifth of them repeated).  Columns of these names are replaced."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: without(line, SPACE) != "")

    def measures(ws: Column) -> Column:
        return let(lines, lambda x: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(without(t, SPACE)).cast("long").alias("word_chars"),
            (F.length(t) - F.length(without(t, "#*$%&|<>"))).cast("long").alias("n_symbols"),
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(ws).cast("long").alias("n_repeat_words")))

    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    # Generated columns are computed once; a projection would be merged into
    # each later expression that uses one.
    out = df.drop(*added).select("*", F.inline(F.array(let(words(t), measures))))
    return out.withColumn("base_failed", (F.col("n_words") < 10)
                          | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def standard_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose, over the measures of a text and the text.

    * ``symbols``: over one symbol of ``#*$%&|<>`` per ten words.
    * ``word_length``: mean word length outside 2 to 15 characters.
    * ``repeated_lines``: over half of the lines repeat an earlier one.
    * ``stutter``: over a fifth of the words equal the word before.
    * ``no_letters``: over half of the characters of words are digits or ASCII
      punctuation.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    stutter = let(words(t), lambda ws: 5 * F.size(F.filter(
        ws, lambda w, i: F.coalesce(w == F.get(ws, i - 1), F.lit(False)))) > F.size(ws))
    letters = F.length(without(t, SPACE + string.digits + string.punctuation))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words"))
             | (F.col("word_chars") > 15 * F.col("n_words"))),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("stutter", stutter),
        Rule("no_letters", 2 * letters < F.col("word_chars")),
    ]


def rule_order(df: DataFrame, rules: list[Rule], text: str = "text",
               sample_rows: int = 2000) -> list[Rule]:
    """Rules by rejections per second on a sample, best first.

    The sample is about ``sample_rows`` rows, drawn over all partitions; it
    decides only the order.  An empty table leaves the order as given.
    """
    share = min(1.0, sample_rows / max(df.count(), 1))
    sample = materialize(measure(df.sample(share, seed=7), text))

    def seconds(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - start, rejected

    floor = min(seconds(F.octet_length(text) < 0)[0] for _ in range(2))
    gain = {}
    for rule in rules:
        cost, rejected = seconds(rule.rejects)
        gain[rule.name] = rejected / max(cost - floor, 1e-3)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(rules: list[Rule]) -> Column:
    """True unless some rule rejects; a rule runs only if all before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects, F.lit(False)), False).otherwise(verdict)
    return verdict


def judge(df: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """The rows with their base measures and ``kept``: whether the text passes
    the base rule and the whole cascade."""
    ordered = rule_order(df, standard_rules(text) if rules is None else rules, text)
    return measure(df, text).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(cascade(ordered)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs).drop("text", "n_lines")
