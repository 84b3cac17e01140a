"""Captured test runs: summaries, verdicts, trends and per-test history.

Runs re-delivered with the same run_id are identical.  Output is summarized
where it is read, and one of the narrow rows per run_id is kept after that, so
captured output is never sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.functions.paths import FILE_EXCLUDED_DIRS, has_component_in, proper_prefixes
from stubwise.functions.text import ascii_digits, summary_line
from stubwise.operators.ordering import previous_in_order

# Summary words counted by test_run_counts, and the spellings that count for each.
COUNT_WORDS = {
    "passed": ("passed",), "failed": ("failed",), "skipped": ("skipped",),
    "deselected": ("deselected",), "xfailed": ("xfailed",), "xpassed": ("xpassed",),
    "errors": ("error", "errors"), "warnings": ("warning", "warnings"),
}


OUTPUT = ("stdout", "stderr")


def one_per_run(logs: DataFrame) -> DataFrame:
    """One row per run_id, without the captured output."""
    return logs.drop(*OUTPUT).dropDuplicates(["run_id"])


def summarized(logs: DataFrame) -> DataFrame:
    """Logs with ``summary`` and ``passed`` instead of the captured output."""
    return (logs.withColumn("summary", summary_line(F.col("stdout"), F.col("stderr")))
            .withColumn("passed", F.coalesce(F.col("return_code") == 0, F.lit(False))).drop(*OUTPUT))


def summarize_test_runs(logs: DataFrame) -> DataFrame:
    """Per run: the last summary-looking output line and the exit-code verdict."""
    return one_per_run(summarized(logs)).select("run_id", "repo", "lib_path", "test_id", "summary", "passed")


def _single_tests(logs: DataFrame) -> DataFrame:
    return one_per_run(summarized(logs.filter(F.col("test_id").isNotNull())))


def test_run_counts(summaries: DataFrame) -> DataFrame:
    """Outcome counts and seconds parsed from each run's summary line."""
    s = ascii_digits(F.col("summary"))
    pairs = F.regexp_extract_all(s, F.lit(r"(\d+) (\p{L}+)"), 0)
    parsed = F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, " ", 1).try_cast("decimal(38,0)").alias("n"),
        F.substring_index(p, " ", -1).alias("w")))
    cols = []
    for out, words in COUNT_WORDS.items():
        picked = F.filter(parsed, lambda x: x["w"].isin(list(words)))
        total = F.aggregate(picked, F.lit(0).cast("decimal(38,0)"),
                            lambda acc, x: F.try_add(acc, x["n"]))
        cols.append(total.try_cast("bigint").alias(out))
    secs = F.regexp_extract_all(s, F.lit(r" in (\d+(?:\.\d+)?)s"), 1)
    seconds = F.when(F.size(secs) > 0, F.element_at(secs, -1).try_cast("double"))
    return summaries.select("run_id", *cols, seconds.alias("seconds"))


def latest_test_results(logs: DataFrame) -> DataFrame:
    """Per single test, the verdict of its most recent run."""
    runs = _single_tests(logs)
    return (runs.groupBy("repo", "lib_path", "test_id")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.max(F.struct("started_at", "run_id", "passed", "summary")).alias("l"))
            .select("repo", "lib_path", "test_id", "runs", "l.run_id", "l.started_at",
                    "l.passed", "l.summary"))


def flaky_tests(logs: DataFrame) -> DataFrame:
    """Tests with both passing and failing runs."""
    runs = _single_tests(logs)
    return (runs.groupBy("repo", "lib_path", "test_id")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("passed"), 1)).alias("passes"),
                 F.min(F.when(~F.col("passed"), F.col("started_at"))).alias("first_failure_at"),
                 F.max(F.when(F.col("passed"), F.col("started_at"))).alias("last_pass_at"))
            .withColumn("failures", F.col("runs") - F.col("passes"))
            .filter((F.col("passes") > 0) & (F.col("failures") > 0))
            .select("repo", "lib_path", "test_id", "runs", "passes", "failures",
                    "first_failure_at", "last_pass_at"))


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def suite_runs(logs: DataFrame) -> DataFrame:
    """Whole-suite runs (no test_id), one per run_id, with summary and verdict."""
    return one_per_run(summarized(logs.filter(F.col("test_id").isNull())))


def suite_pass_rate_daily(logs: DataFrame) -> DataFrame:
    """Daily pass rate of whole-suite runs per test directory (UTC start day)."""
    return (suite_runs(logs).withColumn("day", utc_day(F.col("started_at")))
            .groupBy("repo", "lib_path", "day")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("passed"), 1)).alias("passed_runs"))
            .withColumn("pass_rate", F.col("passed_runs") / F.col("runs")))


def suite_regressions(logs: DataFrame) -> DataFrame:
    """Failed suite runs whose preceding run of the same directory passed."""
    runs = suite_runs(logs).select("run_id", "repo", "lib_path", "started_at", "summary", "passed")
    with_prev = previous_in_order(runs, ["repo", "lib_path"], ["started_at", "run_id"],
                                  {"run_id": "previous_run_id",
                                   "started_at": "previous_started_at",
                                   "passed": "previous_passed"})
    return (with_prev.filter(~F.col("passed") & F.coalesce(F.col("previous_passed"), F.lit(False)))
            .select("run_id", "repo", "lib_path", "started_at", "summary", "previous_run_id",
                    "previous_started_at"))


def unmatched_test_runs(logs: DataFrame, libraries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Runs whose (repo, lib_path) is not a library of the corpus, with the reason."""
    repos = corpus.select("repo").distinct().withColumn("known", F.lit(True))
    return (one_per_run(logs)
            .join(libraries.select("repo", "lib_path"), ["repo", "lib_path"], "left_anti")
            .join(repos, "repo", "left")
            .select("run_id", "repo", "lib_path", "test_id", "started_at",
                    F.when(F.col("known").isNull(), "no such repository")
                    .otherwise("not a library").alias("reason")))


def run_duration_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of whole-suite run time per test directory.

    ``percentile_approx`` keeps a mergeable sketch per group, so a directory
    with a large share of all runs is combined map-side, not in one task.
    """
    runs = one_per_run(logs.filter(F.col("test_id").isNull() & F.col("duration_ms").isNotNull()))
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (runs.groupBy("repo", "lib_path")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select("repo", "lib_path", "runs", F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p90_ms"),
                    F.col("q")[2].cast("bigint").alias("p99_ms")))


def suite_evaluation(logs: DataFrame, libraries: DataFrame) -> DataFrame:
    """Per library: its suite run count and its latest suite run's verdict."""
    runs = suite_runs(logs)
    latest = (runs.groupBy("repo", "lib_path")
              .agg(F.count(F.lit(1)).alias("runs"),
                   F.max(F.struct("started_at", "run_id", "summary", "passed")).alias("l")))
    return (libraries.join(latest, ["repo", "lib_path"], "left")
            .select("repo", "lib_path", "library",
                    F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
                    F.col("l.run_id").alias("run_id"), F.col("l.started_at").alias("started_at"),
                    F.col("l.summary").alias("summary"), F.col("l.passed").alias("passed")))


def suites_to_rerun(logs: DataFrame, libraries: DataFrame, changes: DataFrame) -> DataFrame:
    """Libraries without a finished suite run, or with files changed since the last.

    ``changes`` is the output of :func:`stubwise.sources.corpus.path_changes`.
    """
    key = ["repo", "lib_path"]
    finished = one_per_run(logs.filter(F.col("test_id").isNull() & F.col("return_code").isNotNull()))
    latest = (finished.groupBy(*key).agg(F.max(F.struct("started_at", "run_id")).alias("l"))
              .select(*key, "l.run_id", "l.started_at"))
    known = libraries.select(*key).join(latest, key, "left")
    counted = changes.filter(~has_component_in(F.col("path"), FILE_EXCLUDED_DIRS))
    newer = F.col("started_at").isNull() | (F.col("changed_at") >= F.col("started_at"))
    files = (counted.select("repo", "changed_at", F.explode(proper_prefixes(F.col("path"))).alias("lib_path"))
             .join(known, key).groupBy(*key)
             .agg(F.count(F.when(newer, 1)).alias("changed_files"), F.max("changed_at").alias("last_change_at")))
    changed = F.coalesce("changed_files", F.lit(0)).cast("bigint")
    return (known.join(files, key, "left").filter(F.col("run_id").isNull() | (changed > 0))
            .select(*key, F.when(F.col("run_id").isNull(), "never_run").otherwise("changed").alias("reason"),
                    "run_id", "started_at", changed.alias("changed_files"), "last_change_at"))
