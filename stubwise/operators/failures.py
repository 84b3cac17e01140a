"""Single tests that failed, as the output of test runs lists them.

A line ``FAILED <test> - <message>`` lists one.  Output is read once per run, where
it is scanned; only the listings and a narrow row per run are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stubwise.functions.paths import proper_prefixes
from stubwise.functions.text import strip_ws
from stubwise.operators.ordering import global_position, running
from stubwise.session import materialize

LISTED = "FAILED "
COLOUR_CODE = r"\x1b\[[0-9;]*m"
#: What differs between failures of one cause: quoted texts, addresses and numbers.
#: A mark behind a letter or digit is an apostrophe and opens no quotation.
VARYING = r"""(?<![\p{L}\p{Nd}])(?:'[^']*'|"[^"]*")|0x[0-9A-Fa-f]+|[0-9]+"""


def listed_failures(stdout: Column, stderr: Column) -> Column:
    """The failed tests that a run's output lists, in order: structs (test, message)."""
    output = F.concat(F.coalesce(stdout, F.lit("")), F.coalesce(stderr, F.lit("")))
    lines = F.filter(F.split(F.regexp_replace(output, COLOUR_CODE, ""), "\n"), lambda x: x.startswith(LISTED))

    def parts(line: Column) -> Column:
        rest = F.substr(line, F.lit(len(LISTED) + 1))
        test = F.substring_index(rest, " - ", 1)
        return F.struct(strip_ws(test).alias("test"),
                        strip_ws(F.substr(rest, F.length(test) + F.lit(len(" - ") + 1))).alias("message"))

    return F.transform(lines, parts)


def failing_tests(logs: DataFrame) -> DataFrame:
    """Per library, the tests that its latest suite run lists as failed, and since when.

    Failed runs that list no test say nothing about single tests and are passed
    over.  Runs are numbered from the latest back, so a test's series ends at the first
    number without a next one.
    """
    where = ["repo", "lib_path"]
    passed = F.col("return_code") == 0
    found = F.when(~passed, listed_failures(F.col("stdout"), F.col("stderr")))
    read = materialize(logs.filter(F.col("test_id").isNull() & F.col("return_code").isNotNull())
                       .select("run_id", *where, "started_at", found.alias("found"))
                       .filter(F.col("found").isNull() | (F.size("found") > 0)))
    runs = global_position(
        read.select("run_id", *where, "started_at").dropDuplicates(["run_id"])
        .withColumns({"_at": -F.unix_micros("started_at"), "_run": -F.col("run_id")}),
        ["_at", "_run"], "back", where).drop("_at", "_run")
    listed = (read.select("run_id", F.posexplode("found").alias("line", "f"))
              .groupBy("run_id", F.col("f.test").alias("test")).agg(F.min_by("f.message", "line").alias("message")))
    listed = materialize(listed.join(runs, "run_id"))
    earlier = listed.select(*where, "test", (F.col("back") - 1).alias("back"))
    since = (listed.join(earlier, [*where, "test", "back"], "left_anti")
             .groupBy(*where, "test").agg(F.min(F.struct("back", "started_at")).alias("first")))
    return (listed.filter("back = 1").join(since, [*where, "test"])
            .select(*where, "test", "run_id", "message", F.col("first.started_at").alias("failing_since"),
                    F.col("first.back").alias("runs")))


def failure_groups(logs: DataFrame) -> DataFrame:
    """Failures of all runs grouped by their message with :data:`VARYING` parts as ``*``.

    Most failures may share one pattern, so they are counted per test, then per
    repository, then per pattern: no task gets all rows of a pattern.
    """
    failed = logs.filter(F.col("return_code") != 0)
    each = (failed.select("run_id", "repo", "lib_path", "started_at",
                          F.explode(listed_failures(F.col("stdout"), F.col("stderr"))).alias("f"))
            .select("run_id", "repo", "lib_path", "started_at", "f.test", "f.message",
                    F.regexp_replace("f.message", VARYING, "*").alias("pattern")))
    once = each.groupBy("pattern", "repo", "lib_path", "test", "run_id", "started_at").agg(
        F.min("message").alias("example"))
    span = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.min("example").alias("example")]
    tests = once.groupBy("pattern", "repo", "lib_path", "test").agg(
        F.count(F.lit(1)).alias("failures"), F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"), F.min("example").alias("example"))
    repos = tests.groupBy("pattern", "repo").agg(F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("tests"),
                                                 *span)
    return (repos.groupBy("pattern")
            .agg(F.sum("failures").alias("failures"), F.sum("tests").alias("tests"), F.count(F.lit(1)).alias("repos"),
                 *span)
            .select("pattern", "failures", "tests", "repos", "first_at", "last_at", "example"))


def regression_suspects(regressions: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits made to a library between its last passing suite run and the run that broke.

    ``regressions`` is the output of :func:`stubwise.operators.runs.suite_regressions`.
    The times between two successive runs do not overlap, so an edit belongs at most to
    the last one that began before it: edits and regressions of a library are merged in
    time order instead of being compared with each other.
    """
    where = ["repo", "lib_path"]
    changes = edits.drop("content").dropDuplicates(["edit_id"])
    no_time = F.lit(None).cast("timestamp")
    began = regressions.select(*where, F.col("previous_started_at").alias("at"), F.lit(0).alias("rank"),
                               F.col("run_id").alias("id"), F.col("started_at").alias("upto"))
    made = (changes.select("repo", F.explode(proper_prefixes(F.col("path"))).alias("lib_path"),
                           F.col("edited_at").alias("at"), F.lit(1).alias("rank"), F.col("edit_id").alias("id"),
                           no_time.alias("upto"))
            .join(regressions.select(*where).distinct(), where, "left_semi"))
    line = running(began.unionByName(made), where, ["at", "rank", "id"],
                   {"last": F.when(F.col("rank") == 0, F.struct("at", "upto", "id"))}, {})
    pairs = (line.filter((F.col("rank") == 1) & (F.col("at") < F.col("last.upto")))
             .select(F.col("last.id").alias("run_id"), F.col("id").alias("edit_id"), *where))
    suspects = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("suspects"))
    return (pairs.join(suspects, "run_id")
            .join(changes.select("edit_id", "path", "op", "source", "attempt_id", "edited_at"), "edit_id")
            .select("run_id", "edit_id", *where, "path", "op", "source", "attempt_id", "edited_at", "suspects"))
