"""Outcomes of the code-writing tool, per target file and per library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.functions.text import any_lines, lower_ascii
from stubwise.operators.ordering import running
from stubwise.operators.runs import one_per_run
from stubwise.session import materialize

TARGET = ["repo", "workdir", "target_file"]


def implementation_outcomes(attempts: DataFrame) -> DataFrame:
    """Per target file: attempts, success (exit code 0), first success, last exit."""
    ok = F.col("exit_code") == 0
    return (attempts.dropDuplicates(["attempt_id"]).groupBy(*TARGET)
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.coalesce(F.max(ok), F.lit(False)).alias("succeeded"),
                 F.min(F.when(ok, F.col("attempt"))).alias("first_success"),
                 F.max(F.struct("started_at", "attempt_id", "exit_code")).alias("last"),
                 F.min("started_at").alias("first_started_at"),
                 F.max("ended_at").alias("last_ended_at"))
            .select(*TARGET, "attempts", "succeeded", "first_success",
                    F.col("last.exit_code").alias("last_exit_code"), "first_started_at",
                    "last_ended_at"))


def attempt_success_by_library(outcomes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per (repo, workdir): targets solved first try, second try, or not at all."""
    per_lib = (outcomes.groupBy("repo", "workdir")
               .agg(F.count(F.lit(1)).alias("targets"),
                    F.count(F.when(F.col("first_success") == 1, 1)).alias("first_try"),
                    F.count(F.when(F.col("first_success") == 2, 1)).alias("second_try"),
                    F.count(F.when(~F.col("succeeded"), 1)).alias("failed"),
                    F.avg("attempts").alias("mean_attempts")))
    launch = (attempts.dropDuplicates(["attempt_id"]).groupBy("repo", "workdir")
              .agg(F.count(F.when(F.col("exit_code").isNull(), 1)).alias("launch_failures")))
    return (per_lib.join(launch, ["repo", "workdir"], "left")
            .select("repo", "workdir", "targets", "first_try", "second_try", "failed",
                    F.coalesce("launch_failures", F.lit(0)).cast("bigint").alias("launch_failures"),
                    "mean_attempts"))


def outcomes_by_path(outcomes: DataFrame) -> DataFrame:
    """Outcomes keyed by repository path: workdir + '/' + target_file."""
    return outcomes.withColumn("path", F.concat_ws("/", "workdir", "target_file"))


def plan_execution_status(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per planned batch: attempts so far, success, and done/failed/not_started."""
    per_path = (outcomes_by_path(outcomes).groupBy("repo", "path")
                .agg(F.sum("attempts").alias("attempts"), F.max("succeeded").alias("succeeded")))
    joined = batches.join(per_path, ["repo", "path"], "left")
    succeeded = F.coalesce("succeeded", F.lit(False))
    return joined.select(
        "repo", "path", "position", "total",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        succeeded.alias("succeeded"),
        F.when(succeeded, "done").when(F.col("attempts").isNotNull(), "failed")
        .otherwise("not_started").alias("state"))


def attempts_per_path(attempts: DataFrame) -> DataFrame:
    """(repo, path, attempts, succeeded) with path = workdir + '/' + target_file."""
    return (attempts.dropDuplicates(["attempt_id"])
            .withColumn("path", F.concat_ws("/", "workdir", "target_file"))
            .groupBy("repo", "path")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.coalesce(F.max(F.col("exit_code") == 0), F.lit(False)).alias("succeeded")))


def error_kind(line: F.Column) -> F.Column:
    """What a log line reports, the first kind that fits; null for other lines."""
    text = F.ltrim(lower_ascii(line), F.lit(" \t"))
    return (F.when(text.contains("could not parse"), "parse_failures")
            .when(text.contains("did not apply"), "refused_edits")
            .when(text.contains("response was empty"), "empty_responses")
            .when(text.startswith("traceback"), "crashes")
            .when(text.startswith("error:"), "other_errors"))


ERROR_KINDS = ("parse_failures", "refused_edits", "empty_responses", "crashes", "other_errors")


def attempt_log_errors(attempts: DataFrame) -> DataFrame:
    """Per attempt, the error lines of its log counted by kind.

    Logs are counted where they are read; only the counts are shuffled.
    """
    def count(kind: str) -> F.Column:
        found = F.size(F.filter("kinds", lambda k: k == kind)).cast("bigint")
        return F.when(F.col("kinds").isNull(), F.lit(0)).otherwise(found).alias(kind)

    return (attempts.withColumn("kinds", F.transform(any_lines(F.col("log")), error_kind))
            .select("attempt_id", *TARGET, "attempt", "exit_code", *[count(k) for k in ERROR_KINDS])
            .dropDuplicates(["attempt_id"]))


def attempt_suite_effect(attempts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per attempt, what its library's test suite did around it.

    The run before is the last that started earlier than the attempt, the run
    after the first that started once it had ended.  Attempts and runs of a
    directory are merged in time order, so that a directory with a large share
    of them is spread over many tasks.
    """
    where = ["repo", "workdir"]
    tried = attempts.drop("log").dropDuplicates(["attempt_id"])
    runs = (one_per_run(logs.filter(F.col("test_id").isNull() & F.col("return_code").isNotNull()))
            .select("repo", F.col("lib_path").alias("workdir"), "run_id",
                    F.unix_micros("started_at").alias("at"), (F.col("return_code") == 0).alias("passed")))

    # A run stands on both sides of the attempts that started at its instant:
    # there it has the attempts before it, and those up to it.
    def side(rank: int) -> DataFrame:
        return runs.select(*where, "at", F.lit(rank).alias("rank"), F.col("run_id").alias("id"), "passed")

    starts = tried.select(*where, F.unix_micros("started_at").alias("at"), F.lit(1).alias("rank"),
                          F.col("attempt_id").alias("id"), F.lit(None).cast("boolean").alias("passed"))
    line = running(side(0).unionByName(starts).unionByName(side(2)), where, ["at", "rank", "id"],
                   {"last": F.when(F.col("rank") == 2, F.struct("at", "id"))}, {"started": F.col("rank") == 1})
    line = materialize(line.select("rank", "id", "passed", "started", F.col("last.id").alias("before_run_id")))
    # The same backwards in time, from the end of each attempt.
    ends = (tried.filter(F.col("ended_at").isNotNull())
            .select(*where, (-F.unix_micros("ended_at")).alias("at"), F.lit(1).alias("rank"),
                    F.col("attempt_id").alias("id")))
    back = running(runs.select(*where, (-F.col("at")).alias("at"), F.lit(0).alias("rank"),
                               (-F.col("run_id")).alias("id")).unionByName(ends),
                   where, ["at", "rank", "id"], {"next": F.when(F.col("rank") == 0, F.struct("at", "id"))}, {})

    before = line.filter("rank = 0").select(F.col("id").alias("before_run_id"),
                                            F.col("passed").alias("was"), F.col("started").alias("earlier"))
    after = line.filter("rank = 2").select(F.col("id").alias("after_run_id"),
                                           F.col("passed").alias("now"), F.col("started").alias("upto"))
    effect = (F.when(F.col("was").isNull() | F.col("now").isNull(), "unknown")
              .when(F.col("was"), F.when(F.col("now"), "still_passing").otherwise("broke"))
              .otherwise(F.when(F.col("now"), "fixed").otherwise("still_failing")))
    between = F.when(F.col("was").isNotNull() & F.col("now").isNotNull(),
                     F.greatest(F.col("upto") - F.col("earlier"), F.lit(0)))
    return (tried.join(line.filter("rank = 1").select(F.col("id").alias("attempt_id"), "before_run_id"),
                       "attempt_id", "left")
            .join(back.filter("rank = 1").select(F.col("id").alias("attempt_id"),
                                                 (-F.col("next.id")).alias("after_run_id")),
                  "attempt_id", "left")
            .join(before, "before_run_id", "left").join(after, "after_run_id", "left")
            .select("attempt_id", *TARGET, "exit_code", "before_run_id", "after_run_id",
                    effect.alias("effect"), between.cast("bigint").alias("attempts_between")))


# Token counts in a log: a number, perhaps with a fraction, perhaps in thousands.
TOKENS = r"Tokens: ([0-9]+(?:\.[0-9]+)?k?) sent, ([0-9]+(?:\.[0-9]+)?k?) received"


def implementation_cost(attempts: DataFrame, effects: DataFrame) -> DataFrame:
    """Per library directory, the tokens and time of all attempts, failed ones
    too, and the stub functions that they removed.

    ``effects`` is the output of :func:`stubwise.operators.history.attempt_effects`.
    """
    def tokens(group: int) -> F.Column:
        counts = F.regexp_extract_all("log", F.lit(TOKENS), F.lit(group))
        total = F.aggregate(counts, F.lit(0.0), lambda acc, n: acc + F.replace(n, F.lit("k"), F.lit("e3"))
                            .cast("double"))
        return F.coalesce(total, F.lit(0.0))

    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    spent = (attempts.select("attempt_id", "repo", "workdir", micros.alias("micros"),
                             tokens(1).alias("sent"), tokens(2).alias("received"))
             .dropDuplicates(["attempt_id"]))
    removed = F.col("stubs_removed")
    return (spent.join(effects.select("attempt_id", "stubs_removed"), "attempt_id", "left")
            .groupBy("repo", "workdir")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 (F.coalesce(F.sum("micros"), F.lit(0)) / 1e6).alias("tool_seconds"),
                 F.sum("sent").alias("tokens_sent"), F.sum("received").alias("tokens_received"),
                 F.coalesce(F.sum("stubs_removed"), F.lit(0)).cast("bigint").alias("stubs_removed"))
            .withColumn("tokens_per_stub", F.when(
                removed != 0, (F.col("tokens_sent") + F.col("tokens_received")) / removed)))
