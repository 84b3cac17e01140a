"""The dependency-ordered work plan: one batch of stub functions per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.operators.graph import longest_paths
from stubwise.session import materialize

REQUEST_TEMPLATE = "Implement the following functions in {rel_path}: {functions}"


def work_items(order: DataFrame, stubs: DataFrame, owners: DataFrame,
               dependency_sets: DataFrame) -> DataFrame:
    """One row per stub function of every ordered file, charged to its outermost library."""
    return (order.join(stubs.select("repo", "path", "function").distinct(), ["repo", "path"])
            .join(owners, ["repo", "path"])
            .join(dependency_sets, ["repo", "path"])
            .select("repo", "position", "lib_path", "library", "path", "rel_path", "function",
                    "dependencies"))


def _request(template: str) -> F.Column:
    # The template names {rel_path} and {functions}; anything else is literal.
    parts = template.split("{rel_path}")
    cols: list[F.Column] = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.col("rel_path"))
        pieces = part.split("{functions}")
        for j, piece in enumerate(pieces):
            if j:
                cols.append(F.array_join("functions", ", "))
            if piece:
                cols.append(F.lit(piece))
    return F.concat(*cols)


def work_batches(items: DataFrame, order: DataFrame,
                 template: str = REQUEST_TEMPLATE) -> DataFrame:
    """One numbered batch per stub file ('position of total') with its request text."""
    per_file = (items.groupBy("repo", "path", "position", "lib_path", "library", "rel_path")
                .agg(F.array_sort(F.collect_set("function")).alias("functions")))
    totals = order.groupBy("repo").agg(F.count(F.lit(1)).alias("total"))
    return (per_file.join(order.select("repo", "path", "level"), ["repo", "path"])
            .join(totals, "repo")
            .select("repo", "position", "total", "level", "lib_path", "library", "path",
                    "rel_path", "functions", _request(template).alias("request")))


def plan_waves(batches: DataFrame) -> DataFrame:
    """Per repository and level: files and functions that can be worked in parallel."""
    return (batches.groupBy("repo", "level")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum(F.size("functions")).cast("bigint").alias("functions"),
                 F.min("position").alias("first_position"),
                 F.max("position").alias("last_position")))


def critical_path(batches: DataFrame, broken: DataFrame) -> DataFrame:
    """When each file's work can start, and by how much it can wait.

    Each stub function of a batch takes one unit of time, and a file starts when
    the files it depends on are done.  ``broken`` are the dependencies with
    ``removed`` set for those that were cut.  ``start`` is the longest chain of work
    before a file; together with the longest chain that waits for it, it tells how
    much time is left to the ``total`` of the repository.
    """
    work = materialize(batches.select("repo", "path", F.size("functions").cast("bigint").alias("work")))
    kept = broken.filter("not removed").select("repo", "path", "dep_path")
    before = kept.join(work.select("repo", F.col("path").alias("dep_path"), F.col("work").alias("length")),
                       ["repo", "dep_path"])
    after = (kept.select("repo", F.col("dep_path").alias("path"), F.col("path").alias("dep_path"))
             .join(work.select("repo", F.col("path").alias("dep_path"), F.col("work").alias("length")),
                   ["repo", "dep_path"]))
    times = (work.join(longest_paths(before, work).withColumnRenamed("length", "start"), ["repo", "path"])
             .join(longest_paths(after, work).withColumnRenamed("length", "waiting"), ["repo", "path"]))
    totals = times.groupBy("repo").agg(F.max(F.col("start") + F.col("work")).alias("total"))
    slack = F.col("total") - F.col("start") - F.col("work") - F.col("waiting")
    return times.join(totals, "repo").select("repo", "path", "work", "start", slack.alias("slack"), "total",
                                             (slack == 0).alias("critical"))


def ready_batches(batches: DataFrame, broken: DataFrame, attempts: DataFrame) -> DataFrame:
    """Batches that can be worked on now, all at once.

    A file is finished after a successful attempt, or after its second one, since
    none is tried more than twice.  A batch is ready when it is not finished and
    every dependency it keeps is.
    """
    tries = (attempts.groupBy("repo", F.concat_ws("/", "workdir", "target_file").alias("path"))
             .agg((F.max(F.coalesce(F.col("exit_code") == 0, F.lit(False))) | (F.max("attempt") >= 2)).alias("finished")))
    state = materialize(
        batches.select("repo", "path", "position", "lib_path", "rel_path", "request")
        .join(tries, ["repo", "path"], "left")
        .withColumns({"next_attempt": F.when(F.col("finished").isNull(), 1).otherwise(2),
                      "finished": F.coalesce("finished", F.lit(False))}))
    unfinished = state.filter("not finished")
    held = (broken.filter("not removed")
            .join(unfinished.select("repo", F.col("path").alias("dep_path")), ["repo", "dep_path"], "left_semi"))
    return unfinished.join(held, ["repo", "path"], "left_anti").select(
        "repo", "path", "position", "lib_path", "rel_path", "request", "next_attempt")
