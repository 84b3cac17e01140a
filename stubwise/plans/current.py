"""Jobs over the current tree (scans with edits merged): discovery, rewrite,
the implementation plan, evaluation and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.functions import syntax_facts
from stubwise.operators import (attempts, catalogs, graph, history, imports, planning, rewrite,
                                runs, syntax)
from stubwise.plans.workspace import Workspace
from stubwise.session import materialize


def stub_discovery(ws: Workspace) -> DataFrame:
    """The stub report (numbered, names joined) of the current tree."""
    return catalogs.stub_report(ws.current.stub_catalog)


def test_discovery(ws: Workspace) -> DataFrame:
    """The test catalog of the current tree."""
    return ws.current.test_catalog


def undecodable_test_files(ws: Workspace) -> DataFrame:
    """Test files of the current tree that failed to decode or parse."""
    c = ws.current
    return _failed(c, c.test_files)


def undecodable_source_files(ws: Workspace) -> DataFrame:
    """Stub-scan files of the current tree that failed to decode or parse."""
    c = ws.current
    return _failed(c, c.source_files)


def _failed(c, files: DataFrame) -> DataFrame:
    health = syntax.source_health(c.decoded, c.nodes, c.tree)
    return (files.select("repo", "lib_path", "path").join(health, ["repo", "path"])
            .filter((F.col("read_status") != "ok") | (F.col("parse_status") != "ok"))
            .select("repo", "lib_path", "path", "read_status", "parse_status"))


def import_localization(ws: Workspace) -> DataFrame:
    """Every applying rule's rewrite chained on each flagged stub file."""
    c = ws.current
    candidates = c.stub_files
    texts = (c.decoded.filter(F.col("read_status") == "ok")
             .join(candidates, ["repo", "path"], "left_semi").select("repo", "path", "text"))
    flags = rewrite.flagged_imports(c.stub_nodes, candidates, ws.rules)
    return rewrite.localize_chain(texts, flags, ws.rules)


#: Edit ids of rewrites start here, above the ids of all other edits.
FIRST_REWRITE_ID = 1 << 62


def rewrite_edits(localized: DataFrame, tree: DataFrame) -> DataFrame:
    """Rewritten texts as file edits (source 'rewrite') of the current tree.

    A rewrite carries the time of the version that it replaces and a greater id,
    so it follows that version, and any newer edit follows the rewrite, however
    late it arrives.  The ids depend on the file alone: the same rewrite stored
    twice is one edit.
    """
    spread = F.xxhash64("repo", "path").bitwiseAND(F.lit((1 << 61) - 1))
    edit_id = (F.when(F.col("origin_id") >= FIRST_REWRITE_ID, F.col("origin_id") + 1)
               .otherwise(F.lit(FIRST_REWRITE_ID) + spread))
    return (localized.filter(F.col("status") == "rewritten")
            .join(tree.select("repo", "path", "origin_id", "updated_at"), ["repo", "path"])
            .select(edit_id.alias("edit_id"), "repo", "path", F.lit("modify").alias("op"),
                    F.col("updated_at").alias("edited_at"), F.col("updated_at").alias("received_at"),
                    F.lit(None).cast("bigint").alias("attempt_id"), F.lit("rewrite").alias("source"),
                    F.encode("text", "UTF-8").alias("content")))


class Plan:
    """The planning run over the current tree, its parts kept for writing.

    ``localized`` is the written output of :func:`import_localization`, if any.
    """

    def __init__(self, ws: Workspace, localized: DataFrame | None = None):
        c = ws.current
        self.localized = materialize(import_localization(ws)) if localized is None else localized
        changed = self.localized.filter(F.col("text") != F.col("original"))
        rewritten = changed.select("repo", "path", "text", F.lit("ok").alias("read_status"))
        # Written once, since the edges read the facts of several kinds of mentions.
        reparsed = materialize(syntax.parse_syntax_nodes(rewritten, facts_of=syntax_facts.mention_facts))
        after = (c.stub_nodes.join(rewritten.select("repo", "path"), ["repo", "path"], "left_anti")
                 .unionByName(reparsed))
        self.vertices = c.stub_files
        self.edges = materialize(imports.dependency_edges(after, self.vertices))
        self.dependency_sets = imports.dependency_sets(self.vertices, self.edges)
        self.broken = materialize(graph.break_cycles(self.vertices, self.edges))
        self.order = materialize(graph.topological_order(self.vertices, self.broken))
        items = planning.work_items(self.order, c.stubs, c.owners, self.dependency_sets)
        self.batches = planning.work_batches(items, self.order)

    def cut_files(self) -> DataFrame:
        """The files whose dependencies were cut."""
        return self.broken.filter("removed").select("repo", "path").distinct()


def suite_evaluation(ws: Workspace) -> DataFrame:
    return runs.suite_evaluation(ws.test_logs, ws.current.libraries)


def library_progress(ws: Workspace) -> DataFrame:
    """Per current library: stub files and functions, test files and tests, suite verdict."""
    c = ws.current
    stubs = (c.stub_catalog.groupBy("repo", "lib_path")
             .agg(F.count(F.lit(1)).alias("stub_files"),
                  F.sum(F.size("functions")).alias("stub_functions")))
    tests = (c.test_catalog.groupBy("repo", "lib_path")
             .agg(F.count(F.lit(1)).alias("test_files"), F.sum(F.size("functions")).alias("tests")))
    suite = suite_evaluation(ws).select("repo", "lib_path", F.col("passed").alias("suite_passed"))
    zero = F.lit(0).cast("bigint")
    return (c.libraries.join(stubs, ["repo", "lib_path"], "left")
            .join(tests, ["repo", "lib_path"], "left")
            .join(suite, ["repo", "lib_path"], "left")
            .select("repo", "lib_path", "library",
                    F.coalesce(F.col("stub_files").cast("bigint"), zero).alias("stub_files"),
                    F.coalesce(F.col("stub_functions").cast("bigint"), zero).alias("stub_functions"),
                    F.coalesce(F.col("test_files").cast("bigint"), zero).alias("test_files"),
                    F.coalesce(F.col("tests").cast("bigint"), zero).alias("tests"),
                    "suite_passed"))


def stub_status(ws: Workspace) -> DataFrame:
    """Per stub function of the scanned corpus: pending, implemented, unparsed or removed."""
    c = ws.current
    present = c.tree.select("repo", "path", F.lit(True).alias("present"))
    parsed = c.parsed.select("repo", "path", F.lit(True).alias("parsed"))
    still = c.stubs.select("repo", "path", "function", F.lit(True).alias("still"))
    tries = attempts.attempts_per_path(ws.attempts)
    return (ws.scanned.stubs.join(present, ["repo", "path"], "left")
            .join(parsed, ["repo", "path"], "left")
            .join(still, ["repo", "path", "function"], "left")
            .join(tries, ["repo", "path"], "left")
            .select("repo", "path", "function",
                    F.when(F.col("present").isNull(), "removed")
                    .when(F.col("parsed").isNull(), "unparsed")
                    .when(F.col("still").isNotNull(), "pending")
                    .otherwise("implemented").alias("status"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.coalesce("succeeded", F.lit(False)).alias("succeeded")))


def edit_changes(ws: Workspace) -> DataFrame:
    return history.edit_stub_changes(ws.snapshot, ws.edits)
