"""Query functions: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named as in
:mod:`stubwise.sources.tables`.  Each function documents what it returns;
the operators it composes live in :mod:`stubwise.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.operators import (attempts, catalogs, covering_tests, edits, failures, graph, imports,
                                libraries, moves, names, planning, runs, syntax)
from stubwise.plans import current
from stubwise.plans.workspace import workspace
from stubwise.session import checkpoint_dir
from stubwise.sources import corpus


# ---------------------------------------------------------------- corpus ingest

def corpus_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest scan of every (repo, path), re-deliveries collapsed."""
    return workspace(spark, tables_dir).snapshot


def corpus_apply_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current tree: the snapshot with the edit stream merged on top."""
    return workspace(spark, tables_dir).current_tree


def decode_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every '.py' file of the snapshot decoded as strict UTF-8, with its status."""
    return workspace(spark, tables_dir).scanned.decoded


def parse_syntax_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus-wide syntax fact table of the snapshot's decodable files."""
    return workspace(spark, tables_dir).scanned.nodes


def source_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Python file: read, decode and parse status, lines and bytes."""
    s = workspace(spark, tables_dir)
    return syntax.source_health(s.scanned.decoded, s.scanned.nodes, s.snapshot)


# ---------------------------------------------------------------- libraries

def find_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library directories (with a tests subdirectory) of each repository."""
    return workspace(spark, tables_dir).scanned.libraries


def library_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file paired with each library containing it."""
    return workspace(spark, tables_dir).scanned.library_files


def select_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each library's Python files for the stub scan."""
    return workspace(spark, tables_dir).scanned.source_files


def select_test_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each library's test_*.py files."""
    return workspace(spark, tables_dir).scanned.test_files


def owning_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file charged to its outermost library."""
    return workspace(spark, tables_dir).scanned.owners


def nested_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Libraries inside other libraries, with nearest and outermost parents."""
    return libraries.nested_libraries(workspace(spark, tables_dir).scanned.libraries)


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: files, directories, bytes, Python files, libraries."""
    s = workspace(spark, tables_dir)
    return libraries.corpus_profile(s.snapshot, s.scanned.libraries)


# ---------------------------------------------------------------- catalogs

def test_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synchronous test_ functions at any depth in the test files."""
    c = workspace(spark, tables_dir).scanned
    return catalogs.test_functions(c.definition_nodes, c.test_files)


def testcase_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes with a direct base spelled TestCase or unittest.TestCase."""
    c = workspace(spark, tables_dir).scanned
    return catalogs.testcase_classes(c.definition_nodes, c.test_files)


def test_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """test_ methods directly in the body of TestCase classes."""
    c = workspace(spark, tables_dir).scanned
    return catalogs.test_methods(c.definition_nodes, c.test_files)


def files_with_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate test files that hold a TestCase class or a test_ function."""
    c = workspace(spark, tables_dir).scanned
    return catalogs.files_with_tests(c.definition_nodes, c.test_files)


def test_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per library and test file: tests by class and the flat list."""
    return workspace(spark, tables_dir).scanned.test_catalog


def test_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'file::Class::test' and 'file::test' ids from the test catalog."""
    return catalogs.test_identifiers(workspace(spark, tables_dir).scanned.test_catalog)


def stub_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions awaiting implementation in the stub-scan files."""
    return workspace(spark, tables_dir).scanned.stubs


def stub_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per library and file, the sorted stub names (files without stubs omitted)."""
    return workspace(spark, tables_dir).scanned.stub_catalog


def stub_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stub catalog as a numbered report with names joined by ', '."""
    return catalogs.stub_report(workspace(spark, tables_dir).scanned.stub_catalog)


# ---------------------------------------------------------------- imports and edges

def module_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted module name of every Python file of the snapshot."""
    return workspace(spark, tables_dir).scanned.modules


def module_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Module names held by two or more files, and the one edges resolve to."""
    return imports.module_name_collisions(workspace(spark, tables_dir).scanned.modules)


def extract_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct absolute module names each stub-scan file imports."""
    c = workspace(spark, tables_dir).scanned
    return imports.extract_imports(c.mention_nodes, c.parsed_sources)


def extract_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bare names each stub-scan file calls or takes attributes of."""
    c = workspace(spark, tables_dir).scanned
    return imports.extract_references(c.mention_nodes, c.parsed_sources)


def dependency_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imports and references of each stub-scan file."""
    c = workspace(spark, tables_dir).scanned
    return imports.dependency_names(c.mention_nodes, c.parsed_sources)


def dependency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-to-file dependency edges among the stub files."""
    return workspace(spark, tables_dir).scanned.stub_edges


def dependency_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stub file with its sorted dependencies before cycles are cut."""
    return workspace(spark, tables_dir).scanned.stub_dependency_sets


def source_dependency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependency edges among all parsed stub-scan files (the whole module graph)."""
    return workspace(spark, tables_dir).scanned.source_edges


def external_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, imported top-level packages that are not its own modules."""
    c = workspace(spark, tables_dir).scanned
    return imports.external_imports(imports.extract_imports(c.mention_nodes, c.parsed_sources), c.modules)


def package_popularity_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct importing files per outside package."""
    c = workspace(spark, tables_dir).scanned
    files = imports.external_import_files(imports.extract_imports(c.mention_nodes, c.parsed_sources),
                                          c.modules)
    return imports.package_popularity_approx(files)


def tests_for_stub_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stub file, the test files that name its module."""
    c = workspace(spark, tables_dir).scanned
    return imports.tests_for_stub_files(c.test_nodes, c.stub_files, c.parsed_tests)


def library_dependency_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library-to-library dependencies rolled up from the whole module graph."""
    c = workspace(spark, tables_dir).scanned
    return imports.library_dependency_graph(c.source_edges, c.owners)


def test_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stub file, the test ids of the test files that import it."""
    c = workspace(spark, tables_dir).scanned
    return imports.test_impact(imports.tests_for_stub_files(c.test_nodes, c.stub_files, c.parsed_tests)
                               , c.test_catalog)


# ---------------------------------------------------------------- graph

def dependency_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stub files on a dependency cycle, labelled by their component."""
    return workspace(spark, tables_dir).scanned.stub_cycles


def break_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stub-file edge, flagged removed when its source file is cut."""
    return workspace(spark, tables_dir).scanned.broken_edges


def topological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and position of every stub file, dependencies first."""
    return workspace(spark, tables_dir).scanned.order


def transitive_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct and transitive dependents of every parsed source file."""
    return workspace(spark, tables_dir).scanned.source_dependents


def import_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most depended-upon files of each repository."""
    return graph.import_hotspots(workspace(spark, tables_dir).scanned.source_dependents)


# ---------------------------------------------------------------- work plan

def work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stub function per ordered file, with owner and dependencies."""
    return workspace(spark, tables_dir).scanned.work_items


def work_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered work batch per stub file, with its request text."""
    return workspace(spark, tables_dir).scanned.work_batches


def plan_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and level: stub files and functions workable in parallel."""
    return planning.plan_waves(workspace(spark, tables_dir).scanned.work_batches)


# ---------------------------------------------------------------- test runs

def summarize_test_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the last summary-looking output line and the verdict."""
    return runs.summarize_test_runs(workspace(spark, tables_dir).test_logs)


def test_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts and seconds from each run's summary line."""
    return runs.test_run_counts(summarize_test_runs(spark, tables_dir))


def latest_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the most recent run of every single test."""
    return runs.latest_test_results(workspace(spark, tables_dir).test_logs)


def flaky_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests that both passed and failed across their runs."""
    return runs.flaky_tests(workspace(spark, tables_dir).test_logs)


def suite_pass_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pass rate of whole-suite runs per test directory."""
    return runs.suite_pass_rate_daily(workspace(spark, tables_dir).test_logs)


def suite_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed suite runs right after a passing run of the same directory."""
    return runs.suite_regressions(workspace(spark, tables_dir).test_logs)


def regression_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suite regression: the edits made to the library since its last passing run."""
    ws = workspace(spark, tables_dir)
    return failures.regression_suspects(runs.suite_regressions(ws.test_logs), ws.edits)


def failing_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single tests that are broken now, with their message and since when."""
    return failures.failing_tests(workspace(spark, tables_dir).test_logs)


def failure_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of all test runs grouped by the pattern of their message."""
    return failures.failure_groups(workspace(spark, tables_dir).test_logs)


def unmatched_test_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose directory is not a library of the scanned corpus."""
    ws = workspace(spark, tables_dir)
    return runs.unmatched_test_runs(ws.test_logs, ws.scanned.libraries, ws.snapshot)


def run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 suite run time per test directory."""
    return runs.run_duration_quantiles(workspace(spark, tables_dir).test_logs)


# ---------------------------------------------------------------- code-writing attempts

def implementation_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target file: attempts and whether one succeeded."""
    return attempts.implementation_outcomes(workspace(spark, tables_dir).attempts)


def attempt_success_by_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per library directory: first-try, second-try and failed targets."""
    ws = workspace(spark, tables_dir)
    return attempts.attempt_success_by_library(attempts.implementation_outcomes(ws.attempts),
                                               ws.attempts)


def plan_execution_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot's work plan joined to the attempt outcomes."""
    ws = workspace(spark, tables_dir)
    return attempts.plan_execution_status(ws.scanned.work_batches,
                                          attempts.implementation_outcomes(ws.attempts))


def attempt_log_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempt: the error lines of its log, counted by kind."""
    return attempts.attempt_log_errors(workspace(spark, tables_dir).attempts)


def attempt_suite_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempt: whether its library's test suite was fixed or broken around it."""
    ws = workspace(spark, tables_dir)
    return attempts.attempt_suite_effect(ws.attempts, ws.test_logs)


# ---------------------------------------------------------------- edits and rescans

def edit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with distinct edits stamped with the same edit time."""
    return edits.edit_conflicts(workspace(spark, tables_dir).edits)


def edit_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: how late edits reach the table."""
    return edits.edit_arrival_lag(workspace(spark, tables_dir).edits)


def rescan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files scanned more than once and whether their bytes changed."""
    return edits.rescan_changes(workspace(spark, tables_dir).entries)


# ---------------------------------------------------------------- import rewrite


# ---------------------------------------------------------------- current-tree jobs

def stub_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered stub report of the current tree (scans plus edits)."""
    return current.stub_discovery(workspace(spark, tables_dir))


def test_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test catalog of the current tree."""
    return current.test_discovery(workspace(spark, tables_dir))


def import_localization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every applying rule's rewrite chained on each flagged stub file of the current tree."""
    return current.import_localization(workspace(spark, tables_dir)).select(
        "repo", "path", "rules", "text", "status")


def rewritten_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current tree with every rewritten text in place of its file.

    Files that no rule changed keep their bytes exactly; the rows depend on the
    tables alone, so a second run gives the same tree.
    """
    texts = (import_localization(spark, tables_dir).filter("status = 'rewritten'")
             .select("repo", "path", F.encode("text", "UTF-8").alias("new")))
    return (corpus_apply_edits(spark, tables_dir).join(texts, ["repo", "path"], "left")
            .select("repo", "path", "is_dir", F.coalesce("new", "content").alias("content"),
                    F.coalesce(F.octet_length("new").cast("bigint"), "size_bytes").alias("size_bytes"),
                    F.col("new").isNotNull().alias("rewritten")))


def implementation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole planning run over the current tree: one numbered batch per stub file."""
    return current.Plan(workspace(spark, tables_dir)).batches


def plan_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned file: earliest start, slack, and whether it holds up its repository's plan."""
    plan = current.Plan(workspace(spark, tables_dir))
    return planning.critical_path(plan.batches, plan.broken)


def ready_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned files whose dependencies are finished and that may still be tried."""
    ws = workspace(spark, tables_dir)
    plan = current.Plan(ws)
    return planning.ready_batches(plan.batches, plan.broken, ws.attempts)


def suite_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per library of the current tree: latest suite run, summary and verdict."""
    return current.suite_evaluation(workspace(spark, tables_dir))


def library_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per library of the current tree: work left and latest suite verdict."""
    return current.library_progress(workspace(spark, tables_dir))


def stub_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scanned stub function: pending, implemented, unparsed or removed."""
    return current.stub_status(workspace(spark, tables_dir))


def existing_implementations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending stubs that a file of the same name elsewhere already implements."""
    c = workspace(spark, tables_dir).current
    return catalogs.existing_implementations(c.nodes, c.source_files, c.stubs)


def stub_test_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending stub: the tests of its library that mention it."""
    c = workspace(spark, tables_dir).current
    return catalogs.stub_test_coverage(c.test_nodes, c.test_files, c.stubs, c.owners)


def smallest_test_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Few tests per library that together mention every pending stub any test mentions."""
    c = workspace(spark, tables_dir).current
    return covering_tests.smallest_test_set(catalogs.test_mentions(c.test_nodes, c.test_files, c.stubs, c.owners))


def function_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which function calls which in the current tree, and whether the callee is a stub."""
    c = workspace(spark, tables_dir).current
    return names.function_calls(c.names, names.parsed_among(c.names, c.source_files), c.stubs)


def broken_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative imports of the current tree whose module or name is missing."""
    c = workspace(spark, tables_dir).current
    return names.broken_imports(c.names, c.tree, names.parsed_among(c.names, c.source_files))


def moved_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted files that live on under a newer path, perhaps changed a little."""
    ws = workspace(spark, tables_dir)
    return moves.moved_files(ws.entries, ws.edits)


def suites_to_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Libraries whose latest suite run is missing or older than their files."""
    ws = workspace(spark, tables_dir)
    return runs.suites_to_rerun(ws.test_logs, ws.current.libraries,
                                corpus.path_changes(ws.entries, ws.edits))


# ---------------------------------------------------------------- streams

def _stream_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream run, inside the shared checkpoint folder
    (``spark.checkpoint.dir``, else ``spark.sql.streaming.checkpointLocation``)."""
    import uuid
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        raise RuntimeError("streaming queries need a shared checkpoint folder: set spark.checkpoint.dir")
    return f"{root.rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
