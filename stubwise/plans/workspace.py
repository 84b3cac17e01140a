"""A workspace: the input tables of one folder and the tables derived from them.

Derived tables are built lazily as DataFrame plans.  The syntax facts, which
need the one Python parse pass, are materialized once per workspace (written
to the session's checkpoint folder when one is configured) and shared by
every catalog and graph query.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.functions import syntax_facts
from stubwise.operators import catalogs, graph, imports, libraries, names, planning, syntax
from stubwise.session import materialize
from stubwise.sources import corpus, tables


class CorpusState:
    """Derived tables of one state of the corpus: a (repo, path, ...) tree.

    ``base`` is an earlier state whose parse is reused if it was done: files
    whose version is unchanged (``origin`` 'scan' in the tree) take their syntax
    facts from it, and only edited files are parsed again, from the bytes in
    ``edits``.

    Parsing costs more than all else.  Queries about stubs or tests alone use
    ``stub_nodes`` and ``test_nodes``, the facts of the files that can hold them.
    """

    def __init__(self, tree: DataFrame, base: CorpusState | None = None, edits: DataFrame | None = None):
        self.tree = tree
        self.base = base
        self.edits = edits

    @cached_property
    def libraries(self) -> DataFrame:
        return libraries.find_libraries(self.tree)

    @cached_property
    def library_files(self) -> DataFrame:
        # Reused by every file selection and by the owners; written once.
        return materialize(libraries.library_files(self.tree, self.libraries))

    @cached_property
    def source_files(self) -> DataFrame:
        return libraries.select_source_files(self.library_files)

    @cached_property
    def test_files(self) -> DataFrame:
        return libraries.select_test_files(self.library_files)

    @cached_property
    def owners(self) -> DataFrame:
        return libraries.owning_library(self.library_files)

    @cached_property
    def decoded(self) -> DataFrame:
        return corpus.decode_sources(self.tree)

    @cached_property
    def nodes(self) -> DataFrame:
        if self.base is None or self.edits is None or not self.base.is_parsed:
            return materialize(syntax.parse_syntax_nodes(self.decoded))
        scanned = self.tree.filter(F.col("origin") == "scan").select("repo", "path")
        edited = self.tree.filter(F.col("origin") == "edit").select(F.col("origin_id").alias("edit_id"))
        kept = self.base.nodes.join(scanned, ["repo", "path"], "left_semi")
        files = (self.edits.select("edit_id", "repo", "path", F.lit(False).alias("is_dir"), "content")
                 .join(edited, "edit_id", "left_semi").dropDuplicates(["edit_id"]))
        fresh = syntax.parse_syntax_nodes(corpus.decode_sources(files))
        return materialize(kept.unionByName(fresh))

    @property
    def is_parsed(self) -> bool:
        """Whether the facts of all files are at hand."""
        return "nodes" in self.__dict__

    def _nodes_of(self, files: DataFrame, texts: DataFrame, facts_of=syntax_facts.facts) -> DataFrame:
        if self.is_parsed:
            return self.nodes
        wanted = files.select("repo", "path").distinct()
        return materialize(syntax.parse_syntax_nodes(texts.join(wanted, ["repo", "path"], "left_semi"),
                                                     facts_of=facts_of))

    @cached_property
    def stub_nodes(self) -> DataFrame:
        """Syntax facts of at least the files that hold stubs: at least those that
        tell their stubs and what they depend on."""
        return self._nodes_of(self.source_files, self.decoded.filter(syntax.may_mention(catalogs.STUB_ERROR)),
                              syntax_facts.outline_facts)

    @cached_property
    def mention_nodes(self) -> DataFrame:
        """What the stub-scan files import, call and qualify, and whether they parse."""
        return self._nodes_of(self.source_files, self.decoded, syntax_facts.mention_facts)

    @cached_property
    def test_nodes(self) -> DataFrame:
        """Syntax facts of at least the test files."""
        return self._nodes_of(self.test_files, self.decoded)

    @cached_property
    def definition_nodes(self) -> DataFrame:
        """The classes, their bases and the functions of at least the test files."""
        if "test_nodes" in self.__dict__:
            return self.test_nodes
        return self._nodes_of(self.test_files, self.decoded, syntax_facts.definition_facts)

    @cached_property
    def names(self) -> DataFrame:
        return materialize(names.name_facts(self.decoded))

    @cached_property
    def parsed(self) -> DataFrame:
        return syntax.parsed_files(self.nodes)

    @cached_property
    def stubs(self) -> DataFrame:
        return catalogs.stub_functions(self.stub_nodes, self.source_files)

    @cached_property
    def stub_catalog(self) -> DataFrame:
        return catalogs.stub_catalog(self.stubs, self.source_files)

    @cached_property
    def test_catalog(self) -> DataFrame:
        return catalogs.test_catalog(self.definition_nodes, self.test_files)

    @cached_property
    def modules(self) -> DataFrame:
        return imports.module_names(self.tree)

    @cached_property
    def parsed_sources(self) -> DataFrame:
        """Distinct (repo, path) of stub-scan files that decode and parse."""
        return self.source_files.select("repo", "path").distinct() \
            .join(syntax.parsed_files(self.mention_nodes), ["repo", "path"], "left_semi")

    @cached_property
    def parsed_tests(self) -> DataFrame:
        """Distinct (repo, path) of test files that decode and parse."""
        return self.test_files.select("repo", "path").distinct() \
            .join(syntax.parsed_files(self.test_nodes), ["repo", "path"], "left_semi")

    @cached_property
    def stub_files(self) -> DataFrame:
        """The graph's vertices: distinct (repo, path) with a stub catalog row."""
        return materialize(self.source_files.select("repo", "path").distinct()
                           .join(self.stubs.select("repo", "path").distinct(), ["repo", "path"],
                                 "left_semi"))

    @cached_property
    def stub_edges(self) -> DataFrame:
        return materialize(imports.dependency_edges(self.stub_nodes, self.stub_files))

    @cached_property
    def stub_dependency_sets(self) -> DataFrame:
        return imports.dependency_sets(self.stub_files, self.stub_edges)

    @cached_property
    def stub_cycles(self) -> DataFrame:
        return materialize(graph.dependency_cycles(self.stub_files, self.stub_edges))

    @cached_property
    def broken_edges(self) -> DataFrame:
        return materialize(graph.break_cycles(self.stub_files, self.stub_edges,
                                              cycles=self.stub_cycles))

    @cached_property
    def order(self) -> DataFrame:
        return materialize(graph.topological_order(self.stub_files, self.broken_edges))

    @cached_property
    def work_items(self) -> DataFrame:
        return planning.work_items(self.order, self.stubs, self.owners, self.stub_dependency_sets)

    @cached_property
    def work_batches(self) -> DataFrame:
        return planning.work_batches(self.work_items, self.order)

    @cached_property
    def source_dependents(self) -> DataFrame:
        return materialize(graph.transitive_dependents(self.parsed_sources, self.source_edges))

    @cached_property
    def source_edges(self) -> DataFrame:
        return materialize(imports.dependency_edges(self.mention_nodes, self.parsed_sources))


class Workspace:
    """Input tables of a folder plus the scanned and the current corpus.

    ``rewrites`` holds further edits, stored by the import rewrite.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, rewrites: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rewrites = rewrites

    def table(self, name: str) -> DataFrame:
        return tables.load(self.spark, self.tables_dir, name)

    @cached_property
    def entries(self) -> DataFrame:
        return self.table("source_entries")

    @cached_property
    def edits(self) -> DataFrame:
        edits = self.table("file_edits")
        return edits if self.rewrites is None else edits.unionByName(self.rewrites)

    @cached_property
    def snapshot(self) -> DataFrame:
        return corpus.corpus_snapshot(self.entries)

    @cached_property
    def current_tree(self) -> DataFrame:
        return corpus.corpus_apply_edits(self.entries, self.edits)

    @cached_property
    def attempts(self) -> DataFrame:
        return self.table("attempt_logs")

    @cached_property
    def test_logs(self) -> DataFrame:
        return self.table("test_logs")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("import_rules")

    @cached_property
    def scanned(self) -> CorpusState:
        return CorpusState(self.snapshot)

    @cached_property
    def current(self) -> CorpusState:
        return CorpusState(self.current_tree, base=self.scanned, edits=self.edits)


_LOCK = threading.Lock()
_WORKSPACES: dict[tuple[str, str], tuple[tuple, Workspace]] = {}


def table_files(spark: SparkSession, tables_dir: str) -> tuple:
    """Path, length and modification time of every file of the tables, from
    the file system that Spark reads them with."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = tables_dir.rstrip("/")
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for pattern in ("*.parquet", "*.parquet/*"):
        for f in fs.globStatus(path(f"{root}/{pattern}")) or []:
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def workspace(spark: SparkSession, tables_dir: str) -> Workspace:
    """The workspace of ``tables_dir`` for this Spark application, shared by all
    queries until a file of the tables changes."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    files = table_files(spark, tables_dir)
    with _LOCK:
        known, ws = _WORKSPACES.get(key, (None, None))
        if ws is None or ws.spark is not spark or known != files:
            ws = Workspace(spark, tables_dir)
            _WORKSPACES[key] = (files, ws)
        return ws
