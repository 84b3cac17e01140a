"""Test and stub catalogs, decided by joins over the syntax fact table.

``nodes`` is the output of :func:`stubwise.operators.syntax.parse_syntax_nodes`;
``test_files`` / ``source_files`` are library file selections.  Every operator
first restricts the facts to the distinct files of its selection with a
``left_semi`` join, so facts are parsed once for the whole corpus and shared.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stubwise.functions.paths import basename

# Methods never reported as stubs, whatever their body.
IGNORED_STUB_NAMES = ("__init__", "__call__", "__str__", "__repr__")
# What a stub raises.
STUB_ERROR = "NotImplementedError"


def _facts_of(nodes: DataFrame, files: DataFrame) -> DataFrame:
    return nodes.join(files.select("repo", "path").distinct(), ["repo", "path"], "left_semi")


def test_functions(nodes: DataFrame, test_files: DataFrame) -> DataFrame:
    """Every synchronous ``test_*`` function at any depth, with its ordinal.

    ordinal is the 1-based breadth-first position among the file's rows.
    """
    defs = (_facts_of(nodes, test_files)
            .filter((F.col("kind") == "FunctionDef") & F.col("name").startswith("test_")))
    w = Window.partitionBy("repo", "path").orderBy("node_id")
    return defs.select("repo", "path", F.col("name").alias("function"), "lineno",
                       F.row_number().over(w).cast("int").alias("ordinal"))


def _testcase_classes_with_ids(nodes: DataFrame, test_files: DataFrame) -> DataFrame:
    facts = _facts_of(nodes, test_files)
    bases = facts.filter((F.col("field") == "bases") & (
        ((F.col("kind") == "Name") & (F.col("name") == "TestCase"))
        | ((F.col("kind") == "Attribute") & (F.col("name") == "TestCase")
           & (F.col("qualifier") == "unittest"))))
    classes = facts.filter(F.col("kind") == "ClassDef")
    return (classes.alias("c")
            .join(bases.alias("b"), (F.col("c.repo") == F.col("b.repo"))
                  & (F.col("c.path") == F.col("b.path"))
                  & (F.col("c.node_id") == F.col("b.parent_id")), "left_semi")
            .select("repo", "path", "node_id", F.col("name").alias("class_name"), "lineno"))


def testcase_classes(nodes: DataFrame, test_files: DataFrame) -> DataFrame:
    """Classes with a direct base spelled ``TestCase`` or ``unittest.TestCase``."""
    return _testcase_classes_with_ids(nodes, test_files).drop("node_id")


def _test_methods_with_ids(nodes: DataFrame, test_files: DataFrame) -> DataFrame:
    classes = _testcase_classes_with_ids(nodes, test_files).select(
        "repo", "path", F.col("node_id").alias("class_id"), "class_name",
        F.col("lineno").alias("class_lineno"))
    defs = (_facts_of(nodes, test_files)
            .filter((F.col("kind") == "FunctionDef") & (F.col("field") == "body")
                    & F.col("name").startswith("test_"))
            .select("repo", "path", F.col("parent_id").alias("class_id"), "node_id",
                    F.col("name").alias("function"), "lineno"))
    w = Window.partitionBy("repo", "path", "class_id").orderBy("node_id")
    return (defs.join(classes, ["repo", "path", "class_id"])
            .withColumn("ordinal", F.row_number().over(w).cast("int")))


def test_methods(nodes: DataFrame, test_files: DataFrame) -> DataFrame:
    """``test_*`` methods defined directly in the body of each TestCase class."""
    return _test_methods_with_ids(nodes, test_files).select(
        "repo", "path", "class_name", "class_lineno", "function", "lineno", "ordinal")


def files_with_tests(nodes: DataFrame, test_files: DataFrame) -> DataFrame:
    """Candidate test files holding a TestCase class or a ``test_*`` function."""
    holders = (_testcase_classes_with_ids(nodes, test_files).select("repo", "path")
               .unionByName(test_functions(nodes, test_files).select("repo", "path")))
    return (test_files.join(holders, ["repo", "path"], "left_semi")
            .select("repo", "lib_path", "library", "path", "rel_path"))


def test_catalog(nodes: DataFrame, test_files: DataFrame) -> DataFrame:
    """Per library and test file: tests by TestCase class plus the flat list.

    classes maps class names (breadth-first order, same names merged) to
    their test methods; functions lists every test function, duplicates kept.
    """
    kept = files_with_tests(nodes, test_files)
    methods = _test_methods_with_ids(nodes, test_files)
    # Order of a class key: its first statement; values: statements, then ordinal.
    per_class = (methods.groupBy("repo", "path", "class_name")
                 .agg(F.min("class_id").alias("first_id"),
                      F.array_sort(F.collect_list(F.struct("class_id", "ordinal", "function")))
                      .alias("m")))
    classes = (per_class.groupBy("repo", "path")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "first_id", "class_name", F.transform("m", lambda x: x["function"]).alias("f"))))
                   .alias("c"))
               .select("repo", "path", F.map_from_arrays(
                   F.transform("c", lambda x: x["class_name"]),
                   F.transform("c", lambda x: x["f"])).alias("classes")))
    functions = (test_functions(nodes, test_files).groupBy("repo", "path")
                 .agg(F.array_sort(F.collect_list(F.struct("ordinal", "function"))).alias("f"))
                 .select("repo", "path", F.transform("f", lambda x: x["function"]).alias("functions")))
    per_file = (functions.join(classes, ["repo", "path"], "full")
                .select("repo", "path",
                        F.coalesce("classes", F.create_map().cast("map<string,array<string>>"))
                        .alias("classes"),
                        F.coalesce("functions", F.array().cast("array<string>")).alias("functions")))
    return (kept.join(per_file, ["repo", "path"])
            .select("repo", "lib_path", "library", "rel_path", "classes", "functions"))


def test_identifiers(catalog: DataFrame) -> DataFrame:
    """'file::Class::test' and 'file::test' identifiers, duplicates kept."""
    by_class = (catalog.select("repo", "lib_path", "library", "rel_path",
                               F.explode("classes").alias("cls", "methods"))
                .select("repo", "lib_path", "library", F.lit("class").alias("kind"),
                        F.explode(F.transform("methods", lambda m: F.concat_ws(
                            "::", F.col("rel_path"), F.col("cls"), m))).alias("test_id")))
    flat = catalog.select("repo", "lib_path", "library", F.lit("function").alias("kind"),
                          F.explode(F.transform("functions", lambda f: F.concat_ws(
                              "::", F.col("rel_path"), f))).alias("test_id"))
    return by_class.unionByName(flat)


def stub_functions(nodes: DataFrame, source_files: DataFrame | None = None,
                   ignored: Iterable[str] = IGNORED_STUB_NAMES,
                   keys: Sequence[str] = ("repo", "path")) -> DataFrame:
    """Distinct names of synchronous functions whose body directly raises
    a call to ``NotImplementedError`` (bare or as an attribute).

    With ``source_files`` None every parsed file counts.  ``keys`` name the
    columns identifying one parsed text (default repo, path).
    """
    keys = list(keys)
    facts = nodes if source_files is None else _facts_of(nodes, source_files)
    defs = (facts.filter((F.col("kind") == "FunctionDef") & ~F.col("name").isin(list(ignored)))
            .select(*keys, "node_id", F.col("name").alias("function")))
    raises = (facts.filter((F.col("kind") == "Raise") & (F.col("field") == "body")
                           & (F.col("name") == STUB_ERROR))
              .select(*keys, F.col("parent_id").alias("node_id")))
    return (defs.join(raises, [*keys, "node_id"], "left_semi")
            .select(*keys, "function").distinct())


def stub_catalog(stubs: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per library and file, the sorted distinct stub names; files without stubs omitted."""
    per_file = (stubs.groupBy("repo", "path")
                .agg(F.array_sort(F.collect_set("function")).alias("functions")))
    return (source_files.join(per_file, ["repo", "path"])
            .select("repo", "lib_path", "library", "rel_path", "functions"))


def stub_report(catalog: DataFrame) -> DataFrame:
    """The stub catalog with names joined by ', ' and a gapless 1-based position.

    Position orders rows by library, repo, lib_path and rel_path.  A global
    rank is one ordered pass; it is computed with a range-partitioned sort
    and per-partition offsets rather than an unpartitioned window.
    """
    from stubwise.operators.ordering import global_position
    rows = catalog.select("repo", "lib_path", "library", "rel_path",
                          F.array_join("functions", ", ").alias("functions"))
    return global_position(rows, ["library", "repo", "lib_path", "rel_path"], "position")


def existing_implementations(nodes: DataFrame, source_files: DataFrame, stubs: DataFrame) -> DataFrame:
    """Pending stubs that a file of the same name elsewhere already implements.

    A file implements the synchronous functions that it defines and that are not
    among its ``stubs``.  Implementations are counted per file name and function
    before they meet the stubs, so common names never form pairs of files.
    """
    key = ["name", "function"]
    done = (_facts_of(nodes, source_files).filter(F.col("kind") == "FunctionDef")
            .select("repo", "path", F.col("name").alias("function")).distinct()
            .join(stubs, ["repo", "path", "function"], "left_anti")
            .select("repo", "path", "function", basename("path").alias("name")))
    found = (done.groupBy(*key, "repo").agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("path"))
             .groupBy(*key).agg(F.sum("files").alias("implementations"), F.count(F.lit(1)).alias("repos"),
                                F.min(F.struct("repo", "path")).alias("source")))
    return (stubs.withColumn("name", basename("path")).join(found, key)
            .select("repo", "path", "function", "implementations", "repos",
                    F.col("source.repo").alias("source_repo"), F.col("source.path").alias("source_path")))


def test_mentions(nodes: DataFrame, test_files: DataFrame, stubs: DataFrame, owners: DataFrame) -> DataFrame:
    """Which tests mention which pending stubs of their library: (repo, lib_path,
    function, path, lineno, test), ``function`` being the stub's name."""
    key = ["repo", "lib_path", "function"]
    owned = stubs.join(owners.select("repo", "path", "lib_path"), ["repo", "path"])
    facts = _facts_of(nodes, test_files)
    tests = (facts.filter((F.col("kind") == "FunctionDef") & F.col("name").startswith("test_"))
             .select("repo", "path", F.col("node_id").alias("def_id"), "lineno", F.col("name").alias("test")))
    mentions = (facts.filter(F.col("kind").isin("Name", "Attribute"))
                .join(owners.select("repo", "path", "lib_path"), ["repo", "path"])
                .select("repo", "path", "lib_path", F.col("name").alias("function"), "def_ids")
                .join(owned.select(*key).distinct(), key, "left_semi")
                .select(*key, "path", F.explode("def_ids").alias("def_id")))
    return mentions.join(tests, ["repo", "path", "def_id"]).select(*key, "path", "lineno", "test").distinct()


def stub_test_coverage(nodes: DataFrame, test_files: DataFrame, stubs: DataFrame,
                       owners: DataFrame) -> DataFrame:
    """Per pending stub, the tests of its library that mention its name.

    Names alone decide, so the stubs of one name in a library share their tests.
    """
    key = ["repo", "lib_path", "function"]
    owned = stubs.join(owners.select("repo", "path", "lib_path"), ["repo", "path"])
    counted = (test_mentions(nodes, test_files, stubs, owners)
               .groupBy(*key, "path").agg(F.count(F.lit(1)).alias("tests"))
               .groupBy(*key).agg(F.sum("tests").alias("tests"), F.count(F.lit(1)).alias("test_files")))
    return (owned.join(counted, key, "left")
            .select("repo", "path", "function", F.coalesce("tests", F.lit(0)).cast("bigint").alias("tests"),
                    F.coalesce("test_files", F.lit(0)).cast("bigint").alias("test_files")))
