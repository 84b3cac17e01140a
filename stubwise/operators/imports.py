"""Module names, imports, references and file-to-file dependency edges.

A file depends on another of the same repository when one of its names (an
imported module, or a bare name it calls or takes an attribute of) equals
exactly that file's dotted module name.  Names are deduplicated per file
before the join, so hot names ('self', 'os') cost one row per file, and the
join is an equi-join on (repo, name) that adaptive execution can broadcast
or split when skewed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fqn_of(path: Column) -> Column:
    """Dotted module name: '/' turned to '.', the final '.py' removed."""
    return F.regexp_replace(F.translate(path, "/", "."), r"\.py\z", "")


def module_names(tree: DataFrame) -> DataFrame:
    """(repo, path, fqn) for every file row ending in '.py'."""
    return (tree.filter(~F.col("is_dir") & F.col("path").endswith(".py"))
            .select("repo", "path", fqn_of(F.col("path")).alias("fqn")))


def module_name_collisions(modules: DataFrame) -> DataFrame:
    """Dotted names held by two or more paths, and the path edges resolve to."""
    return (modules.groupBy("repo", "fqn")
            .agg(F.array_sort(F.collect_list("path")).alias("paths"),
                 F.max("path").alias("resolved_path"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2).drop("n"))


def _distinct_names(nodes: DataFrame, files: DataFrame, named: dict[str, Column]) -> DataFrame:
    """Distinct (repo, path, name) of the files' facts, ``named`` giving the name that
    each kind of fact stands for.  One pass reads the facts of all kinds."""
    name = F.coalesce(*[F.when(F.col("kind") == kind, column) for kind, column in named.items()])
    return (nodes.filter(F.col("kind").isin(list(named))).select("repo", "path", name.alias("name"))
            .filter(F.col("name").isNotNull())
            .join(files.select("repo", "path").distinct(), ["repo", "path"], "left_semi").distinct())


def _from_name() -> Column:
    """The absolute module name of a from-import, null when it leads out of the repository."""
    parts = F.split(fqn_of(F.col("path")), r"\.")
    n, k = F.size(parts), F.col("level")
    base = F.slice(parts, F.lit(1), F.greatest(n - k, F.lit(0)))
    relative = F.when(F.col("name").isNull(), F.array_join(base, ".")).otherwise(
        F.array_join(F.concat(base, F.split(F.col("name"), r"\.")), "."))
    return F.when(k == 0, F.col("name")).when(k <= n, relative)


def extract_imports(nodes: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct module names each file imports, relative imports made absolute.

    'import a.b' gives 'a'; 'from a.b import c' gives 'a.b'; with k leading
    dots the first n-k parts of the file's own module name are prefixed (or
    stand alone when there is no module), and nothing is recorded when k
    exceeds the number of parts.
    """
    return _distinct_names(nodes, files, {"Import": F.substring_index("name", ".", 1), "ImportFrom": _from_name()})


def extract_references(nodes: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct bare names that are called, or whose attribute is taken."""
    return _distinct_names(nodes, files, {"Call": F.col("name"), "Attribute": F.col("qualifier")})


def dependency_names(nodes: DataFrame, files: DataFrame) -> DataFrame:
    """Imports and references of each file, one row per distinct name."""
    return _distinct_names(nodes, files, {
        "Import": F.substring_index("name", ".", 1), "ImportFrom": _from_name(),
        "Call": F.col("name"), "Attribute": F.col("qualifier")})


def resolve_edges(names: DataFrame, targets: DataFrame) -> DataFrame:
    """Edges (repo, path, dep_path) from names to the target files they name.

    ``targets`` are the candidate (repo, path) files; when several share a
    module name the greatest path is the one used.
    """
    by_name = (targets.select("repo", "path").distinct()
               .select("repo", fqn_of(F.col("path")).alias("name"), F.col("path").alias("dep_path"))
               .groupBy("repo", "name").agg(F.max("dep_path").alias("dep_path")))
    return (names.join(by_name, ["repo", "name"])
            .select("repo", "path", "dep_path").distinct())


def dependency_edges(nodes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges among ``vertices`` (distinct repo, path), self-edges kept."""
    v = vertices.select("repo", "path").distinct()
    return resolve_edges(dependency_names(nodes, v), v)


def dependency_sets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex with its sorted distinct dependencies (empty when none)."""
    deps = edges.groupBy("repo", "path").agg(F.array_sort(F.collect_set("dep_path")).alias("d"))
    return (vertices.select("repo", "path").distinct().join(deps, ["repo", "path"], "left")
            .select("repo", "path",
                    F.coalesce("d", F.array().cast("array<string>")).alias("dependencies")))


def external_imports(imports: DataFrame, modules: DataFrame) -> DataFrame:
    """Per repository, imported top-level packages that are not its own modules."""
    tops = (imports.select("repo", "path", F.substring_index("name", ".", 1).alias("package"))
            .filter(F.col("package") != ""))
    internal = modules.select("repo", F.substring_index("fqn", ".", 1).alias("package")).distinct()
    return (tops.join(internal, ["repo", "package"], "left_anti")
            .groupBy("repo", "package").agg(F.countDistinct("path").alias("files")))


def external_import_files(imports: DataFrame, modules: DataFrame) -> DataFrame:
    """(repo, package, path) rows behind :func:`external_imports`."""
    tops = (imports.select("repo", "path", F.substring_index("name", ".", 1).alias("package"))
            .filter(F.col("package") != ""))
    internal = modules.select("repo", F.substring_index("fqn", ".", 1).alias("package")).distinct()
    return tops.join(internal, ["repo", "package"], "left_anti").distinct()


def package_popularity_approx(external_files: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct importing files per outside package, all repositories.

    A HyperLogLog sketch per package, merged map-side, so a package used
    everywhere costs a fixed-size sketch per task instead of a shuffle of
    its files.  A sketch grows with what it has seen: packages of few files, which
    are most, take a few bytes each and are counted almost exactly.
    """
    lg_k = min(max(math.ceil(2 * math.log2(1.04 / relative_error)), 4), 21)
    sketch = F.hll_sketch_agg(F.concat_ws("\u0000", "repo", "path"), lg_k)
    return (external_files.groupBy("package")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("files_estimate")))


def tests_for_stub_files(nodes: DataFrame, stub_files: DataFrame, test_files: DataFrame) -> DataFrame:
    """Test files naming a stub file's module, per stub file."""
    names = dependency_names(nodes, test_files).withColumnRenamed("path", "test_path")
    targets = stub_files.select("repo", "path").distinct()
    by_name = (targets.select("repo", fqn_of(F.col("path")).alias("name"), "path")
               .groupBy("repo", "name").agg(F.max("path").alias("path")))
    return names.join(by_name, ["repo", "name"]).select("repo", "path", "test_path").distinct()


def library_dependency_graph(edges: DataFrame, owners: DataFrame) -> DataFrame:
    """Library-to-library dependencies rolled up from file edges.

    Each file is charged to its outermost library; one row per (repo,
    lib_path, dep_lib_path) of different libraries, with the number of file
    edges and of distinct depending files behind it.
    """
    own = owners.select("repo", "path", "lib_path")
    dep = owners.select("repo", F.col("path").alias("dep_path"), F.col("lib_path").alias("dep_lib_path"))
    return (edges.join(own, ["repo", "path"]).join(dep, ["repo", "dep_path"])
            .filter(F.col("lib_path") != F.col("dep_lib_path"))
            .groupBy("repo", "lib_path", "dep_lib_path")
            .agg(F.count(F.lit(1)).alias("edges"), F.countDistinct("path").alias("files")))


def test_impact(tests_for_stubs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per stub file, the test ids of the test files that import it.

    ``catalog`` is a test catalog (lib_path, rel_path, classes, functions);
    ids are written as the catalog lists them, relative to the library the
    test file was cataloged in.
    """
    per_file = catalog.select("repo", "lib_path", "library", "rel_path", "classes", "functions",
                              F.concat_ws("/", "lib_path", "rel_path").alias("test_path"))
    by_class = (per_file.select("repo", "test_path", "lib_path", "rel_path",
                                F.explode("classes").alias("cls", "methods"))
                .select("repo", "test_path", "lib_path",
                        F.explode(F.transform("methods", lambda m: F.concat_ws(
                            "::", F.col("rel_path"), F.col("cls"), m))).alias("test_id")))
    flat = per_file.select("repo", "test_path", "lib_path",
                           F.explode(F.transform("functions", lambda f: F.concat_ws(
                               "::", F.col("rel_path"), f))).alias("test_id"))
    ids = by_class.unionByName(flat).distinct()
    return (tests_for_stubs.join(ids, ["repo", "test_path"])
            .select("repo", "path", "test_path", F.col("lib_path").alias("test_lib_path"), "test_id"))
