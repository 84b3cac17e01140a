"""Libraries (directories with a ``tests`` subdirectory) and their files.

All containment tests are equi-joins on exploded ancestor prefixes, never a
``startswith`` theta join, so Spark can hash-partition or broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.functions.paths import (EXCLUDED_GLOBS, FILE_EXCLUDED_DIRS, LIBRARY_EXCLUDED_DIRS,
                                      SOURCE_EXCLUDED_FILES, TEST_EXCLUDED_FILES, basename,
                                      components, has_component_in, matches_any_glob,
                                      proper_prefixes)


def find_libraries(tree: DataFrame, recursive: bool = True,
                   exclude_dirs: Iterable[str] = LIBRARY_EXCLUDED_DIRS) -> DataFrame:
    """Directories D of each repository for which D/tests is a directory.

    A directory is a directory row or any proper prefix of a path.  A
    ``tests`` component that is not the last one, or is the last one of a
    directory row, is a directory, and its parent is a library unless that
    parent is the repository root or has a component in ``exclude_dirs``.
    With ``recursive=False`` only top-level directories qualify.
    """
    parts = components("path")
    n = F.size(parts)
    # 1-based positions of 'tests' components that name directories, past the first.
    last = F.when(F.col("is_dir"), n).otherwise(n - 1)
    hits = F.filter(F.when(last >= 2, F.sequence(F.lit(2), last))
                    .otherwise(F.array().cast("array<int>")),
                    lambda i: F.element_at(parts, i) == "tests")
    libs = F.transform(hits, lambda i: F.array_join(F.slice(parts, 1, i - 1), "/"))
    out = (tree.select("repo", F.explode(libs).alias("lib_path"))
           .filter(~has_component_in(F.col("lib_path"), exclude_dirs)))
    if not recursive:
        out = out.filter(~F.col("lib_path").contains("/"))
    return (out.distinct()
            .select("repo", "lib_path", basename("lib_path").alias("library")))


def library_files(tree: DataFrame, libraries: DataFrame) -> DataFrame:
    """Every file paired with each library containing it, with its relative path."""
    ancestors = (tree.filter(~F.col("is_dir"))
                 .select("repo", "path", F.explode(proper_prefixes(F.col("path"))).alias("lib_path")))
    return (ancestors.join(libraries, ["repo", "lib_path"])
            .select("repo", "lib_path", "library", "path",
                    F.expr("substring(path, length(lib_path) + 2)").alias("rel_path")))


def select_source_files(files: DataFrame,
                        exclude_files: Iterable[str] = SOURCE_EXCLUDED_FILES,
                        exclude_patterns: Iterable[str] = EXCLUDED_GLOBS,
                        exclude_dirs: Iterable[str] = FILE_EXCLUDED_DIRS) -> DataFrame:
    """A library's '.py' files for the stub scan, test files included."""
    name = basename("path")
    return files.filter(name.endswith(".py")
                        & ~name.isin(list(exclude_files))
                        & ~has_component_in(F.col("path"), exclude_dirs)
                        & ~matches_any_glob(name, exclude_patterns))


def select_test_files(files: DataFrame,
                      exclude_files: Iterable[str] = TEST_EXCLUDED_FILES,
                      exclude_patterns: Iterable[str] = EXCLUDED_GLOBS,
                      exclude_dirs: Iterable[str] = FILE_EXCLUDED_DIRS) -> DataFrame:
    """A library's ``test_*.py`` files anywhere in it, under the test exclusions."""
    name = basename("path")
    return files.filter(name.startswith("test_") & name.endswith(".py")
                        & ~name.isin(list(exclude_files))
                        & ~has_component_in(F.col("path"), exclude_dirs)
                        & ~matches_any_glob(name, exclude_patterns))


def owning_library(files: DataFrame) -> DataFrame:
    """Each file charged to the outermost library containing it."""
    return (files.groupBy("repo", "path")
            .agg(F.min_by(F.struct("lib_path", "library", "rel_path"),
                          F.length("lib_path")).alias("o"))
            .select("repo", "path", "o.lib_path", "o.library", "o.rel_path"))


def nested_libraries(libraries: DataFrame) -> DataFrame:
    """Libraries inside other libraries: nearest and outermost enclosing ones."""
    inner = libraries.select("repo", "lib_path",
                             F.explode(proper_prefixes(F.col("lib_path"))).alias("outer"))
    outer = libraries.select("repo", F.col("lib_path").alias("outer"))
    return (inner.join(outer, ["repo", "outer"])
            .groupBy("repo", "lib_path")
            .agg(F.max_by("outer", F.length("outer")).alias("parent_lib_path"),
                 F.min_by("outer", F.length("outer")).alias("outer_lib_path"),
                 F.count(F.lit(1)).cast("int").alias("depth")))


def corpus_profile(snapshot: DataFrame, libraries: DataFrame) -> DataFrame:
    """Per repository: files, directory rows, bytes, Python files, libraries."""
    is_file = ~F.col("is_dir")
    stats = snapshot.groupBy("repo").agg(
        F.count(F.when(is_file, 1)).alias("files"),
        F.count(F.when(F.col("is_dir"), 1)).alias("dir_rows"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(is_file & F.col("path").endswith(".py"), 1)).alias("py_files"),
        F.count(F.when(F.col("read_status") == "unreadable", 1)).alias("unreadable"),
        F.max("scanned_at").alias("last_scanned_at"))
    libs = libraries.groupBy("repo").agg(F.count(F.lit(1)).alias("libraries"))
    return (stats.join(libs, "repo", "left")
            .select("repo", "files", "dir_rows", "bytes", "py_files", "unreadable",
                    F.coalesce("libraries", F.lit(0)).cast("bigint").alias("libraries"),
                    "last_scanned_at"))
