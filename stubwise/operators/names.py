"""What imported and called names lead to: calls between functions, and relative
imports that lead nowhere.

Both read one table of name facts (:func:`name_facts`), parsed once per tree.
Every lookup is an equi-join on the repository and a module name or path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stubwise.functions.name_facts import name_facts as facts_of
from stubwise.functions.paths import proper_prefixes
from stubwise.operators.imports import fqn_of
from stubwise.operators.syntax import spread_texts
from stubwise.session import ship_package

FACT = "struct<kind: string, scope: string, source: string, name: string, level: int>"


def name_facts(decoded: DataFrame) -> DataFrame:
    """(repo, path, kind, scope, source, name, level) of every text that parses,
    and one row of kind ``file`` for each of them."""
    ship_package()

    @F.pandas_udf(f"array<{FACT}>")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keys = ("kind", "scope", "source", "name", "level")
        for texts in batches:
            rows = []
            for text in texts:
                facts = facts_of(text)
                rows.append(None if facts is None else [
                    dict(zip(keys, fact, strict=True)) for fact in [("file", None, None, None, None), *facts]])
            yield pd.Series(rows, dtype=object)

    texts = spread_texts(decoded.filter("read_status = 'ok'").select("repo", "path", "text"), "repo", "path")
    return (texts.select("repo", "path", F.explode(parsed("text")).alias("fact"))
            .select("repo", "path", "fact.*"))


def parsed_among(names: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (repo, path) of the ``files`` that decode and parse."""
    return names.filter("kind = 'file'").select("repo", "path").join(files, ["repo", "path"], "left_semi")


def imported_module() -> Column:
    """Absolute dotted module of a from-import, null if its dots lead above the root."""
    parts = F.split(fqn_of(F.col("path")), r"\.")
    above = F.size(parts) - F.col("level")
    base = F.slice(parts, F.lit(1), F.greatest(above, F.lit(0)))
    source = F.when(F.col("source").isNull(), base).otherwise(F.concat(base, F.array("source")))
    return F.when(F.col("level") == 0, F.col("source")).when(above >= 0, F.array_join(source, "."))


def function_calls(names: DataFrame, vertices: DataFrame, stubs: DataFrame) -> DataFrame:
    """Which function calls which, and whether the callee is ``pending``, a stub.

    Names decide, not types: ``self.m()`` calls the method m of the caller's own
    class, ``f()`` the function f of the same file, else the one that a from-import
    brings in, and ``a.f()`` the function f of a module imported as a.  Calls of
    anything else give no row.  ``vertices`` are the files that count.
    """
    files = vertices.select("repo", "path").distinct()
    facts = names.filter(F.col("kind").isin("def", "call", "from")).join(files, ["repo", "path"], "left_semi")
    defined = facts.filter("kind = 'def'").select("repo", F.col("path").alias("callee_path"), F.col("name").alias("callee"))
    modules = (files.groupBy("repo", fqn_of(F.col("path")).alias("module")).agg(F.max("path").alias("callee_path")))
    calls = facts.filter("kind = 'call'").select("repo", "path", F.col("scope").alias("caller"), "source", "name")

    own_class = F.when(F.col("caller").contains("."), F.concat(F.substring_index("caller", ".", 1), F.lit("."), "name"))
    here = (calls.filter("source is null or source = 'self'")
            .select("repo", "path", "caller", F.col("path").alias("callee_path"),
                    F.when(F.col("source").isNull(), F.col("name")).otherwise(own_class).alias("callee"))
            .join(defined, ["repo", "callee_path", "callee"], "left_semi"))

    brought = facts.filter("kind = 'from'").select("repo", "path", "scope", imported_module().alias("module"),
                                                   F.col("name").alias("imported"))
    local = defined.select("repo", F.col("callee_path").alias("path"), F.col("callee").alias("name"))
    # f() of another file is function `imported` of the module; a.f() is f of the module's own submodule.
    plain = (calls.filter("source is null").join(local, ["repo", "path", "name"], "left_anti")
             .withColumnRenamed("name", "scope").join(brought, ["repo", "path", "scope"])
             .select("repo", "path", "caller", "module", F.col("imported").alias("callee")))
    dotted = (calls.filter("source <> 'self'").withColumnRenamed("source", "scope").join(brought, ["repo", "path", "scope"])
              .select("repo", "path", "caller", F.when(F.col("module") == "", F.col("imported"))
                      .otherwise(F.concat_ws(".", "module", "imported")).alias("module"), F.col("name").alias("callee"),
                      F.col("module").isNotNull().alias("known")).filter("known").drop("known"))
    away = (plain.unionByName(dotted).join(modules, ["repo", "module"])
            .select("repo", "path", "caller", "callee_path", "callee").join(defined, ["repo", "callee_path", "callee"], "left_semi"))

    waiting = stubs.select("repo", F.col("path").alias("callee_path"), F.col("function").alias("last"),
                           F.lit(True).alias("stub")).distinct()
    return (here.unionByName(away).distinct().withColumn("last", F.substring_index("callee", ".", -1))
            .join(waiting, ["repo", "callee_path", "last"], "left")
            .select("repo", "path", "caller", "callee_path", "callee", F.coalesce("stub", F.lit(False)).alias("pending")))


def directories(tree: DataFrame) -> DataFrame:
    """Every directory of a tree but the root: listed ones and those that paths imply."""
    implied = tree.select("repo", F.explode(proper_prefixes(F.col("path"))).alias("path"))
    return tree.filter("is_dir").select("repo", "path").unionByName(implied).distinct()


def broken_imports(names: DataFrame, tree: DataFrame, files: DataFrame) -> DataFrame:
    """Relative imports of ``files`` that lead nowhere, one row per module and name.

    The dots and the module lead to a package, else a module, else a plain
    directory; ``no_module`` says there is none of them, ``no_name`` that it lacks
    the name.  A file that does not parse, that has a star import or that defines
    ``__getattr__`` may hold any name.
    """
    imports = (names.filter("kind = 'from' and level > 0").join(files.select("repo", "path").distinct(), ["repo", "path"], "left_semi"))
    folder = F.slice(F.split("path", "/"), F.lit(1), F.size(F.split("path", "/")) - 1)
    up = F.size(folder) - F.col("level") + 1
    down = F.when(F.col("source").isNull(), F.array().cast("array<string>")).otherwise(F.split("source", r"\."))
    target = F.when(up >= 0, F.array_join(F.concat(F.slice(folder, F.lit(1), F.greatest(up, F.lit(0))), down), "/"))
    wanted = imports.select(
        "repo", "path", F.concat(F.expr("repeat('.', level)"), F.coalesce("source", F.lit(""))).alias("module"), "name",
        target.alias("target")).distinct()

    sources = tree.filter(~F.col("is_dir") & F.col("path").endswith(".py")).select("repo", "path")
    folders = directories(tree)
    in_root = F.col("path") == "__init__.py"
    package = (sources.filter(in_root | F.col("path").endswith("/__init__.py"))
               .select("repo", F.when(in_root, "").otherwise(F.expr("left(path, length(path) - 12)")).alias("target"),
                       F.lit(3).alias("rank"), F.col("path").alias("file")))
    module = sources.select("repo", F.expr("left(path, length(path) - 3)").alias("target"), F.lit(2).alias("rank"),
                            F.col("path").alias("file")).filter("target <> ''")
    plain = (folders.unionByName(tree.select("repo", F.lit("").alias("path")).distinct())
             .select("repo", F.col("path").alias("target"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("file")))
    targets = (package.unionByName(module).unionByName(plain).groupBy("repo", "target")
               .agg(F.max(F.struct("rank", "file")).alias("t")).select("repo", "target", "t.*"))

    bound = names.filter("kind = 'bind'").select("repo", F.col("path").alias("file"), "name")
    closed = (names.filter("kind = 'file'").select("repo", F.col("path").alias("file"))
              .join(bound.filter("name in ('*', '__getattr__')"), ["repo", "file"], "left_anti").withColumn("closed", F.lit(True)))
    inside = folders.unionByName(module.select("repo", F.col("target").alias("path")))
    members = inside.select("repo", F.when(F.col("path").contains("/"), F.regexp_replace("path", r"/[^/]*\z", "")).otherwise("")
                            .alias("target"), F.substring_index("path", "/", -1).alias("name"), F.lit(True).alias("member")).distinct()

    found = (wanted.join(targets, ["repo", "target"], "left").join(closed, ["repo", "file"], "left")
             .join(bound.distinct().withColumn("bound", F.lit(True)), ["repo", "file", "name"], "left")
             .join(members, ["repo", "target", "name"], "left"))
    lacking = ((F.col("name") != "*") & F.col("bound").isNull() & (F.col("file").isNull() | F.col("closed").isNotNull())
               & ((F.col("rank") == 2) | F.col("member").isNull()))
    return (found.withColumn("problem", F.when(F.col("rank").isNull(), "no_module").when(lacking, "no_name"))
            .filter("problem is not null").select("repo", "path", "module", "name", "problem"))
