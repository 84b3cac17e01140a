"""Files that were moved: deleted at one path, alive under a newer one.

Two files are alike by the share of their distinct lines that both have.  Pairs
are found through lines: sorted from rare to common, two files of a given
similarity must share one of their first lines, so common lines are hardly ever
compared.  Files with the same lines are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stubwise.session import materialize
from stubwise.sources.corpus import file_versions

VERSION = ["repo", "path", "origin_rank", "origin_id"]


def distinct_lines(content: Column) -> Column:
    """Hashes of the distinct lines of a file, blanks around them and empty ones left out."""
    # Latin-1 gives every byte a character of its own.
    lines = F.transform(F.split(F.decode(content, "ISO-8859-1"), "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_sort(F.array_distinct(F.transform(F.filter(lines, lambda line: line != ""),
                                                 lambda line: F.xxhash64(line))))


def gone_and_new(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """(repo, path, gone, lines): deleted files as they last were, and current
    files that an edit created."""
    versions = file_versions(entries, edits)
    at = F.struct("ts", "origin_rank", "origin_id")
    times = versions.select("repo", "path", at.alias("at"), "op", "is_dir", F.col("content").isNotNull().alias("filled"))
    paths = times.groupBy("repo", "path").agg(
        F.max_by(F.struct("at", "op", "is_dir"), "at").alias("last"), F.min("at").alias("first"),
        F.max(F.when(F.col("op") == "scan", F.col("at"))).alias("scanned"))
    gone = (times.filter("filled").join(paths.filter("last.op = 'delete'").select("repo", "path", "scanned"), ["repo", "path"])
            .filter("scanned is null or at >= scanned").groupBy("repo", "path").agg(F.max("at").alias("at"))
            .select("repo", "path", "at.origin_rank", "at.origin_id", F.lit(True).alias("gone")))
    new = (paths.filter("last.op <> 'delete' and not last.is_dir and first.origin_rank = 1")
           .select("repo", "path", "last.at.origin_rank", "last.at.origin_id", F.lit(False).alias("gone")))
    wanted = materialize(gone.unionByName(new))
    return (versions.select(*VERSION, "content").join(wanted, VERSION)
            .select(*VERSION, "gone", distinct_lines(F.col("content")).alias("lines"))
            .filter(F.size("lines") > 0).dropDuplicates(VERSION).select("repo", "path", "gone", "lines"))


def moved_files(entries: DataFrame, edits: DataFrame, similarity: float = 0.5) -> DataFrame:
    """Per deleted file, the most similar newer file of its repository, if one has
    ``similarity`` or more (above 0); ties go to the smallest path."""
    files = materialize(gone_and_new(entries, edits)
                        .withColumn("text", F.md5(F.array_join(F.col("lines").cast("array<string>"), " "))))
    texts = (files.groupBy("repo", "text", "gone").agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
             .withColumn("n", F.size("lines")))
    lines = texts.select("repo", "text", "gone", "n", F.explode("lines").alias("line"))
    # A line that only one side has can't be shared: it comes first and costs no comparison.
    common = (lines.groupBy("repo", "line").agg(F.count_if("gone").alias("g"), F.count_if(~F.col("gone")).alias("m"))
              .select("repo", "line", (F.col("g") * F.col("m")).alias("pairs")))
    first = F.col("n") - F.ceil(F.col("n") * F.lit(similarity) - F.lit(1e-9)).cast("int") + 1
    rare = (lines.join(common, ["repo", "line"]).groupBy("repo", "text", "gone", "n")
            .agg(F.array_sort(F.collect_list(F.struct("pairs", "line"))).alias("sorted"))
            .select("repo", "text", "gone", "n", F.explode(F.slice("sorted", F.lit(1), first)).alias("s"))
            .filter("s.pairs > 0").select("repo", F.col("s.line").alias("line"), "text", "gone", "n"))
    pairs = (rare.filter("gone").select("repo", "line", "text", F.col("n").alias("n1"))
             .join(rare.filter("not gone").select("repo", "line", F.col("text").alias("new_text"), F.col("n").alias("n2")),
                   ["repo", "line"])
             .filter(F.least("n1", "n2") >= F.greatest("n1", "n2") * F.lit(similarity) - F.lit(1e-9))
             .select("repo", "text", "new_text").distinct())
    both = F.size(F.array_intersect("lines", "new_lines"))
    alike = (pairs.join(texts.filter("gone").select("repo", "text", "lines"), ["repo", "text"])
             .join(texts.filter("not gone").select("repo", F.col("text").alias("new_text"), F.col("lines").alias("new_lines"),
                                                   F.col("path").alias("new_path")), ["repo", "new_text"])
             .select("repo", "text", "new_path", (both / (F.size("lines") + F.size("new_lines") - both)).alias("similarity"))
             .filter(F.col("similarity") >= similarity))
    best = (alike.groupBy("repo", "text").agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "new_path")).alias("b")))
    return (files.filter("gone").select("repo", "path", "text").join(best, ["repo", "text"])
            .select("repo", "path", "b.new_path", (-F.col("b.unlike")).alias("similarity")))
