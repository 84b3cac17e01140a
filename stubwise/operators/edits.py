"""Edit-stream and rescan diagnostics.

File bytes are compared by their SHA-256, taken where they are read, so that only
digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_conflicts(edits: DataFrame) -> DataFrame:
    """(repo, path, edited_at) stamped on two or more distinct edits."""
    return (edits.select("edit_id", "repo", "path", "edited_at", "op", F.sha2("content", 256).alias("digest"))
            .dropDuplicates(["edit_id"])
            .groupBy("repo", "path", "edited_at")
            .agg(F.count(F.lit(1)).alias("edits"), F.max("edit_id").alias("winner_edit_id"),
                 (F.countDistinct("digest")
                  + F.max(F.col("digest").isNull().cast("int"))).alias("distinct_contents"),
                 F.array_sort(F.collect_set("op")).alias("ops"))
            .filter(F.col("edits") >= 2)
            .select("repo", "path", "edited_at", "edits", "winner_edit_id",
                    F.col("distinct_contents").cast("bigint").alias("distinct_contents"), "ops"))


def edit_arrival_lag(edits: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per repository: edits, late edits and the arrival lag in seconds."""
    lag = (F.unix_micros("received_at") - F.unix_micros("edited_at")) / F.lit(1e6)
    return (edits.dropDuplicates(["edit_id"]).withColumn("lag", lag)
            .groupBy("repo")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.count(F.when(F.col("lag") > late_after_s, 1)).alias("late_edits"),
                 F.max("lag").alias("max_lag_s"), F.avg("lag").alias("mean_lag_s")))


def rescan_changes(entries: DataFrame) -> DataFrame:
    """Files scanned more than once, and whether their bytes changed."""
    files = (entries.filter(~F.col("is_dir"))
             .select("entry_id", "repo", "path", "scanned_at", F.sha2("content", 256).alias("digest"))
             .dropDuplicates(["entry_id"]))
    return (files.groupBy("repo", "path")
            .agg(F.count(F.lit(1)).alias("scans"),
                 F.min("scanned_at").alias("first_scanned_at"),
                 F.max("scanned_at").alias("last_scanned_at"),
                 F.min_by("digest", F.struct("scanned_at", (-F.col("entry_id")))).alias("c0"),
                 F.max(F.struct("scanned_at", "entry_id", "digest")).alias("last"),
                 F.max("entry_id").alias("max_id"))
            .filter(F.col("scans") >= 2)
            .select("repo", "path", "scans", "first_scanned_at", "last_scanned_at",
                    (~F.col("c0").eqNullSafe(F.col("last.digest"))).alias("changed"),
                    (F.col("last.entry_id") < F.col("max_id")).alias("out_of_order")))
