"""Corpus ingest: the current scan of every path, edits merged on top, decoding.

Both the snapshot and the edit merge are a single aggregation on
(repo, path): every version of a path (each scan, each edit) competes, and
the greatest by (time, origin, id) is the current one.  Re-delivered rows
are identical, so they cannot change a maximum, and the result does not
depend on input order.  One shuffle, with map-side partial aggregation,
and no join.  Each column is its own ``max_by`` aggregate, so a query that
does not use a column (file bytes, for the structure-only queries) never
reads or shuffles it: Catalyst prunes unused aggregates down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ("repo", "path", "is_dir", "content", "size_bytes", "modified_at",
                    "scanned_at", "entry_id", "read_status")
TREE_COLUMNS = ("repo", "path", "is_dir", "content", "size_bytes", "modified_at",
                "origin", "origin_id", "updated_at")


def _read_status() -> F.Column:
    return (F.when(F.col("is_dir"), "dir")
            .when(F.col("content").isNull(), "unreadable").otherwise("ok").alias("read_status"))


def _latest(df: DataFrame, order: F.Column, cols: list[str]) -> DataFrame:
    """Per (repo, path), each of ``cols`` taken from the row greatest by ``order``."""
    return (df.withColumn("_order", order).groupBy("repo", "path")
            .agg(*[F.max_by(c, "_order").alias(c) for c in cols]))


def corpus_snapshot(entries: DataFrame) -> DataFrame:
    """One row per (repo, path): its latest scan (ties to the greater entry_id)."""
    # The status is taken before the merge, so it can be had without the bytes.
    return _latest(entries.select("*", _read_status()), F.struct("scanned_at", "entry_id"),
                   [n for n in SNAPSHOT_COLUMNS if n not in ("repo", "path")]).select(*SNAPSHOT_COLUMNS)


def unreadable_entries(entries: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot files without content, with the scanner's read_error."""
    errors = entries.select("entry_id", "read_error").dropDuplicates(["entry_id"])
    return (snapshot.filter(F.col("read_status") == "unreadable")
            .select("repo", "path", "entry_id", "scanned_at")
            .join(errors, "entry_id", "left"))


def file_versions(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Every scan and edit of every path; in order of (ts, origin_rank, origin_id)."""
    scans = entries.select(
        "repo", "path", F.col("scanned_at").alias("ts"), F.lit(0).alias("origin_rank"),
        F.col("entry_id").alias("origin_id"), F.lit("scan").alias("op"), "is_dir", "content",
        "size_bytes", "modified_at")
    changes = edits.select(
        "repo", "path", F.col("edited_at").alias("ts"), F.lit(1).alias("origin_rank"),
        F.col("edit_id").alias("origin_id"), "op", F.lit(False).alias("is_dir"), "content",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.col("edited_at").alias("modified_at"))
    return scans.unionByName(changes)


def corpus_apply_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """The current tree: scans with every applicable edit merged on top.

    An edit applies to a path when its edited_at is not before the path's
    latest scan (all edits apply to a path never scanned); the last applied
    edit by (edited_at, edit_id) decides, and 'delete' removes the path.
    Since a scan ranks below an edit of the same instant, this is exactly
    "the greatest version by (time, origin, id)".
    """
    cur = _latest(file_versions(entries, edits), F.struct("ts", "origin_rank", "origin_id"),
                  ["ts", "origin_rank", "origin_id", "op", "is_dir", "content", "size_bytes",
                   "modified_at"])
    return (cur.filter(F.col("op") != "delete")
            .select("repo", "path", "is_dir", "content", "size_bytes", "modified_at",
                    F.when(F.col("origin_rank") == 0, "scan").otherwise("edit").alias("origin"),
                    "origin_id", F.col("ts").alias("updated_at")))


def path_changes(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """When each file last changed (repo, path, changed_at), deleted files included."""
    last = _latest(file_versions(entries, edits), F.struct("ts", "origin_rank", "origin_id"),
                   ["ts", "op", "is_dir", "modified_at"])
    at = F.when(F.col("op") == "delete", F.col("ts")).otherwise(F.coalesce("modified_at", "ts"))
    return last.filter(~F.col("is_dir")).select("repo", "path", at.alias("changed_at"))


def decode_sources(tree: DataFrame) -> DataFrame:
    """Strict UTF-8 decode of every '.py' file, with universal newlines.

    read_status is 'unreadable' (no content), 'bad_utf8' (not valid UTF-8)
    or 'ok'; text is set only for 'ok', with CR LF and then lone CR turned
    into LF.  A byte order mark and NUL characters are kept.
    """
    raw = F.col("content").cast("string")
    status = (F.when(F.col("content").isNull(), "unreadable")
              .when(~F.is_valid_utf8(raw), "bad_utf8").otherwise("ok"))
    return (tree.filter(~F.col("is_dir") & F.col("path").endswith(".py"))
            .select("repo", "path", "content")
            .withColumn("read_status", status)
            .select("repo", "path",
                    F.when(F.col("read_status") == "ok",
                           F.regexp_replace(raw, "\r\n?", "\n")).alias("text"),
                    "read_status"))
