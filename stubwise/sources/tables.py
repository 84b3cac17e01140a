"""Declared schemas of the input tables and readers that enforce them.

Every job reads its inputs through :func:`read_table`, which applies the
declared schema instead of inferring one, so a file whose column types drift
fails at the scan rather than producing silently different results.  Rows
that break a "never null" promise are separated by :func:`split_valid`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, L, I, TS, BIN = (T.StringType(), T.BooleanType(), T.LongType(),
                       T.IntegerType(), T.TimestampType(), T.BinaryType())


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per scanned file or directory of a repository checkout.
    "source_entries": _schema(
        ("entry_id", L, False), ("repo", S, False), ("path", S, False),
        ("is_dir", B, False), ("content", BIN, True), ("size_bytes", L, True),
        ("modified_at", TS, True), ("read_error", S, True), ("scanned_at", TS, False)),
    # One row per change to a file (create, modify or delete).
    "file_edits": _schema(
        ("edit_id", L, False), ("repo", S, False), ("path", S, False), ("op", S, False),
        ("edited_at", TS, False), ("received_at", TS, False), ("attempt_id", L, True),
        ("source", S, False), ("content", BIN, True)),
    # One row per run of the code-writing tool on one file.
    "attempt_logs": _schema(
        ("attempt_id", L, False), ("repo", S, False), ("workdir", S, False),
        ("target_file", S, False), ("attempt", I, False), ("started_at", TS, False),
        ("ended_at", TS, True), ("exit_code", I, True), ("log", S, True)),
    # One row per captured test run.
    "test_logs": _schema(
        ("run_id", L, False), ("repo", S, False), ("lib_path", S, False),
        ("test_id", S, True), ("started_at", TS, False), ("duration_ms", L, True),
        ("return_code", I, True), ("stdout", S, True), ("stderr", S, True),
        ("uploaded_at", TS, False)),
    # One row per import-rewrite rule.
    "import_rules": _schema(
        ("rule_id", L, False), ("module_prefix", S, False),
        ("markers", T.ArrayType(S, True), False), ("import_line", S, False),
        ("symbol", S, False)),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    schema = SCHEMAS[name]
    # Parquet readers ignore nullability, so read with the declared types and
    # treat the not-null promises separately in split_valid.
    relaxed = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])
    return spark.read.schema(relaxed).parquet(table_path(tables_dir, name))


def violations(name: str) -> F.Column:
    """Boolean column: the row breaks a not-null promise of its table."""
    checks = [F.col(f.name).isNull() for f in SCHEMAS[name] if not f.nullable]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def split_valid(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that keep the table's promises and the rejects."""
    bad = violations(name)
    return df.filter(~bad), df.filter(bad)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table and keep only rows that satisfy its declared schema."""
    valid, _ = split_valid(read_table(spark, tables_dir, name), name)
    return valid
