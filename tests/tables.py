"""Build small input table folders for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    "source_entries": pa.schema([("entry_id", pa.int64()), ("repo", pa.string()), ("path", pa.string()),
                                 ("is_dir", pa.bool_()), ("content", pa.binary()), ("size_bytes", pa.int64()),
                                 ("modified_at", TS), ("read_error", pa.string()), ("scanned_at", TS)]),
    "file_edits": pa.schema([("edit_id", pa.int64()), ("repo", pa.string()), ("path", pa.string()),
                             ("op", pa.string()), ("edited_at", TS), ("received_at", TS),
                             ("attempt_id", pa.int64()), ("source", pa.string()), ("content", pa.binary())]),
    "attempt_logs": pa.schema([("attempt_id", pa.int64()), ("repo", pa.string()), ("workdir", pa.string()),
                               ("target_file", pa.string()), ("attempt", pa.int32()), ("started_at", TS),
                               ("ended_at", TS), ("exit_code", pa.int32()), ("log", pa.string())]),
    "test_logs": pa.schema([("run_id", pa.int64()), ("repo", pa.string()), ("lib_path", pa.string()),
                            ("test_id", pa.string()), ("started_at", TS), ("duration_ms", pa.int64()),
                            ("return_code", pa.int32()), ("stdout", pa.string()), ("stderr", pa.string()),
                            ("uploaded_at", TS)]),
    "import_rules": pa.schema([("rule_id", pa.int64()), ("module_prefix", pa.string()),
                               ("markers", pa.list_(pa.string())), ("import_line", pa.string()),
                               ("symbol", pa.string())]),
}
T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def tree(files: dict[str, str | bytes | None], dirs: tuple[str, ...] = (), repo: str = "r") -> list[dict]:
    """source_entries rows: files (text, bytes or None for unreadable) and directory rows."""
    rows = []
    for i, (path, content) in enumerate(sorted(files.items()), 1):
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append(dict(entry_id=i, repo=repo, path=path, is_dir=False, content=data,
                         size_bytes=None if data is None else len(data), modified_at=T0,
                         read_error=None if data is not None else "permission denied", scanned_at=T0))
    for j, path in enumerate(dirs, len(rows) + 1):
        rows.append(dict(entry_id=j, repo=repo, path=path, is_dir=True, content=None, size_bytes=None,
                         modified_at=T0, read_error=None, scanned_at=T0))
    return rows


def write_tables(**tables: list[dict]) -> str:
    """A fresh folder holding every input table (missing ones empty)."""
    root = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(root, f"{name}.parquet"))
    return root
