"""A Python data source that lists a mounted directory tree with file bytes.

``spark.read.format("source_tree").option("path", root).option("repo", name)``
yields rows shaped like ``source_entries``: every file and directory below
``root`` (the root itself excluded), hidden and underscore names and empty
directories included, with the bytes of every file.  With
``option("layout", "repos")`` every top-level directory of ``root`` is a
repository checkout and paths are relative to it.  Spark's ``binaryFile``
source is not used because it skips such names and cannot list directories.

Planning lists only the top few levels of the tree on the driver, until
there are enough subtrees to spread; each task then walks and reads its
own subtrees, so a repository with one huge directory is still split.  The
mount must be visible to every executor.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import stat

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stubwise.session import ship_package
from stubwise.sources.tables import SCHEMAS

SCHEMA = SCHEMAS["source_entries"]


class _Units(InputPartition):
    """A task's share: subtrees to walk and directories to list one level."""

    def __init__(self, walk: list[str], shallow: list[str]):
        self.walk = walk
        self.shallow = shallow


def _entry_id(repo: str, path: str, scanned_at: dt.datetime) -> int:
    digest = hashlib.blake2b(f"{repo}\0{path}\0{scanned_at.isoformat()}".encode("utf-8", "surrogatepass"),
                             digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _row(root: str, repo: str | None, full: str, scanned_at: dt.datetime):
    rel = os.path.relpath(full, root).replace(os.sep, "/")
    if repo is None:
        repo, _, rel = rel.partition("/")
    try:
        st = os.lstat(full)
    except OSError as exc:
        return (_entry_id(repo, rel, scanned_at), repo, rel, False, None, None, None, str(exc), scanned_at)
    modified = dt.datetime.fromtimestamp(st.st_mtime, dt.timezone.utc)
    if stat.S_ISDIR(st.st_mode):
        return (_entry_id(repo, rel, scanned_at), repo, rel, True, None, None, modified, None, scanned_at)
    try:
        with open(full, "rb") as fh:
            data = fh.read()
        return (_entry_id(repo, rel, scanned_at), repo, rel, False, data, len(data), modified, None,
                scanned_at)
    except OSError as exc:
        return (_entry_id(repo, rel, scanned_at), repo, rel, False, None, None, modified, str(exc),
                scanned_at)


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.root = os.path.abspath(options["path"])
        self.per_repo = options.get("layout", "repo") == "repos"
        self.repo = None if self.per_repo else (options.get("repo") or os.path.basename(self.root))
        self.target = int(options.get("partitions", "16"))
        self.depth = int(options.get("planningDepth", "3"))

    def partitions(self):
        shallow: list[str] = []
        frontier = [self.root]
        for level in range(max(1, self.depth)):
            # The folders of several checkouts are no entries, so their root is always split.
            if len(frontier) >= self.target and (level or not self.per_repo):
                break
            shallow.extend(frontier)
            nxt = []
            for d in frontier:
                try:
                    children = sorted(os.scandir(d), key=lambda e: e.name)
                except OSError:
                    continue
                for child in children:
                    if child.is_dir(follow_symlinks=False):
                        nxt.append(child.path)
            frontier = nxt
        units = [("walk", p) for p in frontier] + [("list", p) for p in shallow]
        n = max(1, min(self.target, len(units)))
        buckets = [([], []) for _ in range(n)]
        for i, (kind, p) in enumerate(units):
            (buckets[i % n][0] if kind == "walk" else buckets[i % n][1]).append(p)
        return [_Units(w, s) for w, s in buckets]

    def read(self, partition: _Units):
        scanned_at = dt.datetime.now(dt.timezone.utc)
        for d in partition.shallow:
            try:
                children = list(os.scandir(d))
            except OSError:
                continue
            for child in children:
                if self.per_repo and d == self.root:
                    continue  # a checkout's own folder is not an entry of it
                # Directories listed here are rows; their contents belong to other units.
                yield _row(self.root, self.repo, child.path, scanned_at)
        for top in partition.walk:
            for dirpath, dirnames, filenames in os.walk(top, followlinks=False):
                for name in dirnames + filenames:
                    yield _row(self.root, self.repo, os.path.join(dirpath, name), scanned_at)


class SourceTreeDataSource(DataSource):
    """Data source ``source_tree``: a mounted tree as source_entries rows."""

    @classmethod
    def name(cls) -> str:
        return "source_tree"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("source_tree")`` available in this session."""
    ship_package()
    spark.dataSource.register(SourceTreeDataSource)


def scan_source_tree(spark: SparkSession, root: str, repo: str | None = None,
                     partitions: int = 16, layout: str = "repo"):
    """All files and directories below ``root`` as source_entries rows.

    ``layout`` is 'repo' (``root`` is one checkout named ``repo``) or
    'repos' (each top-level folder of ``root`` is a checkout).
    """
    register(spark)
    reader = (spark.read.format("source_tree").option("path", root)
              .option("partitions", str(partitions)).option("layout", layout))
    if repo:
        reader = reader.option("repo", repo)
    return reader.load()
