"""Plan and progress queries on one small made-up corpus with known answers.

``a`` is needed by ``b`` and ``c``, ``b`` by ``c``; ``d`` stands alone.
"""

from __future__ import annotations

import datetime as dt

import pytest
from tables import T0, tree, write_tables

from stubwise.plans import queries as q

STUB = "def {0}():\n    raise NotImplementedError()\n"


def run(i, hours, code, out, test=None):
    at = T0 + dt.timedelta(hours=hours)
    return dict(run_id=i, repo="r", lib_path="lib", test_id=test, started_at=at, duration_ms=1, return_code=code,
                stdout=out, stderr=None, uploaded_at=at)


@pytest.fixture(scope="module")
def tables_dir():
    return write_tables(
        source_entries=tree({
            "lib/a.py": STUB.format("one") + STUB.format("two"),
            "lib/b.py": "from lib.a import one\n" + STUB.format("three"),
            "lib/c.py": "from lib.b import three\nfrom lib.a import two\n" + STUB.format("four"),
            "lib/d.py": STUB.format("five"),
            "lib/tests/test_a.py": "def test_x():\n    pass\ndef test_y():\n    pass\n",
            "idle/tests/data.txt": ""}),
        test_logs=[run(1, 1, 0, "2 passed in 1s\n"), run(2, 2, 1, "1 failed, 1 passed in 1s\n"),
                   run(3, 3, 0, "1 passed in 1s\n", test="tests/test_a.py::test_x")])


def rows(df, *columns) -> set:
    def plain(v):
        return tuple(v) if isinstance(v, list) else v
    return {tuple(plain(r[c]) for c in columns) for r in df.collect()}


DEPENDENCIES = {"lib/a.py": (), "lib/b.py": ("lib/a.py",), "lib/c.py": ("lib/a.py", "lib/b.py"), "lib/d.py": ()}


def test_dependency_sets(spark, tables_dir):
    assert rows(q.dependency_sets(spark, tables_dir), "path", "dependencies") == set(DEPENDENCIES.items())


def test_work_items(spark, tables_dir):
    position = {r.path: r.position for r in q.topological_order(spark, tables_dir).collect()}
    assert sorted(position.values()) == [1, 2, 3, 4]
    assert position["lib/a.py"] < position["lib/b.py"] < position["lib/c.py"]
    names = {"one": "a", "two": "a", "three": "b", "four": "c", "five": "d"}
    assert rows(q.work_items(spark, tables_dir), "repo", "position", "lib_path", "library", "path", "rel_path",
                "function", "dependencies") == {
        ("r", position[f"lib/{f}.py"], "lib", "lib", f"lib/{f}.py", f"{f}.py", name, DEPENDENCIES[f"lib/{f}.py"])
        for name, f in names.items()}


def test_import_hotspots(spark, tables_dir):
    assert rows(q.import_hotspots(spark, tables_dir), "repo", "rank", "path", "direct_dependents",
                "all_dependents") == {("r", 1, "lib/a.py", 2, 2), ("r", 2, "lib/b.py", 1, 1)}


def test_suite_evaluation(spark, tables_dir):
    assert rows(q.suite_evaluation(spark, tables_dir), "lib_path", "library", "runs", "run_id", "summary",
                "passed") == {("lib", "lib", 2, 2, "1 failed, 1 passed in 1s", False),
                              ("idle", "idle", 0, None, None, None)}


def test_library_progress(spark, tables_dir):
    assert rows(q.library_progress(spark, tables_dir), "lib_path", "stub_files", "stub_functions", "test_files",
                "tests", "suite_passed") == {("lib", 4, 5, 1, 2, False), ("idle", 0, 0, 0, 0, None)}
