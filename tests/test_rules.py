"""Semantic rules of the catalogs, imports, rewrite and run summaries on small inputs."""

from __future__ import annotations

from tables import T0, tree, write_tables

from stubwise.operators import libraries
from stubwise.plans import queries as q


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_libraries_rules(spark):
    d = write_tables(source_entries=tree(
        {"tests/x.py": "", "b/tests": "", "venv/c/tests/t.py": "", "x/y/tests/t.py": "",
         "Tests/z.py": "", "p/Tests/t.py": ""},
        dirs=("a", "a/tests", "empty")))
    assert _rows(q.find_libraries(spark, d), "lib_path", "library") == [("a", "a"), ("x/y", "y")]
    tree_df = q.corpus_snapshot(spark, d)
    assert _rows(libraries.find_libraries(tree_df, recursive=False), "lib_path") == [("a",)]


def test_file_selection_rules(spark):
    d = write_tables(source_entries=tree({
        "a/tests/test_t.py": "", "a/tests/x_test.py": "", "a/tests/testXa.py": "",
        "a/x.egg-info/m.py": "", "a/build/z.py": "", "a/site-packages/s.py": "",
        "a/pkg/test_inline.py": "", "a/__init__.py": "", "a/conftest.py": "", "a/README.md": "",
        "ab/tests/test_other.py": ""}))
    src = {r[0] for r in _rows(q.select_source_files(spark, d), "path")}
    assert "a/x.egg-info/m.py" in src and "a/site-packages/s.py" in src
    assert "a/build/z.py" not in src and "a/__init__.py" not in src and "a/conftest.py" not in src
    tests = {(r[0], r[1]) for r in _rows(q.select_test_files(spark, d), "lib_path", "path")}
    assert tests == {("a", "a/tests/test_t.py"), ("a", "a/pkg/test_inline.py"),
                     ("ab", "ab/tests/test_other.py")}
    files = q.library_files(spark, d)
    globbed = libraries.select_source_files(files, exclude_patterns=["m*.py"])
    assert "a/x.egg-info/m.py" not in {r.path for r in globbed.collect()}


def test_decode_and_parse_status(spark):
    # Made-up files for the test, corrupted on purpose: CR line ends, a byte order
    # mark, a NUL byte, a too-deep expression, Latin-1 bytes, an unreadable file.
    d = write_tables(source_entries=tree({
        "a/tests/t.py": "x = 1\r\ny = 2\rz = 3\n", "a/bom.py": "\ufeffx = 1\n",
        "a/nul.py": "x = 1\x00\n", "a/deep.py": "x = " + "1+" * 100000 + "1\n",
        "a/latin.py": b"# \xe9\n", "a/gone.py": None, "a/empty.py": "", "a/noeol.py": "a\nb"}))
    dec = {r.path: (r.text, r.read_status) for r in q.decode_sources(spark, d).collect()}
    assert dec["a/tests/t.py"] == ("x = 1\ny = 2\nz = 3\n", "ok")
    assert dec["a/latin.py"] == (None, "bad_utf8") and dec["a/gone.py"] == (None, "unreadable")
    assert dec["a/bom.py"][0].startswith("\ufeff")
    health = {r.path: (r.read_status, r.parse_status, r.lines) for r in q.source_health(spark, d).collect()}
    assert health["a/bom.py"][1] == "syntax_error"
    assert health["a/nul.py"][1] == "syntax_error"
    assert health["a/deep.py"][1] == "too_complex"
    assert health["a/empty.py"] == ("ok", "ok", 0)
    assert health["a/noeol.py"] == ("ok", "ok", 2)
    assert health["a/gone.py"] == ("unreadable", None, None)


TEST_SRC = """import unittest
from unittest import TestCase
class T(unittest.TestCase):
    def test_a(self):
        pass
    def helper(self):
        def test_nested():
            pass
    async def test_async(self):
        pass
    if True:
        def test_in_if(self):
            pass
class T(TestCase):
    def test_b(self):
        pass
class U(T):
    def test_c(self):
        pass
class P:
    def test_p(self):
        pass
def test_top():
    pass
"""


def test_test_catalog_rules(spark):
    d = write_tables(source_entries=tree({
        "a/tests/test_one.py": TEST_SRC,
        "a/tests/test_empty.py": "from unittest import TestCase\nclass E(TestCase):\n    pass\n",
        "a/tests/test_broken.py": "def f(:\n"}))
    classes = _rows(q.testcase_classes(spark, d), "path", "class_name", "lineno")
    assert classes == [("a/tests/test_empty.py", "E", 2), ("a/tests/test_one.py", "T", 3),
                       ("a/tests/test_one.py", "T", 14)]
    kept = {r.path for r in q.files_with_tests(spark, d).collect()}
    assert kept == {"a/tests/test_one.py", "a/tests/test_empty.py"}
    cat = {r.rel_path: (r.classes, r.functions) for r in q.test_catalog(spark, d).collect()}
    assert set(cat) == {"tests/test_one.py"}
    classes_map, functions = cat["tests/test_one.py"]
    assert classes_map == {"T": ["test_a", "test_b"]}
    # Breadth-first, as ast.walk visits them: depth 1, then 2, then 3.
    assert functions == ["test_top", "test_a", "test_b", "test_c", "test_p", "test_nested", "test_in_if"]
    ids = _rows(q.test_identifiers(spark, d), "kind", "test_id")
    assert ("class", "tests/test_one.py::T::test_b") in ids
    assert ids.count(("function", "tests/test_one.py::test_a")) == 1


STUB_SRC = """import errors
def a():
    pass
def b():
    raise NotImplementedError
def c(v):
    if v:
        raise NotImplementedError()
async def d():
    raise NotImplementedError()
def e():
    x = 1
    raise errors.NotImplementedError("later")
class A:
    def __init__(self):
        raise NotImplementedError()
    def __eq__(self, o):
        raise NotImplementedError()
    def run(self):
        raise NotImplementedError()
class B:
    @property
    def run(self):
        raise NotImplementedError()
    def ünïcode(self):
        raise NotImplementedError()
"""


def test_stub_rules(spark):
    d = write_tables(source_entries=tree({"p/tests/test_x.py": "", "p/pkg/mod.py": STUB_SRC,
                                          "p/pkg/__init__.py": "def f():\n    raise NotImplementedError()\n"}))
    stubs = _rows(q.stub_functions(spark, d), "path", "function")
    assert stubs == [("p/pkg/mod.py", "__eq__"), ("p/pkg/mod.py", "e"), ("p/pkg/mod.py", "run"),
                     ("p/pkg/mod.py", "ünïcode")]
    cat = q.stub_catalog(spark, d).collect()
    assert [(r.rel_path, r.functions) for r in cat] == [("pkg/mod.py", ["__eq__", "e", "run", "ünïcode"])]
    report = q.stub_report(spark, d).collect()
    assert report[0].functions == "__eq__, e, run, ünïcode" and report[0].position == 1


def test_import_resolution_rules(spark):
    src = ("import a.b.c\nfrom a.b import c\nfrom .x import y\nfrom ..x import y\nfrom . import y\n"
           "from ...x import y\nfrom ... import y\nfrom .... import y\ndef f():\n    import os.path\n")
    d = write_tables(source_entries=tree({"lib/tests/t.py": "", "lib/pkg/mod.py": src}))
    names = {r.name for r in q.extract_imports(spark, d).collect()}
    assert names == {"a", "a.b", "lib.pkg.x", "lib.x", "lib.pkg", "x", "", "os"}


def test_references_rules(spark):
    src = "def f(self):\n    g()\n    a.b()\n    c.d.e\n    len(self.x)\n    h()()\n"
    d = write_tables(source_entries=tree({"lib/tests/t.py": "", "lib/m.py": src}))
    names = {r.name for r in q.extract_references(spark, d).collect()}
    assert names == {"g", "a", "c", "len", "self", "h"}


def test_module_name_collisions(spark):
    d = write_tables(source_entries=tree({"a.b/c.py": "", "a/b/c.py": "", "a/b/d.py": ""}))
    rows = q.module_name_collisions(spark, d).collect()
    assert [(r.fqn, r.paths, r.resolved_path) for r in rows] == [
        ("a.b.c", ["a.b/c.py", "a/b/c.py"], "a/b/c.py")]


def test_stub_dependency_edges_and_plan(spark):
    stub = "def f():\n    raise NotImplementedError()\n"
    files = {
        "lib/tests/t.py": "",
        "lib/pkg/core.py": "from .api import x\n" + stub,
        "lib/pkg/ops.py": "from .core import x\n" + stub,
        "lib/pkg/api.py": "from .ops import x\n" + stub,
        "lib/pkg/loop.py": "from .loop import x\n" + stub,
        "lib/pkg/done.py": "from .core import x\ndef g():\n    pass\n",
        "lib/pkg/via.py": "from .done import a\nfrom pkg.core import x\n" + stub,
        "lib/plug/tests/t.py": "",
        "lib/plug/impl.py": "import lib\n" + stub,
    }
    d = write_tables(source_entries=tree(files))
    edges = _rows(q.dependency_edges(spark, d), "path", "dep_path")
    assert edges == [("lib/pkg/api.py", "lib/pkg/ops.py"), ("lib/pkg/core.py", "lib/pkg/api.py"),
                     ("lib/pkg/loop.py", "lib/pkg/loop.py"), ("lib/pkg/ops.py", "lib/pkg/core.py")]
    cycles = _rows(q.dependency_cycles(spark, d), "path", "component", "size")
    assert cycles == [("lib/pkg/api.py", "lib/pkg/api.py", 3), ("lib/pkg/core.py", "lib/pkg/api.py", 3),
                      ("lib/pkg/loop.py", "lib/pkg/loop.py", 1), ("lib/pkg/ops.py", "lib/pkg/api.py", 3)]
    removed = {r.path for r in q.break_cycles(spark, d).collect() if r.removed}
    assert removed == {"lib/pkg/api.py", "lib/pkg/loop.py"}
    order = _rows(q.topological_order(spark, d), "path", "level", "position")
    # api is cut (smallest of its cycle), so core depends on api and ops on core.
    assert order == [("lib/pkg/api.py", 0, 1), ("lib/pkg/core.py", 1, 5), ("lib/pkg/loop.py", 0, 2),
                     ("lib/pkg/ops.py", 2, 6), ("lib/pkg/via.py", 0, 3), ("lib/plug/impl.py", 0, 4)]
    batches = {r.path: r for r in q.work_batches(spark, d).collect()}
    # The nested library's file is owned by the outermost library and listed once.
    assert batches["lib/plug/impl.py"].lib_path == "lib"
    assert batches["lib/plug/impl.py"].rel_path == "plug/impl.py"
    assert batches["lib/pkg/core.py"].request == "Implement the following functions in pkg/core.py: f"
    assert all(b.total == len(batches) for b in batches.values())


def test_summaries(spark):
    # Made-up test-runner output for the test (CRLF, trailing spaces, tabs,
    # a no-break space, Arabic-Indic digits, a run that never launched).
    logs = [
        dict(run_id=1, repo="r", lib_path="a", test_id=None, started_at=T0, duration_ms=5, return_code=0,
             stdout="..\r\n3 passed, 1 warning in 0.50s\r\n  ", stderr="", uploaded_at=T0),
        dict(run_id=2, repo="r", lib_path="a", test_id=None, started_at=T0, duration_ms=None,
             return_code=None, stdout=None, stderr=None, uploaded_at=T0),
        dict(run_id=3, repo="r", lib_path="a", test_id=None, started_at=T0, duration_ms=1, return_code=1,
             stdout="1 failed, 2 passed in 1s\n", stderr="\t2 warnings emitted\u00a0\n", uploaded_at=T0),
        dict(run_id=4, repo="r", lib_path="a", test_id=None, started_at=T0, duration_ms=1, return_code=0,
             stdout="3 skipped, 1 warning in 0.1s\n2 errors\n", stderr="", uploaded_at=T0),
        dict(run_id=5, repo="r", lib_path="a", test_id="t.py::x", started_at=T0, duration_ms=1,
             return_code=0, stdout="\u0663 passed, \u0661\u0660 deselected in 2.5s\n", stderr="",
             uploaded_at=T0),
        dict(run_id=5, repo="r", lib_path="a", test_id="t.py::x", started_at=T0, duration_ms=1,
             return_code=0, stdout="\u0663 passed, \u0661\u0660 deselected in 2.5s\n", stderr="",
             uploaded_at=T0),
    ]
    d = write_tables(test_logs=logs)
    s = {r.run_id: (r.summary, r.passed) for r in q.summarize_test_runs(spark, d).collect()}
    assert s == {1: ("3 passed, 1 warning in 0.50s", True), 2: ("", False),
                 3: ("2 warnings emitted", False), 4: ("", True),
                 5: ("\u0663 passed, \u0661\u0660 deselected in 2.5s", True)}
    c = {r.run_id: r for r in q.test_run_counts(spark, d).collect()}
    assert (c[1].passed, c[1].warnings, c[1].seconds) == (3, 1, 0.5)
    assert (c[5].passed, c[5].deselected, c[5].seconds) == (3, 10, 2.5)
    assert (c[2].passed, c[2].seconds) == (0, None)


def test_empty_inputs(spark):
    d = write_tables()
    for name in ("stub_catalog", "test_catalog", "topological_order", "work_batches",
                 "summarize_test_runs", "corpus_apply_edits", "implementation_outcomes"):
        df = getattr(q, name)(spark, d)
        assert df.count() == 0, name


def test_import_localization_chain(spark):
    src = ("from pkg.a import x\nfrom pkg.b import y\nfrom .a import A\nfrom .b import B\n"
           "def f():\n    return A()\ndef g():\n    raise NotImplementedError()\n"
           "class K:\n    def m(self):\n        return B()\n")
    rules = [dict(rule_id=1, module_prefix="pkg", markers=["a"], import_line="from .a import A", symbol="A"),
             dict(rule_id=2, module_prefix="pkg", markers=["b"], import_line="from .b import B", symbol="B")]
    d = write_tables(source_entries=tree({"lib/tests/t.py": "", "lib/mod.py": src}), import_rules=rules)
    rows = q.import_localization(spark, d).collect()
    assert len(rows) == 1
    r = rows[0]
    # Rule 1 moves its import into f; rule 2 would break the method's indentation, so it is skipped.
    assert r.rules == [1, 2] and r.status == "rejected"
    assert r.text == ("from pkg.a import x\nfrom pkg.b import y\nfrom .b import B\n"
                      "def f():\n    from .a import A\n    return A()\ndef g():\n    raise NotImplementedError()\n"
                      "class K:\n    def m(self):\n        return B()\n")
