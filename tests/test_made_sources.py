"""Stubs, imports, references and tests of files put together from known parts.

Each part is a few lines of made-up Python with the facts it adds to a file, so
the expected rows are known without parsing anything.
"""

from __future__ import annotations

import random

from tables import tree, write_tables

from stubwise.plans import queries as q
from stubwise.sources.tree_source import scan_source_tree

# lines, stubs, imports (from a module p.q.name), references
PARTS = [
    ("def s1():\n    raise NotImplementedError()\n", {"s1"}, set(), {"NotImplementedError"}),
    ("def s2():\n    x = 1\n    raise errors.NotImplementedError('later')\n", {"s2"}, set(), {"errors"}),
    ("class A:\n    def s3(self):\n        raise NotImplementedError()\n", {"s3"}, set(), {"NotImplementedError"}),
    ("def n1():\n    raise NotImplementedError\n", set(), set(), set()),
    ("def n2(v):\n    if v:\n        raise NotImplementedError()\n", set(), set(), {"NotImplementedError"}),
    ("async def n3():\n    raise NotImplementedError()\n", set(), set(), {"NotImplementedError"}),
    ("class B:\n    def __init__(self):\n        raise NotImplementedError()\n", set(), set(), {"NotImplementedError"}),
    ("import os.path\n", set(), {"os"}, set()),
    ("def f():\n    from json import loads\n", set(), {"json"}, set()),
    ("from .near import x\n", set(), {"p.q.near"}, set()),
    ("from . import y\n", set(), {"p.q"}, set()),
    ("from ..up import z\n", set(), {"p.up"}, set()),
    ("from .....far import w\n", set(), set(), set()),
    ("value = helper(1)\n", set(), set(), {"helper"}),
    ("path.join('a')\n", set(), set(), {"path"}),
    ("a.b.c\n", set(), set(), {"a"}),
]


def test_facts_of_made_files(spark):
    draw = random.Random(3)
    picks = {f"p/q/m{i}.py": draw.sample(PARTS, draw.randint(0, len(PARTS))) for i in range(40)}
    files = {path: "".join(part[0] for part in parts) for path, parts in picks.items()}
    d = write_tables(source_entries=tree({**files, "p/tests/test_none.py": ""}))

    def expected(k):
        return {(path, name) for path, parts in picks.items() for part in parts for name in part[k]}

    def found(df, column):
        return {(r.path, r[column]) for r in df.collect() if r.path in picks}

    assert found(q.stub_functions(spark, d), "function") == expected(1)
    assert found(q.extract_imports(spark, d), "name") == expected(2)
    assert found(q.extract_references(spark, d), "name") == expected(3)
    assert found(q.dependency_names(spark, d), "name") == expected(2) | expected(3)


# A class or function of a test file: its lines, test methods (class, method, line
# within the part, ordinal) and test functions in order of their depth.
TEST_PARTS = [
    ("class A(TestCase):\n    def test_a(self): pass\n    x = 1\n    def test_b(self): pass\n",
     [("A", "test_a", 2, 1), ("A", "test_b", 4, 2)], [(1, "test_a"), (1, "test_b")]),
    ("class B(unittest.TestCase):\n    async def test_a(self): pass\n    def helper(self): pass\n"
     "    if 1:\n        def test_c(self): pass\n    def test_d(self): pass\n",
     [("B", "test_d", 6, 1)], [(1, "test_d"), (2, "test_c")]),
    ("class C(django.test.TestCase):\n    def test_e(self): pass\n", [], [(1, "test_e")]),
    ("class D(A):\n    pass\n", [], []),
    ("class E(TestCase):\n    pass\n", [], []),
    ("def test_f():\n    def test_g(): pass\n", [], [(0, "test_f"), (1, "test_g")]),
    ("def tests(): pass\nasync def test_h(): pass\n", [], []),
]


def test_catalog_of_made_test_files(spark):
    draw = random.Random(4)
    picks = {f"tests/test_m{i}.py": draw.sample(TEST_PARTS, draw.randint(0, len(TEST_PARTS))) for i in range(30)}
    d = write_tables(source_entries=tree({f"p/{k}": "".join(t[0] for t in v) for k, v in picks.items()}))
    methods, catalog = set(), {}
    for path, parts in picks.items():
        above, classes, functions = 0, {}, []
        for text, tests, names in parts:
            for cls, name, line, ordinal in tests:
                methods.add((f"p/{path}", cls, above + 1, name, above + line, ordinal))
                classes.setdefault(cls, []).append(name)
            functions += [(depth, len(functions) + k, name) for k, (depth, name) in enumerate(names)]
            above += text.count("\n")
        if functions:
            catalog[path] = (classes, [name for _, _, name in sorted(functions)])
    assert {tuple(r)[1:] for r in q.test_methods(spark, d).collect()} == methods
    assert {r.rel_path: (r.classes, r.functions) for r in q.test_catalog(spark, d).collect()} == catalog


def test_every_number_of_partitions_scans_the_same_tree(spark, tmp_path):
    for name in ("one/a.py", "one/deep/er/b.py", "two/c.py", "two/empty/"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).mkdir() if name.endswith("/") else (tmp_path / name).write_text("x = 1\n")
    expected = {("one", "a.py"), ("one", "deep"), ("one", "deep/er"), ("one", "deep/er/b.py"), ("two", "c.py"),
                ("two", "empty")}
    for n in (1, 2, 16):
        rows = scan_source_tree(spark, str(tmp_path), partitions=n, layout="repos").collect()
        assert sorted((r.repo, r.path) for r in rows) == sorted(expected)
        rows = scan_source_tree(spark, str(tmp_path / "one"), partitions=n).collect()
        assert sorted(r.path for r in rows) == ["a.py", "deep", "deep/er", "deep/er/b.py"]
