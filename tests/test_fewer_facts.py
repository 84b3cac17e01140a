"""Queries about stubs and dependencies keep only the syntax facts that they need.

The sources are made up for the tests.
"""

from __future__ import annotations

from tables import tree, write_tables

from stubwise.functions import syntax_facts
from stubwise.operators import catalogs, imports
from stubwise.plans import current
from stubwise.plans.workspace import workspace

STUB = """
import os.path
from . import near
class A:
    async def load(self):
        def inner():
            try:
                pass
            finally:
                raise NotImplementedError()
            raise NotImplementedError("inner")
    def read(self, value):
        total = value + value * value
        helper(total).field.close(near.x, lambda: os.sep)
        raise errors.NotImplementedError("read")
match value:
    case 1:
        def chosen(): raise NotImplementedError()
"""
#: Mentions the error, but holds no stub.
DONE = "def check(v):\n    if v:\n        raise NotImplementedError()\n    return helper(v)\n"


def _tables():
    return write_tables(source_entries=tree({
        "p/a.py": STUB, "p/near.py": STUB.replace("near", "a"), "p/done.py": DONE, "p/bad.py": "def (NotImplementedError",
        "p/tests/test_a.py": ""}))


def test_stub_queries_keep_few_facts(spark):
    c = workspace(spark, _tables()).scanned
    kinds = {(r.path, r.kind) for r in c.stub_nodes.collect()}
    assert "Name" not in {kind for _, kind in kinds}
    assert {kind for path, kind in kinds if path == "p/done.py"} == {"Module"}
    assert {r.function for r in c.stubs.filter("path = 'p/a.py'").collect()} == {"inner", "read", "chosen"}
    edges = set(c.stub_edges.collect())
    # Now from all facts.
    assert edges == set(imports.dependency_edges(c.nodes, c.stub_files).collect())
    assert set(c.stubs.collect()) == set(catalogs.stub_functions(c.nodes, c.source_files).collect())


def test_dependency_queries_keep_few_facts(spark):
    c = workspace(spark, _tables()).scanned
    facts, files = c.mention_nodes, c.parsed_sources
    assert {r.kind for r in facts.collect()} == {"Module", "Import", "ImportFrom", "Call", "Attribute"}
    assert {r.path for r in files.collect()} == {"p/a.py", "p/near.py", "p/done.py", "p/tests/test_a.py"}
    names = set(imports.dependency_names(facts, files).collect())
    assert names == set(imports.dependency_names(c.nodes, files).collect())


def test_names_are_read_in_one_pass(spark, capsys):
    c = workspace(spark, _tables()).scanned
    imports.dependency_names(c.mention_nodes, c.stub_files).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Union" not in plan


def test_test_catalogs_keep_definitions_alone(spark):
    case = ("import unittest\nclass A(unittest.TestCase, Base[int]):\n    def test_b(self):\n        def test_in(): check(self.x)\n"
            "    async def test_no(self): pass\n    if True:\n        def test_if(self): pass\n    def test_a(self): pass\n"
            "try:\n    def test_tried(): pass\nexcept Error:\n    class B(TestCase):\n        def test_c(self): pass\n"
            "else:\n    def test_else(): pass\nfinally:\n    def test_last(): pass\nclass A(TestCase):\n    def test_z(self): pass\n")
    c = workspace(spark, write_tables(source_entries=tree({
        "p/tests/test_a.py": case, "p/tests/test_bad.py": "def (", "p/tests/test_none.py": "x = f(y)\n"}))).scanned
    facts, files = c.definition_nodes, c.test_files
    assert {r.kind for r in facts.filter("field is null or field <> 'bases'").collect()} == {
        "Module", "ClassDef", "FunctionDef"}
    for of in (catalogs.test_functions, catalogs.testcase_classes, catalogs.test_methods, catalogs.test_catalog):
        rows = sorted(map(str, of(facts, files).collect()))
        assert rows and rows == sorted(map(str, of(c.nodes, files).collect()))


def test_rewritten_files_are_parsed_once(spark, monkeypatch, capsys):
    used = []
    edges_of = imports.dependency_edges
    monkeypatch.setattr(imports, "dependency_edges", lambda nodes, files: used.append(nodes) or edges_of(nodes, files))
    current.Plan(workspace(spark, _tables()))
    used[-1].explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_versions_report_raising_functions_alone():
    rows = syntax_facts.raise_facts(STUB)
    assert [r[3] for r in rows].count("Module") == 1
    assert {r[3] for r in rows} == {"Module", "FunctionDef", "Raise"}
    assert {r[4] for r in rows if r[3] == "FunctionDef"} == {"inner", "read", "chosen"}
