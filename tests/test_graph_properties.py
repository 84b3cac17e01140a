"""Graph operators on many random graphs at once (one graph per repository),
checked against Tarjan's algorithm and depth-first search."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F
from stubwise import session
from stubwise.operators import graph, ordering


def _frames(spark, graphs):
    verts, edges = [], []
    for g, (n, es) in enumerate(graphs):
        repo = f"g{g:03d}"
        verts += [(repo, f"v{i:02d}") for i in range(n)]
        edges += [(repo, f"v{a:02d}", f"v{b:02d}") for a, b in es]
    v = spark.createDataFrame(verts, "repo string, path string")
    e = spark.createDataFrame(edges, "repo string, path string, dep_path string")
    return v, e, set(verts), set(edges)


def test_chain_and_diamond_levels(spark):
    v, e, _, _ = _frames(spark, [(5, {(3, 1), (3, 2), (1, 0), (2, 0)})])
    topo = {r.path: (r.level, r.position)
            for r in graph.topological_order(v, graph.break_cycles(v, e)).collect()}
    assert topo == {"v00": (0, 1), "v04": (0, 2), "v01": (1, 3), "v02": (1, 4), "v03": (2, 5)}


def _tables_written(monkeypatch):
    """Counts the tables that graph operators write from now on."""
    written, write = [], session.materialize

    def counted(df, **metrics):
        written.append(1)
        return write(df, **metrics)

    for module in (session, graph, ordering):
        monkeypatch.setattr(module, "materialize", counted)
    return written


def test_a_long_chain_takes_few_tables(spark, monkeypatch):
    n = 1000
    v = spark.createDataFrame([("r", f"f{i:04d}") for i in range(n)], "repo string, path string")
    # Made up: every file needs the next one, in an order that does not follow their names.
    place = list(range(n))
    random.Random(1).shuffle(place)
    e = spark.createDataFrame([("r", f"f{a:04d}", f"f{b:04d}") for a, b in zip(place, place[1:], strict=False)],
                              "repo string, path string, dep_path string")
    written = _tables_written(monkeypatch)
    assert graph.dependency_cycles(v, e).count() == 0
    assert len(written) < 50
    written.clear()
    order = graph.topological_order(v, e.withColumn("removed", F.lit(False))).collect()
    assert len(written) < 50
    assert {r.path: (r.level, r.position) for r in order} == {
        f"f{p:04d}": (n - 1 - i, n - i) for i, p in enumerate(place)}


def test_a_long_cycle_is_cut_once(spark, monkeypatch):
    n = 5000
    v = spark.createDataFrame([("r", f"f{i:04d}") for i in range(n)], "repo string, path string")
    e = spark.createDataFrame([("r", f"f{i:04d}", f"f{(i + 1) % n:04d}") for i in range(n)],
                              "repo string, path string, dep_path string")
    written = _tables_written(monkeypatch)
    assert [tuple(r) for r in graph.cut_files(v, e).collect()] == [("r", "f0000")]
    assert len(written) < 100


def test_a_component_of_forty_files_takes_few_tables(spark, monkeypatch):
    n = 40
    v, e, _, _ = _frames(spark, [(n, {(i, i + 1) for i in range(n - 1)} | {(i + 1, i) for i in range(n - 1)})])
    written = _tables_written(monkeypatch)
    assert {r.path for r in graph.cut_files(v, e).collect()} == {f"v{i:02d}" for i in range(n - 1)}
    assert len(written) < 100


def test_levels_of_a_cyclic_graph_are_refused(spark):
    v, e, _, _ = _frames(spark, [(3, {(0, 1), (1, 2), (2, 0), (0, 2), (2, 1), (1, 0)})])
    with pytest.raises(ValueError, match="cycle"):
        graph.dependency_levels(v, e)
