"""Empty rule tables, replaced tables, empty runs, deleted files and long logs."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from tables import SCHEMAS, tree, write_tables

from pyspark.sql import functions as F
from stubwise.functions.text import summary_line
from stubwise.operators import graph
from stubwise.plans import queries as q

STUB = "def later():\n    raise NotImplementedError()\n"


def test_replaced_table_gives_new_rows(spark):
    d = write_tables(source_entries=tree({"a/tests/test_t.py": "", "a/m.py": STUB}))
    assert q.stub_catalog(spark, d).first().functions == ["later"]
    rows = tree({"a/tests/test_t.py": "", "a/m.py": STUB.replace("later", "much_later")})
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMAS["source_entries"]), f"{d}/source_entries.parquet")
    assert q.stub_catalog(spark, d).first().functions == ["much_later"]


def test_chain_steps_grow_with_its_length(spark, monkeypatch):
    written = []
    keep = graph.LoopState.keep
    monkeypatch.setattr(graph.LoopState, "keep", lambda self, df, **m: written.append(1) or keep(self, df, **m))

    def steps(n):
        written.clear()
        v = spark.createDataFrame([("r", f"{i:03}") for i in range(n)], "repo string, path string")
        e = spark.createDataFrame([("r", f"{i:03}", f"{i + 1:03}") for i in range(n - 1)],
                                  "repo string, path string, dep_path string")
        assert graph.dependency_cycles(v, e).count() == 0
        return len(written)

    assert steps(16) <= 2 * steps(8)


def test_spaces_inside_a_log_cost_little(spark):
    df = spark.range(1).select(F.concat(F.lit("1 passed"), F.repeat(F.lit(" "), 100_000), F.lit("x\n")).alias("o"))
    start = time.perf_counter()
    assert df.select(summary_line(F.col("o"), F.lit(None).cast("string"))).first()[0].startswith("1 passed")
    assert time.perf_counter() - start < 5
