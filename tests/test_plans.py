"""Plan shape: pruned and pushed-down scans, no pair-producing joins, no
row-at-a-time Python, and results independent of partitioning and input order."""

from __future__ import annotations

import contextlib
import io
import os
import random
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from stubwise.plans import queries as q


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


STRUCTURE = ["find_libraries", "library_files", "select_source_files", "owning_library",
             "nested_libraries", "module_names"]
LOGS = ["summarize_test_runs", "latest_test_results", "suite_pass_rate_daily", "implementation_outcomes",
        "edit_conflicts", "edit_arrival_lag", "unmatched_test_runs", "run_duration_quantiles"]


@pytest.mark.parametrize("name", STRUCTURE)
def test_structure_queries_never_read_file_bytes(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    schemas = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schemas and all("content" not in ln for ln in schemas), schemas


@pytest.mark.parametrize("name", STRUCTURE + LOGS + ["stub_catalog", "test_catalog", "dependency_edges"])
def test_no_pair_joins_or_row_udfs(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["corpus_profile", "edit_conflicts", "rescan_changes", "suites_to_rerun",
                                  "attempt_log_errors", "attempt_suite_effect"])
def test_wide_columns_are_never_shuffled(spark, name):
    """File bytes, logs and captured output stay where they are read."""
    details = _plan(getattr(q, name)(spark, data_dir("sf0.001"))).split("\n\n")
    moved = [d for d in details if re.match(r"\(\d+\) Exchange", d)]
    assert moved and not [d for d in moved if re.search(r"\b(content|log|stdout|stderr)#", d)]


def test_filters_reach_the_scan(spark):
    plan = _plan(q.module_names(spark, data_dir("sf0.001")))
    assert "StringEndsWith(path,.py)" in plan


def _shuffled_copy(src: str, seed: int) -> str:
    out = tempfile.mkdtemp(prefix="run-shuffled-", dir="/tmp")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(src, name))
            idx = list(range(t.num_rows))
            random.Random(seed).shuffle(idx)
            pq.write_table(t.take(idx), os.path.join(out, name), row_group_size=max(1, t.num_rows // 7))
    return out


@pytest.mark.parametrize("name", ["stub_report", "topological_order", "test_catalog", "suite_regressions",
                                  "corpus_apply_edits", "work_batches"])
def test_same_result_whatever_partitioning_and_order(spark, name):
    base = data_dir("odd")
    expected = sorted(map(tuple, getattr(q, name)(spark, base).collect()))
    shuffled = _shuffled_copy(base, 11)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = sorted(map(tuple, getattr(q, name)(spark, shuffled).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == expected
