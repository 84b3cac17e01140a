"""Remaining corpus and log queries against direct computations, including
the error bounds of the approximate ones."""

from __future__ import annotations

import ast

import pytest
from stubwise.operators import imports

FOLDERS = ["sf0.001", "odd"]


def test_packages_of_few_files_are_counted_exactly(spark):
    rows = spark.range(300 * 30).selectExpr("'r' as repo", "concat('p', id % 300) as package", "concat('f', id) as path")
    found = imports.package_popularity_approx(rows).collect()
    assert len(found) == 300
    assert {r.files_estimate for r in found} == {30.0}
