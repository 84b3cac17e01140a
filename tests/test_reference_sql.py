"""Each query with reference SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from compare import diff, duck, duck_rows, spark_rows

from conftest import data_dir
from stubwise.plans import queries as q
from stubwise.plans.reference import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, name):
    d = data_dir(folder)
    df = getattr(q, name)(spark, d)
    got = spark_rows(df)
    expected = duck_rows(duck(d), SQL[name], df.columns)
    assert got == expected, diff(got, expected)
