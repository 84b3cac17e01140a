"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``stubwise/operators/sql/<query>.sql`` file computes one query's rows
over views named after the input tables.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("stubwise.operators").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
