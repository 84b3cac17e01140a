"""The test catalog put together from the rows of other queries."""

from __future__ import annotations

from collections import defaultdict


def catalog_from(methods, functions, test_files) -> dict:
    """Tests by class and test functions per (repo, lib_path, library, rel_path),
    from collected rows of test methods, test functions and candidate files."""
    classes, flat = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for r in methods:
        classes[r.repo, r.path][r.class_name].append(r.function)
    for r in sorted(functions, key=lambda r: r.ordinal):
        flat[r.repo, r.path].append(r.function)
    return {(f.repo, f.lib_path, f.library, f.rel_path): (
        {c: sorted(tests) for c, tests in classes[f.repo, f.path].items()}, flat[f.repo, f.path])
        for f in test_files if classes[f.repo, f.path] or flat[f.repo, f.path]}


def catalog_of(rows) -> dict:
    """The same shape from collected catalog rows."""
    return {(r.repo, r.lib_path, r.library, r.rel_path): (
        {c: sorted(tests) for c, tests in r.classes.items()}, r.functions) for r in rows}
