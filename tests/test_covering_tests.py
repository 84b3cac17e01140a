"""The chosen tests mention every name, none is spare, and they are few."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

from conftest import data_dir
from stubwise.operators import catalogs
from stubwise.operators.covering_tests import smallest_test_set
from stubwise.plans import queries as q
from stubwise.plans.workspace import workspace


def covers(rows) -> dict:
    found = defaultdict(lambda: defaultdict(set))
    for r in rows:
        found[r.repo, r.lib_path][r.path, r.lineno].add(r.function)
    return found


def check(mentions, chosen) -> dict[tuple, int]:
    """Compare the choice with all names; the number of tests per library."""
    sets, picked = covers(mentions), defaultdict(list)
    for r in chosen:
        picked[r.repo, r.lib_path].append((r.path, r.lineno))
    assert picked.keys() == sets.keys()
    for lib, tests in picked.items():
        names = set().union(*sets[lib].values())
        assert len(set(tests)) == len(tests) and set().union(*(sets[lib][t] for t in tests)) == names
        assert all(set().union(*(sets[lib][t] for t in tests if t != spare)) != names for spare in tests)
    return {lib: len(tests) for lib, tests in picked.items()}


def test_against_the_fewest_tests(spark):
    draw = random.Random(3)
    rows = [("r", f"lib{lib}", f"f{draw.randrange(9)}", "lib/t.py", t, f"test_{t}")
            for lib in range(25) for t in range(8) for _ in range(draw.randint(1, 5))]
    # Taking the widest test first makes it spare in the end.
    rows += [("r", "wide", f, "t.py", t, "test_x") for t, names in enumerate(["abcd", "abe", "cdf"]) for f in names]
    df = spark.createDataFrame(rows, "repo string, lib_path string, function string, path string, lineno int, test string")
    found = check(df.collect(), smallest_test_set(df).collect())
    assert found["r", "wide"] == 2
    for lib, sets in covers(df.collect()).items():
        names = set().union(*sets.values())
        fewest = next(n for n in range(1, 9) if any(set().union(*c) == names for c in combinations(sets.values(), n)))
        assert found[lib] <= fewest * (1 + math.log(max(map(len, sets.values()))))
    assert smallest_test_set(df.limit(0)).collect() == []


def test_given_tables(spark):
    d = data_dir("sf0.001")
    c = workspace(spark, d).current
    mentions = catalogs.test_mentions(c.nodes, c.test_files, c.stubs, c.owners).collect()
    assert mentions and check(mentions, q.smallest_test_set(spark, d).collect())
