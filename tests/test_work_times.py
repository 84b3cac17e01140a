"""Critical path and next wave of a work plan, against brute force over random plans."""

from __future__ import annotations

import random

from stubwise.operators.planning import critical_path, ready_batches


def made_plans(seed):
    """Made-up repositories: work of each file, and kept dependencies on earlier files."""
    draw, plans = random.Random(seed), {}
    for g in range(25):
        n = draw.randint(1, 9)
        plans[f"g{g}"] = ([draw.randint(1, 4) for _ in range(n)],
                          {(a, b) for a in range(n) for b in range(a) if draw.random() < 0.3})
    return plans


def frames(spark, plans):
    batches = [(r, f"f{i}", i, "lib", f"f{i}", [f"s{k}" for k in range(w)], f"do f{i}")
               for r, (work, _) in plans.items() for i, w in enumerate(work)]
    edges = [(r, f"f{a}", f"f{b}", False) for r, (_, deps) in plans.items() for a, b in deps]
    edges += [(r, "f0", f"f{len(work) - 1}", True) for r, (work, _) in plans.items()]  # cut, so it does not count
    return (spark.createDataFrame(batches, "repo string, path string, position long, lib_path string, "
                                           "rel_path string, functions array<string>, request string"),
            spark.createDataFrame(edges, "repo string, path string, dep_path string, removed boolean"))


def schedule(work, deps, delayed=None, delay=0):
    start = []
    for i in range(len(work)):
        start.append(max((start[b] + work[b] for a, b in deps if a == i), default=0) + (delay if i == delayed else 0))
    return start, max(s + w for s, w in zip(start, work, strict=True))


def test_critical_path(spark):
    plans = made_plans(1)
    expected = {}
    for repo, (work, deps) in plans.items():
        start, total = schedule(work, deps)
        for i, w in enumerate(work):
            slack = max(d for d in range(total + 1) if schedule(work, deps, i, d)[1] == total)
            expected[repo, f"f{i}"] = (w, start[i], slack, total, slack == 0)
    got = critical_path(*frames(spark, plans)).collect()
    assert {(r.repo, r.path): tuple(r)[2:] for r in got} == expected


def test_ready_batches(spark):
    draw, plans = random.Random(2), made_plans(2)
    tries = [(r, "lib", f"f{i}", k, draw.choice([0, 1, None])) for r, (work, _) in plans.items()
             for i in range(len(work)) for k in (1, 2) if draw.random() < 0.35]
    logs = spark.createDataFrame([(r, "", t, k, e) for r, w, t, k, e in tries] + [("g0", "elsewhere", "f0", 2, 0)],
                                 "repo string, workdir string, target_file string, attempt int, exit_code int")
    batches, broken = frames(spark, plans)
    batches = batches.replace({f"f{i}": f"/f{i}" for i in range(9)}, subset=["path"])
    broken = broken.replace({f"f{i}": f"/f{i}" for i in range(9)}, subset=["path", "dep_path"])
    expected = {}
    for repo, (work, deps) in plans.items():
        mine = {i: [(k, e) for r, _, t, k, e in tries if (r, t) == (repo, f"f{i}")] for i in range(len(work))}
        done = {i for i, m in mine.items() if any(e == 0 or k == 2 for k, e in m)}
        for i in set(mine) - done:
            if all(b in done for a, b in deps if a == i):
                expected[repo, f"/f{i}"] = (i, 2 if mine[i] else 1)
    got = ready_batches(batches, broken, logs).collect()
    assert {(r.repo, r.path): (r.position, r.next_attempt) for r in got} == expected
