"""Reports on pending stubs, test suites and costs, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from tables import T0, tree, write_tables

from stubwise.plans import queries as q

STUB = "def {0}():\n    raise NotImplementedError()\n"
DONE = "def {0}():\n    return 1\n"


def day(n: float) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def edit(i, path, at, content, op="modify", repo="r", attempt=None):
    return dict(edit_id=i, repo=repo, path=path, op=op, edited_at=at, received_at=at, attempt_id=attempt,
                source="tool", content=None if content is None else content.encode())


def run(i, at, code, lib="lib", test=None):
    return dict(run_id=i, repo="r", lib_path=lib, test_id=test, started_at=at, duration_ms=1,
                return_code=code, stdout="", stderr="", uploaded_at=at)


def attempt(i, at, log=None, ended=True, workdir="lib"):
    return dict(attempt_id=i, repo="r", workdir=workdir, target_file="a.py", attempt=1, started_at=at,
                ended_at=at + dt.timedelta(seconds=1.5) if ended else None, exit_code=0, log=log)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_existing_implementations(spark):
    here = tree({"lib/tests/t.py": "", "lib/a.py": STUB.format("f") + STUB.format("g"),
                 "lib/x/a.py": DONE.format("f"), "lib/b.py": DONE.format("g"),
                 "lib/y/a.py": STUB.format("f") + DONE.format("f")})
    other = tree({"lib/tests/t.py": "", "lib/a.py": "class C:\n    def f(self): pass\n",
                  "lib/z/a.py": "def f(:\n", "lib/w/a.py": "async def g(): pass\n"}, repo="s")
    for i, r in enumerate(other, 100):
        r["entry_id"] = i
    d = write_tables(source_entries=here + other)
    assert rows(q.existing_implementations(spark, d)) == {
        ("r", "lib/a.py", "f", 2, 2, "r", "lib/x/a.py"), ("r", "lib/y/a.py", "f", 2, 2, "r", "lib/x/a.py")}


def test_stub_test_coverage(spark):
    tests = ("from lib.a import h\n"
             "def test_one():\n    f()\n    m.f\n"
             "def test_two():\n    def inner():\n        return f\n"
             "def test_three(f=1):\n    'f'\n"
             "def helper():\n    f()\n")
    d = write_tables(source_entries=tree({
        "lib/tests/test_a.py": tests, "lib/tests/test_b.py": "def test_four():\n    x.f()\n",
        "lib/a.py": STUB.format("f") + STUB.format("h"), "lib/b.py": STUB.format("f"),
        "other/tests/test_c.py": "def test_five():\n    f()\n    h()\n"}))
    assert rows(q.stub_test_coverage(spark, d)) == {
        ("r", "lib/a.py", "f", 3, 2), ("r", "lib/b.py", "f", 3, 2), ("r", "lib/a.py", "h", 0, 0)}


def test_suites_to_rerun(spark):
    files = {f"{lib}/{name}": "" for lib in ("fresh", "stale", "cut", "new") for name in ("tests/t.py", "a.py")}
    d = write_tables(
        source_entries=tree({**files, "fresh/build/x.py": ""}),
        file_edits=[edit(1, "stale/a.py", day(2), "x = 1\n"), edit(2, "cut/a.py", day(3), None, op="delete"),
                    edit(3, "fresh/build/x.py", day(3), "x = 1\n")],
        test_logs=[run(1, day(1), 0, "fresh"), run(2, day(2), 1, "stale"), run(3, day(1), 0, "cut"),
                   run(4, day(9), None, "cut"), run(5, day(9), 0, "new", test="t.py::test_x")])
    found = {r.lib_path: (r.reason, r.run_id, r.changed_files, r.last_change_at.timestamp())
             for r in q.suites_to_rerun(spark, d).collect()}
    t = dt.datetime.timestamp
    assert found == {"stale": ("changed", 2, 1, t(day(2))), "cut": ("changed", 3, 1, t(day(3))),
                     "new": ("never_run", None, 2, t(T0))}


def test_suite_effect_at_equal_times(spark):
    """Runs that start with an attempt come after it; ties go to the nearer run id."""
    d = write_tables(
        attempt_logs=[attempt(1, day(1)), attempt(2, day(2)), attempt(3, day(2), ended=False)],
        test_logs=[run(1, day(0), 1), run(2, day(0), 0), run(3, day(1), 1), run(4, day(3), 0), run(5, day(3), 1)])
    found = {(r.attempt_id, r.before_run_id, r.after_run_id, r.effect, r.attempts_between)
             for r in q.attempt_suite_effect(spark, d).collect()}
    assert found == {(1, 2, 4, "still_passing", 3), (2, 3, 4, "fixed", 3), (3, 3, None, "unknown", None)}


def test_log_errors(spark):
    log = "  ERROR: the edit Did Not Apply\r\n\tTraceback (most recent call last)\rError: no\nan error: no\n"
    d = write_tables(attempt_logs=[attempt(1, day(1), log), attempt(2, day(1))])
    assert {tuple(r)[6:] + (r.attempt_id,) for r in q.attempt_log_errors(spark, d).collect()} == {
        (0, 1, 0, 1, 1, 1), (0, 0, 0, 0, 0, 2)}
