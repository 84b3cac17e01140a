"""Failed tests read from run output, and the edits behind a broken suite."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from compare import duck
from tables import T0, write_tables

from conftest import data_dir
from stubwise.plans import queries as q


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def run(i, hours, code, out="", err="", lib="lib", test=None, repo="r"):
    return dict(run_id=i, repo=repo, lib_path=lib, test_id=test, started_at=at(hours), duration_ms=1,
                return_code=code, stdout=out, stderr=err, uploaded_at=at(hours))


def test_failing_since_the_first_run_of_the_unbroken_series(spark):
    # Made-up output: t::a fails, passes, then fails in every run that says so.
    logs = [run(1, 1, 1, "FAILED t::a - x\n"), run(2, 2, 0, "FAILED t::a - a passed run lists nothing\n"),
            run(3, 3, 1, "FAILED t::a - one\nFAILED t::b\n"), run(4, 4, 2, "could not start\n"),
            run(5, 5, 1, "\x1b[31mFAILED\x1b[0m t::a  -  first - part \nFAILED t::a - second\n FAILED t::c - no\n",
                "FAILED t::d - from stderr"),
            run(6, 6, None, "FAILED t::e - not finished\n"), run(7, 7, 1, "FAILED t::f - one test\n", test="t::f"),
            run(8, 1, 1, "FAILED t::a - x\n", lib="mended"), run(9, 1, 0, lib="mended")]
    d = write_tables(test_logs=[*logs, logs[4]])
    found = {r.test: (r.lib_path, r.run_id, r.message, r.failing_since.timestamp(), r.runs)
             for r in q.failing_tests(spark, d).collect()}
    assert found == {"t::a": ("lib", 5, "first - part", at(3).timestamp(), 2),
                     "t::d": ("lib", 5, "from stderr", at(5).timestamp(), 1)}


def test_messages_of_one_pattern(spark):
    out = ("FAILED t::a - it's 3 != 'x y' at 0xFf1\nFAILED t::b - it's 41 != \"\" at 0x0\nFAILED t::c\n"
           "FAILED t::a - it's 5 != 'z' at 0x9\nFAILED t::d - can't open 'half")
    d = write_tables(test_logs=[run(1, 1, 1, out), run(1, 1, 1, out), run(2, 2, 1, out, repo="s"),
                                run(3, 3, 1, "FAILED t::a - it's 1 != 'q' at 0x1", test="t::a"), run(4, 4, 0, out)])
    found = {r.pattern: (r.failures, r.tests, r.repos, r.first_at.timestamp(), r.last_at.timestamp())
             for r in q.failure_groups(spark, d).collect()}
    t1, t2, t3 = (at(h).timestamp() for h in (1, 2, 3))
    assert found == {"it's * != * at *": (5, 4, 2, t1, t3), "": (2, 2, 2, t1, t2),
                     "can't open 'half": (2, 2, 2, t1, t2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failure_groups_against_a_plain_loop(spark, folder):
    d = data_dir(folder)
    groups: dict[str, list[set]] = {}
    for run_id, repo, lib, out in duck(d).execute(
            "SELECT run_id, repo, lib_path, coalesce(stdout, '') || coalesce(stderr, '') FROM test_logs "
            "WHERE return_code <> 0").fetchall():
        for test, message in re.findall(r"^FAILED (.*?)(?: - (.*))?$", out, re.M):
            sets = groups.setdefault(re.sub(r"\d+", "*", message.strip()), [set(), set(), set()])
            for s, x in zip(sets, ((run_id, test.strip()), (repo, lib, test.strip()), repo), strict=True):
                s.add(x)
    found = {r.pattern: [r.failures, r.tests, r.repos] for r in q.failure_groups(spark, d).collect()}
    assert found and found == {p: [len(s) for s in sets] for p, sets in groups.items()}


def test_suspects_lie_between_the_two_runs(spark):
    def edit(i, hours, path):
        return dict(edit_id=i, repo="r", path=path, op="modify", edited_at=at(hours), received_at=at(9),
                    attempt_id=None, source="tool", content=b"")

    edits = [edit(1, 0.5, "lib/a.py"), edit(2, 1, "lib/a.py"), edit(3, 1.5, "lib/sub/b.py"), edit(4, 2, "lib/a.py"),
             edit(5, 3.5, "lib/a.py"), edit(6, 1.5, "library/a.py"), edit(7, 1.5, "lib")]
    d = write_tables(
        test_logs=[run(1, 1, 0), run(2, 2, 1), run(3, 3, 0), run(4, 3, 1), run(5, 3, 0), run(6, 4, None),
                   run(7, 1, 0, lib="lib/sub"), run(8, 9, 1, lib="lib/sub")],
        file_edits=[*edits, edits[2]])
    assert {(r.run_id, r.edit_id, r.lib_path, r.suspects) for r in q.regression_suspects(spark, d).collect()} == {
        (2, 2, "lib", 2), (2, 3, "lib", 2), (6, 5, "lib", 1), (8, 3, "lib/sub", 1)}
