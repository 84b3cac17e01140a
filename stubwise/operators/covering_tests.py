"""Few tests that together mention every pending stub.

The greedy choice, made everywhere at once: a test is taken when it mentions more
names that are still open than any test it shares one of them with.  Tests taken in
one round share no open name, so the result is as good as taking one at a time: at
most 1 + ln(m) times the fewest tests, m being the most names one test mentions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.operators.graph import MERGE_EVERY, merged
from stubwise.session import materialize

LIBRARY = ["repo", "lib_path"]
NAME = [*LIBRARY, "function"]
TEST = [*LIBRARY, "t"]


def _unrivalled(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The least offer (``rank``, test ``t``, its number of ``names``) for every
    name, and the tests whose offer is the least for all of their names."""
    best = offers.groupBy(*NAME).agg(F.min(F.struct("rank", "t", "names")).alias("b")).select(*NAME, "b.t", "b.names")
    best = materialize(best)
    won = best.groupBy(*TEST).agg((F.count(F.lit(1)) == F.max("names")).alias("all")).filter("all").select(*TEST)
    return best, won


def smallest_test_set(mentions: DataFrame) -> DataFrame:
    """The chosen tests (repo, lib_path, path, lineno, function), none of which can
    be left out.  ``mentions`` are rows of ``catalogs.test_mentions``."""
    rows = F.count(F.lit(1))
    every, seen = materialize(mentions.select(*NAME, F.struct("path", "lineno", "test").alias("t")).distinct(), n=rows)
    left, taken = every, [every.limit(0).select(*TEST)]
    while seen["n"]:
        gain = left.groupBy(*TEST).agg(rows.alias("names"))
        best, won = _unrivalled(left.join(gain, TEST).withColumn("rank", -F.col("names")))
        taken.append(won)
        if len(taken) > MERGE_EVERY:
            taken = [merged(taken)]
        left, seen = materialize(left.join(best.join(won, TEST, "left_semi").select(*NAME), NAME, "left_anti"), n=rows)

    # Later choices can make earlier ones spare; of spare tests that share a name one goes at a time.
    kept, seen = materialize(every.join(reduce(DataFrame.unionByName, taken), TEST, "left_semi"), n=rows)
    before = None
    while seen["n"] != before:
        before = seen["n"]
        spare = (kept.join(kept.groupBy(*NAME).agg(rows.alias("tests")), NAME).groupBy(*TEST)
                 .agg(F.min("tests").alias("tests"), rows.alias("names")).filter("tests > 1").drop("tests"))
        _, gone = _unrivalled(kept.join(spare, TEST).withColumn("rank", F.lit(0)))
        kept, seen = materialize(kept.join(gone, TEST, "left_anti"), n=rows)
    return kept.select(*TEST).distinct().select(*LIBRARY, "t.path", "t.lineno", F.col("t.test").alias("function"))
