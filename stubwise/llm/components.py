"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (a, b: long) with the smallest vertex of
    its component: rows (node, root), one per vertex.

    Alternates two steps until nothing changes: link all larger neighbours of
    a vertex to its smallest neighbour, then all smaller ones.  Both keep the
    components, never add edges, and end with a star around each root after
    about log(n) rounds.  Each round is written to the shared checkpoint
    folder; the driver sees two numbers per round.  No edges give no rows.
    """
    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))

    star = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    star, state = materialize(star.distinct(), n=F.count(F.lit(1)), h=F.bit_xor(F.xxhash64("u", "v")))
    while state["n"]:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = materialize(large)
        small = large.join(smallest(large), "u")
        small = (small.select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").filter("u <> v").distinct())
        star, after = materialize(small, n=F.count(F.lit(1)), h=F.bit_xor(F.xxhash64("u", "v")))
        if after == state:
            break
        state = after
    roots = star.select(F.col("v").alias("node")).distinct().withColumn("root", F.col("node"))
    return star.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
