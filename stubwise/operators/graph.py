"""Graph operators over (repo, path) vertices and (repo, path, dep_path) edges.

Edges never cross repositories; every join keys on the repository too.  The
algorithms are driver loops of distributed joins; the driver only sees
convergence counts.  Each round's state is materialized
(:func:`stubwise.session.materialize`) so plans stay short and a lost
executor cannot lose finished rounds.

Rounds do not follow the depth of the graph where files form chains.  A file with
a single way on is passed over, to where that way leads, and as all files do so at
once, the stretches double: a chain of a thousand files takes ten rounds.

* Strongly connected components: drop what cannot reach a cycle or be reached
  from one, propagate the smallest reachable label forward, then walk edges
  backward from each label's own vertex inside the label; what it reaches is one
  component.  Remove it and repeat.
* Cycle cutting: the smallest file of each cyclic component is cut, which splits
  the component; the parts that are still cyclic are searched again.
* Longest paths: levels, and the times of a work plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubwise.operators.ordering import global_position
from stubwise.session import LoopState, materialize


#: Vertices of a group that is small enough to compare all with all.  Larger groups
#: are split, which takes many more steps, so hardly any should be larger.
FEW = 64

#: Tables of a growing result that are read in place before they are merged.
MERGE_EVERY = 16


def merged(parts: list[DataFrame]) -> DataFrame:
    """One table with the rows of several, so that plans stay short."""
    if len(parts) == 1:
        return parts[0]
    return materialize(reduce(DataFrame.unionByName, parts))


def _vertices(vertices: DataFrame) -> DataFrame:
    return vertices.select("repo", "path").distinct()


def _edges(edges: DataFrame) -> DataFrame:
    return edges.select("repo", "path", "dep_path").distinct()


def _restrict(e: DataFrame, v: DataFrame) -> DataFrame:
    """Edges whose both ends are in ``v``."""
    return (e.join(v, ["repo", "path"], "left_semi")
            .join(v.withColumnRenamed("path", "dep_path"), ["repo", "dep_path"], "left_semi"))


def _propagate_min(lab: DataFrame, e: DataFrame, src: str, dst: str, col: str,
                   loop: LoopState) -> DataFrame:
    """Grow ``col`` (a vertex label) to the smallest value found along edges
    from ``src`` to ``dst``, until no label changes.

    A vertex with a single edge leading to it also asks the vertex ``back``
    along that way, which moves twice as far back in every round.
    """
    single = (e.groupBy("repo", F.col(dst).alias("path")).agg(F.count(F.lit(1)).alias("ways"), F.min(src).alias("back"))
              .filter("ways = 1").drop("ways"))
    lab = lab.join(single, ["repo", "path"], "left")
    steps = e.select("repo", F.col(src).alias("from"), F.col(dst).alias("to"), F.lit(False).alias("far"))
    while True:
        jumps = lab.filter("back is not null").select("repo", F.col("back").alias("from"), F.col("path").alias("to"),
                                                      F.lit(True).alias("far"))
        asked = lab.select("repo", F.col("path").alias("from"), F.col(col).alias("cand"),
                           F.coalesce("back", "path").alias("further"))
        pushed = (steps.unionByName(jumps).join(asked, ["repo", "from"]).groupBy("repo", F.col("to").alias("path"))
                  .agg(F.min("cand").alias("cand"), F.min(F.when(F.col("far"), F.col("further"))).alias("further")))
        nxt = (lab.join(pushed, ["repo", "path"], "left")
               .withColumn("changed", F.coalesce(F.col("cand") < F.col(col), F.lit(False)))
               .withColumn(col, F.least(col, F.coalesce("cand", col)))
               .withColumn("back", F.col("further")).drop("cand", "further"))
        lab, seen = loop.keep(nxt, changed=F.count_if(F.col("changed")))
        lab = lab.drop("changed")
        if seen["changed"] == 0:
            return lab.drop("back")


def _widest_paths(e: DataFrame, loop: LoopState) -> DataFrame:
    """Every pair (a, b) with a path from a to b, for groups of few vertices, and
    the vertex ``low``: the smallest on the path whose smallest is greatest.

    Paths are joined to paths, so their length doubles in each round.
    """
    state = {"n": F.count(F.lit(1)), "h": F.bit_xor(F.xxhash64("repo", "a", "b", "low"))}
    reach, seen = loop.keep(e.select("repo", F.col("path").alias("a"), F.col("dep_path").alias("b"),
                                     F.least("path", "dep_path").alias("low")), **state)
    while seen["n"]:
        onward = reach.select("repo", F.col("a").alias("b"), F.col("b").alias("c"), F.col("low").alias("low2"))
        longer = reach.join(onward, ["repo", "b"]).select("repo", "a", F.col("c").alias("b"),
                                                          F.least("low", "low2").alias("low"))
        before = seen
        reach, seen = loop.keep(reach.unionByName(longer).groupBy("repo", "a", "b").agg(F.max("low").alias("low")),
                                **state)
        if seen == before:
            break
    return reach


def _color_components(v: DataFrame, e: DataFrame, loop: LoopState) -> tuple[DataFrame, DataFrame | None]:
    """One coloring round: every vertex gets the smallest vertex reaching it (its
    color), which no component crosses.

    Colors of few vertices are settled at once, by the pairs that reach each
    other.  In the others, the vertices that reach the color's own vertex form its
    component.  Returns the components found and the vertices without one (None
    when there can't be any).
    """
    lab = v.select("repo", "path", F.col("path").alias("fwd"))
    lab = _propagate_min(lab, e, "path", "dep_path", "fwd", loop)
    sizes = lab.groupBy("repo", "fwd").agg((F.count(F.lit(1)) <= FEW).alias("few"))
    lab = lab.join(sizes, ["repo", "fwd"])
    inside, seen = loop.keep(
        e.join(lab.select("repo", "path", F.col("fwd").alias("f1"), "few"), ["repo", "path"])
        .join(lab.select("repo", F.col("path").alias("dep_path"), F.col("fwd").alias("f2")), ["repo", "dep_path"])
        .filter(F.col("f1") == F.col("f2")).select("repo", "path", "dep_path", "few"),
        many=F.count_if(~F.col("few")))
    reach = _widest_paths(inside.filter("few"), loop)
    back = reach.select("repo", F.col("b").alias("a"), F.col("a").alias("b"))
    mutual = (reach.join(back, ["repo", "a", "b"]).groupBy("repo", F.col("a").alias("path"))
              .agg(F.min("b").alias("component")))
    found = (lab.filter("few").join(mutual, ["repo", "path"], "left")
             .select("repo", "path", F.coalesce("component", "path").alias("component")))
    if seen["many"] == 0:
        # A color of many vertices has edges inside, since its own vertex reaches them all.
        return found, None
    large = lab.filter("not few").select("repo", "path", "fwd", F.col("path").alias("bwd"))
    large = _propagate_min(large, inside.filter("not few"), "dep_path", "path", "bwd", loop)
    own = F.col("fwd") == F.col("bwd")
    return (found.unionByName(large.filter(own).select("repo", "path", F.col("fwd").alias("component"))),
            large.filter(~own).select("repo", "path"))


def _trim(e: DataFrame, n: int, loop: LoopState) -> tuple[DataFrame, int]:
    """The edges (of ``n``) that lie on a cycle or between two, and their number.

    Every edge is followed in both directions at once.  Ways to a vertex without a
    way on are lost, and ways to one with a single way on follow it.  When none is
    lost any more, all that are left lead on for ever.
    """
    def ways_of(direction: str, src: str, dst: str) -> DataFrame:
        return e.select("repo", F.lit(direction).alias("direction"), F.col(src).alias("v"), F.col(dst).alias("to"))

    ways = ways_of("down", "path", "dep_path").unionByName(ways_of("up", "dep_path", "path"))
    trimmed, seen = False, {"left": n}
    while seen["left"]:
        onward = (ways.groupBy("repo", "direction", F.col("v").alias("to"))
                  .agg(F.count(F.lit(1)).alias("ways"), F.min("to").alias("next")))
        to = F.when(F.col("ways") == 1, F.col("next")).when(F.col("ways") > 1, F.col("to"))
        ways, seen = loop.keep(
            ways.join(onward, ["repo", "direction", "to"], "left").select("repo", "direction", "v", to.alias("to"))
            .distinct(), lost=F.count_if(F.col("to").isNull()), left=F.count("to"))
        if seen["lost"] == 0:
            break
        ways, trimmed = ways.filter("to is not null"), True
    if not trimmed:
        return e, n
    if seen["left"] == 0:
        return e.limit(0), 0
    for direction, end in (("down", "dep_path"), ("up", "path")):
        live = ways.filter(F.col("direction") == direction).select("repo", F.col("v").alias(end)).distinct()
        e = e.join(live, ["repo", end], "left_semi")
    e, seen = loop.keep(e, n=F.count(F.lit(1)))
    return e, seen["n"]


def strongly_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest path of its strongly connected component.

    Each round trims vertices that no cycle leads to or that lead to none (they
    are components of their own), then colors every vertex with the
    smallest vertex that reaches it.  A color's own vertex is the smallest
    of its component, and the component is exactly the vertices of that
    color that reach it along edges inside the color: found by growing,
    inside colors only, the smallest vertex each one reaches.  Resolved
    components are removed and the rest is searched again; every color
    resolves one component per round.

    Output: repo, path, component, size, cyclic (size >= 2, or a self-edge).
    """
    loop = LoopState()
    e0, seen = loop.keep(_edges(edges), n=F.count(F.lit(1)))
    v, e, n = _vertices(vertices), e0, seen["n"]
    done = []
    while True:
        e, n = _trim(e, n, loop)
        core = e.select("repo", "path").union(e.select("repo", "dep_path")).distinct()
        done.append(v.join(core, ["repo", "path"], "left_anti")
                    .select("repo", "path", F.col("path").alias("component")))
        if n == 0:
            break
        found, v = _color_components(core, e, loop)
        done.append(found)
        if v is None:
            break
        e, seen = loop.keep(_restrict(e, v), n=F.count(F.lit(1)))
        n = seen["n"]
    labels = done[0]
    for d in done[1:]:
        labels = labels.unionByName(d)
    labels = materialize(labels)
    sizes = labels.groupBy("repo", "component").agg(F.count(F.lit(1)).alias("size"))
    selfish = (e0.filter(F.col("path") == F.col("dep_path"))
               .select("repo", "path", F.lit(True).alias("self_edge")))
    return (labels.join(sizes, ["repo", "component"]).join(selfish, ["repo", "path"], "left")
            .select("repo", "path", "component", "size",
                    ((F.col("size") >= 2) | F.coalesce("self_edge", F.lit(False))).alias("cyclic")))


def dependency_cycles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Files on a dependency cycle with their component label and size."""
    return (strongly_connected_components(vertices, edges)
            .filter("cyclic").select("repo", "path", "component", "size"))


def cut_files(vertices: DataFrame, edges: DataFrame,
              cycles: DataFrame | None = None) -> DataFrame:
    """Files whose dependencies are dropped so that the graph becomes acyclic:
    those that are the smallest file of some cycle.

    The smallest file of a cyclic component is one.  All other cycles through it
    have it as their smallest file too, so it leaves the graph, and the
    components of what is left are searched in the same way: every round splits
    all large components at once and keeps one row per file.  In components of few
    files, a file is cut when the widest path back to itself leads through no
    smaller one.
    """
    e = _edges(edges)
    comps = cycles if cycles is not None else dependency_cycles(vertices, e)
    found, small = [], []
    while True:
        inside, seen = materialize(
            e.join(comps.select("repo", "path", F.col("component").alias("c1"), "size"), ["repo", "path"])
            .join(comps.select("repo", F.col("path").alias("dep_path"), F.col("component").alias("c2")),
                  ["repo", "dep_path"])
            .filter(F.col("c1") == F.col("c2")).select("repo", "path", "dep_path", "c1", "size"),
            large=F.count_if(F.col("size") > FEW))
        small.append(inside.filter(F.col("size") <= FEW).select("repo", "path", "dep_path"))
        if seen["large"] == 0:
            break
        large = inside.filter(F.col("size") > FEW)
        found.append(large.select("repo", F.col("c1").alias("path")).distinct())
        e = large.filter("path <> c1 and dep_path <> c1").select("repo", "path", "dep_path")
        comps = dependency_cycles(e.select("repo", "path"), e)
        if len(found) == MERGE_EVERY:
            found, small = [merged(found)], [merged(small)]
    reach = _widest_paths(merged(small), LoopState())
    found.append(reach.filter("a = b and low = a").select("repo", F.col("a").alias("path")))
    return merged(found)


def break_cycles(vertices: DataFrame, edges: DataFrame,
                 cycles: DataFrame | None = None) -> DataFrame:
    """Every edge with ``removed`` true when its source file is cut.

    ``cycles`` may pass this graph's :func:`dependency_cycles` when it is
    already known, to skip recomputing it.
    """
    e = _edges(edges)
    cut = cut_files(vertices, e, cycles).withColumn("removed", F.lit(True))
    return (e.join(cut, ["repo", "path"], "left")
            .select("repo", "path", "dep_path", F.coalesce("removed", F.lit(False)).alias("removed")))


def longest_paths(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``length`` of the longest path from every vertex, 0 where none starts.

    ``edges`` (repo, path, dep_path, length) must be acyclic.  The state holds, for
    each vertex, the longest path known so far (without ``dep_path``) and the edges
    still to follow.  In a round every edge whose target is settled becomes a known
    path, and one whose target has a single edge left is extended by it.
    """
    known = _vertices(vertices).select("repo", "path", F.lit(None).cast("string").alias("dep_path"),
                                       F.lit(0).cast("bigint").alias("length"))
    loop = LoopState()
    open_edges = F.count("dep_path")
    state, seen = loop.keep(known.unionByName(edges.select(
        "repo", "path", "dep_path", F.col("length").cast("bigint").alias("length"))), n=open_edges,
        vertices=F.count_if(F.col("dep_path").isNull()))
    rounds = seen["vertices"]
    while seen["n"]:
        if rounds < 0:
            raise ValueError("the edges have a cycle")
        rounds -= 1
        ahead = state.groupBy("repo", F.col("path").alias("dep_path")).agg(
            F.max(F.when(F.col("dep_path").isNull(), F.col("length"))).alias("known"),
            F.count("dep_path").alias("ways"), F.min("dep_path").alias("next"),
            F.max(F.when(F.col("dep_path").isNotNull(), F.col("length"))).alias("step"))
        followed = state.filter("dep_path is not null").join(ahead, ["repo", "dep_path"])
        path = F.when(F.col("ways") < 2, F.struct(F.lit(None).cast("string").alias("dep_path"),
                                                  (F.col("length") + F.col("known")).alias("length")))
        edge = (F.when(F.col("ways") == 1, F.struct(F.col("next").alias("dep_path"),
                                                    (F.col("length") + F.col("step")).alias("length")))
                .when(F.col("ways") > 1, F.struct("dep_path", "length")))
        moved = (followed.select("repo", "path", F.explode(F.array_compact(F.array(path, edge))).alias("e"))
                 .select("repo", "path", "e.dep_path", "e.length"))
        state, seen = loop.keep(
            state.filter("dep_path is null").unionByName(moved)
            .groupBy("repo", "path", "dep_path").agg(F.max("length").alias("length")), n=open_edges)
    return state.select("repo", "path", "length")


def dependency_levels(vertices: DataFrame, kept_edges: DataFrame) -> DataFrame:
    """level 0 without kept dependencies, else one more than the highest one.

    ``kept_edges`` must be acyclic.
    """
    return (longest_paths(_edges(kept_edges).withColumn("length", F.lit(1)), vertices)
            .select("repo", "path", F.col("length").alias("level")))


def topological_order(vertices: DataFrame, broken: DataFrame) -> DataFrame:
    """Level and gapless per-repository position (by level, then path)."""
    kept = broken.filter(~F.col("removed"))
    levels = dependency_levels(vertices, kept)
    return (global_position(levels, ["level", "path"], "position", partition_cols=["repo"])
            .select("repo", "path", F.col("level").cast("int").alias("level"), "position"))


def transitive_dependents(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Direct and transitive dependents of every vertex, itself never counted.

    The pairs (file, dependent) are grown semi-naively: each round extends
    only the pairs found in the previous one by one edge and keeps those not
    seen before, so cycles stop growing by themselves and the number of
    rounds is the longest shortest path.  The work is proportional to the
    number of reachable pairs, which the exact count needs.
    """
    e = materialize(_edges(edges))
    v = _vertices(vertices)
    direct = (e.filter(F.col("path") != F.col("dep_path"))
              .groupBy("repo", F.col("dep_path").alias("path"))
              .agg(F.count(F.lit(1)).alias("direct_dependents")))
    # reach(t, s): s reaches t through one or more edges.
    loop = LoopState()
    step = e.select("repo", F.col("dep_path").alias("t"), F.col("path").alias("s")).distinct()
    delta, seen = loop.keep(step, n=F.count(F.lit(1)))
    parts = [delta]
    onward = e.select("repo", F.col("path").alias("t"), F.col("dep_path").alias("next"))
    while seen["n"]:
        if len(parts) == MERGE_EVERY:
            parts = [merged(parts)]
        step = (delta.join(onward, ["repo", "t"])
                .select("repo", F.col("next").alias("t"), "s").distinct()
                .join(reduce(DataFrame.unionByName, parts), ["repo", "t", "s"], "left_anti"))
        delta, seen = loop.keep(step, n=F.count(F.lit(1)))
        parts.append(delta)
    reach = reduce(DataFrame.unionByName, parts)
    upstream = (reach.filter(F.col("s") != F.col("t"))
                .groupBy("repo", F.col("t").alias("path")).agg(F.count(F.lit(1)).alias("all")))
    return (v.join(direct, ["repo", "path"], "left").join(upstream, ["repo", "path"], "left")
            .select("repo", "path",
                    F.coalesce("direct_dependents", F.lit(0)).cast("bigint").alias("direct_dependents"),
                    F.coalesce("all", F.lit(0)).cast("bigint").alias("all_dependents")))


def import_hotspots(dependents: DataFrame, top: int = 10) -> DataFrame:
    """Per repository, the ``top`` files with the most direct dependents.

    The rank filter lets Spark keep a partial top-``top`` per repository in
    every task before the shuffle, so a repository holding a large share of
    all files sends at most ``top`` rows per task.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("repo").orderBy(F.desc("direct_dependents"), F.desc("all_dependents"),
                                           F.asc("path"))
    return (dependents.filter(F.col("direct_dependents") > 0)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("repo", "rank", "path", "direct_dependents", "all_dependents"))
