"""Graph algorithms as iterated DataFrame joins and aggregates.

A graph is a pair of DataFrames: ``vertices(id)`` and directed ``edges(src, dst)``
without loops or repeats. Each iteration is one join plus one aggregate; the
driver loop only reads scalars (changed counts, dangling mass), and the state is
checkpointed to the shared checkpoint folder every few rounds so plans and
lineage stay short however many rounds run.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import cut_lineage, work_dir

CHECKPOINT_EVERY = 4


class Rounds:
    """The per-round states of one iterative algorithm.

    Every round is cached and every few rounds checkpointed reliably to cut
    lineage. ``finish`` checkpoints the result and then releases all the
    algorithm's own caches, which nothing depends on any more.
    """

    def __init__(self) -> None:
        self.cached: list[DataFrame] = []

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        if round_no % CHECKPOINT_EVERY == 0:
            return cut_lineage(df)
        df = df.cache()
        self.cached.append(df)
        return df

    def finish(self, result: DataFrame) -> DataFrame:
        out = cut_lineage(result)
        for df in self.cached:
            df.unpersist()
        self.cached = []
        return out


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, each distinct pair once per direction."""
    return (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In, out and total degree per vertex; isolated vertices get zeros."""
    outd = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    ind = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    d = vertices.select("id").join(ind, "id", "left").join(outd, "id", "left").na.fill(0)
    return d.select("id", "in_degree", "out_degree",
                    (F.col("in_degree") + F.col("out_degree")).alias("degree"))


def propagate_min(vertices: DataFrame, edges: DataFrame, labels: DataFrame | None = None,
                  max_rounds: int = 10_000) -> DataFrame:
    """Fixed point of label(v) = min(label(v), label(u) for u -> v); returns (id, label).

    Only vertices whose label changed in a round send messages in the next
    one, so late rounds touch little data.
    """
    rounds = Rounds()
    lab = labels if labels is not None else vertices.select("id", F.col("id").alias("label"))
    lab = rounds.keep(lab, 0)
    active = lab
    for i in range(1, max_rounds + 1):
        msgs = (active.join(edges, active.id == edges.src)
                .select(F.col("dst").alias("id"), F.col("label").alias("cand")))
        best = msgs.groupBy("id").agg(F.min("cand").alias("cand"))
        changed = (lab.join(best, "id").filter(F.col("cand") < F.col("label"))
                   .select("id", F.col("cand").alias("label")))
        changed = rounds.keep(changed, i)
        if changed.isEmpty():
            return rounds.finish(lab)
        lab = (lab.join(changed.withColumnRenamed("label", "new"), "id", "left")
               .select("id", F.coalesce("new", "label").alias("label")))
        lab = rounds.keep(lab, i)
        active = changed
    raise RuntimeError("label propagation did not converge")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weak components labelled by their smallest vertex id: (id, component).

    Alternating large-star and small-star rounds: every round re-links neighbours to
    the smallest id among them, which turns each component into a star in a number of
    rounds that grows with the logarithm of its size, not with its diameter. Edges are
    re-linked one by one, so a vertex with very many neighbours is never gathered.
    """
    links = cut_lineage(_downward(edges))
    before = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return (vertices.select("id").join(roots, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest id around that vertex."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select(F.col("src").alias("at"), F.least("src", "low").alias("low"))
    return _downward(both.join(least, both.src == least["at"]).filter(F.col("dst") > F.col("src"))
                     .select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("low"))
    others = (links.join(least.withColumnRenamed("src", "at"), links.src == F.col("at"))
              .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return _downward(others.unionByName(least.withColumnRenamed("low", "dst")))


def strong_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Strongly connected components labelled by their smallest id: (id, component).

    Forward-backward colouring: colour every vertex with the smallest id that
    reaches it; each vertex whose colour is its own id is a root, and its
    component is the vertices of its colour that reach it. Those are assigned
    and removed, and the rest repeats. Vertices without in- or out-edges in the
    remaining graph are trimmed as singletons first.
    """
    remaining_v = vertices.select("id")
    remaining_e = edges.select("src", "dst")
    done: DataFrame | None = None
    for _ in range(max_rounds):
        remaining_v = cut_lineage(remaining_v)
        if remaining_v.isEmpty():
            break
        # Trim: no in-edge or no out-edge inside the remaining graph means a singleton.
        has_in = remaining_e.select(F.col("dst").alias("id")).distinct()
        has_out = remaining_e.select(F.col("src").alias("id")).distinct()
        both = has_in.join(has_out, "id")
        trimmed = remaining_v.join(both, "id", "left_anti").select("id", F.col("id").alias("component"))
        colour = propagate_min(remaining_v.join(both, "id"), remaining_e)
        roots = colour.filter(F.col("id") == F.col("label")).select("id", "label")
        # Backward reach from each root within its colour class.
        rev = (remaining_e.join(colour.withColumnRenamed("id", "src").withColumnRenamed("label", "ls"), "src")
               .join(colour.withColumnRenamed("id", "dst").withColumnRenamed("label", "ld"), "dst")
               .filter(F.col("ls") == F.col("ld"))
               .select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        reach = _backward_reach(roots, rev)
        found = trimmed.unionByName(reach.select("id", F.col("label").alias("component")))
        found = cut_lineage(found)
        done = found if done is None else cut_lineage(done.unionByName(found))
        remaining_v = remaining_v.join(found, "id", "left_anti")
        remaining_e = (remaining_e.join(found.select(F.col("id").alias("src")), "src", "left_anti")
                       .join(found.select(F.col("id").alias("dst")), "dst", "left_anti"))
    else:
        raise RuntimeError("strong components did not settle within max_rounds")
    return done if done is not None else vertices.select("id", F.col("id").alias("component"))


def _backward_reach(roots: DataFrame, rev_edges: DataFrame) -> DataFrame:
    """Vertices reached from each root along ``rev_edges``: (id, label)."""
    rounds = Rounds()
    reached = rounds.keep(roots, 0)
    frontier = reached
    i = 0
    while True:
        i += 1
        nxt = (frontier.join(rev_edges, frontier.id == rev_edges.src)
               .select(F.col("dst").alias("id"), "label").distinct()
               .join(reached.select("id"), "id", "left_anti"))
        nxt = rounds.keep(nxt, i)
        if nxt.isEmpty():
            return rounds.finish(reached)
        reached = rounds.keep(reached.unionByName(nxt), i)
        frontier = nxt


def shortest_hops(edges: DataFrame, sources: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Hop distance from every source to every vertex it reaches: (source, id, distance).

    ``sources(id)``; a multi-source breadth-first search where the frontier is
    anti-joined against what is already reached.
    """
    rounds = Rounds()
    reached = rounds.keep(sources.select(F.col("id").alias("source"), "id",
                                         F.lit(0).alias("distance")), 0)
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        nxt = (frontier.join(edges, frontier.id == edges.src)
               .select("source", F.col("dst").alias("id")).distinct()
               .join(reached.select("source", "id"), ["source", "id"], "left_anti")
               .withColumn("distance", F.lit(hop)))
        nxt = rounds.keep(nxt, hop)
        if nxt.isEmpty():
            break
        reached = rounds.keep(reached.unionByName(nxt), hop)
        frontier = nxt
    return rounds.finish(reached)


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Least summed cost from every source to every vertex that it reaches: (source, id, distance).

    ``edges(src, dst, cost)`` with costs of at least 0, ``sources(id)``. Each round relaxes the edges of the
    vertices whose distance fell in the round before, until none falls; a longer path may cost less.
    """
    rounds = Rounds()
    best = rounds.keep(sources.select(F.col("id").alias("source"), "id", F.lit(0.0).alias("distance")), 0)
    fallen, i = best, 0
    while not fallen.isEmpty():
        i += 1
        reached = (fallen.join(edges, fallen.id == edges.src).groupBy("source", F.col("dst").alias("id"))
                   .agg(F.min(F.col("distance") + F.col("cost")).alias("new")))
        merged = best.join(reached, ["source", "id"], "full")
        merged = rounds.keep(merged.select("source", "id", F.least("distance", "new").alias("distance"),
                                           F.coalesce(F.col("new") < F.col("distance"), F.col("distance").isNull()).alias("fell")), i)
        best = merged.drop("fell")
        fallen = merged.where("fell").drop("fell")
    return rounds.finish(best)


def bfs_paths(edges: DataFrame, starts: DataFrame, targets: DataFrame, max_hops: int) -> DataFrame:
    """Fewest-hop path from each start to any target, lexicographically smallest on ties.

    Per level only the smallest path to each (start, vertex) is kept, which is
    enough: among equal-length paths, extending the smallest prefix gives the
    smallest path. Returns (start_id, end_id, hops, path).
    """
    frontier = starts.select(F.col("id").alias("start_id"), "id", F.array("id").alias("path"))
    visited = frontier.select("start_id", "id")
    tg = targets.select(F.col("id").alias("tid"))
    found = None
    rounds = Rounds()
    for hop in range(1, max_hops + 1):
        step = (frontier.join(edges, frontier.id == edges.src)
                .select("start_id", F.col("dst").alias("id"),
                        F.concat("path", F.array("dst")).alias("path"))
                .join(visited, ["start_id", "id"], "left_anti")
                .groupBy("start_id", "id").agg(F.min("path").alias("path")))
        step = rounds.keep(step, hop)
        hits = (step.join(tg, step.id == tg.tid).filter(F.col("id") != F.col("start_id"))
                .groupBy("start_id").agg(F.min("path").alias("path"))
                .select("start_id", F.element_at("path", -1).alias("end_id"),
                        F.lit(hop).alias("hops"), "path"))
        if found is not None:
            hits = hits.join(found.select("start_id"), "start_id", "left_anti")
        found = hits if found is None else found.unionByName(hits)
        found = rounds.keep(found, hop)
        visited = rounds.keep(visited.unionByName(step.select("start_id", "id")), hop)
        frontier = step
        if step.isEmpty():
            break
    return rounds.finish(found)


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int) -> DataFrame:
    """Synchronous label propagation: most frequent neighbour label, smallest on ties."""
    nb = undirected(edges)
    lab = vertices.select("id", F.col("id").alias("label"))
    kept = Rounds()
    for i in range(1, rounds + 1):
        counts = (nb.join(lab.withColumnRenamed("id", "src"), "src")
                  .groupBy(F.col("dst").alias("id"), "label").agg(F.count("*").alias("n")))
        best = counts.groupBy("id").agg(F.max(F.struct("n", (-F.col("label")).alias("neg"))).alias("b"))
        lab = (lab.join(best, "id", "left")
               .select("id", F.coalesce(-F.col("b.neg"), F.col("label")).alias("label")))
        lab = kept.keep(lab, i)
    return kept.finish(lab)


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             seeds: Sequence[int] | None = None, rel_tol: float = 1e-7,
             max_iter: int = 2000, chunk: int = 10) -> DataFrame:
    """PageRank with dangling mass redistributed; personalised when ``seeds`` are given.

    The fixed point of rank(v) = (1-d) t(v) + d (sum rank(u)/out(u) over u->v
    + D t(v)), with D the rank on vertices without out-edges and t uniform
    (or uniform over the seeds), is the solution z of z = d A z + t scaled to
    sum 1, because the dangling mass is spread by the same vector t. z is the sum
    of t, dAt, (dA)^2 t and so on, so a step sends on only what the step before has
    added. It needs no global scalar: ``chunk`` steps are chained in one plan and
    only then checkpointed and tested.

    If no vertex gets more than q times what it got ``chunk`` steps earlier, this holds
    for all later steps too, and what a vertex still lacks is at most q/(1-q) times
    what the last ``chunk`` steps gave it. The loop stops when that is within ``rel_tol``
    of every rank. Where shares arrive in bursts, so that there is no such q, it stops when
    all that is still to come is below ``rel_tol / 2`` times the smallest positive value.

    A step is one join and one aggregate: the state joins the edge list plus
    one self row per vertex (hash-partitioned by source and stored once), and
    a group-by on the target yields both the incoming contributions and the
    vertex's own attributes, so the state appears once per step. The state is the
    hashed side of the join, so the edges are never sorted.
    """
    vertices = vertices.select("id").distinct()
    n = vertices.count()
    if not n:
        return vertices.select("id", F.lit(0.0).alias("pagerank"))
    spark = edges.sparkSession
    links = edges.select("src", "dst", F.lit(False).alias("own"))
    own = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(True).alias("own"))
    read_edges = bucketed_by_source(links.unionByName(own))
    outd = edges.groupBy("src").agg(F.count("*").alias("out_degree"))
    v = vertices.join(outd.withColumnRenamed("src", "id"), "id", "left").na.fill(0, ["out_degree"])
    if seeds:
        seed_set = [int(s) for s in seeds]
        tele = F.when(F.col("id").isin(seed_set), F.lit(1.0 / len(seed_set))).otherwise(F.lit(0.0))
    else:
        tele = F.lit(1.0 / n)
    z = cut_lineage(v.select("id", "out_degree", tele.alias("added"), tele.alias("z")))

    def own_value(c: str):
        return F.max(F.when(F.col("own"), F.col(c))).alias(c)

    growth = F.when(F.col("added") > 0, F.when(F.col("before") > 0, F.col("added") / F.col("before")).otherwise(F.lit(math.inf)))
    steps = 0
    while steps < max_iter:
        cur = z
        for _ in range(chunk):
            e = read_edges()
            j = cur.hint("shuffle_hash").join(e, cur.id == e.src)
            agg = j.groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.when(~F.col("own"), F.col("added") / F.col("out_degree"))).alias("c"), own_value("out_degree"), own_value("z"))
            added = damping * F.coalesce("c", F.lit(0.0))
            cur = agg.select("id", "out_degree", added.alias("added"), (F.col("z") + added).alias("z"))
            steps += 1
        cur = cut_lineage(cur)
        st = (cur.join(z.select("id", F.col("added").alias("before"), F.col("z").alias("earlier")), "id")
              .agg(F.sum("added").alias("delta"), F.min(F.when(F.col("z") > 0, F.col("z"))).alias("low"),
                   F.coalesce(F.max(growth), F.lit(0.0)).alias("q"),
                   F.max(F.when(F.col("z") > 0, 1 - F.col("earlier") / F.col("z"))).alias("gain")).first())
        z = cur
        if st["low"] is None or st["delta"] * damping / (1 - damping) <= rel_tol / 2 * st["low"]:
            break
        if st["q"] < 1 and st["q"] / (1 - st["q"]) * st["gain"] <= rel_tol:
            break
    else:
        raise RuntimeError("PageRank did not converge within max_iter steps")
    total = z.agg(F.sum("z")).first()[0] or 1.0  # no seed is a vertex: all ranks are 0
    out = cut_lineage(z.select("id", (F.col("z") / F.lit(total)).alias("pagerank")))
    spark.sql(f"DROP TABLE IF EXISTS {read_edges.table}")
    return out


def bucketed_by_source(edges: DataFrame):
    """Store edges as a table bucketed by ``src`` and return a reader of fresh copies.

    Each read has its own attribute ids and reports the bucketing, so a join on
    ``src`` inside an iterated plan never shuffles the edges; only messages move.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bazaar_edges_{uuid.uuid4().hex}"
    path = work_dir(spark, "edges")
    (edges.write.bucketBy(parts, "src").sortBy("src").option("path", path)
     .mode("overwrite").saveAsTable(name))

    def read() -> DataFrame:
        return spark.table(name)

    read.table = name
    return read


def oriented_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple edges oriented from lower (degree, id) to higher.

    Every vertex then has at most about sqrt(2m) out-neighbours, which bounds
    the adjacency arrays used for triangle listing.
    """
    und = undirected(edges)
    deg = und.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("d"))
    e = (und.join(deg.withColumnRenamed("id", "src").withColumnRenamed("d", "ds"), "src")
         .join(deg.withColumnRenamed("id", "dst").withColumnRenamed("d", "dd"), "dst"))
    lower = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    return e.filter(lower).select("src", "dst")


def triangles(edges: DataFrame) -> DataFrame:
    """Every undirected triangle once: (a, b, c) with the orientation a->b, a->c, b->c.

    Each oriented edge (a, b) intersects the out-lists of a and b; no pairs of
    neighbours are ever enumerated.
    """
    o = oriented_edges(edges).cache()
    adj = o.groupBy("src").agg(F.collect_list("dst").alias("nbrs"))
    j = (o.join(adj.withColumnRenamed("src", "a").withColumnRenamed("nbrs", "na"), o.src == F.col("a"))
         .join(adj.withColumnRenamed("src", "b").withColumnRenamed("nbrs", "nb"), o.dst == F.col("b")))
    return j.select("a", "b", F.explode(F.array_intersect("na", "nb")).alias("c"))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles containing each vertex (direction ignored), zero included: (id, triangles)."""
    t = triangles(edges)
    per = (t.select(F.explode(F.array("a", "b", "c")).alias("id"))
           .groupBy("id").agg(F.count("*").alias("triangles")))
    return (vertices.select("id").join(per, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
