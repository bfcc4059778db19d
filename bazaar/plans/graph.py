"""Follow-graph jobs: build, views, degrees, motifs, paths, components, ranks, communities.

``follow_graph`` is the graph every job uses: all members as vertices and the
distinct member-to-member follows (no self-follows, both ends known) as edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.members import standardize_members
from bazaar.operators import graph as G
from bazaar.operators.ranking import best_of_product
from bazaar.operators.relational import clean_lower
from bazaar.session import cut_lineage, work_dir
from bazaar.sources.tables import Tables

SEEDS = [10000000000, 10000000001, 10000000002, 10000000003, 10000000004]
LANDMARKS = list(range(10000000000, 10000000010))
BFS_STARTS = [10000000001, 10000000002, 10000000003]
PATH_START = 10000000009


def build_follow_graph(members: DataFrame, follows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vertices, edges (src, dst, first_ts, row_count) and dropped-row counts by reason."""
    ids = members.select(F.col("member_id").alias("id"))
    f = (follows.join(ids.withColumn("_s", F.lit(True)).withColumnRenamed("id", "follower_id"),
                      "follower_id", "left")
         .join(ids.withColumn("_d", F.lit(True)).withColumnRenamed("id", "followee_id"),
               "followee_id", "left"))
    reason = (F.when(F.col("follower_id") == F.col("followee_id"), "self")
              .when(F.col("_s").isNull() | F.col("_d").isNull(), "dangling"))
    f = f.withColumn("reason", reason)
    edges = (f.filter(F.col("reason").isNull())
             .groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
             .agg(F.min("followed_ts").alias("first_ts"), F.count("*").alias("row_count")))
    dropped = f.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("rows"))
    return ids, edges, dropped


def follow_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    v, e, _ = build_follow_graph(t.members, t.follows)
    return v, e


def follow_graph_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the graph, write the drop report, persist vertices and edges and reload them."""
    t = Tables(spark, root)
    v, e, dropped = build_follow_graph(t.members, t.follows)
    target = target or work_dir(spark, "follow_graph")
    dropped.write.mode("overwrite").parquet(f"{target}/dropped")
    v.write.mode("overwrite").parquet(f"{target}/vertices")
    e.write.mode("overwrite").parquet(f"{target}/edges")
    return spark.read.schema(e.schema).parquet(f"{target}/edges")


FOLLOW_GRAPH_BUILD_SQL = """
SELECT follower_id AS src, followee_id AS dst, min(followed_ts) AS first_ts, count(*) AS row_count
FROM follows
WHERE follower_id <> followee_id
  AND follower_id IN (SELECT member_id FROM members) AND followee_id IN (SELECT member_id FROM members)
GROUP BY 1, 2
"""


def follow_triplets(spark: SparkSession, root: str) -> DataFrame:
    """Each edge with the standardised level and province of both ends."""
    t = Tables(spark, root)
    _, e, _ = build_follow_graph(t.members, t.follows)
    m = standardize_members(t.members).select("member_id", "member_level", "province")
    s = m.select(F.col("member_id").alias("src"), F.col("member_level").alias("src_level"),
                 F.col("province").alias("src_province"))
    d = m.select(F.col("member_id").alias("dst"), F.col("member_level").alias("dst_level"),
                 F.col("province").alias("dst_province"))
    return (e.join(s, "src").join(d, "dst")
            .select("src", "dst", "first_ts", "src_level", "src_province", "dst_level", "dst_province"))


def follow_subgraph(spark: SparkSession, root: str) -> DataFrame:
    """Follows made in November 2025 among gold, platinum and diamond members."""
    t = Tables(spark, root)
    _, e, _ = build_follow_graph(t.members, t.follows)
    keep = (t.members.filter(clean_lower("member_level").isin("gold", "platinum", "diamond"))
            .select(F.col("member_id").alias("id")))
    nov = e.filter((F.col("first_ts") >= F.lit("2025-11-01").cast("timestamp"))
                   & (F.col("first_ts") < F.lit("2025-12-01").cast("timestamp")))
    return (nov.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst"))


def follow_degrees(spark: SparkSession, root: str) -> DataFrame:
    v, e = follow_graph(spark, root)
    return G.degrees(v, e).select(F.col("id").alias("member_id"), "in_degree", "out_degree", "degree")


FOLLOW_DEGREES_SQL = """
WITH e AS (""" + FOLLOW_GRAPH_BUILD_SQL + """),
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY 1),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY 1)
SELECT m.member_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
FROM members m LEFT JOIN i ON m.member_id = i.id LEFT JOIN o ON m.member_id = o.id
"""


def mutual_follow_motifs(spark: SparkSession, root: str) -> DataFrame:
    """Mutual follows, unreturned follows and directed 3-cycles (smallest member first)."""
    _, e = follow_graph(spark, root)
    e = e.select("src", "dst")
    rev = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = (e.join(rev, ["src", "dst"], "left_semi").filter(F.col("src") < F.col("dst"))
              .select(F.lit("mutual").alias("motif"), F.col("src").alias("a"), F.col("dst").alias("b"),
                      F.lit(None).cast("bigint").alias("c")))
    unret = (e.join(rev, ["src", "dst"], "left_anti")
             .select(F.lit("unreturned").alias("motif"), F.col("src").alias("a"),
                     F.col("dst").alias("b"), F.lit(None).cast("bigint").alias("c")))
    # Directed 3-cycles lie on undirected triangles; check both rotations of each.
    tri = G.triangles(e)
    x = F.least("a", "b", "c")
    y = F.when(x == F.col("a"), F.least("b", "c")).when(x == F.col("b"), F.least("a", "c")) \
        .otherwise(F.least("a", "b"))
    z = F.col("a") + F.col("b") + F.col("c") - x - y
    t = tri.select(x.alias("x"), y.alias("y"), z.alias("z"))
    cand = (t.select(F.col("x").alias("a"), F.col("y").alias("b"), F.col("z").alias("c"))
            .unionByName(t.select(F.col("x").alias("a"), F.col("z").alias("b"), F.col("y").alias("c"))))
    cyc = (cand.join(e.select(F.col("src").alias("a"), F.col("dst").alias("b")), ["a", "b"], "left_semi")
           .join(e.select(F.col("src").alias("b"), F.col("dst").alias("c")), ["b", "c"], "left_semi")
           .join(e.select(F.col("src").alias("c"), F.col("dst").alias("a")), ["c", "a"], "left_semi")
           .select(F.lit("cycle3").alias("motif"), "a", "b", "c"))
    return mutual.unionByName(unret).unionByName(cyc)


MUTUAL_FOLLOW_MOTIFS_SQL = """
WITH e AS (""" + FOLLOW_GRAPH_BUILD_SQL + """)
SELECT 'mutual' AS motif, e1.src AS a, e1.dst AS b, CAST(NULL AS BIGINT) AS c
FROM e e1 JOIN e e2 ON e1.src = e2.dst AND e1.dst = e2.src WHERE e1.src < e1.dst
UNION ALL
SELECT 'unreturned', e1.src, e1.dst, NULL FROM e e1
WHERE NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.src = e1.dst AND e2.dst = e1.src)
UNION ALL
SELECT 'cycle3', e1.src, e1.dst, e2.dst FROM e e1 JOIN e e2 ON e1.dst = e2.src
JOIN e e3 ON e2.dst = e3.src AND e3.dst = e1.src
WHERE e1.src < e1.dst AND e1.src < e2.dst AND e1.src <> e1.dst AND e2.dst <> e1.dst
"""


def follow_bfs(spark: SparkSession, root: str, starts: list[int] | None = None,
               max_hops: int = 4) -> DataFrame:
    """Fewest-hop follow path from chosen members to the nearest diamond member."""
    t = Tables(spark, root)
    v, e, _ = build_follow_graph(t.members, t.follows)
    st = spark.createDataFrame([(s,) for s in (starts or BFS_STARTS)], "id bigint")
    targets = t.members.filter(clean_lower("member_level") == "diamond").select(
        F.col("member_id").alias("id"))
    found = G.bfs_paths(e.select("src", "dst"), st, targets, max_hops)
    return found.select("start_id", "end_id", F.col("hops").cast("int"), "path")


def follow_shortest_paths(spark: SparkSession, root: str, landmarks: list[int] | None = None) -> DataFrame:
    """Hop distance from every member to each landmark it can reach along follows."""
    v, e = follow_graph(spark, root)
    marks = (v.filter(F.col("id").isin(landmarks or LANDMARKS)))
    rev = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    hops = G.shortest_hops(rev, marks)
    return hops.select(F.col("id").alias("member_id"), F.col("source").alias("landmark_id"),
                       F.col("distance").cast("int"))


def follow_reach(spark: SparkSession, root: str, landmarks: list[int] | None = None) -> DataFrame:
    """How strongly each landmark's posts reach every member along the best chain of follows: (member_id, landmark_id, reach).

    A member gives each of the n members they follow the share 1/n of their attention; a chain multiplies the
    shares. With ln(n) as the cost of a follow, the strongest chain is the cheapest path.
    """
    v, e = follow_graph(spark, root)
    follows = e.groupBy("src").agg(F.count("*").alias("n"))
    heard = e.join(follows, "src").select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.log(F.col("n").cast("double")).alias("cost"))
    cost = G.shortest_distances(cut_lineage(heard), v.filter(F.col("id").isin(landmarks or LANDMARKS)))
    return cost.select(F.col("id").alias("member_id"), F.col("source").alias("landmark_id"), F.exp(-F.col("distance")).alias("reach"))


def follow_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected components labelled by their smallest member id."""
    v, e = follow_graph(spark, root)
    cc = G.connected_components(v, e.select("src", "dst"))
    return cc.select(F.col("id").alias("member_id"), F.col("component").alias("component_id"))


def follow_strong_components(spark: SparkSession, root: str) -> DataFrame:
    """Strongly connected components labelled by their smallest member id."""
    v, e = follow_graph(spark, root)
    scc = G.strong_components(v, e.select("src", "dst"))
    return scc.select(F.col("id").alias("member_id"), F.col("component").alias("component_id"))


def follow_communities(spark: SparkSession, root: str, rounds: int = 5) -> DataFrame:
    """Communities after five synchronous rounds of label propagation."""
    v, e = follow_graph(spark, root)
    lab = G.label_propagation(v, e.select("src", "dst"), rounds)
    return lab.select(F.col("id").alias("member_id"), F.col("label").alias("community"))


def member_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every member over follows (damping 0.85, dangling mass spread evenly)."""
    v, e = follow_graph(spark, root)
    return G.pagerank(v, e.select("src", "dst")).withColumnRenamed("id", "member_id")


def personalized_pagerank(spark: SparkSession, root: str, seeds: list[int] | None = None) -> DataFrame:
    """PageRank with teleport and dangling mass returned to five seed members."""
    v, e = follow_graph(spark, root)
    pr = G.pagerank(v, e.select("src", "dst"), seeds=seeds or SEEDS)
    return pr.filter(F.col("pagerank") > 0).withColumnRenamed("id", "member_id")


def follow_triangles(spark: SparkSession, root: str) -> DataFrame:
    v, e = follow_graph(spark, root)
    return G.triangle_counts(v, e.select("src", "dst")).withColumnRenamed("id", "member_id")


def friend_of_friend(edges: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` suggestions per member: followees of followees not yet followed, those with most followees in common first."""
    e = edges.select("src", "dst").distinct()
    top = best_of_product(e.select(F.col("src").alias("row"), F.col("dst").alias("key")),
                          e.select(F.col("src").alias("key"), F.col("dst").alias("column"), F.lit(1.0).alias("weight")), k, new_only=True)
    return top.groupBy(F.col("row").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "column"))), lambda s: s["column"])
        .alias("suggestions"))


def social_analysis(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per member: PageRank, community and friend-of-friend follow suggestions."""
    v, e = follow_graph(spark, root)
    e = e.select("src", "dst").cache()
    pr = G.pagerank(v, e)
    com = G.label_propagation(v, e, 5)
    sug = friend_of_friend(e)
    out = (pr.join(com.withColumnRenamed("label", "community"), "id")
           .join(sug, "id", "left")
           .select(F.col("id").alias("member_id"), "pagerank", "community",
                   F.coalesce("suggestions", F.array().cast("array<bigint>")).alias("suggestions")))
    target = target or work_dir(spark, "social_analysis")
    out.write.mode("overwrite").parquet(target)
    return spark.read.schema(out.schema).parquet(target)


def follow_paths(spark: SparkSession, root: str, start: int = PATH_START, max_hops: int = 3,
                 channel: str = "contacts") -> DataFrame:
    """All simple follow paths of 1 to 3 edges from a member along contact-channel follows."""
    f = Tables(spark, root).follows
    e = (f.filter((F.col("channel") == channel) & (F.col("follower_id") != F.col("followee_id")))
         .select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).distinct())
    frontier = spark.createDataFrame([(start,)], "id bigint").select(
        "id", F.array("id").alias("path"))
    out = None
    for hop in range(1, max_hops + 1):
        frontier = (frontier.join(e, frontier.id == e.src)
                    .filter(~F.array_contains("path", F.col("dst")))
                    .select(F.col("dst").alias("id"), F.concat("path", F.array("dst")).alias("path")))
        frontier = frontier.cache()
        step = frontier.select(F.col("id").alias("end_id"), F.lit(hop).alias("hops"), "path")
        out = step if out is None else out.unionByName(step)
    return out
