from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bazaar.operators import graph as G
from bazaar.plans import graph as P
from tests.oracle import assert_same

EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 6)]


@pytest.fixture(scope="module")
def small(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 8)], "id bigint")
    e = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    return v, e


def test_degrees(small):
    v, e = small
    got = {r["id"]: r["out_degree"] for r in G.degrees(v, e).collect()}
    assert [got[i] for i in range(1, 8)] == [1, 1, 2, 1, 2, 0, 0]


def test_components(small):
    v, e = small
    weak = {r["id"]: r["component"] for r in G.connected_components(v, e).collect()}
    assert weak == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 7}
    strong = {r["id"]: r["component"] for r in G.strong_components(v, e).collect()}
    assert strong == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}


def test_triangles_and_hops(spark, small):
    v, e = small
    tri = {r["id"]: r["triangles"] for r in G.triangle_counts(v, e).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}
    st = spark.createDataFrame([(1,)], "id bigint")
    tg = spark.createDataFrame([(6,)], "id bigint")
    paths = G.bfs_paths(e, st, tg, 6).collect()
    assert paths[0]["hops"] == 5 and list(paths[0]["path"]) == [1, 2, 3, 4, 5, 6]


def _py_graph(spark, root):
    v, e = P.follow_graph(spark, root)
    verts = [r["id"] for r in v.collect()]
    edges = [(r["src"], r["dst"]) for r in e.collect()]
    return verts, edges


def test_pagerank_matches_power_iteration(spark, root):
    verts, edges = _py_graph(spark, root)
    n = len(verts)
    out = Counter(s for s, _ in edges)
    rank = {v: 1.0 / n for v in verts}
    for _ in range(300):
        d = sum(rank[v] for v in verts if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * d / n for v in verts}
        for s, t in edges:
            nxt[t] += 0.85 * rank[s] / out[s]
        rank = nxt
    got = {r["member_id"]: r["pagerank"] for r in P.member_pagerank(spark, root).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - rank[v]) <= 1e-6 * rank[v] for v in verts)


def test_small_ranks_need_few_steps(spark):
    # a chain halves the rank at each member, so the last one has about a millionth of a millionth
    n, chain = 24, 22
    edges = [(0, 1), (1, 0)] + [(i, j) for i in range(1, chain) for j in (i + 1, 0)]
    edges = sorted(set(edges))
    out = Counter(s for s, _ in edges)
    rank = [1.0] + [0.0] * (n - 1)
    for _ in range(600):
        new = [0.15] + [0.0] * (n - 1)
        new[0] += 0.85 * sum(rank[v] for v in range(n) if not out[v])
        for s, t in edges:
            new[t] += 0.85 * rank[s] / out[s]
        rank = new
    got = G.pagerank(spark.createDataFrame([(i,) for i in range(n)], "id long"), spark.createDataFrame(edges, "src long, dst long"), seeds=[0], max_iter=150)
    assert all(abs(r.pagerank - rank[r.id]) <= 1e-6 * rank[r.id] for r in got.collect())


def test_label_propagation_matches_python(spark, root):
    verts, edges = _py_graph(spark, root)
    nb = defaultdict(set)
    for s, t in edges:
        nb[s].add(t)
        nb[t].add(s)
    lab = {v: v for v in verts}
    for _ in range(5):
        new = {}
        for v in verts:
            if not nb[v]:
                new[v] = lab[v]
                continue
            c = Counter(lab[u] for u in nb[v])
            best = max(c.values())
            new[v] = min(k for k, n in c.items() if n == best)
        lab = new
    got = {r["member_id"]: r["community"] for r in P.follow_communities(spark, root).collect()}
    assert got == lab


def test_strong_inside_weak(spark, root):
    weak = {r["member_id"]: r["component_id"] for r in P.follow_components(spark, root).collect()}
    strong = P.follow_strong_components(spark, root).collect()
    groups = defaultdict(set)
    for r in strong:
        groups[r["component_id"]].add(weak[r["member_id"]])
    assert all(len(g) == 1 for g in groups.values())
    assert len(strong) == len(weak)


def test_degrees_and_motifs_match_sql(spark, root):
    assert_same(P.follow_degrees(spark, root), root, P.FOLLOW_DEGREES_SQL)
    assert_same(P.follow_graph_build(spark, root), root, P.FOLLOW_GRAPH_BUILD_SQL)
    assert_same(P.mutual_follow_motifs(spark, root), root, P.MUTUAL_FOLLOW_MOTIFS_SQL)


def test_graph_jobs_run(spark, root):
    for fn in [P.follow_triplets, P.follow_subgraph, P.follow_bfs, P.follow_shortest_paths,
               P.personalized_pagerank, P.follow_triangles, P.social_analysis, P.follow_paths]:
        assert fn(spark, root).count() >= 0, fn.__name__
