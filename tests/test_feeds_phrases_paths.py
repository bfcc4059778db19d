"""Partner feeds, phrase search, weighted paths, demand forecasts and the data dictionary against plain versions."""

import heapq
import math
import random
import re
import unicodedata
import xml.etree.ElementTree as ET
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.operators import graph as G
from bazaar.operators import series
from bazaar.plans import graph, stats, text
from bazaar.sources.feeds import feed_text, read_items, write_feeds
from bazaar.sources.tables import read_table

TOKEN = re.compile(r"[0-9a-zà-öø-ÿ]+|[一-鿿]")


def test_feed_round_trip(spark, tmp_path):
    # Made-up titles with everything that markup could trip over.
    titles = ['a & b <c> "d" \'e\' &amp; ]]>', "  two \n lines　 \x00\x0b￾", "</item>", "日本 😀", None, "\x01 ", "<!-- x -->", "&#65;"]
    goods = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(titles)] + [(99, 5, "alone")], "goods_id long, shop_id long, title string")
    write_feeds(goods.select("shop_id", "goods_id", feed_text(F.col("title")).alias("title")), "shop_id", "goods_id", str(tmp_path / "feeds"))
    expected = [(i, i % 2, re.sub(r"\s+", " ", re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]", "", t or "")).strip() or None)
                for i, t in enumerate(titles)] + [(99, 5, "alone")]
    got = read_items(spark, str(tmp_path / "feeds"), "item", {"goods_id": ("goods_id", "long"), "title": ("title", "string")}, "shop_id long")
    assert sorted(map(tuple, got.select("goods_id", "shop_id", "title").collect())) == expected
    documents = list(Path(tmp_path / "feeds").glob("shop_id=*/*.txt"))
    parsed = [(int(item.find("goods_id").text), int(ET.parse(d).getroot().get("shop_id")), item.findtext("title")) for d in documents for item in ET.parse(d).getroot()]
    assert len(documents) == 3 and sorted(parsed) == expected


def test_items_of_another_layout(spark, tmp_path):
    (tmp_path / "a.xml").write_text('<r><items>x</items>\n<item id="1">\n <p><q>4.50</q></p><q>1</q>\n</item><item id="2"><p/></item >\n</r>'.replace("</item >", "</item>"))
    got = read_items(spark, str(tmp_path), "item", {"id": ("@id", "int"), "q": ("p/q", "decimal(5,2)")})
    assert [(r["id"], r["q"] and float(r["q"])) for r in got.collect()] == [(1, 4.5), (2, None)]


def test_untagged_reviews_equal_a_scan(spark, small_root):
    normal = lambda s: unicodedata.normalize("NFKC", s or "").lower()
    rows = read_table(spark, small_root, "reviews").select("review_id", "content").collect()
    tagged = {r[0]: {normal(t) for t in re.findall(r"#(?=([^#\s　]{1,20})#)", r[1] or "")} for r in rows}
    words = {r[0]: TOKEN.findall(normal(r[1])) for r in rows}
    expected = {}
    for topic in set().union(*tagged.values()):
        phrase = TOKEN.findall(topic)
        for i, w in words.items():
            n = sum(w[s:s + len(phrase)] == phrase for s in range(len(w))) if phrase and topic not in tagged[i] else 0
            if n:
                expected[topic, i] = n
    assert {(r["topic"], r["review_id"]): r["hits"] for r in text.topic_untagged_reviews(spark, small_root).collect()} == expected


def dijkstra(edges, source):
    out, best, heap = defaultdict(list), {}, [(0.0, source)]
    for a, b, cost in edges:
        out[a].append((b, cost))
    while heap:
        far, at = heapq.heappop(heap)
        if at not in best:
            best[at] = far
            for b, cost in out[at]:
                heapq.heappush(heap, (far + cost, b))
    return best


def test_weighted_distances(spark):
    pick = random.Random(2)
    edges = [(pick.randrange(40), pick.randrange(40), float(pick.choice([0, 0, 1, 1, 2, 7]))) for _ in range(90)] + [(100, 101, 1.0)]
    got = G.shortest_distances(spark.createDataFrame(edges, "src long, dst long, cost double"), spark.createDataFrame([(0,), (5,), (77,)], "id long"))
    assert {(r["source"], r["id"]): r["distance"] for r in got.collect()} == {(s, i): d for s in (0, 5, 77) for i, d in dijkstra(edges, s).items()}


def test_reach_is_the_strongest_chain(spark, small_root):
    _, e = graph.follow_graph(spark, small_root)
    edges = [(r["src"], r["dst"]) for r in e.collect()]
    follows = defaultdict(int)
    for a, _ in edges:
        follows[a] += 1
    back = [(b, a, math.log(follows[a])) for a, b in edges]
    expected = {(i, m): math.exp(-d) for m in graph.LANDMARKS for i, d in dijkstra(back, m).items()}
    got = {(r["member_id"], r["landmark_id"]): r["reach"] for r in graph.follow_reach(spark, small_root).collect()}
    assert {k for k in expected if k[0] != k[1]} == {k for k in got if k[0] != k[1]}
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)


def test_planted_coefficients_are_found():
    pick = np.random.default_rng(8)
    phi, theta = np.array([0.6, -0.5, 0.2, 0.0]), np.array([0.3, -0.4, -0.7, 0.0])
    e, d = pick.normal(size=(4, 4000)), np.zeros((4, 4000))
    for t in range(1, 4000):
        d[:, t] = phi * d[:, t - 1] + e[:, t] + theta * e[:, t - 1]
    found = series.fit_ar1_ma1(d)
    assert np.allclose(found[0] + found[1], phi + theta, atol=0.08) and np.allclose(found[0][:3], phi[:3], atol=0.1)
    flat = series.fit_ar1_ma1(np.zeros((2, 10)))
    assert not np.any(flat[0]) and not np.any(flat[2])


def test_demand_forecast(spark, root):
    got = stats.goods_demand_forecast(spark, root).toPandas()
    t = {n: read_table(spark, root, n) for n in ("trade_orders", "trade_lines")}
    units = stats.daily_units(stats.sales_lines(t["trade_orders"], t["trade_lines"]), stats.RANGE_START, stats.RANGE_END).toPandas().set_index("goods_id")["units"]
    with_theta = without = 0.0
    for goods, rows in got.sort_values("day").groupby("goods_id"):
        y = np.array(units[goods])
        d, phi, theta = np.diff(y), rows.phi.iloc[0], rows.theta.iloc[0]
        error = 0.0
        for a, b in zip(d, d[1:]):
            error = b - phi * a - theta * error
            with_theta += error ** 2
        alone = (d[1:] @ d[:-1]) / (d[:-1] @ d[:-1])
        without += ((d[1:] - alone * d[:-1]) ** 2).sum()
        level, step = y[-1], phi * d[-1] + theta * error
        for forecast in rows.forecast:
            level += step
            step *= phi
            assert forecast == pytest.approx(max(level, 0), abs=1e-9)
        assert abs(phi) < 1 and abs(theta) < 1 and len(rows) == 14
    assert with_theta < without and len(units) > 100


def test_data_dictionary_lists_eleven_tables(spark, small_root):
    rows = stats.data_dictionary(spark, small_root).collect()
    assert {r["table_name"] for r in rows} == set(stats.DICTIONARY_TABLES) and len(stats.DICTIONARY_TABLES) == 11
    keys = {(r["table_name"], r["column_name"]) for r in rows if r["candidate_key"]}
    assert {("members", "member_id"), ("goods", "goods_id"), ("reviews", "review_id")} <= keys and ("follows", "follower_id") not in keys
