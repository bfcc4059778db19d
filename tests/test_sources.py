import numpy as np
from pyspark.sql import functions as F

from bazaar.plans import documents, weblog
from bazaar.sources import html
from bazaar.sources.tables import read_table
from tests.oracle import assert_same

# A made-up product page for the test, with decoy markup in a script and a comment.
PAGE = """<html><head><title>t</title><script>var t="<span class='price'>0</span>";</script></head>
<body><h1 class="goods-title"> A &amp; B </h1><!-- <span class="price">1</span> -->
<span class="price">&yen;1,299.00</span><div class="sku" data-sku="42"><ul class="specs">
<li>颜色：红<li>重量：1kg</li><li>无冒号</li></ul></div>
<a href="/item/2.html?x=1">x</a> <A HREF="https://www.Rival-Mall.example/item/3.html#top">y
<a href="javascript:void(0)">z</a> <a name="n">no href</a></body></html>"""


def test_parse_page_hand_case():
    p = html.parse_page(PAGE)
    assert p["title"].strip() == "A & B" and p["price_text"] == "¥1,299.00" and p["sku"] == "42"
    assert p["n_links"] == 3 and p["specs"] == ["颜色：红", "重量：1kg", "无冒号"]
    links = html.resolve_links("https://www.rival-mall.example/item/1.html?spm=1", p["hrefs"])
    assert links == ["https://rival-mall.example/item/2.html", "https://rival-mall.example/item/3.html"]


def test_canonical_url_spark_matches_python(spark, root):
    pages = read_table(spark, root, "crawled_pages")
    rows = pages.select("url", html.canonical_url(F.col("url")).alias("c")).collect()
    assert all(r["c"] == html.canonical_url_py(r["url"]) for r in rows)


def test_price_value(spark):
    df = spark.createDataFrame([("¥1,299.00",), ("¥25.57",), (None,), ("n/a",)], "t string")
    got = [r[0] for r in df.select(html.price_value(F.col("t"))).collect()]
    assert [None if g is None else float(g) for g in got] == [1299.0, 25.57, None, None]


def test_log_parse_law(spark, root):
    parsed, rejects = weblog.parse_lines(read_table(spark, root, "access_lines"))
    assert parsed.count() + rejects.count() == read_table(spark, root, "access_lines").count()
    assert rejects.count() > 0
    row = parsed.filter(F.col("query").isNotNull()).first()
    assert "?" not in row["path"]


def test_unique_visitors_error(spark, root):
    parsed, _ = weblog.parse_lines(read_table(spark, root, "access_lines"))
    exact = {r["day"]: r["n"] for r in parsed.groupBy("day").agg(F.countDistinct("ip").alias("n")).collect()}
    est = weblog.unique_visitors_daily(spark, root).collect()
    for r in est:
        if r["grain"] == "day":
            assert abs(r["est_ips"] - exact[r["period_start"]]) <= 0.05 * exact[r["period_start"]] + 1


def test_document_aggregate_matches_sql(spark, root):
    assert_same(documents.order_document_aggregate(spark, root), root, documents.ORDER_DOCUMENT_AGGREGATE_SQL)


def _unit_matrix(spark, root):
    e = read_table(spark, root, "embeddings").orderBy("vec_id").collect()
    ids = np.array([r["vec_id"] for r in e])
    m = np.array([np.array(r["embedding"], dtype=float) for r in e])
    return ids, m / np.linalg.norm(m, axis=1, keepdims=True)


def test_malformed_links_are_left_out():
    assert html.resolve_links("https://a.example/x", ["http://[bad/x", "/y"]) == ["https://a.example/y"]


def test_exported_orders_keep_microseconds(spark, root):
    exported = documents.order_documents_export(spark, root).select("order_id", "order_ts")
    orders = read_table(spark, root, "trade_orders").select("order_id", "order_ts")
    assert exported.join(orders, ["order_id", "order_ts"], "left_anti").count() == 0
