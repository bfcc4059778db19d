"""CSV files, log files, routed messages and pages, with rows that are hard to carry."""

import datetime as dt
import json

from pyspark.sql import functions as F

from bazaar.operators import graph as G
from bazaar.plans import crawl, text, weblog
from bazaar.sources.exchange import read_csv, write_csv
from bazaar.sources.html import parse_page
from bazaar.sources.tables import SCHEMAS, Tables


def test_csv_keeps_every_character(spark, tmp_path):
    # Made-up texts with everything that quoting and trimming could lose.
    texts = ['a,b', '"', '""', 'x"y",', "\\", '\\"', "a\nb", "a\r\nb", "a\rb", "\r", "\n", " both ends ", "\t", "", None, "😀é　", "#1", " ", "\x85", "NULL", "a\\\nb", "'", "-", "x\\"]
    rows = [(i, None, 5, i, None, t, dt.datetime(2025, 9, 1, 0, 0, 0, i), 0, t) for i, t in enumerate(texts)]
    reviews = spark.createDataFrame(rows, SCHEMAS["reviews"])
    write_csv(reviews, str(tmp_path / "csv"), rows_per_file=7)
    back, rejects = read_csv(spark, str(tmp_path / "csv"), reviews.schema, str(tmp_path / "read"))
    assert sorted(map(tuple, back.collect())) == rows and rejects.count() == 0
    files = [f.read_text() for f in (tmp_path / "csv").glob("*.csv")]
    assert len(files) >= 4 and all(f.startswith("review_id,goods_id,") for f in files)


def test_records_that_do_not_fit_are_rejected(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('a,b\n1,"x\ny"\n2\nthree,c\n4,d,e\n5,\n,""\n99999999999,f\n')
    back, rejects = read_csv(spark, str(tmp_path / "in"), spark.createDataFrame([], "a int, b string").schema, str(tmp_path / "read"))
    assert sorted(map(tuple, back.collect()), key=repr) == [(1, "x\ny"), (5, None), (None, "")]
    assert len({r["record"].strip() for r in rejects.collect()}) == 4


def test_review_exchange(spark, root):
    reviews = Tables(spark, root).reviews
    back = text.review_csv_exchange(spark, root)
    assert back.count() == reviews.count() and back.exceptAll(reviews).count() == 0


def test_log_files_are_parsed_with_their_source(spark, tmp_path):
    # Made-up requests; the second line is cut off.
    line = '10.0.0.1 - 12 [01/Sep/2025:07:00:00 +0800] "GET /a?q=%20x?y HTTP/1.1" 200 - "-" "agent" "sid=s1" 0.120'
    (tmp_path / "logs" / "web-01").mkdir(parents=True)
    (tmp_path / "logs" / "web-01" / "access.log.20250901").write_text(f"{line}\n{line[:60]}\n{line}\n")
    got = weblog.access_log_parse(spark, str(tmp_path / "logs"), str(tmp_path / "out")).collect()
    assert [(r["member_id"], r["ts"], r["path"], r["query"], r["bytes"], r["referer"], r["log_source"], r["day"]) for r in got] == [
        (12, dt.datetime(2025, 8, 31, 23), "/a", "q=%20x?y", None, None, "web-01/access.log.20250901", dt.date(2025, 8, 31))] * 2
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()] == [("web-01/access.log.20250901", line[:60])]


def test_price_may_hold_other_elements():
    assert parse_page('<h1 class="goods-title">t</h1><span class="price"><span>¥</span>1,299.00</span><span>9</span>')["price_text"] == "¥1,299.00"
    assert parse_page('<span class="price">5.00')["price_text"] == "5.00"


def test_specs_by_lateral_call_equal_the_job(spark, root):
    rows = crawl.page_spec_rows(spark, root).where("spec_value IS NOT NULL").groupBy("spec_name").agg(F.count_distinct("page_id"), F.count_distinct("spec_value"))
    got = crawl.competitor_spec_summary(spark, root)
    assert got.count() == rows.count() > 0 and got.exceptAll(rows).count() == 0


def test_pagerank_of_nothing(spark):
    assert G.pagerank(spark.createDataFrame([], "id long"), spark.createDataFrame([], "src long, dst long")).count() == 0
