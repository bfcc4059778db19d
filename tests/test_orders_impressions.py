import datetime as dt
import math

from pyspark.sql import functions as F

from bazaar.plans import events, impressions, orders
from bazaar.sources.tables import SCHEMAS, Tables
from tests.oracle import assert_same, duck

T0 = dt.datetime(2025, 9, 1)


def test_order_backlog(spark, small_root):
    assert_same(orders.order_backlog_daily(spark, small_root), small_root, orders.ORDER_BACKLOG_DAILY_SQL)


def test_payment_check(spark, root):
    assert_same(orders.payment_check(spark, root), root, orders.PAYMENT_CHECK_SQL)


def test_recommendation_quality(spark, root):
    assert_same(impressions.recommendation_quality(spark, root), root, impressions.RECOMMENDATION_QUALITY_SQL)


def test_member_level_sales_counts_every_order_once(spark, root):
    rows = orders.member_level_sales(spark, root).collect()
    _, expected = duck(root, "WITH" + orders.VALID_ORDERS_SQL + " SELECT count(*), count(*) FILTER (member_id IS NULL), sum(pay_amount) FROM valid_orders")
    assert (sum(r["orders"] for r in rows), sum(r["orders"] for r in rows if r["member_level"] == "guest"), sum(r["amount"] for r in rows)) == expected[0]
    assert {r["member_level"] for r in rows} == {"silver", "gold", "platinum", "diamond", "unknown", "guest"}


def test_level_is_that_of_the_time_of_the_order(spark, tmp_path):
    at = lambda n: T0 + dt.timedelta(days=n)
    member = (1, "n", None, None, None, None, None, None, T0, " Gold", 0, T0)
    changes = [(5, 1, "U", at(10), None, None, "diamond", 0, None), (6, 1, "D", at(20), None, None, None, None, None)] * 2
    bought = [(n, m, at(day), None, "paid", "app", 10, 0, None, "p", None, at(day)) for n, m, day in [(1, 1, 9), (2, 1, 10), (3, 1, 25), (4, None, 3), (5, 2, 3)]]
    for name, rows in (("members", [member]), ("member_changelog", changes), ("trade_orders", bought)):
        spark.createDataFrame(rows, SCHEMAS[name].simpleString().replace("decimal(12,2)", "int")[7:-1].replace(":", " ")).select(
            *(F.col(f.name).cast(f.dataType) for f in SCHEMAS[name])).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r["member_level"]: (r["orders"], r["buyers"]) for r in orders.member_level_sales(spark, str(tmp_path)).collect()}
    assert got == {"gold": (1, 1), "diamond": (1, 1), "unknown": (2, 2), "guest": (1, 0)}


def test_search_outcomes_equal_a_walk_through_the_events(spark, root):
    ev = events.in_sessions(events.events(spark, root).where("member_id IS NOT NULL OR device_id IS NOT NULL"), "query")
    ev = ev.withColumn("query", events.normalize_query(F.col("query"))).orderBy("user_key", "_sid", "event_ts", "event_id")
    expected, current, place = {}, None, None
    for r in ev.select("user_key", "_sid", "event_type", "query").collect():
        if place != (r[0], r[1]):
            place, current = (r[0], r[1]), None
        if r["event_type"] == "search":
            current = [1, 0, 0]
            expected.setdefault(r["query"], []).append(current)
        elif current and r["event_type"] in ("view", "buy"):
            current[1 if r["event_type"] == "view" else 2] = 1
    expected = {q: tuple(map(sum, zip(*found))) for q, found in expected.items() if q}
    got = events.search_outcomes(spark, root).collect()
    assert {r["query"]: tuple(r)[1:4] for r in got} == expected and sum(r["viewed"] for r in got) > 0
    assert all(math.isclose(r["view_rate"], r["viewed"] / r["searches"]) for r in got)


def test_reranked_lists(spark, root, tmp_path):
    larger = root.replace("sf0.01", "sf0.1")
    rows = impressions.recommendation_rerank(spark, larger, target=str(tmp_path)).toPandas()
    losses = spark.read.parquet(f"{tmp_path}/log_loss").first()
    assert losses["model"] < losses["by_position"]
    shown = Tables(spark, larger).rec_impressions.where(F.col("shown_ts") >= F.lit(impressions.CUTOFF).cast("timestamp"))
    assert len(rows) == shown.select("list_id", "position").distinct().count() and rows.probability.between(0, 1, inclusive="neither").all()
    ordered = rows.sort_values(["list_id", "probability", "position"], ascending=[True, False, True])
    assert (ordered.groupby("list_id").cumcount() + 1 == ordered.new_rank).all()


def test_lists_without_any_training_click(spark, tmp_path):
    rows = [(1, p, p, None, None, "home", dt.datetime(2025, 11, day)) for p, day in ((1, 1), (2, 20), (3, 20))]
    for name, data in (("rec_impressions", rows), ("rec_clicks", [(1, 1, dt.datetime(2025, 11, 20)), (1, 3, dt.datetime(2025, 12, 1))]), ("goods", [])):
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = impressions.recommendation_rerank(spark, str(tmp_path)).collect()
    assert sorted((r["position"], r["clicked"], r["new_rank"]) for r in got) == [(2, 0, 1), (3, 1, 2)] and all(0 < r["probability"] < 1 for r in got)
