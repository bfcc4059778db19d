import datetime as dt

from pyspark.sql import functions as F

from bazaar.plans import events
from bazaar.sources import broker
from bazaar.sources.tables import SCHEMAS, read_table


def _ev(spark, rows):
    """Made-up decoded events: (event_id, type, ts, member_id, device_id, goods_id)."""
    return spark.createDataFrame(
        rows, "event_id bigint, event_type string, event_ts timestamp, member_id bigint, "
              "device_id string, goods_id bigint")


def test_decode_rejects_bad_messages(spark):
    ts = dt.datetime(2025, 9, 1)
    # made-up broker messages: valid, truncated JSON, non-integer id, binary junk, bad ts
    vals = [b'{"event_id":1,"type":"view","ts":"2025-09-01T00:00:01.000Z","goods_id":5}',
            b'{"event_id":2,"type":"vi',
            b'{"event_id":2.5,"type":"view","ts":"2025-09-01T00:00:01.000Z"}',
            b'\xff\xfe\x00junk',
            b'{"event_id":3,"type":"view","ts":"yesterday"}',
            b'{"event_id":1,"type":"view","ts":"2025-09-01T00:00:01.000Z","goods_id":5}']
    rows = [("shop.view", 0, i, b"k", v, ts + dt.timedelta(seconds=i)) for i, v in enumerate(vals)]
    msgs = spark.createDataFrame(rows, SCHEMAS["behavior_msgs"])
    ev = broker.distinct_events(msgs).collect()
    assert [r["event_id"] for r in ev] == [1]
    assert ev[0]["received_ts"] == ts and ev[0]["goods_id"] == 5
    assert broker.dead_letters(msgs).count() == 4


def test_sessions_hand_case(spark):
    t0 = dt.datetime(2025, 9, 1)
    ev = _ev(spark, [(1, "view", t0, 7, "d", 1), (2, "view", t0 + dt.timedelta(minutes=30), 7, "d", 1),
                     (3, "buy", t0 + dt.timedelta(minutes=61), 7, "d", 1)])
    got = sorted((r["events"], r["views"], r["bought"]) for r in events.user_sessions_of(ev).collect())
    assert got == [(1, 0, True), (2, 2, False)]


def test_cart_episodes_hand_case(spark):
    t0 = dt.datetime(2025, 9, 1)
    h = dt.timedelta(hours=1)
    ev = _ev(spark, [
        (1, "cart", t0, None, "u", 9), (2, "cart", t0 + h, None, "u", 9),        # episode A
        (3, "buy", t0 + 2 * h, None, "u", 9),                                     # converts A
        (4, "cart", t0 + 5 * h, None, "u", 9),                                    # episode B
        (5, "buy", t0 + 8 * h, None, "u", 9),                                     # too late: B abandoned
        (6, "cart", t0 + 9 * h, None, "u", 9),                                    # episode C, open
    ])
    got = sorted((r["first_cart_ts"], r["carts"]) for r in events.abandoned_carts(ev).collect())
    assert got == [(t0 + 5 * h, 1), (t0 + 9 * h, 1)]


def test_view_buy_pairs(spark):
    t0 = dt.datetime(2025, 9, 1)
    ev = _ev(spark, [(1, "view", t0, 1, "d", 5), (2, "view", t0 + dt.timedelta(minutes=29), 1, "d", 5),
                     (3, "buy", t0 + dt.timedelta(minutes=30), 1, "d", 5),
                     (4, "view", t0 + dt.timedelta(minutes=31), 1, "d", 5)])
    got = sorted((r["view_id"], r["lag_seconds"]) for r in events.view_buy_pairs(ev).collect())
    assert got == [(1, 1800.0), (2, 60.0)]


def test_heatmap_cells(spark, root):
    rows = events.hour_weekday_heatmap(spark, root).collect()
    assert len(rows) == 168
    assert sum(r["events"] for r in rows) == events.events(spark, root).count()


def test_event_jobs_run(spark, root):
    for fn in [events.event_counts_tumbling, events.late_event_windows, events.stream_event_dedup, events.view_to_buy_join,
               events.cart_abandonment, events.user_sessions]:
        assert fn(spark, root).count() > 0, fn.__name__


def test_sliding_counts_cover_four_windows(spark, root):
    ev = events.events(spark, root).filter(F.col("goods_id").isNotNull())
    total = events.event_counts_sliding(spark, root).agg(F.sum("events")).first()[0]
    assert total == 4 * ev.count()
