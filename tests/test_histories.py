"""Member histories, order funnel, attribution, interests and weekly sentiment against plain Python or SQL."""

import datetime as dt
from collections import Counter, defaultdict

from bazaar.plans import events, sales, text
from tests.oracle import assert_same


def test_order_status_funnel(spark, root):
    assert_same(sales.order_status_funnel(spark, root), root, sales.ORDER_STATUS_FUNNEL_SQL)


def test_session_attribution_by_hand(spark, small_root):
    found = defaultdict(list)
    for e in events.events(spark, small_root).collect():
        user = str(e.member_id) if e.member_id is not None else e.device_id
        if user is not None:
            found[user].append((e.event_ts, e.event_id, e.ref, e.event_type))
    sessions, buys = Counter(), Counter()
    for stream in found.values():
        last = None
        for ts, _, ref, kind in sorted(stream, key=lambda e: e[:2]):
            if last is None or (ts - last).total_seconds() > 1800:
                source = (ref or "").strip().lower() or "unknown"
                sessions[source] += 1
            last = ts
            buys[source] += kind == "buy"
    got = events.session_attribution(spark, small_root).collect()
    assert {r.source: (r.sessions, r.buys) for r in got} == {s: (n, buys[s]) for s, n in sessions.items()}
    assert abs(sum(r.buy_share for r in got) - 1) < 1e-9


def test_member_interests_by_hand(spark, small_root):
    names = {r.cat_id: r.cat_name for r in spark.read.parquet(f"{small_root}/categories.parquet").collect()}
    category = {r.goods_id: r.cat_id for r in spark.read.parquet(f"{small_root}/goods.parquet").collect()}
    counts = defaultdict(Counter)
    for e in events.events(spark, small_root).collect():
        if e.member_id is not None and category.get(e.goods_id) in names:
            counts[e.member_id][category[e.goods_id]] += 1
    expected = {(m, rank): (c, names[c], n, round(n / sum(of.values()), 9)) for m, of in counts.items()
                for rank, (c, n) in enumerate(sorted(of.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    got = events.member_interests(spark, small_root).collect()
    assert {(r.member_id, r["rank"]): (r.cat_id, r.cat_name, r.events, round(r.share, 9)) for r in got} == expected


def test_weekly_sentiment_agrees_with_the_classifier(spark, small_root):
    weekly = text.review_sentiment_by_goods(spark, small_root).collect()
    reviews = spark.read.parquet(f"{small_root}/reviews.parquet").collect()
    assert sum(r.reviews for r in weekly) == len(reviews)
    assert sum(r.scored for r in weekly) == sum(r.content is not None for r in reviews)
    assert all(r.week.weekday() == 0 and (r.mean_positive is None) == (r.scored == 0) for r in weekly)
    week_of = lambda r: (r.goods_id, r.created_ts.date() - dt.timedelta(r.created_ts.weekday()))
    per_week = Counter(map(week_of, reviews))
    mean, alone = {(r.goods_id, r.week): r.mean_positive for r in weekly}, {r.review_id: week_of(r) for r in reviews if per_week[week_of(r)] == 1}
    checked = [(r.prob_positive, mean[alone[r.review_id]]) for r in text.review_sentiment_bayes(spark, small_root).collect() if r.review_id in alone]
    assert checked and all(abs(a - b) < 1e-9 for a, b in checked)
