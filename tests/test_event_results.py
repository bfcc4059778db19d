"""Event jobs against plain walks through the decoded events."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from bazaar.functions.text import normalize_query
from bazaar.plans import events
from bazaar.sources.tables import read_table


@pytest.fixture(scope="module")
def seen(spark, root):
    ev = events.events(spark, root).withColumn("query", normalize_query(events.F.col("query")))
    rows = ev.select("event_id", "event_type", "event_ts", "member_id", "device_id", "goods_id", "query").collect()
    return sorted(rows, key=lambda r: (r["event_ts"], r["event_id"]))


def user(r):
    return str(r["member_id"]) if r["member_id"] is not None else r["device_id"]


def test_goods_funnel(spark, root, seen):
    users = defaultdict(lambda: defaultdict(set))
    for r in seen:
        if r["goods_id"] is not None:
            users[r["goods_id"], r["event_ts"].date()][r["event_type"]].add(user(r))
    expected = {k: tuple(len(u[t]) for t in ("view", "cart", "buy")) for k, u in users.items() if u["view"]}
    got = events.goods_funnel_daily(spark, root).collect()
    assert {(r["goods_id"], r["day"]): (r["viewers"], r["carters"], r["buyers"]) for r in got} == expected
    for r in got:
        assert r["view_to_cart"] == r["carters"] / r["viewers"] and r["cart_to_buy"] == (r["buyers"] / r["carters"] if r["carters"] else None)


def test_hourly_lines(spark, root, seen):
    hours = Counter((r["event_type"], r["event_ts"].date(), r["event_ts"].hour) for r in seen)
    days = defaultdict(list)
    for (kind, day, _), n in sorted(hours.items()):
        days[kind, day].append(n)
    got = {(r["event_type"], r["day"]): tuple(r)[2:] for r in events.event_line_data(spark, root).collect()}
    assert got == {k: (n[0], n[-1], min(n), max(n), len(n)) for k, n in days.items()}


def test_cache_holds_last_views_of_the_week(spark, root, seen):
    last = {r["member_id"]: r for r in seen if r["event_type"] == "view" and r["member_id"] is not None and r["goods_id"] is not None}
    week = dt.timedelta(days=7)
    expected = {f"last_view:{m}": (r["goods_id"], r["event_ts"], r["event_ts"] + week) for m, r in last.items() if r["event_ts"] + week > dt.datetime(2025, 12, 1)}
    assert {r["cache_key"]: tuple(r)[1:] for r in events.cache_snapshot(spark, root).collect()} == expected


def test_suggestions(spark, root, seen):
    typed = Counter(r["query"] for r in seen if r["event_type"] == "search" and r["query"])
    lists = defaultdict(list)
    for query, n in sorted(typed.items(), key=lambda x: (-x[1], x[0].encode())):
        for end in range(1, min(4, len(query)) + 1):
            lists[query[:end]].append((query, n))
    expected = {(p, i): found for p, all_ in lists.items() for i, found in enumerate(all_[:10], 1)}
    assert {(r["prefix"], r["rank"]): (r["query"], r["freq"]) for r in events.query_suggest(spark, root).collect()} == expected


def test_frequent_sequences(spark, root, seen):
    days = defaultdict(list)
    for r in seen:
        days[user(r), r["event_ts"].date()].append(r["event_type"])

    def holds(sequence, pattern):
        left = iter(sequence)
        return all(step in left for step in pattern)

    expected, longer = {}, [()]
    kinds = {r["event_type"] for r in seen}
    for _ in range(4):
        counts = {p + (k,): sum(holds(s, p + (k,)) for s in days.values()) for p, k in itertools.product(longer, kinds)}
        longer = [p for p, n in counts.items() if n >= 0.05 * len(days)]
        expected |= {p: counts[p] for p in longer}
    got = {tuple(k for items in r["pattern"] for k in items): r["freq"] for r in events.browse_sequences(spark, root).collect()}
    assert got == expected


def test_enriched_events(spark, root, seen):
    goods = {r["goods_id"]: (r["title"], r["cat_id"], r["price"]) for r in read_table(spark, root, "goods").collect()}
    got = {r["event_id"]: (r["goods_id"], r["title"], r["cat_id"], r["price"]) for r in events.stream_goods_enrich(spark, root).collect()}
    assert got == {r["event_id"]: (r["goods_id"], *goods.get(r["goods_id"], (None,) * 3)) for r in seen if r["goods_id"] is not None}
