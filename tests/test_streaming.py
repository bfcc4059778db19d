"""Streaming jobs over a few arriving files, restarted from their checkpoint between them."""

import datetime as dt
import decimal
import json
import os

import pytest
from bazaar.sources.tables import SCHEMAS
from bazaar.streaming import behaviour

T0 = dt.datetime(2025, 9, 1)


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


class Source:
    """A folder in which files arrive; each `run` restarts the job on what is there."""

    def __init__(self, spark, tmp_path, schema):
        self.spark, self.schema = spark, schema
        self.source, self.out, self.checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))

    def run(self, job, rows, *args, **options):
        if rows:
            self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.source)
        return sorted(map(tuple, job(self.spark, *args, self.source, self.out, self.checkpoint, **options).collect()))

    def state_keys(self):
        return [tuple(r["key"]) for r in self.spark.read.format("statestore").load(self.checkpoint).collect()]


def landed(event_id, kind, at, member=7, goods=9):
    return (event_id, kind, minutes(at), member, "device", goods, None, None, None, None, None, "shop", minutes(at), T0.date())


def message(event_id, at, arrival, offset, member=None, goods=None):
    value = {"event_id": event_id, "type": "view", "ts": minutes(at).isoformat() + "Z", "member_id": member, "goods_id": goods}
    return ("shop.view", 0, offset, b"k", json.dumps(value).encode(), minutes(arrival))


def test_hours_are_final_once_the_watermark_passes(spark, tmp_path):
    stream = Source(spark, tmp_path, SCHEMAS["behavior_msgs"])
    got = stream.run(behaviour.final_hour_counts, [message(1, 10, 10, 0), message(2, 200, 200, 1), message(3, 70, 201, 2)])
    assert got == [(minutes(0), minutes(60), 1)]
    # At 300 minutes the watermark stands at 80: the message of minute 80 is too late, that of 81 is not.
    got = stream.run(behaviour.final_hour_counts, [message(4, 80, 300, 3), message(5, 81, 300, 4), message(6, 20, 301, 5), message(7, 430, 430, 6)])
    assert got == [(minutes(0), minutes(60), 1), (minutes(60), minutes(120), 2), (minutes(180), minutes(240), 1)]
    assert stream.run(behaviour.final_hour_counts, []) == got


def test_session_parts_merge(spark):
    schema = "user_key string, session_start timestamp, session_end timestamp, events long, views long, bought boolean"
    parts = [("a", minutes(0), minutes(50), 4, 1, False), ("a", minutes(10), minutes(20), 1, 0, True), ("a", minutes(80), minutes(90), 1, 1, False),
             ("a", minutes(121), minutes(121), 1, 1, False)]
    got = sorted(map(tuple, behaviour.merged_sessions(spark.createDataFrame(parts, schema)).collect()))
    assert got == [("a", minutes(0), minutes(90), 6, 2, True), ("a", minutes(121), minutes(121), 1, 1, False)]


def order(order_id, status, updated, amount="10.00", channel=" APP "):
    return (order_id, 1, minutes(order_id * 60), None, status, channel, amount and decimal.Decimal(amount), None, None, "p", None, minutes(updated))
