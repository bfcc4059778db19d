"""Decoding of broker messages (Kafka-style envelopes) into typed behaviour events.

A message decodes when its value is UTF-8 JSON holding an object with an
integer ``event_id``, a ``type`` and an ISO-8601 ``ts``. Anything else goes to
a dead-letter table with its coordinates. Decoding is pure column expressions
(``from_json``, ``try_cast``), so it runs identically on a batch DataFrame and
inside a streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.json import json_object

# The event payload as sent by the app. Numbers that must be integers are read
# as decimals first so that 12.5 is rejected instead of truncated.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("event_id", T.DecimalType(38, 6)),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("member_id", T.DecimalType(38, 6)),
    T.StructField("device_id", T.StringType()),
    T.StructField("goods_id", T.DecimalType(38, 6)),
    T.StructField("page", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("qty", T.DecimalType(38, 6)),
    T.StructField("ref", T.StringType()),
    T.StructField("app_ver", T.StringType()),
])

EVENT_COLS = ["event_id", "event_type", "event_ts", "member_id", "device_id", "goods_id",
              "query", "price", "qty", "ref", "app_ver"]


ID_IS_NUMBER = r'"event_id"[ \t\r\n]*:[ \t\r\n]*-?[0-9]'


def _integral(c: Column, to: str) -> Column:
    return F.when(c == F.floor(c), c.cast(to))


def with_payload(msgs: DataFrame) -> DataFrame:
    """Add the parsed payload columns and a ``decodable`` flag to raw messages."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    p = F.from_json(text, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    whole = text.rlike(ID_IS_NUMBER) & json_object(text).isNotNull()
    parsed = msgs.withColumns({"_p": p, "_whole": whole})
    event_ts = F.col("_p.ts").try_cast("timestamp")
    iso = F.col("_p.ts").rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$")
    out = parsed.select(
        "*",
        _integral(F.col("_p.event_id"), "bigint").alias("event_id"),
        F.col("_p.type").alias("event_type"),
        F.when(iso, event_ts).alias("event_ts"),
        _integral(F.col("_p.member_id"), "bigint").alias("member_id"),
        F.col("_p.device_id").alias("device_id"),
        _integral(F.col("_p.goods_id"), "bigint").alias("goods_id"),
        F.col("_p.query").alias("query"),
        F.col("_p.price").alias("price"),
        _integral(F.col("_p.qty"), "int").alias("qty"),
        F.col("_p.ref").alias("ref"),
        F.col("_p.app_ver").alias("app_ver"),
    ).drop("_p")
    ok = (F.col("event_id").isNotNull() & F.col("event_type").isNotNull()
          & F.col("event_ts").isNotNull() & F.col("_whole"))
    return out.withColumn("decodable", F.coalesce(ok, F.lit(False))).drop("_whole")


def decoded_messages(msgs: DataFrame) -> DataFrame:
    """Decodable messages, one row per delivery, with envelope and event columns."""
    return with_payload(msgs).filter("decodable").drop("decodable", "msg_value")


def dead_letters(msgs: DataFrame) -> DataFrame:
    """Undecodable messages with their coordinates, for the dead-letter table."""
    return (with_payload(msgs).filter(~F.col("decodable"))
            .select("topic", "partition_id", "msg_offset", "broker_ts", "msg_value"))


def distinct_events(msgs: DataFrame) -> DataFrame:
    """One row per decodable ``event_id``: the payload, topic and earliest arrival.

    Copies carry identical payloads, so the first delivery (by broker time,
    partition, offset) supplies every column; ``min(struct)`` keeps this a
    partial/final hash aggregate.
    """
    d = decoded_messages(msgs)
    first = F.min(F.struct("broker_ts", "partition_id", "msg_offset", "topic",
                           *[c for c in EVENT_COLS if c != "event_id"])).alias("f")
    g = d.groupBy("event_id").agg(first)
    return g.select("event_id", *[F.col(f"f.{c}").alias(c) for c in EVENT_COLS if c != "event_id"],
                    F.col("f.topic").alias("topic"), F.col("f.broker_ts").alias("received_ts"),
                    F.to_date(F.col("f.event_ts")).alias("event_day"))


def user_key(df: DataFrame) -> Column:
    """Member id in decimal when known, else the device id."""
    return F.coalesce(F.col("member_id").cast("string"), F.col("device_id"))
