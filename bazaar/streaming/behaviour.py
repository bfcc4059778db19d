"""Live queries over the behaviour stream whose state expires.

Carts and view-to-buy pairs read landed events (`bazaar.streaming.jobs.land_behaviour`), which are typed and
free of copies. `lateness` says how much later than newer events one may arrive and still count; the state
is kept that much longer. Deduplication and hourly counts read the broker's messages themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bazaar.session import ship_by_value
from bazaar.sources.broker import decoded_messages, user_key
from bazaar.streaming.jobs import LANDED_SCHEMA, arriving, file_stream, run_available
from bazaar.streaming.state import apply_once, committed

ship_by_value(__name__)

CART_WINDOW_US = 2 * 3600 * 1_000_000


def landed_stream(spark: SparkSession, folder: str, lateness: str, max_files: int | None = None) -> DataFrame:
    """Landed events about goods as they arrive, with their user key and a watermark on event time."""
    events = arriving(spark, folder, LANDED_SCHEMA, max_files)
    return events.withWatermark("event_ts", lateness).withColumn("user_key", user_key(events))


def of_type(*types: str) -> Column:
    """Events of these types about goods. Naming event_ts keeps the filter above the watermark, which all events advance."""
    return F.col("event_ts").isNotNull() & F.when(F.col("event_ts").isNotNull(), F.col("event_type").isin(*types) & F.col("goods_id").isNotNull())


def append_available(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append what is available now to a table of files, each row once whatever restarts; returns the table."""
    query = (stream.writeStream.format("parquet").outputMode("append").option("path", target)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(target)


def follow_cart(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Carry one user's cart of one goods forward to the watermark; emits the episodes that end without a purchase.

    State: first and last cart event and their number in the open episode, and events still ahead of the watermark.
    """
    first, last, carts, *ahead = state.get if state.exists else (0, 0, 0, [], [], [])
    ahead = list(zip(*ahead))
    for frame in frames:
        ahead += zip(frame["at"].tolist(), frame["event_id"].tolist(), frame["cart"].tolist())
    now, abandoned = state.getCurrentWatermarkMs() * 1000, []
    ahead.sort()
    while ahead and ahead[0][0] <= now:
        at, _, cart = ahead.pop(0)
        if carts and at - last > CART_WINDOW_US:
            abandoned.append((*key, first, last, carts))
            carts = 0
        if cart:
            first, last, carts = first if carts else at, at, carts + 1
        else:
            carts = 0
    if carts and last + CART_WINDOW_US <= now:
        abandoned.append((*key, first, last, carts))
        carts = 0
    if carts or ahead:
        state.update((first, last, carts, *(map(list, zip(*ahead)) if ahead else ([], [], []))))
        wake = min([at for at, *_ in ahead[:1]] + [last + CART_WINDOW_US] * (carts > 0))
        state.setTimeoutTimestamp(max(-(-wake // 1000) - 1, now // 1000))
    elif state.exists:
        state.remove()
    yield pd.DataFrame(abandoned, columns=["user_key", "goods_id", "first", "last", "carts"])


def abandoned_carts(spark: SparkSession, source: str, target: str, checkpoint: str, lateness: str = "0 seconds") -> DataFrame:
    """Carts that went two hours without a purchase of the goods: (user_key, goods_id, first_cart_ts, last_cart_ts, carts).

    An episode is reported once, when the watermark is two hours past its last cart event; then its state is gone.
    """
    events = landed_stream(spark, source, lateness).where(of_type("cart", "buy"))
    found = (events.select("user_key", "goods_id", "event_ts", F.unix_micros("event_ts").alias("at"), "event_id", (F.col("event_type") == "cart").alias("cart"))
             .groupBy("user_key", "goods_id").applyInPandasWithState(
                 follow_cart, "user_key string, goods_id long, first long, last long, carts long",
                 "first long, last long, carts long, at array<long>, event_id array<long>, cart array<boolean>", "append", GroupStateTimeout.EventTimeTimeout))
    times = [F.timestamp_micros(c).alias(f"{c}_cart_ts") for c in ("first", "last")]
    return append_available(found.select("user_key", "goods_id", *times, "carts"), target, checkpoint)


def view_buy_pairs(spark: SparkSession, source: str, target: str, checkpoint: str, lateness: str = "0 seconds") -> DataFrame:
    """Each buy with the same user's views of the goods in the 30 minutes before it: (view_id, buy_id, user_key, goods_id, lag_seconds).

    Both sides carry a watermark, so a view is kept for half an hour past it and a buy until the views before it are in.
    """
    views = landed_stream(spark, source, lateness).where(of_type("view")).select(
        "user_key", "goods_id", F.col("event_id").alias("view_id"), F.col("event_ts").alias("view_ts"))
    buys = landed_stream(spark, source, lateness).where(of_type("buy")).select(
        F.col("user_key").alias("buyer"), F.col("goods_id").alias("bought"), F.col("event_id").alias("buy_id"), F.col("event_ts").alias("buy_ts"))
    pairs = views.join(buys, F.expr("user_key = buyer AND goods_id = bought AND buy_ts >= view_ts AND buy_ts <= view_ts + INTERVAL 30 MINUTES"))
    lag = (F.unix_micros("buy_ts") - F.unix_micros("view_ts")) / 1e6
    return append_available(pairs.select("view_id", "buy_id", "user_key", "goods_id", lag.alias("lag_seconds")), target, checkpoint)


def first_deliveries(spark: SparkSession, source: str, target: str, checkpoint: str, within: str = "30 minutes") -> DataFrame:
    """The first delivery of each event: (event_id, topic, partition_id, msg_offset, broker_ts).

    A copy is dropped when it arrives within the given time after the first delivery; then the event is forgotten.
    Of copies in one micro-batch the earliest is kept (by broker time, partition and offset), in whatever order Spark reads them.
    """
    def batch(messages: DataFrame, batch_id: int) -> None:
        def write(before: str | None, folder: str) -> None:
            first = F.min(F.struct("broker_ts", "partition_id", "msg_offset", "topic")).alias("first")
            fresh = decoded_messages(messages).groupBy("event_id").agg(first).select("event_id", "first.*")
            if before:
                known = spark.read.parquet(before)
                again = (fresh["event_id"] == known["event_id"]) & (fresh["broker_ts"] <= known["broker_ts"] + F.expr(f"INTERVAL {within}"))
                fresh = fresh.join(known, again, "left_anti")
            fresh.write.mode("overwrite").parquet(f"{target}/first/batch={batch_id}")
            recent = spark.read.parquet(f"{target}/first/batch={batch_id}").select("event_id", "broker_ts")
            recent = recent.unionByName(known) if before else recent
            newest = recent.agg(F.max("broker_ts").alias("newest"))
            recent.crossJoin(F.broadcast(newest)).where(F.expr(f"broker_ts > newest - INTERVAL {within}")).drop("newest").write.mode("overwrite").parquet(folder)

        apply_once(spark, f"{target}/recent", batch_id, write)

    run_available(file_stream(spark, source, "behavior_msgs"), checkpoint, batch)
    schema = "event_id long, broker_ts timestamp, partition_id int, msg_offset long, topic string"
    return spark.read.schema(schema).parquet(f"{target}/first/batch=*").select("event_id", "topic", "partition_id", "msg_offset", "broker_ts")


def final_hour_counts(spark: SparkSession, source: str, target: str, checkpoint: str, delay: str = "2 hours") -> DataFrame:
    """Messages per hour of event time, each hour written once and never changed: (window_start, window_end, messages).

    The watermark moves with every hour of arrival: it is the greatest event time that arrived in earlier hours, less
    the delay. So it drops the same messages whether the job keeps up or works off a backlog of many hours in one
    trigger. Messages at or before the watermark are dropped; hours that it has passed are appended to the result and
    leave the state, which holds the open hours and the latest event time by hour of arrival. Files hold whole hours of arrivals.
    """
    less = F.expr(f"INTERVAL {delay}")

    def batch(messages: DataFrame, batch_id: int) -> None:
        def write(before: str | None, folder: str) -> None:
            arrived = decoded_messages(messages).select("event_ts", F.date_trunc("hour", "broker_ts").alias("arrival"))
            latest = arrived.groupBy("arrival").agg(F.max("event_ts").alias("latest"))
            if before:
                latest = latest.unionByName(spark.read.parquet(f"{before}/latest"))
            latest.groupBy("arrival").agg(F.max("latest").alias("latest")).write.mode("overwrite").parquet(f"{folder}/latest")
            latest = spark.read.parquet(f"{folder}/latest")
            earlier = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
            marks = latest.select("arrival", (F.max("latest").over(earlier) - less).alias("mark"))
            kept = arrived.join(F.broadcast(marks), "arrival").where("mark IS NULL OR event_ts > mark")
            counts = kept.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(F.count("*").alias("messages")).select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages")
            if before:
                counts = (counts.unionByName(spark.read.parquet(f"{before}/open")).groupBy("window_start", "window_end")
                          .agg(F.sum("messages").alias("messages")))
            counts = counts.crossJoin(F.broadcast(latest.agg((F.max("latest") - less).alias("mark"))))
            columns = ["window_start", "window_end", "messages"]
            counts.where("window_end > mark").select(*columns).write.mode("overwrite").parquet(f"{folder}/open")
            counts.where("window_end <= mark").select(*columns).write.mode("overwrite").parquet(f"{target}/hours/batch={batch_id}")

        apply_once(spark, f"{target}/state", batch_id, write)

    run_available(file_stream(spark, source, "behavior_msgs"), checkpoint, batch)
    return spark.read.schema("window_start timestamp, window_end timestamp, messages long").parquet(f"{target}/hours/batch=*")


def merged_sessions(parts: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Join parts of sessions (user_key, session_start, session_end, events, views, bought) that lie no more than `gap` apart."""
    order = Window.partitionBy("user_key").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > reached + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_key", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("views").alias("views"), F.max("bought").alias("bought")).drop("number")


def live_sessions(spark: SparkSession, source: str, target: str, checkpoint: str, lateness: str = "12 days") -> DataFrame:
    """Each user's sessions so far: (user_key, session_start, session_end, events, views, bought).

    An event that arrives late extends the session that it falls into and may join two. Sessions stay in the state
    until the newest event is `lateness` past them; then they are appended to the closed ones and not read again.
    """
    schema = "user_key string, session_start timestamp, session_end timestamp, events long, views long, bought boolean"

    def batch(events: DataFrame, batch_id: int) -> None:
        def write(before: str | None, folder: str) -> None:
            parts = events.select(user_key(events).alias("user_key"), F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"),
                                  F.lit(1).cast("long").alias("events"), (F.col("event_type") == "view").cast("long").alias("views"),
                                  (F.col("event_type") == "buy").alias("bought"))
            if before:
                parts = parts.unionByName(spark.read.schema(schema).parquet(f"{before}/open"))
            merged_sessions(parts).write.mode("overwrite").parquet(f"{folder}/all")
            sessions = spark.read.schema(schema).parquet(f"{folder}/all")
            ended = sessions.crossJoin(F.broadcast(sessions.agg(F.max("session_end").alias("newest")))).withColumn(
                "ended", F.expr(f"session_end < newest - INTERVAL {lateness}"))
            ended.where("NOT ended").drop("newest", "ended").write.mode("overwrite").parquet(f"{folder}/open")
            ended.where("ended").drop("newest", "ended").write.mode("overwrite").parquet(f"{target}/closed/batch={batch_id}")

        apply_once(spark, f"{target}/state", batch_id, write)

    run_available(arriving(spark, source, LANDED_SCHEMA), checkpoint, batch)
    now = committed(spark, f"{target}/state")["path"]
    closed = spark.read.schema(schema).parquet(f"{target}/closed/batch=*")
    return closed.unionByName(spark.read.schema(schema).parquet(f"{now}/open"))
