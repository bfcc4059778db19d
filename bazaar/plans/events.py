"""Behaviour-event jobs over decoded broker messages.

All of them start from ``distinct_events`` (one row per decodable event id).
The batch forms here are also the definitions the streaming jobs are checked
against: the same transforms applied to the whole stream give the final
result of the live query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.text import normalize_query
from bazaar.operators.relational import blank_to_null, clean_lower, scalar_row, top_k_per_group
from bazaar.session import cut_lineage, work_dir
from bazaar.sources.broker import decoded_messages, distinct_events, user_key
from bazaar.sources.tables import Tables

HOUR = 3600


def events(spark: SparkSession, root: str) -> DataFrame:
    return distinct_events(Tables(spark, root).behavior_msgs)


def in_sessions(ev: DataFrame, *columns: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Events with their user key and session number: a session starts after more than ``gap_seconds`` idle."""
    e = ev.select(user_key(ev).alias("user_key"), "event_id", "event_ts", "event_type", *columns)
    w = Window.partitionBy("user_key").orderBy("event_ts", "event_id")
    prev = F.lag("event_ts").over(w)
    gap = F.unix_micros("event_ts") - F.unix_micros(prev)
    starts = F.when(prev.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    return (e.withColumn("_new", starts)
            .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def user_sessions_of(ev: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Start, end and activity of each user's sessions."""
    return (in_sessions(ev, gap_seconds=gap_seconds).groupBy("user_key", "_sid")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count("*").alias("events"),
                 F.sum((F.col("event_type") == "view").cast("long")).alias("views"),
                 F.max(F.col("event_type") == "buy").alias("bought"))
            .drop("_sid"))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user's behaviour events, split by more than 30 idle minutes."""
    return user_sessions_of(events(spark, root))


def goods_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily view, cart and buy user counts per goods, with step conversion rates.

    Distinct (goods, day, user, step) rows are formed first, so the heavy
    flash-sale goods is reduced by user before the per-goods aggregate.
    """
    ev = events(spark, root).filter(F.col("goods_id").isNotNull()
                                     & F.col("event_type").isin("view", "cart", "buy"))
    steps = ev.select("goods_id", F.to_date("event_ts").alias("day"),
                      user_key(ev).alias("user_key"), "event_type").distinct()
    f = (steps.groupBy("goods_id", "day")
         .agg(F.sum((F.col("event_type") == "view").cast("long")).alias("viewers"),
              F.sum((F.col("event_type") == "cart").cast("long")).alias("carters"),
              F.sum((F.col("event_type") == "buy").cast("long")).alias("buyers"))
         .filter(F.col("viewers") > 0))
    return f.select("goods_id", "day", "viewers", "carters", "buyers",
                    (F.col("carters") / F.col("viewers")).alias("view_to_cart"),
                    F.try_divide(F.col("buyers").cast("double"), F.col("carters")).alias("cart_to_buy"))


def hour_weekday_heatmap(spark: SparkSession, root: str, utc_offset_hours: int = 8) -> DataFrame:
    """Events and buys per local weekday (1 = Monday) and hour, all 168 cells present."""
    ev = events(spark, root)
    local = F.col("event_ts") + F.expr(f"INTERVAL {utc_offset_hours} HOURS")
    counts = (ev.select(((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"),
                        F.hour(local).alias("hour"), "event_type")
              .groupBy("weekday", "hour")
              .agg(F.count("*").alias("events"),
                   F.sum((F.col("event_type") == "buy").cast("long")).alias("buys")))
    grid = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(F.broadcast(counts), ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("buys", F.lit(0)).cast("bigint").alias("buys")))


def cache_snapshot(spark: SparkSession, root: str,
                   as_of: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc), ttl_days: int = 7) -> DataFrame:
    """Each member's last viewed goods with expiry, as cache key-value rows."""
    ev = events(spark, root).filter((F.col("event_type") == "view") & F.col("member_id").isNotNull()
                                     & F.col("goods_id").isNotNull())
    last = (ev.groupBy("member_id")
            .agg(F.max(F.struct("event_ts", "event_id", "goods_id")).alias("l")))
    exp = F.col("l.event_ts") + F.expr(f"INTERVAL {ttl_days} DAYS")
    return (last.filter(exp > F.lit(as_of).cast("timestamp"))
            .select(F.concat(F.lit("last_view:"), F.col("member_id").cast("string")).alias("cache_key"),
                    F.col("l.goods_id").alias("goods_id"), F.col("l.event_ts").alias("event_ts"),
                    exp.alias("expires_at")))


def hourly_counts(ev: DataFrame) -> DataFrame:
    """Events and distinct members per hour-aligned window and event type."""
    return (ev.groupBy(F.window("event_ts", "1 hour").alias("w"), "event_type")
            .agg(F.count("*").alias("events"), F.countDistinct("member_id").alias("member_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events", "member_count"))


def event_counts_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Final hourly event counts per type (batch form of the live query)."""
    return hourly_counts(events(spark, root))


def sliding_goods_counts(ev: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    e = ev.filter(F.col("goods_id").isNotNull())
    return (e.groupBy(F.window("event_ts", size, slide).alias("w"), "goods_id")
            .agg(F.sum((F.col("event_type") == "view").cast("long")).alias("views"),
                 F.sum((F.col("event_type") == "cart").cast("long")).alias("carts"),
                 F.sum((F.col("event_type") == "buy").cast("long")).alias("buys"),
                 F.count("*").alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "goods_id", "views", "carts", "buys", "events"))


def event_counts_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Final per-goods counts over 1-hour windows sliding by 15 minutes (batch form)."""
    return sliding_goods_counts(events(spark, root))


def event_line_data(spark: SparkSession, root: str) -> DataFrame:
    """Per event type and day: first, last, min and max hourly count, and hours with events."""
    h = hourly_counts(events(spark, root)).withColumn("day", F.to_date("window_start"))
    return (h.groupBy("event_type", "day")
            .agg(F.min_by("events", "window_start").alias("first_count"),
                 F.max_by("events", "window_start").alias("last_count"),
                 F.min("events").alias("min_count"), F.max("events").alias("max_count"),
                 F.count("*").cast("int").alias("hours")))


def late_event_windows(spark: SparkSession, root: str,
                       batch_origin: dt.datetime = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc),
                       delay_hours: int = 2) -> DataFrame:
    """Hourly message counts with watermark-based late dropping, replayed exactly.

    Messages are assigned to hourly micro-batches by broker time. A batch's
    watermark is the greatest event time of all earlier batches minus the
    delay; a message at or before it is dropped. Only windows closed by the
    final watermark are emitted. The per-batch maxima form a small table (one
    row per hour of the stream), so the running maximum over them is cheap.
    """
    d = decoded_messages(Tables(spark, root).behavior_msgs)
    origin = F.unix_micros(F.lit(batch_origin).cast("timestamp"))
    d = d.withColumn("batch", F.floor((F.unix_micros("broker_ts") - origin) / (HOUR * 1_000_000)))
    per_batch = d.groupBy("batch").agg(F.max("event_ts").alias("max_ts"))
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch", (F.max("max_ts").over(w) - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("wm"))
    kept = (d.join(F.broadcast(marks), "batch")
            .filter(F.col("wm").isNull() | (F.col("event_ts") > F.col("wm"))))
    final_wm = scalar_row(d.agg(F.max("event_ts").alias("m")))["m"] - dt.timedelta(hours=delay_hours)
    counts = (kept.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(F.count("*").alias("messages"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages"))
    return counts.filter(F.col("window_end") <= F.lit(final_wm))


def stream_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each event id (batch form of the bounded-state stream dedup)."""
    d = decoded_messages(Tables(spark, root).behavior_msgs)
    first = d.groupBy("event_id").agg(
        F.min(F.struct("broker_ts", "partition_id", "msg_offset", "topic")).alias("f"))
    return first.select("event_id", F.col("f.topic").alias("topic"),
                        F.col("f.partition_id").alias("partition_id"),
                        F.col("f.msg_offset").alias("msg_offset"),
                        F.col("f.broker_ts").alias("broker_ts"))


def enrich_with_goods(ev: DataFrame, goods: DataFrame) -> DataFrame:
    g = goods.select("goods_id", "title", clean_lower("brand").alias("brand"), "cat_id", "price")
    return (ev.filter(F.col("goods_id").isNotNull())
            .select("event_id", "event_type", "event_ts", "goods_id")
            .join(g, "goods_id", "left")
            .select("event_id", "event_type", "event_ts", "goods_id", "title", "brand", "cat_id", "price"))


def stream_goods_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events with goods attributes (batch form of the stream-table join)."""
    return enrich_with_goods(events(spark, root), Tables(spark, root).goods)


def view_buy_pairs(ev: DataFrame, within_seconds: int = 30 * 60) -> DataFrame:
    """Views followed by a buy of the same goods by the same user within the bound."""
    base = ev.filter(F.col("goods_id").isNotNull()).select(
        user_key(ev).alias("user_key"), "goods_id", "event_id", "event_ts", "event_type")
    v = base.filter(F.col("event_type") == "view").select(
        "user_key", "goods_id", F.col("event_id").alias("view_id"), F.col("event_ts").alias("v_ts"))
    b = base.filter(F.col("event_type") == "buy").select(
        "user_key", "goods_id", F.col("event_id").alias("buy_id"), F.col("event_ts").alias("b_ts"))
    lag_us = F.unix_micros("b_ts") - F.unix_micros("v_ts")
    j = b.join(v, ["user_key", "goods_id"]).filter((lag_us >= 0) & (lag_us <= within_seconds * 1_000_000))
    return j.select("view_id", "buy_id", "user_key", "goods_id", (lag_us / 1e6).alias("lag_seconds"))


def view_to_buy_join(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a buy and the same user's views of that goods in the 30 minutes before."""
    return view_buy_pairs(events(spark, root))


def abandoned_carts(ev: DataFrame, window_seconds: int = 2 * HOUR) -> DataFrame:
    """Cart episodes per (user, goods) that end without a purchase within the window.

    Over the pair's cart and buy events in time order, a cart opens a new
    episode unless the event just before it is a cart within the window; an
    episode converts when the event after its last cart is a buy within the
    window. Both tests look one event back or ahead, so plain windows express
    the whole state machine.
    """
    base = ev.filter(F.col("goods_id").isNotNull() & F.col("event_type").isin("cart", "buy")).select(
        user_key(ev).alias("user_key"), "goods_id", "event_id", "event_ts", "event_type")
    w = Window.partitionBy("user_key", "goods_id").orderBy("event_ts", "event_id")
    us = F.unix_micros("event_ts")
    limit = window_seconds * 1_000_000
    prev_type, prev_us = F.lag("event_type").over(w), F.lag(us).over(w)
    next_type, next_us = F.lead("event_type").over(w), F.lead(us).over(w)
    s = base.select(
        "*",
        ((F.col("event_type") == "cart")
         & ~F.coalesce((prev_type == "cart") & (us - prev_us <= limit), F.lit(False)))
        .cast("int").alias("_new"),
        F.coalesce((next_type == "buy") & (next_us - us <= limit), F.lit(False)).alias("_conv"))
    s = s.withColumn("_ep", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    carts = s.filter(F.col("event_type") == "cart")
    return (carts.groupBy("user_key", "goods_id", "_ep")
            .agg(F.min("event_ts").alias("first_cart_ts"), F.max("event_ts").alias("last_cart_ts"),
                 F.count("*").alias("carts"), F.max("_conv").alias("converted"))
            .filter(~F.col("converted")).drop("_ep", "converted"))


def cart_abandonment(spark: SparkSession, root: str, window_seconds: int = 2 * HOUR) -> DataFrame:
    """Abandoned cart episodes whose window has closed by the end of the stream."""
    ev = events(spark, root)
    end = scalar_row(ev.agg(F.max("event_ts").alias("m")))["m"]
    ab = abandoned_carts(ev, window_seconds)
    return ab.filter(F.col("last_cart_ts") <= F.lit(end - dt.timedelta(seconds=window_seconds)))


def daily_sequences(ev: DataFrame) -> DataFrame:
    """Event types per (user, UTC day) in time order, each as a one-item itemset."""
    e = ev.select(user_key(ev).alias("user_key"), F.to_date("event_ts").alias("day"),
                  F.struct("event_ts", "event_id", "event_type").alias("s"))
    g = e.groupBy("user_key", "day").agg(F.sort_array(F.collect_list("s")).alias("ss"))
    return g.select("user_key", "day",
                    F.transform("ss", lambda x: F.array(x["event_type"])).alias("sequence"))


def browse_sequences(spark: SparkSession, root: str, min_support: float = 0.05,
                     max_len: int = 4) -> DataFrame:
    """Frequent ordered patterns of event types within a user's day (PrefixSpan)."""
    seqs = daily_sequences(events(spark, root)).select("sequence")
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_len, sequenceCol="sequence")
    out = ps.findFrequentSequentialPatterns(seqs)
    return out.select(F.col("sequence").alias("pattern"), F.col("freq").cast("bigint"))


def query_suggest(spark: SparkSession, root: str, max_prefix: int = 4, k: int = 10,
                  target: str | None = None) -> DataFrame:
    """Top completions per query prefix of 1 to 4 characters, written keyed by prefix."""
    ev = events(spark, root).filter(F.col("event_type") == "search")
    q = ev.select(normalize_query(F.col("query")).alias("query")).filter(
        F.col("query").isNotNull() & (F.col("query") != ""))
    freq = q.groupBy("query").agg(F.count("*").alias("freq"))
    pre = freq.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.least(F.length("query"), F.lit(max_prefix))),
                              lambda n: F.substring("query", 1, n))).alias("prefix"),
        "query", "freq")
    top = top_k_per_group(pre, ["prefix"], [F.desc("freq"), F.asc("query")], k)
    out = top.select("prefix", F.col("rank").cast("int"), "query", "freq")
    target = target or work_dir(spark, "query_suggest")
    (out.groupBy("prefix").agg(F.sort_array(F.collect_list(F.struct("rank", "query", "freq")))
                               .alias("suggestions"))
     .write.mode("overwrite").parquet(target))
    return out


def distinct_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Some columns of the distinct events; copies carry equal payloads, so only these are read and shuffled."""
    return decoded_messages(Tables(spark, root).behavior_msgs).select("event_id", *columns).distinct()


def session_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and purchases by the source that the session started from."""
    ev = distinct_columns(spark, root, "event_ts", "event_type", "member_id", "device_id", "ref")
    known = in_sessions(ev.where("member_id IS NOT NULL OR device_id IS NOT NULL"), "ref")
    first = F.min(F.struct("event_ts", "event_id", "ref"))["ref"]
    sessions = known.groupBy("user_key", "_sid").agg(first.alias("ref"), F.count_if(F.col("event_type") == "buy").alias("buys"))
    source = F.coalesce(blank_to_null(clean_lower("ref")), F.lit("unknown"))
    by_source = cut_lineage(sessions.groupBy(source.alias("source")).agg(F.count("*").alias("sessions"), F.sum("buys").alias("buys")))
    total = scalar_row(by_source.agg(F.sum("buys").alias("buys")))["buys"]
    return by_source.withColumn("buy_share", F.try_divide(F.col("buys").cast("double"), F.lit(total).cast("double")))


def member_interests(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The goods categories that each member's behaviour centres on, with their share of it.

    Events are counted per member and goods before the catalogue is joined.
    """
    t = Tables(spark, root)
    touched = (distinct_columns(spark, root, "member_id", "goods_id").where("member_id IS NOT NULL AND goods_id IS NOT NULL")
               .groupBy("member_id", "goods_id").agg(F.count("*").alias("n")))
    named = (t.goods.groupBy("goods_id").agg(F.min("cat_id").alias("cat_id"))
             .join(t.categories.groupBy("cat_id").agg(F.min("cat_name").alias("cat_name")), "cat_id"))
    per_category = touched.join(named, "goods_id").groupBy("member_id", "cat_id", "cat_name").agg(F.sum("n").alias("events"))
    shared = per_category.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("member_id")))
    top = top_k_per_group(shared, ["member_id"], [F.desc("events"), F.asc("cat_id")], k)
    return top.select("member_id", F.col("rank").cast("int"), "cat_id", "cat_name", "events", "share")


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per query: its searches, and how many of them led to a view or a purchase before the user searched again."""
    ev = distinct_columns(spark, root, "event_ts", "event_type", "member_id", "device_id", "query")
    in_order = Window.partitionBy("user_key", "_sid").orderBy("event_ts", "event_id")
    known = in_sessions(ev.where("member_id IS NOT NULL OR device_id IS NOT NULL"), "query")
    followed = known.withColumn("search", F.count_if(F.col("event_type") == "search").over(in_order)).where("search > 0")
    searches = followed.groupBy("user_key", "_sid", "search").agg(
        F.max(F.when(F.col("event_type") == "search", F.col("query"))).alias("query"),
        F.max(F.col("event_type") == "view").alias("viewed"), F.max(F.col("event_type") == "buy").alias("bought"))
    query = normalize_query(F.col("query"))
    counts = searches.withColumn("query", query).where("query <> ''").groupBy("query").agg(
        F.count("*").alias("searches"), F.count_if("viewed").alias("viewed"), F.count_if("bought").alias("bought"))
    return counts.select("*", (F.col("viewed") / F.col("searches")).alias("view_rate"), (F.col("bought") / F.col("searches")).alias("buy_rate"))
