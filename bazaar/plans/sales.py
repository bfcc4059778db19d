"""Sales reporting jobs: the sales mart and the reports and chart data built on it.

Each job is a function ``(spark, root, ...) -> DataFrame`` that reads the raw
tables under ``root``. Reports that a chart needs reduce a large table to a
small one inside Spark; only one-row scalars (totals, means) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators.relational import (clean_lower, md5_bucket, scalar_row,
                                         top_k_per_group, trim_ws)
from bazaar.plans.shop import (SALES_LINES_SQL, VALID_ORDERS_SQL, current_orders,
                               sales_enriched, sales_lines, valid_orders)
from bazaar.session import work_dir
from bazaar.sources.sinks import read_partitioned, write_partitioned
from bazaar.sources.tables import Tables

DEC = "decimal(38,2)"
RANGE_START = dt.date(2025, 9, 1)
RANGE_END = dt.date(2025, 11, 30)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_enriched(t.trade_orders, t.trade_lines, t.goods, t.categories)


def build_retail_mart(enriched: DataFrame) -> DataFrame:
    """Monthly sales by province, root category and brand.

    Lines are first reduced per order inside each group (one member per
    order), so the buyer count is the only distinct aggregate.
    """
    keys = ["month", "province", F.col("root_cat_name").alias("root_cat"),
            F.col("brand_name").alias("brand")]
    per_order = (enriched.groupBy(*keys, "order_id", "member_id")
                 .agg(F.sum("qty").alias("units"), F.sum("gross").alias("gross")))
    return (per_order.groupBy("month", "province", "root_cat", "brand")
            .agg(F.count("*").alias("orders"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("gross").cast(DEC).alias("gross"),
                 F.countDistinct("member_id").alias("buyers")))


def retail_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the sales mart and publish it partitioned by month.

    A rerun overwrites only the months present in its input (dynamic partition
    overwrite); the published table is returned as read back from storage.
    """
    mart = build_retail_mart(_enriched(spark, root))
    target = target or work_dir(spark, "retail_mart")
    write_partitioned(mart, target, ["month"])
    return read_partitioned(spark, target, mart)


RETAIL_MART_SQL = "WITH " + SALES_LINES_SQL + """
SELECT month, province, root_cat_name AS root_cat, brand_name AS brand,
       count(DISTINCT order_id) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross, count(DISTINCT member_id) AS buyers
FROM enriched GROUP BY 1, 2, 3, 4
"""


def brand_bar_data(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Top ``n`` brands by gross, with each brand's gross split by channel."""
    e = _enriched(spark, root).withColumn("channel", F.lower("channel"))
    by_channel = (e.groupBy("brand_name", "channel").agg(F.sum("gross").alias("gross")))
    totals = by_channel.groupBy("brand_name").agg(F.sum("gross").alias("total"))
    # Global top-n: a distributed take-ordered, then numbering of n rows only.
    top = totals.orderBy(F.desc("total"), F.asc("brand_name")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total"), F.asc("brand_name"))))
    return (by_channel.join(F.broadcast(ranked), "brand_name")
            .select(F.col("rank").cast("int"), F.col("brand_name").alias("brand"), "channel",
                    F.col("gross").cast(DEC).alias("gross"), F.col("total").cast(DEC).alias("total")))


BRAND_BAR_DATA_SQL = "WITH " + SALES_LINES_SQL + """,
bc AS (SELECT brand_name, lower(channel) AS channel, sum(gross) AS gross FROM enriched GROUP BY 1, 2),
tot AS (SELECT brand_name, sum(gross) AS total FROM bc GROUP BY 1),
rk AS (SELECT brand_name, total, row_number() OVER (ORDER BY total DESC, brand_name) AS rank FROM tot)
SELECT CAST(rank AS INTEGER) AS rank, bc.brand_name AS brand, channel,
       CAST(gross AS DECIMAL(38,2)) AS gross, CAST(total AS DECIMAL(38,2)) AS total
FROM bc JOIN rk USING (brand_name) WHERE rank <= 15
"""


def category_composition(spark: SparkSession, root: str) -> DataFrame:
    """Each level-2 category's share of its root, cumulative share and root share."""
    e = _enriched(spark, root).filter(F.col("cat_id").isNotNull() & F.col("l2_id").isNotNull())
    l2 = (e.groupBy("root_id", "root_cat", "l2_id", "l2_name")
          .agg(F.sum("gross").alias("gross")))
    total = scalar_row(l2.agg(F.sum("gross").alias("t")))["t"]
    w_root = Window.partitionBy("root_id")
    w_cum = (Window.partitionBy("root_id").orderBy(F.desc("gross"), F.asc("l2_id"))
             .rowsBetween(Window.unboundedPreceding, 0))
    root_gross = F.sum("gross").over(w_root)
    out = (l2.withColumn("root_gross", root_gross)
           .withColumn("share", F.col("gross").cast("double") / F.col("root_gross").cast("double"))
           .withColumn("cum_share", F.sum("share").over(w_cum))
           .withColumn("root_share", F.col("root_gross").cast("double") / F.lit(float(total))))
    return out.select(F.col("root_cat"), F.col("l2_id").alias("cat_id"),
                      F.col("l2_name").alias("cat_name"), F.col("gross").cast(DEC).alias("gross"),
                      "share", "cum_share", "root_share")


def _months(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def category_period_compare(spark: SparkSession, root: str,
                            first_month: dt.date = RANGE_START, months: int = 3) -> DataFrame:
    """Month-over-month gross per root category over a fixed run of months."""
    e = _enriched(spark, root)
    gross = (e.groupBy(F.col("root_cat_name").alias("root_cat"), "month")
             .agg(F.sum("gross").alias("gross")))
    month_list = _months(first_month, months)
    grid = (gross.select("root_cat").distinct()
            .select("root_cat", F.explode(F.array(*[F.lit(m) for m in month_list])).alias("month")))
    w = Window.partitionBy("root_cat").orderBy("month")
    filled = (grid.join(gross, ["root_cat", "month"], "left")
              .withColumn("gross", F.coalesce(F.col("gross"), F.lit(0)).cast(DEC))
              .withColumn("prev_gross", F.lag("gross").over(w)))
    return filled.select(
        "root_cat", "month", "gross", "prev_gross",
        (F.col("gross") - F.col("prev_gross")).cast(DEC).alias("diff"),
        F.when(F.col("prev_gross").isNull() | (F.col("prev_gross") == 0), F.lit(None))
        .otherwise(F.col("gross").cast("double") / F.col("prev_gross").cast("double"))
        .alias("ratio"))


def category_pie_data(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top ``n`` root categories by gross and one 'other' slice, with shares of the total."""
    e = _enriched(spark, root)
    by_root = e.groupBy(F.col("root_cat_name").alias("root_cat")).agg(F.sum("gross").alias("gross"))
    top = [r["root_cat"] for r in
           by_root.orderBy(F.desc("gross"), F.asc("root_cat")).limit(n).collect()]
    sliced = by_root.withColumn(
        "slice", F.when(F.col("root_cat").isin(top), F.col("root_cat")).otherwise(F.lit("other")))
    pie = sliced.groupBy("slice").agg(F.sum("gross").alias("gross"))
    total = scalar_row(by_root.agg(F.sum("gross").alias("t")))["t"]
    return pie.select("slice", F.col("gross").cast(DEC).alias("gross"),
                      (F.col("gross").cast("double") / F.lit(float(total))).alias("share"))


CATEGORY_PIE_DATA_SQL = "WITH " + SALES_LINES_SQL + """,
r AS (SELECT root_cat_name AS root_cat, sum(gross) AS gross FROM enriched GROUP BY 1),
k AS (SELECT root_cat, gross, row_number() OVER (ORDER BY gross DESC, root_cat) AS rn FROM r),
s AS (SELECT CASE WHEN rn <= 5 THEN root_cat ELSE 'other' END AS slice, sum(gross) AS gross FROM k GROUP BY 1)
SELECT slice, CAST(gross AS DECIMAL(38,2)) AS gross,
       CAST(gross AS DOUBLE) / (SELECT CAST(sum(gross) AS DOUBLE) FROM r) AS share FROM s
"""

CHANNELS = ["app", "web", "mini", "store"]


def channel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Valid order counts, provinces by channels, with row and column totals."""
    vo = valid_orders(Tables(spark, root).trade_orders).select(
        trim_ws("province").alias("province"), F.lower("channel").alias("channel"))
    pivot = (vo.groupBy("province").pivot("channel", CHANNELS).count().na.fill(0, CHANNELS))
    pivot = pivot.select("province", *[F.col(c).cast("bigint").alias(c) for c in CHANNELS])
    pivot = pivot.withColumn("total", sum((F.col(c) for c in CHANNELS), F.lit(0)).cast("bigint"))
    totals = pivot.agg(*[F.sum(c).cast("bigint").alias(c) for c in CHANNELS + ["total"]])
    return pivot.unionByName(totals.withColumn("province", F.lit("total")))


CHANNEL_PIVOT_SQL = "WITH " + VALID_ORDERS_SQL + """,
p AS (SELECT trim(province) AS province,
        count(*) FILTER (WHERE lower(channel) = 'app') AS app,
        count(*) FILTER (WHERE lower(channel) = 'web') AS web,
        count(*) FILTER (WHERE lower(channel) = 'mini') AS mini,
        count(*) FILTER (WHERE lower(channel) = 'store') AS store
      FROM valid_orders GROUP BY 1),
q AS (SELECT province, app, web, mini, store, app + web + mini + store AS total FROM p)
SELECT * FROM q
UNION ALL
SELECT 'total', sum(app)::BIGINT, sum(web)::BIGINT, sum(mini)::BIGINT, sum(store)::BIGINT, sum(total)::BIGINT FROM q
"""


def _day_grid(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day"))


def daily_gross(spark: SparkSession, root: str, by: list[str] | None = None) -> DataFrame:
    e = _enriched(spark, root).withColumn("day", F.to_date("order_ts"))
    cols = [*(by or []), "day"]
    return e.groupBy(*cols).agg(F.sum("gross").alias("gross"))


def daily_gmv_trend(spark: SparkSession, root: str, start: dt.date = RANGE_START,
                    end: dt.date = RANGE_END) -> DataFrame:
    """Gap-filled daily gross with a 7-day moving average and the least-squares slope."""
    gross = daily_gross(spark, root)
    series = (_day_grid(spark, start, end).join(gross, "day", "left")
              .select("day", F.coalesce(F.col("gross").cast("double"), F.lit(0.0)).alias("gross"),
                      F.datediff("day", F.lit(start)).cast("double").alias("t")))
    slope = scalar_row(series.agg(F.regr_slope("gross", "t").alias("s")))["s"]
    # The series has one row per day of a fixed range, so one window partition is bounded.
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return series.select("day", "gross", F.avg("gross").over(w).alias("ma7"),
                         F.lit(slope).cast("double").alias("slope"))


DAILY_GMV_TREND_SQL = "WITH " + SALES_LINES_SQL + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-09-01', DATE '2025-12-01', INTERVAL 1 DAY) t(d)),
g AS (SELECT CAST(order_ts AS DATE) AS day, sum(gross) AS gross FROM enriched GROUP BY 1),
s AS (SELECT days.day, coalesce(CAST(g.gross AS DOUBLE), 0.0) AS gross,
             CAST(days.day - DATE '2025-09-01' AS DOUBLE) AS t FROM days LEFT JOIN g USING (day))
SELECT day, gross, avg(gross) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
       (SELECT regr_slope(gross, t) FROM s) AS slope FROM s
"""


def top_goods_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Best-selling ``k`` goods per leaf category by units, ties by goods id."""
    e = _enriched(spark, root).filter(F.col("cat_id").isNotNull())
    per_goods = (e.groupBy("cat_id", "goods_id")
                 .agg(F.sum("qty").cast("bigint").alias("units"), F.sum("gross").cast(DEC).alias("gross")))
    ranked = top_k_per_group(per_goods, ["cat_id"], [F.desc("units"), F.asc("goods_id")], k)
    return ranked.select("cat_id", F.col("rank").cast("int"), "goods_id", "units", "gross")


TOP_GOODS_PER_CATEGORY_SQL = "WITH " + SALES_LINES_SQL + """,
pg AS (SELECT cat_id, goods_id, CAST(sum(qty) AS BIGINT) AS units, CAST(sum(gross) AS DECIMAL(38,2)) AS gross
       FROM enriched WHERE cat_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY cat_id ORDER BY units DESC, goods_id) AS rank FROM pg)
SELECT cat_id, CAST(rank AS INTEGER) AS rank, goods_id, units, gross FROM r WHERE rank <= 5
"""


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and amounts for all eight grouping sets of month, channel, province."""
    vo = valid_orders(Tables(spark, root).trade_orders).select(
        F.trunc(F.to_date("order_ts"), "month").alias("month"),
        F.lower("channel").alias("channel"), trim_ws("province").alias("province"), "pay_amount")
    return (vo.cube("month", "channel", "province")
            .agg(F.grouping_id().cast("int").alias("gid"), F.count("*").alias("orders"),
                 F.sum("pay_amount").cast(DEC).alias("amount"))
            .select("month", "channel", "province", "gid", "orders", "amount"))


SALES_CUBE_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, lower(channel) AS channel,
       trim(province) AS province,
       CAST(grouping(CAST(date_trunc('month', order_ts) AS DATE), lower(channel), trim(province)) AS INTEGER) AS gid,
       count(*) AS orders, CAST(sum(pay_amount) AS DECIMAL(38,2)) AS amount
FROM valid_orders
GROUP BY CUBE (CAST(date_trunc('month', order_ts) AS DATE), lower(channel), trim(province))
"""


def repeat_buyers_months(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of October and November 2025: both months, October only or November only."""
    vo = valid_orders(Tables(spark, root).trade_orders).filter(F.col("member_id").isNotNull())
    m = vo.select("member_id", F.trunc(F.to_date("order_ts"), "month").alias("month"))
    m = m.filter(F.col("month").isin(dt.date(2025, 10, 1), dt.date(2025, 11, 1)))
    flags = m.groupBy("member_id").agg(
        F.max((F.col("month") == F.lit(dt.date(2025, 10, 1))).cast("int")).alias("o"),
        F.max((F.col("month") == F.lit(dt.date(2025, 11, 1))).cast("int")).alias("n"))
    seg = (F.when((F.col("o") == 1) & (F.col("n") == 1), "both")
           .when(F.col("o") == 1, "oct_only").otherwise("nov_only"))
    return flags.select("member_id", seg.alias("segment"))


REPEAT_BUYERS_MONTHS_SQL = "WITH " + VALID_ORDERS_SQL + """,
m AS (SELECT member_id, max(CASE WHEN order_ts >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND order_ts < TIMESTAMPTZ '2025-11-01 00:00:00+00' THEN 1 ELSE 0 END) AS o,
             max(CASE WHEN order_ts >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND order_ts < TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN 1 ELSE 0 END) AS n
      FROM valid_orders WHERE member_id IS NOT NULL GROUP BY 1)
SELECT member_id, CASE WHEN o = 1 AND n = 1 THEN 'both' WHEN o = 1 THEN 'oct_only' ELSE 'nov_only' END AS segment
FROM m WHERE o = 1 OR n = 1
"""

# Spending bands of the order report: name, lower bound (inclusive), upper bound (exclusive).
PRICE_BANDS = [("low", 0, 100), ("mid", 100, 500), ("high", 500, 2000), ("top", 2000, None)]


def order_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amounts per spending band and channel, bands assigned by a range join.

    The band table has a fixed handful of rows, so it is broadcast and the join
    runs as a broadcast nested-loop join with no shuffle of the orders.
    """
    bands = spark.createDataFrame(PRICE_BANDS, "band string, lo int, hi int")
    vo = (valid_orders(Tables(spark, root).trade_orders)
          .filter(F.col("pay_amount").isNotNull() & (F.col("pay_amount") >= 0))
          .select(F.lower("channel").alias("channel"), "pay_amount"))
    cond = (vo.pay_amount >= bands.lo) & (bands.hi.isNull() | (vo.pay_amount < bands.hi))
    j = vo.join(F.broadcast(bands), cond, "inner")
    return (j.groupBy("band", "channel")
            .agg(F.count("*").alias("orders"), F.sum("pay_amount").cast(DEC).alias("amount")))


ORDER_PRICE_BANDS_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT CASE WHEN pay_amount < 100 THEN 'low' WHEN pay_amount < 500 THEN 'mid'
            WHEN pay_amount < 2000 THEN 'high' ELSE 'top' END AS band,
       lower(channel) AS channel, count(*) AS orders, CAST(sum(pay_amount) AS DECIMAL(38,2)) AS amount
FROM valid_orders WHERE pay_amount IS NOT NULL AND pay_amount >= 0 GROUP BY 1, 2
"""


def order_listing_page(spark: SparkSession, root: str, page: int = 3, size: int = 50) -> DataFrame:
    """One page of current orders by amount (nulls last), newest first, then id.

    A distributed take-ordered keeps only the first ``page * size`` rows; only
    those are numbered.
    """
    co = current_orders(Tables(spark, root).trade_orders)
    order = [F.desc_nulls_last("pay_amount"), F.desc("order_ts"), F.asc("order_id")]
    head = co.orderBy(*order).limit(page * size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (numbered.filter(F.col("position") > (page - 1) * size)
            .select("position", "order_id", "member_id", clean_lower("status").alias("status"),
                    "pay_amount", "order_ts"))


ORDER_LISTING_PAGE_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) AS rn_
                          FROM trade_orders) WHERE rn_ = 1),
n AS (SELECT *, row_number() OVER (ORDER BY pay_amount DESC NULLS LAST, order_ts DESC, order_id) AS position FROM c)
SELECT CAST(position AS INTEGER) AS position, order_id, member_id, lower(trim(status)) AS status, pay_amount, order_ts
FROM n WHERE position BETWEEN 101 AND 150
"""


def order_sample(spark: SparkSession, root: str, per_mille_x10: int = 100) -> DataFrame:
    """Repeatable 1% sample of current orders per channel by an md5 bucket of the id."""
    co = current_orders(Tables(spark, root).trade_orders)
    return (co.filter(md5_bucket("order_id", 10000) < per_mille_x10)
            .select("order_id", F.lower("channel").alias("channel"), "pay_amount"))


ORDER_SAMPLE_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) AS rn_
                          FROM trade_orders) WHERE rn_ = 1)
SELECT order_id, lower(channel) AS channel, pay_amount FROM c
WHERE CAST(('0x' || substr(md5(CAST(order_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10000 < 100
"""


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with no line, and line order ids with no order row."""
    t = Tables(spark, root)
    co = current_orders(t.trade_orders).select("order_id")
    line_ids = t.trade_lines.select("order_id")
    no_lines = (co.join(line_ids, "order_id", "left_anti")
                .select(F.lit("order_without_lines").alias("kind"), "order_id",
                        F.lit(0).cast("bigint").alias("line_count")))
    orphans = (t.trade_lines.groupBy("order_id").agg(F.count("*").alias("line_count"))
               .join(t.trade_orders.select("order_id"), "order_id", "left_anti")
               .select(F.lit("lines_without_order").alias("kind"), "order_id", "line_count"))
    return no_lines.unionByName(orphans)


ORDERS_WITHOUT_LINES_SQL = """
SELECT 'order_without_lines' AS kind, order_id, CAST(0 AS BIGINT) AS line_count
FROM (SELECT DISTINCT order_id FROM trade_orders) o
WHERE order_id NOT IN (SELECT order_id FROM trade_lines WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'lines_without_order', order_id, count(*) FROM trade_lines
WHERE order_id NOT IN (SELECT order_id FROM trade_orders) GROUP BY order_id
"""


def member_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-member order sequence, gaps, running and 7-day spend, and amount ranks."""
    vo = valid_orders(Tables(spark, root).trade_orders).filter(F.col("member_id").isNotNull())
    w = Window.partitionBy("member_id").orderBy("order_ts", "order_id")
    us = F.unix_micros("order_ts")
    w7 = (Window.partitionBy("member_id").orderBy(us)
          .rangeBetween(-(7 * 86400 * 1_000_000 - 1), 0))
    wr = Window.partitionBy("member_id").orderBy(F.desc_nulls_last("pay_amount"))
    return vo.select(
        "member_id", "order_id", "order_ts",
        F.row_number().over(w).cast("int").alias("seq"),
        ((us - F.lag(us).over(w)) / F.lit(86400.0 * 1e6)).alias("prev_gap_days"),
        F.sum(F.coalesce(F.col("pay_amount"), F.lit(0))).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).cast(DEC).alias("running_spend"),
        F.sum("pay_amount").over(w7).cast(DEC).alias("spend_7d"),
        F.dense_rank().over(wr).cast("int").alias("amount_rank"))


FUNNEL_STEPS = {"paid": 1, "shipped": 2, "completed": 3, "refunded": 1}
"""How far each status takes an order; a refund only proves that it was paid."""


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day that were paid, shipped and completed, with step rates and refund lag."""
    status = clean_lower("status")
    step = F.coalesce(*(F.when(status == s, n) for s, n in FUNNEL_STEPS.items()), F.lit(0))
    per_order = Tables(spark, root).trade_orders.groupBy("order_id").agg(
        F.max(F.struct("updated_ts", "order_ts"))["order_ts"].alias("order_ts"), F.max(step).alias("step"),
        F.min(F.when(status == "refunded", F.col("updated_ts"))).alias("refund_ts"))
    lag = (F.unix_micros("refund_ts") - F.unix_micros("order_ts")) / 86_400_000_000
    reached = [F.count_if(F.col("step") >= FUNNEL_STEPS[s]).alias(s) for s in ("paid", "shipped", "completed")]
    daily = (per_order.where("order_ts IS NOT NULL").groupBy(F.to_date("order_ts").alias("day"))
             .agg(F.count("*").alias("orders"), *reached, F.count("refund_ts").alias("refunds"), F.avg(lag).alias("refund_lag_days")))

    def rate(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole)).alias(f"{part}_rate")

    return daily.select("day", "orders", "paid", "shipped", "completed", rate("paid", "orders"), rate("shipped", "paid"),
                        rate("completed", "shipped"), "refunds", "refund_lag_days")


ORDER_STATUS_FUNNEL_SQL = """
WITH o AS (
    SELECT order_id, arg_max(order_ts, updated_ts) AS order_ts,
           bool_or(s IN ('paid', 'shipped', 'completed', 'refunded')) AS p, bool_or(s IN ('shipped', 'completed')) AS h,
           bool_or(s = 'completed') AS c, min(updated_ts) FILTER (s = 'refunded') AS refund_ts
    FROM (SELECT *, lower(trim(status)) AS s FROM trade_orders) GROUP BY order_id),
d AS (
    SELECT CAST(order_ts AS DATE) AS day, count(*) AS orders, count(*) FILTER (p) AS paid, count(*) FILTER (h) AS shipped,
           count(*) FILTER (c) AS completed, count(refund_ts) AS refunds,
           avg((epoch_us(refund_ts) - epoch_us(order_ts)) / 86400e6) AS refund_lag_days
    FROM o GROUP BY 1)
SELECT day, orders, paid, shipped, completed, paid / orders AS paid_rate, shipped / nullif(paid, 0) AS shipped_rate,
       completed / nullif(shipped, 0) AS completed_rate, refunds, refund_lag_days
FROM d
"""
