"""Order jobs for finance and operations: backlog by status, payment checks, sales by the level of the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.members import std_level
from bazaar.operators.relational import blank_to_null, clean_lower, latest_per_key, trim_ws
from bazaar.plans.sales import RANGE_END, RANGE_START
from bazaar.plans.shop import VALID_ORDERS_SQL, valid_orders
from bazaar.plans.sync import member_history
from bazaar.sources.tables import Tables

ORDER_BACKLOG_DAILY_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-09-01', DATE '2025-12-01', INTERVAL 1 DAY)),
standing AS (
  SELECT day, order_id, arg_max(struct_pack(s := status, a := pay_amount), updated_ts) AS v
  FROM days JOIN trade_orders ON updated_ts < day + INTERVAL 1 DAY GROUP BY ALL)
SELECT day, coalesce(nullif(lower(trim(v.s)), ''), 'unknown') AS status, count(*) AS orders, sum(coalesce(v.a, 0)) AS amount
FROM standing GROUP BY ALL"""


def order_backlog_daily(spark: SparkSession, root: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """Orders and amounts that stood in each status at the end of each day.

    An order enters a status on one day and leaves it on another. Only these two steps are added up, so the work
    follows the number of order versions, not orders times days.
    """
    versions = Tables(spark, root).trade_orders.select(
        "order_id", F.to_date("updated_ts").alias("day"), "updated_ts", F.coalesce(blank_to_null(clean_lower("status")), F.lit("unknown")).alias("status"),
        F.coalesce("pay_amount", F.lit(0)).alias("amount"))
    standing = latest_per_key(versions, ["order_id", "day"], ["updated_ts"])
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    step = lambda day, sign: F.struct(F.when(day.isNotNull(), F.greatest(day, F.lit(start))).alias("day"), F.lit(sign).alias("orders"),
                                      (sign * F.col("amount")).cast("decimal(38,2)").alias("amount"))
    steps = (standing.withColumn("until", until).select("status", F.inline(F.array(step(F.col("day"), 1), step(F.col("until"), -1))))
             .where("day IS NOT NULL"))
    changes = steps.where(F.col("day") <= F.lit(end)).groupBy("status", "day").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    so_far = Window.partitionBy("status").orderBy("day")
    return (changes.select("status").distinct().select("status", days).join(changes, ["status", "day"], "left")
            .select("day", "status", F.sum(F.coalesce("orders", F.lit(0))).over(so_far).alias("orders"),
                    F.sum(F.coalesce("amount", F.lit(0))).over(so_far).cast("decimal(38,2)").alias("amount")).where("orders > 0"))


PAYMENT_CHECK_SQL = "WITH" + VALID_ORDERS_SQL + """,
bought AS (SELECT order_id, sum(qty * unit_price - discount) AS amount FROM (SELECT DISTINCT * FROM trade_lines) GROUP BY 1),
checked AS (
  SELECT o.order_id, pay_amount, coalesce(amount, 0) AS lines_amount, freight, coalesce(amount, 0) + freight - pay_amount AS difference,
         coalesce(trim(coupon_code), '') <> '' AS coupon
  FROM valid_orders o LEFT JOIN bought USING (order_id))
SELECT order_id, pay_amount, lines_amount, freight, difference,
       CASE WHEN pay_amount IS NULL THEN 'missing' WHEN difference < 0 THEN 'overpaid' ELSE 'underpaid' END AS problem
FROM checked
WHERE pay_amount IS NULL OR NOT (difference = 0 OR coupon AND difference > 0 AND difference <= lines_amount)"""


def payment_check(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders whose payment differs from their lines plus freight by more than a coupon explains."""
    t = Tables(spark, root)
    lines = t.trade_lines.distinct().groupBy("order_id").agg(F.sum(F.col("qty") * F.col("unit_price") - F.col("discount")).cast("decimal(38,2)").alias("lines_amount"))
    checked = valid_orders(t.trade_orders).join(lines, "order_id", "left").select(
        "order_id", "pay_amount", F.coalesce("lines_amount", F.lit(0)).cast("decimal(38,2)").alias("lines_amount"), "freight",
        F.coalesce(trim_ws("coupon_code") != "", F.lit(False)).alias("coupon"))
    checked = checked.withColumn("difference", (F.col("lines_amount") + F.col("freight") - F.col("pay_amount")).cast("decimal(38,2)"))
    right = F.expr("difference = 0 OR (coupon AND difference > 0 AND difference <= lines_amount)")
    problem = F.when(F.col("pay_amount").isNull(), "missing").when(F.col("difference") < 0, "overpaid").otherwise("underpaid")
    return (checked.where(F.col("pay_amount").isNull() | ~right)
            .select("order_id", "pay_amount", "lines_amount", "freight", "difference", problem.alias("problem")))


def member_level_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, buyers and amounts by the level that the member had at the time of the order."""
    orders = valid_orders(Tables(spark, root).trade_orders).select("order_id", "member_id", "order_ts", "pay_amount")
    versions = member_history(spark, root).select("member_id", "version", "member_level", "valid_from", "valid_to")
    then = F.expr("(valid_from IS NULL OR valid_from <= order_ts) AND (valid_to IS NULL OR valid_to > order_ts)")
    levels = (orders.select("order_id", "member_id", "order_ts").join(versions, "member_id").where(then)
              .groupBy("order_id").agg(F.max_by("member_level", "version").alias("member_level")))
    level = F.when(F.col("member_id").isNull(), "guest").otherwise(F.coalesce(std_level(F.col("member_level")), F.lit("unknown")))
    return (orders.join(levels, "order_id", "left").groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month"), level.alias("member_level"))
            .agg(F.count("*").alias("orders"), F.count_distinct("member_id").alias("buyers"),
                 F.sum(F.coalesce("pay_amount", F.lit(0))).cast("decimal(38,2)").alias("amount")))
