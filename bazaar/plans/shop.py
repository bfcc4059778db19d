"""Shared business definitions of the shop data that every sales job builds on.

* current order: per ``order_id`` the extracted row with the greatest ``updated_ts``
* valid order: a current order whose status is paid, shipped or completed
* sales line: a distinct order line with ``qty > 0`` that belongs to a valid order
* category path: each category's level-1 root and level-2 ancestor

These are plain DataFrame plans; the jobs compose them and Catalyst prunes the
columns each job does not need down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.relational import clean_lower, latest_per_key, trim_ws

VALID_STATUSES = ["paid", "shipped", "completed"]


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest extracted state of every order (one row per ``order_id``)."""
    return latest_per_key(orders, ["order_id"], ["updated_ts"])


def valid_orders(orders: DataFrame) -> DataFrame:
    """Current orders in a paid, shipped or completed state."""
    return current_orders(orders).filter(clean_lower("status").isin(VALID_STATUSES))


def sales_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct positive-quantity lines of valid orders, with the order's attributes.

    The line de-duplication runs after the join on ``order_id``: the join output
    is already hash-partitioned by ``order_id``, so the distinct on the line
    columns needs no second shuffle.
    """
    vo = valid_orders(orders).select(
        "order_id", "member_id", "order_ts", "channel", "pay_amount",
        trim_ws("province").alias("province"))
    ln = lines.filter(F.col("qty") > 0)
    line_cols = ["order_id", "line_no", "goods_id", "qty", "unit_price", "discount"]
    return (ln.join(vo, "order_id")
            .dropDuplicates(line_cols)
            .withColumn("gross", F.col("qty") * F.col("unit_price") - F.col("discount")))


def category_paths(categories: DataFrame) -> DataFrame:
    """Per category id: its root (level 1) and level-2 ancestor, ids and names.

    The category tree is a fixed dimension of a few hundred rows, so it is
    broadcast to every join that uses it.
    """
    c = categories.select("cat_id", F.col("parent_id").alias("p1"),
                          F.col("cat_name").alias("name0"), F.col("cat_level").alias("lvl0"))
    parent = categories.select(F.col("cat_id").alias("p1"), F.col("parent_id").alias("p2"),
                               F.col("cat_name").alias("name1"), F.col("cat_level").alias("lvl1"))
    grand = categories.select(F.col("cat_id").alias("p2"), F.col("cat_name").alias("name2"),
                              F.col("cat_level").alias("lvl2"))
    j = c.join(parent, "p1", "left").join(grand, "p2", "left")
    root_id = (F.when(F.col("lvl0") == 1, F.col("cat_id"))
               .when(F.col("lvl1") == 1, F.col("p1")).when(F.col("lvl2") == 1, F.col("p2")))
    root_name = (F.when(F.col("lvl0") == 1, F.col("name0"))
                 .when(F.col("lvl1") == 1, F.col("name1")).when(F.col("lvl2") == 1, F.col("name2")))
    l2_id = F.when(F.col("lvl0") == 2, F.col("cat_id")).when(F.col("lvl1") == 2, F.col("p1"))
    l2_name = F.when(F.col("lvl0") == 2, F.col("name0")).when(F.col("lvl1") == 2, F.col("name1"))
    return F.broadcast(j.select("cat_id", root_id.alias("root_id"), root_name.alias("root_cat"),
                                l2_id.alias("l2_id"), l2_name.alias("l2_name")))


def goods_dim(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Goods with normalised brand and category path columns.

    Left to the adaptive planner whether this side is broadcast: the catalogue
    grows with the business, so its size is checked at run time, not assumed.
    """
    paths = category_paths(categories)
    return (goods.select("goods_id", "cat_id", clean_lower("brand").alias("brand"))
            .join(paths, "cat_id", "left"))


def sales_enriched(orders: DataFrame, lines: DataFrame, goods: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Sales lines with month, brand and category; unknown goods fall into 'unknown'."""
    sl = sales_lines(orders, lines)
    g = goods_dim(goods, categories)
    out = sl.join(g, "goods_id", "left")
    return out.select(
        "*",
        F.trunc(F.to_date("order_ts"), "month").alias("month"),
        F.coalesce(F.col("root_cat"), F.lit("unknown")).alias("root_cat_name"),
        F.coalesce(F.col("brand"), F.lit("unknown")).alias("brand_name"),
    )


# SQL of the same definitions, used by the DuckDB checks of the sales jobs.
VALID_ORDERS_SQL = """
valid_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) AS rn_
    FROM trade_orders) t
  WHERE rn_ = 1 AND lower(trim(status)) IN ('paid', 'shipped', 'completed')
)"""

SALES_LINES_SQL = VALID_ORDERS_SQL + """,
sales_lines AS (
  SELECT DISTINCT l.order_id, l.line_no, l.goods_id, l.qty, l.unit_price, l.discount,
         o.member_id, o.order_ts, o.channel, trim(o.province) AS province,
         l.qty * l.unit_price - l.discount AS gross
  FROM trade_lines l JOIN valid_orders o USING (order_id)
  WHERE l.qty > 0
),
cat_paths AS (
  SELECT c.cat_id,
         CASE WHEN c.cat_level = 1 THEN c.cat_name WHEN p.cat_level = 1 THEN p.cat_name
              WHEN g.cat_level = 1 THEN g.cat_name END AS root_cat,
         CASE WHEN c.cat_level = 2 THEN c.cat_id WHEN p.cat_level = 2 THEN p.cat_id END AS l2_id
  FROM categories c LEFT JOIN categories p ON c.parent_id = p.cat_id
  LEFT JOIN categories g ON p.parent_id = g.cat_id
),
enriched AS (
  SELECT s.*, CAST(date_trunc('month', s.order_ts) AS DATE) AS month,
         coalesce(cp.root_cat, 'unknown') AS root_cat_name,
         coalesce(lower(trim(g.brand)), 'unknown') AS brand_name,
         g.cat_id AS cat_id, cp.l2_id AS l2_id
  FROM sales_lines s LEFT JOIN goods g USING (goods_id) LEFT JOIN cat_paths cp ON g.cat_id = cp.cat_id
)"""
