"""Document-store workloads as table operators: nested order documents, finds, pipelines, cells, cache.

Orders are nested as one row per order with an array of line structs, built
by one aggregate on ``order_id`` after the lines are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators.relational import clean_lower, top_k_per_group
from bazaar.plans.shop import current_orders
from bazaar.session import work_dir
from bazaar.sources.broker import distinct_events
from bazaar.sources.tables import Tables

DEC = "decimal(38,2)"
LINE = ["line_no", "goods_id", "qty", "unit_price", "discount"]


def order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Current order state with its distinct lines nested, sorted by line number then goods."""
    co = current_orders(orders).select("order_id", "member_id", clean_lower("status").alias("status"),
                                       "order_ts", "pay_amount")
    nested = (lines.distinct().groupBy("order_id")
              .agg(F.array_sort(F.collect_list(F.struct(*LINE))).alias("lines")))
    return (co.join(nested, "order_id", "left")
            .select("order_id", "member_id", "status", "order_ts", "pay_amount",
                    F.coalesce("lines", F.array().cast(nested.schema["lines"].dataType)).alias("lines")))


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def order_documents_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per order and return the documents."""
    t = Tables(spark, root)
    docs = order_documents(t.trade_orders, t.trade_lines)
    target = target or work_dir(spark, "order_documents_export")
    docs.write.mode("overwrite").option("timestampFormat", MICROSECONDS).json(target)
    return spark.read.schema(docs.schema).option("timestampFormat", MICROSECONDS).json(target)


def order_document_find(spark: SparkSession, root: str, min_qty: int = 3, min_price: float = 100.0) -> DataFrame:
    """Orders with a large line and no discounted line, projecting only their large lines."""
    t = Tables(spark, root)
    d = order_documents(t.trade_orders, t.trade_lines)

    def big(x):
        return (x["qty"] >= min_qty) & (x["unit_price"] >= F.lit(min_price).cast("decimal(12,2)"))

    keep = F.exists("lines", big) & F.forall("lines", lambda x: x["discount"] == 0)
    return d.filter(keep).select(
        "order_id", "member_id", "status",
        F.transform(F.filter("lines", big), lambda x: F.struct(x["goods_id"].alias("goods_id"),
                                                               x["qty"].alias("qty"))).alias("big_lines"))


def order_document_aggregate(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Completed orders unwound to lines, joined to goods, grouped by brand, top twenty by revenue."""
    t = Tables(spark, root)
    d = order_documents(t.trade_orders, t.trade_lines).filter(F.col("status") == "completed")
    lines = d.select("order_id", F.explode("lines").alias("l")).select("order_id", "l.*")
    g = t.goods.select("goods_id", clean_lower("brand").alias("brand"))
    j = lines.join(g, "goods_id", "left").withColumn("brand", F.coalesce("brand", F.lit("unknown")))
    agg = j.groupBy("brand").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("qty") * F.col("unit_price") - F.col("discount")).cast(DEC).alias("revenue"))
    top = agg.orderBy(F.desc("revenue"), F.asc("brand")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("brand")))
                      .cast("int").alias("rank"), "brand", "orders", "units", "revenue")


ORDER_DOCUMENT_AGGREGATE_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) AS rn
                          FROM trade_orders) WHERE rn = 1 AND lower(trim(status)) = 'completed'),
l AS (SELECT DISTINCT * FROM trade_lines),
j AS (SELECT l.order_id, l.qty, l.unit_price, l.discount, coalesce(lower(trim(g.brand)), 'unknown') AS brand
      FROM c JOIN l USING (order_id) LEFT JOIN goods g ON l.goods_id = g.goods_id),
a AS (SELECT brand, count(DISTINCT order_id) AS orders, CAST(sum(qty) AS BIGINT) AS units,
             CAST(sum(qty * unit_price - discount) AS DECIMAL(38,2)) AS revenue FROM j GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, brand) AS rank FROM a)
SELECT CAST(rank AS INTEGER) AS rank, brand, orders, units, revenue FROM r WHERE rank <= 20
"""


def behaviour_cells(events: DataFrame) -> DataFrame:
    """Wide-column cells of member events: row key member id, qualifier the event type, version the id."""
    e = events.filter(F.col("member_id").isNotNull())
    value = F.when(F.col("event_type") == "search", F.col("query")).otherwise(F.col("goods_id").cast("string"))
    return e.select(F.col("member_id").cast("string").alias("row_key"), F.lit("e").alias("family"),
                    F.col("event_type").alias("qualifier"), F.col("event_id").alias("version"),
                    value.alias("value"))


def cell_table_scan(spark: SparkSession, root: str, start: str = "10000000000", stop: str = "10000000100",
                    qualifiers: tuple[str, ...] = ("view", "buy"), versions: int = 3) -> DataFrame:
    """Row-key range, qualifier and value filters, newest versions per cell."""
    cells = behaviour_cells(distinct_events(Tables(spark, root).behavior_msgs))
    f = cells.filter((F.col("row_key") >= start) & (F.col("row_key") < stop)
                     & F.col("qualifier").isin(*qualifiers) & F.col("value").isNotNull())
    top = top_k_per_group(f, ["row_key", "qualifier"], [F.desc("version")], versions, "_rn")
    return top.select("row_key", "family", "qualifier", "version", "value")
