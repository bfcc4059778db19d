"""Typed readers for the shop's raw source tables.

Each table is read with an explicit schema, so a changed file layout fails the
read instead of silently changing types downstream. Parquet scans keep
predicate pushdown and column pruning: callers select and filter after
``read_table`` and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("cat_id", T.IntegerType()), ("parent_id", T.IntegerType()),
                          ("cat_name", T.StringType()), ("cat_level", T.IntegerType())),
    "members": _schema(("member_id", T.LongType()), ("nick", T.StringType()),
                       ("phone", T.StringType()), ("email", T.StringType()),
                       ("gender", T.StringType()), ("birth_date", T.StringType()),
                       ("province", T.StringType()), ("city", T.StringType()),
                       ("register_ts", T.TimestampType()), ("member_level", T.StringType()),
                       ("points", T.LongType()), ("updated_ts", T.TimestampType())),
    "member_changelog": _schema(("change_seq", T.LongType()), ("member_id", T.LongType()),
                                ("op", T.StringType()), ("op_ts", T.TimestampType()),
                                ("phone", T.StringType()), ("email", T.StringType()),
                                ("member_level", T.StringType()), ("points", T.LongType()),
                                ("city", T.StringType())),
    "goods": _schema(("goods_id", T.LongType()), ("title", T.StringType()),
                     ("cat_id", T.IntegerType()), ("brand", T.StringType()),
                     ("price", MONEY), ("list_price", MONEY), ("shop_id", T.LongType()),
                     ("status", T.StringType()), ("attrs", T.StringType()),
                     ("on_shelf_ts", T.TimestampType())),
    "goods_snapshots": _schema(("goods_id", T.LongType()), ("snapshot_ts", T.TimestampType()),
                               ("price", MONEY), ("list_price", MONEY)),
    "trade_orders": _schema(("order_id", T.LongType()), ("member_id", T.LongType()),
                            ("order_ts", T.TimestampType()), ("pay_ts", T.TimestampType()),
                            ("status", T.StringType()), ("channel", T.StringType()),
                            ("pay_amount", MONEY), ("freight", MONEY),
                            ("coupon_code", T.StringType()), ("province", T.StringType()),
                            ("city", T.StringType()), ("updated_ts", T.TimestampType())),
    "trade_lines": _schema(("order_id", T.LongType()), ("line_no", T.IntegerType()),
                           ("goods_id", T.LongType()), ("qty", T.IntegerType()),
                           ("unit_price", MONEY), ("discount", MONEY)),
    "behavior_msgs": _schema(("topic", T.StringType()), ("partition_id", T.IntegerType()),
                             ("msg_offset", T.LongType()), ("msg_key", T.BinaryType()),
                             ("msg_value", T.BinaryType()), ("broker_ts", T.TimestampType())),
    "access_lines": _schema(("line", T.StringType()), ("log_source", T.StringType())),
    "reviews": _schema(("review_id", T.LongType()), ("goods_id", T.LongType()),
                       ("member_id", T.LongType()), ("order_id", T.LongType()),
                       ("rating", T.IntegerType()), ("content", T.StringType()),
                       ("created_ts", T.TimestampType()), ("likes", T.IntegerType()),
                       ("client", T.StringType())),
    "follows": _schema(("follower_id", T.LongType()), ("followee_id", T.LongType()),
                       ("followed_ts", T.TimestampType()), ("channel", T.StringType())),
    "crawled_pages": _schema(("page_id", T.LongType()), ("url", T.StringType()),
                             ("fetched_ts", T.TimestampType()), ("http_status", T.IntegerType()),
                             ("html", T.StringType())),
    "rec_impressions": _schema(("list_id", T.LongType()), ("position", T.IntegerType()), ("goods_id", T.LongType()),
                               ("member_id", T.LongType()), ("strategy", T.StringType()), ("scene", T.StringType()),
                               ("shown_ts", T.TimestampType())),
    "rec_clicks": _schema(("list_id", T.LongType()), ("position", T.IntegerType()), ("click_ts", T.TimestampType())),
    "embeddings": _schema(("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())),
                          ("label", T.IntegerType())),
}

SOURCE_TABLES = ["categories", "members", "member_changelog", "goods", "goods_snapshots", "trade_orders",
                 "trade_lines", "behavior_msgs", "access_lines", "reviews", "follows",
                 "crawled_pages", "rec_impressions", "rec_clicks"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the source tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
