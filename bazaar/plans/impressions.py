"""Jobs over the log of recommendation lists: how good they are, and which goods would have been clicked.

An impression is one place of a list. It is clicked when the click log names its list and position, however often.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators.relational import blank_to_null, clean_lower, scalar_row
from bazaar.session import cut_lineage, work_dir
from bazaar.sources.tables import Tables

PLACES = 10
CUTOFF = dt.datetime(2025, 11, 15, tzinfo=dt.timezone.utc)
PRIOR = 20
"""Impressions with the average click share that every goods is credited with, so that few clicks prove little."""


def impressions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct impressions with strategy in one spelling, and the time of the first click on them (null without)."""
    t = Tables(spark, root)
    shown = t.rec_impressions.dropDuplicates(["list_id", "position"])
    clicks = t.rec_clicks.groupBy("list_id", "position").agg(F.min("click_ts").alias("clicked_ts"))
    named = F.coalesce(blank_to_null(clean_lower("strategy")), F.lit("unknown"))
    return shown.withColumn("strategy", named).join(clicks, ["list_id", "position"], "left")


RECOMMENDATION_QUALITY_SQL = """
WITH shown AS (
  SELECT DISTINCT i.*, coalesce(nullif(lower(trim(strategy)), ''), 'unknown') AS name, EXISTS (
    SELECT 1 FROM rec_clicks c WHERE c.list_id = i.list_id AND c.position = i.position) AS hit
  FROM rec_impressions i)
SELECT CAST(shown_ts AS DATE) AS day, name AS strategy, count(DISTINCT list_id) AS lists, count(*) AS impressions,
       count(*) FILTER (hit) AS clicks, count(*) FILTER (hit) / count(*) AS ctr,
       count(DISTINCT list_id) FILTER (hit) / count(DISTINCT list_id) AS list_click_rate,
       avg(position) FILTER (hit) AS mean_click_position
FROM shown GROUP BY ALL"""


def recommendation_quality(spark: SparkSession, root: str) -> DataFrame:
    """Click-through, lists with a click and mean position of clicks, per day and strategy."""
    hit = F.col("clicked_ts").isNotNull()
    lists = impressions(spark, root).groupBy(F.to_date("shown_ts").alias("day"), "strategy", "list_id").agg(
        F.count("*").alias("impressions"), F.count_if(hit).alias("clicks"), F.sum(F.when(hit, F.col("position"))).alias("places"))
    return lists.groupBy("day", "strategy").agg(
        F.count("*").alias("lists"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        (F.sum("clicks") / F.sum("impressions")).alias("ctr"), (F.count_if(F.col("clicks") > 0) / F.count("*")).alias("list_click_rate"),
        F.try_divide(F.sum("places"), F.sum("clicks")).cast("double").alias("mean_click_position"))


def log_loss(probability: Column) -> Column:
    p = F.greatest(F.least(probability, F.lit(1 - 1e-6)), F.lit(1e-6))
    return -F.avg(F.when(F.col("clicked") == 1, F.log(p)).otherwise(F.log(1 - p)))


def recommendation_rerank(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF, target: str | None = None) -> DataFrame:
    """Held-out impressions with their predicted click probability and their new rank in the list.

    A logistic regression learns from the impressions before the cutoff and the clicks on them before it: position, strategy,
    scene, whether the member is known, price, discount, and how often the goods was clicked elsewhere. The held-out log
    loss of the model, and that of the click share by position, are written to `<target>/log_loss`.
    """
    at = F.lit(cutoff).cast("timestamp")
    goods = Tables(spark, root).goods.select("goods_id", F.col("price").cast("double"), F.col("list_price").cast("double"))
    shown = impressions(spark, root).join(goods, "goods_id", "left").withColumn("held_out", F.coalesce(F.col("shown_ts") >= at, F.lit(True)))
    known = F.coalesce(F.col("clicked_ts") < at, F.lit(False)) & ~F.col("held_out")
    rows = cut_lineage(shown.withColumn("known_click", known.cast("int")).withColumn(
        "clicked", F.when(F.col("held_out"), F.col("clicked_ts").isNotNull().cast("int")).otherwise(known.cast("int"))))
    training = rows.where("NOT held_out")
    share = scalar_row(training.agg(F.coalesce(F.avg("clicked"), F.lit(0.0)).alias("share")))["share"]
    history = training.groupBy("goods_id").agg(F.count("*").alias("seen"), F.sum("clicked").alias("clicks"))

    # An impression's own click must not speak for its goods.
    own = F.when(F.col("held_out"), 0).otherwise(1)
    rate = (F.coalesce(F.col("clicks") - own * F.col("known_click"), F.lit(0)) + PRIOR * share) / (F.coalesce(F.col("seen") - own, F.lit(0)) + PRIOR)
    price = F.coalesce(F.log1p(F.greatest("price", F.lit(0.0))), F.lit(0.0))
    features = {f"place_{p}": (F.col("position") == p) for p in range(1, PLACES + 1)}
    features |= {f"by_{s}": F.col("strategy") == s for s in ("popular", "item_cf", "realtime")}
    features |= {f"on_{s}": F.col("scene") == s for s in ("home", "goods", "cart")}
    features |= {"member": F.col("member_id").isNotNull(), "rate": F.log(rate + 1e-6), "price": price,
                 "discount": F.coalesce(F.try_divide("price", "list_price"), F.lit(1.0))}
    known_goods = rows.join(history, "goods_id", "left")
    table = known_goods.select("list_id", "position", "goods_id", "clicked", "held_out",
                               *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in features.items()))
    table = VectorAssembler(inputCols=list(features), outputCol="features").transform(table)
    if 0 < share < 1:
        model = LogisticRegression(labelCol="clicked", regParam=1e-3, maxIter=50).fit(table.where("NOT held_out"))
        scored, probability = model.transform(table.where("held_out")), vector_to_array("probability")[1]
    else:
        scored, probability = table.where("held_out"), F.lit(float(share))
    scored = scored.select("list_id", "position", "goods_id", "clicked", F.greatest(F.least(probability, F.lit(1 - 1e-6)), F.lit(1e-6)).alias("probability"))

    target = target or work_dir(spark, "recommendation_rerank")
    best_first = Window.partitionBy("list_id").orderBy(F.desc("probability"), "position")
    scored.withColumn("new_rank", F.row_number().over(best_first)).write.mode("overwrite").parquet(f"{target}/lists")
    lists = spark.read.parquet(f"{target}/lists")
    by_place = training.groupBy("position").agg(F.avg("clicked").alias("usual"))
    (lists.join(F.broadcast(by_place), "position", "left").agg(
        log_loss(F.col("probability")).alias("model"), log_loss(F.coalesce("usual", F.lit(float(share)))).alias("by_position"))
     .write.mode("overwrite").parquet(f"{target}/log_loss"))
    return lists
