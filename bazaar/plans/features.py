"""Member feature table and the feature-engineering jobs built on it.

``build_member_features`` joins one aggregate per source (orders, events,
reviews, follows) on ``member_id``; every aggregate is reduced per member
before the join, so the joins are one row per member on each side.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.members import standardize_members
from bazaar.operators.relational import md5_bucket, scalar_row
from bazaar.plans.graph import build_follow_graph
from bazaar.plans.shop import valid_orders
from bazaar.plans.stats import equal_width_bin
from bazaar.session import work_dir
from bazaar.sources.broker import distinct_events
from bazaar.sources.tables import Tables

CUTOFF = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
NUMERIC = ["orders", "spend", "views", "carts", "buys", "reviews", "followers"]
LEVEL_SLOTS = ["diamond", "gold", "platinum", "silver"]


def build_member_features(t: Tables, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Activity before the cutoff as features, purchases from it on as labels."""
    cut = F.lit(cutoff).cast("timestamp")
    vo = valid_orders(t.trade_orders).filter(F.col("member_id").isNotNull())
    before = vo.filter(F.col("order_ts") < cut).groupBy("member_id").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("pay_amount"), F.lit(0)).cast("double").alias("spend"),
        F.datediff(F.lit(cutoff.date()), F.to_date(F.max("order_ts"))).cast("int").alias("recency_days"))
    after = vo.filter(F.col("order_ts") >= cut).groupBy("member_id").agg(
        F.lit(1).alias("bought_after"),
        F.coalesce(F.sum("pay_amount"), F.lit(0)).cast("double").alias("spend_after"))
    ev = distinct_events(t.behavior_msgs).filter(F.col("member_id").isNotNull() & (F.col("event_ts") < cut))
    acts = ev.groupBy("member_id").agg(*[
        F.sum((F.col("event_type") == k).cast("long")).alias(n)
        for k, n in [("view", "views"), ("cart", "carts"), ("buy", "buys")]])
    rv = t.reviews.filter(F.col("created_ts") < cut).groupBy("member_id").agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))
    _, edges, _ = build_follow_graph(t.members, t.follows)
    fol = (edges.filter(F.col("first_ts") < cut).groupBy(F.col("dst").alias("member_id"))
           .agg(F.countDistinct("src").alias("followers")))
    std = standardize_members(t.members).select("member_id", "age", "gender", "member_level", "province")
    j = (std.join(before, "member_id", "left").join(acts, "member_id", "left")
         .join(rv, "member_id", "left").join(fol, "member_id", "left").join(after, "member_id", "left"))
    z = F.lit(0).cast("bigint")
    return j.select(
        "member_id", F.coalesce("orders", z).alias("orders"), F.coalesce("spend", F.lit(0.0)).alias("spend"),
        "recency_days", F.coalesce("views", z).alias("views"), F.coalesce("carts", z).alias("carts"),
        F.coalesce("buys", z).alias("buys"), F.coalesce("reviews", z).alias("reviews"), "avg_rating",
        F.coalesce("followers", z).alias("followers"), "age", "gender", "member_level", "province",
        F.coalesce("bought_after", F.lit(0)).cast("int").alias("bought_after"),
        F.coalesce("spend_after", F.lit(0.0)).alias("spend_after"))


def member_features(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write and return the per-member feature and label table."""
    feats = build_member_features(Tables(spark, root))
    target = target or work_dir(spark, "member_features")
    feats.write.mode("overwrite").parquet(target)
    return spark.read.schema(feats.schema).parquet(target)


def vector_columns(feats: DataFrame, median_age: float | None) -> list:
    """The 13 feature values, in order, as double columns."""
    cols = [F.col(c).cast("double") for c in NUMERIC]
    cols.append(F.coalesce(F.col("recency_days").cast("double"), F.lit(92.0)))
    cols.append(F.coalesce(F.col("age").cast("double"), F.lit(median_age).cast("double")))
    cols += [(F.col("member_level") == lv).cast("double") for lv in LEVEL_SLOTS]
    cols.append(F.col("member_level").isNull().cast("double"))
    return [F.coalesce(c, F.lit(0.0)) if i >= 9 else c for i, c in enumerate(cols)]


def build_feature_vectors(feats: DataFrame) -> DataFrame:
    med = scalar_row(feats.agg(F.percentile("age", 0.5).alias("m")))["m"]
    return feats.select("member_id", F.array(*vector_columns(feats, med)).alias("features"),
                        F.col("bought_after").cast("double").alias("label"))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One 13-value numeric vector and the repurchase label per member."""
    return build_feature_vectors(build_member_features(Tables(spark, root)))


def is_train(col: str = "member_id"):
    return md5_bucket(col, 100) < 80


def feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    """z-score, min-max and robust scaling of spend and views over all members."""
    f = build_member_features(Tables(spark, root)).select("member_id", "spend",
                                                          F.col("views").cast("double").alias("views"))
    f = f.cache()
    aggs = []
    for c in ["spend", "views"]:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max"), F.percentile(c, 0.5).alias(f"{c}_med"),
                 F.percentile(c, 0.25).alias(f"{c}_q1"), F.percentile(c, 0.75).alias(f"{c}_q3")]
    s = scalar_row(f.agg(*aggs))
    out = [F.col("member_id")]
    for c in ["spend", "views"]:
        x = F.col(c)
        sd, rng, iqr = s[f"{c}_sd"] or 0.0, s[f"{c}_max"] - s[f"{c}_min"], s[f"{c}_q3"] - s[f"{c}_q1"]
        out.append(((x - s[f"{c}_mean"]) / sd if sd else F.lit(0.0)).alias(f"{c}_z"))
        out.append(((x - s[f"{c}_min"]) / rng if rng else F.lit(0.0)).alias(f"{c}_minmax"))
        out.append(((x - s[f"{c}_med"]) / iqr if iqr else F.lit(0.0)).alias(f"{c}_robust"))
    return f.select(*out)


def feature_pair_bins(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Joint 10-bin histograms of orders, spend and views for every ordered feature pair."""
    names = ["orders", "spend", "views"]
    f = build_member_features(Tables(spark, root)).select(*[F.col(c).cast("double").alias(c) for c in names])
    f = f.cache()
    r = scalar_row(f.agg(*[F.min(c).alias(f"{c}_lo") for c in names], *[F.max(c).alias(f"{c}_hi") for c in names]))
    b = f.select(*[equal_width_bin(F.col(c), r[f"{c}_lo"], r[f"{c}_hi"], bins).alias(c) for c in names])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"),
                 F.col(x).alias("bin_x"), F.col(y).alias("bin_y")) for x in names for y in names]))
    return (b.select(pairs.alias("p")).select("p.*")
            .groupBy("feature_x", "feature_y", "bin_x", "bin_y").agg(F.count("*").alias("members")))


def _moments(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Column sums and the cross-product matrix in one aggregate (d x d to the driver)."""
    d = len(cols)
    exprs = [F.count("*").alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    exprs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(cols)
              for j, b in enumerate(cols) if j >= i]
    r = scalar_row(df.agg(*exprs))
    n = r["n"]
    s = np.array([r[f"s{i}"] or 0.0 for i in range(d)], dtype=float)
    p = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            p[i, j] = p[j, i] = r[f"p{i}_{j}"] or 0.0
    return s, p, n


def feature_collinearity(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Pearson correlations, variance inflation and drop flags for the numeric member features."""
    f = build_member_features(Tables(spark, root)).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC])
    s, p, n = _moments(f, NUMERIC)
    mean = s / n
    cov = (p - n * np.outer(mean, mean)) / (n - 1)
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    d = len(NUMERIC)
    vif = [None] * d
    for b in range(d):
        others = [i for i in range(d) if i != b and sd[i] > 0]
        if sd[b] == 0:
            continue
        cxx = cov[np.ix_(others, others)]
        cxy = cov[others, b]
        beta = np.linalg.lstsq(cxx, cxy, rcond=None)[0] if others else np.zeros(0)
        r2 = float(cxy @ beta / cov[b, b]) if others else 0.0
        vif[b] = None if abs(1 - r2) < 1e-12 else 1.0 / (1 - r2)
    dropped: set[int] = set()
    rows = []
    for a in range(d):
        for b in range(a + 1, d):
            corr = None if sd[a] == 0 or sd[b] == 0 else float(cov[a, b] / (sd[a] * sd[b]))
            drop = corr is not None and abs(corr) > threshold and a not in dropped
            if drop:
                dropped.add(b)
            rows.append((NUMERIC[a], NUMERIC[b], corr, bool(drop), vif[b]))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double, drop_b boolean, vif_b double")


def feature_selection(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """ANOVA F scores for numeric features and chi-square for categorical ones, best three kept."""
    f = build_member_features(Tables(spark, root)).cache()
    y = F.col("bought_after")
    rows = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        g = {r["g"]: r for r in f.groupBy(y.alias("g")).agg(
            F.count("*").alias("n"), F.avg(x).alias("m"), F.var_samp(x).alias("v"),
            F.sum(x * x).alias("ss")).collect()}
        tot = scalar_row(f.agg(F.count("*").alias("n"), F.avg(x).alias("m"), F.var_samp(x).alias("v")))
        ssb = sum(r["n"] * (r["m"] - tot["m"]) ** 2 for r in g.values())
        ssw = sum(r["ss"] - r["n"] * r["m"] ** 2 for r in g.values())
        dfb, dfw = len(g) - 1, tot["n"] - len(g)
        score = (ssb / dfb) / (ssw / dfw) if dfb > 0 and dfw > 0 and ssw > 0 else None
        rows.append((c, "f", score, tot["v"]))
    for c in ["gender", "member_level", "province"]:
        cnt = f.groupBy(F.coalesce(F.col(c), F.lit("\u0000null")).alias("v"), y.alias("g")).count().collect()
        n = sum(r["count"] for r in cnt)
        rv, cv = {}, {}
        for r in cnt:
            rv[r["v"]] = rv.get(r["v"], 0) + r["count"]
            cv[r["g"]] = cv.get(r["g"], 0) + r["count"]
        obs = {(r["v"], r["g"]): r["count"] for r in cnt}
        chi = sum((obs.get((a, b), 0) - rv[a] * cv[b] / n) ** 2 / (rv[a] * cv[b] / n) for a in rv for b in cv)
        rows.append((c, "chi2", float(chi), None))
    out = spark.createDataFrame(rows, "feature string, method string, score double, variance double")
    w = Window.partitionBy("method").orderBy(F.desc_nulls_last("score"), F.asc("feature"))
    return out.withColumn("selected", F.row_number().over(w) <= k)
