"""Statistical profiling and chart-data jobs over orders, lines and goods.

Quantiles are exact: Spark's ``percentile`` interpolates linearly between order
statistics at position p * (n - 1), and keeps a value-to-count map per group,
so memory follows the number of distinct values, not rows. Bin edges and
fences are one small aggregate joined back (or collected as scalars).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators.relational import scalar_row
from bazaar.plans.sales import RANGE_END, RANGE_START, _enriched
from bazaar.operators.series import ar1_ma1
from bazaar.plans.shop import sales_lines, valid_orders
from bazaar.sources.tables import Tables, read_table


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: rows, nulls, range, mean, sample deviation and exact quartiles."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]))
        .alias("x")).select("x.*")
    return (long.groupBy("column_name").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("v").isNull().cast("long")).alias("nulls"),
        F.count("v").alias("non_null"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.percentile("v", 0.25).alias("q1"), F.percentile("v", 0.5).alias("median"),
        F.percentile("v", 0.75).alias("q3")))


def order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts, nulls, range, mean, deviation and quartiles of pay_amount and freight."""
    return profile(Tables(spark, root).trade_orders, ["pay_amount", "freight"])


ORDER_AUDIT_SQL = """
SELECT * FROM (
  SELECT 'pay_amount' AS column_name, count(*) AS row_count, count(*) - count(pay_amount) AS nulls,
         count(pay_amount) AS non_null, min(pay_amount)::DOUBLE AS min, max(pay_amount)::DOUBLE AS max,
         avg(pay_amount::DOUBLE) AS mean, stddev_samp(pay_amount::DOUBLE) AS stddev,
         quantile_cont(pay_amount::DOUBLE, 0.25) AS q1, quantile_cont(pay_amount::DOUBLE, 0.5) AS median,
         quantile_cont(pay_amount::DOUBLE, 0.75) AS q3 FROM trade_orders
  UNION ALL
  SELECT 'freight', count(*), count(*) - count(freight), count(freight), min(freight)::DOUBLE,
         max(freight)::DOUBLE, avg(freight::DOUBLE), stddev_samp(freight::DOUBLE),
         quantile_cont(freight::DOUBLE, 0.25), quantile_cont(freight::DOUBLE, 0.5),
         quantile_cont(freight::DOUBLE, 0.75) FROM trade_orders)
"""


def _channel_amounts(spark: SparkSession, root: str) -> DataFrame:
    vo = valid_orders(Tables(spark, root).trade_orders)
    return vo.select("order_id", F.lower("channel").alias("channel"),
                     F.col("pay_amount").cast("double").alias("pay_amount"))


def _fences(amounts: DataFrame) -> DataFrame:
    s = (amounts.filter(F.col("pay_amount").isNotNull()).groupBy("channel")
         .agg(F.count("*").alias("n"), F.percentile("pay_amount", 0.25).alias("q1"),
              F.percentile("pay_amount", 0.5).alias("median"),
              F.percentile("pay_amount", 0.75).alias("q3"),
              F.avg("pay_amount").alias("mean"), F.stddev_samp("pay_amount").alias("sd")))
    iqr = F.col("q3") - F.col("q1")
    return s.select("*", (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))


def order_amount_box(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers at the last amounts within the fences, and outlier counts per channel."""
    a = _channel_amounts(spark, root).filter(F.col("pay_amount").isNotNull())
    f = _fences(a)
    j = a.join(f.select("channel", "lo", "hi"), "channel")
    inside = (F.col("pay_amount") >= F.col("lo")) & (F.col("pay_amount") <= F.col("hi"))
    w = j.groupBy("channel").agg(
        F.min(F.when(inside, F.col("pay_amount"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("pay_amount"))).alias("whisker_high"))
    out = f.join(w, "channel")
    o = j.join(w, "channel").groupBy("channel").agg(F.sum(
        ((F.col("pay_amount") < F.col("whisker_low")) | (F.col("pay_amount") > F.col("whisker_high")))
        .cast("long")).alias("outliers"))
    return out.join(o, "channel").select("channel", "n", "q1", "median", "q3", "whisker_low",
                                         "whisker_high", "outliers")


def order_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per order: IQR and 3-sigma outlier flags within its channel, and the fence-clipped amount."""
    a = _channel_amounts(spark, root)
    f = _fences(a)
    j = a.join(f.select("channel", "lo", "hi", "mean", "sd"), "channel", "left")
    x = F.col("pay_amount")
    z = F.when(x.isNull(), F.lit(None)).when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(False)) \
        .otherwise(F.abs(x - F.col("mean")) > 3 * F.col("sd"))
    return j.select("order_id", "channel", "pay_amount",
                    F.when(x.isNull(), F.lit(None)).otherwise((x < F.col("lo")) | (x > F.col("hi")))
                    .alias("iqr_outlier"),
                    z.alias("z_outlier"),
                    F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.col("lo")), F.col("hi")))
                    .alias("clipped"))


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin number 0..bins-1 over [lo, hi], the last bin closed; a constant range gives 0."""
    if hi is None or lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    b = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * bins).cast("int")
    return F.when(x.isNotNull(), F.least(b, F.lit(bins - 1)))


def price_qty_scatter(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Count and centroid of order lines per unit-price by quantity grid cell."""
    ln = (Tables(spark, root).trade_lines.distinct().filter(F.col("qty") > 0)
          .select(F.col("unit_price").cast("double").alias("x"), F.col("qty").cast("double").alias("y")))
    ln = ln.cache()
    r = scalar_row(ln.agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                          F.min("y").alias("y0"), F.max("y").alias("y1")))
    cells = ln.select(equal_width_bin(F.col("x"), r["x0"], r["x1"], bins).alias("bin_x"),
                      equal_width_bin(F.col("y"), r["y0"], r["y1"], bins).alias("bin_y"), "x", "y")
    return (cells.groupBy("bin_x", "bin_y")
            .agg(F.count("*").alias("lines"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")))


PRICE_QTY_SCATTER_SQL = """
WITH l AS (SELECT DISTINCT * FROM trade_lines),
p AS (SELECT unit_price::DOUBLE AS x, qty::DOUBLE AS y FROM l WHERE qty > 0),
r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
c AS (SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((x - x0) / (x1 - x0) * 20), 19) END AS INTEGER) AS bin_x,
             CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((y - y0) / (y1 - y0) * 20), 19) END AS INTEGER) AS bin_y,
             x, y FROM p, r)
SELECT bin_x, bin_y, count(*) AS lines, avg(x) AS mean_x, avg(y) AS mean_y FROM c GROUP BY 1, 2
"""

# Fixed goods price bands: label, lower bound (inclusive), upper bound (exclusive).
PRICE_BANDS = [("0-50", 0, 50), ("50-100", 50, 100), ("100-200", 100, 200),
               ("200-500", 200, 500), ("500-1000", 500, 1000), ("1000+", 1000, None)]


def price_discretize(spark: SparkSession, root: str) -> DataFrame:
    """Goods prices in equal-width bins, quartile bins, fixed bands and a premium flag."""
    g = Tables(spark, root).goods.select("goods_id", "price")
    x = F.col("price").cast("double")
    s = scalar_row(g.agg(F.min(x).alias("lo"), F.max(x).alias("hi"),
                         F.percentile(x, 0.25).alias("q1"), F.percentile(x, 0.5).alias("q2"),
                         F.percentile(x, 0.75).alias("q3")))
    quart = (F.when(x.isNull(), F.lit(None)).when(x < s["q1"], 0).when(x < s["q2"], 1)
             .when(x < s["q3"], 2).otherwise(3))
    band = None
    for name, lo, hi in PRICE_BANDS:
        cond = (x >= lo) if hi is None else ((x >= lo) & (x < hi))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return g.select("goods_id", "price", equal_width_bin(x, s["lo"], s["hi"], 10).alias("width_bin"),
                    quart.cast("int").alias("quartile_bin"), band.alias("band"),
                    F.when(x.isNotNull(), x >= 100).alias("premium"))


def gmv_forecast_arima(spark: SparkSession, root: str, horizon: int = 14,
                       start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """14-day forecast per root category by ARIMA(1,1,0) with drift, fitted by least squares.

    Each series is gap-filled, differenced with ``lag``, and fitted with the
    ``regr_slope``/``regr_intercept`` aggregates; the recursive forecast is an
    ``aggregate`` over the horizon, so every series is handled in one pass
    with no Python.
    """
    e = _enriched(spark, root).withColumn("day", F.to_date("order_ts"))
    gross = e.groupBy(F.col("root_cat_name").alias("root_cat"), "day").agg(F.sum("gross").alias("g"))
    roots = gross.select("root_cat").distinct()
    grid = roots.select("root_cat", F.explode(F.sequence(F.lit(start), F.lit(end),
                                                         F.expr("interval 1 day"))).alias("day"))
    y = (grid.join(gross, ["root_cat", "day"], "left")
         .select("root_cat", "day", F.coalesce(F.col("g").cast("double"), F.lit(0.0)).alias("y")))
    w = Window.partitionBy("root_cat").orderBy("day")
    d = y.withColumn("d", F.col("y") - F.lag("y").over(w)).withColumn("d_prev", F.lag("d").over(w))
    fit = d.groupBy("root_cat").agg(
        F.regr_slope("d", "d_prev").alias("phi"), F.regr_intercept("d", "d_prev").alias("c"),
        F.count("d").alias("n_d"), F.stddev_pop("d").alias("sd_d"),
        F.max_by("y", "day").alias("y_last"), F.max_by("d", "day").alias("d_last"))
    flat = (F.col("n_d") < 3) | F.col("phi").isNull() | (F.coalesce(F.col("sd_d"), F.lit(0.0)) == 0)
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        F.struct(F.col("d_last").alias("d"), F.col("y_last").alias("y"),
                 F.array().cast("array<double>").alias("out")),
        lambda acc, h: F.struct(
            (F.col("c") + F.col("phi") * acc["d"]).alias("d"),
            (acc["y"] + F.col("c") + F.col("phi") * acc["d"]).alias("y"),
            F.array_append(acc["out"], acc["y"] + F.col("c") + F.col("phi") * acc["d"]).alias("out")))
    fc = fit.select("root_cat", F.when(flat, F.array_repeat(F.col("y_last"), horizon))
                    .otherwise(path["out"]).alias("f"))
    return fc.select("root_cat", F.posexplode("f").alias("h", "forecast")).select(
        "root_cat", F.date_add(F.lit(end), F.col("h") + 1).alias("day"), "forecast")


def daily_units(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(goods_id, units): each sold goods' units per day from start to end, days without sales 0."""
    days = (end - start).days + 1
    day = F.date_diff(F.to_date("order_ts"), F.lit(start))
    sold = lines.select("goods_id", day.alias("day"), "qty").where(F.col("day").between(0, days - 1))
    per_day = sold.groupBy("goods_id", "day").agg(F.sum("qty").cast("double").alias("units"))
    by_day = per_day.groupBy("goods_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("by_day"))
    units = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.col("by_day")[d], F.lit(0.0)))
    return by_day.select("goods_id", units.alias("units"))


def goods_demand_forecast(spark: SparkSession, root: str, horizon: int = 14,
                          start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """Daily units of each goods for the next fortnight, by an ARIMA(1,1,1) model of its own.

    A series is one row, so a batch of rows is fitted as one matrix.
    """
    t = Tables(spark, root)
    series = daily_units(sales_lines(t.trade_orders, t.trade_lines), start, end)
    fit = series.select("goods_id", F.element_at("units", -1).alias("last"), ar1_ma1("units").alias("m")).select("goods_id", "last", "m.*")
    first = F.col("phi") * F.col("difference") + F.col("theta") * F.col("error")
    steps = F.posexplode(F.sequence(F.lit(1), F.lit(horizon))).alias("at", "ahead")
    # The differences fade as first * phi^0, phi^1, ...; their sum is the distance from the last level.
    far = first * (1 - F.pow("phi", "ahead")) / (1 - F.col("phi"))
    return fit.select("*", steps).select("goods_id", F.date_add(F.lit(end), F.col("ahead")).alias("day"),
                                         F.greatest(F.col("last") + far, F.lit(0.0)).alias("forecast"), "phi", "theta")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Type, rows, nulls, exact distinct values and candidate-key flag of every column of a table.

    Values are unpivoted to (column, value) and reduced with one grouping, so
    distinct counts cost one shuffle of partially aggregated values instead of
    one expanded copy of the table per column.
    """
    fields = df.schema.fields
    as_text = [F.hex(F.col(f.name)) if f.dataType.simpleString() == "binary" else F.col(f.name).cast("string")
               for f in fields]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), v.alias("v")) for i, v in enumerate(as_text)])).alias("x"))
    per_value = long.groupBy("x.ordinal", "x.v").agg(F.count("*").alias("n"))
    stats_ = per_value.groupBy("ordinal").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("v").alias("distinct_count"))
    types = df.sparkSession.createDataFrame(
        [(table, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "table_name string, column_name string, ordinal int, data_type string")
    out = types.join(stats_, "ordinal", "left")
    return out.select("table_name", "column_name", F.col("ordinal").cast("int"), "data_type",
                      F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                      F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
                      F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                      ((F.coalesce("null_count", F.lit(0)) == 0)
                       & (F.coalesce("distinct_count", F.lit(0)) == F.coalesce("row_count", F.lit(0))))
                      .alias("candidate_key"))


DICTIONARY_TABLES = ["categories", "members", "member_changelog", "goods", "trade_orders", "trade_lines",
                     "behavior_msgs", "access_lines", "reviews", "follows", "crawled_pages"]


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Data dictionary of the shop's source tables, one row per table column."""
    out = None
    for name in DICTIONARY_TABLES:
        p = column_profile(read_table(spark, root, name), name)
        out = p if out is None else out.unionByName(p)
    return out
