import numpy as np
from pyspark.sql import functions as F

from bazaar.plans import stats
from tests.oracle import assert_same


def test_audit_and_scatter_match_sql(spark, root):
    assert_same(stats.order_audit(spark, root), root, stats.ORDER_AUDIT_SQL)
    assert_same(stats.price_qty_scatter(spark, root), root, stats.PRICE_QTY_SCATTER_SQL)


def test_box_hand_case(spark):
    a = spark.createDataFrame([(i, "app", float(v) if v is not None else None)
                               for i, v in enumerate([1, 2, 3, 4, 100, None])],
                              "order_id int, channel string, pay_amount double")
    f = stats._fences(a).first()
    assert (f["q1"], f["median"], f["q3"], f["lo"], f["hi"]) == (2.0, 3.0, 4.0, -1.0, 7.0)


def test_rules_hand_case(spark):
    from pyspark.ml.fpm import FPGrowth
    b = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["a", "c"],), (["b"],)], "items array<string>")
    r = FPGrowth(minSupport=0.25, minConfidence=0.1).fit(b).associationRules
    row = r.filter((F.col("antecedent") == F.array(F.lit("a"))) & (F.col("consequent") == F.array(F.lit("b")))).first()
    assert abs(row["support"] - 0.5) < 1e-12 and abs(row["confidence"] - 2 / 3) < 1e-12
    assert abs(row["lift"] - 8 / 9) < 1e-12


def test_forecast_rows(spark, root):
    fc = stats.gmv_forecast_arima(spark, root)
    roots = fc.select("root_cat").distinct().count()
    assert fc.count() == 14 * roots
