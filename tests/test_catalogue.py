import json

from pyspark.sql import functions as F

from bazaar.functions.json import json_object


def test_json_objects_are_read_strictly(spark):
    whole = ['{}', ' {"a": 1}\n', '{"a": {"b": [1, "}"]}}', '{"a": 1, "a": 2}']
    broken = ['', ' ', '5', '"x"', '[{}]', '{"a": 1', '{"a": 1} x', '{},{}', '{}]', "{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a" 1}', None]
    rows = spark.createDataFrame([(t,) for t in whole + broken], "t string").select("t", json_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(whole)
