import datetime as dt

import pytest
from pyspark.sql import functions as F
from bazaar.sources.tables import read_table


def test_standardize_rules(spark):
    from bazaar.functions.members import standardize_members
    from bazaar.sources.tables import SCHEMAS
    ts = dt.datetime(2025, 1, 1)
    # made-up member rows for the test
    rows = [
        (1, " nick ", "+86 100 1234 5678", " A@B.com ", " m ", "2000-02-29", "　P ", "", ts, " GOLD ", 1, ts),
        (2, None, "100-1234-5678", "x@", "U", "0000-00-00", None, None, ts, "bronze", -5, ts),
        (3, "n", "1001234567", "n/a", "f", "1990/1/2", "p", "c", ts, None, None, ts),
        (4, "n", " 10012345678 ", "a@b@c.d", "", "19901231", "p", "c", ts, "silver", 0, ts),
        (5, "n", None, None, None, "2023-02-30", "p", "c", ts, "diamond", 0, ts),
    ]
    df = standardize_members(spark.createDataFrame(rows, SCHEMAS["members"]))
    got = {r["member_id"]: r for r in df.collect()}
    assert got[1]["phone"] == "10012345678" and got[1]["email"] == "a@b.com"
    assert got[1]["gender"] == "M" and got[1]["birth_date"] == dt.date(2000, 2, 29)
    assert got[1]["age"] == 25 and got[1]["province"] == "P" and got[1]["city"] is None
    assert got[1]["member_level"] == "gold" and got[1]["nick"] == "nick"
    assert got[2]["phone"] == "10012345678" and got[2]["email"] is None
    assert got[2]["gender"] is None and got[2]["birth_date"] is None and got[2]["member_level"] is None
    assert got[3]["phone"] is None and got[3]["birth_date"] == dt.date(1990, 1, 2)
    assert got[3]["age"] == 35 and got[3]["gender"] == "F"
    assert got[4]["phone"] == "10012345678" and got[4]["email"] is None
    assert got[4]["birth_date"] == dt.date(1990, 12, 31) and got[4]["age"] == 34
    assert got[5]["birth_date"] is None
