"""Column expressions that standardise the member snapshot's free-form fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.relational import blank_to_null, trim_ws

LEVELS = ["silver", "gold", "platinum", "diamond"]
AGE_AS_OF = dt.date(2025, 12, 1)


def std_phone(c: Column) -> Column:
    """11-digit mobile number starting with 1, or null; spaces, hyphens and +86 removed."""
    digits = F.regexp_replace(F.regexp_replace(trim_ws(c), r"[\s　\-]", ""), r"^\+86", "")
    return F.when(digits.rlike(r"^1[0-9]{10}$"), digits)


def std_email(c: Column) -> Column:
    e = F.lower(trim_ws(c))
    return F.when(e.rlike(r"^[^@]+@[^@]*\.[^@]*$"), e)


def std_gender(c: Column) -> Column:
    g = F.upper(trim_ws(c))
    return F.when(g.isin("M", "F"), g)


def std_birth_date(c: Column) -> Column:
    """Date from yyyy-MM-dd, yyyy/M/d or yyyyMMdd; impossible dates become null."""
    s = trim_ws(c)
    iso = F.regexp_extract(s, r"^(\d{4})-(\d{2})-(\d{2})$", 0)
    slash = F.regexp_extract(s, r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 0)
    compact = F.regexp_extract(s, r"^(\d{8})$", 0)
    return (F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
            .when(slash != "", F.try_to_date(slash, "yyyy/M/d"))
            .when(compact != "", F.try_to_date(compact, "yyyyMMdd")))


def age_on(birth: Column, as_of: dt.date = AGE_AS_OF) -> Column:
    """Completed years on ``as_of``."""
    before_birthday = ((F.month(birth) > as_of.month)
                       | ((F.month(birth) == as_of.month) & (F.dayofmonth(birth) > as_of.day)))
    return (F.lit(as_of.year) - F.year(birth) - before_birthday.cast("int")).cast("int")


def std_level(c: Column) -> Column:
    lv = F.lower(trim_ws(c))
    return F.when(lv.isin(LEVELS), lv)


def std_text(c: Column) -> Column:
    return blank_to_null(trim_ws(c))


def standardize_members(members: DataFrame) -> DataFrame:
    """Members with phones, e-mails, gender, birth date, level and places in one format."""
    birth = std_birth_date(F.col("birth_date"))
    return members.select(
        "member_id", std_text(F.col("nick")).alias("nick"),
        std_phone(F.col("phone")).alias("phone"), std_email(F.col("email")).alias("email"),
        std_gender(F.col("gender")).alias("gender"), birth.alias("birth_date"),
        age_on(birth).alias("age"), std_text(F.col("province")).alias("province"),
        std_text(F.col("city")).alias("city"), "register_ts",
        std_level(F.col("member_level")).alias("member_level"), "points", "updated_ts")
