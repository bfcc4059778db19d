"""XML feeds: one document per partner, written and read as a stream of items.

Neither side holds a whole document. Items are written line by line, and read by cutting the files at the
item's end tag, so a feed may have any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.text import WS_PATTERN

# What XML 1.0 allows in no document, not even escaped.
FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def feed_text(c: Column) -> Column:
    """Text as a feed can carry it: forbidden characters removed, white space joined and trimmed, null when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.regexp_replace(c, FORBIDDEN, ""), WS_PATTERN, " ")), F.lit(""))


def element(name: str, value: Column) -> Column:
    """An element with escaped text; nothing for null."""
    text = value.cast("string")
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(F.concat(F.lit(f"<{name}>"), text, F.lit(f"</{name}>")), F.lit(""))


def write_feeds(items: DataFrame, key: str, order: str, path: str) -> None:
    """Write one XML document per value of `key`, in the folder `<key>=<value>`, with an item for each row.

    All other columns become elements of the item. Items come in the order of `order`.
    """
    body = F.concat(F.lit("<item>"), *(element(c, F.col(c)) for c in items.columns if c != key), F.lit("</item>"))
    head = F.concat(F.lit(f'<?xml version="1.0" encoding="UTF-8"?>\n<feed {key}="'), F.col(key).cast("string"), F.lit('">'))
    keys = items.select(key).distinct()
    lines = (items.select(key, F.lit(1).alias("part"), F.col(order).alias("place"), body.alias("value"))
             .unionByName(keys.select(key, F.lit(0).alias("part"), head.alias("value")), allowMissingColumns=True)
             .unionByName(keys.select(key, F.lit(2).alias("part"), F.lit("</feed>").alias("value")), allowMissingColumns=True))
    (lines.repartition(key).sortWithinPartitions(key, "part", "place").select(key, "value")
     .write.mode("overwrite").partitionBy(key).text(path))


def extract_xpath(df: DataFrame, markup: str, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace a column of well-formed markup by one column per element path: fields[name] is (path, type).

    Absent and empty elements are null, as is text that the type can't hold.
    """
    values = [F.nullif(F.xpath_string(markup, F.lit(path)), F.lit("")).try_cast(kind).alias(name) for name, (path, kind) in fields.items()]
    return df.select(*(c for c in df.columns if c != markup), *values)


def read_items(spark: SparkSession, path: str, tag: str, fields: dict[str, tuple[str, str]], partition: str = "") -> DataFrame:
    """Typed rows of all elements `tag` in the XML files under `path`, read by element path below the tag.

    The tag must not be nested in itself. `partition` names the columns that the folders give, such as "shop_id long".
    """
    schema = "value string" + (f", {partition}" if partition else "")
    pieces = spark.read.schema(schema).option("lineSep", f"</{tag}>").text(path)
    start = F.regexp_extract("value", rf"(?s)<{tag}(?:\s[^>]*)?>.*", 0)
    items = pieces.withColumn("value", start).where("value <> ''").withColumn("value", F.concat("value", F.lit(f"</{tag}>")))
    return extract_xpath(items, "value", {name: (f"/{tag}/{below}", kind) for name, (below, kind) in fields.items()})
