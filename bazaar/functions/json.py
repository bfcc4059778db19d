"""Strict reading of JSON objects from text columns.

``from_json`` alone stops at the end of the first object, so it accepts an object that
other text follows. Here the text is set in an array before a mark made of its own digest:
only a single complete object leaves the mark in second place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MARK = "end of text"


def json_object(text: Column, fields: str = "") -> Column:
    """The named fields (in DDL, e.g. ``color variant``) of a text that is exactly one JSON object.

    Null for null texts and for all others: cut or followed by anything but white space, single
    quotes, arrays, plain values. Names match exactly.
    """
    digest = F.md5(text)
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":"'), digest, F.lit('"}]'))
    schema = ", ".join(filter(None, [fields, f"`{MARK}` string"]))
    items = F.from_json(marked, f"array<struct<{schema}>>", STRICT)
    whole = text.rlike(r"^[ \t\r\n]*\{") & (F.size(items) == 2) & (F.get(items, F.lit(1))[MARK] == digest)
    return F.when(whole, F.get(items, F.lit(0)))


def text_field(value: Column) -> Column:
    """A variant's string; null for any other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def whole_number_field(value: Column, digits: int = 18) -> Column:
    """A variant's number if written whole and with at most so many digits; null for any other kind."""
    number = F.try_variant_get(value, "$", "bigint")
    return F.when((F.schema_of_variant(value) == "BIGINT") & number.between(1 - 10 ** digits, 10 ** digits - 1), number)
