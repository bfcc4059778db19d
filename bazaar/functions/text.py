"""Text column helpers: Unicode normalisation, tokens, topics and normalised queries.

Spark has no Unicode normalisation function, so NFKC is a small Arrow-batched
pandas UDF; everything after it (lower-casing, regex tokenising, splitting) is
built-in and stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A token: a maximal run of Latin letters and digits, or one CJK ideograph.
TOKEN_PATTERN = r"[\p{IsLatin}\p{Nd}]+|\p{IsHan}"
# A hashtag topic: text between two '#' with no '#' or white space, 1 to 20 characters.
TOPIC_PATTERN = r"#([^#\s　]{1,20})#"
WS_PATTERN = r"[\s　]+"


@pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """NFKC-normalise a string column (nulls stay null)."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x))


def tokens(c: Column) -> Column:
    """Array of tokens of NFKC-normalised, lower-cased text."""
    return F.regexp_extract_all(F.lower(nfkc(c)), F.lit(TOKEN_PATTERN), 0)


def normalize_query(c: Column) -> Column:
    """NFKC, lower case, white-space runs (U+3000 included) to one space, trimmed."""
    q = F.regexp_replace(F.lower(nfkc(c)), WS_PATTERN, " ")
    return F.regexp_replace(q, r"^ | $", "")


@pandas_udf(T.ArrayType(T.StringType()))
def nfkc_lower_array(s: pd.Series) -> pd.Series:
    """NFKC and lower-case every element of an array column."""
    return s.map(lambda xs: None if xs is None else
                 [None if x is None else unicodedata.normalize("NFKC", x).lower() for x in xs])


def topics(c: Column) -> Column:
    """Distinct normalised hashtag topics of a text (NFKC, lower case).

    Topics are found in the raw text and then normalised. Neighbouring topics
    may share a '#' ('#a#b#' holds a and b), so the closing '#' is matched by
    a look-ahead.
    """
    raw = F.regexp_extract_all(c, F.lit(r"#(?=([^#\s　]{1,20})#)"), 1)
    return F.array_distinct(nfkc_lower_array(raw))
