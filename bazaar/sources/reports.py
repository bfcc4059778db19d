"""Ingestion of paged third-party analytics reports through a caller-supplied transport.

One request row per report day; executors call ``transport(day, page)`` for
page 1, 2, ... until an empty page, inside ``mapInPandas``, so requests spread
over the cluster. Pages overlap (each repeats the previous page's last row),
and the overlap is removed by a distinct on the report key afterwards.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bazaar.session import ship_by_value

ship_by_value(__name__)

Transport = Callable[[dt.date, int], str]

REPORT_ROW = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def fetch_pages(requests: DataFrame, transport: Transport, max_pages: int = 100_000) -> DataFrame:
    """Raw pages (day, page, body) of every requested report day."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for day in b["day"]:
                for page in range(1, max_pages + 1):
                    body = transport(day, page)
                    if not json.loads(body):
                        break
                    out.append((day, page, body))
                else:
                    raise RuntimeError(f"report for {day} did not end within {max_pages} pages")
            yield pd.DataFrame(out, columns=["day", "page", "body"])

    return requests.select("day").mapInPandas(run, REPORT_ROW)


def ingest_reports(requests: DataFrame, transport: Transport, row_schema: str, key: list[str]) -> DataFrame:
    """Flattened report rows, the page overlap removed by ``key``."""
    from pyspark.sql import functions as F
    pages = fetch_pages(requests, transport)
    rows = pages.select("day", F.explode(F.from_json("body", f"array<struct<{row_schema}>>")).alias("r"))
    return rows.select("day", "r.*").dropDuplicates(["day", *key])
