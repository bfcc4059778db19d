"""Table functions for SQL: one row in, many rows out, called laterally.

    register(spark)
    spark.sql("SELECT page_id, s.* FROM pages, LATERAL page_specs(html) s")
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from bazaar.session import ship_by_value
from bazaar.sources.html import parse_page

ship_by_value(__name__)


class PageSpecs:
    """The items of a product page's specification list, numbered from 1, cut at the first full-width colon."""

    def eval(self, html: str):
        for number, item in enumerate(parse_page(html)["specs"], 1):
            name, colon, value = item.partition("：")
            yield number, name.strip(), value.strip() if colon else None


def register(spark: SparkSession) -> None:
    """Make the table functions known to the session's SQL."""
    spark.udtf.register("page_specs", udtf(PageSpecs, returnType="pos int, spec_name string, spec_value string"))
