"""Competitor crawl jobs: typed price table, link frontier, specification rows, price changes.

Pages are reduced before parsing where the job allows it (latest fetch per
canonical URL), so the Python parse runs once per needed page; everything
else is Spark SQL over the parsed fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions import tables as table_functions
from bazaar.operators.relational import latest_per_key, trim_ws
from bazaar.session import work_dir
from bazaar.sources.html import canonical_url, extract_pages, price_value, resolve_links_udf
from bazaar.sources.tables import Tables

RIVAL_HOST = "rival-mall.example"


def fetched_ok(pages: DataFrame) -> DataFrame:
    """Successful fetches with content, with their canonical URL."""
    return (pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))
            .withColumn("curl", canonical_url(F.col("url"))))


def crawl_goods_extract(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest successful fetch per canonical URL as a typed price row; pages lacking title or price quarantined."""
    pages = fetched_ok(Tables(spark, root).crawled_pages)
    latest = latest_per_key(pages.select("curl", "fetched_ts", "page_id", "html"), ["curl"],
                            ["fetched_ts", "page_id"])
    parsed = extract_pages(latest.select("page_id", "html"))
    out = (latest.select("curl", "page_id", "fetched_ts").join(parsed, "page_id")
           .select(F.col("curl").alias("url"), "page_id", "fetched_ts",
                   F.col("sku").try_cast("bigint").alias("sku"),
                   F.when(trim_ws("title") != "", trim_ws("title")).alias("title"),
                   price_value(F.col("price_text")).alias("price"), F.col("n_links").cast("int")))
    target = target or work_dir(spark, "crawl_goods_extract")
    out.write.mode("overwrite").parquet(f"{target}/prices")
    table = spark.read.schema(out.schema).parquet(f"{target}/prices")
    reason = F.array_compact(F.array(F.when(F.col("title").isNull(), F.lit("missing_title")),
                                     F.when(F.col("price").isNull(), F.lit("missing_price"))))
    (table.withColumn("reasons", reason).filter(F.size("reasons") > 0)
     .write.mode("overwrite").parquet(f"{target}/rejects"))
    return table


def crawl_frontier(spark: SparkSession, root: str, host: str = RIVAL_HOST) -> DataFrame:
    """Product URLs linked from fetched pages but never crawled, with in-link counts."""
    allp = Tables(spark, root).crawled_pages
    src = allp.filter(F.col("http_status") == 200).withColumn("curl", canonical_url(F.col("url")))
    parsed = extract_pages(src.select("page_id", "html"))
    links = (src.select("page_id", "url", "curl", "fetched_ts").join(parsed.select("page_id", "hrefs"), "page_id")
             .select("curl", "fetched_ts", F.explode(resolve_links_udf(F.col("url"), F.col("hrefs"))).alias("link")))
    links = links.filter(F.regexp_extract("link", r"^https?://([^/]*)", 1) == host)
    known = allp.select(canonical_url(F.col("url")).alias("link")).distinct()
    fresh = links.join(known, "link", "left_anti")
    return (fresh.groupBy(F.col("link").alias("url"))
            .agg(F.countDistinct("curl").alias("in_links"), F.min("fetched_ts").alias("first_seen")))


def page_spec_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per specification item of every fetched product page."""
    pages = Tables(spark, root).crawled_pages.filter(F.col("http_status") == 200)
    parsed = extract_pages(pages.select("page_id", "html"))
    items = parsed.select("page_id", F.posexplode("specs").alias("i", "item"))
    name = F.when(F.col("item").contains("："), F.substring_index("item", "：", 1)).otherwise(F.col("item"))
    value = F.when(F.col("item").contains("："),
                   F.expr("substring(item, instr(item, '：') + 1)"))
    return items.select("page_id", (F.col("i") + 1).cast("int").alias("pos"),
                        trim_ws(name).alias("spec_name"), trim_ws(value).alias("spec_value"))


def competitor_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price changes between successive successful fetches of the same canonical URL."""
    pages = fetched_ok(Tables(spark, root).crawled_pages)
    parsed = extract_pages(pages.select("page_id", "html"))
    f = (pages.select("page_id", "curl", "fetched_ts").join(parsed.select("page_id", "price_text"), "page_id")
         .withColumn("price", price_value(F.col("price_text"))))
    w = Window.partitionBy("curl").orderBy("fetched_ts", "page_id")
    f = f.withColumn("prev_price", F.lag("price").over(w))
    ch = f.filter(F.col("price").isNotNull() & F.col("prev_price").isNotNull()
                  & (F.col("price") != F.col("prev_price")))
    change = (F.col("price") - F.col("prev_price")).cast("decimal(13,2)")
    return ch.select(F.col("curl").alias("url"), "page_id", "fetched_ts", "prev_price", "price",
                     change.alias("change"),
                     F.when(F.col("prev_price") == 0, F.lit(None))
                     .otherwise(change.cast("double") / F.col("prev_price").cast("double")).alias("pct"))


SPEC_SUMMARY = """
SELECT s.spec_name, count(DISTINCT p.page_id) AS pages, count(DISTINCT s.spec_value) AS spec_values
FROM {pages} p, LATERAL page_specs(p.html) s
WHERE p.http_status = 200 AND s.spec_value IS NOT NULL
GROUP BY s.spec_name"""


def competitor_spec_summary(spark: SparkSession, root: str) -> DataFrame:
    """Which specifications competitors list: per name, the pages that have it and the values it takes."""
    table_functions.register(spark)
    return spark.sql(SPEC_SUMMARY, pages=Tables(spark, root).crawled_pages)
