"""Web-server access-log jobs: typed request rows, daily traffic, unique visitors.

Parsing is one JVM regex over the whole line; a line that does not match as a
whole is a reject. Unique visitors use HLL sketches stored per day, so weeks and
the whole span are unions of day sketches, not rescans of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.session import work_dir
from bazaar.sources.sinks import write_partitioned
from bazaar.sources.tables import Tables

# Combined log format plus session cookie and request seconds, local time UTC+8.
LOG_PATTERN = (r'^(\S+) - (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0800\] '
               r'"([A-Z]+) ([^ "]+) HTTP/1\.1" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" "sid=([^"]*)" (\d+\.\d{3})$')


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as (line, log_source) rows, log_source being the file's folder and name."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)$", 1).alias("log_source")))


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed request rows and rejected lines (log_source, line)."""
    def g(i: int):
        return F.regexp_extract("line", LOG_PATTERN, i)

    matched = F.col("line").rlike(LOG_PATTERN)
    local = F.when(matched, F.try_to_timestamp(g(3), F.lit("dd/MMM/yyyy:HH:mm:ss")))
    lines = lines.withColumn("_local", local)
    ok = F.coalesce(matched & F.col("_local").isNotNull(), F.lit(False))
    ts = F.col("_local") - F.expr("INTERVAL 8 HOURS")
    target = g(5)
    parsed = lines.filter(ok).select(
        g(1).alias("ip"),
        F.when(g(2) == "-", F.lit(None)).otherwise(g(2).try_cast("bigint")).alias("member_id"),
        ts.alias("ts"), g(4).alias("method"),
        F.substring_index(target, "?", 1).alias("path"),
        F.when(target.contains("?"), F.regexp_extract(target, r"^[^?]*\?(.*)$", 1))
        .alias("query"),
        g(6).cast("int").alias("status"),
        F.when(g(7) == "-", F.lit(None)).otherwise(g(7).cast("bigint")).alias("bytes"),
        F.when(g(8) == "-", F.lit(None)).otherwise(g(8)).alias("referer"),
        g(9).alias("agent"), g(10).alias("sid"), g(11).cast("double").alias("secs"),
        "log_source", F.to_date(ts).alias("day"))
    rejects = lines.filter(~ok).select("log_source", "line")
    return parsed, rejects


def access_log_parse(spark: SparkSession, logs: str, target: str | None = None) -> DataFrame:
    """Typed request rows of the log files under `logs`, written by UTC day; unparsable lines written to a rejects table."""
    parsed, rejects = parse_lines(read_log_files(spark, logs))
    target = target or work_dir(spark, "access_log_parse")
    write_partitioned(parsed, f"{target}/requests", ["day"])
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    return spark.read.schema(parsed.schema).parquet(f"{target}/requests").select(*parsed.columns)


def traffic_report(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Daily page views, visitors, sessions, bounce rate and conversion rate."""
    parsed, _ = parse_lines(Tables(spark, root).access_lines)
    hits = parsed.filter(~F.col("path").startswith("/static/") & ~F.lower("agent").contains("bot"))
    hits = hits.select("ip", "ts", "method", "path", "day").withColumn("_r", F.monotonically_increasing_id())
    w = Window.partitionBy("ip").orderBy("ts", "_r")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    s = hits.withColumn("_new", F.when(gap.isNull() | (gap > gap_minutes * 60 * 1_000_000), 1).otherwise(0))
    s = s.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = (s.groupBy("ip", "_sid").agg(
        F.min_by("day", F.struct("ts", "_r")).alias("day"), F.count("*").alias("n"),
        F.max((F.col("method") == "POST") & (F.col("path") == "/order/submit")).alias("conv"))
        .groupBy("day").agg(F.count("*").alias("sessions"),
                            F.avg((F.col("n") == 1).cast("double")).alias("bounce_rate"),
                            F.avg(F.col("conv").cast("double")).alias("conversion_rate")))
    daily = hits.groupBy("day").agg(F.sum((F.col("method") == "GET").cast("long")).alias("pv"),
                                    F.countDistinct("ip").alias("uv"))
    out = daily.join(sessions, "day", "left")
    return out.select("day", "pv", "uv", F.coalesce("sessions", F.lit(0)).alias("sessions"),
                      "bounce_rate", "conversion_rate")


def unique_visitors_daily(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Approximate distinct IPs per day, ISO week and whole span, from stored day sketches."""
    parsed, _ = parse_lines(Tables(spark, root).access_lines)
    days = parsed.groupBy("day").agg(F.hll_sketch_agg("ip", 14).alias("sketch"))
    target = target or work_dir(spark, "unique_visitors_daily")
    days.write.mode("overwrite").parquet(f"{target}/day_sketches")
    d = spark.read.parquet(f"{target}/day_sketches").cache()
    per_day = d.select(F.lit("day").alias("grain"), F.col("day").alias("period_start"),
                       F.hll_sketch_estimate("sketch").alias("est_ips"))
    weeks = (d.groupBy(F.date_trunc("week", "day").cast("date").alias("period_start"))
             .agg(F.hll_union_agg("sketch").alias("s"))
             .select(F.lit("week").alias("grain"), "period_start", F.hll_sketch_estimate("s").alias("est_ips")))
    span = d.agg(F.min("day").alias("period_start"), F.hll_union_agg("sketch").alias("s")).select(
        F.lit("all").alias("grain"), "period_start", F.hll_sketch_estimate("s").alias("est_ips"))
    return per_day.unionByName(weeks).unionByName(span)
