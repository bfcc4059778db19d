"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

The statistics of a text are transformed and compared with those of its own language and
source; where these are few, with those of its language or of the whole table. Centre and
covariance come from a minimum-covariance-determinant estimate: starting at the medians, the
three quarters of the documents nearest to the centre re-estimate both, until the subset has
settled; junk among the rest cannot shift it. Texts beyond a quantile of the squared Mahalanobis distance are rejected. Everything is made of
Spark SQL functions; a group is only ever aggregated, never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import work_dir

SPACE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED = 10, 20
"""Fixed limits: words, and the percentage of words in repeated windows."""
FEATURES = {
    "length": ("log1p(n_words)", 0.6),
    "word_length": ("log(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.25),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}
"""Transformed statistics, each with the least standard deviation it is given. The floor keeps
a statistic that is zero almost everywhere from rejecting the first text where it is not."""
NEAREST = 0.75
CONSISTENT = 1.41
"""Makes the covariance of the nearest 75 % that of the whole, for five normal variables."""
FURTHEST = 25.74
"""Squared distance beyond which 1 in 10,000 of five normal variables falls."""
STEPS = 4
LEAST_GROUP = 50
"""Documents a group needs for an estimate of its own; smaller ones are judged by that of a wider group."""


def statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of each text: words, their characters, symbols, lines with words, such lines equal to an
    earlier one, and words in windows of five that occur twice or more. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *keep, F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0).alias("lines"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    n = F.size("words")
    hashed = split.select(
        *keep, "word_chars", "n_symbols", n.cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
        .otherwise(F.array().cast("array<long>")).alias("windows"))
    unrepeated = F.size("windows") == F.size(F.array_distinct("windows"))
    ordered = hashed.withColumn("windows", F.when(unrepeated, F.array().cast("array<struct<hash: long, at: int>>")).otherwise(
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    repeated = ordered.withColumn("windows", F.filter("windows", lambda w, i: (
        F.coalesce(F.get("windows", i - 1)["hash"] == w["hash"], F.lit(False))
        | F.coalesce(F.get("windows", i + 1)["hash"] == w["hash"], F.lit(False)))))
    covered = F.aggregate(
        F.array_sort(F.transform("windows", lambda w: w["at"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda so_far, at: F.struct((at + WINDOW).alias("end"), (so_far["n"] + at + WINDOW - F.greatest(at, so_far["end"])).alias("n")),
        lambda so_far: so_far["n"])
    return repeated.withColumn("n_repeat_words", covered.cast("long")).drop("windows")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def measured(stats: DataFrame, shape: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row under its group's centre and Cholesky factor."""
    joined = stats.join(shape, "peers")
    for i, name in enumerate(FEATURES):
        known = sum((F.col(f"l{i}{j}") * F.col(f"y{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y{i}", (F.col(name) - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return joined.withColumn("distance", sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES))), F.lit(0.0)))


def factored(moments: DataFrame) -> DataFrame:
    """Centre m and Cholesky factor l of each group, from its means m and covariances c."""
    p = len(FEATURES)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.select("peers", *(f"m{i}" for i in range(p)), *(f"l{i}{j}" for i in range(p) for j in range(i + 1)))


def group_shapes(stats: DataFrame, folder: str) -> DataFrame:
    """Robust centre and covariance factor of each group of peers, stored below folder."""
    spark, floors = stats.sparkSession, [floor for _, floor in FEATURES.values()]
    group = stats.groupBy("peers")

    def stored(moments: DataFrame, step: int) -> DataFrame:
        factored(moments).write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    spread = group.agg(*(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, name in enumerate(FEATURES)))
    start = spread.select(
        "peers", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(len(floors))),
        *((F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}")
          for i in range(len(floors)) for j in range(i + 1)))
    shape = stored(start, 0)
    for step in range(1, STEPS + 1):
        distances = measured(stats, shape)
        limit = distances.groupBy("peers").agg(F.percentile_approx("distance", NEAREST).alias("limit"))
        nearest = distances.join(limit, "peers").where(F.col("distance") <= F.col("limit"))
        moments = nearest.groupBy("peers").agg(
            *(F.avg(name).alias(f"m{i}") for i, name in enumerate(FEATURES)),
            *((CONSISTENT * F.covar_pop(a, b) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
              for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if j <= i))
        shape = stored(moments, step)
    return shape


def peer_levels(passed: DataFrame) -> DataFrame:
    """By whom each language and source is judged: (lang, source, level), where level 0 is the group
    itself, 1 its language and 2 all documents; the first that has LEAST_GROUP documents, or else the last."""
    groups = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    level = F.when(F.col("n") >= LEAST_GROUP, 0).when(F.col("n_lang") >= LEAST_GROUP, 1).otherwise(2)
    return groups.join(languages, "lang").select("lang", "source", level.alias("level"))


def compared(passed: DataFrame, folder: str) -> DataFrame:
    """The rows with their distance from their peers."""
    spark = passed.sparkSession
    peer_levels(passed).write.parquet(f"{folder}/levels")
    levels = spark.read.parquet(f"{folder}/levels")
    found = passed.withColumn("distance", F.lit(0.0)).limit(0)
    for level in sorted(row.level for row in levels.select("level").distinct().collect()):
        here = levels.where(F.col("level") == level).drop("level")
        peers = F.struct(*(F.col(c) if i + level < 2 else F.lit("").alias(c) for i, c in enumerate(("lang", "source")))).alias("peers")
        own = passed.join(here, ["lang", "source"])
        known = (own, passed.join(here.select("lang").distinct(), "lang", "left_semi"), passed)[level]
        shape = group_shapes(known.select("*", peers), f"{folder}/{level}")
        found = found.unionByName(measured(own.select("*", peers), shape).select(*found.columns))
    return found


def judged(docs: DataFrame) -> DataFrame:
    """Per document row: its statistics, whether a fixed limit fails it, and whether it is kept.

    A null language or source counts as an empty one."""
    spark = docs.sparkSession
    folder = work_dir(spark, "quality")
    named = docs.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    counted = statistics(named, "doc_id", "lang", "source").withColumn("base_failed", base_failed())
    counted.write.parquet(f"{folder}/statistics")
    stats = spark.read.parquet(f"{folder}/statistics")
    passed = stats.where(~F.col("base_failed")).select("*", *(F.expr(value).alias(name) for name, (value, _) in FEATURES.items()))
    verdict = compared(passed, f"{folder}/shapes").select(*stats.columns, (F.col("distance") <= FURTHEST).alias("kept"))
    return verdict.unionByName(stats.where("base_failed").withColumn("kept", F.lit(False)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdicts of all documents."""
    return judged(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
