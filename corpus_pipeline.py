"""Prepare a text corpus for training: clean it in stages, then turn it into token ids.

Each stage takes (spark, docs, root) and works on all that the stage before has kept;
`root` holds the tables `labels` and `benchmark`. All stages but the last return rows with
the columns of the documents, whatever these are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import bpe, contamination, near_duplicates, secrets, toxicity
from bazaar.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    score = toxicity.toxicity(docs["text"], *toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return docs.where(score < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat much of a benchmark."""
    key = near_duplicates.text_key(docs["text"])
    found = contamination.benchmark_overlap(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    bad = found.where("contaminated").select(F.col("doc_id").alias("bad")).distinct()
    return docs.join(bad, key == bad["bad"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret and n_chars, if there, counted anew."""
    target = f"{work_dir(spark, 'pipeline')}/scanned"
    secrets.scan(docs).write.parquet(target)
    ratios = secrets.train(spark.read.parquet(target))
    found = secrets.scan(docs.select(F.struct("*").alias("document")), "document", text="document.text")
    found = found.select("document", secrets.all_spans(ratios).alias("spans"))
    text = secrets.redacted(F.col("document.text"), F.col("spans"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*(F.when(F.size("spans") > 0, changed[c]).otherwise(F.col("document")[c]).alias(c) if c in changed
                          else F.col("document")[c].alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, ids): the token ids of each document."""
    return bpe.tokenize(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
