"""Toxicity scores by weak supervision.

Words (a lexicon) and word beginnings (patterns) that stand out in toxic examples become
voters. A generative label model explains their votes by one hidden label: each voter has
an accuracy (so do the annotators, whose labels are one vote of many), and a tree of the strongest correlations keeps voters that fire together from
counting twice. A linear classifier is trained on the model's posterior labels and scores
all texts.

Only a bounded number of labelled texts is used for fitting (FIT_ROWS, chosen by a hash of
the id); scoring covers every text. Language, source and id are never inputs of a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import ALPHANUMERIC, slices, split_words
from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

FIT_ROWS = 50_000
STEMS = (4, 5, 6, 7)
"""Lengths, in bytes, of the word beginnings that count as patterns."""
LEAST_TOXIC = 5
"""Toxic examples that a word or beginning must occur in to vote."""
LEAST_LIFT = 4.0
MOST_VOTERS, MOST_FEATURES = 64, 1_000
THRESHOLD = 0.3


def readings(term: bytes) -> list[bytes]:
    """The features a word carries: itself, and its beginnings marked by a star."""
    return [term, *(term[:n] + b"*" for n in STEMS if len(term) >= n)]


def wider(feature: bytes) -> bytes:
    """The next more general reading of a word or beginning."""
    return feature[:-2] + b"*" if feature.endswith(b"*") else feature[:STEMS[-1]] + b"*"


def present(texts: pa.Array, features: dict[bytes, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Distinct pairs (text, feature) of a column; without given features all that occur are named."""
    words = split_words(texts, ALPHANUMERIC)
    codes, terms = words.encoded()
    named: dict[bytes, int] = {} if features is None else features
    carriers, carried = [], []
    for code, term in enumerate(terms.to_pylist()):
        for feature in readings(term):
            index = named.setdefault(feature, len(named)) if features is None else named.get(feature)
            if index is not None:
                carriers.append(code)
                carried.append(index)
    carriers, carried = np.array(carriers, np.int64), np.array(carried, np.int64)
    begin = np.searchsorted(carriers, np.arange(len(terms) + 1))
    times = np.diff(begin)[codes]
    at = np.repeat(begin[:-1][codes] - np.cumsum(times) + times, times) + np.arange(times.sum())
    doc = np.repeat(np.repeat(np.arange(len(texts)), words.counts), times)
    pairs = np.unique(doc * max(1, len(named)) + carried[at])
    return pairs // max(1, len(named)), pairs % max(1, len(named)), list(named)


def examples(docs: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """At most FIT_ROWS distinct labelled texts outside the held-out quarter, stored at target."""
    chosen = (labels.select(F.col("doc_id").alias("id"), "toxic").where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
              .groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS))
    (docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")
     .groupBy(F.xxhash64("text")).agg(F.max_by("text", "id").alias("text"), F.max("toxic").alias("toxic"))
     .select("text", "toxic").write.parquet(target))
    return docs.sparkSession.read.parquet(target)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def occurrences(sample: DataFrame, features: dict[bytes, int] | None = None) -> DataFrame:
    """Number of the sample's texts with each feature."""

    def count(batches):
        for part in (part for batch in batches for part in slices(batch, "text")):
            _, found, names = present(part["text"], features)
            n = np.bincount(found, minlength=len(names))
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in used], pa.binary()), pa.array(n[used])], ["feature", "n"])

    return sample.select("text").mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def mine(sample: DataFrame, n_toxic: int, n_clean: int) -> list[bytes]:
    """The features most typical of toxic examples, the strongest first."""
    toxic = {r.feature: r.n for r in occurrences(sample.where("toxic = 1")).where(F.col("n") >= LEAST_TOXIC).collect()}
    clean = {r.feature: r.n for r in occurrences(sample.where("toxic = 0"), {f: i for i, f in enumerate(toxic)}).collect()}
    share = n_toxic / max(1, n_toxic + n_clean)
    surprise, implied = {}, {(wider(feature), n) for feature, n in toxic.items()}
    for feature, n in toxic.items():
        other = clean.get(feature, 0)
        if (feature, n) in implied:  # a longer beginning or a word says the same
            continue
        if n / max(1, n_toxic) >= LEAST_LIFT * other / max(1, n_clean):
            surprise[feature] = (n - share * (n + other)) / np.sqrt((n + other) * share * (1 - share) + 1e-9)
    return sorted(surprise, key=lambda f: (-surprise[f], f))[:MOST_FEATURES]


def correlation_tree(votes: np.ndarray, weight: np.ndarray) -> list[int]:
    """Each voter's strongest correlated predecessor given the label (-1 for the first): the maximum
    spanning tree over conditional mutual information."""
    voters = votes.shape[1]
    shared = np.zeros((voters, voters))
    for w in (weight, 1 - weight):
        total = w.sum() + 4
        both = (votes * w[:, None]).T @ votes + 1
        one = np.diag(both) + 1
        for a, b, cell in ((one, one, both), (one, total - one, one[:, None] - both),
                           (total - one, one, one[None, :] - both), (total - one, total - one, total - one[:, None] - one[None, :] + both)):
            cell = np.maximum(cell, 1e-3)
            shared += cell * np.log(cell * total / np.maximum(np.outer(a, b), 1e-3))
    parent, best, via = [-1] * voters, np.full(voters, -np.inf), np.full(voters, -1)
    joined = np.zeros(voters, bool)
    for _ in range(voters):
        new = int(np.argmax(np.where(joined, -np.inf, np.where(np.isinf(best) & ~joined, -1e300, best))))
        joined[new], parent[new] = True, int(via[new])
        closer = ~joined & (shared[new] > best)
        best[closer], via[closer] = shared[new][closer], new
    return parent


def posterior_labels(votes: np.ndarray, annotated: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability of the hidden toxic label of each row of 0/1 votes, by expectation maximisation.

    The annotators' 0/1 label is one more voter, apart from the tree, and gives the first guess.
    """
    belief = np.where(annotated > 0, 0.99, 0.001)
    if not votes.size:
        return belief
    parent = correlation_tree(votes, belief)
    given = np.stack([votes[:, p] if p >= 0 else np.zeros(len(votes)) for p in parent], axis=1)
    for _ in range(rounds):
        evidence = []
        for w in (belief, 1 - belief):
            said_toxic = ((annotated * w).sum() + 0.05) / (w.sum() + 1)
            score = np.log(w.sum() + 1) + np.where(annotated > 0, np.log(said_toxic), np.log1p(-said_toxic))
            for state in (0, 1):
                at = given == state
                seen = (at * w[:, None]).sum(axis=0)
                rate = ((votes * at * w[:, None]).sum(axis=0) + 0.05) / (seen + 1)
                score += (at * np.where(votes > 0, np.log(rate), np.log1p(-rate))).sum(axis=1)
            evidence.append(score)
        belief = 1 / (1 + np.exp(np.clip(evidence[1] - evidence[0], -50, 50)))
    return belief


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[bytes, float], float]:
    """Weights of the features, and the intercept. Without toxic examples no text is toxic."""
    spark = docs.sparkSession
    sample = examples(docs, labels, f"{work_dir(spark, 'toxicity')}/examples")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    features = mine(sample, sizes.get(1, 0), sizes.get(0, 0))
    if not features:
        return {}, -10.0
    index = {f: i for i, f in enumerate(features)}

    def voted(batches):
        for part in (part for batch in batches for part in slices(batch, "text")):
            doc, found, _ = present(part["text"], index)
            begin = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part["toxic"], pa.ListArray.from_arrays(pa.array(begin), pa.array(found))], ["toxic", "found"])

    rows = sample.select(F.col("toxic").cast("int"), "text").mapInArrow(voted, "toxic int, found array<long>").collect()
    votes = np.zeros((len(rows), min(MOST_VOTERS, len(features))))
    for i, row in enumerate(rows):
        votes[i, [f for f in row.found if f < votes.shape[1]]] = 1
    belief = posterior_labels(votes, np.array([row.toxic for row in rows]))
    soft = [(SparseVector(len(features), row.found, [1.0] * len(row.found)), label, float(weight))
            for row, p in zip(rows, belief) for label, weight in ((1.0, p), (0.0, 1 - p)) if weight > 1e-6]
    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType())])
    model = LogisticRegression(weightCol="weight", regParam=1e-5, elasticNetParam=0.5, standardization=False).fit(
        spark.createDataFrame(soft, schema).coalesce(8))
    return {f: float(w) for f, w in zip(features, model.coefficients) if w}, float(model.intercept)


def toxicity(text: Column, weights: dict[bytes, float], intercept: float) -> Column:
    """Probability that a text is toxic; that of an empty or null text follows from the intercept alone."""
    index, values = {f: i for i, f in enumerate(weights)}, np.array(list(weights.values()))

    def score(texts: pa.Array) -> pa.Array:
        totals = [np.empty(0)]
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            doc, found, _ = present(part["text"], index)
            totals.append(np.bincount(doc, weights=values[found] if len(found) else None, minlength=part.num_rows) + intercept)
        return pa.array(1 / (1 + np.exp(-np.concatenate(totals))))

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    score = toxicity(F.col("text"), *train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
