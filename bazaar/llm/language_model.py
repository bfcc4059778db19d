"""A hidden Markov language model of the corpus, and exact likelihoods under it.

Words are counted over all training documents. Those seen often enough to learn from are
symbols of their own, however many there are; rarer ones share one symbol and are told apart by their counts, so every word has a
probability. Baum-Welch trains the latent states: each partition runs forward and backward
over its documents, and only its expected counts are added up. A document's likelihood is
that of its whole word sequence, by the scaled forward recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.words import slices, split_words
from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

END = b""
"""Stands for the end of a document; no word is empty."""
STATES = 8
LEAST_COUNT = 8
"""Occurrences from which a word has emissions of its own."""
COUNTED = 100_000
"""Most frequent words whose counts every task holds, besides those of LEAST_COUNT; counts of rarer ones are joined."""
SMOOTHING = 0.1
PIECE = 64
"""Words of a training sequence; longer documents are cut for training, never for scoring."""
START_WORDS, START_ROUNDS, ROUNDS = 400_000, 25, 2
"""The states first take shape on a sample of this size; then come rounds over all documents."""


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts, document ends included."""

    def count(batches):
        for batch in batches:
            codes, terms = split_words(batch["text"]).encoded()
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([terms.cast(pa.binary()), pa.array([END], pa.binary())]),
                                              pa.array(np.append(np.bincount(codes, minlength=len(terms)), batch.num_rows))], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counted: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """All words of LEAST_COUNT and at most COUNTED if there are fewer, the most frequent first, and their
    counts. The least count is read off a small histogram, so no task sorts the vocabulary."""
    level = F.floor(16 * F.log2("count")).cast("int")
    least, found = 10_000, 0
    for row in counted.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        found += row.n
        if found > COUNTED:
            break
        least = row.level
    top = counted.where((level >= least) | (F.col("count") >= LEAST_COUNT)).select("word", "count").toArrow()
    top = top.sort_by([("count", "descending"), ("word", "ascending")]).combine_chunks()
    return pa.array(top["word"].to_pylist(), pa.binary()), top["count"].to_numpy()


@dataclass
class Model:
    """Start, transition and emission probabilities; emission has a row per symbol."""

    start: np.ndarray
    steps: np.ndarray
    emission: np.ndarray

    @classmethod
    def guess(cls, counts: np.ndarray, seed: int = 5) -> Model:
        random = np.random.default_rng(seed)
        emission = counts[:, None] * random.uniform(0.5, 1.5, (len(counts), STATES))
        steps = np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), steps, emission / emission.sum(axis=0))

    @classmethod
    def fitted(cls, start: np.ndarray, steps: np.ndarray, emission: np.ndarray, prior: np.ndarray) -> Model:
        """From expected counts. The overall word distribution counts as one more word of each state."""
        start, steps, emission = start + 0.1, steps + 0.1, emission + prior[:, None]
        emission /= emission.sum(axis=0)
        return cls(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emission)

    def forward(self, symbols: np.ndarray, begin: np.ndarray, length: np.ndarray, keep: bool = False):
        """Log-likelihood of each sequence. Sequences must come longest first: those still running
        at a step are then the first ones. With keep, also the scaled states and scales of all steps."""
        total, state = np.zeros(len(begin)), None
        states, scales = [], []
        for t in range(int(length[0]) if len(length) else 0):
            running = int(np.searchsorted(-length, -t, side="left"))
            before = np.broadcast_to(self.start, (running, STATES)) if state is None else state[:running] @ self.steps
            state = before * self.emission[symbols[begin[:running] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:running] += np.log(scale)
            if keep:
                states.append(state)
                scales.append(scale)
        return (total, states, scales) if keep else total

    def expected(self, symbols: np.ndarray, begin: np.ndarray, length: np.ndarray, first: np.ndarray):
        """Baum-Welch counts of starts (of sequences marked first), transitions and emissions."""
        _, states, scales = self.forward(symbols, begin, length, keep=True)
        steps, seen, weights = np.zeros((STATES, STATES)), [], []
        after = np.ones((0, STATES))
        for t in range(len(states) - 1, -1, -1):
            running = len(states[t])
            later = np.ones((running, STATES))
            if len(after):
                later[:len(after)] = after @ self.steps.T
                steps += self.steps * (states[t][:len(after)].T @ after)
            share = states[t] * later
            seen.append(symbols[begin[:running] + t])
            weights.append(share)
            after = self.emission[seen[-1]] * later / scales[t][:, None]
        seen, weights = np.concatenate(seen), np.concatenate(weights)
        emission = np.stack([np.bincount(seen, weights[:, s], len(self.emission)) for s in range(STATES)], axis=1)
        return (weights[-len(begin):] * first[:, None]).sum(axis=0), steps, emission


def pieces(length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents laid end to end into training sequences, longest first: begin, length, whether it opens a document."""
    begin = np.cumsum(length) - length
    parts = -(-length // PIECE)
    doc = np.repeat(np.arange(len(length)), parts)
    nth = np.arange(len(doc)) - (np.cumsum(parts) - parts)[doc]
    size = np.minimum(PIECE, length[doc] - nth * PIECE)
    order = np.argsort(-size, kind="stable")
    return (begin[doc] + nth * PIECE)[order], size[order], (nth == 0)[order]


def encode(docs: DataFrame, words: pa.Array, counts: np.ndarray, other: int, target: str) -> DataFrame:
    """Store each document as symbols, with the counts its score needs. Words from number `other` on share that symbol.

    known_log sums log10(count + 0.1) over words with a count at hand, other_log the same over
    those of them that share a symbol; `rare` lists the words whose counts must be joined.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, counts))

    def encoded(batches):
        words, counts = shared.value
        logs = np.append(np.log10(counts + SMOOTHING), 0.0)
        end = pc.index(words, pa.scalar(END, words.type)).as_py()
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part["text"])
                codes, terms = found.encoded()
                at = pc.fill_null(pc.index_in(terms.cast(words.type), value_set=words), len(words)).to_numpy(zero_copy_only=False)[codes]
                at = np.insert(at, found.first[1:], end)
                first = found.first + np.arange(len(found.first))
                doc = np.repeat(np.arange(part.num_rows), np.diff(first))
                symbols = np.minimum(at, other).astype("<u4")
                rare = at == len(words)
                spelled = found.values.filter(pa.array(np.delete(rare, first[1:] - 1))).cast(pa.binary())
                sums = lambda chosen: pa.array(np.bincount(doc, logs[at] * chosen, part.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(np.diff(first)), pa.array(np.bincount(doc, ~rare, part.num_rows).astype(np.int64)),
                     sums(True), sums((symbols == other)), pa.array(np.bincount(doc, symbols == other, part.num_rows).astype(np.int64)),
                     pa.array([symbols[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[rare], np.arange(part.num_rows + 1)).astype(np.int32)), spelled)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "known_log", "other_log", "n_other", "symbols", "rare"])

    (docs.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out"))
     .mapInArrow(encoded, "doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, other_log double, "
                          "n_other long, symbols binary, rare array<binary>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(target))
    shared.destroy()
    return docs.sparkSession.read.parquet(target)


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all documents end to end, and the documents' lengths."""
    found = [np.frombuffer(x.as_py(), "<u4") for x in column]
    return np.concatenate(found) if found else np.empty(0, "<u4"), np.array([len(x) for x in found], np.int64)


def train(encoded: DataFrame, prior: np.ndarray) -> Model:
    """Baum-Welch: the states form on a bounded sample, then every training document counts in each round."""
    learnt = encoded.where(~F.col("held_out")).select("symbols", "n_tokens")
    tokens = learnt.agg(F.sum("n_tokens")).first()[0] or 0
    share = min(1.0, START_WORDS / max(1, tokens))
    sample, total = [], 0
    for row in learnt.sample(share, seed=3).select("symbols").toLocalIterator():
        sample.append(row.symbols)
        total += len(row.symbols) // 4
        if total > 2 * START_WORDS:
            break
    model = Model.guess(prior)
    if not tokens:
        return model
    symbols, length = sequences(pa.array([bytes(s) for s in sample], pa.binary()))
    for _ in range(START_ROUNDS if sample else 0):
        model = Model.fitted(*model.expected(symbols, *pieces(length)), prior)
    del sample, symbols
    for _ in range(ROUNDS):
        model = Model.fitted(*expected_counts(learnt, model), prior)
    return model


def expected_counts(documents: DataFrame, model: Model):
    """Baum-Welch counts over all documents: added up within each partition, then across them."""
    shared = documents.sparkSession.sparkContext.broadcast((model.start, model.steps, model.emission))
    size = len(model.emission)

    def count(batches):
        model = Model(*shared.value)
        total = np.zeros((size + STATES + 1, STATES))
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                symbols, length = sequences(batch["symbols"].slice(begin, 1000))
                seen, symbols = np.unique(symbols, return_inverse=True)
                start, steps, emission = Model(model.start, model.steps, model.emission[seen]).expected(symbols, *pieces(length))
                total[seen] += emission
                total[size:] += np.concatenate([steps, start[None]])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, s]) for s in range(STATES))],
                                         ["entry", *(f"s{s}" for s in range(STATES))])

    columns = [f"s{s}" for s in range(STATES)]
    added = (documents.select("symbols").mapInArrow(count, "entry long, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("entry").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
    shared.destroy()
    total = np.zeros((size + STATES + 1, STATES))
    for batch in added.to_batches():
        for s, column in enumerate(columns):
            total[batch["entry"].to_numpy(), s] = batch[column].to_numpy()
    return total[-1], total[size:-1], total[:size]


def likelihoods(encoded: DataFrame, model: Model) -> DataFrame:
    """(row, log10 probability of the document's whole symbol sequence)."""
    shared = encoded.sparkSession.sparkContext.broadcast((model.start, model.steps, model.emission))

    def score(batches):
        model = Model(*shared.value)
        for batch in batches:
            symbols, length = sequences(batch["symbols"])
            order = np.argsort(-length, kind="stable")
            total = np.empty(len(length))
            total[order] = model.forward(symbols, (np.cumsum(length) - length)[order], length[order]) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(total)], ["row", "sequence_log"])

    return encoded.select("row", "symbols").mapInArrow(score, "row long, sequence_log double")


def scored(docs: DataFrame) -> DataFrame:
    """Per document row: tokens, those known from training, log10 probability under single words
    (base_score) and under the hidden Markov model (score). An empty or null text is just its end."""
    spark = docs.sparkSession
    folder = work_dir(spark, "language_model")
    count_words(docs.where(~held_out(F.col("doc_id")))).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    total, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top, times = most_frequent(counted.where(F.col("word") != F.lit(END)))
    ends = counted.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    words, counts = pa.concat_arrays([pa.array([END], pa.binary()), top]), np.append(float(ends), times)
    own = 1 + int((times >= LEAST_COUNT).sum())
    encoded = encode(docs, words, counts, own, f"{folder}/encoded")

    smoothed = total + SMOOTHING * (distinct + 1)
    prior = counts[:own] + SMOOTHING
    others = max(smoothed - prior.sum(), SMOOTHING)
    model = train(encoded, np.append(prior, others) / smoothed)

    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counted, "word", "left")
            .groupBy("row").agg(F.count("count").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_log")))
    joined = likelihoods(encoded, model).join(encoded.drop("symbols", "rare"), "row").join(rare, "row", "left").na.fill(0, ["rare_known", "rare_log"])
    return joined.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") - never_ended(ends) + F.col("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") + F.col("rare_log") - F.col("n_tokens") * float(np.log10(smoothed))).alias("base_score"),
        (F.col("sequence_log") + F.col("other_log") + F.col("rare_log") - F.col("n_other") * float(np.log10(others))).alias("score"))


def never_ended(ends: int) -> Column:
    """One unknown token, the end, per document if there was no training document."""
    return F.lit(0 if ends else 1).cast("long")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learnt from nine tenths of them."""
    return scored(spark.read.parquet(f"{root}/documents.parquet"))
