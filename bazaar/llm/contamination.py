"""Benchmark contamination, found through a stored positional inverted index.

The index is a table of segments. A segment covers some documents and keeps, for every
distinct word, the ascending positions at which it stands. A phrase is searched from its
rarest words on: their lists, each shifted by the word's place in the phrase, are
intersected until only true occurrences remain. Proximity searches read the same lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.words import ALPHANUMERIC, slices, split_words
from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

WINDOW = 13
"""Words of a benchmark passage that must follow each other in a document to count."""
SEGMENTS_PER_FILE = 16
BLOCK_BYTES = 32 << 20
"""Benchmark text that is searched in one pass over the index."""

SEGMENT_SCHEMA = "doc_ids array<long>, doc_words binary, terms array<binary>, term_ends binary, positions binary"


@dataclass
class Segment:
    """Postings of some documents. Position p + d is that of word p (counted over the whole
    segment) in document d, so neighbouring documents are one position apart."""

    doc_ids: pa.Array
    doc_words: np.ndarray
    terms: pa.Array
    term_ends: np.ndarray
    positions: np.ndarray

    def __post_init__(self):
        self.term_begins = np.concatenate(([0], self.term_ends[:-1])) if len(self.term_ends) else self.term_ends
        self.doc_begins = np.concatenate(([0], np.cumsum(self.doc_words + 1)))

    @classmethod
    def of(cls, doc_ids: pa.Array, texts: pa.Array) -> Segment:
        words = split_words(texts, ALPHANUMERIC)
        codes, terms = words.encoded()
        doc_of = np.repeat(np.arange(len(texts)), words.counts)
        order = np.argsort(codes, kind="stable")
        return cls(doc_ids, words.counts, terms, np.cumsum(np.bincount(codes, minlength=len(terms))),
                   (np.arange(len(codes)) + doc_of)[order])

    @classmethod
    def stored(cls, batch: pa.RecordBatch, row: int) -> Segment:
        numbers = {c: np.frombuffer(batch[c][row].as_py(), dtype="<i4") for c in ("doc_words", "term_ends", "positions")}
        return cls(batch["doc_ids"][row].values, terms=batch["terms"][row].values, **numbers)

    def row(self) -> dict:
        as_bytes = lambda numbers: numbers.astype("<i4").tobytes()
        return {"doc_ids": self.doc_ids.to_pylist(), "doc_words": as_bytes(self.doc_words), "terms": self.terms.to_pylist(),
                "term_ends": as_bytes(self.term_ends), "positions": as_bytes(self.positions)}

    def lookup(self, terms: pa.Array) -> np.ndarray:
        """Index of each word among the segment's terms, -1 where it has none."""
        found = pc.index_in(terms.cast(self.terms.type), value_set=self.terms)
        return pc.fill_null(found, -1).to_numpy(zero_copy_only=False)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.term_begins[term]:self.term_ends[term]]

    def phrases(self, codes: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each run of `length` consecutive codes that occurs: its start and where it occurs."""
        if length > len(codes) or not len(self.terms):
            return
        sizes = np.where(codes < 0, 0, (self.term_ends - self.term_begins)[codes])
        runs = np.lib.stride_tricks.sliding_window_view(sizes, length)
        starts = np.flatnonzero(runs.min(axis=1) > 0)
        rarest_first = np.argsort(runs[starts], axis=1, kind="stable") + starts[:, None]
        pairs: dict[tuple[int, int], np.ndarray] = {}
        for start, order in zip(starts.tolist(), rarest_first.tolist()):
            key = tuple(order[:2])
            if key not in pairs:
                at = self.postings(codes[order[0]]) - order[0]
                pairs[key] = self.followed(at, codes, order[1]) if length > 1 else at
            at = pairs[key]
            for place in order[2:]:
                if not len(at):
                    break
                at = self.followed(at, codes, place)
            if len(at):
                yield start, at + start

    def followed(self, at: np.ndarray, codes: np.ndarray, place: int) -> np.ndarray:
        """Those alignments at which the code of this place stands where it should."""
        listed = self.postings(codes[place])
        found = np.searchsorted(listed, at + place)
        return at[listed[np.minimum(found, len(listed) - 1)] == at + place]

    def near(self, codes: np.ndarray, within: int) -> np.ndarray:
        """First positions of the spans of at most `within` words of one document that hold all codes
        (a code given twice must stand there twice)."""
        if not len(codes) or codes.min() < 0:
            return np.empty(0, np.int64)
        wanted, times = np.unique(codes, return_counts=True)
        at = np.unique(np.concatenate([self.postings(c) for c in wanted]))
        doc = np.searchsorted(self.doc_begins, at, side="right")
        last = np.minimum(at + within, self.doc_begins[np.minimum(doc, len(self.doc_begins) - 1)])
        for code, n in zip(wanted, times):
            listed = self.postings(code)
            enough = np.searchsorted(listed, last) - np.searchsorted(listed, at) >= n
            at, last = at[enough], last[enough]
        return at


def build_index(docs: DataFrame, target: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write the positional index of all documents to target and return it as stored."""

    def segments(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pylist([Segment.of(part["key"], part["text"]).row()], schema=layout)

    layout = pa.schema([("doc_ids", pa.list_(pa.int64())), ("doc_words", pa.binary()), ("terms", pa.list_(pa.binary())),
                        ("term_ends", pa.binary()), ("positions", pa.binary())])
    picked = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    (picked.mapInArrow(segments, SEGMENT_SCHEMA).withColumn("segment", F.expr("uuid()"))
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).parquet(target))
    return docs.sparkSession.read.parquet(target)


def shared_items(index: DataFrame, items: list[tuple[int | None, str | None]]):
    """Ids of the items, their words as numbers and the words so numbered, sent to all executors."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    codes, vocabulary = words.encoded()
    return index.sparkSession.sparkContext.broadcast(
        ([item for item, _ in items], [codes[a:b] for a, b in zip(words.first, words.first[1:])], vocabulary))


def search_phrases(index: DataFrame, items: list[tuple[int | None, str | None]], window: int = WINDOW) -> DataFrame:
    """Occurrences of the items' windows: (segment, doc, items, spans), one row per document hit.

    doc is the document's place in the segment and a span (begin, end) counts words of the
    document. An item of fewer words than a window is searched whole, one without words never.
    """
    shared = shared_items(index, items)

    def search(batches):
        ids, phrases, terms = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment.stored(batch, row)
                codes = segment.lookup(terms)
                hits: dict[int, tuple[set, list]] = {}
                for item, phrase in zip(ids, phrases):
                    length = min(window, len(phrase))
                    if not length:
                        continue
                    for _, at in segment.phrases(codes[phrase], length):
                        docs = np.searchsorted(segment.doc_begins, at, side="right") - 1
                        for doc, begin in zip(docs.tolist(), (at - segment.doc_begins[docs]).tolist()):
                            named, spans = hits.setdefault(doc, (set(), []))
                            named.add(item)
                            spans.append((begin, begin + length))
                yield pa.RecordBatch.from_pylist(
                    [{"segment": batch["segment"][row].as_py(), "doc": doc, "items": [i for i in named if i is not None],
                      "spans": [{"begin": a, "end": b} for a, b in merged(spans)]} for doc, (named, spans) in hits.items()],
                    schema=layout)

    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    layout = pa.schema([("segment", pa.string()), ("doc", pa.int32()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(span))])
    return index.mapInArrow(search, "segment string, doc int, items array<long>, spans array<struct<begin: long, end: long>>")


def search_near(index: DataFrame, items: list[tuple[int | None, str | None]], within: int = WINDOW) -> DataFrame:
    """Where all words of an item stand close together, in any order: (segment, doc, item, begins).

    begins lists the words of the document from which the next `within` words hold the whole
    item, itself being one of its words. An item without words is never found.
    """
    shared = shared_items(index, items)

    def search(batches):
        ids, phrases, terms = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                segment, found = Segment.stored(batch, row), []
                codes = segment.lookup(terms)
                for item, phrase in zip(ids, phrases):
                    at = segment.near(codes[phrase], within)
                    docs = np.searchsorted(segment.doc_begins, at, side="right") - 1
                    hit, first = np.unique(docs, return_index=True)
                    found += [{"segment": batch["segment"][row].as_py(), "doc": doc, "item": item, "begins": begins - segment.doc_begins[doc]}
                              for doc, begins in zip(hit.tolist(), np.split(at, first[1:]))]
                yield pa.RecordBatch.from_pylist(found, schema=layout)

    layout = pa.schema([("segment", pa.string()), ("doc", pa.int32()), ("item", pa.int64()), ("begins", pa.list_(pa.int64()))])
    return index.mapInArrow(search, "segment string, doc int, item long, begins array<long>")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as maximal spans."""
    kept: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if kept and begin <= kept[-1][1]:
            kept[-1] = (kept[-1][0], max(end, kept[-1][1]))
        else:
            kept.append((begin, end))
    return kept


def indexed_documents(index: DataFrame) -> DataFrame:
    """(segment, doc, doc_id, n_words) of every indexed document."""

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch["doc_ids"][row].values
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["segment"][row].as_py()] * len(ids), pa.string()), pa.array(range(len(ids)), pa.int32()), ids,
                     pa.array(np.frombuffer(batch["doc_words"][row].as_py(), "<i4").astype(np.int64))],
                    ["segment", "doc", "doc_id", "n_words"])

    return index.select("segment", "doc_ids", "doc_words").mapInArrow(unpack, "segment string, doc int, doc_id long, n_words long")


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The benchmark's distinct items in lists of at most about BLOCK_BYTES of text."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text or "")
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def covered(spans: Column) -> Column:
    """Number of words inside any of the spans."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda so_far, s: F.struct(
            (so_far["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(so_far["end"], s["begin"]))).alias("n"),
            F.greatest(so_far["end"], s["end"]).alias("end")),
        lambda so_far: so_far["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: its words, those inside any benchmark window, and the items found.

    A document is contaminated if at least a twentieth of its words are hit. Null and empty
    texts have no words and are clean; an item without an id marks words but is not listed.
    """
    index = build_index(docs, f"{work_dir(docs.sparkSession, 'contamination')}/index")
    found = None
    for block in blocks(benchmark):
        hits = search_phrases(index, block, window)
        found = hits if found is None else found.unionByName(hits)
    documents = indexed_documents(index)
    if found is None:
        documents = documents.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<long>")})
    else:
        hit = found.groupBy("segment", "doc").agg(
            covered(F.flatten(F.collect_list("spans"))).alias("n_hit"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
        documents = documents.join(hit, ["segment", "doc"], "left")
    n_hit, items = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<long>"))
    return documents.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def benchmark_proximity(docs: DataFrame, benchmark: DataFrame, within: int = WINDOW) -> DataFrame:
    """Documents that hold all words of a benchmark item close together: (doc_id, item_id, begins), as in search_near."""
    index = build_index(docs, f"{work_dir(docs.sparkSession, 'contamination')}/index")
    found = search_near(index, [], within)
    for block in blocks(benchmark):
        found = found.unionByName(search_near(index, block, within))
    return found.join(indexed_documents(index), ["segment", "doc"]).select("doc_id", F.col("item").alias("item_id"), "begins")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How far each document repeats passages of the benchmark."""
    return benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
