"""Near-duplicate documents: an n-gram Jaccard join as a blocked sparse matrix product.

A document is the set of its distinct five-word shingles; two documents link when their
sets have a Jaccard similarity of at least 0.8. The product of the document-by-shingle
matrix with its transpose holds all overlap counts. It is computed only in those blocks
that can hold a link:

1. Documents with equal sets become one row of the matrix.
2. Two linked sets must share a fifteenth of their shingles among the first 27 % of both, in
   any common order (a bound that follows from their sizes). Rows that find fewer shingles of
   others there are discarded. Of the rest, pairs that share half as many rare shingles form groups,
   and so do rows that hold more than half as many frequent ones and share one of the first of those,
   directly or through others. All links are inside groups.
3. Groups are multiplied block by block. Overlap counts are accumulated per pair, pairs
   below the bound their sizes imply are dropped, and only the links that connect
   something new leave the task. A group beyond BLOCK_SHINGLES is cut into parts, of which
   two make a block.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.words import Words, slices, split_words
from bazaar.operators.graph import connected_components
from bazaar.session import cut_lineage, ship_by_value, work_dir

ship_by_value(__name__)

SHINGLE = 5
SIMILARITY = 80
"""In percent."""
BLOCK_SHINGLES = 1_000_000
ORDER_TIMES, ORDER_SHARE = 4, 20_000
"""The order is learnt from all documents: shingles of frequent words come after those of rare ones,
and widespread shingles come last. What recurs among neighbouring documents is counted, and frequent from
ORDER_TIMES finds on, and from one in ORDER_SHARE documents on, which bounds their number. This keeps
chance matches and widespread passages from tying groups together; the links are the same in any order."""
FEWEST = f"(({SIMILARITY} * n_shingles + 99) div 100 + 14) div 15"
"""surely_shared(least_size(n_shingles)) in SQL."""
RARE = 8
"""Rows up to which all pairs that share a shingle are counted; longer lists are tied as a whole."""
FILTER_BITS = 1 << 26
EXPANSION = 1_000_000
"""Overlap increments that a task holds at a time."""


class Order(NamedTuple):
    """Ascending hashes of frequent words, how frequent each is, and ascending widespread shingles."""

    words: np.ndarray
    frequency: np.ndarray
    widespread: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a column, their index among the distinct ones, and the hashes of those."""
    words = split_words(texts)
    codes, terms = words.encoded()
    return words, codes, np.array([xxhash.xxh3_64_intdigest(t) for t in terms.to_pylist()], np.uint64)


def looked_up(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index of each value in an ascending table, -1 where it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def shingle_sets(texts: pa.Array, order: Order | None = None, found: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct shingles as ascending 64-bit hashes, end to end, where each text begins,
    and the shingles' ranks in the given order.

    A text of fewer words than a shingle has its whole word sequence as its only one.
    `found` are the texts' hashed words, if known.
    """
    words, codes, hashes = found or hashed_words(texts)
    hashed = hashes[codes]
    common = np.zeros(len(hashes), np.int64) if order is None else np.append(order.frequency, 0)[looked_up(hashes, order.words)]
    counts = words.counts
    windows = np.maximum(counts - SHINGLE + 1, (counts > 0).astype(counts.dtype))
    doc = np.repeat(np.arange(len(texts)), windows)
    start = words.first[:-1][doc] + np.arange(len(doc)) - (np.cumsum(windows) - windows)[doc]
    value = np.minimum(counts, SHINGLE)[doc].astype(np.uint64)
    padded, rank = np.append(hashed, np.zeros(SHINGLE, np.uint64)), np.zeros(len(doc), np.int64)
    frequency = np.append(common[codes], np.zeros(SHINGLE, np.int64))
    for place in range(SHINGLE):
        inside = place < counts[doc]
        rank += np.where(inside, frequency[start + place], 0)
        word = np.where(inside, padded[start + place], np.uint64(0))
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + word)
    ascending = np.lexsort((value, doc))
    value, doc, rank = value[ascending], doc[ascending], rank[ascending]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    value, doc, rank = value[new], doc[new], rank[new]
    if order is not None:
        rank[looked_up(value, order.widespread) >= 0] += 1_000_000
    return value, np.searchsorted(doc, np.arange(len(texts) + 1)), rank


def least_overlap(size: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | int:
    """Shared shingles that two sets of these sizes need for the similarity."""
    return -(-SIMILARITY * (size + other) // (100 + SIMILARITY))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def least_size(size):
    """Size of the smallest set that can link with one of this size; also the least that the two share."""
    return -(-SIMILARITY * size // 100)


def surely_shared(size):
    """Shingles that a set must share with a partner at least as large among the first of both.

    Two sets that share all but d shingles of one share k of its first d + k."""
    return -(-size // 15)


def lists(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))


def learn_order(docs: DataFrame) -> Order:
    """Frequencies of words, and shingles of many documents."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                found = hashed_words(part["text"])
                words, (shingles, times) = np.bincount(found[1], minlength=len(found[2])), np.unique(shingle_sets(part["text"], found=found)[0], return_counts=True)
                hashes, n = np.append(found[2], shingles), np.append(words, times)
                again = n > 1
                yield pa.RecordBatch.from_arrays([pa.array((np.arange(len(n)) < len(words))[again]), pa.array(hashes[again].view(np.int64)), pa.array(n[again])],
                                                 ["word", "hash", "n"])

    counted = docs.select("text").mapInArrow(count, "word boolean, hash long, n long").groupBy("word", "hash").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= max(ORDER_TIMES, docs.count() // ORDER_SHARE)).toPandas()
    found["hash"] = found["hash"].to_numpy(np.int64).view(np.uint64)
    words = found[found["word"]].sort_values("hash")
    return Order(words["hash"].to_numpy(), (8 * np.log2(words["n"].to_numpy(float))).astype(np.int64), np.sort(found["hash"][~found["word"]].to_numpy()))


def sketch(docs: DataFrame, target: str) -> DataFrame:
    """Store per document row: id, set size, digest of the set, and the shingles one of which any partner shares."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(learn_order(docs)))

    def sketches(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                values, begin, rank = shingle_sets(part["text"], Order(*shared.value))
                size = np.diff(begin)
                digests = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(begin, begin[1:])]
                doc = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((rank, doc))
                first = size - least_size(size) + surely_shared(size)
                kept = order[np.arange(len(order)) - begin[:-1][doc] < first[doc]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(size, pa.int64()), pa.array(digests, pa.binary()),
                     lists(values[kept], np.concatenate(([0], np.cumsum(first))))],
                    ["doc_id", "text_key", "n_shingles", "set", "first"])

    (docs.select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
     .mapInArrow(sketches, "doc_id long, text_key long, n_shingles long, set binary, first array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(target))
    return docs.sparkSession.read.parquet(target)


def filter_of(keys: DataFrame, key: str) -> np.ndarray:
    """A bit map of FILTER_BITS hashed keys: a bounded hint that keeps most other rows out of a shuffle."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 32)
    words = keys.groupBy(F.shiftright(bit, 5).alias("at")).agg(F.bit_or(flag).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[[row["at"] for row in words]] = [row["bits"] for row in words]
    return bits


def may_be_in(key: Column, bits: np.ndarray, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(bits)

    def test(hashed: pa.Array) -> pa.Array:
        bit = hashed.to_numpy(zero_copy_only=False) % FILTER_BITS
        return pa.array((shared.value[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1)

    return F.arrow_udf(test, "boolean")(F.xxhash64(key))


def frequent_first(listed: DataFrame) -> DataFrame:
    """Of (row, fewest, place, shingle), the shingles one of which two rows share if they share more than fewest / 2.

    Rows with no more than that many have none."""
    own = Window.partitionBy("row")
    return (listed.withColumn("held", F.count("*").over(own)).where("2 * held > fewest")
            .withColumn("at", F.row_number().over(own.orderBy("place"))).where("at <= held - fewest div 2").select("row", "shingle"))


def candidate_groups(sketches: DataFrame) -> DataFrame:
    """(row, doc_id, text_key, set, n_shingles, group) of the distinct sets that may have a partner."""
    spark = sketches.sparkSession
    others = Window.partitionBy("shingle").orderBy("row")
    shared = F.lag("row").over(others).isNotNull() | F.lead("row").over(others).isNotNull()
    likely = cut_lineage(sketches.select("row", "n_shingles", F.explode("first").alias("shingle"))
                         .withColumn("shared", shared).where("shared").groupBy("row", "n_shingles").count()
                         .where(F.col("count") >= F.expr(FEWEST)).select("row"))
    rows = cut_lineage(sketches.where(may_be_in(F.col("row"), filter_of(likely, "row"), spark)).join(likely, "row")
                       .groupBy("set").agg(F.min(F.struct("row", "doc_id", "text_key", "n_shingles", "first")).alias("r")).select("set", "r.*"))
    listed = (rows.withColumn("fewest", F.expr(FEWEST)).select(F.struct("row", "fewest").alias("r"), F.posexplode("first").alias("place", "shingle"))
              .withColumn("listed", F.count("*").over(Window.partitionBy("shingle"))).where("listed > 1"))
    near = Window.partitionBy("shingle").orderBy("r")
    pairs = (listed.where(F.col("listed") <= RARE).select("r", F.array(*(F.lag("r", n).over(near) for n in range(1, RARE))).alias("others"))
             .select("r", F.explode("others").alias("other")).where("other IS NOT NULL").groupBy(F.col("r.row").alias("src"), F.col("other.row").alias("dst"))
             .agg(F.count("*").alias("n"), F.max(F.greatest("r.fewest", "other.fewest")).alias("fewest"))
             .where("2 * n >= fewest").select("src", "dst"))
    tied = (frequent_first(listed.where(F.col("listed") > RARE).select("r.*", "place", "shingle"))
            .select(F.col("row").alias("src"), F.lag("row").over(Window.partitionBy("shingle").orderBy("row")).alias("dst")).where("dst IS NOT NULL"))
    links = tied.unionByName(pairs).distinct()
    grouped = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)
    return rows.drop("first").join(grouped.select(F.col("id").alias("row"), F.col("component").alias("group")), "row")


def block_links(rows: np.ndarray, values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the rows of a block as all of its links do."""
    size, label = np.diff(begin), np.arange(len(rows))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    doc, column = np.repeat(np.arange(len(rows), dtype=np.int32), size), column.astype(np.int32)
    used = times[column] > 1
    doc, column = doc[used], column[used]
    by_column = np.argsort(column, kind="stable")
    listed = doc[by_column]
    end = np.searchsorted(column[by_column], column, side="right")
    at = np.empty(len(doc), np.int32)
    at[by_column] = np.arange(1, len(doc) + 1)
    partners = end - at
    del column, by_column, end
    row_end = np.searchsorted(doc, np.arange(len(rows)), side="right")
    work = np.concatenate(([0], np.cumsum(partners)))
    first = 0
    while first < len(rows):
        begun = work[row_end[first - 1]] if first else 0
        last = max(first + 1, int(np.searchsorted(work[row_end], begun + EXPANSION, side="right")))
        last = min(last, first + max(1, EXPANSION // len(rows)), len(rows))
        a, b = (row_end[first - 1] if first else 0), row_end[last - 1]
        times = partners[a:b]
        other = listed[np.repeat(at[a:b] - np.cumsum(times) + times, times) + np.arange(times.sum())]
        pair = np.repeat(doc[a:b].astype(np.int64) - first, times) * len(rows) + other
        overlap = np.bincount(pair, minlength=1)
        pair = np.flatnonzero(overlap)
        one, two = pair // len(rows) + first, pair % len(rows)
        linked = overlap[pair] >= least_overlap(size[one], size[two])
        label = connect(label, one[linked], two[linked])
        first = last
    tied = np.flatnonzero(label != np.arange(len(rows)))
    return rows[tied], rows[label[tied]]


def connect(label: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Merge the classes that the links tie together; a class is labelled by its smallest member."""
    while True:
        a, b = label[one], label[two]
        apart = a != b
        if not apart.any():
            return label
        one, two = one[apart], two[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]


def links(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(src, dst) between candidate rows: enough of all links to connect what they connect."""
    total = F.sum("n_shingles")
    parts = F.when(total <= BLOCK_SHINGLES, 1).otherwise(F.ceil(2 * total / BLOCK_SHINGLES)).cast("int")
    weight = candidates.groupBy("group").agg(parts.alias("parts"), F.count("*").alias("sets"))
    placed = (candidates.join(weight.where("sets > 1"), "group")
              .withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
              .select(F.col("doc_id").alias("id"), "row", "set", "group", "parts", "part", "text_key"))

    def sets(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                values, begin, _ = shingle_sets(part["text"])
                digests = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(begin, begin[1:])]
                same = np.array([d == s.as_py() for d, s in zip(digests, part["set"])], bool)  # ids may repeat with other texts
                table = pa.Table.from_batches([part.select(["row", "group", "parts", "part"])]).append_column("shingles", lists(values, begin))
                yield from table.filter(pa.array(same)).to_batches()

    def multiply(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["row"].to_numpy(), return_index=True)[1])  # repeated documents
        shingles = table["shingles"].combine_chunks()
        rows, begin = table["row"].to_numpy(), shingles.offsets.to_numpy().astype(np.int64)
        src, dst = block_links(rows, shingles.values.to_numpy().view(np.uint64)[begin[0]:begin[-1]], begin - begin[0])
        return pa.table({"src": src, "dst": dst})

    likely = docs.where(may_be_in(text_key(docs["text"]), filter_of(placed, "text_key"), docs.sparkSession))
    texts = likely.select(F.col("doc_id").cast("long"), "text").join(placed, F.col("doc_id").eqNullSafe(F.col("id")))
    rows = (texts.select("text", "row", "set", "group", "parts", "part")
            .mapInArrow(sets, "row long, group long, parts int, part int, shingles array<long>"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    blocks = rows.withColumn("other", F.explode(others)).select(
        "row", "group", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "shingles")
    return blocks.groupBy("group", "p", "q").applyInArrow(multiply, "src long, dst long")


def classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, class) per document row. Classes are connected by links;
    documents without words have a null class, as nothing links with them."""
    spark = docs.sparkSession
    folder = work_dir(spark, "near_duplicates")
    sketches = sketch(docs, f"{folder}/sketches")
    candidate_groups(sketches).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    links(docs, candidates).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links").distinct()
    tied = connected_components(found.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), found)
    joined = candidates.select("set", F.col("row").alias("id")).join(tied, "id").select("set", "component")
    rows = sketches.select("doc_id", "text_key", "n_shingles", "set").join(joined, "set", "left")
    own = F.coalesce(F.col("component").cast("string").cast("binary"), F.col("set"))
    return rows.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, own).alias("class"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per document row: its number of distinct shingles and, as component_id, the smallest id of
    its class. A document without words or without a partner has its own id; repeated rows share one."""
    rows = classes(docs)
    least = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "class", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: of each class the row with the smallest id stays.
    Documents without words all stay, repeated rows once."""
    rows = classes(docs).withColumn("class", F.coalesce("class", F.struct("doc_id", "text_key").cast("string").cast("binary")))
    kept = rows.groupBy("class").agg(F.min(F.struct("doc_id", "text_key")).alias("k")).select("k.*").distinct()
    document = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), text_key(F.col("text")).alias("key"))
    matched = document.join(kept, document["id"].eqNullSafe(kept["doc_id"]) & (document["key"] == kept["text_key"]), "left_semi")
    return matched.groupBy("id", "key").agg(F.first("document").alias("document")).select("document.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
