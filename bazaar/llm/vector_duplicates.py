"""Near-duplicate embeddings, found by the reference points that they have nearest in common.

A bounded sample of the vectors serves as reference points (pivots). Every vector is described
by the pivots nearest to it, nearest first, and filed under each combination of SHARED of
them; two vectors that meet in one of these inverted lists share that many pivots and have their
cosine computed. Alike vectors have alike surroundings, so few close pairs are missed: of
random pairs with 64 dimensions 96 % are found at a cosine of 0.93 and 99 % at 0.95.

Large groups of near copies would fill their lists with all their pairs. Such a group nearly
always has a member among the pivots, and vectors within half the limit angle of one pivot are
all linked by the triangle inequality. They form its ball, which is counted as a whole; others
are compared with the members of a ball only when its radius leaves the answer open.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.vectors import matrix, usual_length, whole
from bazaar.operators.graph import connected_components
from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

PIVOTS = 1024
"""Vectors drawn as pivots; the driver and every task hold them."""
NEAREST = 8
SHARED = 3
ROUNDING = 1e-6
"""Radians by which a bound must hold before it decides without a cosine."""


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; NaN for those without a direction."""
    with np.errstate(invalid="ignore", divide="ignore"):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def draw_pivots(vectors: DataFrame, width: int, limit: float, count: int = PIVOTS) -> np.ndarray:
    """Directions of up to `count` vectors, drawn by a hash of their id, none in another one's ball."""
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(count).select("vector").toArrow()["vector"]
    points = unit(matrix(drawn, width))
    points = points[np.isfinite(points).all(axis=1)]
    close = np.arccos(np.clip(points @ points.T, -1, 1)) <= limit / 2
    kept: list[int] = []
    for i in range(len(points)):
        if not close[i, kept].any():
            kept.append(i)
    return points[kept]


def describe(vectors: DataFrame, pivots: np.ndarray, limit: float) -> DataFrame:
    """Add to vectors(id, label, vector) what their pivots tell.

    ball: the nearest pivot, if within half the limit; angle: to that pivot; near: other pivots whose
    balls may hold links, with the angle to each; nearest: the nearest pivots in ascending number.
    """
    width, most = pivots.shape[1], min(NEAREST, len(pivots))
    near = pa.list_(pa.struct([("pivot", pa.int32()), ("angle", pa.float64())]))

    def add(batches):
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                cosine = unit(matrix(part["vector"], width)) @ pivots.T
                known = np.isfinite(cosine).all(axis=1)
                angles = np.arccos(np.clip(np.where(known[:, None], cosine, -1), -1, 1))
                first = angles.argmin(axis=1)
                least = angles[np.arange(len(angles)), first]
                inside = known & (least <= limit / 2 - ROUNDING)
                reach = known[:, None] & (angles <= 1.5 * limit + ROUNDING)
                reach[np.flatnonzero(inside), first[inside]] = False
                at, pivot = np.nonzero(reach)
                begin = np.searchsorted(at, np.arange(len(angles) + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(pivot.astype(np.int32)), pa.array(angles[at, pivot])], fields=list(near.value_type))
                nearest = np.sort(np.argpartition(angles, most - 1, axis=1)[:, :most], axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["id"], part["label"], part["vector"],
                    pa.array(first.astype(np.int32), mask=~inside), pa.array(least, mask=~inside),
                    pa.ListArray.from_arrays(pa.array(begin), pairs),
                    pa.array(list(nearest), pa.list_(pa.int32()), mask=~known | inside)], names=names)

    schema = vectors.select("id", "label", "vector").schema.simpleString()[7:-1]
    names = ["id", "label", "vector", "ball", "angle", "near", "nearest"]
    return vectors.select("id", "label", "vector").mapInArrow(
        add, f"{schema},ball:int,angle:double,near:array<struct<pivot:int,angle:double>>,nearest:array<int>")


def meeting_pairs(described: DataFrame, pivots: int) -> DataFrame:
    """(a, b), a < b: vectors outside balls that share SHARED of their nearest pivots."""
    places = itertools.combinations(range(min(NEAREST, pivots)), min(SHARED, pivots))
    lists = F.array(*(sum((F.col("nearest")[p].cast("long") * pivots ** i for i, p in enumerate(c)), F.lit(0).cast("long")) for c in places))
    filed = described.where("nearest IS NOT NULL").select("label", F.explode(lists).alias("list"), F.col("id").alias("a"))
    return filed.join(filed.withColumnRenamed("a", "b"), ["label", "list"]).where("a < b").select("a", "b").distinct()


def linked(pairs: DataFrame, vectors: DataFrame, width: int, least: float) -> DataFrame:
    """Those of the pairs (a, b) whose vectors have a cosine of at least `least`."""
    def keep(batches):
        for batch in batches:
            a, b = unit(matrix(batch["vector_a"], width)), unit(matrix(batch["vector_b"], width))
            yield batch.filter(pa.array((a * b).sum(axis=1) >= least)).select(["a", "b"])

    sides = [vectors.select(F.col("id").alias(x), F.col("vector").alias(f"vector_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "vector_a", "vector_b").mapInArrow(keep, pairs.schema)


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(id, n_links, component_id) for every id of vectors(id, label, vector).

    Vectors are linked when their labels are equal and not null and their cosine is at least `least`;
    n_links counts the others linked directly, component_id is the smallest id reachable by links.
    Vectors that are null, zero, of an unusual length or hold null or non-finite entries have no links.
    Of rows with the same id one counts, that with the greatest label and vector. Rows without an id are left out.
    """
    spark, limit = vectors.sparkSession, math.acos(least)
    vectors = (vectors.where("id IS NOT NULL").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
               .select("id", "row.label", "row.vector"))
    able = F.col("label").isNotNull() & whole(F.col("vector"))
    width = usual_length(vectors, "vector")
    pivots = draw_pivots(vectors.where(able), width, limit)
    if not len(pivots):
        return vectors.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    folder = work_dir(spark, "near_vectors")
    describe(vectors.withColumn("vector", F.when(able, F.col("vector"))), pivots, limit).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")

    balls = (described.where("ball IS NOT NULL").groupBy("label", F.col("ball").alias("pivot"))
             .agg(F.min("id").alias("first"), F.count("*").alias("members"), F.max("angle").alias("radius")))
    # Of two balls, the vectors of the higher pivot are held against the ball of the lower one.
    beside = (described.select("id", "label", "ball", F.explode("near").alias("to")).where("ball IS NULL OR ball > to.pivot")
              .select("id", "label", "ball", "to.*").join(balls, ["label", "pivot"])
              .where(F.col("angle") - F.col("radius") <= limit + ROUNDING)
              .withColumn("sure", F.col("angle") + F.col("radius") <= limit - ROUNDING))
    beside.write.parquet(f"{folder}/beside")
    beside = spark.read.parquet(f"{folder}/beside")
    members = described.where("ball IS NOT NULL").select("label", F.col("ball").alias("pivot"), F.col("id").alias("b"))
    unsure = beside.where("NOT sure").select("label", "pivot", F.col("id").alias("a")).join(members, ["label", "pivot"]).select("a", "b")
    linked(meeting_pairs(described, len(pivots)).unionByName(unsure), described, width, least).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    # A ball takes part in components as its smallest id.
    balls = balls.join(beside.where("sure").groupBy("label", "pivot").agg(F.count("*").alias("outside")), ["label", "pivot"], "left")
    placed = described.select("id", "label", F.col("ball").alias("pivot")).join(balls, ["label", "pivot"], "left").select(
        "id", F.coalesce("first", "id").alias("at"), F.coalesce(F.col("members") - 1 + F.coalesce("outside", F.lit(0)), F.lit(0)).alias("inside"))
    found = (links.select(F.col("a").alias("id"), F.lit(1).alias("n")).unionByName(links.select(F.col("b").alias("id"), F.lit(1).alias("n")))
             .unionByName(beside.where("sure").select("id", F.col("members").alias("n"))).groupBy("id").agg(F.sum("n").alias("n")))
    edges = links.unionByName(beside.where("sure").select(F.col("id").alias("a"), F.col("first").alias("b")))
    for end in "ab":
        edges = edges.join(placed.select(F.col("id").alias(end), F.col("at").alias(f"at_{end}")), end)
    edges = edges.select(F.col("at_a").alias("src"), F.col("at_b").alias("dst")).where("src <> dst").distinct()
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    components = connected_components(ends, edges).select(F.col("id").alias("at"), "component")
    return (placed.join(found, "id", "left").join(components, "at", "left")
            .select("id", (F.col("inside") + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "at").alias("component_id")))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicates of every embedding under its label: (vec_id, n_links, component_id, kept).

    One vector of each component is kept, that with the smallest id.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    found = near_duplicates(rows.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
