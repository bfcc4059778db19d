"""Whitening of embeddings: project them on their leading principal components, each scaled to variance 1.

Spark adds up the covariance; the driver then slices its spectrum. The signs of the pivots of
an LDL' factorisation of (covariance - shift) tell how many eigenvalues lie above the shift, so
bisection isolates the i-th greatest one. Rayleigh quotient iteration then converges to it
cubically, and the counts on both sides certify that it is the i-th and not a neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.vectors import matrix, usual_length, whole
from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

COMPONENTS = 32
FLAT = 1e-12
"""Share of the whole variance below which a component counts as having none."""


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than `shift`.

    By Sylvester's law these are the positive pivots of the factorisation. The largest entry left is
    the next pivot; off the diagonal it is a block of two, which has one eigenvalue of each sign.
    """
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i = int(size.diagonal().argmax())
        j, k = np.unravel_index((size - np.diag(size.diagonal())).argmax(), size.shape)
        if size[i, i] == 0 and size[j, k] == 0:
            break
        block = [i] if size[i, i] >= 0.64 * size[j, k] else [int(j), int(k)]
        positive += 1 if len(block) == 2 else int(rest[i, i] > 0)
        others = np.delete(np.arange(len(rest)), block)
        side = rest[np.ix_(others, block)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(block, block)], side.T)
    return positive


def _solve(matrix: np.ndarray, shift: float, right: np.ndarray, step: float) -> np.ndarray:
    """Direction of (matrix - shift)^-1 right; an exactly singular matrix is shifted on by `step`."""
    while True:
        try:
            found = np.linalg.solve(matrix - shift * np.eye(len(matrix)), right)
        except np.linalg.LinAlgError:
            found = np.full(len(right), np.inf)
        if np.isfinite(found).all():
            return found / np.linalg.norm(found)
        shift += step


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    norm = float(np.linalg.norm(matrix)) or 1.0
    tiny = 4 * np.finfo(float).eps * norm
    counts = {-1.001 * norm: len(matrix), 1.001 * norm: 0}
    values, axes = np.empty(count), np.zeros((count, len(matrix)))
    noise = np.random.default_rng(0)
    for i in range(count):
        while True:
            low = max(s for s, above in counts.items() if above > i)
            high = min(s for s, above in counts.items() if above <= i)
            middle = (low + high) / 2
            alone = counts[low] == i + 1 and counts[high] == i
            if alone or high - low <= tiny:
                before = axes[:i]
                value, axis = middle, noise.normal(size=len(matrix))
                for step in range(12):
                    axis = _solve(matrix, value, axis - before.T @ (before @ axis), tiny)
                    axis -= before.T @ (before @ axis)
                    axis /= np.linalg.norm(axis)
                    quotient = float(axis @ matrix @ axis)
                    error = np.linalg.norm(matrix @ axis - quotient * axis)
                    if alone and step >= 2:
                        value = quotient
                    if error <= tiny and step >= 3:
                        break
                if low - tiny <= quotient <= high + tiny and error <= 100 * tiny:
                    values[i], axes[i] = quotient, axis
                    break
            if high - low <= tiny:
                raise ArithmeticError("an eigenvector did not converge")
            counts[middle] = count_above(matrix, middle)
    return values, axes


@dataclass
class Whitening:
    """What `fit` learned: the mean, and per component its variance, its share of the whole and its axis (a row)."""

    mean: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray


def covariance(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Covariance of the column `vector`, divisor n, each vector centred before multiplying."""
    width = len(mean)
    above = np.triu_indices(width)

    def add(batches):
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            centred = matrix(batch["vector"], width) - mean
            total, n = total + centred.T @ centred, n + len(centred)
        if n:
            yield pa.RecordBatch.from_pydict({"i": above[0], "j": above[1], "total": total[above], "n": np.full(len(above[0]), n)})

    rows = (vectors.select("vector").mapInArrow(add, "i long, j long, total double, n long")
            .groupBy("i", "j").agg((F.sum("total") / F.sum("n")).alias("value")).toArrow())
    out = np.zeros((width, width))
    i, j = rows["i"].to_numpy(), rows["j"].to_numpy()
    out[i, j] = out[j, i] = rows["value"].to_numpy()
    return out


def totals(vectors: DataFrame, width: int) -> tuple[int, list]:
    """Number of vectors and the sum of each dimension, exact for integers."""
    n, *sums = vectors.agg(F.count("*"), *(F.sum(F.col("vector")[i]) for i in range(width))).first()
    return n, sums


def fit(vectors: DataFrame, mean: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Learn from the column `vector`: whole vectors of one length with the given mean.

    Components without variance are left out, so there may be fewer than asked for. The driver
    holds one matrix of dimensions by dimensions and factorises it some ten times per component.
    """
    spread = covariance(vectors, mean)
    values, axes = leading_components(spread, min(components, len(mean)))
    varied = values > FLAT * max(np.trace(spread), np.finfo(float).tiny)
    return Whitening(mean, values[varied], values[varied] / np.trace(spread) if varied.any() else values[varied], axes[varied])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Replace the column `vector` by the whitened one, an array with one number per component."""
    projection = model.axes.T / np.sqrt(model.variances)
    at = vectors.columns.index("vector")

    def project(batches):
        for batch in batches:
            white = (matrix(batch["vector"], len(model.mean)) - model.mean) @ projection
            flat = pa.array(white.ravel())
            begin = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield batch.set_column(at, "vector", pa.ListArray.from_arrays(begin, flat))

    schema = ", ".join(f"`{f.name}` {'array<double>' if f.name == 'vector' else f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component, with figures that let a reader check them.

    Entries are first put on a grid of 1/64, as integers, so that sums over them are exact. Vectors that
    are null, of an unusual length, or hold null or non-finite entries are left out; repeated rows count
    as often as they occur. deviation is null where it passes 64 bits. Without vectors, or where all are
    equal, there are no rows.
    """
    folder = work_dir(spark, "whitening")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    width = usual_length(rows, "vector")
    grid = F.transform("vector", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows.where(whole(F.col("vector")) & (F.size("vector") == width)).select("vec_id", grid.alias("vector")).write.parquet(f"{folder}/grid")
    vectors = spark.read.schema("vec_id long, vector array<long>").parquet(f"{folder}/grid")
    n, sums = totals(vectors, width)
    model = fit(vectors, np.array([s / n for s in sums] if n else [0.0] * width))

    apart = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    whiten(vectors.select("vec_id", deviation.alias("deviation"), "vector"), model).write.parquet(f"{folder}/white")
    white = spark.read.schema("vec_id long, deviation long, vector array<double>").parquet(f"{folder}/white")
    k = len(model.variances)
    _, means = totals(white, k)
    error = np.abs(covariance(white, np.array([m / n for m in means])) - np.eye(k)).max() if k else 0.0
    explained = F.array(*(F.lit(float(e)) for e in model.explained)) if k else F.array(F.lit(0.0))
    return (white.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))
