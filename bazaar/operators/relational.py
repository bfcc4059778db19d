"""Generic relational operators shared by the jobs.

All of them are single declarative plans: Catalyst keeps the partial/final
aggregate split, pushes filters below them, and turns a rank filter next to its
window into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` tuple.

    Uses ``max(struct(order_by..., rest...))`` so the reduction is a hash
    aggregate with a map-side partial step (no sort, no window), and ties on the
    ordering columns are broken by the remaining columns, which makes the result
    deterministic even when tied rows differ.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                        for c in df.columns])


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows per group by a total order, numbered from 1.

    ``row_number`` plus a filter on it is planned as a window group limit, so
    each partition keeps at most ``k`` rows per group before the final sort.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def trim_ws(col: Column | str) -> Column:
    """Trim leading and trailing white space, including the ideographic space U+3000."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\s　]+|[\s　]+$", "")


def clean_lower(col: Column | str) -> Column:
    return F.lower(trim_ws(col))


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def md5_bucket(col: Column | str, modulo: int) -> Column:
    """Portable hash bucket: first 8 hex digits of md5(decimal text), unsigned, mod n.

    Depends only on the key, never on partitioning, so samples and splits are
    repeatable and adding rows never moves an existing one.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(F.md5(c.cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(modulo)).cast("int")


def scalar_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate as a dict (only scalars reach the driver)."""
    rows = df.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one aggregate row, got {len(rows)}")
    return rows[0].asDict()
