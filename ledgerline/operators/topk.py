"""Top-k per group without gathering a whole group in one task.

Rows are first ranked inside (group, hash bucket of the ranked entity) partitions, keeping
at most k per bucket; only those survivors (k x buckets per group at most) meet in the
final per-group ranking. The result equals a single-stage ranking because any row of the
global top k is also in the top k of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    entity: str,
    k: int,
    rank_name: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (a total order)."""
    bucket = F.pmod(F.xxhash64(F.col(entity)), F.lit(buckets))
    local = Window.partitionBy(*[F.col(g) for g in group], bucket).orderBy(*order)
    survivors = df.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return (
        survivors.drop("_local")
        .withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Global top k: each partition keeps its k best (TakeOrderedAndProject), so only
    k rows per partition reach the single final ranking."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
