"""Row-count sliding windows over a global order, without a single-partition window.

A window "this row and the N rows before it in (a, b, ...) order" has no partition key, so
``Window.orderBy(...)`` alone would move every row into one task. Instead:

1. Range-partition the rows by the whole order and write them once with their partition's
   number. Spark sizes the partitions from the data, and rows that agree on the first columns
   are split by the later ones.
2. Count rows per partition (one small row each) and turn the counts into offsets, which
   gives every row its exact global position.
3. Cut the positions into chunks of ``chunk_rows`` and copy the last N rows of each chunk
   into the next one as a read-only halo; a window partitioned by chunk then sees every
   row's full frame, and halo copies are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.operators.staging import stage

DEFAULT_CHUNK_ROWS = 1_000_000


def with_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` plus ``_pos``: the 0-based position of each row in ``order`` (a total order)."""
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ranged = stage(ranged, "ordered")
    counts = dict(tuple(r) for r in ranged.groupBy("_part").count().collect())
    sizes = [counts.get(part, 0) for part in range(max(counts, default=0) + 1)]
    starts = F.lit([0, *accumulate(sizes)]).cast("array<bigint>")
    within = Window.partitionBy("_part").orderBy(*order)
    position = F.get(starts, F.col("_part")) + F.row_number().over(within) - 1
    return ranged.withColumn("_pos", position).drop("_part")


def sliding_window(
    df: DataFrame,
    order: list[str],
    preceding: int,
    aggregates: Callable[[WindowSpec], list[Column]],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``aggregates(w)`` where ``w`` frames each row and up to ``preceding`` rows
    before it in ``order``."""
    chunk_rows = max(chunk_rows, preceding + 1)
    positioned = with_positions(df, order)
    chunk = F.floor(F.col("_pos") / chunk_rows)
    own = positioned.withColumn("_chunk", chunk).withColumn("_halo", F.lit(False))
    halo = (
        positioned.where(F.pmod(F.col("_pos"), F.lit(chunk_rows)) >= chunk_rows - preceding)
        .withColumn("_chunk", chunk + 1)
        .withColumn("_halo", F.lit(True))
    )
    w = Window.partitionBy("_chunk").orderBy("_pos").rowsBetween(-preceding, 0)
    return (
        own.unionByName(halo)
        .select("*", *aggregates(w))
        .where(~F.col("_halo"))
        .drop("_pos", "_chunk", "_halo")
    )
