"""As-of join: for each left row the latest right row at or before its moment.

There is no key to join on, so both sides are put in one order and cut into ranges that tasks work
on side by side. Within a range a running maximum carries the latest right row along; what is the
latest at a range's beginning is the greatest right row of the ranges before it, of which each
reports one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.staging import stage


def latest_before(left: DataFrame, at: str, right: DataFrame, order: list[str], name: str) -> DataFrame:
    """``left`` with ``name``: a struct of the columns ``order`` of the right row that is last in
    that order among those whose first ordered column is at or before ``at``; else null.

    ``at`` and the first column of ``order`` must never be null.
    """
    found = F.struct(*order)
    rows = left.select(F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left"))
    events = right.select(F.col(order[0]).alias("_at"), F.lit(0).alias("_side"), found.alias("_right"))
    both = events.unionByName(rows, allowMissingColumns=True)
    sequence = ["_at", "_side", "_right", "_left"]  # a right row at the same moment comes first
    ranged = stage(both.repartitionByRange(*sequence).withColumn("_part", F.spark_partition_id()), "as-of")
    # One row for each range of the order.
    ends = ranged.groupBy("_part").agg(F.max("_right").alias("_end"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_part", F.max("_end").over(earlier).alias("_carried"))
    so_far = Window.partitionBy("_part").orderBy(*sequence).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_latest", F.max("_right").over(so_far))
        .where("_side = 1")
        .join(F.broadcast(carried), "_part")
        .select("_left.*", F.coalesce("_latest", "_carried").alias(name))
    )
