"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Groups of equal texts are ordered by a digest of the text, and the shards are stretches of that
order. The largest shard is as small as it can be: a binary search over the capacity checks
greedily whether the groups fit. The search runs on a summary: stretches of groups with a
common beginning of their digests. Where a cut may fall inside a stretch, Spark breaks it
down further, until the best capacity is certain. So the driver holds a bounded summary at any
corpus size, and no row moves to its group: its own digest tells its shard.

Everything on the executors is plain DataFrame expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.staging import stage

#: Hexadecimal digits of a digest, of the first summary and of each further step.
DIGEST, FIRST, STEP = 32, 4, 2
#: What is added to the bytes of each text: the row's own cost.
ROW_BYTES = 16
#: Parts of a shard whose rows are numbered together.
SLOT_PARTS = 256


@dataclass(frozen=True, order=True)
class Stretch:
    """Neighbouring groups whose digests begin with ``prefix``; ``groups`` is 1 for a single one."""

    prefix: str
    size: int
    groups: int
    largest: int


class Summary:
    """Stretches in order, with the running total of their sizes."""

    def __init__(self, stretches: list[Stretch]):
        self.stretches = sorted(stretches)
        self.ends = [0, *accumulate(s.size for s in self.stretches)]
        self.total = self.ends[-1]

    def reach(self, start: int, capacity: int, anywhere: bool) -> int:
        """Where a shard from ``start`` ends if it takes all it can.

        Shards end between stretches, or ``anywhere`` inside one of several groups.
        """
        end = start + capacity
        if end >= self.total:
            return self.total
        i = bisect_right(self.ends, end) - 1
        return end if anywhere and self.stretches[i].groups > 1 else max(self.ends[i], start)

    def fits(self, shards: int, capacity: int, anywhere: bool) -> bool:
        at = 0
        for _ in range(shards):
            at = self.reach(at, capacity, anywhere)
        return at == self.total

    def capacity(self, shards: int, anywhere: bool) -> int:
        """The smallest capacity that fits, found by bisection."""
        low = max([-(-self.total // shards), *(s.largest for s in self.stretches)])
        return bisect_left(range(low, self.total + 1), True, key=lambda c: self.fits(shards, c, anywhere)) + low

    def unsure(self, shards: int) -> list[Stretch]:
        """Stretches to break down before the best capacity is known for certain."""
        several = [s for s in self.stretches if s.groups > 1]
        heavy = [s for s in several if s.size > self.total / (64 * shards)]
        if heavy:
            return heavy
        low, high = self.capacity(shards, True), self.capacity(shards, False)
        if low == high:
            return []
        # The j-th cut of the best partition lies between those of the two bounds.
        found: set[Stretch] = set()
        first = last = 0
        for _ in range(shards - 1):
            first, last = self.reach(first, low, False), self.reach(last, high, True)
            i, k = bisect_right(self.ends, first) - 1, bisect_left(self.ends, last)
            found.update(s for s in self.stretches[i:k] if s.groups > 1)
        return sorted(found)

    def cuts(self, shards: int) -> list[str]:
        """The prefix at which each shard but the first begins.

        All shards keep within the smallest capacity; among such cuts each shard is filled as
        near as possible to an equal share of what is left.
        """
        capacity = self.capacity(shards, False)
        # The earliest cuts after which the later shards still hold the rest.
        latest = [self.total]
        for _ in range(shards - 1):
            latest.append(self.ends[bisect_left(self.ends, latest[-1] - capacity)])
        at, result = 0, []
        for left in range(shards, 1, -1):
            most = bisect_right(self.ends, at + capacity) - 1
            least = bisect_left(self.ends, max(at, latest[left - 1]))
            share = at + (self.total - at) / left
            i = min(bisect_left(self.ends, share), len(self.ends) - 1)
            if i and share - self.ends[i - 1] < self.ends[i] - share:
                i -= 1
            i = min(max(i, least), most)
            at = self.ends[i]
            result.append(self.stretches[i].prefix if i < len(self.stretches) else "g")
        return result


def _summarise(groups: DataFrame, prefix) -> list[Stretch]:
    rows = groups.groupBy(prefix.alias("prefix")).agg(F.sum("size"), F.count(F.lit(1)), F.max("size")).collect()
    return [Stretch(*r) for r in rows]


def find_cuts(groups: DataFrame, shards: int) -> list[str]:
    """Digest prefixes at which the shards after the first begin; ``g`` is after all digests.

    ``groups`` has a ``digest`` and a ``size`` for each group.
    """
    summary = Summary(_summarise(groups, F.substring("digest", 1, FIRST)))
    while summary.total and (unsure := summary.unsure(shards)):
        prefix = F.lit(None).cast("string")
        for length in sorted({len(s.prefix) for s in unsure}):
            chosen = [s.prefix for s in unsure if len(s.prefix) == length]
            inside = F.substring("digest", 1, length).isin(chosen)
            prefix = F.when(inside, F.substring("digest", 1, length + STEP)).otherwise(prefix)
        finer = _summarise(groups.withColumn("_prefix", prefix).where("_prefix is not null"), F.col("_prefix"))
        summary = Summary([*set(summary.stretches).difference(unsure), *finer])
    return summary.cuts(shards) if summary.total else []


def shard(df: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """(``key``, size, text_crc32, shard, slot) of every row.

    ``size`` is the text's UTF-8 bytes and ``ROW_BYTES``. Equal texts share a shard; a null
    text counts as an empty one. ``slot`` numbers a shard's rows from 0 without gaps.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    rows = stage(
        df.select(
            F.col(key).alias("_key"),
            (F.octet_length(words) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(words).alias("text_crc32"),
            F.substring(F.sha2(words, 256), 1, DIGEST).alias("digest"),
        ),
        "shards",
    )
    cuts = find_cuts(stage(rows.groupBy("digest").agg(F.sum("size").alias("size")), "shards"), shards)
    begun = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<string>")
    placed = rows.withColumn("shard", F.size(F.filter(begun, lambda c: c <= F.col("digest")))).withColumn(
        "_part", F.pmod(F.xxhash64("_key"), F.lit(SLOT_PARTS)).cast("int")
    )
    # A row's slot: the rows in earlier parts of its shard, then its place in its own part.
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
    offsets = parts.select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key", "digest"))
    # At most shards * SLOT_PARTS rows are broadcast.
    return (
        placed.withColumn("_place", inside - 1)
        .join(F.broadcast(offsets), ["shard", "_part"])
        .select(
            F.col("_key").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("_before") + F.col("_place")).alias("slot"),
        )
    )
