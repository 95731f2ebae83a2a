"""Streams that wait for something that may never come, and forget what can't matter any more.

Rows carry their delivery date, and batches arrive by ascending date. The clock of a stream is the
latest date it has brought. It is kept as Spark's watermark, half a day back, so it never falls on
a date's own midnight and rows of the latest date still count. Results are written by the file
sink, which together with the checkpoint writes each of them once, also after a restart.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions.convert import convert
from ledgerline.functions.text import trim_spaces
from ledgerline.functions.time import SECONDS_PER_DAY
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.spec import BLOCKS, TRANSACTIONS
from ledgerline.streaming.jobs import _defaults, _run, raw_stream

CONFIRMED = "TRANSACTIONS_CONFIRMED"
ALARMS = "NONCE_GAP_ALARMS"
DAY_MS = SECONDS_PER_DAY * 1000


def _midnight(df: DataFrame) -> Column:
    """The UTC midnight that a row's delivery date begins with."""
    day, _ = convert("date", F.col("date"), df.schema["date"].dataType)
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def _append(result: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, available_now: bool) -> DataFrame:
    """Append the stream's results to a table that only it writes; returns that table."""
    writer = result.writeStream.outputMode("append").format(warehouse.format).option("path", warehouse.location(table))
    _run(writer, checkpoint, available_now)
    return warehouse.read(result.sparkSession, table, result.schema)


def transactions_confirm_stream(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, wait: int = 2, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Attach block number and time to arriving transactions once their block arrives.

    A transaction and its block may be delivered up to ``wait`` days apart, in either order. One
    whose block hasn't come by then is written without them. Returns TRANSACTIONS_CONFIRMED.
    """
    warehouse, checkpoint, rng = _defaults(spark, "confirm", warehouse, checkpoint, start, end)
    txs = raw_stream(spark, source, TRANSACTIONS.raw_table, rng, max_files)
    txs = txs.select(*[trim_spaces(F.col(c)).alias(c) for c in ("hash", "block_hash")], _midnight(txs).alias("sent"))
    txs = txs.withWatermark("sent", "12 hours").dropDuplicates()
    blocks = raw_stream(spark, source, BLOCKS.raw_table, rng, max_files)
    blocks = blocks.select(
        trim_spaces(F.col("hash")).alias("found_hash"), F.col("number").alias("block_number"),
        F.timestamp_seconds("timestamp").alias("block_timestamp"), _midnight(blocks).alias("sealed"),
    )
    blocks = blocks.withWatermark("sealed", "12 hours").dropDuplicates()
    near = F.expr(f"sealed BETWEEN sent - INTERVAL {24 * wait} HOURS AND sent + INTERVAL {24 * wait} HOURS")
    joined = txs.join(blocks, (F.col("block_hash") == F.col("found_hash")) & near, "left_outer")
    # A block delivered on several dates fits several times.
    columns = ["hash", "block_hash", "sent", "block_number", "block_timestamp"]
    result = joined.select(*columns).dropDuplicates(columns).select(
        "hash", "block_hash", F.date_from_unix_date((F.unix_seconds("sent") / SECONDS_PER_DAY).cast("int")).alias("partition_date"),
        "block_number", "block_timestamp",
    )
    return _append(result, warehouse, CONFIRMED, checkpoint, available_now)


@dataclass
class Numbers:
    """The numbers that one sender's transactions carried, as runs, and the gaps between them.

    Days count from the epoch. ``opened[i]`` is the day whose end first saw the gap after run i,
    -1 while that day lasts.
    """

    firsts: list[int] = field(default_factory=list)
    lasts: list[int] = field(default_factory=list)
    opened: list[int] = field(default_factory=list)
    day: int = -1

    def deliver(self, number: int) -> None:
        i = bisect_right(self.firsts, number)
        if i and number <= self.lasts[i - 1]:
            return
        if i and number == self.lasts[i - 1] + 1:
            self.lasts[i - 1] = number
            i -= 1
        elif i < len(self.firsts) and number == self.firsts[i] - 1:
            self.firsts[i] = number
        else:
            # The new run cuts a gap in two of the same age, or opens one at either end.
            within = 0 < i < len(self.firsts)
            self.firsts.insert(i, number)
            self.lasts.insert(i, number)
            self.opened.insert(i, self.opened[i - 1] if within else -1)
            if i and not within:
                self.opened[i - 1] = -1
        self._close(i)
        self._close(i - 1)

    def _close(self, i: int) -> None:
        """Join run i with the next one if nothing is missing between them."""
        if 0 <= i < len(self.firsts) - 1 and self.lasts[i] + 1 >= self.firsts[i + 1]:
            self.lasts[i] = self.lasts[i + 1]
            self.opened[i] = self.opened[i + 1]
            for held in (self.firsts, self.lasts, self.opened):
                del held[i + 1]

    def advance(self, today: int, patience: int) -> Iterator[tuple[int, int, int]]:
        """Ends all days before ``today``; gives (first, last, opened) of gaps that waited too long.

        These count as delivered from then on, so each is given once.
        """
        if self.day < today:
            self.opened = [self.day if day == -1 else day for day in self.opened]
        for i in range(len(self.firsts) - 2, -1, -1):
            if self.opened[i] != -1 and self.opened[i] + patience < today:
                yield self.lasts[i] + 1, self.firsts[i + 1] - 1, self.opened[i]
                self.lasts[i] = self.firsts[i + 1] - 1
                self._close(i)

    def take(self, sent: set[tuple[int, int]], patience: int) -> Iterator[tuple[int, int, int]]:
        """Deliver (day, number) pairs day by day; gives what :meth:`advance` gives on the way."""
        for day, number in sorted(sent):
            if self.day < day:
                yield from self.advance(day, patience)
                self.day = day
            if number >= 0:
                self.deliver(number)

    def next_day(self, patience: int) -> int | None:
        """The day after whose end something happens if nothing arrives."""
        gaps = self.opened[:-1]
        return min((self.day if day == -1 else day + patience for day in gaps), default=None)


def nonce_gap_alarms_stream(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, patience: int = 2, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Raise an alarm for transactions that are still missing days after later ones arrived.

    A sender numbers its transactions without gaps. A gap at the end of a day is raised if it is
    still open at the end of the day ``patience`` days later. Returns NONCE_GAP_ALARMS.
    """
    warehouse, checkpoint, rng = _defaults(spark, "gaps", warehouse, checkpoint, start, end)
    raw = raw_stream(spark, source, TRANSACTIONS.raw_table, rng, max_files)
    # Rows without a usable number still move the clock, so they are left out only further on.
    sent = raw.select(
        trim_spaces(F.col("from_address")).alias("from_address"), F.coalesce("nonce", F.lit(-1)).alias("nonce"),
        _midnight(raw).alias("at"),
    ).withWatermark("at", "12 hours").withColumn("day", F.coalesce((F.unix_seconds("at") / SECONDS_PER_DAY).cast("long"), F.lit(-1)))
    names = ["from_address", "first_missing", "last_missing", "opened"]

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        numbers = Numbers(*(list(x) if isinstance(x, (list, tuple)) else x for x in state.get)) if state.exists else Numbers()
        found = []
        if not state.hasTimedOut:
            # A day's numbers can come in any order; only days do not.
            # Most senders have few rows, for which plain sets are much faster than frames.
            sent = set()
            for batch in batches:
                sent.update(zip(batch["day"].tolist(), batch["nonce"].tolist(), strict=True))
            found += numbers.take(sent, patience)
        clock = state.getCurrentWatermarkMs()
        if clock > 0:
            found += numbers.advance(clock // DAY_MS + 1, patience)
        state.update((numbers.firsts, numbers.lasts, numbers.opened, numbers.day))
        if (due := numbers.next_day(patience)) is not None:
            state.setTimeoutTimestamp(due * DAY_MS)
        if found:
            rows = [(key[0], first, last, pd.Timestamp(day, unit="D").date()) for first, last, day in found]
            yield pd.DataFrame(rows, columns=names)

    kept = T.StructType()
    for name in ("firsts", "lasts", "opened"):
        kept = kept.add(name, T.ArrayType(T.LongType()))
    result = sent.groupBy("from_address").applyInPandasWithState(
        watch, "from_address string, first_missing long, last_missing long, opened date", kept.add("day", "long"),
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    return _append(result, warehouse, ALARMS, checkpoint, available_now)
