"""What happened when: blocks against a second provider's feed, congested periods, and sessions.

These jobs relate rows by time instead of by equal keys. None of them puts a whole timeline or a
whole busy sender into one task: orders are cut into ranges or chunks, and only a bounded summary
of each chunk is compared with those around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces
from ledgerline.functions.time import SECONDS_PER_DAY
from ledgerline.operators.asof import latest_before
from ledgerline.operators.sequence import with_positions
from ledgerline.operators.staging import stage
from ledgerline.plans.etl import clean_table
from ledgerline.plans.loads import feed_converted, feed_rows
from ledgerline.sources.raw import read_raw, table_path
from ledgerline.spec import BLOCKS, TRANSACTIONS, DateRange

#: Periods meet transactions in slots of so many seconds.
SLOT = 60


def block_feed_staleness(spark: SparkSession, source: str) -> DataFrame:
    """For each exported block the newest block that the second provider's feed had by then.

    ``seconds_behind`` says how old that one was; all four columns of the feed are null for blocks
    older than every feed block.
    """
    blocks = (
        clean_table(spark, source, BLOCKS, DateRange.everything())
        .select("number", "hash", F.col("timestamp").alias("block_time"))
        .distinct()
    )
    feed = (
        feed_converted(feed_rows(spark, source, None))
        .where((F.size("parse_errors") == 0) & F.col("number").isNotNull() & F.col("timestamp").isNotNull())
        .select("timestamp", "number", "hash")
        .distinct()
    )
    found = latest_before(blocks, "block_time", feed, ["timestamp", "number", "hash"], "feed")
    return found.select(
        "number",
        "hash",
        "block_time",
        F.col("feed.number").alias("feed_number"),
        F.col("feed.hash").alias("feed_hash"),
        F.col("feed.timestamp").alias("feed_time"),
        (F.unix_seconds("block_time") - F.unix_seconds("feed.timestamp")).alias("seconds_behind"),
    )


def congested_runs(spark: SparkSession, source: str, share: float) -> DataFrame:
    """Longest runs of block numbers, among those present, that used ``share`` of their gas."""
    full = F.col("gas_used") >= F.lit(float(share)) * F.col("gas_limit")
    numbers = (
        clean_table(spark, source, BLOCKS, DateRange.everything())
        .groupBy("number")
        .agg(F.min("timestamp").alias("time"), F.coalesce(F.bool_or(full), F.lit(False)).alias("congested"))
    )
    placed = with_positions(numbers, ["number"]).withColumnRenamed("_pos", "place")
    # Within a run, a number's place among all and among the congested ones grow alike.
    runs = with_positions(placed.where("congested"), ["number"])
    return runs.groupBy((F.col("place") - F.col("_pos")).alias("run")).agg(
        F.min("number").alias("first_number"),
        F.max("number").alias("last_number"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count("number").alias("blocks"),
    ).drop("run")


def congestion_periods(spark: SparkSession, source: str, share: float = 0.6) -> DataFrame:
    """Periods in which every block used at least ``share`` of its gas limit, with the transactions
    and senders they hit and the mean gas price.

    Periods and transactions meet by equal slots of time. A period is written once for each slot
    it touches, a transaction has one slot, so each pair is found once.
    """
    periods = stage(congested_runs(spark, source, share), "periods")
    start, end = F.unix_seconds("start_time"), F.unix_seconds("end_time")
    slot = lambda seconds: F.floor(seconds / SLOT)
    slots = periods.select(
        "first_number", start.alias("start"), end.alias("end"), F.explode(F.sequence(slot(start), slot(end))).alias("slot")
    )
    columns = ["hash", "from_address", "gas_price", "block_timestamp"]
    raw = read_raw(spark, table_path(source, TRANSACTIONS.raw_table), None, columns)
    hit = (
        raw.withColumn("slot", slot(F.col("block_timestamp")))
        .join(slots, "slot")
        .where(F.col("block_timestamp").between(F.col("start"), F.col("end")))
        .select("first_number", *[trim_spaces(F.col(c)).alias(c) for c in columns[:2]], "gas_price")
    )
    hit = stage(hit.distinct(), "period-transactions")
    # One row for each hash and sender first, so neither count needs the other's rows.
    hashes = hit.groupBy("first_number", "hash").agg(
        F.sum(F.col("gas_price").cast("decimal(38,0)")).alias("total"), F.count("gas_price").alias("priced")
    )
    mean = F.sum("total").cast("double") / F.nullif(F.sum("priced"), F.lit(0))
    counts = hashes.groupBy("first_number").agg(F.count("hash").alias("transactions"), mean.alias("avg_gas_price"))
    senders = hit.select("first_number", "from_address").distinct().groupBy("first_number").agg(F.count("from_address").alias("senders"))
    none = F.lit(0).cast("long")
    return periods.join(counts, "first_number", "left").join(senders, "first_number", "left").select(
        *periods.columns, F.coalesce("transactions", none).alias("transactions"), F.coalesce("senders", none).alias("senders"), "avg_gas_price"
    )


def sender_sessions(spark: SparkSession, source: str, pause: int = 6 * 3600) -> DataFrame:
    """Each sender's transactions in sessions without a pause of more than ``pause`` seconds.

    Sessions are first found within single days, which spreads a busy sender over many tasks.
    Then the days' sessions are joined where the pause between them is short enough: few rows for
    each sender, as there is a long pause or a midnight between any two.
    """
    raw = read_raw(spark, table_path(source, TRANSACTIONS.raw_table), None, ["from_address", "hash", "block_timestamp"])
    sent = raw.select(*[trim_spaces(F.col(c)).alias(c) for c in ("from_address", "hash")], F.col("block_timestamp").alias("at")).distinct()
    day = Window.partitionBy("from_address", F.floor(F.col("at") / SECONDS_PER_DAY)).orderBy("at")
    begins = lambda at, before: F.when(before.isNull() | (at - before > pause), at)
    parts = sent.withColumn("part", begins(F.col("at"), F.lag("at").over(day))).withColumn("part", F.max("part").over(day))
    parts = stage(parts, "session-parts")
    whole = Window.partitionBy("from_address").orderBy("part")
    sessions = (
        parts.groupBy("from_address", "part")
        .agg(F.max("at").alias("end"))
        .withColumn("session", begins(F.col("part"), F.lag("end").over(whole)))
        .select("from_address", "part", F.max("session").over(whole).alias("session"))
    )
    return (
        parts.join(sessions, ["from_address", "part"])
        .groupBy("from_address", "session")
        .agg(F.max("at").alias("end"), F.countDistinct("hash").alias("transactions"))
        .select("from_address", F.timestamp_seconds("session").alias("session_start"), F.timestamp_seconds("end").alias("session_end"), "transactions")
    )
