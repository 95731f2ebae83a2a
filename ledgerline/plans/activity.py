"""Chain activity analytics: senders, receivers, daily and hourly statistics, validators,
fees and values.

Grouped results use hash aggregation with map-side partial aggregates, so the hot
receivers and senders of the chain are combined on every partition before the shuffle.
Rankings use a two-stage top-k and the sliding block windows a chunked, haloed window, so
no group or global ordering is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces
from ledgerline.functions.time import utc_date, utc_date_of_epoch, utc_hour_start
from ledgerline.operators.sequence import sliding_window
from ledgerline.operators.staging import stage
from ledgerline.operators.topk import top_k, top_k_per_group
from ledgerline.plans.etl import _range, clean_table
from ledgerline.sources.raw import read_raw, table_path
from ledgerline.spec import BLOCKS, TRANSACTIONS, DateRange


def _raw_txs(spark: SparkSession, source: str, date_range: DateRange | None, cols: list[str]):
    return read_raw(spark, table_path(source, TRANSACTIONS.raw_table), date_range, cols)


def _trimmed(*names: str) -> list[Column]:
    return [trim_spaces(F.col(n)).alias(n) for n in names]


# --- senders and receivers -----------------------------------------------------------


def sender_summary(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per sending address: transactions, failures, total value, first and last block."""
    raw = _raw_txs(
        spark, source, _range(start, end),
        ["hash", "block_hash", "from_address", "value", "receipt_status", "block_number"],
    )
    entries = raw.select(
        *_trimmed("hash", "block_hash", "from_address"), "value", "receipt_status", "block_number"
    ).distinct()
    return entries.groupBy("from_address").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("receipt_status") == 0).alias("failed"),
        F.sum("value").alias("total_value"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def top_receivers_by_gas(
    spark: SparkSession, source: str, start=None, end=None, k: int = 100
) -> DataFrame:
    """The k receiving addresses that used the most gas, ranked 1..k."""
    txs = clean_table(spark, source, TRANSACTIONS, _range(start, end))
    totals = (
        txs.where(F.col("to_address").isNotNull())
        .select("hash", "block_hash", "to_address", "receipt_gas_used")
        .distinct()
        .groupBy("to_address")
        .agg(F.coalesce(F.sum("receipt_gas_used"), F.lit(0)).cast("long").alias("total_gas"))
    )
    ranked = top_k(totals, [F.desc("total_gas"), F.asc("to_address")], k)
    return ranked.select(F.col("rank").cast("int"), "to_address", "total_gas")


def top_senders_per_day(
    spark: SparkSession, source: str, start=None, end=None, k: int = 10
) -> DataFrame:
    """Per UTC day, the k addresses sending the most transactions, ranked."""
    raw = _raw_txs(
        spark, source, _range(start, end), ["hash", "block_hash", "from_address", "block_timestamp"]
    )
    entries = raw.select(
        *_trimmed("hash", "block_hash", "from_address"), "block_timestamp"
    ).distinct()
    counts = (
        entries.withColumn("block_date", utc_date_of_epoch(F.col("block_timestamp")))
        .groupBy("block_date", "from_address")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    ranked = top_k_per_group(
        counts, ["block_date"], [F.desc("transactions"), F.asc("from_address")], "from_address", k
    )
    return ranked.select(
        "block_date", F.col("rank").cast("int"), "from_address", "transactions"
    )


def _address_days(spark: SparkSession, source: str, date_range: DateRange | None) -> DataFrame:
    """(block_date, address, is_sender, is_receiver) per raw row side, trimmed."""
    raw = _raw_txs(spark, source, date_range, ["from_address", "to_address", "block_timestamp"])
    day = utc_date_of_epoch(F.col("block_timestamp")).alias("block_date")
    sent = raw.select(
        day, trim_spaces(F.col("from_address")).alias("address"),
        F.lit(1).alias("s"), F.lit(0).alias("r"), "block_timestamp",
    )
    received = raw.select(
        day, trim_spaces(F.col("to_address")).alias("address"),
        F.lit(0).alias("s"), F.lit(1).alias("r"), "block_timestamp",
    )
    return sent.unionByName(received).where(F.col("address").isNotNull())


def daily_active_addresses(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per UTC day: distinct active addresses, senders and receivers (exact)."""
    per_address = (
        _address_days(spark, source, _range(start, end))
        .groupBy("block_date", "address")
        .agg(F.max("s").alias("s"), F.max("r").alias("r"))
    )
    return per_address.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("active_addresses"),
        F.sum("s").cast("long").alias("senders"),
        F.sum("r").cast("long").alias("receivers"),
    )


def new_addresses_daily(spark: SparkSession, source: str) -> DataFrame:
    """Per UTC day: addresses seen for the first time, and the running total."""
    first = (
        _address_days(spark, source, None)
        .groupBy("address")
        .agg(F.min("block_timestamp").alias("first_ts"))
        .select(utc_date_of_epoch(F.col("first_ts")).alias("block_date"))
        .groupBy("block_date")
        .agg(F.count(F.lit(1)).alias("new_addresses"))
    )
    # One row per calendar day remains, so the running sum is a small single-partition step.
    running = Window.orderBy("block_date").rowsBetween(Window.unboundedPreceding, 0)
    return first.withColumn("cumulative_addresses", F.sum("new_addresses").over(running))


def counterparty_degrees(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per address: distinct counterparties and transactions as sender and receiver."""
    txs = clean_table(spark, source, TRANSACTIONS, _range(start, end))
    entries = (
        txs.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
        .select("hash", "block_hash", "from_address", "to_address")
        .distinct()
    )
    out = entries.groupBy(F.col("from_address").alias("address")).agg(
        F.countDistinct("to_address").alias("out_degree"), F.count(F.lit(1)).alias("out_tx")
    )
    inc = entries.groupBy(F.col("to_address").alias("address")).agg(
        F.countDistinct("from_address").alias("in_degree"), F.count(F.lit(1)).alias("in_tx")
    )
    zero = F.lit(0).cast("long")
    return out.join(inc, "address", "full").select(
        "address",
        F.coalesce("out_degree", zero).alias("out_degree"),
        F.coalesce("in_degree", zero).alias("in_degree"),
        F.coalesce("out_tx", zero).alias("out_tx"),
        F.coalesce("in_tx", zero).alias("in_tx"),
    )


def receiver_daily_volume(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per UTC day and receiver: transactions, failed transactions and total value."""
    raw = _raw_txs(
        spark, source, _range(start, end),
        ["hash", "block_hash", "to_address", "value", "receipt_status", "block_timestamp"],
    )
    entries = (
        raw.select(
            *_trimmed("hash", "block_hash", "to_address"),
            "value", "receipt_status", "block_timestamp",
        )
        .where(F.col("to_address").isNotNull())
        .distinct()
    )
    return (
        entries.withColumn("block_date", utc_date_of_epoch(F.col("block_timestamp")))
        .groupBy("block_date", "to_address")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("receipt_status") == 0).alias("failed"),
            F.sum("value").alias("total_value"),
        )
    )


def failed_tx_rate_by_receiver(
    spark: SparkSession, source: str, start=None, end=None, min_tx: int = 100
) -> DataFrame:
    """Failure rate per receiving address with at least ``min_tx`` transactions."""
    txs = clean_table(spark, source, TRANSACTIONS, _range(start, end))
    entries = (
        txs.where(F.col("to_address").isNotNull() & F.col("receipt_status").isNotNull())
        .select("hash", "block_hash", "to_address", "receipt_status")
        .distinct()
    )
    return (
        entries.groupBy("to_address")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("receipt_status") == 0).alias("failed"),
        )
        .where(F.col("transactions") >= min_tx)
        .withColumn("failure_rate", F.col("failed") / F.col("transactions"))
    )


# --- blocks over time ----------------------------------------------------------------

BLOCK_FACTS = ["number", "hash", "timestamp", "gas_used", "gas_limit", "base_fee_per_gas",
               "miner", "difficulty"]


def distinct_blocks(spark: SparkSession, source: str, date_range: DateRange) -> DataFrame:
    """Distinct block facts: a redelivered block counts once, a reorged one separately."""
    return clean_table(spark, source, BLOCKS, date_range).select(*BLOCK_FACTS).distinct()


def daily_chain_stats(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per UTC day of block time: blocks, transactions, gas, average base fee, senders."""
    rng = _range(start, end)
    blocks = distinct_blocks(spark, source, rng).withColumn(
        "block_date", utc_date(F.col("timestamp"))
    )
    per_day = blocks.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("gas_used").alias("gas_used"),
        F.avg("base_fee_per_gas").alias("avg_base_fee"),
    )
    block_days = blocks.select(F.col("hash").alias("block_hash"), "block_date").distinct()
    txs = (
        clean_table(spark, source, TRANSACTIONS, rng)
        .select("hash", "from_address", "block_hash")
        .distinct()
    )
    tx_days = (
        txs.join(block_days, "block_hash")
        .groupBy("block_date")
        .agg(
            F.countDistinct("hash").alias("transactions"),
            F.countDistinct("from_address").alias("senders"),
        )
    )
    zero = F.lit(0).cast("long")
    return per_day.join(tx_days, "block_date", "left").select(
        "block_date",
        "blocks",
        F.coalesce("transactions", zero).alias("transactions"),
        "gas_used",
        "avg_base_fee",
        F.coalesce("senders", zero).alias("senders"),
    )


def hourly_gas(blocks: DataFrame) -> DataFrame:
    """Per UTC hour of block time: blocks, gas used, utilisation, average base fee."""
    both = F.col("gas_used").isNotNull() & F.col("gas_limit").isNotNull()
    return (
        blocks.withColumn("window_start", utc_hour_start(F.col("timestamp")))
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.sum("gas_used").alias("gas_used"),
            F.sum(F.when(both, F.col("gas_used"))).alias("_used"),
            F.sum(F.when(both, F.col("gas_limit"))).alias("_limit"),
            F.avg("base_fee_per_gas").alias("avg_base_fee"),
        )
        .select(
            "window_start",
            "blocks",
            "gas_used",
            F.try_divide(F.col("_used").cast("double"), F.nullif(F.col("_limit"), F.lit(0)))
            .alias("utilisation"),
            "avg_base_fee",
        )
    )


def hourly_gas_usage(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per UTC hour of block time: blocks, gas used, gas limit use and average base fee."""
    return hourly_gas(distinct_blocks(spark, source, _range(start, end)))


def validator_daily_stats(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per UTC day and validator: blocks sealed, in-turn blocks and share of the day."""
    blocks = distinct_blocks(spark, source, _range(start, end)).where(F.col("miner").isNotNull())
    per_miner = (
        blocks.withColumn("block_date", utc_date(F.col("timestamp")))
        .groupBy("block_date", "miner")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.count_if(F.col("difficulty") == 2.0).alias("in_turn_blocks"),
        )
    )
    # Aggregated rows: one per validator and day, so the per-day window is small.
    day = Window.partitionBy("block_date")
    return per_miner.withColumn("share", F.col("blocks") / F.sum("blocks").over(day))


def base_fee_moving_average(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Mean base fee over each block and the 99 blocks before it in (number, hash) order."""
    entries = (
        clean_table(spark, source, BLOCKS, _range(start, end))
        .select("number", "hash", "base_fee_per_gas")
        .distinct()
    )
    return sliding_window(
        entries,
        order=["number", "hash", "base_fee_per_gas"],
        preceding=99,
        aggregates=lambda w: [
            F.avg("base_fee_per_gas").over(w).alias("avg_base_fee_100"),
            F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
        ],
    )


def block_time_gaps(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Seconds between each block number and the previous number present."""
    per_number = (
        clean_table(spark, source, BLOCKS, _range(start, end))
        .groupBy("number")
        .agg(F.min("timestamp").alias("ts"))
    )
    with_prev = sliding_window(
        per_number,
        order=["number"],
        preceding=1,
        aggregates=lambda w: [
            F.first("number").over(w).alias("prev_number"),
            F.first("ts").over(w).alias("prev_ts"),
            F.count(F.lit(1)).over(w).alias("_n"),
        ],
    )
    return with_prev.where(F.col("_n") == 2).select(
        "number",
        "prev_number",
        (F.col("number") - F.col("prev_number")).alias("number_gap"),
        (F.unix_seconds("ts") - F.unix_seconds("prev_ts")).alias("seconds"),
    )


# --- fees and values -----------------------------------------------------------------


def _price_entries(spark: SparkSession, source: str, date_range: DateRange) -> DataFrame:
    raw = _raw_txs(spark, source, date_range, ["hash", "block_hash", "gas_price", "block_timestamp"])
    return (
        raw.where(F.col("gas_price").isNotNull())
        .select(*_trimmed("hash", "block_hash"), "gas_price", "block_timestamp")
        .distinct()
        .withColumn("block_date", utc_date_of_epoch(F.col("block_timestamp")))
    )


def gas_price_median_daily(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Exact lower median gas price per UTC day (value at position ceil(n/2)).

    Prices are counted per day, then per range of prices within a quarter of a percent of each
    other. Only the range that holds a day's median is ranked price by price.
    """
    price_range = F.when(F.col("gas_price") > 0, F.floor(F.log2("gas_price") * 256)).otherwise(-1)
    counts = (
        _price_entries(spark, source, _range(start, end))
        .groupBy("block_date", "gas_price")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("prices", price_range)
    )
    counts = stage(counts, "prices")
    day = Window.partitionBy("block_date")
    before = lambda order: F.coalesce(
        F.sum("c").over(day.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    half = F.ceil(F.col("n") / 2)
    ranges = counts.groupBy("block_date", "prices").agg(F.sum("c").alias("c"))
    middle = (
        ranges.select("*", F.sum("c").over(day).alias("n"), before("prices").alias("below"))
        .where((F.col("below") < half) & (F.col("below") + F.col("c") >= half))
        .select("block_date", "prices", "n", "below")
    )
    # One row for each day.
    ranked = counts.join(F.broadcast(middle), ["block_date", "prices"]).withColumn(
        "below", F.col("below") + before("gas_price")
    )
    return ranked.where((F.col("below") < half) & (F.col("below") + F.col("c") >= half)).select(
        "block_date", F.col("n").alias("transactions"), F.col("gas_price").alias("median_gas_price")
    )


def value_histogram_daily(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per UTC day: transactions per power-of-ten bucket of value (NULL bucket for zero,
    negative, NaN or NULL values)."""
    raw = _raw_txs(spark, source, _range(start, end), ["hash", "block_hash", "value", "block_timestamp"])
    entries = raw.select(*_trimmed("hash", "block_hash"), "value", "block_timestamp").distinct()
    v = F.col("value")
    finite_positive = (v > 0) & ~F.isnan(v) & (v < F.lit(float("inf")))
    # The logarithm may round up to the next power of ten or down from it.
    near = F.floor(F.log10(v)).cast("int")
    power = lambda b: F.concat(F.lit("1e"), b.cast("string")).try_cast("double")
    exact = F.when(v < power(near), near - 1).when(v >= power(near + 1), near + 1).otherwise(near)
    bucket = F.when(finite_positive, exact)
    return (
        entries.select(
            utc_date_of_epoch(F.col("block_timestamp")).alias("block_date"), bucket.alias("bucket")
        )
        .groupBy("block_date", "bucket")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
