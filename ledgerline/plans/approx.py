"""Approximate statistics for very large ranges, with stated error bounds.

* Distinct counts use the Apache DataSketches theta sketch built into Spark: sketches are
  built per partition and merged, so only sketches of bounded size are shuffled. A theta
  sketch holds the hashes themselves up to its size, so small counts are exact.
* Percentiles use ``percentile_approx`` (a mergeable quantile summary) with a rank error
  of at most n / accuracy.
* Heavy hitters are counted per receiver with map-side partial aggregation, which
  reduces each hot key to one row per partition before the shuffle; only receivers above
  the threshold leave the aggregation.
* The daily sample keeps each entry by a seeded hash of the entry, so it is independent
  per entry, reproducible, and unaffected by partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces
from ledgerline.functions.time import utc_date_of_epoch
from ledgerline.plans.activity import _address_days, _price_entries, _raw_txs
from ledgerline.plans.etl import _range, clean_table
from ledgerline.spec import TRANSACTIONS

def _filled(address: str) -> Column:
    """Distinct for distinct addresses and never empty: sketches skip empty text."""
    return F.concat(F.lit("."), F.col(address))


# log2 of the hashes a sketch keeps; relative standard error 1 / sqrt(2^k).
DAILY_LG_K = 14
GLOBAL_LG_K = 16


def daily_active_addresses_approx(
    spark: SparkSession, source: str, start=None, end=None
) -> DataFrame:
    """Per UTC day: estimated distinct active addresses (exact for small days)."""
    rows = _address_days(spark, source, _range(start, end))
    sketch = F.theta_sketch_agg(_filled("address"), DAILY_LG_K)
    return rows.groupBy("block_date").agg(
        F.theta_sketch_estimate(sketch).alias("active_addresses_estimate")
    )


def distinct_senders_approx(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Estimated distinct sending addresses of the range (exact when small)."""
    txs = clean_table(spark, source, TRANSACTIONS, _range(start, end))
    sketch = F.theta_sketch_agg(_filled("from_address"), GLOBAL_LG_K)
    return txs.agg(F.theta_sketch_estimate(sketch).alias("senders_estimate"))


def gas_price_percentiles_approx(
    spark: SparkSession, source: str, start=None, end=None, accuracy: int = 10000
) -> DataFrame:
    """Per UTC day: exact entry count and approximate 50th, 90th and 99th percentiles."""
    entries = _price_entries(spark, source, _range(start, end))
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], accuracy)
    return (
        entries.groupBy("block_date")
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("q"))
        .select(
            "block_date",
            "transactions",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_hitter_receivers_approx(
    spark: SparkSession, source: str, start=None, end=None, threshold: float = 0.01
) -> DataFrame:
    """Receivers taking at least ``threshold`` of all entries, with their share."""
    entries = (
        clean_table(spark, source, TRANSACTIONS, _range(start, end))
        .where(F.col("to_address").isNotNull())
        .select("hash", "block_hash", "to_address")
        .distinct()
    )
    counts = entries.groupBy("to_address").agg(F.count(F.lit(1)).alias("n"))
    # One scalar (the number of entries) reaches the driver.
    total = counts.agg(F.sum("n")).first()[0] or 0
    shares = counts.select(
        "to_address", (F.col("n") / F.lit(max(total, 1))).alias("estimated_share")
    )
    return shares.where(F.col("estimated_share") >= threshold)


def daily_tx_sample(
    spark: SparkSession, source: str, start=None, end=None, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A Bernoulli sample of distinct transaction entries with the same rate every day."""
    raw = _raw_txs(
        spark, source, _range(start, end),
        ["hash", "block_hash", "from_address", "to_address", "value", "gas_price",
         "receipt_status", "block_timestamp"],
    )
    entries = raw.select(
        *[trim_spaces(F.col(c)).alias(c) for c in ("hash", "block_hash", "from_address", "to_address")],
        "value", "gas_price", "receipt_status", "block_timestamp",
    ).distinct()
    cols = entries.columns
    # The low 53 bits of a seeded 64-bit hash of the whole entry, mapped to [0, 1).
    low_bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit((1 << 53) - 1))
    u = low_bits.cast("double") / F.lit(float(1 << 53))
    return entries.where(u < F.lit(fraction)).select(
        "hash", "block_hash", "from_address", "to_address", "value", "gas_price", "receipt_status",
        utc_date_of_epoch(F.col("block_timestamp")).alias("block_date"),
    )
