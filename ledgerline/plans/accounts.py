"""What single accounts earned, spent, sent and left out.

Hot accounts are reduced before any step that brings an account's rows together: sums and
counts are partly aggregated where the rows are read, nonces meet in chunks of bounded width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces
from ledgerline.functions.time import utc_date, utc_date_of_epoch
from ledgerline.plans.etl import _range, clean_table
from ledgerline.plans.loads import latest_deliveries
from ledgerline.sources.raw import read_raw, table_path
from ledgerline.spec import BLOCKS, TRANSACTIONS, DateRange

# Numbers that a sender's transactions carry are compared within chunks of this width first.
NONCE_CHUNK = 100_000


def _exact_product(a: str, b: str) -> Column:
    wide = F.col(a).cast("decimal(20,0)") * F.col(b).cast("decimal(20,0)")
    return wide.cast("decimal(38,0)")


def address_balance_changes(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per address: value received and sent, fees paid and the resulting change of balance.

    Each transaction hash counts once, as last delivered. Failed transactions move no value
    but cost their fee; a contract creation pays the contract that it creates.
    """
    txs = latest_deliveries(
        spark, source, TRANSACTIONS, _range(start, end), ["hash"], TRANSACTIONS.clean_columns
    )
    moved = F.when(F.col("receipt_status") == 0, F.lit(0.0)).otherwise(
        F.coalesce("value", F.lit(0.0))
    )
    fee = F.coalesce(
        _exact_product("receipt_gas_used", "gas_price"), F.lit(0).cast("decimal(38,0)")
    )
    nothing = F.lit(0).cast("decimal(38,0)")

    def side(address: Column, received: Column, sent: Column, paid: Column) -> Column:
        return F.struct(
            address.alias("address"), received.alias("received"), sent.alias("sent"),
            paid.alias("fee"),
        )

    receiver = F.coalesce("to_address", "receipt_contract_address")
    sides = F.array(
        side(F.col("from_address"), F.lit(0.0), moved, fee),
        side(receiver, moved, F.lit(0.0), nothing),
    )
    totals = (
        txs.select(F.inline(sides))
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.sum("received").alias("received"),
            F.sum("sent").alias("sent"),
            F.sum("fee").alias("fees_paid"),
        )
    )
    change = F.col("received") - F.col("sent") - F.col("fees_paid").cast("double")
    return totals.withColumn("net_change", change)


def validator_fee_income(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per UTC day and validator: the fees of its blocks' transactions, as base fees and tips.

    Transactions are summed per block before they meet the blocks, so a busy validator's
    transactions never gather in one task.
    """
    entries = (
        clean_table(spark, source, TRANSACTIONS, _range(start, end))
        .select("hash", "block_hash", "receipt_gas_used", "gas_price")
        .dropna()
        .distinct()
    )
    per_block = entries.groupBy("block_hash").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(_exact_product("receipt_gas_used", "gas_price")).alias("fees"),
        F.sum(F.col("receipt_gas_used").cast("decimal(20,0)")).cast("decimal(20,0)").alias("gas"),
    )
    blocks = latest_deliveries(
        spark, source, BLOCKS, DateRange.everything(), ["number", "hash"], BLOCKS.clean_columns
    )
    base = _exact_product("gas", "base_fee_per_gas")
    zero = F.lit(0).cast("decimal(38,0)")
    return (
        per_block.join(blocks, per_block["block_hash"] == blocks["hash"])
        .select(
            utc_date(F.col("timestamp")).alias("block_date"), "miner", "transactions", "fees",
            base.alias("base"), (F.col("fees") - base).cast("decimal(38,0)").alias("tip"),
        )
        .groupBy("block_date", "miner")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("fees").alias("fees"),
            F.coalesce(F.sum("base"), zero).alias("base_fees"),
            F.coalesce(F.sum("tip"), zero).alias("tips"),
        )
    )


def sandwich_candidates(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Senders whose transactions to a contract enclose those of others in the same block.

    Transactions with one place in the block are counted from running totals, without pairing
    senders. The rare hashes with several places are compared with the spans directly, so that
    each counts once. A group is what one block holds for one receiver.
    """
    columns = ["hash", "block_hash", "from_address", "to_address"]
    raw = read_raw(
        spark, table_path(source, TRANSACTIONS.raw_table), _range(start, end),
        [*columns, "transaction_index"],
    )
    place = ["block_hash", "to_address"]
    entries = (
        raw.select(*[trim_spaces(F.col(c)).alias(c) for c in columns], "transaction_index")
        .dropna(subset=place)
        .distinct()
        .withColumn("places", F.count(F.lit(1)).over(Window.partitionBy(*place, "hash")))
    )
    single = (F.col("places") == 1).cast("long")
    index = F.col("transaction_index")
    ordered = Window.partitionBy(*place).orderBy("transaction_index")
    own = Window.partitionBy(*place, "from_address")
    spans = (
        entries.withColumn(
            "before", F.coalesce(F.sum(single).over(ordered.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        .withColumn("upto", F.sum(single).over(ordered.rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("first_index", F.min(index).over(own))
        .withColumn("last_index", F.max(index).over(own))
        .where(F.col("first_index") < F.col("last_index"))
        .groupBy(*place, "from_address", "first_index", "last_index")
        .agg(
            (
                F.max(F.when(index == F.col("last_index"), F.col("before")))
                - F.max(F.when(index == F.col("first_index"), F.col("upto")))
                - F.sum(F.when((index > F.col("first_index")) & (index < F.col("last_index")), single).otherwise(0))
            ).alias("enclosed")
        )
    )
    several = entries.where(F.col("places") > 1).alias("m")
    found = (
        spans.alias("s")
        .join(several, [F.col(f"s.{c}") == F.col(f"m.{c}") for c in place])
        .where(
            ~F.col("s.from_address").eqNullSafe(F.col("m.from_address"))
            & (F.col("m.transaction_index") > F.col("first_index"))
            & (F.col("m.transaction_index") < F.col("last_index"))
        )
        .groupBy(*[F.col(f"s.{c}").alias(c) for c in (*place, "from_address")])
        .agg(F.countDistinct("m.hash").alias("more"))
    )
    return (
        spans.join(found, [*place, "from_address"], "left")
        .withColumn("enclosed", F.col("enclosed") + F.coalesce("more", F.lit(0)))
        .where(F.col("enclosed") > 0)
        .select(*place, "from_address", "first_index", "last_index", "enclosed")
    )


def missing_nonces(spark: SparkSession, source: str) -> DataFrame:
    """Runs of numbers that no transaction of a sender carries, between two that exist.

    Gaps within a chunk of numbers are found chunk by chunk, those between chunks from the
    chunks' ends, so a sender with very many transactions is spread over many tasks.
    """
    raw = read_raw(
        spark, table_path(source, TRANSACTIONS.raw_table), None, ["from_address", "nonce"]
    )
    numbers = (
        raw.where(F.col("nonce") >= 0)
        .select(trim_spaces(F.col("from_address")).alias("from_address"), F.col("nonce").alias("low"))
        .distinct()
        .withColumn("high", F.col("low"))
        .withColumn("chunk", F.floor(F.col("low") / NONCE_CHUNK))
    )
    chunks = numbers.groupBy("from_address", "chunk").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )

    def gaps(df: DataFrame, *within: str) -> DataFrame:
        following = F.lead("low").over(Window.partitionBy(*within).orderBy("low"))
        return (
            df.withColumn("next", following)
            .where(F.col("next") > F.col("high") + 1)
            .select(
                "from_address",
                (F.col("high") + 1).alias("first_missing"),
                (F.col("next") - 1).alias("last_missing"),
                (F.col("next") - F.col("high") - 1).alias("missing"),
            )
        )

    return gaps(numbers, "from_address", "chunk").unionByName(gaps(chunks, "from_address"))


def sender_retention_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Of the senders first seen in a week (named by its Monday), how many send again in each
    later week."""
    raw = read_raw(
        spark, table_path(source, TRANSACTIONS.raw_table), None, ["from_address", "block_timestamp"]
    )
    day = utc_date_of_epoch(F.col("block_timestamp"))
    active = raw.select(
        trim_spaces(F.col("from_address")).alias("sender"),
        F.date_sub(day, F.weekday(day)).alias("week"),
    ).distinct()
    cohort = F.min("week").over(Window.partitionBy("sender"))
    counts = (
        active.withColumn("cohort_week", cohort)
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        )
        .agg(F.count(F.lit(1)).alias("senders"))
    )
    size = F.max("senders").over(Window.partitionBy("cohort_week"))  # all are there in week 0
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("senders") / F.col("cohort_size")
    )


def gas_usage_cube(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Transactions and gas per UTC day, validator and transaction type, with every subtotal.

    A column that a row doesn't group by is null and has its flag set, which tells it from a real
    null. Transactions are added up for each block before they meet the blocks, and for each
    combination of all three columns before the subtotals, so these cost next to nothing.
    """
    per_block = (
        clean_table(spark, source, TRANSACTIONS, _range(start, end))
        .select("hash", "block_hash", "receipt_gas_used", "transaction_type")
        .distinct()
        .groupBy("block_hash", "transaction_type")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("receipt_gas_used"), F.lit(0)).alias("gas"))
    )
    blocks = latest_deliveries(
        spark, source, BLOCKS, DateRange.everything(), ["number", "hash"], BLOCKS.clean_columns
    )
    columns = ["block_date", "miner", "transaction_type"]
    finest = (
        per_block.join(blocks, per_block["block_hash"] == blocks["hash"])
        .select(utc_date(F.col("timestamp")).alias("block_date"), "miner", "transaction_type", "n", "gas")
        .groupBy(*columns)
        .agg(F.sum("n").alias("n"), F.sum("gas").alias("gas"))
    )
    flags = zip(columns, ["all_dates", "all_miners", "all_types"], strict=True)
    return (
        finest.cube(*columns)
        .agg(*[(F.grouping(c) == 1).alias(name) for c, name in flags], F.sum("n").alias("transactions"), F.sum("gas").alias("gas_used"))
        .where("transactions > 0")  # the grand total of nothing
    )
