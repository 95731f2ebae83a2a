"""Cross-table reconciliation of blocks, transactions and contracts.

Each side is reduced (distinct keys, per-block sums) before it meets the other, so joins
see one row per key on the block and contract sides. Joins are equi-joins left to the
optimizer (AQE picks broadcast or sort-merge from runtime sizes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.clean import converted_columns, enrich
from ledgerline.operators.quality import broken_rules
from ledgerline.operators.staging import scratch_path, stage
from ledgerline.plans.etl import _range, _warehouse, clean_table
from ledgerline.sinks.merge import of_days, rewrite_days, same_key
from ledgerline.sinks.warehouse import DAY, LOAD, Warehouse, in_layout
from ledgerline.sources.raw import extract, read_raw, table_path
from ledgerline.spec import BLOCKS, CONTRACTS, TRANSACTIONS, DateRange, TableSpec

ALL = DateRange.everything()


def _all_clean(spark: SparkSession, source: str, spec) -> DataFrame:
    return clean_table(spark, source, spec, ALL)


def transactions_orphaned(spark: SparkSession, source: str) -> DataFrame:
    """Transactions whose block hash is missing or names no known block."""
    txs = _all_clean(spark, source, TRANSACTIONS).select("hash", "block_hash").distinct()
    blocks = _all_clean(spark, source, BLOCKS).select(F.col("hash").alias("block_hash"))
    blocks = blocks.where(F.col("block_hash").isNotNull()).distinct()
    missing = txs.where(F.col("block_hash").isNull()).withColumn("reason", F.lit("no_block_hash"))
    unknown = (
        txs.where(F.col("block_hash").isNotNull())
        .join(blocks, "block_hash", "left_anti")
        .select("hash", "block_hash", F.lit("unknown_block").alias("reason"))
    )
    return missing.unionByName(unknown)


def tx_multi_block(spark: SparkSession, source: str) -> DataFrame:
    """Transaction hashes recorded in two or more distinct blocks."""
    txs = _all_clean(spark, source, TRANSACTIONS)
    return (
        txs.groupBy("hash")
        .agg(F.sort_array(F.collect_set("block_hash")).alias("block_hashes"))
        .where(F.size("block_hashes") >= 2)
        .select("hash", F.size("block_hashes").cast("long").alias("block_count"), "block_hashes")
    )


def block_tx_count_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Blocks whose stated transaction count differs from the distinct transactions found."""
    blocks = (
        _all_clean(spark, source, BLOCKS)
        .select("number", "hash", "transaction_count")
        .where(F.col("hash").isNotNull() & F.col("transaction_count").isNotNull())
        .distinct()
    )
    found = (
        _all_clean(spark, source, TRANSACTIONS)
        .where(F.col("block_hash").isNotNull())
        .groupBy("block_hash")
        .agg(F.countDistinct("hash").alias("tx_hashes"))
    )
    return (
        blocks.join(found, blocks["hash"] == found["block_hash"], "left")
        .select(
            "number",
            "hash",
            "transaction_count",
            F.coalesce("tx_hashes", F.lit(0)).alias("tx_hashes"),
        )
        .withColumn("difference", F.col("tx_hashes") - F.col("transaction_count"))
        .where(F.col("difference") != 0)
    )


def block_gas_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Blocks whose gas used differs from the summed receipt gas of their transactions."""
    blocks = (
        _all_clean(spark, source, BLOCKS)
        .select("number", "hash", "gas_used")
        .where(F.col("hash").isNotNull() & F.col("gas_used").isNotNull())
        .distinct()
    )
    receipts = (
        _all_clean(spark, source, TRANSACTIONS)
        .where(F.col("block_hash").isNotNull())
        .select("block_hash", "hash", "receipt_gas_used")
        .distinct()
        .groupBy("block_hash")
        .agg(F.sum("receipt_gas_used").alias("receipt_gas"))
    )
    return (
        blocks.join(receipts, blocks["hash"] == receipts["block_hash"], "left")
        .select(
            "number",
            "hash",
            "gas_used",
            F.coalesce("receipt_gas", F.lit(0)).cast("long").alias("receipt_gas"),
        )
        .withColumn("difference", F.col("receipt_gas") - F.col("gas_used"))
        .where(F.col("difference") != 0)
    )


def contract_creation_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Addresses created by a transaction without a contract row, or the reverse."""
    created = (
        _all_clean(spark, source, TRANSACTIONS)
        .select(F.col("receipt_contract_address").alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
        .withColumn("_tx", F.lit(True))
    )
    rows = (
        _all_clean(spark, source, CONTRACTS)
        .select("address")
        .where(F.col("address").isNotNull())
        .distinct()
        .withColumn("_row", F.lit(True))
    )
    return (
        created.join(rows, "address", "full")
        .where(F.col("_tx").isNull() | F.col("_row").isNull())
        .select(
            "address",
            F.when(F.col("_row").isNull(), F.lit("no_contract_row"))
            .otherwise(F.lit("no_creation_tx"))
            .alias("side"),
        )
    )


def nonce_reuse(spark: SparkSession, source: str) -> DataFrame:
    """(sender, nonce) pairs carried by two or more distinct transaction hashes."""
    txs = _all_clean(spark, source, TRANSACTIONS).where(
        F.col("from_address").isNotNull() & F.col("num_sender_prior_transactions").isNotNull()
    )
    return (
        txs.groupBy("from_address", "num_sender_prior_transactions")
        .agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
        .where(F.size("hashes") >= 2)
        .select(
            "from_address",
            "num_sender_prior_transactions",
            F.size("hashes").cast("long").alias("hash_count"),
            "hashes",
        )
    )


def tx_with_block_time(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct clean transaction with the number and time of its block(s)."""
    txs = _all_clean(spark, source, TRANSACTIONS).distinct()
    blocks = (
        _all_clean(spark, source, BLOCKS)
        .where(F.col("hash").isNotNull())
        .select(
            F.col("hash").alias("_block"),
            F.col("number").alias("block_number"),
            F.col("timestamp").alias("block_timestamp"),
        )
        .distinct()
    )
    return txs.join(blocks, txs["block_hash"] == blocks["_block"], "left").drop("_block")


def tx_fee_paid(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Receipt gas used times gas price, exactly, as a 38-digit decimal."""
    txs = clean_table(spark, source, TRANSACTIONS, _range(start, end))
    rows = txs.select("hash", "block_hash", "from_address", "receipt_gas_used", "gas_price")
    fee = F.col("receipt_gas_used").cast("decimal(20,0)") * F.col("gas_price").cast(
        "decimal(20,0)"
    )
    return rows.distinct().withColumn("fee", fee.cast("decimal(38,0)"))


def contract_block_link(spark: SparkSession, source: str) -> DataFrame:
    """Contract rows whose creation block number is NULL or matches no exported block."""
    contracts = read_raw(
        spark, table_path(source, "chain_contracts"), None, ["address", "block_number"]
    )
    rows = contracts.select(F.trim("address").alias("address"), "block_number").distinct()
    numbers = read_raw(spark, table_path(source, "chain_blocks"), None, ["number"])
    numbers = numbers.where(F.col("number").isNotNull()).distinct()
    return rows.join(numbers, rows["block_number"] == numbers["number"], "left_anti")


def warehouse_reconcile(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Per warehouse table: rows that a load of the range should have left and that are
    missing, and rows that the table holds too often.

    Copies count. An absent table counts as empty; without a warehouse all three are absent.
    Reads the warehouse only.
    """
    warehouse = _warehouse(spark, warehouse)
    reports = []
    for spec in (BLOCKS, TRANSACTIONS, CONTRACTS):
        copies = _copies(spark, source, spec, _range(start, end), warehouse)

        def total(c):
            return F.coalesce(F.sum(c), F.lit(0))

        reports.append(
            copies.agg(
                total("e").alias("expected_rows"),
                total("h").alias("held_rows"),
                total(F.greatest(F.col("e") - F.col("h"), F.lit(0))).alias("missing_rows"),
                total(F.greatest(F.col("h") - F.col("e"), F.lit(0))).alias("surplus_rows"),
            ).select(F.lit(spec.name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def _copies(
    spark: SparkSession, source: str, spec: TableSpec, date_range: DateRange, warehouse: Warehouse
) -> DataFrame:
    """Each distinct row with how often a load of the range leaves it (e) and the table holds it (h).

    A load keeps distinct raw rows, so a clean row is left once for each different raw row that it
    comes from. Counting these by what the conversion took away needs a single shuffle of the rows.
    """
    raw = extract(spark, source, spec, date_range)
    same_type = lambda f: raw.schema[f.raw].dataType == spec.clean_schema[f.name].dataType
    taken = [
        F.nullif(F.col(f.raw), value) if same_type(f) else F.col(f.raw)
        for f, value in zip(spec.fields, converted_columns(raw, spec, strict=False), strict=True)
    ]
    taken = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(taken)])
    rows = enrich(raw.select(*converted_columns(raw, spec), taken.alias("_taken")), spec)
    expected = rows.where(F.size(broken_rules(spec)) == 0) if spec.rules else rows
    kind = rows.schema["_taken"].dataType
    rows = rows.drop("_taken")
    held = warehouse.read(spark, spec.target, rows.schema)
    if spec.keep_date:
        in_range = F.col("partition_date").between(F.lit(date_range.start), F.lit(date_range.end))
        held = held.where(in_range)
    sides = expected.select("*", F.lit(0).alias("_held"))
    both = sides.unionByName(held.select("*", F.lit(None).cast(kind).alias("_taken"), F.lit(1).alias("_held")))
    # Spark compares doubles in a normal form, so only the other columns can place rows for both counts.
    places = [c for c, kind in rows.dtypes if kind != "double"]
    return both.repartition(*places).groupBy(*rows.columns).agg(F.count_distinct("_taken").alias("e"), F.sum("_held").alias("h"))


PENDING = T.StructType().add("path", "string").add("days", T.ArrayType(T.DateType()))


def warehouse_repair(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Leave every expected row in its warehouse table as often as a load of the range would.

    Appends missing copies and removes surplus ones; rows that the range doesn't explain stay.
    Only delivery days that hold surplus copies are rewritten. What they will hold is written
    first and noted in a table, so a run that was stopped in between is completed by the next.
    """
    warehouse = _warehouse(spark, warehouse)
    reports = []
    for spec in (BLOCKS, TRANSACTIONS, CONTRACTS):
        _complete_repair(spark, spec, warehouse)
        copies = _copies(spark, source, spec, _range(start, end), warehouse).where("e > 0")
        columns = copies.columns[:-2]
        # Of a row that is held as often as it should be, only the counts are kept.
        wrong = stage(copies.select(*[F.when(F.col("e") != F.col("h"), F.col(c)).alias(c) for c in columns], "e", "h"), "repair")
        expected, *counts = wrong.agg(
            F.coalesce(F.sum("e"), F.lit(0)),
            F.coalesce(F.sum(F.greatest(F.col("e") - F.col("h"), F.lit(0))), F.lit(0)),
            F.coalesce(F.sum(F.greatest(F.col("h") - F.col("e"), F.lit(0))), F.lit(0)),
        ).first()
        reports.append((spec.name, expected, *counts))
        if counts[1]:
            _remove_surplus(spark, spec, warehouse, wrong.where("h > e").select(*columns, "e"))
        if counts[0]:
            times = F.explode(F.sequence(F.lit(1), F.col("e") - F.col("h")))
            missing = wrong.where("e > h").select(*columns, times.alias("_n")).drop("_n")
            warehouse.append(missing, spec.target, gather=DAY in columns)
    return spark.createDataFrame(reports, "table_name string, expected_rows long, appended_rows long, removed_rows long")


def _remove_surplus(spark: SparkSession, spec: TableSpec, warehouse: Warehouse, surplus: DataFrame) -> None:
    """Keep ``e`` copies of each row of ``surplus``, those of the earliest delivery days."""
    columns = surplus.columns[:-1]
    layout = in_layout(surplus.drop("e")).schema
    stored = warehouse.read(spark, spec.target, layout).alias("s")
    matching = same_key("s", "w", columns)
    # Counting copies first keeps a row that is held very often in one small group.
    held = stored.join(surplus.alias("w"), matching).groupBy(*[F.col(f"s.{c}") for c in layout.names], "w.e").count()
    before = Window.partitionBy(*columns).orderBy(DAY, LOAD).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("e") - F.coalesce(F.sum("count").over(before), F.lit(0))
    held = stage(held.withColumn("keep", F.greatest(F.least(left, "count"), F.lit(0))), "repair-copies")
    days = [r[0] for r in held.where("keep < count").select(DAY).distinct().collect()]  # bounded by the calendar
    others = stored.where(of_days(days)).join(surplus.alias("w"), matching, "left_anti")
    again = held.where(of_days(days) & (F.col("keep") > 0)).withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("keep"))))
    path = scratch_path(spark, "repair-days")
    others.unionByName(again.select(*layout.names)).write.parquet(path)
    note = spark.createDataFrame([(path, days)], PENDING).coalesce(1)
    warehouse.overwrite_table(note, _pending(spec))
    _complete_repair(spark, spec, warehouse)


def _pending(spec: TableSpec) -> str:
    return f"_{spec.target}_PENDING_REPAIR"


def _complete_repair(spark: SparkSession, spec: TableSpec, warehouse: Warehouse) -> None:
    """Put the noted rows in place of the days they belong to, then drop the note."""
    for note in warehouse.read(spark, _pending(spec), PENDING).collect():  # one row or none
        rewrite_days(warehouse, spec.target, spark.read.parquet(note.path), note.days)
        warehouse.overwrite_table(spark.createDataFrame([], PENDING), _pending(spec))
