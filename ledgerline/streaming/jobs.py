"""Continuous loads and running statistics with Structured Streaming.

Raw files arrive in a landing folder (any order, any split into files); each job reads
them with the file stream source and runs until stopped, or, with ``available_now``, until
everything present has been processed. Progress and operator state live in the
checkpoint location, so a stopped job restarted with the same checkpoint neither loses nor
repeats output:

* Exact repeats of earlier raw rows are dropped with streaming ``dropDuplicates`` (state
  store; no watermark, because a repeat may arrive at any time).
* Appends mark their rows with the checkpoint and the micro-batch. Only the first batch
  after a start can be a replay; it adds just those of its rows that aren't there yet.
* The keyed merge of contracts rewrites only the delivery days that hold an arriving key. It is
  a ``max`` over ordered structs, so replays and arrival order do not matter. Receiver totals
  rewrite the hash buckets (``_bucket=<n>``) that their keys fall in.
* Small results (per hour, per day) are streaming aggregations in complete mode whose
  whole result replaces the target table each micro-batch; late rows update their hour or
  day because no watermark ever evicts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.convert import convert
from ledgerline.functions.text import trim_spaces
from ledgerline.operators.clean import enrich, normalise
from ledgerline.operators.quality import broken_rules
from ledgerline.operators.staging import scratch_path, stage
from ledgerline.plans.activity import BLOCK_FACTS, hourly_gas
from ledgerline.sinks.merge import merge_rows
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.raw import in_range
from ledgerline.spec import BLOCKS, CONTRACTS, ENRICHED_BLOCKS_SCHEMA, TRANSACTIONS, DateRange

BUCKETS = 64


def landing_pattern(root: str, table: str) -> str:
    """Files of ``table`` in a landing folder: ``<root>/<table>*.parquet``."""
    return f"{root.rstrip('/')}/{table}*.parquet"


def raw_stream(
    spark: SparkSession, root: str, table: str, date_range: DateRange | None, max_files: int | None = None
) -> DataFrame:
    """A raw table's files as they arrive, at most ``max_files`` in a batch if given."""
    pattern = landing_pattern(root, table)
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(pattern)
    return df if date_range is None else df.where(in_range(df, date_range))


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _defaults(spark: SparkSession, name: str, warehouse, checkpoint, start, end):
    return (
        warehouse if warehouse is not None else Warehouse.scratch(spark),
        checkpoint or scratch_path(spark, f"stream-{name}"),
        DateRange.of(start, end),
    )


# --- continuous loads ----------------------------------------------------------------


def _stream_load(spark, source, spec, name, start, end, warehouse, checkpoint, max_files,
                 available_now):
    warehouse, checkpoint, rng = _defaults(spark, name, warehouse, checkpoint, start, end)
    raw = raw_stream(spark, source, spec.raw_table, rng, max_files).select(*spec.raw_columns)
    fresh = raw.dropDuplicates()

    replayed = True

    def load(batch: DataFrame, batch_id: int) -> None:
        nonlocal replayed
        flagged = stage(
            enrich(normalise(batch, spec), spec).withColumn("broken_rules", broken_rules(spec)),
            f"{name}-batch",
        )
        write = warehouse.append_once if replayed else warehouse.append
        mark = f"{checkpoint.rstrip('/')}#{batch_id}"
        good = F.size("broken_rules") == 0
        write(flagged.where(good).drop("broken_rules"), spec.target, mark)
        write(flagged.where(~good), f"{spec.target}_QUARANTINE", mark)
        replayed = False

    query = _run(fresh.writeStream.foreachBatch(load), checkpoint, available_now)
    schema = ENRICHED_BLOCKS_SCHEMA if spec is BLOCKS else spec.clean_schema
    return query, warehouse.read(spark, spec.target, schema)


def blocks_stream_load(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Continuously clean, enrich and append arriving blocks to BLOCKS; rule breakers go to
    BLOCKS_QUARANTINE with the rules they break. Returns BLOCKS."""
    return _stream_load(spark, source, BLOCKS, "blocks", start, end, warehouse, checkpoint,
                        max_files, available_now)[1]


def transactions_stream_load(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Continuously clean and append arriving transactions to TRANSACTIONS; repeats of the
    14 load columns (any delivery date) are dropped. Returns TRANSACTIONS."""
    return _stream_load(spark, source, TRANSACTIONS, "transactions", start, end, warehouse,
                        checkpoint, max_files, available_now)[1]


# --- continuous keyed merge ----------------------------------------------------------


def merge_into_buckets(
    spark: SparkSession,
    updates: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: list[str],
    schema: T.StructType,
    combine,
) -> None:
    """Merge ``updates`` into ``table`` rewriting only the hash buckets of their keys.

    ``combine(stored, updates)`` returns the merged rows of the touched buckets.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(BUCKETS)).cast("int")
    updates = stage(updates.withColumn("_bucket", bucket), f"{table}-updates")
    touched = [r[0] for r in updates.select("_bucket").distinct().collect()]  # at most BUCKETS
    if not touched:
        return
    full = T.StructType(schema.fields + [T.StructField("_bucket", T.IntegerType())])
    stored = warehouse.read(spark, table, full).where(F.col("_bucket").isin(touched))
    merged = stage(combine(stored, updates).select(*full.fieldNames()), f"{table}-merged")
    warehouse.replace_partitions(merged, table, ["_bucket"])


CONTRACT_ROWS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("bytecode", T.StringType()),
        T.StructField("partition_date", T.DateType()),
    ]
)


def contracts_stream_upsert(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Continuously merge arriving contracts into CONTRACTS by address, the latest
    delivery date winning whatever the arrival order. Returns CONTRACTS."""
    warehouse, checkpoint, rng = _defaults(spark, "contracts", warehouse, checkpoint, start, end)
    raw = raw_stream(spark, source, CONTRACTS.raw_table, rng, max_files)
    rows = raw.select(
        trim_spaces(F.col("address")).alias("address"),
        trim_spaces(F.col("bytecode")).alias("bytecode"),
        convert("date", F.col("date"), raw.schema["date"].dataType)[0].alias("partition_date"),
    )
    order = CONTRACT_ROWS.fieldNames()
    started = True

    def merge(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        arrived = stage(batch, "contracts-batch")
        merge_rows(
            warehouse, CONTRACTS.target, arrived, ["address"], order, prefer_incoming=False, whole=started
        )
        started = False  # from now on this stream leaves no address twice

    _run(rows.writeStream.foreachBatch(merge), checkpoint, available_now)
    return warehouse.read(spark, CONTRACTS.target, CONTRACT_ROWS)


# --- running statistics --------------------------------------------------------------


def _replace_each_batch(result: DataFrame, warehouse: Warehouse, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.overwrite_table(batch, table)

    return result.writeStream.outputMode("complete").foreachBatch(write)


def hourly_gas_stream(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Keep HOURLY_GAS (per UTC hour: blocks, gas used, utilisation, average base fee)
    up to date as blocks arrive; late blocks update their hour."""
    warehouse, checkpoint, rng = _defaults(spark, "hourly-gas", warehouse, checkpoint, start, end)
    raw = raw_stream(spark, source, BLOCKS.raw_table, rng, max_files).select(*BLOCKS.raw_columns)
    facts = normalise(raw, BLOCKS).select(*BLOCK_FACTS).dropDuplicates()
    hours = hourly_gas(facts)
    _run(_replace_each_batch(hours, warehouse, "HOURLY_GAS"), checkpoint, available_now)
    return warehouse.read(spark, "HOURLY_GAS", hours.schema)


def rule_counts_stream(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Keep BLOCK_RULE_COUNTS (per partition date: rows and rule violations) up to date
    from the block stream, ignoring exact repeats of earlier raw rows."""
    warehouse, checkpoint, rng = _defaults(spark, "rule-counts", warehouse, checkpoint, start, end)
    raw = raw_stream(spark, source, BLOCKS.raw_table, rng, max_files).select(*BLOCKS.raw_columns)
    clean = normalise(raw.dropDuplicates(), BLOCKS)
    counts = clean.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.expr(r.bad)).alias(r.name) for r in BLOCKS.rules],
    )
    _run(_replace_each_batch(counts, warehouse, "BLOCK_RULE_COUNTS"), checkpoint, available_now)
    return warehouse.read(spark, "BLOCK_RULE_COUNTS", counts.schema)


RECEIVER_TOTALS = T.StructType(
    [
        T.StructField("to_address", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("total_value", T.DoubleType()),
    ]
)


def receiver_totals_stream(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None,
    checkpoint: str | None = None, max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Keep RECEIVER_TOTALS (per receiver: transactions, failures, value) up to date;
    an entry repeated in a later batch counts once."""
    warehouse, checkpoint, rng = _defaults(spark, "receiver-totals", warehouse, checkpoint, start, end)
    raw = raw_stream(spark, source, TRANSACTIONS.raw_table, rng, max_files)
    entries = (
        raw.select(
            *[trim_spaces(F.col(c)).alias(c) for c in ("hash", "block_hash", "to_address")],
            "value", "receipt_status", "block_timestamp",
        )
        .where(F.col("to_address").isNotNull())
        .dropDuplicates()
    )
    totals = entries.groupBy("to_address").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("receipt_status") == 0).alias("failed"),
        F.sum("value").alias("total_value"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_buckets(
            spark, batch, warehouse, "RECEIVER_TOTALS", ["to_address"], RECEIVER_TOTALS,
            lambda stored, new: stored.join(new.select("to_address"), "to_address", "left_anti")
            .unionByName(new),
        )

    _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)
    full = T.StructType(RECEIVER_TOTALS.fields + [T.StructField("_bucket", T.IntegerType())])
    return warehouse.read(spark, "RECEIVER_TOTALS", full).select(*RECEIVER_TOTALS.fieldNames())
