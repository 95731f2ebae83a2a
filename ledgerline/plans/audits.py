"""Data-quality audits of the raw exports: repeats, suspicious text, late deliveries,
reorganised and redelivered blocks, and address spelling variants.

All audits are aggregations with map-side partial aggregation; per-group arrays are
built with ``collect_set``, which also combines on the map side, so a hot key never
ships its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.convert import convert, or_fail
from ledgerline.functions.text import has_outer_whitespace, has_upper_hex, hex_lower
from ledgerline.functions.time import utc_date, utc_date_of_epoch
from ledgerline.operators.clean import enrich
from ledgerline.plans.etl import _range, clean_table
from ledgerline.sources.raw import extract_with_date, read_raw, table_path
from ledgerline.spec import BLOCKS, CONTRACTS, TRANSACTIONS

TABLE_SPECS = (BLOCKS, TRANSACTIONS, CONTRACTS)


def _partition_date(df: DataFrame, spec_name: str):
    day, failed = convert("date", F.col("date"), df.schema["date"].dataType)
    return or_fail(day, failed, F.col("date"), spec_name, "date")


def duplicate_report(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per raw table and delivery day: rows, distinct rows and exact repeats."""
    parts = []
    for spec in TABLE_SPECS:
        raw = extract_with_date(spark, source, spec, _range(start, end))
        per_row = raw.groupBy(*raw.columns).count()
        parts.append(
            per_row.groupBy("date")
            .agg(F.sum("count").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(
                F.lit(spec.name).alias("table_name"),
                _partition_date(per_row, spec.name).alias("partition_date"),
                "raw_rows",
                "distinct_rows",
                (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def whitespace_audit(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per clean text column: values with other white space at the ends, upper-case hex
    digits, or empty text. One global aggregate per table."""
    parts = []
    for spec in TABLE_SPECS:
        clean = clean_table(spark, source, spec, _range(start, end))
        aggs = []
        for c in spec.text_columns:
            v = F.col(c)
            aggs += [
                F.count_if(has_outer_whitespace(v)).alias(f"{c}__untrimmed"),
                F.count_if(has_upper_hex(v)).alias(f"{c}__upper"),
                F.count_if(v == "").alias(f"{c}__empty"),
            ]
        cells = F.array(
            *[
                F.struct(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__untrimmed").alias("untrimmed_rows"),
                    F.col(f"{c}__upper").alias("upper_case_rows"),
                    F.col(f"{c}__empty").alias("empty_rows"),
                )
                for c in spec.text_columns
            ]
        )
        parts.append(clean.agg(*aggs).select(F.inline(cells)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_rows_by_day(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per table and delivery day: rows delivered after the UTC day of their block time."""
    sides = [
        ("blocks", "chain_blocks", "timestamp"),
        ("transactions", "chain_txs", "block_timestamp"),
    ]
    parts = []
    for name, table, time_col in sides:
        raw = read_raw(spark, table_path(source, table), _range(start, end), ["date", time_col])
        day = _partition_date(raw, name)
        lag = F.datediff(day, utc_date_of_epoch(F.col(time_col)))
        parts.append(
            raw.select(day.alias("partition_date"), lag.alias("lag"))
            .groupBy("partition_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("lag") > 0).alias("late_rows"),
                F.max(F.when(F.col("lag") > 0, F.col("lag"))).alias("max_lag_days"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    return parts[0].unionByName(parts[1])


def block_number_conflicts(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Block numbers seen with two or more distinct (trimmed) hashes."""
    clean = clean_table(spark, source, BLOCKS, _range(start, end))
    return (
        clean.groupBy("number")
        .agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
        .where(F.size("hashes") >= 2)
        .select("number", F.size("hashes").cast("long").alias("hash_count"), "hashes")
    )


def block_redelivery(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Blocks delivered under more than one partition date."""
    clean = clean_table(spark, source, BLOCKS, _range(start, end)).where(
        F.col("hash").isNotNull()
    )
    return (
        clean.groupBy("number", "hash")
        .agg(
            F.countDistinct("partition_date").alias("partitions"),
            F.min("partition_date").alias("first_partition_date"),
            F.max("partition_date").alias("last_partition_date"),
        )
        .where(F.col("partitions") >= 2)
    )


def block_date_mismatch(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Blocks whose delivery date differs from the UTC date of their timestamp."""
    clean = clean_table(spark, source, BLOCKS, _range(start, end))
    rows = clean.select("number", "hash", "partition_date", "timestamp").distinct()
    return (
        rows.withColumn("block_date", utc_date(F.col("timestamp")))
        .where(F.col("partition_date") != F.col("block_date"))
        .select(
            "number",
            "hash",
            "partition_date",
            "block_date",
            F.datediff("partition_date", "block_date").alias("lag_days"),
        )
    )


def address_case_variants(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Addresses written in more than one letter case across the transaction columns.

    Each clean row contributes its distinct (lower-case form, spelling) pairs; a row is
    counted once per lower-case form through the pair holding its smallest spelling.
    """
    clean = clean_table(spark, source, TRANSACTIONS, _range(start, end))
    values = F.array_distinct(
        F.filter(
            F.array("from_address", "to_address", "receipt_contract_address"),
            lambda x: x.isNotNull(),
        )
    )
    pairs = F.transform(values, lambda x: F.struct(hex_lower(x).alias("l"), x.alias("s")))
    flagged = F.transform(
        pairs,
        lambda p: F.struct(
            p["l"].alias("address_lower"),
            p["s"].alias("spelling"),
            (
                p["s"]
                == F.array_min(
                    F.transform(F.filter(pairs, lambda q: q["l"] == p["l"]), lambda q: q["s"])
                )
            ).alias("first"),
        ),
    )
    return (
        clean.select(F.inline(flagged))
        .groupBy("address_lower")
        .agg(
            F.sort_array(F.collect_set("spelling")).alias("spellings"),
            F.count_if("first").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def fee_metric_daily_summary(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per partition date: blocks, blocks with the fee metric, its min, mean and max."""
    enriched = enrich(clean_table(spark, source, BLOCKS, _range(start, end)), BLOCKS)
    m = F.col("min_transaction_fee_percent")
    return enriched.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(m).alias("with_metric"),
        F.min(m).alias("min_fee_pct"),
        F.avg(m).alias("avg_fee_pct"),
        F.max(m).alias("max_fee_pct"),
    )


__all__ = [
    "address_case_variants",
    "block_date_mismatch",
    "block_number_conflicts",
    "block_redelivery",
    "duplicate_report",
    "fee_metric_daily_summary",
    "late_rows_by_day",
    "whitespace_audit",
]
