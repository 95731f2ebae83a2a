"""The table jobs: extract, clean, enrich, check and load blocks, transactions and contracts.

Every job takes the session, the folder holding the raw tables and an inclusive range of
delivery dates (default: the year 2026), and returns a DataFrame. Loads write to a
:class:`~ledgerline.sinks.warehouse.Warehouse` (a fresh one in the scratch folder when
none is given) and return the rows they wrote.

Load plan: one scan of the requested days, one deduplicating shuffle, conversion, then the
result is staged once in the shared scratch folder. The gate counts rule breakers in one
aggregate over the staged rule columns and the append copies the staged rows, so a failing
gate writes nothing to the target and the source is never scanned or shuffled twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.convert import convert, or_fail
from ledgerline.operators.clean import clean, enrich, normalise
from ledgerline.operators.quality import (
    GateError,
    VERDICT_SCHEMA,
    broken_rules,
    check_schema,
    gate,
    rule_counts,
    rule_counts_by,
    rule_metrics,
    schema_diff,
    verdict,
)
from ledgerline.operators.staging import stage
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.raw import extract, extract_with_date, read_raw, table_path
from ledgerline.spec import BLOCKS, CONTRACTS, TRANSACTIONS, DateRange, TableSpec


def _range(start, end) -> DateRange:
    return DateRange.of(start, end)


def clean_table(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    date_range: DateRange | None = None,
    dedup: str = "before",
) -> DataFrame:
    return clean(extract(spark, source, spec, date_range), spec, dedup)


# --- extract -------------------------------------------------------------------------


def blocks_extract(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Raw block rows of the range with the 12 columns the block load uses."""
    return extract(spark, source, BLOCKS, _range(start, end))


def transactions_extract(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Raw transaction rows of the range with the 14 load columns (no date)."""
    return extract(spark, source, TRANSACTIONS, _range(start, end))


def contracts_extract(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Raw contract rows of the range: address and bytecode."""
    return extract(spark, source, CONTRACTS, _range(start, end))


# --- clean and enrich ----------------------------------------------------------------


def blocks_clean(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Blocks deduplicated over the raw row (date included), then typed and trimmed."""
    return clean_table(spark, source, BLOCKS, _range(start, end))


def transactions_clean(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Transactions deduplicated over the 14 raw columns (across days), then converted."""
    return clean_table(spark, source, TRANSACTIONS, _range(start, end))


def contracts_clean(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Contracts deduplicated over (address, bytecode), then trimmed."""
    return clean_table(spark, source, CONTRACTS, _range(start, end))


def blocks_clean_dedup_after(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Blocks cleaned first, repeats removed over the clean columns."""
    return clean_table(spark, source, BLOCKS, _range(start, end), dedup="after")


def transactions_clean_dedup_after(
    spark: SparkSession, source: str, start=None, end=None
) -> DataFrame:
    """Transactions cleaned first, repeats removed over the clean columns."""
    return clean_table(spark, source, TRANSACTIONS, _range(start, end), dedup="after")


def contracts_clean_dedup_after(
    spark: SparkSession, source: str, start=None, end=None
) -> DataFrame:
    """Contracts cleaned first, repeats removed over the clean columns."""
    return clean_table(spark, source, CONTRACTS, _range(start, end), dedup="after")


def blocks_enrich(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Clean blocks plus the per-block minimum transaction fee percent."""
    return enrich(blocks_clean(spark, source, start, end), BLOCKS)


# --- checks --------------------------------------------------------------------------


def blocks_rule_counts(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """One row: clean blocks of the range breaking each block rule."""
    return rule_counts(blocks_clean(spark, source, start, end), BLOCKS)


def transactions_rule_counts(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """One row: clean transactions of the range breaking each transaction rule."""
    return rule_counts(transactions_clean(spark, source, start, end), TRANSACTIONS)


def blocks_rule_counts_by_day(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per partition date: clean block rows and the rows breaking each rule."""
    return rule_counts_by(blocks_clean(spark, source, start, end), BLOCKS, "partition_date")


def transactions_rule_counts_by_day(
    spark: SparkSession, source: str, start=None, end=None
) -> DataFrame:
    """Per partition date, each day cleaned on its own: rows and rule violations.

    Deduplicating over (date, 14 columns) is the same as cleaning each day alone, so one
    aggregation serves all days.
    """
    raw = extract_with_date(spark, source, TRANSACTIONS, _range(start, end)).dropDuplicates()
    day, failed = convert("date", F.col("date"), raw.schema["date"].dataType)
    daily = normalise(raw, TRANSACTIONS, keep=("date",)).withColumn(
        "partition_date", or_fail(day, failed, F.col("date"), TRANSACTIONS.name, "date")
    )
    return rule_counts_by(daily, TRANSACTIONS, "partition_date")


def _verdict(spark: SparkSession, spec: TableSpec, cleaned: Callable[[], DataFrame]) -> DataFrame:
    """The gate's verdict, also when the raw table lacks columns and can't be cleaned."""
    try:
        return verdict(spark, cleaned(), spec)
    except GateError as e:
        return spark.createDataFrame([(spec.name, False, e.check, e.count)], VERDICT_SCHEMA)


def blocks_validate(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """The block gate's verdict for the range as one row."""
    return _verdict(spark, BLOCKS, lambda: blocks_clean(spark, source, start, end))


def transactions_validate(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """The transaction gate's verdict for the range as one row."""
    return _verdict(spark, TRANSACTIONS, lambda: transactions_clean(spark, source, start, end))


def contracts_validate(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """The contract schema gate's verdict; reads no rows."""
    return _verdict(spark, CONTRACTS, lambda: contracts_clean(spark, source, start, end))


RAW_SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def raw_schema_check(spark: SparkSession, source: str) -> DataFrame:
    """Missing and mistyped columns of each raw table against its load's clean contract.

    Only the file footers are read.
    """
    contracts = [
        ("chain_blocks", BLOCKS),
        ("block_feed", BLOCKS),
        ("chain_txs", TRANSACTIONS),
        ("chain_contracts", CONTRACTS),
    ]
    rows = []
    for table, spec in contracts:
        schema = spark.read.parquet(table_path(source, table)).schema
        diff = schema_diff(schema, spec.clean_schema)
        for col in diff.missing:
            expected = spec.clean_schema[col].dataType.simpleString()
            rows.append((table, col, "missing", expected, None))
        for col, expected, actual in diff.wrong:
            rows.append((table, col, "wrong_type", expected, actual))
    return spark.createDataFrame(rows, RAW_SCHEMA_CHECK_SCHEMA)


# --- loads ---------------------------------------------------------------------------


def prepare(
    spark: SparkSession, source: str, spec: TableSpec, date_range: DateRange, raw=None
) -> DataFrame:
    """Clean (and enrich) a range, check the schema and stage the rows once."""
    return prepare_counted(spark, source, spec, date_range, raw)[0]


def prepare_counted(
    spark: SparkSession, source: str, spec: TableSpec, date_range: DateRange, raw=None
) -> tuple[DataFrame, dict[str, int]]:
    """:func:`prepare`, also returning the row count and rule counts of the staged rows.

    The counts are one global aggregate over the staged table, which reads only the rule
    columns; a single row reaches the driver.
    """
    raw = raw if raw is not None else extract(spark, source, spec, date_range)
    cleaned = clean(raw, spec)
    check_schema(cleaned, spec)
    staged = stage(enrich(cleaned, spec), f"{spec.name}-rows")
    return staged, staged.agg(*rule_metrics(spec)).first().asDict()


def load_table(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    date_range: DateRange,
    warehouse: Warehouse,
) -> DataFrame:
    """Gate a range and append it to the spec's target; returns the rows appended."""
    return load_counted(spark, source, spec, date_range, warehouse)[0]


def load_counted(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    date_range: DateRange,
    warehouse: Warehouse,
) -> tuple[DataFrame, int]:
    staged, counts = prepare_counted(spark, source, spec, date_range)
    gate(staged, spec, counts)
    warehouse.append(staged, spec.target)
    return staged, counts["rows"]


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.scratch(spark)


def blocks_load(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract, clean, gate, enrich and append a range of blocks to BLOCKS."""
    return load_table(spark, source, BLOCKS, _range(start, end), _warehouse(spark, warehouse))


def transactions_load(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract, clean, gate and append a range of transactions to TRANSACTIONS."""
    return load_table(
        spark, source, TRANSACTIONS, _range(start, end), _warehouse(spark, warehouse)
    )


def contracts_load(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract, clean, schema-check and append a range of contracts to CONTRACTS."""
    return load_table(spark, source, CONTRACTS, _range(start, end), _warehouse(spark, warehouse))


LOAD_REPORT_SCHEMA = T.StructType(
    VERDICT_SCHEMA.fields + [T.StructField("rows_written", T.LongType())]
)


def chain_load_all(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load blocks, transactions and contracts for one range; one report row per table.

    Each table is gated and written on its own: a failing table writes nothing and the
    others still load. A value that does not convert counts as a wrong type.
    """
    warehouse = _warehouse(spark, warehouse)
    date_range = _range(start, end)
    report = []
    for spec in (BLOCKS, TRANSACTIONS, CONTRACTS):
        try:
            _, written = load_counted(spark, source, spec, date_range, warehouse)
            report.append((spec.name, True, None, None, written))
        except GateError as e:
            report.append((spec.name, False, e.check, e.count, 0))
        except PySparkException as e:
            if "does not convert" not in str(e):
                raise
            report.append((spec.name, False, "wrong_types", None, 0))
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def quarantine_load(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    date_range: DateRange,
    warehouse: Warehouse,
    quarantine_table: str,
) -> DataFrame:
    """Append rule-passing rows to the target and the others, with the names of the
    rules they break, to ``quarantine_table``. Returns every row with ``broken_rules``."""
    cleaned = clean(extract(spark, source, spec, date_range), spec)
    check_schema(cleaned, spec)
    flagged = stage(
        enrich(cleaned, spec).withColumn("broken_rules", broken_rules(spec)),
        f"{spec.name}-flagged",
    )
    passing = flagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    warehouse.append(passing, spec.target)
    warehouse.append(flagged.where(F.size("broken_rules") > 0), quarantine_table)
    return flagged


def blocks_quarantine(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load blocks, quarantining rule breakers in BLOCKS_QUARANTINE instead of failing."""
    return quarantine_load(
        spark, source, BLOCKS, _range(start, end), _warehouse(spark, warehouse),
        "BLOCKS_QUARANTINE",
    )


def transactions_quarantine(
    spark: SparkSession, source: str, start=None, end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load transactions, quarantining rule breakers in TRANSACTIONS_QUARANTINE."""
    return quarantine_load(
        spark, source, TRANSACTIONS, _range(start, end), _warehouse(spark, warehouse),
        "TRANSACTIONS_QUARANTINE",
    )


def delivery_days(spark: SparkSession, source: str, spec: TableSpec, date_range: DateRange):
    """The distinct delivery dates of a range, ascending (one small row per day)."""
    path = table_path(source, spec.raw_table)
    days = read_raw(spark, path, date_range, ["date"]).distinct().collect()
    return sorted(dt.date.fromisoformat(str(r[0])[:10]) for r in days)
