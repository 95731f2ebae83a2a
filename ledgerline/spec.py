"""Table specifications: every table is declared once and all stages derive from it.

A spec names the raw columns the load reads, the clean column each becomes and its kind
(how it is converted), whether the delivery date takes part in deduplication, the row
rules of the quality gate and the warehouse table the load appends to.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Clean Spark type of each column kind.
KIND_TYPES: dict[str, T.DataType] = {
    "text": T.StringType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "epoch": T.TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """One load column: raw name, clean name and conversion kind."""

    raw: str
    name: str
    kind: str

    @property
    def data_type(self) -> T.DataType:
        return KIND_TYPES[self.kind]


@dataclass(frozen=True)
class Rule:
    """A row rule of the quality gate.

    ``bad`` is a Spark SQL predicate that is true for a row breaking the rule; a NULL
    operand makes it NULL, which never counts as a violation.
    """

    name: str
    bad: str
    message: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    raw_table: str
    target: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()
    derived: tuple[tuple[str, str], ...] = ()
    keep_date: bool = False

    @property
    def raw_columns(self) -> list[str]:
        return [f.raw for f in self.fields]

    @property
    def clean_columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [f.name for f in self.fields if f.kind == "text"]

    @property
    def clean_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.data_type) for f in self.fields])

    @property
    def rule_names(self) -> list[str]:
        return [r.name for r in self.rules]


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of delivery (partition) dates; the default is the year 2026."""

    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 12, 31)

    @classmethod
    def of(cls, start=None, end=None) -> "DateRange":
        def as_date(v, default):
            if v is None:
                return default
            if isinstance(v, dt.date):
                return v
            return dt.date.fromisoformat(str(v))

        d = cls()
        return cls(as_date(start, d.start), as_date(end, d.end))

    @classmethod
    def everything(cls) -> "DateRange":
        return cls(dt.date(1, 1, 1), dt.date(9999, 12, 31))


BLOCKS = TableSpec(
    name="blocks",
    raw_table="chain_blocks",
    target="BLOCKS",
    keep_date=True,
    fields=(
        Field("date", "partition_date", "date"),
        Field("number", "number", "long"),
        Field("hash", "hash", "text"),
        Field("miner", "miner", "text"),
        Field("difficulty", "difficulty", "double"),
        Field("total_difficulty", "total_difficulty", "double"),
        Field("size", "size", "long"),
        Field("gas_limit", "gas_limit", "long"),
        Field("gas_used", "gas_used", "long"),
        Field("base_fee_per_gas", "base_fee_per_gas", "long"),
        Field("transaction_count", "transaction_count", "long"),
        Field("timestamp", "timestamp", "epoch"),
    ),
    rules=(
        Rule(
            "transaction_count_violations",
            "transaction_count < 0",
            "`transaction_count` < 0",
        ),
        Rule(
            "gas_used_exceeds_limit_violations",
            "gas_used > gas_limit",
            "`gas_used` exceeds `gas_limit`",
        ),
        Rule(
            "base_fee_exceeds_gas_used_violations",
            "base_fee_per_gas > gas_used",
            "`base_fee_per_gas` exceeds `gas_used`",
        ),
    ),
    # Share of the block's gas that the base fee of all its transactions would pay, in
    # percent: base fee (as double) x transaction count / gas used x 100, left to right.
    derived=(
        (
            "min_transaction_fee_percent",
            "round(try_divide(CAST(base_fee_per_gas AS DOUBLE) * transaction_count, gas_used)"
            " * 100, 2)",
        ),
    ),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    raw_table="chain_txs",
    target="TRANSACTIONS",
    fields=(
        Field("hash", "hash", "text"),
        Field("nonce", "num_sender_prior_transactions", "long"),
        Field("from_address", "from_address", "text"),
        Field("to_address", "to_address", "text"),
        Field("value", "value", "double"),
        Field("gas", "gas", "long"),
        Field("gas_price", "gas_price", "long"),
        Field("receipt_gas_used", "receipt_gas_used", "long"),
        Field("max_priority_fee_per_gas", "max_priority_fee_per_gas", "long"),
        Field("max_fee_per_gas", "max_fee_per_gas", "long"),
        Field("transaction_type", "transaction_type", "long"),
        Field("receipt_status", "receipt_status", "long"),
        Field("receipt_contract_address", "receipt_contract_address", "text"),
        Field("block_hash", "block_hash", "text"),
    ),
    rules=(
        Rule(
            "negative_num_sender_prior_transactions",
            "num_sender_prior_transactions < 0",
            "number of sender prior transactions < 0",
        ),
        Rule(
            "non_positive_value_violations",
            "value <= 0",
            "`value` <= 0",
        ),
        Rule(
            "priority_fee_exceeds_total_fee_violations",
            "max_fee_per_gas < max_priority_fee_per_gas",
            "priority fee exceeds total fee",
        ),
    ),
)

CONTRACTS = TableSpec(
    name="contracts",
    raw_table="chain_contracts",
    target="CONTRACTS",
    fields=(
        Field("address", "address", "text"),
        Field("bytecode", "bytecode", "text"),
    ),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (BLOCKS, TRANSACTIONS, CONTRACTS)}

# Clean schema of the enriched block rows (the BLOCKS warehouse table).
ENRICHED_BLOCKS_SCHEMA = T.StructType(
    BLOCKS.clean_schema.fields + [T.StructField("min_transaction_fee_percent", T.DoubleType())]
)

__all__ = [
    "BLOCKS",
    "CONTRACTS",
    "DateRange",
    "ENRICHED_BLOCKS_SCHEMA",
    "Field",
    "KIND_TYPES",
    "Rule",
    "SPECS",
    "TRANSACTIONS",
    "TableSpec",
]
