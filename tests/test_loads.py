"""Loads into a warehouse in a temporary folder: gating, appends, day replacement,
restarts, upserts, quarantine and the all-text feed."""

import datetime as dt
import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from ledgerline.operators.quality import GateError
from ledgerline.plans import etl, reconcile
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.raw import read_raw, table_path
from ledgerline.spec import BLOCKS, CONTRACTS, ENRICHED_BLOCKS_SCHEMA, TRANSACTIONS, DateRange

# Delivery days of the sf0.01 tables whose rows pass every rule.
GOOD = ("2026-01-05", "2026-01-12")
# A range holding days that break block and transaction rules.
BAD = ("2026-01-01", "2026-01-10")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_date_range_prunes_partitions(spark, sf001, scratch):
    # A Hive-partitioned copy of the raw blocks: the range must become a partition filter.
    path = f"{scratch}/chain_blocks"
    spark.read.parquet(table_path(sf001, "chain_blocks")).write.partitionBy("date").parquet(path)
    df = read_raw(spark, path, etl.DateRange.of(*GOOD))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    expected = spark.read.parquet(table_path(sf001, "chain_blocks")).where(
        F.col("date").between(*GOOD)
    )
    assert df.count() == expected.count()


def test_date_range_is_pushed_to_parquet(spark, sf001):
    plan = etl.blocks_extract(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-01-01)" in plan


def test_no_python_in_load_plans(spark, sf001):
    for df in (etl.blocks_enrich(spark, sf001), etl.transactions_clean(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_load_appends_and_doubles(spark, sf001, scratch):
    wh = Warehouse(root=scratch)
    first = etl.blocks_load(spark, sf001, *GOOD, warehouse=wh)
    expected = rows(etl.blocks_enrich(spark, sf001, *GOOD))
    assert rows(first) == expected
    etl.blocks_load(spark, sf001, *GOOD, warehouse=wh)
    stored = wh.read(spark, "BLOCKS", ENRICHED_BLOCKS_SCHEMA)
    assert rows(stored) == Counter({k: 2 * v for k, v in expected.items()})


def test_failed_gate_writes_nothing(spark, sf001, scratch):
    wh = Warehouse(root=scratch)
    with pytest.raises(GateError) as e:
        etl.blocks_load(spark, sf001, *BAD, warehouse=wh)
    assert e.value.table == "blocks" and e.value.count > 0
    assert not wh.exists(spark, "BLOCKS")
    with pytest.raises(GateError, match="non_positive_value_violations|prior"):
        etl.transactions_load(spark, sf001, *BAD, warehouse=wh)
    assert not wh.exists(spark, "TRANSACTIONS")


def test_chain_load_all_isolates_failures(spark, sf001, scratch):
    wh = Warehouse(root=scratch)
    report = {r.table_name: r for r in etl.chain_load_all(spark, sf001, *BAD, warehouse=wh).collect()}
    assert not report["blocks"].passed and report["blocks"].rows_written == 0
    assert report["transactions"].failed_check == "negative_num_sender_prior_transactions"
    assert report["contracts"].passed and report["contracts"].rows_written > 0
    assert wh.exists(spark, "CONTRACTS") and not wh.exists(spark, "BLOCKS")


def test_quarantine_splits_by_rules(spark, sf001, scratch):
    wh = Warehouse(root=scratch)
    out = etl.transactions_quarantine(spark, sf001, *BAD, warehouse=wh)
    counts = etl.transactions_rule_counts(spark, sf001, *BAD).first().asDict()
    for rule in TRANSACTIONS.rule_names:
        assert out.where(F.array_contains("broken_rules", rule)).count() == counts[rule]
    passing = out.where(F.size("broken_rules") == 0).count()
    assert wh.read(spark, "TRANSACTIONS").count() == passing
    assert wh.read(spark, "TRANSACTIONS_QUARANTINE").count() == out.count() - passing


def test_block_quarantine_names_rules_in_order(spark, sf001, scratch):
    out = etl.blocks_quarantine(spark, sf001, *BAD, warehouse=Warehouse(root=scratch))
    for r in out.where(F.size("broken_rules") > 0).collect():
        assert r.broken_rules == [n for n in BLOCKS.rule_names if n in r.broken_rules]


def test_raw_schema_check_lists_each_mismatch(spark, sf001):
    got = {tuple(r) for r in etl.raw_schema_check(spark, sf001).collect()}
    def text_as(c, t):
        return ("block_feed", c, "wrong_type", t, "string")

    expected = {
        ("chain_blocks", "partition_date", "missing", "date", None),
        ("chain_blocks", "timestamp", "wrong_type", "timestamp", "bigint"),
        ("chain_txs", "num_sender_prior_transactions", "missing", "bigint", None),
        ("block_feed", "partition_date", "missing", "date", None),
        text_as("number", "bigint"), text_as("difficulty", "double"),
        text_as("total_difficulty", "double"), text_as("size", "bigint"),
        text_as("gas_limit", "bigint"), text_as("gas_used", "bigint"),
        text_as("base_fee_per_gas", "bigint"), text_as("transaction_count", "bigint"),
        text_as("timestamp", "timestamp"),
    }
    assert got == expected


def test_a_cut_off_write_is_completed_once(spark, scratch):
    wh = Warehouse(root=scratch)
    whole = spark.range(10).withColumn("n", F.lit(None).cast("double"))
    wh.append(whole.limit(4), "T", load="stream#3")
    wh.append(whole, "T", load="stream#2")
    for _ in range(2):
        wh.append_once(whole, "T", "stream#3")
    assert rows(wh.read(spark, "T").groupBy("_load").count()) == Counter(
        {("stream#2", 10): 1, ("stream#3", 10): 1}
    )


def recorded_source():
    """A connector without a path that writes what it was asked to do into a file."""

    class Writer(DataSourceWriter):
        def __init__(self, options, columns):
            self.options, self.columns = options, columns

        def write(self, iterator):
            message = WriterCommitMessage()
            message.rows = sum(1 for _ in iterator)
            return message

        def commit(self, messages):
            total = sum(m.rows for m in messages if m)
            done = {"table": self.options["dbtable"], "columns": self.columns, "rows": total}
            with open(self.options["log"], "w") as f:
                json.dump(done, f)

    class Recorded(DataSource):
        @classmethod
        def name(cls):
            return "recorded"

        def writer(self, schema, overwrite):
            return Writer(dict(self.options), schema.fieldNames())

    return Recorded


def test_connectors_get_the_table_name_and_only_the_tables_columns(spark, sf001, scratch):
    spark.dataSource.register(recorded_source())
    options = (("dbtable", "overridden"), ("log", f"{scratch}/log"))
    out = etl.transactions_load(
        spark, sf001, *GOOD, warehouse=Warehouse(format="recorded", options=options)
    )
    with open(f"{scratch}/log") as f:
        written = json.load(f)
    expected = {"table": "TRANSACTIONS", "columns": TRANSACTIONS.clean_columns, "rows": out.count()}
    assert written == expected


def test_copies_are_counted_with_one_shuffle_of_the_rows(spark, scratch):
    # Made-up contracts: two raw rows become the same clean row, and one raw row comes twice.
    made = [("2026-01-05", a, "0x60") for a in ("a", "a ", "a", "b", None)]
    spark.createDataFrame(made, "date string, address string, bytecode string").write.parquet(f"{scratch}/chain_contracts.parquet")
    copies = reconcile._copies(spark, scratch, CONTRACTS, DateRange(), Warehouse(root=f"{scratch}/wh"))
    assert {(r.address, r.e, r.h) for r in copies.collect()} == {("a", 2, 0), ("b", 1, 0), (None, 1, 0)}
    assert copies._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
