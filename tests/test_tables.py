"""Cleaning, gating and enrichment of the three tables on small rows built here.

All hashes, addresses and values below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from ledgerline.operators.clean import clean, enrich
from ledgerline.operators.quality import GateError, check_schema, gate, rule_counts, schema_diff, verdict
from ledgerline.spec import BLOCKS, CONTRACTS, TRANSACTIONS

BLOCK_RAW = T.StructType(
    [T.StructField("date", T.StringType())]
    + [
        T.StructField(c, t)
        for c, t in [
            ("number", T.LongType()), ("hash", T.StringType()), ("miner", T.StringType()),
            ("difficulty", T.DoubleType()), ("total_difficulty", T.DoubleType()),
            ("size", T.LongType()), ("gas_limit", T.LongType()), ("gas_used", T.LongType()),
            ("base_fee_per_gas", T.LongType()), ("transaction_count", T.LongType()),
            ("timestamp", T.LongType()),
        ]
    ]
)
BASE_BLOCK = dict(
    date="2026-01-01", number=48211, hash="0x5e1f", miner="0xsealer7", difficulty=2.0,
    total_difficulty=96421.0, size=1834, gas_limit=64000, gas_used=20000, base_fee_per_gas=8,
    transaction_count=5, timestamp=1767312002,
)
TX_RAW = T.StructType(
    [
        T.StructField(c, t)
        for c, t in [
            ("hash", T.StringType()), ("nonce", T.LongType()), ("from_address", T.StringType()),
            ("to_address", T.StringType()), ("value", T.DoubleType()), ("gas", T.LongType()),
            ("gas_price", T.LongType()), ("receipt_gas_used", T.LongType()),
            ("max_priority_fee_per_gas", T.LongType()), ("max_fee_per_gas", T.LongType()),
            ("transaction_type", T.LongType()), ("receipt_status", T.LongType()),
            ("receipt_contract_address", T.StringType()), ("block_hash", T.StringType()),
        ]
    ]
)
BASE_TX = dict(
    hash="0x77c2", nonce=14, from_address="0xpayer", to_address="0xshop", value=2.5e17, gas=52000,
    gas_price=31, receipt_gas_used=40712, max_priority_fee_per_gas=3, max_fee_per_gas=44,
    transaction_type=2, receipt_status=1, receipt_contract_address="0xmade",
    block_hash="0x5e1f",
)


def blocks(spark, *changes):
    rows = [tuple({**BASE_BLOCK, **c}[f.name] for f in BLOCK_RAW.fields) for c in changes]
    return spark.createDataFrame(rows, BLOCK_RAW)


def txs(spark, *changes):
    rows = [tuple({**BASE_TX, **c}[f.name] for f in TX_RAW.fields) for c in changes]
    return spark.createDataFrame(rows, TX_RAW)


# --- blocks --------------------------------------------------------------------------


def test_blocks_repeats_removed(spark):
    out = clean(blocks(spark, {}, {}, {"number": 2}), BLOCKS)
    assert out.count() == 2


def test_blocks_padding_removed_but_twins_stay(spark):
    out = clean(blocks(spark, {}, {"hash": "  0x5e1f  ", "miner": "  0xsealer7  "}), BLOCKS).collect()
    assert [r.hash for r in out] == ["0x5e1f", "0x5e1f"]
    assert {r.miner for r in out} == {"0xsealer7"}
    after = clean(blocks(spark, {}, {"hash": "  0x5e1f  ", "miner": "  0xsealer7  "}), BLOCKS, dedup="after")
    assert after.count() == 1


def test_blocks_only_spaces_are_trimmed(spark):
    out = clean(blocks(spark, {"hash": "\t0x5e1f ", "miner": "   "}), BLOCKS).first()
    assert out.hash == "\t0x5e1f "
    assert out.miner == ""


def test_blocks_clean_types_and_values(spark):
    out = clean(blocks(spark, {"date": "2026-01-15"}), BLOCKS)
    assert out.schema == BLOCKS.clean_schema or schema_diff(out.schema, BLOCKS.clean_schema).ok
    row = out.first()
    assert row.partition_date == dt.date(2026, 1, 15)
    assert row.timestamp == dt.datetime(2026, 1, 2, 0, 0, 2)


def test_blocks_all_text_input_converts(spark):
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in BLOCK_RAW.fields])
    row = tuple(str(BASE_BLOCK[f.name]) for f in BLOCK_RAW.fields)
    out = clean(spark.createDataFrame([row], text), BLOCKS)
    assert schema_diff(out.schema, BLOCKS.clean_schema).ok
    assert out.first().number == 48211


@pytest.mark.parametrize("bad", ["x", "1.5", "9223372036854775808"])
def test_blocks_text_that_does_not_convert_fails(spark, bad):
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in BLOCK_RAW.fields])
    row = tuple(bad if f.name == "size" else str(BASE_BLOCK[f.name]) for f in BLOCK_RAW.fields)
    with pytest.raises(Exception, match="does not convert"):
        clean(spark.createDataFrame([row], text), BLOCKS).collect()


def test_blocks_unpadded_date_fails(spark):
    with pytest.raises(Exception, match="does not convert"):
        clean(blocks(spark, {"date": "2026-1-5"}), BLOCKS).collect()


def test_blocks_empty_input(spark):
    out = clean(spark.createDataFrame([], BLOCK_RAW), BLOCKS)
    assert out.count() == 0
    assert gate(out, BLOCKS) == {r.name: 0 for r in BLOCKS.rules}


def test_blocks_gate_passes_base_row(spark):
    gate(clean(blocks(spark, {}), BLOCKS), BLOCKS)


def test_blocks_gate_missing_columns(spark):
    df = clean(blocks(spark, {}), BLOCKS).drop("partition_date")
    with pytest.raises(GateError, match="missing") as e:
        gate(df, BLOCKS)
    assert e.value.check == "missing_columns"


def test_blocks_gate_wrong_types(spark):
    df = clean(blocks(spark, {}), BLOCKS)
    df = df.withColumn("number", df.number.cast("string")).withColumn("size", df["size"].cast("int"))
    with pytest.raises(GateError, match="types") as e:
        gate(df, BLOCKS)
    assert e.value.check == "wrong_types"


@pytest.mark.parametrize(
    "change, pattern, check",
    [
        ({"transaction_count": -1}, "transaction_count", "transaction_count_violations"),
        ({"gas_used": 64001}, "gas_used.*gas_limit", "gas_used_exceeds_limit_violations"),
        ({"base_fee_per_gas": 30000}, "base_fee_per_gas", "base_fee_exceeds_gas_used_violations"),
    ],
)
def test_blocks_rules(spark, change, pattern, check):
    df = clean(blocks(spark, change, {**change, "number": 2}, {"number": 3}), BLOCKS)
    with pytest.raises(GateError, match=pattern) as e:
        gate(df, BLOCKS)
    assert e.value.check == check and e.value.count == 2
    assert "2 rows" in str(e.value)


def test_blocks_rule_boundaries_and_nulls_pass(spark):
    df = clean(
        blocks(
            spark,
            {"gas_used": 30000, "base_fee_per_gas": 0, "transaction_count": 0},
            {"number": 2, "transaction_count": None, "gas_used": None, "base_fee_per_gas": None},
        ),
        BLOCKS,
    )
    assert rule_counts(df, BLOCKS).first().asDict() == {r.name: 0 for r in BLOCKS.rules}


def test_blocks_fee_metric(spark):
    out = enrich(clean(blocks(spark, {}), BLOCKS), BLOCKS)
    assert out.columns == BLOCKS.clean_columns + ["min_transaction_fee_percent"]
    assert math.isclose(out.first().min_transaction_fee_percent, 0.2, rel_tol=0.01)


def test_blocks_fee_metric_null_on_zero_gas(spark):
    out = enrich(clean(blocks(spark, {"gas_used": 0, "base_fee_per_gas": 0}), BLOCKS), BLOCKS)
    assert out.first().min_transaction_fee_percent is None


def test_blocks_fee_metric_rounds_half_up(spark):
    # 1.005 % exactly: base fee 201, 1 transaction, 20000 gas used.
    out = enrich(
        clean(blocks(spark, {"base_fee_per_gas": 201, "transaction_count": 1, "gas_used": 20000}), BLOCKS),
        BLOCKS,
    )
    assert out.first().min_transaction_fee_percent == 1.01


# --- transactions --------------------------------------------------------------------


def test_transactions_repeats_and_rename(spark):
    out = clean(txs(spark, {}, {}, {"hash": "0xhash2"}), TRANSACTIONS)
    assert out.count() == 2
    assert "num_sender_prior_transactions" in out.columns and "nonce" not in out.columns


def test_transactions_padding_removed(spark):
    padded = {c: f"  {BASE_TX[c]}  " for c in TRANSACTIONS.text_columns}
    row = clean(txs(spark, padded), TRANSACTIONS).first()
    assert all(row[c] == BASE_TX[c] for c in TRANSACTIONS.text_columns)


def test_transactions_all_text_input(spark):
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in TX_RAW.fields])
    out = clean(spark.createDataFrame([tuple(str(BASE_TX[f.name]) for f in TX_RAW.fields)], text), TRANSACTIONS)
    assert schema_diff(out.schema, TRANSACTIONS.clean_schema).ok


def test_transactions_gate_checks_all_fourteen_columns(spark):
    df = clean(txs(spark, {}), TRANSACTIONS).drop("to_address")
    with pytest.raises(GateError, match="missing.*to_address"):
        gate(df, TRANSACTIONS)


def test_transactions_gate_wrong_type(spark):
    df = clean(txs(spark, {}), TRANSACTIONS)
    df = df.withColumn("num_sender_prior_transactions", df.num_sender_prior_transactions.cast("string"))
    with pytest.raises(GateError, match="types"):
        gate(df, TRANSACTIONS)


@pytest.mark.parametrize(
    "change, pattern",
    [
        ({"nonce": -1}, "prior transactions"),
        ({"value": 0.0}, "value"),
        ({"max_priority_fee_per_gas": 300}, "priority fee exceeds total fee"),
    ],
)
def test_transactions_rules(spark, change, pattern):
    df = clean(txs(spark, change, {**change, "hash": "0xb"}, {**change, "hash": "0xc"}), TRANSACTIONS)
    with pytest.raises(GateError, match=pattern) as e:
        gate(df, TRANSACTIONS)
    assert e.value.count == 3 and "3 rows" in str(e.value)


def test_transactions_nan_and_null_values_pass(spark):
    df = clean(
        txs(spark, {"value": float("nan")}, {"hash": "0xb", "value": None, "nonce": 0},
            {"hash": "0xc", "max_fee_per_gas": 50}),
        TRANSACTIONS,
    )
    assert rule_counts(df, TRANSACTIONS).first().asDict() == {r.name: 0 for r in TRANSACTIONS.rules}


# --- contracts -----------------------------------------------------------------------


def test_contracts_clean(spark):
    df = spark.createDataFrame(
        [("0x123", "0xabc"), ("0x123", "0xabc"), ("  0x456 ", " 0xdef  "), ("0x789", None)],
        "address string, bytecode string",
    )
    out = {tuple(r) for r in clean(df, CONTRACTS).collect()}
    assert out == {("0x123", "0xabc"), ("0x456", "0xdef"), ("0x789", None)}


def test_contracts_integers_become_text(spark):
    df = spark.createDataFrame([(41, 9), (52, 8800)], "address long, bytecode long")
    out = clean(df, CONTRACTS)
    assert schema_diff(out.schema, CONTRACTS.clean_schema).ok
    assert {r.address for r in out.collect()} == {"41", "52"}


def test_contracts_schema_gate(spark):
    ok = clean(spark.createDataFrame([("0x1", "0x")], "address string, bytecode string"), CONTRACTS)
    check_schema(ok, CONTRACTS)
    with pytest.raises(GateError, match="missing"):
        check_schema(spark.createDataFrame([("0x1",)], "address string"), CONTRACTS)
    with pytest.raises(GateError, match="types"):
        check_schema(spark.createDataFrame([(1, 2)], "address long, bytecode long"), CONTRACTS)


def test_schema_check_ignores_extras_order_and_nullability():
    expected = CONTRACTS.clean_schema
    actual = T.StructType(
        [
            T.StructField("extra", T.LongType()),
            T.StructField("bytecode", T.StringType(), False),
            T.StructField("address", T.StringType(), False),
        ]
    )
    assert schema_diff(actual, expected).ok
    assert not schema_diff(T.StructType([T.StructField("Address", T.StringType())]), expected).ok


def test_verdict_rows(spark):
    df = clean(blocks(spark, {"gas_used": 64001}), BLOCKS)
    assert tuple(verdict(spark, df, BLOCKS).first()) == (
        "blocks", False, "gas_used_exceeds_limit_violations", 1
    )
    assert tuple(verdict(spark, df.limit(0), BLOCKS).first()) == ("blocks", True, None, None)
    assert tuple(verdict(spark, df.drop("hash"), BLOCKS).first()) == (
        "blocks", False, "missing_columns", None
    )


def test_epochs_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.time import utc_date, utc_hour_start

    # 05:30 and 06:30 UTC on 2026-11-01: both read 01:30 in New York (the clocks go back).
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = clean(blocks(spark, {"timestamp": 1793511000}, {"number": 2, "timestamp": 1793514600}), BLOCKS)
        got = df.select(
            F.unix_seconds("timestamp").alias("s"),
            utc_date(F.col("timestamp")).alias("d"),
            F.unix_seconds(utc_hour_start(F.col("timestamp"))).alias("h"),
        ).collect()
        assert sorted(r.s for r in got) == [1793511000, 1793514600]
        assert {r.d for r in got} == {dt.date(2026, 11, 1)}
        assert sorted(r.h for r in got) == [1793509200, 1793512800]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
