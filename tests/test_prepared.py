"""Prepared tables against their promises: ranks, file sizes, and how many files a search opens."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import contracts
from ledgerline.plans.etl import _range


def instructions(code):
    """Counts of a plain decoder."""
    data, at, found = bytes.fromhex(code[2 : len(code) - len(code) % 2]), 0, Counter()
    while at < len(data):
        found[f"{data[at]:02x}"] += 1
        at += 1 + (data[at] - 0x5F if 0x60 <= data[at] <= 0x7F else 0)
    return found


def test_instructions_are_counted_without_their_data(spark, sf001, scratch):
    # Made-up codes: data that looks like instructions, cut-off data, odd digits, and none at all.
    codes = ["0x6060600160", "0x7f" + "60" * 31, "0x7F" + "61" * 32 + "FF0", "0xa60b", "0x5f5", "0x", "0x0", "0xzz", "60ff", None, "0x60ff\n"]
    made = spark.createDataFrame([(f"a{i}", c, "2026-01-05") for i, c in enumerate(codes)], "address string, bytecode string, date string")
    made.write.parquet(f"{scratch}/chain_contracts.parquet")
    for source in (scratch, sf001):
        found = defaultdict(Counter)
        for r in contracts.contract_opcode_counts(spark, source).collect():
            found[r.code_hash][r.opcode] += r.occurrences
        known = contracts.clean_table(spark, source, contracts.CONTRACTS, _range(None, None)).select("bytecode", contracts.code_hash(F.col("bytecode")).alias("h"))
        good = known.where(F.col("bytecode").rlike(r"\A0x[0-9a-fA-F]{2,}\z")).distinct().collect()
        assert found == {r.h: instructions(r.bytecode) for r in good}
