"""Contract analytics: code families, selectors, creators, calls per code and
near-duplicate code.

Bytecode runs to tens of kilobytes, so it is reduced to its SHA-256 ``code_hash`` on the
map side before any shuffle keyed by code. One deployment template covers about a third of
all contracts; every grouping here combines partial aggregates on the map side, and the
join of transactions to contracts salts its hot receiving addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import hot_keys, salted_join
from ledgerline.operators.minhash import near_duplicates
from ledgerline.operators.staging import stage
from ledgerline.plans.etl import _range, clean_table
from ledgerline.sources.raw import read_raw, table_path
from ledgerline.spec import CONTRACTS, TRANSACTIONS, DateRange

ALL = DateRange.everything()


def code_hash(c) -> F.Column:
    """Lower-case hex SHA-256 of the bytecode's UTF-8 bytes."""
    return F.sha2(c, 256)


def contract_bytecode_families(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """One row per distinct bytecode: its hash, length, contracts and first address."""
    contracts = clean_table(spark, source, CONTRACTS, _range(start, end)).where(
        F.col("bytecode").isNotNull()
    )
    keyed = contracts.select(
        code_hash(F.col("bytecode")).alias("code_hash"),
        F.length("bytecode").alias("code_length"),
        "address",
    )
    return keyed.groupBy("code_hash", "code_length").agg(
        F.countDistinct("address").alias("contracts"), F.min("address").alias("first_address")
    )


def contract_selector_counts(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per function selector: contracts exposing it and those labelled as tokens."""
    raw = read_raw(
        spark,
        table_path(source, CONTRACTS.raw_table),
        _range(start, end),
        ["address", "function_sighashes", "is_erc20"],
    )
    pairs = raw.select(
        F.trim("address").alias("address"),
        F.explode("function_sighashes").alias("selector"),
        "is_erc20",
    ).where(F.col("selector").isNotNull())
    per_contract = pairs.groupBy("selector", "address").agg(
        F.max(F.coalesce("is_erc20", F.lit(False))).alias("erc20")
    )
    return per_contract.groupBy("selector").agg(
        F.count(F.lit(1)).alias("contracts"), F.count_if("erc20").alias("erc20_contracts")
    )


def contract_creator_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per creating address: contracts created, those with code, and distinct codes."""
    creations = (
        clean_table(spark, source, TRANSACTIONS, ALL)
        .where(F.col("receipt_contract_address").isNotNull())
        .select("from_address", F.col("receipt_contract_address").alias("address"))
        .distinct()
    )
    coded = (
        clean_table(spark, source, CONTRACTS, ALL)
        .where(F.col("bytecode").isNotNull() & (F.col("bytecode") != "0x"))
        .select("address", code_hash(F.col("bytecode")).alias("code_hash"))
        .distinct()
    )
    joined = creations.join(coded, "address", "left")
    return joined.groupBy("from_address").agg(
        F.countDistinct("address").alias("created"),
        F.countDistinct(F.when(F.col("code_hash").isNotNull(), F.col("address"))).alias(
            "with_code"
        ),
        F.countDistinct("code_hash").alias("code_variants"),
    )


def calls_by_code_family(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per distinct contract code: calls received, distinct callers, contracts called.

    Transactions are first reduced to (receiver, caller, entries); the join to contract
    code is salted because a few receivers take a large share of all calls.
    """
    entries = (
        clean_table(spark, source, TRANSACTIONS, _range(start, end))
        .where(F.col("to_address").isNotNull())
        .select("hash", "block_hash", "from_address", "to_address")
        .distinct()
        .groupBy(F.col("to_address").alias("address"), "from_address")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    codes = (
        clean_table(spark, source, CONTRACTS, ALL)
        .where(F.col("bytecode").isNotNull())
        .select("address", code_hash(F.col("bytecode")).alias("code_hash"))
        .distinct()
    )
    entries = stage(entries, "calls")
    joined = salted_join(
        entries, codes, ["address"], spread_by=["from_address"], hot=hot_keys(entries, ["address"])
    )
    return joined.groupBy("code_hash").agg(
        F.sum("calls").alias("calls"),
        F.countDistinct("from_address").alias("callers"),
        F.countDistinct("address").alias("contracts_called"),
    )


def contract_near_duplicates(
    spark: SparkSession, source: str, start=None, end=None, threshold: float = 0.8
) -> DataFrame:
    """For each distinct code of at least 64 characters, its most similar other code when
    the exact Jaccard similarity of their 16-character even-offset shingles is at least
    ``threshold``; candidates come from MinHash locality-sensitive hashing."""
    codes = (
        clean_table(spark, source, CONTRACTS, _range(start, end))
        .where(F.col("bytecode").isNotNull() & (F.length("bytecode") >= 64))
        .select(code_hash(F.col("bytecode")).alias("code_hash"), "bytecode")
        .dropDuplicates(["code_hash"])
    )
    return near_duplicates(codes, "code_hash", "bytecode", threshold=threshold)


#: An instruction with the data that follows it, in hex: 60 to 7f take one to 32 bytes.
INSTRUCTION = "|".join([f"{0x5f + n:x}(?:..){{0,{n}}}" for n in range(1, 33)] + [".."])


def contract_opcode_counts(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """How often each instruction occurs in each distinct bytecode, data between them left out.

    Matching goes from left to right without a gap, so every match begins at an instruction.
    """
    codes = clean_table(spark, source, CONTRACTS, _range(start, end)).select("bytecode").where(
        F.col("bytecode").rlike(r"\A0x[0-9a-fA-F]{2,}\z")
    )
    # Equal codes meet by their hash; the code itself is kept once.
    distinct = codes.groupBy(code_hash(F.col("bytecode")).alias("code_hash")).agg(F.first("bytecode").alias("code"))
    digits = F.lower(F.substring("code", 3, 2**31 - 1))
    read = distinct.select("code_hash", F.explode(F.regexp_extract_all(digits, F.lit(INSTRUCTION), F.lit(0))).alias("found"))
    return read.groupBy("code_hash", F.substring("found", 1, 2).alias("opcode")).agg(F.count("found").alias("occurrences"))
