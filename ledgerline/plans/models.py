"""Learned jobs with Spark MLlib: token-contract classification, transaction failure
prediction and next-hour base-fee forecasting.

Features are built with DataFrame expressions and MLlib feature transformers; models are
trained and applied as distributed MLlib pipelines. Training and scoring are split by
time (block number or block time), so a model only learns from what came before what it
scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces
from ledgerline.functions.time import utc_date_of_epoch
from ledgerline.operators.joins import hot_keys, salted_join
from ledgerline.operators.sequence import sliding_window
from ledgerline.operators.staging import stage
from ledgerline.plans.activity import distinct_blocks, hourly_gas
from ledgerline.sources.raw import read_raw, table_path
from ledgerline.spec import BLOCKS, CONTRACTS, TRANSACTIONS, DateRange

DEFAULT_SPLIT = dt.datetime(2026, 1, 25, tzinfo=dt.timezone.utc)


def _split_epoch(split: dt.datetime | str | None) -> int:
    if split is None:
        split = DEFAULT_SPLIT
    if isinstance(split, str):
        split = dt.datetime.fromisoformat(split)
    if split.tzinfo is None:
        split = split.replace(tzinfo=dt.timezone.utc)
    return int(split.timestamp())


def _probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


# --- token contracts -----------------------------------------------------------------


def contract_token_classifier(
    spark: SparkSession, source: str, split_block: int | None = None
) -> DataFrame:
    """Score later contracts as fungible tokens or not, trained on earlier ones.

    Per distinct address: the selectors it exposes (hashed into a binary feature vector)
    and whether its code carries the standard token transfer selector. The label is never
    a feature. The default split is the first block at or after 2026-01-25 00:00 UTC.
    """
    raw = read_raw(spark, table_path(source, CONTRACTS.raw_table), None,
                   ["address", "bytecode", "block_number", "function_sighashes", "is_erc20"])
    per_address = raw.groupBy(trim_spaces(F.col("address")).alias("address")).agg(
        F.max(F.coalesce("is_erc20", F.lit(False))).alias("label"),
        F.min("block_number").alias("block_number"),
        F.array_distinct(F.flatten(F.collect_set(F.coalesce("function_sighashes", F.array())))).alias(
            "selectors"
        ),
        F.max(F.coalesce(F.col("bytecode"), F.lit("")).contains("a9059cbb").cast("double")).alias(
            "transfer_in_code"
        ),
        F.max(F.log1p(F.length(F.coalesce("bytecode", F.lit(""))))).alias("code_size"),
    )
    if split_block is None:
        blocks = read_raw(spark, table_path(source, BLOCKS.raw_table), None, ["number", "timestamp"])
        split_block = (
            blocks.where(F.col("timestamp") >= _split_epoch(None)).agg(F.min("number")).first()[0]
        )
    if split_block is None:
        split_block = 1 << 62
    data = per_address.withColumn("y", F.col("label").cast("double"))
    train = data.where(F.col("block_number") < split_block)
    score = data.where(~(F.col("block_number") < split_block) | F.col("block_number").isNull())
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="selectors", outputCol="sel_vec", numFeatures=1 << 14, binary=True),
            VectorAssembler(inputCols=["sel_vec", "transfer_in_code", "code_size"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    p = _probability()
    return scored.select(
        "address",
        p.alias("p_erc20"),
        (p >= 0.5).alias("predicted"),
        F.col("label"),
    )


# --- transaction failures ------------------------------------------------------------


def tx_failure_model(
    spark: SparkSession, source: str, split: dt.datetime | str | None = None
) -> DataFrame:
    """Probability that each later transaction fails, from gas, fee, value, type and the
    receiver's failure history, trained on the receipts of earlier transactions.

    The receiver's history is its failure rate among training transactions (smoothed
    towards the overall rate), joined to both sides, so scoring never sees its own labels.
    Returns (hash, block_hash, block_date, p_fail, predicted_fail, failed).
    """
    cutoff = _split_epoch(split)
    raw = read_raw(
        spark, table_path(source, TRANSACTIONS.raw_table), None,
        ["hash", "block_hash", "to_address", "value", "gas", "gas_price", "transaction_type",
         "receipt_status", "block_timestamp"],
    )
    rows = (
        raw.select(
            *[trim_spaces(F.col(c)).alias(c) for c in ("hash", "block_hash", "to_address")],
            "value", "gas", "gas_price", "transaction_type", "receipt_status", "block_timestamp",
        )
        .where(F.col("receipt_status").isNotNull())
        .distinct()
        .withColumn("failed", (F.col("receipt_status") == 0).cast("double"))
    )
    rows = stage(rows, "receipts")
    hot = stage(hot_keys(rows, ["to_address"]), "busy-receivers")
    train = rows.where(F.col("block_timestamp") < cutoff)
    score = rows.where(F.col("block_timestamp") >= cutoff)
    prior = train.agg(F.avg("failed")).first()[0] or 0.0
    # A receiver's failure rate comes from earlier transactions than the rows it describes.
    middle = train.agg(F.percentile_approx("block_timestamp", 0.5)).first()[0] or 0
    earlier = train.where(F.col("block_timestamp") < middle)
    later = train.where(F.col("block_timestamp") >= middle)

    def features(df: DataFrame, past: DataFrame) -> DataFrame:
        history = past.where(F.col("to_address").isNotNull()).groupBy("to_address").agg(
            ((F.sum("failed") + F.lit(10.0 * prior)) / (F.count(F.lit(1)) + F.lit(10.0))).alias("recv_rate"),
        )
        return (
            salted_join(df, history, ["to_address"], hot, "left")
            .select(
                "*",
                F.log1p(F.coalesce(F.col("gas"), F.lit(0)).cast("double")).alias("f_gas"),
                F.log1p(F.coalesce(F.col("gas_price"), F.lit(0)).cast("double")).alias("f_price"),
                F.log1p(F.greatest(F.coalesce(F.col("value"), F.lit(0.0)), F.lit(0.0))).alias("f_value"),
                F.coalesce(F.col("transaction_type"), F.lit(0)).cast("double").alias("f_type"),
                F.col("to_address").isNull().cast("double").alias("f_create"),
            )
            .fillna({"recv_rate": prior})
        )

    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["f_type"], outputCols=["type_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["f_gas", "f_price", "f_value", "type_vec", "f_create", "recv_rate"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="failed", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(features(later, earlier))
    p = _probability()
    return model.transform(features(score, train)).select(
        "hash",
        "block_hash",
        utc_date_of_epoch(F.col("block_timestamp")).alias("block_date"),
        p.alias("p_fail"),
        (p >= 0.5).alias("predicted_fail"),
        (F.col("failed") == 1.0).alias("failed"),
    )


# --- base fee forecast ---------------------------------------------------------------


def base_fee_forecast(
    spark: SparkSession, source: str, split: dt.datetime | str | None = None
) -> DataFrame:
    """Forecast each hour's average base fee from the base fee and gas use of the (up to)
    three previous hours with blocks, trained on hours before ``split``.

    The previous hours come from a distributed sliding window over hour starts, so no step
    needs all hours in one task. Returns (window_start, forecast_avg_base_fee,
    avg_base_fee): every hour with blocks after the split, plus the hour after the last
    one observed, whose actual value is still unknown.
    """
    cutoff = _split_epoch(split)
    hourly = hourly_gas(distinct_blocks(spark, source, DateRange.everything())).select(
        F.unix_seconds("window_start").alias("t"), "avg_base_fee", "utilisation"
    )
    last = hourly.agg(F.max("t")).first()[0]
    if last is None:
        return spark.createDataFrame(
            [], "window_start timestamp, forecast_avg_base_fee double, avg_base_fee double"
        )
    targets = hourly.unionByName(
        spark.createDataFrame([(last + 3600, None, None)], "t long, avg_base_fee double, utilisation double")
    )
    windowed = sliding_window(
        targets,
        order=["t"],
        preceding=3,
        aggregates=lambda w: [
            F.collect_list(F.struct("t", "avg_base_fee", "utilisation")).over(w).alias("win")
        ],
    )
    prev = F.filter("win", lambda x: x["t"] < F.col("t"))
    n_prev = F.size(prev)

    def back(k: int, field: str):
        return F.when(n_prev >= k, F.element_at(prev, -k)[field])

    data = (
        windowed.select(
            "t",
            "avg_base_fee",
            back(1, "avg_base_fee").alias("fee_1"),
            F.coalesce(back(2, "avg_base_fee"), back(1, "avg_base_fee")).alias("fee_2"),
            F.coalesce(back(3, "avg_base_fee"), back(2, "avg_base_fee"), back(1, "avg_base_fee"))
            .alias("fee_3"),
            F.coalesce(back(1, "utilisation"), F.lit(0.5)).alias("util_1"),
            ((F.col("t") - back(1, "t")) / 3600.0).alias("gap_hours"),
        )
        .where(F.col("fee_1").isNotNull())
        .withColumn("fee_x_util", F.col("fee_1") * (F.col("util_1") - 0.5))
    )
    assembler = VectorAssembler(
        inputCols=["fee_1", "fee_2", "fee_3", "util_1", "fee_x_util", "gap_hours"],
        outputCol="features",
    )
    train = assembler.transform(data.where((F.col("t") < cutoff) & F.col("avg_base_fee").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="avg_base_fee", regParam=0.01).fit(train)
    scored = model.transform(assembler.transform(data.where(F.col("t") >= cutoff)))
    return scored.select(
        F.timestamp_seconds("t").alias("window_start"),
        F.col("prediction").alias("forecast_avg_base_fee"),
        "avg_base_fee",
    )
