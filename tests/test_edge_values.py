"""Values at the edge of what converts, raw tables that lack columns or lie in date folders,
and long paths. All values are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.convert import convert
from ledgerline.operators.graph import connected_components
from ledgerline.plans import activity, etl, reconcile


@pytest.mark.parametrize(
    ("kind", "text"),
    [("long", "100\n"), ("double", "1.5\n"), ("date", "2026-01-02\n"), ("epoch", "1767225600000000")],
)
def test_text_that_does_not_convert(spark, kind, text):
    value, failed = convert(kind, F.col("x"), T.StringType())
    row = spark.createDataFrame([(text,)], "x string").select(value.alias("v"), failed.alias("f")).first()
    assert (row.v, row.f) == (None, True)


def test_long_path_is_one_component(spark):
    order = [0, *range(199, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(201)], "node long")
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert labels == {i: 0 for i in range(200)} | {200: 200}


def test_value_just_below_a_power_of_ten(spark, scratch, sf0001):
    values = [999999999999999872.0, 1e18, 1e-3, 999.9999999999999, 1000.0]
    txs = spark.read.parquet(f"{sf0001}/chain_txs.parquet").limit(1)
    rows = txs.drop("value").crossJoin(spark.createDataFrame([(v,) for v in values], "value double"))
    rows.select(txs.columns).withColumn("date", F.lit("2026-01-05")).write.parquet(f"{scratch}/chain_txs.parquet")
    found = activity.value_histogram_daily(spark, scratch).collect()
    assert {r.bucket: r.transactions for r in found} == {17: 1, 18: 1, -3: 1, 2: 1, 3: 1}


def test_all_dates_of_a_table_in_date_folders(spark, scratch, sf0001):
    for name in ("chain_blocks", "chain_txs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.partitionBy("date").parquet(f"{scratch}/{name}.parquet")
    for job in (reconcile.nonce_reuse, reconcile.tx_multi_block, reconcile.transactions_orphaned):
        key = lambda df: sorted(map(str, df.collect()))
        assert key(job(spark, scratch)) == key(job(spark, sf0001))


def test_missing_raw_column_fails_only_its_table(spark, scratch, sf0001):
    for name in ("chain_blocks", "chain_txs", "chain_contracts"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        df.drop("miner").write.parquet(f"{scratch}/{name}.parquet")
    assert tuple(etl.blocks_validate(spark, scratch).first()) == ("blocks", False, "missing_columns", None)
    report = {r.table_name: r for r in etl.chain_load_all(spark, scratch).collect()}
    assert (report["blocks"].failed_check, report["blocks"].rows_written) == ("missing_columns", 0)
    assert report["contracts"].passed
