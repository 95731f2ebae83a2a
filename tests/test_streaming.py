"""Streaming jobs fed by a landing folder whose files arrive in several steps, stopped
and restarted from their checkpoint; the final state must equal the batch result."""

import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import activity
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.raw import table_path
from ledgerline.streaming import jobs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def split_files(spark, source, table, folder, parts):
    """Split a raw table into ``parts`` single Parquet files by a hash of the row, so each
    file holds rows of many days (late arrivals included)."""
    df = spark.read.parquet(table_path(source, table))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    files = []
    for i in range(parts):
        out = f"{folder}/piece{i}"
        df.where(bucket == i).coalesce(1).write.parquet(out)
        files.extend(glob.glob(f"{out}/*.parquet"))
    return files


def accepted(job):
    """The rows of a quarantining load that break no rule."""
    return lambda *args, **kw: job(*args, **kw).where(F.size("broken_rules") == 0).drop("broken_rules")


def receiver_totals(spark, source, warehouse):
    return activity.receiver_daily_volume(spark, source).groupBy("to_address").agg(
        F.sum("transactions"), F.sum("failed"), F.sum("total_value")
    )


def without_warehouse(job):
    return lambda spark, source, warehouse: job(spark, source)


def test_receiver_totals_stream_equals_batch(spark, sf001, scratch):
    out = jobs.receiver_totals_stream(spark, sf001, warehouse=Warehouse(root=scratch))
    daily = activity.receiver_daily_volume(spark, sf001)
    expected = daily.groupBy("to_address").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("failed").alias("failed"),
        F.sum("total_value").alias("total_value"),
    )
    got = {r.to_address: (r.transactions, r.failed, r.total_value) for r in out.collect()}
    want = {r.to_address: (r.transactions, r.failed, r.total_value) for r in expected.collect()}
    assert got.keys() == want.keys()
    for k, (t, f, v) in want.items():
        assert got[k][:2] == (t, f)
        assert abs(got[k][2] - v) <= 1e-9 * abs(v)
