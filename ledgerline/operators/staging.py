"""Materialise intermediate results as written tables in the cluster's shared scratch folder.

The folder is the session's checkpoint directory (``spark.checkpoint.dir`` or the one set on
the SparkContext), which a cluster points at shared storage. Writing a result there cuts its
lineage, lets several actions reuse it without recomputing the scan and shuffles, and
survives the loss of executors, unlike a local checkpoint or an in-memory cache.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder of this application."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the scratch folder."""
    return f"{scratch_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh scratch table and return it read back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
