"""Readers of the raw, date-partitioned exports.

A raw table is Parquet whose rows carry the delivery date ``date`` (``YYYY-MM-DD``). It may
be a single file or a directory (optionally Hive-partitioned as ``date=YYYY-MM-DD/``). The
date range becomes a plain predicate on ``date``: Catalyst turns it into partition pruning
for a partitioned directory and into a pushed-down Parquet filter (row-group skipping) for
files, so only the requested days are read either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.quality import GateError
from ledgerline.spec import DateRange, TableSpec

PARQUET_SUFFIX = ".parquet"


def table_path(root: str, name: str, suffix: str = PARQUET_SUFFIX) -> str:
    """Location of raw table ``name`` under ``root`` (``<root>/<name>.parquet`` by default)."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def in_range(df: DataFrame, date_range: DateRange, column: str = "date") -> Column:
    """Predicate keeping rows whose delivery date lies in ``date_range`` (inclusive).

    Compared in the column's own type so that the predicate reaches the scan: ISO date
    text compares like the date it spells.
    """
    if date_range == DateRange.everything():
        return F.lit(True)
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        lo, hi = F.lit(date_range.start), F.lit(date_range.end)
    else:
        lo, hi = F.lit(date_range.start.isoformat()), F.lit(date_range.end.isoformat())
    return F.col(column).between(lo, hi)


def read_raw(
    spark: SparkSession,
    path: str,
    date_range: DateRange | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read a raw table, keep rows of ``date_range`` (all rows if None) and ``columns``."""
    df = spark.read.option("basePath", path).parquet(path) if not path.endswith(
        PARQUET_SUFFIX
    ) else spark.read.parquet(path)
    if date_range is not None:
        df = df.where(in_range(df, date_range))
    if columns is not None:
        df = df.select(*columns)
    return df


def extract(
    spark: SparkSession,
    root: str,
    spec: TableSpec,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Raw rows of ``spec``'s table in range, with exactly the load's raw columns.

    Raises :class:`GateError` when the raw table lacks one of them.
    """
    df = read_raw(spark, table_path(root, spec.raw_table), None)
    missing = sorted(set(spec.raw_columns) - set(df.columns))
    if missing:
        message = f"{spec.name} raw table is missing columns {missing}"
        raise GateError(spec.name, "missing_columns", None, message)
    return df.where(in_range(df, date_range or DateRange())).select(*spec.raw_columns)


def extract_with_date(
    spark: SparkSession,
    root: str,
    spec: TableSpec,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Like :func:`extract` but always keeping the delivery date ``date`` first."""
    date_range = date_range or DateRange()
    cols = spec.raw_columns if spec.keep_date else ["date", *spec.raw_columns]
    return read_raw(spark, table_path(root, spec.raw_table), date_range, cols)
