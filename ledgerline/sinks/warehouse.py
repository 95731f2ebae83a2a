"""Warehouse targets: any table Spark can write to.

A :class:`Warehouse` names a format and pass-through options. File formats (Parquet, ORC,
...) keep each table under ``<root>/<TABLE>``; connectors without a path (JDBC and vendor
connectors) receive the table name as ``dbtable``, set last so it overrides a caller's.

Tables that several jobs write have one layout, so that no writer hides another's rows: one
folder per delivery day (``partition_date``, NULL for rows that don't remember theirs) and a
plain column ``_load`` naming the restartable load that wrote a row (NULL for the others).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.staging import scratch_path

DAY = "partition_date"
LOAD = "_load"


def in_layout(df: DataFrame, load: str | None = None) -> DataFrame:
    """``df`` with the columns of the shared layout; those it has already stay."""
    if DAY not in df.columns:
        df = df.withColumn(DAY, F.lit(None).cast("date"))
    if LOAD not in df.columns:
        df = df.withColumn(LOAD, F.lit(load).cast("string"))
    return df


@dataclass(frozen=True)
class Warehouse:
    root: str | None = None
    format: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()

    @classmethod
    def scratch(cls, spark: SparkSession, format: str = "parquet") -> "Warehouse":
        """A new, empty file warehouse in the session's shared scratch folder."""
        return cls(root=scratch_path(spark, "warehouse"), format=format)

    @property
    def is_file_based(self) -> bool:
        return self.root is not None

    def location(self, table: str) -> str:
        if self.root is None:
            raise ValueError("this warehouse has no root path")
        return f"{self.root.rstrip('/')}/{table}"

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        w = df.write.format(self.format).options(**dict(self.options))
        if self.root is not None:
            return w.option("path", self.location(table))
        return w.option("dbtable", table)

    def append(self, df: DataFrame, table: str, load: str | None = None, gather: bool = True) -> None:
        """Add rows to a table, in the shared layout if it is made of files.

        ``gather`` may be false for many rows of one delivery day, which fill their files anyway.
        """
        if self.root is None:
            self._writer(df, table).mode("append").save()
        else:
            self._write_days(in_layout(df, load), table, "append", gather)

    def append_once(self, df: DataFrame, table: str, load: str) -> None:
        """Complete the write of ``load``, which may have been cut off: only those of its
        rows are added that the table doesn't hold under that name yet."""
        rows = in_layout(df, load)
        held = self.read(df.sparkSession, table, rows.schema).where(F.col(LOAD) == load)
        self._write_days(rows.exceptAll(held), table, "append")

    def replace_days(self, df: DataFrame, table: str) -> None:
        """Replace exactly the delivery days present in ``df``; others stay untouched.

        The new files are complete before the old ones go.
        """
        if self.root is None:
            raise ValueError("replacing days needs a file-based warehouse")
        self._write_days(in_layout(df), table, "overwrite")

    def empty_day(self, spark: SparkSession, table: str, day: dt.date | None, schema) -> None:
        """Leave a delivery day of a table without rows."""
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        columns = T.StructType([f for f in schema if f.name != DAY])
        writer = spark.createDataFrame([], columns).write.format(self.format)
        path = f"{self.location(table)}/{DAY}={folder}"
        writer.options(**dict(self.options)).mode("overwrite").save(path)

    def _write_days(self, df: DataFrame, table: str, mode: str, gather: bool = True) -> None:
        # Rows of a day meet in few files; Spark splits days that are too large for one task.
        writer = self._writer(df.hint("rebalance", DAY) if gather else df, table).mode(mode)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(DAY).save()

    def overwrite_table(self, df: DataFrame, table: str) -> None:
        """Replace the whole table with ``df``."""
        self._writer(df, table).mode("overwrite").save()

    def append_plain(self, df: DataFrame, table: str) -> None:
        """Add rows to a table that has a single writer, without the shared layout."""
        self._writer(df, table).mode("append").save()

    def replace_partitions(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        """Replace exactly the partitions present in ``df`` of a table with a single writer."""
        if self.root is None:
            raise ValueError("partition replacement needs a file-based warehouse")
        (
            self._writer(df, table)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save()
        )

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows; an empty frame of ``schema`` when it does not exist yet."""
        r = spark.read.format(self.format).options(**dict(self.options))
        try:
            if self.root is not None:
                if schema is not None:
                    r = r.schema(schema)
                df = r.load(self.location(table))
            else:
                df = r.option("dbtable", table).load()
            if schema is not None:
                df = df.select(*schema.fieldNames())
            return df
        except AnalysisException as e:
            if schema is None or e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return spark.createDataFrame([], schema)

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table).schema
            return True
        except AnalysisException:
            return False
        except Exception:
            return False
