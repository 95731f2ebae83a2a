"""Cleaning and enrichment: lazy DataFrame -> DataFrame steps usable with ``df.transform``.

Cleaning removes exact repeats of the raw rows first (a whole-row distinct: one partial
and one final hash aggregate, NULLs equal) and then converts every column as its spec
kind says, so rows that differ only in padding both survive and may become identical.
``dedup="after"`` removes repeats over the clean columns instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.convert import convert, or_fail
from ledgerline.spec import TableSpec


def converted_columns(df: DataFrame, spec: TableSpec, strict: bool = True) -> list[Column]:
    """The clean columns of ``spec`` computed from ``df``'s raw columns.

    With ``strict`` a value that does not convert fails the job; otherwise it is NULL.
    """
    schema = df.schema
    out = []
    for f in spec.fields:
        raw = F.col(f.raw)
        value, failed = convert(f.kind, raw, schema[f.raw].dataType)
        if strict:
            value = or_fail(value, failed, raw, spec.name, f.raw)
        out.append(value.alias(f.name))
    return out


def parse_errors(df: DataFrame, spec: TableSpec) -> Column:
    """Names of the columns whose non-NULL value does not convert, in spec order."""
    schema = df.schema
    flags = []
    for f in spec.fields:
        _, failed = convert(f.kind, F.col(f.raw), schema[f.raw].dataType)
        if failed is not None:
            flags.append(F.when(failed, F.lit(f.raw)))
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def normalise(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the raw columns of ``spec`` (strictly); ``keep`` columns pass through."""
    return df.select(*converted_columns(df, spec), *[F.col(k) for k in keep])


def clean(df: DataFrame, spec: TableSpec, dedup: str = "before") -> DataFrame:
    """Deduplicate and normalise raw rows holding exactly ``spec``'s raw columns.

    ``dedup`` is ``"before"`` (exact raw repeats), ``"after"`` (repeats of clean rows) or
    ``"none"``.
    """
    if dedup == "before":
        df = df.dropDuplicates()
    out = normalise(df, spec)
    if dedup == "after":
        out = out.dropDuplicates()
    return out


def enrich(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Append the spec's derived columns (for blocks the minimum fee percent)."""
    for name, sql in spec.derived:
        df = df.withColumn(name, F.expr(sql))
    return df
