"""Strict value conversion.

Each converter returns ``(value, failed)``: the converted column and a boolean column that
is true when a non-NULL input does not convert, or None when the input type cannot fail
(then no check is built at all). Loads turn a failure into a job error with
:func:`or_fail`; the quarantining feed keeps the row and reports the column instead.

Typed input converts by cast (a no-op when the type already matches). Text input is parsed
strictly, independent of the session's ANSI setting:

* long: optional sign and decimal digits, surrounding spaces ignored, within 64 bits;
* double: a decimal number, optionally with an exponent;
* date: ``yyyy-MM-dd`` with two-digit month and day and a real calendar day;
* epoch: a long of seconds since 1970-01-01 00:00:00 UTC, converted to a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import trim_spaces

LONG_TEXT = r"^ *[+-]?[0-9]+ *\z"
DOUBLE_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

#: Seconds that still fit a timestamp, which counts microseconds in 64 bits.
MAX_EPOCH = (2**63 - 1) // 1_000_000

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _failed(raw: Column, value: Column) -> Column:
    return raw.isNotNull() & value.isNull()


def to_long(raw: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    if isinstance(dtype, T.StringType):
        value = F.when(raw.rlike(LONG_TEXT), F.trim(raw).try_cast("long"))
        return value, _failed(raw, value)
    if isinstance(dtype, T.LongType):
        return raw, None
    return raw.cast("long"), None


def to_double(raw: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    if isinstance(dtype, T.StringType):
        value = F.when(raw.rlike(DOUBLE_TEXT), F.trim(raw).try_cast("double"))
        return value, _failed(raw, value)
    if isinstance(dtype, T.DoubleType):
        return raw, None
    return raw.cast("double"), None


def to_date(raw: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    if isinstance(dtype, T.DateType):
        return raw, None
    text = raw.cast("string")
    value = F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    return value, _failed(raw, value)


def to_timestamp(raw: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    if isinstance(dtype, T.TimestampType):
        return raw, None
    if isinstance(dtype, T.StringType):
        seconds, _ = to_long(raw, dtype)
        seconds = F.when(seconds.between(-MAX_EPOCH, MAX_EPOCH), seconds)
        return F.timestamp_seconds(seconds), _failed(raw, seconds)
    if isinstance(dtype, T.LongType):
        return F.timestamp_seconds(raw), None
    if isinstance(dtype, _NUMERIC):
        return F.timestamp_seconds(raw.cast("long")), None
    seconds = raw.cast("string").try_cast("long")
    return F.timestamp_seconds(seconds), _failed(raw, seconds)


def to_text(raw: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    if isinstance(dtype, T.StringType):
        return F.trim(raw), None
    return trim_spaces(raw), None


CONVERTERS = {
    "text": to_text,
    "long": to_long,
    "double": to_double,
    "date": to_date,
    "epoch": to_timestamp,
}


def convert(kind: str, raw: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    """Convert ``raw`` of Spark type ``dtype`` to the clean type of ``kind``."""
    return CONVERTERS[kind](raw, dtype)


def or_fail(value: Column, failed: Column | None, raw: Column, table: str, column: str) -> Column:
    """Fail the job when a value does not convert; otherwise pass the value through."""
    if failed is None:
        return value
    message = F.concat(
        F.lit(f"{table}: value of `{column}` does not convert: '"),
        raw.cast("string"),
        F.lit("'"),
    )
    return F.when(failed, F.raise_error(message)).otherwise(value)
