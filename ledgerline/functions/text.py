"""Text expressions used by cleaning and the audits. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs, no-break spaces and case stay.

    An all-space string becomes the empty string, NULL stays NULL.
    """
    return F.trim(c.cast("string"))


def hex_lower(c: Column) -> Column:
    """Lower-case form of a hex address: A-F become a-f, nothing else changes."""
    return F.translate(c, "ABCDEF", "abcdef")


def has_outer_whitespace(c: Column) -> Column:
    """True when the value starts or ends with any Unicode white-space character."""
    return c.rlike(r"(?U)^\s|\s$")


def has_upper_hex(c: Column) -> Column:
    """True when A-F occurs after the first two characters (the ``0x`` prefix)."""
    return F.substring(c, 3, 1 << 30).rlike("[A-F]")
