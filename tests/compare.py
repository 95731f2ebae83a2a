"""Compare a Spark result with an independent DuckDB statement of it, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

RAW_TABLES = ("chain_blocks", "chain_txs", "chain_contracts", "block_feed")


def duck(source: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        p = Path(source) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _shape(v):
    """The row with every float replaced by a marker, to pair rows before comparing."""
    if isinstance(v, float):
        return ("<float>",)
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(_shape(row)), repr(row)


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_rows(got: list[tuple], want: list[tuple]):
    """Equal multisets of rows, floats up to rounding."""
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_same(df, source: str, sql: str):
    cols, rows = duck(source, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    assert_rows(spark_rows(df), [tuple(norm(x) for x in r) for r in rows])
