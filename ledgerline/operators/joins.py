"""Joins whose probe side has hot keys.

A few receivers take a large share of all transactions, so a plain shuffle join on the
receiving address sends all of a hot receiver's rows to one task. The salted join spreads
rows of hot keys of the large side over sub-keys chosen by hashing other columns of the
row (deterministic, so retried tasks see the same rows) and replicates the matching rows
of the small side once per sub-key. A key with more rows gets more sub-keys. Results equal
the plain join.

Hot keys are those holding more than ``1 / max_hot`` of the large side's rows, so there
are at most ``max_hot`` of them: that bound is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest sub-keys of a hot key, and most rows of the large side that one of them takes.
LEAST_SALTS = 16
ROWS_PER_SALT = 1_000_000
DEFAULT_MAX_HOT = 10_000


def hot_keys(df: DataFrame, on: list[str], max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Keys holding more than 1/max_hot of ``df``'s rows (at most ``max_hot`` keys), each with
    the number of sub-keys to spread it over, ``_salts``."""
    total = df.count()
    threshold = max(total // max_hot, 1)
    salts = F.greatest(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(LEAST_SALTS))
    return df.groupBy(*on).count().where(F.col("count") > threshold).select(*on, salts.alias("_salts"))


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: list[str],
    hot: DataFrame,
    how: str = "inner",
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Join ``large`` to ``small`` on equal ``on`` columns, spreading the ``hot`` keys.

    ``how`` is ``inner`` or ``left`` (keeping all of ``large``). ``hot`` comes from
    :func:`hot_keys`. ``spread_by`` are the columns of ``large`` hashed to pick a row's salt
    (default: all its columns).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    salts = F.coalesce("_salts", F.lit(1))
    # A row without a key meets nothing, so any salt will do.
    keyless = F.greatest(*[F.col(c).isNull() for c in on], F.lit(False))
    spread = F.pmod(
        F.xxhash64(*[F.col(c) for c in (spread_by or large.columns)]), F.when(keyless, ROWS_PER_SALT).otherwise(salts)
    )
    # At most DEFAULT_MAX_HOT keys by construction of hot_keys.
    flags = F.broadcast(hot)
    salted_large = large.join(flags, on, "left").withColumn("_salt", spread).drop("_salts")
    salted_small = (
        small.join(flags, on, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)))
        .drop("_salts")
    )
    return salted_large.join(salted_small, [*on, "_salt"], how).drop("_salt")
