"""Schema contract check and row-rule gate.

The gate is all or nothing: it reports the first failure in a fixed order (missing columns,
mistyped columns, then the rules in spec order) and never drops or repairs rows. All rule
counts come from one global aggregate (``count_if`` per rule, one pass, partial
aggregation on every partition); only that single row reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.spec import TableSpec

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("failed_check", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]
)


@dataclass(frozen=True)
class SchemaDiff:
    missing: tuple[str, ...]
    # (column, expected type, actual type)
    wrong: tuple[tuple[str, str, str], ...]

    @property
    def ok(self) -> bool:
        return not self.missing and not self.wrong


def schema_diff(actual: T.StructType, expected: T.StructType) -> SchemaDiff:
    """Compare names (case-sensitive) and exact types; extra columns, order and
    nullability are ignored."""
    have = {f.name: f.dataType for f in actual.fields}
    missing, wrong = [], []
    for f in expected.fields:
        if f.name not in have:
            missing.append(f.name)
        elif have[f.name] != f.dataType:
            wrong.append((f.name, f.dataType.simpleString(), have[f.name].simpleString()))
    return SchemaDiff(tuple(sorted(missing)), tuple(sorted(wrong)))


class GateError(ValueError):
    """A table failed its quality gate; carries the table, the check and the row count."""

    def __init__(self, table: str, check: str, count: int | None, message: str):
        super().__init__(message)
        self.table = table
        self.check = check
        self.count = count


def check_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`GateError` when ``df`` misses or mistypes a clean column of ``spec``."""
    diff = schema_diff(df.schema, spec.clean_schema)
    if diff.missing:
        raise GateError(
            spec.name,
            "missing_columns",
            None,
            f"{spec.name} table schema is missing columns {list(diff.missing)}",
        )
    if diff.wrong:
        detail = ", ".join(f"{c} ({a}, expected {e})" for c, e, a in diff.wrong)
        raise GateError(
            spec.name,
            "wrong_types",
            None,
            f"{spec.name} table types are wrong for columns {detail}",
        )


def rule_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: the number of rows breaking each rule (0 when there are no rows)."""
    return df.agg(*[F.count_if(F.expr(r.bad)).alias(r.name) for r in spec.rules])


def rule_counts_by(df: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """Per ``key`` value: ``rows`` and the count breaking each rule."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.expr(r.bad)).alias(r.name) for r in spec.rules],
    )


def broken_rules(spec: TableSpec) -> Column:
    """Names of the rules a row breaks, in spec order (empty when it breaks none)."""
    flags = [F.when(F.expr(r.bad), F.lit(r.name)) for r in spec.rules]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def first_failure(counts: dict[str, int], spec: TableSpec) -> tuple[str, int] | None:
    for rule in spec.rules:
        n = counts.get(rule.name) or 0
        if n > 0:
            return rule.name, n
    return None


def rule_metrics(spec: TableSpec) -> list[Column]:
    """Aggregates giving the row count and each rule's count in one pass."""
    return [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.expr(r.bad)).alias(r.name) for r in spec.rules
    ]


def gate(df: DataFrame, spec: TableSpec, counts: dict[str, int] | None = None) -> dict[str, int]:
    """Check the schema, then the rules; raise :class:`GateError` at the first failure.

    ``counts`` are rule counts already computed with the rows' row count; without them
    one global aggregate computes them. Returns the rule counts of a passing table.
    """
    check_schema(df, spec)
    if not spec.rules:
        return {}
    if counts is None:
        counts = rule_counts(df, spec).first().asDict()
    raise_first_failure(counts, spec)
    return counts


def raise_first_failure(counts: dict[str, int], spec: TableSpec) -> None:
    """Raise :class:`GateError` for the first rule, in spec order, with a count above 0."""
    failure = first_failure(counts, spec)
    if failure is not None:
        name, n = failure
        message = next(r.message for r in spec.rules if r.name == name)
        raise GateError(
            spec.name,
            name,
            n,
            f"{spec.name} gate failed at {name}: for {n} rows in {spec.name} table {message}",
        )


def verdict(spark: SparkSession, df: DataFrame, spec: TableSpec) -> DataFrame:
    """The gate's verdict as one row (table_name, passed, failed_check, violations).

    Schema failures are decided from the schema alone; otherwise the verdict is a lazy
    projection of the single rule-count row, so nothing is collected.
    """
    diff = schema_diff(df.schema, spec.clean_schema)
    if not diff.ok:
        check = "missing_columns" if diff.missing else "wrong_types"
        return spark.createDataFrame([(spec.name, False, check, None)], VERDICT_SCHEMA)
    if not spec.rules:
        return spark.createDataFrame([(spec.name, True, None, None)], VERDICT_SCHEMA)
    counts = rule_counts(df, spec)
    failed = F.lit(None).cast("string")
    violations = F.lit(None).cast("long")
    for rule in reversed(spec.rules):
        failed = F.when(F.col(rule.name) > 0, F.lit(rule.name)).otherwise(failed)
        violations = F.when(F.col(rule.name) > 0, F.col(rule.name)).otherwise(violations)
    return counts.select(
        F.lit(spec.name).alias("table_name"),
        failed.isNull().alias("passed"),
        failed.alias("failed_check"),
        violations.alias("violations"),
    )
