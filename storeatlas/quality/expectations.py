"""Declarative data quality rules for a table, evaluated together in as few passes as possible."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from storeatlas.functions.sql import LiteralValue, exprs, literal_list, literal, struct

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Expectation:
    """A data quality rule.

    `failures` is the SQL aggregate that counts violations, or None for a uniqueness check.
    Row-level rules also set `broken_by`, the predicate that matches violating rows.
    """

    rule: str
    column_name: str
    severity: str
    failures: str | None
    broken_by: str | None = None

    def labels(self) -> list[str]:
        """Return the SQL expressions that identify this rule in a report."""
        fields = {
            "rule": self.rule,
            "column_name": self.column_name,
            "severity": self.severity,
        }
        return [f"{literal(value)} AS {name}" for name, value in fields.items()]


def _row_expectation(
    rule: str, column: str, condition: str, where: str, severity: str
) -> Expectation:
    is_violation = f"({where}) AND NOT ({condition})"
    return Expectation(
        rule, column, severity, f"count_if({is_violation})", is_violation
    )


def not_null(column: str, where: str = "true", severity: str = ERROR) -> Expectation:
    """Expect the column to be non-null in every row that matches `where`."""
    return _row_expectation(
        "not_null", column, f"{column} IS NOT NULL", where, severity
    )


def accepted_values(
    column: str,
    values: Iterable[LiteralValue],
    where: str = "true",
    severity: str = ERROR,
) -> Expectation:
    """Expect the column to be null or one of `values`."""
    return _row_expectation(
        "accepted_values",
        column,
        f"{column} IN ({literal_list(values)})",
        where,
        severity,
    )


def between(
    column: str,
    low: LiteralValue,
    high: LiteralValue,
    where: str = "true",
    severity: str = ERROR,
) -> Expectation:
    """Expect the column to be null or between `low` and `high`, inclusive."""
    condition = f"{column} >= {literal(low)} AND {column} <= {literal(high)}"
    return _row_expectation("between", column, condition, where, severity)


def unique(column: str, severity: str = ERROR) -> Expectation:
    """Expect unique values. Each duplicated value counts as one failure; nulls are ignored."""
    return Expectation("unique", column, severity, None)


def row_count(low: int, high: int, severity: str = ERROR) -> Expectation:
    """Expect the row count to be between `low` and `high`, inclusive."""
    return Expectation(
        "row_count", "*", severity, f"bigint(count(*) < {low} OR count(*) > {high})"
    )


def no_rows(rule: str, severity: str = ERROR) -> Expectation:
    """Expect a query for violations to return no rows."""
    return Expectation(rule, "*", severity, "count(*)", "true")


def verdicts(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one result row per rule: `rule`, `column_name`, `severity`, `failures` and `status`.

    All count-based rules share one pass without a shuffle; each uniqueness rule adds one.
    """
    count_rules = [rule for rule in expectations if rule.failures]
    results = (
        [_aggregate_failures(df, {rule: rule.failures for rule in count_rules})]
        if count_rules
        else []
    )
    for rule in expectations:
        if not rule.failures:
            value_counts = df.groupBy(rule.column_name).agg(
                *exprs(f"count({rule.column_name}) AS _n")
            )
            results.append(
                _aggregate_failures(value_counts, {rule: "count_if(_n > 1)"})
            )
    status = f"if(failures = 0, {literal(PASS)}, severity) AS status"
    return reduce(DataFrame.union, results).selectExpr("*", status)


def _aggregate_failures(
    df: DataFrame, failure_exprs: dict[Expectation, str]
) -> DataFrame:
    structs = (
        struct([*rule.labels(), f"{expr} AS failures"])
        for rule, expr in failure_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS lines").selectExpr(
        "inline(lines)"
    )


def failing_rows(
    df: DataFrame, expectations: Sequence[Expectation], *columns: str
) -> DataFrame:
    """Return `columns` of each failing row, once for every row-level rule it violates."""
    violations = (
        f"if({rule.broken_by}, {struct(rule.labels())}, NULL)"
        for rule in expectations
        if rule.broken_by
    )
    return df.selectExpr(
        *columns, f"inline(array_compact(array({', '.join(violations)})))"
    )
