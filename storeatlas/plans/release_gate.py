"""Run the data quality checks and decide whether to block a release."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from storeatlas.functions.numbers import percent
from storeatlas.functions.sql import exprs, literal
from storeatlas.quality import suites
from storeatlas.quality.expectations import ERROR, PASS, WARN, verdicts
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse

SUITES = ("feeds", "validated", "dedup", "dimension", "history")

# The suites that cover pipeline inputs and outputs; 'validated' covers an intermediate stage.
RELEASE_SUITES = ("feeds", "dedup", "dimension", "history")

# Alert when the percentage of checks with error status exceeds this threshold.
MAX_FAILURE_PCT = 10

# Loads 'feeds', 'validated', 'deduplicated', 'enriched' or 'dimension' on demand.
TableSource = Callable[[str], DataFrame]


@dataclass(frozen=True)
class GateResult:
    """The recorded results of all checks that ran."""

    verdicts: DataFrame

    @cached_property
    def blocked(self) -> bool:
        """Whether any check has error status. Warnings never block."""
        return not self.verdicts.filter(f"status = {literal(ERROR)}").isEmpty()

    def summary(self) -> DataFrame:
        """Count check results by status for each suite, with overall totals under 'all'."""
        statuses = {"passed": PASS, "warned": WARN, "errors": ERROR}
        return (
            self.verdicts.selectExpr("explode(array(suite, 'all')) AS suite", "status")
            .groupBy("suite")
            .agg(
                *exprs(
                    "count(*) AS checks",
                    *(
                        f"count_if(status = {literal(s)}) AS {name}"
                        for name, s in statuses.items()
                    ),
                )
            )
            .selectExpr(
                "*", f"{percent('errors', 'checks', decimals=2)} AS failure_pct"
            )
            .selectExpr(
                "*",
                f"failure_pct > {MAX_FAILURE_PCT} AS alert",
                "errors > 0 AS blocks_release",
            )
        )


def run_checks(
    read_table: TableSource,
    warehouse: Warehouse,
    suite_names: Sequence[str] = SUITES,
    fail_fast: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> GateResult:
    """Run the suites in `suite_names` and write their results to `check_verdicts`.

    By default they run together as one query. With `fail_fast` they run sequentially, and the
    suites after the first error are skipped.
    """
    reports = []
    for suite in suite_names:
        report = _evaluate_suite(suite, read_table, rules).selectExpr(
            f"{literal(suite)} AS suite", "*"
        )
        reports.append(materialize(report) if fail_fast else report)
        if fail_fast and GateResult(reports[-1]).blocked:
            break
    return GateResult(
        warehouse["check_verdicts"].replace(reduce(DataFrame.union, reports))
    )


def _evaluate_suite(suite: str, read_table: TableSource, rules: Rules) -> DataFrame:
    """Return a suite's results, with a leading `subject` column naming the table or feed."""

    def with_subject(subject: str, report: DataFrame) -> DataFrame:
        return report.selectExpr(f"{literal(subject)} AS subject", "*")

    match suite:
        case "feeds":
            feed_results = suites.check_feeds(read_table("feeds"))
            return feed_results.withColumnRenamed("source_system", "subject")
        case "history":
            history_results = suites.check_history(
                read_table("dimension"), read_table("enriched")
            )
            return with_subject("dimension", history_results)
        case "validated":
            subject, expectations = "validated", suites.validated_expectations(rules)
        case "dedup":
            subject, expectations = "deduplicated", suites.deduplicated_expectations(
                rules
            )
        case "dimension":
            subject, expectations = "dimension", suites.dimension_expectations(rules)
        case _:
            raise ValueError(
                f"unknown suite {suite!r}; choose from {', '.join(SUITES)}"
            )
    return with_subject(subject, verdicts(read_table(subject), expectations))
